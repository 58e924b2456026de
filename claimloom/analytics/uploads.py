"""Publication status, freshness and duration metrics derived from the upload attempt log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    count,
    count_if,
    datediff,
    forall,
    isnotnull,
    max_by,
    struct,
    when,
)

from claimloom.config import DEFAULT_KINDS, RUN_KEY, ReportKind
from claimloom.sources.naming import with_run_date


def attempt_result() -> Column:
    """Classify an upload attempt as ``error``, ``interrupted``, ``size_mismatch`` or ``verified``."""
    return (
        when(col("error_text").isNotNull(), "error")
        .when(col("remote_bytes").isNull(), "interrupted")
        .when(col("remote_bytes") != col("local_bytes"), "size_mismatch")
        .otherwise("verified")
    )


def is_verified() -> Column:
    return attempt_result() == "verified"


def upload_outcomes(attempts: DataFrame) -> DataFrame:
    """Return the attempt and failure counts, latest result and first verification time per run and object."""
    distinct_attempts = (
        with_run_date(attempts)
        .select(
            *RUN_KEY,
            "object_name",
            "attempt_id",
            "started_at",
            attempt_result().alias("result"),
        )
        .distinct()
    )
    verified = col("result") == "verified"
    return distinct_attempts.groupBy(*RUN_KEY, "object_name").agg(
        count("*").alias("n_attempts"),
        count_if(~verified).alias("n_failed"),
        max_by("result", struct("started_at", "attempt_id")).alias("last_result"),
        F.min(when(verified, col("started_at"))).alias("verified_at"),
    )


def published_freshness(
    attempts: DataFrame, kinds: Sequence[ReportKind] = DEFAULT_KINDS
) -> DataFrame:
    """Return each published object's run date per site. The latest verified upload wins, even for an older run."""

    def published_run_date(kind: ReportKind) -> Column:
        is_verified_upload = is_verified() & (col("object_name") == kind.object_name)
        return F.max(
            when(is_verified_upload, struct("started_at", "attempt_id", "run_date"))
        ).run_date

    run_cols = [f"{kind.name}_run" for kind in kinds]
    by_site = with_run_date(attempts).groupBy("site_id")
    published_runs = by_site.agg(
        F.max("run_date").alias("newest"),
        *(published_run_date(k).alias(name) for k, name in zip(kinds, run_cols)),
    )
    run_dates = array(*run_cols)
    is_complete = forall(run_dates, isnotnull)
    return published_runs.select(
        "site_id",
        *run_cols,
        (is_complete & (array_min(run_dates) == array_max(run_dates))).alias(
            "consistent"
        ),
        when(is_complete, datediff("newest", array_min(run_dates))).alias(
            "days_behind"
        ),
    )


def run_durations(
    requests: DataFrame, polls: DataFrame, attempts: DataFrame
) -> DataFrame:
    """Return the whole seconds from each run's first request to its last poll and to its last upload."""
    events = (
        requests.select("site_id", "folder", "requested_at")
        .unionByName(
            polls.select("site_id", "folder", "polled_at"), allowMissingColumns=True
        )
        .unionByName(
            attempts.select("site_id", "folder", "started_at"), allowMissingColumns=True
        )
    )
    folder_times = events.groupBy("site_id", "folder").agg(
        F.min("requested_at").alias("started_at"),
        F.max("polled_at").alias("last_poll_at"),
        F.max("started_at").alias("last_upload_at"),
    )
    return with_run_date(folder_times).select(
        *RUN_KEY,
        "started_at",
        "last_poll_at",
        "last_upload_at",
        (col("last_poll_at") - col("started_at")).cast("bigint").alias("wait_seconds"),
        (col("last_upload_at") - col("started_at"))
        .cast("bigint")
        .alias("total_seconds"),
    )
