"""Claim conflicts within a run and change detection between daily reloads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    datediff,
    inline,
    lag,
    lead,
    row_number,
    sort_array,
    struct,
    when,
)

from claimloom.config import CLAIMS, FILE_KEY, RUN_KEY
from claimloom.functions.values import parse_date
from claimloom.operators.clean import clean_report_rows, clean_rows_without_dedup
from claimloom.operators.runs import with_adjacent_runs, filter_reports_by_runs
from claimloom.operators.typed import with_claim_ids
from claimloom.operators.union import Layout
from claimloom.sources.reports import Reports


def find_conflicting_claims(reports: Reports) -> DataFrame:
    """Return claims with more than one distinct (status, charge) pair within a run."""
    rows = clean_report_rows(
        reports.routed(CLAIMS), Layout(("claim_id", "status", "total_charge"), FILE_KEY)
    )
    claims = (
        with_claim_ids(rows)
        .groupBy(*RUN_KEY, "claim_id")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("file_name").alias("n_files"),
            count_distinct(struct("status", "total_charge")).alias("n_versions"),
            sort_array(collect_set("status")).alias("statuses"),
        )
    )
    return claims.where(col("n_versions") > 1)


def diff_consecutive_runs(reports: Reports) -> DataFrame:
    """Return the claims added, removed or changed in each run relative to the site's previous run.

    Each row is emitted twice, as the new version for its own run and the old version for the next, so a
    single aggregation both deduplicates claim ids (keeping the latest file's row) and pairs the versions.
    """
    rows = _with_adjacent_runs(reports, ["status", "total_charge"])
    run_pairs = array(
        struct(col("previous_run").alias("earlier"), col("run_date").alias("later")),
        struct(col("run_date").alias("earlier"), col("next_run").alias("later")),
    )

    def latest_version(run_col: str) -> Column:
        return F.max(
            when(
                col("run_date") == col(run_col),
                struct("modified_at", "status", "total_charge"),
            )
        )

    version_pairs = (
        rows.select("*", inline(run_pairs))
        .dropna(subset=["earlier", "later"])
        .groupBy("claim_id", "site_id", "earlier", "later")
        .agg(
            latest_version("earlier").alias("old"), latest_version("later").alias("new")
        )
    )
    old, new = col("old"), col("new")
    is_unchanged = old.status.eqNullSafe(new.status) & old.total_charge.eqNullSafe(
        new.total_charge
    )
    change_type = (
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(~is_unchanged, "changed")
    )
    return version_pairs.where(change_type.isNotNull()).select(
        "site_id",
        col("later").alias("run_date"),
        "claim_id",
        col("earlier").alias("previous_run"),
        change_type.alias("change"),
        old.status.alias("old_status"),
        new.status.alias("new_status"),
        old.total_charge.alias("old_charge"),
        new.total_charge.alias("new_charge"),
    )


def claim_status_history(reports: Reports) -> DataFrame:
    """Build each claim's status history (SCD Type 2). A run that omits the claim does not close its interval."""
    daily_status = (
        _get_claim_rows(reports, ["status"])
        .groupBy("claim_id", *RUN_KEY)
        .agg(F.max(struct("modified_at", "status")).status.alias("status"))
    )
    # The aggregation leaves at most one row per claim and day, so window partitions stay small.
    claim_window = Window.partitionBy("claim_id", "site_id")
    by_date = claim_window.orderBy("run_date")
    numbered = daily_status.withColumns(
        {
            "run_no": row_number().over(by_date),
            "n_total": count("*").over(
                by_date.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
            "unchanged": col("status").eqNullSafe(lag("status").over(by_date)),
        }
    )
    next_start = coalesce(lead("run_no").over(by_date), col("n_total") + 1)
    return numbered.where((col("run_no") == 1) | ~col("unchanged")).select(
        "site_id",
        "claim_id",
        col("run_date").alias("valid_from"),
        lead("run_date").over(by_date).alias("valid_to"),
        "status",
        (next_start - col("run_no")).alias("n_runs"),
    )


def late_claims(reports: Reports) -> DataFrame:
    """Return claims first seen after a run that should have included them, given their creation date."""
    created = parse_date(col("claim_created_date"))
    rows = _with_adjacent_runs(reports, ["claim_created_date"]).withColumn(
        "created", created
    )
    occurrence = struct(
        "run_date", col("created").isNull().alias("undated"), "created", "previous_run"
    )
    first_occurrences = rows.groupBy("claim_id", "site_id").agg(
        F.min(occurrence).alias("first")
    )
    first = col("first")
    return first_occurrences.where(first.created < first.previous_run).select(
        "site_id",
        "claim_id",
        first.created.alias("claim_created_date"),
        first.run_date.alias("first_run"),
        first.previous_run.alias("previous_run"),
        datediff(first.run_date, first.created).alias("days_late"),
    )


def _get_claim_rows(
    reports: Reports, columns: Sequence[str], extra_keys: Sequence[str] = ()
) -> DataFrame:
    layout = Layout(("claim_id", *columns), (*RUN_KEY, "modified_at", *extra_keys))
    return with_claim_ids(clean_rows_without_dedup(reports.routed(CLAIMS), layout))


def _with_adjacent_runs(reports: Reports, columns: Sequence[str]) -> DataFrame:
    """Return claim rows with the dates of the site's previous and next runs that have a claims file."""
    claims = reports.routed(CLAIMS).parsed(["claim_id", *columns])
    return _get_claim_rows(
        filter_reports_by_runs(claims, with_adjacent_runs(claims.manifest)),
        columns,
        ["previous_run", "next_run"],
    )
