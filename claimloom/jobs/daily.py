"""Daily refresh jobs that load from landing files or directly from the portal's source tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    lit,
    row_number,
    size,
    when,
)

from claimloom.config import (
    CLAIMS,
    DEFAULT_KINDS,
    DENIALS,
    EXPECTED_FILES,
    FILE_KEY,
    RUN_KEY,
    SUBMISSIONS,
    ReportKind,
)
from claimloom.functions.values import as_date
from claimloom.jobs.consolidate import write_skipped_files
from claimloom.operators.clean import clean_table
from claimloom.operators.extract import (
    extract_claims,
    extract_denials,
    extract_submissions,
)
from claimloom.operators.polls import check_file_stability
from claimloom.operators.runs import (
    filter_files_by_runs,
    get_latest_runs,
    filter_reports_by_runs,
    runs_with_all_kinds,
)
from claimloom.operators.windows import WindowRule
from claimloom.session import run_concurrently
from claimloom.sinks.owned import (
    recover_target,
    partition_path,
    publish_parts,
    write_parts,
)
from claimloom.sinks.publish import Dataset, publish_datasets
from claimloom.sinks.retry import RetryPolicy
from claimloom.sinks.snapshots import write_run_snapshot
from claimloom.sources.files import FileSource
from claimloom.sources.landing import open_files
from claimloom.sources.naming import list_report_files
from claimloom.sources.reports import Reports, combine_reports, inspect_reports
from claimloom.storage.hadoop import HadoopFiles
from claimloom.storage.scratch import materialize

SNAPSHOT_FOLDER = "snapshots"


def check_run_completeness(
    files: DataFrame, polls: DataFrame, expected: int = EXPECTED_FILES
) -> DataFrame:
    """Flag each run as ``is_complete`` if it has exactly ``expected`` report files and all are stable in size."""
    polled = files.join(
        check_file_stability(polls).select(*FILE_KEY, "stable_quick"),
        list(FILE_KEY),
        "left",
    )
    is_complete = (count("*") == expected) & (count_if("stable_quick") == expected)
    return polled.groupBy(*RUN_KEY).agg(is_complete.alias("is_complete"))


def daily_refresh_landed(
    spark: SparkSession,
    landing: str | FileSource,
    polls: DataFrame,
    target: str,
    expected: int = EXPECTED_FILES,
    *,
    run_date: date | str | None = None,
    kinds: Sequence[ReportKind] = DEFAULT_KINDS,
    retry: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Overwrite each site's datasets in ``target/site_id=<id>/`` with its latest complete run that has every kind.

    The run is also snapshotted to ``target/snapshots/run_date=<day>/site_id=<id>/``. Sites without such a run
    are left unchanged. If ``run_date`` is given, only that date is considered. ``target/skipped_files`` covers
    only the runs that were inspected. Returns, per site, the published run, its row count per kind and the
    number of newer runs that were not published.
    """
    target = recover_target(spark, target)
    source = open_files(spark, landing, run_date)
    files = list_report_files(source.listing().select(source.path_columns))
    recency_rank = row_number().over(
        Window.partitionBy("site_id", "is_complete").orderBy(desc("run_date"))
    )
    runs = materialize(
        check_run_completeness(files, polls, expected).withColumn("age", recency_rank),
        "runs",
    )
    inspected = _find_latest_valid_runs(source, files, runs.where("is_complete"), kinds)
    write_skipped_files(inspected, target, source)

    selected = filter_reports_by_runs(
        inspected.routed(),
        get_latest_runs(runs_with_all_kinds(inspected.manifest, kinds)),
    )
    parts = write_parts(selected, RUN_KEY, ["run_date"], kinds)
    snapshot_path = concat(
        lit(f"{SNAPSHOT_FOLDER}/"), partition_path("run_date", "site_id")
    )
    copies = parts.withColumn(
        "folder", explode(array(snapshot_path, partition_path("site_id")))
    )
    publish_parts(copies, lit(target), col("folder"), retry)

    row_counts = {
        f"{kind.name}_rows": F.sum(when(col("kind") == kind.name, col("n_rows")))
        for kind in kinds
    }
    published = parts.groupBy(*RUN_KEY).agg(
        *(total.alias(name) for name, total in row_counts.items())
    )
    site_run_dates = runs.groupBy("site_id").agg(collect_list("run_date").alias("days"))
    unpublished_dates = F.filter(
        "days", lambda day: col("run_date").isNull() | (day > col("run_date"))
    )
    sites = site_run_dates.join(published, "site_id", "left")
    return sites.select(
        *RUN_KEY, *row_counts, size(unpublished_dates).cast("bigint").alias("held_runs")
    )


def _find_latest_valid_runs(
    source: FileSource, files: DataFrame, runs: DataFrame, kinds: Sequence[ReportKind]
) -> Reports:
    """Inspect each site's latest run. If it is missing a kind, fall back to older runs in batches of doubling size."""
    batches, max_rank = [], 1
    while True:
        batch_files = materialize(
            filter_files_by_runs(files, runs.where(col("age") <= max_rank)), "files-due"
        )
        batches.append(inspect_reports(source.only(batch_files), kinds).stored())
        valid_runs = runs_with_all_kinds(batches[-1].manifest, kinds)
        runs = runs.where(col("age") > max_rank).join(
            valid_runs, "site_id", "left_anti"
        )
        max_rank = 2 * max_rank + 1
        if runs.isEmpty():
            return combine_reports(batches)


def daily_refresh_from_source(
    claims: DataFrame,
    submissions: DataFrame,
    denials: DataFrame,
    start: date | str,
    as_of: date | str,
    target: str,
    retry: RetryPolicy = RetryPolicy(),
) -> dict[ReportKind, DataFrame]:
    """Reload, clean, snapshot and publish the history from ``start`` up to but excluding ``as_of``.

    Duplicate rows have the same dates and fall in the same export window, so cleaning each table once is
    equivalent to cleaning each window separately. Returns the published rows per kind.
    """
    spark, as_of = claims.sparkSession, as_date(as_of)
    history = WindowRule(as_date(start)).history(as_of)
    target = HadoopFiles(spark).require(target)
    extracts = {
        CLAIMS: extract_claims(claims, history.start, history.end),
        DENIALS: extract_denials(denials, history.start, history.end),
        SUBMISSIONS: extract_submissions(submissions, history.start, history.end),
    }

    def clean_and_snapshot(kind: ReportKind) -> Dataset:
        cleaned = clean_table(extracts[kind]).withColumn("run_date", lit(as_of))
        snapshot = write_run_snapshot(
            cleaned, f"{target}/{SNAPSHOT_FOLDER}/{kind.dataset}", as_of
        )
        return Dataset(snapshot.drop("run_date"), kind.object_name, kind.file_format)

    published = publish_datasets(
        spark, run_concurrently(spark, clean_and_snapshot, extracts), target, retry
    )
    return dict(zip(extracts, published, strict=True))
