"""Consolidate mixed landing folders into one cleaned dataset per report kind."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, lit, size

from claimloom.config import DEFAULT_KINDS, RUN_KEY, ReportKind
from claimloom.functions.values import as_date, compact_date
from claimloom.learning.column_matching import apply_renames, match_renamed_columns
from claimloom.operators.clean import clean_report_rows
from claimloom.operators.runs import missing_kinds
from claimloom.operators.union import (
    Layout,
    union_kind_tables,
    union_column_names_by_kind,
)
from claimloom.session import map_concurrently
from claimloom.sinks.formats import write_dataset
from claimloom.sinks.publish import Dataset, publish_datasets
from claimloom.sinks.retry import RetryPolicy
from claimloom.sinks.snapshots import write_run_snapshot
from claimloom.sources.files import FileSource
from claimloom.sources.landing import open_files
from claimloom.sources.reports import Reports, inspect_reports, skipped_files
from claimloom.storage.hadoop import HadoopFiles

log = logging.getLogger(__name__)


class MissingKindsError(RuntimeError):
    """Raised when a run is missing a report kind and ``require_all_kinds`` is set."""


@dataclass(frozen=True)
class ConsolidationResult:
    """The outputs of a consolidation, as read back from storage."""

    datasets: dict[ReportKind, DataFrame]
    skipped_files: DataFrame
    missing_kinds: DataFrame


def build_cleaned_datasets(
    reports: Reports,
    kinds: Sequence[ReportKind],
    keys: tuple[str, ...] = RUN_KEY,
    together: Sequence[str] = (),
) -> dict[ReportKind, DataFrame]:
    """Return the cleaned rows for each kind that has a routed file, using the union of the files' columns.

    ``together`` lists the keys the output will be partitioned by on write.
    """
    columns_by_kind = union_column_names_by_kind(reports.routed().manifest)

    def clean(kind: ReportKind) -> DataFrame:
        return clean_report_rows(
            reports.routed(kind), Layout(columns_by_kind[kind.name], keys), together
        )

    return map_concurrently(
        reports.source.spark,
        clean,
        [kind for kind in kinds if kind.name in columns_by_kind],
    )


def write_skipped_files(
    reports: Reports, output: str, landing: FileSource | None = None
) -> DataFrame:
    """Replace ``output/skipped_files``, the list of files that go into no dataset, and return it.

    A folder of the ``landing`` area that names no site is listed too, by its name and as ``not_a_site``.
    """
    skipped = skipped_files(reports.manifest)
    if landing is not None and landing.stray_folders is not None:
        non_site_df = landing.stray_folders.select(
            col("name").alias("file_name"), lit("not_a_site").alias("reason")
        )
        skipped = skipped.unionByName(non_site_df, allowMissingColumns=True)
    return write_dataset(skipped, f"{output}/skipped_files", "parquet")


def get_run_dates(reports: Reports, run_date: date | str | None = None) -> list[date]:
    """Return the run dates a job covers: ``run_date`` if given, otherwise every date that has a report file."""
    return (
        [as_date(run_date)]
        if run_date
        else reports.runs().agg(collect_set("run_date")).first()[0]
    )


def consolidate_reports(
    spark: SparkSession,
    landing: str | FileSource,
    output: str,
    kinds: Sequence[ReportKind] = DEFAULT_KINDS,
    *,
    only: Sequence[ReportKind] | None = None,
    run_date: date | str | None = None,
    keep_snapshots: bool = True,
    match_columns: bool = False,
    require_all_kinds: bool = False,
    retry: RetryPolicy = RetryPolicy(),
) -> ConsolidationResult:
    """Route, clean and merge the report files of all runs, or of one ``run_date``, and publish a dataset per kind.

    ``kinds`` defines the title-based routing rules; ``only`` limits the output to a subset of them. The job writes
    ``skipped_files``, ``snapshots/<dataset>/run_date=<day>`` and ``published/<dataset>`` under ``output``.
    A kind with no files keeps its previously published dataset, but its snapshots for these run dates are cleared.
    With ``match_columns``, a column detected as a rename of a known column is merged into the known column.
    """
    requested_kinds = list(only or kinds)
    is_requested = col("kind").isNull() | col("kind").isin(
        *(kind.name for kind in requested_kinds)
    )
    source = open_files(spark, landing, run_date)
    partition_keys = ["folder"] if keep_snapshots else []
    reports = inspect_reports(source, kinds, together=partition_keys).where(
        is_requested
    )
    reports = reports.stored() if match_columns else reports.parsed()
    missing = missing_kinds(reports, requested_kinds)
    _report_missing_kinds(missing, require_all_kinds)

    skipped = write_skipped_files(reports, output, source)
    if match_columns:
        reports = apply_renames(reports, match_renamed_columns(reports))
    cleaned, empty_df = build_cleaned_datasets(
        reports, requested_kinds, together=partition_keys
    ), reports.manifest.select(*RUN_KEY).limit(0)
    if keep_snapshots:
        run_dates = get_run_dates(reports, run_date)

        def write_snapshot(kind: ReportKind) -> DataFrame:
            return write_run_snapshot(
                cleaned.get(kind, empty_df),
                f"{output}/snapshots/{kind.dataset}",
                *run_dates,
            )

        cleaned = {
            kind: df
            for kind, df in map_concurrently(
                spark, write_snapshot, requested_kinds
            ).items()
            if kind in cleaned
        }

    HadoopFiles(spark).make_folder(f"{output}/published")
    datasets = [
        Dataset(cleaned[kind], kind.object_name, kind.file_format) for kind in cleaned
    ]
    published = dict(
        zip(
            cleaned,
            publish_datasets(spark, datasets, f"{output}/published", retry),
            strict=True,
        )
    )
    return ConsolidationResult(
        dict.fromkeys(requested_kinds, empty_df) | published, skipped, missing
    )


def _report_missing_kinds(missing: DataFrame, raise_on_missing: bool) -> None:
    counts = missing.groupBy("kind").count().collect()
    if counts:
        message = "runs without a readable report: " + ", ".join(
            f"{n} lack {kind}" for kind, n in sorted(counts)
        )
        if raise_on_missing:
            raise MissingKindsError(message)
        log.warning(message)


def consolidate_one_day(
    spark: SparkSession,
    landing: str | FileSource,
    output: str,
    run_date: date | str,
    kinds: Sequence[ReportKind] = DEFAULT_KINDS,
) -> DataFrame:
    """Write one day's cleaned datasets to ``output/<MMDDYYYY>/cleaned``, reading only that day's files.

    Returns the number of routed files, input data records and written rows per site and kind.
    """
    day_folder = f"{output}/{compact_date(as_date(run_date))}"
    source = open_files(spark, landing, run_date)
    reports = inspect_reports(source, kinds).parsed()
    write_skipped_files(reports, day_folder, source)
    cleaned = build_cleaned_datasets(reports, kinds)

    def write(kind: ReportKind) -> DataFrame:
        stored = write_dataset(
            cleaned[kind], f"{day_folder}/cleaned/{kind.object_name}", kind.file_format
        )
        return stored.select("site_id", lit(True).alias("written"))

    counts = (
        reports.routed()
        .blocks()
        .select(
            "site_id",
            "kind",
            "block_no",
            size("records").alias("n_records"),
            lit(False).alias("written"),
        )
    )
    if cleaned:
        counts = counts.unionByName(
            union_kind_tables(map_concurrently(spark, write, cleaned)),
            allowMissingColumns=True,
        )
    return counts.groupBy("site_id", "kind").agg(
        count_if(col("block_no") == 0).alias("n_files"),
        F.sum("n_records").alias("n_records"),
        count_if("written").alias("n_rows"),
    )
