"""Backfill each site's full history from earlier runs when its latest run is missing an export."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    arrays_overlap,
    col,
    collect_list,
    explode,
    explode_outer,
    get,
    lit,
    map_from_arrays,
    transform,
    when,
)

from claimloom.config import CLAIMS, DEFAULT_KINDS, FILE_KEY, RUN_KEY, ReportKind
from claimloom.functions.columns import evaluate_once, let
from claimloom.functions.records import cell_positions, values_at
from claimloom.functions.values import parse_date
from claimloom.jobs.consolidate import build_cleaned_datasets, write_skipped_files
from claimloom.operators.clean import clean_report_blocks
from claimloom.operators.skew import salted_join
from claimloom.operators.union import Layout
from claimloom.operators.windows import WindowRule
from claimloom.sinks.formats import write_parquet
from claimloom.sinks.publish import Dataset, publish_datasets
from claimloom.sinks.retry import RetryPolicy
from claimloom.sources.files import FileSource
from claimloom.sources.landing import open_files
from claimloom.sources.reports import Reports, inspect_reports
from claimloom.sources.tables import empty_table
from claimloom.storage.hadoop import HadoopFiles
from claimloom.storage.scratch import materialize

_CREATED_DATE_COLUMN = "claim_created_date"
_EXPORT_KEYS = ("site_id", "source_run", "window_start")


def backfill_missing_exports(
    spark: SparkSession,
    landing: str | FileSource,
    target: str,
    rule: WindowRule = WindowRule(),
    kinds: Sequence[ReportKind] = DEFAULT_KINDS,
    retry: RetryPolicy = RetryPolicy(),
) -> dict[ReportKind, DataFrame]:
    """Publish each site's exports, each from the latest run that has rows for it, and return the datasets.

    An export is one date window of claims, or the full report for any other kind. Output rows include ``site_id``,
    ``source_run`` and ``window_start``. Claims whose creation date falls outside every window of their run are
    quarantined in ``target/set_aside``.
    """
    target = HadoopFiles(spark).require(target)
    source = open_files(spark, landing)
    inspected = inspect_reports(source, kinds).stored()
    write_skipped_files(inspected, target, source)
    reports = inspected.routed()
    block_windows = materialize(_windows_per_block(reports, rule), "delivered")
    quarantined = block_windows.select(
        *FILE_KEY, "columns", explode("set_aside").alias("cells")
    )
    cells = map_from_arrays("columns", "cells").alias("cells")
    write_parquet(quarantined.select(*FILE_KEY, cells), f"{target}/set_aside")

    source_runs = (
        block_windows.withColumn("window_start", explode("windows"))
        .groupBy("site_id", "kind", "window_start")
        .agg(F.max("run_date").alias("run_date"))
        .groupBy(*RUN_KEY, "kind")
        .agg(collect_list("window_start").alias("window_start"))
    )
    files = salted_join(block_windows, source_runs, [*RUN_KEY, "kind"], ["file_name"])
    files = files.where(arrays_overlap("windows", "window_start")).select(
        *FILE_KEY, "window_start"
    )
    selected = reports.choose(
        reports.manifest.join(files.dropDuplicates(list(FILE_KEY)), list(FILE_KEY))
    )
    cleaned = build_cleaned_datasets(
        selected.with_columns(source_run=col("run_date")), kinds, _EXPORT_KEYS
    )

    def build_dataset(kind: ReportKind) -> Dataset:
        """Assign each row to its window, keeping only the windows for which its run is the selected source."""
        rows = cleaned[kind]
        start = _window_start(
            lit(kind.name),
            Layout.of(rows.schema).column(_CREATED_DATE_COLUMN),
            col("source_run"),
            rule,
        )
        windowed = rows.withColumn(
            "window_start", explode_outer(array_intersect("window_start", array(start)))
        )
        return Dataset(
            windowed.where(col("window_start").isNotNull()),
            kind.object_name,
            kind.file_format,
        )

    published = publish_datasets(
        spark, list(map(build_dataset, cleaned)), target, retry
    )
    empty_df = empty_table(spark, "site_id bigint, source_run date, window_start date")
    return dict.fromkeys(kinds, empty_df) | dict(zip(cleaned, published, strict=True))


def _windows_per_block(reports: Reports, rule: WindowRule) -> DataFrame:
    """Return the ``windows`` each block covers, with records outside every window in ``set_aside``."""
    blocks = evaluate_once(
        clean_report_blocks(reports),
        records=col("records"),
        position=cell_positions([_CREATED_DATE_COLUMN])[0],
    )
    created_dates = values_at(col("records"), col("position"))
    starts = transform(
        created_dates,
        lambda cell: _window_start(col("kind"), cell, col("run_date"), rule),
    )
    return evaluate_once(blocks, starts=starts).select(
        *FILE_KEY,
        "kind",
        "columns",
        array_compact(array_distinct("starts")).alias("windows"),
        F.filter("records", lambda _, index: get("starts", index).isNull()).alias(
            "set_aside"
        ),
    )


def _window_start(
    kind: Column, created_date: Column, run_date: Column, rule: WindowRule
) -> Column:
    claim_window_start = let(
        parse_date(created_date),
        lambda day: when(day < run_date, rule.window_start(day)),
    )
    return when(kind == CLAIMS.name, claim_window_start).otherwise(lit(rule.start))
