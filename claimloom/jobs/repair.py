"""Repair jobs that recover records from corrupt files and remove duplicates left by the daily cleaning."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    lit,
    map_from_arrays,
    posexplode_outer,
    struct,
    when,
)

from claimloom.config import DEFAULT_KINDS, FILE_KEY, RUN_KEY, ReportKind
from claimloom.functions import csv_text
from claimloom.functions.columns import evaluate_once, named
from claimloom.functions.records import pad_record
from claimloom.jobs.consolidate import build_cleaned_datasets
from claimloom.operators.union import union_kind_tables
from claimloom.session import map_concurrently, run_concurrently
from claimloom.sinks.formats import write_dataset, write_parquet
from claimloom.sources.files import FileSource
from claimloom.sources.landing import open_files
from claimloom.sources.naming import get_file_key_columns
from claimloom.sources.recoding import transcode_to_utf8
from claimloom.sources.reports import Reports, inspect_reports, is_readable
from claimloom.storage.scratch import materialize


def salvage_damaged_files(
    spark: SparkSession,
    landing: str | FileSource,
    output: str,
    kinds: Sequence[ReportKind] = DEFAULT_KINDS,
) -> DataFrame:
    """Rescue the sound records of unreadable files into ``output/saved_records``, apart from the datasets.

    Records that are too long or unfinished go to ``output/lost_records`` with their file. Returns,
    per file that has a kind and a complete header, its encoding and both counts.
    """
    damaged = (
        inspect_reports(open_files(spark, landing), kinds)
        .where(~is_readable())
        .stored()
    )
    key_columns = [*get_file_key_columns(damaged.manifest), "kind", "encoding"]
    classified = (
        _classify_records(inspect_reports(source, kinds), key_columns)
        for source in transcode_to_utf8(damaged)
    )
    records = materialize(reduce(DataFrame.unionByName, classified), "salvage")

    outputs = {
        "saved_records": records.dropna(subset="cells").select(
            *key_columns, "row_no", "cells"
        ),
        "lost_records": records.dropna(subset="loss").selectExpr(
            *key_columns, "row_no", "loss AS reason", "text"
        ),
    }
    run_concurrently(
        spark, lambda name: write_parquet(outputs[name], f"{output}/{name}"), outputs
    )

    file_counts = records.groupBy(*key_columns, "fault").agg(
        count("cells").alias("n_saved"), count("loss").alias("n_lost")
    )
    has_incomplete_header = col("fault").eqNullSafe("open_quote") & (col("n_lost") == 0)
    return file_counts.where(~has_incomplete_header).drop("fault")


def _classify_records(reports: Reports, key_columns: Sequence[str]) -> DataFrame:
    """Parse valid records into a ``cells`` map; malformed records get their raw ``text`` and a ``loss`` reason.

    A block with no records yields one row in which all three are null.
    """
    blocks = reports.where(
        col("kind").isNotNull() & col("columns").isNotNull()
    ).record_texts()
    records = blocks.select(
        *key_columns,
        "fault",
        "columns",
        "first_row",
        posexplode_outer("texts").alias("position", "text"),
    )
    text = col("text")
    cells = col("cells")
    columns = col("columns")
    has_open_quote = ~csv_text.records_are_well_formed(text, has_banner=False)
    reject_reason = when(has_open_quote, "open_quote").when(
        array_size(cells) > array_size(columns), "long_row"
    )
    is_valid = text.isNotNull() & col("loss").isNull()
    return evaluate_once(
        evaluate_once(records, cells=csv_text.split_cells(text)), loss=reject_reason
    ).select(
        *key_columns,
        "fault",
        (col("first_row") + col("position")).cast("bigint").alias("row_no"),
        when(is_valid, map_from_arrays(columns, pad_record(cells, columns))).alias(
            "cells"
        ),
        when(~is_valid, text).alias("text"),
        "loss",
    )


def remove_surviving_duplicates(
    spark: SparkSession,
    landing: str | FileSource,
    output: str,
    kinds: Sequence[ReportKind] = DEFAULT_KINDS,
) -> DataFrame:
    """Deduplicate each kind's rows within each run and write the datasets under ``output``.

    Returns, per run and kind, the number of cleaned rows, within-file duplicates created by trimming,
    cross-file duplicates, and distinct rows written.
    """
    reports = inspect_reports(open_files(spark, landing), kinds).routed().parsed()
    cleaned = build_cleaned_datasets(reports, kinds, FILE_KEY)

    def deduplicate_and_write(kind: ReportKind) -> DataFrame:
        row = struct(*map(named, cleaned[kind].drop("file_name").columns)).alias("row")
        per_file_counts = cleaned[kind].groupBy(row, "file_name").count()
        distinct = per_file_counts.groupBy("row").agg(
            F.sum("count").alias("n_copies"), count("*").alias("n_files")
        )
        distinct = materialize(distinct, "distinct-rows")
        write_dataset(
            distinct.select("row.*"), f"{output}/{kind.object_name}", kind.file_format
        )
        return distinct.select("row.site_id", "row.run_date", "n_copies", "n_files")

    counts = reports.manifest.select(
        *RUN_KEY, "kind", lit(0).alias("n_copies"), lit(0).alias("n_files")
    )
    if cleaned:
        counts = counts.unionByName(
            union_kind_tables(map_concurrently(spark, deduplicate_and_write, cleaned))
        )
    n_rows = F.sum("n_copies")
    n_distinct_per_file = F.sum("n_files")
    n_distinct = count_if(col("n_copies") > 0)
    return counts.groupBy(*RUN_KEY, "kind").agg(
        n_rows.alias("n_rows"),
        (n_rows - n_distinct_per_file).alias("by_trimming"),
        (n_distinct_per_file - n_distinct).alias("across_files"),
        n_distinct.alias("n_distinct"),
    )
