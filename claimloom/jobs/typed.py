"""Jobs that convert the exports' string columns to typed values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    desc,
    get,
    map_from_arrays,
    row_number,
    size,
    when,
)

from claimloom.config import (
    CLAIM_COLUMNS,
    CLAIMS,
    DENIALS,
    FILE_KEY,
    RUN_KEY,
    SUBMISSIONS,
    ReportKind,
)
from claimloom.functions import banners
from claimloom.functions.columns import unnest
from claimloom.functions.records import cell_positions
from claimloom.jobs.consolidate import write_skipped_files
from claimloom.operators.clean import clean_report_blocks
from claimloom.operators.runs import object_name_for_kind
from claimloom.operators.typed import format_by_inferred_type, with_claim_types
from claimloom.sinks.files import publish_blocks
from claimloom.sinks.formats import write_dataset
from claimloom.sinks.retry import RetryPolicy
from claimloom.sources.files import FileSource
from claimloom.sources.landing import open_files
from claimloom.sources.reports import inspect_reports
from claimloom.storage.hadoop import HadoopFiles


def rewrite_typed_reports(
    spark: SparkSession,
    landing: str | FileSource,
    target: str,
    kinds: Sequence[ReportKind] = (DENIALS, SUBMISSIONS),
    retry: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Publish the latest readable file per run and kind as ``target/<site_id>/<folder>/<fixed name>``.

    The banner is removed, and cells are formatted according to their column's inferred type. Returns the
    selected files, each with the ``object_name`` it was published under.
    """
    target = HadoopFiles(spark).require_reachable(target)
    source = open_files(spark, landing)
    all_reports = inspect_reports(source, kinds, reading=banners.first_cell)
    # A file without a readable title could be one of the requested kinds, so it is reported too.
    reports = all_reports.where(
        col("kind").isNotNull() | col("title").isNull()
    ).stored()
    write_skipped_files(reports, target, source)

    # Spark keeps only each task's top row per group before shuffling for this window.
    latest_first = Window.partitionBy(*RUN_KEY, "kind").orderBy(
        desc("modified_at"), desc("file_name")
    )
    ranked_files = reports.readable().manifest.withColumn(
        "place", row_number().over(latest_first)
    )
    latest_files = ranked_files.where(col("place") == 1).drop("place")
    latest_reports = reports.choose(
        latest_files.withColumn("object_name", object_name_for_kind(kinds))
    )
    publish_blocks(
        format_by_inferred_type(latest_reports),
        target,
        ["site_id", "folder", "object_name"],
        retry,
    )
    return latest_reports.manifest


def load_typed_claims(
    spark: SparkSession, landing: str | FileSource, output: str
) -> DataFrame:
    """Load the cleaned claims into ``output/typed_claims`` in a single pass and return all written rows.

    The ``verdict=sound`` partition holds the valid typed rows. ``verdict=quarantined`` holds rows with a
    malformed id, date or amount, each with its source file and its raw cell values in ``original``.
    """
    blocks = clean_report_blocks(
        inspect_reports(open_files(spark, landing)).routed(CLAIMS)
    )
    indexed_blocks = blocks.select(
        *FILE_KEY,
        "columns",
        cell_positions(CLAIM_COLUMNS).alias("positions"),
        "records",
    )
    raw_columns = {
        name: get("cells", col("positions")[index])
        for index, name in enumerate(CLAIM_COLUMNS)
    }
    typed_claims = with_claim_types(
        unnest(indexed_blocks, "records", "cells").withColumns(raw_columns)
    )
    is_malformed = size("bad_columns") > 0
    output_df = typed_claims.select(
        *FILE_KEY,
        *CLAIM_COLUMNS,
        "bad_columns",
        when(is_malformed, map_from_arrays("columns", "cells")).alias("original"),
        when(is_malformed, "quarantined").otherwise("sound").alias("verdict"),
    )
    return write_dataset(output_df, f"{output}/typed_claims", "parquet", ["verdict"])
