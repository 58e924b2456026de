"""Merged schemas and schema drift, derived from file headers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_set,
    count_if,
    create_map,
    explode,
    lag,
    lit,
    posexplode,
    row_number,
    struct,
    when,
)

from claimloom.config import FILE_KEY, RUN_KEY
from claimloom.operators.clean import count_cleaned_rows
from claimloom.sources.reports import Reports


def union_column_order(reports: Reports) -> DataFrame:
    """Return the union's column order per run and kind, counting the cleaned rows in files that lack each column."""
    headers = count_cleaned_rows(reports.routed()).select(
        *FILE_KEY,
        "kind",
        "block_no",
        "n_rows",
        posexplode("columns").alias("place", "column_name"),
    )
    column_stats = headers.groupBy(*RUN_KEY, "kind", "column_name").agg(
        F.min(struct("file_name", "place")).alias("first_seen"),
        count_if(col("block_no") == 0).alias("n_files"),
        F.sum("n_rows").alias("rows_with"),
        F.sum(when(col("place") == 0, col("n_rows"))).alias("rows_led"),
    )
    # Every file has exactly one first column, so summing rows_led over all columns gives the total row count.
    dataset_window = Window.partitionBy(*RUN_KEY, "kind")
    return column_stats.select(
        *RUN_KEY,
        "kind",
        "column_name",
        row_number().over(dataset_window.orderBy("first_seen")).alias("position"),
        "n_files",
        (F.sum("rows_led").over(dataset_window) - col("rows_with")).alias("gap_rows"),
    )


def header_drift(reports: Reports) -> DataFrame:
    """Return the columns added or removed per site and report kind since the previous run containing that kind."""
    run_columns = (
        reports.routed()
        .manifest.select(*RUN_KEY, "kind", explode("columns").alias("name"))
        .groupBy(*RUN_KEY, "kind")
        .agg(collect_set("name").alias("now"))
    )
    by_date = Window.partitionBy("site_id", "kind").orderBy("run_date")
    paired = run_columns.withColumns(
        {
            "before": lag("now").over(by_date),
            "previous_run": lag("run_date").over(by_date),
        }
    )
    changes = create_map(
        lit("added"),
        array_except("now", "before"),
        lit("removed"),
        array_except("before", "now"),
    )
    return paired.select(
        *RUN_KEY, "kind", "previous_run", explode(changes).alias("change", "names")
    ).select(
        *RUN_KEY,
        "kind",
        explode("names").alias("column_name"),
        "change",
        "previous_run",
    )
