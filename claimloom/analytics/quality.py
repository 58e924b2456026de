"""Data profiling and cleaning metrics for the exports.

Each query reduces a block of records to counts or distinct values before shuffling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    call_function,
    col,
    count,
    count_if,
    explode,
    flatten,
    get,
    inline,
    inline_outer,
    isnotnull,
    length,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from claimloom.functions.columns import evaluate_once, string_array, unnest
from claimloom.functions.records import count_where
from claimloom.functions.text import is_null_token, strip
from claimloom.operators.clean import (
    clean_report_blocks,
    dedup_within_file,
    nullify_missing_cells,
)
from claimloom.operators.union import Layout, explode_columns
from claimloom.sources.naming import get_file_key_columns
from claimloom.sources.reports import Reports

# At this size, the frequent-items sketch has a count error below 0.2% of a column's cells.
MAX_TRACKED_ITEMS = 1500
# Spark plans thousands of aggregates very slowly, so wider datasets are unpivoted first. The result is the same.
AGGREGATED_COLUMNS = 200


def cleaning_ledger(reports: Reports) -> DataFrame:
    """Count input records, short records, nulled cells, duplicates, output rows and trimmed cells per routed file."""
    records = col("records")
    input_metrics = {
        "n_records": size(records),
        "n_short": count_where(records, lambda record: size(record) < size("columns")),
        "n_nulled": count_where(flatten(records), is_null_token),
    }
    deduped = dedup_within_file(
        nullify_missing_cells(reports.routed().blocks().withColumns(input_metrics)),
        reports.any_split,
    )
    return deduped.groupBy(*get_file_key_columns(deduped), "kind").agg(
        *(F.sum(name).alias(name) for name in input_metrics),
        F.sum(col("n_records") - size(records)).alias("n_dropped"),
        F.sum(size(records)).alias("n_rows"),
        F.sum(count_where(flatten(records), lambda cell: strip(cell) != cell)).alias(
            "n_trimmed"
        ),
    )


def count_null_tokens(reports: Reports) -> DataFrame:
    """Count nulled cells, and whitespace-padded cells that remain text, per kind, column and null token."""
    tokens = F.filter("cells", lambda cell: is_null_token(strip(cell))).alias("cells")
    matches = unnest(
        explode_columns(reports.routed().blocks()).select(
            "kind", "column_name", tokens
        ),
        "cells",
        "cell",
    )
    is_exact_match = is_null_token(col("cell"))
    return matches.groupBy(
        "kind", "column_name", strip(col("cell")).alias("token")
    ).agg(
        count_if(is_exact_match).alias("n_nulled"),
        count_if(~is_exact_match).alias("n_survived"),
    )


def column_profile(reports: Reports) -> DataFrame:
    """Profile cleaned rows per kind and column: null, empty and distinct counts, value range and maximum length."""
    cells, value = col("cells"), col("value")
    per_block = evaluate_once(
        explode_columns(clean_report_blocks(reports.routed())).select(
            "kind", "column_name", "position", cells
        ),
        n_rows=when(col("position") == 1, size(cells)).otherwise(0),
        n_present=count_where(cells, isnotnull),
        n_empty=count_where(cells, lambda cell: cell == ""),
        cells=array_distinct(F.filter(cells, lambda cell: cell != "")),
    )
    # Attach each block's counts to a null sentinel value so that values and counts share one shuffle.
    count_cols = ("n_rows", "n_present", "n_empty")
    per_value = (
        per_block.withColumn(
            "value", explode(array_append(cells, lit(None).cast("string")))
        )
        .groupBy("kind", "column_name", value)
        .agg(
            *(F.sum(when(value.isNull(), col(name))).alias(name) for name in count_cols)
        )
    )
    per_column = per_value.groupBy("kind", "column_name").agg(
        *(F.sum(name).alias(name) for name in count_cols),
        count(value).alias("n_distinct"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.max(length(value)).alias("max_length"),
    )
    return per_column.withColumn(
        "n_rows", F.sum("n_rows").over(Window.partitionBy("kind"))
    ).select(
        "kind",
        "column_name",
        "n_rows",
        (col("n_rows") - col("n_present")).alias("n_null"),
        "n_empty",
        "n_distinct",
        "min_value",
        "max_value",
        "max_length",
    )


def approx_frequent_values(reports: Reports, min_share: float = 0.015) -> DataFrame:
    """Return values that account for approximately ``min_share`` or more of a column's non-null cells.

    A single pass builds a mergeable sketch per column, so only sketches are shuffled. At the default
    threshold, all values with a frequency of at least 2% are returned, and none below 1%.
    """
    columns = explode_columns(clean_report_blocks(reports.routed())).select(
        "kind", "column_name", "cells"
    )
    top_k = lit(min(int(1 / min_share) + 1, MAX_TRACKED_ITEMS))
    top_items = (
        unnest(columns, "cells", "cell")
        .groupBy("kind", "column_name")
        .agg(
            count("*").alias("n_values"),
            call_function(
                "approx_top_k", col("cell"), top_k, lit(MAX_TRACKED_ITEMS)
            ).alias("top"),
        )
    )
    values = top_items.select(
        "kind",
        "column_name",
        inline("top").alias("cell_value", "approx_count"),
        "n_values",
    )
    return values.where(col("approx_count") >= col("n_values") * min_share)


def column_fill_stats(dataset: DataFrame) -> DataFrame:
    """Count rows, non-empty cells and characters per dataset key and report column, omitting empty columns."""
    layout = Layout.of(dataset.schema)
    totals = (
        _fill_stats_by_column
        if len(layout.names) <= AGGREGATED_COLUMNS
        else _fill_stats_by_cell
    )(dataset, layout)
    column_name = get(string_array(layout.names), col("position")).alias("column_name")
    return totals.select(*layout.keys, column_name, "n_rows", "n_filled", "n_chars")


def _fill_stats_by_column(dataset: DataFrame, layout: Layout) -> DataFrame:
    totals = (
        struct(count_if(cell != ""), F.sum(length(cell)))
        for cell in map(layout.column, layout.names)
    )
    per_column = array(*totals).cast("array<struct<n_filled: bigint, n_chars: bigint>>")
    counts = dataset.groupBy(*layout.keys).agg(
        count("*").alias("n_rows"), per_column.alias("totals")
    )
    column_stats = counts.select(
        *layout.keys, "n_rows", posexplode("totals").alias("position", "total")
    )
    return column_stats.select("*", "total.*").where(col("n_filled") > 0)


def _fill_stats_by_cell(dataset: DataFrame, layout: Layout) -> DataFrame:
    """Compute fill statistics by unpivoting only non-empty cells. Position -1 is a sentinel used to count rows."""
    cells = array(lit("row"), *map(layout.column, layout.names))
    indexed_lengths = transform(
        cells, lambda cell, i: when(cell != "", struct(i - 1, length(cell)))
    )
    counts = (
        dataset.select(
            *layout.keys,
            inline_outer(array_compact(indexed_lengths)).alias("position", "length"),
        )
        .groupBy(*layout.keys, "position")
        .agg(count("*").alias("n_filled"), F.sum("length").alias("n_chars"))
    )
    n_rows = F.max("n_filled").over(Window.partitionBy(*layout.keys))
    return counts.withColumn("n_rows", n_rows).where(col("position") >= 0)
