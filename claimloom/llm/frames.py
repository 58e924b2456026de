"""DataFrame helpers shared by the corpus operators, implemented with built-in Spark functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from claimloom.operators.skew import salted_join
from claimloom.session import estimated_bytes, repartition_across_cores, get_parallelism
from claimloom.storage.scratch import materialize

# Maximum row count for broadcasting a narrow table. With a few numeric columns, this is tens of megabytes.
BROADCAST_ROWS = 500_000

_FRACTION_BITS = 52
_MIN_SPLIT_BYTES = 4 << 20
_SLICES_PER_PARTITION = 4


def sanitize_text(column: str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def uniform(hash_col: Column) -> Column:
    """Map a 64-bit hash to a uniform value in the open interval (0, 1)."""
    return (shiftrightunsigned(hash_col, 64 - _FRACTION_BITS) + 0.5) / float(
        1 << _FRACTION_BITS
    )


def wrap_rows(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct so that ``extra_columns`` can be added without name collisions."""
    return df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in extra_columns.items()),
    )


def unwrap_rows(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``extra_columns``, which replace any fields of the same name."""
    original_columns = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_columns
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in original_columns), *extra_columns
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table if it has at most ``BROADCAST_ROWS`` rows."""
    return broadcast(df) if df.count() <= BROADCAST_ROWS else df


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, spread_by: str, how: str = "left"
) -> DataFrame:
    """Join a narrow, materialized lookup table with unique keys: broadcast if small, else salted by ``spread_by``."""
    if lookup_df.count() <= BROADCAST_ROWS:
        return df.join(broadcast(lookup_df), key, how)
    return salted_join(df, lookup_df, [key], [spread_by], how)


def repartition_if_small(docs: DataFrame) -> DataFrame:
    """Repartition a table that is so small that Spark would read it in fewer tasks than there are cores."""
    return (
        repartition_across_cores(docs)
        if estimated_bytes(docs) < get_parallelism(docs.sparkSession) * _MIN_SPLIT_BYTES
        else docs
    )


def hash_sample(df: DataFrame, n_rows: int, *keys: Column | str) -> DataFrame:
    """Sample at most ``n_rows`` rows of a materialized table by hashing their unique ``keys``.

    The sample is deterministic across runs and partitionings. The table is first filtered to about twice
    ``n_rows``, so the input to the final task does not grow with the table size.
    """
    sort_key = uniform(xxhash64(*keys))
    fraction = (2 * n_rows + 100) / max(df.count(), 1)
    return df.where(sort_key < fraction).orderBy(sort_key).limit(n_rows)


def with_rank(
    df: DataFrame, group: str, order_hash: str, rank: str, *tie_breakers: Column | str
) -> DataFrame:
    """Add a ``rank`` column with consecutive zero-based row numbers per group, ordered by a 64-bit hash.

    No group has to fit in a single task: the hash range is split into slices, and rows are numbered within
    their slice and offset by the total size of the preceding slices. ``df`` is scanned twice.
    """
    n_slices = _SLICES_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sliced = df.withColumn("_slice", shiftright(order_hash, 64 - n_slices.bit_length()))
    slice_sizes = sliced.groupBy(group, "_slice").count()
    offset = F.sum("count").over(Window.partitionBy(group).orderBy("_slice")) - col(
        "count"
    )
    slice_offsets = slice_sizes.select(group, "_slice", offset.alias("_start"))
    rank_in_slice = row_number().over(
        Window.partitionBy(group, "_slice").orderBy(order_hash, *tie_breakers)
    )
    ranked = sliced.withColumn(rank, rank_in_slice).join(
        slice_offsets, [group, "_slice"]
    )
    return ranked.withColumn(rank, col("_start") + col(rank) - 1).drop(
        "_slice", "_start"
    )


def content_hash(text: str) -> Column:
    """Hash the text to distinguish rows that share an ID when a report is joined back to its source rows."""
    return xxhash64(sanitize_text(text)).alias("content_hash")


def filter_kept_documents(
    docs: DataFrame, report: DataFrame, key: str, text: str
) -> DataFrame:
    """Return the rows of ``docs`` that ``report`` marks as kept, deduplicated by key and text.

    ``report`` must have ``key``, ``content_hash`` and ``kept`` columns. Only its dropped rows and those with
    a repeated key and text are joined against ``docs``.
    """
    decisions = report.groupBy(
        col(key).alias("listed_id"), col("content_hash").alias("listed_hash")
    ).agg(bool_and("kept").alias("kept"), count("*").alias("n_rows"))
    dropped_or_repeated = materialize(
        decisions.where(~col("kept") | (col("n_rows") > 1)).drop("n_rows"), "exceptions"
    )
    rows = wrap_rows(docs, id=col(key), hash=content_hash(text))
    join_condition = col("id").eqNullSafe(col("listed_id")) & (
        col("hash") == col("listed_hash")
    )
    kept_rows = rows.join(
        broadcast_if_small(dropped_or_repeated), join_condition, "left_anti"
    )
    repeated = dropped_or_repeated.where("kept")
    if not repeated.isEmpty():
        deduplicated = rows.join(
            broadcast_if_small(repeated), join_condition, "left_semi"
        ).dropDuplicates(["id", "hash"])
        kept_rows = kept_rows.unionByName(deduplicated)
    return unwrap_rows(kept_rows)
