"""Skew-resistant pairwise comparison of the rows within each bucket of an index.

A bucket too large for one task is hash-partitioned into blocks, and each pair of blocks forms a *tile*
that can be processed independently. Every pair of rows in the bucket belongs to exactly one tile. Pairs
exist only as bounded index arrays within a task and are never materialized as DataFrame rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from claimloom.llm.batches import indices_within_groups, split_ranges_by_size
from claimloom.llm.frames import join_lookup
from claimloom.storage.scratch import materialize

BLOCK_ROWS = 512
PAIRS_PER_BATCH = 1 << 17
# A tile is keyed by a bucket and two of its blocks. ``side`` is 1 for rows from the higher of two distinct blocks.
TILE_KEY = ("bucket", "low_block", "high_block")
TILE_SCHEMA = "bucket long, low_block int, high_block int, side byte"


def find_large_buckets(
    entries_df: DataFrame, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return a materialized table of each ``bucket`` with more than ``block_rows`` rows and its ``n_blocks``."""
    sizes_df = entries_df.groupBy("bucket").count().where(col("count") > block_rows)
    return materialize(
        sizes_df.select("bucket", ceil(col("count") / block_rows).alias("n_blocks")),
        "large-buckets",
    )


def assign_tiles(entries_df: DataFrame, large_buckets_df: DataFrame) -> DataFrame:
    """Assign rows to tiles by ``bucket`` and ``node``. Only rows in large buckets are replicated across tiles."""
    n_blocks = coalesce("n_blocks", lit(1)).cast("int")
    replicated_df = join_lookup(
        entries_df, large_buckets_df, "bucket", spread_by="node"
    ).select(
        *entries_df.columns,
        pmod(xxhash64("node"), n_blocks).cast("int").alias("own"),
        explode(sequence(lit(0), n_blocks - 1)).alias("other"),
    )
    return replicated_df.select(
        *entries_df.columns,
        least("own", "other").alias("low_block"),
        greatest("own", "other").alias("high_block"),
        (col("own") > col("other")).cast("byte").alias("side"),
    )


def map_tiles(
    tiled_df: DataFrame,
    compare: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` with ``mapInArrow`` to batches of complete tiles, as required by ``iter_tile_pairs``."""
    # Fix the partition count: Spark would otherwise size partitions by bytes, a poor proxy for the number of pairs.
    n_partitions = int(tiled_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = tiled_df.repartition(n_partitions, *TILE_KEY).sortWithinPartitions(
        *TILE_KEY, "side"
    )
    return sorted_df.mapInArrow(
        lambda batches: compare(_rebatch_by_tile(batches)), schema
    )


def iter_tile_pairs(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the left and right row indices of all pairs in the batch's tiles, in chunks of bounded size."""
    tile_starts = _find_tile_starts(batch)
    tile_sizes = np.diff(tile_starts, append=len(batch))
    side = batch["side"].to_numpy().astype(np.int64)
    tile_ends = np.repeat(tile_starts + tile_sizes, tile_sizes)
    high_block_starts = tile_ends - np.repeat(
        np.add.reduceat(side, tile_starts), tile_sizes
    )
    is_diagonal = batch["low_block"].to_numpy() == batch["high_block"].to_numpy()
    right_starts = np.select(
        [is_diagonal, side == 0],
        [np.arange(len(batch)) + 1, high_block_starts],
        tile_ends,
    )
    pair_counts = tile_ends - right_starts
    for start, end in split_ranges_by_size(pair_counts, PAIRS_PER_BATCH):
        left = np.repeat(np.arange(start, end), pair_counts[start:end])
        yield left, right_starts[left] + indices_within_groups(pair_counts[start:end])


def _find_tile_starts(batch: pa.RecordBatch) -> np.ndarray:
    key_changed = np.any(
        [np.diff(batch[name].to_numpy()) != 0 for name in TILE_KEY], axis=0
    )
    return np.append(0, np.flatnonzero(key_changed) + 1)


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_tile_start = int(_find_tile_starts(combined)[-1])
        pending = [combined[last_tile_start:]]
        if last_tile_start:
            yield combined[:last_tile_start]
    yield from pending
