"""Bucket 64-bit fingerprints so that pairs within a small Hamming distance are co-located in one task.

By the pigeonhole principle, if the bits are split into more groups than two fingerprints have differing bits,
the two match on at least one whole group. This is applied to the full corpus, then recursively to buckets
that are oversized because they hold many near-duplicates of one text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, starmap

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    array_sort,
    avg,
    bit_get,
    call_function,
    col,
    explode,
    lit,
    struct,
    transform,
    xxhash64,
)

from claimloom.llm.frames import join_lookup
from claimloom.llm.tiles import BLOCK_ROWS, assign_tiles, find_large_buckets
from claimloom.storage.scratch import materialize

# Use more and longer bucket keys until the expected number of unrelated fingerprints per bucket is at most this.
_FALSE_CANDIDATES_PER_BUCKET = 64
_MAX_TABLES = 256
# Up to this many blocks, tiling a bucket is cheaper than splitting it again.
_OVERSIZED_BUCKET_BLOCKS = 16
# Split a bucket only if the expected fraction of its candidate pairs that remain is below this.
_MAX_REMAINING_PAIR_SHARE = 0.5


def build_fingerprint_tiles(
    nodes: DataFrame, max_distance: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Assign fingerprints to tiles so that every pair within ``max_distance`` shares a tile.

    ``nodes`` must be materialized and hold distinct fingerprints in its ``node`` column.
    """
    masks = (
        np.array(bucket_masks(nodes.count(), max_distance), np.uint64)
        .view(np.int64)
        .tolist()
    )
    entries = _split_buckets(
        nodes.select(
            "node",
            lit(0).alias("bucket"),
            lit(masks).cast("array<long>").alias("masks"),
        )
    )
    return reduce(DataFrame.union, _tiles_by_depth(entries, max_distance, block_rows))


def bucket_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``max_distance`` are equal under at least one.

    The bits are split into ``n_groups`` groups, of which at most ``max_distance`` can contain a differing bit.
    Each mask covers one combination of ``n_groups - max_distance`` groups.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("the distance must be between 0 and 63 bits")
    masks: list[int] = []
    for n_groups in range(max_distance + 1, 65):
        groups = [
            sum(1 << bit for bit in range(offset, 64, n_groups))
            for offset in range(n_groups)
        ]
        candidate_masks = [
            sum(combination)
            for combination in combinations(groups, n_groups - max_distance)
        ]
        if len(candidate_masks) > _MAX_TABLES:
            break
        masks = candidate_masks
        if (
            n_fingerprints >> min(mask.bit_count() for mask in masks)
            <= _FALSE_CANDIDATES_PER_BUCKET
        ):
            break
    return masks


def _tiles_by_depth(
    entries: DataFrame, max_distance: int, block_rows: int
) -> Iterator[DataFrame]:
    """Repeatedly split oversized buckets, yielding the tiles at each depth.

    Each split fixes a fraction of the bits that still vary within a bucket, so the depth stays small.
    """
    while True:
        large_buckets = find_large_buckets(entries, block_rows)
        oversized_buckets = large_buckets.where(
            col("n_blocks") > _OVERSIZED_BUCKET_BLOCKS
        )
        if oversized_buckets.isEmpty():
            yield assign_tiles(entries, large_buckets)
            return
        oversized_entries = join_lookup(
            entries, oversized_buckets, "bucket", spread_by="node", how="inner"
        )
        splits = materialize(
            _plan_bucket_splits(oversized_entries, max_distance), "divisions"
        )
        with_masks = join_lookup(entries, splits, "bucket", spread_by="node")
        yield assign_tiles(
            with_masks.where(col("masks").isNull()).select("node", "bucket"),
            large_buckets,
        )
        entries = materialize(_split_buckets(with_masks), "finer-buckets")


def _split_buckets(entries: DataFrame) -> DataFrame:
    """Assign each ``node`` to one sub-bucket per element of its ``masks``."""
    exploded = entries.withColumn("mask", explode("masks"))
    return exploded.select(
        "node",
        xxhash64("bucket", "mask", col("node").bitwiseAND(col("mask"))).alias("bucket"),
    )


def _plan_bucket_splits(entries: DataFrame, max_distance: int) -> DataFrame:
    """Return ``masks`` for each ``bucket`` worth splitting, one for every pair of ``max_distance + 2`` bit groups.

    Bits are assigned greedily, most evenly distributed first, each to the group with the highest collision probability.
    """
    n_groups = max_distance + 2

    def make_single_bit_group(frequency: Column, position: Column) -> Column:
        return _bit_group(
            frequency**2 + (1 - frequency) ** 2,
            call_function("shiftleft", lit(1).cast("long"), position),
        )

    def assign_bit(groups: Column, bit: Column) -> Column:
        return array_sort(
            array_append(
                F.slice(groups, 1, n_groups - 1),
                _merge_bit_groups(groups[n_groups - 1], bit),
            )
        )

    bit_frequencies = array(
        *(avg(bit_get("node", lit(position))) for position in range(64))
    )
    empty_groups = array_repeat(_bit_group(lit(1.0), lit(0).cast("long")), n_groups)
    bit_groups = aggregate(
        array_sort(transform(bit_frequencies, make_single_bit_group)),
        empty_groups,
        assign_bit,
    )
    masks = array(
        *starmap(
            _merge_bit_groups,
            combinations((col("groups")[i] for i in range(n_groups)), 2),
        )
    )
    splits = (
        entries.groupBy("bucket")
        .agg(bit_groups.alias("groups"))
        .select("bucket", masks.alias("masks"))
    )
    remaining_pair_share = aggregate("masks.agreeing", lit(0.0), lambda acc, x: acc + x)
    return splits.where(remaining_pair_share < _MAX_REMAINING_PAIR_SHARE).withColumn(
        "masks", col("masks.bits")
    )


def _bit_group(collision_prob: Column, bits: Column) -> Column:
    """Build a struct of a bit mask (``bits``) and the expected fraction of pairs that match on it (``agreeing``)."""
    return struct(collision_prob.alias("agreeing"), bits.alias("bits"))


def _merge_bit_groups(one: Column, other: Column) -> Column:
    return _bit_group(
        one["agreeing"] * other["agreeing"], one["bits"].bitwiseOR(other["bits"])
    )
