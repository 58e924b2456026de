"""Assign records to weighted shards, minimizing data movement when the shards change."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    col,
    expr,
    floor,
    lit,
    log,
    struct,
    transform,
    xxhash64,
)

from claimloom.llm.frames import wrap_rows, unwrap_rows, uniform, with_rank

type Shards = int | Mapping[int, float]


def rendezvous_shard(key: Column | str, shards: Shards, seed: int = 0) -> Column:
    """Map a key to a shard by rendezvous hashing. ``shards`` is a count or a mapping of shard number to weight.

    Each shard gets an exponentially distributed score from the hash of the shard and key, with its weight as
    the rate, and the lowest score is selected. Shard sizes are therefore proportional to weight, and adding,
    removing or reweighting a shard only moves records into or out of that shard. Null is a valid key.
    """
    weights = dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else shards
    if not all(0 <= weight < math.inf for weight in weights.values()) or not any(
        weights.values()
    ):
        raise ValueError("shard weights must be finite, not negative, and not all zero")
    entries = (
        f"({int(shard)} AS shard, {float(weight)}D AS weight)"
        for shard, weight in weights.items()
        if weight
    )
    key = col(key) if isinstance(key, str) else key

    def score_shard(entry: Column) -> Column:
        # Hash the key as a string so its shard is stable when the column is widened from int to long.
        score = (
            -log(uniform(xxhash64(lit(seed), entry["shard"], key.cast("string"))))
            / entry["weight"]
        )
        return struct(score.alias("time"), entry["shard"].alias("shard"))

    return array_min(transform(expr(f"array({', '.join(entries)})"), score_shard))[
        "shard"
    ]


def assign_shards(
    df: DataFrame,
    shards: Shards,
    *,
    key: str = "doc_id",
    order_by: Sequence[str] = (),
    seed: int = 0,
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's consecutive zero-based position in the shard's shuffled order.

    Existing columns with these names are overwritten. Rows with the same key get the same shard but distinct
    slots. For skewed keys, set ``order_by`` to columns that distinguish their rows, which spreads them
    across the shard and across tasks. Only the key and ``order_by`` columns are read twice.
    """
    sort_key = xxhash64(lit("slot"), lit(seed), col(key).cast("string"), *order_by)
    sharded_df = wrap_rows(
        df,
        shard=rendezvous_shard(key, shards, seed),
        order=sort_key,
        tie=struct(key, *order_by),
    )
    return unwrap_rows(
        with_rank(sharded_df, "shard", "order", "slot", "tie"), "shard", "slot"
    )


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write the output of ``assign_shards`` to a new directory, partitioned by ``shard`` and sorted by ``slot``.

    Each range of ``rows_per_file`` slots can be written by a different task, so shards can be of any size.
    """
    file_index = floor(col("slot") / rows_per_file)
    sorted_df = sharded_df.repartition("shard", file_index).sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)
