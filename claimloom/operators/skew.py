"""Join and write helpers that handle data skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from claimloom.session import repartition_across_cores

SALT_BUCKETS_PER_PARTITION = 4
ROWS_PER_TASK = 1_000_000


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a ``lookup`` with few rows per key, salting the join keys to spread hot keys across tasks.

    Each key's rows are assigned to salt buckets by a hash of ``spread_by``, and its lookup rows are
    replicated only to non-empty buckets. Small keys therefore need little replication, and the lookup
    can be any size. Spark's built-in skew join handling does not apply when the lookup is an aggregate on
    the same keys, which is the usual case here. ``df`` is scanned twice, so it should be cheap to read.
    """
    n_buckets = SALT_BUCKETS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salted = df.withColumn("_shard", pmod(xxhash64(*spread_by), lit(n_buckets)))
    replicated_lookup = (
        salted.select(*keys, "_shard").distinct().join(lookup, list(keys))
    )
    return salted.join(replicated_lookup, [*keys, "_shard"], how).drop("_shard")


def repartition_for_write(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> DataFrame:
    """Repartition for a write partitioned by ``keys``: small keys get one file, large keys are split across tasks.

    The rebalance hint sizes tasks by bytes alone, so a table whose ``max_rows`` fit in one task would
    write all its files sequentially. Such a table has no large keys and is repartitioned across cores instead.
    """
    return (
        repartition_across_cores(df, *keys)
        if max_rows <= ROWS_PER_TASK
        else df.hint("rebalance", *keys)
    )
