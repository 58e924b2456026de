from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from claimloom.operators.skew import salted_join
from tests.support.compare import assert_rows_equal


def make_skewed_df(spark, n_rows):
    """Build a DataFrame in which half of the rows have join key 0 and some have a null key."""
    id_col = col("id")
    return spark.range(n_rows).withColumn(
        "key", when(id_col % 2 == 0, 0).when(id_col % 7 != 0, id_col % 1000)
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_regular_join(spark, how):
    skewed_df = make_skewed_df(spark, 500)
    lookup_df = spark.range(0, 2000, 3).selectExpr("id AS key", "id * 2 AS value")
    assert_rows_equal(
        salted_join(skewed_df, lookup_df, ["key"], ["id"], how),
        skewed_df.join(lookup_df, "key", how),
    )


def test_salted_join_distributes_hot_key_across_partitions(spark):
    session = spark.newSession()
    settings = {
        "shuffle.partitions": 16,
        "autoBroadcastJoinThreshold": -1,
        "adaptive.enabled": False,
    }
    for name, value in settings.items():
        session.conf.set(f"spark.sql.{name}", value)
    skewed_df = make_skewed_df(session, 16_000)
    joined_df = salted_join(
        skewed_df, skewed_df.groupBy("key").agg(F.max("id")), ["key"], ["id"]
    )
    assert (
        max(
            count
            for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < 2000
    )
