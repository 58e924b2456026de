from __future__ import annotations

from collections import Counter

import pyarrow.parquet as parquet
import pytest
from pyspark.sql.functions import col

from claimloom.llm.sharding import assign_shards, rendezvous_shard, write_shards
from tests.llm.corpus import make_documents_df, has_no_python_udfs, make_edge_case_rows
from tests.support.compare import assert_rows_equal


def assert_contiguous_slots(rows: list) -> None:
    shard_sizes = Counter(row.shard for row in rows)
    assert_rows_equal(
        [(row.shard, row.slot) for row in rows],
        [(shard, slot) for shard in shard_sizes for slot in range(shard_sizes[shard])],
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    shard_sizes = dict(
        spark.range(60_000)
        .groupBy(rendezvous_shard("id", {0: 1, 5: 2, 7: 0, 9: 3}))
        .count()
        .collect()
    )
    assert shard_sizes == pytest.approx({0: 10_000, 5: 20_000, 9: 30_000}, rel=0.03)


@pytest.mark.parametrize(
    ("changed", "shard", "share"),
    [
        (9, 8, 1 / 9),
        (dict.fromkeys(range(1, 8), 1), 0, 1 / 8),
        ({**dict.fromkeys(range(8), 1), 3: 3}, 3, 3 / 10 - 1 / 8),
    ],
)
def test_resharding_moves_records_only_to_or_from_changed_shard(
    spark, changed, shard, share
):
    assignments_df = spark.range(40_000).select(
        rendezvous_shard("id", 8).alias("old"),
        rendezvous_shard("id", changed).alias("new"),
    )
    moves = assignments_df.where("old != new").groupBy("old", "new").count().collect()
    assert all(shard in move[:2] for move in moves)
    assert sum(move[2] for move in moves) == pytest.approx(40_000 * share, rel=0.05)


def test_edge_case_rows_are_preserved_and_get_contiguous_slots(spark):
    docs_df = make_documents_df(
        spark, make_edge_case_rows() + [(5, f"one key, text {i}") for i in range(300)]
    )
    sharded_df = assign_shards(docs_df, 4, order_by=["text"])
    assert has_no_python_udfs(sharded_df)
    assert_rows_equal(sharded_df.drop("shard", "slot"), docs_df.drop("shard", "slot"))
    assert_contiguous_slots(sharded_df.collect())
    assert (
        sharded_df.select("doc_id", "shard").distinct().count()
        == docs_df.select("doc_id").distinct().count()
    )


def test_assignment_is_independent_of_partitioning_and_integer_key_width(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 17)
    int_key_df = session.range(2000).repartition(5).select(col("id").cast("int"))
    assert_rows_equal(
        assign_shards(int_key_df, 3, key="id"),
        assign_shards(spark.range(2000), 3, key="id"),
    )


def test_written_shards_contain_all_rows_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(500), 3, key="id"),
        str(tmp_path / "shards"),
        rows_per_file=50,
    )
    assert_contiguous_slots(spark.read.parquet(str(tmp_path / "shards")).collect())
    slots_per_file = [
        parquet.ParquetFile(path).read()["slot"].to_pylist()
        for path in tmp_path.glob("shards/*/*.parquet")
    ]
    assert sum(map(len, slots_per_file)) == 500
    assert all(
        slots == list(range(slots[0], slots[0] + len(slots))) and slots[0] % 50 == 0
        for slots in slots_per_file
    )


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(make_documents_df(spark, []), 16).collect() == []


@pytest.mark.parametrize("shards", [0, {0: 0}, {0: -1, 1: 2}, {0: float("nan")}])
def test_rejects_invalid_shard_weights(spark, shards):
    with pytest.raises(ValueError):
        rendezvous_shard("id", shards)
