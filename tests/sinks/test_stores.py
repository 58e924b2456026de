"""Tests for daily snapshots and incrementally written, versioned tables."""

from __future__ import annotations

import pytest
from pyspark.sql.types import StructType

from claimloom.sinks.formats import write_parquet
from claimloom.sinks.snapshots import scan_run, write_run_snapshot
from claimloom.sinks.steps import (
    GroupedTable,
    AppendOnlyTable,
    KeyedTable,
    VersionedTable,
)
from tests.support.compare import assert_rows_equal
from tests.support.landing import JAN_1, JAN_2, JAN_3, snapshot_files, table


def test_snapshot_overwrites_one_partition_and_keeps_per_partition_schema(
    spark, tmp_path
):
    store_path = str(tmp_path)
    write_run_snapshot(
        table(spark, [("a", JAN_1), ("b", JAN_2)], "x string, run_date date"),
        store_path,
    )
    first_partition_files = snapshot_files(tmp_path / "run_date=2026-01-01")
    rerun_df = table(spark, [("c", "d", JAN_2)], "x string, y string, run_date date")

    assert_rows_equal(write_run_snapshot(rerun_df, store_path), rerun_df)
    assert snapshot_files(tmp_path / "run_date=2026-01-01") == first_partition_files
    assert_rows_equal(scan_run(spark, store_path, "01012026"), [("a", JAN_1)])
    assert_rows_equal(scan_run(spark, store_path, JAN_2), rerun_df)
    with pytest.raises(FileNotFoundError):
        scan_run(spark, store_path, JAN_3)


def test_partition_can_be_overwritten_with_empty_dataframe(spark, tmp_path):
    df = table(spark, [("a", JAN_1)], "x string, run_date date")
    write_run_snapshot(df, str(tmp_path))
    write_run_snapshot(df.limit(0), str(tmp_path), JAN_1)
    assert scan_run(spark, str(tmp_path), JAN_1).isEmpty()


def test_uncommitted_step_is_ignored_and_overwritten(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path))
    assert versioned_table.read("id bigint").isEmpty()
    versioned_table.append(spark.range(1), "first")
    write_parquet(spark.range(50), str(tmp_path / "step=1"))
    assert_rows_equal(versioned_table.read_with_step("id bigint"), [(0, 0)])

    versioned_table.append(spark.range(7, 8), "second")
    assert versioned_table.finished() == {0: "first", 1: "second"}
    assert_rows_equal(versioned_table.read_with_step("id bigint"), [(0, 0), (7, 1)])


def test_upserts_match_dict_semantics_and_are_idempotent(spark, tmp_path):
    schema, expected = "key int, value string", {}
    keyed_table = KeyedTable(
        VersionedTable(spark, str(tmp_path)), schema, ["key"], full_every=2
    )
    for step, changes in enumerate(
        [{1: "a", None: "b"}, {1: None, 2: "c"}, {None: "d"}, {}, {2: "e"}]
    ):
        for _ in range(2):
            keyed_table.upsert(step, table(spark, list(changes.items()), schema))
        assert_rows_equal(keyed_table.read(before=step), expected.items())
        expected |= changes
        assert_rows_equal(keyed_table.read(), expected.items())
    assert keyed_table.steps.finished() == {2: "full", 3: "changes", 4: "full"}
    assert len(list(tmp_path.glob("_replaced/step=*"))) == 2


def test_upsert_replaces_all_rows_in_group(spark, tmp_path):
    schema, expected = "id int, key int", {}
    grouped_table = GroupedTable(
        VersionedTable(spark, str(tmp_path), ("key",)),
        StructType.fromDDL(schema),
        ["key"],
        row_id="id",
    )
    for step, changes in enumerate(
        [{1: [1, 2], 2: [3]}, {1: [4]}, {2: [5, 6], 3: [7]}, {}]
    ):
        grouped_table.upsert(
            step,
            table(
                spark,
                [(row_id, key) for key in changes for row_id in changes[key]],
                schema,
            ),
        )
        expected |= changes
        assert_rows_equal(
            grouped_table.read(),
            [(row_id, key) for key in expected for row_id in expected[key]],
        )
    assert {
        path.split("/")[-3]
        for path in grouped_table.read().inputFiles()
        if "_index" not in path
    } == {"step=1", "step=2"}


def test_append_only_table_compacts_steps_and_deduplicates_replayed_batches(
    spark, tmp_path
):
    append_table = AppendOnlyTable(
        VersionedTable(spark, str(tmp_path)), "id bigint", fan_in=3
    )
    for batch_id in range(11):
        if batch_id % 3 == 0:
            append_table.add(batch_id, spark.range(-1, 0))
        append_table.add(batch_id, spark.range(batch_id, batch_id + 1))
    assert_rows_equal(append_table.read(), spark.range(11))
    assert_rows_equal(spark.read.parquet(str(tmp_path)).drop("step"), spark.range(11))
    assert len(append_table.steps.finished()) == 2
