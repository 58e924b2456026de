from __future__ import annotations

import pytest
from pyspark.sql.functions import raise_error

from claimloom.sinks import publish
from claimloom.sinks.formats import write_dataset, write_parquet
from claimloom.sinks.publish import Dataset, publish_dataset, publish_datasets
from claimloom.sinks.retry import RetryPolicy
from claimloom.sinks.verify import VerificationError, validate_parquet, verify_published
from claimloom.storage.hadoop import HadoopFiles
from tests.support.compare import assert_rows_equal
from tests.support.landing import NO_WAIT_RETRY_POLICY, snapshot_files, table

SCHEMA = "site_id bigint, a string, b string"


def inject_row_count_mismatch(monkeypatch, n_times: int) -> None:
    """Patch ``write_dataset`` so that the next ``n_times`` writes read back with one row missing."""
    remaining = iter(range(n_times))

    def write_with_missing_row(*args, **options):
        written_df = write_dataset(*args, **options)
        return written_df if next(remaining, None) is None else written_df.offset(1)

    monkeypatch.setattr(publish, "write_dataset", write_with_missing_row)


def test_publish_raises_if_target_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        publish_dataset(spark.range(1), str(tmp_path / "absent"), "out", "parquet")
    assert not (tmp_path / "absent").exists()


def test_overwrite_backs_up_previous_dataset(spark, tmp_path):
    publish_dataset(spark.range(3), str(tmp_path), "folder/out", "parquet")
    assert (
        publish_dataset(spark.range(2), str(tmp_path), "folder/out", "parquet").count()
        == 2
    )
    [backup_path] = tmp_path.glob("_replaced/*/folder/out")
    assert spark.read.parquet(str(backup_path)).count() == 3
    assert not list(tmp_path.glob("_staging*"))


def test_unchanged_data_is_republished_only_if_output_is_corrupt(spark, tmp_path):
    publish_dataset(spark.range(6), str(tmp_path), "out", "parquet")
    before = snapshot_files(tmp_path)
    publish_dataset(spark.range(6).repartition(2), str(tmp_path), "out", "parquet")
    assert snapshot_files(tmp_path) == before
    # Simulate a corrupt part file.
    next(tmp_path.glob("out/part-*")).write_bytes(b"deliberately damaged")
    assert publish_dataset(spark.range(6), str(tmp_path), "out", "parquet").count() == 6


def test_failed_verification_retries_with_backoff(spark, tmp_path, monkeypatch):
    delays = []
    inject_row_count_mismatch(monkeypatch, n_times=2)
    assert (
        publish_dataset(
            spark.range(4),
            str(tmp_path),
            "out",
            "csv",
            RetryPolicy(sleep=delays.append),
        ).count()
        == 4
    )
    assert delays == [5, 10]


def test_exhausted_retries_raise_and_preserve_previous_dataset(
    spark, tmp_path, monkeypatch
):
    publish_dataset(spark.range(2), str(tmp_path), "out", "parquet")
    before = snapshot_files(tmp_path)
    inject_row_count_mismatch(monkeypatch, n_times=3)
    with pytest.raises(VerificationError):
        publish_dataset(
            spark.range(4), str(tmp_path), "out", "parquet", NO_WAIT_RETRY_POLICY
        )
    assert snapshot_files(tmp_path) == before


def test_nothing_is_published_if_any_write_fails(spark, tmp_path):
    failing_df = spark.range(1).select(raise_error("no disk").cast("int").alias("id"))
    datasets = [
        Dataset(spark.range(1), "good", "parquet"),
        Dataset(failing_df, "bad", "parquet"),
    ]
    with pytest.raises(Exception, match="no disk"):
        publish_datasets(spark, datasets, str(tmp_path), RetryPolicy(attempts=1))
    assert not (tmp_path / "good").exists()


def test_failed_second_swap_rolls_back_all_datasets(spark, tmp_path, monkeypatch):
    def publish_all(n_rows: int) -> None:
        publish_datasets(
            spark,
            [Dataset(spark.range(n_rows), name, "parquet") for name in "abc"],
            str(tmp_path),
            NO_WAIT_RETRY_POLICY,
        )

    def fail_move_to_b(files, source, destination, original_move=HadoopFiles.move):
        if "_staging" in source and destination.endswith("/b"):
            raise OSError("storage is down")
        original_move(files, source, destination)

    publish_all(1)
    before = [snapshot_files(tmp_path / name) for name in "abc"]
    monkeypatch.setattr(HadoopFiles, "move", fail_move_to_b)
    with pytest.raises(OSError, match="storage is down"):
        publish_all(2)
    assert [snapshot_files(tmp_path / name) for name in "abc"] == before


def test_verification_detects_missing_extra_and_modified_rows(spark):
    cases = {
        1: ([("a", "b"), ("c", None)], [("c", None), ("a", "b")]),
        2: ([("a", None)], [(None, "a")]),
        3: ([("", "a")], [(None, "a")]),
        4: ([("ab", "c")], [("a", "bc")]),
        5: ([("a", "a")] * 2, [("b", "b")] * 2),
        6: ([("a", "b")], []),
        7: ([], [("a", "b")]),
    }
    source_df = table(
        spark,
        [
            (site, *row)
            for site, (source_rows, _) in cases.items()
            for row in source_rows
        ],
        SCHEMA,
    )
    target_df = table(
        spark,
        [
            (site, *row)
            for site, (_, target_rows) in cases.items()
            for row in target_rows
        ],
        SCHEMA,
    )
    expected = [
        (site, len(source_rows), len(target_rows), site == 1)
        for site, (source_rows, target_rows) in cases.items()
    ]
    assert_rows_equal(verify_published(source_df, target_df, ["site_id"]), expected)


def test_validation_scans_every_column_and_raises_on_corruption(spark, tmp_path):
    write_parquet(
        table(spark, [(1, "x", None), (2, "y", None)], SCHEMA).coalesce(1),
        str(tmp_path),
    )
    column_stats_df = validate_parquet(spark, str(tmp_path), skip=["site_id"])
    assert_rows_equal(
        column_stats_df, [("a", 1, "string", 2, 2), ("b", 2, "string", 2, 0)]
    )

    # Corrupt the data pages but leave the footer intact, since a row count only needs the footer.
    content = next(tmp_path.glob("part-*")).read_bytes()
    (tmp_path / "damaged.parquet").write_bytes(
        content[:4] + b"\xff" * 60 + content[64:]
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        validate_parquet(spark, str(tmp_path))
