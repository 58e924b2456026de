"""Tests that a Python task's peak memory does not grow with its input size. All data is synthetic."""

from __future__ import annotations

import tracemalloc
from collections.abc import Callable

import pyarrow as pa
import pytest
from pyarrow import parquet
from pyspark.sql import functions as F

from claimloom.config import DEFAULT_KINDS
from claimloom.sinks import owned
from claimloom.sinks.files import restore_archive
from claimloom.sinks.owned import write_parts
from claimloom.sources.reports import inspect_reports
from claimloom.storage.parts import upload_part, write_part
from claimloom.storage.tasks import TaskFiles
from tests.support.landing import JAN_2, make_archive, claims_file

MEGABYTE = 1 << 20
N_FILES, ROWS_PER_FILE = 240, 100


@pytest.fixture(scope="module")
def archive(spark):
    content = claims_file(
        "claim_id,note", *(f"{row},{'x' * 1000}" for row in range(ROWS_PER_FILE))
    )
    return make_archive(spark, {f"1/01022026/{i}.csv": content for i in range(N_FILES)})


def measure_max_batch_bytes(spark, action: Callable[[], object]) -> int:
    """Reset the Arrow batch limit to Spark's default, run ``action`` and return the largest input batch size in bytes."""
    dataframe_class = type(spark.range(0))
    map_in_arrow = dataframe_class.mapInArrow

    class MaxAccumulatorParam:
        zero, addInPlace = staticmethod(int), staticmethod(max)

    max_batch_bytes = spark.sparkContext.accumulator(0, MaxAccumulatorParam())

    def record_batch_size(batch):
        max_batch_bytes.add(batch.nbytes)
        return batch

    def instrumented_map_in_arrow(df, func, schema):
        return map_in_arrow(
            df, lambda batches: func(map(record_batch_size, batches)), schema
        )

    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(dataframe_class, "mapInArrow", instrumented_map_in_arrow)
        action()
    return max_batch_bytes.value


def test_restore_archive_uses_bounded_batches(spark, archive, tmp_path):
    assert (
        0
        < measure_max_batch_bytes(
            spark, lambda: restore_archive(archive, str(tmp_path))
        )
        < 3 * MEGABYTE
    )
    assert len(list(tmp_path.glob("1/01022026/*.csv"))) == N_FILES


def test_write_parts_uses_bounded_batches(spark, archive):
    reports = inspect_reports(archive).stored()

    def write() -> None:
        parts_df = write_parts(reports, ["site_id"], [], DEFAULT_KINDS)
        assert parts_df.agg(F.sum("n_rows")).first()[0] == N_FILES * ROWS_PER_FILE

    assert 0 < measure_max_batch_bytes(spark, write) < 3 * MEGABYTE


def test_materializing_archived_files_uses_bounded_batches(spark, archive):
    assert (
        0
        < measure_max_batch_bytes(spark, lambda: inspect_reports(archive).stored())
        < 3 * MEGABYTE
    )


def test_parts_are_written_in_row_groups_up_to_target_size(archive, monkeypatch):
    monkeypatch.setattr(owned, "PART_BYTES", 6 * MEGABYTE)
    parts = write_parts(
        inspect_reports(archive).stored(), ["site_id"], [], DEFAULT_KINDS
    ).collect()
    parquet_files = [
        parquet.ParquetFile(part.part.removeprefix("file:")) for part in parts
    ]
    row_groups = [
        file.read_row_group(i)
        for file in parquet_files
        for i in range(file.num_row_groups)
    ]
    assert (
        5 * MEGABYTE < max(file.read().nbytes for file in parquet_files) < 7 * MEGABYTE
    )
    assert max(row_group.nbytes for row_group in row_groups) < 3 * MEGABYTE
    assert [(part.n_rows, part.newest_run) for part in parts] == [
        (file.metadata.num_rows, JAN_2) for file in parquet_files
    ]
    claim_ids = pa.concat_tables(row_groups)["claim_id"].to_pylist()
    assert sorted(map(int, claim_ids)) == sorted([*range(ROWS_PER_FILE)] * N_FILES)


def test_part_upload_and_comparison_use_bounded_memory(tmp_path):
    files, root = TaskFiles(), f"file:{tmp_path}"
    part = write_part(
        files, pa.table({"note": ["x" * 1000] * 20_000}), root, "label", "csv"
    )
    assert not upload_part(files, part, f"{root}/live", f"{root}/absent")
    tracemalloc.start()
    try:
        assert upload_part(files, part, f"{root}/staged", f"{root}/live")
        assert tracemalloc.get_traced_memory()[1] < 6 * MEGABYTE
    finally:
        tracemalloc.stop()
