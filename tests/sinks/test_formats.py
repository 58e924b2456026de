from __future__ import annotations

import csv
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import strategies as st

from claimloom.operators import skew
from claimloom.sinks.files import publish_single_csv
from claimloom.sinks.formats import write_dataset
from tests.support.compare import assert_rows_equal
from tests.support.examples import examples
from tests.support.landing import snapshot_files, table

# Synthetic cell values built from characters that CSV readers and writers often mishandle.
CELL_VALUES = examples(st.text("a ,\"\\\r\n\t#\x00\x1a\ufeffé👍'", max_size=6), 1500)


def read_csv_rows(directory):
    """Yield the data rows of all part files, parsed independently of Spark with Python's csv module."""
    for path in directory.glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            yield from list(csv.reader(file))[1:]


def test_csv_round_trips_special_characters(spark, tmp_path):
    rows = [(row_id, cell, cell) for row_id, cell in enumerate(CELL_VALUES)]
    written_df = write_dataset(
        table(spark, rows, "id int, a string, b string"), str(tmp_path), "csv"
    )
    assert_rows_equal(
        written_df, [(row_id, a or None, b or None) for row_id, a, b in rows]
    )
    assert_rows_equal(
        read_csv_rows(tmp_path), [(str(row_id), a, b) for row_id, a, b in rows]
    )


def test_single_column_csv_preserves_blank_rows(spark, tmp_path):
    written_df = write_dataset(
        table(spark, [(None,), ("",), (" ",), ("x",)], "a string"), str(tmp_path), "csv"
    )
    assert_rows_equal(written_df, [(None,), (None,), (" ",), ("x",)])


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_write_overwrites_existing_data_and_preserves_types(
    spark, tmp_path, file_format
):
    schema = "day date, at timestamp_ntz, charge decimal(18,2), sent boolean, codes array<string>"
    rows = [
        (
            date(1500, 1, 2),
            datetime(2025, 3, 9, 2, 30, 0, 1),
            Decimal("-0.10"),
            True,
            ['a,"', None, ""],
        ),
        (None, None, None, None, []),
        (None, None, None, None, None),
    ]
    write_dataset(table(spark, rows * 2, schema), str(tmp_path), file_format)
    assert_rows_equal(
        write_dataset(table(spark, rows, schema), str(tmp_path), file_format), rows
    )


def test_rejects_unknown_format(spark, tmp_path):
    with pytest.raises(ValueError, match="unknown format"):
        write_dataset(spark.range(1), str(tmp_path), "xlsx")


def test_publishes_multiple_partitions_as_single_file(spark, tmp_path):
    publish_single_csv(spark.range(9), str(tmp_path), "all.csv")
    publish_single_csv(spark.range(4, numPartitions=3), str(tmp_path), "all.csv")
    assert list(snapshot_files(tmp_path)) == ["all.csv"]
    assert (tmp_path / "all.csv").read_text() == "id\n0\n1\n2\n3\n"


@pytest.mark.parametrize("rows_per_task", [1, 100])
def test_publishes_one_file_per_partition_value(
    spark, tmp_path, monkeypatch, rows_per_task
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", rows_per_task)
    df = table(
        spark,
        [(1, " x", None), (-2, 'a"', "b\r\n")],
        "site_id bigint, a string, `b,c` string",
    )
    publish_single_csv(df, str(tmp_path), "report.csv", "site_id")
    contents = {
        path: content for path, (content, _) in snapshot_files(tmp_path).items()
    }
    assert contents == {
        "1/report.csv": b'a,"b,c"\n x,\n',
        "-2/report.csv": b'a,"b,c"\n"a""","b\r\n"\n',
    }
