"""Helpers for comparing a DataFrame with expected rows or a DuckDB query result, ignoring row order."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

DUCKDB_TO_SPARK_TYPES = {
    "varchar": "string",
    "varchar[]": "array<string>",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def to_multiset(rows: DataFrame | Iterable[Iterable]) -> Counter:
    """Return the rows as a multiset, with floats rounded to nine decimal places."""

    def to_hashable(value):
        if isinstance(value, list | tuple):
            return tuple(map(to_hashable, value))
        return round(value, 9) if isinstance(value, float) else value

    return Counter(
        map(to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_rows_equal(
    actual: DataFrame | Iterable[Iterable], expected: DataFrame | Iterable[Iterable]
) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    extra = actual - expected
    missing = expected - actual
    assert not extra and not missing, (
        f"{extra.total()} surplus rows, such as {list(extra)[:3]}; "
        f"{missing.total()} of {expected.total()} lacking, such as {list(missing)[:3]}"
    )


def assert_matches_sql(actual_df: DataFrame, query: str, data_dir: str) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query)
        types = [
            DUCKDB_TO_SPARK_TYPES.get(str(data_type).lower(), str(data_type).lower())
            for data_type in expected.types
        ]
        assert actual_df.dtypes == list(
            zip(expected.columns, types)
        ), f"{actual_df.dtypes} is not {expected.columns} as {types}"
        assert_rows_equal(actual_df, expected.fetchall())
