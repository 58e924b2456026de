"""Run every query on every test dataset and compare its columns and rows with its reference SQL, if it has any."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from claimloom.plans.catalog import QUERIES
from claimloom.plans.sql import load_reference_sql
from claimloom.sources.files import SMALL_FILE_SETTING
from claimloom.storage.scratch import scratch_space
from tests.support.compare import assert_matches_sql

REFERENCE_SQL = load_reference_sql()

# Queries that must themselves aggregate across the blocks of a split file.
BLOCK_AWARE_QUERIES = (
    "cleaning_ledger",
    "column_profile",
    "consolidate_one_day",
    "identical_downloads",
    "infer_column_types",
    "overlapping_files",
    "parse_report_records",
    "publish_single_csv",
    "rewrite_typed_reports",
    "stream_latest_dataset",
    "union_column_order",
)
CASES = [
    (name, fixture_name, False)
    for fixture_name in ("sample_tables", "awkward_tables", "empty_tables")
    for name in QUERIES
]
CASES += [(name, "awkward_tables", True) for name in BLOCK_AWARE_QUERIES]


def check(spark: SparkSession, name: str, data_dir: str, split: bool) -> None:
    session = spark.newSession()
    if split:
        session.conf.set(SMALL_FILE_SETTING, 400)
    with scratch_space(session):
        result_df = QUERIES[name](session, data_dir)
        if name in REFERENCE_SQL:
            assert_matches_sql(result_df, REFERENCE_SQL[name], data_dir)
        else:
            result_df.collect()


@pytest.fixture(scope="module")
def checks(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[dict[tuple, Future]]:
    """Run the selected cases in a thread pool, since stage scheduling dominates runtime on such small tables."""
    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.originalname == "test_query"
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, fixture_name, split): pool.submit(
            check, spark, name, request.getfixturevalue(fixture_name), split
        )
        for name, fixture_name, split in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "case", CASES, ids=lambda case: f"{case[0]}-{case[1]}{'-split' * case[2]}"
)
def test_query(checks, case):
    checks[case].result()


def test_every_reference_sql_has_registered_query():
    assert REFERENCE_SQL.keys() <= QUERIES.keys()


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
