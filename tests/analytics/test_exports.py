"""Tests for export header, data quality and delivery analytics against hand-computed results."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from claimloom.analytics import deliveries, headers, quality
from claimloom.config import CLAIMS, DENIALS
from claimloom.jobs.backfill import backfill_missing_exports
from claimloom.operators.clean import clean_report_rows
from claimloom.operators.union import Layout
from claimloom.sources.reports import inspect_reports
from tests.support.compare import assert_rows_equal
from tests.support.landing import (
    JAN_1,
    JAN_2,
    JAN_3,
    make_archive,
    claims_file,
    denials_file,
    table,
)

FIRST = date(2023, 1, 1)
SECOND = date(2023, 7, 1)
LAST = date(2025, 7, 1)
CREATED_DATE_COLUMN = "claim_created_date"

CELL_VALUE_FILES = {
    "1/01012026/b.csv": claims_file("a,b", "1,NA", "1", " NA, ", "é,none"),
    "1/01012026/a.csv": claims_file("c,a", "z ,Z"),
    "1/01022026/d.csv": denials_file("x"),
    "1/01032026/a.csv": claims_file("b,A"),
}


@pytest.fixture
def reports(spark):
    return inspect_reports(make_archive(spark, CELL_VALUE_FILES))


def test_union_orders_columns_by_file_name_and_counts_missing_values(reports):
    actual_df = (
        headers.union_column_order(reports)
        .where("kind = 'claims'")
        .drop("site_id", "kind")
    )
    first_day = [(JAN_1, "c", 1, 1, 3), (JAN_1, "a", 2, 2, 0), (JAN_1, "b", 3, 1, 1)]
    assert_rows_equal(
        actual_df, [*first_day, (JAN_3, "b", 1, 1, 0), (JAN_3, "A", 2, 1, 0)]
    )


def test_header_drift_is_case_sensitive_and_skips_runs_missing_the_kind(reports):
    drift = [("A", "added"), ("a", "removed"), ("c", "removed")]
    assert_rows_equal(
        headers.header_drift(reports),
        [(1, JAN_3, "claims", *change, JAN_1) for change in drift],
    )


def test_cleaning_ledger_accounts_for_every_record(reports):
    count_columns = [
        "n_records",
        "n_short",
        "n_nulled",
        "n_dropped",
        "n_rows",
        "n_trimmed",
    ]
    expected = [
        (0, 4, 1, 1, 1, 3, 2),
        (1, 1, 0, 0, 0, 1, 1),
        (2, *[0] * 6),
        (3, *[0] * 6),
    ]
    assert_rows_equal(
        quality.cleaning_ledger(reports).select("file_id", *count_columns), expected
    )


def test_count_null_tokens_separates_padded_tokens_and_ignores_missing_cells(reports):
    expected = [
        ("claims", "b", "NA", 1, 0),
        ("claims", "a", "NA", 0, 1),
        ("claims", "b", "", 0, 1),
    ]
    assert_rows_equal(quality.count_null_tokens(reports), expected)


def test_column_profile_counts_missing_columns_as_null(reports):
    expected = [
        ("claims", "a", 4, 0, 0, 4, "1", "é", 2),
        ("claims", "b", 4, 2, 1, 1, "none", "none", 4),
        ("claims", "c", 4, 3, 0, 1, "z", "z", 1),
        ("claims", "A", 4, 4, 0, 0, None, None, None),
        ("denials", "x", 0, 0, 0, 0, None, None, None),
    ]
    assert_rows_equal(quality.column_profile(reports), expected)


@pytest.mark.parametrize("aggregated_columns", [0, 200])
def test_column_fill_stats_match_for_wide_and_narrow_datasets(
    reports, monkeypatch, aggregated_columns
):
    monkeypatch.setattr(quality, "AGGREGATED_COLUMNS", aggregated_columns)
    actual_df = quality.column_fill_stats(
        clean_report_rows(reports.routed(CLAIMS), Layout(("a", "b", "c", "A")))
    )
    assert_rows_equal(
        actual_df,
        [(1, JAN_1, "a", 4, 4, 5), (1, JAN_1, "b", 4, 1, 4), (1, JAN_1, "c", 4, 1, 1)],
    )


def test_window_coverage_handles_zero_one_or_multiple_files(spark):
    files = {
        "1/01022026/a.csv": claims_file(
            CREATED_DATE_COLUMN,
            "12/31/2022",
            "01/01/2023",
            "06/30/2023",
            "07/01/2023",
            "1/1/2024",
        ),
        "1/01022026/b.csv": claims_file(
            CREATED_DATE_COLUMN, "12/31/2023", "01/01/2026", "01/02/2026"
        ),
    }
    empty_windows = [
        (start, 0, 0, "empty")
        for start in (date(2024, 1, 1), date(2024, 7, 1), date(2025, 1, 1))
    ]
    actual_df = deliveries.claim_window_coverage(
        inspect_reports(make_archive(spark, files))
    ).drop("site_id", "run_date")
    assert_rows_equal(
        actual_df,
        [
            (FIRST, 2, 1, "ok"),
            (SECOND, 2, 2, "repeated"),
            *empty_windows,
            (LAST, 1, 1, "ok"),
        ],
    )


DATA_LOSS_FILES = {
    "1/01012026/c.csv": claims_file(
        CREATED_DATE_COLUMN, "06/30/2023", "12/31/2025", "01/01/2026"
    ),
    "1/01012026/d.csv": denials_file("claim_id", "1"),
    "1/01022026/c.csv": claims_file(CREATED_DATE_COLUMN, "01/01/2026", " 01/01/2026"),
    "1/01022026/d.csv": denials_file("claim_id"),
    "2/01022026/c.csv": claims_file(CREATED_DATE_COLUMN, "07/01/2025"),
    "2/01032026/c.csv.crdownload": "",
}


def test_missing_exports_are_flagged_for_retry_even_if_no_download_completed(spark):
    expected = [
        (1, JAN_2, "Scale_data_report", "01012023", "06302023", JAN_1),
        (1, JAN_2, "Denials Report", "01012023", "01012026", JAN_1),
        (2, JAN_3, "Scale_data_report", "07012025", "01022026", JAN_2),
    ]
    assert_rows_equal(
        deliveries.find_exports_to_retry(make_archive(spark, DATA_LOSS_FILES)), expected
    )


def test_missing_exports_are_backfilled_from_latest_run_with_data(spark, tmp_path):
    published = backfill_missing_exports(
        spark, make_archive(spark, DATA_LOSS_FILES), str(tmp_path)
    )
    expected_claims = [
        (1, JAN_1, FIRST, "06/30/2023"),
        *[(1, JAN_2, LAST, "01/01/2026")] * 2,
        (2, JAN_2, LAST, "07/01/2025"),
    ]
    assert_rows_equal(published[CLAIMS], expected_claims)
    assert_rows_equal(published[DENIALS], [(1, JAN_1, FIRST, "1")])
    assert spark.read.parquet(f"{tmp_path}/set_aside").collect() == [
        (1, JAN_1, "c.csv", {CREATED_DATE_COLUMN: "01/01/2026"})
    ]


def test_volume_drop_is_flagged_only_below_90_percent_of_previous_run(spark):
    row_counts = {"01012026": 10, "01022026": 9, "01032026": 8}
    files = {
        f"1/{folder}/c.csv": claims_file("id", *map(str, range(n_rows)))
        for folder, n_rows in row_counts.items()
    }
    expected_claims = [
        (JAN_1, 10, None, None, False),
        (JAN_2, 9, 10, 0.9, False),
        (JAN_3, 8, 9, 8 / 9, True),
    ]
    expected_empty = [
        (JAN_1, 0, None, None, False),
        (JAN_2, 0, 0, None, False),
        (JAN_3, 0, 0, None, False),
    ]
    actual_df = deliveries.run_volume_change(
        inspect_reports(make_archive(spark, files))
    )
    assert_rows_equal(
        actual_df.drop("site_id", "kind"), expected_claims + expected_empty * 2
    )


def test_missed_runs_are_counted_up_to_latest_run_across_sites(spark):
    paths = [
        "1/12302025/a.csv",
        "1/01012026/a.CSV",
        "1/01032026/a.csv",
        "2/01022026/a.csv",
        "3/01052026/a.txt",
    ]
    actual_df = deliveries.missed_runs(make_archive(spark, dict.fromkeys(paths, "")))
    assert_rows_equal(
        actual_df, [(1, date(2025, 12, 31), JAN_2, 3), (2, JAN_3, JAN_3, 1)]
    )


def test_latest_export_is_reconciled_with_claims_created_before_run_date(spark):
    header = "claim_id,total_charge"
    files = {
        "1/01012026/c.csv": claims_file(header, "9,1"),
        "1/01022026/c.csv": claims_file(header, "1,5.0", "2,x", "3,", "4,1"),
    }
    rows = [
        (1, 1, JAN_1, 5),
        (1, 2, JAN_1, 2),
        (1, 3, FIRST, None),
        (1, 4, JAN_2, 1),
        *[(1, 5, JAN_1, 7)] * 2,
        (2, 6, JAN_1, 1),
    ]
    claims_df = table(
        spark,
        rows,
        "site_id bigint, claim_id bigint, claim_created_date date, total_charge decimal(18,2)",
    )
    actual_df = deliveries.reconcile_export_to_source(
        inspect_reports(make_archive(spark, files)), claims_df
    )
    expected = [
        (2, "charge_differs", None, 2),
        (4, "not_in_source", Decimal(1), None),
        (5, "not_exported", None, 7),
    ]
    assert_rows_equal(actual_df, [(1, JAN_2, *row) for row in expected])
