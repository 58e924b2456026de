"""Tests for request and upload log analytics against hand-computed results."""

from __future__ import annotations

from datetime import date, timedelta

from claimloom.analytics import requests, uploads
from claimloom.config import CLAIMS, DENIALS, SUBMISSIONS
from claimloom.operators.windows import WindowRule
from tests.support.compare import assert_rows_equal
from tests.support.landing import JAN_1, JAN_2, JAN_3, BASE_TIME, table

REQUESTS_SCHEMA = "site_id bigint, folder string, report_name string, start_text string, end_text string, accepted boolean"
ATTEMPTS_SCHEMA = (
    "attempt_id bigint, site_id bigint, folder string, object_name string, started_at timestamp_ntz, "
    "local_bytes bigint, remote_bytes bigint, error_text string"
)
END_TIME = BASE_TIME + timedelta(seconds=90.9)


def day(month: int, day_of_month: int) -> date:
    return date(2023, month, day_of_month)


def make_request_log(spark):
    rows = [
        (CLAIMS.report_name, "01012023", "06302023", False),
        (CLAIMS.report_name, "01012023", "06302023", True),
        (CLAIMS.report_name, "06302023", "07012023", True),
        (CLAIMS.report_name, "07012023", "07032023", None),
        (DENIALS.report_name, "07032023", "01012023", True),
        (SUBMISSIONS.report_name, "12012022", "12312023", True),
        ("Aging", "01012023", "07032023", True),
    ]
    return table(
        spark,
        [(1, "07042023", *row) for row in rows] + [(1, "notes", *rows[0])],
        REQUESTS_SCHEMA,
    )


def test_request_plan_ends_day_before_run_and_counts_only_exact_matches(spark):
    expected = [
        (CLAIMS.report_name, day(1, 1), day(6, 30), 2, False),
        (CLAIMS.report_name, day(7, 1), day(7, 3), 1, True),
        (DENIALS.report_name, day(1, 1), day(7, 3), 0, True),
        (SUBMISSIONS.report_name, day(1, 1), day(7, 3), 0, True),
    ]
    assert_rows_equal(
        requests.plan_export_requests(make_request_log(spark)),
        [(1, day(7, 4), *row) for row in expected],
    )


def test_coverage_counts_only_accepted_requests_with_valid_date_ranges(spark):
    expected = [
        (CLAIMS.report_name, day(6, 30), day(6, 30), "overlap"),
        (CLAIMS.report_name, day(7, 2), day(7, 3), "gap"),
        (DENIALS.report_name, day(1, 1), day(7, 3), "gap"),
    ]
    assert_rows_equal(
        requests.request_gaps_and_overlaps(make_request_log(spark)),
        [(1, day(7, 4), *row) for row in expected],
    )


def test_adaptive_windows_are_bisected_while_over_row_limit(spark):
    created_dates = [*[day(1, 1)] * 3, day(1, 5), day(1, 6), None]
    claims_df = table(
        spark,
        [(7, created) for created in created_dates],
        "practice_id bigint, claim_created_date date",
    )
    actual_df = requests.adaptive_export_windows(
        claims_df, day(1, 6), WindowRule(), n_shares=4
    )
    expected = [(1, 1, 3, 3), (2, 2, 0, 3), (3, 3, 0, 2), (4, 5, 1, 1)]
    assert_rows_equal(
        actual_df,
        [(7, day(1, start), day(1, end), *rest) for start, end, *rest in expected],
    )


def make_attempt_log(spark):
    rows = [
        (1, 1, "01022026", CLAIMS.object_name, BASE_TIME, 5, 5, None),
        (2, 1, "01022026", CLAIMS.object_name, END_TIME, 5, 4, None),
        (3, 1, "01022026", CLAIMS.object_name, END_TIME, 5, None, None),
        (4, 1, "01022026", DENIALS.object_name, BASE_TIME, 5, 5, None),
        (5, 1, "01012026", DENIALS.object_name, END_TIME, 5, 5, None),
        (6, 1, "01032026", SUBMISSIONS.object_name, BASE_TIME, 5, 5, None),
        (7, 2, "01032026", CLAIMS.object_name, BASE_TIME, 5, 5, ""),
    ]
    return table(spark, rows * 2, ATTEMPTS_SCHEMA)


def test_upload_outcome_uses_latest_attempt_and_breaks_ties_by_highest_id(spark):
    expected = [
        (1, JAN_2, CLAIMS.object_name, 3, 2, "interrupted", BASE_TIME),
        (1, JAN_2, DENIALS.object_name, 1, 0, "verified", BASE_TIME),
        (1, JAN_1, DENIALS.object_name, 1, 0, "verified", END_TIME),
        (1, JAN_3, SUBMISSIONS.object_name, 1, 0, "verified", BASE_TIME),
        (2, JAN_3, CLAIMS.object_name, 1, 1, "error", None),
    ]
    assert_rows_equal(uploads.upload_outcomes(make_attempt_log(spark)), expected)


def test_late_upload_of_older_run_makes_object_stale(spark):
    expected = [(1, JAN_2, JAN_1, JAN_3, False, 2), (2, None, None, None, False, None)]
    assert_rows_equal(uploads.published_freshness(make_attempt_log(spark)), expected)


def test_durations_truncate_toward_zero_and_are_null_for_missing_timestamps(spark):
    def make_log(timestamp_column: str, *rows: tuple):
        return table(
            spark,
            [(site_id, "01022026", timestamp) for site_id, timestamp in rows],
            f"site_id bigint, folder string, {timestamp_column} timestamp_ntz",
        )

    actual_df = uploads.run_durations(
        make_log("requested_at", (1, BASE_TIME), (1, END_TIME), (2, END_TIME)),
        make_log("polled_at", (1, BASE_TIME), (1, END_TIME), (3, END_TIME)),
        make_log("started_at", (2, BASE_TIME)),
    )
    expected = [
        (1, BASE_TIME, END_TIME, None, 90, None),
        (2, END_TIME, None, BASE_TIME, None, -90),
        (3, None, END_TIME, None, None, None),
    ]
    assert_rows_equal(actual_df.drop("run_date"), expected)
