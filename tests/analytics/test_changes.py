"""Test claim change tracking across runs against hand-computed results."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from claimloom.analytics import changes
from claimloom.jobs.facts import build_claim_lifecycle
from claimloom.sources.reports import inspect_reports
from tests.support.compare import assert_rows_equal
from tests.support.landing import (
    JAN_1,
    JAN_2,
    JAN_3,
    make_archive,
    claims_file,
    denials_file,
    submissions_file,
)

HEADER = "claim_id,status,total_charge,claim_created_date"
JAN_5 = date(2026, 1, 5)

# Files are listed in order of modification time, oldest first.
FILES = {
    "1/01012026/a.csv": claims_file(
        HEADER, "1,open,5,", "2,,6,", "3,open,7,", "x,open,1,"
    ),
    "1/01022026/a.csv": claims_file(
        HEADER, "1,paid,5,", "2,,6,", "2,,6 ,", "4,,1,12/31/2025", "4,a,1,01/01/2026"
    ),
    "1/01022026/b.csv": claims_file(HEADER, "01,billed,5,", "5,new,2,01/01/2026"),
    "1/01032026/d.csv": denials_file("claim_id", "1"),
    "1/01052026/a.csv": claims_file(HEADER, "1,billed,5.0,", "3,open,7,"),
    "2/01012026/a.csv": claims_file(HEADER),
    "2/01022026/a.csv": claims_file(
        HEADER, "1,open,1,06/01/2025", "2,open,1,02/30/2025"
    ),
}


@pytest.fixture
def reports(spark):
    return inspect_reports(make_archive(spark, FILES))


def test_conflicts_exclude_duplicate_rows(reports):
    expected = [
        (1, JAN_2, 1, 2, 2, 2, ["billed", "paid"]),
        (1, JAN_2, 4, 2, 1, 2, ["a"]),
    ]
    assert_rows_equal(changes.find_conflicting_claims(reports), expected)


def test_diff_compares_consecutive_runs_with_claims(reports, any_file_size):
    expected = [
        (1, JAN_2, 1, JAN_1, "changed", "open", "billed", "5", "5"),
        (1, JAN_2, 3, JAN_1, "removed", "open", None, "7", None),
        (1, JAN_2, 4, JAN_1, "added", None, "a", None, "1"),
        (1, JAN_2, 5, JAN_1, "added", None, "new", None, "2"),
        (1, JAN_5, 1, JAN_2, "changed", "billed", "billed", "5", "5.0"),
        (1, JAN_5, 2, JAN_2, "removed", None, None, "6", None),
        (1, JAN_5, 3, JAN_2, "added", None, "open", None, "7"),
        (1, JAN_5, 4, JAN_2, "removed", "a", None, "1", None),
        (1, JAN_5, 5, JAN_2, "removed", "new", None, "2", None),
        (2, JAN_2, 1, JAN_1, "added", None, "open", None, "1"),
        (2, JAN_2, 2, JAN_1, "added", None, "open", None, "1"),
    ]
    assert_rows_equal(changes.diff_consecutive_runs(reports), expected)


def test_claim_is_late_only_if_created_before_previous_run(reports):
    expected = [
        (1, 4, date(2025, 12, 31), JAN_2, JAN_1, 2),
        (2, 1, date(2025, 6, 1), JAN_2, JAN_1, 215),
    ]
    assert_rows_equal(changes.late_claims(reports), expected)


def test_status_interval_is_not_split_when_claim_is_missing_from_run(reports):
    result_df = (
        changes.claim_status_history(reports)
        .where("site_id = 1 AND claim_id <= 3")
        .drop("site_id")
    )
    claim_1_history = [(1, JAN_1, JAN_2, "open", 1), (1, JAN_2, None, "billed", 2)]
    assert_rows_equal(
        result_df,
        [*claim_1_history, (2, JAN_1, None, None, 2), (3, JAN_1, None, "open", 2)],
    )


def test_lifecycle_uses_latest_run_with_all_report_kinds(spark, tmp_path):
    submission_rows = [
        "2,01/01/2026",
        "3,01/02/2026",
        "4,01/01/2026",
        "4,01/03/2026",
        "9,01/01/2026",
        "1,soon",
    ]
    files = {
        "1/01032026/c.csv": claims_file(
            "claim_id,total_charge", "1,9", "1,10.5", "2,$3", "3,1", "4,1"
        ),
        "1/01032026/s.csv": submissions_file(
            "claim_id,submission_date", *submission_rows
        ),
        "1/01032026/d.csv": denials_file(
            "claim_id,denial_day", "3,01/02/2026", "03,01/02/2026", "4,01/02/2026"
        ),
        "1/01052026/c.csv": claims_file("claim_id", "7"),
    }
    expected = [
        (1, Decimal("10.5"), None, None, None, 0, "unsubmitted"),
        (2, None, JAN_1, JAN_1, None, 0, "submitted"),
        (3, 1, JAN_2, JAN_2, JAN_2, 1, "denied"),
        (4, 1, JAN_1, JAN_3, JAN_2, 1, "resubmitted"),
    ]
    result_df = build_claim_lifecycle(spark, make_archive(spark, files), str(tmp_path))
    assert_rows_equal(result_df, [(1, JAN_3, *row) for row in expected])
