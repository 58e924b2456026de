"""Tests for export date windows and the claim, submission and denial extracts."""

from __future__ import annotations

from datetime import date, datetime
from itertools import pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from claimloom.operators.extract import (
    extract_claims,
    extract_denials,
    extract_submissions,
)
from claimloom.operators.windows import (
    ONE_DAY,
    DateRange,
    WindowRule,
    split_by_date_window,
)
from tests.support.compare import assert_rows_equal
from tests.support.landing import JAN_1, JAN_2, JAN_3, table


def test_last_default_window_extends_to_day_before_run_date():
    windows = WindowRule().windows("01042026")
    assert len(windows) == 6
    assert windows[0] == DateRange(date(2023, 1, 1), date(2023, 6, 30))
    assert windows[5] == DateRange(date(2025, 7, 1), JAN_3)


@given(
    st.dates(date(2000, 1, 1), date(2030, 1, 1)),
    st.integers(1, 3000),
    st.integers(1, 14),
    st.integers(1, 9),
)
def test_windows_cover_history_without_gaps_or_overlaps(
    start, n_days, months, max_windows
):
    as_of = start + n_days * ONE_DAY
    windows = WindowRule(start, months, max_windows).windows(as_of)
    assert (
        windows[0].start == start
        and windows[-1].end == as_of - ONE_DAY
        and len(windows) <= max_windows
    )
    assert all(
        window.end + ONE_DAY == next_window.start
        for window, next_window in pairwise(windows)
    )
    assert all(
        window.n_days <= 31 * months
        for window in WindowRule.covering(start, as_of, months).windows(as_of)
    )


def test_assigns_boundary_dates_to_correct_window(spark):
    first_start = date(2023, 1, 1)
    second_start = date(2023, 7, 1)
    days = [
        None,
        first_start - ONE_DAY,
        first_start,
        second_start - ONE_DAY,
        second_start,
        JAN_2,
        JAN_3,
    ]
    result_df = split_by_date_window(
        table(spark, [(day,) for day in days], "day date"), "day", JAN_3
    )
    assert_rows_equal(
        result_df,
        [
            (first_start, first_start),
            (second_start - ONE_DAY, first_start),
            (second_start, second_start),
            (JAN_2, date(2025, 7, 1)),
        ],
    )


@pytest.mark.parametrize(
    "extract", [extract_claims, extract_submissions, extract_denials]
)
@pytest.mark.parametrize(
    "bounds", [("01032026", "01022026"), ("02302026", "03012026"), ("01012026", "soon")]
)
def test_rejects_invalid_date_bounds(spark, extract, bounds):
    with pytest.raises(ValueError):
        extract(table(spark, [], "claim_created_date date, denial_day date"), *bounds)


def test_timestamps_are_filtered_by_date(spark):
    in_range = datetime(2026, 1, 2, 23, 59)
    out_of_range = datetime(2026, 1, 3)
    claims_df = table(spark, [(in_range,), (out_of_range,)], "created timestamp_ntz")
    assert_rows_equal(
        extract_claims(claims_df, "01022026", "01022026", "created"), [(in_range,)]
    )


def test_extract_denials_filters_by_type_and_selects_detail_columns(spark):
    rows = [("Coding", 1, 5, JAN_1), ("Coding", 2, 5, JAN_3), (None, 3, 5, JAN_2)]
    denials_df = table(
        spark,
        rows,
        "denial_type string, claim_id bigint, patient_id bigint, denial_day date",
    )
    assert_rows_equal(extract_denials(denials_df, JAN_1, JAN_2), [rows[0], rows[2]])
    assert_rows_equal(
        extract_denials(
            denials_df, JAN_1, JAN_2, denial_type="Coding", details=["claim_id"]
        ),
        [("Coding", 1)],
    )
    with pytest.raises(ValueError, match="unknown detail"):
        extract_denials(denials_df, JAN_1, JAN_2, details=["colour"])
