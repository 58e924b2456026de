"""Test the reports on the portal tables against hand-computed results."""

from __future__ import annotations

from datetime import date, timedelta

from claimloom.analytics import denials, lifecycle
from claimloom.operators.windows import DateRange
from tests.support.compare import assert_rows_equal
from tests.support.landing import JAN_1, JAN_2, JAN_3, table

SUBMISSIONS_SCHEMA = "claim_id bigint, submission_date date"


def test_top_denied_procedures_counts_distinct_claims_and_breaks_ties_by_code(spark):
    rows = [
        (1, 1, ["b", " b", "NA", None]),
        (1, 2, ["b", "7", "07"]),
        (1, None, ["7"]),
        (None, 3, ["a"]),
        (2, 4, []),
    ]
    result_df = denials.top_denied_procedures(
        table(
            spark,
            rows * 2,
            "payer_id bigint, claim_id bigint, procedure_codes array<string>",
        ),
        2,
    )
    assert_rows_equal(result_df, [(1, 1, "b", 2), (1, 2, "07", 1), (None, 1, "a", 1)])


def test_rollup_distinguishes_unknown_values_from_subtotals(spark):
    rows = [
        (1, " Coding", "claim", 5),
        (1, " Coding", "claim", 5),
        (1, "CODING", "N/A", None),
        (9, None, "claim", 2),
    ]
    denials_df = table(
        spark,
        rows,
        "payer_id bigint, denial_type string, denial_level string, total_charge decimal(18,2)",
    )
    expected = [
        (0, None, None, None, 3, 7),
        (1, "public", None, None, 2, 5),
        (2, "public", "coding", None, 2, 5),
        (3, "public", "coding", "claim", 1, 5),
        (3, "public", "coding", "unknown", 1, 0),
        (1, "unknown", None, None, 1, 2),
        (2, "unknown", "unknown", None, 1, 2),
        (3, "unknown", "unknown", "claim", 1, 2),
    ]
    assert_rows_equal(
        denials.denial_rollup(
            denials_df,
            table(spark, [(1, "Public ")], "payer_id bigint, payer_class string"),
        ),
        expected,
    )


def test_lag_percentiles_are_not_interpolated(spark):
    lags = [(1, 0), (1, 9), (2, 2), (3, 3), (4, 11), (5, -1), (5, 4), (6, 1)]
    submissions_df = table(
        spark,
        [(claim_id, JAN_1 + timedelta(lag)) for claim_id, lag in lags] + [(7, None)],
        SUBMISSIONS_SCHEMA,
    )
    rows = [
        (claim_id, None if claim_id == 6 else 1, JAN_1)
        for claim_id in (1, 1, 2, 3, 4, 5, 6, 7)
    ]
    claims_df = table(
        spark, rows, "claim_id bigint, payer_id bigint, claim_created_date date"
    )
    assert_rows_equal(
        lifecycle.submission_lag_by_payer(claims_df, submissions_df),
        [(1, 4, 4.0, 2, 11, 11), (None, 1, 1.0, 1, 1, 1)],
    )


def test_backlog_includes_claim_from_creation_until_submission(spark):
    rows = [
        *[(1, 1, date(2022, 1, 1), 5)] * 2,
        (2, 1, JAN_2, None),
        (3, 1, JAN_2, 9),
        (4, 2, None, 1),
    ]
    claims_df = table(
        spark,
        rows,
        "claim_id bigint, practice_id bigint, claim_created_date date, total_charge decimal(18,2)",
    )
    submissions_df = table(
        spark, [(1, JAN_3), (2, None), (3, JAN_1)], SUBMISSIONS_SCHEMA
    )
    expected = [
        (1, JAN_1, 1, 5),
        (1, JAN_2, 2, 5),
        (1, JAN_3, 1, 0),
        *((2, day, 0, 0) for day in (JAN_1, JAN_2, JAN_3)),
    ]
    assert_rows_equal(
        lifecycle.unsubmitted_backlog(
            claims_df, submissions_df, DateRange(JAN_1, JAN_3)
        ),
        expected,
    )
