"""Tests on skewed keys and deep chains, where pairwise joins or hop-by-hop traversal would not finish."""

from __future__ import annotations

from claimloom.analytics.billing import duplicate_billing, resolve_rebill_chains
from claimloom.analytics.deliveries import identical_downloads, overlapping_files
from claimloom.analytics.denials import denial_rate_by_payer_month
from claimloom.analytics.lifecycle import denial_resubmission, orphan_rows
from claimloom.sources.landing import open_files
from claimloom.sources.reports import inspect_reports
from tests.support.compare import assert_rows_equal
from tests.support.landing import (
    JAN_1,
    JAN_2,
    JAN_3,
    write_landing_folder,
    claims_file,
    table,
)

N_ROWS = 200_000


def test_resolves_rebills_with_deep_chain_and_high_fan_out(spark):
    parent_id_expr = "CASE WHEN id < 3000 THEN id - 1 WHEN id > 3000 THEN 3000 END AS replaces_claim_id"
    actual_df = resolve_rebill_chains(
        spark.range(9000).selectExpr("id AS claim_id", parent_id_expr)
    )
    expected_chain = [(claim_id, 0, claim_id, 3000) for claim_id in range(3000)]
    assert_rows_equal(
        actual_df,
        expected_chain
        + [
            (claim_id, 3000, int(claim_id > 3000), 6000)
            for claim_id in range(3000, 9000)
        ],
    )


def test_duplicate_billing_handles_hot_service_key(spark):
    key_exprs = [
        "1L AS site_id",
        "1L AS patient_id",
        "DATE'2026-01-01' AS date_of_service",
        "'x' AS procedure_code",
    ]
    filler_exprs = [
        "date(NULL) AS claim_created_date",
        "bigint(NULL) AS replaces_claim_id",
        "1 AS total_charge",
    ]
    actual_df = duplicate_billing(
        spark.range(N_ROWS).selectExpr("id AS claim_id", *key_exprs, *filler_exprs)
    )
    assert_rows_equal(
        actual_df.groupBy("first_claim_id", "group_size").count(),
        [(0, N_ROWS, N_ROWS - 1)],
    )


def test_joins_handle_hot_claim_id_in_all_three_tables(spark):
    def make_skewed_df(*columns):
        return spark.range(N_ROWS).selectExpr(
            "1L AS claim_id", "1L AS site_id", "1L AS payer_id", *columns
        )

    claims_df = make_skewed_df(
        "DATE'2026-01-02' AS claim_created_date", "5 AS total_charge"
    )
    submissions_df = make_skewed_df("DATE'2026-01-02' AS submission_date")
    denials_df = make_skewed_df("date_add('2026-01-01', int(id % 2 * 2)) AS denial_day")
    payers_df = table(spark, [], "payer_id bigint, payer_name string")

    assert_rows_equal(
        denial_resubmission(denials_df, submissions_df),
        [(1, JAN_1, JAN_2, 1, True), (1, JAN_3, None, None, None)],
    )
    assert_rows_equal(
        orphan_rows(claims_df, submissions_df, denials_df),
        [("denials", 1, 1, "before_creation", N_ROWS // 2)],
    )
    assert_rows_equal(
        denial_rate_by_payer_month(claims_df, denials_df, payers_df),
        [(1, JAN_1, None, 1, 1, 1.0, 5, 5)],
    )


def test_duplicate_and_overlapping_files_are_identified_by_path(spark, tmp_path):
    a, b, c = (f"1/01022026/{name}.csv" for name in "abc")
    skewed_csv = claims_file("claim_id,note", *(f"1,{i}" for i in range(20_000)))
    source = open_files(
        spark,
        write_landing_folder(
            tmp_path,
            {a: skewed_csv, b: skewed_csv, c: claims_file("claim_id", "01", "2")},
        ),
    )
    assert_rows_equal(
        identical_downloads(source).select("file_id", "original_file_id"), [(b, a)]
    )
    pairs_df = overlapping_files(inspect_reports(source)).select(
        "file_a", "file_b", "overlap"
    )
    assert_rows_equal(pairs_df, [(a, b, 1.0), (a, c, 0.5), (b, c, 0.5)])
