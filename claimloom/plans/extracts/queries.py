"""Queries that extract data from the portal's tables and plan export requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline

from claimloom.analytics import requests
from claimloom.config import DENIAL_DETAILS
from claimloom.jobs import extracts
from claimloom.operators import extract
from claimloom.operators.windows import window_bounds
from claimloom.plans.inputs import AS_OF, HISTORY, PREVIOUS_LOAD, WINDOWS
from claimloom.sources.tables import read_table
from claimloom.storage.scratch import create_scratch_folder


def extract_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the claims created in the latest export window, which is still open.

    Replaces a manual export through the portal's claims form.
    """
    window = WINDOWS.windows(AS_OF)[-1]
    return extract.extract_claims(
        read_table(spark, data_dir, "claims"), window.start, window.end
    ).select(
        "claim_id",
        "site_id",
        "patient_id",
        "payer_id",
        "claim_created_date",
        "date_of_service",
        "procedure_code",
        "status",
        "total_charge",
        "note",
    )


def extract_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the submissions of all claims created in the history date range.

    Filtering on the claim creation date keeps them consistent with the claims extract.
    """
    submissions_df = extract.extract_submissions(
        read_table(spark, data_dir, "submissions"), HISTORY.start, HISTORY.end
    )
    return submissions_df.select(
        "claim_id",
        "site_id",
        "claim_created_date",
        "submission_date",
        "batch_no",
        "electronic",
    )


def extract_denials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract denials of every type in the history date range, with all detail columns.

    Replaces a manual export through the portal's denials form.
    """
    denials_df = extract.extract_denials(
        read_table(spark, data_dir, "denials"), HISTORY.start, HISTORY.end
    )
    return denials_df.select("site_id", "denial_type", *DENIAL_DETAILS)


def split_claims_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one claims extract per half-year and return the row count and date range per practice and window.

    Each period can then be read or shared independently.
    """
    claims_df = read_table(spark, data_dir, "claims")
    key_columns = ["practice_id", "window_start"]
    stored_df = extracts.split_claims_by_window(
        claims_df, create_scratch_folder(spark, "output"), AS_OF, WINDOWS
    )
    totals_df = stored_df.groupBy(*key_columns).agg(
        count("*").alias("n_rows"),
        F.min("claim_created_date").alias("first_date"),
        F.max("claim_created_date").alias("last_date"),
    )
    windows_df = (
        claims_df.select("practice_id")
        .distinct()
        .select("*", inline(window_bounds(WINDOWS.windows(AS_OF))))
    )
    return windows_df.join(totals_df, key_columns, "left").fillna({"n_rows": 0})


def refresh_changed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial load and an incremental refresh, and return before/after claim counts per site and window.

    Most of the history is unchanged since the previous load.
    """
    claims_df = read_table(spark, data_dir, "claims")
    store_dir = create_scratch_folder(spark, "store")
    key_columns = ["site_id", "window_start"]
    initial_df = extracts.refresh_changed_windows(
        claims_df, store_dir, PREVIOUS_LOAD, WINDOWS
    )
    before_counts_df = initial_df.groupBy(*key_columns).agg(
        count("*").alias("n_before")
    )
    refreshed_df = extracts.refresh_changed_windows(
        claims_df, store_dir, AS_OF, WINDOWS
    )
    after_counts_df = refreshed_df.groupBy(*key_columns).agg(
        count("*").alias("n_after")
    )
    comparison_df = after_counts_df.join(before_counts_df, key_columns, "left").fillna(
        {"n_before": 0}
    )
    return comparison_df.select(
        *key_columns,
        "n_before",
        "n_after",
        (col("n_before") != col("n_after")).alias("rewritten"),
    )


def plan_export_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the eight exports required for each run and flag those that need a retry.

    A rejected request blocks the run indefinitely.
    """
    return requests.plan_export_requests(
        read_table(spark, data_dir, "export_requests"), WINDOWS
    )


def request_gaps_and_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps and overlaps in the date ranges requested by each run.

    Dates are entered manually in a form, so a typo causes missing or duplicate rows.
    """
    return requests.request_gaps_and_overlaps(
        read_table(spark, data_dir, "export_requests"), HISTORY.start
    )


def adaptive_export_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute export windows per practice, bisecting them until none exceeds the size limit.

    Fixed half-year windows are too large for high-volume practices.
    """
    return requests.adaptive_export_windows(
        read_table(spark, data_dir, "claims"), AS_OF, WINDOWS
    )
