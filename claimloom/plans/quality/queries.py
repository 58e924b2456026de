"""Data quality checks on the exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimloom.analytics import deliveries, quality
from claimloom.plans.inputs import HISTORY, WINDOWS, load_archive, load_landed_reports
from claimloom.sources.tables import read_table


def cleaning_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaning audit counts for each routed file.

    The counts account for every input record.
    """
    audit_df = quality.cleaning_ledger(load_landed_reports(spark, data_dir))
    return audit_df.select(
        "file_id",
        "kind",
        "n_records",
        "n_short",
        "n_nulled",
        "n_dropped",
        "n_rows",
        "n_trimmed",
    )


def null_token_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null tokens by where they occur, including those that cleaning misses because of whitespace padding.

    An undetected null token is treated as a real value downstream.
    """
    return quality.count_null_tokens(load_landed_reports(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the three cleaned datasets.

    Provides a starting point for exploring data that has no declared schema.
    """
    return quality.column_profile(load_landed_reports(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent values in every column of the cleaned datasets.

    These values are often defaults, and they skew joins.
    """
    return quality.approx_frequent_values(load_landed_reports(spark, data_dir))


def identical_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate downloads of the same export.

    Cleaning does not deduplicate across files, so both copies are counted.
    """
    return deliveries.identical_downloads(load_archive(spark, data_dir))


def overlapping_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims exports within a run that contain the same claims.

    The shared claims are published twice even though the files are not identical.
    """
    return deliveries.overlapping_files(load_landed_reports(spark, data_dir))


def claim_window_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each run covers every half-year claims window exactly once.

    A correct file count does not guarantee that the expected files arrived.
    """
    return deliveries.claim_window_coverage(
        load_landed_reports(spark, data_dir), WINDOWS
    )


def exports_to_repeat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests to retry for exports missing from each site's latest run.

    The request log shows no error when a file is lost after a successful request.
    """
    return deliveries.find_exports_to_retry(load_archive(spark, data_dir), WINDOWS)


def run_volume_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's row count with that of the previous run.

    History only grows, so a decrease indicates data loss.
    """
    return deliveries.run_volume_change(load_landed_reports(spark, data_dir))


def missed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in which no export landed for a site.

    A job that never starts raises no error.
    """
    return deliveries.missed_runs(load_archive(spark, data_dir))


def reconcile_export_to_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each site's latest claims export with the portal's source table and return the differences.

    This is the only check that validates the files against an independent source.
    """
    claims_df = read_table(spark, data_dir, "claims")
    return deliveries.reconcile_export_to_source(
        load_landed_reports(spark, data_dir), claims_df, HISTORY.start
    )
