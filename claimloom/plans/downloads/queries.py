"""Queries over the poll and upload logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimloom.analytics import uploads
from claimloom.operators import polls
from claimloom.sources.tables import read_table, read_tables


def batch_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each run has exactly eight CSV files and that none is still growing.

    Cleaning must not start on an incomplete run.
    """
    return polls.check_batch_completeness(read_table(spark, data_dir, "folder_polls"))


def stable_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which downloads have a stable size under the quick and strict rules.

    A file can have its final name before it is fully written.
    """
    return polls.check_file_stability(read_table(spark, data_dir, "folder_polls"))


def new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find completed downloads that appeared after polling began.

    Pre-existing files in a folder must not be mistaken for today's downloads.
    """
    return polls.find_new_files(read_table(spark, data_dir, "folder_polls"))


def stalled_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find partial downloads that have not grown for at least five minutes, with their idle time.

    These must be restarted, as they will not complete on their own.
    """
    return polls.find_stalled_downloads(
        polls.concat_poll_logs(
            *read_tables(spark, data_dir, "folder_polls", "later_polls")
        )
    )


def upload_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify that each run's uploads succeeded.

    An upload can finish without an error and still be truncated.
    """
    return uploads.upload_outcomes(read_table(spark, data_dir, "upload_attempts"))


def published_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which runs each site's published objects come from.

    Joining datasets from different days produces incorrect results.
    """
    return uploads.published_freshness(read_table(spark, data_dir, "upload_attempts"))


def run_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's file wait time and total duration.

    This shows whether the portal or the upload is getting slower.
    """
    return uploads.run_durations(
        *read_tables(
            spark, data_dir, "export_requests", "folder_polls", "upload_attempts"
        )
    )
