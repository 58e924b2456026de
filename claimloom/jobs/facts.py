"""Build claim fact tables from the exports in the landing area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimloom.analytics.changes import claim_status_history
from claimloom.analytics.lifecycle import claim_lifecycle
from claimloom.operators.runs import (
    get_latest_runs,
    filter_reports_by_runs,
    runs_with_all_kinds,
)
from claimloom.sinks.formats import write_dataset
from claimloom.sources.files import FileSource
from claimloom.sources.landing import open_files
from claimloom.sources.reports import inspect_reports


def build_claim_lifecycle(
    spark: SparkSession, landing: str | FileSource, output: str
) -> DataFrame:
    """Rebuild ``output/claim_lifecycle``, parsing only each site's latest run that has all three kinds."""
    reports = inspect_reports(open_files(spark, landing)).routed().stored()
    latest_reports = filter_reports_by_runs(
        reports, get_latest_runs(runs_with_all_kinds(reports.manifest))
    )
    return write_dataset(
        claim_lifecycle(latest_reports), f"{output}/claim_lifecycle", "parquet"
    )


def build_status_history(
    spark: SparkSession, landing: str | FileSource, output: str
) -> DataFrame:
    """Rebuild ``output/claim_status_history`` from the claims files of all runs."""
    history = claim_status_history(inspect_reports(open_files(spark, landing)))
    return write_dataset(history, f"{output}/claim_status_history", "parquet")
