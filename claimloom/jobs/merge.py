"""Merge raw claims exports into Parquet without trimming values or deduplicating rows."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, col

from claimloom.config import CLAIMS, RUN_KEY
from claimloom.functions import banners
from claimloom.operators.clean import merge_report_rows
from claimloom.operators.skew import salted_join
from claimloom.operators.union import Layout, union_column_names
from claimloom.sinks.formats import write_dataset
from claimloom.sinks.publish import publish_dataset
from claimloom.sinks.retry import RetryPolicy
from claimloom.sinks.verify import validate_parquet
from claimloom.sources.files import FileSource
from claimloom.sources.landing import open_files, open_site_files
from claimloom.sources.reports import (
    Reports,
    inspect_files,
    inspect_reports,
    is_readable,
)
from claimloom.storage.hadoop import HadoopFiles

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MergeResult:
    """The merged rows, the unreadable files that excluded their site or run, and the validated output columns."""

    rows: DataFrame
    failed_files: DataFrame
    validation: DataFrame


def merge_plain_files(
    spark: SparkSession,
    folder: str | FileSource,
    target: str,
    retry: RetryPolicy = RetryPolicy(),
) -> MergeResult:
    """Merge the banner-less files in ``folder/<site_id>/``, skipping any site that has an unreadable file."""
    reports = inspect_files(open_site_files(spark, folder), has_banner=False)
    return _merge_complete_groups(reports, ("site_id",), target, retry)


def publish_claims_only(
    spark: SparkSession,
    landing: str | FileSource,
    target: str,
    retry: RetryPolicy = RetryPolicy(),
) -> MergeResult:
    """Merge the files whose banner is exactly the claims title, skipping any run where one is unreadable."""
    reports = inspect_reports(
        open_files(spark, landing),
        [CLAIMS],
        reading=banners.csv_cell,
        exact=True,
        any_case=True,
    )
    return _merge_complete_groups(
        reports.where(col("kind").isNotNull()), RUN_KEY, target, retry
    )


def _merge_complete_groups(
    reports: Reports, group_keys: tuple[str, ...], target: str, retry: RetryPolicy
) -> MergeResult:
    spark = reports.source.spark
    target = HadoopFiles(spark).require(target)
    reports = reports.stored()
    manifest = reports.manifest
    unreadable = manifest.where(~is_readable()).select(
        *group_keys, "file_name", col("fault").alias("reason")
    )
    failed_files = write_dataset(unreadable, f"{target}/failed_files", "parquet")

    complete_groups = (
        manifest.groupBy(*group_keys)
        .agg(bool_and(is_readable()).alias("complete"))
        .where("complete")
    )
    selected = reports.choose(
        salted_join(manifest, complete_groups, group_keys, ["file_name"])
    )
    layout = Layout(
        union_column_names(selected.manifest, [*group_keys, "file_name"]), group_keys
    )
    published = publish_dataset(
        merge_report_rows(selected, layout),
        target,
        CLAIMS.object_name,
        "parquet",
        retry,
    )
    validation = validate_parquet(
        spark, f"{target}/{CLAIMS.object_name}", skip=group_keys
    )
    log.info(
        "%s reads back with the schema %s",
        CLAIMS.object_name,
        published.schema.simpleString(),
    )
    return MergeResult(published, failed_files, validation)
