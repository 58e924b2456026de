"""Queries that run the daily refresh and publish datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, datediff, lit
from pyspark.sql.types import StringType

from claimloom.config import CLAIMS, DENIALS, ReportKind
from claimloom.functions.text import total_length
from claimloom.functions.values import MONEY_TOTAL_TYPE
from claimloom.jobs import backfill, daily, distribute
from claimloom.operators.runs import get_latest_runs
from claimloom.operators.union import union_kind_tables, compute_row_text_lengths
from claimloom.plans.inputs import (
    AS_OF,
    HISTORY,
    WINDOWS,
    load_archive,
    restore_to_scratch_folder,
)
from claimloom.sources.landing import open_site_files
from claimloom.sources.published import read_record_texts
from claimloom.sources.reports import list_runs
from claimloom.sources.tables import read_table, read_tables
from claimloom.storage.hadoop import mounted
from claimloom.storage.scratch import materialize, create_scratch_folder


def daily_refresh_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each site's latest complete run and return that run, its row counts and the withheld runs per site.

    A partial delivery must never overwrite the previous complete one.
    """
    landing_dir = restore_to_scratch_folder(spark, data_dir)
    polls_df = read_table(spark, data_dir, "folder_polls")
    return daily.daily_refresh_landed(
        spark, landing_dir, polls_df, create_scratch_folder(spark, "target")
    )


def daily_refresh_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a full reload of the portal's tables and return totals per site, report kind and export window.

    No download is needed when the source tables can be read directly.
    """
    source_dfs = read_tables(spark, data_dir, "claims", "submissions", "denials")
    published_by_kind = daily.daily_refresh_from_source(
        *source_dfs, HISTORY.start, AS_OF, create_scratch_folder(spark, "target")
    )
    metrics_df = union_kind_tables(
        {
            kind: _select_metrics(kind, table)
            for kind, table in published_by_kind.items()
        }
    )
    return metrics_df.groupBy("site_id", "kind", "window_start").agg(
        count("*").alias("n_rows"),
        count_distinct("claim_id").alias("n_claims"),
        F.sum("n_chars").alias("n_chars"),
        F.sum("charge").cast(MONEY_TOTAL_TYPE).alias("total_charge"),
    )


def _select_metrics(kind: ReportKind, table: DataFrame) -> DataFrame:
    window_start = (
        WINDOWS.window_start(col("claim_created_date"))
        if kind == CLAIMS
        else lit(HISTORY.start)
    )
    string_columns = (
        col(field.name)
        for field in table.schema
        if isinstance(field.dataType, StringType)
    )
    charge = col("total_charge") if "total_charge" in table.columns else lit(None)
    return table.select(
        "site_id",
        "claim_id",
        window_start.alias("window_start"),
        total_length(string_columns).alias("n_chars"),
        charge.alias("charge"),
    )


def resume_publication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the objects in each site's latest run that lack a verified upload.

    Returns the action taken per site and object. Avoids repeating completed uploads after an outage.
    """
    attempts_df = read_table(spark, data_dir, "upload_attempts")
    return distribute.resume_publication(
        spark,
        load_archive(spark, data_dir),
        attempts_df,
        create_scratch_folder(spark, "target"),
    )


def publish_by_practice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one claims dataset per practice and return its site count, row count and run date range.

    A practice may only access data from its own sites.
    """
    published_df = distribute.publish_by_practice(
        spark, load_archive(spark, data_dir), create_scratch_folder(spark, "target")
    )
    totals_df = published_df.groupBy("practice_id").agg(
        count_distinct("site_id").alias("n_sites"),
        count("*").alias("n_rows"),
        F.min("run_date").alias("oldest_run"),
        F.max("run_date").alias("newest_run"),
    )
    enriched_df = totals_df.join(
        read_table(spark, data_dir, "practices"), "practice_id", "left"
    )
    return enriched_df.select(
        "practice_id", "practice_name", "n_sites", "n_rows", "oldest_run", "newest_run"
    )


def publish_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each site's latest complete run, using a session-configured store as both source and target.

    Describes each object as read back. Exports and datasets usually live in object storage, not on local disk.
    """
    with mounted(
        spark,
        landing=restore_to_scratch_folder(spark, data_dir),
        container=create_scratch_folder(spark, "container"),
    ) as store_uri:
        return materialize(
            distribute.publish_to_store(
                spark, f"{store_uri}/landing", f"{store_uri}/container"
            ),
            "objects",
        )


def fill_lost_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing exports by publishing each export from the latest run that contains it.

    Returns the source run, row count and staleness per site and export. A single failed download
    should not make half a year of claims unavailable to consumers.
    """
    archive = load_archive(spark, data_dir)
    published_by_kind = backfill.backfill_missing_exports(
        spark, archive, create_scratch_folder(spark, "target"), WINDOWS
    )
    row_lengths_df = union_kind_tables(
        {kind: compute_row_text_lengths(df) for kind, df in published_by_kind.items()}
    )
    export_totals_df = row_lengths_df.groupBy(
        "site_id", "kind", "window_start", "source_run"
    ).agg(count("*").alias("n_rows"), F.sum("n_chars").alias("n_chars"))
    joined_df = export_totals_df.join(get_latest_runs(list_runs(archive)), "site_id")
    return joined_df.withColumn("days_stale", datediff("run_date", "source_run")).drop(
        "run_date"
    )


def publish_single_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each site's denials as a single CSV file and return the raw text of every record written.

    Some consumers read from a fixed path and do not support part files.
    """
    target_dir = create_scratch_folder(spark, "target")
    distribute.publish_denials_files(read_table(spark, data_dir, "denials"), target_dir)
    denial_files = open_site_files(spark, target_dir).where(
        col("file_name") == DENIALS.object_name
    )
    return read_record_texts(denial_files).select("site_id", "is_header", "csv_record")
