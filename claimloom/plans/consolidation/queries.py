"""Queries that build datasets from landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count, count_if, lit

from claimloom.analytics.quality import column_fill_stats
from claimloom.config import (
    CLAIM_COLUMNS,
    CLAIMS,
    DENIAL_COLUMNS,
    DENIALS,
    RUN_KEY,
    SUBMISSION_COLUMNS,
    SUBMISSIONS,
    ReportKind,
)
from claimloom.functions.columns import unnest
from claimloom.jobs import consolidate, incremental, merge, repair, run_folders, typed
from claimloom.operators.clean import nullify_missing_cells
from claimloom.operators.typed import CLAIM_PARSERS
from claimloom.operators.union import select_report_columns, union_kind_tables
from claimloom.plans.inputs import SINGLE_DAY, load_archive, restore_to_scratch_folder
from claimloom.sources.files import ListedFiles
from claimloom.sources.landing import open_files
from claimloom.sources.naming import folder_date
from claimloom.sources.reports import inspect_files
from claimloom.storage.scratch import create_scratch_folder


def consolidate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and publish all three datasets, and return fill statistics per run, kind and column.

    Consumers get three tables instead of many exports with varying schemas.
    """
    landing_dir = restore_to_scratch_folder(spark, data_dir)
    output_dir = create_scratch_folder(spark, "output")
    return _summarize_written_text(
        consolidate.consolidate_reports(spark, landing_dir, output_dir)
    )


def consolidate_matched_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate with renamed and padded columns mapped to the known ones, and return fill statistics per column.

    A renamed column would otherwise look like missing data.
    """
    files = load_archive(spark, data_dir)
    output_dir = create_scratch_folder(spark, "output")
    result = consolidate.consolidate_reports(
        spark, files, output_dir, keep_snapshots=False, match_columns=True
    )
    return _summarize_written_text(result)


def _summarize_written_text(result: consolidate.ConsolidationResult) -> DataFrame:
    summary = union_kind_tables(
        {kind: column_fill_stats(df) for kind, df in result.datasets.items()}
    )
    return summary.select(
        *RUN_KEY, "kind", "column_name", "n_rows", "n_filled", "n_chars"
    )


def consolidate_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned claims from all runs, as stored in Parquet.

    The portal only exports claims in six-month windows.
    """
    return select_report_columns(
        _consolidate_kind(spark, data_dir, CLAIMS), CLAIM_COLUMNS
    )


def consolidate_denials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned denials from all runs, as stored in CSV.

    This is the worklist for following up on denied claims.
    """
    return select_report_columns(
        _consolidate_kind(spark, data_dir, DENIALS), DENIAL_COLUMNS
    )


def consolidate_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned submission dates from all runs, as stored in CSV.

    The claims export does not include submission dates.
    """
    return select_report_columns(
        _consolidate_kind(spark, data_dir, SUBMISSIONS), SUBMISSION_COLUMNS
    )


def _consolidate_kind(
    spark: SparkSession, data_dir: str, kind: ReportKind
) -> DataFrame:
    landing_dir = restore_to_scratch_folder(spark, data_dir)
    output_dir = create_scratch_folder(spark, "output")
    return consolidate.consolidate_reports(
        spark, landing_dir, output_dir, only=[kind], keep_snapshots=False
    ).datasets[kind]


def consolidate_one_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean a single day and return file, record and cleaned row counts per site and kind.

    The cost of the daily job must not grow with the size of the landing area.
    """
    return consolidate.consolidate_one_day(
        spark,
        load_archive(spark, data_dir),
        create_scratch_folder(spark, "output"),
        SINGLE_DAY,
    )


def consolidate_run_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate each dated folder in place and return column, row and text statistics per dataset.

    A site that keeps its own download folder needs no landing area.
    """
    site_path = concat_ws(
        "/", lit(restore_to_scratch_folder(spark, data_dir)), "site_id"
    )
    base_paths = (
        load_archive(spark, data_dir)
        .listing()
        .select("site_id")
        .distinct()
        .withColumn("path", site_path)
    )
    return run_folders.consolidate_run_folders(spark, base_paths).datasets


def replace_run_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily snapshots from on-time files, reprocess one day including its late files, and return row counts.

    A late-arriving file should only require rewriting one day, not the whole store.
    """
    files = load_archive(spark, data_dir)
    snapshot_dir = create_scratch_folder(spark, "snapshots")
    modified_date = col("modified_at").cast("date")
    incremental.store_run_snapshots(
        spark, files.where(modified_date <= folder_date()), snapshot_dir
    )
    snapshots = union_kind_tables(
        incremental.store_run_snapshots(spark, files, snapshot_dir, SINGLE_DAY)
    )
    return snapshots.groupBy(*RUN_KEY, "kind").agg(
        count("*").alias("n_rows"),
        count_if(modified_date > col("run_date")).alias("n_late_rows"),
    )


def merge_plain_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw rows of exports without a banner, for sites whose files are all readable.

    Legacy exports are preserved exactly as delivered.
    """
    input_dir = restore_to_scratch_folder(spark, data_dir, "plain_files")
    return select_report_columns(
        merge.merge_plain_files(
            spark, input_dir, create_scratch_folder(spark, "output")
        ).rows,
        CLAIM_COLUMNS,
    )


def validate_merged_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the exports without a banner, read the output back in full, and return fill statistics per column.

    This catches corrupt files before downstream consumers read them.
    """
    files = load_archive(spark, data_dir, "plain_files")
    return merge.merge_plain_files(
        spark, files, create_scratch_folder(spark, "output")
    ).validation


def publish_claims_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the raw rows of exports whose banner exactly matches the claims title.

    Some consumers need the values as exported, with similarly titled reports excluded.
    """
    result = merge.publish_claims_only(
        spark,
        restore_to_scratch_folder(spark, data_dir),
        create_scratch_folder(spark, "target"),
    )
    return select_report_columns(result.rows, CLAIM_COLUMNS)


def rewrite_typed_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite each run's denials and submissions with inferred types, and return the written records.

    Spreadsheets and loaders mishandle title lines and padded numbers.
    """
    target_dir = create_scratch_folder(spark, "target")
    selected_files = typed.rewrite_typed_reports(
        spark, load_archive(spark, data_dir), target_dir
    )
    lineage = selected_files.select(
        *RUN_KEY, "folder", col("object_name").alias("file_name"), "kind", "file_id"
    )
    published_files = ListedFiles(
        open_files(spark, target_dir)
        .listing()
        .join(lineage, ["site_id", "folder", "file_name"])
    )
    blocks = nullify_missing_cells(
        inspect_files(published_files, has_banner=False).blocks()
    )
    return unnest(
        blocks.select(*RUN_KEY, "kind", "file_id", "records"), "records", "cells"
    )


def load_typed_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned claims with typed ids, dates and charges, and the malformed columns of each row.

    Aggregations and date arithmetic need typed columns, and malformed values must not be dropped silently.
    """
    claims = typed.load_typed_claims(
        spark, load_archive(spark, data_dir), create_scratch_folder(spark, "output")
    )
    return claims.select(*RUN_KEY, *CLAIM_PARSERS, "bad_columns")


def remove_surviving_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write fully deduplicated datasets and report the source of the duplicates per run and kind.

    Per-file cleaning leaves residual duplicates that inflate totals.
    """
    return repair.remove_surviving_duplicates(
        spark, load_archive(spark, data_dir), create_scratch_folder(spark, "output")
    )
