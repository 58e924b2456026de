"""File-level queries covering titles, read errors, records and headers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimloom.analytics import headers, routing
from claimloom.jobs import repair
from claimloom.jobs.consolidate import write_skipped_files
from claimloom.learning import column_matching
from claimloom.operators import typed
from claimloom.plans.inputs import (
    load_archive,
    load_landed_reports,
    restore_to_scratch_folder,
    with_file_ids,
)
from claimloom.sources import reports
from claimloom.sources.landing import open_files
from claimloom.storage.scratch import create_scratch_folder


def report_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each run's CSV files in the landing folder with their size, three parsed title variants and report kind.

    Shows what has landed while reading only one line per file.
    """
    manifest_df = reports.build_report_manifest(
        open_files(spark, restore_to_scratch_folder(spark, data_dir))
    )
    return with_file_ids(manifest_df, load_archive(spark, data_dir))


def quarantine_bad_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the list of report files skipped by consolidation, with the reason for each.

    Skipped files have to be downloaded again or repaired.
    """
    return write_skipped_files(
        load_landed_reports(spark, data_dir), create_scratch_folder(spark, "output")
    )


def parse_report_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records of every readable report file with row numbers; row 0 is the header.

    Allows a suspect value to be traced back to its position in the export.
    """
    return reports.read_numbered_records(load_landed_reports(spark, data_dir)).select(
        "file_id", "row_no", "cells"
    )


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the data type of each column in each readable report file.

    A column that falls back to text indicates a malformed value.
    """
    column_types_df = typed.infer_column_types(
        load_landed_reports(spark, data_dir).readable().blocks()
    )
    return column_types_df.select(
        "file_id", "position", "column_name", "column_type", "non_null"
    )


def salvage_damaged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover valid records from corrupt files and return the recovered and lost record counts per file.

    Otherwise, a single malformed line drops half a year of claims.
    """
    recovery_stats_df = repair.salvage_damaged_files(
        spark, load_archive(spark, data_dir), create_scratch_folder(spark, "output")
    )
    return recovery_stats_df.select("file_id", "kind", "encoding", "n_saved", "n_lost")


def route_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a report kind for each readable file whose title does not match one.

    A report whose title changed would otherwise be silently excluded from its dataset.
    """
    suggestions_df = routing.route_by_header(load_landed_reports(spark, data_dir))
    return suggestions_df.select("file_id", "title", "suggested_kind", "similarity")


def union_column_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schema that a union by name produces for each run's datasets.

    Distinguishes missing columns from empty values.
    """
    return headers.union_column_order(load_landed_reports(spark, data_dir))


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift: columns added to or removed from a site's reports between runs.

    The portal changes its reports without notice.
    """
    return headers.header_drift(load_landed_reports(spark, data_dir))


def match_renamed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each file's unexpected columns to the known columns they rename or duplicate.

    Allows the matches to be reviewed manually before they are applied.
    """
    return column_matching.match_renamed_columns(load_landed_reports(spark, data_dir))
