"""Folder and file naming conventions, used to derive run dates and identify report files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws

from claimloom.config import FILE_KEY
from claimloom.functions.columns import built_once
from claimloom.functions.values import parse_compact_date


@built_once
def folder_date() -> Column:
    """Parse the ``folder`` column as a date, returning null if it is not a run folder."""
    return parse_compact_date(col("folder"))


def with_run_date(df: DataFrame) -> DataFrame:
    """Add ``run_date``, parsed from the folder name, and drop rows whose folder name is not a date."""
    return df.withColumn("run_date", folder_date()).where(col("run_date").isNotNull())


def has_csv_suffix(any_case: bool = False) -> Column:
    """Check whether the file name matches ``*.csv``, which excludes partial downloads."""
    file_name = col("file_name")
    return file_name.rlike(r"(?i)\.csv\z") if any_case else file_name.endswith(".csv")


def is_report_file(any_case: bool = False) -> Column:
    """Check whether a file is a CSV in a run folder, i.e. a folder whose entire name is a date."""
    return has_csv_suffix(any_case) & folder_date().isNotNull()


def list_report_files(listing_df: DataFrame, any_case: bool = False) -> DataFrame:
    """Filter a listing to report files and add their ``run_date``."""
    return with_run_date(listing_df.where(has_csv_suffix(any_case)))


def get_file_key_columns(files_df: DataFrame) -> list[str]:
    """Return the key columns that identify a report file: its run and name, plus ``file_id`` if present."""
    return [name for name in ("file_id", *FILE_KEY) if name in files_df.columns]


def file_label(files_df: DataFrame) -> Column:
    """Return a single-column file identifier: ``file_id`` if present, otherwise the path relative to the landing root."""
    return (
        col("file_id")
        if "file_id" in files_df.columns
        else concat_ws("/", "site_id", "folder", "file_name")
    )
