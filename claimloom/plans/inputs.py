"""Reference dates and file sources shared by the built-in queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimloom.config import FILE_KEY
from claimloom.operators.windows import WindowRule
from claimloom.sinks.files import restore_archive
from claimloom.sources.files import FileArchive
from claimloom.sources.naming import with_run_date
from claimloom.sources.reports import Reports, inspect_reports
from claimloom.sources.tables import read_table
from claimloom.storage.scratch import create_scratch_folder

AS_OF = date(2026, 1, 4)
PREVIOUS_LOAD = date(2026, 1, 1)
SINGLE_DAY = date(2026, 1, 2)
TRAINING_CUTOFF = date(2025, 1, 1)

WINDOWS = WindowRule()
HISTORY = WINDOWS.history(AS_OF)


def load_archive(
    spark: SparkSession, data_dir: str, table: str = "landed_files"
) -> FileArchive:
    """Load a table from the data directory as a file archive."""
    return FileArchive(read_table(spark, data_dir, table))


def load_landed_reports(spark: SparkSession, data_dir: str) -> Reports:
    """Load the landed files and inspect those that are reports."""
    return inspect_reports(load_archive(spark, data_dir))


def restore_to_scratch_folder(
    spark: SparkSession, data_dir: str, table: str = "landed_files"
) -> str:
    """Restore the table's files to their relative paths in a new scratch folder and return its path."""
    landing_dir = create_scratch_folder(spark, "landing")
    restore_archive(load_archive(spark, data_dir, table), landing_dir)
    return landing_dir


def with_file_ids(df: DataFrame, archive: FileArchive) -> DataFrame:
    """Prepend the archive's ``file_id`` column, since files read from a folder are identified only by path."""
    file_ids_df = with_run_date(archive.listing()).select(*FILE_KEY, "file_id")
    return df.join(file_ids_df, list(FILE_KEY)).select("file_id", *df.columns)
