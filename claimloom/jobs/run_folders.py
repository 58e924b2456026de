"""Clean plain daily download folders and write each folder's datasets next to its source files."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, lit

from claimloom.config import DEFAULT_KINDS, RUN_KEY, ReportKind
from claimloom.operators.runs import missing_kinds
from claimloom.operators.skew import salted_join
from claimloom.sinks.owned import describe_datasets, publish_parts, write_parts
from claimloom.sinks.retry import RetryPolicy
from claimloom.sources.landing import (
    list_run_folders,
    enumerate_base_folders,
    open_folders,
)
from claimloom.sources.naming import folder_date, with_run_date
from claimloom.sources.reports import inspect_reports, skipped_files
from claimloom.storage.scratch import materialize

OUTPUT_FOLDER = "cleaned"


@dataclass(frozen=True)
class RunFolderResult:
    """The written datasets (columns, row count and text length as read back), plus skipped or missing inputs."""

    datasets: DataFrame
    skipped_files: DataFrame
    other_folders: DataFrame
    missing_kinds: DataFrame


def consolidate_run_folders(
    spark: SparkSession,
    base_folders: str | Sequence[str] | DataFrame,
    kinds: Sequence[ReportKind] = DEFAULT_KINDS,
    retry: RetryPolicy = RetryPolicy(),
) -> RunFolderResult:
    """Overwrite ``<base>/<MMDDYYYY>/cleaned/<object_name>`` for every run folder and kind that has a routed file.

    A base folder is either a parent of run folders, with any name, or a single run folder. ``base_folders``
    is one or more paths, assigned ``site_id`` 0, 1 and so on, or a DataFrame of ``site_id`` and fully
    qualified ``path``. Each dataset has exactly the columns of its own source files. Subfolders of a run
    are never read, and no other file is modified.
    """
    if not isinstance(base_folders, DataFrame):
        base_folders = enumerate_base_folders(
            spark, [base_folders] if isinstance(base_folders, str) else base_folders
        )
    folders = materialize(
        list_run_folders(base_folders.select("site_id", "path")), "folders"
    )
    runs = with_run_date(folders)
    reports = inspect_reports(open_folders(runs), kinds).stored()

    output_paths = runs.select(
        *RUN_KEY, concat("path", lit(f"/{OUTPUT_FOLDER}")).alias("output")
    )
    parts = salted_join(
        write_parts(reports.routed(), RUN_KEY, [], kinds),
        output_paths,
        RUN_KEY,
        ["part"],
    )
    publish_parts(parts, col("output"), lit(""), retry)

    datasets = parts.select(*RUN_KEY, "object_name", "output").distinct()
    is_output = col("path").rlike(rf"/[0-9]{{8}}/{OUTPUT_FOLDER}\z")
    return RunFolderResult(
        describe_datasets(datasets, concat_ws("/", "output", "object_name")).drop(
            "output"
        ),
        skipped_files(reports.manifest),
        folders.where(folder_date().isNull() & ~is_output),
        missing_kinds(reports, kinds, runs),
    )
