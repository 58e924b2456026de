"""Select and order each site's daily runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    explode,
    lag,
    lead,
    lit,
    size,
    when,
)

from claimloom.config import DEFAULT_KINDS, RUN_KEY, ReportKind
from claimloom.operators.skew import salted_join
from claimloom.sources.reports import Reports, is_routed


def get_latest_runs(df: DataFrame) -> DataFrame:
    """Return the latest run for each site."""
    return df.groupBy("site_id").agg(F.max("run_date").alias("run_date"))


def with_adjacent_runs(df: DataFrame) -> DataFrame:
    """Return each distinct run with its site's ``previous_run`` and ``next_run``. A site has one run per day."""
    site_window = Window.partitionBy("site_id").orderBy("run_date")
    adjacent_runs = {
        "previous_run": lag("run_date").over(site_window),
        "next_run": lead("run_date").over(site_window),
    }
    return df.select(*RUN_KEY).distinct().withColumns(adjacent_runs)


def filter_files_by_runs(files: DataFrame, runs: DataFrame) -> DataFrame:
    """Filter files to the given runs, adding the non-key columns of ``runs``."""
    return salted_join(files, runs, RUN_KEY, ["file_name"])


def get_latest_run_files(files: DataFrame) -> DataFrame:
    """Filter ``files`` to the latest run it contains for each site."""
    return filter_files_by_runs(files, get_latest_runs(files))


def filter_reports_by_runs(reports: Reports, runs: DataFrame) -> Reports:
    """Filter stored reports to the given runs. Non-key columns of ``runs`` are joined per file, not per record."""
    return reports.choose(filter_files_by_runs(reports.manifest, runs))


def kind_names(kinds: Sequence[ReportKind] = DEFAULT_KINDS) -> Column:
    return array(*(lit(kind.name) for kind in kinds))


def object_name_for_kind(kinds: Sequence[ReportKind] = DEFAULT_KINDS) -> Column:
    """Map a row's ``kind`` to the fixed object name it is published under."""
    return coalesce(
        *(when(col("kind") == kind.name, kind.object_name) for kind in kinds)
    )


def collect_missing_kinds(kinds: Sequence[ReportKind] = DEFAULT_KINDS) -> Column:
    """Return an aggregate expression over a manifest that lists the kinds with no routed file."""
    return array_except(kind_names(kinds), collect_set(when(is_routed(), col("kind"))))


def missing_kinds(
    reports: Reports,
    kinds: Sequence[ReportKind] = DEFAULT_KINDS,
    runs: DataFrame | None = None,
) -> DataFrame:
    """Return one row per run and ``kind`` with no routed file. ``runs`` defaults to the runs with a report file."""
    expected_runs = reports.runs() if runs is None else runs.select(*RUN_KEY)
    files = reports.manifest.unionByName(expected_runs, allowMissingColumns=True)
    missing_by_run = files.groupBy(*RUN_KEY).agg(
        collect_missing_kinds(kinds).alias("lacking")
    )
    return missing_by_run.select(*RUN_KEY, explode("lacking").alias("kind"))


def runs_with_all_kinds(
    manifest: DataFrame, kinds: Sequence[ReportKind] = DEFAULT_KINDS
) -> DataFrame:
    """Return the runs that have a routed file of every kind."""
    runs = manifest.groupBy(*RUN_KEY).agg(collect_missing_kinds(kinds).alias("lacking"))
    return runs.where(size("lacking") == 0).select(*RUN_KEY)
