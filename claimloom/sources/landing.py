"""List files in a landing area laid out as ``root/<site_id>/<folder>/<name>``, or in standalone run folders.

Tasks list one directory level at a time and the results are repartitioned, so neither the number of
sites nor one very large site is a bottleneck. Each row of ``ticks_df`` triggers a listing:
once for a single-row DataFrame, and repeatedly for a stream.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, posexplode, substring_index, when

from claimloom.functions.values import as_date, compact_date, parse_compact_date
from claimloom.session import repartition_across_cores
from claimloom.sources.files import FileSource, ListedFiles
from claimloom.sources.naming import folder_date
from claimloom.storage.distributed import list_entries
from claimloom.storage.hadoop import HadoopFiles
from claimloom.storage.scratch import materialize


def open_files(
    spark: SparkSession, landing: str | FileSource, run_date: date | str | None = None
) -> FileSource:
    """Return the files of a landing area or an existing source, optionally filtered to ``run_date``.

    If no site has a run but the root contains run folders, or is one itself, the root is treated as site 0.
    """
    date_filter = (
        None if run_date is None else col("folder") == compact_date(as_date(run_date))
    )
    if isinstance(landing, FileSource):
        return landing if date_filter is None else landing.where(date_filter)
    site_source = _materialize_listing(
        list_files(list_folders(create_single_tick(spark), landing, run_date))
    )
    if not _has_runs(site_source):
        folders_df = list_run_folders(enumerate_base_folders(spark, [landing]))
        fallback_source = _materialize_listing(
            list_files(
                folders_df if date_filter is None else folders_df.where(date_filter)
            )
        )
        if _has_runs(fallback_source):
            return fallback_source
    site_source.stray_folders = (
        _list_root_folders(create_single_tick(spark), landing)
        .where(col("site_id").isNull())
        .select("name")
    )
    return site_source


def open_site_files(spark: SparkSession, root: str | FileSource) -> FileSource:
    """Return the files at ``root/<site_id>/<name>``. An existing source is returned unchanged."""
    return (
        root
        if isinstance(root, FileSource)
        else _materialize_listing(
            _list_folder_files(
                _list_sites(create_single_tick(spark), root), ["site_id"]
            )
        )
    )


def open_folders(folders_df: DataFrame) -> FileSource:
    """Return a source for the files in the folders from ``list_folders`` or ``list_run_folders``."""
    return _materialize_listing(list_files(folders_df))


def create_single_tick(spark: SparkSession) -> DataFrame:
    return spark.range(1, numPartitions=1).toDF("tick")


def enumerate_base_folders(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return one row per folder, with its ``path`` and its index as ``site_id``. The folders must exist."""
    qualified_paths = [
        HadoopFiles(spark).require_reachable(str(path)) for path in paths
    ]
    base_folders_df = create_single_tick(spark).select(
        posexplode(lit(qualified_paths).cast("array<string>")).alias("site_id", "path")
    )
    return base_folders_df.withColumn("site_id", col("site_id").cast("bigint"))


def list_run_folders(base_folders_df: DataFrame) -> DataFrame:
    """List ``site_id``, ``folder`` and ``path`` for each base folder's subfolders, and for any date-named base folder."""
    subfolders_df = list_entries(
        repartition_across_cores(base_folders_df, "path"), keep=["site_id"]
    ).where("is_folder")
    dated_bases_df = base_folders_df.withColumn(
        "name", substring_index("path", "/", -1)
    )
    dated_bases_df = dated_bases_df.where(parse_compact_date(col("name")).isNotNull())
    return dated_bases_df.unionByName(
        subfolders_df.select(dated_bases_df.columns)
    ).select("site_id", col("name").alias("folder"), "path")


def list_folders(
    ticks_df: DataFrame, root: str, run_date: date | str | None = None
) -> DataFrame:
    """List ``site_id``, ``folder`` and ``path`` for every site's folders.

    With ``run_date``, return only that date's folder for each site, whether or not it exists.
    Otherwise, also include each folder's ``modified_at`` and the ``tick`` that triggered the listing.
    """
    sites_df = _list_sites(ticks_df, root)
    if run_date is not None:
        folder = compact_date(as_date(run_date))
        path = concat("path", lit(f"/{folder}"))
        return sites_df.select(
            "site_id", lit(folder).alias("folder"), path.alias("path")
        )
    folders_df = list_entries(
        repartition_across_cores(sites_df, "path"), keep=["tick", "site_id"]
    ).where("is_folder")
    return folders_df.select(
        "site_id", col("name").alias("folder"), "path", "modified_at", "tick"
    )


def list_files(folders_df: DataFrame) -> DataFrame:
    """List the files in the folders from ``list_folders``, non-recursively."""
    return _list_folder_files(folders_df, ["site_id", "folder"])


def _list_sites(ticks_df: DataFrame, root: str) -> DataFrame:
    return _list_root_folders(ticks_df, root).dropna(subset="site_id")


def _list_root_folders(ticks_df: DataFrame, root: str) -> DataFrame:
    root_df = ticks_df.withColumn(
        "path", lit(HadoopFiles(ticks_df.sparkSession).require_reachable(str(root)))
    )
    return (
        list_entries(root_df, keep=["tick"])
        .where("is_folder")
        .withColumn("site_id", _parse_site_id(col("name")))
    )


def _list_folder_files(folders_df: DataFrame, location_cols: list[str]) -> DataFrame:
    files_df = list_entries(
        repartition_across_cores(folders_df, "path"), keep=location_cols
    ).where(~col("is_folder"))
    return files_df.select(
        *location_cols,
        col("name").alias("file_name"),
        "modified_at",
        "size_bytes",
        "path",
    )


def _materialize_listing(listing_df: DataFrame) -> ListedFiles:
    """Materialize the listing so downstream stages and task retries see the same files while new ones arrive."""
    return ListedFiles(materialize(listing_df, "listing"))


def _has_runs(source: FileSource) -> bool:
    return not source.listing().where(folder_date().isNotNull()).isEmpty()


def _parse_site_id(name: Column) -> Column:
    """Parse a folder name as a site ID. Only canonical integers are accepted, so ``007`` cannot collide with ``7``."""
    site_id = name.try_cast("bigint")
    return when(site_id.cast("string") == name, site_id)
