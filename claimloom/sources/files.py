"""Represent exported files as DataFrame rows, backed by a file system or an archive table.

Each row has ``site_id``, ``file_name`` and ``size_bytes``. Files from daily runs also have
``folder`` and ``modified_at``. Any additional archive columns are passed through.

Small files are read whole into ``raw_content``. Large files never are: ``claimloom.sources.splits``
splits them across multiple tasks.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple, Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    floor,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from claimloom.operators.skew import salted_join
from claimloom.session import estimated_bytes, repartition_across_cores, get_parallelism
from claimloom.storage.distributed import (
    write_raw_content,
    read_bytes,
    with_file_operation_result,
)
from claimloom.storage.scratch import materialize, create_scratch_folder
from claimloom.storage.tasks import TaskFiles

SMALL_FILE_SETTING = "spark.claimloom.smallFileBytes"
DEFAULT_SMALL_FILE_BYTES = 4 << 20

BYTES_PER_TASK = 128 << 20
# File groups are divided into splits, and each task gets about this many, which balances the load.
SPLITS_PER_TASK = 4


def get_small_file_threshold(spark: SparkSession) -> int:
    """Return the maximum size, in bytes, of a file that is read whole."""
    return int(spark.conf.get(SMALL_FILE_SETTING, str(DEFAULT_SMALL_FILE_BYTES)))


def is_small_file(spark: SparkSession) -> Column:
    return col("size_bytes") <= get_small_file_threshold(spark)


class SizeTotals(NamedTuple):
    """Total bytes in small files and in large files."""

    small: int
    large: int


class FileSource(ABC):
    """A fixed collection of exported files."""

    # The ``name`` of each landing folder that was skipped because it is not a valid site ID.
    stray_folders: DataFrame | None = None

    def __init__(self, files_df: DataFrame) -> None:
        self.files = files_df
        self.spark = files_df.sparkSession
        self.path_columns = [
            name
            for name in ("site_id", "folder", "file_name")
            if name in files_df.columns
        ]

    def listing(self) -> DataFrame:
        """Return the metadata of every file, without its content."""
        return self.files.drop("raw_content")

    def where(self, condition: Column) -> Self:
        """Filter files by a condition on their metadata. Excluded files are never opened."""
        return type(self)(self.files.where(condition))

    @abstractmethod
    def only(self, selected_df: DataFrame) -> ListedFiles:
        """Keep the files present in the materialized ``selected_df``. Excluded files are never inspected."""

    @cached_property
    def sizes(self) -> SizeTotals:
        return self._measure(self.files)

    @cached_property
    def large_files(self) -> DataFrame | None:
        """The listing of large files, each with a ``path`` that tasks can read, or None if all files are small."""
        if not self.sizes.large:
            return None
        return materialize(
            self.addressed(self.files.where(~is_small_file(self.spark))), "large-files"
        )

    @abstractmethod
    def scan(self, together: Sequence[str] = ()) -> DataFrame:
        """Return small files with their ``raw_content``. Large files may be included, without content."""

    def read_small(self) -> DataFrame:
        """Return only the small files, with their ``raw_content``."""
        return self.scan().where(is_small_file(self.spark))

    @abstractmethod
    def addressed(self, files_df: DataFrame) -> DataFrame:
        """Replace the content of scanned files with its storage location, for use by ``read_chosen``."""

    def note_sizes(self, scanned: DataFrame) -> None:
        """Cache ``sizes`` from a materialized ``scan`` result that still includes large files, if that saves a scan."""

    def read_chosen(
        self, selected_df: DataFrame, together: Sequence[str] = ()
    ) -> DataFrame:
        """Read ``raw_content`` for the small files in an ``addressed`` result. Content is never joined or shuffled.

        Files with the same values in the ``together`` columns are colocated in as few tasks as load
        balancing allows, so a write partitioned by those columns produces few output files.
        """
        files_df = selected_df.where(is_small_file(self.spark))
        # Files that fit in a single split cannot overload a task, so size-based balancing is unnecessary.
        fits_one_split = self.sizes.small <= BYTES_PER_TASK // SPLITS_PER_TASK
        n_bytes = (
            self.sizes.small
            if fits_one_split or selected_df is self.files
            else self._measure(files_df).small
        )
        n_tasks = self.task_count(n_bytes)
        if not together:
            partitioned_df = files_df.repartition(n_tasks, *self.path_columns)
        elif fits_one_split:
            partitioned_df = files_df.repartitionByRange(
                n_tasks, *together, *self.path_columns
            )
        else:
            assigned_df = self._assign_tasks(
                files_df, together, n_tasks, max(n_bytes / n_tasks / SPLITS_PER_TASK, 1)
            )
            partitioned_df = assigned_df.repartitionById(n_tasks, "_task").drop("_task")
        return read_bytes(partitioned_df, _start_byte(files_df), "size_bytes")

    @abstractmethod
    def read_first_lines(self) -> DataFrame:
        """Return every file, regardless of size, with at least its first line in ``raw_content``."""

    def task_count(self, n_bytes: int) -> int:
        """Return the number of tasks to use for ``n_bytes`` of input."""
        return max(get_parallelism(self.spark), math.ceil(n_bytes / BYTES_PER_TASK))

    def _measure(self, files_df: DataFrame) -> SizeTotals:
        size = col("size_bytes")
        is_small = is_small_file(self.spark)
        totals = files_df.agg(
            F.sum(when(is_small, size)), F.sum(when(~is_small, size))
        ).first()
        return SizeTotals(*(total or 0 for total in totals))

    def _assign_tasks(
        self,
        files_df: DataFrame,
        together: Sequence[str],
        n_tasks: int,
        split_bytes: float,
    ) -> DataFrame:
        """Add a ``_task`` partition ID. Each group spans consecutive tasks, one per split, starting at its key's hash."""
        n_splits = floor(F.sum("size_bytes") / split_bytes) + 1
        split_counts_df = files_df.groupBy(*together).agg(n_splits.alias("_n_shares"))
        split_index = pmod(xxhash64(*self.path_columns), col("_n_shares"))
        task_id = pmod(F.hash(*together) + split_index, lit(n_tasks)).cast("int")
        return (
            salted_join(files_df, split_counts_df, together, self.path_columns)
            .withColumn("_task", task_id)
            .drop("_n_shares")
        )


class ListedFiles(FileSource):
    """Files on a file system, listed with ``path`` and ``size_bytes``. Bytes appended after listing are not read."""

    def only(self, selected_df: DataFrame) -> ListedFiles:
        return ListedFiles(
            self.files.join(
                selected_df.select(self.path_columns), self.path_columns, "left_semi"
            )
        )

    def scan(self, together: Sequence[str] = ()) -> DataFrame:
        return self.read_chosen(self.files, together)

    def addressed(self, files_df: DataFrame) -> DataFrame:
        return files_df.drop("raw_content")

    def read_first_lines(self) -> DataFrame:
        files_df = self.files.repartition(
            self.task_count(sum(self.sizes)), *self.path_columns
        )
        content_field = pa.field("raw_content", pa.binary())
        return with_file_operation_result(
            files_df,
            content_field,
            TaskFiles.read_first_line,
            "path",
            _start_byte(files_df),
            "size_bytes",
        )


class FileArchive(FileSource):
    """Files stored as table rows, with their content in ``raw_content``.

    A job that materializes its inspection results scans the table once, and again only if that scan finds a large
    file. A query that materializes nothing must check for large files first, unless the table has ``size_bytes``.
    """

    def __init__(self, table: DataFrame) -> None:
        size = octet_length("raw_content").cast("bigint")
        super().__init__(
            table
            if "size_bytes" in table.columns
            else table.withColumn("size_bytes", size)
        )

    def only(self, selected_df: DataFrame) -> ListedFiles:
        """Keep the selected files. They are in run folders, so at most one folder per day of history is collected."""
        pruned_source = self.where(
            col("folder").isin(selected_df.agg(collect_set("folder")).first()[0])
        )
        return ListedFiles(
            materialize(pruned_source.addressed(pruned_source.files), "listing")
        ).only(selected_df)

    def read_all(self) -> DataFrame:
        """Return every file, including large ones, in full. Repartition only if the archive is too small to use all cores."""
        needs_repartition = (
            estimated_bytes(self.files)
            < get_parallelism(self.spark) * BYTES_PER_TASK // SPLITS_PER_TASK
        )
        return (
            repartition_across_cores(self.files, *self.path_columns)
            if needs_repartition
            else self.files
        )

    def scan(self, together: Sequence[str] = ()) -> DataFrame:
        """Scan the table, ignoring ``together`` because colocating files would shuffle their content."""
        return self.read_all().withColumn(
            "raw_content", when(is_small_file(self.spark), col("raw_content"))
        )

    def addressed(self, files_df: DataFrame) -> DataFrame:
        """Write content to a scratch folder, since a table cell cannot be fetched individually or split across tasks."""
        return write_raw_content(
            files_df,
            create_scratch_folder(self.spark, "archived"),
            get_small_file_threshold(self.spark),
        )

    def note_sizes(self, scanned: DataFrame) -> None:
        self.sizes = self._measure(scanned)

    def read_first_lines(self) -> DataFrame:
        return self.files


def _start_byte(files_df: DataFrame) -> Column:
    return col("start_byte") if "start_byte" in files_df.columns else lit(0)
