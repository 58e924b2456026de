"""Streaming jobs that track download completion for individual files and whole runs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, row_number, when

from claimloom.config import EXPECTED_FILES, FILE_KEY, RUN_KEY
from claimloom.operators.polls import (
    DOWNLOAD_TIMEOUT_SECONDS,
    file_count_status,
    classify_downloads,
    summarize_poll_blocks,
)
from claimloom.sinks.steps import KeyedTable
from claimloom.sources.naming import list_report_files
from claimloom.storage.scratch import materialize
from claimloom.streaming.base import StreamJob

_RUN_SCHEMA = "site_id bigint, run_date date"


class BatchGateStream(StreamJob):
    """Count each run's CSV files and release the run when its count equals ``expected`` after a micro-batch.

    Counts only increase, and update mode emits a count only when it changes, so no run is released twice.
    ``on_ready`` is called with each batch's released runs and may receive the same runs again after a failure.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        expected: int = EXPECTED_FILES,
        on_ready: Callable[[DataFrame], None] | None = None,
    ) -> None:
        super().__init__(spark, output)
        self.expected, self.on_ready = expected, on_ready
        self._releases = self.table("releases")
        self._counts = KeyedTable(
            self.table("counts"),
            f"{_RUN_SCHEMA}, moment timestamp_ntz, n_files bigint",
            [*RUN_KEY, "moment"],
        )

    def transform(self, files_df: DataFrame) -> DataFrame:
        """Count files per run and modification time, plus a total per run with a null ``moment``."""
        moment_col = explode(array(lit(None), col("modified_at")))
        exploded_df = list_report_files(files_df, any_case=True).withColumn(
            "moment", moment_col
        )
        return exploded_df.groupBy(*RUN_KEY, "moment").agg(count("*").alias("n_files"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        changed_df = materialize(batch_df, "counts")
        if changed_df.isEmpty():
            return
        self._counts.upsert(batch_id, changed_df)
        ready_df = changed_df.where(
            col("moment").isNull() & (col("n_files") == self.expected)
        )
        self._releases.write(batch_id, ready_df.select(*RUN_KEY))
        if self.on_ready:
            self.on_ready(self._releases.read(_RUN_SCHEMA, [batch_id]))

    def releases(self) -> DataFrame:
        """Return the released runs, with the ID of the releasing micro-batch in ``step``."""
        return self._releases.read_with_step(_RUN_SCHEMA)

    def status(self) -> DataFrame:
        """Return each run's file count, status (missing, ready or excess) and the time it reached ``expected``."""
        counts_df = self._counts.read()
        moment_col = col("moment")
        # The run total sorts first; only the next ``expected`` timestamps can affect the result.
        window = Window.partitionBy(*RUN_KEY).orderBy(moment_col.asc_nulls_first())
        earliest_df = counts_df.withColumn("place", row_number().over(window)).where(
            col("place") <= self.expected + 1
        )
        cumulative_df = earliest_df.withColumn(
            "reached", F.sum(when(moment_col.isNotNull(), col("n_files"))).over(window)
        )
        runs_df = cumulative_df.groupBy(*RUN_KEY).agg(
            F.max("n_files").alias("n_files"),
            F.min(when(col("reached") >= self.expected, moment_col)).alias(
                "completed_at"
            ),
        )
        status = file_count_status(col("n_files"), self.expected).otherwise("ready")
        return runs_df.select(
            *RUN_KEY, "n_files", status.alias("status"), "completed_at"
        )


class FinishedDownloadStream(StreamJob):
    """Detect finished downloads from folder polls, which may arrive out of order."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self._blocks = KeyedTable(
            self.table("poll_blocks"),
            f"{_RUN_SCHEMA}, file_name string, block bigint, first_poll_at timestamp_ntz, last_poll_at timestamp_ntz, "
            "settled struct<poll_no: bigint, size_bytes: bigint, polled_at: timestamp_ntz>",
            [*FILE_KEY, "block"],
        )

    def transform(self, polls_df: DataFrame) -> DataFrame:
        return summarize_poll_blocks(polls_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._blocks.upsert(batch_id, batch_df)

    def outcomes(self, timeout_seconds: int = DOWNLOAD_TIMEOUT_SECONDS) -> DataFrame:
        """Classify each file as ``finished``, ``waiting`` or ``timed_out`` based on all polls so far."""
        return classify_downloads(self._blocks.read(), timeout_seconds)
