"""Base class for streaming jobs, with checkpointing and an idempotent micro-batch sink."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from claimloom.sinks.steps import VersionedTable
from claimloom.storage.scratch import scratch_space


class StreamJob(ABC):
    """A streaming job that keeps its tables and checkpoint under ``output`` and resumes from there on restart."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark = spark
        self.output = output

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including all stateful operations."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch as version ``batch_id`` of the job's tables."""

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval`` (e.g. ``"30 seconds"``) or, if unset, with ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
        )
        return (
            writer.option("checkpointLocation", f"{self.output}/_checkpoint")
            .foreachBatch(self._process)
            .start()
        )

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all data that has arrived since the last checkpoint, then stop."""
        self.start(*streams).awaitTermination()

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.output}/{name}")

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_space(self.spark):
            self.store(batch_df, batch_id)
