"""Maintain the log of folder listings used to track download progress."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from claimloom.functions.values import utc_now
from claimloom.sinks.steps import VersionedTable
from claimloom.sources.landing import list_files, list_folders, create_single_tick
from claimloom.storage.scratch import materialize

_SCHEMA = "site_id bigint, folder string, polled_at timestamp_ntz, file_name string, size_bytes bigint"


class PollLog:
    """A persisted poll log in the format expected by ``claimloom.operators.polls`` and the daily refresh."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._polls = VersionedTable(spark, path)

    def record(self, landing: str, run_date: date | str | None = None) -> None:
        """List all landing folders, or only those for ``run_date``, and append the listing as a new poll."""
        folders = materialize(
            list_folders(create_single_tick(self._polls.spark), landing, run_date),
            "folders",
        )
        files = materialize(list_files(folders).drop("path", "modified_at"), "listing")
        empty_folders = folders.select("site_id", "folder").subtract(
            files.select("site_id", "folder").distinct()
        )
        poll_df = files.unionByName(empty_folders, allowMissingColumns=True).withColumn(
            "polled_at", utc_now()
        )
        self._polls.append(poll_df)

    def read(self) -> DataFrame:
        return (
            self._polls.read_with_step(_SCHEMA)
            .withColumn("poll_no", col("step").cast("int"))
            .drop("step")
        )
