"""Streaming sources for incoming files and rows."""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_date,
    date_sub,
    lit,
    make_dt_interval,
    pmod,
    when,
    year,
)

from claimloom.functions.columns import evaluate_once
from claimloom.functions.values import utc_now
from claimloom.operators.polls import DOWNLOAD_TIMEOUT_SECONDS
from claimloom.session import repartition_across_cores
from claimloom.sinks.formats import read_dataset, write_parquet
from claimloom.sources.files import FileArchive, FileSource, ListedFiles
from claimloom.sources.landing import list_files, list_folders
from claimloom.sources.naming import folder_date, is_report_file
from claimloom.storage.hadoop import escape_glob
from claimloom.storage.scratch import create_scratch_folder

# A long-running stream rescans an unchanged run folder once per this many micro-batches.
SWEEP_TRIGGERS = 120
# Allow for rounded folder modification times and clock skew between the store and the cluster.
CLOCK_SKEW_SECONDS = 10
# Where folders have no modification time, as in object stores, treat runs up to this many days old as active.
RECENT_DAYS = 2


def watch_folder(
    spark: SparkSession, landing: str, quiet_seconds: int = 0, sweep_triggers: int = 1
) -> DataFrame:
    """Return a stream that emits one row for each CSV file of a run when it is first seen in the landing folder.

    Spark's file source skips empty files and names that start with ``_``, and it tracks all paths
    on the driver. Here, tasks do the listing and the state store tracks seen paths. By default, each micro-batch
    scans every run folder. A catch-up requires this because it runs as a single micro-batch.

    A long-running stream can increase ``sweep_triggers``. Each micro-batch then scans new or modified
    folders, and every other folder is rescanned once per ``sweep_triggers`` micro-batches,
    so a late file is picked up even if its folder's modification time does not change.

    If files are written in place rather than renamed on completion, set ``quiet_seconds``:
    a file is then emitted only after it has been unmodified for that long.
    """
    ticks_df = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    runs_df = list_folders(ticks_df.select(col("value").alias("tick")), landing).where(
        folder_date().isNotNull()
    )

    lookback_seconds = CLOCK_SKEW_SECONDS + (
        quiet_seconds and quiet_seconds + DOWNLOAD_TIMEOUT_SECONDS
    )
    is_recent = when(
        year("modified_at") > 1970, col("modified_at") > _seconds_ago(lookback_seconds)
    ).otherwise(folder_date() >= date_sub(current_date(), RECENT_DAYS))
    is_sweep_due = pmod(F.hash("path") + col("tick"), lit(sweep_triggers)) == 0
    # Both branches reuse this shuffle, so the site folders are listed only once.
    folders_df = evaluate_once(
        repartition_across_cores(runs_df, "path"), is_due=is_recent | is_sweep_due
    ).drop("tick")
    changed_df = folders_df.where("NOT is_due").dropDuplicates(["path", "modified_at"])

    files_df = list_files(folders_df.where("is_due").union(changed_df)).where(
        is_report_file(any_case=True)
    )
    if quiet_seconds:
        files_df = files_df.where(col("modified_at") <= _seconds_ago(quiet_seconds))
    return files_df.dropDuplicates(["path"])


def _seconds_ago(seconds: int) -> Column:
    return utc_now() - make_dt_interval(secs=lit(seconds))


def micro_batch_to_file_source(spark: SparkSession, batch_df: DataFrame) -> FileSource:
    """Wrap a micro-batch as a ``FileSource``. Folder listings are materialized to avoid relisting on every action."""
    if "raw_content" in batch_df.columns:
        return FileArchive(batch_df)
    folder = create_scratch_folder(spark, "arrivals")
    write_parquet(batch_df, folder)
    return ListedFiles(read_dataset(spark, folder, "parquet", batch_df.schema))


def split_by_arrival_time(
    df: DataFrame, arrival_column: str, n_batches: int = 2
) -> list[DataFrame]:
    """Split a static DataFrame by arrival time into roughly equal batches that together contain every row."""
    arrival_time = coalesce(
        col(arrival_column).cast("timestamp").cast("double"), lit(0.0)
    )
    probabilities = [i / n_batches for i in range(n_batches)]
    _, *boundaries = (
        df.select(arrival_time.alias("arrived")).approxQuantile(
            "arrived", probabilities, 0.01
        )
        or [0.0] * n_batches
    )
    ranges = zip([-math.inf, *boundaries], [*boundaries, math.inf])
    return [
        df.where((arrival_time > lower) & (arrival_time <= upper))
        for lower, upper in ranges
    ]


def replay_as_stream(
    df: DataFrame, arrival_column: str, n_batches: int = 2
) -> Iterator[DataFrame]:
    """Replay a static DataFrame as a stream for backfills or testing. Yield the stream after writing each batch."""
    input_folder = create_scratch_folder(df.sparkSession, "inbox")
    stream_df = df.sparkSession.readStream.schema(df.schema).parquet(
        escape_glob(input_folder)
    )
    for batch_df in split_by_arrival_time(df, arrival_column, n_batches):
        batch_df.write.mode("append").parquet(input_folder)
        yield stream_df
