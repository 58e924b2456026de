"""Queries that run the streaming jobs over replayed tables.

Each query replays its input in two batches. The job stops after the first and restarts from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from claimloom.config import DEFAULT_KINDS, FILE_KEY
from claimloom.operators.union import union_kind_tables, compute_row_text_lengths
from claimloom.plans.inputs import load_archive, with_file_ids
from claimloom.sinks.files import restore_archive
from claimloom.sources.files import FileArchive
from claimloom.sources.tables import read_table, read_tables
from claimloom.storage.scratch import create_scratch_folder
from claimloom.streaming.base import StreamJob
from claimloom.streaming.billing import DailyDenialStream, FirstSubmissionStream
from claimloom.streaming.downloads import BatchGateStream, FinishedDownloadStream
from claimloom.streaming.reports import LatestDatasetStream, ReportFileStream
from claimloom.streaming.sources import (
    split_by_arrival_time,
    replay_as_stream,
    watch_folder,
)


def stream_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest files as they arrive in a landing folder and return the ingested row and character counts per file.

    Rows become available without waiting for the slowest export.
    """
    archive = load_archive(spark, data_dir)
    job = ReportFileStream(spark, create_scratch_folder(spark, "output"))
    _replay_deliveries(job, archive)
    row_lengths_df = union_kind_tables(
        {kind: compute_row_text_lengths(job.dataset(kind)) for kind in DEFAULT_KINDS}
    )
    totals_df = row_lengths_df.groupBy(*FILE_KEY, "kind").agg(
        count("*").alias("n_rows"), F.sum("n_chars").alias("n_chars")
    )
    return with_file_ids(totals_df, archive).drop("file_name")


def _replay_deliveries(job: StreamJob, archive: FileArchive) -> None:
    landing_dir = create_scratch_folder(job.spark, "landing")
    for batch_df in split_by_arrival_time(archive.files, "modified_at"):
        restore_archive(FileArchive(batch_df), landing_dir)
        job.catch_up(watch_folder(job.spark, landing_dir))


def stream_latest_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each site's datasets to the latest run as files arrive and return the final published state.

    A late-arriving file from an older run must not overwrite newer published data.
    """
    job = LatestDatasetStream(spark, create_scratch_folder(spark, "output"))
    _replay_deliveries(job, load_archive(spark, data_dir))
    return job.published()


def stream_batch_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's files as they arrive and return the final count and completion time.

    Allows the daily job to be triggered by an event instead of a schedule.
    """
    job = BatchGateStream(spark, create_scratch_folder(spark, "output"))
    for files_stream in replay_as_stream(
        read_table(spark, data_dir, "landed_files").drop("raw_content"), "modified_at"
    ):
        job.catch_up(files_stream)
    return job.status()


def stream_finished_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process folder poll events and classify each download as finished, waiting or timed out.

    Detects stalled downloads early enough to retry them.
    """
    job = FinishedDownloadStream(spark, create_scratch_folder(spark, "output"))
    for polls_stream in replay_as_stream(
        read_table(spark, data_dir, "folder_polls"), "polled_at"
    ):
        job.catch_up(polls_stream)
    return job.outcomes()


def stream_daily_denials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored daily denial totals per payer after all rows have been processed.

    Makes a spike in denials visible on the day it starts.
    """
    job = DailyDenialStream(spark, create_scratch_folder(spark, "output"))
    for denials_stream in replay_as_stream(
        read_table(spark, data_dir, "denials"), "entered_at"
    ):
        job.catch_up(denials_stream)
    return job.totals()


def stream_first_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the claim and submission streams and return the claims submitted within 30 days.

    Allows timely filing to be monitored without a daily reload.
    """
    job = FirstSubmissionStream(spark, create_scratch_folder(spark, "output"))
    claims_df, submissions_df = read_tables(spark, data_dir, "claims", "submissions")
    claim_streams = replay_as_stream(
        claims_df.select("claim_id", "claim_created_date", "entered_at"), "entered_at"
    )
    submission_streams = replay_as_stream(
        submissions_df.select("claim_id", "submission_date", "entered_at"), "entered_at"
    )
    for streams in zip(claim_streams, submission_streams, strict=True):
        job.catch_up(*streams)
    return job.matches()
