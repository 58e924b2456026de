"""Tests that streaming jobs match the batch result regardless of arrival order, micro-batching and restarts."""

from __future__ import annotations

import os
import time
from collections.abc import Iterator

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import rand

from claimloom.config import CLAIMS
from claimloom.plans.sql import load_reference_sql
from claimloom.sources.tables import read_table
from claimloom.storage.tasks import TaskFiles
from claimloom.streaming.billing import DailyDenialStream, FirstSubmissionStream
from claimloom.streaming.downloads import BatchGateStream, FinishedDownloadStream
from claimloom.streaming.reports import LatestDatasetStream, ReportFileStream
from claimloom.streaming.sources import replay_as_stream, watch_folder
from tests.support.compare import assert_matches_sql, assert_rows_equal
from tests.support.faults import task_files
from tests.support.landing import JAN_2, JAN_3, write_landing_folder, claims_file


def crash_before_checkpoint(job, *streams) -> None:
    """Run the job and crash it after it writes a micro-batch but before it commits the checkpoint."""
    original_store = job.store

    def store_and_crash(batch_df, batch_id):
        original_store(batch_df, batch_id)
        raise InterruptedError("deliberate stop")

    job.store = store_and_crash
    with pytest.raises(StreamingQueryException, match="deliberate stop"):
        job.catch_up(*streams)


def replay_in_random_order(df: DataFrame) -> Iterator[DataFrame]:
    return (
        stream.drop("arrival")
        for stream in replay_as_stream(df.withColumn("arrival", rand(1)), "arrival", 3)
    )


@pytest.mark.parametrize(
    ("name", "job_class", "result", "tables"),
    [
        (
            "stream_batch_gate",
            BatchGateStream,
            BatchGateStream.status,
            ["landed_files"],
        ),
        (
            "stream_latest_dataset",
            LatestDatasetStream,
            LatestDatasetStream.published,
            ["landed_files"],
        ),
        (
            "stream_finished_downloads",
            FinishedDownloadStream,
            FinishedDownloadStream.outcomes,
            ["folder_polls"],
        ),
        (
            "stream_daily_denials",
            DailyDenialStream,
            DailyDenialStream.totals,
            ["denials"],
        ),
        (
            "stream_first_submission",
            FirstSubmissionStream,
            FirstSubmissionStream.matches,
            ["claims", "submissions"],
        ),
    ],
)
def test_matches_batch_result_after_out_of_order_input_and_crash(
    spark, awkward_tables, tmp_path, name, job_class, result, tables
):
    replays = (
        replay_in_random_order(read_table(spark, awkward_tables, table))
        for table in tables
    )
    for i, streams in enumerate(zip(*replays, strict=True)):
        if i == 1:
            crash_before_checkpoint(job_class(spark, str(tmp_path)), *streams)
        else:
            job_class(spark, str(tmp_path)).catch_up(*streams)
    assert_matches_sql(
        result(job_class(spark, str(tmp_path))),
        load_reference_sql()[name],
        awkward_tables,
    )


def test_watched_files_are_processed_exactly_once(spark, tmp_path):
    def create_job_and_stream(files):
        return ReportFileStream(spark, str(tmp_path / "out")), watch_folder(
            spark, write_landing_folder(tmp_path / "in", files)
        )

    crash_before_checkpoint(
        *create_job_and_stream(
            {
                "1/01022026/_a.csv": claims_file("id", " 1", " 1"),
                "1/01022026/b.csv.crdownload": "x",
            }
        )
    )
    for files in (
        {"1/01022026/b.csv": claims_file("note,id", "new,2"), "1/01022026/c.csv": ""},
        {},
    ):
        job, stream = create_job_and_stream(files)
        job.catch_up(stream)
        assert_rows_equal(
            job.dataset(CLAIMS),
            [(1, JAN_2, "_a.csv", "1", None), (1, JAN_2, "b.csv", "2", "new")],
        )
    assert_rows_equal(job.skipped_files(), [(1, JAN_2, "c.csv", "empty")])


def test_running_job_ingests_download_after_final_rename(spark, tmp_path):
    job = ReportFileStream(spark, str(tmp_path / "out"))
    download_path = "1/01022026/a.csv.crdownload"
    landing = write_landing_folder(tmp_path, {download_path: claims_file("id", "1")})
    query = job.start(watch_folder(spark, landing), interval="1 second")

    def wait_for_next_listing() -> None:
        n_batches = len(query.recentProgress) + 2
        deadline = time.monotonic() + 300
        while len(query.recentProgress) < n_batches and time.monotonic() < deadline:
            query.awaitTermination(0.2)

    try:
        wait_for_next_listing()
        assert job.dataset(CLAIMS).isEmpty()
        (tmp_path / download_path).rename(tmp_path / "1/01022026/a.csv")
        wait_for_next_listing()
    finally:
        query.stop()
    assert job.dataset(CLAIMS).count() == 1
    assert (
        len(job.table("skipped_files").finished()) == 1
    ), "batches without a new file write nothing"


def test_file_written_in_place_is_ingested_after_quiet_period(spark, tmp_path):
    job = ReportFileStream(spark, str(tmp_path / "out"))
    stream = watch_folder(
        spark,
        write_landing_folder(tmp_path, {"1/01022026/a.csv": claims_file("id", "1")}),
        quiet_seconds=600,
    )
    job.catch_up(stream)
    assert job.dataset(CLAIMS).isEmpty()
    os.utime(tmp_path / "1/01022026/a.csv", (0, 0))
    job.catch_up(stream)
    assert job.dataset(CLAIMS).count() == 1


def test_unchanged_run_is_relisted_only_by_periodic_sweep(spark, tmp_path):
    landing = write_landing_folder(
        tmp_path / "in", {"1/01022026/a.csv": claims_file("id", "a")}
    )
    log_path = tmp_path / "listed"
    job = ReportFileStream(spark, str(tmp_path / "out"))
    run_folder = tmp_path / "in/1/01022026"

    class LoggingFiles(TaskFiles):
        def entries(self, folder: str) -> list[dict]:
            with log_path.open("a") as file:
                print(folder.rpartition("/")[2], file=file)
            return super().entries(folder)

    def trigger_and_get_listed_folders(
        name: str | None, folder_mtime: int, sweep_triggers: int = 10**9
    ) -> list[str]:
        if name:
            (run_folder / f"{name}.csv").write_text(claims_file("id", name))
        os.utime(run_folder, (folder_mtime, folder_mtime))
        log_path.write_text("")
        with task_files(LoggingFiles):
            job.catch_up(watch_folder(spark, landing, sweep_triggers=sweep_triggers))
        return log_path.read_text().split()

    assert trigger_and_get_listed_folders(None, 10**9) == ["in", "1", "01022026"]
    assert trigger_and_get_listed_folders(None, 10**9) == ["in", "1"]
    trigger_and_get_listed_folders("late", 10**9 + 1)
    trigger_and_get_listed_folders("unannounced", 10**9 + 1, sweep_triggers=1)
    assert_rows_equal(
        job.dataset(CLAIMS).select("id"), [("a",), ("late",), ("unannounced",)]
    )


def test_run_is_released_once_when_expected_file_count_is_reached(spark, tmp_path):
    released_runs, history = [], []
    for name in ("a.csv", "b.CSV", "notes.txt", "c.csv"):
        job = BatchGateStream(
            spark,
            str(tmp_path / "out"),
            2,
            on_ready=lambda runs_df: released_runs.extend(runs_df.collect()),
        )
        job.catch_up(
            watch_folder(
                spark, write_landing_folder(tmp_path / "in", {f"1/01022026/{name}": ""})
            )
        )
        history.append((job.status().first().status, len(released_runs)))
    assert history == [("missing", 0), ("ready", 1), ("ready", 1), ("excess", 1)]
    assert_rows_equal(job.releases().drop("step"), [(1, JAN_2)])


def test_older_run_does_not_overwrite_newer_dataset(spark, tmp_path):
    job = LatestDatasetStream(spark, str(tmp_path / "out"))
    for path, claim_id in (
        ("01032026/a.csv", "1"),
        ("01022026/a.csv", "old"),
        ("01032026/b.csv", "2"),
    ):
        job.catch_up(
            watch_folder(
                spark,
                write_landing_folder(
                    tmp_path / "in", {f"1/{path}": claims_file("id", claim_id)}
                ),
            )
        )
    assert_rows_equal(job.published(), [(1, JAN_3, "claims", 2, 2)])
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/site_id=1/full_data_claims.parquet"),
        [(JAN_3, "1"), (JAN_3, "2")],
    )
