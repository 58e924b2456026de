"""Tests that a catch-up run ingests every available file, even on stores without folder modification times."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Iterator
from unittest.mock import Mock

import pytest

from claimloom import cli
from claimloom.config import CLAIMS
from claimloom.plans.streams.queries import stream_latest_dataset, stream_report_files
from claimloom.storage.tasks import TaskFiles
from claimloom.streaming.reports import ReportFileStream
from claimloom.streaming.sources import SWEEP_TRIGGERS
from tests.support.compare import assert_rows_equal
from tests.support.faults import task_files
from tests.support.landing import make_archive, write_landing_folder, claims_file


@pytest.fixture(autouse=True)
def folders_without_times() -> Iterator[None]:
    class NoFolderMtimeFiles(TaskFiles):
        def entries(self, folder: str) -> list[dict]:
            return [
                entry | {"modified_at": 0} if entry["is_folder"] else entry
                for entry in super().entries(folder)
            ]

    with task_files(NoFolderMtimeFiles):
        yield


@pytest.mark.parametrize("query", [stream_report_files, stream_latest_dataset])
def test_ingests_all_late_files_for_old_runs(spark, tmp_path, query):
    files = {
        f"{site}/01022020/{name}.csv": claims_file("id", name)
        for name in "ab"
        for site in (1, 2, 3)
    }
    make_archive(spark, files).files.write.parquet(
        str(tmp_path / "landed_files.parquet")
    )
    assert_rows_equal(
        query(spark, str(tmp_path)).groupBy("site_id").sum("n_rows"),
        [(1, 2), (2, 2), (3, 2)],
    )


def test_watch_without_interval_ingests_late_file_for_old_run(spark, tmp_path):
    output = str(tmp_path / "out")
    for name in ("first", "late"):
        landing = write_landing_folder(
            tmp_path / "in", {f"1/01022020/{name}.csv": claims_file("id", name)}
        )
        cli.watch(
            spark,
            Namespace(
                landing=landing,
                output=output,
                job="clean",
                interval=None,
                quiet_seconds=0,
            ),
        )
    assert_rows_equal(
        ReportFileStream(spark, output).dataset(CLAIMS).select("id"),
        [("first",), ("late",)],
    )


def test_watch_with_interval_rescans_old_runs_periodically(spark, monkeypatch):
    monkeypatch.setattr(cli, "watch_folder", Mock())
    monkeypatch.setitem(cli.STREAM_JOBS, "clean", Mock())
    cli.watch(
        spark,
        Namespace(
            landing="in",
            output="out",
            job="clean",
            interval="30 seconds",
            quiet_seconds=0,
        ),
    )
    cli.watch_folder.assert_called_once_with(spark, "in", 0, SWEEP_TRIGGERS)
