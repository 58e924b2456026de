"""Tests for the daily refresh, resuming publication, and publishing by site and practice."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, when

from claimloom.config import CLAIMS
from claimloom.jobs.daily import daily_refresh_landed, daily_refresh_from_source
from claimloom.jobs.distribute import publish_by_practice, resume_publication
from claimloom.jobs.polling import PollLog
from claimloom.operators.polls import check_batch_completeness, find_new_files
from claimloom.sinks.retry import RetryPolicy
from claimloom.sources.files import ListedFiles
from claimloom.sources.landing import open_files
from tests.support.compare import assert_rows_equal
from tests.support.faults import (
    make_corrupting_upload_files,
    make_failing_install_files,
    task_files,
)
from tests.support.landing import (
    JAN_1,
    JAN_2,
    JAN_3,
    NO_WAIT_RETRY_POLICY,
    make_archive,
    write_landing_folder,
    claims_file,
    make_complete_run_files,
    make_stable_polls,
    snapshot_files,
    table,
)

ATTEMPTS_SCHEMA = "site_id bigint, folder string, object_name string, local_bytes int, remote_bytes int, error_text string"


def read_claim_ids(spark, folder) -> list[str]:
    return sorted(
        row.claim_id
        for row in spark.read.parquet(f"{folder}/full_data_claims.parquet").collect()
    )


def run_daily_refresh(spark, files, output_dir, **options):
    return daily_refresh_landed(
        spark,
        make_archive(spark, files),
        make_stable_polls(spark, files),
        str(output_dir),
        3,
        **options,
    )


def test_site_falls_back_to_latest_complete_run(spark, tmp_path):
    first_day_files = make_complete_run_files(
        "1/01022026", "1 old"
    ) | make_complete_run_files("2/01022026", "2 old")
    run_daily_refresh(spark, first_day_files, tmp_path)

    incomplete_runs = make_complete_run_files("2/01032026", "2 new") | {
        "2/01032026/d.csv": "",
        "3/01032026/c.csv": claims_file("claim_id"),
    }
    actual_df = run_daily_refresh(
        spark,
        first_day_files
        | make_complete_run_files("1/01032026", "1 new")
        | incomplete_runs,
        tmp_path,
    )
    assert_rows_equal(
        actual_df,
        [
            (1, JAN_3, 1, 1, 1, 0),
            (2, JAN_2, 1, 1, 1, 1),
            (3, None, None, None, None, 1),
        ],
    )
    assert read_claim_ids(spark, tmp_path / "site_id=*") == ["1 new", "2 old"]
    assert read_claim_ids(spark, tmp_path / "snapshots/run_date=2026-01-02/*") == [
        "1 old",
        "2 old",
    ]


def test_older_runs_are_read_only_when_latest_run_is_incomplete(
    spark, tmp_path, any_file_size
):
    files = {
        path: text
        for site in "12"
        for day in "123"
        for path, text in make_complete_run_files(f"{site}/010{day}2026", day).items()
    }
    files |= {"2/01032026/d.csv": "", "2/01012026/extra.csv": ""}
    listing_df = open_files(
        spark, write_landing_folder(tmp_path / "in", files)
    ).listing()
    is_needed = (col("folder") == "01032026") | (
        (col("folder") == "01022026") & (col("site_id") == 2)
    )
    source = ListedFiles(
        listing_df.withColumn(
            "path", when(is_needed, col("path")).otherwise(f"file:{tmp_path}/absent")
        )
    )
    actual_df = daily_refresh_landed(
        spark, source, make_stable_polls(spark, files), str(tmp_path), 3
    )
    assert_rows_equal(actual_df, [(1, JAN_3, 1, 1, 1, 0), (2, JAN_2, 1, 1, 1, 1)])


def test_failed_upload_is_attempted_three_times_and_preserves_existing_output(
    spark, tmp_path, monkeypatch
):
    run_daily_refresh(spark, make_complete_run_files("1/01022026", "old"), tmp_path)
    files_before = snapshot_files(tmp_path / "site_id=1")
    retry_delays = []
    with task_files(make_corrupting_upload_files()), pytest.raises(
        Exception, match="does not read back"
    ):
        run_daily_refresh(
            spark,
            make_complete_run_files("1/01032026", "new"),
            tmp_path,
            retry=RetryPolicy(sleep=retry_delays.append),
        )
    assert (
        retry_delays == [5, 10]
        and snapshot_files(tmp_path / "site_id=1") == files_before
    )


def test_poll_log_tracks_run_readiness(spark, tmp_path):
    poll_log = PollLog(spark, str(tmp_path / "polls"))
    landing_dir = tmp_path / "in"
    (landing_dir / "1/01022026").mkdir(parents=True)
    statuses = []
    for files in ({}, {"1/01022026/a.csv": "x"}, {}):
        poll_log.record(write_landing_folder(landing_dir, files))
        statuses.append(
            check_batch_completeness(poll_log.read(), expected=1).first().status
        )
    assert statuses == ["missing", "unstable", "ready"]
    assert_rows_equal(
        find_new_files(poll_log.read()).select("file_name", "first_poll_no"),
        [("a.csv", 1)],
    )


def test_refresh_from_source_overwrites_only_its_run_date_partition(spark, tmp_path):
    def refresh(as_of, *claim_ids):
        schema = "claim_id string, claim_created_date date, denial_day date"
        source_df = table(
            spark, [(claim_id, JAN_1, JAN_1) for claim_id in claim_ids], schema
        )
        return daily_refresh_from_source(
            source_df, source_df, source_df, "01012023", as_of, str(tmp_path)
        )[CLAIMS].select("claim_id")

    refresh(JAN_2, "1")
    refresh(JAN_3, "2")
    assert_rows_equal(refresh(JAN_3, " 3", " 3"), [("3",)])
    snapshots_df = spark.read.parquet(f"{tmp_path}/snapshots/full_data_claims")
    assert_rows_equal(
        snapshots_df.select("run_date", "claim_id"), [(JAN_2, "1"), (JAN_3, "3")]
    )


def test_resume_publishes_only_unverified_objects_and_is_idempotent(spark, tmp_path):
    latest_run = make_complete_run_files("1/01032026", "new") | {"1/01032026/s.csv": ""}
    archive = make_archive(
        spark, make_complete_run_files("1/01022026", "old") | latest_run
    )
    attempts = [
        (1, "01032026", "denials_report.csv", 5, 5, None),
        (1, "01032026", "full_data_claims.parquet", 5, 4, None),
        (1, "01022026", "full_data_claims.parquet", 5, 5, None),
    ]

    def resume():
        result_df = resume_publication(
            spark, archive, table(spark, attempts, ATTEMPTS_SCHEMA), str(tmp_path)
        )
        return result_df.drop("site_id", "run_date")

    expected_skipped = [
        ("denials_report.csv", "kept", None),
        ("claim_submission_date.csv", "no_input", None),
    ]
    assert_rows_equal(
        resume(), [("full_data_claims.parquet", "published", 1), *expected_skipped]
    )
    published = snapshot_files(tmp_path / "site_id=1")
    assert_rows_equal(
        resume(), [("full_data_claims.parquet", "kept", None), *expected_skipped]
    )
    assert snapshot_files(tmp_path / "site_id=1") == published
    assert read_claim_ids(spark, tmp_path / "site_id=1") == ["new"]


def test_resume_after_failed_commit_keeps_already_published_objects(spark, tmp_path):
    archive = make_archive(
        spark,
        make_complete_run_files("1/01022026", "1")
        | make_complete_run_files("2/01022026", "2"),
    )

    def resume():
        return resume_publication(
            spark,
            archive,
            table(spark, [], ATTEMPTS_SCHEMA),
            str(tmp_path),
            retry=NO_WAIT_RETRY_POLICY,
        )

    with task_files(
        make_failing_install_files("site_id=2/denials_report.csv")
    ), pytest.raises(Exception, match="is down"):
        resume()
    assert_rows_equal(
        resume().select("site_id", "action"), [(1, "kept"), (2, "published")] * 3
    )


def test_publishes_latest_claims_per_site_partitioned_by_practice(spark, tmp_path):
    runs = {
        "1/01022026": "1 old",
        "1/01032026": "1 new",
        "2/01022026": "2",
        "3/01022026": "3",
    }
    landing_dir = write_landing_folder(
        tmp_path / "in",
        {
            f"{run}/c.csv": claims_file("claim_id", claim_id)
            for run, claim_id in runs.items()
        },
    )
    practices_df = table(
        spark, [(1, 10), (2, 10), (3, 20)], "site_id bigint, practice_id bigint"
    )
    for _ in range(2):
        assert (
            publish_by_practice(spark, landing_dir, str(tmp_path), practices_df).count()
            == 3
        )
    assert read_claim_ids(spark, tmp_path / "practice_id=10") == ["1 new", "2"]
    assert read_claim_ids(spark, tmp_path / "practice_id=20") == ["3"]
    with pytest.raises(ValueError, match="practice_id"):
        publish_by_practice(spark, landing_dir, str(tmp_path))
