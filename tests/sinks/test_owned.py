"""Tests for publishing datasets to per-site directories."""

from __future__ import annotations

import pandas as pd
import pytest

from claimloom.config import DEFAULT_KINDS
from claimloom.jobs.distribute import publish_site_datasets
from claimloom.sinks.owned import recover_target
from claimloom.sinks.retry import RetryPolicy
from claimloom.sources import files as file_sources
from claimloom.sources.reports import inspect_reports
from tests.support.compare import assert_rows_equal
from tests.support.faults import (
    make_corrupting_upload_files,
    make_failing_install_files,
    task_files,
)
from tests.support.landing import (
    make_archive,
    claims_file,
    denials_file,
    make_complete_run_files,
    snapshot_files,
)


def publish(spark, files, target_dir):
    reports = inspect_reports(make_archive(spark, files)).stored()
    return publish_site_datasets(
        reports,
        recover_target(spark, str(target_dir)),
        DEFAULT_KINDS,
        RetryPolicy(attempts=1),
    )


@pytest.mark.parametrize(
    ("content", "name"),
    [(claims_file, "full_data_claims.parquet"), (denials_file, "denials_report.csv")],
)
def test_each_input_site_is_published_with_own_schema_even_if_empty(
    spark, tmp_path, content, name
):
    publish(
        spark,
        {f"{site_id}/01022026/a.csv": content("a", "old") for site_id in (1, 2, 3)},
        tmp_path,
    )
    site3_snapshot = snapshot_files(tmp_path / "site_id=3")
    files = {
        "1/01032026/a.csv": content("a,memo", "new,x"),
        "1/01032026/b.csv": content("b,a", "y,new"),
    }
    receipts_df = publish(
        spark, files | {"2/01032026/a.csv": content("a,site_id")}, tmp_path
    )

    assert_rows_equal(receipts_df.drop("kind"), [(1, 2), (2, 0)])
    site1_df, site2_df = (
        spark.read.load(
            f"{tmp_path}/site_id={site_id}/{name}", name.split(".")[1], header=True
        )
        for site_id in (1, 2)
    )
    assert site1_df.columns == ["run_date", "a", "memo", "b"] and site2_df.columns == [
        "run_date",
        "a",
        "site_id (2)",
    ]
    assert_rows_equal(
        site1_df.drop("run_date"), [("new", "x", None), ("new", None, "y")]
    )
    assert (
        site2_df.isEmpty() and snapshot_files(tmp_path / "site_id=3") == site3_snapshot
    )
    assert not list(tmp_path.glob("_staging*"))


def test_corrupted_upload_aborts_publish_for_all_sites(spark, tmp_path):
    with task_files(make_corrupting_upload_files()), pytest.raises(
        Exception, match="does not read back"
    ):
        publish(
            spark,
            make_complete_run_files("1/01022026", "1")
            | {"2/01022026/c.csv": claims_file("a", "1")},
            tmp_path,
        )
    assert not list(tmp_path.glob("site_id=*"))


def test_republishing_same_data_rewrites_only_corrupted_datasets(spark, tmp_path):
    publish(spark, make_complete_run_files("1/01022026", "1"), tmp_path)
    [part_file] = tmp_path.glob("*/denials_report.csv/part-*")
    claims_snapshot = snapshot_files(tmp_path / "site_id=1/full_data_claims.parquet")
    original_bytes = part_file.read_bytes()
    part_file.write_bytes(b"deliberately damaged")
    publish(spark, make_complete_run_files("1/01022026", "1"), tmp_path)
    assert (
        part_file.read_bytes() == original_bytes
        and snapshot_files(tmp_path / "site_id=1/full_data_claims.parquet")
        == claims_snapshot
    )


@pytest.mark.parametrize("for_good", [False, True])
def test_failed_dataset_commit_rolls_back_entire_site(spark, tmp_path, for_good):
    publish(spark, make_complete_run_files("1/01022026", "old"), tmp_path)
    original_snapshot = snapshot_files(tmp_path / "site_id=1")
    failing_fs = make_failing_install_files(
        f"{tmp_path}/site_id=1/denials_report.csv", for_good
    )
    with task_files(failing_fs), pytest.raises(Exception, match="storage is down"):
        publish(spark, make_complete_run_files("1/01032026", "new"), tmp_path)
    if for_good:
        assert (
            snapshot_files(tmp_path / "site_id=1").items() < original_snapshot.items()
        ), "stopped between two moves"
        recover_target(spark, str(tmp_path))
    assert snapshot_files(tmp_path / "site_id=1") == original_snapshot


def test_large_site_is_published_as_multiple_part_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(file_sources, "BYTES_PER_TASK", 400)
    publish(
        spark,
        {f"1/01022026/{i}.csv": claims_file("a", str(i)) for i in range(40)},
        tmp_path,
    )
    part_files = list(tmp_path.glob("site_id=1/*/part-*"))
    assert len(part_files) >= 3 and sorted(
        int(value) for part_file in part_files for value in pd.read_parquet(part_file).a
    ) == list(range(40))
