"""Tests that tasks can access the stores configured on the Spark session. All credentials are fake."""

from __future__ import annotations

import pytest

from claimloom.jobs.consolidate import consolidate_reports
from claimloom.jobs.distribute import publish_to_store
from claimloom.storage.hadoop import HadoopFiles, mounted
from claimloom.storage.stores import (
    UnusableStoreError,
    get_azure_options,
    resolve_mount_path,
    get_s3_options,
)
from tests.support.compare import assert_rows_equal
from tests.support.landing import (
    JAN_2,
    write_landing_folder,
    make_complete_run_files,
    snapshot_files,
)


def test_path_resolves_to_longest_matching_mount_point():
    links = {
        ".link./a": "file:///x/",
        ".link./a/b": "s3a://bucket/y%20z",
        ".linkFallback": "hdfs://main/",
    }
    settings = {f"fs.viewfs.mounttable.t{name}": path for name, path in links.items()}
    resolved_paths = [
        resolve_mount_path(f"viewfs://t/{path}", settings)
        for path in ("a/bc", "a/b/100%20", "other")
    ]
    assert resolved_paths == [
        "file:///x/bc",
        "s3a://bucket/y z/100%20",
        "hdfs://main/other",
    ]


def test_session_credentials_map_to_connection_options(spark):
    session = spark.newSession()
    host = "acct.blob.core.windows.net"
    s3_conf = {
        "fs.s3a.access.key": "any",
        "fs.s3a.bucket.b.access.key": "own",
        "fs.s3a.secret.key": "made-up",
    }
    for name, value in (
        s3_conf
        | {f"fs.azure.account.key.{host}": "made-up", f"fs.azure.sas.c.{host}": "sig=x"}
    ).items():
        session.conf.set(name, value)
    settings = HadoopFiles(session).settings()
    assert get_s3_options("b", settings) == {
        "access_key": "own",
        "secret_key": "made-up",
    }
    assert get_s3_options("other", settings)["access_key"] == "any"
    assert get_azure_options("c", host, settings) == {
        "account_name": "acct",
        "sas_token": "?sig=x",
    }
    assert get_azure_options("other", host, settings) == {
        "account_name": "acct",
        "account_key": "made-up",
    }


def test_mounted_store_works_as_landing_folder_and_target(
    spark, tmp_path, any_file_size
):
    incomplete_run = {
        path: text
        for path, text in make_complete_run_files("1/01032026", "lacks denials").items()
        if "d.csv" not in path
    }
    landing = write_landing_folder(
        tmp_path / "in 1", make_complete_run_files("1/01022026", "007") | incomplete_run
    )
    target = write_landing_folder(tmp_path / "out", {})
    names = (
        "full_data_claims.parquet",
        "denials_report.csv",
        "claim_submission_date.csv",
    )
    with mounted(spark, landing=f"file:{landing}", target=f"file:{target}") as store:
        snapshots = []
        for _ in range(2):
            actual_df = publish_to_store(spark, f"{store}/landing", f"{store}/target")
            assert_rows_equal(
                actual_df, [(1, JAN_2, f"1/{name}", 1, 3) for name in names]
            )
            snapshots.append(snapshot_files(tmp_path / "out/1"))
        assert snapshots[0] == snapshots[1]
        result = consolidate_reports(spark, f"{store}/landing", f"{store}/target/all")
        assert [df.count() for df in result.datasets.values()] == [2, 1, 2]


def test_unusable_store_or_missing_container_raises_before_any_write(spark, tmp_path):
    landing = write_landing_folder(
        tmp_path / "in", make_complete_run_files("1/01022026", "1")
    )
    target = write_landing_folder(tmp_path / "out", {})
    before = snapshot_files(tmp_path)
    for paths in (
        ("wasbs://c@acct.example/in", target),
        (landing, "nowhere://store/out"),
    ):
        with pytest.raises(UnusableStoreError):
            publish_to_store(spark, *paths)
    with pytest.raises(FileNotFoundError):
        publish_to_store(spark, landing, f"{target}/absent")
    assert snapshot_files(tmp_path) == before and not list((tmp_path / "out").iterdir())
