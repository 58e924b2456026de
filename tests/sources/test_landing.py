from __future__ import annotations

from collections import Counter

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import spark_partition_id

from claimloom.sinks.files import restore_archive
from claimloom.sources import files as file_sources
from claimloom.sources.landing import open_files, open_site_files
from claimloom.sources.naming import list_report_files
from claimloom.sources.reports import inspect_files, build_report_manifest
from tests.support.compare import assert_rows_equal
from tests.support.landing import JAN_2, make_archive, write_landing_folder, claims_file

SPECIAL_FILE_NAMES = [
    "_a.csv",
    ".b.csv",
    "c [1]*.csv",
    "100%20 #.csv",
    "d:e.csv",
    "é.csv",
]


def test_lists_empty_files_and_names_with_special_characters(spark, tmp_path):
    root = write_landing_folder(
        tmp_path / "land [x] 100%",
        {f"-7/01022026/{name}": "" for name in SPECIAL_FILE_NAMES},
    )
    actual_df = (
        open_files(spark, root)
        .read_small()
        .select("site_id", "folder", "file_name", "raw_content")
    )
    assert_rows_equal(
        actual_df, [(-7, "01022026", name, b"") for name in SPECIAL_FILE_NAMES]
    )


def test_only_csv_files_directly_in_dated_folder_are_reports(spark, tmp_path):
    ignored_names = [
        "b.csv.crdownload",
        "cleaned/c.csv",
        "folder.csv/d.csv",
        "../02302026/e.csv",
        "../f.csv",
    ]
    files = {
        f"1/01022026/{name}": "x" for name in ["a.csv", "A.CSV", *ignored_names]
    } | {"notes/01022026/g.csv": "x"}
    listing_df = open_files(spark, write_landing_folder(tmp_path, files)).listing()
    assert_rows_equal(
        list_report_files(listing_df).select("run_date", "file_name"),
        [(JAN_2, "a.csv")],
    )
    assert_rows_equal(
        list_report_files(listing_df, any_case=True).select("file_name"),
        [("a.csv",), ("A.CSV",)],
    )


def test_listing_filters_by_run_date(spark, tmp_path):
    paths = ["1/01022026/a.csv", "1/01032026/b.csv", "2/01032026/c.csv", "3/01022026"]
    root = write_landing_folder(tmp_path, dict.fromkeys(paths, ""))
    assert_rows_equal(
        open_files(spark, root, "01022026").listing().select("site_id", "file_name"),
        [(1, "a.csv")],
    )
    assert_rows_equal(
        open_site_files(spark, root).listing().select("site_id", "file_name"),
        [(3, "01022026")],
    )


def test_missing_landing_folder_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        open_files(spark, str(tmp_path / "absent"))


def test_read_uses_files_and_sizes_from_listing_snapshot(spark, tmp_path):
    source = open_files(
        spark, write_landing_folder(tmp_path, {"1/01022026/a.csv": "abc"})
    )
    write_landing_folder(
        tmp_path, {"1/01022026/a.csv": "abcdef", "1/01022026/b.csv": "new"}
    )
    assert_rows_equal(source.read_small().select("raw_content"), [(b"abc",)])
    write_landing_folder(tmp_path, {"1/01022026/a.csv": "a"})
    with pytest.raises(PythonException, match="shrank"):
        source.read_small().collect()


def test_restored_files_match_archive(spark, tmp_path):
    archive = make_archive(
        spark, {f"1/01022026/{name}": name for name in SPECIAL_FILE_NAMES}
    )
    restore_archive(archive, str(tmp_path))
    columns = archive.files.drop("file_id").columns
    assert_rows_equal(
        open_files(spark, str(tmp_path)).read_small().select(columns),
        archive.files.select(columns),
    )


def test_restore_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(Exception, match="path leaves its folder"):
        restore_archive(
            make_archive(spark, {"1/../../a.csv": "x"}),
            write_landing_folder(tmp_path / "root", {}),
        )
    assert not (tmp_path / "a.csv").exists()


def test_manifest_does_not_truncate_long_first_line(spark, tmp_path):
    root = write_landing_folder(
        tmp_path,
        {
            "1/01022026/a.csv": "x" * 100_000 + claims_file("id"),
            "1/01022026/b.CSV": "Denials",
        },
    )
    actual_df = build_report_manifest(open_files(spark, root)).select(
        "exact_suffix", "title", "kind"
    )
    assert_rows_equal(
        actual_df,
        [(True, "Scale_data_report", "claims"), (False, "Denials", "denials")],
    )


@pytest.mark.parametrize("kind", ["folder", "archive"])
def test_skewed_site_is_split_across_partitions_and_small_sites_are_not(
    spark, tmp_path, monkeypatch, kind
):
    monkeypatch.setattr(file_sources, "BYTES_PER_TASK", 10_000)
    files = {f"0/01022026/{i}.csv": "x" * 200 for i in range(200)}
    files |= {
        f"{site}/01022026/{i}.csv": "x" * 100
        for site in range(1, 101)
        for i in range(8)
    }
    source = (
        open_files(spark, write_landing_folder(tmp_path, files))
        if kind == "folder"
        else make_archive(spark, files)
    )

    partitioned_df = inspect_files(source).stored().read_small(together=["site_id"])
    rows = partitioned_df.select(
        "site_id", spark_partition_id(), "size_bytes"
    ).collect()
    partitions_per_site = Counter(
        site for site, _ in {(site, partition_id) for site, partition_id, _ in rows}
    )
    bytes_per_partition = Counter()
    for _, partition_id, size in rows:
        bytes_per_partition[partition_id] += size
    assert len(rows) == len(files)
    assert partitions_per_site.pop(0) >= 10 and set(partitions_per_site.values()) == {1}
    assert max(bytes_per_partition.values()) < 20_000
