from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql.functions import col, length, size, when

from claimloom.config import CLAIMS, DENIALS, SUBMISSIONS, ReportKind
from claimloom.jobs.consolidate import (
    MissingKindsError,
    consolidate_one_day,
    consolidate_reports,
)
from claimloom.jobs.run_folders import consolidate_run_folders
from claimloom.operators.union import union_column_names
from claimloom.sinks.snapshots import scan_run
from claimloom.sources.files import ListedFiles
from claimloom.sources.landing import open_files
from claimloom.sources.reports import inspect_reports
from claimloom.storage.commits import PENDING_FOLDER, BACKUP_FOLDER
from tests.support.compare import assert_rows_equal
from tests.support.landing import (
    JAN_2,
    JAN_3,
    write_landing_folder,
    claims_file,
    denials_file,
    make_complete_run_files,
    snapshot_files,
)

MIXED_FILES = {
    "1/01022026/denials.csv": claims_file(
        "claim_id,status", "007, open ", "007, open ", "8,NA"
    ),
    "1/01022026/export.csv": claims_file("note,claim_id", '"a ""b""\r\nc",9'),
    "1/01022026/_d.csv": denials_file("claim_id,reason", '7,"late, again"', "8, "),
    # Synthetic file, deliberately truncated.
    "1/01022026/s.csv": 'Submission\nclaim_id\n"7',
    "1/01022026/aging.csv": "Aging\nclaim_id,days\n7,30\n",
    "1/01022026/export.csv.crdownload": claims_file("claim_id", "10"),
    **make_complete_run_files("2/01032026", "5"),
}


def test_consolidates_mixed_folder_into_three_datasets(spark, tmp_path, any_file_size):
    output_dir = tmp_path / "out [1] 100%"
    result = consolidate_reports(
        spark, write_landing_folder(tmp_path / "in", MIXED_FILES), str(output_dir)
    )

    expected_claims = [
        (1, JAN_2, "007", "open", None),
        (1, JAN_2, "8", None, None),
        (1, JAN_2, "9", None, 'a "b"\r\nc'),
    ]
    assert result.datasets[CLAIMS].columns == [
        "site_id",
        "run_date",
        "claim_id",
        "status",
        "note",
    ]
    assert_rows_equal(
        result.datasets[CLAIMS], [*expected_claims, (2, JAN_3, "5", None, None)]
    )
    expected_denials = [
        (1, JAN_2, "7", "late, again"),
        (1, JAN_2, "8", None),
        (2, JAN_3, "5", None),
    ]
    assert_rows_equal(result.datasets[DENIALS], expected_denials)
    assert_rows_equal(result.datasets[SUBMISSIONS], [(2, JAN_3, "5")])
    assert_rows_equal(
        result.skipped_files,
        [(1, JAN_2, "s.csv", "open_quote"), (1, JAN_2, "aging.csv", "unknown_title")],
    )
    assert_rows_equal(result.missing_kinds, [(1, JAN_2, "submissions")])
    published = {path.name for path in (output_dir / "published").iterdir()} - {
        PENDING_FOLDER,
        BACKUP_FOLDER,
    }
    assert published == {
        "full_data_claims.parquet",
        "denials_report.csv",
        "claim_submission_date.csv",
    }
    assert (
        scan_run(spark, f"{output_dir}/snapshots/full_data_claims", JAN_2).count() == 3
    )


def test_consolidation_is_idempotent(spark, tmp_path):
    landing_dir = write_landing_folder(tmp_path / "in", MIXED_FILES)
    output_dir = tmp_path / "out"
    consolidate_reports(spark, landing_dir, str(output_dir))
    published = snapshot_files(output_dir / "published")
    consolidate_reports(spark, landing_dir, str(output_dir))
    assert snapshot_files(output_dir / "published") == published
    assert spark.read.parquet(f"{output_dir}/snapshots/full_data_claims").count() == 4


def test_missing_required_kind_fails_before_any_write(spark, tmp_path):
    with pytest.raises(MissingKindsError, match="1 lack submissions"):
        consolidate_reports(
            spark,
            write_landing_folder(tmp_path / "in", MIXED_FILES),
            str(tmp_path / "out"),
            require_all_kinds=True,
        )
    assert not (tmp_path / "out").exists()


def test_supports_custom_report_kinds(spark, tmp_path):
    aging_kind = ReportKind("aging", "Aging", "Aging Report", "claim_aging", "parquet")
    result = consolidate_reports(
        spark,
        write_landing_folder(tmp_path / "in", MIXED_FILES),
        str(tmp_path / "out"),
        [aging_kind],
    )
    assert_rows_equal(result.datasets[aging_kind], [(1, JAN_2, "7", "30")])
    assert_rows_equal(result.missing_kinds, [(2, JAN_3, "aging")])


def test_consolidate_one_day_reads_only_files_for_run_date(spark, tmp_path):
    listing_df = open_files(
        spark, write_landing_folder(tmp_path / "in", MIXED_FILES)
    ).listing()
    masked_path = when(col("folder") == "01022026", col("path")).otherwise(
        f"file:{tmp_path}/absent"
    )
    actual_df = consolidate_one_day(
        spark,
        ListedFiles(listing_df.withColumn("path", masked_path)),
        str(tmp_path),
        JAN_2,
    )
    assert_rows_equal(actual_df, [(1, "claims", 2, 4, 3), (1, "denials", 1, 2, 2)])
    assert (
        spark.read.parquet(
            f"{tmp_path}/01022026/cleaned/full_data_claims.parquet"
        ).count()
        == 3
    )


def test_rejects_invalid_run_date(spark, tmp_path):
    with pytest.raises(ValueError, match="not a date"):
        consolidate_one_day(spark, str(tmp_path), str(tmp_path), "02302026")


def test_output_column_names_are_independent_of_file_order(spark, tmp_path):
    for first, second in ("ab", "ba"):
        files = {
            f"1/01022026/{first}.csv": denials_file("Reason,x", "odd,1"),
            f"1/01022026/{second}.csv": denials_file("reason,X", "usual,2"),
        }
        result = consolidate_reports(
            spark,
            write_landing_folder(tmp_path / first, files),
            str(tmp_path / f"out {first}"),
        )
        actual_df = result.datasets[DENIALS].select(
            "reason", "Reason (2)", "X", "x (2)"
        )
        assert_rows_equal(
            actual_df, [("usual", None, "2", None), (None, "odd", None, "1")]
        )


def test_rerun_clears_snapshot_of_missing_kind(spark, tmp_path):
    for name, files in (
        ("full", make_complete_run_files("1/01022026", "1")),
        ("poor", {"1/01022026/c.csv": claims_file("a", "1")}),
    ):
        consolidate_reports(
            spark,
            write_landing_folder(tmp_path / name, files),
            str(tmp_path),
            run_date=JAN_2,
        )
    assert scan_run(spark, f"{tmp_path}/snapshots/denials_report", JAN_2).isEmpty()


def test_invalid_site_folder_is_reported_as_skipped(spark, tmp_path):
    landing_dir = write_landing_folder(
        tmp_path / "in",
        make_complete_run_files("7/01022026", "1")
        | make_complete_run_files("007/01022026", "2"),
    )
    assert_rows_equal(
        consolidate_reports(spark, landing_dir, str(tmp_path)).skipped_files,
        [(None, None, "007", "not_a_site")],
    )


@pytest.mark.parametrize("inner", ["", "/01022026"])
def test_input_without_site_folders_is_treated_as_single_site(spark, tmp_path, inner):
    result = consolidate_reports(
        spark,
        write_landing_folder(tmp_path / "in", make_complete_run_files("01022026", "1"))
        + inner,
        str(tmp_path),
    )
    assert_rows_equal(result.datasets[CLAIMS], [(0, JAN_2, "1")])


def test_writes_datasets_inside_each_run_folder(spark, tmp_path, any_file_size):
    files = {path.split("/", 1)[1]: content for path, content in MIXED_FILES.items()}
    base_dir = write_landing_folder(
        tmp_path / "My Downloads",
        files | {"notes/a.csv": "x", "01012026/a.csv.crdownload": ""},
    )
    files_before = snapshot_files(tmp_path)
    result = consolidate_run_folders(spark, base_dir)
    files_after = snapshot_files(tmp_path)

    expected_claims = (JAN_2, CLAIMS.object_name, ["claim_id", "note", "status"], 3, 17)
    expected_denials = (JAN_2, DENIALS.object_name, ["claim_id", "reason"], 2, 13)
    expected_latest_run = [
        (JAN_3, kind.object_name, ["claim_id"], 1, 1)
        for kind in (CLAIMS, DENIALS, SUBMISSIONS)
    ]
    assert_rows_equal(
        result.datasets.drop("site_id"),
        [expected_claims, expected_denials, *expected_latest_run],
    )
    [part_file] = tmp_path.glob("*/01022026/cleaned/denials_report.csv/part-*")
    assert_rows_equal(
        pd.read_csv(part_file, dtype=str).fillna("").values.tolist(),
        [("7", "late, again"), ("8", "")],
    )
    assert_rows_equal(
        result.skipped_files.select("reason"), [("open_quote",), ("unknown_title",)]
    )
    assert_rows_equal(result.other_folders.select("folder"), [("notes",)])
    assert result.missing_kinds.count() == 1 + 3

    assert_rows_equal(
        consolidate_run_folders(spark, f"{base_dir}/01032026").datasets.drop("site_id"),
        expected_latest_run,
    )
    assert (
        files_before.items() <= files_after.items()
        and snapshot_files(tmp_path) == files_after
    )


def test_65_mib_cell_is_not_truncated(spark, tmp_path):
    note = "x" * (65 << 20)
    landing_dir = write_landing_folder(
        tmp_path / "in",
        {"1/01022026/a.csv": claims_file("id,note", "1,a", f'2,"{note}"', "3,b")},
    )
    result = consolidate_reports(
        spark, landing_dir, str(tmp_path), only=[CLAIMS], keep_snapshots=False
    )
    assert_rows_equal(
        result.datasets[CLAIMS].select("id", length("note")),
        [("1", 1), ("2", len(note)), ("3", 1)],
    )


def test_file_with_10001_columns_does_not_fail_any_site(spark, tmp_path):
    header = ",".join(f"c{i}" for i in range(10_001))
    files = {
        "1/01022026/a.csv": denials_file("c0", "narrow"),
        "2/01022026/a.csv": denials_file(header, header),
    }
    landing_dir = write_landing_folder(tmp_path, files)
    assert (
        len(
            union_column_names(inspect_reports(open_files(spark, landing_dir)).manifest)
        )
        == 10_001
    )
    datasets_df = consolidate_run_folders(
        spark, [f"{landing_dir}/1", f"{landing_dir}/2"]
    ).datasets
    assert_rows_equal(
        datasets_df.select(size("column_names"), "n_rows"), [(1, 1), (10_001, 1)]
    )
