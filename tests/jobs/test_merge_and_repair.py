"""Tests for raw merges, typed outputs and damaged file recovery. All damaged files are synthetic."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from claimloom.functions.values import as_date
from claimloom.jobs.merge import merge_plain_files, publish_claims_only
from claimloom.jobs.repair import remove_surviving_duplicates, salvage_damaged_files
from claimloom.jobs.typed import load_typed_claims, rewrite_typed_reports
from claimloom.plans.catalog import QUERIES
from tests.support import model
from tests.support.compare import assert_rows_equal
from tests.support.landing import (
    JAN_2,
    JAN_3,
    write_landing_folder,
    claims_file,
    denials_file,
    make_single_run_archive,
    snapshot_files,
)


def test_merge_skips_entire_site_with_unreadable_file(spark, tmp_path, any_file_size):
    files = {"1/a.csv": "id,note\n" + " 1,NA\n" * 9, "1/b.csv": "extra,id\nx,2"}
    files |= {"2/a.csv": "id\n3", "2/b.csv": "id\n4,5"}
    result = merge_plain_files(
        spark, write_landing_folder(tmp_path / "in", files), str(tmp_path)
    )
    assert_rows_equal(result.rows, [*[(1, " 1", None, None)] * 9, (1, "2", None, "x")])
    assert_rows_equal(result.failed_files, [(2, "b.csv", "long_row")])
    assert_rows_equal(
        result.validation.drop("column_type"),
        [("id", 1, 10, 10), ("note", 2, 10, 0), ("extra", 3, 10, 1)],
    )


def test_merges_only_files_with_exact_claims_title(spark, tmp_path):
    files = {
        "1/01022026/a.CSV": '" Scale_data_report",x\nid\n1\n',
        "1/01022026/b.csv": claims_file("id", "2"),
        "1/01032026/a.csv": "Scale_data_report\nid\n3\n",
        "1/01032026/b.csv": "Scale_data_report\n",
    }
    result = publish_claims_only(
        spark, write_landing_folder(tmp_path / "in", files), str(tmp_path)
    )
    assert_rows_equal(result.rows, [(1, JAN_2, "1")])
    assert_rows_equal(result.failed_files, [(1, JAN_3, "b.csv", "no_header")])


def test_rewrites_latest_readable_report_with_types_preserving_row_order(
    spark, tmp_path, any_file_size
):
    lines = [f'{i:03},{i},true," a,b"' for i in range(20)]
    files = [
        denials_file("id", "0"),
        denials_file("id,n,ok,note", *lines, "+20,,FALSE,NA"),
        denials_file("id", '"'),
    ]
    rewrite_typed_reports(
        spark, make_single_run_archive(spark, [*files, ""]), str(tmp_path)
    )

    expected_lines = [f'{i},{i}.0,True," a,b"\n' for i in range(20)]
    assert list(snapshot_files(tmp_path / "1")) == ["01022026/denials_report.csv"]
    text = (tmp_path / "1/01022026/denials_report.csv").read_text()
    assert text == "".join(["id,n,ok,note\n", *expected_lines, "20,,False,\n"])
    skipped_df = spark.read.parquet(f"{tmp_path}/skipped_files")
    assert_rows_equal(
        skipped_df.select("file_id", "reason"), [(2, "open_quote"), (3, "empty")]
    )


def test_column_with_double_overflow_stays_string(spark, tmp_path, any_file_size):
    rewrite_typed_reports(
        spark,
        make_single_run_archive(
            spark, [denials_file("a,b", *["007,007"] * 5, "-1e999,1e2")]
        ),
        str(tmp_path),
    )
    assert (
        tmp_path / "1/01022026/denials_report.csv"
    ).read_text() == "a,b\n" + "007,7.0\n" * 5 + "-1e999,100.0\n"


def test_quarantines_malformed_claim_with_raw_values_and_file_name(spark, tmp_path):
    files = make_single_run_archive(
        spark, [claims_file("claim_id,total_charge,x", "007,,a", "8,$5,b")]
    )
    load_typed_claims(spark, files, str(tmp_path))
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/typed_claims/verdict=sound").select("claim_id"),
        [(7,)],
    )
    [quarantined_row] = spark.read.parquet(
        f"{tmp_path}/typed_claims/verdict=quarantined"
    ).collect()
    assert (quarantined_row.file_name, quarantined_row.bad_columns) == (
        "00000.csv",
        ["total_charge"],
    )
    assert quarantined_row.original == {"claim_id": "8", "total_charge": "$5", "x": "b"}


def test_removes_residual_duplicates(spark, tmp_path):
    files = make_single_run_archive(
        spark,
        [claims_file("id,count", "1,", "1 ,", "2, "), claims_file("id", "1", "2")],
    )
    assert_rows_equal(
        remove_surviving_duplicates(spark, files, str(tmp_path)),
        [(1, JAN_2, "claims", 5, 1, 1, 3)],
    )
    output_df = spark.read.parquet(f"{tmp_path}/full_data_claims.parquet")
    assert_rows_equal(
        output_df.select("id", "count"), [("1", None), ("2", ""), ("2", None)]
    )


def test_salvage_recovers_valid_records_and_quarantines_malformed_ones(
    spark, tmp_path, any_file_size
):
    contents = [
        claims_file("id,note", "1,a", "2,b,long", "3", '4,"cut\r\nshort'),
        denials_file("id", "reçu 👍").encode("utf-16"),
        denials_file("id,note", "reçu,signé").encode("latin-1"),
        claims_file("id", "").encode("utf-16"),
        claims_file('"unfinished header', "1"),
        claims_file("id", "readable"),
    ]
    summary_df = salvage_damaged_files(
        spark, make_single_run_archive(spark, contents), str(tmp_path)
    )
    expected_counts = [
        (0, "utf-8", 2, 2),
        (1, "utf-16", 1, 0),
        (2, "latin-1", 1, 0),
        (3, "utf-16", 0, 0),
    ]
    assert_rows_equal(
        summary_df.select("file_id", "encoding", "n_saved", "n_lost"), expected_counts
    )
    recovered_df = spark.read.parquet(f"{tmp_path}/saved_records").select(
        "file_id", "row_no", "cells.id", "cells.note"
    )
    assert_rows_equal(
        recovered_df,
        [
            (0, 1, "1", "a"),
            (0, 3, "3", None),
            (1, 1, "reçu 👍", None),
            (2, 1, "reçu", "signé"),
        ],
    )
    quarantined_df = spark.read.parquet(f"{tmp_path}/lost_records").select(
        "file_id", "row_no", "reason", "text"
    )
    assert_rows_equal(
        quarantined_df,
        [(0, 2, "long_row", "2,b,long"), (0, 4, "open_quote", '4,"cut\r\nshort\r\n')],
    )


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables"])
def test_salvage_matches_python_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = []
    for file in pq.read_table(f"{data_dir}/landed_files.parquet").to_pylist():
        encoding, text = model.decode(file["raw_content"])
        parsed = model.parse(text)
        if (
            _is_report(file)
            and model.detect_file_fault(file["raw_content"])
            and parsed.kind
            and parsed.records
        ):
            fits_header = [
                len(record) <= len(parsed.records[0]) for record in parsed.records[1:]
            ]
            n_lost = fits_header.count(False) + parsed.is_unfinished
            expected.append(
                (file["file_id"], parsed.kind, encoding, sum(fits_header), n_lost)
            )
    assert expected
    assert_rows_equal(QUERIES["salvage_damaged_files"](spark, data_dir), expected)


def _is_report(file: dict) -> bool:
    try:
        as_date(file["folder"])
    except ValueError:
        return False
    return file["file_name"].endswith(".csv")
