from __future__ import annotations

import json

import pytest

from claimloom.cli import main
from tests.support.compare import assert_rows_equal
from tests.support.landing import JAN_2, write_landing_folder, make_complete_run_files

FILES = {
    **make_complete_run_files("1/01022026", "7"),
    "1/plain.csv": "claim_id\n7\n",
    "2/01022026/exact.csv": "Scale_data_report\nclaim_id\n7\n",
    # Synthetic and intentionally malformed: the last record has more fields than the header.
    "2/01022026/long.csv": "Denials\nclaim_id\n7\n8,9\n",
}


@pytest.mark.parametrize(
    ("command", "written"),
    [
        ("extract denials {tables} --end 01032026 --save {out}/result", "result"),
        (
            "split-claims {tables} {out} --as-of 05012023 --months 3",
            "claims_by_window/window_start=2023-04-01",
        ),
        ("poll {landing} {out}", "step=0"),
        (
            "consolidate {landing} {out} --run-date 01022026",
            "published/denials_report.csv",
        ),
        (
            "clean-folders {landing}/1 {landing}/2/01022026",
            "../in/2/01022026/cleaned/full_data_claims.parquet",
        ),
        ("publish-store {landing} {out}", "1/denials_report.csv"),
        ("fill-lost {landing} {out}", "denials_report.csv"),
        (
            "refresh-landed {landing} {out} --expected 3",
            "site_id=1/claim_submission_date.csv",
        ),
        ("refresh-source {tables} {out} --as-of 01042026", "full_data_claims.parquet"),
        (
            "resume {landing} {tables}/upload_attempts.parquet {out}",
            "site_id=2/full_data_claims.parquet",
        ),
        ("merge-plain {landing} {out}", "full_data_claims.parquet"),
        ("publish-claims {landing} {out}", "full_data_claims.parquet"),
        ("rewrite-typed {landing} {out}", "1/01022026/denials_report.csv"),
        ("salvage {landing} {out}", "saved_records"),
        ("upsert-claims {landing} {out}", "versions/step=0"),
        ("append-denials {landing} {out}", "step=0"),
        ("watch {landing} {out}", "full_data_claims/step=1"),
        ("query extract_claims {tables} --save {out}/result", "result"),
    ],
)
def test_each_command_writes_its_output(
    spark, tmp_path, empty_tables, command, written
):
    folders = {
        "landing": write_landing_folder(tmp_path / "in", FILES),
        "out": write_landing_folder(tmp_path / "out", {}),
    }
    assert (
        main([arg.format(tables=empty_tables, **folders) for arg in command.split()])
        == 0
    )
    assert (tmp_path / "out" / written).exists()


def test_loads_report_kinds_from_json_file(spark, tmp_path):
    kind_config = {
        "name": "sent",
        "title_marker": "Custom",
        "report_name": "Sent",
        "dataset": "sent",
        "file_format": "csv",
    }
    landing = write_landing_folder(
        tmp_path, FILES | {"kinds.json": json.dumps([kind_config])}
    )
    assert (
        main(
            [
                "manifest",
                landing,
                "--kinds",
                f"{landing}/kinds.json",
                "--save",
                f"{landing}/result",
            ]
        )
        == 0
    )
    result_df = (
        spark.read.parquet(f"{landing}/result")
        .select("run_date", "file_name", "kind")
        .dropna()
    )
    assert_rows_equal(result_df, [(JAN_2, "s.csv", "sent")])


def test_failure_prints_error_and_returns_nonzero_exit_code(spark, tmp_path, capsys):
    assert (
        main(
            [
                "consolidate",
                write_landing_folder(tmp_path, FILES),
                str(tmp_path / "out"),
                "--require-all-kinds",
            ]
        )
        == 1
    )
    assert "1 lack denials" in capsys.readouterr().err


def test_rejects_invalid_date_before_starting_spark(capsys):
    with pytest.raises(SystemExit):
        main(["consolidate", "in", "out", "--run-date", "02302026"])
    assert "is not a date" in capsys.readouterr().err
