"""Tests for denial reason grouping and column matching on synthetic data with known ground truth."""

from __future__ import annotations

from random import Random

from claimloom.config import CLAIMS
from claimloom.jobs.consolidate import consolidate_reports
from claimloom.learning.column_matching import match_renamed_columns
from claimloom.learning.denial_causes import group_denial_reasons
from claimloom.sources.reports import inspect_reports
from tests.support.compare import assert_rows_equal
from tests.support.landing import claims_file, make_single_run_archive, table

DENIAL_CAUSE_WEIGHTS = {
    "patient is not enrolled": 5,
    "signature is missing": 3,
    "invoice is missing": 2,
    "duplicate of paid line": 1,
}
DENIALS_SCHEMA = "claim_id bigint, reason string, total_charge int"


def make_noisy_reason(rng: Random, cause: str) -> str:
    """Wrap the cause in random boilerplate, occasionally injecting a typo."""
    prefix = rng.choice(["", "", "Refused: ", "insurer replies "])
    suffix = rng.choice(
        ["", "", f" ref {rng.randrange(9999)}", " (second notice)", ", please resend"]
    )
    text = prefix + cause + suffix
    typo_index = rng.randrange(len(prefix + cause))
    return (
        text[:typo_index] + text[typo_index + 1 :]
        if rng.random() < 0.1
        else rng.choice([text, text.upper()])
    )


def test_groups_reasons_by_root_cause(spark):
    rng = Random(6)
    causes = rng.choices(
        list(DENIAL_CAUSE_WEIGHTS), list(DENIAL_CAUSE_WEIGHTS.values()), k=1500
    )
    rows = [
        (claim_id, make_noisy_reason(rng, cause), 1)
        for claim_id, cause in enumerate(causes)
    ]
    long_reason = (
        " ".join("".join(rng.choices("bcdfghjklm", k=8)) for _ in range(4000))
        + " invoice is missing"
    )
    edge_case_rows = [
        (0, None, 1),
        (0, " N/A ", 1),
        (0, "???", None),
        (0, "12345", 1),
        (0, long_reason, 1),
    ]
    groups_df = group_denial_reasons(
        table(spark, rows * 2 + edge_case_rows, DENIALS_SCHEMA)
    )
    by_reason = {row.reason: row for row in groups_df.collect()}

    assert sum(row.n_denials for row in by_reason.values()) == len(rows) + 3
    n_correct = sum(
        by_reason[reason].root_cause == causes[claim_id] for claim_id, reason, _ in rows
    )
    assert n_correct >= 0.98 * len(rows)
    assert [by_reason[cause].cause_rank for cause in DENIAL_CAUSE_WEIGHTS] == [
        1,
        2,
        3,
        4,
    ]
    group_sizes = {
        row.root_cause: row.cause_denials for row in by_reason.values()
    }.values()
    assert all(
        row.cause_rank == 1 + sum(size > row.cause_denials for size in group_sizes)
        for row in by_reason.values()
    )
    assert by_reason[long_reason].root_cause == "invoice is missing"


def test_grouping_and_typo_correction_handle_any_cause_length(spark):
    rng, expected = Random(1), {}
    for n_words in (12, 13, 90):
        cause = " ".join(
            "".join(rng.choices("bcdfghjklm", k=7)) for _ in range(n_words)
        )
        # The last variant has a deliberate typo: a space inside its last word.
        expected |= dict.fromkeys(
            (cause, f"Denied: {cause}", f"{cause[:-3]} {cause[-3:]}"), cause
        )
    reasons = [*expected, *expected.values(), *expected.values()]
    groups_df = group_denial_reasons(
        table(spark, [(*row, 1) for row in enumerate(reasons)], DENIALS_SCHEMA)
    )
    assert_rows_equal(groups_df.select("reason", "root_cause"), expected.items())


def make_files_with_column_variants(spark):
    def make_report(header: str, *extra_values: str) -> str:
        lines = (
            ",".join(
                [
                    f"{100 + n}",
                    f"01/{10 + n}/2025",
                    ["open", "closed"][n % 2],
                    *extra_values,
                ]
            )
            for n in range(8)
        )
        return claims_file(header, *(line.replace("$id", line[:3]) for line in lines))

    drifted_files = [
        make_report("claim_id,created, Status "),
        make_report("claim_id,,state"),
        make_report("claim_id,created,status,status", "$id"),
        make_report("claim_id,created,status,colour", "teal"),
    ]
    return make_single_run_archive(
        spark, drifted_files + [make_report("claim_id,created,status")] * 4
    )


def test_matches_columns_by_name_or_values(spark, any_file_size):
    matches_df = match_renamed_columns(
        inspect_reports(make_files_with_column_variants(spark))
    )
    expected = [
        (0, " Status ", "status", "renamed"),
        (1, "Unnamed: 1", "created", "renamed"),
        (1, "state", "status", "renamed"),
        (2, "status.1", "claim_id", "copy"),
        (3, "colour", None, "new"),
    ]
    assert_rows_equal(
        matches_df.select("file_id", "column_name", "known_column", "relation"),
        expected,
    )


def test_union_aligns_matched_columns(spark, tmp_path):
    result = consolidate_reports(
        spark, make_files_with_column_variants(spark), str(tmp_path), match_columns=True
    )
    claims_df = result.datasets[CLAIMS]
    assert claims_df.columns == [
        "site_id",
        "run_date",
        "claim_id",
        "created",
        "status",
        "status.1",
        "colour",
    ]
    assert (
        claims_df.select("created", "status").dropna().count()
        == claims_df.count()
        == 64
    )


def test_rename_detection_requires_equal_values_for_same_claims(spark):
    values = {
        "id": [f"10{n}" for n in range(6)],
        "service": [f"01/1{n}/2025" for n in range(6)],
        "birth": [f"03/2{n}/1970" for n in range(6)],
        "charge": [f"1{n}0.00" for n in range(6)],
        "copay": [f"1{(n + 1) % 6}0.00" for n in range(6)],
        "note": [f"call {n}" for n in range(6)],
    }

    def make_report(header: str, *columns: str) -> str:
        return claims_file(
            header, *map(",".join, zip(*(values[column] for column in columns)))
        )

    drifted_files = [
        make_report(
            "claim_id,patient_birth_date,copay,claim memo",
            "id",
            "birth",
            "copay",
            "note",
        ),
        make_report("claim_id,", "id", "service"),
        make_report("claim_id,", "id", "charge"),
        make_report("number,note", "id", "note"),
    ]
    standard_files = [
        make_report(
            "claim_id,date_of_service,total_charge,note",
            "id",
            "service",
            "charge",
            "note",
        )
    ] * 4
    matches_df = match_renamed_columns(
        inspect_reports(make_single_run_archive(spark, drifted_files + standard_files))
    )
    actual_df = matches_df.select("file_id", "column_name", "known_column")
    unmatched = [(0, "patient_birth_date", None), (0, "copay", None)]
    unnamed = [(1, "Unnamed: 1", "date_of_service"), (2, "Unnamed: 1", "total_charge")]
    assert_rows_equal(
        actual_df,
        [*unmatched, (0, "claim memo", "note"), *unnamed, (3, "number", "claim_id")],
    )
