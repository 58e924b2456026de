from __future__ import annotations

import csv
import io
from itertools import product

import pandas as pd
import pytest
from hypothesis import strategies as st
from pyspark.sql.functions import lit, struct, transform, when

from claimloom.functions import csv_text
from claimloom.functions.header_names import column_names
from tests.support import model
from tests.support.examples import (
    assert_expression_results,
    evaluate_expression,
    examples,
)

# All strings of up to six characters drawn from the CSV special characters plus one ordinary character.
SHORT_TEXTS = [
    "".join(chars) for length in range(7) for chars in product('a,"\n ', repeat=length)
]
TEXTS = SHORT_TEXTS + examples(st.text('aé👍,,""\r\n \t\\\x00\x85', max_size=60))


@pytest.mark.parametrize("has_banner", [True, False])
def test_csv_parsing_matches_reference_parser(spark, has_banner):
    def parse(text):
        return struct(
            transform(csv_text.split_records(text, has_banner), csv_text.split_cells),
            csv_text.records_are_well_formed(text, has_banner),
            csv_text.records_are_well_formed(text, has_banner, max_cells=lit(2)),
            csv_text.truncate_to_complete_records(text, has_banner),
        )

    for text, (records, is_well_formed, is_within_max_cells, truncated) in zip(
        TEXTS, evaluate_expression(spark, parse, TEXTS), strict=True
    ):
        expected = model.parse(text, has_banner)
        assert (
            records[: len(records) - expected.is_unfinished] == expected.records
        ), text
        assert (
            is_well_formed == (not expected.is_unfinished) == (truncated == text)
        ), text
        assert is_within_max_cells == (
            is_well_formed and all(len(record) <= 2 for record in expected.records)
        ), text
        assert model.parse(truncated, has_banner) == model.ParsedReport(
            expected.banner, expected.records, False
        ), text


def test_reference_parser_matches_csv_module():
    for text in TEXTS:
        parsed = model.parse(text, has_banner=False)
        if not parsed.is_unfinished and " " not in text and "\t" not in text:
            assert parsed.records == [
                row for row in csv.reader(io.StringIO(text, newline="")) if row
            ], text


def test_long_cell_does_not_cause_stack_overflow(spark):
    cell = 'say "a, b"\r\n' * 100_000
    text = 'banner\nid,note\n1,"' + cell.replace('"', '""') + '"\n'

    def parse(value):
        cells = csv_text.split_cells(csv_text.split_records(value, has_banner=True)[1])
        return when(csv_text.records_are_well_formed(value, has_banner=True), cells)

    assert evaluate_expression(spark, parse, [text]) == [["1", cell]]


def test_serialized_records_round_trip(spark):
    records = examples(st.lists(st.text('a,"\r\n \t'), min_size=1, max_size=4))
    serialized = evaluate_expression(
        spark, csv_text.print_record, records, "array<string>"
    )
    assert [model.parse(text, has_banner=False).records for text in serialized] == [
        [record] for record in records
    ]


def test_cells_are_quoted_only_when_required(spark):
    cases = {
        None: "",
        "": "",
        " a ": " a ",
        "a,b": '"a,b"',
        '5"': '"5"""',
        "\r": '"\r"',
    }
    assert_expression_results(spark, csv_text.print_cell, cases)


def test_column_names_match_pandas(spark):
    headers = [
        list(names)
        for names in product(["a", "a.1", "", " a", "A", "Unnamed: 0"], repeat=4)
    ]
    expected = [
        list(pd.read_csv(io.StringIO(",".join(header))).columns) for header in headers
    ]
    assert (
        evaluate_expression(spark, column_names, headers, "array<string>") == expected
    )


def test_column_names_are_unique_for_wide_header_with_duplicates(spark):
    [names] = evaluate_expression(
        spark, column_names, [[str(i // 2) for i in range(200_000)]], "array<string>"
    )
    assert names[-3:] == ["99998.1", "99999", "99999.1"] and len(set(names)) == 200_000


def test_first_line_ignores_invalid_utf8_in_later_lines(spark):
    # Synthetic byte strings, some deliberately invalid.
    bom = csv_text.UTF8_BOM
    cases = {
        b"": None,
        bom: None,
        bom + b"a\r\nb": "a",
        b"\nb": "",
        b"a\r\xff": "a",
        b"\xff\na": None,
    }
    assert_expression_results(
        spark,
        lambda content: csv_text.first_line(csv_text.decode_file_text(content)),
        cases,
        "binary",
    )
