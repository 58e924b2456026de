"""Tests for report titles, null tokens, whitespace trimming, value parsing and encoding detection."""

from __future__ import annotations

import codecs
import io
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pandas as pd
import pytest
from hypothesis import strategies as st
from pyspark.sql.functions import array, struct

from claimloom.config import DEFAULT_KINDS
from claimloom.functions import banners, encodings, text, values
from tests.support import model
from tests.support.examples import (
    assert_expression_results,
    evaluate_expression,
    examples,
)


def test_strip_matches_python_str_strip(spark):
    cells = [f"{chr(code)}x{chr(code)}" for code in range(0x3100)] + examples(
        st.text(text.WHITESPACE + "x\u200b👍")
    )
    assert evaluate_expression(spark, text.strip, cells) == [
        cell.strip() for cell in cells
    ]


def test_null_tokens_match_pandas_na_values(spark):
    cells = [
        *text.NULL_TOKENS,
        "none",
        "Null",
        "NAN",
        "na",
        " NA",
        "N/A ",
        "-",
        "0",
        " ",
    ]
    pandas_df = pd.read_csv(
        io.StringIO("".join(f"0,{cell}\n" for cell in cells)), header=None, dtype=str
    )
    assert (
        evaluate_expression(spark, text.is_null_token, cells)
        == pandas_df[1].isna().tolist()
    )


def test_tidy_strips_whitespace_before_matching_null_tokens(spark):
    assert_expression_results(
        spark, text.tidy, {" N/A ": None, " ": None, " a ": "a", None: None}
    )


def test_banner_parsers_extract_title_first_cell_and_csv_cell(spark):
    cases = {
        "REPORT NAME : Scale_data_report,,": [
            "Scale_data_report",
            *["REPORT NAME : Scale_data_report"] * 2,
        ],
        "Denials run 10:30": ["30", "Denials run 10:30", "Denials run 10:30"],
        '"A, Denials"': ['"A', '"A', "A, Denials"],
        " x ,y:z": ["x", "x ", "x"],
        '"open': ['"open', '"open', None],
        "": ["", "", ""],
    }
    parsers = (banners.title, banners.first_cell, banners.csv_cell)
    assert_expression_results(
        spark, lambda line: array(*(parse(line) for parse in parsers)), cases
    )


def test_classify_report_kind_uses_first_matching_rule(spark):
    cases = {
        "Submission Denials": "denials",
        "Denials Scale_data_report": "claims",
        "denials": None,
        None: None,
    }
    assert_expression_results(
        spark, lambda title: banners.classify_report_kind(title, DEFAULT_KINDS), cases
    )
    exact_cases = {"Denials": "denials", "Denials Report": None}
    assert_expression_results(
        spark,
        lambda title: banners.classify_report_kind(title, DEFAULT_KINDS, exact=True),
        exact_cases,
    )


def test_value_parsers_return_null_for_malformed_input(spark):
    id_cases = {
        "007": 7,
        "9" * 18: 10**18 - 1,
        "9" * 19: None,
        "-1": None,
        "1\n": None,
        "١": None,
    }
    assert_expression_results(spark, values.parse_id, id_cases)
    assert_expression_results(
        spark,
        values.parse_amount,
        {"-12.5": Decimal("-12.50"), "1.": None, "1.234": None, "1e3": None},
    )
    date_cases = {
        "02/29/2024": date(2024, 2, 29),
        "02/29/2023": None,
        "2/9/2024": None,
        "01/01/0000": None,
        "": None,
    }
    assert_expression_results(spark, values.parse_date, date_cases)
    assert_expression_results(
        spark,
        values.parse_compact_date,
        {"01022026": date(2026, 1, 2), "13022026": None, "01022026 ": None},
    )


@pytest.mark.parametrize(
    "given", ["02302026", "1022026", "2026-01-02", "", None, 1022026, "٠١٠٢٢٠٢٦"]
)
def test_as_date_rejects_invalid_dates(given):
    with pytest.raises(ValueError, match="not a date"):
        values.as_date(given)


def test_utc_now_ignores_session_time_zone(spark):
    now = spark.range(1).select(values.utc_now()).first()[0]
    assert abs(now.replace(tzinfo=UTC) - datetime.now(UTC)) < timedelta(minutes=5)


def test_decoding_matches_python_codecs(spark):
    # Synthetic byte strings, most of them deliberately invalid in at least one encoding.
    boms = st.sampled_from(
        [b"", codecs.BOM_UTF8, codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE]
    )
    payloads = st.lists(
        st.sampled_from(b"\x00a\n\xc3\xa9\xd8\xdc\xff"), max_size=8
    ).map(bytes)
    contents = examples(st.tuples(boms, payloads).map(b"".join), 1000)

    def decode(content):
        encoding = encodings.detect_encoding(content)
        return struct(encoding, encodings.decode_as(content, encoding))

    assert [
        tuple(row) for row in evaluate_expression(spark, decode, contents, "binary")
    ] == list(map(model.decode, contents))
