"""Tests that files parse identically whole or split into blocks. All inputs are synthetic, many deliberately malformed."""

from __future__ import annotations

import codecs
from itertools import pairwise
from random import Random

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import size, spark_partition_id

from claimloom.sources import splits
from claimloom.sources.digests import compute_file_digests
from claimloom.sources.files import SMALL_FILE_SETTING
from claimloom.sources.reports import (
    inspect_files,
    inspect_reports,
    read_numbered_records,
    skipped_files,
)
from tests.support import model
from tests.support.compare import assert_rows_equal
from tests.support.examples import examples
from tests.support.landing import claims_file, make_single_run_archive

_CSV_FRAGMENTS = [
    "a",
    "é👍",
    ",",
    '"',
    '""',
    ',"',
    '",',
    "\n",
    "\r\n",
    '\n"',
    '"\n',
    '"x\ny\nz\n"',
    "  ",
    "\n\n\n",
    "x" * 12,
]
_BODIES = st.lists(st.sampled_from(_CSV_FRAGMENTS), min_size=10, max_size=50).map(
    "".join
)
_CSV_PREFIXES = st.sampled_from(
    ["", "\ufeff", '\ufeff"a\nb",c,d,e,f,g,h\n', 'a,b,c,d,e,f,g\n"1\n",2,3,4,5,6,7\n']
)
CONTENTS = [
    text.encode()
    for text in examples(st.tuples(_CSV_PREFIXES, _BODIES).map("".join), 600)
]
CONTENTS += [b"", codecs.BOM_UTF8, b"x" * 99, b"banner" + b"\n" * 99]
CONTENTS += [b"a\nb\n" * 20 + b"\xff", b'\xff\na\n"' + b"x\n" * 40]


@pytest.fixture
def tiny_blocks(spark):
    spark.conf.set(SMALL_FILE_SETTING, 800)
    yield 800 // splits.MIN_BLOCKS
    spark.conf.unset(SMALL_FILE_SETTING)


@pytest.mark.parametrize("has_banner", [True, False])
def test_faults_and_records_match_reference_parser(spark, any_file_size, has_banner):
    reports = inspect_files(make_single_run_archive(spark, CONTENTS), has_banner)
    faults = [model.detect_file_fault(content, has_banner) for content in CONTENTS]
    assert faults.count(None) > 100
    assert_rows_equal(reports.manifest.select("file_id", "fault"), enumerate(faults))

    expected = [
        (file_id, row_no, cells)
        for file_id, content in enumerate(CONTENTS)
        if faults[file_id] is None
        for row_no, cells in enumerate(
            model.parse(content.decode("utf-8-sig"), has_banner).padded, start=1
        )
    ]
    assert_rows_equal(
        read_numbered_records(reports)
        .where("row_no > 0")
        .select("file_id", "row_no", "cells"),
        expected,
    )


def test_skipped_file_reports_first_matching_reason(spark, any_file_size):
    reasons = {
        codecs.BOM_UTF8: "empty",
        claims_file("a", "1,2", '"').encode() + b"\xe9": "encoding",
        claims_file("a", "1,2", "3", "4", "5", '"cut'): "open_quote",
        claims_file(" ", "\t", "", ""): "no_header",
        claims_file("a,b", "1,2", "3,4", "5,6,"): "long_row",
        "Aging\na,b\n1,2\n": "unknown_title",
        "\n" + claims_file("a"): "unknown_title",
        claims_file("a,b", '5" wide', "", "1"): None,
    }
    actual_df = skipped_files(
        inspect_reports(make_single_run_archive(spark, list(reasons))).manifest
    ).select("file_id", "reason")
    assert_rows_equal(
        actual_df,
        [
            (file_id, reason)
            for file_id, reason in enumerate(reasons.values())
            if reason
        ],
    )


def test_block_size_is_bounded_when_most_newlines_are_quoted(spark, tiny_blocks):
    rng = Random(1)
    content = claims_file(
        "id,note", *(f'{i},"{'a,b\n' * rng.randint(0, 15)}"' for i in range(500))
    ).encode()
    blocks = (
        splits.split_at_records(
            make_single_run_archive(spark, [content]), has_banner=True
        )
        .orderBy("block_no")
        .collect()
    )

    assert [block.block_no for block in blocks] == list(range(blocks[0].n_blocks))
    assert blocks[0].offset == 0 and sum(block.n_bytes for block in blocks) == len(
        content
    )
    assert all(
        block.offset + block.n_bytes == next_block.offset
        for block, next_block in pairwise(blocks)
    )
    assert max(block.n_bytes for block in blocks) < 2 * tiny_blocks


def test_large_file_is_parsed_across_all_partitions(spark, tiny_blocks):
    blocks_df = inspect_reports(
        make_single_run_archive(spark, [claims_file("id", *map(str, range(3000)))])
    ).blocks()
    partition_sizes = [
        n
        for _, n in blocks_df.groupBy(spark_partition_id())
        .agg(F.sum(size("records")))
        .collect()
    ]
    assert (
        sum(partition_sizes) == 3000
        and len(partition_sizes) == 3
        and max(partition_sizes) < 1500
    )


def test_parses_record_larger_than_block_size(spark, tiny_blocks):
    reports = inspect_reports(
        make_single_run_archive(
            spark, [claims_file("a", "1", '"' + "x\n" * 4500 + '"', "2")]
        )
    )
    assert_rows_equal(
        read_numbered_records(reports).select("cells"),
        [([cell],) for cell in ("a", "1", "x\n" * 4500, "2")],
    )


def test_detects_unclosed_quote_without_buffering_rest_of_file(spark, tiny_blocks):
    unclosed_field = '"' + "x\n" * 4500
    source = make_single_run_archive(
        spark,
        [
            claims_file("a", "1", unclosed_field),
            claims_file(unclosed_field),
            claims_file("a", unclosed_field).encode() + b"\xff",
        ],
    )
    actual_df = inspect_reports(source).manifest.select("file_id", "kind", "fault")
    assert_rows_equal(
        actual_df,
        [
            (0, "claims", "open_quote"),
            (1, "claims", "open_quote"),
            (2, "claims", "encoding"),
        ],
    )
    assert (
        splits.split_at_records(source, has_banner=True)
        .agg(F.max("n_head_bytes"))
        .first()[0]
        < 2 * tiny_blocks
    )


def test_digests_match_only_for_identical_content(spark, any_file_size):
    first, second = "a" * 25, "b" * 25
    contents = [
        first + second,
        first + second,
        second + first,
        first + first,
        second + second,
        first + second + "\n",
    ]
    digests = [
        row.digest
        for row in compute_file_digests(make_single_run_archive(spark, contents))
        .orderBy("file_id")
        .collect()
    ]
    assert digests[0] == digests[1] and len(set(digests)) == 5
