"""Tests for the predefined corpus queries, run against the sample tables."""

from __future__ import annotations

import zlib
from hashlib import sha256

import numpy as np
import pytest

from claimloom.llm import queries
from claimloom.llm.stated_results import EXACT_DUPLICATES_SQL, SECRET_COUNTS_SQL
from claimloom.sources.tables import read_table
from tests.llm.corpus import make_documents_df
from tests.llm.test_packing import assert_contiguous_packing
from tests.support.compare import assert_matches_sql, assert_rows_equal


@pytest.fixture(scope="module")
def texts(spark, sample_tables) -> dict[int, str]:
    return {
        row.doc_id: row.text or ""
        for row in read_table(spark, sample_tables, "documents").collect()
    }


@pytest.fixture(scope="module")
def ids(texts, tokenizer) -> dict[int, list[int]]:
    return {
        doc_id: encoded.ids
        for doc_id, encoded in zip(
            texts, tokenizer.encode_batch_fast(list(texts.values()))
        )
    }


def test_token_counts(spark, sample_tables, texts, ids):
    expected = [
        (doc_id, len(text.encode()), len(ids[doc_id]), len(ids[doc_id]) > 512)
        for doc_id, text in texts.items()
    ]
    assert_rows_equal(queries.document_token_counts(spark, sample_tables), expected)


def test_packing_preserves_all_tokens_with_under_one_percent_overhead(
    spark, sample_tables, ids
):
    segments = queries.packed_documents(spark, sample_tables).collect()
    for segment in segments:
        token_ids = np.array([*ids[segment.doc_id], 2], "<u4")[
            segment.start : segment.start + segment.length
        ]
        assert segment.ids_crc32 == zlib.crc32(token_ids.tobytes())
    n_tokens = sum(len(token_ids) + 1 for token_ids in ids.values())
    assert sum(segment.length for segment in segments) == n_tokens
    assert assert_contiguous_packing(segments, 1024) <= 1.01 * n_tokens / 1024


def test_exact_duplicates_match_reference_sql(spark, sample_tables):
    assert_matches_sql(
        queries.exact_duplicate_documents(spark, sample_tables),
        EXACT_DUPLICATES_SQL,
        sample_tables,
    )


def test_secret_counts_match_reference_sql_with_few_false_positives(
    spark, sample_tables
):
    secrets_df = queries.document_secrets(spark, sample_tables)
    assert_matches_sql(
        secrets_df.drop("base_sha256", "spans"), SECRET_COUNTS_SQL, sample_tables
    )
    assert secrets_df.where("sha2(spans, 256) != base_sha256").count() <= 2


def test_secret_digest_uses_full_match_spans(spark, tmp_path):
    # These are fake test credentials.
    expected_spans_by_text = {
        f'😀 Token" = "{"0a" * 12}"': "assign:2:36,hex:12:36",
        f"my_API_KEY:AKIA{'X' * 16} passwd=abcdef": "assign:3:31,access:11:31,assign:32:45",
        "password = abcde": "",
        None: "",
    }
    make_documents_df(spark, list(enumerate(expected_spans_by_text))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = sorted(queries.document_secrets(spark, str(tmp_path)).collect())
    for row, spans in zip(rows, expected_spans_by_text.values(), strict=True):
        assert row[1:5] == (
            *map(spans.count, ("assign", "access", "hex")),
            sha256(spans.encode()).hexdigest(),
        )
        assert (
            ",".join(
                span for span in row.spans.split(",") if not span.startswith("model")
            )
            == spans
        )


def test_adding_shard_moves_documents_only_to_new_shard(spark, sample_tables, texts):
    rows = queries.sharded_documents(spark, sample_tables).collect()
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "key")
        for doc_id, text in texts.items()
    ]
    assert_rows_equal([row[:4] for row in rows], expected)
    assert {row.shard for row in rows} == set(range(16))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {16}


def test_quality_model_beats_majority_baseline_on_held_out_labels(spark, sample_tables):
    scored_df = queries.document_quality(spark, sample_tables).join(
        read_table(spark, sample_tables, "labels"), "doc_id"
    )
    rows = scored_df.where("held_out").collect()
    assert all(zlib.crc32(str(row.doc_id).encode()) % 3 == 1 for row in rows)
    model_errors = sum(row.predicted != row.quality for row in rows)
    baseline_errors = sum(row.quality == 0 for row in rows)
    assert model_errors <= baseline_errors / 2
