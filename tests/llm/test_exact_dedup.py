from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import left, lit, sha2, unhex

from claimloom.llm import exact_dedup
from claimloom.llm.exact_dedup import (
    DigestCollisionError,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.corpus import make_documents_df, make_edge_case_rows
from tests.support.compare import assert_rows_equal


def build_expected_report(rows: list[tuple]) -> list[tuple]:
    texts = [re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for _, text in rows]
    ids_by_text = defaultdict(list)
    for (doc_id, _), text in zip(rows, texts):
        ids_by_text[text].append(doc_id)
    min_ids = {
        text: min((doc_id for doc_id in doc_ids if doc_id is not None), default=None)
        for text, doc_ids in ids_by_text.items()
    }
    return [
        (
            doc_id,
            min_ids[text],
            len(ids_by_text[text]),
            doc_id == min_ids[text],
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for (doc_id, _), text in zip(rows, texts)
    ]


def test_report_matches_brute_force(spark):
    rows = [
        *make_edge_case_rows(),
        (None, "twice without an id"),
        (None, "twice  without an id"),
    ]
    assert_rows_equal(
        find_exact_duplicates(make_documents_df(spark, rows)).drop("content_hash"),
        build_expected_report(rows),
    )


def test_deep_merge_tree_handles_hot_key(spark):
    rows = [
        (i * 7919 % 3001, "hot" if i % 3 == 0 else f"text {i % 1100}")
        for i in range(3000)
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 25)
    assert_rows_equal(
        find_exact_duplicates(make_documents_df(session, rows), run_entries=20).drop(
            "content_hash"
        ),
        build_expected_report(rows),
    )


def test_keeps_one_full_row_per_text_without_broadcast(spark, no_broadcasts):
    rows = make_edge_case_rows()
    expected_rows = {
        row
        for row, report_row in zip(rows, build_expected_report(rows))
        if report_row[3]
    }
    assert_rows_equal(
        drop_exact_duplicates(make_documents_df(spark, rows)),
        make_documents_df(spark, list(expected_rows)),
    )


def test_merge_detects_digest_collision(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "digest_of", lambda text: unhex(sha2(left(text, lit(1)), 256))
    )
    with pytest.raises(Exception, match="different witnesses"):
        find_exact_duplicates(
            make_documents_df(spark, [(1, "apple"), (2, "apricot")]),
            compare_texts=False,
        )


def test_text_comparison_detects_collision_of_both_hashes(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "digest_of", lambda text: unhex(sha2(left(text, lit(1)), 256))
    )
    monkeypatch.setattr(exact_dedup, "witness_of", lambda text: lit(0).cast("long"))
    with pytest.raises(DigestCollisionError):
        find_exact_duplicates(make_documents_df(spark, [(1, "apple"), (2, "apricot")]))


def test_empty_input_returns_empty_report(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).collect() == []
