from __future__ import annotations

import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimloom.llm.pretokens import WordTokenizer, load_tokenizer
from claimloom.llm.token_counts import count_tokens
from tests.llm.corpus import make_documents_df, make_edge_case_rows
from tests.support.compare import assert_rows_equal

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*"as' .\n\t1é\u00a0\u2028\x1c<|", "'ll", "  ", "<|endoftext|>", "漢", "\u0558"]
)
TEXTS = st.lists(
    st.one_of(
        st.text(max_size=30), st.lists(EDGE_CASE_FRAGMENTS, max_size=30).map("".join)
    ),
    min_size=1,
    max_size=4,
)


@settings(max_examples=400, deadline=None)
@given(TEXTS)
def test_per_word_tokenization_matches_full_text_tokenization(tokenizer, texts):
    word_tokenizer = WordTokenizer(tokenizer)
    words = word_tokenizer.words(pa.array(["before", *texts])[1:])
    for text, start, end in zip(texts, words.bounds, words.bounds[1:]):
        text_words = words.distinct.take(words.indices[start:end]).to_pylist()
        token_ids = [
            token_id
            for word in text_words
            for pre_token in word_tokenizer.pre_tokens(word)
            for token_id in word_tokenizer.ids(pre_token)
        ]
        assert token_ids == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("n_frequent", [0, 50, 100_000])
def test_counts_match_tokenizer_for_any_frequent_word_cutoff(
    spark, tokenizer, n_frequent
):
    rows = make_edge_case_rows()
    expected = [
        (doc_id, len((text or "").encode()), len(tokenizer.encode(text or "")))
        for doc_id, text in rows
    ]
    assert_rows_equal(
        count_tokens(make_documents_df(spark, rows), n_frequent=n_frequent), expected
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_table_and_null_or_empty_text(spark, rows):
    assert_rows_equal(
        count_tokens(make_documents_df(spark, rows)),
        [(doc_id, 0, 0) for doc_id, _ in rows],
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
