from __future__ import annotations

from collections import Counter, defaultdict
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimloom.llm import packing
from claimloom.llm.packing import (
    TOKEN_ID_DTYPE,
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
)
from claimloom.llm.packing_plan import (
    best_configurations,
    place_by_best_fit,
    plan_sequences,
)
from claimloom.llm.pretokens import WordTokenizer
from tests.llm.corpus import make_documents_df, make_edge_case_rows
from tests.support.compare import assert_rows_equal


def assert_contiguous_packing(pieces: list, capacity: int) -> int:
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert (
            list(offsets) == list(accumulate(lengths[:-1], initial=0))
            and sum(lengths) <= capacity
        )
    return len(sequences)


@settings(max_examples=25, deadline=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 5) | st.integers(1, 10**12)))
def test_plan_covers_histogram_exactly_and_is_competitive_with_best_fit(histogram):
    plan = plan_sequences(histogram, 24)
    placed_counts = Counter()
    for configuration, n_sequences in plan.items():
        assert 0 < sum(configuration) <= 24 and n_sequences > 0
        for length in configuration:
            placed_counts[length] += n_sequences
    assert placed_counts == histogram
    best_fit_plan = place_by_best_fit(
        Counter(), np.array([histogram.get(length, 0) for length in range(25)])
    )
    assert plan.total() <= 1.02 * best_fit_plan.total() + 1


def test_knapsack_finds_highest_value_configuration():
    prices = np.array([0, 0, 0.19, 0.32, 0, 0.52, 0, 0.69, 0, 0, 0, 0])
    for capacity, configuration in enumerate(best_configurations(prices)):
        candidates = (
            lengths
            for n in range(6)
            for lengths in combinations_with_replacement((2, 3, 5, 7), n)
        )
        max_value = max(
            prices[list(lengths)].sum()
            for lengths in candidates
            if sum(lengths) <= capacity
        )
        assert sum(configuration) <= capacity and prices[
            list(configuration)
        ].sum() == pytest.approx(max_value)


def test_linear_program_solves_best_fit_worst_case():
    histogram = {51: 6000, 27: 6000, 26: 6000, 23: 12000}
    assert (
        place_by_best_fit(
            Counter(), np.array([histogram.get(n, 0) for n in range(101)])
        ).total()
        == 11000
    )
    assert plan_sequences(histogram, 100).total() <= 9010


def test_typical_lengths_pack_with_minimal_padding():
    lengths = (
        np.random.default_rng(0).lognormal(6.2, 0.9, 100_000).astype(int) % 1024 + 1
    )
    assert (
        plan_sequences(Counter(lengths.tolist()), 1024).total()
        <= 1.001 * lengths.sum() / 1024
    )


def test_pieces_preserve_all_token_ids_and_pack_contiguously(spark, tokenizer):
    rows, expected = make_edge_case_rows(), []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2],
            TOKEN_ID_DTYPE,
        )
        for piece, end in enumerate(reversed(range(len(token_ids), 0, -128))):
            start = max(end - 128, 0)
            expected.append(
                (doc_id, piece, start, end - start, token_ids[start:end].tobytes())
            )
    packed_df = pack_pieces(
        tokenize_into_pieces(make_documents_df(spark, rows), 128, end_id=2), 128
    )
    pieces = packed_df.collect()
    assert_rows_equal([piece[:5] for piece in pieces], expected)
    assert (
        assert_contiguous_packing(pieces, 128)
        <= sum(piece.length for piece in pieces) / 128 + 4
    )

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for piece in pieces:
        sequence = sequences[piece.sequence_id]
        assert piece.offset in sequence.offsets and sequence.ids[
            4 * piece.offset :
        ].startswith(piece.ids)


def test_encoder_returns_correct_ids_when_cache_is_full(tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "_CACHE_BYTES", 60)
    encoder = packing._CachingWordEncoder(WordTokenizer(tokenizer))
    for words in (
        [" a", " the"],
        [" kalomi", " a", " nerusta", " thé"],
        [],
        [" thé", " the", " new"],
    ):
        actual = encoder.ids(pa.array(words, pa.large_binary())).to_pylist()
        assert [np.frombuffer(ids, np.uint32).tolist() for ids in actual] == [
            tokenizer.encode(w).ids for w in words
        ]


def test_duplicate_rows_get_distinct_positions_and_keep_their_columns(spark):
    pieces_df = make_documents_df(
        spark, [(3, -1)] * 900 + [(1, -1)] * 300, "length long, offset long"
    )
    packed_df = pack_pieces(pieces_df, 10)
    assert packed_df.columns == [
        *pieces_df.drop("offset").columns,
        "sequence_id",
        "offset",
    ]
    assert assert_contiguous_packing(packed_df.collect(), 10) == 300


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_pieces(
            tokenize_into_pieces(make_documents_df(spark, []), 16, end_id=2), 16
        ).collect()
        == []
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(spark.createDataFrame([(5,), (length,)], "length long"), 10)
