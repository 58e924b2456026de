"""Hashed term-frequency features that capture a text's vocabulary, character patterns and repetition."""

from __future__ import annotations

import string
import zlib

import numpy as np
import pyarrow as pa

from claimloom.llm.batches import (
    as_list,
    indices_within_groups,
    split_bytes,
    split_ranges_by_size,
    text_bytes,
)

WORD_TERMS = 1024
SHAPE_TERMS = 509
GAP_TERMS = 16
TERM_FAMILY_SIZES = (WORD_TERMS, SHAPE_TERMS, GAP_TERMS, GAP_TERMS)
N_TERMS = sum(TERM_FAMILY_SIZES)
# Longer texts are processed in chunks of this size to bound memory usage.
CHUNK_BYTES = 1 << 20

# Map digits to "0", A-Z to "A", and a-z and non-ASCII bytes to "a". All other bytes map to themselves.
_BYTE_SHAPE_TABLE = np.arange(256, dtype=np.int32)
_BYTE_SHAPE_TABLE[list(string.digits.encode())] = ord("0")
_BYTE_SHAPE_TABLE[list(string.ascii_uppercase.encode())] = ord("A")
_BYTE_SHAPE_TABLE[[*string.ascii_lowercase.encode(), *range(128, 256)]] = ord("a")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def compute_term_vectors(texts: pa.Array) -> np.ndarray:
    """Return ``N_TERMS`` features per text: the square roots of the relative frequencies within each term family.

    The families are words, byte-shape trigrams, and the distances to the previous occurrence of each word and
    of each word trigram. Each family has unit L2 norm, or is all zeros if the text is too short for it.
    """
    data, offsets = text_bytes(texts)
    n_chunks = -(-np.diff(offsets) // CHUNK_BYTES)
    chunk_rows = np.repeat(np.arange(len(texts)), n_chunks)
    bounds = np.append(
        offsets[chunk_rows] + indices_within_groups(n_chunks) * CHUNK_BYTES, len(data)
    )
    counts = np.zeros((len(texts), N_TERMS), np.float32)
    for start, end in split_ranges_by_size(np.diff(bounds), CHUNK_BYTES):
        rows, row_starts = np.unique(chunk_rows[start:end], return_index=True)
        chunk_counts = _count_terms(
            data[bounds[start] : bounds[end]], bounds[start : end + 1] - bounds[start]
        )
        counts[rows] += np.add.reduceat(chunk_counts, row_starts)
    families = np.hsplit(counts, np.cumsum(TERM_FAMILY_SIZES[:-1]))
    return np.hstack(
        [
            np.sqrt(family / np.maximum(family.sum(axis=1, keepdims=True), 1))
            for family in families
        ]
    )


def _count_terms(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    rows = np.arange(len(offsets) - 1, dtype=np.int32)
    is_boundary = np.append(data <= 0x20, True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = split_bytes(data, boundaries).dictionary_encode()
    vocab_hashes = np.fromiter(
        (zlib.crc32(word.strip()) for word in as_list(words.dictionary)), np.uint64
    )
    word_hashes = vocab_hashes[words.indices.to_numpy()]
    word_rows = np.repeat(rows, np.diff(np.searchsorted(boundaries, offsets)))
    byte_rows = np.repeat(rows, np.diff(offsets))

    shape_rows, shapes = _encode_trigrams(
        byte_rows, _BYTE_SHAPE_TABLE[data], np.int32(131)
    )
    trigram_rows, word_trigrams = _encode_trigrams(
        word_rows, word_hashes, _HASH_MULTIPLIER
    )
    flat_indices = (
        word_rows * WORD_TERMS + (word_hashes % WORD_TERMS).astype(np.int32),
        shape_rows * SHAPE_TERMS + shapes % SHAPE_TERMS,
        word_rows * GAP_TERMS + _bucketize_repeat_gaps(word_rows, word_hashes),
        trigram_rows * GAP_TERMS + _bucketize_repeat_gaps(trigram_rows, word_trigrams),
    )
    counts = (
        np.bincount(indices, minlength=len(rows) * size)
        for indices, size in zip(flat_indices, TERM_FAMILY_SIZES)
    )
    return np.hstack(
        [family.reshape(len(rows), -1) for family in counts], dtype=np.float32
    )


def _encode_trigrams(
    rows: np.ndarray, values: np.ndarray, multiplier: np.integer
) -> tuple[np.ndarray, np.ndarray]:
    is_same_row = rows[:-2] == rows[2:]
    return (
        rows[2:][is_same_row],
        ((values[:-2] * multiplier + values[1:-1]) * multiplier + values[2:])[
            is_same_row
        ],
    )


def _bucketize_repeat_gaps(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the bit length of each value's distance to its previous occurrence in the same text, or 0 if none."""
    order = np.argsort(values, kind="stable")
    previous, current = order[:-1], order[1:]
    gaps = np.zeros(len(values))
    gaps[current] = (current - previous) * (
        (values[previous] == values[current]) & (rows[previous] == rows[current])
    )
    return np.minimum(np.frexp(gaps)[1], GAP_TERMS - 1)
