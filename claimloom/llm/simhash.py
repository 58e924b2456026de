"""Near-duplicate detection using SimHash fingerprints and pivot distance tables."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, lower, lpad
from xxhash import xxh64_intdigest

from claimloom.llm.components import LINK_SCHEMA, SpanningForest, assign_component_ids
from claimloom.llm.frames import (
    content_hash,
    filter_kept_documents,
    join_lookup,
    repartition_if_small,
    sanitize_text,
)
from claimloom.llm.hamming_buckets import build_fingerprint_tiles
from claimloom.llm.tiles import BLOCK_ROWS, map_tiles, iter_tile_pairs
from claimloom.storage.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
N_PIVOTS = 32

_SHINGLES_PER_BATCH = 1 << 15


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a non-null text column, as a long.

    A-Z are lowercased and words are split on ASCII whitespace. A bit is set if it is set in the XXH64 of more than
    half of the shingles, counting duplicates. Text shorter than a shingle forms one shingle; text with no words gives 0.
    """

    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        digests = (_compute_simhash(value.as_py(), shingle_words) for value in texts)
        return pa.array(np.frombuffer(b"".join(digests), np.int64))

    return simhash_udf(text.cast("binary"))


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``key``, ``fingerprint`` (16 hex digits), ``component_id``, ``kept`` and ``content_hash`` for each row.

    Fingerprints within Hamming distance ``max_distance`` are linked, with no false negatives.
    ``component_id`` is the smallest key in the connected component, and rows with that key are marked ``kept``.
    Null and blank texts have fingerprint 0 and are linked like any other. Null keys sort last.
    """
    hashed_df = repartition_if_small(docs).select(
        col(key).alias("id"),
        fingerprint(sanitize_text(text), shingle_words).alias("node"),
        content_hash(text),
    )
    fingerprints_df = materialize(hashed_df, "fingerprints")
    nodes_df = materialize(
        fingerprints_df.groupBy("node").agg(
            F.min("id").alias("first_id"), count("*").alias("n")
        ),
        "distinct",
    )
    components_df = assign_component_ids(
        nodes_df, link_similar_fingerprints(nodes_df, max_distance)
    )
    duplicates_df = nodes_df.join(components_df, "node", "left").where(
        col("component_id").isNotNull() | (col("n") > 1)
    )
    groups_df = materialize(
        duplicates_df.select(
            "node", coalesce("component_id", "first_id").alias("smallest")
        ),
        "groups",
    )
    component_id = coalesce("smallest", "id")
    return join_lookup(fingerprints_df, groups_df, "node", spread_by="id").select(
        col("id").alias(key),
        lower(lpad(F.hex("node"), 16, "0")).alias("fingerprint"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
        "content_hash",
    )


def drop_near_duplicates(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", **options: int
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicates``, with all their columns, deduplicated on key and text."""
    return filter_kept_documents(
        docs, find_near_duplicates(docs, key=key, text=text, **options), key, text
    )


def link_similar_fingerprints(
    nodes_df: DataFrame, max_distance: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return edges that give the same connected components as linking all pairs within ``max_distance``.

    ``nodes_df`` must be materialized, with distinct fingerprints in ``node``. Each task computes the Hamming
    distances from its fingerprints to ``N_PIVOTS`` pivots. By the triangle inequality, a pair whose distances
    to any pivot differ by more than ``max_distance`` can be pruned; only the remaining pairs are verified.

    Pivot distances concentrate around 32, so they are not selective enough to partition on.
    Instead, ``build_fingerprint_tiles`` co-locates every pair within ``max_distance``.
    """
    tiled_df = build_fingerprint_tiles(nodes_df, max_distance, block_rows)
    return map_tiles(
        tiled_df, partial(_link_similar_batches, max_distance), LINK_SCHEMA
    )


def compute_pivot_distances(fingerprints: np.ndarray) -> np.ndarray:
    """Return the Hamming distance from each fingerprint (row) to each pivot (column)."""
    pivots = np.array(
        [xxh64_intdigest(b"pivot", seed) for seed in range(N_PIVOTS)], np.uint64
    )
    return np.bitwise_count(fingerprints[:, None] ^ pivots).astype(np.int8)


def filter_pairs_by_pivots(
    pivot_distances: np.ndarray, left: np.ndarray, right: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the pairs whose ``compute_pivot_distances`` rows differ by at most ``max_distance`` for every pivot.

    Eight distances are loaded at a time as one 64-bit word, and pruned pairs are skipped in later iterations.
    """
    for packed in pivot_distances.view(np.uint64).T:
        is_too_far = (
            np.abs(packed[left].view(np.int8) - packed[right].view(np.int8))
            > max_distance
        )
        keep_indices = np.flatnonzero(is_too_far.view(np.uint64) == 0)
        left = left[keep_indices]
        right = right[keep_indices]
    return left, right


def _link_similar_batches(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    forest = SpanningForest()
    for batch in batches:
        nodes = batch["node"].to_numpy()
        fingerprints = nodes.view(np.uint64)
        pivot_distances = compute_pivot_distances(fingerprints)
        for pairs in iter_tile_pairs(batch):
            left, right = filter_pairs_by_pivots(pivot_distances, *pairs, max_distance)
            is_match = (
                np.bitwise_count(fingerprints[left] ^ fingerprints[right])
                <= max_distance
            )
            yield from forest.add(nodes[left[is_match]], nodes[right[is_match]])
    yield from forest.drain()


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, start, None)
                for start in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    votes = np.zeros(64, np.int64)
    while len(
        hash_batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)
    ):
        bit_counts = (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        votes += 2 * bit_counts.astype(np.int64) - len(hash_batch)
    return np.packbits(votes > 0).tobytes()
