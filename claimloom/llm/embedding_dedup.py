"""Near-duplicate vector detection: retrieve candidates by binary code, then verify by exact cosine similarity."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    first,
    forall,
    lit,
    monotonically_increasing_id,
    posexplode,
    shiftleft,
    size,
    struct,
    when,
    xxhash64,
)

from claimloom.llm.binary_codes import HammingIndex, fit_index, normalize_vectors
from claimloom.llm.components import SpanningForest, assign_component_ids
from claimloom.llm.frames import hash_sample, join_lookup
from claimloom.llm.tiles import (
    BLOCK_ROWS,
    TILE_SCHEMA,
    assign_tiles,
    find_large_buckets,
    map_tiles,
    iter_tile_pairs,
)
from claimloom.sources.tables import empty_table
from claimloom.storage.scratch import materialize

DEFAULT_COSINE_THRESHOLD = 0.98
DEFAULT_RECALL = 0.995
SAMPLE_ROWS = 4096

# Each row holds either an edge to a ``parent`` or a partial count of the node's matches.
_MATCH_SCHEMA = "node long, parent long, n_partners long"
_MAX_BATCH_ELEMENTS = 1 << 20
_TABLE_BITS = 12


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = DEFAULT_COSINE_THRESHOLD,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str | None = "label",
    recall: float = DEFAULT_RECALL,
    sample_rows: int = SAMPLE_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``key``, ``n_links`` (number of direct matches), ``component_id`` and ``kept`` for each input row.

    Two rows match if their double-precision cosine similarity is at least ``threshold`` and they have the same
    dimension and ``label`` (if given). There are no false positives. Recall is about ``recall`` for pairs at the
    threshold and higher for more similar pairs. The index is fitted on at most ``sample_rows`` vectors but covers
    all of them. ``component_id`` is the smallest key in the connected component; rows with that key are ``kept``.

    A row never matches if its label is null, or if its vector is null, empty, zero or has a null or non-finite
    element. Duplicate rows match each other. Null keys sort last.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    label_col = col(label) if label else lit(0)
    # Deduplicate identical vectors into one node before the search, so copies add no comparisons.
    vector_hash = when(
        label_col.isNotNull() & _is_finite_nonzero(col(vector)),
        _digest(label_col, col(vector)),
    )
    rows = vectors.select(key, vector_hash, label_col, vector).toDF(
        "id", "identity", "label", "vector"
    )
    distinct_vectors = (
        rows.dropna(subset="identity")
        .groupBy("identity")
        .agg(
            F.min("id").alias("first_id"),
            count("*").alias("n_copies"),
            first("label").alias("label"),
            first("vector").alias("vector"),
        )
    )
    with_node_ids = distinct_vectors.withColumns(
        {"node": monotonically_increasing_id(), "dimension": size("vector")}
    )
    nodes = materialize(with_node_ids, "vectors")

    match_dfs = [empty_table(vectors.sparkSession, _MATCH_SCHEMA)]
    max_group_sizes = (
        nodes.groupBy("dimension", "label")
        .count()
        .groupBy("dimension")
        .agg(F.max("count").alias("n"))
    )
    for dimension, max_group_size in max_group_sizes.where(col("n") > 1).collect():
        same_dim_nodes = nodes.where(col("dimension") == dimension)
        sample = (
            hash_sample(same_dim_nodes, sample_rows, "identity")
            .select("vector")
            .toArrow()["vector"]
            .combine_chunks()
        )
        index = fit_index(
            normalize_vectors(_to_matrix(sample)), max_group_size, threshold, recall
        )
        match_dfs.append(
            _search_similar_pairs(same_dim_nodes, index, threshold, block_rows)
        )
    matches = materialize(reduce(DataFrame.union, match_dfs), "vector-links")

    match_counts = matches.groupBy("node").agg(F.sum("n_partners").alias("n_partners"))
    components = assign_component_ids(
        nodes, matches.dropna(subset="parent").select("node", "parent")
    ).join(match_counts, "node")
    node_results = nodes.join(components, "node", "left").select(
        "identity",
        (coalesce("n_partners", lit(0)) + col("n_copies") - 1).alias("n_links"),
        coalesce("component_id", "first_id").alias("smallest"),
    )
    duplicate_groups = materialize(node_results.where(col("n_links") > 0), "groups")
    component_id = coalesce("smallest", "id")
    return join_lookup(
        rows.select("id", "identity"), duplicate_groups, "identity", spread_by="id"
    ).select(
        col("id").alias(key),
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def _search_similar_pairs(
    nodes: DataFrame, index: HammingIndex, threshold: float, block_rows: int
) -> DataFrame:
    """Find similar pairs through the index's hash tables.

    Only the binary codes are replicated to every table. A full vector is joined in only for tiles in which
    its code has a candidate match.
    """

    @arrow_udf("array<int>")
    def compute_hash_keys(vectors: pa.Array) -> pa.Array:
        keys = index.keys(normalize_vectors(_to_matrix(vectors)))
        return pa.FixedSizeListArray.from_arrays(keys.ravel(), index.n_tables).cast(
            pa.list_(pa.int32())
        )

    codes = materialize(
        nodes.select("node", "label", compute_hash_keys("vector").alias("keys")),
        "codes",
    )
    # Store the table index in the low bits of the bucket ID so that it can be recovered later.
    bucket = shiftleft(xxhash64("label", "key"), _TABLE_BITS).bitwiseOR(col("table"))
    exploded = codes.select("*", posexplode("keys").alias("table", "key"))
    entries = exploded.select("node", "keys", bucket.alias("bucket"))
    tiled = assign_tiles(entries, find_large_buckets(entries, block_rows))
    candidates = map_tiles(
        tiled,
        partial(_filter_with_candidates, index.radius),
        f"node long, keys array<int>, {TILE_SCHEMA}",
    )
    with_vectors = candidates.join(
        nodes.select("node", "label", "n_copies", "vector"), "node"
    )
    return map_tiles(
        with_vectors, partial(_rerank, index.radius, threshold), _MATCH_SCHEMA
    )


def _iter_candidate_pairs(
    batch: pa.RecordBatch, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs within the Hamming ``radius``, only from the first table they collide in to avoid double counting."""
    keys = _to_matrix(batch["keys"])
    table_ids = batch["bucket"].to_numpy() % (1 << _TABLE_BITS)
    for left, right in iter_tile_pairs(batch):
        distances = np.bitwise_count(keys[left] ^ keys[right])
        is_candidate = (distances.argmin(axis=1) == table_ids[left]) & (
            distances.sum(axis=1) <= radius
        )
        yield left[is_candidate], right[is_candidate]


def _filter_with_candidates(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        has_candidate = np.zeros(len(batch), bool)
        for left, right in _iter_candidate_pairs(batch, radius):
            has_candidate[left] = has_candidate[right] = True
        yield batch.filter(has_candidate)


def _rerank(
    radius: int, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    forest = SpanningForest()
    for batch in batches:
        nodes = batch["node"].to_numpy()
        n_copies = batch["n_copies"].to_numpy()
        unit_vectors = normalize_vectors(_to_matrix(batch["vector"]))
        labels = batch["label"].dictionary_encode().indices.to_numpy()
        n_partners = np.zeros(len(batch), np.int64)
        for left, right in _iter_candidate_pairs(batch, radius):
            is_match = (
                _cosine_similarities(unit_vectors, left, right) >= threshold
            ) & (labels[left] == labels[right])
            left, right = left[is_match], right[is_match]
            np.add.at(n_partners, left, n_copies[right])
            np.add.at(n_partners, right, n_copies[left])
            yield from map(_links_to_matches, forest.add(nodes[left], nodes[right]))
        counts = pa.record_batch(
            {
                "node": nodes,
                "parent": pa.nulls(len(batch), pa.int64()),
                "n_partners": n_partners,
            }
        )
        yield counts.filter(n_partners > 0)
    yield from map(_links_to_matches, forest.drain())


def _cosine_similarities(
    unit_vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    n_chunks = 1 + len(left) * unit_vectors.shape[1] // _MAX_BATCH_ELEMENTS
    chunks = zip(np.array_split(left, n_chunks), np.array_split(right, n_chunks))
    return np.concatenate(
        [
            np.vecdot(unit_vectors[left_idx], unit_vectors[right_idx])
            for left_idx, right_idx in chunks
        ]
    )


def _links_to_matches(links: pa.RecordBatch) -> pa.RecordBatch:
    return links.append_column("n_partners", pa.nulls(len(links), pa.int64()))


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return is_finite & exists(vector, lambda x: x != 0)


def _digest(label: Column, vector: Column) -> Column:
    """Build a 160-bit digest from three differently seeded hashes.

    A cryptographic hash would require serializing the vector to a string.
    """
    return struct(
        xxhash64(label, vector),
        xxhash64(lit("again"), vector, label),
        F.hash(label, vector),
    )
