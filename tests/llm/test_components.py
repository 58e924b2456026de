from __future__ import annotations

from collections import Counter
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pyarrow as pa

from claimloom.llm import components
from claimloom.llm.components import LINK_SCHEMA, SpanningForest, connected_components
from claimloom.llm.tiles import (
    TILE_KEY,
    assign_tiles,
    find_large_buckets,
    map_tiles,
    iter_tile_pairs,
)
from tests.llm.corpus import compute_component_ids
from tests.support.compare import assert_rows_equal


def test_finds_path_star_and_cycle_components_across_partitions(spark):
    nodes = list(range(900))
    Random(1).shuffle(nodes)
    edges = [
        *pairwise(nodes[:600]),
        *((nodes[600], leaf) for leaf in nodes[601:800]),
        *pairwise(nodes[800:] + nodes[800:801]),
    ]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges * 2], LINK_SCHEMA
    ).repartition(7)
    roots = compute_component_ids(list(range(900)), edges)
    assert_rows_equal(
        connected_components(edges_df),
        [(node, root) for node, root in enumerate(roots) if node != root],
    )


def test_spanning_forest_preserves_connectivity_on_buffer_overflow(monkeypatch):
    monkeypatch.setattr(components, "LINKS_IN_MEMORY", 10)
    edge_batches = np.random.default_rng(0).integers(300, size=(40, 2, 5))
    forest = SpanningForest()
    batches = [
        batch for left, right in edge_batches for batch in forest.add(left, right)
    ] + list(forest.drain())
    output_edges = [
        (row["node"], row["parent"]) for batch in batches for row in batch.to_pylist()
    ]
    input_edges = [pair for left, right in edge_batches for pair in zip(left, right)]
    assert len(batches) > 1
    assert compute_component_ids(
        list(range(300)), output_edges
    ) == compute_component_ids(list(range(300)), input_edges)


def test_tiles_are_bounded_and_cover_each_bucket_pair_once(spark):
    buckets = {1: range(100), 2: range(95, 104), 3: [7], 4: [1, 2]}
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rows = [(bucket, node) for bucket, nodes in buckets.items() for node in nodes]
    entries_df = session.createDataFrame(rows, "bucket long, node long")
    tiled_df = assign_tiles(entries_df, find_large_buckets(entries_df, block_rows=10))

    def generate_pairs(batches):
        for batch in batches:
            for left, right in iter_tile_pairs(batch):
                yield pa.record_batch(
                    {"a": batch["node"].take(left), "b": batch["node"].take(right)}
                )

    pair_counts = Counter(
        tuple(sorted(pair))
        for pair in map_tiles(tiled_df, generate_pairs, "a long, b long").collect()
    )
    assert pair_counts == Counter(
        pair for nodes in buckets.values() for pair in combinations(nodes, 2)
    )
    assert (
        max(row["count"] for row in tiled_df.groupBy(*TILE_KEY).count().collect()) < 40
    )
