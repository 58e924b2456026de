"""Distributed connected components for graphs of any size, diameter or degree distribution."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from claimloom.llm.frames import join_lookup
from claimloom.storage.scratch import materialize

LINK_SCHEMA = "node long, parent long"
# A task flushes its spanning forest and starts a new one when the forest has more edges than this.
LINKS_IN_MEMORY = 500_000


class SpanningForest:
    """Reduces a stream of edges to a smaller set with the same connectivity, in bounded memory."""

    def __init__(self) -> None:
        self._links = [np.empty((2, 0), np.int64)]
        self._n_links = 0

    def add(self, left: np.ndarray, right: np.ndarray) -> Iterator[pa.RecordBatch]:
        self._links.append(np.stack([left, right]))
        self._n_links += len(left)
        if self._n_links > 2 * LINKS_IN_MEMORY:
            self._links = [_union_find(np.hstack(self._links))]
            self._n_links = self._links[0].shape[1]
            if self._n_links > LINKS_IN_MEMORY:
                yield from self.drain()

    def drain(self) -> Iterator[pa.RecordBatch]:
        """Flush the buffered edges, mapping each ``node`` to the smallest node connected to it as ``parent``."""
        node, parent = _union_find(np.hstack(self._links))
        self._links, self._n_links = [np.empty((2, 0), np.int64)], 0
        yield pa.record_batch({"node": node, "parent": parent})


def connected_components(links: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with the root (smallest node) of its component as ``parent``.

    ``links`` has the same columns, with ``parent < node``. In each iteration, every node keeps the edge to its
    smallest neighbour, reattaches its other edges to that neighbour, and jumps to its grandparent. Each task
    also runs a local union-find, so the number of iterations is logarithmic in the length of the longest path.
    Neighbours are aggregated rather than collected into lists, so node degree is not limited by memory.
    """
    edges = materialize(links, "links")
    while True:
        parents = materialize(
            edges.groupBy("node").agg(F.min("parent").alias("parent")), "parents"
        )
        joined = join_lookup(
            edges, parents.toDF("node", "smallest"), "node", spread_by="parent"
        )
        joined = join_lookup(
            joined, parents.toDF("parent", "grandparent"), "parent", spread_by="node"
        )
        needs_reattach = col("parent") != col("smallest")
        if joined.where(needs_reattach | col("grandparent").isNotNull()).isEmpty():
            return parents
        updated_edges = joined.select(
            when(needs_reattach, col("smallest")).otherwise(col("node")),
            coalesce("grandparent", "parent"),
        )
        edges = materialize(
            updated_edges.toDF("node", "parent").mapInArrow(_merge_links, LINK_SCHEMA),
            "links",
        )


def assign_component_ids(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return each linked ``node`` with its ``component_id``, the minimum ``first_id`` of its component's ``nodes``."""
    children = connected_components(links)
    members = children.union(children.select("parent", "parent").distinct())
    members_with_ids = materialize(
        nodes.select("node", "first_id").join(members, "node"), "members"
    )
    component_ids = materialize(
        members_with_ids.groupBy("parent").agg(F.min("first_id").alias("component_id")),
        "components",
    )
    return join_lookup(
        members_with_ids, component_ids, "parent", spread_by="node"
    ).select("node", "component_id")


def _merge_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    forest = SpanningForest()
    for batch in batches:
        yield from forest.add(batch["node"].to_numpy(), batch["parent"].to_numpy())
    yield from forest.drain()


def _union_find(links: np.ndarray) -> np.ndarray:
    """Run vectorized union-find on a (2, n) array of edge endpoints."""
    nodes, (left, right) = np.unique(links, return_inverse=True)
    root = np.arange(len(nodes))
    while (needs_union := root[left] != root[right]).any():
        left = root[left[needs_union]]
        right = root[right[needs_union]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
    is_child = root != np.arange(len(nodes))
    return np.stack([nodes[is_child], nodes[root[is_child]]])
