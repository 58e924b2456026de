from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from claimloom.llm.binary_codes import fit_index, learn_rotation, normalize_vectors
from claimloom.llm.embedding_dedup import find_near_duplicate_vectors
from tests.llm.corpus import make_documents_df, compute_component_ids
from tests.support.compare import assert_rows_equal

SCHEMA = "vec_id long, embedding array<double>, label int"


def make_vectors_with_similarity(
    unit_vectors: np.ndarray, cosine: float | np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.normal(size=unit_vectors.shape)
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * normalize_vectors(
        noise - unit_vectors * np.vecdot(unit_vectors, noise)[:, None]
    )


def test_near_duplicate_search_has_no_false_positives_and_high_recall(spark):
    rng = np.random.default_rng(0)
    base = normalize_vectors(rng.normal(size=(900, 64)))
    dense_cluster = make_vectors_with_similarity(
        np.repeat(base[:1], 700, axis=0), 0.992, rng
    )
    vectors = np.vstack(
        [
            base,
            make_vectors_with_similarity(
                base[:600], rng.uniform(0.97, 0.99, (600, 1)), rng
            ),
            dense_cluster,
            base[5:9],
        ]
    )
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    rows = [
        (vec_id, (3 * vector).tolist(), int(label))
        for vec_id, (vector, label) in enumerate(zip(vectors, labels))
    ]
    actual = sorted(
        find_near_duplicate_vectors(
            make_documents_df(spark, rows, SCHEMA), block_rows=64
        ).collect()
    )

    adjacency = (
        (vectors @ vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(rows), dtype=bool)
    )
    degrees = np.array([row.n_links for row in actual])
    true_degrees = adjacency.sum(axis=1)
    assert (
        degrees <= true_degrees
    ).all() and degrees.sum() >= 0.99 * true_degrees.sum()
    assert degrees[true_degrees == 1].mean() >= 0.97
    components = compute_component_ids(
        list(range(len(rows))), list(zip(*np.nonzero(adjacency)))
    )
    assert all(components[row.component_id] == components[row.vec_id] for row in actual)
    assert (
        np.mean([row.component_id == components[row.vec_id] for row in actual]) >= 0.99
    )
    assert all(row.kept == (row.vec_id == row.component_id) for row in actual)


def test_handles_edge_case_vectors_labels_and_ids(spark, no_broadcasts):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0, -0.0],
        [1.0, None, 0.0],
        [math.nan, 1.0, 0.0],
        [-math.inf, 1.0, 0.0],
    ] * 2
    rows = [(100 + i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    rows += [
        (1, [1.0, 2.0, 3.0], 1),
        (1, [1.0, 2.0, 3.0], 1),
        (2, [1e300, 2e300, 3e300], 1),
        (None, [2.0, 4.0, 6.0], 1),
    ]
    rows += [
        (3, [1.0, 2.0, 3.0], 2),
        (4, [1.0, 2.0, 3.0], None),
        (5, [1.0, 2.0, 3.0], None),
        (6, [-1.0, -2.0, -3.0], 1),
    ]
    rows += [(7, [1.0, 2.0, 3.0, 0.0], 1), (8, [5.0], 1), (9, [0.5], 1)]
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in (3, 4, 5, 6, 7, *range(100, 112))
    ]
    near_duplicates = [
        (1, 3, 1, True),
        (1, 3, 1, True),
        (2, 3, 1, False),
        (None, 3, 1, False),
        (8, 1, 8, True),
        (9, 1, 8, False),
    ]
    assert_rows_equal(
        find_near_duplicate_vectors(make_documents_df(spark, rows, SCHEMA)),
        singletons + near_duplicates,
    )


def test_empty_input_returns_empty_report(spark):
    assert (
        find_near_duplicate_vectors(make_documents_df(spark, [], SCHEMA)).collect()
        == []
    )


def test_rotation_is_orthogonal_and_reduces_quantization_error():
    centered = np.random.default_rng(0).normal(size=(500, 64)) * np.linspace(0.1, 2, 64)
    initial, learned = (
        learn_rotation(centered, np.random.default_rng(1), iterations)
        for iterations in (0, 20)
    )
    assert np.allclose(learned @ learned.T, np.eye(64))
    assert ((np.abs(centered @ learned) - 1) ** 2).sum() < 0.9 * (
        (np.abs(centered @ initial) - 1) ** 2
    ).sum()


@pytest.mark.parametrize(
    ("n_vectors", "dimension", "bias"),
    [(10**4, 64, 0), (10**9, 64, 0), (10**6, 200, 2)],
)
def test_codes_are_balanced_and_maintain_recall_on_holdout(n_vectors, dimension, bias):
    rng = np.random.default_rng(2)
    sample, holdout = (
        normalize_vectors(rng.normal(bias, size=(2000, dimension))) for _ in range(2)
    )
    index = fit_index(sample, n_vectors, threshold=0.98, recall=0.995)
    keys = index.keys(holdout)
    neighbor_keys = index.keys(make_vectors_with_similarity(holdout, 0.98, rng))
    within_radius = np.bitwise_count(keys ^ neighbor_keys).sum(axis=1) <= index.radius
    assert ((keys == neighbor_keys).any(axis=1) & within_radius).mean() >= 0.95
    assert np.bitwise_count(keys).mean() == pytest.approx(index.key_bits / 2, rel=0.05)
    assert max(Counter(keys[:, 0]).values()) < 40
