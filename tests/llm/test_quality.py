from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from claimloom.llm.quality import (
    fit_quality_model,
    keep_good_documents,
    score_documents,
)
from claimloom.llm.text_features import SHAPE_TERMS, WORD_TERMS, compute_term_vectors
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
)
from tests.support.compare import assert_rows_equal

LABELS_SCHEMA = "doc_id long, quality int"

# Synthetic corruptions used to generate low-quality test documents.
CORRUPTIONS = (
    lambda text: text.replace(" ", "#$% "),
    lambda text: text.upper(),
    lambda text: " ".join(text.split()[:6] * 30),
)


def make_labelled_texts(seed: int, n_texts: int) -> list[tuple[str, int]]:
    rng = Random(seed)
    texts = [generate_text(rng, rng.randint(30, 300)) for _ in range(n_texts)]
    return [
        (text, 1) if rng.random() < 0.7 else (rng.choice(CORRUPTIONS)(text), 0)
        for text in texts
    ]


@pytest.fixture(scope="module")
def model(spark):
    examples = make_labelled_texts(0, 500)
    docs_df = make_documents_df(
        spark,
        [(doc_id, text) for doc_id, (text, _) in enumerate(examples)]
        + [(None, "no id"), (900, None)],
    )
    labels = [(doc_id, label) for doc_id, (_, label) in enumerate(examples)]
    labels += [(None, 1), (1, None), (2, 7), (900, 0), (999, 0)]
    return fit_quality_model(
        docs_df,
        make_documents_df(spark, labels + labels[:9], LABELS_SCHEMA),
        max_examples=400,
    )


def test_model_respects_max_examples_and_classifies_unseen_texts(model):
    texts, labels = zip(*make_labelled_texts(1, 300))
    assert len(model.labels) == 400
    assert (
        np.mean((model.scores(compute_term_vectors(pa.array(texts))) >= 0.5) == labels)
        >= 0.98
    )


def test_scores_match_reference_weighted_knn(spark, model):
    rows = make_edge_case_rows() + [
        (0, f"{sample_text} {sample_text.upper()}")
        for sample_text, _ in make_labelled_texts(2, 20)
    ]
    expected = []
    for doc_id, text in rows:
        vector = compute_term_vectors(pa.array([text or ""]))[0] @ model.projection
        similarities = model.examples @ vector / (np.linalg.norm(vector) or 1)
        neighbours = [
            index
            for index in np.argsort(-similarities)[: model.n_neighbours]
            if similarities[index] > 0
        ]
        score = (
            np.average(model.labels[neighbours], weights=similarities[neighbours])
            if neighbours
            else model.labels.mean()
        )
        expected.append((doc_id, text, float(score)))
    assert_rows_equal(
        score_documents(make_documents_df(spark, rows), model).select(
            "doc_id", "text", "score"
        ),
        expected,
    )


def test_long_text_is_scored_without_truncation(model):
    clean_text = generate_text(Random(3), 3000)
    scores = model.scores(
        compute_term_vectors(
            pa.array(
                [
                    clean_text,
                    clean_text + CORRUPTIONS[0](generate_text(Random(4), 30_000)),
                ]
            )
        )
    )
    assert scores[0] > 0.5 > scores[1]


def test_term_vector_covers_all_chunks_of_long_text():
    segment = generate_text(Random(3), 100_000)
    base_vector, repeated_vector = compute_term_vectors(
        pa.array(
            [
                f"{segment} {segment.upper()}",
                f"{segment} " * 7 + f"{segment.upper()} " * 7,
            ]
        )
    )
    assert np.allclose(
        base_vector[: WORD_TERMS + SHAPE_TERMS],
        repeated_vector[: WORD_TERMS + SHAPE_TERMS],
        atol=0.002,
    )


def test_batched_term_vectors_match_per_text_vectors():
    texts = [text or "" for text in EDGE_CASE_TEXTS] * 2
    assert np.array_equal(
        compute_term_vectors(pa.array(texts)),
        np.vstack([compute_term_vectors(pa.array([text])) for text in texts]),
    )


def test_filter_returns_high_quality_rows_unchanged_without_shuffle(spark, model):
    clean_text = generate_text(Random(5), 200)
    filtered_df = keep_good_documents(
        make_documents_df(
            spark, [(1, clean_text), (1, clean_text), (2, clean_text.upper())]
        ),
        model,
    )
    assert_rows_equal(
        filtered_df, make_documents_df(spark, [(1, clean_text), (1, clean_text)])
    )
    assert "Exchange" not in get_physical_plan(filtered_df)


def test_model_without_labels_keeps_all_documents(spark):
    empty_model = fit_quality_model(
        make_documents_df(spark, []), make_documents_df(spark, [], LABELS_SCHEMA)
    )
    assert score_documents(make_documents_df(spark, []), empty_model).collect() == []
    assert (
        keep_good_documents(
            make_documents_df(spark, [(1, "text"), (2, None)]), empty_model
        ).count()
        == 2
    )
