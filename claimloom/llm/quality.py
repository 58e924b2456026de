"""Score document quality with a k-nearest-neighbours model in a latent semantic analysis (LSA) space."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, xxhash64

from claimloom.functions.columns import evaluate_once
from claimloom.llm.batches import iter_text_blocks, text_bytes, text_ranges
from claimloom.llm.frames import (
    wrap_rows,
    hash_sample,
    repartition_if_small,
    sanitize_text,
    unwrap_rows,
)
from claimloom.llm.text_features import N_TERMS, compute_term_vectors
from claimloom.storage.scratch import materialize

MAX_EXAMPLES = 8192
N_DIMENSIONS = 64
N_NEIGHBOURS = 15
DEFAULT_MIN_SCORE = 0.5

_MAX_BATCH_SIMILARITIES = 1 << 21
_POWER_ITERATIONS = 4


class QualityModel(NamedTuple):
    """k-NN model: ``projection`` maps term vectors to LSA space, where labelled ``examples`` are unit vectors."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    n_neighbours: int

    def scores(self, term_vectors: np.ndarray) -> np.ndarray:
        """Return the mean label of each term vector's nearest examples, weighted by cosine similarity.

        Examples tied with the k-th neighbour are included. A text with no similar examples, such as an
        empty text, gets the mean of all labels, or 0.5 if the model has no examples.
        """
        if not len(self.labels):
            return np.full(len(term_vectors), 0.5)
        vectors = _normalize_rows(term_vectors @ self.projection)
        scores = []
        k = min(self.n_neighbours, len(self.labels))
        for block in np.array_split(
            vectors, 1 + len(vectors) * len(self.labels) // _MAX_BATCH_SIMILARITIES
        ):
            similarities = block @ self.examples.T
            kth_similarity = np.partition(similarities, -k, axis=1)[:, [-k]]
            rows, neighbours = np.nonzero(
                similarities >= np.maximum(kth_similarity - 1e-12, 1e-12)
            )
            weights = similarities[rows, neighbours]
            label_sum, weight_sum = (
                np.bincount(rows, values, len(block))
                for values in (weights * self.labels[neighbours], weights)
            )
            scores.append(
                np.divide(
                    label_sum,
                    weight_sum,
                    out=np.full(len(block), self.labels.mean()),
                    where=weight_sum > 0,
                )
            )
        return np.concatenate(scores)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_examples: int = MAX_EXAMPLES,
    n_dimensions: int = N_DIMENSIONS,
    n_neighbours: int = N_NEIGHBOURS,
) -> QualityModel:
    """Fit a model on the documents labelled 1 (good) or 0 in ``labels``, using only text features.

    At most ``max_examples`` documents are sampled by key hash, which bounds the size of the broadcast model.
    Other label values, null labels and labels with no matching document are ignored. Multiple labels for
    one document are averaged.
    """
    valid_labels = labels.where(col(label).isin(0, 1)).select(
        col(key).alias("id"), col(label).alias("label")
    )
    texts = docs.select(col(key).alias("id"), sanitize_text(text).alias("text"))
    matched_labels = (
        valid_labels.groupBy("id")
        .agg(avg("label").alias("label"))
        .join(texts.select("id").distinct(), "id")
    )
    training_docs = texts.join(
        broadcast(
            hash_sample(materialize(matched_labels, "labels"), max_examples, "id")
        ),
        "id",
    )
    vectors = training_docs.select(
        xxhash64("id", "text").alias("order"), "label", "text"
    ).mapInArrow(_with_term_vectors, "order long, label double, terms binary")
    # Apply the limit again because a key may match many rows.
    sample = (
        materialize(vectors, "examples").orderBy("order").limit(max_examples).toArrow()
    )

    term_vectors = (
        text_bytes(sample["terms"].combine_chunks())[0]
        .view(np.float16)
        .reshape(-1, N_TERMS)
        .astype(np.float32)
    )
    projection = _fit_lsa_projection(term_vectors, n_dimensions)
    examples = _normalize_rows((term_vectors @ projection).astype(np.float64))
    return QualityModel(
        projection.astype(np.float64),
        examples,
        sample["label"].to_numpy(),
        n_neighbours,
    )


def score_documents(
    docs: DataFrame, model: QualityModel, *, text: str = "text"
) -> DataFrame:
    """Add a ``score`` column from 0 (low quality) to 1 (high quality), overwriting any existing one."""
    return unwrap_rows(
        wrap_rows(repartition_if_small(docs), score=_quality_score(docs, model, text)),
        "score",
    )


def keep_good_documents(
    docs: DataFrame,
    model: QualityModel,
    min_score: float = DEFAULT_MIN_SCORE,
    *,
    text: str = "text",
) -> DataFrame:
    """Return the rows scoring at least ``min_score``, unchanged. Each row is scored in the task that reads it."""
    scored = evaluate_once(
        wrap_rows(repartition_if_small(docs)),
        score=_quality_score(docs, model, f"row.{text}"),
    )
    return unwrap_rows(scored.where(col("score") >= min_score))


def _quality_score(docs: DataFrame, model: QualityModel, text: str) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        score_fn = QualityModel(*broadcast_model.value).scores
        return pa.array(
            np.concatenate(
                [
                    score_fn(compute_term_vectors(texts[start:end]))
                    for start, end in text_ranges(texts)
                ]
            )
        )

    return score_texts(sanitize_text(text))


def _with_term_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        term_vectors = [
            row.tobytes()
            for row in compute_term_vectors(block["text"]).astype(np.float16)
        ]
        yield block.drop_columns("text").append_column(
            "terms", pa.array(term_vectors, pa.binary())
        )


def _fit_lsa_projection(term_vectors: np.ndarray, n_dimensions: int) -> np.ndarray:
    """Return the top right singular vectors, computed by subspace iteration and scaled by IDF."""
    idf = (
        1
        + np.log((1 + len(term_vectors)) / (1 + np.count_nonzero(term_vectors, axis=0)))
    ).astype(np.float32)[:, None]
    basis = np.random.default_rng(0).standard_normal(
        (N_TERMS, n_dimensions), np.float32
    )
    for _ in range(_POWER_ITERATIONS):
        basis = np.linalg.qr(idf * (term_vectors.T @ (term_vectors @ (idf * basis)))).Q
    return idf * basis


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-30)
