"""Detect secrets in documents using rules and a character-level CNN that classifies candidate spans."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    broadcast,
    col,
    floor,
    greatest,
    left,
    length,
    lit,
    pmod,
    right,
    substring,
    udf,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from claimloom.llm.batches import as_list, text_ranges
from claimloom.llm.char_cnn import INSIDE, Weights, predict_logits, sigmoid, train
from claimloom.llm.frames import (
    wrap_rows,
    hash_sample,
    repartition_if_small,
    sanitize_text,
    unwrap_rows,
)
from claimloom.llm.secret_rules import (
    CANDIDATE_PATTERNS,
    CONTEXT_CHARS,
    MODEL_KIND,
    Span,
    find_candidate_spans,
    get_span_context,
    reading_order,
    rule_spans,
)
from claimloom.storage.scratch import materialize

MAX_FINDINGS = 8_000
RECALL = 0.95

_HOLDOUT_INTERVAL = 4
_CANDIDATES_PER_BATCH = 4096
_LOGIT_RANGE, _LOGIT_STEP = (-128, 128), 1 / 32
# One-sided 95% z-score: the target recall must be met at this confidence level.
_CONFIDENCE_Z = 1.645
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "probability": pa.float64(),
        }
    )
)


@dataclass(frozen=True)
class SecretModel:
    """CNN weights, Platt scaling parameters and per-family probability thresholds."""

    weights: Weights
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def probabilities(self, findings: list[tuple[str, str, str]]) -> np.ndarray:
        return sigmoid(
            self.slope * predict_logits(self.weights, findings) + self.intercept
        )


def fit_secret_model(
    findings: DataFrame, recall: float = RECALL, max_findings: int = MAX_FINDINGS
) -> SecretModel | None:
    """Train a classifier on the columns ``family``, ``before``, ``candidate``, ``after`` and ``is_secret``.

    The training set is a hash sample of at most ``max_findings`` rows from a 75% split of the distinct rows.
    All remaining rows form the holdout set, used for Platt scaling and each family's ``recall_threshold``.
    Unlabelled rows are ignored. Returns None unless both sets contain both classes.

    If a ``trainable`` column exists, only rows where it is true are used for training. The recall target then
    applies both to all findings and to the trainable subset, however small that subset is in comparison.
    """
    feature_cols = (
        right(sanitize_text("before"), lit(CONTEXT_CHARS)).alias("before"),
        sanitize_text("candidate").alias("candidate"),
        left(sanitize_text("after"), lit(CONTEXT_CHARS)).alias("after"),
    )
    is_trainable = (
        col("trainable").eqNullSafe(True)
        if "trainable" in findings.columns
        else lit(True)
    )
    examples_df = findings.dropna(subset="is_secret").select(
        *feature_cols, "family", "is_secret", is_trainable.alias("trainable")
    )
    dedup_cols = examples_df.drop("trainable").columns
    deduped_df = examples_df.groupBy(*dedup_cols).agg(
        bool_or("trainable").alias("trainable")
    )
    labelled_df = materialize(
        deduped_df.withColumn("id", xxhash64(*dedup_cols)), "findings"
    )
    train_df = hash_sample(
        labelled_df.where(col("trainable") & (col("id") % _HOLDOUT_INTERVAL != 0)),
        max_findings,
        "id",
    )
    train_rows = train_df.select(
        "before", _random_substring(col("candidate"), 4 * INSIDE), "after", "is_secret"
    ).collect()
    if len({row.is_secret for row in train_rows}) < 2:
        return None
    weights = train(
        [row[:3] for row in train_rows], np.array([row.is_secret for row in train_rows])
    )

    holdout_df = labelled_df.join(broadcast(train_df.select("id")), "id", "left_anti")
    histogram = _logit_histogram(holdout_df, weights)
    family, is_secret, trainable, logits, counts = (
        column.to_numpy() for column in histogram.columns
    )
    if is_secret.all() or not is_secret.any():
        return None
    slope, intercept = calibrate(logits, is_secret, counts)
    probabilities = sigmoid(slope * logits + intercept)
    secret_masks = {name: is_secret & (family == name) for name in CANDIDATE_PATTERNS}
    thresholds = {
        name: min(
            recall_threshold(probabilities[mask], counts[mask], recall)
            for mask in (family_mask, family_mask & trainable)
        )
        for name, family_mask in secret_masks.items()
    }
    return SecretModel(weights, slope, intercept, thresholds)


def scan_secrets(
    docs: DataFrame,
    model: SecretModel | None,
    *,
    text: str = "text",
    whole_matches: bool = False,
) -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start``, ``end`` and ``probability`` of each secret, in text order.

    Offsets are zero-based code points, with ``end`` exclusive. Rule matches are always included, with probability 1.
    If a model is given, it scores every candidate and adds spans of kind ``model`` unless a rule span already
    contains them. Null or empty text has no spans. An existing ``spans`` column is overwritten.

    For an assignment, the span covers only the value to redact. With ``whole_matches`` it starts at the name.
    """

    @arrow_udf(from_arrow_type(_SPANS_TYPE))
    def find_spans_udf(texts: pa.Array) -> pa.Array:
        blocks = (texts[start:end].to_pylist() for start, end in text_ranges(texts))
        return pa.concat_arrays(
            [
                pa.array(find_secrets(block, model, whole_matches), _SPANS_TYPE)
                for block in blocks
            ]
        )

    return unwrap_rows(
        wrap_rows(
            repartition_if_small(docs), spans=find_spans_udf(sanitize_text(text))
        ),
        "spans",
    )


def redact_spans(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """Replace each contiguous range covered by ``spans`` with ``mask``. Null text stays null."""

    @udf("string", useArrow=True)
    def redact_udf(value: str | None, secret_spans: list) -> str | None:
        if not value or not len(secret_spans):
            return value
        parts, redacted_end = [], None
        for span in secret_spans:
            if redacted_end is None or span["start"] > redacted_end:
                parts += [value[redacted_end : span["start"]], mask]
            redacted_end = max(redacted_end or 0, span["end"])
        return "".join(parts) + value[redacted_end:]

    return redact_udf(text, spans)


def find_secrets(
    texts: list[str], model: SecretModel | None, whole_matches: bool = False
) -> list[list[tuple]]:
    """Return the secret spans of each text."""
    model_spans: list[list[tuple[int, int, float]]] = [[] for _ in texts]
    candidates = (
        (
            (row, span)
            for row, text in enumerate(texts)
            for span in find_candidate_spans(text)
        )
        if model
        else ()
    )
    for batch in batched(candidates, _CANDIDATES_PER_BATCH):
        probabilities = model.probabilities(
            [get_span_context(texts[row], span) for row, span in batch]
        )
        for (row, span), probability in zip(batch, probabilities.tolist()):
            if probability >= model.thresholds[span.kind]:
                model_spans[row].append((span.start, span.end, probability))
    rule_matches = (rule_spans(text, whole_matches) for text in texts)
    return [
        sorted(spans, key=reading_order)
        for spans in map(_merge_spans, rule_matches, model_spans)
    ]


def calibrate(
    logits: np.ndarray, is_secret: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit Platt's slope and intercept to count-weighted logits. Label smoothing keeps them finite on separable data."""
    n_positive = counts[is_secret].sum()
    n_negative = counts[~is_secret].sum()
    targets = np.where(
        is_secret, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.column_stack([logits, np.ones(len(logits))])
    coefficients = np.zeros(2)
    for _ in range(25):
        predicted = sigmoid(inputs @ coefficients)
        hessian = inputs.T * (
            counts * predicted * (1 - predicted)
        ) @ inputs + 1e-3 * np.eye(2)
        coefficients -= np.linalg.solve(
            hessian, inputs.T @ (counts * (predicted - targets))
        )
    return float(coefficients[0]), float(coefficients[1])


def recall_threshold(
    secret_probabilities: np.ndarray, counts: np.ndarray, recall: float
) -> float:
    """Return a threshold of 0.5, or lower if needed to reach ``recall``, with a margin for the sample size."""
    if not len(secret_probabilities):
        return 0.5
    expected_misses = counts.sum() * (1 - recall)
    allowed_misses = max(
        0, int(expected_misses - _CONFIDENCE_Z * (expected_misses * recall) ** 0.5)
    )
    order = np.argsort(secret_probabilities)
    n_below = np.cumsum(counts[order]) - counts[order]
    return min(0.5, float(secret_probabilities[order][n_below <= allowed_misses][-1]))


def _logit_histogram(findings: DataFrame, weights: Weights) -> pa.Table:
    """Count findings by family, label, trainable flag and floored logit bin. The result has a bounded size."""

    @arrow_udf("double")
    def predict_logits_udf(
        before: pa.Array, candidate: pa.Array, after: pa.Array
    ) -> pa.Array:
        return pa.array(
            predict_logits(
                weights, list(zip(*map(as_list, (before, candidate, after))))
            ).clip(*_LOGIT_RANGE)
        )

    family = when(col("family").isin(list(CANDIDATE_PATTERNS)), col("family"))
    logit = (
        floor(predict_logits_udf("before", "candidate", "after") / _LOGIT_STEP)
        * _LOGIT_STEP
    )
    is_secret = col("is_secret").cast("boolean")
    binned_df = findings.select(
        family.alias("family"), is_secret, "trainable", logit.alias("logit")
    )
    return binned_df.groupBy(*binned_df.columns).count().toArrow()


def _merge_spans(
    by_rule: list[Span], by_model: list[tuple[int, int, float]]
) -> Iterator[tuple]:
    """Yield all rule spans, then the model spans, merging overlaps and dropping any contained in a rule span."""
    yield from ((*span, 1.0) for span in by_rule)
    merged: list[tuple[int, int, float]] = []
    for start, end, probability in sorted(by_model):
        if merged and start < merged[-1][1]:
            start, prev_end, prev_probability = merged.pop()
            end = max(end, prev_end)
            probability = max(probability, prev_probability)
        merged.append((start, end, probability))
    rule_starts = [span.start for span in by_rule]
    running_max_end = list(accumulate((span.end for span in by_rule), max, initial=0))
    yield from (
        (MODEL_KIND, *span)
        for span in merged
        if running_max_end[bisect_right(rule_starts, span[0])] < span[1]
    )


def _random_substring(text: Column, n_chars: int) -> Column:
    """Crop a training example to ``n_chars`` at a hash-based offset. Candidates are not cropped when scanning."""
    return substring(
        text,
        pmod(F.hash(text), greatest(length(text) - n_chars + 1, lit(1))) + 1,
        n_chars,
    )
