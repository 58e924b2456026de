"""Classify denials by type from their free-text reasons."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    log,
    log1p,
    lower,
    regexp_extract_all,
    size,
    struct,
    when,
)

from claimloom.functions.columns import row_digest
from claimloom.functions.text import tidy
from claimloom.operators.skew import salted_join
from claimloom.storage.scratch import materialize

SMOOTHING = 0.3

# A reason's most frequent historical type overrides the classifier if it has this many examples. The low
# threshold applies when that type is the majority for the reason, and the high one otherwise.
LOW_SUPPORT_THRESHOLD = 3
HIGH_SUPPORT_THRESHOLD = 20


def denial_type_from_reason(denials: DataFrame, cutoff: date) -> DataFrame:
    """Train on labelled denials before ``cutoff`` and predict a type for each reason of later or undated denials."""
    reason = lower(tidy(col("reason")))
    label = lower(tidy(col("denial_type")))
    is_before_cutoff = coalesce(col("denial_day") < lit(cutoff), lit(False))
    counts = (
        denials.distinct()
        .select(
            reason.alias("reason"),
            is_before_cutoff.alias("is_past"),
            when(is_before_cutoff, label).alias("denial_type"),
        )
        .dropna(subset="reason")
        .groupBy("reason", "is_past", "denial_type")
        .agg(count("*").alias("n_denials"))
    )
    counts = materialize(counts, "reason-counts")
    return predict_types(
        counts.dropna(subset="denial_type"),
        counts.where("NOT is_past").select("reason", "n_denials"),
    )


def predict_types(examples: DataFrame, reasons: DataFrame) -> DataFrame:
    """Add ``predicted_type`` to ``reasons``. Examples have ``reason``, ``denial_type`` and a weight ``n_denials``."""
    support = col("usual.n_denials")
    has_enough_support = support >= when(
        support * 2 > col("total"), LOW_SUPPORT_THRESHOLD
    ).otherwise(HIGH_SUPPORT_THRESHOLD)
    historical_types = (
        examples.groupBy("reason")
        .agg(
            F.max(struct("n_denials", "denial_type")).alias("usual"),
            F.sum("n_denials").alias("total"),
        )
        .where(has_enough_support)
    )
    type_counts = examples.groupBy("denial_type").agg(F.sum("n_denials").alias("n"))
    most_frequent_type = type_counts.agg(
        F.min(struct(-col("n"), "denial_type")).denial_type
    ).first()[0]
    keyed_reasons = reasons.withColumn("reason_id", row_digest(["reason"]))
    candidates = keyed_reasons.join(
        _predict_naive_bayes(examples, keyed_reasons), "reason_id", "left"
    ).join(historical_types, "reason", "left")
    predicted_type = coalesce("usual.denial_type", "guess", lit(most_frequent_type))
    return candidates.select(*reasons.columns, predicted_type.alias("predicted_type"))


def _predict_naive_bayes(examples: DataFrame, reasons: DataFrame) -> DataFrame:
    """Predict each reason's type with naive Bayes, considering only types that share a term with the reason.

    The model is a sparse table with one row per co-occurring term and type, so it scales to any number of types.
    """
    example_terms = examples.select(
        "denial_type", "n_denials", explode(_extract_terms(col("reason"))).alias("term")
    )
    term_counts = materialize(
        example_terms.groupBy("term", "denial_type").agg(F.sum("n_denials").alias("n")),
        "term-counts",
    )
    vocabulary = term_counts.select("term").distinct()
    vocabulary_size = vocabulary.count()
    type_stats = examples.groupBy("denial_type").agg(
        log(F.sum("n_denials")).alias("prior"),
        log(
            F.sum(col("n_denials") * size(_extract_terms(col("reason")))) / SMOOTHING
            + vocabulary_size
        ).alias("term_cost"),
    )
    terms = reasons.select(
        "reason_id", explode(_extract_terms(col("reason"))).alias("term")
    )
    terms = salted_join(terms, vocabulary, ["term"], ["reason_id"])
    terms = materialize(
        terms.withColumn("n_terms", count("*").over(Window.partitionBy("reason_id"))),
        "known-terms",
    )
    shared_terms = salted_join(terms, term_counts, ["term"], ["reason_id"]).groupBy(
        "reason_id", "n_terms", "denial_type"
    )
    evidence = materialize(
        shared_terms.agg(F.sum(log1p(col("n") / SMOOTHING)).alias("evidence")),
        "evidence",
    )
    score = F.round(
        col("prior") + col("evidence") - col("n_terms") * col("term_cost"), 9
    )
    candidates = salted_join(evidence, type_stats, ["denial_type"], ["reason_id"])
    return candidates.groupBy("reason_id").agg(
        F.min(struct(-score, "denial_type")).denial_type.alias("guess")
    )


def _extract_terms(reason: Column) -> Column:
    """Return the distinct words, word bigrams and character 4-grams. The 4-grams still match mistyped words."""
    patterns = (r"(?U)(\w+)", r"(?U)\b(?=(\p{L}++ \p{L}++))", r"(?=(\p{L}{4}))")
    return array_distinct(
        concat(*(regexp_extract_all(reason, lit(pattern), 1) for pattern in patterns))
    )
