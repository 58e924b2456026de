"""Group free-text denial reasons by root cause.

A reason is a short statement of the cause wrapped in boilerplate: "Denied: coverage inactiv, see
remittance ref 4967". No predefined list of boilerplate is used. Instead:

1. Reasons are lowercased and stripped of punctuation, parentheticals and tracking numbers.
2. A rare wording or word within one edit of a much more frequent one is corrected as a typo.
3. A cause is a phrase that also occurs as a complete reason and is not just a longer form of
   another. Each reason is assigned the cause it contains that most often occurs on its own,
   which boilerplate rarely does.

All steps operate on distinct texts and use equi-joins; reasons are never compared pairwise.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    flatten,
    inline,
    least,
    levenshtein,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from claimloom.functions.columns import evaluate_once, row_digest
from claimloom.functions.text import tidy
from claimloom.functions.values import sum_money
from claimloom.operators.skew import salted_join
from claimloom.storage.scratch import materialize

TYPO_FREQUENCY_RATIO = 5
# Prefix filter: a phrase is only searched for where its first words occur. The value does not affect the result.
N_PREFIX_WORDS = 3

_PARENTHETICAL = r"\([^()]*+\)"
_TRACKING_NUMBER = r"(?U)(?:\b(?:ref|no|id)\W{0,3})?\b(?=[\p{L}_]*+\d)\w++"


def group_denial_reasons(denials: DataFrame) -> DataFrame:
    """Return each distinct reason with its ``root_cause``, denial count and charges, and the cause's count and rank."""
    reasons = (
        denials.distinct()
        .groupBy(tidy(col("reason")).alias("reason"))
        .agg(
            count("*").alias("n_denials"),
            sum_money(col("total_charge")).alias("total_charge"),
        )
        .dropna(subset="reason")
    )
    reasons = materialize(
        _with_hash_id(
            reasons.withColumn("wording", _normalize_reason(col("reason"))), "wording"
        ),
        "reasons",
    )
    wordings = reasons.groupBy("wording_id", "wording").agg(
        F.sum("n_denials").alias("n")
    )
    wordings = materialize(
        _with_hash_id(_correct_typos(wordings), "phrase"), "wordings"
    )
    most_frequent_wording = F.max(struct("n", "wording")).wording
    phrases = wordings.groupBy("phrase_id", "phrase").agg(
        F.sum("n").alias("n"), most_frequent_wording.alias("label")
    )
    assignments = salted_join(
        wordings, _assign_root_causes(phrases), ["phrase_id"], ["wording_id"]
    )
    assignments = materialize(
        assignments.select("wording_id", "n", "root_cause"), "causes"
    )

    causes = _rank_by_size(
        assignments.groupBy("root_cause").agg(F.sum("n").alias("cause_denials"))
    )
    causes_by_wording = salted_join(assignments, causes, ["root_cause"], ["wording_id"])
    return salted_join(reasons, causes_by_wording, ["wording_id"], ["reason"]).select(
        "reason",
        "root_cause",
        "n_denials",
        "total_charge",
        "cause_denials",
        "cause_rank",
    )


def _with_hash_id(df: DataFrame, column_name: str) -> DataFrame:
    """Add a hash key for a text column, so exploded words and subphrases need not each carry the full text."""
    return df.withColumn(f"{column_name}_id", row_digest([column_name]))


def _normalize_reason(reason: Column) -> Column:
    """Normalize a reason to lowercase words, falling back to lighter cleaning if the result would be empty."""
    lowercased = lower(reason)
    candidates = (
        regexp_replace(lowercased, f"{_PARENTHETICAL}|{_TRACKING_NUMBER}", " "),
        lowercased,
    )
    normalized = (
        trim(regexp_replace(candidate, r"[^\p{L}\p{M}\p{N}]+", " "))
        for candidate in candidates
    )
    return coalesce(
        *(nullif(candidate, lit("")) for candidate in normalized), lowercased
    )


def _correct_typos(wordings: DataFrame) -> DataFrame:
    """Add ``phrase``, the wording with its typos corrected.

    Full wordings are corrected first, since they give the best context for a mistyped short word.
    Word bigrams are also candidate corrections, which restores missing spaces.
    """
    full_wordings = wordings.withColumn("term", col("wording"))
    texts = full_wordings.join(
        _find_typo_corrections(full_wordings), "term", "left"
    ).withColumn("text", coalesce("correction", "term"))
    texts = materialize(texts.select(*wordings.columns, "text"), "texts")

    words = texts.select(
        "wording_id", "n", posexplode(split("text", " ")).alias("position", "term")
    )
    bigrams = regexp_extract_all("text", lit(r"(?<![^ ])(?=([^ ]++ [^ ]++))"), 1)
    corrections = _find_typo_corrections(
        words.select("term", "n").union(texts.select(explode(bigrams), "n"))
    )
    indexed_word = struct("position", coalesce("correction", "term").alias("word"))
    phrases = (
        salted_join(words, corrections, ["term"], ["wording_id"], "left")
        .groupBy("wording_id")
        .agg(
            array_join(sort_array(collect_list(indexed_word)).word, " ").alias("phrase")
        )
    )
    return texts.drop("text").join(phrases, "wording_id")


def _find_typo_corrections(term_counts: DataFrame) -> DataFrame:
    """Return a ``correction`` for each ``term`` that is within one edit of a much more frequent term.

    Uses symmetric deletion: two spellings are one edit apart if deleting at most one character from
    each makes them equal.
    """
    term = col("term")
    spellings = (
        term_counts.where((F.length(term) >= 2) & ~term.rlike(r"\d"))
        .groupBy("term")
        .agg(F.sum("n").alias("uses"))
    )
    spellings = materialize(_with_hash_id(spellings, "term"), "spellings")
    variants = spellings.select(
        "term_id",
        "uses",
        explode_outer(_deletion_variant_hashes(term)).alias("variant"),
    )
    # At most one spelling per position and character shares a variant, which bounds the window partition size.
    most_frequent = F.max(struct("uses", "term_id")).over(Window.partitionBy("variant"))
    typos = (
        variants.withColumn("best", most_frequent)
        .where(col("best.uses") >= col("uses") * TYPO_FREQUENCY_RATIO)
        .groupBy("term_id")
        .agg(F.max("best").term_id.alias("correction_id"))
    )
    corrections = spellings.selectExpr("term_id AS correction_id", "term AS correction")
    candidate_pairs = salted_join(
        typos, corrections, ["correction_id"], ["term_id"]
    ).join(spellings, "term_id")
    return candidate_pairs.where(
        levenshtein(term, "correction", threshold=2) >= 0
    ).select(term, "correction")


def _deletion_variant_hashes(term: Column) -> Column:
    """Return the distinct hashes of a term and its single-character deletions. Prefix sums keep the cost linear."""

    def hash_variants(text: str) -> np.ndarray:
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(
            np.uint64
        )
        powers = np.cumprod(
            np.full(len(code_points) + 1, 0x9E3779B97F4A7C15, np.uint64)
        )
        weighted = code_points * powers[1:]
        shifted_sums = np.cumsum(code_points * powers[:-1])
        prefix_sums = np.cumsum(weighted)
        return np.unique(
            np.append(
                prefix_sums - weighted + (shifted_sums[-1] - shifted_sums),
                prefix_sums[-1],
            )
        ).view(np.int64)

    @arrow_udf("array<long>")
    def hash_variants_udf(terms: pa.Array) -> pa.Array:
        return pa.array(map(hash_variants, terms.to_pylist()), pa.list_(pa.int64()))

    return hash_variants_udf(term)


def _find_subphrases(phrases: DataFrame) -> DataFrame:
    """Pair each phrase with every phrase it contains as a contiguous word sequence of any length, including itself."""
    words = col("words")
    tokenized = evaluate_once(phrases, words=split("phrase", " "))

    def ngram_at(start: Column, length: Column) -> Column:
        return array_join(F.slice(words, start + 1, length), " ")

    def hash_prefixes_at(_: Column, start: Column) -> Column:
        prefix_lengths = sequence(
            lit(1), least(F.size(words) - start, lit(N_PREFIX_WORDS))
        )
        prefix_hashes = transform(
            prefix_lengths, lambda length: xxhash64(ngram_at(start, length))
        )
        return transform(
            prefix_hashes,
            lambda prefix_hash: struct(
                start.alias("start"), prefix_hash.alias("opening")
            ),
        )

    phrase_prefix_hash = xxhash64(ngram_at(lit(0), lit(N_PREFIX_WORDS))).alias(
        "opening"
    )
    lengths_by_prefix = tokenized.select(
        phrase_prefix_hash, F.size(words).alias("length")
    ).distinct()
    prefix_positions = tokenized.select(
        "phrase_id", inline(flatten(transform(words, hash_prefixes_at)))
    )
    spans = salted_join(
        prefix_positions, lengths_by_prefix, ["opening"], ["phrase_id"]
    ).groupBy("phrase_id")
    span_texts = array_distinct(
        transform("runs", lambda span: ngram_at(span["start"], span["length"]))
    )
    candidates = tokenized.join(
        spans.agg(collect_list(struct("start", "length")).alias("runs")), "phrase_id"
    )
    candidates = materialize(
        candidates.select("phrase_id", "n", explode(span_texts).alias("part")),
        "possible-parts",
    )
    full_phrases = phrases.selectExpr(
        "phrase AS part", "phrase_id AS part_id", "n AS n_alone", "label"
    )
    return materialize(
        salted_join(candidates, full_phrases, ["part"], ["phrase_id"]).drop("part"),
        "phrase-parts",
    )


def _assign_root_causes(phrases: DataFrame) -> DataFrame:
    """Return the ``root_cause`` of each phrase."""
    subphrases = _find_subphrases(phrases)

    # A rare fragment must not disqualify a cause, so the shorter form needs a comparable frequency.
    is_longer_form = (col("part_id") != col("phrase_id")) & (
        col("n_alone") * 3 >= col("n")
    )
    longer_forms = subphrases.where(is_longer_form).select(
        col("phrase_id").alias("part_id")
    )
    causes = (
        subphrases.groupBy("part_id")
        .agg((F.max("n_alone") / (F.sum("n") + 1)).alias("independence"))
        .join(longer_forms, "part_id", "left_anti")
    )
    candidates = salted_join(subphrases, causes, ["part_id"], ["phrase_id"])
    return candidates.groupBy("phrase_id").agg(
        F.max(struct("independence", "label")).label.alias("root_cause")
    )


def _rank_by_size(causes: DataFrame) -> DataFrame:
    """Rank causes by descending denial count without a global sort. Ties share a rank.

    Distinct sizes are bucketed by number of digits and sorted only within their bucket. All sizes with
    more digits are added to a bucket as a single count, under a null size that sorts first.
    """
    size = col("cause_denials")
    n_digits = F.length(size.cast("string"))
    bucketed = causes.withColumn("band", explode(sequence(lit(1), n_digits)))
    size_counts = bucketed.groupBy(
        "band", when(col("band") == n_digits, size).alias("cause_denials")
    ).count()
    larger_sizes_window = (
        Window.partitionBy("band")
        .orderBy(size.desc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = size_counts.select(
        size,
        (coalesce(F.sum("count").over(larger_sizes_window), lit(0)) + 1).alias(
            "cause_rank"
        ),
    )
    return salted_join(causes, ranks, ["cause_denials"], ["root_cause"])
