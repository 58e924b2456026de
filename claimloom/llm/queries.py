"""Queries that run the corpus operators with production settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from claimloom.llm.embedding_dedup import find_near_duplicate_vectors
from claimloom.llm.exact_dedup import find_exact_duplicates
from claimloom.llm.frames import sanitize_text
from claimloom.llm.mixing import mix_sources, compute_sampling_rates
from claimloom.llm.packing import tokenize_into_pieces, pack_pieces
from claimloom.llm.quality import (
    DEFAULT_MIN_SCORE,
    QualityModel,
    fit_quality_model,
    score_documents,
)
from claimloom.llm.secret_labels import bootstrap_findings
from claimloom.llm.secret_rules import MODEL_KIND, RULES
from claimloom.llm.secret_scan import fit_secret_model, scan_secrets
from claimloom.llm.sharding import assign_shards, rendezvous_shard
from claimloom.llm.simhash import find_near_duplicates
from claimloom.llm.token_counts import count_tokens
from claimloom.sources.tables import read_table

TOKEN_LIMIT = 512
SEQUENCE_LENGTH = 1024
END_OF_DOCUMENT = 2
N_SHARDS = 16


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the token limit."""
    counts = count_tokens(read_table(spark, data_dir, "documents"))
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per rule, a digest of the rule spans, and all spans as ``kind:start:end``.

    Rule spans cover the whole match, so the span of an assignment starts at the variable name.
    """
    docs = read_table(spark, data_dir, "documents")
    scanned = scan_secrets(
        docs, fit_secret_model(bootstrap_findings(docs)), whole_matches=True
    )
    rule_spans = F.filter("spans", lambda span: span["kind"] != MODEL_KIND)
    counts = (size("spans") - size(array_remove("spans.kind", kind)) for kind in RULES)
    return scanned.select(
        "doc_id",
        *(count.cast("long").alias(f"n_{kind}") for kind, count in zip(RULES, counts)),
        sha2(_format_spans(rule_spans), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum replacing its token IDs."""
    pieces = tokenize_into_pieces(
        read_table(spark, data_dir, "documents"), SEQUENCE_LENGTH, END_OF_DOCUMENT
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return find_near_duplicates(read_table(spark, data_dir, "documents")).drop(
        "content_hash"
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and the shard it would map to if one more shard were added."""
    content = sanitize_text("text").cast("binary")
    doc_metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(content).cast("long") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("key").alias("law"),
    )
    return assign_shards(doc_metadata, N_SHARDS).withColumn(
        "grown_shard", rendezvous_shard("doc_id", N_SHARDS + 1)
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one shuffled epoch, weighting each source by the square root of its document count."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, compute_sampling_rates(docs))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate group, ignoring whitespace differences, and the document to keep."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents")).drop(
        "content_hash"
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's number of near-duplicates with the same label, and its duplicate group."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label, and whether it was held out from training."""
    scored = score_documents(
        read_table(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )
    predicted = (col("score") >= DEFAULT_MIN_SCORE).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality model on the labelled documents, holding out one third for evaluation."""
    labels = read_table(spark, data_dir, "labels").where(~_is_held_out())
    return fit_quality_model(read_table(spark, data_dir, "documents"), labels)


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _format_spans(spans: Column) -> Column:
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")
