"""Pipeline stages that turn raw documents into packed training sequences, and a sequential runner.

Every stage takes ``(spark, docs, data_dir)``. All except packing return rows of ``docs`` with their columns unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from claimloom.llm.exact_dedup import drop_exact_duplicates
from claimloom.llm.mixing import mix_sources, compute_sampling_rates
from claimloom.llm.packing import tokenize_into_pieces, pack_pieces
from claimloom.llm.quality import keep_good_documents
from claimloom.llm.queries import END_OF_DOCUMENT, SEQUENCE_LENGTH, quality_model
from claimloom.llm.simhash import drop_near_duplicates
from claimloom.storage.scratch import materialize

type Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def filter_by_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents rejected by the quality model trained on the labels in ``data_dir``. No-op without labels."""
    return keep_good_documents(docs, quality_model(spark, data_dir))


def remove_exact_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the smallest ``doc_id``. Null is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the smallest ``doc_id`` in each SimHash near-duplicate cluster. Texts with no words share one cluster."""
    return drop_near_duplicates(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Sample one shuffled epoch, weighting each source (including null) by the square root of its document count."""
    return mix_sources(docs, compute_sampling_rates(docs), number_copies=False)


def pack_into_sequences(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Return one row per piece, with its token ids and sequence position. Every copy of a document is packed."""
    pieces_df = tokenize_into_pieces(docs, SEQUENCE_LENGTH, END_OF_DOCUMENT)
    return pack_pieces(pieces_df.withColumn("ids_crc32", crc32("ids")), SEQUENCE_LENGTH)


def run_stages(
    spark: SparkSession,
    docs: DataFrame,
    data_dir: str,
    stages: Sequence[tuple[str, Stage]],
) -> DataFrame:
    """Run the stages in order, materializing each result as Parquet for the next stage to read."""
    for name, stage in stages:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs
