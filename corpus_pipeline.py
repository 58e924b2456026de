"""Turn raw documents into packed training sequences: filter, deduplicate, mix and pack."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimloom.llm import stages
from claimloom.sources.tables import read_table

STAGES = [
    ("quality_classifier", stages.filter_by_quality),
    ("exact_dedup", stages.remove_exact_copies),
    ("simhash_near_dedup", stages.remove_near_copies),
    ("mix_sources", stages.mix_to_target_weights),
    ("best_fit_packing", stages.pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed document chunks."""
    return stages.run_stages(
        spark, read_table(spark, sf_dir, "documents"), sf_dir, STAGES
    )
