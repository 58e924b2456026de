"""Queries that track changes to claims and denials across runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimloom.analytics import changes
from claimloom.jobs import facts, incremental
from claimloom.plans.inputs import load_archive, load_landed_reports
from claimloom.storage.scratch import create_scratch_folder


def conflicting_claim_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims with conflicting versions within a single run.

    Downstream consumers would otherwise pick one version arbitrarily.
    """
    return changes.find_conflicting_claims(load_landed_reports(spark, data_dir))


def diff_consecutive_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the daily full reloads into a change feed of added, removed and changed claims.

    Downstream systems need incremental changes rather than the full history.
    """
    return changes.diff_consecutive_runs(load_landed_reports(spark, data_dir))


def late_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving claims that only a full reload captures.

    These show what an incremental export of recent days would miss.
    """
    return changes.late_claims(load_landed_reports(spark, data_dir))


def claim_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the status history of each claim, with validity dates.

    The portal shows only the current status.
    """
    return facts.build_status_history(
        spark, load_archive(spark, data_dir), create_scratch_folder(spark, "output")
    )


def claim_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return a fact table with one row per claim, combining all three report kinds.

    Most claim-level queries then need no join.
    """
    return facts.build_claim_lifecycle(
        spark, load_archive(spark, data_dir), create_scratch_folder(spark, "output")
    )


def upsert_current_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each day's claims into the current-claims table and return it.

    A claim is retained even if it is missing from a later export.
    """
    return incremental.upsert_current_claims(
        spark,
        load_archive(spark, data_dir),
        create_scratch_folder(spark, "current-claims"),
    )


def append_new_denials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each day's new denials into the append-only denials table and return it.

    Each denial enters the work queue once, with the date it was first seen.
    """
    return incremental.append_new_denials(
        spark,
        load_archive(spark, data_dir),
        create_scratch_folder(spark, "all-denials"),
    )
