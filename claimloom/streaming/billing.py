"""Streaming aggregations over the portal tables, which receive late and duplicate rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bool_or,
    col,
    collect_set,
    current_timestamp,
    datediff,
    lit,
)

from claimloom.functions.columns import row_digest
from claimloom.functions.values import MONEY_TOTAL_TYPE
from claimloom.sinks.steps import KeyedTable
from claimloom.streaming.base import StreamJob


class DailyDenialStream(StreamJob):
    """Maintain the count and total charge of distinct denials per payer and day."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self._totals = KeyedTable(
            self.table("daily_denials"),
            f"payer_id bigint, denial_day date, n_denials bigint, total_charge {MONEY_TOTAL_TYPE}",
            ["payer_id", "denial_day"],
        )

    def transform(self, denials_df: DataFrame) -> DataFrame:
        """Deduplicate denials by a 32-byte row digest, emitting each in the first micro-batch that contains it.

        Streaming ``dropDuplicates`` shuffles all duplicates of a row to one task, whereas an aggregation
        combines them map-side first. A denial is new if it has been seen at only one batch timestamp.
        """
        dated_df = denials_df.where(col("denial_day").isNotNull()).withColumn(
            "batch_time", current_timestamp()
        )
        grouped = dated_df.groupBy(
            row_digest(denials_df.columns).alias("digest"),
            "payer_id",
            "denial_day",
            "total_charge",
        )
        return grouped.agg(
            (F.min("batch_time") == F.max("batch_time")).alias("is_new")
        ).where("is_new")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_df = self._totals.read(before=batch_id)
        totals_df = (
            previous_df.unionByName(
                batch_df.withColumn("n_denials", lit(1)), allowMissingColumns=True
            )
            .groupBy("payer_id", "denial_day")
            .agg(
                F.sum("n_denials").alias("n_denials"),
                F.sum("total_charge").alias("total_charge"),
                bool_or("is_new").alias("changed"),
            )
        )
        self._totals.upsert(batch_id, totals_df.where("changed").drop("changed"))

    def totals(self) -> DataFrame:
        return self._totals.read()


class FirstSubmissionStream(StreamJob):
    """Track each claim's first submission within ``max_days`` of its creation, regardless of arrival order."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, output: str, max_days: int = 30) -> None:
        super().__init__(spark, output)
        self.max_days = max_days
        self._matches = KeyedTable(
            self.table("first_submissions"),
            "claim_id bigint, claim_created_date date, first_submitted date, lag_days int",
            ["claim_id"],
        )

    def transform(self, claims_df: DataFrame, submissions_df: DataFrame) -> DataFrame:
        """Match claims to submissions using one state row per claim: its creation date and distinct submission dates.

        A stream-stream join would keep every row from both sides in state and fan out on duplicates.
        """
        created_date = col("claim_created_date")
        events_df = (
            claims_df.select("claim_id", created_date)
            .dropna()
            .unionByName(
                submissions_df.select("claim_id", "submission_date").dropna(),
                allowMissingColumns=True,
            )
        )
        state_df = events_df.groupBy("claim_id").agg(
            F.min(created_date).alias("claim_created_date"),
            collect_set("submission_date").alias("days"),
        )
        first_date = array_min(
            F.filter(
                "days",
                lambda day: datediff(day, created_date).between(0, self.max_days),
            )
        )
        matched_df = state_df.select(
            "claim_id", created_date, first_date.alias("first_submitted")
        ).dropna()
        return matched_df.withColumn(
            "lag_days", datediff("first_submitted", created_date)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._matches.upsert(batch_id, batch_df)

    def matches(self) -> DataFrame:
        return self._matches.read()
