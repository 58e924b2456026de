"""Denial rates, counts and charges by payer and procedure."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    grouping_id,
    lit,
    lower,
    row_number,
    trunc,
    when,
)

from claimloom.functions.text import tidy
from claimloom.functions.values import sum_money


def denial_rate_by_payer_month(
    claims: DataFrame, denials: DataFrame, payers: DataFrame
) -> DataFrame:
    """Compute the fraction of claims ever denied, with billed and denied charges, per payer and creation month."""
    claim_cols = ["payer_id", "claim_created_date", "total_charge"]
    denial_flags = denials.select("claim_id", lit(True).alias("denied"))
    per_claim = (
        claims.select("claim_id", *claim_cols)
        .unionByName(denial_flags, allowMissingColumns=True)
        .groupBy("claim_id")
        .agg(*(F.max(name).alias(name) for name in (*claim_cols, "denied")))
        .where(col("claim_created_date").isNotNull())
    )
    monthly_totals = per_claim.groupBy(
        "payer_id", trunc("claim_created_date", "month").alias("month_start")
    ).agg(
        count("*").alias("n_claims"),
        count("denied").alias("n_denied"),
        sum_money(col("total_charge")).alias("billed"),
        sum_money(when(col("denied"), col("total_charge"))).alias("denied_billed"),
    )
    return monthly_totals.join(payers, "payer_id", "left").select(
        "payer_id",
        "month_start",
        "payer_name",
        "n_claims",
        "n_denied",
        (col("n_denied") / col("n_claims")).alias("denial_rate"),
        "billed",
        "denied_billed",
    )


def top_denied_procedures(denials: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each payer's top procedure codes by denied claim count, breaking ties by ascending code."""
    codes = denials.select(
        "payer_id", "claim_id", explode("procedure_codes").alias("code")
    )
    counts = (
        codes.withColumn("procedure_code", tidy(col("code")))
        .dropna(subset=["claim_id", "procedure_code"])
        .groupBy("payer_id", "procedure_code")
        .agg(count_distinct("claim_id").alias("n_claims"))
    )
    rank = row_number().over(
        Window.partitionBy("payer_id").orderBy(desc("n_claims"), "procedure_code")
    )
    ranked = counts.select(
        "payer_id", rank.alias("place"), "procedure_code", "n_claims"
    )
    return ranked.where(col("place") <= top_n)


def denial_rollup(denials: DataFrame, payers: DataFrame) -> DataFrame:
    """Roll up distinct denials and charges by payer class, denial type and level, with subtotals and a grand total."""
    dimensions = ["payer_class", "denial_type", "denial_level"]
    # Pre-aggregate by payer to avoid join skew from a dominant payer and to keep the rollup's input small.
    totals = (
        denials.distinct()
        .groupBy("payer_id", "denial_type", "denial_level")
        .agg(count("*").alias("n_denials"), F.sum("total_charge").alias("total_charge"))
    )
    normalized_cols = {
        name: coalesce(lower(tidy(col(name))), lit("unknown")) for name in dimensions
    }
    rollup = (
        totals.join(payers, "payer_id", "left")
        .withColumns(normalized_cols)
        .rollup(*dimensions)
        .agg(
            (len(dimensions) - bit_count(grouping_id())).alias("depth"),
            F.sum("n_denials").alias("n_denials"),
            sum_money(col("total_charge")).alias("total_charge"),
        )
    )
    return rollup.select("depth", *dimensions, "n_denials", "total_charge")
