"""Duplicate billing detection, rebill chain resolution and approximate per-payer statistics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    struct,
    trunc,
)

from claimloom.functions.text import tidy
from claimloom.functions.values import MONEY_TYPE
from claimloom.operators.skew import salted_join
from claimloom.storage.scratch import materialize

# Sketch sizes: a standard error of 0.8% on distinct counts, and of well under 0.2% on ranks.
HLL_LG_CONFIG_K = 14
KLL_K = 4096


def duplicate_billing(claims: DataFrame) -> DataFrame:
    """Return claims for a service already billed by an earlier claim at the same site, excluding rebills."""
    service_key = ["site_id", "patient_id", "date_of_service", "procedure_code"]
    billed = (
        claims.where(col("replaces_claim_id").isNull())
        .withColumn("procedure_code", tidy(col("procedure_code")))
        .dropna(subset=service_key)
        .select(*service_key, "claim_id", "claim_created_date", "total_charge")
        .distinct()
    )
    sort_key = struct(
        col("claim_created_date").isNull(), "claim_created_date", "claim_id"
    )
    duplicate_groups = (
        billed.groupBy(*service_key)
        .agg(
            F.min(sort_key).claim_id.alias("first_claim_id"),
            count("*").alias("group_size"),
        )
        .where(col("group_size") > 1)
    )
    grouped_claims = salted_join(billed, duplicate_groups, service_key, ["claim_id"])
    duplicates = grouped_claims.where(col("claim_id") != col("first_claim_id"))
    return duplicates.select("claim_id", "first_claim_id", "group_size", "total_charge")


def resolve_rebill_chains(claims: DataFrame) -> DataFrame:
    """Return each claim's root (original) claim, its depth in the rebill chain and the number of claims with that root.

    Only links to an existing claim with a smaller id are followed, which prevents cycles.
    """
    ids = claims.select("claim_id").distinct()
    backward_refs = claims.where(col("replaces_claim_id") < col("claim_id"))
    candidates = backward_refs.select(
        "claim_id", col("replaces_claim_id").alias("root_claim_id")
    ).distinct()
    edges = salted_join(
        candidates,
        ids.withColumnRenamed("claim_id", "root_claim_id"),
        ["root_claim_id"],
        ["claim_id"],
    )
    rebills = _resolve_roots(edges)

    family_sizes = rebills.groupBy("root_claim_id").agg(
        (count("*") + 1).alias("family_size")
    )
    roots = (
        ids.join(rebills, "claim_id", "left_anti")
        .withColumns({"root_claim_id": col("claim_id"), "depth": lit(0)})
        .join(family_sizes, "root_claim_id", "left")
        .fillna({"family_size": 1})
    )
    all_claims = roots.unionByName(
        salted_join(rebills, family_sizes, ["root_claim_id"], ["claim_id"])
    )
    return all_claims.select("claim_id", "root_claim_id", "depth", "family_size")


def _resolve_roots(edges: DataFrame) -> DataFrame:
    """Resolve each claim's root by pointer jumping, which takes log2(n) iterations for a chain of length n.

    Resolved claims are not reprocessed in later iterations. Both sides of the join are materialized, so
    adaptive query execution can split the skewed partitions caused by many claims sharing one ancestor.
    """
    pending = materialize(
        edges.withColumns({"depth": lit(1), "at_root": lit(False)}), "rebill-links"
    )
    resolved: list[DataFrame] = []
    while True:
        ancestors = reduce(DataFrame.unionByName, [pending, *resolved]).select(
            col("claim_id").alias("root_claim_id"),
            struct("root_claim_id", "depth", "at_root").alias("next"),
        )
        updated = pending.join(ancestors, "root_claim_id", "left").select(
            "claim_id",
            coalesce("next.root_claim_id", "root_claim_id").alias("root_claim_id"),
            (col("depth") + coalesce("next.depth", lit(0))).alias("depth"),
            coalesce("next.at_root", lit(True)).alias("at_root"),
        )
        metrics = Observation()
        updated = materialize(
            updated.observe(metrics, count_if(~col("at_root")).alias("n_left")),
            "rebill-links",
        )
        resolved.append(updated.where("at_root"))
        pending = updated.where("NOT at_root")
        if not metrics.get["n_left"]:
            return reduce(DataFrame.unionByName, resolved).drop("at_root")


def approx_distinct_patients(claims: DataFrame) -> DataFrame:
    """Estimate distinct patients per payer and month, and per payer overall (null month) by merging HLL sketches."""
    monthly_sketches = (
        claims.dropna(subset=["patient_id", "claim_created_date"])
        .groupBy("payer_id", trunc("claim_created_date", "month").alias("month_start"))
        .agg(hll_sketch_agg("patient_id", HLL_LG_CONFIG_K).alias("sketch"))
    )
    grouped = monthly_sketches.groupingSets(
        [["payer_id", "month_start"], ["payer_id"]], "payer_id", "month_start"
    )
    return grouped.agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("n_patients"))


def approx_charge_quantiles(claims: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of claim charges per payer.

    The KLL sketch stores integer cents, so each estimate is an actual charge from the data, even if
    it is too large for a double to represent exactly.
    """
    charges = (
        claims.where(col("total_charge").isNotNull())
        .select("claim_id", "payer_id", "total_charge")
        .distinct()
    )
    cents = (col("total_charge") * 100).cast("bigint")
    payer_sketches = charges.groupBy("payer_id").agg(
        count("*").alias("n_claims"),
        kll_sketch_agg_bigint(cents, KLL_K).alias("sketch"),
    )
    quantiles = (
        (
            kll_sketch_get_quantile_bigint("sketch", lit(percent / 100)).cast(
                "decimal(19,0)"
            )
            / 100
        )
        .cast(MONEY_TYPE)
        .alias(f"p{percent}")
        for percent in (50, 90, 99)
    )
    return payer_sketches.select("payer_id", "n_claims", *quantiles)
