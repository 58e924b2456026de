"""Predict the probability that a submitted claim is denied, using only features available at claim creation."""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    greatest,
    lit,
    log,
    log1p,
    when,
)

from claimloom.functions.text import tidy

CATEGORICAL_FEATURES = ("payer", "procedure", "practice", "site")
NUMERIC_FEATURES = ("charge_scale", "has_charge", "delay_scale")

# Prior standard deviation of a category's effect on the log-odds.
PRIOR_STDDEV = 0.5
N_HASHED_FEATURES = 1 << 16


def build_labelled_claims(
    claims: DataFrame, submissions: DataFrame, denials: DataFrame
) -> DataFrame:
    """Return one row per submitted claim with a creation date, labelled by whether it was ever ``denied``."""
    feature_columns = [
        "practice_id",
        "site_id",
        "payer_id",
        "procedure_code",
        "total_charge",
        "date_of_service",
    ]
    denied_claims = (
        denials.select("claim_id").dropna().distinct().withColumn("denied", lit(True))
    )
    return (
        claims.where(col("claim_created_date").isNotNull())
        .select("claim_id", "claim_created_date", *feature_columns)
        .dropDuplicates(["claim_id"])
        .join(submissions.select("claim_id").distinct(), "claim_id")
        .join(denied_claims, "claim_id", "left")
        .fillna({"denied": False})
    )


def train_risk_model(training_df: DataFrame, model_path: str) -> None:
    """Fit a ridge logistic regression on labelled claims and save it to ``model_path``, which must not exist.

    Categorical features are hashed, so the model size does not depend on the number of sites or codes.
    """
    examples = _with_features(training_df).select(
        *CATEGORICAL_FEATURES,
        *NUMERIC_FEATURES,
        col("denied").cast("double").alias("label"),
    )
    categories, n_examples = _select_significant_categories(examples)
    # One featureless example per class acts as a prior, so the fit is defined even with no data or no denials.
    prior_examples = training_df.sparkSession.range(2, numPartitions=1).select(
        col("id").cast("double").alias("label")
    )
    hasher = FeatureHasher(
        inputCols=[*categories, *NUMERIC_FEATURES],
        outputCol="features",
        numFeatures=N_HASHED_FEATURES,
    )
    regression = LogisticRegression(
        regParam=1 / (PRIOR_STDDEV**2 * (n_examples + 2)),
        standardization=False,
        maxIter=30,
        tol=1e-4,
    )
    Pipeline(stages=[hasher, regression]).fit(
        examples.unionByName(prior_examples, allowMissingColumns=True)
    ).save(model_path)


def score_claims(claims: DataFrame, model_path: str) -> DataFrame:
    """Add ``risk``, the denial probability predicted by the saved model."""
    scored = PipelineModel.load(model_path).transform(_with_features(claims))
    return scored.select(
        *claims.columns, F.round(vector_to_array("probability")[1], 6).alias("risk")
    )


def _with_features(claims: DataFrame) -> DataFrame:
    charge = when(col("total_charge") > 0, col("total_charge").cast("double"))
    delay_days = greatest(datediff("claim_created_date", "date_of_service"), lit(0))
    return claims.withColumns(
        {
            "payer": col("payer_id").cast("string"),
            "procedure": tidy(col("procedure_code")),
            "practice": col("practice_id").cast("string"),
            "site": col("site_id").cast("string"),
            "charge_scale": coalesce(log(charge / 100), lit(0.0)),
            "has_charge": charge.isNotNull().cast("double"),
            "delay_scale": log1p(delay_days),
        }
    )


def _select_significant_categories(examples: DataFrame) -> tuple[list[str], int]:
    """Select ``payer`` and every other categorical feature whose denial rates differ significantly (chi-squared test).

    Uninformative features would only add noise. Also returns the number of examples.
    """
    feature_stats = (
        examples.unpivot("label", list(CATEGORICAL_FEATURES), "category", "value")
        .groupBy("category", "value")
        .agg(count("*").alias("n"), F.sum("label").alias("denied"))
        .groupBy("category")
        .agg(
            F.sum("n").alias("n"),
            (F.sum("denied") / F.sum("n")).alias("rate"),
            (
                F.sum(col("denied") ** 2 / col("n")) - F.sum("denied") ** 2 / F.sum("n")
            ).alias("variation"),
            (count("*") - 1).alias("freedom"),
        )
        .collect()
    )

    def is_significant(stats: Row) -> bool:
        critical_value = (
            stats.rate
            * (1 - stats.rate)
            * (stats.freedom + 2 * math.sqrt(2 * stats.freedom))
        )
        return stats.freedom > 0 and stats.variation > critical_value

    selected = {
        "payer",
        *(stats.category for stats in feature_stats if is_significant(stats)),
    }
    return [name for name in CATEGORICAL_FEATURES if name in selected], (
        feature_stats[0].n if feature_stats else 0
    )
