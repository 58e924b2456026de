"""Tests for the denial risk and denial type models on held-out data."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date
from random import Random

import pandas as pd
import pytest
from pyspark.sql.functions import col

from claimloom.functions.text import NULL_TOKENS
from claimloom.learning import denial_types
from claimloom.learning.denial_risk import (
    build_labelled_claims,
    score_claims,
    train_risk_model,
)
from claimloom.learning.denial_types import denial_type_from_reason
from claimloom.plans.catalog import QUERIES
from claimloom.plans.inputs import TRAINING_CUTOFF
from claimloom.sources.tables import read_tables
from tests.support.compare import assert_rows_equal, connect_duckdb
from tests.support.landing import JAN_1, table

SUBMITTED_CLAIMS_SQL = """
    SELECT DISTINCT claim_id, payer_id, claim_created_date < $cutoff AS is_past,
           claim_id IN (SELECT claim_id FROM denials WHERE claim_id IS NOT NULL) AS denied
    FROM claims
    WHERE claim_created_date IS NOT NULL AND claim_id IN (SELECT claim_id FROM submissions)
"""


def compute_roc_auc(denied: pd.Series, risk: pd.Series) -> float:
    n_denied = denied.sum()
    return (risk.rank()[denied].sum() - n_denied * (n_denied + 1) / 2) / (
        n_denied * (~denied).sum()
    )


def test_risk_model_beats_payer_rate_baseline_on_holdout(spark, sample_tables):
    claims = (
        connect_duckdb(sample_tables)
        .execute(SUBMITTED_CLAIMS_SQL, {"cutoff": TRAINING_CUTOFF})
        .df()
    )
    train = claims[claims.is_past]
    holdout = claims[~claims.is_past]
    payer_rate = holdout.payer_id.map(train.groupby("payer_id").denied.mean()).fillna(
        train.denied.mean()
    )

    scored = QUERIES["denial_risk_model"](spark, sample_tables).toPandas()
    assert_rows_equal(
        zip(scored.claim_id, scored.denied, strict=True),
        zip(holdout.claim_id, holdout.denied, strict=True),
    )
    assert scored.risk.between(0, 1).all()
    assert compute_roc_auc(scored.denied, scored.risk) > compute_roc_auc(
        holdout.denied, payer_rate
    )


def test_risk_model_recovers_synthetic_denial_rates(spark, tmp_path):
    rng = Random(8)
    rates = {(1, "A"): 0.1, (1, " B"): 0.3, (None, "A"): 0.3, (None, "B"): 0.62}
    schema = (
        "payer_id bigint, procedure_code string, site_id bigint, practice_id bigint, total_charge int, "
        "date_of_service date, claim_created_date date, denied boolean"
    )

    def make_claims_df(rows_per_group: int):
        rows = [
            (
                *group,
                rng.randrange(50),
                1,
                rng.choice([None, -1, 0, 80]),
                None,
                JAN_1,
                rng.random() < rate,
            )
            for group, rate in rates.items()
            for _ in range(rows_per_group)
        ]
        return table(spark, rows, schema)

    train_risk_model(make_claims_df(2000), str(tmp_path / "model"))
    for claim in score_claims(make_claims_df(20), str(tmp_path / "model")).collect():
        assert claim.risk == pytest.approx(
            rates[claim.payer_id, claim.procedure_code], abs=0.05
        )


@pytest.mark.parametrize("training_rows", ["true", "NOT denied", "false"])
def test_scores_every_claim_without_label_column(
    spark, awkward_tables, tmp_path, training_rows
):
    claims_df = build_labelled_claims(
        *read_tables(spark, awkward_tables, "claims", "submissions", "denials")
    )
    train_risk_model(claims_df.where(training_rows), str(tmp_path / "model"))
    unlabelled_df = claims_df.drop("denied").withColumn("payer_id", col("payer_id") + 2)
    risks = score_claims(unlabelled_df, str(tmp_path / "model")).toPandas().risk
    assert len(risks) == claims_df.count() and risks.between(0, 1).all()


def test_type_model_beats_reason_lookup_baseline(spark, sample_tables):
    def normalize_text(text: str | None) -> str | None:
        return (
            None
            if text is None or text.strip() in NULL_TOKENS
            else text.strip().lower()
        )

    counts_by_reason = defaultdict(Counter)
    holdout = []
    rows = connect_duckdb(sample_tables).sql(
        "SELECT reason, denial_type, denial_day FROM (SELECT DISTINCT * FROM denials)"
    )
    for reason, label, day in (
        (normalize_text(reason), normalize_text(label), day)
        for reason, label, day in rows.fetchall()
    ):
        if reason and (day is None or day >= TRAINING_CUTOFF):
            holdout.append((reason, label))
        elif reason and label:
            counts_by_reason[reason][label] += 1
    total_counts = sum(counts_by_reason.values(), Counter())

    actual = QUERIES["denial_type_from_reason"](spark, sample_tables).collect()
    predicted = {row.reason: row.predicted_type for row in actual}
    assert {row.reason: row.n_denials for row in actual} == Counter(
        reason for reason, _ in holdout
    )
    assert set(predicted.values()) <= total_counts.keys()
    n_baseline_correct = sum(
        counts_by_reason.get(reason, total_counts).most_common(1)[0][0] == label
        for reason, label in holdout
    )
    assert (
        sum(predicted[reason] == label for reason, label in holdout)
        > n_baseline_correct
    )


def test_holdout_labels_do_not_leak_into_training(spark):
    train_date = date(2024, 1, 1)
    # Synthetic reasons, one with a deliberate typo.
    train = [
        ("code retired", "Coding", train_date),
        ("member not found", "Eligibility", train_date),
        ("no type", None, train_date),
    ]
    holdout = [
        (" CODE RETIRD ref 1", "Other", JAN_1),
        ("member not found", "Coding", None),
        ("NA", "Coding", JAN_1),
    ]
    schema = "reason string, denial_type string, denial_day date"

    predictions_df = denial_type_from_reason(
        table(spark, train + holdout * 2, schema), TRAINING_CUTOFF
    )
    assert_rows_equal(
        predictions_df,
        [("code retird ref 1", 1, "coding"), ("member not found", 1, "eligibility")],
    )
    untrained_df = denial_type_from_reason(
        table(spark, holdout, schema), TRAINING_CUTOFF
    )
    assert_rows_equal(untrained_df.select("predicted_type"), [(None,)] * 2)
    single_class_df = denial_type_from_reason(
        table(spark, train[:1] + holdout, schema), TRAINING_CUTOFF
    )
    assert_rows_equal(single_class_df.select("predicted_type"), [("coding",)] * 2)


def test_type_model_learns_hundreds_of_classes(spark):
    rng = Random(0)
    words = ["".join(rng.choices("bcdfghjklmnpqrst", k=9)) for _ in range(600)]
    rows = [
        (f"refused for {word}", word, 3 if i < 300 else 1)
        for i, word in enumerate(words)
    ]
    train_df = table(spark, rows, "reason string, denial_type string, n_denials bigint")
    predictions_df = denial_types.predict_types(
        train_df, table(spark, [(f"{word} again",) for word in words], "reason string")
    )
    assert_rows_equal(predictions_df, [(f"{word} again", word) for word in words])
