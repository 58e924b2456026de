"""Tests for secret detection and redaction. All credentials in this module are fake."""

from __future__ import annotations

import string
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import from_arrow_schema

from claimloom.llm import char_cnn
from claimloom.llm.secret_labels import FINDINGS_SCHEMA, bootstrap_findings
from claimloom.llm.secret_rules import rule_spans
from claimloom.llm.secret_scan import (
    calibrate,
    find_secrets,
    fit_secret_model,
    recall_threshold,
    redact_spans,
    scan_secrets,
)
from tests.llm.corpus import make_documents_df, make_edge_case_rows, generate_text
from tests.support.compare import assert_rows_equal

HEX = "0123456789abcdef01234567"


def make_fake_key(rng: Random, length: int) -> str:
    return "".join(rng.choices(string.ascii_letters + string.digits, k=length))


@pytest.fixture(scope="module")
def model(spark):
    return fit_secret_model(
        bootstrap_findings(make_documents_df(spark, make_edge_case_rows(200)))
    )


@pytest.mark.parametrize(
    ("text", "spans"),
    [
        (f'😀 Token" = "{HEX}"', [("assign", 12, 36), ("hex", 12, 36)]),
        ("API_KEY:abcdef apikey=abcde passwd\t=abcdef", [("assign", 8, 14)]),
        ("secret=token: abcdefgh", []),
        ("ſecret=abcdefgh toKen=abcdefgh".replace("K", "\u212a"), []),
        ("AKIA" + "X" * 15 + " xAKIA" + "7" * 17, [("access", 21, 42)]),
        (f"{HEX[1:]} {HEX.upper()} z{HEX}ffg", [("hex", 50, 76)]),
    ],
)
def test_rules_return_expected_spans(text, spans):
    assert rule_spans(text) == spans


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: values + rng.normal(0, 0.05, values.shape)
        for name, values in char_cnn.init_weights(rng).items()
    }
    characters, _ = char_cnn.windows(
        [("pwd=", "aB3$xY9q", " é"), ("the ", "plain" * 6, "")]
    )
    labels = np.array([1.0, 0.0])

    def compute_loss(weight_overrides: dict) -> float:
        logits, _ = char_cnn.forward(weights | weight_overrides, characters)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in char_cnn.gradients(weights, characters, labels).items():
        step = rng.normal(size=gradient.shape) * 1e-7
        loss_delta = compute_loss({name: weights[name] + step}) - compute_loss(
            {name: weights[name] - step}
        )
        assert loss_delta == pytest.approx(2 * (gradient * step).sum(), rel=1e-3)


def test_calibration_recovers_true_probabilities():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 6, 20_000)
    is_secret = rng.random(len(logits)) < char_cnn.sigmoid(0.4 * logits - 1)
    assert calibrate(logits, is_secret, np.ones(len(logits))) == pytest.approx(
        (0.4, -1), abs=0.05
    )


def test_threshold_is_lowered_only_enough_to_meet_target_recall():
    probabilities = np.linspace(0, 1, 1000)
    assert (
        0.9
        < (probabilities >= recall_threshold(probabilities, np.ones(1000), 0.9)).mean()
        < 0.93
    )
    assert recall_threshold(np.full(50, 0.99), np.ones(50), 0.9) == 0.5


def test_count_weights_are_equivalent_to_repeated_findings():
    rng = np.random.default_rng(0)
    scores = rng.random(200)
    counts = rng.integers(1, 50, 200)
    is_secret = rng.random(200) < scores
    unit_weights = np.ones(counts.sum())
    repeated = np.repeat(scores, counts), np.repeat(is_secret, counts)
    assert calibrate(scores, is_secret, counts) == pytest.approx(
        calibrate(*repeated, unit_weights)
    )
    assert recall_threshold(scores, counts, 0.9) == recall_threshold(
        repeated[0], unit_weights, 0.9
    )


def test_target_recall_holds_on_all_findings_with_small_training_sample(spark):
    rng = Random(5)
    secrets = [
        ("pwd=", make_fake_key(rng, 12) if i % 5 else generate_text(rng, 2), "")
        for i in range(4000)
    ]
    non_secrets = [("pwd=", generate_text(rng, 2), "") for _ in range(4000)]
    rows = [("value", *finding, True) for finding in secrets] + [
        ("value", *finding, False) for finding in non_secrets
    ]
    rows += [
        (None, None, None, None, True),
        ("unknown", "", "x" * 70_000, "", False),
        ("value", "", "", "", None),
    ]
    findings_df = spark.createDataFrame(rows, from_arrow_schema(FINDINGS_SCHEMA))
    fitted_model = fit_secret_model(findings_df, recall=0.9, max_findings=200)
    assert (
        0.9
        <= (
            fitted_model.probabilities(list(set(secrets)))
            >= fitted_model.thresholds["value"]
        ).mean()
        < 0.95
    )


def test_bootstrap_labels_all_documents_but_marks_only_sampled_ones_trainable(spark):
    docs_df = make_documents_df(
        spark, [(i, f"token=k{i:07}x and row: {i:08}") for i in range(50)]
    )
    findings_df = bootstrap_findings(docs_df, n_examples=0, n_hosts=5)
    expected = [
        row for i in range(50) for row in ((f"k{i:07}x", True), (f"{i:08}", False))
    ]
    assert_rows_equal(findings_df.select("candidate", "is_secret"), expected)
    assert findings_df.where("trainable").count() == 2 * 5


def test_non_trainable_findings_affect_thresholds_but_not_weights(spark):
    rng = Random(7)

    def make_findings_df(findings: list[tuple], is_secret: bool, trainable: bool):
        rows = [("value", *finding, is_secret) for finding in findings]
        return spark.createDataFrame(
            rows, from_arrow_schema(FINDINGS_SCHEMA)
        ).withColumn("trainable", lit(trainable))

    def compute_recall(fitted_model, secrets: list[tuple]) -> float:
        return (
            fitted_model.probabilities(list(set(secrets)))
            >= fitted_model.thresholds["value"]
        ).mean()

    keys = [("pwd=", make_fake_key(rng, 12), "") for _ in range(10_000)]
    phrases = [("pwd=", generate_text(rng, 2), "") for _ in range(2400)]
    base_df = make_findings_df(keys[:800], True, True).union(
        make_findings_df(phrases[400:], False, True)
    )
    base_model = fit_secret_model(base_df, 0.9, 200)
    extended_model = fit_secret_model(
        base_df.union(make_findings_df(phrases[:400], True, False)), 0.9, 200
    )
    assert all(
        np.array_equal(base_model.weights[name], extended_model.weights[name])
        for name in base_model.weights
    )
    assert (
        compute_recall(base_model, keys[:800] + phrases[:400])
        < 0.9
        <= compute_recall(extended_model, keys[:800] + phrases[:400])
    )

    imbalanced_df = base_df.union(make_findings_df(phrases[:400], True, True)).union(
        make_findings_df(keys[800:], True, False)
    )
    assert (
        compute_recall(
            fit_secret_model(imbalanced_df, 0.9, 200), keys[:800] + phrases[:400]
        )
        >= 0.9
    )


def test_model_detects_secrets_missed_by_rules_with_few_false_positives(model):
    rng = Random(11)
    templates = (
        "{}",
        "ghp_{}",
        "Bearer {}",
        "db_pass = '{}'",
        "mysql://app:{}@db.example/x",
    )
    clean_texts = [generate_text(rng, 60) for _ in range(400)]
    positive_texts = [
        f"{text} {rng.choice(templates).format(make_fake_key(rng, rng.randint(22, 60)))} end"
        for text in clean_texts
    ]
    assert not any(map(rule_spans, positive_texts))
    assert (
        np.mean([bool(spans) for spans in find_secrets(positive_texts, model)]) >= 0.95
    )
    non_secrets = (
        "4111111111111111",
        "https://docs.example/getting-started/install",
        "status: finished",
        "License: Apache-2.0",
    )
    negative_texts = [f"{text} {rng.choice(non_secrets)} end" for text in clean_texts]
    assert (
        np.mean([bool(spans) for spans in find_secrets(negative_texts, model)]) <= 0.01
    )


def test_detects_secret_at_end_of_long_candidate(model):
    text = "pwd " + "kalomine" * 5000 + make_fake_key(Random(1), 48)
    assert [span[:3] for span in find_secrets([text], model)[0]] == [
        ("model", 4, len(text))
    ]


def test_scan_preserves_rows_and_detected_spans_are_redacted(spark, model):
    text_with_secrets = f"é token = {HEX} and {make_fake_key(Random(2), 40)} here"
    docs_df = make_documents_df(spark, [*make_edge_case_rows(), (1, text_with_secrets)])
    scanned_df = scan_secrets(docs_df, model)
    assert_rows_equal(scanned_df.drop("spans"), docs_df.drop("spans"))
    redacted_df = scanned_df.withColumn(
        "clean", redact_spans(col("text"), col("spans"))
    ).where("NOT clean <=> text")
    assert_rows_equal(
        redacted_df.select("spans.kind", "clean"),
        [(["assign", "hex", "model"], "é token = [SECRET] and [SECRET] here")],
    )


def test_falls_back_to_rules_without_training_findings(spark):
    assert fit_secret_model(bootstrap_findings(make_documents_df(spark, []))) is None
    assert_rows_equal(
        scan_secrets(make_documents_df(spark, [(1, HEX), (2, None)]), None).select(
            "spans.kind"
        ),
        [(["hex"],), ([],)],
    )
