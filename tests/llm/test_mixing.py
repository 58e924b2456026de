from __future__ import annotations

import math
import re
from collections import Counter
from itertools import accumulate, count

import pytest
from pyspark.sql.functions import col, when

from claimloom.llm import mixing
from claimloom.llm.mixing import mix_sources, poisson_quantile, compute_sampling_rates
from tests.llm.corpus import (
    make_documents_df,
    has_no_python_udfs,
    make_edge_case_rows,
    get_physical_plan,
)
from tests.support.compare import assert_rows_equal

SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def lopsided(spark):
    source = when(col("id") < 16_000, "web").when(col("id") < 19_900, "books")
    return spark.range(20_000).select(col("id").alias("doc_id"), source.alias("source"))


def test_poisson_quantile_inverts_cdf(spark):
    def reference_quantile(probability: float, mean: float) -> int:
        pmf = (
            math.exp(n * math.log(mean) - mean - math.lgamma(n + 1)) for n in count()
        )
        return next(
            n
            for n, cumulative in enumerate(accumulate(pmf))
            if cumulative >= probability
        )

    cases = [
        (p, mean)
        for p in (1e-9, 0.01, 0.3, 0.5, 0.9, 0.999999)
        for mean in (1e-6, 0.4, 1.0, 7.5, 2000.0)
    ]
    df = spark.createDataFrame(
        [*cases, (0.5, 0.0), (0.5, None)], "p double, mean double"
    )
    expected = [(*case, reference_quantile(*case)) for case in cases] + [
        (0.5, 0.0, 0),
        (0.5, None, 0),
    ]
    assert_rows_equal(
        df.withColumn("n", poisson_quantile(col("p"), col("mean"))), expected
    )


def test_mix_matches_weights_with_poisson_copy_counts(lopsided):
    mixed_df = mix_sources(
        lopsided,
        compute_sampling_rates(
            lopsided, {"web": 2, "books": 1, None: 1, "absent": 5}, epochs=1.6
        ),
    )
    assert has_no_python_udfs(mixed_df)
    rows = mixed_df.collect()
    assert Counter(row.source for row in rows) == pytest.approx(
        {"web": 16_000, "books": 8000, None: 8000}, rel=0.04
    )
    copy_histogram = Counter(
        Counter(row.doc_id for row in rows if row.source == "web").values()
    )
    assert [copy_histogram[n] for n in (1, 2, 3)] == pytest.approx(
        [16_000 / math.e / n for n in (1, 2, 6)], rel=0.08
    )
    assert len({(row.doc_id, row["copy"]) for row in rows}) == len(rows)
    assert Counter(row.source for row in rows[:2000])["web"] == pytest.approx(
        1000, rel=0.1
    )


def test_sampling_rates_with_temperature_scaling_and_custom_size(lopsided):
    rates_df = compute_sampling_rates(
        lopsided, exponent=0, size=when(col("source").isNotNull(), 2)
    )
    assert_rows_equal(
        rates_df,
        [
            ("web", 32_000, 0.5, 19_900 / 32_000),
            ("books", 7800, 0.5, 19_900 / 7800),
            (None, 0, 0, 0),
        ],
    )


def test_sample_depends_on_seed_not_partitioning_or_join_strategy(
    lopsided, monkeypatch
):
    rates_df = compute_sampling_rates(lopsided, {"books": 1}, epochs=0.1)
    sampled_rows = mix_sources(lopsided, rates_df).collect()
    assert {row.source for row in sampled_rows} == {"books"}
    assert sorted(sampled_rows) != sorted(
        mix_sources(lopsided, rates_df, seed=1).collect()
    )
    monkeypatch.setattr(mixing, "BROADCAST_BYTES", 0)
    assert_rows_equal(mix_sources(lopsided.repartition(5), rates_df), sampled_rows)


def test_uses_salted_join_when_rates_are_too_large_to_broadcast(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    docs_df = session.range(3000).select(
        col("id").alias("doc_id"), when(col("id") < 2900, "web").alias("source")
    )
    rates_df = compute_sampling_rates(docs_df)
    broadcast_rows = mix_sources(docs_df, rates_df).collect()
    monkeypatch.setattr(mixing, "BROADCAST_BYTES", 0)
    shuffle_join_df = mix_sources(docs_df, rates_df)
    assert re.search(r"Join \[source#\d+, _shard#", get_physical_plan(shuffle_join_df))
    assert {row.source for row in broadcast_rows} == {"web", None}
    assert_rows_equal(shuffle_join_df, broadcast_rows)


def test_upsampling_preserves_edge_case_rows(spark):
    docs_df = make_documents_df(
        spark,
        [
            (*row, (None, "", "a")[i % 3])
            for i, row in enumerate(make_edge_case_rows(5))
        ],
        SCHEMA,
    )
    mixed_df = mix_sources(
        docs_df, compute_sampling_rates(docs_df, epochs=20), number_copies=False
    )
    assert mixed_df.dtypes == docs_df.dtypes
    assert_rows_equal(mixed_df.distinct(), docs_df.distinct())


def test_empty_input_returns_empty_mix(spark):
    docs_df = make_documents_df(spark, [], SCHEMA)
    assert mix_sources(docs_df, compute_sampling_rates(docs_df)).collect() == []
