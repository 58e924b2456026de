"""Helpers for evaluating a column expression on many generated values in a single Spark job."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from hypothesis import HealthCheck, given, settings
from hypothesis.strategies import SearchStrategy
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col

from tests.support.landing import table

Expression = Callable[[Column], Column]


def examples(strategy: SearchStrategy, count: int = 300) -> list:
    """Return a deterministic sample from ``strategy``. Using ``given`` directly runs one Spark job per value, which is too slow."""
    found = []

    @settings(
        max_examples=count,
        derandomize=True,
        deadline=None,
        suppress_health_check=list(HealthCheck),
    )
    @given(strategy)
    def keep(value) -> None:
        found.append(value)

    keep()
    return found


def evaluate_expression(
    spark: SparkSession,
    expression: Expression,
    values: Sequence,
    data_type: str = "string",
) -> list:
    df = table(spark, list(enumerate(values)), f"position int, value {data_type}")
    return [
        result
        for _, result in sorted(
            df.select("position", expression(col("value"))).collect()
        )
    ]


def assert_expression_results(
    spark: SparkSession, expression: Expression, cases: dict, data_type: str = "string"
) -> None:
    """Check ``expression`` against ``cases``, a mapping of input values to expected results."""
    assert (
        dict(
            zip(
                cases,
                evaluate_expression(spark, expression, list(cases), data_type),
                strict=True,
            )
        )
        == cases
    )
