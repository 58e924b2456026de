from __future__ import annotations

import numpy as np
from hypothesis import strategies as st
from pyspark.sql.functions import get

from claimloom.functions import inference
from tests.support.examples import (
    assert_expression_results,
    evaluate_expression,
    examples,
)


def test_infers_narrowest_type_that_fits_all_cells(spark):
    cases = {
        (): "string",
        ("007", " +8\t", "-0"): "integer",
        ("1", None): "float",
        (None,): "float",
        ("1" * 19,): "float",
        ("1.", ".5", "1E-3"): "float",
        ("true", "FALSE", None): "boolean",
        (" true",): "string",
        ("true", "1"): "string",
        ("y",): "string",
        ("1d",): "string",
        (".",): "string",
        ("01/02/2026",): "string",
    }
    assert_expression_results(spark, inference.type_of_array, cases, "array<string>")


def test_formats_cells_by_type(spark):
    cases = {
        ("\t+007 ", "integer"): "7",
        ("007", "float"): "7.0",
        ("\x0b12.50", "float"): "12.5",
        ("1e21", "float"): "1000000000000000000000.0",
        ("-0", "float"): "-0.0",
        ("tRUE", "boolean"): "True",
        (" 007", "string"): " 007",
        (None, "boolean"): None,
        (None, "float"): None,
    }
    assert_expression_results(
        spark,
        lambda pair: inference.print_typed(get(pair, 0), get(pair, 1)),
        cases,
        "array<string>",
    )


def test_formats_floats_as_shortest_round_trip_decimal(spark):
    finite_floats = st.floats(
        allow_nan=False, allow_infinity=False, allow_subnormal=False
    )
    numbers = [
        2e23,
        2.0**-44,
        1e7,
        1e-3,
        9.999e-4,
        0.1 + 0.2,
        *examples(finite_floats, 1000),
    ]
    expected = [np.format_float_positional(number, trim="0") for number in numbers]
    assert (
        evaluate_expression(spark, inference.print_float, numbers, "double") == expected
    )
