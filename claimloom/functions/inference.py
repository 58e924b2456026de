"""Infer column types from text and format cells according to the inferred type.

Spark's schema inference also detects dates, and its casts accept ``y`` as true and ``1d`` as a number,
so the accepted formats are defined explicitly here.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    concat,
    count,
    forall,
    java_method,
    length,
    lit,
    overlay,
    regexp_replace,
    repeat,
    size,
    substring_index,
    when,
)

from claimloom.functions.columns import let

SPARK_TYPES = {
    "integer": "bigint",
    "float": "double",
    "boolean": "boolean",
    "string": "string",
}

_PADDING = r"[ \t-\r]*+"
INTEGER_PATTERN = rf"\A{_PADDING}[+-]?[0-9]{{1,18}}{_PADDING}\z"
NUMBER_PATTERN = rf"\A{_PADDING}[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?{_PADDING}\z"
BOOLEAN_PATTERN = r"\A(?i:true|false)\z"


def type_of_array(cells: Column) -> Column:
    """Infer ``integer``, ``float``, ``boolean`` or ``string`` for an array of cells whose missing values are null.

    Integer columns with nulls are inferred as float, as are all-null columns. Dates remain strings.
    """
    return _narrowest_type(size(cells) == 0, lambda predicate: forall(cells, predicate))


def infer_array_type(cells: Column) -> Column:
    """Aggregate function: infer a single type for the cells of all arrays in the group."""
    return _narrowest_type(
        F.max(size(cells)) == 0, lambda predicate: bool_and(forall(cells, predicate))
    )


def infer_column_type(cell: Column) -> Column:
    """Aggregate function: infer a single type for all cells of a DataFrame column."""
    return _narrowest_type(count("*") == 0, lambda predicate: bool_and(predicate(cell)))


def _narrowest_type(
    is_empty: Column, all_match: Callable[[Callable[[Column], Column]], Column]
) -> Column:
    return (
        when(is_empty, "string")
        .when(
            all_match(lambda cell: cell.isNotNull() & cell.rlike(INTEGER_PATTERN)),
            "integer",
        )
        .when(
            all_match(lambda cell: cell.isNull() | cell.rlike(NUMBER_PATTERN)), "float"
        )
        .when(
            all_match(lambda cell: cell.isNull() | cell.rlike(BOOLEAN_PATTERN)),
            "boolean",
        )
        .otherwise("string")
    )


def print_typed(cell: Column, column_type: Column) -> Column:
    """Format a cell according to its column type: ``007`` becomes ``7`` as an integer and ``7.0`` as a float."""
    bool_value = cell.try_cast("boolean")
    return (
        when(column_type == "string", cell)
        .when(column_type == "integer", cell.try_cast("bigint").cast("string"))
        .when(column_type == "float", print_float(cell.try_cast("double")))
        .when(bool_value, "True")
        .when(~bool_value, "False")
    )


def print_float(number: Column) -> Column:
    """Format a double as the shortest decimal that round-trips, with no exponent and at least one decimal place.

    Before Java 19, a cast to string can emit extra digits (2e23 as 1.9999999999999998E23), but only when it
    emits more than 15. Only those values are formatted with Spark's bundled Jackson, which does not have this bug.
    """
    formatter_class = lit("com.fasterxml.jackson.core.io.NumberOutput")
    jackson_text = java_method(formatter_class, lit("toString"), number, lit(True))
    shortest = let(
        number.cast("string"),
        lambda cast_text: when(length(cast_text) <= 16, cast_text).otherwise(
            jackson_text
        ),
    )
    return when(number.isNotNull(), let(shortest, _expand_scientific_notation))


def overflows_double(cell: Column) -> Column:
    """Check whether a numeric cell overflows a double, which requires an exponent or hundreds of digits."""
    return when(
        cell.rlike(r"[0-9.][eE]|[0-9]{309}"),
        F.abs(cell.try_cast("double")) == float("inf"),
    )


def _expand_scientific_notation(text: Column) -> Column:
    sign = when(text.startswith("-"), "-").otherwise("")
    digits = regexp_replace(text, r"\A-|\.|0*E.*", "")
    exponent = substring_index(text, "E", -1).try_cast("int")
    negative_exp_text = concat(sign, lit("0."), repeat(lit("0"), -exponent - 1), digits)
    padded = concat(digits, repeat(lit("0"), exponent + 2 - length(digits)))
    positive_exp_text = concat(sign, overlay(padded, lit("."), exponent + 2, lit(0)))
    return (
        when(~text.contains("E"), text)
        .when(exponent < 0, negative_exp_text)
        .otherwise(positive_exp_text)
    )
