"""Null token and whitespace handling for text cells."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import btrim, concat_ws, length, lit, when

# Strings that represent a missing value. Matches the default NA values in pandas.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# The 29 characters that Python's str.strip removes. The highest is the ideographic space (U+3000).
WHITESPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())


def is_null_token(cell: Column) -> Column:
    """Check whether the cell exactly matches a null token, without trimming."""
    return cell.isin(*NULL_TOKENS)


def null_if_token(cell: Column) -> Column:
    """Return the cell, or null if it is a null token."""
    return when(~is_null_token(cell), cell)


def strip(cell: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` only removes spaces."""
    return btrim(cell, lit(WHITESPACE))


def tidy(cell: Column) -> Column:
    """Strip the cell, returning null if the result is a null token."""
    return null_if_token(strip(cell))


def total_length(cells: Iterable[Column]) -> Column:
    """Return the total length of the cells, ignoring nulls."""
    return length(concat_ws("", *cells)).cast("bigint")
