"""Helpers for referencing columns with data-derived names and for evaluating expensive expressions once."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from functools import cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode_outer,
    from_json,
    get,
    inline,
    lit,
    sha2,
    struct,
    to_json,
    transform,
    unhex,
)


def quote_identifier(name: str) -> str:
    """Quote a name as an identifier so that dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the column with exactly this name."""
    return col(quote_identifier(name))


def string_array(values: Iterable[str]) -> Column:
    """Build a literal string array of any length, passing all values to the JVM in a single call."""
    return from_json(lit(json.dumps(list(values))), "array<string>")


def built_once[**P](build: Callable[P, Column]) -> Callable[P, Column]:
    """Memoize an expression builder per SparkContext. Intended for builders that make hundreds of JVM calls."""
    cached_build = cache(lambda context, *args, **kwargs: build(*args, **kwargs))
    return wraps(build)(
        lambda *args, **kwargs: cached_build(
            SparkContext.getOrCreate(), *args, **kwargs
        )
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it."""
    return get(transform(array(value), lambda bound: body(bound)), 0)


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns that are computed once per row.

    Spark inlines an ordinary column's expression into each filter and lambda that uses it, which
    would parse a file repeatedly. A generator acts as an optimization barrier and prevents this.
    """
    fields = struct(*(column.alias(name) for name, column in columns.items()))
    passthrough_cols = (
        ["*"]
        if columns.keys().isdisjoint(df.columns)
        else [quote_identifier(c) for c in df.columns if c not in columns]
    )
    return df.select(*passthrough_cols, inline(array(fields)))


def unnest(df: DataFrame, array_col: str, element_col: str) -> DataFrame:
    """Explode ``array_col`` into one row per non-null element, replacing it with ``element_col``.

    A plain ``explode`` makes Spark add a filter on the array's size, which recomputes the array.
    """
    exploded = df.withColumn(element_col, explode_outer(array_col)).drop(array_col)
    return exploded.where(col(element_col).isNotNull())


def row_digest(names: Iterable[str]) -> Column:
    """Return the SHA-256 hash of the named columns' values, used in place of the full row in comparisons."""
    json_options = {
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "timeZone": "UTC",
    }
    return unhex(sha2(to_json(struct(*map(named, names)), json_options), 256))
