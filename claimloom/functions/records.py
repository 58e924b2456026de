"""Column expressions over a block of records, represented as an array of arrays of cells."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, get, size, sort_array, transform, when

from claimloom.functions.columns import let, string_array
from claimloom.functions.text import null_if_token, strip


def pad_record(record: Column, columns: Column) -> Column:
    """Pad the record with nulls to match the number of columns."""
    padded = transform(columns, lambda _, position: get(record, position))
    return when(size(record) == size(columns), record).otherwise(padded)


def normalize_nulls(records: Column, columns: Column) -> Column:
    """Pad the records to full width and replace null tokens with null."""
    return transform(
        records, lambda record: transform(pad_record(record, columns), null_if_token)
    )


def distinct(records: Column) -> Column:
    """Deduplicate the records, treating nulls as equal.

    ``array_distinct`` compares nested arrays pairwise; sorting keeps the cost at O(n log n).
    """
    return let(
        sort_array(records),
        lambda sorted_records: F.filter(
            sorted_records,
            lambda record, i: ~record.eqNullSafe(get(sorted_records, i - 1)),
        ),
    )


def stripped(records: Column) -> Column:
    """Strip leading and trailing whitespace from every cell."""
    return transform(records, lambda record: transform(record, strip))


def cell_positions(names: Sequence[str]) -> Column:
    """Return the zero-based index of each named column in a file, or -1 if the column is missing."""
    return transform(
        string_array(names),
        lambda name: (array_position("columns", name) - 1).cast("int"),
    )


def values_at(records: Column, position: Column) -> Column:
    """Return each record's cell at the zero-based position, or null where the record is too short."""
    return transform(records, lambda record: get(record, position))


def count_where(items: Column, condition: Callable[[Column], Column]) -> Column:
    """Count the array elements that satisfy the condition."""
    return size(F.filter(items, condition)).cast("bigint")
