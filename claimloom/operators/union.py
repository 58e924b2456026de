"""Union files with different headers by column name."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    inline_outer,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.types import StructField, StructType

from claimloom.config import FILE_KEY, RUN_KEY, USUAL_COLUMNS, ReportKind
from claimloom.functions.columns import named, unnest
from claimloom.functions.records import cell_positions, values_at
from claimloom.functions.text import total_length

_HEADER_NAME_KEY = "header_name"


def stored_names(
    names: Sequence[str],
    keys: Iterable[str],
    existing_mapping: Mapping[str, str] | None = None,
) -> dict[str, str]:
    """Map each header name to a unique stored column name, avoiding ``keys`` and preserving ``existing_mapping``.

    Header names are case-sensitive, but Spark and most warehouses cannot store columns that differ only in case. On
    a collision, the name in ``USUAL_COLUMNS`` is kept, or else the first by code point. The others, and names that
    collide with a key, are stored as ``name (2)``, ``name (3)`` and so on. The result does not depend on file order.
    """
    mapping = dict(existing_mapping or {})
    used_names = {name.lower() for name in (*keys, *mapping.values())}
    pending = sorted(
        set(names) - mapping.keys(), key=lambda name: (name not in USUAL_COLUMNS, name)
    )
    for suffix in count(1):
        if not pending:
            return {name: mapping[name] for name in names}
        for name in pending:
            candidate = name if suffix == 1 else f"{name} ({suffix})"
            if candidate.lower() not in used_names:
                mapping[name] = candidate
                used_names.add(candidate.lower())
        pending = [name for name in pending if name not in mapping]


@dataclass(frozen=True)
class Layout:
    """Column layout of a dataset: ``keys`` describing a row's source file, followed by the report column ``names``.

    Fields are named by ``stored_names`` and keep their original header name in the field metadata.
    """

    names: tuple[str, ...]
    keys: tuple[str, ...] = RUN_KEY
    settled: Mapping[str, str] | None = None

    @cached_property
    def stored_names(self) -> dict[str, str]:
        return stored_names(self.names, self.keys, self.settled)

    def column(self, name: str) -> Column:
        """Return the dataset column for a header name, or a null column if no file contains it."""
        return (
            named(self.stored_names[name])
            if name in self.stored_names
            else lit(None).cast("string")
        )

    def extended(self, names: Iterable[str]) -> Layout:
        """Return a layout with new names appended. Stored names never change, so ``USUAL_COLUMNS`` are reserved."""
        reserved_names = {
            name: name for name in USUAL_COLUMNS.difference(self.keys)
        } | self.stored_names
        return Layout(
            tuple(dict.fromkeys((*self.names, *names))), self.keys, reserved_names
        )

    @classmethod
    def of(cls, schema: StructType) -> Layout:
        """Reconstruct the layout from the schema of a dataset produced by ``union_reports``."""
        mapping = {
            field.metadata[_HEADER_NAME_KEY]: field.name
            for field in schema
            if _HEADER_NAME_KEY in field.metadata
        }
        return cls(
            tuple(mapping),
            tuple(
                field.name for field in schema if _HEADER_NAME_KEY not in field.metadata
            ),
            mapping,
        )


def select_report_columns(dataset: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select the keys and the given report columns, matched by exact header name, from a ``union_reports`` dataset."""
    layout = Layout.of(dataset.schema)
    return dataset.select(
        *layout.keys, *(layout.column(name).alias(name) for name in names)
    )


def with_standard_names(dataset: DataFrame) -> DataFrame:
    """Rename the columns of a dataset whose layout was ``extended`` over time, as if all had been added at once."""
    layout = Layout.of(dataset.schema)
    return dataset.toDF(*layout.keys, *stored_names(layout.names, layout.keys).values())


def compute_row_text_lengths(dataset: DataFrame) -> DataFrame:
    """Return each row's keys and the total length of its report cells as ``n_chars``."""
    layout = Layout.of(dataset.schema)
    return dataset.select(
        *layout.keys, total_length(map(layout.column, layout.names)).alias("n_chars")
    )


def get_header_name(field: StructField) -> str:
    """Return the original header name of a dataset column."""
    return field.metadata.get(_HEADER_NAME_KEY, field.name)


def union_column_names(
    manifest: DataFrame, file_order: Sequence[str] = FILE_KEY
) -> tuple[str, ...]:
    """Return the distinct column names of all files in order of first appearance."""
    return union_column_names_by_kind(
        manifest.withColumn("kind", lit("")), file_order
    ).get("", ())


def union_column_names_by_kind(
    manifest: DataFrame, file_order: Sequence[str] = FILE_KEY
) -> dict[str, tuple[str, ...]]:
    """Return ``union_column_names`` for each kind with a file. Collects only the distinct names that form the schema."""
    occurrences = sorted(
        _find_first_occurrences(manifest, ["kind"], file_order).collect(),
        key=lambda row: row.first,
    )
    return {
        kind: tuple(row.name for row in occurrences if row.kind == kind)
        for kind in {row.kind for row in occurrences}
    }


def union_column_names_by_group(
    manifest: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Return the ``union_column_names`` of each group of files as ``names``. Scales to any number of groups."""
    ordered_names = sort_array(collect_list(struct("first", "name")))["name"]
    return (
        _find_first_occurrences(manifest, group_keys, FILE_KEY)
        .groupBy(*group_keys)
        .agg(ordered_names.alias("names"))
    )


def _find_first_occurrences(
    manifest: DataFrame, group_keys: Sequence[str], file_order: Sequence[str]
) -> DataFrame:
    headers = manifest.select("*", posexplode("columns").alias("position", "name"))
    return headers.groupBy(*group_keys, "name").agg(
        F.min(struct(*file_order, "position")).alias("first")
    )


def union_reports(
    blocks: DataFrame,
    layout: Layout,
    transform_cell: Callable[[Column], Column] = lambda cell: cell,
) -> DataFrame:
    """Return one row per record in the given layout, applying ``transform_cell`` to each cell.

    Cells are null where a file lacks a column. Column positions are resolved once per block, so the
    query plan does not grow with the number of distinct headers.
    """
    indexed_blocks = blocks.select(
        *layout.keys, cell_positions(layout.names).alias("_positions"), "records"
    )
    record = col("_record")
    positions = col("_positions")
    cells = (
        transform_cell(get(record, positions[index])).alias(
            stored_name, metadata={_HEADER_NAME_KEY: name}
        )
        for index, (name, stored_name) in enumerate(layout.stored_names.items())
    )
    return unnest(indexed_blocks, "records", "_record").select(*layout.keys, *cells)


def union_kind_tables(tables: Mapping[ReportKind, DataFrame]) -> DataFrame:
    """Union the per-kind tables into a single table with a ``kind`` column."""
    labelled_tables = (
        table.withColumn("kind", lit(kind.name)) for kind, table in tables.items()
    )
    return reduce(DataFrame.unionByName, labelled_tables)


def explode_columns(blocks: DataFrame) -> DataFrame:
    """Return one row per block and column, with its 1-based ``position``, ``column_name`` and ``cells``."""
    columns = transform(
        "columns",
        lambda name, i: struct(
            (i + 1).alias("position"),
            name.alias("column_name"),
            values_at(col("records"), i).alias("cells"),
        ),
    )
    return blocks.select("*", inline_outer(columns)).drop("columns", "records")
