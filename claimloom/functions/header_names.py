"""Derive unique column names from header cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_except,
    array_prepend,
    coalesce,
    flatten,
    format_string,
    get,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from claimloom.functions.columns import let


def column_names(header: Column) -> Column:
    """Return unique column names: ``Unnamed: i`` for an empty cell, and ``a.1``, ``a.2`` for duplicates of ``a``."""
    return let(header, _make_names_unique)


def _make_names_unique(header: Column) -> Column:
    def ensure_unique(names: Column) -> Column:
        return when(size(array_distinct(names)) == size(names), names).otherwise(
            _suffix_duplicate_names(names, header)
        )

    filled_names = transform(
        header,
        lambda cell, i: when(cell == "", format_string("Unnamed: %s", i)).otherwise(
            cell
        ),
    )
    return let(filled_names, ensure_unique)


def _suffix_duplicate_names(names: Column, cells: Column) -> Column:
    """Append numeric suffixes to duplicate names, skipping any suffixed name that is already in the header.

    Empty cells are numbered last. Sorting avoids pairwise comparison, even for a corrupt header of a million cells.
    """

    def suffix_group(group: Column, reserved_names: Column) -> Column:
        suffixes = sequence(lit(1), size(group) + size(reserved_names))
        available_names = array_except(
            transform(suffixes, lambda n: format_string("%s.%s", group[0].label, n)),
            reserved_names,
        )
        labels = F.slice(array_prepend(available_names, group[0].label), 1, size(group))
        return zip_with(
            group.position,
            when(size(group) > 1, labels).otherwise(group.label),
            _position_label_struct,
        )

    def suffix_all_groups(header: Column) -> Column:
        return flatten(
            transform(
                _group_by_label(header.ordered),
                lambda group: suffix_group(group, header.taken),
            )
        )

    def build_sort_key(name: Column, position: Column) -> Column:
        was_empty = get(cells, position) == ""
        return struct(
            name.alias("label"),
            was_empty.alias("was_empty"),
            position.alias("position"),
        )

    sorted_entries = sort_array(transform(names, build_sort_key))
    reserved_names = F.filter(names, lambda name: name.rlike(r"\.[1-9][0-9]*\z"))
    return sort_array(
        let(
            struct(sorted_entries.alias("ordered"), reserved_names.alias("taken")),
            suffix_all_groups,
        )
    ).label


def _group_by_label(sorted_entries: Column) -> Column:
    """Split an array sorted by ``label`` into one array per label."""
    group_starts = transform(
        sorted_entries,
        lambda entry, i: when(
            ~entry.label.eqNullSafe(get(sorted_entries, i - 1).label), i + 1
        ),
    )

    def split_groups(starts: Column) -> Column:
        def slice_group(start: Column, i: Column) -> Column:
            return F.slice(
                sorted_entries,
                start,
                coalesce(get(starts, i + 1), size(sorted_entries) + 1) - start,
            )

        return transform(starts, slice_group)

    return let(array_compact(group_starts), split_groups)


def _position_label_struct(position: Column, label: Column) -> Column:
    return struct(position.alias("position"), label.alias("label"))
