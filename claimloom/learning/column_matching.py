"""Detect renamed columns so that a union does not split one logical column in two."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_intersect,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    inline_outer,
    isnotnull,
    length,
    levenshtein,
    lit,
    lower,
    map_from_entries,
    posexplode,
    regexp_replace,
    row_number,
    size,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from claimloom.config import FILE_KEY
from claimloom.functions.columns import evaluate_once
from claimloom.functions.records import cell_positions, count_where, values_at
from claimloom.functions.text import tidy
from claimloom.operators.clean import nullify_missing_cells
from claimloom.operators.skew import salted_join
from claimloom.operators.union import explode_columns
from claimloom.sources.naming import get_file_key_columns
from claimloom.sources.reports import Reports
from claimloom.storage.scratch import materialize

MIN_KNOWN_COLUMN_SHARE = 0.5
MIN_COPY_AGREEMENT = 0.8
MIN_NAME_SIMILARITY = 0.8
# Given at least MIN_COMPARED_KEYS comparisons, value agreement of MIN_AGREEMENT or more confirms a rename,
# and agreement below CONTRADICTION_THRESHOLD rules it out.
MIN_AGREEMENT = 0.8
MIN_COMPARED_KEYS = 3
CONTRADICTION_THRESHOLD = 0.2


def match_renamed_columns(reports: Reports, key: str = "claim_id") -> DataFrame:
    """Return one row per file and unknown column, with its matching ``known_column`` and ``relation``.

    A column is known if it appears in at least half of the files of its kind. Any other column is

    - ``renamed`` if the file is missing a known column and either this column's values match that
      column's values for the same ``key`` in the site's other files, or the names are nearly identical
      and the values do not contradict the match;
    - a ``copy`` if it duplicates, record by record, a known column in the same file;
    - otherwise ``new``. A similar value format, as between any two date or amount columns, is not evidence.
    """
    reports = reports.routed().stored()
    known_columns = _known_columns(reports.manifest)
    reports = reports.with_columns(known=known_columns)
    unknown_columns = materialize(_find_unknown_columns(reports), "odd-columns")
    file_key_columns = get_file_key_columns(unknown_columns)

    candidates = unknown_columns.withColumn("known_column", explode("absent"))
    candidates = candidates.join(
        _compute_value_agreement(reports, key),
        [*FILE_KEY, "column_name", "known_column"],
        "left",
    ).withColumn(
        "name_similarity", _name_similarity(col("column_name"), col("known_column"))
    )
    agreement = when(col("n_compared") >= MIN_COMPARED_KEYS, col("value_similarity"))
    is_name_match = (col("name_similarity") >= MIN_NAME_SIMILARITY) & coalesce(
        agreement >= CONTRADICTION_THRESHOLD, lit(True)
    )
    is_value_match = (agreement >= MIN_AGREEMENT) & col("twin").isNull()
    score = col("name_similarity") + coalesce("value_similarity", lit(0.0))
    renames = candidates.where(is_name_match | is_value_match)
    for partition_column, tiebreaker in (
        ("column_name", "known_column"),
        ("known_column", "column_name"),
    ):
        rank = row_number().over(
            Window.partitionBy(*FILE_KEY, partition_column).orderBy(
                score.desc(), tiebreaker
            )
        )
        renames = renames.withColumn("place", rank).where(col("place") == 1)

    renames = renames.select(
        *FILE_KEY, "column_name", "known_column", "value_similarity"
    )
    is_renamed = col("known_column").isNotNull()
    known_column = coalesce("known_column", "twin.name")
    value_similarity = when(is_renamed, col("value_similarity")).otherwise(
        col("twin.agreement")
    )
    return unknown_columns.join(renames, [*FILE_KEY, "column_name"], "left").select(
        *file_key_columns,
        "kind",
        "column_name",
        known_column.alias("known_column"),
        when(is_renamed, "renamed")
        .when(col("twin").isNotNull(), "copy")
        .otherwise("new")
        .alias("relation"),
        F.round(_name_similarity(col("column_name"), known_column), 6).alias(
            "name_similarity"
        ),
        F.round(value_similarity, 6).alias("value_similarity"),
    )


def apply_renames(reports: Reports, matches: DataFrame) -> Reports:
    """Restore the known name of each column that ``match_renamed_columns`` marked as ``renamed``."""
    renames = (
        matches.where(col("relation") == "renamed")
        .groupBy(*FILE_KEY)
        .agg(
            map_from_entries(collect_list(struct("column_name", "known_column"))).alias(
                "renames"
            )
        )
    )
    renamed_columns = transform(
        "columns", lambda name: coalesce(try_element_at("renames", name), name)
    )
    files = reports.manifest.join(renames, list(FILE_KEY), "left")
    return reports.choose(files.withColumn("columns", renamed_columns).drop("renames"))


def _known_columns(manifest: DataFrame) -> Column:
    """Return the known column names for each row's kind. Their number is at most twice the average header width."""
    occurrences = manifest.select(
        "kind", posexplode("columns").alias("position", "name")
    )
    n_first_position = count_if(col("position") == 0)
    counts = occurrences.groupBy("kind", "name").agg(
        count("*").alias("n"), n_first_position.alias("n_led")
    )
    shares = counts.withColumn(
        "share", col("n") / F.sum("n_led").over(Window.partitionBy("kind"))
    )
    names_by_kind = (
        shares.where(col("share") >= MIN_KNOWN_COLUMN_SHARE)
        .groupBy("kind")
        .agg(collect_list("name"))
        .collect()
    )
    branches = (
        when(col("kind") == kind, lit(sorted(names))) for kind, names in names_by_kind
    )
    return coalesce(*branches, array().cast("array<string>"))


def _find_unknown_columns(reports: Reports) -> DataFrame:
    """Return each unknown column with its file's missing known columns (``absent``) and any it duplicates (``twin``)."""

    def extract_column(name: Column) -> Column:
        position = (array_position("columns", name) - 1).cast("int")
        return struct(
            name.alias("name"), values_at(col("records"), position).alias("cells")
        )

    def count_equal_cells(other: Column) -> Column:
        is_equal = zip_with("cells", other.cells, lambda left, right: left == right)
        return struct(
            other["name"].alias("name"),
            count_where(is_equal, lambda equal: equal).alias("n_equal"),
        )

    blocks = nullify_missing_cells(
        reports.where(size(array_except("columns", "known")) > 0).blocks()
    )
    blocks = blocks.withColumns(
        {
            "absent": array_except("known", "columns"),
            "present": transform(array_intersect("columns", "known"), extract_column),
        }
    )
    group_keys = [*get_file_key_columns(blocks), "kind", "absent", "column_name"]
    agreements = (
        explode_columns(blocks)
        .where(~array_contains("known", col("column_name")))
        .withColumn("n_filled", count_where(col("cells"), isnotnull))
        .select(
            *group_keys,
            "n_filled",
            inline_outer(transform("present", count_equal_cells)),
        )
        .groupBy(*group_keys, "name")
        .agg(try_divide(F.sum("n_equal"), F.sum("n_filled")).alias("agreement"))
    )
    copy_match = when(
        col("agreement") >= MIN_COPY_AGREEMENT, struct("agreement", "name")
    )
    return agreements.groupBy(*group_keys).agg(F.max(copy_match).alias("twin"))


def _compute_value_agreement(reports: Reports, key: str) -> DataFrame:
    """Return the number of keys compared and the match rate per file, unknown column and missing known column.

    Values are compared with those the same site has for the same key. If the key column itself is missing,
    the unknown column's values are tried as keys. Only sites with a rename candidate are parsed.
    """
    missing_columns = array_except("known", "columns")
    group_keys = ["site_id", "kind"]
    candidate_reports = reports.where(
        (size(missing_columns) > 0) & (size(array_except("columns", "known")) > 0)
    )
    lookup_columns = candidate_reports.manifest.select(
        *group_keys, explode(missing_columns).alias("name")
    ).groupBy(*group_keys)
    lookup_columns = lookup_columns.agg(collect_set("name").alias("wanted"))
    reference_reports = reports.choose(
        salted_join(reports.manifest, lookup_columns, group_keys, FILE_KEY)
    )

    name = col("column_name")
    is_key = col("known_column") == key
    reference_values = (
        _keyed_values(reference_reports, key, array_contains("wanted", name))
        .groupBy(*group_keys, name.alias("known_column"), "key")
        .agg(collect_set(xxhash64("value")).alias("values"))
    )
    candidate_values = (
        _keyed_values(
            candidate_reports.with_columns(absent=missing_columns),
            key,
            ~array_contains("known", name),
        )
        .withColumn("known_column", explode("absent"))
        .withColumn("key", when(is_key, col("value")).otherwise(col("key")))
        .select(
            *FILE_KEY,
            "kind",
            name,
            "known_column",
            "key",
            xxhash64("value").alias("value"),
        )
        .dropna(subset="key")
        .distinct()
    )
    is_match = coalesce(array_contains("values", col("value")), when(is_key, False))
    comparisons = candidate_values.join(
        reference_values, [*group_keys, "known_column", "key"], "left"
    ).groupBy(*FILE_KEY, name, "known_column")
    return comparisons.agg(
        count(is_match).alias("n_compared"),
        avg(is_match.cast("int")).alias("value_similarity"),
    )


def _keyed_values(reports: Reports, key: str, column_filter: Column) -> DataFrame:
    """Return one row per non-empty cell of the selected columns, with its cleaned ``value`` and its record's ``key``."""
    blocks = evaluate_once(
        reports.blocks(), records=col("records"), key_position=cell_positions([key])[0]
    )
    columns = explode_columns(
        evaluate_once(blocks, keys=values_at(col("records"), col("key_position")))
    ).where(column_filter)
    keyed_cells = zip_with(
        "keys",
        "cells",
        lambda record_key, cell: struct(
            tidy(record_key).alias("key"), tidy(cell).alias("value")
        ),
    )
    return (
        columns.select("*", inline_outer(keyed_cells))
        .drop("keys", "cells")
        .dropna(subset="value")
    )


def _name_similarity(left: Column, right: Column) -> Column:
    """Return 1 minus the normalized Levenshtein distance, ignoring case, whitespace and separators."""
    left, right = (
        regexp_replace(lower(name), r"[^\p{L}\p{N}]", "") for name in (left, right)
    )
    return 1 - levenshtein(left, right) / greatest(length(left), length(right), lit(1))
