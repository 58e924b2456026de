"""Infer a file's report kind from its header when its title matches no kind.

The best match is exact, but avoids a cross join of files or headers. Two headers are compared directly
only if they share a rare column name, which by definition few headers have. All other similarities
depend only on a header's *shape* (its common column names and its width), which has low cardinality.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    inline,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from claimloom.config import DEFAULT_KINDS, FILE_KEY, ReportKind
from claimloom.functions.columns import row_digest
from claimloom.operators.runs import kind_names
from claimloom.operators.skew import salted_join
from claimloom.sources.naming import get_file_key_columns
from claimloom.sources.reports import Reports
from claimloom.storage.scratch import materialize

# A column name is rare if it occurs in at most this many distinct routed headers. Affects performance only.
MAX_RARE_USES = 32


def route_by_header(
    reports: Reports,
    min_similarity: float = 0.5,
    kinds: Sequence[ReportKind] = DEFAULT_KINDS,
) -> DataFrame:
    """Suggest a kind for each readable, unrouted file, based on the routed file with the most similar header.

    Similarity is the Jaccard index of the two sets of column names. Ties go to the earlier kind.
    """
    key_cols = get_file_key_columns(reports.manifest)
    files = reports.readable().manifest.select(
        *key_cols, "title", "kind", sort_array("columns").alias("names")
    )
    files = materialize(files.withColumn("header_id", row_digest(["names"])), "headers")
    header_names = materialize(
        _explode_header_names(files.select("kind", "header_id", "names").distinct()),
        "name-uses",
    )
    unrouted = header_names.where(col("kind").isNull()).drop("kind")
    routed = header_names.dropna(subset="kind").withColumnsRenamed(
        {c: f"other_{c}" for c in ("header_id", "common", "width")}
    )

    precedence = -array_position(kind_names(kinds), col("kind"))
    matches = _matches_by_rare_names(unrouted, routed).unionByName(
        _matches_by_shape(unrouted, routed)
    )
    best_matches = matches.groupBy("header_id").agg(
        F.max(struct("similarity", precedence, "kind")).alias("best")
    )
    return salted_join(
        files.where(col("kind").isNull()), best_matches, ["header_id"], FILE_KEY, "left"
    ).select(
        *key_cols,
        "title",
        when(col("best.similarity") >= min_similarity, col("best.kind")).alias(
            "suggested_kind"
        ),
        coalesce("best.similarity", lit(0.0)).alias("similarity"),
    )


def _explode_header_names(headers: DataFrame) -> DataFrame:
    """Return one row per header and column ``name``, with an ``is_common`` flag and the header's shape."""
    exploded = headers.select(
        "kind",
        "header_id",
        size("names").alias("width"),
        explode("names").alias("name"),
    )
    name_flags = exploded.groupBy("name").agg(
        (count("kind") > MAX_RARE_USES).alias("is_common")
    )
    common_names = collect_list(when(col("is_common"), col("name"))).over(
        Window.partitionBy("kind", "header_id")
    )
    return salted_join(exploded, name_flags, ["name"], ["header_id"]).withColumn(
        "common", sort_array(common_names)
    )


def _matches_by_rare_names(unrouted: DataFrame, routed: DataFrame) -> DataFrame:
    n_common = size(array_intersect("common", "other_common")).alias("n_common")
    pairs = unrouted.where("NOT is_common").join(routed.where("NOT is_common"), "name")
    counts = pairs.groupBy(
        "header_id", "width", "kind", "other_header_id", "other_width", n_common
    ).count()
    return counts.select(
        "header_id",
        "kind",
        _jaccard_similarity(col("count") + col("n_common")).alias("similarity"),
    )


def _matches_by_shape(unrouted: DataFrame, routed: DataFrame) -> DataFrame:
    """Score similarity on common names only. This underestimates only pairs already matched by a rare name."""
    shape_cols = ["common", "width"]
    # Among routed headers with the same common names, the narrowest always has the highest similarity.
    by_shape = routed.where("is_common").groupBy("kind", "other_common", "name")
    min_widths = by_shape.agg(F.min("other_width").alias("other_width"))
    # Common names are a low-cardinality join key, so salt by shape to spread the unrouted rows across tasks.
    similarities = (
        salted_join(
            unrouted.where("is_common").select(*shape_cols, "name").distinct(),
            min_widths,
            ["name"],
            shape_cols,
        )
        .groupBy(*shape_cols, "kind", "other_common", "other_width")
        .count()
        .groupBy(*shape_cols, "kind")
        .agg(F.max(_jaccard_similarity(col("count"))).alias("similarity"))
        .groupBy(*shape_cols)
        .agg(collect_list(struct("kind", "similarity")).alias("per_kind"))
    )
    headers = unrouted.where(col("name") == get("common", 0)).select(
        "header_id", *shape_cols
    )
    return salted_join(headers, similarities, shape_cols, ["header_id"]).select(
        "header_id", inline("per_kind")
    )


def _jaccard_similarity(n_shared: Column) -> Column:
    return n_shared / (col("width") + col("other_width") - n_shared)
