"""Verify that a written dataset contains exactly the expected rows.

A dataset of part files has no single size to compare, so datasets are compared by fingerprint: the
row count and the sum of the row hashes. Sums are independent of row order, account for duplicates, and
are partially aggregated within each task, so no data rows are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, StringType, StructType

from claimloom.functions.columns import named
from claimloom.operators.union import get_header_name
from claimloom.storage.hadoop import escape_glob
from claimloom.storage.scratch import materialize


class VerificationError(RuntimeError):
    """Raised when the data read back does not match the data written."""


def fingerprint(schema: StructType, file_format: str = "parquet") -> list[Column]:
    """Return the ``n_rows`` and ``checksum`` aggregates.

    For CSV, empty strings are treated as null because the format cannot distinguish them.
    """
    hash_inputs = []
    for field in schema:
        value = named(field.name)
        if not isinstance(field.dataType, AtomicType):
            value = to_json(value)
        elif file_format == "csv" and isinstance(field.dataType, StringType):
            value = when(value != "", value)
        # xxhash64 skips nulls, so without the null flag a value shifted into an adjacent null column would go undetected.
        hash_inputs += [value.isNull(), value]
    checksum = coalesce(F.sum(xxhash64(*hash_inputs).cast("decimal(28,0)")), lit(0))
    return [count("*").alias("n_rows"), checksum.alias("checksum")]


def verify_published(
    source_df: DataFrame,
    published_df: DataFrame,
    group_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> DataFrame:
    """Compare fingerprints per group, or overall, and return ``rows_expected``, ``rows_found`` and ``matches``."""

    def compute_fingerprints(df: DataFrame, sign: int) -> DataFrame:
        return (
            df.groupBy(*group_by)
            .agg(*fingerprint(source_df.schema, file_format))
            .withColumn("sign", lit(sign))
        )

    def count_rows(sign: int) -> Column:
        return F.sum(when(col("sign") == sign, col("n_rows")).otherwise(0))

    checksums_match = (
        F.sum(when(col("sign") == 1, col("checksum")).otherwise(-col("checksum"))) == 0
    )
    return (
        compute_fingerprints(source_df, 1)
        .unionByName(compute_fingerprints(published_df, -1))
        .groupBy(*group_by)
        .agg(
            count_rows(1).alias("rows_expected"),
            count_rows(-1).alias("rows_found"),
            ((count_rows(1) == count_rows(-1)) & checksums_match).alias("matches"),
        )
    )


def validate_parquet(
    spark: SparkSession, path: str, skip: Sequence[str] = ()
) -> DataFrame:
    """Eagerly decode every value of a Parquet dataset, raising if any is unreadable, and profile its columns.

    The result has ``column_name``, ``position``, ``column_type``, ``n_rows`` and ``non_null`` for
    each column. Columns in ``skip`` are still read but are omitted from the result.
    """
    df = spark.read.options(ignoreCorruptFiles=False, ignoreMissingFiles=False).parquet(
        escape_glob(path)
    )
    counts_df = df.agg(
        count("*").alias("n_rows"),
        array(*(count(named(c)) for c in df.columns)).alias("filled"),
    )
    profiled_fields = [
        (index, field)
        for index, field in enumerate(df.schema)
        if field.name not in skip
    ]
    column_stats = array(
        *(
            struct(
                lit(get_header_name(field)),
                lit(position),
                lit(field.dataType.simpleString()),
                col("n_rows"),
                col("filled")[index],
            )
            for position, (index, field) in enumerate(profiled_fields, start=1)
        )
    ).cast(
        "array<struct<column_name: string, position: int, column_type: string, n_rows: bigint, non_null: bigint>>"
    )
    return materialize(counts_df, "validation").select(inline(column_stats))
