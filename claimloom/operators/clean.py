"""Clean reports by converting missing values to null, deduplicating records and stripping whitespace.

The order matters: a padded ``N/A`` ends up as the string ``N/A``, and records that differ only in
padding are both kept. Deduplication is per file. A small file is a single block (see
``claimloom.sources.reports``), so only records from large files are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat,
    explode,
    first,
    floor,
    lit,
    pmod,
    size,
    struct,
    when,
)
from pyspark.sql.types import StringType

from claimloom.config import FILE_KEY
from claimloom.functions import records
from claimloom.functions.columns import built_once, named
from claimloom.functions.text import null_if_token, strip
from claimloom.operators.union import Layout, union_reports
from claimloom.sources.reports import Reports

# Number of blocks of a large file sent to the same task, to avoid writing many small files.
BLOCKS_PER_SPLIT = 16


def nullify_missing_cells(blocks: DataFrame) -> DataFrame:
    """Replace missing-value tokens with null and pad short records with nulls."""
    return blocks.withColumn("records", _nullify_missing_in_records())


def dedup_within_file(blocks: DataFrame, any_split: bool = True) -> DataFrame:
    """Deduplicate the records within each file, comparing all cells.

    All blocks and their other columns are preserved, but a record may move to another block of the same file.
    If no file is split across blocks, set ``any_split`` to False for a smaller query plan.
    """
    deduped_df = blocks.withColumn("records", _distinct_records())
    if not any_split:
        return deduped_df
    return deduped_df.where("NOT is_split").unionByName(
        _dedup_across_blocks(deduped_df.where("is_split"))
    )


def _dedup_across_blocks(blocks: DataFrame) -> DataFrame:
    """Deduplicate a file's records by hash-partitioning them across its blocks, which keeps block sizes balanced.

    Each block's other columns are shuffled only once, on a sentinel row with a null record.
    """
    block_key = [*FILE_KEY, "block_no"]
    record = col("_record")
    block_metadata = struct(
        *(name for name in blocks.columns if name not in (*block_key, "records"))
    )
    target_block = pmod(F.hash(record), col("n_blocks"))
    exploded_df = blocks.withColumn(
        "_record", explode(concat("records", array(lit(None))))
    ).select(
        *FILE_KEY,
        when(record.isNull(), col("block_no"))
        .otherwise(target_block)
        .alias("block_no"),
        when(record.isNull(), block_metadata).alias("_others"),
        record,
    )
    return (
        exploded_df.withColumn("_share", floor(col("block_no") / BLOCKS_PER_SPLIT))
        .repartition(*FILE_KEY, "_share")
        .groupBy(*block_key, "_share")
        .agg(
            first("_others", ignorenulls=True).alias("_others"),
            collect_set(record).alias("records"),
        )
        .select(*block_key, "_others.*", "records")
    )


def deduplicate_reports(reports: Reports, together: Sequence[str] = ()) -> DataFrame:
    """Return blocks of null-normalized, deduplicated records, without stripping whitespace."""
    return dedup_within_file(
        nullify_missing_cells(reports.blocks(together)), reports.any_split
    )


def clean_report_blocks(reports: Reports, together: Sequence[str] = ()) -> DataFrame:
    """Return blocks of fully cleaned records."""
    return deduplicate_reports(reports, together).withColumn(
        "records", records.stripped(col("records"))
    )


def count_cleaned_rows(reports: Reports) -> DataFrame:
    """Return blocks with ``n_rows`` in place of ``records``. Summing it per file gives the cleaned row count."""
    return (
        deduplicate_reports(reports)
        .withColumn("n_rows", size("records").cast("bigint"))
        .drop("records")
    )


def clean_report_rows(
    reports: Reports, layout: Layout, together: Sequence[str] = ()
) -> DataFrame:
    """Union the cleaned rows of all files. Deduplication compares all cells, including those not in the layout."""
    return union_reports(deduplicate_reports(reports, together), layout, strip)


def merge_report_rows(reports: Reports, layout: Layout) -> DataFrame:
    """Union the records of all files, converting missing values to null and changing nothing else."""
    return union_reports(nullify_missing_cells(reports.blocks()), layout)


def clean_rows_without_dedup(
    reports: Reports, layout: Layout, together: Sequence[str] = ()
) -> DataFrame:
    """Like ``clean_report_rows``, but skip deduplication. Cheaper when duplicates do not affect the result."""
    return union_reports(
        reports.blocks(together), layout, lambda cell: strip(null_if_token(cell))
    )


def normalize_null_tokens(df: DataFrame) -> DataFrame:
    """Replace missing-value tokens with null in all string columns."""
    return _map_string_columns(df, null_if_token)


def strip_cells(df: DataFrame) -> DataFrame:
    """Strip whitespace from all string columns. Blank values become empty strings, not null."""
    return _map_string_columns(df, strip)


def clean_table(df: DataFrame) -> DataFrame:
    """Clean a typed table as if it were a single export. Duplicates are combined map-side before the shuffle."""
    return strip_cells(normalize_null_tokens(df).distinct())


def _map_string_columns(
    df: DataFrame, transform: Callable[[Column], Column]
) -> DataFrame:
    return df.select(
        *(
            (
                transform(named(field.name)).alias(field.name, metadata=field.metadata)
                if isinstance(field.dataType, StringType)
                else named(field.name)
            )
            for field in df.schema
        )
    )


@built_once
def _nullify_missing_in_records() -> Column:
    return records.normalize_nulls(col("records"), col("columns"))


@built_once
def _distinct_records() -> Column:
    return records.distinct(col("records"))
