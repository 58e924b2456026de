"""Read published single-file CSV outputs back as raw records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode_outer

from claimloom.sources.files import FileSource
from claimloom.sources.reports import inspect_files


def read_record_texts(source: FileSource) -> DataFrame:
    """Return one row per record in each file, with its raw text in ``csv_record`` and an ``is_header`` flag."""
    blocks_df = inspect_files(source, has_banner=False).record_texts(with_header=True)
    records_df = blocks_df.select(
        *source.path_columns,
        "block_no",
        posexplode_outer("texts").alias("position", "csv_record"),
    )
    is_header = (col("block_no") == 0) & (col("position") == 0)
    return records_df.dropna(subset="csv_record").select(
        *source.path_columns, is_header.alias("is_header"), "csv_record"
    )
