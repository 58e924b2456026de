"""Split large CSV files into record-aligned byte ranges without reading a whole file in one task.

A line break may fall inside a quoted cell, and whether it does depends on all preceding text, which
is why Spark treats such files as unsplittable. Here the file is split into chunks at line endings, and
each chunk is parsed speculatively for both start states: outside a quoted cell and inside one. A
cumulative sum over these small results then determines the actual start state of every chunk.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    concat,
    count,
    decode,
    explode,
    is_valid_utf8,
    lag,
    lead,
    least,
    length,
    lit,
    min_by,
    octet_length,
    row_number,
    sequence,
    struct,
    when,
)

from claimloom.functions import csv_text
from claimloom.functions.columns import evaluate_once, let
from claimloom.sources.files import FileSource, get_small_file_threshold
from claimloom.storage.distributed import read_bytes, with_file_operation_result
from claimloom.storage.scratch import materialize
from claimloom.storage.tasks import TaskFiles

# Number of blocks in a file just large enough to be split.
MIN_BLOCKS = 8


def split_into_byte_ranges(files_df: DataFrame) -> DataFrame:
    """Split each large file into fixed-size ranges (``offset``, ``n_bytes``), regardless of its content."""
    range_size = lit(
        max(get_small_file_threshold(files_df.sparkSession) // MIN_BLOCKS, 1)
    )
    file_size = col("size_bytes")
    ranges_df = files_df.withColumn(
        "offset", explode(sequence(lit(0), file_size - 1, range_size))
    )
    return ranges_df.withColumn("n_bytes", least(range_size, file_size - col("offset")))


def read_ranges(
    source: FileSource, ranges_df: DataFrame, length_col: str = "n_bytes"
) -> DataFrame:
    """Read byte ranges of the source's large files into ``raw_content``."""
    return read_bytes(_repartition_ranges(source, ranges_df), "offset", length_col)


def file_offset_window() -> WindowSpec:
    """Return a window over each file's ranges, ordered by offset. Used only on range metadata, never on content."""
    return Window.partitionBy("path").orderBy("offset")


def sum_preceding_ranges(value: Column) -> Column:
    """Return the cumulative sum of ``value`` over a file's ranges, excluding the current one."""
    return coalesce(
        F.sum(value).over(
            file_offset_window().rowsBetween(Window.unboundedPreceding, -1)
        ),
        lit(0),
    )


def split_at_records(source: FileSource, has_banner: bool) -> DataFrame:
    """Split large files into blocks: ``path``, ``block_no`` (0-based), ``n_blocks``, ``offset``, ``n_bytes``.

    Block 0 contains the banner and header. Every other block starts with the line ending before its
    first record, so it parses like a file with a blank first line.

    An unterminated quote turns the rest of the file into a single record. Such a block reports its fault in
    ``known_fault``, and its ``n_head_bytes`` extends only past line 1. For other blocks it covers the whole block.
    """
    content_df = read_ranges(source, _split_at_lines(source))
    decoded_df = evaluate_once(
        content_df, text=decode(csv_text.strip_bom(col("raw_content")), "ISO-8859-1")
    )
    chunks_df = evaluate_once(
        decoded_df,
        if_outside=_parse_trailing_state(col("text"), has_banner),
        if_inside=_parse_trailing_state(concat(lit('"'), "text"), has_banner=False),
        is_utf8=is_valid_utf8(col("raw_content").cast("string")),
    ).drop("raw_content", "text")

    # A chunk preserves the quote state, toggles it, or resets it to a fixed value. Its start state is therefore
    # the parity of the preceding chunks that go from outside to inside a quote, counted from the last reset.
    opens_quote = col("if_outside.is_open")
    resets_state = col("if_outside.is_open") == col("if_inside.is_open")
    chunks_df = chunks_df.withColumn(
        "n_opened", sum_preceding_ranges(opens_quote.cast("int"))
    )
    preceding_window = file_offset_window().rowsBetween(Window.unboundedPreceding, -1)
    n_opened_before_reset = coalesce(
        F.max(when(resets_state, col("n_opened"))).over(preceding_window), lit(0)
    )
    end_state = when(
        (col("n_opened") - n_opened_before_reset) % 2 == 1, col("if_inside")
    ).otherwise(col("if_outside"))

    chunk_end = col("offset") + col("n_bytes")
    file_window = Window.partitionBy("path")
    is_last = chunk_end == col("size_bytes")
    fault = when(bool_and("is_utf8").over(file_window), "open_quote").otherwise(
        "encoding"
    )
    boundary_columns = {
        "end": when(is_last, chunk_end).otherwise(chunk_end - end_state.n_left_over),
        "known_fault": when(
            is_last & end_state.is_open & end_state.n_left_over.isNull(), fault
        ),
        "n_first_bytes": min_by("n_bytes", "offset").over(file_window),
    }
    block_start = lag("end", default=0).over(file_offset_window())
    n_bytes = col("end") - block_start
    blocks_df = (
        chunks_df.withColumns(boundary_columns)
        .where(col("end").isNotNull())
        .select(
            "path",
            (row_number().over(file_offset_window()) - 1).alias("block_no"),
            count("*").over(file_window).cast("int").alias("n_blocks"),
            block_start.alias("start"),
            n_bytes.alias("n_bytes"),
            "known_fault",
            when(col("known_fault").isNull(), n_bytes)
            .when(block_start == 0, col("n_first_bytes"))
            .otherwise(0)
            .alias("n_head_bytes"),
        )
    )
    return materialize(blocks_df.withColumnRenamed("start", "offset"), "blocks")


def _split_at_lines(source: FileSource) -> DataFrame:
    """Align each fixed-size range to its first line ending. A range without one merges into the previous range."""
    ranges_df = _repartition_ranges(
        source, split_into_byte_ranges(source.large_files.select("path", "size_bytes"))
    )
    line_ends_df = with_file_operation_result(
        ranges_df,
        pa.field("line_end", pa.int64()),
        TaskFiles.find_line_end,
        "path",
        "offset",
        "n_bytes",
    )
    start = when(col("offset") == 0, 0).otherwise(col("line_end"))
    chunks_df = line_ends_df.select(
        "path", "size_bytes", start.alias("offset")
    ).dropna()
    end = coalesce(lead("offset").over(file_offset_window()), "size_bytes")
    return chunks_df.withColumn("n_bytes", end - col("offset"))


def _parse_trailing_state(text: Column, has_banner: bool) -> Column:
    """Return whether ``text`` ends inside an open quote, and the number of bytes after its last complete record.

    ``text`` must have one character per byte. The byte count is null if no record ends in the text.
    """

    def build_state(complete_text: Column) -> Column:
        has_record = csv_text.first_record(complete_text, has_banner) != ""
        is_open = octet_length(complete_text) < octet_length(text)
        n_trailing_bytes = when(
            is_open, length(text) - length(complete_text)
        ).otherwise(0)
        return struct(
            is_open.alias("is_open"),
            when(has_record, n_trailing_bytes).alias("n_left_over"),
        )

    return let(csv_text.truncate_to_complete_records(text, has_banner), build_state)


def _repartition_ranges(source: FileSource, ranges_df: DataFrame) -> DataFrame:
    return ranges_df.repartition(
        source.task_count(source.sizes.large), "path", "offset"
    )
