"""Compute content hashes of files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    conv,
    format_string,
    sha2,
    substring,
)

from claimloom.sources.files import FileSource
from claimloom.sources.splits import split_into_byte_ranges, read_ranges


def compute_file_digests(source: FileSource) -> DataFrame:
    """Return the file listing with a ``digest`` column that matches only for byte-identical files.

    A small file's digest is its SHA-256. For a large file, each byte range is hashed in parallel
    together with its offset, and the hashes are summed.
    """
    listing_cols = source.listing().columns
    small_digests_df = source.read_small().select(
        *listing_cols, sha2("raw_content", 256).alias("digest")
    )
    if source.large_files is None:
        return small_digests_df
    content_with_offset = concat(
        format_string("%d:", "offset").cast("binary"), col("raw_content")
    )
    range_hashes_df = read_ranges(
        source, split_into_byte_ranges(source.large_files)
    ).select(*listing_cols, sha2(content_with_offset, 256).alias("hash"))
    hash_words = (
        conv(substring("hash", start, 16), 16, 10).cast("decimal(20,0)")
        for start in range(1, 64, 16)
    )
    return small_digests_df.unionByName(
        range_hashes_df.groupBy(*listing_cols).agg(
            concat_ws(" ", *map(F.sum, hash_words)).alias("digest")
        )
    )
