"""Transcode files from other encodings to UTF-8."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql.functions import col, concat, lit, sha2

from claimloom.functions import encodings
from claimloom.functions.columns import evaluate_once
from claimloom.session import repartition_across_cores
from claimloom.sources.files import FileArchive, FileSource, ListedFiles
from claimloom.sources.reports import Reports
from claimloom.storage.distributed import with_file_operation_result
from claimloom.storage.scratch import materialize, create_scratch_folder
from claimloom.storage.tasks import TaskFiles

_TRANSCODED_COPY_FIELD = pa.field(
    "copy", pa.struct({"encoding": pa.string(), "size_bytes": pa.int64()})
)


def transcode_to_utf8(reports: Reports) -> list[FileSource]:
    """Return sources that together contain all input files in UTF-8, with each file's original ``encoding``."""
    listing_cols = (
        reports.source.listing().drop("size_bytes", "path", "start_byte").columns
    )
    reports = reports.stored()
    return [
        _transcode_small_files(reports, listing_cols),
        *([_transcode_large_files(reports, listing_cols)] if reports.any_split else []),
    ]


def _transcode_small_files(reports: Reports, listing_cols: list[str]) -> FileArchive:
    content = col("raw_content")
    files_df = evaluate_once(
        reports.read_small(), encoding=encodings.detect_encoding(content)
    )
    transcoded_df = evaluate_once(
        files_df,
        raw_content=encodings.decode_as(content, col("encoding")).cast("binary"),
    )
    return FileArchive(
        materialize(
            FileArchive(transcoded_df.select(*listing_cols, "encoding", content)).files,
            "utf8",
        )
    )


def _transcode_large_files(reports: Reports, listing_cols: list[str]) -> ListedFiles:
    """Stream each large non-UTF-8 file through a decoder within a task, holding only a buffer in memory."""
    files_df = reports.source.large_files.join(
        reports.manifest.select("path", "fault"), "path"
    )
    needs_transcoding = col("fault").eqNullSafe("encoding")
    output_path = concat(
        lit(f"{create_scratch_folder(files_df.sparkSession, 'utf8')}/"),
        sha2("path", 256),
    )
    transcoded_df = with_file_operation_result(
        repartition_across_cores(files_df.where(needs_transcoding), "path"),
        _TRANSCODED_COPY_FIELD,
        TaskFiles.recode,
        "path",
        output_path,
    )
    unchanged_df = files_df.where(~needs_transcoding).select(
        *listing_cols, lit("utf-8").alias("encoding"), "size_bytes", "path"
    )
    return ListedFiles(
        materialize(
            unchanged_df.union(
                transcoded_df.select(*listing_cols, "copy.*", output_path)
            ),
            "utf8",
        )
    )
