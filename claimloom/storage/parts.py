"""Write, upload, commit and read a dataset's individual part files from executor tasks.

Each part's file name ends with its content hash, so any copy can be verified independently.
"""

from __future__ import annotations

import csv
import hashlib
import io
import posixpath
import sys
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import chain, islice

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv as arrow_csv
from pyarrow import parquet

from claimloom.storage.commits import Swap, commit, undo
from claimloom.storage.tasks import TaskFiles

RECEIPT_FILE_NAME = "_RECEIPT.json"

_HASH_DIGITS = 24


def write_part(
    files: TaskFiles, rows: pa.Table, folder: str, label: str, file_format: str
) -> str:
    """Write rows to a single part file after verifying that they round-trip, and return its path."""
    content = _encode_and_verify(rows, file_format)
    path = _part_path(folder, label, _hash_chunks([content]), file_format)
    files.write(path, content)
    return path


def write_chunked_part(
    files: TaskFiles,
    chunks: Iterator[pa.Table],
    folder: str,
    label: str,
    file_format: str,
) -> str:
    """Like ``write_part``, but stream one or more chunks of rows, holding only a few in memory at a time."""
    first_chunks = list(islice(chunks, 2))
    if len(first_chunks) == 1:
        return write_part(files, first_chunks[0], folder, label, file_format)
    temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    chunks = chain(first_chunks, chunks)
    if file_format == "parquet":
        content_hash = _write_row_groups(
            files, chunks, temp_path, first_chunks[0].schema
        )
    else:
        content_hash = _write_csv_chunks(
            files,
            chunks,
            temp_path,
            _encode(first_chunks[0].schema.empty_table(), file_format),
        )
    path = _part_path(folder, label, content_hash, file_format)
    files.move(temp_path, path)
    return path


def _write_row_groups(
    files: TaskFiles, chunks: Iterator[pa.Table], path: str, schema: pa.Schema
) -> str:
    """Write chunks as Parquet row groups, verify each by reading it back, and return the file's hash."""
    expected_hashes = []
    with files.replacing(path) as stream, parquet.ParquetWriter(
        stream, schema, store_schema=False
    ) as writer:
        for rows in filter(len, chunks):
            writer.write_table(rows.combine_chunks(), row_group_size=len(rows))
            expected_hashes.append(_hash_rows(rows))
    with files.open(path) as file:
        parquet_file = parquet.ParquetFile(file)
        row_groups = (
            parquet_file.read_row_group(i, use_threads=False)
            for i in range(parquet_file.num_row_groups)
        )
        if (
            parquet_file.schema_arrow != schema
            or list(map(_hash_rows, row_groups)) != expected_hashes
        ):
            raise OSError("rows do not read back from parquet as they were written")
    return _hash_chunks(files.chunks(path))


def _write_csv_chunks(
    files: TaskFiles, chunks: Iterator[pa.Table], path: str, header: bytes
) -> str:
    """Verify and write chunks as CSV under a single header, and return the file's hash."""
    digest = hashlib.sha256()
    with files.replacing(path) as stream:
        for lines in chain(
            [header],
            (_encode_and_verify(rows, "csv").removeprefix(header) for rows in chunks),
        ):
            stream.write(lines)
            digest.update(lines)
    return digest.hexdigest()[:_HASH_DIGITS]


def upload_part(files: TaskFiles, part: str, staged: str, live: str) -> bool:
    """Copy a part to the staged folder and verify its checksum. Return whether a valid copy is already live."""
    name = posixpath.basename(part)
    files.copy(part, f"{staged}/{name}")
    if not _has_valid_checksum(files, f"{staged}/{name}"):
        raise OSError(f"{staged}/{name} does not read back as it was written")
    return _has_valid_checksum(files, f"{live}/{name}")


def commit_datasets(
    files: TaskFiles, record: str, staging: str, datasets: Sequence[Mapping]
) -> str | None:
    """Publish one owner's staged datasets in a single commit, each with its ``receipt``. Unchanged ones are skipped.

    Storage errors are returned rather than raised, since Spark would otherwise kill other tasks mid-commit.
    """
    try:
        undo(files, record)
        if swaps := _prepare_changed_datasets(files, datasets):
            commit(files, record, swaps)
        files.discard_staging(staging)
    except OSError as error:
        return f"{posixpath.dirname(datasets[0]['live'])}: {error}"
    return None


def _prepare_changed_datasets(
    files: TaskFiles, datasets: Sequence[Mapping]
) -> list[Swap]:
    swaps = []
    for dataset in datasets:
        swap = Swap(*(dataset[name] for name in Swap._fields))
        receipt = dataset["receipt"].encode()
        # Parts that are no longer staged were installed by an earlier attempt of this task.
        parts_are_live = dataset["is_live"] or not files.part_files(swap.staged)
        if (
            not parts_are_live
            or files.read_whole(f"{swap.live}/{RECEIPT_FILE_NAME}") != receipt
        ):
            if len(files.part_files(swap.staged)) != dataset["n_parts"]:
                raise OSError(f"{swap.staged} has lost parts since they were uploaded")
            files.write(f"{swap.staged}/{RECEIPT_FILE_NAME}", receipt)
            swaps.append(swap)
    return swaps


def describe_part(files: TaskFiles, part: str) -> dict:
    """Return a part's column names, row count and total character count. All columns must be strings."""
    rows = _decode(files.read_whole(part), part.rpartition(".")[2])
    n_chars = sum(
        pc.sum(pc.utf8_length(column), min_count=0).as_py() for column in rows.columns
    )
    return {"column_names": rows.column_names, "n_rows": len(rows), "n_chars": n_chars}


def _part_path(folder: str, label: str, content_hash: str, file_format: str) -> str:
    return (
        f"{folder}/part-{_hash_chunks([label.encode()])}-{content_hash}.{file_format}"
    )


def _encode_and_verify(rows: pa.Table, file_format: str) -> bytes:
    content = _encode(rows, file_format)
    if not _decode(content, file_format).equals(
        _cast_to_strings(rows) if file_format == "csv" else rows
    ):
        raise OSError(f"rows do not read back from {file_format} as they were written")
    return content


def _encode(rows: pa.Table, file_format: str) -> bytes:
    # Combine chunks because Arrow's CSV writer mishandles empty ones.
    rows, sink = rows.combine_chunks(), io.BytesIO()
    if file_format == "parquet":
        parquet.write_table(rows, sink, store_schema=False)
    elif file_format == "csv":
        # Blank lines are not records, so write nulls in a single-column table as empty strings, which get quoted.
        arrow_csv.write_csv(
            _cast_to_strings(rows) if rows.num_columns == 1 else rows, sink
        )
    else:
        raise ValueError(f"unknown format {file_format!r}")
    return sink.getvalue()


def _decode(content: bytes, file_format: str) -> pa.Table:
    if file_format == "parquet":
        return parquet.ParquetFile(pa.BufferReader(content)).read(use_threads=False)
    csv.field_size_limit(sys.maxsize)
    column_names = next(
        csv.reader(io.TextIOWrapper(io.BytesIO(content), "utf-8", newline=""))
    )
    return arrow_csv.read_csv(
        pa.BufferReader(content),
        arrow_csv.ReadOptions(use_threads=False, block_size=len(content) + 1),
        arrow_csv.ParseOptions(newlines_in_values=True),
        arrow_csv.ConvertOptions(column_types=dict.fromkeys(column_names, pa.string())),
    )


def _cast_to_strings(rows: pa.Table) -> pa.Table:
    return pa.table(
        [column.cast(pa.string()).fill_null("") for column in rows.columns],
        rows.column_names,
    )


def _has_valid_checksum(files: TaskFiles, part: str) -> bool:
    try:
        return posixpath.splitext(part)[0].endswith(_hash_chunks(files.chunks(part)))
    except (FileNotFoundError, NotADirectoryError):
        return False


def _hash_rows(rows: pa.Table) -> str:
    """Hash rows as CSV, which is independent of memory layout and quotes empty strings but not nulls."""
    sink = io.BytesIO()
    arrow_csv.write_csv(rows.combine_chunks(), sink)
    return _hash_chunks([sink.getvalue()])


def _hash_chunks(chunks: Iterable[bytes]) -> str:
    digest = hashlib.sha256()
    for chunk in chunks:
        digest.update(chunk)
    return digest.hexdigest()[:_HASH_DIGITS]
