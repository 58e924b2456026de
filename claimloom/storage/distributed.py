"""Run per-row file operations on the executors.

Spark's file sources skip empty files and names that start with ``_`` or ``.``, and hold the full file
listing on the driver; its writers generate their own file names. None of that works for landing folders
or fixed-name outputs. Only paths and raw bytes pass through Python here.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate, batched, chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from claimloom.storage.hadoop import HadoopFiles
from claimloom.storage.tasks import CONCURRENT_CALLS, TaskFiles

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20
# Batch size for rows that a task builds as Python objects.
ROWS_PER_BATCH = 1_000

_ENTRY_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("name", StringType()),
        StructField("is_folder", BooleanType()),
        StructField("size_bytes", LongType()),
        StructField("modified_at", TimestampNTZType()),
    ]
)


def map_small_batches(df: DataFrame, func: Callable, schema: StructType) -> DataFrame:
    """Apply ``mapInArrow`` to rows that may each hold a file. Caps the session's Arrow batch size unless already set.

    Batches default to at most 64 MB. A worker holds several copies of a batch and retains that memory while idle.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    return df.mapInArrow(func, schema)


def with_file_operation_result(
    df: DataFrame,
    result_field: pa.Field,
    operation: Callable,
    *args: Column | str,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Call ``operation`` with a ``TaskFiles`` and each row's ``args``; append its result to the ``keep`` columns."""
    passthrough_columns = list(df.columns if keep is None else keep)
    settings = HadoopFiles(df.sparkSession).settings()

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = TaskFiles(settings)
        with ThreadPoolExecutor(CONCURRENT_CALLS) as pool:
            for batch in batches:
                for start in range(0, batch.num_rows, CONCURRENT_CALLS):
                    chunk = batch.slice(start, CONCURRENT_CALLS)
                    results = pool.map(
                        lambda row_args: operation(files, *row_args.values()),
                        chunk["_given"].to_pylist(),
                    )
                    yield chunk.append_column(
                        result_field, pa.array(results, result_field.type)
                    ).drop_columns("_given")

    arg_columns = (col(arg) if isinstance(arg, str) else arg for arg in args)
    input_df = df.select(
        *passthrough_columns,
        struct(*(column.alias(f"_{i}") for i, column in enumerate(arg_columns))).alias(
            "_given"
        ),
    )
    schema = StructType(
        [*input_df.schema[:-1], *from_arrow_schema(pa.schema([result_field]))]
    )
    return map_small_batches(input_df, process_batches, schema)


def apply_file_operation(
    df: DataFrame, operation: Callable, *args: Column | str, keep: Sequence[str]
) -> DataFrame:
    """Lazily call ``operation`` with each row's ``args`` for its side effects, and return the ``keep`` columns."""
    return with_file_operation_result(
        df, pa.field("_none", pa.string()), operation, *args, keep=keep
    ).drop("_none")


def run_file_operation(df: DataFrame, operation: Callable, *args: Column | str) -> None:
    """Eagerly call ``operation`` with a ``TaskFiles`` and each row's ``args``."""
    apply_file_operation(df, operation, *args, keep=()).write.format("noop").mode(
        "append"
    ).save()


def list_entries(folders_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """List the folder at each row's ``path``, returning one row per entry.

    The output has the ``keep`` columns, then ``path``, ``name``, ``is_folder``, ``size_bytes`` and ``modified_at``.
    """
    settings = HadoopFiles(folders_df.sparkSession).settings()
    schema = StructType([*folders_df.select(*keep).schema, *_ENTRY_SCHEMA])
    arrow_schema = to_arrow_schema(schema)

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = TaskFiles(settings)

        def list_folder(folder: dict) -> list[dict]:
            return [folder | entry for entry in files.entries(folder["path"])]

        folder_rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        with ThreadPoolExecutor(CONCURRENT_CALLS) as pool:
            listings = chain.from_iterable(
                pool.map(list_folder, chunk)
                for chunk in batched(folder_rows, CONCURRENT_CALLS)
            )
            for entries in batched(chain.from_iterable(listings), ROWS_PER_BATCH):
                yield pa.RecordBatch.from_pylist(list(entries), arrow_schema)

    return folders_df.select(*keep, "path").mapInArrow(list_folders, schema)


def read_bytes(df: DataFrame, offset: Column | str, n_bytes: Column | str) -> DataFrame:
    """Read the given byte range of the file at each ``path`` into ``raw_content``."""
    return with_file_operation_result(
        df,
        pa.field("raw_content", pa.binary()),
        TaskFiles.read,
        "path",
        offset,
        n_bytes,
    )


def write_raw_content(df: DataFrame, folder: str, max_shared_bytes: int) -> DataFrame:
    """Write each row's ``raw_content`` to ``folder`` and replace it with the copy's ``path`` and ``start_byte``.

    Rows in a batch are packed into one file, except that content larger than ``max_shared_bytes`` gets its own.
    """
    settings = HadoopFiles(df.sparkSession).settings()

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = TaskFiles(settings)
        for batch in batches:
            contents = [content or b"" for content in batch["raw_content"].to_pylist()]
            shared_group = [
                i
                for i, content in enumerate(contents)
                if len(content) <= max_shared_bytes
            ]
            oversized_groups = [
                [i]
                for i, content in enumerate(contents)
                if len(content) > max_shared_bytes
            ]
            for group in filter(None, (shared_group, *oversized_groups)):
                path = f"{folder}/{uuid.uuid4().hex}"
                files.write(path, b"".join(contents[i] for i in group))
                offsets = list(
                    accumulate((len(contents[i]) for i in group[:-1]), initial=0)
                )
                metadata = batch.drop_columns("raw_content").take(group)
                yield metadata.append_column("path", [path] * len(group)).append_column(
                    "start_byte", offsets
                )

    location_schema = StructType.fromDDL("path string, start_byte bigint")
    return map_small_batches(
        df,
        write_batches,
        StructType([*df.drop("raw_content").schema, *location_schema]),
    )
