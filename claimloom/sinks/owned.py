"""Publish one folder of datasets per owner (such as a site, practice or run), for large numbers of owners.

Each dataset's schema contains only the columns of its own source files, which Spark's writers do not
support. Tasks therefore encode the part files directly, for all owners and report kinds in one job.
Parts are uploaded and verified individually, so a large owner is spread across many tasks. Each
owner's datasets are then committed as one unit.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from itertools import batched, chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_and,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    from_json,
    lit,
    nullif,
    sha2,
    sort_array,
    struct,
    substring_index,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from claimloom.config import FILE_KEY, ReportKind
from claimloom.operators.clean import clean_report_blocks
from claimloom.operators.runs import object_name_for_kind
from claimloom.operators.skew import salted_join
from claimloom.operators.union import stored_names, union_column_names_by_group
from claimloom.session import repartition_across_cores
from claimloom.sinks.publish import new_backup_folder_name
from claimloom.sinks.retry import RetryPolicy
from claimloom.sources.reports import Reports
from claimloom.storage import commits
from claimloom.storage.distributed import (
    ROWS_PER_BATCH,
    run_file_operation,
    list_entries,
    map_small_batches,
    with_file_operation_result,
)
from claimloom.storage.hadoop import HadoopFiles
from claimloom.storage.parts import (
    RECEIPT_FILE_NAME,
    commit_datasets,
    describe_part,
    upload_part,
    write_chunked_part,
)
from claimloom.storage.scratch import materialize, create_scratch_folder
from claimloom.storage.tasks import STAGING_PREFIX, TaskFiles

log = logging.getLogger(__name__)

# A part file is closed once its rows reach this in-memory size. Rows are encoded in chunks.
PART_BYTES = 64 << 20
CHUNK_BYTES = 2 << 20

# Per-column memory overhead of a block, which limits the chunk size when files are very small.
_COLUMN_OVERHEAD_BYTES = 512
_DATASET_STATS_TYPE = pa.struct(
    {"column_names": pa.list_(pa.string()), "n_rows": pa.int64(), "n_chars": pa.int64()}
)

type Block = tuple[dict, pa.Table]


def partition_path(*column_names: str) -> Column:
    """Build a Hive-style ``name=value/...`` partition path from ID or date columns."""
    return concat_ws(
        "/",
        *(concat(lit(f"{name}="), col(name).cast("string")) for name in column_names),
    )


def write_parts(
    reports: Reports,
    owner_columns: Sequence[str],
    keys: Sequence[str],
    kinds: Sequence[ReportKind],
) -> DataFrame:
    """Clean stored, routed files and write one dataset per owner and report kind to a scratch folder.

    The ``keys`` columns come first, and the remaining columns are named by ``stored_names``. If ``keys`` is
    empty, the header names are used unchanged. Returns one row per ``part`` file with its owner columns,
    ``kind``, ``object_name``, ``n_rows`` and ``newest_run``.
    """
    spark = reports.source.spark
    dataset_key = [*owner_columns, "kind"]
    column_names_df = union_column_names_by_group(reports.manifest, dataset_key)
    blocks_df = clean_report_blocks(
        reports.choose(
            salted_join(reports.manifest, column_names_df, dataset_key, FILE_KEY)
        ),
        together=owner_columns,
    )
    metadata_columns = dict.fromkeys(
        (*dataset_key, *keys, *FILE_KEY, "block_no", "columns", "names")
    )
    sorted_df = blocks_df.sortWithinPartitions(
        *dataset_key, *FILE_KEY, "block_no"
    ).select(*metadata_columns, "records")

    fs_settings = HadoopFiles(spark).settings()
    folder = create_scratch_folder(spark, "parts")
    format_by_kind = {kind.name: kind.file_format for kind in kinds}
    key_schema = to_arrow_schema(blocks_df.select(*keys).schema)
    part_schema = pa.schema(
        {"part": pa.string(), "n_rows": pa.int64(), "newest_run": pa.date32()}
    )
    output_schema = pa.schema(
        [*to_arrow_schema(blocks_df.select(*dataset_key).schema), *part_schema]
    )

    def write_part_files(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        fs = TaskFiles(fs_settings)
        blocks = _iter_block_tables(
            batches, key_schema, reserved=[*owner_columns, *keys] if keys else None
        )
        for _, dataset_blocks in groupby(
            blocks, lambda block: [block[0][name] for name in dataset_key]
        ):
            for part_blocks in _group_blocks_by_size(dataset_blocks, PART_BYTES):
                yield _write_blocks(fs, part_blocks, folder, format_by_kind)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part_rows in batched(write_part_files(batches), ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(part_rows), output_schema)

    parts_df = map_small_batches(
        sorted_df, write_partition, from_arrow_schema(output_schema)
    )
    return materialize(
        parts_df.withColumn("object_name", object_name_for_kind(kinds)), "part-list"
    )


def publish_parts(
    parts_df: DataFrame,
    root: Column,
    folder: Column,
    retry: RetryPolicy = RetryPolicy(),
) -> None:
    """Replace ``root/folder/<object_name>`` with the parts from ``write_parts``, leaving other paths unchanged.

    Nothing is replaced until every part has a verified copy. Each folder's datasets are committed all-or-nothing,
    and the previous versions are backed up under ``root/_replaced/``. Each dataset is published with a receipt file.
    """
    paths_df = parts_df.withColumns({"root": root, "folder": nullif(folder, lit(""))})
    folder_hash = sha2(concat_ws("/", "folder"), 256)
    relative_path = concat_ws("/", "folder", "object_name")
    receipt = struct(
        F.max("newest_run").alias("run_date"),
        F.sum("n_rows").alias("n_rows"),
        bit_xor(xxhash64(substring_index("part", "/", -1))).alias("parts"),
    )

    def attempt_publish() -> None:
        upload_plan_df = paths_df.withColumns(
            {
                "staging": concat(
                    "root", lit(f"/{STAGING_PREFIX}-{uuid.uuid4().hex}-"), folder_hash
                ),
                "record": concat(
                    "root", lit(f"/{commits.PENDING_FOLDER}/"), folder_hash
                ),
                "live": concat_ws("/", "root", relative_path),
                "retired": concat_ws(
                    "/", "root", lit(new_backup_folder_name()), relative_path
                ),
            }
        ).withColumn("staged", concat_ws("/", "staging", "object_name"))
        is_live_field = pa.field("is_live", pa.bool_())
        uploaded_df = with_file_operation_result(
            repartition_across_cores(upload_plan_df, "part"),
            is_live_field,
            upload_part,
            "part",
            "staged",
            "live",
        )
        datasets_df = uploaded_df.groupBy(
            "record", "staging", "staged", "live", "retired"
        ).agg(
            to_json(receipt).alias("receipt"),
            count("*").alias("n_parts"),
            bool_and("is_live").alias("is_live"),
        )
        commit_groups = repartition_across_cores(datasets_df, "record").groupBy(
            "record", "staging"
        )
        commits_df = commit_groups.agg(
            sort_array(collect_list(struct("*"))).alias("datasets")
        )
        error_field = pa.field("error", pa.string())
        results_df = with_file_operation_result(
            commits_df,
            error_field,
            commit_datasets,
            "record",
            "staging",
            "datasets",
            keep=(),
        )
        try:
            n_failed, sample_error = results_df.agg(
                count("error"), F.min("error")
            ).collect()[0]
            if n_failed:
                raise OSError(
                    f"{n_failed} folders could not be replaced, such as {sample_error}"
                )
        except Exception:
            _rollback_and_clean_up(
                upload_plan_df.select("record", "staging").distinct()
            )
            raise

    retry.run(attempt_publish, "publishing")


def recover_target(spark: SparkSession, target: str) -> str:
    """Roll back interrupted commits under ``target``, which must exist and be reachable, and return its qualified path."""
    fs = HadoopFiles(spark)
    target = fs.require_reachable(target)
    pending_dir = f"{target}/{commits.PENDING_FOLDER}"
    if fs.exists(pending_dir):
        commit_records_df = list_entries(
            spark.range(1, numPartitions=1).select(lit(pending_dir).alias("path"))
        )
        run_file_operation(
            repartition_across_cores(
                commit_records_df.where(~col("name").startswith(".")), "path"
            ),
            commits.undo,
            "path",
        )
    return target


def with_receipts(datasets_df: DataFrame, path: Column) -> DataFrame:
    """Add the ``receipt`` (``run_date``, ``n_rows``) of the dataset published at each path, or null if there is none."""
    receipt_path = concat(path, lit(f"/{RECEIPT_FILE_NAME}"))
    raw_receipts_df = with_file_operation_result(
        datasets_df,
        pa.field("receipt", pa.binary()),
        TaskFiles.read_whole,
        receipt_path,
    )
    return raw_receipts_df.withColumn(
        "receipt",
        from_json(col("receipt").cast("string"), "run_date date, n_rows bigint"),
    )


def describe_datasets(datasets_df: DataFrame, path: Column) -> DataFrame:
    """Fully scan the string-only dataset at each path and add its ``column_names``, ``n_rows`` and ``n_chars``."""
    entries_df = list_entries(
        repartition_across_cores(datasets_df.withColumn("path", path), "path"),
        keep=datasets_df.columns,
    )
    parts_df = repartition_across_cores(
        entries_df.where(col("name").startswith("part-")), "path"
    )
    part_stats_df = with_file_operation_result(
        parts_df, pa.field("found", _DATASET_STATS_TYPE), describe_part, "path"
    )
    return part_stats_df.groupBy(*datasets_df.columns).agg(
        F.max(sort_array("found.column_names")).alias("column_names"),
        F.sum("found.n_rows").alias("n_rows"),
        F.sum("found.n_chars").alias("n_chars"),
    )


def _rollback_and_clean_up(commits_df: DataFrame) -> None:
    """Roll back incomplete commits and delete staged files after a failure."""

    def rollback_commit(fs: TaskFiles, record_path: str, staging_dir: str) -> None:
        commits.undo(fs, record_path)
        fs.discard_staging(staging_dir)

    try:
        run_file_operation(commits_df, rollback_commit, "record", "staging")
    except Exception as error:
        log.warning("unfinished commits are left for the next start to undo: %s", error)


def _iter_block_tables(
    batches: Iterator[pa.RecordBatch], keys: pa.Schema, reserved: Sequence[str] | None
) -> Iterator[Block]:
    """Yield each block's metadata and its records as an Arrow table aligned to the dataset's schema."""
    for batch in batches:
        for metadata, records in zip(
            batch.drop_columns("records").to_pylist(), batch["records"]
        ):
            cells, n_rows, n_columns = (
                records.values.flatten(),
                len(records),
                len(metadata["columns"]),
            )
            source_columns = {
                name: cells[position::n_columns]
                for position, name in enumerate(metadata["columns"])
            }
            columns = [
                pa.repeat(pa.scalar(metadata[key.name], key.type), n_rows)
                for key in keys
            ]
            columns += [
                (
                    source_columns[name]
                    if name in source_columns
                    else pa.nulls(n_rows, cells.type)
                )
                for name in metadata["names"]
            ]
            column_names = (
                metadata["names"]
                if reserved is None
                else stored_names(metadata["names"], reserved).values()
            )
            yield metadata, pa.table(columns, [*keys.names, *column_names])


def _write_blocks(
    fs: TaskFiles,
    blocks: Iterator[Block],
    folder: str,
    format_by_kind: Mapping[str, str],
) -> dict:
    """Write blocks to one part file. Return the first block's metadata plus ``part``, ``n_rows`` and ``newest_run``."""
    first_metadata, first_table = next(blocks)
    part_info = {"n_rows": 0, "newest_run": first_metadata["run_date"]}

    def iter_chunks() -> Iterator[pa.Table]:
        for chunk_blocks in _group_blocks_by_size(
            chain([(first_metadata, first_table)], blocks),
            CHUNK_BYTES,
            _COLUMN_OVERHEAD_BYTES * first_table.num_columns,
        ):
            chunk_metadata, tables = zip(*chunk_blocks)
            part_info["n_rows"] += sum(map(len, tables))
            part_info["newest_run"] = max(
                part_info["newest_run"],
                *(metadata["run_date"] for metadata in chunk_metadata),
            )
            yield pa.concat_tables(tables)

    part_label = repr([first_metadata[name] for name in (*FILE_KEY, "block_no")])
    part_info["part"] = write_chunked_part(
        fs, iter_chunks(), folder, part_label, format_by_kind[first_metadata["kind"]]
    )
    return first_metadata | part_info


def _group_blocks_by_size(
    blocks: Iterator[Block], max_bytes: int, overhead_bytes: int = 0
) -> Iterator[Iterator[Block]]:
    """Group consecutive blocks, closing each group once it reaches ``max_bytes``. Blocks are consumed lazily."""

    def iter_group(first_block: Block) -> Iterator[Block]:
        n_bytes = 0
        for metadata, table in chain([first_block], blocks):
            yield metadata, table
            n_bytes += table.nbytes + overhead_bytes
            if n_bytes >= max_bytes:
                return

    return map(iter_group, blocks)
