"""Write single files with exact names, which Spark's built-in writers do not support.

A file is created or replaced only once it is fully written. Records are always serialized in
parallel, with large files split across multiple tasks. Only the final concatenation of the part
files is sequential, and it holds just one buffer in memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    raise_error,
    sha2,
    transform,
    when,
)

from claimloom.functions.columns import named
from claimloom.functions.csv_text import print_record
from claimloom.operators.skew import repartition_for_write
from claimloom.session import repartition_across_cores
from claimloom.sinks.retry import RetryPolicy
from claimloom.sources.files import FileArchive
from claimloom.storage.distributed import apply_file_operation, run_file_operation
from claimloom.storage.hadoop import HadoopFiles
from claimloom.storage.tasks import STAGING_PREFIX, TaskFiles


def restore_archive(archive: FileArchive, root: str) -> None:
    """Restore archived files to their relative paths under an existing folder, preserving modification times."""
    path = _safe_join_path(
        HadoopFiles(archive.spark).require_reachable(root), archive.path_columns
    )
    write_args = [path, col("raw_content")]
    if "modified_at" in archive.files.columns:
        since_epoch = col("modified_at") - lit("1970-01-01").cast("timestamp_ntz")
        write_args.append(
            (since_epoch.cast("decimal(20,6)") * 1_000_000).cast("bigint")
        )
    run_file_operation(archive.read_all(), TaskFiles.write, *write_args)


def publish_blocks(
    blocks_df: DataFrame,
    target: str,
    path_columns: Sequence[str],
    retry: RetryPolicy = RetryPolicy(),
) -> None:
    """Publish each file's header and blocks, in order, as CSV at the path built from ``path_columns``."""
    fs = HadoopFiles(blocks_df.sparkSession)
    target = fs.require_reachable(target)
    header = when(col("block_no") == 0, print_record(col("columns")))
    csv_bytes = concat_ws(
        "\n", header, transform("records", print_record), lit("")
    ).cast("binary")

    def attempt_publish() -> None:
        with fs.temporary_folder(target, STAGING_PREFIX) as staging_dir:
            parts_dir = concat(lit(f"{staging_dir}/"), sha2("destination", 256))
            part_path = concat(parts_dir, format_string("/part-%010d", "block_no"))
            written_df = apply_file_operation(
                blocks_df.withColumn(
                    "destination", _safe_join_path(target, path_columns)
                ),
                TaskFiles.write,
                when(col("is_split"), part_path).otherwise(col("destination")),
                csv_bytes,
                keep=["destination", "is_split"],
            )
            split_files_df = (
                written_df.where("is_split").select("destination").distinct()
            )
            run_file_operation(
                repartition_across_cores(split_files_df, "destination"),
                TaskFiles.join_parts,
                parts_dir,
                "destination",
            )

    retry.run(attempt_publish, f"publishing to {target}")


def publish_single_csv(
    df: DataFrame,
    target: str,
    file_name: str,
    owner_column: str | None = None,
    retry: RetryPolicy = RetryPolicy(),
) -> None:
    """Publish ``df`` as a single CSV file, or as one file in ``target/<id>/`` for each ID in ``owner_column``."""
    fs = HadoopFiles(df.sparkSession)
    target = fs.require_reachable(target)
    data_columns = [name for name in df.columns if name != owner_column]
    record = print_record(
        array(*(named(name).cast("string") for name in data_columns))
    ).alias("record")
    header = concat(print_record(lit(data_columns)), lit("\n"))

    def attempt_publish() -> None:
        with fs.temporary_folder(target, STAGING_PREFIX) as staging_dir:
            parts_dir = f"{staging_dir}/parts"
            if owner_column is None:
                df.select(record).write.text(parts_dir, compression="none")
                owners_df = df.sparkSession.range(1, numPartitions=1)
                source_dir, destination = lit(parts_dir), lit(f"{target}/{file_name}")
            else:
                records_df = repartition_for_write(
                    df.select(owner_column, record), [owner_column], df.count()
                )
                records_df.write.partitionBy(owner_column).text(
                    parts_dir, compression="none"
                )
                owners_df, owner_id = repartition_across_cores(
                    df.select(owner_column).distinct(), owner_column
                ), col(owner_column).cast("string")
                source_dir = concat(lit(f"{parts_dir}/{owner_column}="), owner_id)
                destination = concat(lit(f"{target}/"), owner_id, lit(f"/{file_name}"))
            run_file_operation(
                owners_df, TaskFiles.join_parts, source_dir, destination, header
            )

    retry.run(attempt_publish, f"publishing {file_name}")


def _safe_join_path(root: str, path_columns: Sequence[str]) -> Column:
    relative_path = concat_ws("/", *(col(name).cast("string") for name in path_columns))
    traversal_error = raise_error(
        concat(lit("path leaves its folder: "), relative_path)
    )
    return when(relative_path.rlike(r"(\A|/)\.\.(/|\z)"), traversal_error).otherwise(
        concat(lit(f"{root}/"), relative_path)
    )
