"""Builders for small synthetic landing zones, specified as ``{"<site_id>/<folder>/<name>": content}``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimloom.sinks.retry import RetryPolicy
from claimloom.sources.files import FileArchive

Files = Mapping[str, str | bytes]

JAN_1, JAN_2, JAN_3 = (date(2026, 1, day) for day in (1, 2, 3))
BASE_TIME = datetime(2026, 1, 2, 6)
NO_WAIT_RETRY_POLICY = RetryPolicy(sleep=lambda seconds: None)
ARCHIVE_SCHEMA = "file_id bigint, site_id bigint, folder string, file_name string, modified_at timestamp_ntz, raw_content binary"
POLL_SCHEMA = "site_id bigint, folder string, poll_no int, polled_at timestamp_ntz, file_name string, size_bytes bigint"


def table(spark: SparkSession, rows: Sequence[Sequence], schema: str) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    row_dicts = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(spark_schema)), spark_schema
    )


def claims_file(*lines: str) -> str:
    return "\r\n".join(["REPORT NAME : Scale_data_report", *lines, ""])


def denials_file(*lines: str) -> str:
    return "\r\n".join(["REPORT NAME : Denials Report", *lines, ""])


def submissions_file(*lines: str) -> str:
    return "\r\n".join(["REPORT NAME : Submission Date_Custom", *lines, ""])


def make_complete_run_files(folder: str, claim_id: str) -> dict[str, str]:
    """Return one file per report kind, each containing a single row with the given ``claim_id``."""
    builders = {"c.csv": claims_file, "d.csv": denials_file, "s.csv": submissions_file}
    return {
        f"{folder}/{name}": build_content("claim_id", claim_id)
        for name, build_content in builders.items()
    }


def make_archive(spark: SparkSession, files: Files) -> FileArchive:
    """Build an archive with sequential file IDs from 0 and modification times increasing by one minute."""
    rows = []
    for file_id, (path, content) in enumerate(files.items()):
        site_id, *folder_parts, name = path.split("/")
        rows.append(
            (
                file_id,
                int(site_id),
                "/".join(folder_parts),
                name,
                BASE_TIME + timedelta(minutes=file_id),
                _to_bytes(content),
            )
        )
    return FileArchive(table(spark, rows, ARCHIVE_SCHEMA))


def make_single_run_archive(
    spark: SparkSession, contents: Sequence[str | bytes]
) -> FileArchive:
    return make_archive(
        spark,
        {
            f"1/01022026/{index:05}.csv": content
            for index, content in enumerate(contents)
        },
    )


def write_landing_folder(root: Path, files: Files) -> str:
    root.mkdir(exist_ok=True)
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(_to_bytes(content))
    return str(root)


def make_stable_polls(spark: SparkSession, files: Files) -> DataFrame:
    """Return two polls that both list every file with an unchanged size."""
    split_paths = (path.split("/") for path in files)
    rows = [
        (int(site_id), folder, poll_no, BASE_TIME, name, 1)
        for site_id, folder, name in split_paths
        for poll_no in (1, 2)
    ]
    return table(spark, rows, POLL_SCHEMA)


def snapshot_files(root: Path) -> dict[str, tuple[bytes, int]]:
    """Return the content and modification time of every file under ``root``, for change detection."""
    files = (path for path in root.rglob("*") if path.is_file())
    return {
        str(path.relative_to(root)): (path.read_bytes(), path.stat().st_mtime_ns)
        for path in files
    }


def _to_bytes(content: str | bytes) -> bytes:
    return content.encode() if isinstance(content, str) else content
