"""Safely replace published datasets using write-audit-publish.

Each dataset is written to a staging folder inside the target, read back in full and verified against
what was written. The datasets of a call are committed as one unit, and only after all have passed, so
a failure or interruption leaves the previous version intact. The previous version is never
deleted: it is backed up under ``_replaced/`` in the target and can be restored from there.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from claimloom.session import run_concurrently
from claimloom.sinks.formats import read_dataset, write_dataset
from claimloom.sinks.retry import RetryPolicy
from claimloom.sinks.verify import VerificationError, fingerprint
from claimloom.storage import commits
from claimloom.storage.hadoop import HadoopFiles
from claimloom.storage.tasks import STAGING_PREFIX

# Tasks commit their own output files instead of the driver moving them all at job commit. This is safe
# here because no consumer reads a staging folder before it is verified.
_TASK_COMMIT_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


@dataclass(frozen=True)
class Dataset:
    """A DataFrame to publish under a fixed ``name``, which may include subfolders."""

    rows: DataFrame
    name: str
    file_format: str

    def fingerprint(self) -> list[Column]:
        return fingerprint(self.rows.schema, self.file_format)

    def read(self, path: str) -> DataFrame:
        return read_dataset(
            self.rows.sparkSession, path, self.file_format, self.rows.schema
        )


def publish_dataset(
    df: DataFrame,
    target: str,
    name: str,
    file_format: str,
    retry: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Replace ``target/name`` and return the published DataFrame. The target must exist."""
    return publish_datasets(
        df.sparkSession, [Dataset(df, name, file_format)], target, retry
    )[0]


def publish_datasets(
    spark: SparkSession,
    datasets: Sequence[Dataset],
    target: str,
    retry: RetryPolicy = RetryPolicy(),
) -> list[DataFrame]:
    """Replace datasets in one commit and return the published DataFrames. Unchanged datasets are skipped."""
    fs = HadoopFiles(spark)
    target = fs.require(target)
    commit_log_path = f"{target}/{commits.PENDING_FOLDER}/datasets"
    backup_path = f"{target}/{new_backup_folder_name()}"
    commits.undo(fs, commit_log_path)
    with fs.temporary_folder(target, STAGING_PREFIX) as staging:

        def stage(dataset: Dataset) -> commits.Swap | None:
            staged_path = retry.run(
                lambda: _stage_dataset(dataset, staging, target),
                f"publishing {dataset.name}",
            )
            return staged_path and commits.Swap(
                staged_path, f"{target}/{dataset.name}", f"{backup_path}/{dataset.name}"
            )

        if swaps := list(filter(None, run_concurrently(spark, stage, datasets))):
            retry.run(partial(commits.commit, fs, commit_log_path, swaps), "committing")
    return [dataset.read(f"{target}/{dataset.name}") for dataset in datasets]


def new_backup_folder_name() -> str:
    """Return a unique backup folder name, relative to the target, for the datasets being replaced."""
    return f"{commits.BACKUP_FOLDER}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def _stage_dataset(dataset: Dataset, staging: str, target: str) -> str | None:
    """Stage and verify a dataset. Return its staging path, or None if the published version is identical."""
    fs = HadoopFiles(dataset.rows.sparkSession)
    live = f"{target}/{dataset.name}"
    path = f"{staging}/{uuid.uuid4().hex}"
    observation = Observation()
    aggregates = dataset.fingerprint()
    staged_df = write_dataset(
        dataset.rows.observe(observation, *aggregates),
        path,
        dataset.file_format,
        **_TASK_COMMIT_OPTIONS,
    )
    expected = observation.get
    marker = _fingerprint_marker_name(dataset, expected)
    if fs.exists(f"{live}/{marker}") and _matches_fingerprint(dataset, live, expected):
        return None
    actual = staged_df.agg(*aggregates).first().asDict()
    if expected != actual:
        raise VerificationError(
            f"{dataset.name}: wrote {expected} but read back {actual}"
        )
    fs.touch(f"{path}/{marker}")
    return path


def _fingerprint_marker_name(dataset: Dataset, metrics: dict) -> str:
    """Return the name of the empty marker file that flags a possibly unchanged dataset without scanning it."""
    summary = f"{dataset.rows.schema.json()} {metrics['n_rows']} {metrics['checksum']}"
    return f"_CONTENT-{hashlib.sha256(summary.encode()).hexdigest()[:32]}"


def _matches_fingerprint(dataset: Dataset, live: str, expected: dict) -> bool:
    try:
        return (
            dataset.read(live).agg(*dataset.fingerprint()).first().asDict() == expected
        )
    except (Py4JJavaError, PySparkException):
        return False
