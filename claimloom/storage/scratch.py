"""Scratch folders and intermediate tables in the cluster's shared checkpoint directory."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from claimloom.storage.hadoop import HadoopFiles, escape_glob

_current_scratch_dir: ContextVar[str | None] = ContextVar("scratch_space", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without that setting."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="claimloom-"))
    return sc.getCheckpointDir()


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders and intermediate tables created within this context.

    Those created outside such a context are kept, since a returned DataFrame may still depend on them.
    """
    with HadoopFiles(spark).temporary_folder(
        get_scratch_root(spark), "scratch"
    ) as folder:
        token = _current_scratch_dir.set(folder)
        try:
            yield
        finally:
            _current_scratch_dir.reset(token)


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty, uniquely named scratch folder and return its path."""
    files = HadoopFiles(spark)
    path = files.qualify(_unique_scratch_path(spark, prefix))
    files.make_folder(path)
    return path


def materialize(
    df: DataFrame, prefix: str, partition_by: Sequence[str] = (), **options: int
) -> DataFrame:
    """Eagerly write the DataFrame to Parquet and return a DataFrame that reads it back.

    Unlike a cache, the table survives executor loss. Downstream reads benefit from column pruning,
    and Spark has accurate size statistics when deciding whether to broadcast it.
    """
    spark = df.sparkSession
    path = _unique_scratch_path(spark, prefix)
    df.write.partitionBy(*partition_by).options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(escape_glob(path))


def _unique_scratch_path(spark: SparkSession, prefix: str) -> str:
    return f"{_current_scratch_dir.get() or get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"
