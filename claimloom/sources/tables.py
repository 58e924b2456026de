"""Read Parquet tables from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimloom.storage.hadoop import escape_glob


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``data_dir/<name>.parquet``, which may be a single file or a directory of part files."""
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer also recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)
