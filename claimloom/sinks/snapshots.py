"""Parquet snapshots of cleaned rows, partitioned by run date so each day can be read or reprocessed independently."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set

from claimloom.functions.values import as_date
from claimloom.sinks.formats import read_dataset, write_parquet
from claimloom.storage.hadoop import HadoopFiles, escape_glob


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in ``df``. They are replaced after all rows have been written."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        *partition_by
    ).parquet(path)


def write_run_snapshot(df: DataFrame, path: str, *run_dates: date) -> DataFrame:
    """Overwrite the ``run_date`` partitions present in ``df`` and return them as read back from storage.

    The partitions for ``run_dates`` are overwritten even if they no longer have any rows.
    """
    spark = df.sparkSession
    observation = Observation()
    replace_partitions(
        df.observe(observation, collect_set("run_date").alias("days")),
        path,
        ["run_date"],
    )
    written_dates = list(observation.get["days"])
    for empty_date in set(run_dates).difference(written_dates):
        write_parquet(
            df.drop("run_date").limit(0), _run_date_partition_path(path, empty_date)
        )
    return read_dataset(spark, path, "parquet", df.schema).where(
        col("run_date").isin(written_dates)
    )


def scan_run(spark: SparkSession, path: str, run_date: date | str) -> DataFrame:
    """Read one ``run_date`` partition with its own schema, without listing the other partitions."""
    partition_path = HadoopFiles(spark).require(
        _run_date_partition_path(path, as_date(run_date))
    )
    return spark.read.options(basePath=path, mergeSchema=True).parquet(
        escape_glob(partition_path)
    )


def _run_date_partition_path(path: str, run_date: date) -> str:
    return f"{path}/run_date={run_date.isoformat()}"
