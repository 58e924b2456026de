"""Helpers for creating a Spark session and running independent jobs on it concurrently."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# These settings only reduce overhead and console output; they do not affect results.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# The streaming jobs never evict keys, so the state store must support state larger than memory.
STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("claimloom").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if spark.conf.get(STATE_STORE_SETTING, None) is None:
        spark.conf.set(STATE_STORE_SETTING, STATE_STORE_PROVIDER)
    return spark


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks a stage needs to fully utilize the cluster."""
    return spark.sparkContext.defaultParallelism


def repartition_across_cores(df: DataFrame, *partition_columns: str) -> DataFrame:
    """Repartition across all cores. Spark would otherwise run a small input as one task, however costly each row is."""
    return df.repartition(get_parallelism(df.sparkSession), *partition_columns)


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without scanning the data. The value is very large if the size is unknown."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def run_concurrently[T, R](
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run ``action`` on each item in a thread pool, so that one Spark job's straggler tasks overlap with other jobs.

    All actions finish before the first exception, if any, is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
    return [future.result() for future in futures]


def map_concurrently[T, R](
    spark: SparkSession, action: Callable[[T], R], items: Collection[T]
) -> dict[T, R]:
    """Call ``run_concurrently`` and return the results keyed by item."""
    return dict(zip(items, run_concurrently(spark, action, items), strict=True))
