"""Spark session setup, partition sizing and concurrent job submission."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from math import ceil
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from connrate.limits import TASK_ROWS

MAX_PARTITIONS = 200_000

# Below this row count, task startup overhead exceeds the processing time.
_MIN_TASK_ROWS = 5_000

_SESSION_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let stages with identical generated code share a compiled class, so the JVM warms it up once.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression costs more than many small jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "connrate",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_SESSION_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def estimate_num_partitions(spark: SparkSession, num_rows: int) -> int:
    """Estimate the partition count for a stage that does far more work than its input size suggests.

    Targets at most ``TASK_ROWS`` rows per task. Counts above the number of cores are rounded up to
    full task waves and capped at ``MAX_PARTITIONS``.
    """
    cores = spark.sparkContext.defaultParallelism
    min_partitions = ceil(num_rows / TASK_ROWS.of(spark))
    if min_partitions > cores:
        return min(ceil(min_partitions / cores) * cores, MAX_PARTITIONS)
    return max(1, min_partitions, min(cores, num_rows // _MIN_TASK_ROWS))


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan with few input splits across all cores before expensive per-row work.

    One task reads a whole Parquet row group, so even a large file may use only one core.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < 4 * cores else df


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Override Spark settings for actions inside the block, restoring previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def map_concurrently[Item, Result](
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool, so independent Spark jobs share the cores."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *funcs: Callable[[], Any]) -> list[Any]:
    """Run independent zero-argument callables concurrently and return their results in order."""
    return map_concurrently(spark, lambda func: func(), funcs)
