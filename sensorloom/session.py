"""Helpers for Spark session setup, partition sizing and concurrent job execution."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, nullcontext
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Session config key for the target rows per task in stages that hold all their rows in memory.
TASK_ROWS_KEY = "spark.sensorloom.taskRows"
_DEFAULT_TASK_ROWS = 500_000
# A task can sort this many times more rows than it can process in a hash-based stage.
SORT_CAPACITY_FACTOR = 4

_SESSION_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # These two settings keep generated code cached across jobs and stream restarts.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "sensorloom",
    local_cores: int | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session on the `spark-submit` cluster, or locally with `local_cores` threads.

    No job depends on these settings, so any other session also works.
    """
    config = dict(_SESSION_CONFIG)
    if local_cores:
        config |= {
            "spark.master": f"local[{local_cores}]",
            "spark.sql.shuffle.partitions": str(local_cores),
            # Allow files of only a few megabytes to be split across several cores.
            "spark.sql.files.openCostInBytes": "1m",
            "spark.ui.showConsoleProgress": "false",
        }
    config |= settings or {}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the approximate number of rows a task may hold in memory."""
    return int(spark.conf.get(TASK_ROWS_KEY, str(_DEFAULT_TASK_ROWS)))


def estimate_sort_partitions(spark: SparkSession, row_count: int) -> int:
    """Estimate the number of partitions needed to sort `row_count` rows in memory."""
    return math.ceil(row_count / (SORT_CAPACITY_FACTOR * get_rows_per_task(spark)))


def size_scans_by_rows(
    spark: SparkSession, row_count: int
) -> AbstractContextManager[None]:
    """Return a context manager that gives file scans enough partitions to sort `row_count` rows.

    Spark splits scans by compressed size, and a task that writes to more than 200 shuffle partitions
    first sorts all its rows by partition. Parquet row groups are never split.
    """
    num_partitions = estimate_sort_partitions(spark, row_count)
    if num_partitions <= spark.sparkContext.defaultParallelism:
        return nullcontext()
    return temporary_settings(
        spark, {"spark.sql.files.minPartitionNum": str(num_partitions)}
    )


def repartition_by_row_count(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition `df` by `keys`, deriving the number of partitions from `row_count`.

    By default, Spark sizes partitions by compressed bytes and caps their number at the session's
    shuffle partitions, so per-task sorts and hash tables would grow with the input.
    """
    spark = df.sparkSession
    num_partitions = math.ceil(row_count / get_rows_per_task(spark))
    if num_partitions <= 1:
        return df.repartition(*keys)
    return df.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), *keys
    )


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `settings`, skipping keys that are already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_in_parallel(
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int | None = None,
) -> dict[Item, Result]:
    """Run independent Spark actions concurrently, so small jobs use otherwise idle cores.

    Waits for all actions to finish, then raises the first failure, if any.
    """
    items = list(items)
    with ThreadPoolExecutor(max_workers or max(len(items), 1)) as pool:
        with_thread_context = inheritable_thread_target(SparkSession.active())
        futures = {
            item: pool.submit(with_thread_context(action), item) for item in items
        }
    return {item: future.result() for item, future in futures.items()}
