"""Intermediate results persisted to shared storage, so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from sensorloom.session import temporary_settings
from sensorloom.sources import files

Spool = Callable[..., DataFrame]

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SPOOL_CONFIG = {
    # Shuffle files are not reused once the table is written, so clean them up without waiting for GC.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep Arrow batches small: Python workers use several times the batch size, outside the executor heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "3m",
}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sensorloom-"))
    return sc.getCheckpointDir()


def make_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder on shared storage that lasts until the application or `scratch_scope` ends."""
    return files.make_temporary_folder(
        spark, _scope.get() or get_checkpoint_dir(spark), label
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete everything this thread spooled within the block, including in nested calls."""
    with files.temporary_folder(spark, get_checkpoint_dir(spark), "scope") as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to shared storage, so that it is computed once and can be reused."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(df.sparkSession))
    return df.checkpoint()


def spool(df: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize `df` as a temporary Parquet table and read it back.

    Unlike `checkpoint`, this allows column pruning and gives the optimizer the actual table size.
    That matters in iterative jobs, where size estimation errors compound.
    """
    return _spool_to_parquet(
        make_scratch_folder(df.sparkSession, "spool"), df, *partition_by
    )


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Spool]:
    """Yield a `spool` function for one job's intermediate tables, which are deleted on exit."""
    with files.temporary_folder(spark, get_checkpoint_dir(spark), "work") as folder:
        yield partial(_spool_to_parquet, folder)


def _spool_to_parquet(folder: str, df: DataFrame, *partition_by: str) -> DataFrame:
    spark = df.sparkSession
    path = files.join(folder, uuid4().hex)
    with temporary_settings(spark, _SPOOL_CONFIG):
        df.write.partitionBy(*partition_by).parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
