"""Directory listing and marker file utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

# Matches data files, partition directories, schema and version metadata, and Spark commit protocol artifacts.
_SPARK_OUTPUT_GLOB = "{part-*,*=*,_SUCCESS,_common_metadata,_version-*,_temporary,__magic*,.*.crc,.spark-staging-*}"
_DATA_FILE_GLOB = "[!._]*"


def join(root: str, *parts: str) -> str:
    """Join `parts` onto the path or URI `root`."""
    return "/".join([root.rstrip("/"), *parts])


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def glob_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the names in `folder` matching a glob pattern. Return an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    glob_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    return [
        status.getPath().getName() for status in fs.listStatus(hadoop_path, glob_filter)
    ]


def find_empty_files(spark: SparkSession, path: str) -> list[str]:
    """List the names of zero-byte data files at or in `path`. Spark skips these when scanning."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    statuses = fs.listStatus(
        hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter(_DATA_FILE_GLOB)
    )
    return [
        status.getPath().getName()
        for status in statuses
        if not status.getLen() and status.isFile()
    ]


def glob_nested(
    spark: SparkSession, folder: str, *patterns: str
) -> list[tuple[str, ...]]:
    """Match one glob pattern per level under `folder`, returning tuples of relative path components."""
    fs, hadoop_path = _resolve_hadoop_path(spark, join(folder, *patterns))
    paths = (status.getPath().toString() for status in fs.globStatus(hadoop_path) or [])
    return [tuple(path.split("/")[-len(patterns) :]) for path in paths]


def count(spark: SparkSession, path: str, pattern: str = "*") -> int:
    """Count directory entries matching a glob pattern. If `path` is a file, it is the only entry."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return 0
    return len(
        fs.listStatus(hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern))
    )


def has_data(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a data file or a directory with entries that Spark would read."""
    return count(spark, path, _DATA_FILE_GLOB) > 0


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path).close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file as bytes."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write bytes to a small file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(content)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as UTF-8 text."""
    return read_bytes(spark, path).decode()


def read_state(spark: SparkSession, path: str) -> dict | None:
    """Read the state saved by `write_state`. Return None if the file is missing or partially written."""
    try:
        return json.loads(read_text(spark, path)) if exists(spark, path) else None
    except json.JSONDecodeError:
        return None


def write_state(spark: SparkSession, path: str, state: dict) -> None:
    """Write a small state dict to a JSON file."""
    write_bytes(spark, path, json.dumps(state).encode())


def get_modification_time(spark: SparkSession, path: str) -> int | None:
    """Return a file's modification time in epoch milliseconds, or None if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        fs.getFileStatus(hadoop_path).getModificationTime()
        if fs.exists(hadoop_path)
        else None
    )


def list_data_file_sizes(spark: SparkSession, folder: str) -> list[int]:
    """Return the size in bytes of each data file in `folder`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    statuses = fs.listStatus(
        hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter(_DATA_FILE_GLOB)
    )
    return [status.getLen() for status in statuses]


def rename(spark: SparkSession, path: str, target: str) -> None:
    """Rename a file or directory. Raise `OSError` if `target` exists or the rename fails."""
    fs, source_path = _resolve_hadoop_path(spark, path)
    if exists(spark, target) or not fs.rename(
        source_path, _resolve_hadoop_path(spark, target)[1]
    ):
        raise OSError(f"Could not rename {path} to {target}")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, parent_dir: str, prefix: str) -> str:
    """Create a uniquely named directory under `parent_dir` that is deleted on application exit."""
    path = join(parent_dir, f"{prefix}-{uuid4().hex}")
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(
    spark: SparkSession, parent_dir: str, prefix: str
) -> Iterator[str]:
    """Yield a uniquely named directory under `parent_dir` and delete it when the context exits."""
    path = make_temporary_folder(spark, parent_dir, prefix)
    try:
        yield path
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        fs.delete(hadoop_path, True)


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise `FileExistsError` if `path` contains anything other than previous Spark output.

    Spark's overwrite mode deletes the target's contents, so a mistyped path could otherwise cause
    data loss.
    """
    if count(spark, path) != count(spark, path, _SPARK_OUTPUT_GLOB):
        raise FileExistsError(
            f"{path} holds files that no earlier write made; not replacing it"
        )


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
