"""Readings partitioned by UTC date, so each day can be read or reloaded independently."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, when

from sensorloom import schemas
from sensorloom.functions.clock import calendar_date
from sensorloom.schemas import READING_DATE
from sensorloom.sources import files
from sensorloom.sources.tables import (
    use_concurrent_writers,
    replace_partitions,
    replace_table,
)

DATED_READINGS_SCHEMA = f"{schemas.STAGED_SCHEMA}, {READING_DATE} date"

# Spark's placeholder for a null partition value in directory names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def with_reading_date(readings_df: DataFrame) -> DataFrame:
    """Add `reading_date`, derived from event time rather than ingestion time."""
    return readings_df.withColumn(READING_DATE, calendar_date("reading_timestamp"))


def collect_distinct_dates(df: DataFrame) -> list[date | None]:
    """Collect the distinct reading dates in `df`. The result size is bounded by the days it spans."""
    return [row[0] for row in df.select(READING_DATE).distinct().collect()]


def get_partition_path(path: str, partition_date: date | None) -> str:
    """Return the partition directory for `partition_date` in the table at `path`."""
    return files.join(path, f"{READING_DATE}={partition_date or _NULL_PARTITION}")


def parse_partition_date(dir_name: str) -> date | None:
    """Parse the date from a partition directory name, returning None for the null partition."""
    value = dir_name.partition("=")[2]
    return None if value == _NULL_PARTITION else date.fromisoformat(value)


def list_partition_dates(spark: SparkSession, path: str) -> list[date | None]:
    """List the partition dates of the table at `path`."""
    return [
        parse_partition_date(name)
        for name in files.glob_names(spark, path, f"{READING_DATE}=*")
    ]


def build_date_filter(dates: Collection[date | None]) -> Column:
    """Build a null-safe predicate matching `reading_date` against `dates`, which may include None."""
    is_in_dates = col(READING_DATE).isin([day for day in dates if day])
    return coalesce(when(col(READING_DATE).isNull(), None in dates), is_in_dates)


def read_partitions(
    spark: SparkSession, path: str, schema: str, partition_paths: Collection[str]
) -> DataFrame:
    """Read the given partitions of the table at `path` without listing the others."""
    if not partition_paths:
        return spark.sql(
            f"SELECT inline(CAST(array() AS array<struct<{schema}>>)) LIMIT 0"
        )
    return spark.read.schema(schema).option("basePath", path).parquet(*partition_paths)


def read_date_partitions(
    spark: SparkSession,
    path: str,
    schema: str,
    dates: Collection[date | None] | None = None,
) -> DataFrame:
    """Read a table, optionally pruned to `dates`. Return an empty DataFrame if it does not exist."""
    if dates is None:
        scan_paths = [path] if files.exists(spark, path) else []
    else:
        scan_paths = [
            get_partition_path(path, day)
            for day in list_partition_dates(spark, path)
            if day in dates
        ]
    return read_partitions(spark, path, schema, scan_paths)


def write_by_date(readings_df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` and return it. Null timestamps go to the null partition."""
    with use_concurrent_writers(readings_df.sparkSession):
        return replace_table(with_reading_date(readings_df), path, READING_DATE)


def overwrite_date_partitions(
    df: DataFrame, path: str, dates: Collection[date | None]
) -> None:
    """Overwrite the partitions for `dates` with `df`, leaving all others untouched."""
    spark = df.sparkSession
    partition_paths = [get_partition_path(path, day) for day in dates]
    old_files = {
        folder: set(files.glob_names(spark, folder, "part-*"))
        for folder in partition_paths
    }
    replace_partitions(df, path, READING_DATE)
    for folder in partition_paths:
        # Dynamic partition overwrite skips partitions with no new rows, so clear them explicitly.
        if old_files[folder].intersection(files.glob_names(spark, folder, "part-*")):
            replace_table(df.drop(READING_DATE).limit(0), folder)


def reload_date_partition(readings_df: DataFrame, path: str, day: date | None) -> None:
    """Overwrite the partition for `day` with that day's readings, leaving all others untouched."""
    with use_concurrent_writers(readings_df.sparkSession):
        overwrite_date_partitions(
            with_reading_date(readings_df).filter(col(READING_DATE).eqNullSafe(day)),
            path,
            [day],
        )


def time_range_aggregates() -> list[Column]:
    """Return aggregate expressions for the earliest and latest reading timestamps in a group."""
    return [
        F.min("reading_timestamp").alias("first_reading"),
        F.max("reading_timestamp").alias("last_reading"),
    ]


def summarize_date_partitions(df: DataFrame) -> DataFrame:
    """Return the reading count, distinct machine count and time range of each date partition."""
    return df.groupBy(READING_DATE).agg(
        count("*").alias("reading_count"),
        count_distinct("machine_id").alias("machine_count"),
        *time_range_aggregates(),
    )
