"""Read and write Parquet tables, both data folder inputs and warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import AbstractContextManager
from datetime import datetime, timezone
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, inline, lit, struct
from pyspark.sql.types import StructType

from sensorloom import schemas
from sensorloom.functions.columns import quoted_col
from sensorloom.session import temporary_settings
from sensorloom.sources import files

MAX_OPEN_FILES = 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` with its declared schema."""
    path = get_table_path(data_dir, name)
    # Readings ingested from landed files have a folder per date and batch. Disable partition discovery for
    # them, as it would add partition columns and skip any files appended alongside those folders.
    has_date_partitions = files.count(spark, path, f"{schemas.READING_DATE}=*") > 0
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(
        path, recursiveFileLookup=has_date_partitions
    )


def get_table_path(folder: str, name: str) -> str:
    """Return a table's path. Warehouses use the data folder layout, so they can also serve as input."""
    return files.join(folder, f"{name}.parquet")


def add_ingestion_timestamp(
    df: DataFrame, ingested_at: datetime | None = None
) -> DataFrame:
    """Add `_ingested_at`, a single UTC timestamp for the whole load that defaults to the current time."""
    ingested_at = ingested_at or datetime.now(timezone.utc)
    if ingested_at.tzinfo:
        ingested_at = ingested_at.astimezone(timezone.utc).replace(tzinfo=None)
    return df.withColumn(
        "_ingested_at", lit(ingested_at.isoformat()).cast("timestamp_ntz")
    )


def use_concurrent_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable concurrent output writers within the block, so each task keeps a file open per partition.

    Spark would otherwise sort all of the task's rows by the partition columns first. A task that
    reaches `MAX_OPEN_FILES` falls back to sorting its remaining rows.
    """
    return temporary_settings(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES)}
    )


def replace_table(
    df: DataFrame, target: str, *partition_by: str, **options: str
) -> DataFrame:
    """Overwrite the table at `target` with `df` and read it back."""
    spark = df.sparkSession
    files.require_replaceable(spark, target)
    writer = df.write.mode("overwrite").options(
        partitionOverwriteMode="static", **options
    )
    writer.partitionBy(*partition_by).parquet(target)
    return spark.read.schema(df.schema).parquet(target)


def replace_partitions(
    df: DataFrame, target: str, *partition_by: str, **options: str
) -> None:
    """Overwrite only the partitions of `target` that are present in `df` (dynamic partition overwrite)."""
    writer = df.write.mode("overwrite").options(
        partitionOverwriteMode="dynamic", **options
    )
    writer.partitionBy(*partition_by).parquet(target)


def materialize(
    df: DataFrame,
    name: str,
    kind: Literal["view", "table"],
    warehouse: str | None = None,
) -> DataFrame:
    """Register `df` in the catalog as `name` and return the resulting view or table.

    A view stores no data. A table is fully rebuilt, in `warehouse` if given and otherwise in the
    catalog's default location.
    """
    spark = df.sparkSession
    if kind == "view":
        df.createOrReplaceTempView(name)
    elif kind == "table":
        writer = df.write.format("parquet").mode("overwrite")
        if warehouse:
            # Qualify the path, as the catalog would resolve a relative one against its own directory.
            path = files.qualify_path(spark, get_table_path(warehouse, name))
            files.require_replaceable(spark, path)
            writer = writer.option("path", path)
        writer.saveAsTable(name)
        # A temp view with the same name would shadow the table.
        spark.catalog.dropTempView(name)
    else:
        raise ValueError(f"kind must be 'view' or 'table', not {kind!r}")
    return spark.table(name)


def register_table(
    spark: SparkSession, name: str, warehouse: str, schema: StructType
) -> DataFrame:
    """Register an existing `warehouse` table in the catalog as an external table and return it.

    Raises `FileExistsError` if `name` is a managed table, because dropping it would delete its data.
    """
    spark.catalog.dropTempView(name)
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise FileExistsError(f"The catalog keeps its own {name}; not replacing it")
        spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": name})
    path = files.qualify_path(spark, get_table_path(warehouse, name))
    return spark.catalog.createTable(name, path, "parquet", schema)


def read_mart(
    spark: SparkSession, name: str, warehouse: str | None = None
) -> DataFrame:
    """Read a mart from `warehouse` if given, otherwise from the catalog."""
    if not warehouse:
        return spark.table(name)
    # Incremental marts are partitioned by date, but the partition column is not part of their schema.
    return spark.read.parquet(get_table_path(warehouse, name)).drop(
        schemas.READING_DATE
    )


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its `table_name` and `row_count`."""
    counts = (
        table.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, table in tables.items()
    )
    return reduce(DataFrame.unionByName, counts)


def sample_record(df: DataFrame) -> DataFrame:
    """Unpivot an arbitrary row of `df` into one row per column, for spot-checking a load."""
    column_structs = [
        struct(
            lit(name).alias("column_name"),
            lit(position).alias("column_no"),
            quoted_col(name).cast("string").alias("value_text"),
        )
        for position, name in enumerate(df.columns, start=1)
    ]
    return df.limit(1).select(inline(array(*column_structs)))
