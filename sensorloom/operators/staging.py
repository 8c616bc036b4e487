"""Type casting and cleaning for the raw tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from sensorloom import schemas
from sensorloom.config import GLITCH_TEMPERATURE
from sensorloom.functions.clock import parse_date, parse_utc

MACHINE_DATE_COLUMNS = ("install_date", "last_maintenance")


def parse_reading_time(df: DataFrame) -> DataFrame:
    """Replace the `timestamp` string with a UTC `reading_timestamp`, unless it is already parsed."""
    if "reading_timestamp" in df.columns:
        return df
    parsed_df = df.withColumn("timestamp", parse_utc("timestamp"))
    return parsed_df.withColumnRenamed("timestamp", "reading_timestamp")


def replace_sentinel_with_null(
    df: DataFrame, col: str, sentinel: float = GLITCH_TEMPERATURE
) -> DataFrame:
    """Replace values in `col` that exactly equal `sentinel` with null, keeping the rows."""
    return df.withColumn(col, when(F.col(col) != sentinel, F.col(col)))


def parse_dates(df: DataFrame, cols: Iterable[str] = MACHINE_DATE_COLUMNS) -> DataFrame:
    """Parse `yyyy-MM-dd` string columns as dates."""
    return df.withColumns({name: parse_date(name) for name in cols})


def stg_telemetry(raw_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse timestamps and null out sentinel temperatures. Keeps all rows, including duplicates."""
    return replace_sentinel_with_null(
        parse_reading_time(raw_df), "temperature_c"
    ).select(*schemas.STAGED_COLUMNS, *passthrough_cols)


def stg_machines(raw_df: DataFrame) -> DataFrame:
    """Return the machine table with its date columns parsed."""
    return parse_dates(raw_df.select(*schemas.MACHINE_SCHEMA.names))


def filter_not_null(df: DataFrame, *cols: str) -> DataFrame:
    """Keep rows where all `cols` are non-null. Unlike `dropna`, this supports predicate pushdown."""
    for name in cols:
        df = df.filter(F.col(name).isNotNull())
    return df


def filter_timed_readings(readings_df: DataFrame) -> DataFrame:
    """Keep readings with a non-null `machine_id` and `reading_timestamp`."""
    return filter_not_null(readings_df, "machine_id", "reading_timestamp")
