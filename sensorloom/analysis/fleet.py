"""Fleet-wide rollups by location.

Readings are pre-aggregated per machine to reduce the input to the join with the sites table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    convert_timezone,
    count,
    count_distinct,
    count_if,
    expr,
    grouping,
    lit,
    try_divide,
    when,
)

from sensorloom.functions.clock import QUARTER_HOUR, calendar_date, floor_time
from sensorloom.functions.columns import has_status
from sensorloom.functions.numeric import percentage
from sensorloom.operators.lookups import with_site_attribute
from sensorloom.operators.staging import filter_not_null
from sensorloom.schemas import READING_TIMESTAMP

# From this date on, local date boundaries in every time zone fall on a UTC quarter-hour.
_ZONES_ALIGNED_SINCE = "TIMESTAMP_NTZ '2012-01-01'"


def build_fleet_rollup(stg: DataFrame, sites: DataFrame) -> DataFrame:
    """Roll up availability, errors and throughput by fleet, country, site and model within site."""
    machine_activity = _aggregate_machine_activity(
        stg, "throughput_samples_hr", col("site"), col("model")
    )
    level = (
        when(grouping("country") == 1, "fleet")
        .when(grouping("site") == 1, "country")
        .when(grouping("model") == 1, "site")
        .otherwise("model")
    )
    rollup = (
        with_site_attribute(machine_activity, sites, "country")
        .rollup("country", "site", "model")
        .agg(*_summary("avg_throughput"), level.alias("level"))
    )
    return rollup.select("level", *rollup.columns[:-1])


def build_site_local_daily_rollup(stg: DataFrame, sites: DataFrame) -> DataFrame:
    """Aggregate readings by site and local date (DST-aware), using UTC if the zone is unknown."""
    timestamp = col(READING_TIMESTAMP)
    time_bucket = when(
        timestamp >= expr(_ZONES_ALIGNED_SINCE), floor_time(timestamp, QUARTER_HOUR)
    )
    valid_readings = filter_not_null(stg, "site", READING_TIMESTAMP)
    machine_activity = _aggregate_machine_activity(
        valid_readings,
        "temperature_c",
        col("site"),
        time_bucket.otherwise(timestamp).alias("at"),
    )
    local_date = calendar_date(convert_timezone(lit("UTC"), col("timezone"), "at"))
    return (
        with_site_attribute(machine_activity, sites, "timezone")
        .fillna({"timezone": "UTC"})
        .groupBy("site", local_date.alias("local_date"), "timezone")
        .agg(*_summary("avg_temp_c"))
    )


def _aggregate_machine_activity(
    stg: DataFrame, measure_col: str, *group_keys: Column
) -> DataFrame:
    return stg.groupBy("machine_id", *group_keys).agg(
        count("*").alias("readings"),
        count_if(has_status("error")).alias("errors"),
        count_if(has_status("running")).alias("running"),
        F.sum(col(measure_col).cast("double")).alias("measure_sum"),
        count(measure_col).alias("measure_count"),
    )


def _summary(mean_alias: str) -> list[Column]:
    return [
        F.sum("readings").alias("reading_count"),
        count_distinct("machine_id").alias("machine_count"),
        F.sum("errors").alias("error_count"),
        percentage(F.sum("running"), F.sum("readings")).alias("running_pct"),
        try_divide(F.sum("measure_sum"), F.sum("measure_count")).alias(mean_alias),
    ]
