"""Current machine health: latest hourly metrics, trailing 24-hour summary and health grade."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, rank, when

from sensorloom.config import HealthThresholds
from sensorloom.functions import clock
from sensorloom.functions.columns import alias_columns
from sensorloom.functions.numeric import exceeds
from sensorloom.operators.hourly import MACHINE_KEY
from sensorloom.operators.lookups import with_machine_info
from sensorloom.operators.staging import MACHINE_DATE_COLUMNS

# Maps each health mart column to its source column in the machine's latest hourly row.
CURRENT_COLUMNS = {
    "current_temp": "avg_temp_c",
    "current_vibration": "avg_vibration",
    "current_power": "avg_power_kw",
    "current_throughput": "avg_throughput",
    "current_availability": "running_pct",
    "current_errors": "error_count",
    "last_reading_time": "hour_timestamp",
}

# Maps each trailing summary column to its aggregate function and hourly source column.
_SUMMARY_AGGREGATES = {
    "avg_temp_24h": (avg, "avg_temp_c"),
    "max_temp_24h": (F.max, "max_temp_c"),
    "avg_vibration_24h": (avg, "avg_vibration"),
    "avg_power_24h": (avg, "avg_power_kw"),
    "avg_availability_24h": (avg, "running_pct"),
    "total_errors_24h": (F.sum, "error_count"),
    "total_glitches_24h": (F.sum, "sensor_glitch_count"),
}


def latest_hour(hourly: DataFrame) -> DataFrame:
    """Return each machine's latest hour with data, as `latest_hour`."""
    return hourly.groupBy("machine_id").agg(
        F.max("hour_timestamp").alias("latest_hour")
    )


def current_metrics(hourly: DataFrame) -> DataFrame:
    """Return all rows for each machine's latest hour, one per site and model in that hour."""
    recency_window = Window.partitionBy("machine_id").orderBy(desc("hour_timestamp"))
    return (
        hourly.filter(col("machine_id").isNotNull() & col("hour_timestamp").isNotNull())
        .withColumn("_age", rank().over(recency_window))
        .filter(col("_age") == 1)
        .drop("_age")
    )


def filter_trailing_hours(hourly: DataFrame, hours: int = 24) -> DataFrame:
    """Keep the rows at or after the fleet-wide latest hour minus `hours`.

    The bound is inclusive, so the default spans 25 hourly rows.
    """
    cutoff = hourly.agg(F.max("hour_timestamp") - clock.hours(hours)).scalar()
    return hourly.filter(col("hour_timestamp") >= cutoff)


def trailing_summary(hourly: DataFrame, hours: int = 24) -> DataFrame:
    """Summarise each machine's trailing hours. Means weight each hour equally."""
    aggregates = {
        name: agg_func(column)
        for name, (agg_func, column) in _SUMMARY_AGGREGATES.items()
    }
    return (
        filter_trailing_hours(hourly, hours)
        .groupBy("machine_id")
        .agg(*alias_columns(aggregates))
    )


def with_trailing_summary(current: DataFrame, summary: DataFrame) -> DataFrame:
    """Left-join the trailing summary. Machines with no recent data get null summary columns."""
    return current.join(summary, "machine_id", "left")


def classify_health(
    df: DataFrame, thresholds: HealthThresholds = HealthThresholds()
) -> DataFrame:
    """Add a `health_status` grade to hourly rows. Null measures never breach a threshold."""
    temperature = col("avg_temp_c")
    is_critical = (col("error_count") > 0) | exceeds(
        temperature, thresholds.critical_temp
    )
    is_warning = (
        exceeds(temperature, thresholds.warning_temp)
        | exceeds(col("avg_vibration"), thresholds.warning_vibration)
        | exceeds(thresholds.min_availability, col("running_pct"))
    )
    grade = (
        when(is_critical, "critical").when(is_warning, "warning").otherwise("healthy")
    )
    return df.withColumn("health_status", grade)


def machine_health(
    hourly: DataFrame, thresholds: HealthThresholds = HealthThresholds()
) -> DataFrame:
    """Return each machine's latest hourly metrics, trailing summary and health grade.

    The summary scans `hourly` two more times, so pass a materialized rollup if the summary columns
    are needed. Catalyst prunes those scans when the columns are unused.
    """
    classified = classify_health(current_metrics(hourly), thresholds)
    return with_trailing_summary(classified, trailing_summary(hourly)).select(
        *MACHINE_KEY,
        *alias_columns(CURRENT_COLUMNS),
        *_SUMMARY_AGGREGATES,
        "health_status",
    )


def mart_equipment_health(
    hourly: DataFrame,
    machines: DataFrame,
    thresholds: HealthThresholds = HealthThresholds(),
) -> DataFrame:
    """Build the equipment health mart: `machine_health` joined with the machine registry's dates."""
    health = machine_health(hourly, thresholds)
    metric_cols = [name for name in health.columns if name not in MACHINE_KEY]
    return with_machine_info(health, machines).select(
        *MACHINE_KEY, *MACHINE_DATE_COLUMNS, *metric_cols
    )
