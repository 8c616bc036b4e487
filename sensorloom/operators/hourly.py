"""The hourly rollup.

Readings are first reduced to *totals*: partial aggregates made up of sums, counts, minimums and
maximums. Totals from different batches can be merged exactly, so the full rebuild, the incremental
merge and the streaming job share one definition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_if, try_divide

from sensorloom.functions.clock import HOUR, slot_index, slot_start
from sensorloom.functions.columns import ascending, has_status, alias_columns
from sensorloom.functions.numeric import percentage, sum_and_count_aggs
from sensorloom.operators.lookups import with_machine_info
from sensorloom.operators.staging import filter_timed_readings

MACHINE_KEY = ("machine_id", "site", "model")
HOUR_KEY = (*MACHINE_KEY, "hour_timestamp")
STATUS_COUNT_COLUMNS = (
    "running_pct",
    "error_count",
    "sensor_glitch_count",
    "reading_count",
)

_MEASURE_COLUMNS = {
    "temp": "temperature_c",
    "vibration": "vibration_mm_s",
    "power": "power_draw_kw",
    "throughput": "throughput_samples_hr",
}
_MIN_MAX_AGGREGATES = {
    "min_temp_c": (F.min, "temperature_c"),
    "max_temp_c": (F.max, "temperature_c"),
    "max_vibration": (F.max, "vibration_mm_s"),
    "max_power_kw": (F.max, "power_draw_kw"),
}

TOTALS_SCHEMA = ", ".join(
    [
        *[f"{name}_sum double, {name}_count long" for name in _MEASURE_COLUMNS],
        "running_count long, error_count long, reading_count long",
        *[f"{name} double" for name in _MIN_MAX_AGGREGATES],
    ]
)


def _additive_totals() -> dict[str, Column]:
    return {
        **sum_and_count_aggs(
            {name: F.col(column) for name, column in _MEASURE_COLUMNS.items()}
        ),
        "running_count": count_if(has_status("running")),
        "error_count": count_if(has_status("error")),
        "reading_count": count("*"),
    }


def reading_totals() -> dict[str, Column]:
    """Return the aggregate expressions that reduce a group of readings to its totals."""
    return _additive_totals() | {
        name: agg_func(col) for name, (agg_func, col) in _MIN_MAX_AGGREGATES.items()
    }


def aggregate_by_hour(
    readings: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Aggregate readings by `keys` and UTC `hour_timestamp`. Null keys form their own groups."""
    grouped = readings.groupBy(
        *keys, slot_index("reading_timestamp", HOUR).alias("hour_timestamp")
    )
    return grouped.agg(*alias_columns(aggregates)).withColumn(
        "hour_timestamp", slot_start("hour_timestamp", HOUR)
    )


def hourly_totals(
    readings: DataFrame, keys: Sequence[str] = MACHINE_KEY, **extra: Column
) -> DataFrame:
    """Compute mergeable totals by `keys` and hour, plus any `extra` aggregates."""
    return aggregate_by_hour(readings, keys, **reading_totals(), **extra)


def combine_totals(
    totals: DataFrame, keys: Sequence[str], **extra: Column
) -> DataFrame:
    """Merge partial totals into one row per `keys`."""
    sum_aggs = {name: F.sum(name) for name in _additive_totals()}
    min_max_aggs = {
        name: agg_func(name) for name, (agg_func, _) in _MIN_MAX_AGGREGATES.items()
    }
    return totals.groupBy(*keys).agg(*alias_columns(sum_aggs | min_max_aggs | extra))


def metrics_from_totals() -> dict[str, Column]:
    """Return the twelve hourly metrics as expressions over totals."""

    def mean(measure: str) -> Column:
        return try_divide(f"{measure}_sum", f"{measure}_count")

    return {
        "avg_temp_c": mean("temp"),
        "min_temp_c": F.col("min_temp_c"),
        "max_temp_c": F.col("max_temp_c"),
        "avg_vibration": mean("vibration"),
        "max_vibration": F.col("max_vibration"),
        "avg_power_kw": mean("power"),
        "max_power_kw": F.col("max_power_kw"),
        "avg_throughput": mean("throughput"),
        "running_pct": percentage("running_count", "reading_count"),
        "error_count": F.col("error_count"),
        "sensor_glitch_count": F.col("reading_count") - F.col("temp_count"),
        "reading_count": F.col("reading_count"),
    }


def int_hourly_metrics(stg_readings: DataFrame, **extra: Column) -> DataFrame:
    """Compute sensor statistics and status counts per machine, site, model and hour in one shuffle."""
    return hourly_totals(stg_readings, **extra).select(
        *HOUR_KEY, *alias_columns(metrics_from_totals()), *extra
    )


def hourly_sensor_stats(stg_readings: DataFrame) -> DataFrame:
    """Return only the mean, minimum and maximum metrics of the hourly rollup."""
    return int_hourly_metrics(stg_readings).drop(*STATUS_COUNT_COLUMNS)


def hourly_status_counts(stg_readings: DataFrame) -> DataFrame:
    """Return only the hourly running percentage and the error, glitch and reading counts."""
    return int_hourly_metrics(stg_readings).select(*HOUR_KEY, *STATUS_COUNT_COLUMNS)


def hourly_machine_metrics(stg_readings: DataFrame, **extra: Column) -> DataFrame:
    """Compute hourly metrics per machine across all sites and models, plus any `extra` aggregates.

    A machine has at most 8,784 of these rows a year, regardless of its reporting rate. A window or
    array over one machine's hours is therefore bounded by the time range and unaffected by skew.
    """
    totals = hourly_totals(filter_timed_readings(stg_readings), ["machine_id"], **extra)
    return totals.select(
        "machine_id", "hour_timestamp", *alias_columns(metrics_from_totals()), *extra
    )


def hourly_temperatures(stg_readings: DataFrame) -> DataFrame:
    """Return each machine's mean temperature, `avg_temp_c`, for every hour with temperature data."""
    valid_readings = filter_timed_readings(stg_readings).filter(
        F.col("temperature_c").isNotNull()
    )
    return aggregate_by_hour(
        valid_readings, ["machine_id"], avg_temp_c=avg("temperature_c")
    )


def mart_hourly_dashboard(hourly: DataFrame, machines: DataFrame) -> DataFrame:
    """Join the hourly rollup with each machine's install and maintenance dates."""
    return with_machine_info(hourly.drop("max_power_kw"), machines)


def order_by_machine_hour(hourly: DataFrame) -> DataFrame:
    """Sort by machine, then hour."""
    return hourly.orderBy(*ascending(["machine_id", "hour_timestamp"]))
