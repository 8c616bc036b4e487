"""Hourly machine condition features for the predictive models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lag,
    lit,
    log,
    percentile,
    when,
)

from sensorloom.functions.clock import HOUR, slot_index
from sensorloom.functions.columns import has_status, alias_columns
from sensorloom.operators.hourly import aggregate_by_hour
from sensorloom.operators.staging import filter_timed_readings

CONDITION_FEATURES = (
    "vibration_excess",
    "vibration_step",
    "power_excess",
    "temperature_excess",
    "ends_in_warning",
    "error_rate",
    "novelty",
)

# Lookback window for a machine's rolling baseline.
_RECENT_HOURS = 48

# Lower bound applied before taking logarithms, since measurements can be zero or negative.
_MIN_LOG_INPUT = 0.05


def machine_hour_window() -> WindowSpec:
    """Return a window partitioned by machine and ordered by the `hour` index."""
    return Window.partitionBy("machine_id").orderBy("hour")


def usual(value: Column) -> Column:
    """Return the per-machine rolling median of an hourly value, including the current hour."""
    return percentile(value, 0.5).over(
        machine_hour_window().rangeBetween(-_RECENT_HOURS, 0)
    )


def log_scale(column_name: str) -> Column:
    """Log-transform a column so that ratios become differences. Nulls are preserved."""
    value = col(column_name)
    return when(value.isNotNull(), log(greatest(value, lit(_MIN_LOG_INPUT))))


def build_hourly_condition_features(stg: DataFrame) -> DataFrame:
    """Compute `has_error` and the `CONDITION_FEATURES` per machine and hour, without lookahead.

    Sensor values are relative to each machine's rolling baseline, so one model fits the whole fleet.
    """
    is_operating = col("status").isin("running", "warning")
    is_second_half_hour = slot_index("reading_timestamp", HOUR // 2) % 2 == 1
    hourly_df = aggregate_by_hour(
        filter_timed_readings(stg),
        ["machine_id"],
        has_error=bool_or(has_status("error")),
        ends_in_warning=bool_or(has_status("warning") & is_second_half_hour),
        vibration=avg(when(is_operating, log_scale("vibration_mm_s"))),
        closing_vibration=avg(
            when(is_operating & is_second_half_hour, log_scale("vibration_mm_s"))
        ),
        power=avg(when(is_operating, log_scale("power_draw_kw"))),
        temperature=avg(when(is_operating, col("temperature_c"))),
    ).withColumn("hour", slot_index("hour_timestamp", HOUR))

    vibration = col("vibration")
    power = col("power")
    temperature = col("temperature")
    lookback_window = machine_hour_window().rangeBetween(-_RECENT_HOURS, 0)
    observed_hours = count("*").over(lookback_window)
    features = {
        "vibration_excess": coalesce("closing_vibration", vibration) - usual(vibration),
        "vibration_step": vibration - lag(vibration).over(machine_hour_window()),
        "power_excess": power - usual(power),
        "temperature_excess": temperature - usual(temperature),
        "ends_in_warning": col("ends_in_warning"),
        # Smooth with a pseudocount of error-free hours so one early error does not inflate a new machine's rate.
        "error_rate": count_if("has_error").over(lookback_window)
        / (observed_hours + 4),
        "novelty": 1 / observed_hours,
    }
    return hourly_df.select(
        "machine_id", "hour_timestamp", "hour", "has_error", *alias_columns(features)
    )


def get_holdout_start(hourly_df: DataFrame, holdout_hours: int) -> int:
    """Return the `hour` index where the holdout period starts: the latest hour minus `holdout_hours`."""
    return (hourly_df.agg(F.max("hour")).first()[0] or 0) - holdout_hours


def with_feature_vector(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assemble `columns` into an MLlib `features` vector, imputing nulls with 0."""
    values = [coalesce(col(name).cast("double"), lit(0.0)) for name in columns]
    return df.withColumn("features", array_to_vector(array(*values)))
