"""Forecast a machine's temperature as its own baseline plus its site's daily seasonality."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    cos,
    count,
    lag,
    lit,
    sin,
    try_divide,
    when,
)

from sensorloom.functions.clock import HOUR, slot_index
from sensorloom.functions.columns import has_status
from sensorloom.learning.features import get_holdout_start, machine_hour_window, usual
from sensorloom.operators.hourly import aggregate_by_hour
from sensorloom.operators.joins import broadcast_if_small
from sensorloom.operators.staging import filter_timed_readings, filter_not_null
from sensorloom.sources.scratch import checkpoint

# Hour-to-hour changes beyond this many degrees are attributed to the machine, not ambient temperature.
_MAX_AMBIENT_STEP = 2.5

# Ridge penalty that shrinks the daily cycle towards zero for sites with little history.
_SHRINKAGE = 0.1


def aggregate_hourly_temperatures(stg: DataFrame) -> DataFrame:
    """Return the site, mean temperature and mean running temperature per machine and hour."""
    site_hourly_df = aggregate_by_hour(
        filter_timed_readings(stg),
        ["machine_id", "site"],
        total=F.sum("temperature_c"),
        values=count("temperature_c"),
        running=avg(when(has_status("running"), col("temperature_c"))),
    )
    hourly_df = site_hourly_df.groupBy("machine_id", "hour_timestamp").agg(
        F.min("site").alias("site"),
        try_divide(F.sum("total"), F.sum("values")).alias("current_temp_c"),
        avg("running").alias("running_temp_c"),
    )
    return hourly_df.withColumn("hour", slot_index("hour_timestamp", HOUR))


def fit_daily_cycles(hourly_df: DataFrame) -> DataFrame:
    """Fit each site's daily cycle as the `sine` and `cosine` coefficients of a 24-hour harmonic.

    The fit uses hourly first differences, which cancel out each machine's own baseline.
    """

    def diff(value: Column) -> Column:
        return value - lag(value).over(machine_hour_window())

    hour = col("hour")
    diffs_df = hourly_df.select(
        "site",
        diff(hour).alias("elapsed"),
        diff(sin(_daily_phase(hour))).alias("s"),
        diff(cos(_daily_phase(hour))).alias("c"),
        diff(col("running_temp_c")).alias("y"),
    ).filter((col("elapsed") == 1) & (F.abs("y") < _MAX_AMBIENT_STEP))

    def ridge_dot(left: str, right: str) -> Column:
        return F.sum(col(left) * col(right)) + (_SHRINKAGE if left == right else 0.0)

    def solve_coefficient(term: str, other: str) -> Column:
        determinant = (
            ridge_dot(term, term) * ridge_dot(other, other)
            - ridge_dot(term, other) ** 2
        )
        numerator = ridge_dot(term, "y") * ridge_dot(other, other) - ridge_dot(
            other, "y"
        ) * ridge_dot(term, other)
        return numerator / determinant

    sine = solve_coefficient("s", "c")
    cosine = solve_coefficient("c", "s")
    return diffs_df.groupBy("site").agg(sine.alias("sine"), cosine.alias("cosine"))


def forecast_temperature(
    hourly_df: DataFrame, cycles_df: DataFrame, horizon_hours: int = 6
) -> DataFrame:
    """Add `forecast_temp_c` for `horizon_hours` ahead, using only data up to each row's hour."""

    def seasonal_component(hour: Column) -> Column:
        harmonic = col("sine") * sin(_daily_phase(hour)) + col("cosine") * cos(
            _daily_phase(hour)
        )
        return coalesce(harmonic, lit(0.0))

    current_seasonal = seasonal_component(col("hour"))
    future_seasonal = seasonal_component(col("hour") + horizon_hours)
    baseline = coalesce(
        usual(col("running_temp_c") - current_seasonal),
        col("current_temp_c") - current_seasonal,
    )
    return hourly_df.join(broadcast_if_small(cycles_df), "site", "left").select(
        *hourly_df.columns, (baseline + future_seasonal).alias("forecast_temp_c")
    )


def backtest_temperature_forecast(
    stg: DataFrame, horizon_hours: int = 6, holdout_hours: int = 24
) -> DataFrame:
    """Fit on all but the last `holdout_hours`, and return forecasts and actuals for the holdout set."""
    hourly_df = checkpoint(aggregate_hourly_temperatures(stg))
    is_holdout = col("hour") >= get_holdout_start(hourly_df, holdout_hours)
    cycles_df = fit_daily_cycles(hourly_df.filter(~is_holdout))
    horizon_window = machine_hour_window().rangeBetween(horizon_hours, horizon_hours)
    forecasts_df = forecast_temperature(hourly_df, cycles_df, horizon_hours).withColumn(
        "actual_temp_c", F.max("current_temp_c").over(horizon_window)
    )
    return filter_not_null(
        forecasts_df.filter(is_holdout), "current_temp_c", "actual_temp_c"
    ).select(
        "machine_id",
        "hour_timestamp",
        "current_temp_c",
        "actual_temp_c",
        "forecast_temp_c",
    )


def _daily_phase(hour: Column) -> Column:
    return hour % 24 * (2 * math.pi / 24)
