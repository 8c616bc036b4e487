"""Detect temperature problems that the moving baseline and health classification both miss."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    lit,
    regr_slope,
    sequence,
    when,
)

from sensorloom.functions.clock import hours, interval_to_seconds, minutes
from sensorloom.functions.columns import has_status
from sensorloom.functions.numeric import exceeds
from sensorloom.operators.histories import split_distinct_timestamps
from sensorloom.operators.hourly import hourly_temperatures
from sensorloom.operators.ranking import with_group_median
from sensorloom.operators.runs import find_runs, find_nearest_non_null
from sensorloom.operators.staging import filter_not_null
from sensorloom.schemas import READING_TIMESTAMP
from sensorloom.sources.scratch import checkpoint

# Scales a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826


def stuck_sensor_runs(stg: DataFrame, min_run_length: int = 10) -> DataFrame:
    """Find runs of consecutive timestamps with a constant (`stuck`) or null (`dead`) temperature."""
    history = split_distinct_timestamps(
        stg, lookback=1, temperature_c=col("temperature_c")
    )
    return find_runs(history, ["temperature_c"], min_length=min_run_length).select(
        "machine_id",
        "run_start",
        "run_end",
        "temperature_c",
        col("run_length").alias("instant_count"),
        when(col("temperature_c").isNull(), "dead").otherwise("stuck").alias("kind"),
    )


def interpolate_glitches(stg: DataFrame, max_span_minutes: int = 30) -> DataFrame:
    """Linearly interpolate each missing temperature from the previous and next non-null values.

    The estimate is null if those values are more than `max_span_minutes` apart.
    """
    history = split_distinct_timestamps(
        stg, lookback=0, temperature_c=col("temperature_c")
    )
    before, after = col("before"), col("after")
    span = after["time"] - before["time"]
    fraction = interval_to_seconds(
        col(READING_TIMESTAMP) - before["time"]
    ) / interval_to_seconds(span)
    estimate = before["value"] + (after["value"] - before["value"]) * fraction
    return find_nearest_non_null(history, "temperature_c").select(
        "machine_id",
        READING_TIMESTAMP,
        before["time"].alias("previous_good"),
        after["time"].alias("next_good"),
        when(span <= minutes(max_span_minutes), estimate).alias("estimated_temp_c"),
    )


def detect_slow_overheating(
    stg: DataFrame, window_hours: int = 6, min_points: int = 4, min_slope: float = 1.5
) -> DataFrame:
    """Find machine-hours where the rolling slope of hourly mean temperature exceeds `min_slope`."""
    age = col("age")
    # Explode each point into the regression windows of its own hour and the following hours. Time
    # is relative to the window's last hour, which keeps inputs small and avoids precision loss.
    return (
        hourly_temperatures(stg)
        .withColumn("age", explode(sequence(lit(0), lit(window_hours - 1))))
        .groupBy(
            "machine_id", (col("hour_timestamp") + hours(age)).alias("hour_timestamp")
        )
        .agg(
            F.max(when(age == 0, col("avg_temp_c"))).alias("latest"),
            regr_slope("avg_temp_c", -age).alias("slope_c_per_hour"),
            count("*").alias("point_count"),
        )
        .filter(col("latest").isNotNull() & (col("point_count") >= min_points))
        .filter(exceeds(col("slope_c_per_hour"), min_slope))
        .withColumnRenamed("latest", "avg_temp_c")
    )


def score_peer_deviation(stg: DataFrame, max_z: float = 3.5) -> DataFrame:
    """Compute a robust z-score of each machine's mean running temperature within its model."""
    running_readings = filter_not_null(
        stg.filter(has_status("running")), "machine_id", "model", "temperature_c"
    )
    machine_means = checkpoint(
        running_readings.groupBy("machine_id", "model").agg(
            avg("temperature_c").alias("avg_temp_c")
        )
    )
    deviation = col("avg_temp_c") - col("peer_median")
    mad = col("peer_mad")
    with_median = with_group_median(machine_means, "model", "avg_temp_c", "peer_median")
    abs_deviations = with_median.withColumn("distance", F.abs(deviation))
    robust_z = when(exceeds(mad, 0.0), deviation / (mad * _MAD_TO_SIGMA))
    return with_group_median(abs_deviations, "model", "distance", "peer_mad").select(
        *machine_means.columns,
        "peer_median",
        "peer_mad",
        robust_z.alias("robust_z"),
        exceeds(F.abs(robust_z), max_z).alias("is_outlier"),
    )
