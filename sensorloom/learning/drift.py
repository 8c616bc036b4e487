"""Drift and change point detection on each machine's hourly time series.

Both algorithms are sequential, so each runs on an array of one machine's hourly means. The array
size is bounded by the number of hours covered, regardless of how many readings the machine sends.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    avg,
    col,
    collect_list,
    get,
    greatest,
    inline,
    lit,
    median,
    pandas_udf,
    sort_array,
    struct,
    transform,
    when,
)

from sensorloom.functions.columns import has_status
from sensorloom.functions.numeric import TOLERANCE, exceeds
from sensorloom.operators.hourly import aggregate_by_hour, hourly_temperatures
from sensorloom.operators.staging import filter_timed_readings, filter_not_null

_ALARM_SCHEMA = (
    "struct<hour_timestamp: timestamp_ntz, avg_vibration: double, score: double>"
)
_CUSUM_STATE_SCHEMA = f"struct<score: double, alarms: array<{_ALARM_SCHEMA}>>"


def detect_vibration_drift(
    stg: DataFrame, allowance: float = 1.1, threshold: float = 0.5
) -> DataFrame:
    """Flag hours where cumulative vibration above `allowance` times the median exceeds `threshold`.

    Uses Page's one-sided CUSUM on each machine's hourly running vibration, relative to its median.
    The score resets after each alarm.
    """
    running_df = filter_not_null(filter_timed_readings(stg), "vibration_mm_s").filter(
        has_status("running")
    )
    series_df = (
        aggregate_by_hour(
            running_df, ["machine_id"], avg_vibration=avg("vibration_mm_s")
        )
        .groupBy("machine_id")
        .agg(
            _collect_hourly_series("avg_vibration"),
            median("avg_vibration").alias("baseline_vibration"),
        )
        .filter(col("baseline_vibration") > 0)
    )

    def update_cusum(state: Column, point: Column) -> Column:
        ratio = point.avg_vibration / col("baseline_vibration")
        score = greatest(state.score + ratio - allowance, lit(0.0))
        alarm_state = struct(
            lit(0.0), array_append(state.alarms, point.withField("score", score))
        )
        normal_state = struct(score, state.alarms)
        return when(
            exceeds(score, threshold), alarm_state.cast(_CUSUM_STATE_SCHEMA)
        ).otherwise(normal_state.cast(_CUSUM_STATE_SCHEMA))

    final_state = aggregate(
        "points", struct(lit(0.0), array()).cast(_CUSUM_STATE_SCHEMA), update_cusum
    )
    return series_df.select(
        "machine_id", "baseline_vibration", inline(final_state.alarms)
    ).select(
        "machine_id", "hour_timestamp", "avg_vibration", "baseline_vibration", "score"
    )


def detect_temperature_change_points(
    stg: DataFrame, min_gain: float = 100.0, min_points: int = 3
) -> DataFrame:
    """Split each machine's hourly temperatures into segments with a constant mean.

    Uses binary segmentation: a segment is split at the point that most reduces its squared error,
    as long as the reduction exceeds `min_gain` and both sides have at least `min_points`.
    """

    def find_best_split(values: np.ndarray) -> int | None:
        left_sizes = np.arange(min_points, len(values) - min_points + 1)
        residual_sums = np.cumsum(values - values.mean())[left_sizes - 1]
        gains = (
            residual_sums**2 * len(values) / (left_sizes * (len(values) - left_sizes))
        )
        if not gains.max(initial=0.0) - min_gain > TOLERANCE:
            return None
        return int(left_sizes[np.argmax(gains >= gains.max() - TOLERANCE)])

    def segment_series(values: np.ndarray) -> list[dict]:
        segments, pending = [], [(0, len(values))]
        while pending:
            start, stop = pending.pop()
            if split := find_best_split(values[start:stop]):
                pending += [(start, start + split), (start + split, stop)]
            else:
                segments.append(
                    {"start": start, "stop": stop, "level": values[start:stop].mean()}
                )
        return segments

    @pandas_udf("array<struct<start: int, stop: int, level: double>>")
    def segment_series_udf(hourly_means: pd.Series) -> pd.Series:
        return hourly_means.map(segment_series)

    def summarise_segment(segment: Column) -> Column:
        return struct(
            get("points", segment.start).hour_timestamp.alias("first_hour"),
            get("points", segment.stop - 1).hour_timestamp.alias("last_hour"),
            (segment.stop - segment.start).cast("long").alias("point_count"),
            segment.level.alias("level_temp_c"),
        )

    return (
        hourly_temperatures(stg)
        .groupBy("machine_id")
        .agg(_collect_hourly_series("avg_temp_c"))
        .withColumn("stretches", segment_series_udf("points.avg_temp_c"))
        .select("machine_id", inline(transform("stretches", summarise_segment)))
    )


def _collect_hourly_series(column_name: str) -> Column:
    return sort_array(collect_list(struct("hour_timestamp", column_name))).alias(
        "points"
    )
