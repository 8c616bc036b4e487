"""Sensor diagnostics: stuck sensors, missing temperatures, slow overheating and peer outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorloom.analysis import sensors
from sensorloom.plans.models import Models
from sensorloom.queries.models import (
    MACHINE_HOURS_SQL,
    STG_TELEMETRY_SQL,
    TIMED_READINGS_SQL,
)

_DISTINCT_TIMESTAMPS_SQL = f"""
SELECT machine_id, reading_timestamp, max(temperature_c) AS temperature_c
FROM ({TIMED_READINGS_SQL})
GROUP BY ALL
"""

STUCK_SENSOR_RUNS_SQL = f"""
SELECT machine_id, min(reading_timestamp) AS run_start, max(reading_timestamp) AS run_end,
       temperature_c, count(*) AS instant_count, if(temperature_c IS NULL, 'dead', 'stuck') AS kind
FROM (SELECT *,
             row_number() OVER (PARTITION BY machine_id ORDER BY reading_timestamp)
             - row_number() OVER (PARTITION BY machine_id, temperature_c ORDER BY reading_timestamp)
             AS run
      FROM ({_DISTINCT_TIMESTAMPS_SQL}))
GROUP BY machine_id, temperature_c, run
HAVING instant_count >= 10
"""


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive readings whose temperature is constant (stuck) or null (dead)."""
    return sensors.stuck_sensor_runs(Models(spark, data_dir).stg_telemetry)


INTERPOLATED_GLITCHES_SQL = f"""
WITH instants AS ({_DISTINCT_TIMESTAMPS_SQL}),
good AS (
    SELECT machine_id AS probe, reading_timestamp AS taken, temperature_c AS degrees
    FROM instants WHERE temperature_c IS NOT NULL)
SELECT machine_id, reading_timestamp, earlier.taken AS previous_good, later.taken AS next_good,
       CASE WHEN next_good - previous_good <= INTERVAL 30 MINUTE
            THEN earlier.degrees + (later.degrees - earlier.degrees)
                 * date_diff('microsecond', previous_good, reading_timestamp)
                 / date_diff('microsecond', previous_good, next_good) END AS estimated_temp_c
FROM (FROM instants WHERE temperature_c IS NULL)
ASOF LEFT JOIN good AS earlier ON earlier.probe = machine_id AND earlier.taken < reading_timestamp
ASOF LEFT JOIN good AS later ON later.probe = machine_id AND later.taken > reading_timestamp
"""


def interpolate_glitches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearly interpolate temperatures that are missing due to sensor glitches."""
    return sensors.interpolate_glitches(Models(spark, data_dir).stg_telemetry)


SLOW_OVERHEAT_SQL = f"""
WITH points AS (FROM ({MACHINE_HOURS_SQL}) WHERE avg_temp_c IS NOT NULL)
SELECT machine_id, own.hour_timestamp, own.avg_temp_c,
       regr_slope(past.avg_temp_c, date_diff('hour', own.hour_timestamp, past.hour_timestamp))
           AS slope_c_per_hour,
       count(*) AS point_count
FROM points AS own JOIN points AS past USING (machine_id)
WHERE date_diff('hour', past.hour_timestamp, own.hour_timestamp) BETWEEN 0 AND 5
GROUP BY ALL
HAVING point_count >= 4 AND slope_c_per_hour - 1.5 > 1e-9
"""


def slow_overheat_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find machine-hours with a sustained upward temperature trend."""
    return sensors.detect_slow_overheating(Models(spark, data_dir).stg_telemetry)


PEER_DEVIATION_SQL = f"""
WITH centred AS (
    SELECT machine_id, model, avg(temperature_c) AS avg_temp_c,
           median(avg_temp_c) OVER (PARTITION BY model) AS peer_median
    FROM ({STG_TELEMETRY_SQL})
    WHERE status = 'running' AND machine_id IS NOT NULL AND model IS NOT NULL
    AND temperature_c IS NOT NULL
    GROUP BY machine_id, model)
SELECT *, median(abs(avg_temp_c - peer_median)) OVER (PARTITION BY model) AS peer_mad,
       (avg_temp_c - peer_median) / (1.4826 * nullif(peer_mad, 0)) AS robust_z,
       (abs(robust_z) > 3.5) IS TRUE AS is_outlier
FROM centred
"""


def peer_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a robust z-score of each machine's mean temperature against machines of the same model."""
    return sensors.score_peer_deviation(Models(spark, data_dir).stg_telemetry)
