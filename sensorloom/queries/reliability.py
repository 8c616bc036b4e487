"""Reliability queries covering machine faults, error codes, calibration and energy use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorloom.analysis import reliability
from sensorloom.plans.models import Models
from sensorloom.queries.models import ANOMALIES_SQL, TIMED_READINGS_SQL

_READING_DURATION_HOURS_SQL = """
least(0.25, coalesce(date_diff('microsecond', reading_timestamp,
                               lead(reading_timestamp) OVER in_order), 0) / 3.6e9)
"""

_TIME_ORDER_WINDOW_SQL = (
    "WINDOW in_order AS (PARTITION BY machine_id ORDER BY reading_timestamp)"
)

FAULT_RELIABILITY_SQL = f"""
WITH instants AS (
    SELECT machine_id, reading_timestamp, bool_or((status = 'error') IS TRUE) AS down
    FROM ({TIMED_READINGS_SQL}) GROUP BY ALL),
held AS (
    SELECT *, {_READING_DURATION_HOURS_SQL} AS duration,
           down AND (lag(down) OVER in_order) IS NOT TRUE AS begins
    FROM instants {_TIME_ORDER_WINDOW_SQL})
SELECT machine_id, count(*) FILTER (begins) AS fault_count,
       sum(if(down, 0, duration)) AS up_hours, sum(if(down, duration, 0)) AS down_hours,
       up_hours / nullif(fault_count, 0) AS mtbf_hours,
       down_hours / nullif(fault_count, 0) AS mttr_hours
FROM held
GROUP BY machine_id
"""


def fault_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean time between failures (MTBF) and mean time to repair (MTTR) per machine."""
    return reliability.fault_reliability(Models(spark, data_dir).stg_telemetry)


ENERGY_PER_SAMPLE_SQL = f"""
WITH instants AS (
    SELECT machine_id, reading_timestamp, greatest(0, max(power_draw_kw)) AS kw,
           greatest(0, max(throughput_samples_hr)) AS rate
    FROM ({TIMED_READINGS_SQL})
    WHERE power_draw_kw IS NOT NULL AND throughput_samples_hr IS NOT NULL
    GROUP BY ALL)
SELECT machine_id, reading_timestamp::DATE AS reading_date, sum(kw * duration) AS energy_kwh,
       sum(rate * duration) AS samples, energy_kwh / nullif(samples, 0) AS kwh_per_sample
FROM (SELECT *, {_READING_DURATION_HOURS_SQL} AS duration FROM instants {_TIME_ORDER_WINDOW_SQL})
GROUP BY machine_id, reading_date
"""


def energy_per_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each machine's daily energy use, samples processed and energy per sample."""
    return reliability.energy_per_sample(Models(spark, data_dir).stg_telemetry)


ALERT_EPISODES_SQL = f"""
WITH alerts AS (
    SELECT *, reading_timestamp - lag(reading_timestamp) OVER in_order AS pause
    FROM ({ANOMALIES_SQL})
    WHERE machine_id IS NOT NULL AND reading_timestamp IS NOT NULL {_TIME_ORDER_WINDOW_SQL})
SELECT machine_id, min(reading_timestamp) AS episode_start, max(reading_timestamp) AS episode_end,
       count(*) AS alert_count, max(anomaly_severity) AS max_severity,
       if(max_severity > 1, 'critical', 'warning') AS alert_level,
       count(DISTINCT error_code) AS error_code_count
FROM (SELECT *, count(*) FILTER (pause > INTERVAL 10 MINUTE) OVER in_order AS episode
      FROM alerts {_TIME_ORDER_WINDOW_SQL})
GROUP BY machine_id, episode
"""


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each machine's alerts into episodes."""
    return reliability.group_alert_episodes(
        Models(spark, data_dir).int_anomaly_detection
    )


ERROR_CODE_PARETO_SQL = """
SELECT *, row_number() OVER worst_first AS code_rank,
       100 * sum(error_readings) OVER worst_first / sum(error_readings) OVER (PARTITION BY model)
           AS cumulative_pct
FROM (SELECT model, error_code, description AS error_description, count(*) AS error_readings,
             count(DISTINCT machine_id) AS machine_count
      FROM raw_telemetry LEFT JOIN raw_error_codes ON code = error_code
      WHERE status = 'error' GROUP BY ALL)
WINDOW worst_first AS (PARTITION BY model ORDER BY error_readings DESC, error_code)
"""


def error_code_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank error codes by error reading count within each machine model."""
    inputs = Models(spark, data_dir)
    return reliability.error_code_pareto(
        inputs.stg_telemetry, inputs.raw("raw_error_codes")
    )


CALIBRATION_COMPLIANCE_SQL = f"""
SELECT machine_id, count(*) FILTER (done) AS slots_done, count(*) FILTER (NOT done) AS slots_missed,
       100 * slots_done / count(*) AS compliance_pct, max(hour_timestamp) FILTER (done) AS last_done
FROM (SELECT machine_id, hour_timestamp, bool_or(status = 'calibrating') AS done
      FROM ({TIMED_READINGS_SQL})
      WHERE hour(hour_timestamp) IN (0, 6, 12, 18) AND minute(reading_timestamp) <= 10
      AND status IN ('calibrating', 'running')
      GROUP BY ALL)
GROUP BY machine_id
"""


def calibration_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scheduled calibrations each machine completed and those it missed while running."""
    return reliability.compute_calibration_compliance(
        Models(spark, data_dir).stg_telemetry
    )
