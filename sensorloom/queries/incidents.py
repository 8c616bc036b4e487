"""Queries that correlate readings and alerts with the incident log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorloom.analysis import incidents, survival
from sensorloom.operators import intervals
from sensorloom.operators.staging import stg_telemetry
from sensorloom.plans.models import Models
from sensorloom.queries.models import (
    ANOMALIES_SQL,
    STG_TELEMETRY_SQL,
    TIMED_READINGS_SQL,
)
from sensorloom.queries.steps import ROLLING_BASELINE_SQL, rolling_baseline
from sensorloom.sources.tables import read_table

INCIDENT_SPANS_SQL = """
SELECT incident_id, machine_id AS affected, type AS incident_type, start_time,
       start_time + to_hours(duration_hours) AS end_time
FROM raw_incidents
"""

_COVERS_SQL = """
affected = machine_id AND start_time <= reading_timestamp AND reading_timestamp < end_time
"""

TAGGED_READINGS_SQL = f"""
SELECT machine_id, reading_timestamp, status, incident_id, incident_type
FROM ({STG_TELEMETRY_SQL}) LEFT JOIN ({INCIDENT_SPANS_SQL}) ON {_COVERS_SQL}
"""


def tag_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each reading to every incident active on its machine at the reading's timestamp."""
    readings, incident_log = _load_readings_and_incidents(spark, data_dir)
    statuses = readings.select("machine_id", "reading_timestamp", "status")
    return intervals.tag_intervals(statuses, incident_log)


_IN_OUTAGE_SQL = f"""
EXISTS (FROM ({INCIDENT_SPANS_SQL}) WHERE incident_type = 'connectivity_loss' AND {_COVERS_SQL})
"""

READINGS_OUTSIDE_OUTAGES_SQL = (
    f"SELECT * FROM ({STG_TELEMETRY_SQL}) WHERE NOT {_IN_OUTAGE_SQL}"
)


def exclude_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out readings taken during a logged outage of their machine."""
    return intervals.exclude_intervals(*_load_readings_and_incidents(spark, data_dir))


OUTAGE_COUNTS_SQL = f"""
SELECT machine_id, count(*) AS total_readings, count(*) FILTER (NOT lost) AS kept_readings,
       count(*) FILTER (lost) AS lost_readings
FROM (SELECT machine_id, {_IN_OUTAGE_SQL} AS lost FROM ({STG_TELEMETRY_SQL}))
GROUP BY ALL
"""


def outage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings retained and dropped per machine when outages are excluded."""
    return intervals.outage_counts(*_load_readings_and_incidents(spark, data_dir))


INCIDENT_DOWNTIME_SQL = f"""
WITH spans AS (
    {INCIDENT_SPANS_SQL} WHERE type IN ('fault', 'maintenance') AND duration_hours > 0),
openings AS (
    SELECT DISTINCT affected AS machine_id, start_time AS down_start
    FROM spans AS own
    WHERE NOT EXISTS (FROM spans WHERE affected = own.affected
                      AND start_time < own.start_time AND end_time >= own.start_time))
SELECT machine_id, down_start, max(end_time) AS down_end,
       epoch(max(end_time) - down_start) / 3600 AS down_hours, count(*) AS incident_count
FROM spans ASOF JOIN openings ON affected = machine_id AND start_time >= down_start
GROUP BY machine_id, down_start
"""


def incident_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping or adjacent fault and maintenance incidents into downtime periods."""
    return incidents.compute_incident_downtime(
        read_table(spark, data_dir, "raw_incidents")
    )


SURVIVAL_CURVES_SQL = f"""
WITH machines AS (
    SELECT machine_id, max(reading_timestamp) AS last_seen,
           first(model ORDER BY reading_timestamp DESC, model DESC) FILTER (model IS NOT NULL) AS model
    FROM ({TIMED_READINGS_SQL.replace("raw_telemetry", "archive_telemetry")})
    GROUP BY machine_id),
periods AS (
    SELECT *, lead(down_start) OVER (PARTITION BY machine_id ORDER BY down_start) AS next_start
    FROM ({INCIDENT_DOWNTIME_SQL.replace("raw_incidents", "archive_incidents")})),
runs AS (
    SELECT model, ceil(epoch(coalesce(next_start, last_seen) - down_end) / 86400)::BIGINT AS run_days,
           EXISTS (FROM archive_incidents WHERE machine_id = periods.machine_id AND type = 'fault'
                   AND duration_hours > 0 AND start_time = next_start) AS failed
    FROM periods JOIN machines USING (machine_id)),
lengths AS (
    SELECT model, run_days,
           (sum(count(*)) OVER (PARTITION BY model ORDER BY run_days DESC))::BIGINT AS at_risk,
           count(*) FILTER (failed) AS failures, count(*) FILTER (NOT failed) AS censored
    FROM runs WHERE model IS NOT NULL AND run_days > 0
    GROUP BY model, run_days)
SELECT *, product(1 - failures / at_risk) OVER (PARTITION BY model ORDER BY run_days) AS survival
FROM lengths
"""


def fault_survival_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Kaplan-Meier survival curves of days to fault per machine model, from the archive."""
    readings = stg_telemetry(read_table(spark, data_dir, "archive_telemetry"))
    incident_log = read_table(spark, data_dir, "archive_incidents")
    return survival.estimate_survival_curves(
        survival.build_service_runs(readings, incident_log)
    )


FAULT_PRECURSORS_SQL = f"""
SELECT incident_id, affected AS machine_id, max(reading_timestamp) AS last_reading_time,
       first(vibration_mm_s ORDER BY reading_timestamp DESC, vibration_mm_s DESC NULLS LAST)
           AS last_vibration,
       count(*) FILTER (status = 'warning' AND ago <= INTERVAL 1 HOUR) AS warnings_last_hour,
       avg(vibration_mm_s) FILTER (ago <= INTERVAL 1 HOUR) AS vibration_last_hour,
       avg(vibration_mm_s) FILTER (ago > INTERVAL 6 HOUR AND ago <= INTERVAL 12 HOUR)
           AS vibration_earlier
FROM (SELECT *, start_time - reading_timestamp AS ago
      FROM ({INCIDENT_SPANS_SQL} WHERE type = 'fault')
      LEFT JOIN ({STG_TELEMETRY_SQL}) ON affected = machine_id AND reading_timestamp < start_time)
GROUP BY incident_id, affected
"""


def fault_precursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the affected machine's vibration and warnings before each logged fault."""
    return incidents.compute_fault_precursors(
        *_load_readings_and_incidents(spark, data_dir)
    )


MAINTENANCE_EFFECT_SQL = f"""
SELECT incident_id, affected AS machine_id, start_time,
       date_diff('hour', start_time, end_time) AS duration_hours,
       avg(vibration_mm_s) FILTER (earlier AND status = 'running') AS vibration_before,
       avg(vibration_mm_s) FILTER (later AND status = 'running') AS vibration_after,
       avg(temperature_c) FILTER (earlier AND status = 'running') AS temp_before,
       avg(temperature_c) FILTER (later AND status = 'running') AS temp_after,
       avg(if(status = 'error', 100, 0)) FILTER (earlier) AS error_pct_before,
       avg(if(status = 'error', 100, 0)) FILTER (later) AS error_pct_after
FROM (SELECT *, reading_timestamp < start_time AS earlier, reading_timestamp >= end_time AS later
      FROM ({INCIDENT_SPANS_SQL} WHERE type = 'maintenance') LEFT JOIN ({STG_TELEMETRY_SQL})
          ON affected = machine_id AND start_time <= end_time
          AND reading_timestamp >= start_time - INTERVAL 6 HOUR
          AND reading_timestamp < end_time + INTERVAL 6 HOUR)
GROUP BY incident_id, affected, start_time, end_time
"""


def maintenance_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare vibration, temperature and error rate before and after each maintenance incident."""
    return incidents.measure_maintenance_effect(
        *_load_readings_and_incidents(spark, data_dir)
    )


UNLOGGED_FAULTS_SQL = f"""
WITH errors AS (
    SELECT *, reading_timestamp - lag(reading_timestamp) OVER in_order AS pause
    FROM ({TIMED_READINGS_SQL}) WHERE status = 'error'
    WINDOW in_order AS (PARTITION BY machine_id ORDER BY reading_timestamp)),
sessions AS (
    SELECT machine_id, min(reading_timestamp) AS first_error, max(reading_timestamp) AS last_error,
           count(*) AS error_readings
    FROM (SELECT *, count(*) FILTER (pause > INTERVAL 10 MINUTE)
                    OVER (PARTITION BY machine_id ORDER BY reading_timestamp) AS session_no
          FROM errors)
    GROUP BY machine_id, session_no)
SELECT * FROM sessions
WHERE NOT EXISTS (FROM ({INCIDENT_SPANS_SQL} WHERE type = 'fault' AND duration_hours >= 0)
                  WHERE affected = machine_id AND start_time < last_error + INTERVAL 10 MINUTE
                  AND end_time > first_error - INTERVAL 10 MINUTE)
"""


def unlogged_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions of error readings with no matching fault in the incident log."""
    return incidents.find_unlogged_faults(
        *_load_readings_and_incidents(spark, data_dir)
    )


DETECTION_RECALL_SQL = f"""
SELECT incident_type, count(*) AS incident_count, count(delay) AS detected_count,
       count(delay) / count(*) AS recall, avg(delay) AS mean_delay_minutes
FROM (SELECT incident_type, epoch(min(reading_timestamp - start_time)) / 60 AS delay
      FROM ({INCIDENT_SPANS_SQL}) LEFT JOIN ({ANOMALIES_SQL}) ON {_COVERS_SQL}
      GROUP BY incident_id, incident_type)
GROUP BY ALL
"""


def incident_detection_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the anomaly detector's recall and mean detection delay per incident type."""
    inputs = Models(spark, data_dir)
    alerts = inputs.int_anomaly_detection
    incident_log = inputs.raw("raw_incidents")
    return incidents.compute_incident_detection_recall(alerts, incident_log)


THRESHOLD_SWEEP_SQL = f"""
WITH settings AS (
    SELECT temp_delta, unnest([1.5, 2, 3]::DOUBLE[]) AS vibration_ratio
    FROM (SELECT unnest([5, 7.5, 10, 15]::DOUBLE[]) AS temp_delta)),
readings AS (
    SELECT *, EXISTS (FROM ({INCIDENT_SPANS_SQL})
                      WHERE incident_type IN ('fault', 'overheat') AND {_COVERS_SQL}) AS inside
    FROM ({ROLLING_BASELINE_SQL}))
SELECT temp_delta, vibration_ratio, count(inside) AS alert_count,
       count(DISTINCT machine_id) AS machine_count, count(*) FILTER (inside) AS alerts_in_incident
FROM settings LEFT JOIN readings
    ON temperature_c - rolling_avg_temp - temp_delta > 1e-9
    OR vibration_mm_s - vibration_ratio * rolling_avg_vibration > 1e-9
GROUP BY ALL
"""


def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest 12 combinations of anomaly detection thresholds against the incident log."""
    incident_log = read_table(spark, data_dir, "raw_incidents")
    return incidents.sweep_alert_thresholds(
        rolling_baseline(spark, data_dir), incident_log
    )


def _load_readings_and_incidents(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    inputs = Models(spark, data_dir)
    return inputs.stg_telemetry, inputs.raw("raw_incidents")
