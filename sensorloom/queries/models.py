"""Queries for the seven staging, intermediate and mart models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorloom.operators import anomalies, hourly
from sensorloom.plans import models
from sensorloom.plans.models import Models, write_mart
from sensorloom.sources.scratch import make_scratch_folder

STG_TELEMETRY_SQL = """
SELECT machine_id, site, model, "timestamp"::TIMESTAMP AS reading_timestamp,
       nullif(temperature_c, -9999) AS temperature_c, vibration_mm_s, power_draw_kw,
       throughput_samples_hr, status, error_code, _ingested_at
FROM raw_telemetry
"""

READINGS_BY_HOUR_SQL = f"""
SELECT *, time_bucket(INTERVAL 1 HOUR, reading_timestamp) AS hour_timestamp
FROM ({STG_TELEMETRY_SQL})
"""

TIMED_READINGS_SQL = f"""
{READINGS_BY_HOUR_SQL} WHERE machine_id IS NOT NULL AND reading_timestamp IS NOT NULL
"""


def stg_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings with timestamps parsed and sentinel temperatures replaced with null."""
    return Models(spark, data_dir).stg_telemetry


STG_MACHINES_SQL = """
SELECT * REPLACE (install_date::DATE AS install_date, last_maintenance::DATE AS last_maintenance)
FROM raw_machines
"""


def stg_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the machine registry with its date columns cast to dates."""
    return Models(spark, data_dir).stg_machines


HOURLY_MEASURES_SQL = """
avg(temperature_c) AS avg_temp_c, min(temperature_c) AS min_temp_c,
max(temperature_c) AS max_temp_c, avg(vibration_mm_s) AS avg_vibration,
max(vibration_mm_s) AS max_vibration, avg(power_draw_kw) AS avg_power_kw,
max(power_draw_kw) AS max_power_kw, avg(throughput_samples_hr) AS avg_throughput,
100 * count(*) FILTER (status = 'running') / count(*) AS running_pct,
count(*) FILTER (status = 'error') AS error_count,
count(*) - count(temperature_c) AS sensor_glitch_count, count(*) AS reading_count
"""

HOURLY_METRICS_SQL = f"""
SELECT machine_id, site, model, hour_timestamp, {HOURLY_MEASURES_SQL}
FROM ({READINGS_BY_HOUR_SQL})
GROUP BY ALL
"""

MACHINE_HOURS_SQL = f"""
SELECT machine_id, hour_timestamp, {HOURLY_MEASURES_SQL} FROM ({TIMED_READINGS_SQL}) GROUP BY ALL
"""


def int_hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sensor statistics, availability, and error and glitch counts by machine and hour."""
    return Models(spark, data_dir).int_hourly_metrics


BASELINES_SQL = f"""
SELECT *, avg(temperature_c) OVER recent AS rolling_avg_temp,
       avg(vibration_mm_s) OVER recent AS rolling_avg_vibration
FROM ({STG_TELEMETRY_SQL})
WHERE temperature_c IS NOT NULL
WINDOW recent AS (
    PARTITION BY machine_id
    ORDER BY reading_timestamp, site, model, temperature_c, vibration_mm_s, power_draw_kw,
             throughput_samples_hr, status, error_code, _ingested_at
    ROWS 60 PRECEDING)
"""

FLAGS_SQL = """
temperature_c - rolling_avg_temp - 10 > 1e-9 AS is_temp_anomaly,
(vibration_mm_s - 2 * rolling_avg_vibration > 1e-9) IS TRUE AS is_vibration_anomaly,
(status = 'error') IS TRUE AS is_error_state,
is_temp_anomaly::INT + is_vibration_anomaly::INT + is_error_state::INT AS anomaly_severity
"""

SCORED_READINGS_SQL = f"SELECT *, {FLAGS_SQL} FROM ({BASELINES_SQL})"

ANOMALIES_SQL = f"SELECT * FROM ({SCORED_READINGS_SQL}) WHERE anomaly_severity >= 1"


def int_anomaly_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that spike above their machine's rolling baseline or have an error status."""
    return Models(spark, data_dir).int_anomaly_detection


ANOMALY_EVENTS_SQL = f"""
SELECT machine_id, site, reading_timestamp, temperature_c, vibration_mm_s, status, error_code,
       (SELECT description FROM raw_error_codes WHERE code = error_code) AS error_description,
       COLUMNS('^is_'), anomaly_severity,
       if(anomaly_severity > 1, 'critical', 'warning') AS alert_level
FROM ({ANOMALIES_SQL})
"""


def mart_anomaly_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the anomaly events mart and read it back, sorted newest first."""
    mart = Models(spark, data_dir).mart_anomaly_events
    return anomalies.sort_newest_first(
        write_mart(mart, "mart_anomaly_events", _warehouse_path(spark))
    )


HOURLY_DASHBOARD_SQL = f"""
SELECT hours.* EXCLUDE (max_power_kw), install_date, last_maintenance
FROM ({HOURLY_METRICS_SQL}) AS hours LEFT JOIN ({STG_MACHINES_SQL}) USING (machine_id)
"""


def mart_hourly_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly metrics joined with registry dates and read them back, sorted by machine and hour."""
    inputs = Models(spark, data_dir)
    mart = hourly.mart_hourly_dashboard(inputs.int_hourly_metrics, inputs.stg_machines)
    materialized_mart = write_mart(
        mart, "mart_hourly_dashboard", _warehouse_path(spark)
    )
    return hourly.order_by_machine_hour(materialized_mart)


HEALTH_GRADE_SQL = """
if(error_count > 0 OR avg_temp_c - 85 > 1e-9, 'critical',
   if(greatest(avg_temp_c - 75, avg_vibration - 5, 80 - running_pct) > 1e-9, 'warning', 'healthy'))
"""

CURRENT_METRICS_SQL = f"""
SELECT * FROM ({HOURLY_METRICS_SQL})
WHERE machine_id IS NOT NULL
QUALIFY hour_timestamp = max(hour_timestamp) OVER (PARTITION BY machine_id)
"""

TRAILING_HOURS_SQL = f"""
SELECT * FROM ({HOURLY_METRICS_SQL})
QUALIFY date_diff('hour', hour_timestamp, max(hour_timestamp) OVER ()) <= 24
"""

TRAILING_SUMMARY_SQL = f"""
SELECT machine_id, avg(avg_temp_c) AS avg_temp_24h, max(max_temp_c) AS max_temp_24h,
       avg(avg_vibration) AS avg_vibration_24h, avg(avg_power_kw) AS avg_power_24h,
       avg(running_pct) AS avg_availability_24h, sum(error_count)::BIGINT AS total_errors_24h,
       sum(sensor_glitch_count)::BIGINT AS total_glitches_24h
FROM ({TRAILING_HOURS_SQL})
GROUP BY ALL
"""

EQUIPMENT_HEALTH_SQL = f"""
SELECT machine_id, latest.site, latest.model, install_date, last_maintenance,
       avg_temp_c AS current_temp, avg_vibration AS current_vibration,
       avg_power_kw AS current_power, avg_throughput AS current_throughput,
       running_pct AS current_availability, error_count AS current_errors,
       hour_timestamp AS last_reading_time, COLUMNS('_24h$'), {HEALTH_GRADE_SQL} AS health_status
FROM ({CURRENT_METRICS_SQL}) AS latest
LEFT JOIN ({TRAILING_SUMMARY_SQL}) USING (machine_id)
LEFT JOIN ({STG_MACHINES_SQL}) USING (machine_id)
"""


def mart_equipment_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back each machine's latest hourly metrics, 24-hour summary and health status."""
    mart = Models(spark, data_dir).mart_equipment_health
    return write_mart(mart, "mart_equipment_health", _warehouse_path(spark))


MODEL_INVENTORY_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS model_name, '{materialization}' AS "materialized", count(*) AS row_count,
           count(DISTINCT machine_id) AS machine_count
    FROM ({sql})
    """
    for name, materialization, sql in [
        ("stg_telemetry", "view", STG_TELEMETRY_SQL),
        ("stg_machines", "view", STG_MACHINES_SQL),
        ("int_hourly_metrics", "view", HOURLY_METRICS_SQL),
        ("int_anomaly_detection", "view", ANOMALIES_SQL),
        ("mart_anomaly_events", "table", ANOMALY_EVENTS_SQL),
        ("mart_hourly_dashboard", "table", HOURLY_DASHBOARD_SQL),
        ("mart_equipment_health", "table", EQUIPMENT_HEALTH_SQL),
    ]
)


def build_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register all seven models in the catalog and return the resulting model inventory.

    This points the mart tables in the current database at temporary storage. Use the `build`
    command to create persistent marts.
    """
    models.build_models(Models(spark, data_dir), _warehouse_path(spark))
    return models.model_inventory(spark)


def _warehouse_path(spark: SparkSession) -> str:
    return make_scratch_folder(spark, "warehouse")
