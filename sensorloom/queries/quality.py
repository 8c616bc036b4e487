"""Data quality checks and telemetry audits."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from sensorloom.analysis import audits
from sensorloom.config import HEALTH_GRADES, READING_STATUSES
from sensorloom.operators import health, quality
from sensorloom.plans.catalogue import profile_columns
from sensorloom.plans.models import MODELS, Models
from sensorloom.queries.models import (
    ANOMALIES_SQL,
    ANOMALY_EVENTS_SQL,
    EQUIPMENT_HEALTH_SQL,
    HOURLY_DASHBOARD_SQL,
    HOURLY_METRICS_SQL,
    READINGS_BY_HOUR_SQL,
    STG_MACHINES_SQL,
    STG_TELEMETRY_SQL,
    TIMED_READINGS_SQL,
)
from sensorloom.sources.scratch import checkpoint
from sensorloom.sources.suites import read_suite

STANDARD_SUITE = Path(__file__).resolve().with_name("standard_suite.yml")
STRICT_SUITE = Path(__file__).resolve().with_name("strict_suite.yml")

NULL_KEYS_SQL = f"""
SELECT 'machine_id' AS failed_column, * FROM ({STG_TELEMETRY_SQL}) WHERE machine_id IS NULL
UNION ALL
SELECT 'reading_timestamp', * FROM ({STG_TELEMETRY_SQL}) WHERE reading_timestamp IS NULL
"""


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged readings with a null machine ID or timestamp."""
    readings = Models(spark, data_dir).stg_telemetry
    return quality.check_not_null(readings, "machine_id", "reading_timestamp")


DUPLICATE_MACHINES_SQL = f"""
SELECT machine_id, count(*) AS n_records FROM ({EQUIPMENT_HEALTH_SQL})
GROUP BY ALL HAVING n_records > 1
"""


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate machine IDs in the equipment health mart."""
    return quality.check_unique(
        _build_health_statuses(Models(spark, data_dir)), "machine_id"
    )


INVALID_STATUSES_SQL = f"""
SELECT status, count(*) AS n_records FROM raw_telemetry
WHERE status NOT IN {READING_STATUSES}
GROUP BY ALL
"""


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reading statuses that are not accepted values, with their row counts."""
    readings = Models(spark, data_dir).stg_telemetry
    return quality.check_accepted_values(readings, "status", READING_STATUSES)


QUALITY_REPORT_SQL = f"""
WITH health AS ({EQUIPMENT_HEALTH_SQL}), staged AS ({STG_TELEMETRY_SQL})
SELECT *, failures = 0 AS passed FROM (
    SELECT 'stg_machine_id_not_null' AS check_name, count(*) - count(machine_id) AS failures
    FROM staged
    UNION ALL
    SELECT 'stg_reading_timestamp_not_null', count(*) - count(reading_timestamp) FROM staged
    UNION ALL SELECT 'stg_status_accepted', count(*) FROM ({INVALID_STATUSES_SQL})
    UNION ALL SELECT 'health_machine_id_unique', count(*) FROM ({DUPLICATE_MACHINES_SQL})
    UNION ALL SELECT 'health_machine_id_not_null', count(*) - count(machine_id) FROM health
    UNION ALL SELECT 'health_status_accepted', count(DISTINCT health_status) FROM health
    WHERE health_status NOT IN ('healthy', 'warning', 'critical'))
"""


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure count for each check in the default suite."""
    inputs = Models(spark, data_dir)
    return quality.quality_report(
        {
            "stg_telemetry": inputs.stg_telemetry,
            "mart_equipment_health": checkpoint(_build_health_statuses(inputs)),
        }
    )


LOOKUP_MISMATCHES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, readings.{column} AS missing_value,
           count(*) AS reading_count, min(reading_timestamp) AS first_seen,
           max(reading_timestamp) AS last_seen
    FROM ({STG_TELEMETRY_SQL}) AS readings ANTI JOIN {table} ON readings.{column} = {table}.{key}
    WHERE readings.{column} IS NOT NULL
    GROUP BY ALL
    """
    for column, table, key in [
        ("machine_id", "raw_machines", "machine_id"),
        ("site", "raw_sites", "site"),
        ("error_code", "raw_error_codes", "code"),
    ]
)


def lookup_mismatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find machine IDs, sites and error codes in readings that are missing from the lookup tables."""
    inputs = Models(spark, data_dir)
    lookups = map(inputs.raw, ["raw_machines", "raw_sites", "raw_error_codes"])
    return audits.audit_lookup_mismatches(inputs.stg_telemetry, *lookups)


STRICT_SUITE_OUTCOMES_SQL = f"""
WITH readings AS ({STG_TELEMETRY_SQL}), machines AS ({STG_MACHINES_SQL}),
alerts AS ({ANOMALY_EVENTS_SQL}), grades AS ({EQUIPMENT_HEALTH_SQL}),
nulls AS (
    UNPIVOT (
        SELECT 'stg_telemetry' AS model_name, count(*) - count(COLUMNS('^(machine_id|reading_timestamp)$'))
        FROM readings
        UNION ALL BY NAME SELECT 'stg_machines' AS model_name, count(*) - count(COLUMNS(*)) FROM machines
        UNION ALL BY NAME
        SELECT 'mart_anomaly_events' AS model_name, count(*) - count(COLUMNS(*)) FROM alerts
        UNION ALL BY NAME
        SELECT 'mart_equipment_health' AS model_name, count(*) - count(machine_id) AS machine_id FROM grades)
    ON COLUMNS(* EXCLUDE (model_name)) INTO NAME column_name VALUE n),
tallies (model_name, column_name, test_name, n, fails) AS (
    SELECT 'stg_telemetry', 'status', 'accepted_values', count(*), status NOT IN {READING_STATUSES}
    FROM readings GROUP BY ROLLUP (status)
    UNION ALL SELECT 'stg_machines', 'machine_id', 'unique', count(*), machine_id IS NOT NULL AND count(*) > 1
    FROM machines GROUP BY ROLLUP (machine_id)
    UNION ALL SELECT 'mart_anomaly_events', 'alert_level', 'accepted_values', count(*),
                     alert_level NOT IN ('warning', 'critical')
    FROM alerts GROUP BY ROLLUP (alert_level)
    UNION ALL SELECT 'mart_equipment_health', 'machine_id', 'unique', count(*),
                     machine_id IS NOT NULL AND count(*) > 1
    FROM grades GROUP BY ROLLUP (machine_id)
    UNION ALL SELECT 'mart_equipment_health', 'health_status', 'accepted_values', count(*),
                     health_status NOT IN {HEALTH_GRADES}
    FROM grades GROUP BY ROLLUP (health_status))
SELECT model_name, column_name, 'not_null' AS test_name, n AS failures, n AS failing_rows, n = 0 AS passed
FROM nulls
UNION ALL
SELECT model_name, column_name, test_name, count(*) FILTER (fails), sum(if(fails, n, 0))::BIGINT,
       count(*) FILTER (fails) = 0
FROM tallies GROUP BY ALL
"""


def run_check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the checks in `strict_suite.yml` and return the failure and failing row counts for each."""
    suite = read_suite(spark, STRICT_SUITE.as_uri())
    inputs = Models(spark, data_dir)
    relations = {
        name: getattr(inputs, name) for name in reversed(MODELS) if name in suite.models
    }
    return suite.run(relations).drop("check_name")


_AS_NUMBER = "if(typeof(COLUMNS(*)) SIMILAR TO 'DOUBLE|.*INT.*', COLUMNS(*)::VARCHAR, NULL)::DOUBLE"
_AS_TIME = "if(typeof(COLUMNS(*)) IN ('DATE', 'TIMESTAMP'), COLUMNS(*)::VARCHAR, NULL)::TIMESTAMP"

COLUMN_PROFILES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS model_name, column_name, unnest(figures)
    FROM (UNPIVOT (
        SELECT {{'row_count': count(*), 'null_count': count(*) - count(COLUMNS(*)),
                 'distinct_count': if(typeof(min(COLUMNS(*))) = 'DOUBLE', NULL, count(DISTINCT COLUMNS(*))),
                 'min_number': min({_AS_NUMBER}), 'max_number': max({_AS_NUMBER}),
                 'mean_number': avg({_AS_NUMBER}), 'min_time': min({_AS_TIME}), 'max_time': max({_AS_TIME})}}
        FROM ({sql}))
        ON COLUMNS(*) INTO NAME column_name VALUE figures)
    """
    for name, sql in {
        "stg_telemetry": STG_TELEMETRY_SQL,
        "stg_machines": STG_MACHINES_SQL,
        "int_hourly_metrics": HOURLY_METRICS_SQL,
        "int_anomaly_detection": ANOMALIES_SQL,
        "mart_anomaly_events": ANOMALY_EVENTS_SQL,
        "mart_hourly_dashboard": HOURLY_DASHBOARD_SQL,
        "mart_equipment_health": EQUIPMENT_HEALTH_SQL,
    }.items()
)


def profile_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the seven models and attach its metadata from `standard_suite.yml`.

    `COLUMN_PROFILES_SQL` computes the same statistics, but its distinct count is exact, not approximate.
    """
    inputs = Models(spark, data_dir)
    models = {name: getattr(inputs, name) for name in reversed(MODELS)}
    suite = read_suite(spark, STANDARD_SUITE.as_uri())
    return profile_columns(models | {"int_hourly_metrics": inputs.shared_rollup}, suite)


REGISTER_FINDINGS_SQL = f"""
WITH reported AS (
    SELECT machine_id, site AS reported_site, model AS reported_model,
           reading_timestamp AS last_seen
    FROM ({TIMED_READINGS_SQL})
    WHERE site IS NOT NULL AND model IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY machine_id ORDER BY last_seen DESC, site, model) = 1),
listed AS (
    SELECT DISTINCT machine_id, site, model, count(*) OVER (PARTITION BY machine_id) AS listings
    FROM raw_machines WHERE machine_id IS NOT NULL)
SELECT *, CASE WHEN NOT EXISTS (FROM raw_telemetry WHERE machine_id = listed.machine_id)
               THEN 'never_reported'
               WHEN last_seen IS NOT NULL AND model IS DISTINCT FROM reported_model THEN 'other_model'
               WHEN last_seen IS NOT NULL AND site IS DISTINCT FROM reported_site THEN 'other_site'
               WHEN listings > 1 THEN 'listed_twice' END AS finding
FROM listed LEFT JOIN reported USING (machine_id)
WHERE finding IS NOT NULL
"""


def register_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find machine registry entries that are stale, duplicated or have no telemetry."""
    inputs = Models(spark, data_dir)
    return audits.audit_machine_registry(inputs.stg_telemetry, inputs.stg_machines)


LATE_ARRIVALS_SQL = f"""
SELECT site, count(*) AS reading_count, count(*) FILTER (delay > 900) AS over_15_min,
       count(*) FILTER (delay > 7200) AS over_2_hours,
       count(*) FILTER (delay > 86400) AS over_1_day, max(delay) AS max_lag_seconds,
       count(DISTINCT (machine_id, hour_timestamp))
           FILTER (delay > 7200 AND machine_id IS NOT NULL) AS reopened_hours
FROM (SELECT *, date_diff('microsecond', reading_timestamp, _ingested_at) / 1e6 AS delay
      FROM ({READINGS_BY_HOUR_SQL}) WHERE reading_timestamp IS NOT NULL)
GROUP BY site
"""


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize ingestion lag and late-arriving readings per site."""
    return audits.build_late_arrival_report(Models(spark, data_dir).stg_telemetry)


def _build_health_statuses(inputs: Models) -> DataFrame:
    """Build only the health mart columns used by the checks, which don't need the trailing summary."""
    mart = health.mart_equipment_health(inputs.int_hourly_metrics, inputs.stg_machines)
    return mart.select("machine_id", "health_status")
