"""Queries that expose individual model transformations, for tracing how a metric is derived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorloom.operators import anomalies, health, hourly, lookups, staging
from sensorloom.plans.models import Models
from sensorloom.queries.models import (
    ANOMALIES_SQL,
    BASELINES_SQL,
    CURRENT_METRICS_SQL,
    HEALTH_GRADE_SQL,
    HOURLY_METRICS_SQL,
    SCORED_READINGS_SQL,
    STG_MACHINES_SQL,
    STG_TELEMETRY_SQL,
    TRAILING_SUMMARY_SQL,
)
from sensorloom.sources.tables import read_table

PARSED_TIMES_SQL = """
SELECT "timestamp"::TIMESTAMP AS reading_timestamp, * EXCLUDE ("timestamp") FROM raw_telemetry
"""


def parse_reading_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the timestamp of each raw reading, leaving other columns unchanged."""
    return staging.parse_reading_time(read_table(spark, data_dir, "raw_telemetry"))


NULLED_GLITCHES_SQL = """
SELECT * REPLACE (nullif(temperature_c, -9999) AS temperature_c) FROM raw_telemetry
"""


def null_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace sentinel temperatures in the raw readings with null, leaving other columns unchanged."""
    return staging.replace_sentinel_with_null(
        read_table(spark, data_dir, "raw_telemetry"), "temperature_c"
    )


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the install and maintenance dates in the raw machine registry."""
    return staging.parse_dates(read_table(spark, data_dir, "raw_machines"))


USABLE_READINGS_SQL = (
    f"SELECT * FROM ({STG_TELEMETRY_SQL}) WHERE temperature_c IS NOT NULL"
)


def drop_glitches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid readings (non-null temperature) used as input to anomaly detection."""
    return anomalies.drop_glitches(Models(spark, data_dir).stg_telemetry)


_BASELINE_COLUMNS_SQL = """
machine_id, reading_timestamp, temperature_c, vibration_mm_s, rolling_avg_temp,
rolling_avg_vibration
"""

ROLLING_BASELINE_SQL = f"SELECT {_BASELINE_COLUMNS_SQL} FROM ({BASELINES_SQL})"


def rolling_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add per-machine rolling averages of temperature and vibration to each valid reading."""
    baseline_input_df = drop_glitches(spark, data_dir).select(
        *anomalies.BASELINE_INPUTS
    )
    return anomalies.add_rolling_baseline(baseline_input_df).drop("site", "model")


TEMPERATURE_FLAGS_SQL = f"""
SELECT {_BASELINE_COLUMNS_SQL}, is_temp_anomaly FROM ({SCORED_READINGS_SQL})
"""


def flag_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a temperature anomaly flag to each valid reading."""
    return anomalies.flag_temperature(rolling_baseline(spark, data_dir))


VIBRATION_FLAGS_SQL = f"""
SELECT {_BASELINE_COLUMNS_SQL}, is_vibration_anomaly FROM ({SCORED_READINGS_SQL})
"""


def flag_vibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a vibration anomaly flag to each valid reading."""
    return anomalies.flag_vibration(rolling_baseline(spark, data_dir))


ERROR_FLAGS_SQL = f"""
SELECT *, (status = 'error') IS TRUE AS is_error_state FROM ({STG_TELEMETRY_SQL})
"""


def flag_error_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an error state flag to every reading, including those with sensor glitches."""
    return anomalies.flag_error_state(Models(spark, data_dir).stg_telemetry)


def score_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add anomaly flags and a severity score to each valid reading, keeping zero-severity rows."""
    flagged_df = anomalies.add_anomaly_flags(
        anomalies.add_rolling_baseline(drop_glitches(spark, data_dir))
    )
    return anomalies.score_severity(flagged_df, min_severity=0)


ALERT_LEVELS_SQL = f"""
SELECT machine_id, reading_timestamp, anomaly_severity,
       ['info', 'warning', 'critical', 'critical'][anomaly_severity + 1] AS alert_level
FROM ({SCORED_READINGS_SQL})
"""


def label_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert level of each valid reading, including `info`, which the alert feed excludes."""
    scored_df = score_severity(spark, data_dir)
    return anomalies.label_alerts(
        scored_df.select("machine_id", "reading_timestamp", "anomaly_severity")
    )


READINGS_WITH_ERROR_DESCRIPTION_SQL = f"""
SELECT readings.*, description AS error_description
FROM ({STG_TELEMETRY_SQL}) AS readings LEFT JOIN raw_error_codes ON code = error_code
"""


def with_error_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each reading with the description of its error code."""
    models = Models(spark, data_dir)
    return lookups.with_error_description(
        models.stg_telemetry, models.raw("raw_error_codes")
    )


NEWEST_ANOMALIES_SQL = f"{ANOMALIES_SQL} ORDER BY reading_timestamp DESC NULLS LAST"


def newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flagged readings with their baselines, sorted by timestamp descending."""
    return anomalies.sort_newest_first(Models(spark, data_dir).int_anomaly_detection)


HOURLY_SENSOR_STATS_SQL = f"""
SELECT * EXCLUDE (running_pct, error_count, sensor_glitch_count, reading_count)
FROM ({HOURLY_METRICS_SQL})
"""


def hourly_sensor_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly averages and min/max statistics for the four sensor metrics."""
    return hourly.hourly_sensor_stats(Models(spark, data_dir).stg_telemetry)


HOURLY_STATUS_COUNTS_SQL = f"""
SELECT machine_id, site, model, hour_timestamp, running_pct, COLUMNS('_count$')
FROM ({HOURLY_METRICS_SQL})
"""


def hourly_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly running percentage and the error, glitch and reading counts."""
    return hourly.hourly_status_counts(Models(spark, data_dir).stg_telemetry)


ORDERED_HOURS_SQL = f"{HOURLY_METRICS_SQL} ORDER BY machine_id, hour_timestamp"


def order_by_machine_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the hourly rollup by machine, then hour."""
    return hourly.order_by_machine_hour(Models(spark, data_dir).int_hourly_metrics)


HOURLY_WITH_MACHINE_INFO_SQL = f"""
SELECT hours.*, install_date, last_maintenance
FROM ({HOURLY_METRICS_SQL}) AS hours LEFT JOIN ({STG_MACHINES_SQL}) USING (machine_id)
"""


def with_machine_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the full hourly rollup with each machine's install and maintenance dates."""
    models = Models(spark, data_dir)
    return lookups.with_machine_info(models.int_hourly_metrics, models.stg_machines)


LATEST_HOUR_SQL = f"""
SELECT machine_id, max(hour_timestamp) AS latest_hour FROM ({HOURLY_METRICS_SQL}) GROUP BY ALL
"""


def latest_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest hour with data for each machine."""
    return health.latest_hour(Models(spark, data_dir).int_hourly_metrics)


def current_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly metrics for each machine's latest hour."""
    return health.current_metrics(Models(spark, data_dir).int_hourly_metrics)


def trailing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the hourly rollup to the fleet-wide trailing 24-hour window."""
    return health.filter_trailing_hours(Models(spark, data_dir).shared_rollup)


def trailing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each machine's metrics over the fleet-wide trailing 24-hour window."""
    return health.trailing_summary(Models(spark, data_dir).shared_rollup)


CURRENT_WITH_SUMMARY_SQL = f"""
SELECT * FROM ({CURRENT_METRICS_SQL}) LEFT JOIN ({TRAILING_SUMMARY_SQL}) USING (machine_id)
"""


def with_trailing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each machine's latest hourly metrics with its trailing summary."""
    rollup_df = Models(spark, data_dir).shared_rollup
    current_df = health.current_metrics(rollup_df)
    summary_df = health.trailing_summary(rollup_df)
    return health.with_trailing_summary(current_df, summary_df)


HOURLY_HEALTH_STATUS_SQL = (
    f"SELECT *, {HEALTH_GRADE_SQL} AS health_status FROM ({HOURLY_METRICS_SQL})"
)


def classify_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a health status to each row of the hourly rollup."""
    return health.classify_health(Models(spark, data_dir).int_hourly_metrics)
