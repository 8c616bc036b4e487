"""Dashboard panel queries, for the whole fleet or for each saved filter in `fleet_selections`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorloom.operators import dashboard, health, selections
from sensorloom.plans.models import Models, write_mart
from sensorloom.queries.models import (
    ANOMALIES_SQL,
    ANOMALY_EVENTS_SQL,
    EQUIPMENT_HEALTH_SQL,
    HOURLY_DASHBOARD_SQL,
    HOURLY_METRICS_SQL,
)
from sensorloom.session import run_in_parallel
from sensorloom.sources.scratch import checkpoint, make_scratch_folder

FILTER_OPTIONS_SQL = f"""
WITH health AS ({EQUIPMENT_HEALTH_SQL})
SELECT *, row_number() OVER (PARTITION BY filter_name ORDER BY option_value) AS option_no
FROM (SELECT 'machine_id' AS filter_name, machine_id AS option_value FROM health
      UNION SELECT 'site', site FROM health WHERE site IS NOT NULL)
"""


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the machine IDs and sites available as dashboard filters, numbered in sort order."""
    current_metrics_df = health.current_metrics(
        Models(spark, data_dir).int_hourly_metrics
    )
    return selections.numbered_options(current_metrics_df)


_WITH_CHOICES_SQL = f"""
WITH health AS ({EQUIPMENT_HEALTH_SQL}),
choices AS (
    SELECT selection_id,
           coalesce(machines, (SELECT list(DISTINCT machine_id) FROM health)) AS machines,
           coalesce(sites, (SELECT list(DISTINCT site) FROM health)) AS sites
    FROM fleet_selections)
"""

_IS_CHOSEN_SQL = "list_contains(machines, machine_id) AND list_contains(sites, site)"

FLEET_OVERVIEW_SQL = f"""
{_WITH_CHOICES_SQL},
grades AS (
    SELECT selection_id, count(machine_id) AS total_machines,
           count(*) FILTER (health_status = 'healthy') AS healthy_machines,
           count(*) FILTER (health_status = 'warning') AS warning_machines,
           count(*) FILTER (health_status = 'critical') AS critical_machines
    FROM choices LEFT JOIN health ON {_IS_CHOSEN_SQL}
    GROUP BY ALL),
alerts AS (
    SELECT selection_id, count(machine_id) AS anomaly_events
    FROM choices LEFT JOIN ({ANOMALIES_SQL}) ON list_contains(machines, machine_id)
    GROUP BY ALL)
SELECT * FROM grades JOIN alerts USING (selection_id)
"""


def fleet_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count machines by health status, and anomaly events, for each saved filter."""
    models = Models(spark, data_dir)
    cards_df = checkpoint(_build_status_cards(models, models.shared_rollup))
    return selections.overview_by_selection(
        cards_df, models.int_anomaly_detection, models.raw("fleet_selections")
    )


STATUS_CARDS_SQL = f"""
{_WITH_CHOICES_SQL}
SELECT selection_id, machine_id, health_status, site, current_temp, current_vibration
FROM choices JOIN health ON {_IS_CHOSEN_SQL}
"""


def status_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the health status and current metrics of the machines matching each saved filter."""
    models = Models(spark, data_dir)
    cards_df = _build_status_cards(models, models.int_hourly_metrics)
    return selections.cards_by_selection(cards_df, models.raw("fleet_selections"))


FILTERED_FLEET_SQL = f"""
{_WITH_CHOICES_SQL}
SELECT selection_id, health.* FROM choices JOIN health ON {_IS_CHOSEN_SQL}
"""


def filter_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full health rows matching each saved filter."""
    models = Models(spark, data_dir)
    return selections.health_by_selection(
        models.mart_equipment_health, models.raw("fleet_selections")
    )


TREND_SERIES_SQL = f"""
{_WITH_CHOICES_SQL}
SELECT selection_id, machine_id, site, hour_timestamp, avg_temp_c, avg_vibration, avg_power_kw
FROM choices JOIN ({HOURLY_DASHBOARD_SQL}) ON {_IS_CHOSEN_SQL}
"""


def trend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the hourly and health marts, then query them for each saved filter's trend series."""
    models = Models(spark, data_dir)
    warehouse = make_scratch_folder(spark, "warehouse")
    marts = {
        "mart_hourly_dashboard": models.mart_hourly_dashboard,
        "mart_equipment_health": models.mart_equipment_health,
    }
    written_marts = run_in_parallel(
        lambda name: write_mart(marts[name], name, warehouse), marts
    )
    hourly_df, health_df = written_marts.values()
    return selections.trends_by_selection(
        hourly_df, health_df, models.raw("fleet_selections")
    )


THRESHOLD_BREACHES_SQL = f"""
SELECT machine_id, site, model, hour_timestamp, avg_temp_c, avg_vibration,
       (avg_temp_c - 80 > 1e-9) IS TRUE AS temp_breach,
       (avg_vibration - 5 > 1e-9) IS TRUE AS vibration_breach
FROM ({HOURLY_METRICS_SQL})
"""


def threshold_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all hourly rows with flags for exceeding the temperature and vibration thresholds."""
    return dashboard.flag_threshold_breaches(Models(spark, data_dir).int_hourly_metrics)


MACHINE_MEANS_SQL = f"""
SELECT machine_id, avg(avg_throughput) AS avg_throughput, avg(running_pct) AS running_pct
FROM ({HOURLY_METRICS_SQL})
WHERE machine_id IS NOT NULL
GROUP BY ALL
"""


def mean_throughput_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's mean hourly throughput and availability over its full history."""
    hourly_df = Models(spark, data_dir).int_hourly_metrics
    return dashboard.machine_means(hourly_df, "avg_throughput", "running_pct")


MEAN_THROUGHPUT_SQL = f"SELECT machine_id, avg_throughput FROM ({MACHINE_MEANS_SQL})"


def mean_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the throughput panel for the whole fleet."""
    return dashboard.mean_throughput(Models(spark, data_dir).int_hourly_metrics)


MEAN_AVAILABILITY_SQL = f"SELECT machine_id, running_pct FROM ({MACHINE_MEANS_SQL})"


def mean_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the availability panel for the whole fleet."""
    return dashboard.mean_availability(Models(spark, data_dir).int_hourly_metrics)


RECENT_ANOMALIES_SQL = f"""
SELECT reading_timestamp, machine_id, site, alert_level, temperature_c, vibration_mm_s,
       error_code, error_description
FROM ({ANOMALY_EVENTS_SQL})
WHERE machine_id IS NOT NULL
ORDER BY 1 DESC NULLS LAST, 2, 3, 4, 5, 6, 7, 8
LIMIT 50
"""


def recent_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most recent anomaly events across the fleet."""
    return dashboard.recent_anomalies(Models(spark, data_dir).mart_anomaly_events)


MACHINE_SNAPSHOT_SQL = f"""
SELECT machine_id, current_temp, current_vibration, current_power, total_errors_24h
FROM ({EQUIPMENT_HEALTH_SQL})
QUALIFY row_number() OVER (PARTITION BY machine_id ORDER BY site, model) = 1
"""


def machine_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's current metrics and 24-hour error count for the drill-down panel."""
    return dashboard.machine_snapshot(
        health.machine_health(Models(spark, data_dir).shared_rollup)
    )


NORMALIZED_METRICS_SQL = f"""
SELECT machine_id, site, model, hour_timestamp,
       (avg_temp_c - min(avg_temp_c) OVER own)
           / (max(avg_temp_c) OVER own - min(avg_temp_c) OVER own + 0.001) AS norm_temp,
       (avg_vibration - min(avg_vibration) OVER own)
           / (max(avg_vibration) OVER own - min(avg_vibration) OVER own + 0.001) AS norm_vibration,
       (avg_power_kw - min(avg_power_kw) OVER own)
           / (max(avg_power_kw) OVER own - min(avg_power_kw) OVER own + 0.001) AS norm_power
FROM ({HOURLY_METRICS_SQL})
WHERE machine_id IS NOT NULL
WINDOW own AS (PARTITION BY machine_id)
"""


def normalized_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly metrics, min-max normalized per machine."""
    return dashboard.normalized_metrics(Models(spark, data_dir).int_hourly_metrics)


def _build_status_cards(models: Models, rollup_df: DataFrame) -> DataFrame:
    """Build only the status card columns, which do not need the trailing-window summary."""
    health_df = health.mart_equipment_health(rollup_df, models.stg_machines)
    return dashboard.status_cards(health_df)
