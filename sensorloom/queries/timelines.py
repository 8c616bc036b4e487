"""Queries for per-machine placement, status, connectivity and health history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorloom.analysis import timelines
from sensorloom.plans.models import Models
from sensorloom.queries.incidents import INCIDENT_SPANS_SQL
from sensorloom.queries.models import (
    HEALTH_GRADE_SQL,
    MACHINE_HOURS_SQL,
    TIMED_READINGS_SQL,
)

PLACEMENT_HISTORY_SQL = f"""
WITH sightings AS (
    SELECT machine_id, reading_timestamp, site, model, count(*) AS n FROM ({TIMED_READINGS_SQL})
    WHERE site IS NOT NULL AND model IS NOT NULL GROUP BY ALL),
moves AS (
    SELECT *, [site, model] IS DISTINCT FROM lag([site, model]) OVER in_order AS moved
    FROM sightings
    WINDOW in_order AS (PARTITION BY machine_id ORDER BY reading_timestamp, site, model)),
numbered AS (
    SELECT *, count(*) FILTER (moved) OVER in_order AS version_no FROM moves
    WINDOW in_order AS (PARTITION BY machine_id ORDER BY reading_timestamp, site, model))
SELECT machine_id, version_no, site, model, min(reading_timestamp) AS valid_from,
       lead(min(reading_timestamp)) OVER (PARTITION BY machine_id ORDER BY version_no) AS valid_to,
       sum(n)::BIGINT AS reading_count
FROM numbered
GROUP BY machine_id, version_no, site, model
"""


def machine_placement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each machine's site and model."""
    return timelines.build_machine_placement_history(
        Models(spark, data_dir).stg_telemetry
    )


STATUS_INTERVALS_SQL = f"""
WITH sightings AS (
    SELECT machine_id, reading_timestamp, status, count(*) AS n FROM ({TIMED_READINGS_SQL})
    WHERE status IS NOT NULL GROUP BY ALL),
breaks AS (
    SELECT *, (status = lag(status) OVER in_order
               AND reading_timestamp - lag(reading_timestamp) OVER in_order <= INTERVAL 15 MINUTE)
              IS NOT TRUE AS begins
    FROM sightings WINDOW in_order AS (PARTITION BY machine_id ORDER BY reading_timestamp, status)),
numbered AS (
    SELECT *, count(*) FILTER (begins) OVER in_order AS spell_no
    FROM breaks WINDOW in_order AS (PARTITION BY machine_id ORDER BY reading_timestamp, status))
SELECT machine_id, spell_no, status, min(reading_timestamp) AS spell_start,
       max(reading_timestamp) AS spell_end, sum(n)::BIGINT AS reading_count
FROM numbered
GROUP BY ALL
"""


def status_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each machine's readings into contiguous intervals with the same status."""
    return timelines.sessionize_statuses(Models(spark, data_dir).stg_telemetry)


_READING_GAPS_SQL = f"""
SELECT machine_id, lag(gap_end) OVER (PARTITION BY machine_id ORDER BY gap_end) AS gap_start,
       gap_end, date_diff('microsecond', gap_start, gap_end) / 1e6 AS gap_seconds
FROM (SELECT DISTINCT machine_id, reading_timestamp AS gap_end FROM ({TIMED_READINGS_SQL}))
"""

CONNECTIVITY_GAPS_SQL = f"""
SELECT *, EXISTS (FROM ({INCIDENT_SPANS_SQL})
                  WHERE affected = machine_id AND incident_type = 'connectivity_loss'
                  AND start_time < least(end_time, gap_end) AND end_time > gap_start) AS is_logged
FROM ({_READING_GAPS_SQL})
WHERE gap_seconds > 900
"""


def connectivity_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each machine's readings and flag those overlapping a logged connectivity loss."""
    models = Models(spark, data_dir)
    return timelines.find_connectivity_gaps(
        models.stg_telemetry, models.raw("raw_incidents")
    )


SHARED_OUTAGE_GROUPS_SQL = f"""
WITH RECURSIVE comebacks AS (
    SELECT DISTINCT machine_id, site, time_bucket(INTERVAL 15 MINUTE, gap_end) AS slot
    FROM ({TIMED_READINGS_SQL}) JOIN ({_READING_GAPS_SQL}) USING (machine_id)
    WHERE reading_timestamp = gap_end AND gap_seconds > 1800),
links AS (
    SELECT DISTINCT one.machine_id, other.machine_id AS partner
    FROM comebacks AS one JOIN comebacks AS other USING (site, slot)
    WHERE one.machine_id <> other.machine_id),
reachable AS (
    SELECT * FROM links
    UNION
    SELECT reachable.machine_id, links.partner
    FROM reachable JOIN links ON reachable.partner = links.machine_id)
SELECT machine_id, min(partner) AS group_id, count(*) AS group_size FROM reachable GROUP BY ALL
"""


def shared_outage_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group machines that recover from outages together, which suggests a shared network link."""
    return timelines.find_shared_outage_groups(Models(spark, data_dir).stg_telemetry)


COVERAGE_GRID_SQL = f"""
WITH heard AS (
    SELECT machine_id, hour_timestamp, count(*) AS n, avg(temperature_c) AS avg_temp_c,
           count(DISTINCT minute(reading_timestamp) // 5) AS slots
    FROM ({TIMED_READINGS_SQL}) GROUP BY ALL),
grid AS (
    SELECT machine_id,
           unnest(generate_series(min(hour_timestamp), max(hour_timestamp), INTERVAL 1 HOUR))
               AS hour_timestamp
    FROM heard GROUP BY machine_id)
SELECT machine_id, hour_timestamp, coalesce(n, 0) AS reading_count,
       100 * coalesce(slots, 0) / 12 AS coverage_pct, avg_temp_c,
       last_value(avg_temp_c IGNORE NULLS) OVER (PARTITION BY machine_id ORDER BY hour_timestamp)
           AS filled_temp_c
FROM grid LEFT JOIN heard USING (machine_id, hour_timestamp)
"""


def hourly_coverage_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled hourly series per machine, including the empty hours the rollup omits."""
    return timelines.build_hourly_coverage_grid(Models(spark, data_dir).stg_telemetry)


HEALTH_HISTORY_SQL = f"""
WITH graded AS (SELECT *, {HEALTH_GRADE_SQL} AS health_status FROM ({MACHINE_HOURS_SQL})),
compared AS (
    SELECT *, lag(health_status) OVER in_order AS previous_status,
           row_number() OVER in_order - row_number() OVER (
               PARTITION BY machine_id, health_status ORDER BY hour_timestamp) AS run
    FROM graded WINDOW in_order AS (PARTITION BY machine_id ORDER BY hour_timestamp))
SELECT machine_id, hour_timestamp, health_status, previous_status,
       min(hour_timestamp) OVER (PARTITION BY machine_id, health_status, run) AS status_since,
       (sum(error_count) OVER (PARTITION BY machine_id ORDER BY hour_timestamp
                               RANGE INTERVAL 24 HOUR PRECEDING))::BIGINT AS total_errors_24h
FROM compared
"""


def health_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's hourly health status and when that status last changed."""
    return timelines.build_health_history(Models(spark, data_dir).stg_telemetry)
