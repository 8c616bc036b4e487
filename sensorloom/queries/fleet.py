"""Fleet-level rollups and approximate, sketch-based aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorloom.analysis import fleet, sketches
from sensorloom.plans.models import Models
from sensorloom.queries.models import STG_TELEMETRY_SQL
from sensorloom.sources.scratch import make_scratch_folder
from sensorloom.sources.tables import replace_table

_ACTIVITY_SQL = """
count(*) AS reading_count, count(DISTINCT machine_id) AS machine_count,
count(*) FILTER (status = 'error') AS error_count,
100 * count(*) FILTER (status = 'running') / count(*) AS running_pct
"""

FLEET_ROLLUP_SQL = f"""
SELECT ['model', 'site', 'country', 'fleet'][1 + bit_count(grouping(country, site, model))]
           AS "level",
       country, site, model, {_ACTIVITY_SQL}, avg(throughput_samples_hr) AS avg_throughput
FROM raw_telemetry
LEFT JOIN (SELECT site, min(country) AS country FROM raw_sites GROUP BY site) USING (site)
GROUP BY ROLLUP (country, site, model)
HAVING reading_count > 0
"""


def fleet_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate availability, errors and throughput at fleet, country, site and model level."""
    inputs = Models(spark, data_dir)
    return fleet.build_fleet_rollup(inputs.stg_telemetry, inputs.raw("raw_sites"))


SITE_LOCAL_DAYS_SQL = f"""
SELECT site, timezone(zone_name, timezone('UTC', reading_timestamp))::DATE AS local_date,
       zone_name AS timezone, {_ACTIVITY_SQL}, avg(temperature_c) AS avg_temp_c
FROM (SELECT *, coalesce((SELECT min(timezone) FROM raw_sites WHERE site = readings.site), 'UTC')
                    AS zone_name
      FROM ({STG_TELEMETRY_SQL}) AS readings
      WHERE site IS NOT NULL AND reading_timestamp IS NOT NULL)
GROUP BY ALL
"""


def site_local_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readings by site and date, using each site's local time zone."""
    inputs = Models(spark, data_dir)
    return fleet.build_site_local_daily_rollup(
        inputs.stg_telemetry, inputs.raw("raw_sites")
    )


def approx_active_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly sketches and use them to estimate distinct machines per hour, per day and overall."""
    hourly_sketches = sketches.build_hourly_machine_sketches(
        Models(spark, data_dir).stg_telemetry
    )
    return sketches.estimate_active_machines(
        replace_table(hourly_sketches, make_scratch_folder(spark, "sketches"))
    )


def approx_sensor_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail sensor percentiles per machine model, for use in setting thresholds."""
    return sketches.estimate_sensor_percentiles(Models(spark, data_dir).stg_telemetry)


TOP_ERROR_SOURCES_SQL = """
SELECT * FROM (
    SELECT machine_id, error_code, count(*) AS estimated_count,
           (sum(count(*)) OVER ())::BIGINT AS total_errors
    FROM raw_telemetry
    WHERE status = 'error' AND machine_id IS NOT NULL AND error_code IS NOT NULL
    GROUP BY machine_id, error_code)
WHERE estimated_count >= total_errors * 0.0015::DOUBLE
"""


def approx_top_error_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent (machine, error code) pairs among error readings (heavy hitters)."""
    return sketches.find_top_error_sources(Models(spark, data_dir).stg_telemetry)
