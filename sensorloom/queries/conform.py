"""Jobs that conform readings and publish them to a source root directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorloom.operators import conform, staging
from sensorloom.plans.publish import publish_sources
from sensorloom.queries.incidents import READINGS_OUTSIDE_OUTAGES_SQL
from sensorloom.sources.scratch import make_scratch_folder
from sensorloom.sources.tables import read_table

MASKED_CALIBRATION_SQL = """
SELECT machine_id, reading_timestamp, if(was_masked, 'calibrating', status) AS status,
       if(was_masked, 0, throughput_samples_hr) AS throughput_samples_hr, was_masked
FROM (SELECT *, "timestamp"::TIMESTAMP AS reading_timestamp,
             (status = 'running' AND hour(reading_timestamp) IN (0, 6, 12, 18)
              AND minute(reading_timestamp) <= 10) IS TRUE AS was_masked
      FROM raw_telemetry)
"""


def mask_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's status and throughput after masking the recurring calibration windows."""
    return conform.mask_calibration(_readings(spark, data_dir)).select(
        "machine_id",
        "reading_timestamp",
        "status",
        "throughput_samples_hr",
        "was_masked",
    )


CONFORMED_MEASURES_SQL = """
SELECT machine_id, "timestamp"::TIMESTAMP AS reading_timestamp,
       round_even(temperature_c * 100, 0) / 100 AS temperature_c,
       if(vibration_mm_s < 0, 0, round_even(vibration_mm_s * 1000, 0) / 1000) AS vibration_mm_s,
       if(power_draw_kw < 0, 0, round_even(power_draw_kw * 100, 0) / 100) AS power_draw_kw,
       if(throughput_samples_hr < 0, 0, throughput_samples_hr) AS throughput_samples_hr
FROM raw_telemetry
"""


def conform_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round measures to the source's precision and clamp all but temperature to a minimum of zero."""
    measure_cols = (
        "temperature_c",
        "vibration_mm_s",
        "power_draw_kw",
        "throughput_samples_hr",
    )
    readings_df = _readings(spark, data_dir).select(
        "machine_id", "reading_timestamp", *measure_cols
    )
    return conform.conform_measures(readings_df)


DERIVED_MACHINES_SQL = """
SELECT DISTINCT machine_id, site, model,
       if(contains(model, 'X1'), DATE '2024-06-15', DATE '2025-01-20') AS install_date,
       DATE '2026-01-10' AS last_maintenance
FROM raw_telemetry
WHERE machine_id IS NOT NULL
"""


def derive_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the machine table from the readings, using default dates."""
    return conform.derive_machines(read_table(spark, data_dir, "raw_telemetry"))


PUBLISHED_COUNTS_SQL = f"""
WITH kept AS ({READINGS_OUTSIDE_OUTAGES_SQL})
SELECT 'readings' AS name, count(*) AS n FROM kept
UNION ALL
SELECT 'machines', count(DISTINCT (machine_id, site, model)) FROM kept WHERE machine_id IS NOT NULL
UNION ALL SELECT 'error_codes', count(*) FROM raw_error_codes
UNION ALL SELECT 'sites', count(*) FROM raw_sites
UNION ALL SELECT 'lost_readings', (SELECT count(*) FROM raw_telemetry) - count(*) FROM kept
"""


def publish_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish to a source root and one mirror, and return the written and dropped row counts."""
    table_names = ["raw_telemetry", "raw_incidents", "raw_error_codes", "raw_sites"]
    tables = [read_table(spark, data_dir, name) for name in table_names]
    root_dir = make_scratch_folder(spark, "root")
    mirror_dir = make_scratch_folder(spark, "mirror")
    return publish_sources(*tables, root_dir, [mirror_dir]).summary()


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.parse_reading_time(read_table(spark, data_dir, "raw_telemetry"))
