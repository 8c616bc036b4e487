"""Machine learning queries: baselines, clustering, risk scoring and forecasting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorloom.learning import baselines, behaviour, drift, useful_life
from sensorloom.learning.fault_risk import backtest_fault_risk
from sensorloom.learning.forecast import backtest_temperature_forecast
from sensorloom.learning.incident_types import backtest_incident_types
from sensorloom.learning.wear import backtest_remaining_life
from sensorloom.operators.staging import stg_telemetry
from sensorloom.plans.models import Models
from sensorloom.queries.models import STG_TELEMETRY_SQL, TIMED_READINGS_SQL
from sensorloom.sources import files
from sensorloom.sources.scratch import make_scratch_folder

CLIPPED_BASELINES_SQL = f"""
WITH RECURSIVE kept AS (
    SELECT machine_id, temperature_c, 0 AS pass FROM ({STG_TELEMETRY_SQL})
    WHERE machine_id IS NOT NULL AND temperature_c IS NOT NULL
    UNION ALL
    SELECT machine_id, temperature_c, pass + 1 FROM kept WHERE pass < 10
    WINDOW own AS (PARTITION BY machine_id)
    QUALIFY abs(temperature_c - avg(temperature_c) OVER own)
            - 3 * stddev_pop(temperature_c) OVER own <= 1e-9),
passes AS (
    SELECT machine_id, pass, avg(temperature_c) AS centre, stddev_pop(temperature_c) AS spread,
           count(*) AS n
    FROM kept GROUP BY ALL)
SELECT machine_id, arg_max(centre, pass) AS baseline_temp_c, arg_max(spread, pass) AS stddev_temp_c,
       min(n) AS kept_count, max(n) - min(n) AS removed_count,
       (count(DISTINCT n) - 1)::INT AS rounds
FROM passes
GROUP BY ALL
"""


def clipped_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sigma-clipped mean and standard deviation of each machine's temperature."""
    return baselines.compute_sigma_clipped_baselines(
        Models(spark, data_dir).stg_telemetry
    )


VIBRATION_DRIFT_SQL = f"""
WITH RECURSIVE points AS (
    SELECT machine_id, hour_timestamp, avg(vibration_mm_s) AS avg_vibration,
           median(avg_vibration) OVER (PARTITION BY machine_id) AS baseline_vibration,
           row_number() OVER (PARTITION BY machine_id ORDER BY hour_timestamp) AS step
    FROM ({TIMED_READINGS_SQL})
    WHERE status = 'running' AND vibration_mm_s IS NOT NULL
    GROUP BY machine_id, hour_timestamp),
scores AS (
    SELECT DISTINCT machine_id, 0::BIGINT AS step, 0::DOUBLE AS score
    FROM points WHERE baseline_vibration > 0
    UNION ALL
    SELECT machine_id, points.step,
           greatest(0, if(score - 0.5 > 1e-9, 0, score) + avg_vibration / baseline_vibration - 1.1)
    FROM scores JOIN points USING (machine_id) WHERE points.step = scores.step + 1)
SELECT machine_id, hour_timestamp, avg_vibration, baseline_vibration, score
FROM points JOIN scores USING (machine_id, step)
WHERE score - 0.5 > 1e-9
"""


def vibration_drift_cusum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use CUSUM to detect small, sustained increases in vibration, which can indicate wear."""
    return drift.detect_vibration_drift(Models(spark, data_dir).stg_telemetry)


def temperature_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each machine's temperature series at change points into constant-level segments."""
    return drift.detect_temperature_change_points(Models(spark, data_dir).stg_telemetry)


POWER_MODEL_SQL = """
WITH running AS (
    SELECT machine_id, model, power_draw_kw AS kw, throughput_samples_hr AS rate FROM raw_telemetry
    WHERE status = 'running' AND machine_id IS NOT NULL AND kw IS NOT NULL AND rate IS NOT NULL),
fitted AS (
    SELECT model, if(min(rate) < max(rate), regr_intercept(kw, rate), avg(kw)) AS base_kw,
           if(min(rate) < max(rate), regr_slope(kw, rate), 0) AS kw_per_unit
    FROM running GROUP BY model)
SELECT machine_id, model, base_kw, kw_per_unit, count(*) AS reading_count,
       avg(kw - base_kw - kw_per_unit * rate) AS excess_kw
FROM running JOIN fitted USING (model)
GROUP BY ALL
"""


def power_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress power on throughput per machine model and return each machine's mean residual."""
    return behaviour.fit_power_model(Models(spark, data_dir).stg_telemetry)


# Orthogonalize each measure against the previous ones. The squared Mahalanobis distance is then the sum
# of the squared standardized residuals, and the covariance determinant is the product of their variances.
MULTIVARIATE_OUTLIERS_SQL = f"""
WITH centred AS (
    SELECT *, temperature_c - avg(temperature_c) OVER own AS t,
           vibration_mm_s - avg(vibration_mm_s) OVER own
               - t * regr_slope(vibration_mm_s, temperature_c) OVER own AS v
    FROM ({STG_TELEMETRY_SQL})
    WHERE status = 'running' AND machine_id IS NOT NULL
    AND temperature_c + vibration_mm_s + power_draw_kw IS NOT NULL
    WINDOW own AS (PARTITION BY machine_id)
    QUALIFY count(*) OVER own >= 100 AND isfinite(v)),
residuals AS (
    SELECT *, power_draw_kw - avg(power_draw_kw) OVER own
              - t * regr_slope(power_draw_kw, t) OVER own
              - v * regr_slope(power_draw_kw, v) OVER own AS p
    FROM centred WINDOW own AS (PARTITION BY machine_id)
    QUALIFY isfinite(p))
SELECT machine_id, reading_timestamp, temperature_c, vibration_mm_s, power_draw_kw,
       t * t / var_samp(t) OVER own + v * v / var_samp(v) OVER own + p * p / var_samp(p) OVER own
           AS distance_sq
FROM residuals WINDOW own AS (PARTITION BY machine_id)
QUALIFY distance_sq > 25
    AND var_samp(t) OVER own * var_samp(v) OVER own * var_samp(p) OVER own >= 1e-12
"""


def multivariate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect per-machine outliers by Mahalanobis distance over temperature, vibration and power.

    Only readings with status `running` are considered.
    """
    return behaviour.detect_multivariate_outliers(Models(spark, data_dir).stg_telemetry)


def operating_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the fleet's machine-hours into five operating modes."""
    return behaviour.cluster_operating_modes(Models(spark, data_dir).stg_telemetry)


def fault_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a fault risk model, then score the last day of data."""
    model_path = files.join(make_scratch_folder(spark, "models"), "fault_risk")
    return backtest_fault_risk(Models(spark, data_dir).stg_telemetry, model_path)


def incident_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the last day's incident types from readings and return them with the logged types."""
    inputs = Models(spark, data_dir)
    return backtest_incident_types(inputs.stg_telemetry, inputs.raw("raw_incidents"))


def temperature_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest six-hour temperature forecasts against the last day's actual values."""
    return backtest_temperature_forecast(Models(spark, data_dir).stg_telemetry)


HOURS_TO_STOP_SQL = """
WITH days AS (
    SELECT DISTINCT machine_id, "timestamp"::TIMESTAMP::DATE + INTERVAL 1 DAY AS as_of
    FROM archive_telemetry WHERE machine_id IS NOT NULL
    QUALIFY as_of > max(as_of) OVER () - INTERVAL 60 DAYS)
SELECT days.*, date_diff('microsecond', as_of, min(start_time)) / 3.6e9 AS actual_hours
FROM days LEFT JOIN archive_incidents AS stops
    ON stops.machine_id = days.machine_id AND start_time >= as_of AND type IN ('fault', 'maintenance')
GROUP BY days.machine_id, as_of
"""


def remaining_useful_life(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest predicted hours to each machine's next fault or maintenance on the archive's last 60 days."""
    inputs = Models(spark, data_dir)
    readings = stg_telemetry(inputs.raw("archive_telemetry"))
    return backtest_remaining_life(
        readings, inputs.stg_machines, inputs.raw("archive_incidents")
    )


def short_term_life(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each machine's remaining run hours as of its latest hour, using the last few days of data."""
    inputs = Models(spark, data_dir)
    return useful_life.predict_remaining_useful_life(
        inputs.stg_telemetry, inputs.stg_machines, inputs.raw("raw_incidents")
    )
