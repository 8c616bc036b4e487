"""Tests for wear-based remaining useful life predictions: labels, accuracy and absence of data leakage."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from sensorloom.learning.wear import backtest_remaining_life
from sensorloom.operators.staging import stg_machines, stg_telemetry
from sensorloom.plans.models import Models
from sensorloom.queries import learning
from tests.builders import at, make_incident, reading, make_staged_df, table, values
from tests.compare import assert_same_rows, get_test_data_dir, run_sql


def compute_concordance_index(actual, predicted):
    """Return the fraction of pairs with unequal `actual` values ranked correctly. Tied predictions count as half."""
    concordant_pairs = comparable_pairs = 0
    for value in np.unique(actual):
        lower = np.sort(predicted[actual < value])
        current = predicted[actual == value]
        concordant_pairs += (
            lower.searchsorted(current).sum()
            + lower.searchsorted(current, "right").sum()
        ) / 2
        comparable_pairs += len(lower) * len(current)
    return concordant_pairs / comparable_pairs


@pytest.mark.parametrize(("name", "in_order"), [("sf0.01", 0.67), ("sf0.1", 0.7)])
def test_predictions_beat_median_baseline_on_holdout(spark, name, in_order):
    result = learning.remaining_useful_life(spark, get_test_data_dir(name)).toArrow()
    assert_same_rows(
        result.drop("predicted_hours"),
        run_sql(learning.HOURS_TO_STOP_SQL, get_test_data_dir(name)),
    )
    result_pdf = result.to_pandas()
    assert result_pdf.predicted_hours.between(0, 720).all()
    eval_pdf = result_pdf[
        result_pdf.as_of <= result_pdf.as_of.max() - timedelta(days=30)
    ]
    actual = eval_pdf.actual_hours.fillna(720).clip(upper=720).values
    predicted = eval_pdf.predicted_hours.values
    mae_ratio = (
        np.abs(actual - predicted).mean() / np.abs(actual - np.median(actual)).mean()
    )
    assert (
        len(eval_pdf) >= 2000
        and mae_ratio <= 0.85
        and compute_concordance_index(actual, predicted) >= in_order
    )


def test_predictions_use_only_data_before_as_of_time(spark):
    models = Models(spark, get_test_data_dir("sf0.001"))
    readings = stg_telemetry(models.raw("archive_telemetry"))
    incidents = models.raw("archive_incidents")
    baseline_df = backtest_remaining_life(readings, models.stg_machines, incidents)
    cutoff = lit(baseline_df.agg(F.min("as_of")).first()[0].isoformat()).cast(
        "timestamp_ntz"
    )
    perturbed_vibration = when(col("reading_timestamp") >= cutoff, 99.0).otherwise(
        col("vibration_mm_s")
    )
    perturbed_df = backtest_remaining_life(
        readings.withColumn("vibration_mm_s", perturbed_vibration),
        models.stg_machines.drop("last_maintenance"),
        incidents.filter(col("start_time") < cutoff),
    )
    assert_same_rows(
        *(
            df.filter(df.as_of == cutoff).drop("actual_hours")
            for df in (baseline_df, perturbed_df)
        )
    )


def test_measures_hours_from_midnight_and_defaults_to_horizon_without_history(spark):
    readings = make_staged_df(
        spark,
        [*(reading(at(days=n)) for n in range(3)), reading(None), reading(at(0), None)],
    )
    incidents = [
        make_incident(1, at(days=1), 0, "fault"),
        make_incident(2, at(90, days=2), 5, "maintenance"),
    ]
    incidents = table(
        spark,
        "raw_incidents",
        [*incidents, make_incident(3, at(days=4), 1, "overheat")],
    )
    result_df = backtest_remaining_life(
        readings, stg_machines(table(spark, "raw_machines", [])), incidents
    )
    assert values(result_df) == [
        ("m1", at(days=day), hours, 720) for day, hours in enumerate([0, 1.5, None], 1)
    ]
