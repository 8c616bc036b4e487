"""Test sketches and fitted models against brute-force results or held-out data."""

from __future__ import annotations

import math
import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import crc32

from sensorloom.analysis import sketches
from sensorloom.learning import behaviour, useful_life
from sensorloom.learning.baselines import compute_sigma_clipped_baselines
from sensorloom.learning.behaviour import (
    detect_multivariate_outliers,
    cluster_operating_modes,
    fit_power_model,
)
from sensorloom.learning.drift import (
    detect_temperature_change_points,
    detect_vibration_drift,
)
from sensorloom.learning.fault_risk import backtest_fault_risk
from sensorloom.learning.forecast import backtest_temperature_forecast
from sensorloom.learning.incident_types import (
    backtest_incident_types,
    with_incident_features,
)
from sensorloom.operators.staging import stg_machines
from sensorloom.plans.models import Models
from sensorloom.queries import learning
from sensorloom.sources.scratch import checkpoint
from tests.builders import (
    at,
    make_incident,
    make_machine_record,
    reading,
    make_staged_df,
    table,
    values,
)
from tests.compare import assert_same_rows, get_test_data_dir

INVALID_READINGS = [
    reading(None),
    reading(at(0), None),
    reading(
        at(0),
        "blank",
        **dict.fromkeys(["site", "status", "vibration_mm_s", "temperature_c"]),
    ),
]


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def make_degrading_fleet(hours=96):
    """Generate readings and faults with a daily temperature cycle and rising vibration before each fault."""
    rng = random.Random(3)
    rows = list(INVALID_READINGS)
    faults = []
    for machine_index in range(12):
        machine_id = f"m{machine_index}"
        hours_to_fault = rng.randint(4, 25)
        for hour in range(hours):
            daily_cycle = 3 * math.sin(
                2 * math.pi * (hour + 8 * (machine_index % 3)) / 24
            )
            row = reading(
                at(40, hours=hour),
                machine_id,
                site=f"site {machine_index % 3}",
                temperature_c=50 + machine_index + daily_cycle + rng.gauss(0, 0.3),
                vibration_mm_s=(1 + machine_index)
                * (1 + 0.15 * max(0, 6 - hours_to_fault)),
                status="running" if hours_to_fault else "error",
            )
            rows.append(row)
            if not hours_to_fault:
                faults.append(
                    make_incident(
                        len(faults), at(20, hours=hour), 1, "fault", machine_id
                    )
                )
            hours_to_fault = (
                hours_to_fault - 1 if hours_to_fault else rng.randint(10, 30)
            )
    return rows, faults


def perturb_future_readings(rows, cutoff):
    """Return the readings with temperature and vibration overridden at or after `cutoff`."""
    overrides = {"temperature_c": 99.0, "vibration_mm_s": 99.0}
    return [
        row | overrides if (row["timestamp"] or "") >= cutoff.isoformat() else row
        for row in rows
    ]


def test_active_machines_are_counted_once_per_period(spark):
    rows = [
        reading(at(hours=h), f"m{n}")
        for h in (0, 1, 24)
        for n in range(h * 50, h * 50 + 6000)
    ]
    rows += [
        reading(at(hours=48), "", status="error"),
        reading(None),
        reading(at(days=9), None),
    ]
    hourly_df = sketches.build_hourly_machine_sketches(make_staged_df(spark, rows))
    assert values(sketches.estimate_active_machines(hourly_df)) == [
        (grain, start, pytest.approx(active_machines, rel=0.05), error_machines)
        for grain, start, active_machines, error_machines in [
            ("all", None, 7201, 1),
            ("day", at(0), 6050, 0),
            ("day", at(days=1), 6000, 0),
            ("day", at(days=2), 1, 1),
            *[("hour", at(hours=hour), 6000, 0) for hour in (0, 1, 24)],
            ("hour", at(hours=48), 1, 1),
        ]
    ]


def test_percentile_rank_error_is_within_tolerance(spark):
    count = 30_000
    ranks = random.Random(4).sample(range(1, count + 1), count)
    rows = [
        reading(model=None, temperature_c=float(rank), vibration_mm_s=None)
        for rank in ranks
    ]
    rows.append(reading(temperature_c=-9999.0))
    percentiles_df = sketches.estimate_sensor_percentiles(make_staged_df(spark, rows))
    expected_percentiles = [
        pytest.approx(q * count, abs=0.001 * count) for q in (0.5, 0.95, 0.99)
    ]
    assert values(percentiles_df) == [
        ("Unit-X1", "power_draw_kw", 1, 10, 10, 10),
        ("Unit-X1", "vibration_mm_s", 1, 1, 1, 1),
        (None, "power_draw_kw", count, 10, 10, 10),
        (None, "temperature_c", count, *expected_percentiles),
    ]


@pytest.mark.parametrize("max_levels", [1000, 2], ids=["per_task", "distributed"])
def test_sigma_clipping_matches_brute_force(spark, max_levels):
    rng = random.Random(5)
    histories = {
        "constant": [61.3] * 7,
        "exactly three deviations": [50.0] * 9 + [60.0],
        "faulty": [round(rng.gauss(60, 1), 1) for _ in range(300)]
        + [70.0, 90.0, 300.0],
        "never settles": [0.0] * 40 + [3.0**power for power in range(14)],
    }
    expected = []
    for machine_id, temperatures in histories.items():
        inliers, iterations = np.array(temperatures), 0
        while (
            iterations < 10
            and (
                is_outlier := abs(inliers - inliers.mean()) > 3 * inliers.std() + 1e-9
            ).any()
        ):
            inliers = inliers[~is_outlier]
            iterations = iterations + 1
        stats = (
            inliers.mean(),
            inliers.std(),
            len(inliers),
            len(temperatures) - len(inliers),
            iterations,
        )
        expected.append(
            (machine_id, *[pytest.approx(value, abs=1e-9) for value in stats])
        )

    rows = [
        reading(None, m, temperature_c=t)
        for m, history in histories.items()
        for t in history
    ]
    readings_df = make_staged_df(spark, rows + INVALID_READINGS[1:])
    assert (
        values(
            compute_sigma_clipped_baselines(readings_df, max_levels_per_task=max_levels)
        )
        == expected
    )


def test_change_points_match_brute_force(spark):
    def compute_cost(points):
        return np.var([temperature for _, temperature in points]) * len(points)

    def split_segments(points):
        split_indices = range(3, len(points) - 2)
        gains = {
            i: compute_cost(points)
            - compute_cost(points[:i])
            - compute_cost(points[i:])
            for i in split_indices
        }
        best_split = max(gains, key=lambda i: round(gains[i], 9), default=None)
        if best_split is None or round(gains[best_split], 9) <= 100:
            return [points]
        return split_segments(points[:best_split]) + split_segments(points[best_split:])

    rng = random.Random(6)
    temperatures = {
        "noisy": [
            rng.gauss(mean, 2) for mean in (50, 70, 55, 58, 90) for _ in range(9)
        ],
        "on the limit": [50.0] * 8 + [55.0] * 8,
        "short": [10.0, 90.0, 90.0, 10.0, 10.0],
        "single": [40.0],
        "tied": [0.0] * 3 + [50.0] + [100.0] * 3,
    }
    series = {
        m: [(at(hours=n * n), v) for n, v in enumerate(vs)]
        for m, vs in temperatures.items()
    }
    rows = [
        reading(time, m, temperature_c=v)
        for m, points in series.items()
        for time, v in points
    ]
    assert values(
        detect_temperature_change_points(make_staged_df(spark, rows + INVALID_READINGS))
    ) == [
        (
            m,
            segment[0][0],
            segment[-1][0],
            len(segment),
            pytest.approx(np.mean([v for _, v in segment])),
        )
        for m, points in series.items()
        for segment in split_segments(points)
    ]


def test_drift_score_resets_after_alarm(spark):
    means = [1.0] * 6 + [1.4, 1.4, 1.4, 1.0, 1.5]
    rows = [
        reading(at(hours=2 * n), vibration_mm_s=mean) for n, mean in enumerate(means)
    ]
    zero_baseline_rows = [
        reading(at(hours=n), "still", vibration_mm_s=float(n == 2)) for n in range(3)
    ]
    alarms_df = detect_vibration_drift(
        make_staged_df(spark, rows + zero_baseline_rows + INVALID_READINGS)
    )
    assert values(alarms_df, "hour_timestamp", "score") == [
        (at(hours=14), pytest.approx(0.6)),
        (at(hours=20), pytest.approx(0.6)),
    ]


def test_power_model_has_zero_slope_for_constant_throughput(spark):
    rows = [
        reading(machine=m, power_draw_kw=kw) for m, kw in zip("abb", (8.0, 11.0, 11.0))
    ]
    fit_df = fit_power_model(
        make_staged_df(spark, [*rows, reading(machine=None, power_draw_kw=99.0)])
    )
    assert values(fit_df.drop("model")) == [("a", 10, 0, 1, -2), ("b", 10, 0, 2, 1)]


def test_detects_multivariate_outlier_that_is_not_a_univariate_outlier(spark):
    rng = np.random.default_rng(7)
    points = np.vstack(
        [rng.normal(size=(200, 1)) + rng.normal(0, 0.05, (200, 3)), [1, -1, 0]]
    )
    feature_columns = ("temperature_c", "vibration_mm_s", "power_draw_kw")
    rows = [reading(None, **dict(zip(feature_columns, point))) for point in points]
    rows += [row | {"machine_id": "too few"} for row in rows[-99:]]
    rows += [
        row | {"machine_id": "singular", "power_draw_kw": 1.0} for row in rows[:201]
    ]

    deviation = points[-1] - points.mean(axis=0)
    distance_sq = deviation @ np.linalg.inv(np.cov(points.T)) @ deviation
    outliers_df = detect_multivariate_outliers(make_staged_df(spark, rows))
    assert values(outliers_df) == [("m1", None, 1, -1, 0, pytest.approx(distance_sq))]


def test_clustering_assigns_each_point_to_nearest_centroid(spark):
    rng = np.random.default_rng(8)
    points = np.vstack(
        [rng.normal(centre, 1, (60, 3)) for centre in rng.uniform(0, 30, (5, 3))]
    )
    feature_columns = ("temperature_c", "vibration_mm_s", "power_draw_kw")
    rows = [
        reading(at(hours=n), **dict(zip(feature_columns, point)))
        for n, point in enumerate(points)
    ]
    modes_pdf = to_pandas(
        cluster_operating_modes(make_staged_df(spark, rows + INVALID_READINGS))
    ).sort_values("hour_timestamp")

    scaled = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [scaled[modes_pdf.mode_no == mode].mean(axis=0) for mode in range(5)]
    )
    min_distances = np.linalg.norm(scaled[:, None] - centroids, axis=2).min(axis=1)
    np.testing.assert_allclose(np.sqrt(modes_pdf.distance_sq), min_distances, atol=0.05)
    assert modes_pdf.distance_sq.mean() < 0.5


@pytest.mark.parametrize("distinct", [0, 1, 3, 5])
def test_low_cardinality_input_yields_one_cluster_per_distinct_point(spark, distinct):
    temperatures = [min(hour, distinct - 1) for hour in range(200 if distinct else 0)]
    rows = [
        reading(at(hours=n), temperature_c=float(t)) for n, t in enumerate(temperatures)
    ]
    modes_pdf = to_pandas(cluster_operating_modes(make_staged_df(spark, rows)))
    assert modes_pdf.mode_no.nunique() == distinct
    assert (modes_pdf.distance_sq < 1e-9).all()


def test_fault_risk_learns_degradation_without_lookahead_bias(spark, tmp_path):
    def run_backtest(rows, model_name):
        return backtest_fault_risk(
            make_staged_df(spark, rows), str(tmp_path / model_name)
        )

    rows = make_degrading_fleet()[0]
    cutoff = at(hours=80)
    risks_df = run_backtest(rows, "plain")
    scored_pdf = to_pandas(risks_df)
    assert (scored_pdf.hour_timestamp.min(), scored_pdf.hour_timestamp.max()) == (
        at(0, 71),
        at(0, 93),
    )
    assert compute_roc_auc(scored_pdf.fault_follows, scored_pdf.risk) > 0.95

    before_cutoff = f"hour_timestamp < TIMESTAMP_NTZ '{cutoff}'"
    perturbed_df = run_backtest(perturb_future_readings(rows, cutoff), "altered")
    assert_same_rows(perturbed_df.filter(before_cutoff), risks_df.filter(before_cutoff))


def test_fault_risk_is_50_percent_without_history(spark, tmp_path):
    readings_df = make_staged_df(
        spark, [reading(at(0)), reading(at(hours=2), status="error")]
    )
    risks_df = backtest_fault_risk(readings_df, str(tmp_path / "model"))
    assert values(risks_df) == [("m1", at(0), True, pytest.approx(0.5))]


def test_forecast_learns_site_seasonality_without_lookahead_bias(spark):
    rows = make_degrading_fleet()[0]
    cutoff = at(hours=80)
    forecasts_df = backtest_temperature_forecast(make_staged_df(spark, rows))
    scored_pdf = to_pandas(forecasts_df)
    assert len(scored_pdf) == 12 * 19
    assert (scored_pdf.forecast_temp_c - scored_pdf.actual_temp_c).abs().mean() < 0.5

    before_cutoff = f"hour_timestamp < TIMESTAMP_NTZ '{cutoff}'"
    perturbed_df = backtest_temperature_forecast(
        make_staged_df(spark, perturb_future_readings(rows, cutoff))
    )
    assert_same_rows(
        *[
            df.filter(before_cutoff).drop("actual_temp_c")
            for df in (perturbed_df, forecasts_df)
        ]
    )


def test_incident_types_are_predicted_from_readings_without_label_leakage(spark):
    symptoms = {
        "fault": {"status": "error"},
        "overheat": {"temperature_c": 80.0},
        "outage": None,
    }
    rows, incidents = list(INVALID_READINGS), []
    for incident_id in range(45):
        incident_type = list(symptoms)[incident_id % 3]
        start = at(10, hours=2 * incident_id)
        incidents.append(
            make_incident(
                incident_id,
                start,
                1,
                "mislabelled" if incident_id >= 32 else incident_type,
            )
        )
        rows.append(reading(start + timedelta(minutes=80)))
        if symptoms[incident_type]:
            rows.append(
                reading(start + timedelta(minutes=55), **symptoms[incident_type])
            )
    incidents_df = table(spark, "raw_incidents", incidents)
    predictions_df = backtest_incident_types(make_staged_df(spark, rows), incidents_df)
    assert values(predictions_df) == [
        (n, "mislabelled", list(symptoms)[n % 3]) for n in range(32, 45)
    ]


@pytest.mark.parametrize(("earlier", "predicted"), [(0, None), (1, "fault")])
def test_incident_classifier_handles_zero_or_one_training_samples(
    spark, earlier, predicted
):
    incidents = [
        make_incident(1, at(days=5), 0, "overload"),
        make_incident(2, at(0), 1, "fault"),
    ]
    incidents_df = table(spark, "raw_incidents", incidents[: 1 + earlier])
    assert values(backtest_incident_types(make_staged_df(spark, []), incidents_df)) == [
        (1, "overload", predicted)
    ]


def test_survival_samples_end_at_next_stoppage_or_are_censored_at_last_reading(spark):
    readings_df = make_staged_df(
        spark, [reading(at(hours=hour)) for hour in (0, 3, 30, 50)]
    )
    machines_df = stg_machines(
        table(
            spark, "raw_machines", [make_machine_record("m1", "2026-03-01", None)] * 2
        )
    )
    incidents = [
        make_incident(1, at(30, hours=3), 1, "maintenance"),
        make_incident(2, at(0, 40), 1, "overload"),
    ]
    samples_df = useful_life.build_survival_samples(
        readings_df, machines_df, table(spark, "raw_incidents", incidents)
    )
    columns = (
        "hour_timestamp",
        "age_days",
        "days_since_service",
        "hours_survived",
        "was_stopped",
    )
    assert values(samples_df, *columns) == [
        (at(hours=0), 7, 7, 3, True),
        (at(hours=3), 7, 7, 47, False),
        (at(hours=30), 8, 1, 20, False),
        (at(hours=50), 9, 2, 0, False),
    ]


def test_remaining_life_generalises_to_held_out_machines(spark):
    rows, faults = make_degrading_fleet()
    machines_df = stg_machines(
        table(spark, "raw_machines", [make_machine_record(f"m{n}") for n in range(12)])
    )
    incidents_df = table(spark, "raw_incidents", faults)
    samples_df = checkpoint(
        useful_life.build_survival_samples(
            make_staged_df(spark, rows), machines_df, incidents_df
        )
    )
    is_holdout = samples_df.machine_id.isin("m0", "m1", "m2", "m3")
    scored_pdf = to_pandas(
        useful_life.estimate_life_quantiles(
            samples_df.filter(~is_holdout), samples_df.filter(is_holdout)
        )
    )
    assert (scored_pdf[scored_pdf.has_error].hours_left == 0).all()

    uncensored_pdf = scored_pdf[scored_pdf.was_stopped & ~scored_pdf.has_error]
    assert (
        compute_roc_auc(uncensored_pdf.hours_survived <= 4, -uncensored_pdf.hours_left)
        > 0.9
    )
    assert (
        uncensored_pdf.hours_survived.between(
            uncensored_pdf.hours_left_p10, uncensored_pdf.hours_left_p90
        ).mean()
        > 0.7
    )


def test_remaining_life_is_null_without_observed_stoppages(spark):
    readings_df = make_staged_df(spark, [reading(at(0)), reading(at(hours=5))])
    machines_df = stg_machines(table(spark, "raw_machines", []))
    predictions_df = useful_life.predict_remaining_useful_life(
        readings_df, machines_df, table(spark, "raw_incidents", [])
    )
    assert values(predictions_df, "machine_id", "as_of", "hours_left") == [
        ("m1", at(hours=5), None)
    ]


def test_held_out_accuracy_on_realistic_fleet(spark):
    data_dir = get_test_data_dir("sf0.01")
    risks_pdf = to_pandas(learning.fault_risk(spark, data_dir))
    assert compute_roc_auc(risks_pdf.fault_follows, risks_pdf.risk) >= 0.8

    types_pdf = to_pandas(learning.incident_type_classifier(spark, data_dir))
    assert (types_pdf.actual_type == types_pdf.predicted_type).mean() >= 0.8

    forecasts_pdf = to_pandas(learning.temperature_forecast(spark, data_dir))
    errors_pdf = forecasts_pdf[["forecast_temp_c", "current_temp_c"]].sub(
        forecasts_pdf.actual_temp_c, 0
    )
    assert (
        errors_pdf.forecast_temp_c.abs().mean()
        <= 0.6 * errors_pdf.current_temp_c.abs().mean()
    )


def test_operating_mode_clusters_are_compact_and_non_empty_on_realistic_fleet(spark):
    modes_pdf = to_pandas(learning.operating_modes(spark, get_test_data_dir("sf0.01")))
    assert set(modes_pdf.mode_no) == set(range(5))
    assert modes_pdf.distance_sq.mean() <= 2


def test_clustering_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(behaviour, "_MODE_ITERATIONS", 0)
    monkeypatch.setattr(behaviour, "_MODE_SEEDS", (1, 2))
    with pytest.raises(RuntimeError, match="settled"):
        learning.operating_modes(spark, get_test_data_dir("sf0.001"))


def test_remaining_life_beats_constant_baseline_on_realistic_fleet_holdout(spark):
    models = Models(spark, get_test_data_dir("sf0.01"))
    incidents_df = models.raw("raw_incidents")
    samples_df = checkpoint(
        useful_life.build_survival_samples(
            models.stg_telemetry, models.stg_machines, incidents_df
        )
    )
    is_holdout = crc32("machine_id") % 3 == 0
    scored_pdf = to_pandas(
        useful_life.estimate_life_quantiles(
            samples_df.filter(~is_holdout),
            samples_df.filter(is_holdout & ~samples_df.has_error),
        )
    )
    labelled_pdf = scored_pdf[scored_pdf.was_stopped | (scored_pdf.hours_survived > 2)]
    # A constant prediction has a ROC AUC of 0.5.
    assert (
        compute_roc_auc(labelled_pdf.hours_survived <= 2, -labelled_pdf.hours_left)
        > 0.6
    )


def test_incident_features_are_unaffected_by_long_incident_on_another_machine(spark):
    readings_df = make_staged_df(
        spark, [reading(at(7 * n), temperature_c=float(n % 9)) for n in range(200)]
    )
    base_incidents = [
        make_incident(n, at(100 * n), 1 + n % 3, "fault") for n in range(10)
    ]

    def extract_features(incidents):
        features_df = with_incident_features(
            table(spark, "raw_incidents", incidents), readings_df
        )
        return [
            vector.toArray()
            for _, vector in values(features_df, "incident_id", "features")
        ][: len(base_incidents)]

    np.testing.assert_allclose(
        extract_features(
            [*base_incidents, make_incident(99, at(0), 8760, "fault", "other")]
        ),
        extract_features(base_incidents),
    )
