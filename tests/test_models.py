"""Test staging, the hourly rollup, anomaly detection and health classification against hand-computed results."""

from __future__ import annotations

import math
import random
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException

from sensorloom.config import AnomalyRules, HealthThresholds
from sensorloom.operators import anomalies, health
from sensorloom.operators.hourly import int_hourly_metrics, mart_hourly_dashboard
from sensorloom.operators.staging import stg_machines
from tests.builders import (
    at,
    make_edge_case_readings,
    make_machine_record,
    reading,
    make_staged_df,
    table,
    values,
)
from tests.compare import assert_same_rows

MEASURES = (
    "temperature_c",
    "vibration_mm_s",
    "power_draw_kw",
    "throughput_samples_hr",
    "status",
)

SINGLE_MACHINE_READINGS = [
    reading(at(minutes), **dict(zip(MEASURES, row)))
    for minutes, *row in [
        (0, 60.0, 2.0, 10.0, 30, "running"),
        (0.5, -9999.0, 4.0, 12.0, 0, "error"),
        (30, 70.0, 3.0, 14.0, 0, "calibrating"),
        (59.5, 80.0, 3.0, 12.0, 50, "running"),
        (60, -9999.0, 2.0, 10.0, 40, "running"),
    ]
]


def make_reading_series(machine_id, **columns):
    rows = zip(*columns.values())
    return [
        reading(at(n), machine_id, **dict(zip(columns, row)))
        for n, row in enumerate(rows)
    ]


def build_health_mart(spark, readings, machine_records=(), **options):
    machines_df = stg_machines(table(spark, "raw_machines", machine_records))
    hourly_df = int_hourly_metrics(make_staged_df(spark, readings))
    return health.mart_equipment_health(hourly_df, machines_df, **options)


def test_only_exact_temperature_sentinel_becomes_null(spark):
    rows = make_reading_series(
        "m1", temperature_c=[-9999.0, -9998.99], vibration_mm_s=[-9999.0, -9999.0]
    )
    assert values(make_staged_df(spark, rows), "temperature_c", "vibration_mm_s") == [
        (-9998.99, -9999.0),
        (None, -9999.0),
    ]


def test_timestamps_are_normalised_to_utc_across_formats(spark):
    raw_timestamps = [
        "2026-03-08T02:30:00.000001Z",
        "2026-03-08 02:30:00.000001",
        "2026-03-08T08:15:00.000001+05:45",
        "2026-03-07T21:30:00.000001-05:00",
    ]
    timestamps = values(
        make_staged_df(spark, make_reading_series("m1", timestamp=raw_timestamps)),
        "reading_timestamp",
    )
    assert timestamps == [datetime(2026, 3, 8, 2, 30, 0, 1)] * 4


@pytest.mark.parametrize("ansi", [True, False])
def test_malformed_timestamps_and_dates_fail_the_job(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    with pytest.raises(PySparkException, match="Malformed time: noon"):
        make_staged_df(spark, [reading(timestamp="noon")]).collect()
    with pytest.raises(PySparkException, match="Malformed date: 2025-02-30"):
        stg_machines(
            table(spark, "raw_machines", [make_machine_record("m1", "2025-02-30")])
        ).collect()


def test_hour_truncation_uses_utc_in_dst_gap_and_before_epoch(spark):
    rows = [
        reading(at(hours=2.5)),
        reading(datetime(1969, 12, 31, 23, 59, 59, 5)),
        reading(None),
    ]
    hours = values(int_hourly_metrics(make_staged_df(spark, rows)), "hour_timestamp")
    assert hours == [datetime(1969, 12, 31, 23), at(hours=2), None]


def test_hourly_metrics_skip_glitches_but_count_them(spark):
    hourly_df = int_hourly_metrics(make_staged_df(spark, SINGLE_MACHINE_READINGS)).drop(
        "machine_id", "site", "model"
    )
    assert values(hourly_df) == [
        (at(0), 70, 60, 80, 3, 4, 12, 14, 20, 50, 1, 1, 4),
        (at(60), None, None, None, 2, 2, 10, 10, 40, 100, 0, 1, 1),
    ]


def test_error_on_glitched_reading_and_rise_at_threshold_are_not_anomalies(spark):
    assert (
        anomalies.int_anomaly_detection(
            make_staged_df(spark, SINGLE_MACHINE_READINGS)
        ).count()
        == 0
    )


def test_baseline_window_spans_61_rows_regardless_of_time_gaps(spark):
    rows = [reading(at(0), temperature_c=111.0)]
    rows += [reading(at(n, hours=3 * (n > 20))) for n in range(1, 62)]
    baselines_df = anomalies.add_rolling_baseline(make_staged_df(spark, rows))
    means = [
        mean
        for _, mean in values(baselines_df, "reading_timestamp", "rolling_avg_temp")
    ]
    assert (means[0], means[60], means[61]) == (111, 51, 50)


@pytest.mark.parametrize("outlier", [0.0, 1e9, 1e300, float("nan")])
def test_baselines_retain_precision_after_outlier_leaves_window(spark, outlier):
    rng = random.Random(9)
    vibrations = [outlier, *[rng.uniform(0, 100) for _ in range(20_000)], *[0.0] * 61]
    baselines_df = anomalies.add_rolling_baseline(
        make_staged_df(spark, make_reading_series("m1", vibration_mm_s=vibrations))
    )
    means = [
        mean
        for _, mean in values(
            baselines_df, "reading_timestamp", "rolling_avg_vibration"
        )
    ]
    expected_means = [
        math.fsum(vibrations[end - 60 : end + 1]) / 61
        for end in range(61, len(vibrations))
    ]
    assert means[61:] == pytest.approx(expected_means, abs=1e-12)
    assert means[-1] == 0


def test_anomaly_flags_use_strict_thresholds_and_ignore_decreases(spark):
    rows = [
        *make_reading_series("at limit", temperature_c=[50.0, 70.0]),
        *make_reading_series("at limit but for rounding", temperature_c=[50.1, 70.1]),
        *make_reading_series("hot", temperature_c=[50.0, 70.5]),
        *make_reading_series("cooled", temperature_c=[70.0, 20.0]),
        *make_reading_series("doubled", vibration_mm_s=[1.0, 1.0, 4.0]),
        *make_reading_series("shaking", vibration_mm_s=[1.0, 1.0, 7.0]),
        *make_reading_series("unmeasured", vibration_mm_s=[1.0, 1.0, None]),
        *make_reading_series("warned", status=["warning", "ERROR", None]),
        *make_reading_series(
            "wrecked",
            temperature_c=[50.0, 50.0, 80.0],
            vibration_mm_s=[1.0, 1.0, 7.0],
            status=["running", "running", "error"],
        ),
    ]
    anomalies_df = anomalies.int_anomaly_detection(make_staged_df(spark, rows))
    assert values(
        anomalies_df, "machine_id", *anomalies.FLAG_COLUMNS, "anomaly_severity"
    ) == [
        ("hot", True, False, False, 1),
        ("shaking", False, True, False, 1),
        ("wrecked", True, True, True, 3),
    ]


def test_anomaly_rules_are_configurable(spark):
    readings_df = make_staged_df(
        spark, make_reading_series("m1", temperature_c=[0.0, 50.0, 53.0, 54.0])
    )
    anomalies_df = anomalies.int_anomaly_detection(
        readings_df, AnomalyRules(preceding=1, temp_delta=1)
    )
    assert values(anomalies_df, "temperature_c") == [50, 53]


def test_models_are_independent_of_row_order_and_partitioning(spark):
    rows = make_edge_case_readings()
    coalesced_df = make_staged_df(spark, rows).coalesce(1)
    shuffled_df = make_staged_df(spark, rows[::-1]).repartition(7)
    for model in (int_hourly_metrics, anomalies.int_anomaly_detection):
        assert_same_rows(model(coalesced_df), model(shuffled_df))
    assert sum(values(int_hourly_metrics(shuffled_df), "reading_count")) == len(rows)


def test_alert_levels(spark):
    labelled_df = anomalies.label_alerts(spark.range(4).toDF("anomaly_severity"))
    assert [level for _, level in values(labelled_df)] == [
        "info",
        "warning",
        "critical",
        "critical",
    ]


def test_events_are_sorted_newest_first_with_error_descriptions(spark):
    error_codes_df = table(
        spark, "raw_error_codes", [{"code": "E1", "description": "Jam"}]
    )
    rows = make_reading_series("m1", status=["error"] * 2, error_code=["E1", "e1"])
    anomalies_df = anomalies.int_anomaly_detection(
        make_staged_df(spark, [reading(None, status="error"), *rows])
    )
    events = anomalies.sort_newest_first(
        anomalies.mart_anomaly_events(anomalies_df, error_codes_df)
    ).collect()
    assert [(e.reading_timestamp, e.error_description) for e in events] == [
        (at(1), None),
        (at(0), "Jam"),
        (None, None),
    ]


def test_health_classification_at_threshold_boundaries(spark):
    hourly_df = spark.sql("""
        VALUES (75D, 5D, 80D, 0, 'healthy'), (85, 5, 80, 0, 'warning'),
               (85.25, 5, 80, 0, 'critical'), (75, 5.25, 80, 0, 'warning'),
               (75, 5, 79, 0, 'warning'), (75, 5, 80, 1, 'critical'),
               (75 + 1e-12, 5, 80, 0, 'healthy'), (NULL, NULL, 100, 0, 'healthy')
        AS hours (avg_temp_c, avg_vibration, running_pct, error_count, expected)
        """)
    assert (
        health.classify_health(hourly_df)
        .filter("NOT health_status <=> expected")
        .collect()
        == []
    )


def test_machine_stays_healthy_when_temperature_sensor_fails(spark):
    [row] = build_health_mart(spark, SINGLE_MACHINE_READINGS).collect()
    assert (row.health_status, row.current_temp, row.last_reading_time) == (
        "healthy",
        None,
        at(60),
    )
    summary = [value for name, value in row.asDict().items() if name.endswith("_24h")]
    assert summary == [70, 80, 2.5, 11, 75, 1, 2]


def test_24h_window_spans_25_hourly_buckets_ending_at_latest_fleet_hour(spark):
    rows = [reading(at(hours=hour), status="error") for hour in range(48)]
    mart_df = build_health_mart(spark, [*rows, reading(at(hours=10), "silent")])
    assert values(mart_df, "machine_id", "total_errors_24h") == [
        ("m1", 25),
        ("silent", None),
    ]


def test_site_changes_and_duplicate_machine_records_fan_out_health_rows(spark):
    rows = [
        reading(at(0), "moved", site="North"),
        reading(at(9), "moved", site="South"),
        reading(at(0), "listed twice"),
        reading(at(0), None),
        reading(None, "never timed"),
    ]
    mart_df = build_health_mart(spark, rows, [make_machine_record("listed twice")] * 2)
    assert values(mart_df, "machine_id", "site", "install_date") == [
        *[("listed twice", "North", date(2024, 1, 1))] * 2,
        ("moved", "North", None),
        ("moved", "South", None),
    ]


def test_health_thresholds_are_configurable(spark):
    mart_df = build_health_mart(
        spark, [reading()], thresholds=HealthThresholds(critical_temp=49)
    )
    assert values(mart_df, "health_status") == ["critical"]


def test_null_machine_id_matches_no_machine_record(spark):
    hourly_df = int_hourly_metrics(make_staged_df(spark, [reading(machine=None)]))
    machines_df = stg_machines(
        table(
            spark,
            "raw_machines",
            [make_machine_record(None), make_machine_record("spare")],
        )
    )
    mart_df = mart_hourly_dashboard(hourly_df, machines_df)
    assert values(mart_df, "machine_id", "install_date") == [(None, None)]
