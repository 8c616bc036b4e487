"""Boundary tests for the analysis reports, using hand-computed expected rows."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql.functions import spark_partition_id

from sensorloom.analysis import (
    audits,
    fleet,
    incidents,
    reliability,
    sensors,
    survival,
    timelines,
)
from sensorloom.config import OUTAGE_INCIDENT_TYPE
from sensorloom.operators.staging import stg_machines
from tests.builders import (
    at,
    make_incident,
    make_machine_record,
    reading,
    make_staged_df,
    table,
    values,
)


def test_gap_is_marked_logged_only_if_an_outage_overlaps_it(spark):
    readings = make_staged_df(
        spark, [reading(at(minutes)) for minutes in (0, 15, 60, 120, 180.5)]
    )
    incidents_df = table(
        spark, "raw_incidents", [make_incident(1, at(60), 1, OUTAGE_INCIDENT_TYPE)]
    )
    assert values(
        timelines.find_connectivity_gaps(readings, incidents_df).drop("machine_id")
    ) == [
        (at(15), at(60), 2700, False),
        (at(60), at(120), 3600, True),
        (at(120), at(180.5), 3630, False),
    ]


def test_outage_groups_are_transitive_across_sites_and_days(spark):
    reconnects = {
        "c": [(at(61), "North")],
        "b": [(at(74), "North"), (at(days=1), "South")],
        "a": [(at(14, days=1), "South")],
        "a quarter later": [(at(75), "North")],
        "elsewhere": [(at(61), "East")],
        "nowhere": [(at(61), None)],
        "nowhere too": [(at(61), None)],
        "never away": [(at(30), "North"), (at(60), "North")],
    }
    rows = [reading(at(0), machine) for machine in reconnects]
    rows += [
        reading(time, m, site=site)
        for m, events in reconnects.items()
        for time, site in events
    ]
    groups = timelines.find_shared_outage_groups(make_staged_df(spark, rows))
    assert values(groups) == [(machine, "a", 3) for machine in "abc"]


def test_any_error_marks_timestamp_down_and_duration_is_capped_at_15_minutes(spark):
    statuses = [
        (0, "error"),
        (6, "running"),
        (60, "running"),
        (60, "error"),
        (72, "error"),
    ]
    rows = [reading(at(minutes), status=status) for minutes, status in statuses]
    actual = reliability.fault_reliability(
        make_staged_df(spark, [*rows, reading(machine="sound")])
    )
    assert values(actual) == [
        ("m1", 2, 0.25, 0.3, 0.125, 0.15),
        ("sound", 0, 0, 0, None, None),
    ]


def test_energy_is_attributed_to_interval_start_date(spark):
    rows = [
        reading(at(-6)),
        reading(at(-6), power_draw_kw=20.0, throughput_samples_hr=-1),
    ]
    actual = reliability.energy_per_sample(
        make_staged_df(spark, [*rows, reading(at(9))])
    )
    assert values(actual.drop("machine_id")) == [
        (date(2026, 3, 7), 5, 7.5, pytest.approx(2 / 3)),
        (date(2026, 3, 8), 0, 0, None),
    ]


def test_finds_last_reading_before_fault_regardless_of_age(spark):
    vibrations = [
        (at(days=-90), 1.0),
        (at(days=-90), 4.0),
        (at(days=-90), None),
        (at(30), 9.0),
    ]
    readings = make_staged_df(
        spark, [reading(time, vibration_mm_s=level) for time, level in vibrations]
    )
    start_times = [at(30), at(31), at(days=-90)]
    faults = [
        make_incident(incident_id, start, 1, "fault")
        for incident_id, start in enumerate(start_times)
    ]
    actual = incidents.compute_fault_precursors(
        readings, table(spark, "raw_incidents", faults)
    )
    assert values(
        actual.drop("machine_id", "warnings_last_hour", "vibration_earlier")
    ) == [
        (0, at(days=-90), 4, None),
        (1, at(30), 9, 9),
        (2, None, None, None),
    ]


def test_glitches_are_interpolated_only_between_nearby_readings(spark):
    temperatures = {-1: None, 0: 50.0, 10: -9999.0, 30: 80.0, 31: None, 60.5: 80.0}
    rows = [
        reading(at(minutes), temperature_c=value)
        for minutes, value in temperatures.items()
    ]
    assert values(
        sensors.interpolate_glitches(make_staged_df(spark, rows)).drop("machine_id")
    ) == [
        (at(-1), None, at(0), None),
        (at(10), at(0), at(30), 60),
        (at(31), at(30), at(60.5), None),
    ]


def test_robust_z_score_is_null_when_peer_mad_is_zero(spark):
    means = {"spread": [50.0, 51.0, 53.0, 90.0], "alike": [50.1, 50.1, 70.0]}
    rows = [
        reading(machine=f"{model} {n}", model=model, temperature_c=mean)
        for model, group in means.items()
        for n, mean in enumerate(group)
    ]
    scored_df = sensors.score_peer_deviation(make_staged_df(spark, rows)).filter(
        "avg_temp_c > 60"
    )
    assert values(scored_df, "peer_median", "peer_mad", "robust_z", "is_outlier") == [
        (50.1, 0, None, False),
        (52, 1.5, pytest.approx(38 / 1.5 / 1.4826), True),
    ]


def test_local_dates_respect_dst_and_historical_offsets(spark):
    timezones = {"Toronto": "America/Toronto", "Monrovia": "Africa/Monrovia"}
    sites = table(
        spark, "raw_sites", [{"site": s, "timezone": tz} for s, tz in timezones.items()]
    )
    rows = [reading(at(hours=4.5, days=day), site="Toronto") for day in (0, 1)]
    rows += [
        reading(datetime(1970, 1, 2, 0, 44, second), site="Monrovia")
        for second in (29, 30)
    ]
    daily_df = fleet.build_site_local_daily_rollup(
        make_staged_df(spark, [*rows, reading(site="Unlisted")]), sites
    )
    assert values(daily_df, "site", "local_date") == [
        ("Monrovia", date(1970, 1, 1)),
        ("Monrovia", date(1970, 1, 2)),
        ("Toronto", date(2026, 3, 7)),
        ("Toronto", date(2026, 3, 9)),
        ("Unlisted", date(2026, 3, 8)),
    ]


def test_lateness_thresholds_are_exclusive_and_reopened_hours_count_once(spark):
    rows = [reading(at(0), _ingested_at=at(lag)) for lag in (-5, 15, 120, 120.5, 1441)]
    rows.append(reading(at(0), None, _ingested_at=at(121)))
    assert values(audits.build_late_arrival_report(make_staged_df(spark, rows))) == [
        ("North", 6, 4, 3, 1, 1441 * 60, 1)
    ]


def test_long_downtime_is_exact_or_raises_overflow(spark):
    def compute_downtime(hours):
        incidents_df = table(
            spark, "raw_incidents", [make_incident(1, at(0), hours, "fault")]
        )
        return values(incidents.compute_incident_downtime(incidents_df), "down_hours")

    assert compute_downtime(100_000_000) == [100_000_000]
    with pytest.raises(Exception, match="(?i)overflow"):
        compute_downtime(10**15)


def test_zero_duration_maintenance_has_before_and_after_metrics(spark):
    readings = make_staged_df(
        spark,
        [reading(at(29), vibration_mm_s=4.0), reading(at(30), vibration_mm_s=2.0)],
    )
    incidents_df = table(
        spark, "raw_incidents", [make_incident(1, at(30), 0, "maintenance")]
    )
    assert values(incidents.measure_maintenance_effect(readings, incidents_df)) == [
        (1, "m1", at(30), 0, 4, 2, 50, 50, 0, 0)
    ]


def test_errors_near_zero_duration_fault_count_as_logged(spark):
    readings = make_staged_df(
        spark, [reading(at(minute), status="error") for minute in (0, 5, 30, 58)]
    )
    incidents_df = table(
        spark,
        "raw_incidents",
        [make_incident(1, at(3), 0, "fault"), make_incident(2, at(49), 0, "fault")],
    )
    assert values(incidents.find_unlogged_faults(readings, incidents_df)) == [
        ("m1", at(30), at(30), 1)
    ]


def test_registry_audit_counts_incomplete_readings_as_reported(spark):
    rows = [
        reading(machine="no model", model=None),
        reading(None, "no time"),
        reading(machine="moved"),
    ]
    rows.append(reading(at(5), "moved", site=None))
    registry = [
        make_machine_record(name, model="Unit-X1")
        for name in ("no model", "no time", "no time", "moved", "spare")
    ]
    actual = audits.audit_machine_registry(
        make_staged_df(spark, rows),
        stg_machines(table(spark, "raw_machines", registry)),
    )
    assert values(actual, "machine_id", "finding", "last_seen") == [
        ("moved", "other_site", at(0)),
        ("no time", "listed_twice", None),
        ("spare", "never_reported", None),
    ]


def test_multi_year_gap_fill_is_distributed_across_partitions(spark):
    grid = timelines.build_hourly_coverage_grid(
        make_staged_df(spark, [reading(at(0)), reading(at(days=3650))])
    )
    rows_per_partition = values(grid.groupBy(spark_partition_id()).count(), "count")
    assert sum(rows_per_partition) == grid.distinct().count() == 3650 * 24 + 1
    assert max(rows_per_partition) < sum(rows_per_partition) / 2


def test_survival_counts_faults_and_censors_maintenance_and_open_runs(spark):
    events = [
        (0, "maintenance"),
        (25, "fault"),
        (25, "maintenance"),
        (51, "maintenance"),
        (51.5, "fault"),
    ]
    incident_rows = [
        make_incident(n, at(hours=hour), 1, kind)
        for n, (hour, kind) in enumerate([*events, (100, "fault")])
    ]
    incident_rows.append(make_incident(9, at(0), 1, "fault", "no model"))
    rows = [
        reading(at(0), model="old"),
        reading(at(1)),
        reading(at(days=9), model=None),
    ]
    rows.append(reading(at(days=9), "no model", model=None))
    runs = survival.build_service_runs(
        make_staged_df(spark, rows), table(spark, "raw_incidents", incident_rows)
    )
    assert values(survival.estimate_survival_curves(runs)) == [
        ("Unit-X1", 1, 4, 1, 0, 0.75),
        ("Unit-X1", 2, 3, 1, 1, pytest.approx(0.5)),
        ("Unit-X1", 5, 1, 0, 1, pytest.approx(0.5)),
    ]
