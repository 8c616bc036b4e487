"""Tests that compare each built-in query with its reference SQL."""

from __future__ import annotations

import re
from pathlib import Path

import pytest

from sensorloom.cli import get_builtin_queries
from sensorloom.operators.histories import MAX_MACHINE_ROWS
from sensorloom.operators.joins import MAX_BROADCAST_BYTES
from sensorloom.queries import (
    conform,
    dashboard,
    fleet,
    incidents,
    learning,
    models,
    quality,
    reliability,
    sensors,
    steps,
    storage,
    timelines,
)
from tests.builders import at, make_edge_case_tables, reading, values, write_data_folder
from tests.compare import assert_same_rows, get_test_data_dir, run_sql

REFERENCE_SQL_BY_QUERY = {
    conform.publish_source_files: conform.PUBLISHED_COUNTS_SQL,
    conform.mask_calibration: conform.MASKED_CALIBRATION_SQL,
    conform.conform_measures: conform.CONFORMED_MEASURES_SQL,
    conform.derive_machines: conform.DERIVED_MACHINES_SQL,
    dashboard.filter_options: dashboard.FILTER_OPTIONS_SQL,
    dashboard.fleet_overview: dashboard.FLEET_OVERVIEW_SQL,
    dashboard.status_cards: dashboard.STATUS_CARDS_SQL,
    dashboard.trend_series: dashboard.TREND_SERIES_SQL,
    dashboard.threshold_breaches: dashboard.THRESHOLD_BREACHES_SQL,
    dashboard.mean_throughput_availability: dashboard.MACHINE_MEANS_SQL,
    dashboard.recent_anomalies: dashboard.RECENT_ANOMALIES_SQL,
    dashboard.machine_snapshot: dashboard.MACHINE_SNAPSHOT_SQL,
    dashboard.normalized_metrics: dashboard.NORMALIZED_METRICS_SQL,
    dashboard.filter_fleet: dashboard.FILTERED_FLEET_SQL,
    dashboard.mean_throughput: dashboard.MEAN_THROUGHPUT_SQL,
    dashboard.mean_availability: dashboard.MEAN_AVAILABILITY_SQL,
    fleet.fleet_rollup: fleet.FLEET_ROLLUP_SQL,
    fleet.site_local_daily_rollup: fleet.SITE_LOCAL_DAYS_SQL,
    fleet.approx_top_error_sources: fleet.TOP_ERROR_SOURCES_SQL,
    incidents.tag_intervals: incidents.TAGGED_READINGS_SQL,
    incidents.exclude_intervals: incidents.READINGS_OUTSIDE_OUTAGES_SQL,
    incidents.outage_counts: incidents.OUTAGE_COUNTS_SQL,
    incidents.incident_downtime: incidents.INCIDENT_DOWNTIME_SQL,
    incidents.fault_survival_curves: incidents.SURVIVAL_CURVES_SQL,
    incidents.fault_precursors: incidents.FAULT_PRECURSORS_SQL,
    incidents.maintenance_effect: incidents.MAINTENANCE_EFFECT_SQL,
    incidents.unlogged_faults: incidents.UNLOGGED_FAULTS_SQL,
    incidents.incident_detection_recall: incidents.DETECTION_RECALL_SQL,
    incidents.alert_threshold_sweep: incidents.THRESHOLD_SWEEP_SQL,
    learning.clipped_baselines: learning.CLIPPED_BASELINES_SQL,
    learning.vibration_drift_cusum: learning.VIBRATION_DRIFT_SQL,
    learning.power_model_fit: learning.POWER_MODEL_SQL,
    learning.multivariate_outliers: learning.MULTIVARIATE_OUTLIERS_SQL,
    models.stg_telemetry: models.STG_TELEMETRY_SQL,
    models.stg_machines: models.STG_MACHINES_SQL,
    models.int_hourly_metrics: models.HOURLY_METRICS_SQL,
    models.int_anomaly_detection: models.ANOMALIES_SQL,
    models.mart_anomaly_events: models.ANOMALY_EVENTS_SQL,
    models.mart_hourly_dashboard: models.HOURLY_DASHBOARD_SQL,
    models.mart_equipment_health: models.EQUIPMENT_HEALTH_SQL,
    models.build_models: models.MODEL_INVENTORY_SQL,
    quality.quality_report: quality.QUALITY_REPORT_SQL,
    quality.run_check_suite: quality.STRICT_SUITE_OUTCOMES_SQL,
    quality.check_not_null: quality.NULL_KEYS_SQL,
    quality.check_unique: quality.DUPLICATE_MACHINES_SQL,
    quality.check_accepted_values: quality.INVALID_STATUSES_SQL,
    quality.lookup_mismatch_audit: quality.LOOKUP_MISMATCHES_SQL,
    quality.register_audit: quality.REGISTER_FINDINGS_SQL,
    quality.late_arrival_report: quality.LATE_ARRIVALS_SQL,
    reliability.fault_reliability: reliability.FAULT_RELIABILITY_SQL,
    reliability.energy_per_sample: reliability.ENERGY_PER_SAMPLE_SQL,
    reliability.alert_episodes: reliability.ALERT_EPISODES_SQL,
    reliability.error_code_pareto: reliability.ERROR_CODE_PARETO_SQL,
    reliability.calibration_compliance: reliability.CALIBRATION_COMPLIANCE_SQL,
    sensors.stuck_sensor_runs: sensors.STUCK_SENSOR_RUNS_SQL,
    sensors.interpolate_glitches: sensors.INTERPOLATED_GLITCHES_SQL,
    sensors.slow_overheat_trend: sensors.SLOW_OVERHEAT_SQL,
    sensors.peer_deviation: sensors.PEER_DEVIATION_SQL,
    steps.rolling_baseline: steps.ROLLING_BASELINE_SQL,
    steps.parse_reading_time: steps.PARSED_TIMES_SQL,
    steps.null_sentinel: steps.NULLED_GLITCHES_SQL,
    steps.parse_dates: models.STG_MACHINES_SQL,
    steps.drop_glitches: steps.USABLE_READINGS_SQL,
    steps.flag_temperature: steps.TEMPERATURE_FLAGS_SQL,
    steps.flag_vibration: steps.VIBRATION_FLAGS_SQL,
    steps.flag_error_state: steps.ERROR_FLAGS_SQL,
    steps.score_severity: models.SCORED_READINGS_SQL,
    steps.label_alerts: steps.ALERT_LEVELS_SQL,
    steps.with_error_description: steps.READINGS_WITH_ERROR_DESCRIPTION_SQL,
    steps.newest_first: steps.NEWEST_ANOMALIES_SQL,
    steps.hourly_sensor_stats: steps.HOURLY_SENSOR_STATS_SQL,
    steps.hourly_status_counts: steps.HOURLY_STATUS_COUNTS_SQL,
    steps.order_by_machine_hour: steps.ORDERED_HOURS_SQL,
    steps.with_machine_info: steps.HOURLY_WITH_MACHINE_INFO_SQL,
    steps.latest_hour: steps.LATEST_HOUR_SQL,
    steps.current_metrics: models.CURRENT_METRICS_SQL,
    steps.trailing_hours: models.TRAILING_HOURS_SQL,
    steps.trailing_summary: models.TRAILING_SUMMARY_SQL,
    steps.with_trailing_summary: steps.CURRENT_WITH_SUMMARY_SQL,
    steps.classify_health: steps.HOURLY_HEALTH_STATUS_SQL,
    storage.ingest_register_files: storage.REGISTER_RECORDS_SQL,
    storage.quarantine_bad_lines: storage.QUARANTINED_LINES_SQL,
    storage.json_field_drift: storage.SCHEMA_DRIFT_SQL,
    storage.export_readings_ndjson: storage.EXPORTED_READINGS_SQL,
    storage.export_lookup_arrays: storage.EXPORTED_LOOKUPS_SQL,
    storage.partition_readings_by_date: storage.DATE_INVENTORY_SQL,
    storage.upsert_corrected_readings: storage.CORRECTED_READINGS_SQL,
    storage.upsert_machine_register: storage.MERGED_REGISTER_SQL,
    storage.expire_old_readings: storage.DAILY_HISTORY_SQL,
    storage.stamp_ingestion: storage.LOAD_REPORT_SQL,
    storage.replace_table: models.STG_TELEMETRY_SQL,
    storage.materialize: models.HOURLY_METRICS_SQL,
    storage.read_mart: models.HOURLY_DASHBOARD_SQL,
    storage.load_counts: storage.LOAD_COUNTS_SQL,
    timelines.machine_placement_history: timelines.PLACEMENT_HISTORY_SQL,
    timelines.status_spells: timelines.STATUS_INTERVALS_SQL,
    timelines.connectivity_gaps: timelines.CONNECTIVITY_GAPS_SQL,
    timelines.shared_outage_groups: timelines.SHARED_OUTAGE_GROUPS_SQL,
    timelines.hourly_coverage_grid: timelines.COVERAGE_GRID_SQL,
    timelines.health_history: timelines.HEALTH_HISTORY_SQL,
}

# These have no single correct result in SQL, so their properties are tested elsewhere.
QUERIES_WITHOUT_REFERENCE_SQL = {
    fleet.approx_active_machines,
    fleet.approx_sensor_percentiles,
    learning.fault_risk,
    learning.incident_type_classifier,
    learning.operating_modes,
    learning.remaining_useful_life,
    learning.short_term_life,
    learning.temperature_change_points,
    learning.temperature_forecast,
    quality.profile_warehouse,
    storage.compact_reading_store,
    storage.ingest_extra_fields,
    storage.sample_record,
}

MACHINE_ORDERED_QUERIES = [
    models.int_anomaly_detection,
    reliability.energy_per_sample,
    reliability.fault_reliability,
    sensors.interpolate_glitches,
    sensors.stuck_sensor_runs,
    timelines.machine_placement_history,
    timelines.status_spells,
]

EDGE_CASE_QUERIES = [
    dashboard.filter_options,
    dashboard.fleet_overview,
    dashboard.trend_series,
    fleet.fleet_rollup,
    fleet.site_local_daily_rollup,
    incidents.alert_threshold_sweep,
    incidents.fault_precursors,
    incidents.incident_detection_recall,
    incidents.incident_downtime,
    incidents.maintenance_effect,
    incidents.outage_counts,
    incidents.tag_intervals,
    incidents.unlogged_faults,
    quality.register_audit,
    reliability.alert_episodes,
    timelines.connectivity_gaps,
    timelines.hourly_coverage_grid,
    timelines.shared_outage_groups,
]


def name_of(query) -> str:
    return query.__name__


@pytest.fixture(scope="module")
def awkward_folder(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables()
    )


def assert_matches_reference_sql(spark, query, data_dir):
    assert_same_rows(
        query(spark, data_dir), run_sql(REFERENCE_SQL_BY_QUERY[query], data_dir)
    )


def test_every_query_has_reference_sql_or_is_exempt():
    assert (
        set(get_builtin_queries().values())
        == set(REFERENCE_SQL_BY_QUERY) | QUERIES_WITHOUT_REFERENCE_SQL
    )


def test_every_query_is_documented():
    jobs_doc = (Path(__file__).parents[1] / "JOBS.md").read_text(encoding="utf-8")
    assert set(re.findall(r"^\| `(\w+)` \|", jobs_doc, re.MULTILINE)) == set(
        get_builtin_queries()
    )


@pytest.mark.parametrize("query", REFERENCE_SQL_BY_QUERY, ids=name_of)
def test_matches_reference_sql_on_small_dataset(spark, query):
    assert_matches_reference_sql(spark, query, get_test_data_dir("sf0.001"))


@pytest.mark.parametrize("query", MACHINE_ORDERED_QUERIES, ids=name_of)
@pytest.mark.parametrize(
    "broadcast_bytes", [1_000_000, 0], ids=["by_slot", "by_range_sort"]
)
def test_matches_reference_sql_with_small_history_chunks(
    spark, configure, awkward_folder, query, broadcast_bytes
):
    configure(MAX_MACHINE_ROWS, 100)
    configure(MAX_BROADCAST_BYTES, broadcast_bytes)
    assert_matches_reference_sql(spark, query, awkward_folder)


@pytest.mark.parametrize("query", EDGE_CASE_QUERIES, ids=name_of)
def test_matches_reference_sql_on_edge_cases_without_broadcast(
    spark, configure, awkward_folder, query
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(MAX_BROADCAST_BYTES, 0)
    assert_matches_reference_sql(spark, query, awkward_folder)


@pytest.mark.parametrize(
    ("query", "order"),
    [
        (steps.order_by_machine_hour, ("machine_id", "hour_timestamp")),
        (models.mart_hourly_dashboard, ("machine_id", "hour_timestamp")),
        (dashboard.trend_series, ("selection_id", "hour_timestamp", "machine_id")),
    ],
)
def test_output_is_sorted_with_nulls_last(spark, awkward_folder, query, order):
    sort_keys = [
        [(row[c] is None, row[c]) for c in order]
        for row in query(spark, awkward_folder).collect()
    ]
    assert any((True, None) in key for key in sort_keys)
    assert sort_keys == sorted(sort_keys)


def test_hourly_value_equal_to_warning_threshold_is_not_a_breach(spark, tmp_path):
    measurements = [(80.0, 5.0), (80.01, 5.0), (80.0, 5.001)]
    rows = [
        reading(at(hours=n), temperature_c=t, vibration_mm_s=v)
        for n, (t, v) in enumerate(measurements)
    ]
    flagged_df = dashboard.threshold_breaches(
        spark, write_data_folder(tmp_path, raw_telemetry=rows)
    )
    assert [row[-2:] for row in values(flagged_df)] == [
        (False, False),
        (True, False),
        (False, True),
    ]
