"""End-to-end tests from source files to marts, checks and panels, using the jobs and the CLI."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from sensorloom import schemas
from sensorloom.cli import main
from sensorloom.operators import dashboard
from sensorloom.plans.models import MODELS, build_models, open_warehouse
from sensorloom.plans.panels import PANELS, View
from sensorloom.queries import storage
from sensorloom.sources.tables import read_mart, get_table_path
from tests.builders import at, make_machine_record, table, values, write_data_folder
from tests.compare import get_test_data_dir, run_sql
from tests.warehouses import FLEET_READINGS, write_source_root

# A fake URI on an object store for which no connector is installed.
UNREACHABLE_PATH = "s3a://example-bucket/telemetry"


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    source_root = write_source_root(tmp_path_factory.mktemp("root"), FLEET_READINGS)
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    command = [
        "refresh",
        "--root",
        UNREACHABLE_PATH,
        "--root",
        source_root,
        "--warehouse",
        warehouse_dir,
    ]
    assert main(command, spark) == 0
    return warehouse_dir


def test_site_filter_does_not_affect_event_count(spark, warehouse):
    assert values(PANELS["overview"](View(spark, warehouse))) == [(3, 1, 0, 2, 80)]
    assert values(PANELS["overview"](View(spark, warehouse, ["odd"], []))) == [
        (0, 0, 0, 0, 40)
    ]


def test_machine_and_site_filters_must_both_match(spark, warehouse):
    view = View(spark, warehouse, machines=["even", "odd", "ODD"], sites=["North"])
    for panel in ("cards", "trends", "breaches", "throughput", "availability"):
        assert set(values(PANELS[panel](view), "machine_id")) == {"odd"}


def test_filter_options_are_sorted(spark, warehouse):
    options = PANELS["machines"](View(spark, warehouse)).collect()
    assert [row.machine_id for row in options] == ["even", "odd", "steady"]


def test_recent_anomalies_returns_latest_fifty_overall(spark, warehouse):
    events = PANELS["anomalies"](View(spark, warehouse, sites=[])).collect()
    assert [event.reading_timestamp for event in events] == [
        at(n) for n in range(79, 29, -1)
    ]


def test_normalized_metrics_are_below_one_and_zero_for_constant_series(
    spark, warehouse
):
    view = View(spark, warehouse)
    normalized_df = dashboard.normalized_metrics(view.hourly, "steady")
    assert values(normalized_df, "norm_temp") == pytest.approx(
        [0, 0.499975, 0.999950], abs=1e-6
    )
    assert values(normalized_df, "norm_power") == [0, 0, 0]
    assert values(dashboard.machine_snapshot(view.health, "steady")) == [
        ("steady", 30, 1, 10, 0)
    ]


def test_cli_runs_panels_and_queries(spark, warehouse, tmp_path, capsys):
    assert (
        main(["panel", "cards", "--warehouse", warehouse, "--site", "South"], spark)
        == 0
    )
    stdout = capsys.readouterr().out
    assert "even" in stdout and "steady" not in stdout

    output_path = str(tmp_path / "pareto")
    main(
        [
            "query",
            "error_code_pareto",
            "--data-dir",
            warehouse,
            "--output",
            output_path,
        ],
        spark,
    )
    assert values(spark.read.parquet(output_path), "error_description") == ["Jam", None]


def test_cli_runs_publish_ingest_build_and_check_in_sequence(spark, tmp_path):
    data_dir = write_data_folder(tmp_path / "data", raw_telemetry=FLEET_READINGS)
    source_root = str(tmp_path / "root")
    warehouse_dir = str(tmp_path / "warehouse")
    commands = [
        ["publish", "--data-dir", data_dir, "--target", source_root],
        ["ingest", "--root", source_root, "--warehouse", warehouse_dir],
        ["build", "--warehouse", warehouse_dir],
        ["check", "--warehouse", warehouse_dir],
    ]
    assert [main(command, spark) for command in commands] == [0] * 4
    assert View(spark, warehouse_dir).events.count() == 80


def test_cli_runs_incremental_merge_and_registry_upsert(
    spark, warehouse, tmp_path, capsys
):
    target = str(tmp_path / "rollup")
    for expected_batches in (1, 0):
        options = [
            "--data-dir",
            warehouse,
            "--target",
            target,
            "--through",
            "9999-12-31",
        ]
        main(["merge", "hourly", *options], spark)
        assert capsys.readouterr().out.count("Applied") == expected_batches

    (tmp_path / "changes.json").write_text(json.dumps([make_machine_record("new")]))
    main(
        [
            "register",
            "--landing",
            str(tmp_path / "changes.json"),
            "--warehouse",
            warehouse,
        ],
        spark,
    )
    registry_df = spark.read.parquet(get_table_path(warehouse, "machine_register"))
    assert values(registry_df, "machine_id", "change") == [
        ("new", "inserted"),
        ("steady", "kept"),
    ]


def test_ingests_all_extra_fields_from_accepted_lines(spark):
    data_dir = get_test_data_dir("sf0.001")
    accepted_lines_sql = f"FROM reading_lines ANTI JOIN ({storage.QUARANTINED_LINES_SQL}) USING (file_name, line_no)"
    expected_fields = {
        (line["file_name"], line["line_no"], name): value
        for line in run_sql(accepted_lines_sql, data_dir).to_pylist()
        for name, value in json.loads(line["body"].strip() or "{}").items()
        if name not in schemas.READING_SCHEMA.names and value is not None
    }
    stored_rows = (
        storage.ingest_extra_fields(spark, data_dir)
        .dropna(subset="field_name")
        .collect()
    )
    assert len(stored_rows) == len(expected_fields) > 0
    for row in stored_rows:
        expected = expected_fields[row.file_name, row.line_no, row.field_name]
        text = row.json_value or row.text_value
        assert expected in (row.number_value, text) or expected == json.loads(text)


def test_new_session_reads_all_seven_models_by_name(spark, warehouse, tmp_path):
    new_session = spark.newSession()
    paths_before = set(Path(warehouse).rglob("*"))
    open_warehouse(new_session, warehouse)
    counts = [
        new_session.sql(f"SELECT count(*) FROM {name}").first()[0] for name in MODELS
    ]
    assert counts == [83, 1, 7, 80, 80, 7, 3]
    assert set(Path(warehouse).rglob("*")) == paths_before
    with pytest.raises(FileNotFoundError, match="mart_anomaly_events"):
        main(
            ["sql", "--warehouse", write_data_folder(tmp_path), "SELECT 1"], new_session
        )


@pytest.mark.parametrize(
    ("model", "column", "test", "outcome"),
    [
        ("stg_machines", "machine_id", "unique, not_null", 0),
        ("mart_anomaly_events", "site", "accepted_values: {values: [North]}", 1),
        ("raw", "site", "unique", "No such models"),
        ("stg_machines", "colour", "unique", "has no column"),
        ("stg_machines", "site", "pretty", "Not a known test"),
        ("stg_machines", "site", "]", "Not valid YAML"),
    ],
)
def test_cli_runs_checks_from_suite_file(
    spark, warehouse, tmp_path, model, column, test, outcome
):
    suite_path = tmp_path / "suite.yml"
    suite_path.write_text(
        f"models:\n- name: {model}\n  columns:\n  - name: {column}\n    tests: [{test}]"
    )
    command = ["check", "--warehouse", warehouse, "--suite", str(suite_path)]
    if isinstance(outcome, str):
        with pytest.raises(ValueError, match=outcome):
            main(command, spark)
    else:
        assert main(command, spark) == outcome
        report = spark.read.parquet(get_table_path(warehouse, "quality_report"))
        assert set(values(report, "failures", "failing_rows")) == {
            (outcome, 40 * outcome)
        }
