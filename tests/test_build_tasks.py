"""Tests that shuffle and sort tasks stay bounded in size when building and reading models."""

from __future__ import annotations

from sensorloom.plans.models import (
    Models,
    build_models,
    model_inventory,
    model_profile,
    open_warehouse,
)
from sensorloom.session import TASK_ROWS_KEY
from sensorloom.sources.tables import get_table_path
from tests.builders import at, reading, table, values
from tests.compare import assert_same_rows
from tests.metering import measure_stage_rows


def test_shuffle_rows_per_task_are_bounded(spark, tmp_path, configure):
    warehouse = str(tmp_path)
    rows = [
        reading(at(n), f"m{machine}", temperature_c=80.0 if n == 15 else 50.0)
        for machine in range(200)
        for n in range(20)
    ]
    table(spark, "raw_telemetry", rows).repartition(40).write.parquet(
        get_table_path(warehouse, "raw_telemetry")
    )
    for table_name in ("raw_machines", "raw_error_codes"):
        table(spark, table_name, []).write.parquet(
            get_table_path(warehouse, table_name)
        )
    expected = Models(spark, warehouse).int_anomaly_detection
    configure(TASK_ROWS_KEY, 100)

    def build_and_read():
        build_models(Models(spark, warehouse), warehouse)
        row_counts = values(model_inventory(spark), "row_count")
        open_warehouse(spark, warehouse)
        assert (
            row_counts
            == values(model_profile(spark), "row_count")
            == [0, 200, 200, 200, 200, 200, 4000]
        )

    stages = measure_stage_rows(spark, build_and_read)
    peak_shuffle_writes = [
        stage["most_sent"] for stage in stages if stage["shuffled"] >= len(rows)
    ]
    assert len(peak_shuffle_writes) == 3 and max(peak_shuffle_writes) <= 500
    assert (
        max(stage["most_fetched"] for stage in stages if stage["fetched"] >= len(rows))
        <= 800
    )
    assert_same_rows(spark.table("int_anomaly_detection"), expected)
