"""Tests that live baselines are computed in tasks of bounded size."""

from __future__ import annotations

from sensorloom.session import TASK_ROWS_KEY
from sensorloom.streaming.alerts import LiveAlerts
from tests.builders import at, reading, table
from tests.compare import assert_same_rows
from tests.metering import measure_stage_rows


def test_large_batch_is_split_across_tasks_without_changing_alerts(
    spark, tmp_path, configure
):
    rows = [
        reading(at(n), f"m{machine}", temperature_c=50.0 if n % 90 else 80.0)
        for machine in range(30)
        for n in range(500)
    ]
    raw_df = table(spark, "raw_telemetry", rows)
    error_codes_df = table(spark, "raw_error_codes", [])
    reference, partitioned = (
        LiveAlerts(spark, str(tmp_path / name), error_codes_df)
        for name in ("whole", "spread")
    )
    reference.apply(reference.prepare(raw_df), 1)
    configure(TASK_ROWS_KEY, 150)
    configure("spark.sql.shuffle.partitions", 2)
    stages = measure_stage_rows(
        spark, lambda: partitioned.apply(partitioned.prepare(raw_df), 1)
    )
    assert 0 < max(stage["most_fetched"] for stage in stages) <= len(rows) / 5
    assert_same_rows(partitioned.read(), reference.read())
