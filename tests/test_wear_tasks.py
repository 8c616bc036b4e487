"""Tests that wear samples are computed with a bounded number of rows per task."""

from __future__ import annotations

from sensorloom.learning.wear import build_wear_samples
from sensorloom.operators.staging import stg_machines
from sensorloom.session import TASK_ROWS_KEY
from tests.builders import (
    at,
    make_incident,
    make_machine_record,
    reading,
    make_staged_df,
    table,
)
from tests.compare import assert_same_rows
from tests.metering import measure_stage_rows


def test_task_row_setting_bounds_task_size_without_changing_samples(spark, configure):
    inputs = (
        make_staged_df(
            spark,
            [
                reading(at(days=day), f"m{machine}")
                for machine in range(200)
                for day in range(10)
            ],
        ),
        stg_machines(table(spark, "raw_machines", [make_machine_record("m1")])),
        table(spark, "raw_incidents", [make_incident(1, at(days=5), 1, "fault")]),
    )
    expected_df = build_wear_samples(*inputs)
    configure(TASK_ROWS_KEY, 200)
    stage_metrics = measure_stage_rows(
        spark, lambda: build_wear_samples(*inputs).collect()
    )
    assert 0 < stage_metrics[-1]["most_fetched"] <= 400
    assert_same_rows(build_wear_samples(*inputs), expected_df)
