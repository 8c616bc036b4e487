"""Test that windows over each machine's timestamps run in tasks of bounded size."""

from __future__ import annotations

import pytest

from sensorloom.analysis.reliability import energy_per_sample, fault_reliability
from sensorloom.analysis.sensors import interpolate_glitches, stuck_sensor_runs
from sensorloom.session import TASK_ROWS_KEY
from tests.builders import at, reading, make_staged_df
from tests.compare import assert_same_rows
from tests.metering import measure_stage_rows


@pytest.mark.parametrize(
    "report",
    [fault_reliability, interpolate_glitches, stuck_sensor_runs, energy_per_sample],
)
def test_large_input_is_split_across_tasks_without_changing_results(
    spark, configure, report
):
    overrides = {15: {"temperature_c": -9999.0, "status": "error"}}
    rows = [
        reading(at(n), f"m{machine}", **overrides.get(n, {}))
        for machine in range(200)
        for n in range(20)
    ]
    readings_df = make_staged_df(spark, rows)
    expected_df = report(readings_df)
    configure(TASK_ROWS_KEY, 400)
    stages = measure_stage_rows(spark, lambda: report(readings_df).collect())
    assert 0 < max(stage["most_fetched"] for stage in stages) <= 800
    assert_same_rows(report(readings_df), expected_df)


@pytest.mark.parametrize(
    "report", [interpolate_glitches, stuck_sensor_runs, energy_per_sample]
)
def test_long_machine_history_is_split_across_tasks_without_changing_results(
    spark, configure, report
):
    temperatures = [-9999.0 if n % 300 < 12 else 50.0 + n // 40 for n in range(4000)]
    readings_df = make_staged_df(
        spark,
        [reading(at(n / 10), temperature_c=t) for n, t in enumerate(temperatures)],
    )
    expected_df = report(readings_df)
    configure(TASK_ROWS_KEY, 200)
    stages = measure_stage_rows(spark, lambda: report(readings_df).collect())
    assert 0 < max(stage["most_fetched"] for stage in stages) <= 800
    assert_same_rows(report(readings_df), expected_df)
