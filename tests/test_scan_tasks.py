"""Tests that scans feeding window functions over machine histories have bounded task sizes."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from sensorloom.analysis.reliability import energy_per_sample, fault_reliability
from sensorloom.analysis.sensors import interpolate_glitches, stuck_sensor_runs
from sensorloom.operators.histories import split_distinct_timestamps
from sensorloom.session import TASK_ROWS_KEY
from tests.builders import at, reading, make_staged_df
from tests.compare import assert_same_rows
from tests.metering import measure_stage_rows


@pytest.fixture(scope="module", params=[1, 80], ids=["split", "whole"])
def readings(spark, tmp_path_factory, request):
    num_machines = request.param
    path = str(tmp_path_factory.mktemp("scans") / "readings")
    rows = [
        reading(
            at(n / 10),
            f"m{machine}",
            temperature_c=-9999.0 if n % 300 < 12 else 50.0 + n // 40,
        )
        for machine in range(num_machines)
        for n in range(4000 // num_machines)
    ]
    make_staged_df(spark, rows).repartition(40).write.parquet(path)
    return spark.read.parquet(path)


@pytest.mark.parametrize(
    "report",
    [stuck_sensor_runs, interpolate_glitches, energy_per_sample, fault_reliability],
)
def test_shuffle_write_rows_per_scan_task_are_bounded(
    spark, configure, readings, report
):
    expected = report(readings)
    configure(TASK_ROWS_KEY, 100)
    stages = measure_stage_rows(spark, lambda: report(readings).collect())
    scans = [stage for stage in stages if stage["read"] and stage["shuffled"] >= 4000]
    assert 0 < max(scan["most_sent"] for scan in scans) <= 500
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None
    assert_same_rows(report(readings), expected)


def test_timestamp_chunks_are_at_most_a_quarter_of_task_size(spark, configure):
    configure(TASK_ROWS_KEY, 400)
    history = make_staged_df(spark, [reading(at(n)) for n in range(2000)])
    chunks = split_distinct_timestamps(
        history, lookback=1, temperature_c=col("temperature_c")
    )
    chunk_sizes = chunks.rows.groupBy(*chunks.chunk_key).count().collect()
    assert max(chunk["count"] for chunk in chunk_sizes) <= 400 / 4
