"""Tests that reads of corrected readings shuffle only rows whose key appears in multiple batches."""

from __future__ import annotations

from sensorloom.incremental.readings import CorrectedReadings
from sensorloom.operators.joins import MAX_BROADCAST_BYTES
from tests.builders import at, reading, make_staged_df
from tests.compare import assert_same_rows
from tests.metering import measure_stage_rows


def test_shuffles_full_rows_only_for_keys_in_multiple_batches(
    spark, tmp_path, configure
):
    initial_rows = [reading(at(minute)) for minute in range(500)]
    late_rows = [
        reading(at(minute), temperature_c=60.0, _ingested_at=at(days=1))
        for minute in (0, 0.5)
    ]
    store = CorrectedReadings(spark, str(tmp_path))
    for batch_id, rows in enumerate([initial_rows, late_rows]):
        store.apply(make_staged_df(spark, rows), batch_id)

    merged_df = store.read()
    expected = make_staged_df(spark, [*initial_rows[1:], *late_rows])
    assert (
        sum(stage["shuffled"] for stage in measure_stage_rows(spark, merged_df.collect))
        == 2
    )
    assert merged_df.columns == expected.columns
    assert_same_rows(merged_df, expected)
    configure(MAX_BROADCAST_BYTES, 0)
    assert_same_rows(store.read(), expected)
