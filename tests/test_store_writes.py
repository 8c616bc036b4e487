"""Tests that appending a few date partitions to the reading store requires no sort."""

from __future__ import annotations

from sensorloom.incremental.retention import ReadingStore
from tests.builders import at, reading, make_staged_df
from tests.metering import measure_stage_rows


def test_batch_write_skips_sort_for_few_dates_and_stores_all_rows_for_many_dates(
    spark, tmp_path
):
    store = ReadingStore(spark, str(tmp_path))
    recent_df = make_staged_df(spark, [reading(at(n, days=n % 3)) for n in range(60)])
    stages = measure_stage_rows(spark, lambda: store.apply(recent_df, "recent"))
    assert [
        (stage["written"], stage["most_memory"]) for stage in stages if stage["written"]
    ] == [(60, 0)]
    store.apply(
        make_staged_df(
            spark, [reading(at(n, days=n % 20)) for n in range(60)]
        ).coalesce(1),
        "archive",
    )
    assert store.read().count() == 120
    assert len(list(tmp_path.glob("readings/*/batch=archive/part-*"))) == 20
