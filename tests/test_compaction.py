"""Tests for small-file compaction in the reading store."""

from __future__ import annotations

from pathlib import Path

import pytest

from sensorloom.cli import main
from sensorloom.incremental.retention import ReadingStore
from sensorloom.plans.models import Models
from sensorloom.queries import storage
from sensorloom.sources import files
from tests.builders import at, make_edge_case_readings, reading, make_staged_df, values
from tests.compare import assert_same_rows, get_test_data_dir, run_sql
from tests.metering import measure_stage_rows
from tests.stops import SimulatedCrash, stop, stop_halfway_through_writing


def assert_compacted(store, target_bytes):
    for sizes in store.file_sizes().values():
        assert (
            1 <= len(sizes) <= 1 + 2 * sum(sizes) / target_bytes
            and max(sizes) <= 2 * target_bytes
        )


def test_compacts_hourly_loads_into_one_file_per_date(spark):
    data_dir = get_test_data_dir("sf0.001")
    actual = storage.compact_reading_store(spark, data_dir)
    expected = run_sql(storage.DATE_PARTITION_STATS_SQL, data_dir)
    assert_same_rows(actual.select(expected.column_names), expected)
    query = """SELECT "timestamp"[:10]::DATE AS reading_date,
                      count(DISTINCT date_trunc('hour', _ingested_at)) AS files_before,
                      1::BIGINT AS files_after
               FROM raw_telemetry GROUP BY 1"""
    assert_same_rows(
        actual.select("reading_date", "files_before", "files_after"),
        run_sql(query, data_dir),
    )


def test_compaction_approximates_target_size_and_rewrites_only_out_of_range_files(
    spark, tmp_path
):
    readings = Models(spark, get_test_data_dir("sf0.01")).stg_telemetry
    target_bytes = 100_000
    store = ReadingStore(spark, str(tmp_path))
    late_df = readings.limit(40).cache()
    store.apply(readings.coalesce(1), "oversized")
    stages = measure_stage_rows(spark, lambda: store.compact(target_bytes))
    assert_compacted(store, target_bytes)
    assert max(stage["shuffled"] for stage in stages) < 10
    assert measure_stage_rows(spark, lambda: store.compact(target_bytes)) == []

    store.apply(late_df.repartition(20), "late")
    assert (
        sum(
            stage["written"]
            for stage in measure_stage_rows(spark, lambda: store.compact(target_bytes))
        )
        < 5000
    )
    assert_compacted(store, target_bytes)
    assert_same_rows(store.read().drop("reading_date"), readings.union(late_df))


@pytest.mark.parametrize("failure", [stop, stop_halfway_through_writing])
def test_interrupted_compaction_does_not_lose_or_duplicate_readings(
    spark, tmp_path, monkeypatch, failure
):
    store = ReadingStore(spark, str(tmp_path))
    rows = make_edge_case_readings()
    for batch_id in range(2):
        store.apply(make_staged_df(spark, rows).repartition(3), batch_id)
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(files, "write_state", failure)
            store.compact()
        assert store.read().count() == (batch_id + 1) * len(rows)
        store.compact()
    assert {len(sizes) for sizes in store.file_sizes().values()} == {1}
    assert_same_rows(store.read().drop("reading_date"), make_staged_df(spark, rows * 2))


def test_unused_folders_can_be_archived_and_compacted_partitions_expire(
    spark, tmp_path, capsys
):
    store = ReadingStore(spark, str(tmp_path / "store"))
    readings = make_staged_df(
        spark,
        [reading(at(hours=hour, days=day)) for day in (0, 40) for hour in range(3)],
    )
    store.backfill(readings)
    main(["compact-store", "--target", store.root], spark)
    assert capsys.readouterr().out.split() == store.unused_folders()
    store.backfill(readings)

    unused_folders = store.expire()
    assert len(unused_folders) == 6 + 1
    for index, folder in enumerate(unused_folders):
        Path(folder).rename(tmp_path / f"archived-{index}")
        assert len(store.file_sizes()) == 1
    assert values(store.daily_history(), "tier", "reading_count") == [
        ("detail", 3),
        ("summary", 3),
    ]
    with pytest.raises(ValueError, match="do not fit"):
        store.compact(target_bytes=10)
