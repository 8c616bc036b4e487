"""Test incremental tables against a full rebuild, with batch replays and simulated crashes at every step."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, format_string, input_file_name, lit

from sensorloom.cli import main
from sensorloom.incremental import tables
from sensorloom.incremental.alerts import AlertFeed
from sensorloom.incremental.batches import apply_pending_load_dates
from sensorloom.incremental.hourly import HourlyRollup
from sensorloom.incremental.readings import CorrectedReadings
from sensorloom.incremental.retention import ReadingStore
from sensorloom.operators.anomalies import int_anomaly_detection
from sensorloom.operators.hourly import int_hourly_metrics
from sensorloom.sources.scratch import spool
from sensorloom.streaming.alerts import LiveAlerts
from sensorloom.streaming.status import LiveHealth
from tests.builders import (
    at,
    make_edge_case_readings,
    reading,
    make_staged_df,
    table,
    values,
)
from tests.compare import assert_same_rows
from tests.metering import measure_stage_rows
from tests.stops import (
    SimulatedCrash,
    stop,
    stop_halfway_through_writing,
    stop_while_publishing,
)


def assert_feed_is_current(feed, rows):
    rebuilt_df = int_anomaly_detection(make_staged_df(feed.spark, rows))
    assert_same_rows(feed.read(), rebuilt_df.select(feed.read().columns))


def test_incremental_rollup_matches_full_rebuild(spark, tmp_path):
    rows = make_edge_case_readings()
    raw_df = table(spark, "raw_telemetry", rows)
    rollup = HourlyRollup(spark, str(tmp_path))
    assert rollup.read().count() == 0
    assert apply_pending_load_dates(rollup, raw_df, through=at(0).date()) == [
        at(0).date()
    ]
    assert at(0).date() not in apply_pending_load_dates(rollup, raw_df)
    assert apply_pending_load_dates(rollup, raw_df) == []
    assert_same_rows(
        rollup.read().drop("last_batch"),
        int_hourly_metrics(make_staged_df(spark, rows)),
    )


def test_long_backfill_reads_each_load_date_from_its_own_partition(spark, tmp_path):
    class PartitionRecorder(tables.BatchTable):
        folders = []

        def read(self):
            return self.folders

        def _take(self, batch, batch_id):
            [file_row] = batch.select(input_file_name()).collect()
            self.folders.append(file_row[0].split("/")[-2])

    raw_df = table(spark, "raw_telemetry", [reading(at(days=day)) for day in range(9)])
    recorder = PartitionRecorder(spark, str(tmp_path))
    load_dates = apply_pending_load_dates(recorder, raw_df)
    assert load_dates == [at(days=day).date() for day in range(9)]
    assert recorder.read() == [f"load_date={load_date}" for load_date in load_dates]


@pytest.mark.parametrize("kind", [HourlyRollup, AlertFeed])
def test_batch_writes_only_affected_date_partitions(spark, tmp_path, kind):
    target_table = kind(spark, str(tmp_path))
    target_table.apply(
        make_staged_df(
            spark,
            [reading(at(days=day), f"m{day}", status="error") for day in range(3)],
        ),
        1,
    )
    files_before = set((tmp_path / "rows").rglob("part-*"))
    target_table.apply(make_staged_df(spark, [reading(at(days=1))]), 2)
    changed_files = files_before ^ set((tmp_path / "rows").rglob("part-*"))
    assert {file.parents[1].name for file in changed_files} == {
        "reading_date=2026-03-09"
    }


@pytest.mark.parametrize(
    ("kind", "owner", "step", "failure"),
    [
        (HourlyRollup, tables, "replace_partitions", stop),
        (HourlyRollup, HourlyRollup, "_record", stop),
        (LiveHealth, tables, "replace_partitions", stop),
        (LiveHealth, tables.files, "write_state", stop),
        (LiveHealth, tables.files, "write_state", stop_halfway_through_writing),
        (LiveHealth, LiveHealth, "_record", stop),
    ],
)
def test_failed_batch_is_applied_exactly_once_when_retried_out_of_order(
    spark, tmp_path, monkeypatch, kind, owner, step, failure
):
    def apply_batch(batch_id):
        kind(spark, str(tmp_path)).apply(
            make_staged_df(spark, [reading()] * 10**batch_id), batch_id
        )

    apply_batch(0)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(owner, step, failure)
        apply_batch(1)
    apply_batch(2)
    apply_batch(1)
    assert values(kind(spark, str(tmp_path)).stored(), "reading_count") == [111]


def test_compaction_preserves_results_after_crash_during_publish(
    spark, tmp_path, monkeypatch
):
    rollup = HourlyRollup(spark, str(tmp_path))
    batch_df = make_staged_df(spark, [reading(), reading(None)])
    for batch_id in range(2):
        rollup.apply(batch_df, batch_id)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(tables, "replace_table", stop_while_publishing)
        rollup.compact()
    assert values(rollup.read(), "reading_count") == [2, 2]
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(HourlyRollup, "_record", stop)
        rollup.apply(batch_df, 2)
    rollup.compact()
    assert rollup.apply(batch_df, 2) and not rollup.apply(batch_df, 1)
    main(["compact", "hourly", "--target", str(tmp_path)], spark)
    assert len(list(tmp_path.glob("rows/*/batch=*"))) == 2
    assert values(rollup.read(), "reading_count") == [3, 3]


@pytest.mark.parametrize(("kind", "log"), [(AlertFeed, "readings")])
def test_compaction_keeps_readings_clustered_and_queryable(
    spark, tmp_path, monkeypatch, kind, log
):
    target_table = kind(spark, str(tmp_path))
    rows = [reading(at(hours=n % 5), f"m{n % 7}", status="error") for n in range(35)]
    late_rows = [rows[0], reading(at(hours=2), "m1", temperature_c=150.0)]
    for batch_id in range(2):
        target_table.apply(make_staged_df(spark, rows[batch_id::2]), batch_id)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(tables, "replace_table", stop_while_publishing)
        target_table.compact()
    assert target_table.read().count() == len(rows)

    target_table.apply(make_staged_df(spark, late_rows), 2)
    target_table.compact()
    if kind is AlertFeed:
        assert_feed_is_current(target_table, rows + late_rows)
    else:
        assert target_table.read().count() == len(rows) + 1
    [file] = tmp_path.glob(f"{log}/*/*/part-*")
    cells = pq.ParquetFile(file).read()["cell"].to_pylist()
    assert cells == sorted(cells) and len(set(cells)) == len(rows)


def make_fleet_history(spark, minutes):
    """Generate one reading per minute for each of 50 machines over the `minutes` before the start time."""
    columns = {
        name: lit(value) for name, value in reading().items() if name != "_ingested_at"
    }
    columns |= {
        "machine_id": format_string("m%d", col("id") % 50),
        "reading_timestamp": expr(
            f"TIMESTAMP_NTZ '{at(-1)}' - INTERVAL 1 MINUTE * (id div 50)"
        ),
        "_ingested_at": expr(f"TIMESTAMP_NTZ '{at(0)}'"),
    }
    return (
        spark.range(50 * minutes)
        .withColumns(columns)
        .to(make_staged_df(spark, []).schema)
    )


@pytest.mark.parametrize(
    ("kind", "most_read", "most_written"),
    [
        (CorrectedReadings, 2, 1),
        (HourlyRollup, 1, 1),
        (LiveAlerts, 20, 1),
        (AlertFeed, 60, 1.5),
    ],
)
def test_small_batch_has_bounded_read_and_write_amplification(
    spark, tmp_path, kind, most_read, most_written
):
    extra_args = [table(spark, "raw_error_codes", [])] if kind is LiveAlerts else []
    target_table = kind(spark, str(tmp_path / "table"), *extra_args)
    target_table.apply(
        target_table.prepare(make_fleet_history(spark, minutes=3 * 24 * 60)), "history"
    )

    rows = [
        reading(at(minute), f"m{machine}")
        for minute in range(15)
        for machine in range(50)
    ]
    rows += [
        reading(at(0.5, days=-day, hours=5), f"m{day}", _ingested_at=at(15))
        for day in (1, 2, 3)
    ]
    batch_df = spool(make_staged_df(spark, rows))
    row_counts = sum(
        measure_stage_rows(
            spark, lambda: target_table.apply(target_table.prepare(batch_df), "load")
        ),
        Counter(),
    )
    assert 0 < row_counts["read"] <= most_read * len(rows)
    assert 0 < row_counts["written"] <= most_written * len(rows)


def test_expiry_is_crash_safe_and_changes_only_the_tier(spark, tmp_path, monkeypatch):
    store = ReadingStore(spark, str(tmp_path))
    store.apply(
        make_staged_df(
            spark, [reading(None), *(reading(at(days=day)) for day in (0, 1, 30))]
        ),
        1,
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(tables.files, "touch", stop)
        store.expire()
    assert values(store.daily_history(), "tier", "reading_count") == [("detail", 1)] * 4
    assert store.expire() == [f"{tmp_path}/readings/reading_date=2026-03-08/batch=1"]

    store.apply(
        make_staged_df(spark, [reading(at(0), temperature_c=80.0, status="error")] * 2),
        "late",
    )
    assert store.expire() == store.expire()
    assert values(store.read(), "reading_timestamp") == [at(days=1), at(days=30), None]
    history = values(store.daily_history())
    assert history[0] == ("m1", at(0).date(), "summary", 3, 2, 70, 80, 1, 10, 30)
    assert [day[2:4] for day in history[1:]] == [("detail", 1)] * 3


def test_rejects_path_traversal_in_batch_id(spark, tmp_path):
    with pytest.raises(ValueError, match="file name"):
        HourlyRollup(spark, str(tmp_path)).apply(
            make_staged_df(spark, []), "../elsewhere"
        )


def test_late_readings_add_and_retract_alerts_on_later_dates(spark, tmp_path):
    feed = AlertFeed(spark, str(tmp_path))
    initial_rows = [
        reading(at(days=5), "calmed"),
        reading(at(days=9), "calmed", temperature_c=80.0),
        reading(at(days=7), "alarmed", temperature_c=80.0),
    ]
    late_rows = [
        reading(at(0), "calmed", temperature_c=100.0),
        reading(at(0), "alarmed"),
    ]
    feed.apply(make_staged_df(spark, initial_rows), "first")
    assert values(feed.read(), "machine_id") == ["calmed"]
    assert feed.apply(make_staged_df(spark, late_rows), "late")
    assert not feed.apply(make_staged_df(spark, late_rows), "late")
    assert values(feed.read(), "machine_id") == ["alarmed"]
    assert feed.readings.read().count() == 5


def test_late_reading_affects_exactly_the_next_60_readings(spark, tmp_path):
    feed = AlertFeed(spark, str(tmp_path))
    rows = [
        reading(at(hours=hour), temperature_c=-5000.0 * (hour == 10))
        for hour in range(140)
    ]
    late_rows = [reading(at(30, hours=69), temperature_c=-5000.0)]
    feed.apply(make_staged_df(spark, rows), 1)
    feed.apply(make_staged_df(spark, late_rows), 2)
    assert_feed_is_current(feed, rows + late_rows)


def test_alert_feed_matches_full_rebuild_after_every_batch(spark, tmp_path):
    rows = sorted(make_edge_case_readings(), key=lambda row: row["_ingested_at"])
    feed, offset = AlertFeed(spark, str(tmp_path)), 0
    for end_offset in (500, 900, len(rows)):
        feed.apply(make_staged_df(spark, rows[offset:end_offset]), end_offset)
        offset = end_offset
        assert_feed_is_current(feed, rows[:offset])


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_keeps_latest_ingested_reading_regardless_of_batch_order(
    spark, tmp_path, order
):
    later_ingestion = {"_ingested_at": at(days=2)}
    batches = [
        [reading(at(0)), reading(at(1)), reading(None), reading(at(0), None)],
        [
            reading(at(0), temperature_c=-9999.0, **later_ingestion),
            reading(at(1), site=None, temperature_c=1.0, **later_ingestion),
            reading(at(1), site="Z", temperature_c=2.0, **later_ingestion),
            reading(at(1), site="a", temperature_c=3.0, **later_ingestion),
        ],
    ]
    corrected = CorrectedReadings(spark, str(tmp_path))
    for batch_id in order:
        corrected.apply(make_staged_df(spark, batches[batch_id]), batch_id)
    stored_rows = values(corrected.read(), "reading_timestamp", "temperature_c")
    assert stored_rows == [(at(0), None), (at(1), 2.0)]
    assert corrected.quarantine.read().count() == 2
