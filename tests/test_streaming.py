"""Tests for streaming tables with late-arriving readings and restarts between batches."""

from __future__ import annotations

import json
import os
from datetime import date

import pytest

from sensorloom.cli import main
from sensorloom.operators.histories import MAX_MACHINE_ROWS
from sensorloom.streaming.alerts import LiveAlerts
from sensorloom.streaming.arrival import summarize_daily_arrivals, read_arrivals
from sensorloom.streaming.status import LiveHealth
from tests.builders import at, make_edge_case_readings, reading, table, values
from tests.compare import assert_same_rows

LATE_INGESTION = {"_ingested_at": at(days=30)}


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "table")


@pytest.fixture
def codes(spark):
    return table(spark, "raw_error_codes", [{"code": "E1", "description": "Jam"}])


def error(time, **fields):
    return reading(time, status="error", **fields)


def test_landing_files_are_ingested_once_and_feed_streaming_table(
    spark, tmp_path, root
):
    landing_dir = tmp_path / "landing"
    arrivals_dir = str(tmp_path / "arrivals")
    landing_dir.mkdir()
    line = json.dumps(
        {"machine_id": "m1", "timestamp": "2026-03-08T02:30:00Z", "status": "error"}
    )
    # The truncated line is synthetic test data.
    for file_index, lines in enumerate([[line, line[:20], ""], [line, "{}"], []]):
        if lines:
            (landing_dir / f"{file_index}.ndjson").write_text("\n".join(lines))
        main(["watch", "--landing", str(landing_dir), "--target", arrivals_dir], spark)

    arrivals = read_arrivals(spark, arrivals_dir)
    assert values(summarize_daily_arrivals(arrivals.accepted)) == [
        ("m1", date(2026, 3, 8), 2, at(150), at(150)),
        (None, None, 1, None, None),
    ]
    assert values(arrivals.quarantined, "file_name", "body") == [
        ("0.ndjson", line[:20])
    ]

    main(["stream", "health", "--arrivals", arrivals_dir, "--target", root], spark)
    assert values(LiveHealth(spark, root).read(), "current_errors") == [2]


def backdate_mtime(path):
    month_ago = path.stat().st_mtime - 30 * 86400
    os.utime(path, (month_ago, month_ago))


def test_alerts_are_independent_of_batching_and_chunking(
    spark, configure, tmp_path, codes
):
    raw_df = table(spark, "raw_telemetry", make_edge_case_readings())
    single_batch_alerts, multi_batch_alerts = (
        LiveAlerts(spark, str(tmp_path / name), codes) for name in ("one", "two")
    )
    single_batch_alerts.apply(single_batch_alerts.prepare(raw_df), 0)
    configure(MAX_MACHINE_ROWS, 100)
    is_early = raw_df["_ingested_at"].cast("date") <= at(days=1).date()
    for batch_id, batch_df in enumerate(
        [raw_df.filter(is_early), raw_df.filter(~is_early)]
    ):
        multi_batch_alerts.apply(multi_batch_alerts.prepare(batch_df), batch_id)
    assert_same_rows(multi_batch_alerts.read(), single_batch_alerts.read())
