"""Tests for reading and writing source files and tables. The malformed JSON is synthetic."""

from __future__ import annotations

import json
import os
from datetime import date, datetime, timedelta, timezone
from pathlib import Path
from types import SimpleNamespace

import pytest
from sensorloom.incremental.register import upsert_registry
from sensorloom.sources import dated, scratch, tables
from tests.builders import (
    at,
    make_machine_record,
    reading,
    make_staged_df,
    table,
    values,
)

EDGE_CASE_STRINGS = [
    "",
    " padded ",
    'a "quote" \\ and\na break\r',
    "Søndre \u2028 🙂",
    "null",
    '{"[": 1}',
    None,
]

LINES_BY_REASON = {
    None: [
        "{}",
        ' {"status": "idle", "timestamp": "2026-03-08T02:30:00.5Z"}\t',
        '{"temperature_c": 61, "vibration_mm_s": 1e-3, "throughput_samples_hr": -4}',
        '{"timestamp": null, "extra": {"nested": [1, {"timestamp": 5}]}}',
        '{"Timestamp": "names are case sensitive"}',
    ],
    "not_an_object": [
        '{"machine_id": "cut sh',
        "link reset",
        "null",
        "[]",
        '[{"machine_id": "m1"}]',
        '"text"',
        '{"machine_id": "m1"} trailing',
        '{"machine_id": "m1"}{"machine_id": "m2"}',
        '{"machine_id": "m1"},{"_seal": ""}]',
        '{"machine_id": "m1"},{"machine_id": "m2"}',
        '{"machine_id": "bad \\q escape"}',
        "{'machine_id': 'm1'}",
        '{"temperature_c": NaN}',
        '{"machine_id": "m1",}',
    ],
    "wrong_type": [
        '{"temperature_c": "61.5"}',
        '{"temperature_c": true}',
        '{"throughput_samples_hr": 37.0}',
        '{"throughput_samples_hr": 99999999999999999999}',
        '{"machine_id": 7}',
        '{"site": {"name": "North", "name": "South"}}',
        '{"temperature_c": "NaN"}',
        '{"temperature_c": ""}',
        '{"timestamp": "soon", "status": ["idle"]}',
    ],
    "bad_timestamp": [
        '{"timestamp": ""}',
        '{"timestamp": "2026-02-30T00:00:00Z"}',
        '{"timestamp": "2026-03-08T24:00:00Z"}',
        '{"timestamp": "2026-03-08T02:30Z"}',
        '{"timestamp": "2026-03-08T02:30:00"}',
        '{"timestamp": "2026-03-08T02:30:00.1234567Z"}',
        '{"timestamp": "2026-03-08T02:30:00Z\\n"}',
    ],
}


def list_data_files(directory) -> list[Path]:
    return sorted(Path(directory).rglob("part-*"))


def register_files(spark, *files):
    rows = [
        {"file_name": name, "landed_at": landed_at, "body": body}
        for name, landed_at, body in files
    ]
    return table(spark, "register_files", rows)


def test_registry_upsert_replaces_entire_record_with_latest_change(spark, tmp_path):
    existing_records = [
        make_machine_record("a"),
        make_machine_record("b", maintained=None),
        make_machine_record("b", "2020-01-01"),
        {},
    ]
    change_files_df = register_files(
        spark,
        ("z-early", at(0), '[{"machine_id": "a", "site": "stale"}]'),
        (
            "b-late",
            at(5),
            '[{"machine_id": "a", "site": "1st"}, {"machine_id": "a", "site": "0"}]',
        ),
        (
            "a-late",
            at(5),
            '[{"machine_id": "c", "install_date": "2026"}, {}, {"machine_id": "a"}]',
        ),
    )
    merged_df = upsert_registry(
        table(spark, "raw_machines", existing_records), change_files_df, str(tmp_path)
    )
    assert values(merged_df, "machine_id", "site", "install_date", "change") == [
        ("a", "0", None, "updated"),
        ("b", "Depot", date(2020, 1, 1), "kept"),
        ("c", None, None, "inserted"),
    ]


def test_reloading_date_partition_leaves_other_partitions_unchanged(spark, tmp_path):
    path, second_day = str(tmp_path), at(days=1)
    dated.write_by_date(
        make_staged_df(spark, map(reading, [at(0), second_day, None])), path
    )
    other_partition_files = [
        file for file in list_data_files(tmp_path) if "2026-03-09" not in str(file)
    ]

    new_df = make_staged_df(
        spark,
        [reading(timestamp, "new") for timestamp in (at(0), second_day, second_day)],
    )
    dated.reload_date_partition(new_df, path, second_day.date())
    assert len(other_partition_files) == 2 and set(other_partition_files) < set(
        list_data_files(tmp_path)
    )
    stored_df = dated.read_date_partitions(spark, path, dated.DATED_READINGS_SCHEMA)
    assert values(stored_df, "reading_date", "machine_id") == [
        (date(2026, 3, 8), "m1"),
        *[(date(2026, 3, 9), "new")] * 2,
        (None, "m1"),
    ]


def test_reloading_date_partition_with_no_readings_clears_it(spark, tmp_path):
    path = str(tmp_path)
    dated.write_by_date(make_staged_df(spark, [reading(at(0)), reading(None)]), path)
    dated.reload_date_partition(make_staged_df(spark, []), path, at(0).date())
    assert values(
        dated.read_date_partitions(spark, path, dated.DATED_READINGS_SCHEMA),
        "reading_date",
    ) == [None]


def test_replace_table_does_not_overwrite_unrelated_files(spark, tmp_path):
    notes = tmp_path / "notes.txt"
    notes.write_text("keep me")
    for target in (tmp_path, notes):
        with pytest.raises(FileExistsError):
            tables.replace_table(spark.range(1), str(target))
    assert notes.read_text() == "keep me"


def test_ingestion_timestamp_is_converted_to_utc(spark):
    local_time = datetime(2026, 3, 8, 4, 30, tzinfo=timezone(timedelta(hours=2)))
    assert (
        values(
            tables.add_ingestion_timestamp(spark.range(2), local_time), "_ingested_at"
        )
        == [at(150)] * 2
    )


def test_materialized_table_replaces_view_with_same_name(spark, tmp_path):
    tables.materialize(spark.range(1), "numbers", "view")
    relative_path = os.path.relpath(tmp_path)
    assert (
        tables.materialize(spark.range(3), "numbers", "table", relative_path).count()
        == 3
    )
    assert tables.read_mart(spark, "numbers", str(tmp_path)).count() == 3


def test_sample_record_returns_all_columns_of_a_single_row(spark):
    rows = [reading(at(n), f"m{n}", throughput_samples_hr=n) for n in range(9)]
    raw_df = table(spark, "raw_telemetry", rows)
    cells = values(
        tables.sample_record(raw_df), "column_no", "column_name", "value_text"
    )
    assert [cell[:2] for cell in cells] == list(enumerate(raw_df.columns, start=1))
    stringified_rows = [
        [None if value is None else str(value) for value in row.values()]
        for row in rows
    ]
    assert [cell[2] for cell in cells] in stringified_rows
    assert tables.sample_record(raw_df.limit(0)).count() == 0


def test_cluster_session_requires_checkpoint_dir():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        scratch.get_checkpoint_dir(
            make_cluster_session({"spark.checkpoint.dir": "/shared"})
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(make_cluster_session({}))
