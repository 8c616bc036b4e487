"""Tests for the built-in NDJSON export of readings."""

from __future__ import annotations

from sensorloom.queries.storage import export_readings_ndjson
from tests.builders import reading, write_data_folder


def test_export_is_gzipped_and_preserves_all_fields(spark, tmp_path):
    exported_df = export_readings_ndjson(
        spark, write_data_folder(tmp_path, raw_telemetry=[reading(), {}])
    )
    assert {path.endswith(".json.gz") for path in exported_df.inputFiles()} == {True}
    assert [row.field_count for row in exported_df.collect()] == [10, 10]
