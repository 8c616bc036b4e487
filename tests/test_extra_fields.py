"""Tests for schema evolution of undeclared fields across full loads."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from sensorloom.cli import main
from sensorloom.sources import files
from sensorloom.sources.tables import get_table_path
from tests.builders import values
from tests.warehouses import write_source_root


def test_refresh_adds_columns_and_widens_types_in_all_four_tables(spark, tmp_path):
    warehouse = str(tmp_path / "warehouse")
    output_path = str(tmp_path / "fields")
    for index, extra_fields in enumerate(
        [{"floor": 2, "gone": True}, {"floor": 2.5, "Floor": "é"}]
    ):
        root = write_source_root(tmp_path / str(index), [])
        Path(root, "readings.ndjson").write_text(json.dumps(extra_fields))
        for table_name in ("machines", "error_codes", "sites"):
            Path(root, f"reference/{table_name}.json").write_text(
                json.dumps([extra_fields, {}], indent=2)
            )
        main(
            [
                "refresh",
                "--root",
                root,
                "--warehouse",
                warehouse,
                "--keep-extra-fields",
            ],
            spark,
        )

    main(["fields", "--warehouse", warehouse, "--output", output_path], spark)
    fields_df = (
        spark.read.parquet(output_path).filter("NOT is_declared").drop("is_declared")
    )
    assert values(fields_df) == [
        (table_name, *field)
        for table_name, row_count in dict(
            raw_error_codes=2, raw_machines=2, raw_sites=2, raw_telemetry=1
        ).items()
        for field in [
            ("Floor", "string", 1, row_count - 1, None, 1),
            ("floor", "double", 1, row_count - 1, 2.5, None),
            ("gone", "boolean", 0, row_count, None, None),
        ]
    ]
    assert values(
        spark.read.parquet(get_table_path(warehouse, "raw_sites")), "Floor_2"
    ) == ["é", None]
    assert "floor" not in spark.table("stg_machines").columns
