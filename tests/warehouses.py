"""Test helpers for source directories, warehouses and raw input lines. All readings are synthetic."""

from __future__ import annotations

import json
from pathlib import Path

from sensorloom import schemas
from tests.builders import at, make_machine_record, reading, table

FLEET_READINGS = [
    *[reading(at(hours=n), "steady", temperature_c=10.0 * (n + 1)) for n in range(3)],
    *[
        reading(at(2 * n), "even", site="South", status="error", error_code="E1")
        for n in range(40)
    ],
    *[reading(at(2 * n + 1), "odd", status="error") for n in range(40)],
]


def write_source_root(root: Path, readings, readings_file="readings.ndjson") -> str:
    """Write readings and reference data as plain files, simulating a non-Spark source, and return the root path."""
    records = [
        {name: row[name] for name in schemas.READING_SCHEMA.names} for row in readings
    ]
    lookups = {
        "machines": [make_machine_record("steady")],
        "error_codes": [{"code": "E1", "description": "Jam"}],
        "sites": [],
    }
    reference_files = {
        f"reference/{name}.json": json.dumps(rows, indent=2)
        for name, rows in lookups.items()
    }
    for name, text in {
        readings_file: "\n".join(map(json.dumps, records)),
        **reference_files,
    }.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(text)
    return str(root)


def make_numbered_lines(spark, records):
    """Build a DataFrame of numbered input lines from records or raw strings."""
    bodies = [
        record if isinstance(record, str) else json.dumps(record, default=str)
        for record in records
    ]
    rows = [
        dict(file_name="f", line_no=n, landed_at=at(0), body=body)
        for n, body in enumerate(bodies)
    ]
    return table(spark, "reading_lines", rows)


def apply(feed, records, batch_id):
    """Apply records to a warehouse as one batch."""
    return feed.apply(feed.prepare(make_numbered_lines(feed.spark, records)), batch_id)
