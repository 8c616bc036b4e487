"""Builders for small test tables. All machines, sites and values are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from sensorloom import schemas
from sensorloom.operators.staging import stg_telemetry

# DST starts on this date in the test session's time zone: clocks skip from 02:00 to 03:00.
START_TIME = datetime(2026, 3, 8)


def at(minutes: float = 0, hours: float = 0, days: float = 0) -> datetime:
    """Return `START_TIME` plus the given offset."""
    return START_TIME + timedelta(minutes=minutes, hours=hours, days=days)


def reading(
    time: datetime | None = START_TIME, machine: str | None = "m1", **fields
) -> dict:
    """Build a normal raw reading, ingested at the next quarter-hour. `fields` overrides the defaults."""
    quarter_hour = timedelta(minutes=15)
    return {
        "timestamp": time and time.isoformat() + "Z",
        "machine_id": machine,
        "site": "North",
        "model": "Unit-X1",
        "temperature_c": 50.0,
        "vibration_mm_s": 1.0,
        "power_draw_kw": 10.0,
        "throughput_samples_hr": 30,
        "status": "running",
        "error_code": None,
        "_ingested_at": START_TIME
        + (((time or START_TIME) - START_TIME) // quarter_hour + 1) * quarter_hour,
        **fields,
    }


def make_incident(
    incident_id: int,
    start: datetime,
    hours: int,
    incident_type: str,
    machine: str = "m1",
) -> dict:
    """Build a `raw_incidents` row."""
    return {
        "incident_id": incident_id,
        "machine_id": machine,
        "type": incident_type,
        "start_time": start,
        "duration_hours": hours,
    }


def make_machine_record(
    machine: str | None, installed="2024-01-01", maintained="2026-01-01", **fields
) -> dict:
    """Build a `raw_machines` row."""
    dates = {"install_date": installed, "last_maintenance": maintained}
    return {
        "machine_id": machine,
        "site": "Depot",
        "model": "Unit-X9",
        **dates,
        **fields,
    }


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from `rows` with the schema of the input table `name`."""
    return spark.createDataFrame(
        _to_arrow_table(name, rows), schemas.TABLE_SCHEMAS[name]
    )


def make_staged_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Create a staged telemetry DataFrame from raw readings."""
    return stg_telemetry(table(spark, "raw_telemetry", rows))


def write_data_folder(folder: Path, **tables: Iterable[dict]) -> str:
    """Write the input tables to `folder` and return its path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in schemas.TABLE_SCHEMAS:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def values(df: DataFrame, *columns: str) -> list:
    """Collect `columns` (default: all) as sorted tuples, nulls last, or as scalars if only one is given."""
    rows = [tuple(row) for row in df.select(*columns or df.columns).collect()]
    rows.sort(key=lambda row: [(value is None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def make_edge_case_readings(seed: int = 7) -> list[dict]:
    """Generate three days of readings with key skew, ties, duplicates, gaps, nulls and late arrivals."""
    rng = random.Random(seed)
    gap_minutes = [0, 0.25, 0.5, 0.5, 0.5, 1, 2, 5, 10, 10.001, 15, 15.001, 30, 30.001]
    nullable_columns = [
        name for name in schemas.READING_SCHEMA.names if name != "machine_id"
    ]
    rows = []
    for machine, count in [
        ("rig", 520),
        (None, 130),
        ("m1", 150),
        ("M1", 40),
        ("é", 9),
        ("", 1),
    ]:
        event_time = at(hours=rng.choice([0, 22]))
        state = {}
        for _ in range(count):
            event_time += timedelta(minutes=rng.choice(gap_minutes))
            if rng.random() < 0.15:
                state = {
                    "site": rng.choice(["North", "North", "Süd", "south"]),
                    "status": rng.choice(
                        ["running"] * 4 + ["error", "warning", "calibrating"]
                    ),
                    "error_code": rng.choice([None, "E1", "E2", "e1"]),
                    **rng.choice(
                        [
                            {},
                            {},
                            {},
                            {"temperature_c": 61.5},
                            {"temperature_c": -9999.0},
                        ]
                    ),
                }
            measurements = {
                "temperature_c": round(rng.gauss(70, 7), 2),
                "vibration_mm_s": rng.expovariate(0.4) - 0.2,
                "power_draw_kw": rng.uniform(-1, 14),
                "throughput_samples_hr": rng.randint(-2, 60),
            }
            row = reading(event_time, machine, **(measurements | state))
            if rng.random() < 0.12:
                row[rng.choice(nullable_columns)] = None
            if rng.random() < 0.08:
                row["_ingested_at"] += timedelta(hours=rng.choice([1, 2, 30, 50]))
            rows += [row] * rng.choice([1] * 14 + [2])
            if rng.random() < 0.04:
                rows.append(
                    row | {"_ingested_at": row["_ingested_at"] + timedelta(days=1)}
                )
    rows += [
        reading(at(days=3, minutes=n), "rig", temperature_c=61.5) for n in range(70)
    ]
    rows += [
        reading(at(days=3, minutes=n), "rig", temperature_c=None)
        for n in range(70, 140)
    ]
    rows += [
        reading(at(days=3, minutes=140), "rig"),
        reading(None, "never timed", status="error"),
    ]
    rng.shuffle(rows)
    return rows


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Extend `make_edge_case_readings` with overlapping incidents and duplicate or unmatched lookup keys."""
    rng = random.Random(seed)
    incident_types = ["fault", "maintenance", "overheat", "connectivity_loss", "Fault"]
    return {
        "raw_telemetry": make_edge_case_readings(seed),
        "raw_machines": [
            make_machine_record("rig"),
            make_machine_record("rig"),
            make_machine_record("m1", None),
            make_machine_record(None),
        ],
        "raw_error_codes": [{"code": "E1", "description": 'A "jam"\n'}, {"code": "E2"}],
        "raw_sites": [
            {"site": "North", "country": "Norland", "timezone": "America/Toronto"},
            {"site": "North", "country": None, "timezone": "Europe/Oslo"},
            {"site": "Süd", "country": None, "timezone": "Asia/Kathmandu"},
            {"site": None, "country": "Nowhere", "timezone": None},
        ],
        "raw_incidents": [
            make_incident(
                incident_id,
                at(minutes=rng.randrange(-120, 4500, 10)),
                rng.choice([-1, 0, 1, 1, 2, 3, 9]),
                rng.choice(incident_types),
                rng.choice(["rig", "rig", "rig", "m1", "M1", "unknown"]),
            )
            for incident_id in range(150)
        ],
        "fleet_selections": [
            {"selection_id": 1, "machines": None, "sites": None},
            {"selection_id": 2, "machines": None, "sites": []},
            {"selection_id": 3, "machines": [], "sites": None},
            {
                "selection_id": 4,
                "machines": ["rig", "rig", None, "never timed"],
                "sites": None,
            },
            {
                "selection_id": 5,
                "machines": ["m1", "", "rig"],
                "sites": ["North", "south", None],
            },
        ],
    }


def _to_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(schemas.TABLE_SCHEMAS[name])
    )
