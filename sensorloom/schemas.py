"""Schemas of the source files and input tables. All timestamp columns are `timestamp_ntz` in UTC."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_REAL = DoubleType()
_WHOLE = LongType()
_CLOCK = TimestampNTZType()


def _record(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def with_ingestion_field(schema: StructType) -> StructType:
    """Return `schema` with the `_ingested_at` timestamp field appended."""
    return StructType([*schema.fields, StructField("_ingested_at", _CLOCK)])


READING_SCHEMA = _record(
    timestamp=_TEXT,
    machine_id=_TEXT,
    site=_TEXT,
    model=_TEXT,
    temperature_c=_REAL,
    vibration_mm_s=_REAL,
    power_draw_kw=_REAL,
    throughput_samples_hr=_WHOLE,
    status=_TEXT,
    error_code=_TEXT,
)
MACHINE_SCHEMA = _record(
    machine_id=_TEXT,
    site=_TEXT,
    model=_TEXT,
    install_date=_TEXT,
    last_maintenance=_TEXT,
)
ERROR_CODE_SCHEMA = _record(code=_TEXT, description=_TEXT)
SITE_SCHEMA = _record(site=_TEXT, country=_TEXT, timezone=_TEXT)
INCIDENT_SCHEMA = _record(
    incident_id=_WHOLE,
    machine_id=_TEXT,
    type=_TEXT,
    start_time=_CLOCK,
    duration_hours=_WHOLE,
    error_code=_TEXT,
    note=_TEXT,
)

# Schemas of the four sources loaded by a refresh, keyed by target raw table name.
SOURCE_SCHEMAS = {
    "raw_telemetry": READING_SCHEMA,
    "raw_machines": MACHINE_SCHEMA,
    "raw_error_codes": ERROR_CODE_SCHEMA,
    "raw_sites": SITE_SCHEMA,
}

# Schemas of the tables in a data directory.
TABLE_SCHEMAS = {
    **SOURCE_SCHEMAS,
    "raw_telemetry": with_ingestion_field(READING_SCHEMA),
    "raw_incidents": INCIDENT_SCHEMA,
    "archive_telemetry": with_ingestion_field(READING_SCHEMA),
    "archive_incidents": INCIDENT_SCHEMA,
    "reading_lines": _record(
        file_name=_TEXT, line_no=_WHOLE, landed_at=_CLOCK, body=_TEXT
    ),
    "register_files": _record(file_name=_TEXT, landed_at=_CLOCK, body=_TEXT),
    "fleet_selections": _record(
        selection_id=_WHOLE, machines=ArrayType(_TEXT), sites=ArrayType(_TEXT)
    ),
}

# Column types of a staged reading, after ingestion and timestamp parsing.
_STAGED_TYPES = {
    "machine_id": "string",
    "site": "string",
    "model": "string",
    "reading_timestamp": "timestamp_ntz",
    "temperature_c": "double",
    "vibration_mm_s": "double",
    "power_draw_kw": "double",
    "throughput_samples_hr": "bigint",
    "status": "string",
    "error_code": "string",
    "_ingested_at": "timestamp_ntz",
}
STAGED_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in _STAGED_TYPES.items()
)
STAGED_COLUMNS = tuple(_STAGED_TYPES)
READING_COLUMNS = STAGED_COLUMNS[:-1]

# Event-time columns of a staged reading.
READING_TIMESTAMP = "reading_timestamp"
READING_DATE = "reading_date"
# Partition column identifying a row's ingestion batch, in tables partitioned by batch.
BATCH = "batch"
