"""Queries for ingestion, storage, exports and upserts."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from sensorloom import schemas
from sensorloom.incremental.batches import apply_pending_load_dates
from sensorloom.incremental.readings import CorrectedReadings
from sensorloom.incremental.register import upsert_registry
from sensorloom.incremental.retention import ReadingStore, compact_and_report
from sensorloom.plans.ingest import ingest_lines, load_report
from sensorloom.plans.models import Models, write_mart
from sensorloom.queries.models import STG_TELEMETRY_SQL
from sensorloom.session import run_in_parallel
from sensorloom.sources import dated, json_files, landed_lines, tables
from sensorloom.sources.extra_fields import extra_values
from sensorloom.sources.register_files import load_register_files
from sensorloom.sources.scratch import make_scratch_folder
from sensorloom.sources.tables import read_table

LOAD_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
    for name in schemas.SOURCE_SCHEMAS
)


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each raw table."""
    return tables.count_table_rows(
        {name: read_table(spark, data_dir, name) for name in schemas.SOURCE_SCHEMAS}
    )


LOAD_REPORT_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, count(*) AS row_count,
           {" + ".join(f'count(*) - count("{field}")' for field in schema.names)} AS null_cells,
           least(count(*), 1) AS stamp_count
    FROM {name}
    """ for name, schema in schemas.SOURCE_SCHEMAS.items())


def stamp_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a new ingestion timestamp to the raw tables and report row, null and timestamp counts."""
    raw_tables = {
        name: read_table(spark, data_dir, name) for name in schemas.SOURCE_SCHEMAS
    }
    return load_report(
        {name: tables.add_ingestion_timestamp(df) for name, df in raw_tables.items()}
    )


def sample_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one arbitrary raw reading as column-value pairs."""
    return tables.sample_record(read_table(spark, data_dir, "raw_telemetry"))


def replace_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged readings to a table and read them back."""
    readings_df = Models(spark, data_dir).stg_telemetry
    return tables.replace_table(readings_df, make_scratch_folder(spark, "readings"))


def materialize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the hourly rollup as a view and read it by name."""
    rollup_df = Models(spark, data_dir).int_hourly_metrics
    return tables.materialize(rollup_df, "int_hourly_metrics", "view")


def read_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the hourly mart and read its files back as an external consumer would."""
    mart_name = "mart_hourly_dashboard"
    warehouse_dir = make_scratch_folder(spark, "warehouse")
    write_mart(Models(spark, data_dir).mart_hourly_dashboard, mart_name, warehouse_dir)
    return tables.read_mart(spark, mart_name, warehouse_dir)


EXPORTED_READINGS_SQL = (
    "SELECT * EXCLUDE (_ingested_at), 10 AS field_count FROM raw_telemetry"
)


def export_readings_ndjson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw readings as gzipped NDJSON and read them back."""
    path = make_scratch_folder(spark, "readings")
    readings_df = read_table(spark, data_dir, "raw_telemetry").drop("_ingested_at")
    json_files.write_ndjson(readings_df, path, compression="gzip")
    return json_files.inspect_ndjson(spark, path, schemas.READING_SCHEMA)


EXPORTED_LOOKUPS_SQL = """
SELECT 'raw_machines' AS table_name, * FROM raw_machines
UNION ALL BY NAME SELECT 'raw_error_codes' AS table_name, * FROM raw_error_codes
UNION ALL BY NAME SELECT 'raw_sites' AS table_name, * FROM raw_sites
"""


def export_lookup_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the three lookup tables as JSON array files, then read them back and union them."""

    def export_table(name: str) -> DataFrame:
        path = make_scratch_folder(spark, name)
        json_files.write_json_array(read_table(spark, data_dir, name), path)
        exported_df = json_files.read_json_array(
            spark, path, schemas.SOURCE_SCHEMAS[name]
        )
        return exported_df.selectExpr(f"'{name}' AS table_name", "*")

    exported_tables = run_in_parallel(
        export_table, ["raw_machines", "raw_error_codes", "raw_sites"]
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        exported_tables.values(),
    )


_LINE_OBJECTS_SQL = """
SELECT *, CASE WHEN NOT json_valid(body) THEN NULL WHEN json_type(body) = 'OBJECT' THEN body END
              AS doc
FROM reading_lines
"""

QUARANTINED_LINES_SQL = rf"""
SELECT file_name, line_no,
       CASE WHEN doc IS NULL THEN 'not_an_object'
            WHEN NOT list_has_all(['NULL', 'VARCHAR'], json_type(doc,
                     ['timestamp', 'machine_id', 'site', 'model', 'status', 'error_code']))
              OR NOT list_has_all(['NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'], json_type(doc,
                     ['temperature_c', 'vibration_mm_s', 'power_draw_kw']))
              OR json_type(doc, 'throughput_samples_hr') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
            THEN 'wrong_type'
            WHEN NOT regexp_full_match(stamp, '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{{1,6}})?Z')
              OR (stamp IS NOT NULL AND try_strptime(stamp[:19], '%Y-%m-%dT%H:%M:%S') IS NULL)
            THEN 'bad_timestamp' END AS reason,
       body
FROM (SELECT *, json_extract_string(doc, 'timestamp') AS stamp FROM ({_LINE_OBJECTS_SQL}))
WHERE regexp_matches(body, '\S') AND reason IS NOT NULL
"""


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed input lines with their file name, line number and rejection reason."""
    classified_df = landed_lines.classify_lines(
        read_table(spark, data_dir, "reading_lines")
    )
    rejected_df = landed_lines.split_outcomes(classified_df).quarantined
    report_df = rejected_df.select("file_name", "line_no", "reason", "body")
    return tables.replace_table(report_df, make_scratch_folder(spark, "quarantine"))


SCHEMA_DRIFT_SQL = f"""
SELECT field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN 'number' ELSE lower(kind) END AS json_type,
       count(*) AS line_count, count(DISTINCT file_name) AS file_count,
       min(landed_at) AS first_landed_at,
       field_name IN {tuple(schemas.READING_SCHEMA.names)} AS is_declared
FROM (SELECT *, json_type(doc, '$."' || field_name || '"') AS kind
      FROM (SELECT *, unnest(json_keys(doc)) AS field_name FROM ({_LINE_OBJECTS_SQL})))
GROUP BY ALL
"""


def json_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types observed in landed readings to detect schema drift."""
    return landed_lines.json_field_drift(read_table(spark, data_dir, "reading_lines"))


def ingest_extra_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest landed lines with a column per undeclared field and return those fields' values."""
    lines_df = read_table(spark, data_dir, "reading_lines")
    return extra_values(ingest_lines(lines_df, make_scratch_folder(spark, "warehouse")))


REGISTER_RECORDS_SQL = """
SELECT file_name, element_no::INT AS element_no, item ->> 'machine_id' AS machine_id,
       item ->> 'site' AS site, item ->> 'model' AS model,
       item ->> 'install_date' AS install_date, item ->> 'last_maintenance' AS last_maintenance
FROM (SELECT file_name, unnest(items) AS item, generate_subscripts(items, 1) AS element_no
      FROM (SELECT file_name, if(json_valid(body), body, '[]') AS doc,
                   json_extract(doc, '$[*]') AS items
            FROM register_files)
      WHERE list_has_all(['OBJECT'], json_type(doc, '$[*]')))
"""


def ingest_register_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest records from the landed registry files, quarantining malformed files."""
    landed_df = read_table(spark, data_dir, "register_files")
    return load_register_files(
        landed_df, make_scratch_folder(spark, "register")
    ).accepted.drop("landed_at")


MERGED_REGISTER_SQL = f"""
WITH changes AS (
    FROM ({REGISTER_RECORDS_SQL}) JOIN register_files USING (file_name)
    QUALIFY row_number() OVER (
        PARTITION BY machine_id ORDER BY landed_at DESC, file_name DESC, element_no DESC) = 1),
listed AS (
    FROM raw_machines
    QUALIFY row_number() OVER (
        PARTITION BY machine_id
        ORDER BY last_maintenance DESC, install_date DESC, site DESC, model DESC) = 1)
SELECT machine_id, site, model, try_cast(install_date AS DATE) AS install_date,
       try_cast(last_maintenance AS DATE) AS last_maintenance, change
FROM (SELECT *, if(machine_id IN (SELECT machine_id FROM listed), 'updated', 'inserted') AS change
      FROM changes
      UNION ALL BY NAME
      SELECT *, 'kept' AS change FROM listed ANTI JOIN changes USING (machine_id))
WHERE machine_id IS NOT NULL
"""


def upsert_machine_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed registry files into the machine registry and write the result."""
    registry_df = read_table(spark, data_dir, "raw_machines")
    landed_df = read_table(spark, data_dir, "register_files")
    return upsert_registry(
        registry_df, landed_df, make_scratch_folder(spark, "warehouse")
    )


DATE_INVENTORY_SQL = f"""
SELECT reading_timestamp::DATE AS reading_date, count(*) AS reading_count,
       count(DISTINCT machine_id) AS machine_count, min(reading_timestamp) AS first_reading,
       max(reading_timestamp) AS last_reading
FROM ({STG_TELEMETRY_SQL})
GROUP BY ALL
"""


def partition_readings_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write readings partitioned by date, reload the latest date and summarize each partition."""
    readings_df = Models(spark, data_dir).stg_telemetry
    path = make_scratch_folder(spark, "readings")
    dated.write_by_date(readings_df, path)
    latest_date = max(
        filter(None, dated.list_partition_dates(spark, path)), default=None
    )
    dated.reload_date_partition(readings_df, path, latest_date)
    return dated.summarize_date_partitions(
        dated.read_date_partitions(spark, path, dated.DATED_READINGS_SCHEMA)
    )


CORRECTED_READINGS_SQL = f"""
SELECT * FROM ({STG_TELEMETRY_SQL})
WHERE machine_id IS NOT NULL AND reading_timestamp IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY machine_id, reading_timestamp
    ORDER BY _ingested_at DESC, site, model, temperature_c, vibration_mm_s, power_draw_kw,
             throughput_samples_hr, status, error_code) = 1
"""


def upsert_corrected_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each day's loads into a readings table keyed by machine and timestamp."""
    table = CorrectedReadings(spark, make_scratch_folder(spark, "readings"))
    apply_pending_load_dates(table, read_table(spark, data_dir, "raw_telemetry"))
    return table.read()


DAILY_HISTORY_SQL = f"""
SELECT machine_id, reading_timestamp::DATE AS reading_date,
       if(reading_date <= max(reading_date) OVER () - 30, 'summary', 'detail') AS tier,
       count(*) AS reading_count, count(*) FILTER (status = 'error') AS error_count,
       avg(temperature_c) AS avg_temp_c, max(temperature_c) AS max_temp_c,
       avg(vibration_mm_s) AS avg_vibration, avg(power_draw_kw) AS avg_power_kw,
       avg(throughput_samples_hr) AS avg_throughput
FROM ({STG_TELEMETRY_SQL} UNION ALL {STG_TELEMETRY_SQL.replace("raw_telemetry", "archive_telemetry")})
GROUP BY machine_id, reading_date
"""


def expire_old_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load archived then current readings, apply retention after each, and return the daily history."""
    store = ReadingStore(spark, make_scratch_folder(spark, "store"))
    for name in ("archive_telemetry", "raw_telemetry"):
        store.apply(store.prepare(read_table(spark, data_dir, name)), name)
        store.expire()
    store.expire()
    return store.daily_history()


DATE_PARTITION_STATS_SQL = f"""
SELECT reading_timestamp::DATE AS reading_date, count(*) AS reading_count,
       count(DISTINCT machine_id) AS machine_count, count(DISTINCT _ingested_at) AS load_count,
       {" + ".join(f"count(*) - count({name})" for name in schemas.STAGED_COLUMNS)} AS null_cells
FROM ({STG_TELEMETRY_SQL})
GROUP BY ALL
"""


def compact_reading_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill readings in the hourly load layout, compact the files and report per-date statistics.

    `DATE_PARTITION_STATS_SQL` covers everything except the file statistics. The second compaction
    is a no-op.
    """
    store = ReadingStore(spark, make_scratch_folder(spark, "store"))
    store.backfill(Models(spark, data_dir).stg_telemetry)
    report_df = compact_and_report(store)
    store.compact()
    return report_df
