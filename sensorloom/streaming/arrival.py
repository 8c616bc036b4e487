"""Streaming ingestion of JSON Lines files from a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, current_timestamp
from pyspark.sql.streaming import StreamingQuery

from sensorloom import schemas
from sensorloom.functions.clock import to_utc
from sensorloom.sources import files
from sensorloom.sources.dated import (
    READING_DATE,
    read_date_partitions,
    time_range_aggregates,
    with_reading_date,
)
from sensorloom.sources.landed_lines import (
    Load,
    classify_lines,
    split_outcomes,
    with_origin,
)
from sensorloom.streaming.runner import file_stream, paced

_ARRIVAL_SCHEMA = (
    f"file_name string, landed_at timestamp_ntz, body string, reason string, {schemas.STAGED_SCHEMA}, "
    f"outcome string, {READING_DATE} date"
)


def ingest_on_arrival(
    spark: SparkSession,
    landing_dir: str,
    root: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Ingest each line in `landing_dir` exactly once, partitioned by outcome and reading date.

    Accepted and quarantined lines share one file sink, so they are committed atomically.
    """
    lines_df = classify_lines(with_origin(file_stream(spark).text(landing_dir)))
    output_df = with_reading_date(
        lines_df.withColumn("_ingested_at", to_utc(current_timestamp()))
    )
    return (
        paced(output_df.writeStream, trigger_interval)
        .partitionBy("outcome", READING_DATE)
        .option("checkpointLocation", files.join(root, "offsets"))
        .start(files.join(root, "rows"), format="parquet")
    )


def read_arrivals(spark: SparkSession, root: str) -> Load:
    """Return the accepted readings and quarantined lines committed by `ingest_on_arrival`."""
    return split_outcomes(
        read_date_partitions(spark, files.join(root, "rows"), _ARRIVAL_SCHEMA)
    )


def stream_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Stream the accepted readings committed by `ingest_on_arrival`, as a source for the live tables."""
    committed_df = (
        file_stream(spark).schema(_ARRIVAL_SCHEMA).parquet(files.join(root, "rows"))
    )
    return split_outcomes(committed_df).accepted


def summarize_daily_arrivals(accepted_df: DataFrame) -> DataFrame:
    """Return the reading count and time range per machine and date."""
    grouped = accepted_df.groupBy("machine_id", READING_DATE)
    return grouped.agg(count("*").alias("reading_count"), *time_range_aggregates())
