"""Streaming aggregates: the hourly rollup and per-site load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide

from sensorloom import schemas
from sensorloom.functions.clock import (
    QUARTER_HOUR,
    calendar_date,
    hours,
    slot_index,
    slot_start,
)
from sensorloom.functions.columns import has_status
from sensorloom.incremental.hourly import HourlyRollup
from sensorloom.incremental.tables import BatchLog, MergeOnReadTable
from sensorloom.operators.staging import stg_telemetry, filter_not_null
from sensorloom.schemas import READING_TIMESTAMP
from sensorloom.sources.dated import READING_DATE, with_reading_date


class LiveHourlyMetrics(HourlyRollup):
    """Hourly rollup of readings with a non-null timestamp, including partial hours."""

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        return filter_not_null(stg_telemetry(raw_df), READING_TIMESTAMP).drop(
            "error_code"
        )

    def read(self) -> DataFrame:
        """Return the hourly metrics computed so far."""
        return super().read().drop("last_batch")


class SiteLoad(MergeOnReadTable):
    """Reading counts, error counts and power per site, over a 1-hour window sliding every 15 minutes.

    A reading ingested more than `max_lag_hours` after its event time is excluded and written to
    `too_late`. Lateness is evaluated per reading rather than with a watermark, so one machine's
    clock skew cannot close windows for the other machines.
    """

    schema = (
        "site string, window_start timestamp_ntz, reading_count long, error_count long, "
        "power_sum double, power_count long, max_power_kw double"
    )

    def __init__(self, spark: SparkSession, root: str, max_lag_hours: int = 2):
        super().__init__(spark, root)
        self.max_lag_hours = max_lag_hours
        self.too_late = BatchLog(spark, self.folder("too_late"), schemas.STAGED_SCHEMA)

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        return filter_not_null(stg_telemetry(raw_df), READING_TIMESTAMP)

    def delta(self, batch_df: DataFrame, batch_id: str) -> DataFrame:
        is_too_late = col("_ingested_at") - col(READING_TIMESTAMP) > hours(
            self.max_lag_hours
        )
        self.too_late.append(with_reading_date(batch_df.filter(is_too_late)), batch_id)

        # Pre-aggregate into 15-minute buckets so that buckets, not readings, are expanded into four windows.
        buckets_df = (
            batch_df.filter(~is_too_late)
            .groupBy(
                "site", slot_index(READING_TIMESTAMP, QUARTER_HOUR).alias("quarter")
            )
            .agg(
                count("*").alias("reading_count"),
                count_if(has_status("error")).alias("error_count"),
                F.sum("power_draw_kw").alias("power_sum"),
                count("power_draw_kw").alias("power_count"),
                F.max("power_draw_kw").alias("max_power_kw"),
            )
        )
        window = F.window(slot_start("quarter", QUARTER_HOUR), "1 hour", "15 minutes")
        windowed_df = buckets_df.withColumn("window_start", window.start)
        return self.combine(
            windowed_df.withColumn(READING_DATE, calendar_date("window_start"))
        )

    def combine(self, df: DataFrame) -> DataFrame:
        sum_columns = ("reading_count", "error_count", "power_sum", "power_count")
        return df.groupBy("site", "window_start", READING_DATE).agg(
            *[F.sum(name).alias(name) for name in sum_columns],
            F.max("max_power_kw").alias("max_power_kw"),
        )

    def read(self) -> DataFrame:
        """Return one row per site and window, including open windows."""
        return self.stored().select(
            "site",
            "window_start",
            "reading_count",
            "error_count",
            try_divide("power_sum", "power_count").alias("avg_power_kw"),
            "max_power_kw",
        )
