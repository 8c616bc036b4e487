"""Live tables with one row per machine: health status and inactivity detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, when

from sensorloom.config import HealthThresholds
from sensorloom.functions.clock import interval_to_seconds, minutes
from sensorloom.incremental.tables import CopyOnWriteTable, Revision
from sensorloom.operators.health import (
    CURRENT_COLUMNS,
    classify_health,
    current_metrics,
)
from sensorloom.operators.hourly import (
    TOTALS_SCHEMA,
    combine_totals,
    hourly_totals,
    metrics_from_totals,
)
from sensorloom.operators.ranking import top_n_per_group
from sensorloom.operators.staging import filter_timed_readings, stg_telemetry
from sensorloom.schemas import READING_TIMESTAMP
from sensorloom.sources.scratch import checkpoint

_MACHINE_HOUR_KEYS = ("machine_id", "hour_timestamp")
_STATUS_COLUMNS = (
    "last_reading_time",
    "current_temp",
    "current_vibration",
    "current_availability",
    "current_errors",
)


class LiveHealth(CopyOnWriteTable):
    """Each machine's health status for its latest hour. Readings for earlier hours are ignored."""

    schema = (
        f"machine_id string, hour_timestamp timestamp_ntz, {TOTALS_SCHEMA}, "
        "avg_temp_c double, avg_vibration double, running_pct double, health_status string"
    )
    is_dated = False

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        thresholds: HealthThresholds = HealthThresholds(),
    ):
        super().__init__(spark, root)
        self.thresholds = thresholds

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        return filter_timed_readings(stg_telemetry(raw_df)).drop(
            "site", "model", "error_code", "_ingested_at"
        )

    def revise(self, batch_df: DataFrame, batch_id: str) -> Revision:
        updates_df = hourly_totals(batch_df, ["machine_id"])
        state_df = self.stored()
        latest_df = current_metrics(
            updates_df.unionByName(state_df.select(updates_df.columns))
        )
        metrics_df = combine_totals(latest_df, _MACHINE_HOUR_KEYS).withColumns(
            metrics_from_totals()
        )
        return Revision(
            classify_health(metrics_df, self.thresholds).select(state_df.columns)
        )

    def read(self) -> DataFrame:
        """Return one row per machine with its current metrics and health status."""
        metric_columns = [
            col(CURRENT_COLUMNS[name]).alias(name) for name in _STATUS_COLUMNS
        ]
        return self.stored().select("machine_id", *metric_columns, "health_status")


class SilentMachines(CopyOnWriteTable):
    """Machines whose last reading is more than `silent_after_minutes` older than the fleet's latest.

    All machines are re-evaluated after each batch, so a machine can be flagged without appearing in it
    and is cleared when it reports again. Only event time is used, so replays are deterministic.
    """

    schema = "machine_id string, last_seen timestamp_ntz, last_site string, silent_minutes double"
    is_dated = False

    def __init__(self, spark: SparkSession, root: str, silent_after_minutes: int = 30):
        super().__init__(spark, root)
        self.silent_after_minutes = silent_after_minutes

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        return filter_timed_readings(stg_telemetry(raw_df)).select(
            "machine_id", "site", READING_TIMESTAMP
        )

    def revise(self, batch_df: DataFrame, batch_id: str) -> Revision:
        last_seen_df = batch_df.groupBy(
            "machine_id", col("site").alias("last_site")
        ).agg(F.max(READING_TIMESTAMP).alias("last_seen"))
        latest_first = Window.partitionBy("machine_id").orderBy(
            desc("last_seen"), asc_nulls_last("last_site")
        )
        combined_df = last_seen_df.unionByName(self.stored().drop("silent_minutes"))
        latest_df = checkpoint(top_n_per_group(combined_df, latest_first))
        silent_duration = latest_df.agg(F.max("last_seen")).scalar() - col("last_seen")
        is_silent = silent_duration > minutes(self.silent_after_minutes)
        return Revision(
            latest_df.withColumn(
                "silent_minutes",
                when(is_silent, interval_to_seconds(silent_duration) / 60),
            )
        )

    def read(self) -> DataFrame:
        """Return one row per machine that is currently silent."""
        return self.stored().filter(col("silent_minutes").isNotNull())
