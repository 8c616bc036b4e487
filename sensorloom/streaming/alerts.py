"""Streaming alerts: anomalies, fault sessions and warning-to-error escalations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    desc_nulls_first,
    explode,
    lead,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from sensorloom.config import AnomalyRules
from sensorloom.functions.clock import (
    MINUTE,
    calendar_date,
    minutes,
    slot_index,
    slot_start,
)
from sensorloom.functions.columns import has_status
from sensorloom.incremental.tables import BATCH, BatchLog, CopyOnWriteTable, Revision
from sensorloom.operators import anomalies
from sensorloom.operators.histories import split_histories
from sensorloom.operators.intervals import merge_spans, aggregate_slot_spans
from sensorloom.operators.joins import broadcast_if_small
from sensorloom.operators.lookups import with_error_description
from sensorloom.operators.ranking import top_n_per_group
from sensorloom.operators.staging import filter_timed_readings, stg_telemetry
from sensorloom.schemas import READING_TIMESTAMP
from sensorloom.sources.dated import (
    READING_DATE,
    collect_distinct_dates,
    with_reading_date,
)
from sensorloom.sources.scratch import checkpoint

_ALERT_SCHEMA = (
    "machine_id string, reading_timestamp timestamp_ntz, _ingested_at timestamp_ntz, "
    "temperature_c double, vibration_mm_s double, error_code string, error_description string, "
    "anomaly_severity int, alert_level string"
)
_ARRIVAL_ORDER = (
    "_ingested_at",
    READING_TIMESTAMP,
    "temperature_c",
    "vibration_mm_s",
    "status",
    "error_code",
)


class LiveAlerts(CopyOnWriteTable):
    """Scores each reading against its machine's preceding readings in arrival order. Alerts are final.

    The state has one row per machine with its latest readings, which seed the next batch's baselines.
    State for machines not in the batch is carried over unchanged. Alerts go to a separate append-only log.
    """

    schema = "machine_id string, recent array<struct<temperature_c: double, vibration_mm_s: double>>"
    is_dated = False

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        codes: DataFrame,
        rules: AnomalyRules = AnomalyRules(),
    ):
        super().__init__(spark, root)
        self.codes = codes
        self.rules = rules
        self._feed = BatchLog(spark, self.folder("feed"), _ALERT_SCHEMA)

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        valid_df = anomalies.drop_glitches(filter_timed_readings(stg_telemetry(raw_df)))
        return valid_df.select("machine_id", *_ARRIVAL_ORDER)

    def revise(self, batch_df: DataFrame, batch_id: str) -> Revision:
        state_df = self.stored()
        lookback = self.rules.preceding
        order_by = ["recalled_no", *_ARRIVAL_ORDER]
        batch_machines_df = broadcast_if_small(batch_df.select("machine_id").distinct())
        previous_df = state_df.join(batch_machines_df, "machine_id", "semi").select(
            "machine_id", posexplode("recent").alias("recalled_no", "measures")
        )
        readings_df = batch_df.unionByName(
            previous_df.select("machine_id", "recalled_no", "measures.*"),
            allowMissingColumns=True,
        ).withColumn("is_new", col("recalled_no").isNull())
        histories = split_histories(
            readings_df,
            order_by,
            lookback=lookback,
            measured=anomalies.BASELINE_COLUMNS,
        )
        baselines_df = histories.with_columns(
            **anomalies.rolling_mean_columns(histories, lookback),
            ends_chunk=lead("is_new", lookback).over(histories.window).isNull(),
        )
        scored_df = anomalies.score_severity(
            anomalies.add_anomaly_flags(baselines_df, self.rules), 0
        )
        is_new_alert = col("is_new") & (col("anomaly_severity") > 0)
        candidates_df = checkpoint(scored_df.filter(is_new_alert | col("ends_chunk")))

        enriched_df = with_error_description(
            candidates_df.filter(is_new_alert), self.codes
        )
        alerts_df = anomalies.label_alerts(enriched_df).select(
            StructType.fromDDL(_ALERT_SCHEMA).names
        )
        self._feed.append(with_reading_date(alerts_df), batch_id)

        latest_first = Window.partitionBy("machine_id").orderBy(
            *map(desc_nulls_first, order_by)
        )
        latest_df = top_n_per_group(
            candidates_df.filter("ends_chunk"), latest_first, lookback
        )
        ranked_df = latest_df.withColumn("age", row_number().over(latest_first))
        entry = struct("age", struct(*anomalies.BASELINE_COLUMNS).alias("measures"))
        recent_readings = sort_array(collect_list(entry), asc=False)["measures"].alias(
            "recent"
        )
        unchanged_df = state_df.join(batch_machines_df, "machine_id", "anti")
        return Revision(
            ranked_df.groupBy("machine_id").agg(recent_readings).union(unchanged_df)
        )

    def read(self) -> DataFrame:
        """Return all alerts raised so far."""
        return self._feed.read().drop(READING_DATE, BATCH)


class FaultSessions(CopyOnWriteTable):
    """Sessionizes error readings per machine and error code, splitting at gaps over `max_gap_minutes`.

    A late reading can extend or merge stored sessions. Sessions are partitioned by end date, so a
    batch only reads partitions from the date of its earliest reading (minus the gap) onward.
    """

    schema = (
        "machine_id string, error_code string, span_start timestamp_ntz, span_end timestamp_ntz, "
        "reading_count long, max_vibration double"
    )

    def __init__(self, spark: SparkSession, root: str, max_gap_minutes: int = 10):
        super().__init__(spark, root)
        self.max_gap_minutes = max_gap_minutes

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        errors_df = filter_timed_readings(stg_telemetry(raw_df)).filter(
            has_status("error")
        )
        return errors_df.select(
            "machine_id", "error_code", READING_TIMESTAMP, "vibration_mm_s"
        )

    def revise(self, batch_df: DataFrame, batch_id: str) -> Revision:
        max_gap = minutes(self.max_gap_minutes)
        aggregates = {
            "reading_count": count("*"),
            "max_vibration": F.max("vibration_mm_s"),
        }
        slots_df = aggregate_slot_spans(
            batch_df, ["error_code"], self.max_gap_minutes, **aggregates
        )
        new_spans_df = checkpoint(slots_df.drop("slot"))
        min_date, affected_dates = new_spans_df.agg(
            calendar_date(F.min("span_start") - max_gap),
            collect_set(calendar_date("span_end")),
        ).first()
        affected_dates += [day for day in self.dates() if min_date and day >= min_date]
        sessions_df = merge_spans(
            new_spans_df.unionByName(self.stored(affected_dates).drop(READING_DATE)),
            ["machine_id", "error_code"],
            max_gap,
            reading_count=F.sum("reading_count"),
            max_vibration=F.max("max_vibration"),
        )
        return Revision(
            sessions_df.withColumn(READING_DATE, calendar_date("span_end")),
            affected_dates,
        )

    def read(self) -> DataFrame:
        """Return all sessions, including open ones."""
        renames = {"span_start": "session_start", "span_end": "session_end"}
        return self.stored().withColumnsRenamed(renames).drop(READING_DATE)


class WarningEscalations(CopyOnWriteTable):
    """Finds warning minutes followed by an error within `within_minutes`, regardless of arrival order.

    An error just after midnight is also written to the previous day's partition, where it may match
    that day's last warnings, so that each date partition can be processed independently.
    """

    schema = "machine_id string, minute long, has_warning boolean, has_error boolean, next_error long"

    def __init__(self, spark: SparkSession, root: str, within_minutes: int = 30):
        super().__init__(spark, root)
        if within_minutes > 24 * 60:
            raise ValueError("Escalations are matched within at most a day")
        self.within_minutes = within_minutes

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        events_df = filter_timed_readings(stg_telemetry(raw_df)).filter(
            col("status").isin("warning", "error")
        )
        return events_df.select(
            "machine_id",
            slot_index(READING_TIMESTAMP, MINUTE).alias("minute"),
            has_status("warning").alias("has_warning"),
            has_status("error").alias("has_error"),
        )

    def revise(self, batch_df: DataFrame, batch_id: str) -> Revision:
        minute = col("minute")
        event_date = calendar_date(slot_start(minute, MINUTE))
        lookback_date = calendar_date(slot_start(minute - self.within_minutes, MINUTE))
        exploded_df = batch_df.withColumn(
            READING_DATE, explode(array_distinct(array(event_date, lookback_date)))
        ).filter(col("has_error") | (col(READING_DATE) == event_date))
        updates_df = checkpoint(_aggregate_by_minute(exploded_df))
        affected_dates = collect_distinct_dates(updates_df)
        merged_df = _aggregate_by_minute(
            updates_df.unionByName(self.stored(affected_dates).drop("next_error"))
        )
        lookahead_window = (
            Window.partitionBy("machine_id", READING_DATE)
            .orderBy(minute)
            .rangeBetween(1, self.within_minutes)
        )
        next_error = F.min(when(col("has_error"), minute)).over(lookahead_window)
        return Revision(merged_df.withColumn("next_error", next_error), affected_dates)

    def read(self) -> DataFrame:
        """Return one row per escalated warning minute, with the first error minute after it."""
        escalated_df = self.stored().filter(
            col("has_warning") & col("next_error").isNotNull()
        )
        return escalated_df.select(
            "machine_id",
            slot_start("minute", MINUTE).alias("warning_minute"),
            slot_start("next_error", MINUTE).alias("first_error_minute"),
            (col("next_error") - col("minute")).cast("int").alias("lead_minutes"),
        )


def _aggregate_by_minute(df: DataFrame) -> DataFrame:
    flags = [bool_or(name).alias(name) for name in ("has_warning", "has_error")]
    return df.groupBy("machine_id", "minute", READING_DATE).agg(*flags)
