"""Reports that correlate the maintenance crews' incident log with readings and alerts."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from sensorloom.functions.clock import (
    HOUR,
    hours,
    interval_to_hours,
    interval_to_seconds,
    minutes,
    slot_index,
)
from sensorloom.functions.columns import has_status, alias_columns
from sensorloom.functions.numeric import mean_from_totals, sum_and_count_aggs
from sensorloom.operators.anomalies import is_temperature_spike, is_vibration_spike
from sensorloom.operators.intervals import (
    INTERVAL_KEY,
    SpanSegments,
    capped_end_time,
    mark_covered,
    mark_logged,
    merge_intervals,
    merge_spans,
    aggregate_slot_spans,
    to_spans,
)
from sensorloom.operators.joins import with_max_before
from sensorloom.schemas import READING_TIMESTAMP
from sensorloom.sources.scratch import checkpoint


def compute_incident_downtime(
    incidents: DataFrame, incident_types: Sequence[str] = ("fault", "maintenance")
) -> DataFrame:
    """Merge each machine's overlapping or adjacent incidents to avoid double-counting downtime."""
    return merge_intervals(incidents, *incident_types, exact=True).select(
        "machine_id",
        col("span_start").alias("down_start"),
        col("span_end").alias("down_end"),
        interval_to_hours(col("span_end") - col("span_start")).alias("down_hours"),
        "incident_count",
    )


def compute_fault_precursors(stg: DataFrame, incidents: DataFrame) -> DataFrame:
    """Summarize each machine's readings before each logged fault.

    Returns the latest prior reading regardless of age, the warning count and mean vibration over
    the preceding hour, and a baseline mean vibration from twelve to six hours before the fault.
    """
    faults = incidents.filter(col("type") == "fault")
    fault_keys = ["machine_id", "start_time"]
    fault_starts = faults.select(*fault_keys).distinct()
    start = col("start_time")
    periods = array(
        _period_struct("last_hour", start - hours(1), start),
        _period_struct("earlier", start - hours(12), start - hours(6)),
    )
    segments = SpanSegments(fault_starts.select(*fault_keys, inline(periods)), stg)
    segment_totals = checkpoint(
        segments.totals(
            latest=F.max(struct(READING_TIMESTAMP, "vibration_mm_s")),
            warnings=count_if(has_status("warning")),
            **sum_and_count_aggs({"vibration": col("vibration_mm_s")}),
        )
    )
    in_last_hour = col("period") == "last_hour"
    pre_fault_metrics = (
        segments.within_spans(segment_totals, latest=F.max)
        .groupBy(*fault_keys)
        .agg(
            F.max(when(in_last_hour, col("latest"))).alias("recent"),
            F.sum(when(in_last_hour, col("warnings"))).alias("warnings"),
            mean_from_totals("vibration", in_last_hour).alias("vibration_last_hour"),
            mean_from_totals("vibration", ~in_last_hour).alias("vibration_earlier"),
        )
    )

    # If the preceding hour has no readings, use the latest one before the fault's hour bucket.
    fault_hour = slot_index(start, HOUR)
    segment_hour = slot_index("segment_start", HOUR).alias("hour")
    fallback_readings = with_max_before(
        faults.select("machine_id", fault_hour.alias("hour")).distinct(),
        "hour",
        segment_totals.groupBy("machine_id", segment_hour).agg(
            F.max("latest").alias("latest")
        ),
        "hour",
        older=col("latest"),
    )
    last_reading = coalesce("recent", "older")
    return (
        faults.withColumn("hour", fault_hour)
        .join(fallback_readings, ["machine_id", "hour"], "left")
        .join(pre_fault_metrics, fault_keys, "left")
        .select(
            "incident_id",
            "machine_id",
            last_reading[READING_TIMESTAMP].alias("last_reading_time"),
            last_reading["vibration_mm_s"].alias("last_vibration"),
            coalesce("warnings", lit(0)).alias("warnings_last_hour"),
            "vibration_last_hour",
            "vibration_earlier",
        )
    )


def measure_maintenance_effect(
    stg: DataFrame, incidents: DataFrame, window_hours: int = 6
) -> DataFrame:
    """Compare machine metrics before and after each logged maintenance event.

    Reports mean vibration and temperature while running, and the percentage of error readings, for
    the `window_hours` before the start and after the end. Zero-duration events are supported.
    """
    maintenance = incidents.filter(col("type") == "maintenance")
    start = col("start_time")
    end = capped_end_time()
    window_length = hours(window_hours)
    periods = array(
        _period_struct("before", start - window_length, start),
        _period_struct("after", end, end + window_length),
    )
    valid_intervals = (
        maintenance.filter(col("duration_hours") >= 0).select(*INTERVAL_KEY).distinct()
    )
    segments = SpanSegments(valid_intervals.select(*INTERVAL_KEY, inline(periods)), stg)
    metrics = {
        "vibration": when(has_status("running"), col("vibration_mm_s")),
        "temp": when(has_status("running"), col("temperature_c")),
        "error_pct": has_status("error").cast("int") * 100,
    }
    mean_aggs = {
        f"{name}_{period}": mean_from_totals(name, col("period") == period)
        for name in metrics
        for period in ("before", "after")
    }
    period_means = (
        segments.within_spans(segments.totals(**sum_and_count_aggs(metrics)))
        .groupBy(*INTERVAL_KEY)
        .agg(*alias_columns(mean_aggs))
    )
    return maintenance.join(period_means, list(INTERVAL_KEY), "left").select(
        "incident_id", *INTERVAL_KEY, *mean_aggs
    )


def find_unlogged_faults(
    stg: DataFrame, incidents: DataFrame, max_gap_minutes: int = 10
) -> DataFrame:
    """Find sessions of error readings that overlap no logged fault, so that crews can log them.

    Logged times are approximate, so a fault within `max_gap_minutes` of a session also matches it.
    Zero-duration faults are treated as point events.
    """
    max_gap = minutes(max_gap_minutes)
    slot_spans = aggregate_slot_spans(
        stg.filter(has_status("error")), [], max_gap_minutes, errors=count("*")
    )
    sessions = merge_spans(
        slot_spans, ["machine_id"], max_gap, error_readings=F.sum("errors")
    )
    padded_sessions = sessions.select(
        "machine_id",
        col("span_start").alias("first_error"),
        col("span_end").alias("last_error"),
        "error_readings",
        (col("span_start") - max_gap).alias("span_start"),
        (col("span_end") + max_gap).alias("span_end"),
    )
    point_faults = incidents.filter(
        (col("type") == "fault") & (col("duration_hours") == 0)
    )
    logged_faults = merge_intervals(incidents, "fault").unionByName(
        aggregate_slot_spans(
            point_faults.withColumnRenamed("start_time", READING_TIMESTAMP),
            [],
            max_gap_minutes,
        ),
        allowMissingColumns=True,
    )
    unmatched_sessions = mark_logged(padded_sessions, logged_faults).filter(
        ~col("is_logged")
    )
    return unmatched_sessions.drop("span_start", "span_end", "is_logged")


def compute_incident_detection_recall(
    anomalies: DataFrame, incidents: DataFrame
) -> DataFrame:
    """Compute recall and mean detection delay per incident type.

    An incident counts as detected if an alert falls within its interval.
    """
    segments = SpanSegments(
        to_spans(incidents.select(*INTERVAL_KEY).distinct()), anomalies
    )
    delay_minutes = interval_to_seconds(F.min("first_alert") - col("start_time")) / 60
    detection_delays = (
        segments.within_spans(
            segments.totals(first_alert=F.min(READING_TIMESTAMP)), first_alert=F.min
        )
        .groupBy(*INTERVAL_KEY)
        .agg(delay_minutes.alias("delay"))
    )
    return (
        incidents.join(detection_delays, list(INTERVAL_KEY), "left")
        .groupBy(col("type").alias("incident_type"))
        .agg(
            count("*").alias("incident_count"),
            count("delay").alias("detected_count"),
            (count("delay") / count("*")).alias("recall"),
            avg("delay").alias("mean_delay_minutes"),
        )
    )


def sweep_alert_thresholds(
    baselines: DataFrame,
    incidents: DataFrame,
    temp_deltas: Sequence[float] = (5.0, 7.5, 10.0, 15.0),
    vibration_ratios: Sequence[float] = (1.5, 2.0, 3.0),
    incident_types: Sequence[str] = ("fault", "overheat"),
) -> DataFrame:
    """Backtest each threshold pair, counting all alerts and those during `incident_types` incidents.

    `baselines` holds readings with their moving averages, computed once for the whole grid.
    """
    threshold_cols = ["temp_delta", "vibration_ratio"]
    grid = array(
        *[
            struct(
                *[
                    lit(float(value)).alias(name)
                    for name, value in zip(threshold_cols, thresholds)
                ]
            )
            for thresholds in product(temp_deltas, vibration_ratios)
        ]
    )
    # With a negative baseline, the largest ratio is the most sensitive threshold.
    candidates = baselines.filter(
        is_temperature_spike(min(temp_deltas))
        | is_vibration_spike(min(vibration_ratios))
        | is_vibration_spike(max(vibration_ratios))
    )
    alerts = (
        mark_covered(candidates, incidents, *incident_types)
        .select("*", inline(grid))
        .filter(
            is_temperature_spike(col(threshold_cols[0]))
            | is_vibration_spike(col(threshold_cols[1]))
        )
        .select(*threshold_cols, "machine_id", "is_covered")
    )
    all_thresholds = baselines.sparkSession.range(1, numPartitions=1).select(
        inline(grid)
    )
    return (
        alerts.unionByName(all_thresholds, allowMissingColumns=True)
        .groupBy(*threshold_cols)
        .agg(
            count("is_covered").alias("alert_count"),
            count_distinct("machine_id").alias("machine_count"),
            count_if("is_covered").alias("alerts_in_incident"),
        )
    )


def _period_struct(name: str, start: Column, end: Column) -> Column:
    return struct(
        lit(name).alias("period"), start.alias("span_start"), end.alias("span_end")
    )
