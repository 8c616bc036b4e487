"""Machine reliability reports: failure rates, energy use, alerts, error codes and calibration."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lag,
    lit,
    row_number,
    try_divide,
    when,
)

from sensorloom.functions.clock import (
    HOUR,
    calendar_date,
    floor_time,
    interval_to_hours,
    minutes,
)
from sensorloom.functions.columns import has_status
from sensorloom.functions.numeric import floor_at_zero, percentage
from sensorloom.operators.anomalies import label_alerts
from sensorloom.operators.conform import (
    CALIBRATION_EVERY_HOURS,
    CALIBRATION_MINUTES,
    in_calibration_period,
)
from sensorloom.operators.histories import split_distinct_timestamps
from sensorloom.operators.intervals import merge_spans, aggregate_slot_spans
from sensorloom.operators.lookups import with_error_description
from sensorloom.operators.staging import filter_timed_readings, filter_not_null
from sensorloom.schemas import READING_TIMESTAMP

# Maximum time a reading's values are carried forward before the next reading.
MAX_HOLD_MINUTES = 15


def fault_reliability(stg: DataFrame) -> DataFrame:
    """Compute each machine's fault count, uptime, downtime, MTBF and MTTR.

    A machine is down at a timestamp if any of its readings at that time has error status. Each
    transition from up to down counts as a fault.
    """
    history = split_distinct_timestamps(stg, lookback=1, is_down=has_status("error"))
    intervals = history.with_columns(
        was_down=lag("is_down", default=False).over(history.window),
        held=_previous_hold_duration(history.window),
    )
    was_down = col("was_down")

    def sum_hours_if(condition: Column) -> Column:
        return coalesce(
            interval_to_hours(F.sum(when(condition, col("held")))), lit(0.0)
        )

    machine_totals = intervals.groupBy("machine_id").agg(
        count_if(col("is_down") & ~was_down).alias("fault_count"),
        sum_hours_if(~was_down).alias("up_hours"),
        sum_hours_if(was_down).alias("down_hours"),
    )
    return history.compute(machine_totals).withColumns(
        {
            "mtbf_hours": try_divide("up_hours", "fault_count"),
            "mttr_hours": try_divide("down_hours", "fault_count"),
        }
    )


def energy_per_sample(stg: DataFrame) -> DataFrame:
    """Compute each machine's daily energy use, samples processed and energy per sample.

    Rates are carried forward to the next timestamp, for at most `MAX_HOLD_MINUTES`. Each interval
    is attributed entirely to the UTC date on which it starts.
    """
    history = split_distinct_timestamps(
        filter_not_null(stg, "power_draw_kw", "throughput_samples_hr"),
        lookback=1,
        power=floor_at_zero("power_draw_kw"),
        throughput=floor_at_zero("throughput_samples_hr"),
    )
    window = history.window
    intervals = history.with_columns(
        since=lag(READING_TIMESTAMP).over(window),
        held=interval_to_hours(_previous_hold_duration(window)),
        held_power=lag("power").over(window),
        held_throughput=lag("throughput").over(window),
    )
    daily_totals = intervals.groupBy(
        "machine_id",
        calendar_date("since").alias("accrued_on"),
        calendar_date(READING_TIMESTAMP).alias("seen_on"),
    ).agg(
        F.sum(col("held_power") * col("held")).alias("energy_kwh"),
        F.sum(col("held_throughput") * col("held")).alias("samples"),
    )

    def sum_accrued(col_name: str) -> Column:
        total = F.sum(when(col("reading_date") == col("accrued_on"), col(col_name)))
        return coalesce(total, lit(0.0)).alias(col_name)

    # A date containing only the machine's final timestamp still gets a row, with zero totals.
    dates = array_distinct(array_compact(array("accrued_on", "seen_on")))
    return (
        history.compute(daily_totals)
        .withColumn("reading_date", explode(dates))
        .groupBy("machine_id", "reading_date")
        .agg(sum_accrued("energy_kwh"), sum_accrued("samples"))
        .withColumn("kwh_per_sample", try_divide("energy_kwh", "samples"))
    )


def _previous_hold_duration(window: WindowSpec) -> Column:
    """Return the time since the previous row, capped at `MAX_HOLD_MINUTES`; null for the first."""
    elapsed = col(READING_TIMESTAMP) - lag(READING_TIMESTAMP).over(window)
    max_hold = minutes(MAX_HOLD_MINUTES)
    return when(elapsed > max_hold, max_hold).otherwise(elapsed)


def group_alert_episodes(anomalies: DataFrame, max_gap_minutes: int = 10) -> DataFrame:
    """Sessionize each machine's alerts into episodes, so that a long fault raises a single alert."""
    slot_aggs = {"alerts": count("*"), "severity": F.max("anomaly_severity")}
    slot_spans = aggregate_slot_spans(
        anomalies, ["error_code"], max_gap_minutes, **slot_aggs
    )
    episodes = merge_spans(
        slot_spans,
        ["machine_id"],
        minutes(max_gap_minutes),
        alert_count=F.sum("alerts"),
        max_severity=F.max("severity"),
        error_code_count=count_distinct("error_code"),
    )
    return label_alerts(episodes, "max_severity").select(
        "machine_id",
        col("span_start").alias("episode_start"),
        col("span_end").alias("episode_end"),
        "alert_count",
        "max_severity",
        "alert_level",
        "error_code_count",
    )


def error_code_pareto(stg: DataFrame, error_codes: DataFrame) -> DataFrame:
    """Rank each model's error codes by number of error readings, with cumulative percentages."""
    error_counts = (
        stg.filter(has_status("error"))
        .groupBy("model", "error_code")
        .agg(
            count("*").alias("error_readings"),
            count_distinct("machine_id").alias("machine_count"),
        )
    )
    model_window = Window.partitionBy("model")
    rank_window = model_window.orderBy(
        desc("error_readings"), asc_nulls_last("error_code")
    )
    error_sum = F.sum("error_readings")
    return with_error_description(error_counts, error_codes).select(
        "model",
        "error_code",
        "error_description",
        "error_readings",
        "machine_count",
        row_number().over(rank_window).cast("long").alias("code_rank"),
        percentage(error_sum.over(rank_window), error_sum.over(model_window)).alias(
            "cumulative_pct"
        ),
    )


def compute_calibration_compliance(
    stg: DataFrame,
    every_hours: int = CALIBRATION_EVERY_HOURS,
    slot_minutes: int = CALIBRATION_MINUTES,
) -> DataFrame:
    """Count the scheduled calibrations each machine completed, or missed by continuing to run."""
    is_calibrated = col("done")
    return (
        filter_timed_readings(stg)
        .filter(col("status").isin("calibrating", "running"))
        .filter(in_calibration_period(every_hours, slot_minutes))
        .groupBy(
            "machine_id",
            floor_time(READING_TIMESTAMP, every_hours * HOUR).alias("slot_start"),
        )
        .agg(bool_or(has_status("calibrating")).alias("done"))
        .groupBy("machine_id")
        .agg(
            count_if(is_calibrated).alias("slots_done"),
            count_if(~is_calibrated).alias("slots_missed"),
            percentage(count_if(is_calibrated), count("*")).alias("compliance_pct"),
            F.max(when(is_calibrated, col("slot_start"))).alias("last_done"),
        )
    )
