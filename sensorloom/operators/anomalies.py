"""Detect readings that deviate from their machine's rolling baseline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc_nulls_last, when

from sensorloom import schemas
from sensorloom.config import AnomalyRules
from sensorloom.functions.columns import has_status
from sensorloom.functions.numeric import exceeds
from sensorloom.functions.windows import moving_mean
from sensorloom.operators.histories import (
    CHUNK_COLUMN,
    ChunkedHistories,
    split_histories,
)
from sensorloom.operators.lookups import with_error_description
from sensorloom.schemas import READING_TIMESTAMP

FLAG_COLUMNS = ("is_temp_anomaly", "is_vibration_anomaly", "is_error_state")

# Maps each measure column to its rolling baseline column.
BASELINE_COLUMNS = {
    "temperature_c": "rolling_avg_temp",
    "vibration_mm_s": "rolling_avg_vibration",
}

# Columns that determine a reading's baselines. Other columns only break ties when all of these are equal.
BASELINE_INPUTS = (
    "machine_id",
    "site",
    "model",
    READING_TIMESTAMP,
    "temperature_c",
    "vibration_mm_s",
)


def drop_glitches(df: DataFrame) -> DataFrame:
    """Drop readings with a null temperature, regardless of their other values."""
    return df.filter(col("temperature_c").isNotNull())


def rolling_mean_columns(
    histories: ChunkedHistories, preceding: int
) -> dict[str, Column]:
    """Return both baseline expressions. `histories` must be built with `BASELINE_COLUMNS` as its measures."""
    bounds = (histories.max_rows, histories.peak)
    return {
        name: moving_mean(col(measure), histories.window, preceding, *bounds)
        for measure, name in BASELINE_COLUMNS.items()
    }


def add_rolling_baseline(
    df: DataFrame,
    preceding: int = AnomalyRules.preceding,
    history_stats: DataFrame | None = None,
) -> DataFrame:
    """Add each machine's rolling mean temperature and vibration, ordered by reading time.

    The window frame is row-based rather than time-based, so it spans outages. It includes the current
    row, so a spike raises its own baseline. Timestamp ties are broken by the other staged columns.
    """
    tiebreakers = [
        c
        for c in schemas.STAGED_COLUMNS
        if c in df.columns and c not in ("machine_id", READING_TIMESTAMP)
    ]
    histories = split_histories(
        df,
        [READING_TIMESTAMP, *tiebreakers],
        preceding,
        BASELINE_COLUMNS,
        history_stats,
    )
    return histories.with_columns(**rolling_mean_columns(histories, preceding)).drop(
        CHUNK_COLUMN
    )


def is_temperature_spike(delta: Column | float) -> Column:
    """Return whether the temperature is more than `delta` above its baseline."""
    return exceeds(col("temperature_c") - col("rolling_avg_temp"), delta)


def is_vibration_spike(ratio: Column | float) -> Column:
    """Return whether the vibration is more than `ratio` times its baseline."""
    return exceeds(col("vibration_mm_s"), col("rolling_avg_vibration") * ratio)


def flag_temperature(
    df: DataFrame, delta: float = AnomalyRules.temp_delta
) -> DataFrame:
    """Add `is_temp_anomaly`. Only temperature increases are flagged."""
    return df.withColumn("is_temp_anomaly", is_temperature_spike(delta))


def flag_vibration(
    df: DataFrame, ratio: float = AnomalyRules.vibration_ratio
) -> DataFrame:
    """Add `is_vibration_anomaly`, which is false when vibration is null."""
    return df.withColumn("is_vibration_anomaly", is_vibration_spike(ratio))


def flag_error_state(df: DataFrame) -> DataFrame:
    """Add `is_error_state`. A `warning` status is not flagged."""
    return df.withColumn("is_error_state", has_status("error"))


def add_anomaly_flags(df: DataFrame, rules: AnomalyRules = AnomalyRules()) -> DataFrame:
    """Add all three anomaly flags. The input must already have the baseline columns."""
    flagged = flag_vibration(
        flag_temperature(df, rules.temp_delta), rules.vibration_ratio
    )
    return flag_error_state(flagged)


def score_severity(df: DataFrame, min_severity: int = 1) -> DataFrame:
    """Add `anomaly_severity`, the number of flags set, and keep rows with at least `min_severity`."""
    severity = sum(col(flag).cast("int") for flag in FLAG_COLUMNS)
    scored = df.withColumn("anomaly_severity", severity)
    return scored.filter(col("anomaly_severity") >= min_severity)


def label_alerts(df: DataFrame, severity_col: str = "anomaly_severity") -> DataFrame:
    """Add `alert_level`: critical for two or more flags, warning for one, otherwise info."""
    severity = col(severity_col)
    level = (
        when(severity >= 2, "critical").when(severity == 1, "warning").otherwise("info")
    )
    return df.withColumn("alert_level", level)


def int_anomaly_detection(
    stg: DataFrame,
    rules: AnomalyRules = AnomalyRules(),
    history_stats: DataFrame | None = None,
) -> DataFrame:
    """Return the readings with at least one anomaly flag, along with their baselines.

    Readings with a null temperature are excluded, even those in an error state. To avoid an extra scan,
    pass precomputed `history_stats` for the remaining readings, in the format `split_histories` expects.
    """
    return score_severity(
        add_anomaly_flags(
            add_rolling_baseline(drop_glitches(stg), rules.preceding, history_stats),
            rules,
        )
    )


def mart_anomaly_events(anomalies: DataFrame, error_codes: DataFrame) -> DataFrame:
    """Build the alert feed: one row per flagged reading, with its error description and alert level."""
    reading_columns = (
        "machine_id",
        "site",
        READING_TIMESTAMP,
        "temperature_c",
        "vibration_mm_s",
        "status",
    )
    return label_alerts(with_error_description(anomalies, error_codes)).select(
        *reading_columns,
        "error_code",
        "error_description",
        *FLAG_COLUMNS,
        "anomaly_severity",
        "alert_level",
    )


def sort_newest_first(events: DataFrame) -> DataFrame:
    """Sort by reading timestamp in descending order, with nulls last."""
    return events.orderBy(desc_nulls_last(READING_TIMESTAMP))
