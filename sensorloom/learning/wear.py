"""Estimate each machine's remaining life daily from wear that accumulates over weeks.

A *stop* is a fault or maintenance incident, and resets the wear. A *cycle* is the days between two
stops. Readings are first aggregated to one row per machine and day, so window sizes are bounded by the
number of days, regardless of reporting frequency.
"""

from __future__ import annotations

from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count_if,
    datediff,
    desc,
    greatest,
    lag,
    least,
    lit,
    when,
)

from sensorloom.functions.clock import (
    DAY,
    calendar_date,
    interval_to_hours,
    slot_index,
    slot_start,
)
from sensorloom.functions.columns import has_status, alias_columns
from sensorloom.learning.features import log_scale, with_feature_vector
from sensorloom.operators.staging import filter_timed_readings
from sensorloom.schemas import READING_TIMESTAMP
from sensorloom.session import repartition_by_row_count
from sensorloom.sources.scratch import spool

# Number of days after a stop that make up a machine's wear-free baseline.
_BASELINE_DAYS = 8
# Rolling window lengths, in days, for measuring the current level.
_WINDOW_DAYS = (3, 8)
# Approximate number of sorted copies of its daily rows a task holds to evaluate the window functions.
_SORTED_COPIES = 4
_MEASURES = ("vibration", "temperature", "power", "warnings")
_KEY_COLUMNS = ("machine_id", "day", "as_of", "actual_hours")


def build_wear_samples(
    stg: DataFrame, machines: DataFrame, incidents: DataFrame
) -> DataFrame:
    """Return one row per machine and day with readings, with features as of the day's end (`as_of`).

    `actual_hours` is the time from `as_of` to the next stop, or null if none is logged. To avoid leakage,
    all other columns use only data from before `as_of`, which rules out `machines.last_maintenance`.
    """
    daily_df = _aggregate_daily_readings(stg).join(
        _aggregate_daily_stops(incidents), ["machine_id", "day"], "full"
    )
    # Every daily row has a reading or an incident, so their counts give a cheaper upper bound.
    daily_df = repartition_by_row_count(
        daily_df, _SORTED_COPIES * (stg.count() + incidents.count()), "machine_id"
    )
    install_dates = machines.groupBy("machine_id").agg(
        F.min("install_date").alias("installed")
    )
    desc_window = Window.partitionBy("machine_id").orderBy(desc("day"))
    next_stop = F.min("first_stop").over(
        desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    as_of = slot_start(col("day") + 1, DAY)
    age = datediff(calendar_date(as_of), "installed")

    service_cols = _service_history_features()
    wear_cols = _wear_features()
    features_df = (
        daily_df.join(install_dates, "machine_id", "left")
        .withColumns(service_cols)
        .withColumns(wear_cols)
    )
    wear_level = col(f"vibration_{_WINDOW_DAYS[0]}")
    days_since_stop = col("days_unstopped")
    features_df = features_df.withColumn(
        "eve", lag(wear_level).over(_cumulative_window())
    )
    pre_fault_level = avg(when(col("was_fault"), col("eve"))).over(_cumulative_window())
    derived_cols = {
        "age_days": when(age > 0, age),
        "wear_rate": col(f"vibration_{_WINDOW_DAYS[1]}")
        / (days_since_stop + _BASELINE_DAYS),
        "breaking_level": pre_fault_level,
        "wear_share": wear_level / greatest(pre_fault_level, lit(0.1)),
        "cycle_left": col("mean_cycle") - days_since_stop,
    }
    samples = features_df.withColumns(
        {
            "as_of": as_of,
            "actual_hours": interval_to_hours(next_stop - as_of),
            **derived_cols,
        }
    )
    return (
        samples.filter("has_readings")
        .select(*_KEY_COLUMNS, *service_cols, *wear_cols, *derived_cols)
        .drop("stops")
    )


def backtest_remaining_life(
    stg: DataFrame,
    machines: DataFrame,
    incidents: DataFrame,
    scored_days: int = 60,
    horizon_days: int = 30,
) -> DataFrame:
    """Return predicted and actual hours to each machine's next stop for the last `scored_days`.

    A random forest is trained on days whose full horizon ends before the test period. Predictions are
    capped at the horizon, and default to it if there is no training data.
    """
    samples = spool(build_wear_samples(stg, machines, incidents))
    first_test_day = (samples.agg(F.max("day")).first()[0] or 0) - scored_days + 1
    horizon_hours = lit(24.0 * horizon_days)
    features_df = with_feature_vector(
        samples, [name for name in samples.columns if name not in _KEY_COLUMNS]
    )
    train_df = features_df.filter(col("day") + horizon_days < first_test_day)
    test_df = features_df.filter(col("day") >= first_test_day)
    if train_df.isEmpty():
        test_df = test_df.withColumn("prediction", horizon_hours)
    else:
        regressor = RandomForestRegressor(
            numTrees=40, maxDepth=8, minInstancesPerNode=20, seed=1
        )
        test_df = regressor.fit(
            train_df.withColumn("label", least("actual_hours", horizon_hours))
        ).transform(test_df)
    return test_df.select(
        "machine_id",
        "as_of",
        "actual_hours",
        col("prediction").alias("predicted_hours"),
    )


def _aggregate_daily_readings(stg: DataFrame) -> DataFrame:
    is_operating = col("status").isin("running", "warning")
    signals = [
        log_scale("vibration_mm_s"),
        col("temperature_c"),
        log_scale("power_draw_kw"),
    ]
    means = [
        avg(when(is_operating, value))
        for value in (*signals, has_status("warning").cast("int"))
    ]
    grouped = filter_timed_readings(stg).groupBy(
        "machine_id", slot_index(READING_TIMESTAMP, DAY).alias("day")
    )
    return grouped.agg(
        *alias_columns(dict(zip(_MEASURES, means))), lit(True).alias("has_readings")
    )


def _aggregate_daily_stops(incidents: DataFrame) -> DataFrame:
    incident_type = col("type")
    stops = incidents.filter(incident_type.isin("fault", "maintenance"))
    return stops.groupBy("machine_id", slot_index("start_time", DAY).alias("day")).agg(
        F.min("start_time").alias("first_stop"),
        bool_or(incident_type == "fault").alias("was_fault"),
        bool_or(incident_type == "maintenance").alias("was_serviced"),
    )


def _cumulative_window() -> WindowSpec:
    return Window.partitionBy("machine_id").orderBy("day")


def _service_history_features() -> dict[str, Column]:
    """Return stop frequency and recency features. `mean_cycle` is smoothed with a prior of one 30-day cycle."""
    day = col("day")
    was_stopped = col("first_stop").isNotNull()
    was_serviced = col("was_serviced")
    days_observed = day - F.min(day).over(_cumulative_window())
    stop_count, service_count = (
        count_if(flag).over(_cumulative_window())
        for flag in (was_stopped, was_serviced)
    )

    def days_since(condition: Column) -> Column:
        return day - F.max(when(condition, day)).over(_cumulative_window())

    return {
        "stops": stop_count,
        "days_unstopped": coalesce(
            days_since(was_stopped), days_observed + _BASELINE_DAYS
        ),
        "days_unserviced": coalesce(days_since(was_serviced), lit(-1)),
        "mean_cycle": (days_observed + 30) / (stop_count + 1),
        "serviced_share": service_count / (stop_count + 1),
    }


def _wear_features() -> dict[str, Column]:
    """Return each measure's rolling means within the current cycle, minus the machine's baseline."""
    cycle_window = Window.partitionBy("machine_id", "stops").orderBy("day")
    features = {}
    for name in _MEASURES:
        # Exclude days with a stop, which mix readings from before and after it.
        level = when(col("first_stop").isNull(), col(name))
        post_stop_level = when(col("days_unstopped") < _BASELINE_DAYS, level)
        baseline = coalesce(
            avg(post_stop_level).over(_cumulative_window()),
            avg(level).over(_cumulative_window()),
        )
        for window_days in _WINDOW_DAYS:
            features[f"{name}_{window_days}"] = (
                avg(level).over(cycle_window.rangeBetween(1 - window_days, 0))
                - baseline
            )
    return features
