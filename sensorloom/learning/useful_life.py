"""Estimate each machine's remaining useful life with survival analysis.

Each historical machine-hour is a sample, labelled with the time to the next logged fault or
maintenance. If none followed, the sample is right-censored at the machine's last report. A Weibull
accelerated failure time (AFT) model relates that duration to age, service history and condition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import AFTSurvivalRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    datediff,
    exp,
    lit,
    log1p,
    when,
)

from sensorloom.functions.clock import HOUR, calendar_date, slot_index
from sensorloom.learning.features import (
    CONDITION_FEATURES,
    build_hourly_condition_features,
    with_feature_vector,
)
from sensorloom.operators.joins import with_max_before
from sensorloom.sources.scratch import checkpoint

# Output column name -> quantile of remaining useful life.
_ESTIMATE_QUANTILES = {"hours_left_p10": 0.1, "hours_left": 0.5, "hours_left_p90": 0.9}


def build_survival_samples(
    stg: DataFrame,
    machines: DataFrame,
    incidents: DataFrame,
    incident_types: Sequence[str] = ("fault", "maintenance"),
) -> DataFrame:
    """Return age, service and condition features per machine-hour, labelled with `hours_survived`.

    `was_stopped` is true if that duration ended in one of `incident_types`, and false if censored.
    """
    hour = col("hour")
    stops = (
        incidents.filter(col("type").isin(*incident_types))
        .groupBy("machine_id", slot_index("start_time", HOUR).alias("hour"))
        .agg(
            F.max(
                when(col("type") == "maintenance", calendar_date("start_time"))
            ).alias("serviced")
        )
    )
    machine_dates = machines.groupBy("machine_id").agg(
        F.min("install_date").alias("installed"),
        F.max("last_maintenance").alias("maintained"),
    )
    samples = with_max_before(
        build_hourly_condition_features(stg), hour, stops, hour, serviced=stops.serviced
    )
    # Negating the hour makes the backward as-of join look forward to the next stop.
    samples = with_max_before(samples, -hour, stops, -hour, negated_stop=-hour)

    sample_date = calendar_date("hour_timestamp")
    next_stop = -col("negated_stop")
    last_hour = F.max(hour).over(Window.partitionBy("machine_id"))
    was_stopped = coalesce(next_stop <= last_hour + 1, lit(False))

    def days_since(*date_cols: str) -> Column:
        past_dates = [when(col(name) <= sample_date, col(name)) for name in date_cols]
        return datediff(sample_date, array_max(array(*past_dates)))

    return samples.join(machine_dates, "machine_id", "left").select(
        "machine_id",
        "hour_timestamp",
        "has_error",
        *CONDITION_FEATURES,
        days_since("installed").alias("age_days"),
        days_since("installed", "maintained", "serviced").alias("days_since_service"),
        (when(was_stopped, next_stop).otherwise(last_hour) - hour).alias(
            "hours_survived"
        ),
        was_stopped.alias("was_stopped"),
        (hour == last_hour).alias("is_latest"),
    )


def estimate_life_quantiles(history: DataFrame, samples: DataFrame) -> DataFrame:
    """Fit an AFT model on `history` and add the p10, median and p90 remaining life to `samples`.

    Machines in an error state get zero. Other estimates are null if the training data has no stops.
    """
    train_df = _with_features(
        history.filter(~col("has_error") & (col("hours_survived") > 0))
    )
    if train_df.filter("was_stopped").isEmpty():
        scored_df = samples.withColumn("quantiles", lit(None).cast("array<double>"))
    else:
        model = AFTSurvivalRegression(
            labelCol="hours_survived",
            quantileProbabilities=list(_ESTIMATE_QUANTILES.values()),
            quantilesCol="quantiles",
            tol=1e-4,
        ).fit(train_df.withColumn("censor", col("was_stopped").cast("double")))
        scored_df = model.transform(_with_features(samples))
        scored_df = scored_df.withColumn(
            "quantiles", vector_to_array(scored_df.quantiles)
        )
    return scored_df.select(
        *samples.columns,
        *[
            when(col("has_error"), 0.0).otherwise(col("quantiles")[index]).alias(name)
            for index, name in enumerate(_ESTIMATE_QUANTILES)
        ],
    )


def predict_remaining_useful_life(
    stg: DataFrame, machines: DataFrame, incidents: DataFrame
) -> DataFrame:
    """Predict each machine's remaining hours as of its latest hour, with the underlying features."""
    samples = checkpoint(build_survival_samples(stg, machines, incidents))
    return estimate_life_quantiles(samples, samples.filter("is_latest")).select(
        "machine_id",
        col("hour_timestamp").alias("as_of"),
        "age_days",
        "days_since_service",
        "error_rate",
        exp("vibration_excess").alias("vibration_ratio"),
        col("temperature_excess").alias("temperature_rise_c"),
        *_ESTIMATE_QUANTILES,
    )


def _with_features(samples: DataFrame) -> DataFrame:
    wear_features = {
        "is_unregistered": col("age_days").isNull(),
        "log_age": log1p("age_days"),
        "log_unserviced": log1p("days_since_service"),
    }
    return with_feature_vector(
        samples.withColumns(wear_features), [*CONDITION_FEATURES, *wear_features]
    )
