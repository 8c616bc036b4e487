"""Predict the probability that a machine reports an error within the next two hours."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, lit

from sensorloom.learning.features import (
    CONDITION_FEATURES,
    get_holdout_start,
    machine_hour_window,
    build_hourly_condition_features,
    with_feature_vector,
)
from sensorloom.sources.scratch import checkpoint

HORIZON_HOURS = 2


def label_machine_hours(stg: DataFrame) -> DataFrame:
    """Return condition features and the `fault_follows` label for each machine-hour.

    The error-free hours serve as examples for training and scoring.
    """
    fault_follows = bool_or("has_error").over(
        machine_hour_window().rangeBetween(1, HORIZON_HOURS)
    )
    return build_hourly_condition_features(stg).withColumn(
        "fault_follows", coalesce(fault_follows, lit(False))
    )


def train_fault_risk(examples_df: DataFrame, model_path: str) -> None:
    """Fit a logistic regression and save it to `model_path`, which must not already exist."""
    # Add one neutral example per class, as in Laplace smoothing, so the model is still defined for
    # a fleet that has no history or no faults yet.
    smoothing_df = examples_df.sparkSession.range(2, numPartitions=1).select(
        (col("id") == 1).alias("fault_follows")
    )
    training_df = with_feature_vector(
        examples_df.unionByName(smoothing_df, allowMissingColumns=True),
        CONDITION_FEATURES,
    )
    labelled_df = training_df.withColumn("label", col("fault_follows").cast("double"))
    LogisticRegression(regParam=0.01, tol=1e-4, family="binomial").fit(
        labelled_df
    ).save(model_path)


def score_fault_risk(examples_df: DataFrame, model_path: str) -> DataFrame:
    """Add a `risk` column with the fault probability predicted by the saved model."""
    scored_df = LogisticRegressionModel.load(model_path).transform(
        with_feature_vector(examples_df, CONDITION_FEATURES)
    )
    return scored_df.select(
        *examples_df.columns, vector_to_array(scored_df.probability)[1].alias("risk")
    )


def backtest_fault_risk(
    stg: DataFrame, model_path: str, holdout_hours: int = 24
) -> DataFrame:
    """Train and save a model on all but the last `holdout_hours`, then score the holdout set."""
    hourly_df = checkpoint(label_machine_hours(stg))
    cutoff = get_holdout_start(hourly_df, holdout_hours)
    hour = col("hour")
    examples_df = hourly_df.filter(~col("has_error"))
    train_fault_risk(examples_df.filter(hour + HORIZON_HOURS < cutoff), model_path)
    holdout_df = examples_df.filter(
        hour.between(cutoff, cutoff + holdout_hours - HORIZON_HOURS)
    )
    return score_fault_risk(holdout_df, model_path).select(
        "machine_id", "hour_timestamp", "fault_follows", "risk"
    )
