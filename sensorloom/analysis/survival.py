"""Survival analysis of the time from maintenance or repair to a machine's next fault."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    lead,
    lit,
    product,
    struct,
    when,
)

from sensorloom.functions.clock import interval_to_hours
from sensorloom.operators.intervals import merge_intervals, to_spans
from sensorloom.operators.staging import filter_timed_readings
from sensorloom.schemas import READING_TIMESTAMP


def build_service_runs(stg: DataFrame, incidents: DataFrame) -> DataFrame:
    """Return one row per run between consecutive downtime periods, with `run_days` rounded up.

    `failed` is true if the next period starts with a fault. The final run is right-censored at the
    machine's latest reading. Machines use their latest non-null `model` and are excluded if they
    have none.
    """
    model = col("model")
    last_seen = col("last_seen")
    machines = (
        filter_timed_readings(stg)
        .groupBy("machine_id", "model")
        .agg(F.max(READING_TIMESTAMP).alias("last_seen"))
        .groupBy("machine_id")
        .agg(
            F.max(when(model.isNotNull(), struct(last_seen, model))).model.alias(
                "model"
            ),
            F.max(last_seen).alias("last_seen"),
        )
    )
    join_keys = ["machine_id", "span_start"]
    faults = (
        to_spans(incidents, "fault")
        .select(*join_keys, lit(True).alias("is_fault"))
        .distinct()
    )
    machine_window = Window.partitionBy("machine_id").orderBy("span_start")
    run_end = coalesce(lead("span_start").over(machine_window), last_seen)
    return (
        merge_intervals(incidents, "fault", "maintenance")
        .join(faults, join_keys, "left")
        .join(machines.filter(model.isNotNull()), "machine_id")
        .select(
            "machine_id",
            "model",
            ceil(interval_to_hours(run_end - col("span_end")) / 24).alias("run_days"),
            lead("is_fault").over(machine_window).isNotNull().alias("failed"),
        )
        .filter(col("run_days") > 0)
    )


def estimate_survival_curves(runs: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier probability that a run lasts beyond `run_days`, per model.

    Runs are aggregated by duration first, so each window partition has at most one row per day.
    """
    ascending_window = Window.partitionBy("model").orderBy("run_days")
    descending_window = Window.partitionBy("model").orderBy(desc("run_days"))
    failures = col("failures")
    return (
        runs.groupBy("model", "run_days")
        .agg(
            count_if("failed").alias("failures"),
            count_if(~col("failed")).alias("censored"),
        )
        .withColumn(
            "at_risk", F.sum(failures + col("censored")).over(descending_window)
        )
        .withColumn(
            "survival", product(1 - failures / col("at_risk")).over(ascending_window)
        )
        .select("model", "run_days", "at_risk", "failures", "censored", "survival")
    )
