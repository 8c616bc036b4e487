"""Classify incident types from the sensor readings recorded during each incident."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, get, lit, struct, when

from sensorloom.functions.clock import HOUR, hours, minutes, slot_index
from sensorloom.functions.columns import has_status, alias_columns
from sensorloom.functions.numeric import mean_from_totals, sum_and_count_aggs
from sensorloom.learning.features import log_scale, with_feature_vector
from sensorloom.operators.intervals import INTERVAL_KEY, SpanSegments, to_spans
from sensorloom.sources.scratch import checkpoint

# A reading that misses two ingestion runs counts as delayed, as happens during a network outage.
_DELAYED_MINUTES = 30


def _signal_columns() -> dict[str, Column]:
    ingestion_lag = col("_ingested_at") - col("reading_timestamp")
    return {
        "temperature": col("temperature_c"),
        "vibration": log_scale("vibration_mm_s"),
        "power": log_scale("power_draw_kw"),
        "throughput": when(has_status("running"), log_scale("throughput_samples_hr")),
        "errors": has_status("error").cast("int"),
        "warnings": has_status("warning").cast("int"),
        "idling": has_status("idle").cast("int"),
        "delays": (ingestion_lag > minutes(_DELAYED_MINUTES)).cast("int"),
    }


def with_incident_features(incidents: DataFrame, stg: DataFrame) -> DataFrame:
    """Add a `features` vector comparing each incident's readings with the machine's baseline."""
    signals = _signal_columns()
    segments = SpanSegments(to_spans(incidents.select(*INTERVAL_KEY).distinct()), stg)
    totals = checkpoint(
        segments.totals(heard=count("*"), **sum_and_count_aggs(signals))
    )
    means = {name: mean_from_totals(name) for name in signals}
    reporting_hours = count_distinct(slot_index("segment_start", HOUR))
    baselines = totals.groupBy("machine_id").agg(
        struct(
            *alias_columns(means), (F.sum("heard") / reporting_hours).alias("rate")
        ).alias("usual")
    )
    incident_stats = (
        segments.within_spans(totals)
        .groupBy(*INTERVAL_KEY)
        .agg(
            *alias_columns(means),
            (F.sum("heard") / col("duration_hours")).alias("rate"),
        )
    )
    deviations = {name: col(name) - col("usual")[name] for name in signals}
    deviations["rate"] = col("rate") / col("usual.rate")
    deviations_df = incident_stats.join(baselines, "machine_id").select(
        *INTERVAL_KEY, *alias_columns(deviations)
    )
    enriched_df = incidents.join(deviations_df, list(INTERVAL_KEY), "left")
    return with_feature_vector(enriched_df, ["duration_hours", *deviations]).select(
        *incidents.columns, "features"
    )


def predict_incident_types(labelled: DataFrame, unlabelled: DataFrame) -> DataFrame:
    """Train a `type` classifier on the `features` of `labelled` and add `predicted_type` to `unlabelled`."""
    if labelled.isEmpty():
        return unlabelled.withColumn("predicted_type", lit(None).cast("string"))
    indexer = StringIndexer(inputCol="type", outputCol="label").fit(labelled)
    if len(indexer.labels) == 1:
        return unlabelled.withColumn("predicted_type", lit(indexer.labels[0]))
    # Trees differ only by feature sampling; bootstrapping would make the model depend on partitioning.
    classifier = RandomForestClassifier(
        numTrees=30, maxDepth=6, bootstrap=False, seed=1
    )
    model = classifier.fit(indexer.transform(labelled))
    predicted_type = get(lit(indexer.labels), col("prediction").cast("int"))
    return model.transform(unlabelled).select(
        *unlabelled.columns, predicted_type.alias("predicted_type")
    )


def backtest_incident_types(
    stg: DataFrame, incidents: DataFrame, holdout_hours: int = 24
) -> DataFrame:
    """Predict incident types for the log's last `holdout_hours`, training on all earlier incidents."""
    cutoff = incidents.agg(F.max("start_time") - hours(holdout_hours)).scalar()
    features_df = with_incident_features(
        incidents.select("incident_id", "type", *INTERVAL_KEY), stg
    )
    samples = checkpoint(
        features_df.withColumn("is_held_out", col("start_time") >= cutoff)
    )
    is_held_out = col("is_held_out")
    return predict_incident_types(
        samples.filter(~is_held_out), samples.filter(is_held_out)
    ).select("incident_id", col("type").alias("actual_type"), "predicted_type")
