"""Data quality audits for the sensor feed: lookup table mismatches and late-arriving readings."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    lit,
    when,
)

from sensorloom.functions.clock import (
    HOUR,
    hours,
    interval_to_seconds,
    minutes,
    slot_index,
)
from sensorloom.operators.hourly import MACHINE_KEY
from sensorloom.operators.ranking import top_n_per_group
from sensorloom.operators.staging import filter_not_null
from sensorloom.schemas import READING_TIMESTAMP


def audit_lookup_mismatches(
    stg: DataFrame, machines: DataFrame, sites: DataFrame, error_codes: DataFrame
) -> DataFrame:
    """Find machines, sites and error codes missing from the lookup tables in one scan of `stg`."""
    lookups = {
        "machine_id": machines.select("machine_id"),
        "site": sites.select("site"),
        "error_code": error_codes.select("code"),
    }
    join_keys = ["column_name", "missing_value"]
    known_values = reduce(
        DataFrame.union,
        (lookup.select(lit(name), "*") for name, lookup in lookups.items()),
    )
    return (
        stg.groupBy(*lookups)
        .agg(
            count("*").alias("readings"),
            F.min(READING_TIMESTAMP).alias("first"),
            F.max(READING_TIMESTAMP).alias("last"),
        )
        .unpivot(["readings", "first", "last"], list(lookups), *join_keys)
        .filter(col("missing_value").isNotNull())
        .groupBy(*join_keys)
        .agg(
            F.sum("readings").alias("reading_count"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
        .join(known_values.toDF(*join_keys), join_keys, "left_anti")
    )


def audit_machine_registry(stg: DataFrame, machines: DataFrame) -> DataFrame:
    """Return the machine registry entries that need review, each with a `finding`.

    The finding is the first match among `never_reported` (no readings at all), `other_model`,
    `other_site` and `listed_twice`. Model and site are compared with the machine's latest
    timestamped reading in which both are non-null.
    """
    placement_cols = ("site", "model", "last_seen")
    is_complete = reduce(and_, map(isnotnull, placement_cols))
    placements = (
        filter_not_null(stg, "machine_id")
        .groupBy(*MACHINE_KEY)
        .agg(F.max(READING_TIMESTAMP).alias("last_seen"))
        .select(
            "machine_id",
            *[when(is_complete, col(name)).alias(name) for name in placement_cols],
        )
        .withColumn("has_reported", lit(True))
    )
    recency_window = Window.partitionBy("machine_id").orderBy(
        desc("last_seen"), "site", "model"
    )
    latest_placements = top_n_per_group(placements, recency_window).withColumnsRenamed(
        {"site": "reported_site", "model": "reported_model"}
    )
    registry = filter_not_null(machines, "machine_id").select(*MACHINE_KEY)
    has_placement = col("last_seen").isNotNull()
    finding = (
        when(col("has_reported").isNull(), "never_reported")
        .when(
            has_placement & ~col("model").eqNullSafe(col("reported_model")),
            "other_model",
        )
        .when(
            has_placement & ~col("site").eqNullSafe(col("reported_site")), "other_site"
        )
        .when(col("listings") > 1, "listed_twice")
    )
    return (
        registry.distinct()
        .join(
            registry.groupBy("machine_id").agg(count("*").alias("listings")),
            "machine_id",
        )
        .join(latest_placements, "machine_id", "left")
        .withColumn("finding", finding)
        .filter(col("finding").isNotNull())
        .drop("has_reported")
    )


def build_late_arrival_report(stg: DataFrame) -> DataFrame:
    """Summarize ingestion lag per site, to help choose the allowed lateness for hourly windows.

    `reopened_hours` counts the machine-hours that received a reading more than two hours late.
    """
    lag = col("lag")
    is_late = lag > hours(2)
    return (
        filter_not_null(stg, READING_TIMESTAMP)
        .withColumn("lag", col("_ingested_at") - col(READING_TIMESTAMP))
        .groupBy("site")
        .agg(
            count("*").alias("reading_count"),
            count_if(lag > minutes(15)).alias("over_15_min"),
            count_if(is_late).alias("over_2_hours"),
            count_if(lag > hours(24)).alias("over_1_day"),
            interval_to_seconds(F.max(lag)).alias("max_lag_seconds"),
            count_distinct(
                when(is_late, col("machine_id")),
                when(is_late, slot_index(READING_TIMESTAMP, HOUR)),
            ).alias("reopened_hours"),
        )
    )
