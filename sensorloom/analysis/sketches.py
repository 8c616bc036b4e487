"""Distinct counts and percentiles from compact, mergeable sketches, plus heavy hitters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from sensorloom.functions.clock import DAY, floor_time
from sensorloom.functions.columns import has_status
from sensorloom.operators.hourly import aggregate_by_hour
from sensorloom.operators.staging import filter_timed_readings, filter_not_null

# 2^14 HyperLogLog buckets give a standard error of 0.8% using at most 8 KB.
_HLL_LG_CONFIG_K = 14

# A KLL sketch of this size has a rank error below 0.02% with 99% confidence.
_KLL_SIZE = 16_384
_MERGE_GROUPS = 512
_PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
_SENSOR_COLUMNS = ("temperature_c", "vibration_mm_s", "power_draw_kw")


def build_hourly_machine_sketches(stg: DataFrame) -> DataFrame:
    """Build hourly HyperLogLog sketches of active machines and of machines with errors."""
    # Hash the ID first, because the sketch would otherwise ignore empty strings.
    machine_hash = xxhash64("machine_id")
    return aggregate_by_hour(
        filter_timed_readings(stg),
        [],
        active=hll_sketch_agg(machine_hash, _HLL_LG_CONFIG_K),
        erring=hll_sketch_agg(
            when(has_status("error"), machine_hash), _HLL_LG_CONFIG_K
        ),
    )


def estimate_active_machines(sketches: DataFrame) -> DataFrame:
    """Merge hourly sketches to estimate active and error machine counts by hour, day and overall."""

    def estimate_distinct(sketch_col: str) -> Column:
        return hll_sketch_estimate(hll_union_agg(sketch_col))

    hour, day = col("hour_timestamp"), col("day")
    rollup = (
        sketches.withColumn("day", floor_time(hour, DAY))
        .rollup(day, hour)
        .agg(
            estimate_distinct("active").alias("active"),
            estimate_distinct("erring").alias("erring"),
        )
    )
    grain = when(hour.isNotNull(), "hour").when(day.isNotNull(), "day").otherwise("all")
    return rollup.select(
        grain.alias("grain"),
        coalesce(hour, day).alias("period_start"),
        col("active").alias("active_machines"),
        col("erring").alias("error_machines"),
    )


def estimate_sensor_percentiles(stg: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 of temperature, vibration and power for each model.

    Uses a two-level tree aggregation so that no single task merges every partition's sketch.
    """
    sketch = col("sketch")
    percentile_cols = {
        name: kll_sketch_get_quantile_double(sketch, lit(q))
        for name, q in _PERCENTILES.items()
    }
    return (
        stg.withColumn("branch", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("model", "branch")
        .agg(
            *[
                kll_sketch_agg_double(sensor, _KLL_SIZE).alias(sensor)
                for sensor in _SENSOR_COLUMNS
            ]
        )
        .unpivot("model", list(_SENSOR_COLUMNS), "measure", "sketch")
        .groupBy("model", "measure")
        .agg(kll_merge_agg_double(sketch, _KLL_SIZE).alias("sketch"))
        .withColumn("value_count", kll_sketch_get_n_double(sketch))
        .filter(col("value_count") > 0)
        .withColumns(percentile_cols)
        .drop("sketch")
    )


def find_top_error_sources(stg: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Find the (machine, error code) pairs that account for at least `min_share` of error readings.

    The status filter is pushed down to the scan and pairs are partially aggregated before the
    shuffle, so exact counts cost no more than a sketch. Returns at most `1 / min_share` rows.
    """
    errors = filter_not_null(
        stg.filter(has_status("error")), "machine_id", "error_code"
    )
    pair_counts = errors.groupBy("machine_id", "error_code").agg(
        count("*").alias("estimated_count")
    )
    with_total = pair_counts.withColumn(
        "total_errors", pair_counts.agg(F.sum("estimated_count")).scalar()
    )
    return with_total.filter(col("estimated_count") >= col("total_errors") * min_share)
