"""Per-machine temperature baselines, with outliers removed by sigma clipping."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    greatest,
    least,
    lit,
    pandas_udf,
    sqrt,
    struct,
)

from sensorloom.functions.numeric import TOLERANCE, exceeds
from sensorloom.operators.joins import broadcast_if_small
from sensorloom.operators.staging import filter_not_null
from sensorloom.sources.scratch import checkpoint, spool

_FIT_SCHEMA = "baseline_temp_c double, stddev_temp_c double, kept_count long, removed_count long, rounds int"


def compute_sigma_clipped_baselines(
    stg: DataFrame,
    sigmas: float = 3.0,
    max_passes: int = 10,
    max_levels_per_task: int = 250_000,
) -> DataFrame:
    """Compute each machine's mean and standard deviation, iteratively clipping values beyond `sigmas`.

    Readings are first aggregated into a histogram of distinct temperatures (*levels*). At sensor
    resolution even the busiest machine has only thousands of levels, so all its passes run in one
    task. Machines with more than `max_levels_per_task` fall back to a distributed aggregation per pass.
    """
    valid_df = filter_not_null(stg, "machine_id", "temperature_c")
    by_level = valid_df.groupBy("machine_id", col("temperature_c").alias("level"))
    histogram_df = spool(by_level.agg(count("*").alias("weight")))
    level_counts_df = histogram_df.groupBy("machine_id").count()
    high_cardinality_df = checkpoint(
        level_counts_df.filter(col("count") > max_levels_per_task).select("machine_id")
    )
    if high_cardinality_df.isEmpty():
        return _clip_per_task(histogram_df, sigmas, max_passes)
    high_cardinality_df = broadcast_if_small(high_cardinality_df)
    small_df, large_df = (
        histogram_df.join(high_cardinality_df, "machine_id", how)
        for how in ("left_anti", "left_semi")
    )
    return _clip_per_task(small_df, sigmas, max_passes).unionByName(
        _clip_distributed(spool(large_df), sigmas, max_passes)
    )


def _clip_per_task(
    histogram_df: DataFrame, sigmas: float, max_passes: int
) -> DataFrame:
    def sigma_clip(values: np.ndarray, weights: np.ndarray) -> tuple:
        total = weights.sum()
        for passes in range(max_passes + 1):
            mean = values @ weights / weights.sum()
            distance = np.abs(values - mean)
            stddev = np.sqrt(distance**2 @ weights / weights.sum())
            is_outlier = distance - sigmas * stddev > TOLERANCE
            if passes == max_passes or not is_outlier.any():
                break
            values = values[~is_outlier]
            weights = weights[~is_outlier]
        return mean, stddev, weights.sum(), total - weights.sum(), passes

    @pandas_udf(_FIT_SCHEMA)
    def sigma_clip_udf(values: pd.Series, weights: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(sigma_clip, values, weights))

    per_machine_df = histogram_df.groupBy("machine_id").agg(
        collect_list(struct("level", "weight")).alias("levels")
    )
    fit = sigma_clip_udf("levels.level", "levels.weight").alias("fit")
    return per_machine_df.select("machine_id", fit).select("machine_id", "fit.*")


def _clip_distributed(
    histogram_df: DataFrame, sigmas: float, max_passes: int
) -> DataFrame:
    """Sigma-clip with a distributed aggregation per pass.

    The retained values always form a contiguous range, so only its bounds are carried between passes.
    """
    level = col("level")
    weight = col("weight")
    mean = col("baseline_temp_c")
    clip_threshold = col("stddev_temp_c") * sigmas

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * weight) / F.sum(weight)

    def compute_stats(bounds_df: DataFrame) -> DataFrame:
        joined_df = histogram_df.join(broadcast_if_small(bounds_df), "machine_id")
        inliers_df = joined_df.filter(level.between(col("low"), col("high")))
        means_df = inliers_df.groupBy("machine_id").agg(
            weighted_mean(level).alias("baseline_temp_c")
        )
        return spool(
            inliers_df.join(broadcast_if_small(means_df), "machine_id")
            .groupBy("machine_id", "total", "rounds", "baseline_temp_c")
            .agg(
                sqrt(weighted_mean((level - mean) ** 2)).alias("stddev_temp_c"),
                F.sum(weight).alias("kept_count"),
                F.min(level).alias("low"),
                F.max(level).alias("high"),
            )
        )

    stats_df = compute_stats(
        histogram_df.groupBy("machine_id").agg(
            F.sum(weight).alias("total"),
            lit(0).alias("rounds"),
            F.min(level).alias("low"),
            F.max(level).alias("high"),
        )
    )
    has_outliers = exceeds(
        greatest(col("high") - mean, mean - col("low")), clip_threshold
    )
    for _ in range(max_passes):
        if stats_df.filter(has_outliers).isEmpty():
            break
        stats_df = compute_stats(
            stats_df.select(
                "machine_id",
                "total",
                (col("rounds") + has_outliers.cast("int")).alias("rounds"),
                greatest("low", mean - clip_threshold - TOLERANCE).alias("low"),
                least("high", mean + clip_threshold + TOLERANCE).alias("high"),
            )
        )
    removed_count = col("total") - col("kept_count")
    return stats_df.withColumn("removed_count", removed_count).drop(
        "total", "low", "high"
    )
