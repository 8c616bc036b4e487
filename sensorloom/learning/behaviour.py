"""Models of normal operation, used to measure how far machines and readings deviate from it."""

from __future__ import annotations

import math
from itertools import combinations_with_replacement

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    covar_samp,
    lit,
    regr_slope,
    stddev_pop,
    struct,
)

from sensorloom.functions.columns import has_status
from sensorloom.functions.numeric import TOLERANCE
from sensorloom.operators.hourly import hourly_machine_metrics
from sensorloom.operators.joins import broadcast_if_small
from sensorloom.operators.staging import filter_not_null
from sensorloom.sources.scratch import checkpoint

_SENSOR_COLUMNS = ("temperature_c", "vibration_mm_s", "power_draw_kw")
_SENSOR_PAIRS = list(combinations_with_replacement(range(len(_SENSOR_COLUMNS)), 2))
_SINGULARITY_THRESHOLD = 1e-12

_MODE_FEATURES = ("avg_temp_c", "avg_vibration", "avg_power_kw", "avg_throughput")
_MODE_SEEDS = (1, 2, 3, 4, 5)
_MODE_ITERATIONS = 200
# Convergence tolerance: maximum distance from a centroid to its cluster mean, in standard deviations.
_MODE_TOLERANCE = 0.05


def fit_power_model(stg: DataFrame) -> DataFrame:
    """Regress power on throughput per machine model, and return each machine's mean residual."""
    power = col("power_draw_kw")
    throughput = col("throughput_samples_hr")
    running_df = filter_not_null(
        stg.filter(has_status("running")),
        "machine_id",
        "model",
        "power_draw_kw",
        "throughput_samples_hr",
    )
    # A machine's mean residual depends only on its mean power and throughput, so a single scan
    # covers both grouping sets.
    moments_df = checkpoint(
        running_df.groupingSets(
            [["model"], ["model", "machine_id"]], "model", "machine_id"
        ).agg(
            F.count("*").alias("reading_count"),
            avg(power).alias("power"),
            avg(throughput).alias("load"),
            coalesce(regr_slope(power, throughput), lit(0.0)).alias("kw_per_unit"),
        )
    )
    intercept = col("power") - col("kw_per_unit") * col("load")
    coefficients_df = moments_df.filter(col("machine_id").isNull()).select(
        "model", intercept.alias("base_kw"), "kw_per_unit"
    )
    machines_df = filter_not_null(moments_df, "machine_id").drop("kw_per_unit")
    return machines_df.join(coefficients_df, "model").select(
        "machine_id",
        *coefficients_df.columns,
        "reading_count",
        (intercept - col("base_kw")).alias("excess_kw"),
    )


def detect_multivariate_outliers(
    stg: DataFrame, max_distance_sq: float = 25.0, min_readings: int = 100
) -> DataFrame:
    """Return running-status readings whose squared Mahalanobis distance exceeds `max_distance_sq`.

    One scan estimates each machine's mean and covariance, and a second scores the readings.
    """
    running_df = filter_not_null(
        stg.filter(has_status("running")), "machine_id", *_SENSOR_COLUMNS
    )
    moments_df = running_df.groupBy("machine_id").agg(
        F.count("*").alias("readings"),
        *[avg(sensor).alias(f"mean_{i}") for i, sensor in enumerate(_SENSOR_COLUMNS)],
        *[
            covar_samp(_SENSOR_COLUMNS[i], _SENSOR_COLUMNS[j]).alias(f"cov_{i}{j}")
            for i, j in _SENSOR_PAIRS
        ],
    )

    def cov(i: int, j: int) -> Column:
        return col("cov_{}{}".format(*sorted((i % 3, j % 3))))

    def cofactor(i: int, j: int) -> Column:
        return cov(i + 1, j + 1) * cov(i + 2, j + 2) - cov(i + 1, j + 2) * cov(
            i + 2, j + 1
        )

    determinant = col("determinant")
    params_df = (
        moments_df.withColumn(
            "determinant", sum(cov(0, j) * cofactor(0, j) for j in range(3))
        )
        .filter(
            (col("readings") >= min_readings) & (determinant >= _SINGULARITY_THRESHOLD)
        )
        .select(
            "machine_id",
            *[f"mean_{i}" for i in range(3)],
            *[
                (cofactor(i, j) / determinant).alias(f"inverse_{i}{j}")
                for i, j in _SENSOR_PAIRS
            ],
        )
    )
    deviations = [
        col(sensor) - col(f"mean_{i}") for i, sensor in enumerate(_SENSOR_COLUMNS)
    ]
    distance_sq = sum(
        deviations[i] * deviations[j] * col(f"inverse_{i}{j}") * (1 if i == j else 2)
        for i, j in _SENSOR_PAIRS
    )
    return (
        running_df.join(broadcast_if_small(params_df), "machine_id")
        .select(
            "machine_id",
            "reading_timestamp",
            *_SENSOR_COLUMNS,
            distance_sq.alias("distance_sq"),
        )
        .filter(col("distance_sq") > max_distance_sq)
    )


def cluster_operating_modes(stg: DataFrame, num_modes: int = 5) -> DataFrame:
    """Cluster machine-hours on standardised means, returning each mode and squared centroid distance."""
    complete_df = filter_not_null(hourly_machine_metrics(stg), *_MODE_FEATURES)
    features_df = checkpoint(
        complete_df.select("machine_id", "hour_timestamp", *_MODE_FEATURES)
    )
    feature_stats = features_df.agg(
        *[array(avg(name), stddev_pop(name)) for name in _MODE_FEATURES]
    ).first()
    scaled_features = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(_MODE_FEATURES, feature_stats)
        if stddev and stddev > TOLERANCE
    ]
    coordinates = scaled_features or [lit(0.0)]
    vectors_df = features_df.select(
        array_to_vector(array(*coordinates)).alias("features")
    )
    centroids = _fit_centroids(vectors_df, num_modes) if scaled_features else [[0.0]]
    candidates = [
        struct(
            sum(
                (value - centroid_value) ** 2
                for value, centroid_value in zip(coordinates, centroid)
            ).alias("distance_sq"),
            lit(mode_no).alias("mode_no"),
        )
        for mode_no, centroid in enumerate(centroids)
    ]
    return features_df.withColumn("nearest", array_min(array(*candidates))).select(
        "machine_id", "hour_timestamp", "nearest.mode_no", "nearest.distance_sq"
    )


def _fit_centroids(vectors_df: DataFrame, count: int) -> list[list[float]]:
    """Return converged k-means centroids with no empty clusters, unless distinct points are too few.

    A fit that fails these checks is retried with the next seed. Raises RuntimeError if all seeds fail.
    """
    for seed in _MODE_SEEDS:
        kmeans = KMeans(
            k=count, seed=seed, initSteps=seed + 1, maxIter=_MODE_ITERATIONS * seed
        )
        model = kmeans.setTol(0.01 / seed).fit(vectors_df)
        centroids = model.clusterCenters()
        clusters = model.transform(vectors_df).groupBy("prediction")
        cluster_means = clusters.agg(Summarizer.mean(col("features"))).collect()
        has_converged = all(
            math.dist(centroids[mode], mean) <= _MODE_TOLERANCE
            for mode, mean in cluster_means
        )
        if has_converged and (
            len(cluster_means) == count
            or vectors_df.distinct().count() == len(cluster_means)
        ):
            return [centroid.tolist() for centroid in centroids]
    raise RuntimeError(f"No clustering into {count} operating modes settled")
