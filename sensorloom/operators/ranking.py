"""Top-N rows, exact row numbers and medians for groups too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    median,
    monotonically_increasing_id,
    percentile_approx,
    row_number,
    spark_partition_id,
)

from sensorloom.functions.columns import ascending
from sensorloom.operators.joins import broadcast_if_small, join_null_safe, join_summary
from sensorloom.sources.scratch import checkpoint

# The quantile sketch used to bound the median has a relative rank error of at most 1 / accuracy.
_SKETCH_ACCURACY = 10_000
_MEDIAN_QUANTILE_BOUNDS = (0.5 - 4 / _SKETCH_ACCURACY, 0.5 + 4 / _SKETCH_ACCURACY)


def top_n_per_group(df: DataFrame, window: WindowSpec, count: int = 1) -> DataFrame:
    """Return the first `count` rows of each partition of the ordered `window`.

    Spark also applies this limit before the shuffle, so very large groups do not cause skew.
    """
    ranked_df = df.withColumn("_place", row_number().over(window))
    return ranked_df.filter(col("_place") <= count).drop("_place")


def add_row_numbers(
    df: DataFrame, key: str, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a distributed, 1-based `row_number` per `key`, in ascending order of `order_by`.

    The rows are range-partitioned, so a large group spans many partitions. Each partition numbers
    its own rows, then offsets them by the group's row count in the preceding partitions.
    """
    sort_key = ascending([key, *order_by])
    # A unique ID lets the range partitioner split duplicate rows. Sorting on every column first
    # keeps the IDs deterministic across task retries.
    indexed_df = df.sortWithinPartitions(*df.columns).withColumn(
        "_serial", monotonically_increasing_id()
    )
    partitioned_df = checkpoint(
        indexed_df.repartitionByRange(*sort_key, "_serial")
        .sortWithinPartitions(*sort_key)
        .withColumns(
            {"_serial": monotonically_increasing_id(), "_part": spark_partition_id()}
        )
    )
    cumulative_window = Window.partitionBy(key).orderBy("_part")
    offsets_df = partitioned_df.groupBy(key, "_part").agg(
        F.count("*").alias("_rows"), F.max("_serial").alias("_last")
    )
    offsets_df = offsets_df.select(
        key,
        "_part",
        (F.sum("_rows").over(cumulative_window) - col("_last")).alias("_shift"),
    )
    joined_df = join_null_safe(
        partitioned_df, broadcast_if_small(offsets_df), [key, "_part"], "inner"
    )
    return joined_df.select(
        *df.columns, (col("_serial") + col("_shift")).alias(output_col)
    )


def with_group_median(
    df: DataFrame, key: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the exact median of `value_col` for each non-null `key`.

    Spark's `median` holds every distinct value of a group in one task. To reduce memory use, values
    are first clamped to approximate quantile bounds around the median. This preserves the median
    and leaves only about 0.1% of the values distinct. `df` is scanned three times.
    """
    bounds_df = df.groupBy(key).agg(
        percentile_approx(value_col, _MEDIAN_QUANTILE_BOUNDS, _SKETCH_ACCURACY).alias(
            "_bracket"
        )
    )
    clamped_value = least(greatest(value_col, col("_bracket")[0]), col("_bracket")[1])
    medians_df = (
        join_summary(df.filter(col(value_col).isNotNull()), bounds_df, [key])
        .groupBy(key)
        .agg(median(clamped_value).alias(output_col))
    )
    return df.join(broadcast_if_small(medians_df), key)
