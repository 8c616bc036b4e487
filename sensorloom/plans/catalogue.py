"""Data catalogue of model columns: descriptions, data quality check counts and statistics."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    DateType,
    FractionalType,
    NumericType,
    StructField,
    TimestampNTZType,
)

from sensorloom.functions.columns import quoted_col, alias_columns
from sensorloom.operators.quality import Suite
from sensorloom.plans.models import load_models

# A HyperLogLog sketch with 2**14 buckets takes 8 KB and typically has an error under 1%.
_SKETCH_BITS = 14


def profile_warehouse(
    spark: SparkSession, warehouse: str, suite: Suite = Suite()
) -> DataFrame:
    """Run `profile_columns` on all seven models of a built warehouse."""
    return profile_columns(load_models(spark, warehouse), suite)


def profile_columns(
    models: Mapping[str, DataFrame], suite: Suite = Suite()
) -> DataFrame:
    """Return one profile row per model and column, including columns not listed in `suite`.

    Each row has the suite's `description` and `test_count` (0 for a column without checks),
    `row_count`, `null_count`, `distinct_estimate`, the min, max and mean of numeric columns, and the
    min and max of temporal columns, with dates cast to midnight. Statistics that do not apply to the
    column's type are null, as is `distinct_estimate` for fractional types. Each model is scanned
    once, and only fixed-size partial aggregates are shuffled.
    """
    suite.validate(models)
    check_counts = Counter((check.table, check.column) for check in suite.checks)

    def build_column_profile(model_name: str, field: StructField) -> Column:
        metadata = {
            "model_name": lit(model_name),
            "column_name": lit(field.name),
            "description": lit(suite.listed.get(model_name, {}).get(field.name)).cast(
                "string"
            ),
            "test_count": lit(check_counts[model_name, field.name]).cast("long"),
        }
        return struct(*alias_columns(metadata | _profile_aggregates(field)))

    profile_dfs = (
        df.agg(
            array(*[build_column_profile(name, field) for field in df.schema]).alias(
                "columns"
            )
        )
        for name, df in models.items()
    )
    return reduce(DataFrame.union, profile_dfs).select(inline("columns"))


def _profile_aggregates(field: StructField) -> dict[str, Column]:
    value = quoted_col(field.name)
    data_type = field.dataType
    null_value = lit(None)
    numeric_value = (value if isinstance(data_type, NumericType) else null_value).cast(
        "double"
    )
    timestamp_value = (
        value if isinstance(data_type, DateType | TimestampNTZType) else null_value
    ).cast("timestamp_ntz")
    # Hash the values first because `hll_sketch_agg` supports few types and ignores empty strings.
    sketch = hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _SKETCH_BITS)
    distinct_estimate = (
        null_value
        if isinstance(data_type, FractionalType)
        else hll_sketch_estimate(sketch)
    )
    return {
        "row_count": count("*"),
        "null_count": count("*") - count(value),
        "distinct_estimate": distinct_estimate.cast("long"),
        "min_number": F.min(numeric_value),
        "max_number": F.max(numeric_value),
        "mean_number": avg(numeric_value),
        "min_time": F.min(timestamp_value),
        "max_time": F.max(timestamp_value),
    }
