"""Comparisons and arithmetic on numeric columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    count,
    lit,
    rint,
    try_divide,
    when,
)

from sensorloom.functions.columns import ColumnOrName, as_column

# Floating-point means vary slightly with summation order, so values this close are treated as equal.
TOLERANCE = 1e-9

# Below this magnitude, a double can be scaled by a few powers of ten without losing integer precision.
_MAX_SCALABLE_VALUE = 1e9


def exceeds(value: Column | float, threshold: Column | float) -> Column:
    """Check whether `value` exceeds `threshold` by more than `TOLERANCE`; false if either is null."""
    return coalesce(lit(value) - lit(threshold) > TOLERANCE, lit(False))


def percentage(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator` as a percentage of `denominator`, or null if `denominator` is 0."""
    return try_divide(as_column(numerator) * 100.0, denominator)


def sum_and_count_aggs(columns: Mapping[str, Column]) -> dict[str, Column]:
    """Build `<name>_sum` and `<name>_count` aggregates for each column. Unlike means, these are additive."""
    aggs = {}
    for name, column in columns.items():
        aggs |= {
            f"{name}_sum": F.sum(column.cast("double")),
            f"{name}_count": count(column),
        }
    return aggs


def mean_from_totals(name: str, condition: Column | bool = True) -> Column:
    """Compute the overall mean from the `sum_and_count_aggs` results in rows matching `condition`."""
    partial_sum, partial_count = (
        when(lit(condition), col(f"{name}_{suffix}")) for suffix in ("sum", "count")
    )
    return try_divide(F.sum(partial_sum), F.sum(partial_count))


def floor_at_zero(value: ColumnOrName) -> Column:
    """Clamp negative values to 0. Unlike `greatest`, this preserves nulls."""
    value = as_column(value)
    return when(value < 0, 0).otherwise(value)


def round_half_even(value: ColumnOrName, decimals: int) -> Column:
    """Round to `decimals` places using half-even (banker's) rounding.

    `bround` allocates a decimal for every value, so it is used only for values too large to scale.
    """
    value, scale = as_column(value), 10.0**decimals
    # Small negative values round to -0.0; adding 0.0 normalises that to 0.0.
    rounded = rint(value * scale) / scale + 0.0
    return when(F.abs(value) < _MAX_SCALABLE_VALUE, rounded).otherwise(
        bround(value, decimals)
    )
