"""A moving mean whose cost is independent of the window frame size."""

from __future__ import annotations

import math

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, count, lit, rint, try_divide

from sensorloom.functions.numeric import TOLERANCE

_MAX_ERROR = TOLERANCE / 100


def moving_mean(
    value: Column,
    window: WindowSpec,
    preceding: int,
    max_rows: int,
    max_abs_value: float,
) -> Column:
    """Return the mean of the non-null values in the current row and up to `preceding` rows before it.

    Spark re-aggregates a sliding frame for every row. Subtracting two cumulative sums is much
    faster, but loses precision as the sums grow. Each value is therefore split into a multiple
    of a power of two, whose sums are exact, and a remainder, whose sums stay small.

    Each partition of `window` must have at most `max_rows` rows, and no value may exceed
    `max_abs_value` in magnitude. Falls back to a sliding frame if those bounds cannot guarantee
    the required precision.
    """
    step = 2 * math.ulp(max(max_abs_value, 1.0) * max_rows)
    if not math.ulp(step * max_rows) <= _MAX_ERROR:
        return avg(value).over(window.rowsBetween(-preceding, Window.currentRow))

    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lagged_window = window.rowsBetween(Window.unboundedPreceding, -preceding - 1)

    def aggregate_over_frame(agg_expr: Column) -> Column:
        return agg_expr.over(cumulative_window) - coalesce(
            agg_expr.over(lagged_window), lit(0)
        )

    quantized = rint(value / step) * step
    frame_sum = aggregate_over_frame(F.sum(quantized)) + aggregate_over_frame(
        F.sum(value - quantized)
    )
    return try_divide(frame_sum, aggregate_over_frame(count(value)))
