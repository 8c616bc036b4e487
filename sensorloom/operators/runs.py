"""Run detection (gaps and islands) and nearest non-null lookups over machine histories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    lag,
    lead,
    lit,
    struct,
    when,
)

from sensorloom.operators.histories import CHUNK_COLUMN, ChunkedHistories
from sensorloom.schemas import READING_TIMESTAMP

_CHUNK_KEY = ["machine_id", CHUNK_COLUMN]


def find_runs(
    histories: ChunkedHistories,
    value_cols: Sequence[str],
    max_gap: Column | None = None,
    min_length: int = 1,
) -> DataFrame:
    """Collapse histories into maximal runs of consecutive rows with equal `value_cols`.

    A time gap longer than `max_gap` also ends a run. Returns `machine_id`, `run_no` (1-based),
    `value_cols`, `run_start`, `run_end` and `run_length` for runs of at least `min_length` rows.
    `histories` must have a lookback of one row.
    """
    window = histories.window
    time_gap = col(READING_TIMESTAMP) - lag(READING_TIMESTAMP).over(window)
    is_same_run = (
        time_gap.isNotNull()
        if max_gap is None
        else time_gap.isNotNull() & (time_gap <= max_gap)
    )
    for name in value_cols:
        is_same_run &= col(name).eqNullSafe(lag(name).over(window))

    # Runs are numbered per chunk. Run 0 continues the last run of the previous chunk.
    numbered_df = histories.with_columns(_starts=~is_same_run).withColumns(
        {
            "run_no": count_if("_starts").over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "_next_starts": lead("_starts").over(window),
        }
    )
    if min_length > 1:
        numbered_df = numbered_df.filter(
            ~(col("_starts") & col("_next_starts").eqNullSafe(True))
        )
    runs_df = numbered_df.groupBy(*histories.chunk_key, "run_no", *value_cols).agg(
        F.min(READING_TIMESTAMP).alias("run_start"),
        F.max(READING_TIMESTAMP).alias("run_end"),
        count("*").alias("run_length"),
        bool_or(col("_next_starts").isNull()).alias("_ends_chunk"),
    )
    meets_min_length = col("run_length") >= min_length
    if histories.is_split:
        at_chunk_boundary = (col("run_no") == 0) | col("_ends_chunk")
        runs_df = _merge_runs_across_chunks(
            histories.compute(runs_df.filter(meets_min_length | at_chunk_boundary)),
            value_cols,
        )
    else:
        runs_df = histories.compute(runs_df.filter(meets_min_length))
    return runs_df.filter(meets_min_length).drop(CHUNK_COLUMN, "_ends_chunk")


def _merge_runs_across_chunks(
    partial_runs_df: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    preceding_window = (
        Window.partitionBy("machine_id")
        .orderBy(CHUNK_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        partial_runs_df.groupBy(*_CHUNK_KEY)
        .agg(F.max("run_no").alias("started"))
        .select(
            *_CHUNK_KEY,
            coalesce(F.sum("started").over(preceding_window), lit(0)).alias("offset"),
        )
    )
    return (
        partial_runs_df.join(offsets_df, _CHUNK_KEY)
        .groupBy(
            "machine_id", (col("run_no") + col("offset")).alias("run_no"), *value_cols
        )
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.sum("run_length").alias("run_length"),
        )
    )


def find_nearest_non_null(histories: ChunkedHistories, value_col: str) -> DataFrame:
    """Find the previous and next non-null values for each timestamp where `value_col` is null.

    The search distance is unbounded. Returns `machine_id`, `reading_timestamp`, and the structs
    `before` and `after`. Each struct has `time` and `value` fields, and is null if the history has
    no value in that direction.
    """
    observation = struct(
        col(READING_TIMESTAMP).alias("time"), col(value_col).alias("value")
    )
    is_missing = col(value_col).isNull()
    neighbors_df = histories.with_columns(
        known=when(~is_missing, observation)
    ).withColumns(
        {
            "before": expr("lag(known) IGNORE NULLS").over(histories.window),
            "after": expr("lead(known) IGNORE NULLS").over(histories.window),
        }
    )
    if histories.is_split:
        at_chunk_boundary = col("before").isNull() | col("after").isNull()
        neighbors_df = _fill_across_chunks(
            histories.compute(neighbors_df.filter(is_missing | at_chunk_boundary))
        )
    else:
        neighbors_df = histories.compute(neighbors_df.filter(is_missing))
    return neighbors_df.filter(is_missing).select(
        "machine_id", READING_TIMESTAMP, "before", "after"
    )


def _fill_across_chunks(df: DataFrame) -> DataFrame:
    machine_window = Window.partitionBy("machine_id")
    preceding_window = machine_window.orderBy(CHUNK_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    following_window = machine_window.orderBy(desc(CHUNK_COLUMN)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    chunk_neighbors_df = (
        df.groupBy(*_CHUNK_KEY)
        .agg(F.min("known").alias("first"), F.max("known").alias("last"))
        .select(
            *_CHUNK_KEY,
            F.max("last").over(preceding_window).alias("before_chunk"),
            F.min("first").over(following_window).alias("after_chunk"),
        )
    )
    return df.join(chunk_neighbors_df, _CHUNK_KEY).withColumns(
        {
            "before": coalesce("before", "before_chunk"),
            "after": coalesce("after", "after_chunk"),
        }
    )
