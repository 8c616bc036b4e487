"""Skew-resistant ordered windows over machine histories.

`Window.partitionBy("machine_id")` sorts all of a machine's readings in one task. Here a *skewed*
machine, one with a disproportionate share of a shuffle's rows, is split into *chunks* of consecutive
rows. Each chunk also includes *overlap* rows, copies of the rows just before it, so a window with a
fixed row lookback gives the same result over one chunk as over the whole history.

A row's position in its history is computed in one of two ways:

* Skewed machines' rows are counted per time slot, and the cumulative counts are broadcast. The
  readings are still shuffled only once. Slots default to a minute, but can be as short as a second
  for a high-frequency machine, or longer for a very long history.
* If the counts are too large to broadcast, or a single slot is too large for a task (a stuck clock,
  mass duplicates), the skewed machines' rows are numbered by a range sort instead.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    floor,
    grouping_id,
    lit,
    raise_error,
    sequence,
    when,
)

from sensorloom.functions.clock import second_index
from sensorloom.functions.columns import ascending
from sensorloom.operators.joins import (
    get_max_broadcast_bytes,
    join_null_safe,
    total_bytes,
)
from sensorloom.operators.ranking import add_row_numbers
from sensorloom.operators.staging import filter_timed_readings
from sensorloom.schemas import READING_TIMESTAMP
from sensorloom.session import (
    SORT_CAPACITY_FACTOR,
    size_scans_by_rows,
    get_shuffle_partitions,
    estimate_sort_partitions,
    repartition_by_row_count,
    get_rows_per_task,
)
from sensorloom.sources.scratch import checkpoint

# Session config: the maximum rows of one machine that a task may sort. Defaults to half the mean
# shuffle partition size, but never so low that splitting costs more than it saves, nor more than
# a task can sort in memory.
MAX_MACHINE_ROWS = "spark.sensorloom.maxMachineRows"
_MIN_ROWS_TO_SPLIT = 250_000

# Chunks are a fraction of that limit, or of the rows per task if slot sizes allow, so that hash
# partitioning balances them across tasks. Overlap is copied in whole slots, so slots should be smaller still.
_CHUNKS_PER_TASK = 8
_SLOTS_PER_TASK = 32

CHUNK_COLUMN = "_chunk"
_OVERLAP_COLUMN = "_borrowed"


@dataclass(frozen=True)
class ChunkedHistories:
    """Rows prepared for windowing. If `is_split`, they have a `CHUNK_COLUMN` and include overlap rows.

    `max_rows` is an upper bound on chunk size, and `peak` on the absolute value of the measured
    columns. `total_rows` is the input row count.
    """

    rows: DataFrame
    order: Sequence[str]
    is_split: bool
    max_rows: int
    peak: float
    total_rows: int

    @property
    def chunk_key(self) -> list[str]:
        """The columns that identify a chunk."""
        return ["machine_id", CHUNK_COLUMN] if self.is_split else ["machine_id"]

    @property
    def window(self) -> WindowSpec:
        """A window partitioned by `chunk_key` and sorted by `order`."""
        return Window.partitionBy(*self.chunk_key).orderBy(*ascending(self.order))

    def with_columns(self, **columns: Column) -> DataFrame:
        """Add columns computed over `window`, and drop the overlap rows."""
        df = self.rows.withColumns(columns)
        return (
            df.filter(~col(_OVERLAP_COLUMN)).drop(_OVERLAP_COLUMN)
            if self.is_split
            else df
        )

    def compute(self, summary: DataFrame) -> DataFrame:
        """Checkpoint a `summary` of these histories, scanning their rows in tasks of bounded size.

        The summary stays lazy if the histories are not split and fit in a single sort task.
        """
        spark = summary.sparkSession
        if not self.is_split and estimate_sort_partitions(spark, self.total_rows) <= 1:
            return summary
        with size_scans_by_rows(spark, self.total_rows):
            return checkpoint(summary)


def compute_machine_stats(df: DataFrame, measured: Iterable[str] = ()) -> DataFrame:
    """Return each machine's row count (`size`) and maximum absolute `measured` value (`peak`)."""
    return df.groupBy("machine_id").agg(
        F.count("*").alias("size"), max_abs_value(measured).alias("peak")
    )


def max_abs_value(measured: Iterable[str]) -> Column:
    """Return an aggregate expression for the maximum absolute value across the `measured` columns."""
    return array_max(array(lit(0.0), *[F.max(F.abs(name)) for name in measured]))


def split_histories(
    df: DataFrame,
    order_cols: Sequence[str],
    lookback: int,
    measured: Iterable[str] = (),
    machine_stats: DataFrame | None = None,
) -> ChunkedHistories:
    """Chunk each machine's rows, sorted by `order_cols`, for windows that look back `lookback` rows.

    `order_cols` must include `reading_timestamp`. `peak` is computed over the `measured` columns.

    If `machine_stats` is omitted, this call scans a few columns of `df` to compute it. It also scans
    `df` if a machine is skewed, so `df` should be materialized or cheap to recompute.
    """
    histories = _split_into_chunks(
        df,
        order_cols,
        lookback,
        machine_stats or compute_machine_stats(df, measured),
        lambda skewed_rows: skewed_rows,
    )
    # Repartition explicitly: a window's own shuffle would also carry every expression it aggregates.
    repartitioned = repartition_by_row_count(
        histories.rows,
        histories.total_rows // SORT_CAPACITY_FACTOR,
        *histories.chunk_key,
    )
    return replace(histories, rows=repartitioned)


def split_distinct_timestamps(
    readings: DataFrame, lookback: int, **values: Column
) -> ChunkedHistories:
    """Chunk each machine's distinct timestamps, keeping the maximum of each of `values` per timestamp."""
    timed_readings = (
        filter_timed_readings(readings)
        .withColumns(values)
        .select("machine_id", READING_TIMESTAMP, *values)
    )

    def deduplicate_timestamps(df: DataFrame) -> DataFrame:
        keys = [name for name in df.columns if name not in values]
        return df.groupBy(*keys).agg(*[F.max(name).alias(name) for name in values])

    histories = _split_into_chunks(
        timed_readings,
        [READING_TIMESTAMP],
        lookback,
        compute_machine_stats(timed_readings),
        deduplicate_timestamps,
        get_rows_per_task(timed_readings.sparkSession),
    )
    # Duplicate timestamps are rare, so one shuffle serves both the aggregation and the window.
    repartitioned = repartition_by_row_count(
        histories.rows, histories.total_rows, *histories.chunk_key
    )
    return replace(histories, rows=deduplicate_timestamps(repartitioned))


def _split_into_chunks(
    df: DataFrame,
    order_cols: Sequence[str],
    lookback: int,
    machine_stats: DataFrame,
    before_numbering: Callable[[DataFrame], DataFrame],
    rows_per_task: int | None = None,
) -> ChunkedHistories:
    is_skewed, row_limit, peak, total_rows = _find_skewed_machines(machine_stats)
    if is_skewed is None:
        return ChunkedHistories(
            df,
            order_cols,
            is_split=False,
            max_rows=row_limit,
            peak=peak,
            total_rows=total_rows,
        )

    with size_scans_by_rows(df.sparkSession, total_rows):
        with_offsets, max_slot_rows = _add_slot_offsets(
            df, is_skewed, order_cols, row_limit
        )
        if with_offsets is None:
            skewed_rows = before_numbering(df.filter(is_skewed))
            with_offsets = (
                add_row_numbers(skewed_rows, "machine_id", order_cols, "_through")
                .withColumn("_before", col("_through") - 1)
                .unionByName(df.filter(~is_skewed), allowMissingColumns=True)
            )

    # Smaller chunks add more overlap rows, so they shrink only while a slot is at most an eighth of a chunk.
    target_task_rows = min(
        max(rows_per_task or row_limit, 2 * _SLOTS_PER_TASK * max_slot_rows), row_limit
    )
    chunk_rows = max(target_task_rows // _CHUNKS_PER_TASK, 1)
    missing_offset_error = when(
        is_skewed, raise_error("The readings changed after they were counted")
    )

    def get_chunk_index(position: Column) -> Column:
        return coalesce(floor(position / chunk_rows), missing_offset_error, lit(0))

    primary_chunk = get_chunk_index(col("_before"))
    last_overlap_chunk = (
        get_chunk_index(col("_through") - 1 + lookback) if lookback else primary_chunk
    )
    chunked = (
        with_offsets.withColumn(
            CHUNK_COLUMN, explode(sequence(primary_chunk, last_overlap_chunk))
        )
        .withColumn(_OVERLAP_COLUMN, col(CHUNK_COLUMN) != primary_chunk)
        .drop("_before", "_through")
    )
    # A chunk's last slot and its first overlap slot can each overshoot by up to the row limit.
    max_rows = chunk_rows + lookback + 2 * row_limit
    return ChunkedHistories(
        chunked,
        order_cols,
        is_split=True,
        max_rows=max_rows,
        peak=peak,
        total_rows=total_rows,
    )


def _find_skewed_machines(
    machine_stats: DataFrame,
) -> tuple[Column | None, int, float, int]:
    """Return a predicate for skewed machines (None if there are none), the row limit, peak and total row count.

    Fewer than `num_shares` machines can each hold more than `1 / num_shares` of all rows. The row
    limit may be lower than that; if `num_shares` or more machines exceed it, the predicate matches
    every machine instead of listing IDs.
    """
    spark = machine_stats.sparkSession
    stats_rollup = machine_stats.rollup("machine_id").agg(
        F.sum("size").alias("size"),
        F.max("peak").alias("peak"),
        grouping_id().alias("all"),
    )
    configured_limit = int(spark.conf.get(MAX_MACHINE_ROWS, "0"))
    max_limit = SORT_CAPACITY_FACTOR * get_rows_per_task(spark)
    min_limit = configured_limit or min(_MIN_ROWS_TO_SPLIT, max_limit)
    num_shares = 2 * get_shuffle_partitions(spark)
    candidates = stats_rollup.filter(
        (stats_rollup["all"] == 1) | (stats_rollup["size"] > min_limit)
    )
    top_rows = candidates.orderBy(desc("all"), desc("size")).take(1 + num_shares)
    if not top_rows:
        return None, min_limit, 0.0, 0
    fleet_stats, *largest_machines = top_rows
    row_limit = configured_limit or min(
        max(min_limit, fleet_stats.size // num_shares), max_limit
    )
    skewed_ids = [row.machine_id for row in largest_machines if row.size > row_limit]
    if not skewed_ids:
        return None, row_limit, fleet_stats.peak, fleet_stats.size
    machine_col = col("machine_id")
    in_skewed_ids = machine_col.isin(
        [machine_id for machine_id in skewed_ids if machine_id is not None]
    )
    is_skewed = (
        in_skewed_ids | machine_col.isNull()
        if None in skewed_ids
        else in_skewed_ids & machine_col.isNotNull()
    )
    return (
        is_skewed if len(skewed_ids) < num_shares else lit(True),
        row_limit,
        fleet_stats.peak,
        fleet_stats.size,
    )


@dataclass(frozen=True)
class _SlotCounts:
    """Cumulative row counts per skewed machine and time slot.

    `places` holds the counts excluding (`_before`) and including (`_through`) each slot, and `size`
    is its size in bytes. `typical` and `fullest` are the mean and maximum rows per slot.
    """

    seconds: int
    places: DataFrame
    size: int
    typical: float
    fullest: int


def _add_slot_offsets(
    df: DataFrame, is_skewed: Column, order_cols: Sequence[str], row_limit: int
) -> tuple[DataFrame | None, int]:
    """Add each time slot's `_before` and `_through` offsets to the rows of skewed machines.

    Returns the DataFrame and the largest slot's row count, or `(None, 0)` if the counts are too
    large to broadcast or a single slot exceeds `row_limit`.
    """
    slot_key = [
        "machine_id",
        *order_cols[: order_cols.index(READING_TIMESTAMP)],
        "_slot",
    ]
    max_broadcast_bytes = get_max_broadcast_bytes(df.sparkSession)
    counts = _count_slots(df.filter(is_skewed), slot_key, seconds=60)

    # The shortest slot length whose counts are estimated to fit in half the broadcast limit.
    min_slot_seconds = math.ceil(
        2 * counts.seconds * counts.size / max(max_broadcast_bytes, 1)
    )
    too_coarse = (
        counts.fullest > row_limit or counts.typical * _SLOTS_PER_TASK > row_limit
    )
    if counts.size > max_broadcast_bytes or (
        too_coarse and min_slot_seconds < counts.seconds
    ):
        counts = _count_slots(df.filter(is_skewed), slot_key, min_slot_seconds)

    if counts.size > max_broadcast_bytes or counts.fullest > row_limit:
        return None, 0
    with_slots = _with_slot(df, counts.seconds)
    return (
        join_null_safe(with_slots, broadcast(counts.places), slot_key, "left").drop(
            "_slot"
        ),
        counts.fullest,
    )


def _count_slots(df: DataFrame, slot_key: Sequence[str], seconds: int) -> _SlotCounts:
    count = col("count")
    cumulative_count = F.sum(count).over(
        Window.partitionBy(slot_key[0]).orderBy(*ascending(slot_key[1:]))
    )
    slot_counts = _with_slot(df, seconds).groupBy(*slot_key).count()
    with_offsets = checkpoint(
        slot_counts.withColumns(
            {"_before": cumulative_count - count, "_through": cumulative_count}
        )
    )
    offsets = with_offsets.drop("count")
    stats = with_offsets.agg(total_bytes(offsets), avg(count), F.max(count)).first()
    return _SlotCounts(seconds, offsets, *stats)


def _with_slot(df: DataFrame, seconds: int) -> DataFrame:
    return df.withColumn("_slot", floor(second_index(READING_TIMESTAMP) / seconds))
