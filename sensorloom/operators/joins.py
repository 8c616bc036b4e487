"""Join helpers: size-checked broadcasts, skew handling, null-safe joins and as-of joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length
from pyspark.sql.types import StringType

from sensorloom.functions.columns import ColumnOrName, as_column
from sensorloom.session import get_shuffle_partitions
from sensorloom.sources.scratch import checkpoint

# Session config key for the maximum size, in bytes, of a DataFrame that an operator may broadcast.
MAX_BROADCAST_BYTES = "spark.sensorloom.maxBroadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the configured broadcast size limit in bytes."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(_DEFAULT_BROADCAST_BYTES)))


def total_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression for the in-memory size of `df`, which must have a flat schema."""
    row_bytes = lit(8 * (len(df.columns) + 1))
    for field in df.schema:
        if isinstance(field.dataType, StringType):
            row_bytes += coalesce(octet_length(field.name), lit(0))
    return coalesce(F.sum(row_bytes), lit(0))


def fits_broadcast(df: DataFrame) -> Column:
    """Return an aggregate expression that is true if `df` is small enough to broadcast."""
    return total_bytes(df) <= get_max_broadcast_bytes(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint `df` and add a broadcast hint if it is within the broadcast size limit.

    Adaptive query execution (AQE) would also detect a small derived DataFrame, but only after
    shuffling the readings on the other side of the join. A DataFrame over the limit falls back to
    a shuffle join.
    """
    checkpointed_df = checkpoint(df)
    return (
        broadcast(checkpointed_df)
        if checkpointed_df.agg(fits_broadcast(checkpointed_df)).first()[0]
        else checkpointed_df
    )


def join_summary(
    df: DataFrame, summary_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to an aggregate grouped by `keys`, while still allowing AQE skew join handling.

    AQE splits skewed partitions only if both sides come directly from a shuffle. An aggregate is
    already partitioned by its keys and would not be shuffled again, so `coalesce` is used to hide
    its partitioning from the planner.
    """
    return df.join(
        summary_df.coalesce(get_shuffle_partitions(df.sparkSession)), list(keys), how
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the key columns from `left`."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def with_max_before(
    df: DataFrame,
    as_of_time: ColumnOrName,
    events_df: DataFrame,
    event_time: ColumnOrName,
    **values: Column,
) -> DataFrame:
    """Add the maximum of each of `values` over the machine's events strictly before `as_of_time`.

    Pass a struct whose first field is the event time to get an as-of join. Both inputs are merged
    in a single window partition per machine, so aggregate them into time buckets first.
    """
    timeline_df = df.withColumns(
        {"_at": as_column(as_of_time), "_is_event": lit(False)}
    ).unionByName(
        events_df.select(
            "machine_id",
            as_column(event_time).alias("_at"),
            lit(True).alias("_is_event"),
            *[value.alias(name) for name, value in values.items()],
        ),
        allowMissingColumns=True,
    )
    cumulative_window = (
        Window.partitionBy("machine_id")
        .orderBy("_at", "_is_event")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_max_df = timeline_df.withColumns(
        {name: F.max(name).over(cumulative_window) for name in values}
    )
    return running_max_df.filter(~col("_is_event")).drop("_at", "_is_event")
