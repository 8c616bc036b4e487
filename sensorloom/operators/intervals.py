"""Range joins between readings and time intervals on the same machine.

An *interval* is a row of the incident log: `machine_id`, `type`, `start_time`, `duration_hours`.
A *span* is the half-open time range [`span_start`, `span_end`).

Range joins here add the clock hour, or *bin*, to the join key. A reading is compared only with the
spans in its own hour, and a skewed machine's readings are spread over one join key per hour.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from sensorloom.config import OUTAGE_INCIDENT_TYPE
from sensorloom.functions.clock import HOUR, hours, slot_index, slot_start
from sensorloom.functions.columns import alias_columns
from sensorloom.operators.joins import broadcast_if_small, with_max_before
from sensorloom.operators.staging import filter_timed_readings
from sensorloom.schemas import READING_TIMESTAMP
from sensorloom.sources.scratch import checkpoint

# Log entries with the same key cover the same readings.
INTERVAL_KEY = ("machine_id", "start_time", "duration_hours")

# Longer spans are exploded only into the hours in which their machine has readings.
_SHORT_SPAN_HOURS = 7 * 24

# Ten thousand years: long enough to cover every reading without overflowing when added to a timestamp.
_MAX_DURATION_HOURS = 10_000 * 366 * 24


def capped_end_time() -> Column:
    """Return an interval's end time, capped to avoid overflow without changing which readings it covers."""
    return col("start_time") + hours(least("duration_hours", lit(_MAX_DURATION_HOURS)))


def to_spans(
    intervals: DataFrame, *incident_types: str, exact: bool = False
) -> DataFrame:
    """Keep positive-duration intervals (of `incident_types`, if given) and add `span_start` and `span_end`.

    Set `exact` when the end time will be reported. It is then uncapped, and an overflow fails the job.
    """
    valid_intervals = intervals.filter(col("duration_hours") > 0)
    if incident_types:
        valid_intervals = valid_intervals.filter(col("type").isin(*incident_types))
    start = col("start_time")
    end = start + hours(col("duration_hours")) if exact else capped_end_time()
    return valid_intervals.withColumns({"span_start": start, "span_end": end})


def aggregate_slot_spans(
    readings: DataFrame, keys: Sequence[str], slot_minutes: int, **aggregates: Column
) -> DataFrame:
    """Aggregate timed readings into one first-to-last span per machine, `keys` and time `slot`.

    A gap longer than a slot cannot fall within one. Such gaps, and the sessions between them, can
    therefore be detected from these rows, whose count is bounded by the time range.
    """
    slot = slot_index(READING_TIMESTAMP, slot_minutes).alias("slot")
    span_bounds = {
        "span_start": F.min(READING_TIMESTAMP),
        "span_end": F.max(READING_TIMESTAMP),
    }
    return (
        filter_timed_readings(readings)
        .groupBy("machine_id", *keys, slot)
        .agg(*alias_columns(span_bounds | aggregates))
    )


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    max_gap: Column | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Merge each key's spans that overlap, are adjacent or lie within `max_gap` of each other.

    All spans for a key are processed in one task, so pre-aggregate them into time slots first.
    """
    span_window = Window.partitionBy(*keys).orderBy("span_start", "span_end")
    merge_cutoff = F.max("span_end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    if max_gap is not None:
        merge_cutoff += max_gap
    group_start = when(
        merge_cutoff.isNull() | (col("span_start") > merge_cutoff), col("span_start")
    )
    return (
        spans.withColumn("_opening", group_start)
        .withColumn("span_start", F.max("_opening").over(span_window))
        .groupBy(*keys, "span_start")
        .agg(F.max("span_end").alias("span_end"), *alias_columns(aggregates))
    )


def merge_intervals(
    intervals: DataFrame, *incident_types: str, exact: bool = False
) -> DataFrame:
    """Merge each machine's intervals of `incident_types` into disjoint spans with an `incident_count`."""
    # Intervals last at least an hour, so all that start in the same clock hour overlap.
    hourly_spans = (
        to_spans(intervals, *incident_types, exact=exact)
        .groupBy("machine_id", slot_index("span_start", HOUR).alias("hour"))
        .agg(
            F.min("span_start").alias("span_start"),
            F.max("span_end").alias("span_end"),
            count("*").alias("incidents"),
        )
    )
    return merge_spans(hourly_spans, ["machine_id"], incident_count=F.sum("incidents"))


def mark_logged(spans: DataFrame, logged_spans: DataFrame) -> DataFrame:
    """Add `is_logged`: whether the span overlaps any of the `logged_spans` on the same machine."""
    matched = with_max_before(
        spans, "span_end", logged_spans, "span_start", until=col("span_end")
    )
    overlaps = coalesce(col("until") > col("span_start"), lit(False))
    return matched.select(*spans.columns, overlaps.alias("is_logged"))


def tag_intervals(readings: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each reading to the `incident_id` and `incident_type` of every interval that covers it.

    Unmatched readings appear once, with nulls in those columns.
    """
    spans = to_spans(intervals).withColumnRenamed("type", "incident_type")
    tag_cols = ["incident_id", "incident_type"]
    spans = spans.select("machine_id", "span_start", "span_end", *tag_cols)
    return _join_binned(readings, explode_spans_by_hour(spans, readings)).select(
        *readings.columns, *tag_cols
    )


def mark_covered(
    readings: DataFrame, intervals: DataFrame, *incident_types: str
) -> DataFrame:
    """Add `is_covered`: whether any interval of `incident_types` covers the reading. No rows are duplicated."""
    disjoint_spans = checkpoint(
        merge_intervals(intervals, *incident_types).drop("incident_count")
    )
    return _join_binned(
        readings, explode_spans_by_hour(disjoint_spans, readings)
    ).select(*readings.columns, col("span_start").isNotNull().alias("is_covered"))


def exclude_intervals(
    readings: DataFrame, intervals: DataFrame, incident_type: str = OUTAGE_INCIDENT_TYPE
) -> DataFrame:
    """Drop readings inside an interval of `incident_type`. Those with a null machine ID or timestamp are kept."""
    return (
        mark_covered(readings, intervals, incident_type)
        .filter(~col("is_covered"))
        .drop("is_covered")
    )


def outage_counts(readings: DataFrame, intervals: DataFrame) -> DataFrame:
    """Count each machine's total, kept and dropped readings when outages are excluded."""
    in_outage = col("is_covered")
    return (
        mark_covered(readings, intervals, OUTAGE_INCIDENT_TYPE)
        .groupBy("machine_id")
        .agg(
            count("*").alias("total_readings"),
            count_if(~in_outage).alias("kept_readings"),
            count_if(in_outage).alias("lost_readings"),
        )
    )


def explode_spans_by_hour(spans: DataFrame, readings: DataFrame) -> DataFrame:
    """Explode each span into one row per hour (`_bin`) in which it may cover one of the `readings`.

    The readings are scanned only if there are long spans. A log entry that was never closed then
    produces one row per hour in which its machine has readings, and other spans are unaffected.
    """
    first_bin = slot_index("span_start", HOUR)
    last_bin = slot_index("span_end", HOUR)
    short_spans = spans.filter(last_bin - first_bin <= _SHORT_SPAN_HOURS)
    long_spans = spans.filter(last_bin - first_bin > _SHORT_SPAN_HOURS)
    binned_short_spans = short_spans.withColumn(
        "_bin", explode(sequence(first_bin, last_bin))
    )
    if long_spans.isEmpty():
        return binned_short_spans
    reading_bins = (
        filter_timed_readings(readings)
        .select("machine_id", slot_index(READING_TIMESTAMP, HOUR).alias("_bin"))
        .distinct()
    )
    binned_long_spans = long_spans.join(reading_bins, "machine_id").filter(
        col("_bin").between(first_bin, last_bin)
    )
    return binned_short_spans.unionByName(checkpoint(binned_long_spans))


class SpanSegments:
    """Aggregates readings over spans of an hour or more that may overlap heavily, in linear time.

    Each machine's timeline is split into *segments* at every span boundary and full hour, and
    readings are aggregated once per segment. Running totals within each hour then give a *prefix*
    total (before a boundary) and a *suffix* total (from a boundary onward). A span uses exactly one
    of these partial totals from each of its hours.
    """

    def __init__(self, spans: DataFrame, readings: DataFrame):
        self._readings = filter_timed_readings(readings)
        self._binned = explode_spans_by_hour(spans, readings)

    def totals(self, **aggregates: Column) -> DataFrame:
        """Aggregate all timed readings by `machine_id` and `segment_start`."""
        segment_start = coalesce("span_start", slot_start("_bin", HOUR))
        return (
            _join_binned(self._readings, self._segments())
            .groupBy("machine_id", "_bin", "span_start")
            .agg(*alias_columns(aggregates))
            .select("machine_id", segment_start.alias("segment_start"), *aggregates)
        )

    def within_spans(
        self, totals: DataFrame, **merge_funcs: Callable[[str], Column]
    ) -> DataFrame:
        """Return each span's partial totals per hour. Columns are summed unless overridden in `merge_funcs`."""
        segment_key = ["machine_id", "_bin", "segment_start"]
        segment_start = col("segment_start")
        is_last_bin = col("_bin") == slot_index("span_end", HOUR)
        start_in_bin = greatest("span_start", slot_start("_bin", HOUR))
        boundary = when(is_last_bin, col("span_end")).otherwise(start_in_bin)
        span_boundaries = self._binned.withColumn("segment_start", boundary)

        value_cols = [name for name in totals.columns if name not in segment_key]
        merge_aggs = {name: merge_funcs.get(name, F.sum)(name) for name in value_cols}
        hour_window = Window.partitionBy("machine_id", "_bin")
        frames = {
            "_before": hour_window.orderBy(segment_start).rowsBetween(
                Window.unboundedPreceding, -1
            ),
            "_onward": hour_window.orderBy(segment_start.desc()).rowsBetween(
                Window.unboundedPreceding, 0
            ),
        }
        running_totals = {
            direction: struct(
                *[
                    agg_expr.over(frame).alias(name)
                    for name, agg_expr in merge_aggs.items()
                ]
            )
            for direction, frame in frames.items()
        }
        partial_totals = (
            totals.withColumn("_bin", slot_index(segment_start, HOUR))
            .unionByName(span_boundaries.select(segment_key), allowMissingColumns=True)
            .groupBy(segment_key)
            .agg(*alias_columns(merge_aggs))
            .select(*segment_key, *alias_columns(running_totals))
        )
        partial_total = when(is_last_bin, col("_before")).otherwise(col("_onward"))
        span_cols = self._binned.drop("_bin").columns
        return span_boundaries.join(partial_totals, segment_key).select(
            *span_cols, *[partial_total[name].alias(name) for name in value_cols]
        )

    def _segments(self) -> DataFrame:
        """Return the segments that start at a span boundary; all others start on the hour."""
        boundary = explode(array("span_start", "span_end")).alias("span_start")
        boundaries = self._binned.select("machine_id", boundary).distinct()
        bin_window = Window.partitionBy("machine_id", "_bin").orderBy("span_start")
        bin_end = slot_start(col("_bin") + 1, HOUR)
        return boundaries.withColumn("_bin", slot_index("span_start", HOUR)).withColumn(
            "span_end", coalesce(lead("span_start").over(bin_window), bin_end)
        )


def _join_binned(readings: DataFrame, binned_spans: DataFrame) -> DataFrame:
    """Left-join readings to the binned spans that cover them."""
    spans = binned_spans.withColumnsRenamed(
        {"machine_id": "_span_machine", "_bin": "_span_bin"}
    )
    join_conditions = [
        col("machine_id") == col("_span_machine"),
        col("_bin") == col("_span_bin"),
        col(READING_TIMESTAMP) >= col("span_start"),
        col(READING_TIMESTAMP) < col("span_end"),
    ]
    return (
        readings.withColumn("_bin", slot_index(READING_TIMESTAMP, HOUR))
        .join(broadcast_if_small(spans), join_conditions, "left")
        .drop("_span_machine", "_span_bin")
    )
