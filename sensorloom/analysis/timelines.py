"""Per-machine timelines of placement, status, connectivity and health."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    explode,
    lag,
    last,
    lead,
    least,
    lit,
    sequence,
    when,
)

from sensorloom.config import OUTAGE_INCIDENT_TYPE, HealthThresholds
from sensorloom.functions.clock import (
    HOUR,
    interval_to_seconds,
    minutes,
    slot_index,
    slot_start,
)
from sensorloom.functions.columns import alias_columns
from sensorloom.functions.numeric import percentage
from sensorloom.operators.graphs import connected_components
from sensorloom.operators.health import classify_health
from sensorloom.operators.histories import split_histories
from sensorloom.operators.hourly import hourly_machine_metrics
from sensorloom.operators.intervals import (
    mark_logged,
    merge_intervals,
    aggregate_slot_spans,
)
from sensorloom.operators.joins import join_summary
from sensorloom.operators.runs import find_runs
from sensorloom.operators.staging import filter_timed_readings, filter_not_null
from sensorloom.schemas import READING_TIMESTAMP
from sensorloom.session import get_shuffle_partitions
from sensorloom.sources.scratch import checkpoint

_COVERAGE_SLOT_MINUTES = 5
_SLOTS_PER_HOUR = HOUR // _COVERAGE_SLOT_MINUTES
# Fill gaps in blocks so that a multi-year gap is distributed across tasks.
_HOURS_PER_BLOCK = 2048


def build_machine_placement_history(stg: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each machine's reported site and model."""
    versions = checkpoint(_find_value_runs(stg, ["site", "model"]))
    # Self-join instead of `lead`: a machine that flaps between sites has one version per reading.
    version_ends = versions.select(
        "machine_id",
        (col("run_no") - 1).alias("run_no"),
        col("run_start").alias("valid_to"),
    )
    return versions.join(version_ends, ["machine_id", "run_no"], "left").select(
        "machine_id",
        col("run_no").alias("version_no"),
        "site",
        "model",
        col("run_start").alias("valid_from"),
        "valid_to",
        col("run_length").alias("reading_count"),
    )


def sessionize_statuses(stg: DataFrame, max_gap_minutes: int = 15) -> DataFrame:
    """Sessionize each machine's readings, splitting on status changes and `max_gap_minutes` gaps."""
    return _find_value_runs(
        stg, ["status"], minutes(max_gap_minutes)
    ).withColumnsRenamed(
        {
            "run_no": "spell_no",
            "run_start": "spell_start",
            "run_end": "spell_end",
            "run_length": "reading_count",
        }
    )


def _find_value_runs(
    stg: DataFrame, value_cols: list[str], max_gap: Column | None = None
) -> DataFrame:
    readings = filter_not_null(filter_timed_readings(stg), *value_cols).select(
        "machine_id", READING_TIMESTAMP, *value_cols
    )
    return find_runs(
        split_histories(readings, [READING_TIMESTAMP, *value_cols], lookback=1),
        value_cols,
        max_gap,
    )


def find_connectivity_gaps(
    stg: DataFrame, incidents: DataFrame, gap_minutes: int = 15
) -> DataFrame:
    """Find reporting gaps longer than `gap_minutes` and flag those that overlap a logged outage."""
    gaps = _find_reporting_gaps(aggregate_slot_spans(stg, [], gap_minutes), gap_minutes)
    return mark_logged(gaps, merge_intervals(incidents, OUTAGE_INCIDENT_TYPE)).select(
        "machine_id",
        col("span_start").alias("gap_start"),
        col("span_end").alias("gap_end"),
        interval_to_seconds(col("span_end") - col("span_start")).alias("gap_seconds"),
        "is_logged",
    )


def find_shared_outage_groups(
    stg: DataFrame, gap_minutes: int = 30, reconnect_slot_minutes: int = 15
) -> DataFrame:
    """Group machines that reconnect after a reporting gap at the same site in the same time slot.

    Groups are connected components, so they can span sites and days. Isolated machines are excluded.
    """
    site_spans = checkpoint(aggregate_slot_spans(stg, ["site"], gap_minutes))
    slot_spans = site_spans.groupBy("machine_id", "slot").agg(
        F.min("span_start").alias("span_start"), F.max("span_end").alias("span_end")
    )
    gap_ends = _find_reporting_gaps(slot_spans, gap_minutes).select(
        "machine_id", col("span_end").alias("span_start")
    )
    reconnections = checkpoint(
        site_spans.join(gap_ends, gap_ends.columns, "left_semi")
        .filter(col("site").isNotNull())
        .select(
            "machine_id",
            "site",
            slot_index("span_start", reconnect_slot_minutes).alias("slot"),
        )
    )
    # One edge from each machine to a representative gives the same components as all-pairs edges.
    representatives = reconnections.groupBy("site", "slot").agg(
        F.min("machine_id").alias("leader")
    )
    edges = join_summary(reconnections, representatives, ["site", "slot"]).select(
        "machine_id", "leader"
    )
    components = connected_components(edges).toDF("machine_id", "group_id")
    group_sizes = components.groupBy("group_id").agg(count("*").alias("group_size"))
    return join_summary(components, group_sizes, ["group_id"]).select(
        "machine_id", "group_id", "group_size"
    )


def _find_reporting_gaps(slot_spans: DataFrame, gap_minutes: int) -> DataFrame:
    """Return the gaps longer than `gap_minutes` between each machine's consecutive slot spans."""
    previous_end = lag("span_end").over(
        Window.partitionBy("machine_id").orderBy("slot")
    )
    gaps = slot_spans.select(
        "machine_id",
        *alias_columns({"span_start": previous_end, "span_end": "span_start"}),
    )
    return gaps.filter(col("span_end") - col("span_start") > minutes(gap_minutes))


def build_hourly_coverage_grid(stg: DataFrame) -> DataFrame:
    """Build a gap-filled hourly time series from each machine's first reading to its last.

    `coverage_pct` is the percentage of the hour's five-minute slots that contain a reading, and
    `filled_temp_c` is the forward-filled mean temperature.
    """
    slot_in_hour = (
        slot_index(READING_TIMESTAMP, _COVERAGE_SLOT_MINUTES) % _SLOTS_PER_HOUR
    ).cast("int")
    covered_slot_count = bit_count(
        bit_or(call_function("shiftleft", lit(1), slot_in_hour))
    )
    machine_window = Window.partitionBy("machine_id").orderBy("hour")
    hour = col("hour")
    block_end = least(col("block") + (_HOURS_PER_BLOCK - 1), "silent_through")
    grid = (
        hourly_machine_metrics(stg, slots_heard=covered_slot_count)
        .withColumn("hour", slot_index("hour_timestamp", HOUR))
        .withColumns(
            {
                "filled_temp_c": last("avg_temp_c", ignorenulls=True).over(
                    machine_window
                ),
                "silent_through": coalesce(lead(hour).over(machine_window) - 1, hour),
            }
        )
        .withColumn(
            "block", explode(sequence(hour, "silent_through", lit(_HOURS_PER_BLOCK)))
        )
        .repartition(get_shuffle_partitions(stg.sparkSession), "machine_id", "block")
        .withColumn("grid_hour", explode(sequence("block", block_end)))
    )
    has_readings = col("grid_hour") == hour
    coverage = percentage("slots_heard", lit(_SLOTS_PER_HOUR))
    return grid.select(
        "machine_id",
        slot_start("grid_hour", HOUR).alias("hour_timestamp"),
        when(has_readings, col("reading_count")).otherwise(0).alias("reading_count"),
        when(has_readings, coverage).otherwise(0.0).alias("coverage_pct"),
        when(has_readings, col("avg_temp_c")).alias("avg_temp_c"),
        "filled_temp_c",
    )


def build_health_history(
    stg: DataFrame, thresholds: HealthThresholds = HealthThresholds()
) -> DataFrame:
    """Return each machine's hourly health status, when it last changed, and rolling error count."""
    machine_window = Window.partitionBy("machine_id").orderBy("hour")
    status_changed = ~col("health_status").eqNullSafe(col("previous_status"))
    return (
        classify_health(hourly_machine_metrics(stg), thresholds)
        .withColumn("hour", slot_index("hour_timestamp", HOUR))
        .withColumn("previous_status", lag("health_status").over(machine_window))
        .select(
            "machine_id",
            "hour_timestamp",
            "health_status",
            "previous_status",
            F.max(when(status_changed, col("hour_timestamp")))
            .over(machine_window)
            .alias("status_since"),
            F.sum("error_count")
            .over(machine_window.rangeBetween(-24, 0))
            .alias("total_errors_24h"),
        )
    )
