"""Tests for interval joins, conforming, data checks and skew-handling operators."""

from __future__ import annotations

import random
import statistics
from datetime import date

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count

from sensorloom.config import OUTAGE_INCIDENT_TYPE, RegistryDefaults
from sensorloom.operators import conform, intervals
from sensorloom.operators.anomalies import add_rolling_baseline
from sensorloom.operators.graphs import connected_components
from sensorloom.operators.histories import (
    CHUNK_COLUMN,
    MAX_MACHINE_ROWS,
    split_histories,
)
from sensorloom.operators.joins import MAX_BROADCAST_BYTES
from sensorloom.operators.ranking import add_row_numbers, with_group_median
from sensorloom.schemas import READING_TIMESTAMP
from tests.builders import at, make_incident, reading, make_staged_df, table, values
from tests.compare import assert_same_rows

HOUR_BOUNDARY_READINGS = [
    reading(at(minutes, hours=8)) for minutes in (-0.5, 0, 59.5, 60)
]


def log(spark, *incidents):
    return table(spark, "raw_incidents", incidents)


def test_interval_includes_start_and_excludes_end(spark):
    readings = make_staged_df(spark, HOUR_BOUNDARY_READINGS)
    outage = log(spark, make_incident(1, at(hours=8), 1, OUTAGE_INCIDENT_TYPE))
    tagged = values(
        intervals.tag_intervals(readings, outage), READING_TIMESTAMP, "incident_id"
    )
    assert [incident_id for _, incident_id in tagged] == [None, 1, 1, None]
    remaining_timestamps = values(
        intervals.exclude_intervals(readings, outage), READING_TIMESTAMP
    )
    assert remaining_timestamps == [at(-0.5, hours=8), at(hours=9)]


def test_reading_in_overlapping_outages_is_counted_once(spark):
    readings = make_staged_df(
        spark, [*HOUR_BOUNDARY_READINGS, reading(None), reading(at(hours=8), None)]
    )
    outages = log(
        spark,
        make_incident(1, at(hours=8), 1, OUTAGE_INCIDENT_TYPE),
        make_incident(2, at(hours=7), 2, OUTAGE_INCIDENT_TYPE),
    )
    assert values(intervals.outage_counts(readings, outages)) == [
        ("m1", 5, 2, 3),
        (None, 1, 1, 0),
    ]


def test_open_ended_interval_avoids_overflow_and_row_explosion(spark):
    incidents = log(
        spark,
        make_incident(1, at(0), 2**63 - 1, "fault"),
        make_incident(2, at(0), 0, "fault"),
    )
    readings = make_staged_df(
        spark, [reading(at(-1)), reading(at(0)), reading(at(days=400_000))]
    )
    assert values(intervals.tag_intervals(readings, incidents), "incident_id") == [
        1,
        1,
        None,
    ]


def test_merges_adjacent_nested_and_overlapping_intervals(spark):
    spans = [(0, 5), (1, 1), (4, 2), (6, 1), (7.01, 1)]
    incidents = [
        make_incident(n, at(hours=start), duration, "fault")
        for n, (start, duration) in enumerate(spans)
    ]
    assert values(intervals.merge_intervals(log(spark, *incidents))) == [
        ("m1", at(0), at(hours=7), 4),
        ("m1", at(hours=7.01), at(hours=8.01), 1),
    ]


def test_calibration_masks_only_running_readings_in_first_eleven_minutes(spark):
    rows = [
        reading(at(hours=6), status="error"),
        reading(at(10.999, hours=6), throughput_samples_hr=None),
        reading(at(11, hours=6)),
        reading(None),
    ]
    masked_df = conform.mask_calibration(make_staged_df(spark, rows))
    assert [
        row[1:]
        for row in values(
            masked_df, READING_TIMESTAMP, "status", "throughput_samples_hr"
        )
    ] == [
        ("error", 30),
        ("calibrating", 0),
        ("running", 30),
        ("running", 30),
    ]
    with pytest.raises(ValueError, match="evenly"):
        conform.mask_calibration(masked_df, every_hours=5)


def test_conform_measures_clamps_rounds_half_even_and_preserves_nulls(spark):
    columns = (
        "temperature_c",
        "vibration_mm_s",
        "power_draw_kw",
        "throughput_samples_hr",
    )
    rows = [(-3.125, -0.2, 0.375, -3), (1e308, 0.0625, None, None)]
    conformed_df = conform.conform_measures(
        make_staged_df(spark, [reading(**dict(zip(columns, row))) for row in rows])
    )
    assert values(conformed_df, *columns) == [
        (-3.12, 0, 0.38, 0),
        (1e308, 0.062, None, None),
    ]
    assert values(conform.conform_measures(conformed_df)) == values(conformed_df)


def test_derive_machines_assigns_install_dates_by_model(spark):
    rows = [reading(model=model) for model in ("A-X1b", "A-X1b", "a-x1", None)]
    readings = make_staged_df(spark, [*rows, reading(machine=None)])
    assert values(conform.derive_machines(readings), "model", "install_date") == [
        ("A-X1b", date(2024, 6, 15)),
        ("a-x1", date(2025, 1, 20)),
        (None, date(2025, 1, 20)),
    ]
    uniform_defaults = RegistryDefaults(
        installed_by_model=(), installed_otherwise=date(2020, 2, 2)
    )
    assert (
        values(conform.derive_machines(readings, uniform_defaults), "install_date")
        == [date(2020, 2, 2)] * 3
    )


@pytest.mark.parametrize(
    "flood",
    [
        [reading(at(n / 10), temperature_c=float(n % 37)) for n in range(2000)],
        [reading(at(5), temperature_c=float(n % 37)) for n in range(2000)],
        [reading(None, None, temperature_c=float(n % 37)) for n in range(2000)],
        [reading(at(5), temperature_c=90.0)] * 2000,
    ],
    ids=["fast_sender", "stuck_clock", "no_machine_or_time", "copies"],
)
def test_skewed_key_is_split_into_small_chunks_without_changing_baselines(
    spark, configure, flood
):
    regular_rows = [
        reading(at(n), machine) for n in range(20) for machine in ("m1", "m2", None)
    ]
    readings = make_staged_df(spark, flood + regular_rows)
    expected = add_rolling_baseline(readings).toArrow()

    configure(MAX_MACHINE_ROWS, 400)
    chunked_df = split_histories(
        readings, [READING_TIMESTAMP, "temperature_c"], lookback=60
    ).rows
    assert (
        max(values(chunked_df.groupBy("machine_id", CHUNK_COLUMN).count(), "count"))
        <= 200
    )
    assert_same_rows(add_rolling_baseline(readings), expected)


@pytest.mark.parametrize("per_minute", [1, 1000], ids=["long_history", "burst"])
def test_adaptive_time_buckets_avoid_range_sort(spark, configure, capsys, per_minute):
    rows = [
        reading(at(n / per_minute), temperature_c=float(n % 37)) for n in range(2000)
    ]
    readings = make_staged_df(spark, rows)
    expected = add_rolling_baseline(readings).toArrow()

    configure(MAX_MACHINE_ROWS, 400)
    configure(MAX_BROADCAST_BYTES, 5000)
    chunked_df = add_rolling_baseline(readings)
    chunked_df.explain()
    assert "_serial" not in capsys.readouterr().out
    assert_same_rows(chunked_df, expected)


def test_raises_when_readings_change_after_planning(spark, configure, tmp_path):
    def append_readings(start_minute):
        df = make_staged_df(spark, [reading(at(start_minute + n)) for n in range(200)])
        df.write.parquet(str(tmp_path), mode="append")

    configure(MAX_MACHINE_ROWS, 100)
    append_readings(0)
    add_rolling_baseline(spark.read.parquet(str(tmp_path))).createOrReplaceTempView(
        "baselines"
    )
    append_readings(200)
    spark.catalog.refreshTable("baselines")
    with pytest.raises(PySparkException, match="changed after they were counted"):
        spark.table("baselines").collect()


def test_row_numbers_are_consecutive_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(900).selectExpr(
        "nullif(least(id % 9, 2), 1) AS key", "id * 7 % 5 AS value"
    )
    numbered = values(
        add_row_numbers(df, "key", ["value"], "place"), "key", "place", "value"
    )
    for key in (0, None, 2):
        row_numbers, ordered_values = zip(
            *[row[1:] for row in numbered if row[0] == key]
        )
        assert list(row_numbers) == list(range(1, len(row_numbers) + 1))
        assert list(ordered_values) == sorted(ordered_values)


def test_group_medians_are_exact_beyond_sketch_accuracy(spark):
    rng = random.Random(1)
    groups = {
        size: [rng.expovariate(1) for _ in range(size)]
        for size in (1, 2, 5, 60_000, 60_001)
    }
    rows = [
        {"size": size, "value": value}
        for size, group in groups.items()
        for value in group
    ]
    df = spark.createDataFrame(
        pa.Table.from_pylist([*rows, {"size": 2, "value": None}])
    )
    medians = with_group_median(df, "size", "value", "median").select("size", "median")
    expected = {size: statistics.median(group) for size, group in groups.items()}
    assert dict(values(medians.distinct())) == pytest.approx(expected, abs=1e-14)


def test_connected_components_handles_long_shuffled_chains_stars_and_cycles(spark):
    nodes = random.Random(2).sample(range(1000), 300)
    chain = nodes[:200]
    star = nodes[200:290]
    cycle = nodes[290:]
    edges = [
        *zip(chain, chain[1:]),
        *[(max(star), node) for node in star],
        *zip(cycle, cycle[1:] + cycle[:1]),
        (5000, 5000),
    ]
    edges_df = spark.createDataFrame(
        pa.table(list(zip(*edges)), names=["one", "other"])
    )
    components_df = (
        connected_components(edges_df).groupBy("component").agg(collect_list("node"))
    )
    expected = {min(group): sorted(group) for group in (chain, star, cycle)}
    assert {
        label: sorted(members) for label, members in components_df.collect()
    } == expected


def test_open_ended_incident_keeps_hourly_bins_for_other_incidents(spark):
    readings = make_staged_df(
        spark, [reading(at(30, hours=hour)) for hour in (-1, 0, 1, 2, 9000)]
    )
    rows = [
        make_incident(1, at(10), 1, "fault"),
        make_incident(2, at(60), 10**18, "fault"),
    ]
    incidents = table(spark, "raw_incidents", rows)
    bins = intervals.explode_spans_by_hour(intervals.to_spans(incidents), readings)
    assert values(bins, "incident_id") == [1, 1, 2, 2, 2]
    tagged = values(
        intervals.tag_intervals(readings, incidents), READING_TIMESTAMP, "incident_id"
    )
    assert [incident_id for _, incident_id in tagged] == [None, 1, 2, 2, 2]


def test_span_has_one_partial_aggregate_per_hour_regardless_of_overlaps(spark):
    readings = make_staged_df(spark, [reading(at(minute / 4)) for minute in range(800)])
    incidents = table(
        spark,
        "raw_incidents",
        [make_incident(n, at(n / 2), 1 + n % 2, "fault") for n in range(120)],
    )
    segments = intervals.SpanSegments(intervals.to_spans(incidents), readings)
    partial_aggs = segments.within_spans(
        segments.totals(n=count("*"), first=F.min(READING_TIMESTAMP)), first=F.min
    )
    span_totals = partial_aggs.groupBy("incident_id").agg(
        count("*").alias("pieces"), F.sum("n"), F.min("first")
    )
    assert values(span_totals) == [
        (n, 2 + n % 2, 240 * (1 + n % 2), at(n / 2)) for n in range(120)
    ]
