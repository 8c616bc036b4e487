"""Tests that compare saved dashboard filters with a pure Python reference implementation."""

from __future__ import annotations

from collections import Counter
from datetime import datetime
from itertools import product

import pytest

from sensorloom.operators import selections

HEALTH_ROWS = [
    ("a", "north", "healthy"),
    ("a", "south", "critical"),
    ("b", "north", "warning"),
    ("b", "north", "warning"),
    ("", "", "healthy"),
    ("homeless", None, "critical"),
    (None, "east", "healthy"),
]
EVENT_MACHINE_IDS = ["a", "a", "b", "", "homeless", "unlisted", None]
MACHINE_SITES = [
    ("a", "north"),
    ("a", "vacated"),
    ("b", "east"),
    ("", ""),
    ("unlisted", "north"),
    ("b", None),
]
MACHINE_LISTS = [
    None,
    [],
    [None],
    [""],
    ["a", "a", "unlisted", "homeless"],
    ["b", "north", "A"],
]
SITE_LISTS = [
    None,
    [],
    [None],
    [""],
    ["north", "north", "vacated"],
    ["south", "east", "a"],
]
FILTERS = [
    (selection_id, *lists)
    for selection_id, lists in enumerate(product(MACHINE_LISTS, SITE_LISTS))
]


def matches_selection(selected_values, value, column_index):
    allowed_values = (
        [row[column_index] for row in HEALTH_ROWS]
        if selected_values is None
        else selected_values
    )
    return value is not None and value in allowed_values


def kept(rows):
    return Counter(
        (selection_id, *row)
        for (selection_id, machines, sites), row in product(FILTERS, rows)
        if matches_selection(machines, row[0], 0)
        and matches_selection(sites, row[1], 1)
    )


@pytest.fixture
def health(spark):
    return spark.createDataFrame(
        HEALTH_ROWS, "machine_id string, site string, health_status string"
    )


@pytest.fixture
def filters(spark):
    return spark.createDataFrame(
        FILTERS, "selection_id long, machines array<string>, sites array<string>"
    )


def test_health_matches_reference_for_all_filter_combinations(health, filters):
    assert Counter(
        map(tuple, selections.health_by_selection(health, filters).collect())
    ) == kept(HEALTH_ROWS)


def test_overview_matches_reference_for_all_filter_combinations(spark, health, filters):
    events = spark.createDataFrame(list(zip(EVENT_MACHINE_IDS)), "machine_id string")
    expected = []
    for selection_id, machines, _ in FILTERS:
        status_counts = Counter(
            row[-1] for row in kept(HEALTH_ROWS).elements() if row[0] == selection_id
        )
        n_events = sum(
            matches_selection(machines, machine, 0) for machine in EVENT_MACHINE_IDS
        )
        ordered_counts = [
            status_counts[status] for status in ("healthy", "warning", "critical")
        ]
        expected.append(
            (selection_id, status_counts.total(), *ordered_counts, n_events)
        )
    assert (
        sorted(
            map(
                tuple,
                selections.overview_by_selection(health, events, filters).collect(),
            )
        )
        == expected
    )


def test_trends_include_values_outside_filter_options_only_if_explicitly_selected(
    spark, health, filters
):
    hourly = spark.createDataFrame(
        [
            (*machine_site, datetime(2025, 1, 1), 1.0, 2.0, 3.0)
            for machine_site in MACHINE_SITES
        ],
        "machine_id string, site string, hour_timestamp timestamp_ntz, "
        "avg_temp_c double, avg_vibration double, avg_power_kw double",
    )
    trend_rows = selections.trends_by_selection(hourly, health, filters).collect()
    assert Counter(
        (row.selection_id, row.machine_id, row.site) for row in trend_rows
    ) == kept(MACHINE_SITES)
