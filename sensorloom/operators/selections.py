"""Compute dashboard panels for all saved filters at once.

A saved filter is a row of `selection_id`, `machines` and `sites`. A null list selects every
dashboard option, and an empty list selects none. Filters are matched to rows by an equi-join on
their most selective key: machines if set, otherwise sites, otherwise a fleet-wide key. Null lists
are therefore never expanded, and there is no limit on the length or number of lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    create_map,
    explode,
    lit,
    when,
)

from sensorloom.functions.columns import ascending, alias_columns
from sensorloom.operators.dashboard import (
    CARD_COLUMNS,
    TREND_COLUMNS,
    health_status_counts,
)
from sensorloom.operators.ranking import add_row_numbers

_MACHINE_SITE_COLUMNS = ["machine_id", "site"]
_JOIN_KEY = ["key_kind", "key_value"]


def numbered_options(health_df: DataFrame) -> DataFrame:
    """Return each distinct `filter_name` and `option_value`, with its sort position as `option_no`."""
    options_df = (
        health_df.unpivot([], _MACHINE_SITE_COLUMNS, "filter_name", "option_value")
        .dropna()
        .distinct()
    )
    return add_row_numbers(options_df, "filter_name", ["option_value"], "option_no")


def overview_by_selection(
    health_df: DataFrame, events_df: DataFrame, selections_df: DataFrame
) -> DataFrame:
    """Count machines by health status, and anomaly events, for each saved filter.

    Site filters do not apply to events. Counts are pre-aggregated by join key, so a fleet-wide
    filter joins to a single row.
    """
    count_exprs = health_status_counts() | {"anomaly_events": F.sum("count")}
    event_counts_df = _with_option_flag(
        events_df.groupBy("machine_id").count(), health_df, "machine_id"
    )
    keyed_events_df = _explode_join_keys(
        event_counts_df.withColumns({"site": lit(None), "site_offered": lit(True)})
    )
    totals_df = (
        _explode_join_keys(
            _selectable_rows(health_df.select(*_MACHINE_SITE_COLUMNS, "health_status"))
        )
        .unionByName(keyed_events_df, allowMissingColumns=True)
        .groupBy(
            *_JOIN_KEY,
            "site_to_test",
            "site_offered",
            col("count").isNotNull().alias("of_events"),
        )
        .agg(*alias_columns(count_exprs))
    )
    exploded_selections_df = selections_df.withColumn(
        "of_events", explode(lit([False, True]))
    )
    exploded_selections_df = exploded_selections_df.withColumn(
        "sites", when(~col("of_events"), col("sites"))
    )
    return (
        _join_selections(totals_df, exploded_selections_df, "of_events")
        .unionByName(selections_df.select("selection_id"), allowMissingColumns=True)
        .groupBy("selection_id")
        .agg(*[coalesce(F.sum(name), lit(0)).alias(name) for name in count_exprs])
    )


def health_by_selection(health_df: DataFrame, selections_df: DataFrame) -> DataFrame:
    """Return the health rows matching each filter's machines and sites, with `selection_id` first."""
    return _join_selections(
        _explode_join_keys(_selectable_rows(health_df)), selections_df
    ).select("selection_id", *health_df.columns)


def cards_by_selection(health_df: DataFrame, selections_df: DataFrame) -> DataFrame:
    """Return the status cards for each saved filter."""
    return health_by_selection(health_df.select(*CARD_COLUMNS), selections_df)


def trends_by_selection(
    hourly_df: DataFrame, health_df: DataFrame, selections_df: DataFrame
) -> DataFrame:
    """Return the hourly series for each saved filter, ordered by hour.

    Filter options come from the health mart, so the default filter excludes history from sites
    that no longer have any machines.
    """
    machine_sites_df = hourly_df.select(_MACHINE_SITE_COLUMNS).dropna().distinct()
    for column in _MACHINE_SITE_COLUMNS:
        machine_sites_df = _with_option_flag(machine_sites_df, health_df, column)
    matched_df = _join_selections(
        _explode_join_keys(machine_sites_df), selections_df
    ).select("selection_id", *_MACHINE_SITE_COLUMNS)
    series_df = hourly_df.join(matched_df, _MACHINE_SITE_COLUMNS).select(
        "selection_id", *TREND_COLUMNS
    )
    return series_df.orderBy(
        *ascending(["selection_id", "hour_timestamp", "machine_id"])
    )


def _selectable_rows(health_df: DataFrame) -> DataFrame:
    """Return health rows with a non-null machine and site, flagging both as dashboard options."""
    return health_df.dropna(subset=_MACHINE_SITE_COLUMNS).withColumns(
        {f"{name}_offered": lit(True) for name in _MACHINE_SITE_COLUMNS}
    )


def _with_option_flag(df: DataFrame, health_df: DataFrame, column: str) -> DataFrame:
    """Add `<column>_offered`: true if the row's value is a dashboard option, otherwise null."""
    options_df = (
        health_df.select(column).distinct().withColumn(f"{column}_offered", lit(True))
    )
    return df.join(options_df, column, "left")


def _explode_join_keys(df: DataFrame) -> DataFrame:
    """Explode each row into one row per applicable join key: machine, site and fleet.

    Machine-keyed rows also get `site_to_test`, which is checked against the site filter later.
    """
    is_machine_option = col("machine_id_offered")
    join_keys = create_map(
        *(lit("machine"), col("machine_id")),
        *(lit("site"), when(is_machine_option, col("site"))),
        *(lit("fleet"), when(is_machine_option & col("site_offered"), "")),
    )
    keyed_df = df.select("*", explode(join_keys).alias(*_JOIN_KEY)).dropna(
        subset="key_value"
    )
    return keyed_df.withColumn(
        "site_to_test", when(col("key_kind") == "machine", col("site"))
    )


def _join_selections(
    keyed_df: DataFrame, selections_df: DataFrame, *extra_keys: str
) -> DataFrame:
    """Join each keyed row to the `selection_id` of every filter it matches."""
    machines = col("machines")
    sites = col("sites")
    key_kind = (
        when(machines.isNotNull(), "machine")
        .when(sites.isNotNull(), "site")
        .otherwise("fleet")
    )
    selection_keys_df = selections_df.select(
        "selection_id",
        *extra_keys,
        sites.isNull().alias("any_site"),
        key_kind.alias("key_kind"),
        explode(array_distinct(coalesce(machines, sites, lit([""])))).alias(
            "key_value"
        ),
    )
    selection_sites_df = selections_df.select(
        "selection_id",
        explode(array_distinct(sites)).alias("site_to_test"),
        lit(True).alias("listed"),
    )
    is_site_selected = when(col("any_site"), col("site_offered")).otherwise(
        col("listed")
    )
    return (
        keyed_df.join(selection_keys_df, [*_JOIN_KEY, *extra_keys])
        .join(selection_sites_df, ["selection_id", "site_to_test"], "left")
        .filter((col("key_kind") != "machine") | is_site_selected)
    )
