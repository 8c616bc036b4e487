"""Metrics for each dashboard panel, computed from the marts.

`machines` and `sites` are the user's filter selections: an empty list matches no rows, and None
applies no filter. To evaluate many saved filters at once, see `sensorloom.operators.selections`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_if, desc_nulls_last

from sensorloom.config import HEALTH_GRADES
from sensorloom.functions.columns import ascending, alias_columns
from sensorloom.functions.numeric import exceeds
from sensorloom.operators.hourly import HOUR_KEY
from sensorloom.operators.joins import join_summary
from sensorloom.operators.ranking import top_n_per_group

FilterValues = Sequence[str] | None

CARD_COLUMNS = (
    "machine_id",
    "health_status",
    "site",
    "current_temp",
    "current_vibration",
)
TREND_COLUMNS = (
    "machine_id",
    "site",
    "hour_timestamp",
    "avg_temp_c",
    "avg_vibration",
    "avg_power_kw",
)
_EVENT_DETAIL_COLUMNS = (
    "machine_id",
    "site",
    "alert_level",
    "temperature_c",
    "vibration_mm_s",
    "error_code",
    "error_description",
)

_NORMALIZED_COLUMNS = {
    "norm_temp": "avg_temp_c",
    "norm_vibration": "avg_vibration",
    "norm_power": "avg_power_kw",
}

# Default warning thresholds for the temperature (°C) and vibration (mm/s) charts.
TEMP_WARNING_THRESHOLD = 80.0
VIBRATION_WARNING_THRESHOLD = 5.0

# Added to a series' range so that a constant series scales to 0 instead of dividing by zero.
_RANGE_PADDING = 0.001


def filter_fleet(
    df: DataFrame, machines: FilterValues = None, sites: FilterValues = None
) -> DataFrame:
    """Keep the rows that match both the machine and site filters."""
    for column, selected_values in (("machine_id", machines), ("site", sites)):
        if selected_values is not None:
            df = df.filter(F.col(column).isin(list(selected_values)))
    return df


def filter_options(health: DataFrame, col: str) -> DataFrame:
    """Return the sorted, distinct, non-null values of `col` (machine ID or site) as filter options."""
    return health.select(col).dropna().distinct().orderBy(col)


def health_status_counts() -> dict[str, Column]:
    """Return aggregate expressions that count health rows in total and per grade."""
    grade_counts = {
        f"{grade}_machines": count_if(F.col("health_status") == grade)
        for grade in HEALTH_GRADES
    }
    return {"total_machines": count("health_status"), **grade_counts}


def fleet_overview(
    health: DataFrame,
    events: DataFrame,
    machines: FilterValues = None,
    sites: FilterValues = None,
) -> DataFrame:
    """Return one row of machine counts by grade, plus `anomaly_events`, which ignores the site filter."""
    event_count = filter_fleet(events, machines).agg(count("*")).scalar()
    counts = filter_fleet(health, machines, sites).agg(
        *alias_columns(health_status_counts())
    )
    return counts.withColumn("anomaly_events", event_count)


def status_cards(
    health: DataFrame, machines: FilterValues = None, sites: FilterValues = None
) -> DataFrame:
    """Return the grade, site, current temperature and current vibration of each selected machine."""
    return filter_fleet(health, machines, sites).select(*CARD_COLUMNS)


def trend_series(
    hourly: DataFrame, machines: FilterValues = None, sites: FilterValues = None
) -> DataFrame:
    """Return the selected machines' hourly temperature, vibration and power, ordered by hour."""
    series = filter_fleet(hourly, machines, sites).select(*TREND_COLUMNS)
    return series.orderBy(*ascending(["hour_timestamp", "machine_id"]))


def flag_threshold_breaches(
    hourly: DataFrame,
    temp_threshold: float = TEMP_WARNING_THRESHOLD,
    vibration_threshold: float = VIBRATION_WARNING_THRESHOLD,
) -> DataFrame:
    """Flag hours above the user's warning thresholds. These do not affect the health grade."""
    return hourly.select(
        *HOUR_KEY,
        "avg_temp_c",
        "avg_vibration",
        exceeds(F.col("avg_temp_c"), temp_threshold).alias("temp_breach"),
        exceeds(F.col("avg_vibration"), vibration_threshold).alias("vibration_breach"),
    )


def machine_means(hourly: DataFrame, *cols: str) -> DataFrame:
    """Average hourly columns per machine over all history, weighting each hour equally."""
    with_machine_id = hourly.filter(F.col("machine_id").isNotNull())
    return with_machine_id.groupBy("machine_id").agg(
        *[avg(name).alias(name) for name in cols]
    )


def mean_throughput(
    hourly: DataFrame, machines: FilterValues = None, sites: FilterValues = None
) -> DataFrame:
    """Return each selected machine's mean hourly throughput."""
    return machine_means(filter_fleet(hourly, machines, sites), "avg_throughput")


def mean_availability(
    hourly: DataFrame, machines: FilterValues = None, sites: FilterValues = None
) -> DataFrame:
    """Return each selected machine's mean hourly running percentage."""
    return machine_means(filter_fleet(hourly, machines, sites), "running_pct")


def recent_anomalies(
    events: DataFrame, machines: FilterValues = None, n: int = 50
) -> DataFrame:
    """Return the `n` most recent events across the selected machines, regardless of site."""
    return (
        filter_fleet(events, machines)
        .filter(F.col("machine_id").isNotNull())
        .select("reading_timestamp", *_EVENT_DETAIL_COLUMNS)
        .orderBy(
            desc_nulls_last("reading_timestamp"), *ascending(_EVENT_DETAIL_COLUMNS)
        )
        .limit(n)
    )


def machine_snapshot(health: DataFrame, machine_id: str | None = None) -> DataFrame:
    """Return drill-down metrics for one or all machines, keeping each one's first row by site and model."""
    machine_window = Window.partitionBy("machine_id").orderBy(
        *ascending(["site", "model"])
    )
    return top_n_per_group(
        _filter_by_machine(health, machine_id), machine_window
    ).select(
        "machine_id",
        "current_temp",
        "current_vibration",
        "current_power",
        "total_errors_24h",
    )


def normalized_metrics(hourly: DataFrame, machine_id: str | None = None) -> DataFrame:
    """Min-max scale each hourly series per machine, for one or all machines, so they can share a chart."""
    filtered = _filter_by_machine(hourly, machine_id)
    ranges = filtered.groupBy("machine_id").agg(
        *[
            F.min(metric).alias(f"least_{metric}")
            for metric in _NORMALIZED_COLUMNS.values()
        ],
        *[
            F.max(metric).alias(f"greatest_{metric}")
            for metric in _NORMALIZED_COLUMNS.values()
        ],
    )

    def min_max_scale(metric: str) -> Column:
        min_value = F.col(f"least_{metric}")
        max_value = F.col(f"greatest_{metric}")
        return (F.col(metric) - min_value) / (max_value - min_value + _RANGE_PADDING)

    return join_summary(filtered, ranges, ["machine_id"]).select(
        *HOUR_KEY,
        *[
            min_max_scale(metric).alias(name)
            for name, metric in _NORMALIZED_COLUMNS.items()
        ],
    )


def _filter_by_machine(df: DataFrame, machine_id: str | None) -> DataFrame:
    machine_col = F.col("machine_id")
    return df.filter(
        machine_col.isNotNull() if machine_id is None else machine_col == machine_id
    )
