"""Serve dashboard panels from a warehouse's materialized marts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from sensorloom.operators import dashboard
from sensorloom.operators.dashboard import FilterValues
from sensorloom.sources.tables import read_mart


@dataclass
class View:
    """A read-only view of a warehouse with one user's filters, which are pushed down to the scans."""

    spark: SparkSession
    warehouse: str
    machines: FilterValues = None
    sites: FilterValues = None
    temp_line: float = dashboard.TEMP_WARNING_THRESHOLD
    vibration_line: float = dashboard.VIBRATION_WARNING_THRESHOLD

    @cached_property
    def health(self) -> DataFrame:
        """The equipment health mart."""
        return read_mart(self.spark, "mart_equipment_health", self.warehouse)

    @cached_property
    def hourly(self) -> DataFrame:
        """The hourly dashboard mart."""
        return read_mart(self.spark, "mart_hourly_dashboard", self.warehouse)

    @cached_property
    def events(self) -> DataFrame:
        """The anomaly events mart."""
        return read_mart(self.spark, "mart_anomaly_events", self.warehouse)


# The anomaly and drill-down panels cover a machine across all sites, so they ignore the site filter.
PANELS: dict[str, Callable[[View], DataFrame]] = {
    "machines": lambda v: dashboard.filter_options(v.health, "machine_id"),
    "sites": lambda v: dashboard.filter_options(v.health, "site"),
    "overview": lambda v: dashboard.fleet_overview(
        v.health, v.events, v.machines, v.sites
    ),
    "cards": lambda v: dashboard.status_cards(v.health, v.machines, v.sites),
    "trends": lambda v: dashboard.trend_series(v.hourly, v.machines, v.sites),
    "breaches": lambda v: dashboard.flag_threshold_breaches(
        dashboard.filter_fleet(v.hourly, v.machines, v.sites),
        v.temp_line,
        v.vibration_line,
    ),
    "throughput": lambda v: dashboard.mean_throughput(v.hourly, v.machines, v.sites),
    "availability": lambda v: dashboard.mean_availability(
        v.hourly, v.machines, v.sites
    ),
    "anomalies": lambda v: dashboard.recent_anomalies(v.events, v.machines),
    "snapshot": lambda v: dashboard.machine_snapshot(
        dashboard.filter_fleet(v.health, v.machines)
    ),
    "normalized": lambda v: dashboard.normalized_metrics(
        dashboard.filter_fleet(v.hourly, v.machines)
    ),
}
