"""Define the seven models and build them into a warehouse.

raw_telemetry ─ stg_telemetry ─┬─ int_anomaly_detection ── mart_anomaly_events
                               └─ int_hourly_metrics ───┬─ mart_hourly_dashboard
raw_machines ── stg_machines ───────────────────────────┴─ mart_equipment_health
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, count_if, lit

from sensorloom.config import AnomalyRules, HealthThresholds
from sensorloom.incremental.tables import BatchLog
from sensorloom.operators import anomalies, health, hourly, staging
from sensorloom.operators.histories import max_abs_value
from sensorloom.plans.live_views import publish_live_views
from sensorloom.session import (
    run_in_parallel,
    size_scans_by_rows,
    estimate_sort_partitions,
)
from sensorloom.sources import files
from sensorloom.sources.scratch import checkpoint
from sensorloom.sources.tables import (
    read_mart,
    read_table,
    register_table,
    replace_table,
    get_table_path,
)
from sensorloom.sources.versions import (
    finish_replacement,
    pending_replacement,
    replace_together,
)

VIEWS = ("stg_telemetry", "stg_machines", "int_hourly_metrics", "int_anomaly_detection")
MARTS = ("mart_anomaly_events", "mart_hourly_dashboard", "mart_equipment_health")
MODELS = (*VIEWS, *MARTS)
_INPUT_TABLES = ("raw_telemetry", "raw_machines", "raw_error_codes")
_TIME_COLUMNS = ("reading_timestamp", "hour_timestamp", "last_reading_time")


@dataclass
class Models:
    """Lazily built models over the raw tables of a data directory or warehouse."""

    spark: SparkSession
    data_dir: str
    rules: AnomalyRules = AnomalyRules()
    thresholds: HealthThresholds = HealthThresholds()
    _census: DataFrame | None = field(default=None, init=False, repr=False)

    def raw(self, name: str) -> DataFrame:
        """Read a raw input table."""
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def stg_telemetry(self) -> DataFrame:
        """Typed, cleaned readings."""
        return staging.stg_telemetry(self.raw("raw_telemetry"))

    @cached_property
    def stg_machines(self) -> DataFrame:
        """The machine table with parsed dates."""
        return staging.stg_machines(self.raw("raw_machines"))

    @cached_property
    def int_hourly_metrics(self) -> DataFrame:
        """The hourly rollup."""
        return hourly.int_hourly_metrics(self.stg_telemetry)

    @cached_property
    def int_anomaly_detection(self) -> DataFrame:
        """Anomalous readings with their baselines. Accessing `shared_rollup` first saves one scan."""
        return anomalies.int_anomaly_detection(
            self.stg_telemetry, self.rules, self._census
        )

    @cached_property
    def shared_rollup(self) -> DataFrame:
        """The hourly rollup, checkpointed because the marts read it several times."""
        rollup_df = checkpoint(
            hourly.int_hourly_metrics(
                self.stg_telemetry, peak=max_abs_value(anomalies.BASELINE_COLUMNS)
            )
        )
        valid_count = col("reading_count") - col("sensor_glitch_count")
        self._census = rollup_df.select("machine_id", valid_count.alias("size"), "peak")
        return rollup_df.drop("peak")

    @cached_property
    def reading_count(self) -> int:
        """The total number of readings, computed from `shared_rollup`."""
        return self.shared_rollup.agg(F.sum("reading_count")).first()[0] or 0

    @cached_property
    def mart_anomaly_events(self) -> DataFrame:
        """The anomaly events mart, used as the alert feed."""
        error_codes_df = self.raw("raw_error_codes")
        return anomalies.mart_anomaly_events(self.int_anomaly_detection, error_codes_df)

    @cached_property
    def mart_hourly_dashboard(self) -> DataFrame:
        """The hourly rollup enriched with machine install and maintenance dates."""
        return hourly.mart_hourly_dashboard(self.shared_rollup, self.stg_machines)

    @cached_property
    def mart_equipment_health(self) -> DataFrame:
        """Each machine's latest hourly metrics, trailing-window summary and health status."""
        return health.mart_equipment_health(
            self.shared_rollup, self.stg_machines, self.thresholds
        )


def write_mart(mart_df: DataFrame, name: str, warehouse: str) -> DataFrame:
    """Overwrite a mart's files without updating the catalog, and return the written rows."""
    return replace_table(_sort_by_machine(mart_df), get_table_path(warehouse, name))


def build_models(models: Models, warehouse: str) -> dict[str, DataFrame]:
    """Publish the four views, rebuild the three marts and return the current state of all seven.

    The existing marts remain readable until all three new ones are written, and are kept if any
    write fails.
    """
    spark = models.spark
    finish_replacement(spark, warehouse)
    _require_tables(spark, models.data_dir, _INPUT_TABLES)
    rollup_mart_names = ("mart_hourly_dashboard", "mart_equipment_health")
    marts = {
        name: _sort_by_machine(getattr(models, name))
        for name in (*rollup_mart_names, "mart_anomaly_events")
    }
    reading_count = models.reading_count
    steps = {
        "views": lambda: publish_live_views(
            spark, models.data_dir, VIEWS, models.rules, reading_count
        ),
        "marts": lambda: replace_together(
            spark,
            warehouse,
            MARTS,
            lambda table: replace_table(marts[table.name], table.spare),
        ),
    }
    with size_scans_by_rows(spark, reading_count):
        written_marts = run_in_parallel(lambda step: steps[step](), steps)["marts"]
    registered_marts = run_in_parallel(
        lambda name: register_table(spark, name, warehouse, written_marts[name].schema),
        MARTS,
    )
    return {
        name: registered_marts[name] if name in MARTS else getattr(models, name)
        for name in MODELS
    }


def load_models(
    spark: SparkSession,
    warehouse: str,
    names: Iterable[str] = MODELS,
    rules: AnomalyRules = AnomalyRules(),
) -> dict[str, DataFrame]:
    """Load a warehouse's models. Views reflect the current raw tables; marts reflect the last build."""
    names = list(names)
    if unknown_names := set(names).difference(MODELS):
        raise ValueError(f"No such models: {sorted(unknown_names)}")
    _require_tables(
        spark, warehouse, [*_INPUT_TABLES, *(name for name in MARTS if name in names)]
    )
    models = Models(spark, warehouse, rules)
    return {
        name: (
            read_mart(spark, name, warehouse)
            if name in MARTS
            else getattr(models, name)
        )
        for name in names
    }


def open_warehouse(
    spark: SparkSession, warehouse: str, rules: AnomalyRules = AnomalyRules()
) -> None:
    """Register all seven models of a built warehouse so this session can query them by name or in SQL.

    No data is written. Each new query sees all completed writes from any job, so a session only
    needs to open a warehouse once. DataFrames from earlier queries are not refreshed.
    """
    _require_tables(spark, warehouse, [*_INPUT_TABLES, *MARTS])
    reading_count = read_table(spark, warehouse, "raw_telemetry").count()
    publish_live_views(spark, warehouse, MODELS, rules, reading_count)


def model_profile(spark: SparkSession) -> DataFrame:
    """Return each published model's materialization, row count, null count and latest timestamp."""

    def profile_model(name: str) -> DataFrame:
        model_df = spark.table(name)
        time_cols = [
            model_df[column] for column in _TIME_COLUMNS if column in model_df.columns
        ]
        return model_df.agg(
            lit(name).alias("model_name"),
            lit("table" if name in MARTS else "view").alias("materialized"),
            count("*").alias("row_count"),
            sum(
                count_if(model_df[column].isNull()) for column in model_df.columns
            ).alias("null_cells"),
            F.max(coalesce(*time_cols, lit(None).cast("timestamp_ntz"))).alias(
                "latest_time"
            ),
        )

    return _union_summaries(spark, map(profile_model, MODELS))


def model_inventory(spark: SparkSession) -> DataFrame:
    """Return each published model's materialization in the catalog, row count and machine count."""
    summary_dfs = (
        spark.table(name).agg(
            lit(name).alias("model_name"),
            lit("view" if spark.catalog.getTable(name).isTemporary else "table").alias(
                "materialized"
            ),
            count("*").alias("row_count"),
            count_distinct("machine_id").alias("machine_count"),
        )
        for name in MODELS
    )
    return _union_summaries(spark, summary_dfs)


def _union_summaries(
    spark: SparkSession, summary_dfs: Iterable[DataFrame]
) -> DataFrame:
    """Union the model summaries. For large inputs, compute them eagerly with bounded scan partitions."""
    combined_df = reduce(DataFrame.unionByName, summary_dfs)
    reading_count = spark.table("stg_telemetry").count()
    if estimate_sort_partitions(spark, reading_count) <= 1:
        return combined_df
    with size_scans_by_rows(spark, reading_count):
        return checkpoint(combined_df)


def _require_tables(spark: SparkSession, base_dir: str, names: Iterable[str]) -> None:
    """Raise if a table is not loaded, or if a replacement or compaction is incomplete.

    A failed write leaves an empty directory, which would otherwise be read as an empty table.
    """
    if pending_tables := ", ".join(pending_replacement(spark, base_dir)):
        raise RuntimeError(
            f"{pending_tables} in {base_dir} are being replaced; if that job was stopped, run a build"
        )
    for name in names:
        if not files.has_data(spark, get_table_path(base_dir, name)):
            raise FileNotFoundError(f"{name} is not loaded in {base_dir}")
        if BatchLog(spark, get_table_path(base_dir, name), "").staged_dates():
            raise RuntimeError(
                f"The compaction of {name} in {base_dir} was stopped; run it again"
            )


def _sort_by_machine(mart_df: DataFrame) -> DataFrame:
    """Sort each partition by `machine_id` so machine filters can skip row groups. Does not shuffle."""
    return mart_df.sortWithinPartitions("machine_id")
