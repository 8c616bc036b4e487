"""A reading store with a retention policy that rolls older readings up into daily summaries."""

from __future__ import annotations

from collections import defaultdict
from contextlib import nullcontext
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, left, lit

from sensorloom import schemas
from sensorloom.functions.clock import format_utc
from sensorloom.functions.columns import alias_columns
from sensorloom.incremental.compaction import TARGET_FILE_BYTES, Compactor
from sensorloom.incremental.tables import BATCH, BatchLog, BatchTable, Segment
from sensorloom.operators.hourly import (
    TOTALS_SCHEMA,
    combine_totals,
    metrics_from_totals,
    reading_totals,
)
from sensorloom.operators.joins import join_null_safe
from sensorloom.schemas import READING_DATE
from sensorloom.sources import files
from sensorloom.sources.dated import collect_distinct_dates, with_reading_date
from sensorloom.sources.tables import (
    MAX_OPEN_FILES,
    use_concurrent_writers,
    replace_partitions,
)

_EXPIRED = "_EXPIRED"
_SUMMARY_METRICS = (
    "reading_count",
    "error_count",
    "avg_temp_c",
    "max_temp_c",
    "avg_vibration",
    "avg_power_kw",
    "avg_throughput",
)


class ReadingStore(BatchTable):
    """Readings partitioned by date and batch. Each segment is in the detail or summary tier, never both.

    A marker file next to a segment's summary expires its readings atomically, so a run that is
    interrupted at any point can safely be retried.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._detail = BatchLog(spark, self.folder("readings"), schemas.STAGED_SCHEMA)
        self._summary = BatchLog(
            spark, self.folder("summary"), f"machine_id string, {TOTALS_SCHEMA}"
        )
        self._compactor = Compactor(self._detail, self.folder("merges"))

    def backfill(self, readings: DataFrame) -> None:
        """Apply staged readings as one batch per UTC hour of `_ingested_at`, in a single job.

        Hours that were already applied are skipped, so pass only hours that are fully ingested.
        """
        batched_df = with_reading_date(readings).withColumn(
            BATCH, left(format_utc("_ingested_at"), lit(13))
        )
        pending_hours = [
            hour
            for (hour,) in batched_df.select(BATCH).distinct().collect()
            if not self.has_applied(hour)
        ]
        if None in pending_hours:
            raise ValueError("Every reading needs the time of its load")
        pending_df = batched_df.filter(col(BATCH).isin(pending_hours)).hint(
            "rebalance", READING_DATE, BATCH
        )
        replace_partitions(pending_df, self._detail.path, READING_DATE, BATCH)
        for hour in pending_hours:
            self._record(hour)

    def read(self) -> DataFrame:
        """Return the readings that have not expired."""
        return self._detail.read_segments(self._live()).drop(BATCH)

    def file_sizes(self) -> dict[date | None, list[int]]:
        """Return the sizes in bytes of the data files that `read` uses, grouped by date."""
        sizes_by_date = defaultdict(list)
        for (day, _), segment_sizes in self._compactor.file_sizes(self._live()).items():
            sizes_by_date[day] += segment_sizes
        return dict(sizes_by_date)

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> None:
        """Merge small files into files of about `target_bytes`, skipping dates that are already compact."""
        self._compactor.compact(self._live(), target_bytes)

    def unused_folders(self) -> list[str]:
        """Return the directories of segments that have expired or been replaced by compaction.

        These are no longer read. The caller or a storage lifecycle policy can archive or delete
        them, in any order, once all queries that started earlier have finished.
        """
        replaced = {
            (day, batch_id)
            for day, merges in self._compactor.merges().items()
            for batch_id in merges.replaced
        }
        unused = replaced.union(self._summary.segments(_EXPIRED)).intersection(
            self._detail.segments()
        )
        return sorted(map(self._detail.folder, unused))

    def expire(self, keep_days: int = 30) -> list[str]:
        """Roll up and expire readings outside the last `keep_days` days, counted from the latest date.

        Readings without a timestamp never expire. Returns `unused_folders`, which now includes the
        directories of the expired readings.
        """
        if keep_days < 1:
            raise ValueError("At least one day has to be kept")
        dated_segments = [segment for segment in self._live() if segment[0]]
        latest_date = max((day for day, _ in dated_segments), default=None)
        if expiring := [
            (day, batch_id)
            for day, batch_id in dated_segments
            if (latest_date - day).days >= keep_days
        ]:
            totals_df = _aggregate_daily_totals(
                self._detail.read_segments(expiring), BATCH
            ).hint("rebalance", READING_DATE)
            replace_partitions(totals_df, self._summary.path, READING_DATE, BATCH)
            for segment in expiring:
                files.touch(
                    self.spark, files.join(self._summary.folder(segment), _EXPIRED)
                )
        return self.unused_folders()

    def daily_history(self) -> DataFrame:
        """Return daily metrics per machine, with the storage `tier` they were read from."""
        group_keys = ["machine_id", READING_DATE]
        summary_df = self._summary.read_segments(self._summary.segments(_EXPIRED)).drop(
            BATCH
        )
        detail_df = _aggregate_daily_totals(self.read()).withColumn(
            "tier", lit("detail")
        )
        combined_df = detail_df.unionByName(
            summary_df.withColumn("tier", lit("summary"))
        )
        metrics = {name: metrics_from_totals()[name] for name in _SUMMARY_METRICS}
        return combine_totals(combined_df, group_keys, tier=F.max("tier")).select(
            *group_keys, "tier", *alias_columns(metrics)
        )

    def _take(self, batch: DataFrame, batch_id: str) -> None:
        dated_df = with_reading_date(batch)
        # With more dates than concurrent writers, a task falls back to sorting, which would split
        # each of the first dates across two files.
        has_few_dates = len(collect_distinct_dates(dated_df)) < MAX_OPEN_FILES
        with (
            use_concurrent_writers(batch.sparkSession)
            if has_few_dates
            else nullcontext()
        ):
            self._detail.append(dated_df, batch_id)

    def _live(self) -> set[Segment]:
        candidates = set(self._detail.segments()).difference(
            self._summary.segments(_EXPIRED)
        )
        compacted = set()
        for day, merges in self._compactor.merges().items():
            candidates.difference_update(
                (day, batch_id) for batch_id in merges.replaced
            )
            compacted.update((day, batch_id) for batch_id in merges.made)
        applied_ids = set(
            filter(
                self.has_applied, {batch_id for _, batch_id in candidates - compacted}
            )
        )
        return {
            segment
            for segment in candidates
            if segment[1] in applied_ids or segment in compacted
        }


def compact_and_report(
    store: ReadingStore, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact a store and return per-date data statistics, with file counts before and after."""
    sizes_before = store.file_sizes()
    store.compact(target_bytes)
    file_stats = [
        (day, len(sizes_before[day]), len(sizes), sum(sizes))
        for day, sizes in store.file_sizes().items()
    ]
    file_stats_schema = (
        f"{READING_DATE} date, files_before long, files_after long, bytes_after long"
    )
    machine_stats_df = (
        store.read()
        .groupBy(READING_DATE, "machine_id", "_ingested_at")
        .agg(
            count("*").alias("rows"),
            sum(count_if(col(name).isNull()) for name in schemas.STAGED_COLUMNS).alias(
                "nulls"
            ),
        )
    )
    daily_stats_df = machine_stats_df.groupBy(READING_DATE).agg(
        F.sum("rows").alias("reading_count"),
        count_distinct("machine_id").alias("machine_count"),
        count_distinct("_ingested_at").alias("load_count"),
        F.sum("nulls").alias("null_cells"),
    )
    return join_null_safe(
        daily_stats_df,
        store.spark.createDataFrame(file_stats, file_stats_schema),
        [READING_DATE],
        "inner",
    )


def _aggregate_daily_totals(readings: DataFrame, *extra_keys: str) -> DataFrame:
    return readings.groupBy("machine_id", READING_DATE, *extra_keys).agg(
        *alias_columns(reading_totals())
    )
