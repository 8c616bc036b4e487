"""Parquet tables that apply each batch of readings exactly once, even if a run is interrupted.

Each table supports only one writer at a time.
"""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass
from datetime import date
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, raise_error, when

from sensorloom.operators.staging import stg_telemetry
from sensorloom.schemas import BATCH, READING_DATE
from sensorloom.sources import files
from sensorloom.sources.dated import (
    parse_partition_date,
    get_partition_path,
    build_date_filter,
    read_date_partitions,
    read_partitions,
)
from sensorloom.sources.tables import replace_partitions, replace_table

Dates = Collection[date | None]
# A (reading date, batch ID) partition: the rows one batch wrote for one date.
Segment = tuple[date | None, str]

# Reserved batch ID for rows compacted from multiple batches. It cannot collide with a real batch ID.
COMPACTED_SUFFIX = "-compacted"


class BatchTable(ABC):
    """Base class for tables that ingest batches from a scheduled job or stream and track their IDs."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        """Transform raw readings into the input for `apply`. Stateless, so it also works on a stream."""
        return stg_telemetry(raw_df)

    def apply(self, batch: DataFrame, batch_id: str | int | date) -> bool:
        """Apply a prepared batch and return True, or return False if its ID was already applied."""
        batch_id = str(batch_id)
        if not re.fullmatch(r"\w[\w.-]*", batch_id):
            raise ValueError(
                f"A batch id has to work as a file name, which {batch_id!r} does not"
            )
        self._recover()
        if self.has_applied(batch_id):
            return False
        self._take(batch, batch_id)
        self._record(batch_id)
        return True

    def has_applied(self, batch_id: str | int | date) -> bool:
        """Return whether the batch has been fully committed to the table."""
        return files.exists(self.spark, self.folder(f"applied/{batch_id}"))

    def folder(self, name: str) -> str:
        """Return the path of `name` under the table root."""
        return files.join(self.root, name)

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table's current contents."""

    def compact(self) -> None:
        """Compact appended batches to keep reads fast, without changing query results."""

    @abstractmethod
    def _take(self, batch: DataFrame, batch_id: str) -> None:
        """Write a batch. Must be idempotent so that an interrupted write can be retried."""

    def _recover(self) -> None:
        """Complete any work left unfinished by an interrupted run."""

    def _record(self, batch_id: str) -> None:
        files.touch(self.spark, self.folder(f"applied/{batch_id}"))


@dataclass(frozen=True)
class BatchLog:
    """An append log partitioned by reading date and batch. A replayed batch overwrites its partitions."""

    spark: SparkSession
    path: str
    schema: str

    write_options: ClassVar[dict[str, str]] = {}

    def append(self, rows: DataFrame, batch_id: str) -> None:
        """Append `rows`, which must have the log's columns and a `reading_date`."""
        output_df = self._lay_out(rows.withColumn(BATCH, lit(batch_id)))
        replace_partitions(
            output_df, self.path, READING_DATE, BATCH, **self.write_options
        )

    def restart(self, rows: DataFrame) -> None:
        """Overwrite the entire log with `rows`."""
        output_df = self._lay_out(rows.withColumn(BATCH, lit(COMPACTED_SUFFIX)))
        replace_table(output_df, self.path, READING_DATE, BATCH, **self.write_options)

    def read(self, dates: Dates | None = None) -> DataFrame:
        """Read the rows for `dates` (default: all), including the `reading_date` and `batch` columns."""
        df = read_date_partitions(self.spark, self.path, self._stored_schema, dates)
        for day in self.staged_dates():
            if dates is None or day in dates:
                df = df.filter(~build_date_filter([day])).unionByName(
                    self._read_staged(day)
                )
        return df

    def segments(self, marker_file: str | None = None) -> list[Segment]:
        """List the stored segments, optionally only those that contain `marker_file`."""
        patterns = [f"{READING_DATE}=*", f"{BATCH}=*", *filter(None, [marker_file])]
        matches = files.glob_nested(self.spark, self.path, *patterns)
        return [
            (parse_partition_date(date_dir), batch_dir.partition("=")[2])
            for date_dir, batch_dir, *_ in matches
        ]

    def folder(self, segment: Segment) -> str:
        """Return the segment's partition path."""
        return files.join(
            get_partition_path(self.path, segment[0]), f"{BATCH}={segment[1]}"
        )

    def read_segments(self, segments: Iterable[Segment]) -> DataFrame:
        """Read only the given segments."""
        return read_partitions(
            self.spark, self.path, self._stored_schema, [*map(self.folder, segments)]
        )

    def compact(
        self,
        combine: Callable[[DataFrame], DataFrame],
        is_applied: Callable[[str], bool],
    ) -> None:
        """Merge each date's segments into a single segment using `combine`.

        The output is staged first. After an interruption, reads use the staged copy until
        `finish_compaction` publishes it. A date that contains an uncommitted batch is skipped until
        that batch has been applied.
        """
        self.finish_compaction()
        for day, batch_ids in group_batches_by_date(self.segments()).items():
            if len(batch_ids) > 1 and all(
                batch_id == COMPACTED_SUFFIX or is_applied(batch_id)
                for batch_id in batch_ids
            ):
                replace_table(
                    combine(self.read([day]).drop(BATCH)).drop(READING_DATE),
                    self._staged,
                )
                files.write_state(
                    self.spark,
                    self._compaction,
                    {"folder": get_partition_path("", day)},
                )
                self.finish_compaction()

    def finish_compaction(self) -> None:
        """Publish the staged compaction output, if any, by overwriting its date partition."""
        for day in self.staged_dates():
            staged_df = self._lay_out(self._read_staged(day)).drop(READING_DATE)
            replace_table(
                staged_df,
                get_partition_path(self.path, day),
                BATCH,
                **self.write_options,
            )
            files.write_state(self.spark, self._compaction, {})

    def staged_dates(self) -> list[date | None]:
        """List the dates (at most one) whose compaction output is staged but not yet published."""
        pending = files.read_state(self.spark, self._compaction)
        return [parse_partition_date(pending["folder"])] if pending else []

    def _read_staged(self, day: date | None) -> DataFrame:
        staged_df = self.spark.read.schema(self.schema).parquet(self._staged)
        return staged_df.withColumns(
            {READING_DATE: lit(day).cast("date"), BATCH: lit(COMPACTED_SUFFIX)}
        )

    def _lay_out(self, rows: DataFrame) -> DataFrame:
        return rows

    @property
    def _stored_schema(self) -> str:
        return f"{self.schema}, {READING_DATE} date, {BATCH} string"

    @property
    def _staged(self) -> str:
        return f"{self.path}-staged"

    @property
    def _compaction(self) -> str:
        return f"{self.path}-compaction.json"


def group_batches_by_date(segments: Iterable[Segment]) -> dict[date | None, list[str]]:
    """Map each date to the IDs of the batches that have a segment for it."""
    batches_by_date = defaultdict(list)
    for day, batch_id in segments:
        batches_by_date[day].append(batch_id)
    return batches_by_date


class MergeOnReadTable(BatchTable):
    """A table that writes each batch once, as a delta, and merges the deltas at read time.

    Applying a batch never reads existing rows, even for late-arriving data. `compact` merges each
    date's deltas into one, after which that date is read without a shuffle.
    """

    schema: ClassVar[str]

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._deltas = BatchLog(spark, self.folder("rows"), self.schema)

    @abstractmethod
    def delta(self, batch: DataFrame, batch_id: str) -> DataFrame:
        """Compute the table's rows, including `reading_date`, from this batch alone."""

    @abstractmethod
    def combine(self, rows: DataFrame) -> DataFrame:
        """Merge the rows of multiple deltas. The result must not depend on batch order."""

    def stored(self) -> DataFrame:
        """Return the stored rows with all deltas merged."""
        batches_by_date = group_batches_by_date(self._deltas.segments())
        batches_by_date |= {
            day: [COMPACTED_SUFFIX] for day in self._deltas.staged_dates()
        }
        single_delta_dates = {
            day for day in batches_by_date if len(batches_by_date[day]) == 1
        }
        single_delta_df, multi_delta_df = (
            self._deltas.read(dates).drop(BATCH)
            for dates in (
                single_delta_dates,
                batches_by_date.keys() - single_delta_dates,
            )
        )
        return (
            single_delta_df
            if single_delta_dates == batches_by_date.keys()
            else single_delta_df.unionByName(self._merge(multi_delta_df))
        )

    def compact(self) -> None:
        self._deltas.compact(self.combine, self.has_applied)

    def _merge(self, multi_delta_df: DataFrame) -> DataFrame:
        """Merge the rows of dates that have multiple deltas."""
        return self.combine(multi_delta_df)

    def _take(self, batch: DataFrame, batch_id: str) -> None:
        self._deltas.append(self.delta(batch, batch_id), batch_id)

    def _recover(self) -> None:
        self._deltas.finish_compaction()


@dataclass(frozen=True)
class Revision:
    """Replacement `rows` for the given `dates`, or for the whole table if it is not date-partitioned."""

    rows: DataFrame
    dates: Dates = (None,)


class CopyOnWriteTable(BatchTable):
    """A table in which each batch updates stored rows by rewriting the affected date partitions once.

    Each date has two slots. A revision is written to the inactive slots and committed atomically by
    a small manifest that marks them active. A run interrupted before that leaves the table unchanged.
    """

    schema: ClassVar[str]

    # False for tables with one row per machine, which are not partitioned by date.
    is_dated: ClassVar[bool] = True

    @abstractmethod
    def revise(self, batch: DataFrame, batch_id: str) -> Revision:
        """Compute the table's updated rows from the batch and `stored`."""

    def dates(self) -> list[date | None]:
        """List the dates that have rows."""
        return list(self._manifest()[2])

    def stored(self, dates: Dates | None = None) -> DataFrame:
        """Read the stored rows for `dates` (default: all)."""
        *_, active_slots = self._manifest()
        paths = [
            self._slot(day, active_slots[day])
            for day in active_slots
            if dates is None or day in dates
        ]
        schema = f"{self.schema}, {READING_DATE} date, slot int"
        df = read_partitions(self.spark, self.folder("rows"), schema, paths).drop(
            "slot"
        )
        return df if self.is_dated else df.drop(READING_DATE)

    def _take(self, batch: DataFrame, batch_id: str) -> None:
        revision, (version, _, active_slots) = (
            self.revise(batch, batch_id),
            self._manifest(),
        )
        target_slots = {day: int(active_slots.get(day) == 0) for day in revision.dates}

        def list_target_files() -> dict[date | None, set[str]]:
            return {
                day: set(
                    files.glob_names(
                        self.spark, self._slot(day, target_slots[day]), "part-*"
                    )
                )
                for day in target_slots
            }

        df = revision.rows
        if not self.is_dated:
            df = df.withColumn(READING_DATE, lit(None).cast("date"))
        slot_col = when(
            build_date_filter(target_slots),
            build_date_filter([day for day in target_slots if target_slots[day]]).cast(
                "int"
            ),
        )
        slot_col = slot_col.otherwise(
            raise_error("A revision has rows outside its dates")
        )
        files_before = list_target_files()
        replace_partitions(
            df.withColumn("slot", slot_col), self.folder("rows"), READING_DATE, "slot"
        )

        new_slots = {
            day: active_slots[day] for day in active_slots if day not in target_slots
        }
        new_slots |= {
            day: target_slots[day]
            for day, names in list_target_files().items()
            if names - files_before[day]
        }
        slot_entries = [
            (day and day.isoformat(), slot) for day, slot in new_slots.items()
        ]
        manifest = {"version": version + 1, "batch": batch_id, "slots": slot_entries}
        files.write_state(self.spark, self._manifest_file(version + 1), manifest)

    def _recover(self) -> None:
        _, batch_id, _ = self._manifest()
        if batch_id and not self.has_applied(batch_id):
            self._record(batch_id)

    def _manifest(self) -> tuple[int, str | None, dict[date | None, int]]:
        """Return the latest version, the ID of the batch that wrote it, and each date's active slot."""
        manifests = filter(
            None, (files.read_state(self.spark, self._manifest_file(n)) for n in (0, 1))
        )
        if not (
            latest := max(
                manifests, key=lambda manifest: manifest["version"], default=None
            )
        ):
            return 0, None, {}
        active_slots = {
            day and date.fromisoformat(day): slot for day, slot in latest["slots"]
        }
        return latest["version"], latest["batch"], active_slots

    def _manifest_file(self, version: int) -> str:
        """Return the manifest path for `version`.

        Versions alternate between two files, so a partial write cannot corrupt the previous version.
        """
        return self.folder(f"manifest-{version % 2}.json")

    def _slot(self, day: date | None, slot: int) -> str:
        return files.join(get_partition_path(self.folder("rows"), day), f"slot={slot}")
