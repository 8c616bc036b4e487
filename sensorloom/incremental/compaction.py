"""Compact the small files that frequent loads create in a log into files of roughly a target size.

A merge writes a new segment, then a commit record listing the segments it replaces. Readers ignore the
new segment until that record exists, and ignore the old ones afterwards. They therefore always see each
row exactly once, and a run interrupted at any point can safely be retried.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from sensorloom.incremental.tables import BatchLog, Segment, group_batches_by_date
from sensorloom.schemas import BATCH, READING_DATE, READING_TIMESTAMP
from sensorloom.session import run_in_parallel
from sensorloom.sources import files
from sensorloom.sources.dated import parse_partition_date, get_partition_path
from sensorloom.sources.tables import replace_table

TARGET_FILE_BYTES = 128 * 2**20

_MAX_CONCURRENT_DATES = 16
# Small files shrink when merged, by a ratio that is not known until after the first pass.
_MAX_PASSES = 4


class MergeHistory(NamedTuple):
    """The number of merges in a date partition and the IDs of all batches they `replaced`."""

    count: int = 0
    replaced: Iterable[str] = ()

    @property
    def made(self) -> list[str]:
        """The batch IDs written by the merges. These cannot collide with regular batch IDs."""
        return [f"-merged-{version}" for version in range(1, self.count + 1)]


@dataclass(frozen=True)
class Compactor:
    """Compacts the segments of a `log` of readings and stores its commit records in `folder`."""

    log: BatchLog
    folder: str

    def merges(self) -> dict[date | None, MergeHistory]:
        """Return the committed merge history of each date that has one."""
        entries = files.glob_nested(
            self.log.spark, self.folder, f"{READING_DATE}=*", "[0-9]*"
        )
        history_by_date = {}
        for partition_name, version in sorted(
            entries, key=lambda entry: -int(entry[1])
        ):
            day = parse_partition_date(partition_name)
            if day not in history_by_date and (
                record := files.read_state(self.log.spark, self._record(day, version))
            ):
                history_by_date[day] = MergeHistory(**record)
        return history_by_date

    def file_sizes(self, segments: Iterable[Segment]) -> dict[Segment, list[int]]:
        """Return the sizes of each segment's data files, in bytes."""
        return {
            segment: files.list_data_file_sizes(
                self.log.spark, self.log.folder(segment)
            )
            for segment in segments
        }

    def compact(self, active_segments: Iterable[Segment], target_bytes: int) -> None:
        """Merge `active_segments` within each date partition until the partition is compact.

        A partition is compact if no file exceeds twice the target size and it has at most one file more
        than its data would need at half the target size. Segments with well-sized files are not rewritten.
        """
        if target_bytes < 1:
            raise ValueError("The target file size must be positive")
        batches_by_date = group_batches_by_date(active_segments)
        history_by_date = self.merges()

        def compact_date(day: date | None) -> None:
            sizes = self.file_sizes(
                (day, batch_id) for batch_id in batches_by_date[day]
            )
            history = history_by_date.get(day, MergeHistory())
            for _ in range(_MAX_PASSES):
                if to_compact := _select_segments_to_compact(sizes, target_bytes):
                    history = self._merge(
                        day,
                        {segment: sizes.pop(segment) for segment in to_compact},
                        history,
                        target_bytes,
                    )
                    sizes |= self.file_sizes([(day, history.made[-1])])
            if _select_segments_to_compact(sizes, target_bytes):
                raise ValueError(
                    f"The readings of {day} do not fit files of about {target_bytes} bytes"
                )

        run_in_parallel(compact_date, batches_by_date, _MAX_CONCURRENT_DATES)

    def _merge(
        self,
        day: date | None,
        sizes: Mapping[Segment, list[int]],
        previous_history: MergeHistory,
        target_bytes: int,
    ) -> MergeHistory:
        """Merge segments without a shuffle: each task reads a subset of the files and writes one."""
        df = self.log.read_segments(sizes).drop(READING_DATE, BATCH)
        target_file_count = sum(map(sum, sizes.values())) / target_bytes
        max_rows_per_file = math.ceil(1.5 * df.count() / target_file_count)
        history = MergeHistory(
            previous_history.count + 1,
            [*previous_history.replaced, *(batch_id for _, batch_id in sizes)],
        )
        clustered_df = df.coalesce(math.ceil(target_file_count)).sortWithinPartitions(
            "machine_id", READING_TIMESTAMP
        )
        replace_table(
            clustered_df,
            self.log.folder((day, history.made[-1])),
            maxRecordsPerFile=str(max_rows_per_file),
        )
        files.write_state(
            self.log.spark, self._record(day, history.count), history._asdict()
        )
        return history

    def _record(self, day: date | None, version: int | str) -> str:
        return files.join(get_partition_path(self.folder, day), str(version))


def _select_segments_to_compact(
    sizes: Mapping[Segment, list[int]], target_bytes: int
) -> list[Segment]:
    """Return the segments of one date partition that need to be rewritten."""
    excess_files = {
        segment: len(file_sizes) - 2 * sum(file_sizes) / target_bytes
        for segment, file_sizes in sizes.items()
    }
    has_too_many_files = sum(excess_files.values()) > 1
    return [
        segment
        for segment, file_sizes in sizes.items()
        if max(file_sizes, default=0) > 2 * target_bytes
        or (has_too_many_files and excess_files[segment] > 0)
    ]
