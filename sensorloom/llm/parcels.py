"""Shuffle numeric columns as compressed messages.

One Spark row per token would be several times larger than the text itself. A message is a single row
that carries many records to the destination group given by `place`. Its `topic` identifies the record
type, and `note` is a number that is readable without decompression, such as a total or a sender ID.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, when

from sensorloom.session import get_shuffle_partitions

MESSAGE_SCHEMA = "place int, note long, payload binary, topic string"

# Splitting a batch across more destinations than this would leave only a few rows per message.
MAX_FAN_OUT = 1024

_ROWS_PER_REPACK = 2_000_000
_MESSAGE_ARROW_SCHEMA = pa.schema(
    {
        "place": pa.int32(),
        "note": pa.int64(),
        "payload": pa.binary(),
        "topic": pa.string(),
    }
)


class Message(NamedTuple):
    place: int
    note: int
    payload: bytes
    topic: str

    def columns(self) -> list[np.ndarray]:
        """Decode the payload into the columns passed to `pack_message`."""
        kinds, _, compressed = self.payload.partition(b":")
        planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
            len(kinds), 8, -1
        )
        return [
            plane.T.copy().view(kind + "8").ravel()
            for kind, plane in zip(kinds.decode(), planes)
        ]


class Inbox:
    """The messages received by one destination, grouped by topic."""

    def __init__(self, place: int, *tables: pa.Table) -> None:
        self.place = place
        self.parcels: dict[str, list[Message]] = defaultdict(list)
        for table in tables:
            for row in table.to_pylist():
                self.parcels[row["topic"]].append(Message(**row))

    def columns(self, topic: str, count: int) -> list[np.ndarray]:
        """Concatenate the columns of all messages on a topic, or return `count` empty arrays if there are none."""
        unpacked = [message.columns() for message in self.parcels[topic]]
        return [np.concatenate(parts) for parts in zip(*unpacked)] or [
            np.zeros(0, np.int64)
        ] * count


class ShuffleRoute(NamedTuple):
    """A shuffle plan for `n_places` destinations. If there are many, rows go via groups of `width` adjacent ones.

    This costs a second shuffle but keeps messages large, since each stage has a much smaller fan-out.
    """

    n_places: int
    width: int

    @classmethod
    def to(cls, n_destinations: int) -> ShuffleRoute:
        """Return a direct route for few destinations, otherwise a two-stage route with equal fan-out."""
        return cls(
            n_destinations,
            1 if n_destinations <= MAX_FAN_OUT else math.isqrt(n_destinations) + 1,
        )

    def send(
        self, destinations: np.ndarray, topic: str, columns: Sequence[np.ndarray]
    ) -> Iterator[Message]:
        """Pack the rows of `columns` into messages for the first shuffle stage."""
        if self.width == 1:
            return scatter(destinations, topic, columns)
        return scatter(
            destinations // self.width, topic, [destinations % self.width, *columns]
        )

    def arrive(self, messages: DataFrame) -> DataFrame:
        """Shuffle messages from `send` to their final destinations. All must have the same topic."""
        if self.width > 1:
            n_salts = -(-self._tasks(messages) * self.width // self.n_places)
            salted = messages.repartition(
                self._tasks(messages), "place", crc32("payload") % n_salts
            )
            messages = salted.sortWithinPartitions("place").mapInArrow(
                self._repack, MESSAGE_SCHEMA
            )
        return self.spread(messages)

    def spread(self, messages: DataFrame) -> DataFrame:
        """Distribute destinations evenly across partitions. A task with several processes them sequentially."""
        return messages.repartitionById(self._tasks(messages), "place")

    def _tasks(self, messages: DataFrame) -> int:
        return min(
            self.n_places,
            max(get_shuffle_partitions(messages.sparkSession), MAX_FAN_OUT),
        )

    def _repack(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group_id, messages in group_by_destination(batches):
            for first in messages:
                buffered = [first.columns()]
                n_rows = len(buffered[0][0])
                while n_rows < _ROWS_PER_REPACK and (message := next(messages, None)):
                    buffered.append(message.columns())
                    n_rows += len(buffered[-1][0])
                offsets, *columns = map(np.concatenate, zip(*buffered))
                yield from messages_to_table(
                    scatter(group_id * self.width + offsets, first.topic, columns)
                ).to_batches()


def group_by_destination(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[Message]]]:
    """Lazily group a partition's messages by destination. The input must be sorted by `place`."""
    return groupby(
        (Message(**row) for batch in batches for row in batch.to_pylist()),
        attrgetter("place"),
    )


def pack_message(
    place: int, topic: str, columns: Sequence[np.ndarray] = (), note: int = 0
) -> Message:
    """Pack equal-length columns into a message, split into byte planes so that small values compress well."""
    kinds = "".join(column.dtype.kind for column in columns)
    widened = (
        np.ascontiguousarray(column, kind + "8") for kind, column in zip(kinds, columns)
    )
    planes = b"".join(
        column.view(np.uint8).reshape(-1, 8).T.copy() for column in widened
    )
    return Message(
        int(place),
        int(note),
        kinds.encode() + b":" + zstandard.compress(planes, 1),
        topic,
    )


def scatter(
    destinations: np.ndarray, topic: str, columns: Sequence[np.ndarray], note: int = 0
) -> Iterator[Message]:
    """Partition the rows of `columns` into one message per destination, preserving row order."""
    order = destinations.astype(
        np.min_scalar_type(destinations.max(initial=0))
    ).argsort(kind="stable")
    boundaries = np.flatnonzero(np.diff(destinations[order], prepend=-1, append=-1))
    for start, end in zip(boundaries, boundaries[1:]):
        rows = order[start:end]
        yield pack_message(
            destinations[rows[0]], topic, [column[rows] for column in columns], note
        )


def messages_to_columns(messages: Iterable[Message]) -> dict[str, list]:
    """Convert messages to a dict of columns matching `MESSAGE_SCHEMA`."""
    messages = list(messages)
    return {
        name: [getattr(message, name) for message in messages]
        for name in Message._fields
    }


def messages_to_table(messages: Iterable[Message]) -> pa.Table:
    """Convert messages to an Arrow table."""
    return pa.table(messages_to_columns(messages), _MESSAGE_ARROW_SCHEMA)


def shuffle_and_apply(
    step: Callable[[Inbox], Iterable[Message]], *message_dfs: DataFrame
) -> DataFrame:
    """Group messages by destination, apply `step` to each group, and return the messages it emits."""

    def apply_step(key: tuple, table: pa.Table) -> pa.Table:
        return messages_to_table(step(Inbox(key[0].as_py(), table)))

    return (
        reduce(DataFrame.unionByName, message_dfs)
        .groupBy("place")
        .applyInArrow(apply_step, MESSAGE_SCHEMA)
    )


def deliver_together(
    step: Callable[[Inbox], Iterable[Message]], first: DataFrame, second: DataFrame
) -> DataFrame:
    """Like `shuffle_and_apply`, but cogroup the inputs so that another step can reuse either one's shuffle."""

    def apply_step(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        return messages_to_table(step(Inbox(key[0].as_py(), left, right)))

    return (
        first.groupBy("place")
        .cogroup(second.groupBy("place"))
        .applyInArrow(apply_step, MESSAGE_SCHEMA)
    )


def filter_by_topics(messages: DataFrame, *topics: str) -> DataFrame:
    """Return the messages on any of the given topics."""
    return messages.filter(col("topic").isin(*topics))


def sum_notes_by_topic(messages: DataFrame, *topics: str) -> list[int]:
    """Return the sum of `note` for each topic."""
    sums = [F.sum(when(col("topic") == topic, col("note"))) for topic in topics]
    return [
        total or 0 for total in filter_by_topics(messages, *topics).agg(*sums).first()
    ]
