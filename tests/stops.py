"""Fault-injection stubs that replace library functions to simulate a crash mid-job."""

from __future__ import annotations

from itertools import count

from sensorloom import schemas
from sensorloom.sources import files
from sensorloom.sources.dated import get_partition_path
from sensorloom.sources.tables import replace_table


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


def stop(*_):
    raise SimulatedCrash


def stop_halfway_through_writing(spark, path, _):
    files.touch(spark, path)
    raise SimulatedCrash


def stop_while_publishing(rows, target, *partition_by, **options):
    replace_table(
        rows.limit(0) if partition_by else rows, target, *partition_by, **options
    )
    if partition_by:
        raise SimulatedCrash


def crash_on_nth_call(func, n):
    call_counter = count(1)
    return lambda *args: stop() if next(call_counter) == n else func(*args)


def crash_after_clearing_partitions(rows, path, dates):
    for partition_date in dates:
        replace_table(
            rows.drop(schemas.READING_DATE).limit(0),
            get_partition_path(path, partition_date),
        )
    raise SimulatedCrash
