"""UTC timestamp arithmetic that is independent of the session time zone.

`date_trunc`, `unix_timestamp` and `timestampdiff` convert a `timestamp_ntz` through the session time
zone, which shifts timestamps that fall in a daylight saving gap. This module uses intervals instead.

A *slot* is a fixed-length time bucket, indexed from midnight on 0001-01-01.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    expr,
    lit,
    raise_error,
    replace,
    rpad,
    substring_index,
    unix_micros,
    when,
)

from sensorloom.functions.columns import ColumnOrName, as_column

# Slot lengths, in minutes.
MINUTE, QUARTER_HOUR, HOUR, DAY = 1, 15, 60, 1440

UTC_OFFSET_SUFFIX_PATTERN = r":\d\d(\.\d+)?[+-]\d\d(:?\d\d)?$"


def _origin() -> Column:
    return expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")


def minutes(count: Column | int) -> Column:
    """Return an interval of `count` minutes."""
    return expr("INTERVAL 1 MINUTE") * count


def hours(count: Column | int) -> Column:
    """Return an interval of `count` hours."""
    return expr("INTERVAL 1 HOUR") * count


def interval_to_seconds(interval: ColumnOrName) -> Column:
    """Convert an interval to fractional seconds."""
    return as_column(interval).cast("decimal(18,6)").cast("double")


def interval_to_hours(interval: ColumnOrName) -> Column:
    """Convert an interval to fractional hours."""
    return interval_to_seconds(interval) / 3600


def second_index(timestamp: ColumnOrName) -> Column:
    """Return the number of whole seconds from midnight on 0001-01-01 to `timestamp`."""
    return (as_column(timestamp) - _origin()).cast("long")


def slot_index(timestamp: ColumnOrName, slot_minutes: int) -> Column:
    """Return the index of the slot that contains `timestamp`."""
    return call_function("div", second_index(timestamp), lit(slot_minutes * 60))


def slot_start(index: ColumnOrName, slot_minutes: int) -> Column:
    """Return the start timestamp of the slot at `index`."""
    return _origin() + minutes(slot_minutes) * as_column(index)


def floor_time(timestamp: ColumnOrName, slot_minutes: int) -> Column:
    """Truncate `timestamp` to the start of its slot."""
    return slot_start(slot_index(timestamp, slot_minutes), slot_minutes)


def calendar_date(timestamp: ColumnOrName) -> Column:
    """Return the calendar date of `timestamp`."""
    return as_column(timestamp).cast("date")


def to_utc(timestamp: ColumnOrName) -> Column:
    """Convert a time-zone-aware `timestamp` to a `timestamp_ntz` in UTC."""
    since_epoch = expr("INTERVAL 1 MICROSECOND") * unix_micros(timestamp)
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch


def try_parse_utc(text: ColumnOrName) -> Column:
    """Parse an ISO string as a UTC timestamp, or null if malformed. Assume UTC if it has no zone."""
    text = as_column(text)
    return (
        # Stripping the Z avoids a time zone lookup, which is half the cost of the cast.
        when(
            text.endswith("Z"), substring_index(text, "Z", 1).try_cast("timestamp_ntz")
        )
        .when(
            text.rlike(UTC_OFFSET_SUFFIX_PATTERN),
            to_utc(text.try_cast("timestamp_ltz")),
        )
        .otherwise(text.try_cast("timestamp_ntz"))
    )


def parse_utc(text: ColumnOrName) -> Column:
    """Parse an ISO string as a UTC timestamp. Nulls are preserved; malformed input fails the job."""
    text = as_column(text)
    # The `_origin()` fallback is unreachable. It lets Catalyst infer that the result is null only for
    # null input, so a null check on the timestamp skips parsing and can be pushed down to the scan.
    parsed = coalesce(try_parse_utc(text), _raise_malformed("time", text), _origin())
    return when(text.isNotNull(), parsed).otherwise(None)


def parse_date(text: ColumnOrName) -> Column:
    """Parse a `yyyy-MM-dd` string as a date. Nulls are preserved; malformed input fails the job."""
    text = as_column(text)
    return when(
        text.isNotNull(), coalesce(try_parse_date(text), _raise_malformed("date", text))
    )


def try_parse_date(text: ColumnOrName) -> Column:
    """Parse a `yyyy-MM-dd` string as a date, returning null for any other input."""
    text = as_column(text)
    return when(text.rlike(r"\A\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def format_utc(timestamp: ColumnOrName) -> Column:
    """Format a UTC timestamp as an ISO string ending in Z, with six fractional digits unless all are zero."""
    text = replace(as_column(timestamp).cast("string"), lit(" "), lit("T"))
    return concat(
        when(text.contains("."), rpad(text, 26, "0")).otherwise(text), lit("Z")
    )


def _raise_malformed(type_name: str, text: Column) -> Column:
    return raise_error(concat(lit(f"Malformed {type_name}: "), text))
