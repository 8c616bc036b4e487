"""Apply stored raw readings to a table, one batch per load date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from sensorloom.functions.clock import calendar_date
from sensorloom.incremental.tables import BatchTable
from sensorloom.sources.scratch import spool

LOAD_DATE = "load_date"

# Spark cannot prune Parquet row groups on a `timestamp_ntz`, so filtering to one day scans the whole
# table. With more pending days than this, it is cheaper to partition them by date once.
_REPARTITION_THRESHOLD_DAYS = 7


def apply_load_date(table: BatchTable, raw_df: DataFrame, load_date: date) -> bool:
    """Apply the readings loaded on one UTC date, unless that date has already been applied.

    If `raw_df` is partitioned by a `load_date` column, only that date's partition is read.
    """
    dated_df = _with_load_date(raw_df)
    return table.apply(
        table.prepare(dated_df.filter(dated_df[LOAD_DATE] == load_date)), load_date
    )


def apply_pending_load_dates(
    table: BatchTable, raw_df: DataFrame, through: date | None = None
) -> list[date]:
    """Apply all pending load dates, oldest first, and return those dates.

    Each date is applied only once, so while loads are still arriving, set `through` to the last
    complete date.
    """
    dated_df = _with_load_date(raw_df)
    load_dates = sorted(
        row[0] for row in dated_df.select(LOAD_DATE).distinct().collect()
    )
    pending_dates = [
        day
        for day in load_dates
        if day <= (through or date.max) and not table.has_applied(day)
    ]
    if (
        len(pending_dates) > _REPARTITION_THRESHOLD_DAYS
        and LOAD_DATE not in raw_df.columns
    ):
        dated_df = spool(
            dated_df.filter(dated_df[LOAD_DATE].isin(pending_dates)), LOAD_DATE
        )
    for day in pending_dates:
        apply_load_date(table, dated_df, day)
    return pending_dates


def _with_load_date(raw_df: DataFrame) -> DataFrame:
    return (
        raw_df
        if LOAD_DATE in raw_df.columns
        else raw_df.withColumn(LOAD_DATE, calendar_date("_ingested_at"))
    )
