"""Incrementally maintained hourly rollup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorloom.functions.clock import calendar_date
from sensorloom.functions.columns import alias_columns
from sensorloom.incremental.tables import MergeOnReadTable
from sensorloom.operators.hourly import (
    HOUR_KEY,
    TOTALS_SCHEMA,
    combine_totals,
    hourly_totals,
    metrics_from_totals,
)
from sensorloom.schemas import READING_DATE


class HourlyRollup(MergeOnReadTable):
    """Stores sums and counts, so that arbitrarily late readings update their hour's metrics exactly."""

    schema = (
        "machine_id string, site string, model string, hour_timestamp timestamp_ntz, "
        f"{TOTALS_SCHEMA}, last_batch date"
    )

    def delta(self, batch_df: DataFrame, batch_id: str) -> DataFrame:
        totals_df = hourly_totals(
            batch_df, last_batch=calendar_date(F.max("_ingested_at"))
        )
        return totals_df.withColumn(READING_DATE, calendar_date("hour_timestamp"))

    def combine(self, df: DataFrame) -> DataFrame:
        return combine_totals(
            df, [*HOUR_KEY, READING_DATE], last_batch=F.max("last_batch")
        )

    def read(self) -> DataFrame:
        """Return the hourly metrics with `last_batch`, the latest load date that updated each row."""
        return self.stored().select(
            *HOUR_KEY, *alias_columns(metrics_from_totals()), "last_batch"
        )
