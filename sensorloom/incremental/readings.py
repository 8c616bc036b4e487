"""Readings deduplicated by machine and timestamp, with corrections replacing earlier versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import broadcast, col, desc, xxhash64

from sensorloom import schemas
from sensorloom.functions.columns import ascending
from sensorloom.incremental.tables import BatchLog, MergeOnReadTable
from sensorloom.operators.joins import fits_broadcast
from sensorloom.operators.ranking import top_n_per_group
from sensorloom.operators.staging import filter_timed_readings
from sensorloom.session import repartition_by_row_count
from sensorloom.sources.dated import READING_DATE, with_reading_date
from sensorloom.sources.scratch import checkpoint

_KEY_COLUMNS = ("machine_id", "reading_timestamp")


class CorrectedReadings(MergeOnReadTable):
    """Keeps the entire most recently ingested row for each reading, regardless of batch order.

    Readings with a null machine ID or timestamp are written to `quarantine`.
    """

    schema = schemas.STAGED_SCHEMA

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.quarantine = BatchLog(
            spark, self.folder("quarantine"), schemas.STAGED_SCHEMA
        )

    def delta(self, batch_df: DataFrame, batch_id: str) -> DataFrame:
        dated_df = with_reading_date(batch_df)
        has_null_key = col("machine_id").isNull() | col("reading_timestamp").isNull()
        self.quarantine.append(dated_df.filter(has_null_key), batch_id)
        return self.combine(filter_timed_readings(dated_df))

    def combine(self, df: DataFrame) -> DataFrame:
        value_columns = [
            name for name in schemas.READING_COLUMNS if name not in _KEY_COLUMNS
        ]
        dedup_window = Window.partitionBy(*_KEY_COLUMNS).orderBy(
            desc("_ingested_at"), *ascending(value_columns)
        )
        return top_n_per_group(df, dedup_window)

    def read(self) -> DataFrame:
        """Return the latest version of each reading."""
        return self.stored().drop(READING_DATE)

    def _merge(self, deltas_df: DataFrame) -> DataFrame:
        """Deduplicate across deltas, shuffling only duplicates unless their keys are too many to broadcast.

        Duplicates are detected by a hash of the key. Hash collisions are resolved by `combine`.
        """
        hashed_df = deltas_df.withColumn("_key", xxhash64(*_KEY_COLUMNS))
        key_counts_df = (
            repartition_by_row_count(
                hashed_df.select("_key"), deltas_df.count(), "_key"
            )
            .groupBy("_key")
            .count()
        )
        duplicate_keys_df = checkpoint(
            key_counts_df.filter(col("count") > 1).select("_key")
        )
        if not duplicate_keys_df.agg(fits_broadcast(duplicate_keys_df)).first()[0]:
            return self.combine(deltas_df)
        unique_df, duplicates_df = (
            hashed_df.join(broadcast(duplicate_keys_df), "_key", join_type).drop("_key")
            for join_type in ("anti", "semi")
        )
        return unique_df.unionByName(self.combine(duplicates_df))
