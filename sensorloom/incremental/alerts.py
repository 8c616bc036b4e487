"""Incremental alert feed that matches a full rebuild even when late readings shift baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorloom.config import AnomalyRules
from sensorloom.incremental.history import ReadingHistory
from sensorloom.incremental.tables import CopyOnWriteTable, Revision
from sensorloom.schemas import READING_DATE


class AlertFeed(CopyOnWriteTable):
    """Inserts, updates and deletes alerts by rerunning detection on only the hours a batch affects."""

    schema = (
        "machine_id string, reading_timestamp timestamp_ntz, temperature_c double, "
        "vibration_mm_s double, status string, is_temp_anomaly boolean, "
        "is_vibration_anomaly boolean, is_error_state boolean, anomaly_severity int"
    )

    def __init__(
        self, spark: SparkSession, root: str, rules: AnomalyRules = AnomalyRules()
    ):
        super().__init__(spark, root)
        self._history = ReadingHistory(spark, root, rules)
        self.readings = self._history.readings

    def revise(self, batch_df: DataFrame, batch_id: str) -> Revision:
        affected_range, detected_df = self._history.append(batch_df, batch_id)
        unaffected_df = affected_range.outside(self.stored(affected_range.dates))
        return Revision(
            unaffected_df.union(detected_df.select(unaffected_df.columns)),
            affected_range.dates,
        )

    def read(self) -> DataFrame:
        """Return one row per flagged reading across all batches applied so far."""
        return self.stored().drop(READING_DATE)

    def compact(self) -> None:
        self._history.compact(self)
