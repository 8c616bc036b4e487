"""Upsert landed registry files into the machine registry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, struct, when

from sensorloom.functions.clock import try_parse_date
from sensorloom.operators.staging import MACHINE_DATE_COLUMNS, filter_not_null
from sensorloom.sources.register_files import load_register_files
from sensorloom.sources.tables import replace_table, get_table_path

# The record that sorts highest by these columns is kept, with nulls lowest. Existing registry rows
# lack the first three, so any change record takes precedence over them.
_PRECEDENCE_COLUMNS = (
    "landed_at",
    "file_name",
    "element_no",
    "last_maintenance",
    "install_date",
    "site",
    "model",
)


def merge_registry(registry_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Return one record per machine, with a `change` column of inserted, updated or kept.

    The latest change replaces the whole record. Malformed dates become null; nothing is deleted.
    """
    records_df = filter_not_null(
        registry_df.unionByName(changes_df, allowMissingColumns=True), "machine_id"
    )
    is_change = col("element_no").isNotNull()
    change_type = (
        when(bool_and(is_change), "inserted")
        .when(bool_or(is_change), "updated")
        .otherwise("kept")
    )
    latest_record = col("winner")
    return (
        records_df.groupBy("machine_id")
        .agg(
            F.max(struct(*_PRECEDENCE_COLUMNS)).alias("winner"),
            change_type.alias("change"),
        )
        .select(
            "machine_id",
            "winner.site",
            "winner.model",
            *[
                try_parse_date(latest_record[name]).alias(name)
                for name in MACHINE_DATE_COLUMNS
            ],
            "change",
        )
    )


def upsert_registry(
    registry_df: DataFrame, landed_df: DataFrame, warehouse: str
) -> DataFrame:
    """Load landed files into `register_changes` and write the merged `machine_register` table."""
    load_result = load_register_files(
        landed_df, get_table_path(warehouse, "register_changes")
    )
    merged_df = merge_registry(registry_df, load_result.accepted)
    return replace_table(merged_df, get_table_path(warehouse, "machine_register"))
