"""Joins to the lookup tables.

These joins have no broadcast hint because the machine and site tables grow with the fleet. Spark
broadcasts a lookup table while its size on disk is under `spark.sql.autoBroadcastJoinThreshold`.
Above that it uses a shuffle join, and adaptive query execution splits any skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from sensorloom.operators.joins import join_summary
from sensorloom.operators.staging import MACHINE_DATE_COLUMNS


def with_machine_info(df: DataFrame, machines_df: DataFrame) -> DataFrame:
    """Add the install and last maintenance dates from the machine table.

    Returns one row per matching machine record, with null dates for unmatched machines.
    """
    return df.join(
        machines_df.select("machine_id", *MACHINE_DATE_COLUMNS), "machine_id", "left"
    )


def with_error_description(df: DataFrame, error_codes_df: DataFrame) -> DataFrame:
    """Add `error_description`, which is null for a null or unmatched `error_code`."""
    descriptions_df = error_codes_df.select(
        col("code").alias("error_code"), col("description").alias("error_description")
    )
    return df.join(descriptions_df, "error_code", "left").select(
        *df.columns, "error_description"
    )


def with_site_attribute(
    df: DataFrame, sites_df: DataFrame, attribute: str
) -> DataFrame:
    """Add the site's `country` or `timezone`, using the minimum value for duplicate sites."""
    deduplicated_sites_df = sites_df.groupBy("site").agg(
        F.min(attribute).alias(attribute)
    )
    return join_summary(df, deduplicated_sites_df, ["site"], "left")
