"""Pass a caller's columns through an operator without name collisions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from sensorloom.functions.columns import ColumnOrName, quoted_col


def alias_passthrough_columns(names: Sequence[str]) -> list[Column]:
    """Alias the given columns to reserved names that no operator uses."""
    return [quoted_col(name).alias(f"_aside_{i}") for i, name in enumerate(names)]


def restore_passthrough_columns(
    df: DataFrame, names: Sequence[str], *results: ColumnOrName
) -> DataFrame:
    """Restore the passthrough columns' names and append `results`, which replace columns of the same name."""
    result_names = {name.lower() for name in df.select(*results).columns}
    restored = [
        col(f"_aside_{i}").alias(name)
        for i, name in enumerate(names)
        if name.lower() not in result_names
    ]
    return df.select(*restored, *results)
