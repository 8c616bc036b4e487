"""Small helpers for naming and ordering columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name, escaping dots and backticks."""
    return col("`" + name.replace("`", "``") + "`")


def alias_columns(columns: Mapping[str, ColumnOrName]) -> list[Column]:
    """Alias each column to its key, for use in `select` or `agg`."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def ascending(columns: Iterable[ColumnOrName]) -> list[Column]:
    """Return sort expressions in the project's standard order: ascending, nulls last."""
    return [as_column(column).asc_nulls_last() for column in columns]


def has_status(status: str) -> Column:
    """Check whether a reading has exactly this status; false if its status is null."""
    return col("status").eqNullSafe(status)


def once(expr: Column) -> Column:
    """Wrap an expensive `withColumn` expression so that it is evaluated once per row.

    Catalyst inlines an ordinary expression into every downstream filter that references it, but
    never inlines a generator.
    """
    return explode(array(expr))
