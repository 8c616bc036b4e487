"""Helpers for comparing Spark results with DuckDB results and with each other."""

from __future__ import annotations

import os
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from sensorloom import schemas


def get_test_data_dir(name: str) -> str:
    """Return the path of the dataset `name` under `TEST_DATA_DIR`."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run `sql` in DuckDB with each table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for name in schemas.TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                source = path / "*.parquet" if path.is_dir() else path
                connection.sql(f"CREATE VIEW {name} AS FROM '{source}'")
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats use a tolerance of 1e-9."""
    actual, expected = (_sort_rows(table) for table in (actual, expected))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_column = actual[name]
        expected_column = expected[name]
        if pa.types.is_floating(actual_column.type):
            assert actual_column.is_null().equals(expected_column.is_null()), name
            np.testing.assert_allclose(
                actual_column, expected_column, rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            assert actual_column.equals(expected_column), name


def _sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    """Sort by non-float columns, then by quantized floats, so rounding error does not affect the order."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    exact_columns = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    quantized_columns = [
        pc.floor(pc.multiply(column, np.pi * 1e5))
        for column in table.columns
        if pa.types.is_floating(column.type)
    ]
    sort_keys = pa.table(
        {
            str(index): column
            for index, column in enumerate(exact_columns + quantized_columns)
        }
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
