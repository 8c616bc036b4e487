"""Tests that loads and builds are atomic across tables, even if they fail or are interrupted."""

from __future__ import annotations

from pathlib import Path

import pytest
from sensorloom.plans import models
from sensorloom.plans.models import build_models
from sensorloom.sources import files
from sensorloom.sources.tables import (
    materialize,
    read_mart,
    register_table,
    replace_table,
    get_table_path,
)
from tests.builders import at, table
from tests.warehouses import apply

BEFORE, AFTER = [80, 7, 3], [0, 1, 1]
RENAMES_PER_TABLE = 3


def test_register_table_does_not_replace_managed_table(spark, tmp_path):
    materialize(spark.range(2), "owned", "table")
    external_df = replace_table(spark.range(5), get_table_path(str(tmp_path), "owned"))
    with pytest.raises(FileExistsError, match="owned"):
        register_table(spark, "owned", str(tmp_path), external_df.schema)
    assert spark.table("owned").count() == 2
