"""Helpers for building small test DataFrames, inputs and settings."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pollhouse.schemas import INPUT_SCHEMAS
from pollhouse.settings import DEFAULTS, Settings
from pollhouse.sources.warehouse import Warehouse

NOW = DEFAULTS.run_time
HOUR, DAY = 3600, 86_400


def at(seconds: float) -> datetime:
    """Return the default run time offset by ``seconds``."""
    return NOW + timedelta(seconds=seconds)


def make_run_settings(seconds: int, **overrides: object) -> Settings:
    """Return the default settings with the run time offset by ``seconds`` and overrides applied."""
    return replace(DEFAULTS, run_time=at(seconds), **overrides)


def make_df(
    schema: str | StructType, rows: Iterable[tuple], columns: str = ""
) -> DataFrame:
    """Create a DataFrame with values for ``columns`` (all by default); other columns are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        dict(zip(columns.split() or schema.names, row, strict=True)) for row in rows
    ]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return SparkSession.active().createDataFrame(arrow_table, schema)


def table(name: str, columns: str, *rows: tuple) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return make_df(INPUT_SCHEMAS[name], rows, columns)


def network(own: Iterable[int], catalogued: Iterable[int], **tables: DataFrame) -> dict:
    """Build inputs with the given tenant-owned and catalogued nodes; omitted tables are empty."""
    tenant_rows = ((node, DEFAULTS.tenant) for node in own)
    return {name: table(name, "") for name in INPUT_SCHEMAS} | {
        "node_properties": table(
            "node_properties", "node_id customer_name", *tenant_rows
        ),
        "node_catalog": table(
            "node_catalog", "node_id", *((node,) for node in catalogued)
        ),
        **tables,
    }


def reopened(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse at the same path to simulate a process restart."""
    return Warehouse(warehouse.spark, warehouse.root.path)


def count_rows_on_disk(warehouse: Warehouse, name: str) -> int:
    """Count the rows in all of a table's Parquet files, whether or not they are live."""
    files = [str(path) for path in Path(warehouse.root.path, name).rglob("*.parquet")]
    return warehouse.spark.read.parquet(*files).count() if files else 0


def fail(*_: object, **__: object) -> None:
    """Raise ``OSError`` to simulate a crash in the step that this stub replaces."""
    raise OSError("stopped on purpose")
