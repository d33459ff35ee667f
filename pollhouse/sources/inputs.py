"""Readers for the input tables, each validated against its declared schema on first use."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from datetime import datetime
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pollhouse import schemas
from pollhouse.operators.filters import filter_by_lookback
from pollhouse.operators.projection import literal_rows
from pollhouse.sources.locations import Location

# Job inputs, keyed by table name. A plain dictionary of DataFrames also works.
Inputs = Mapping[str, DataFrame]

# Directory name prefix for sample tables that are partitioned by UTC day.
_DAY_PARTITION_PREFIX = "sample_date="


class SchemaMismatch(ValueError):
    """Raised when an input is missing a declared column."""


def require_columns(columns: Iterable[str], schema: StructType, name: str) -> None:
    """Raise if a declared column is missing, since Spark would otherwise read it as all nulls."""
    actual_columns = {column.lower() for column in columns}
    missing = [column for column in schema.names if column not in actual_columns]
    if missing:
        raise SchemaMismatch(f"{name} lacks the columns {', '.join(missing)}")


@lru_cache(maxsize=256)
def _read_column_names(
    spark: SparkSession, path: str, stamp: tuple[int, int]
) -> tuple[str, ...]:
    """Return the column names, cached per ``stamp`` because reading a footer runs a Spark job."""
    return tuple(spark.read.parquet(path).columns)


def _read_with_declared_schema(name: str, locations: Sequence[Location]) -> DataFrame:
    latest = locations[-1]
    schema = schemas.INPUT_SCHEMAS[name]
    if not latest.exists():
        raise FileNotFoundError(f"the input {name} is not at {latest}")
    require_columns(
        _read_column_names(latest.spark, latest.path, latest.stamp()), schema, name
    )
    df = latest.spark.read.schema(schema).parquet(
        *(location.path for location in locations)
    )
    return df.drop(*(column for column in df.columns if column not in schema.names))


def read_as_input(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read any Parquet file or directory with the declared schema of the input ``name``."""
    return _read_with_declared_schema(name, [Location(spark, path)])


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<data_dir>/<name>.parquet`` with its declared schema."""
    return read_as_input(spark, f"{data_dir}/{name}.parquet", name)


class LazyInputs(Mapping[str, DataFrame]):
    """Opens each input on first use, so that a broken table only fails the jobs that need it."""

    def __init__(self) -> None:
        self._opened: dict[str, DataFrame] = {}

    def _open(self, name: str) -> DataFrame:
        raise NotImplementedError

    def between(self, name: str, after: datetime, through: datetime) -> DataFrame:
        """See :func:`samples_between`."""
        return filter_by_lookback(self[name], "sample_ts", through, through - after)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(schemas.INPUT_SCHEMAS)

    def __len__(self) -> int:
        return len(schemas.INPUT_SCHEMAS)


class ParquetInputs(LazyInputs):
    """Inputs stored as Parquet tables in one directory.

    A sample table may be partitioned by ``sample_date=yyyy-MM-dd``. Partitions for other days are
    then pruned before their files are listed, so the cost of a run stays constant as history grows.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        super().__init__()
        self._spark = spark
        self._data_dir = data_dir

    def _open(self, name: str) -> DataFrame:
        return read_input(self._spark, self._data_dir, name)

    def between(self, name: str, after: datetime, through: datetime) -> DataFrame:
        """See :func:`samples_between`."""
        table_dir = Location(self._spark, f"{self._data_dir}/{name}.parquet")
        partitions = [
            entry
            for entry in table_dir.names()
            if entry.startswith(_DAY_PARTITION_PREFIX)
        ]
        if not partitions:
            return super().between(name, after, through)
        first, last = (
            f"{_DAY_PARTITION_PREFIX}{timestamp.date()}"
            for timestamp in (after, through)
        )
        locations = [
            table_dir / partition
            for partition in partitions
            if first <= partition <= last
        ]
        if not locations:
            return literal_rows(self._spark, [], schemas.INPUT_SCHEMAS[name])
        return filter_by_lookback(
            _read_with_declared_schema(name, locations),
            "sample_ts",
            through,
            through - after,
        )


def samples_between(
    inputs: Inputs, name: str, after: datetime, through: datetime
) -> DataFrame:
    """Return a table's samples in ``(after, through]``. Every scan returns the same rows."""
    if isinstance(inputs, LazyInputs):
        return inputs.between(name, after, through)
    return filter_by_lookback(inputs[name], "sample_ts", through, through - after)
