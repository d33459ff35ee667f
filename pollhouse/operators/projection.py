"""Selecting, renaming and aligning columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pollhouse.functions import ColumnOrName, as_column
from pollhouse.functions.times import timestamp_ntz_lit


def project_rename(df: DataFrame, mapping: Mapping[str, ColumnOrName]) -> DataFrame:
    """Select columns from a mapping of output name to source. A source may be used repeatedly."""
    return df.select(
        *(as_column(source).alias(name) for name, source in mapping.items())
    )


def rename_positional(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename all columns by position, for sources with unreliable column names."""
    if len(names) != len(df.columns):
        raise ValueError(f"got {len(names)} names for {len(df.columns)} columns")
    return df.toDF(*names)


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast columns to ``schema``, adding missing ones as null and dropping extras."""
    existing_cols = set(df.columns)
    return project_rename(
        df,
        {
            field.name: (
                df[field.name] if field.name in existing_cols else F.lit(None)
            ).cast(field.dataType)
            for field in schema
        },
    )


def with_pushdown_barrier(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column and block predicate pushdown for downstream filters on it.

    Spark pushes a filter down by inlining a column's expression once per reference. It cannot
    inline generator output, so the expression is wrapped in a single-element ``explode``.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def default_rows(catalog: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Return one placeholder row per catalog row, adding the given constants or expressions."""
    return catalog.withColumns({name: F.lit(value) for name, value in defaults.items()})


def with_run_time(df: DataFrame, column: str, run_time: datetime) -> DataFrame:
    """Set a column to the same run timestamp for the whole batch."""
    return df.withColumn(column, timestamp_ntz_lit(run_time))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_labelled(
    label_col: str, dfs_by_label: Mapping[object, DataFrame]
) -> DataFrame:
    """Apply :func:`union_by_name`, adding each DataFrame's label as the first column."""
    return union_by_name(
        *(
            df.select(F.lit(label).alias(label_col), "*")
            for label, df in dfs_by_label.items()
        )
    )


def literal_rows(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Build a small or empty DataFrame. Unlike ``createDataFrame``, starts no Python workers."""
    single_row_df = spark.range(1, numPartitions=1).drop("id")
    if not rows:
        return (
            single_row_df.select(F.lit(None).cast(schema).alias("row"))
            .select("row.*")
            .limit(0)
        )

    def to_struct(values: tuple) -> Column:
        literals = (
            timestamp_ntz_lit(value) if isinstance(value, datetime) else F.lit(value)
            for value in values
        )
        return F.struct(*literals).cast(schema)

    return single_row_df.select(F.inline(F.array(*map(to_struct, rows))))
