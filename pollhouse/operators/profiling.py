"""Data profiling: row counts, value frequencies and column statistics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollhouse.functions.text import is_blank
from pollhouse.operators.filters import filled
from pollhouse.operators.projection import literal_rows
from pollhouse.operators.running import number_rows
from pollhouse.schemas import INT, TEXT, build_schema

_COLUMN_INFO_SCHEMA = build_schema(
    (TEXT, "column_name"), (INT, "position"), (TEXT, "data_type")
)


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct value combinations of the given columns."""
    return df.select(*columns).distinct()


def count_by_condition(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Count the rows matching each condition in a single pass, returning one row."""
    return df.agg(
        *(F.count_if(condition).alias(name) for name, condition in conditions.items())
    )


def _value_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    string_df = df.select(*(F.col(name).cast("string") for name in columns))
    unpivoted_df = string_df.unpivot([], list(columns), "column_name", "column_value")
    return unpivoted_df.groupBy("column_name", "column_value").agg(
        F.count("*").alias("frequency")
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's non-null values with their ``frequency``, ranked most frequent first."""
    counts_df = filled(_value_frequencies(df, columns), "column_value")
    return number_rows(
        counts_df, ["column_name"], [F.desc("frequency"), "column_value"], "position"
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's data type and exact counts of non-null, blank and distinct values."""
    column_info = [
        (name, index, dtype) for index, (name, dtype) in enumerate(df.dtypes, start=1)
    ]
    frequency = F.col("frequency")
    value = F.col("column_value")
    counts_df = (
        _value_frequencies(df, df.columns)
        .groupBy("column_name")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(F.when(value.isNotNull(), frequency)).alias("non_null"),
            F.sum(F.when(is_blank(value), frequency)).alias("blank"),
            F.count(value).alias("distinct_values"),
        )
    )
    column_info_df = literal_rows(df.sparkSession, column_info, _COLUMN_INFO_SCHEMA)
    return column_info_df.join(counts_df, "column_name", "left").fillna(0)
