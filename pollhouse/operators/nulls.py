"""Normalize and fill missing values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollhouse.functions.text import NO_INFORMATION, is_blank
from pollhouse.schemas import DOUBLE, TEXT, columns_of_type


def blank_to_null(df: DataFrame) -> DataFrame:
    """Replace empty and whitespace-only values with null in every string column."""
    string_cols = columns_of_type(df.schema, TEXT)
    return df.withColumns(
        {name: F.when(~is_blank(name), F.col(name)) for name in string_cols}
    )


def normalize_nulls(
    df: DataFrame, null_tokens: Sequence[str] = (), columns: Sequence[str] | None = None
) -> DataFrame:
    """Replace NaN, and strings that exactly match one of ``null_tokens``, with null.

    Tokens are opt-in because a string such as ``None`` can be a valid value.
    """
    schema = df.select(*columns).schema if columns else df.schema
    null_conditions = {name: F.isnan(name) for name in columns_of_type(schema, DOUBLE)}
    if null_tokens:
        null_conditions |= {
            name: F.col(name).isin(*null_tokens)
            for name in columns_of_type(schema, TEXT)
        }
    return df.withColumns(
        {
            name: F.when(~is_missing, F.col(name))
            for name, is_missing in null_conditions.items()
        }
    )


def fill_nulls_with_sentinel(
    df: DataFrame, columns: Sequence[str] | None = None, text: str = NO_INFORMATION
) -> DataFrame:
    """Cast the columns to string and replace nulls with the sentinel ``text``."""
    return df.withColumns(
        {
            name: F.coalesce(F.col(name).cast("string"), F.lit(text))
            for name in columns or df.columns
        }
    )
