"""Row filters. Each compares plain columns with literals to allow predicate pushdown."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollhouse.functions import ColumnOrName
from pollhouse.functions.text import is_missing
from pollhouse.functions.times import timestamp_ntz_lit


def filled(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this is pushed down."""
    for column in columns:
        rows = rows.where(F.col(column).isNotNull())
    return rows


def filter_by_tenant(rows: DataFrame, column: str, tenants: Iterable[str]) -> DataFrame:
    """Keep rows that belong to one of ``tenants``. Matching is case- and whitespace-sensitive."""
    return rows.where(F.col(column).isin(*tenants))


def filter_by_lookback(
    rows: DataFrame,
    time_col: str,
    run_time: datetime,
    lookback: timedelta,
    *,
    inclusive: bool = False,
    allow_future: bool = False,
) -> DataFrame:
    """Keep rows newer than ``run_time - lookback``, including that bound if ``inclusive``.

    Rows after the run time are dropped unless ``allow_future``, so that a replay sees the same data
    as the original run and future-dated samples from clock skew cannot mask a device's current ones.
    """
    start = timestamp_ntz_lit(run_time - lookback)
    recent = rows.where(
        F.col(time_col) >= start if inclusive else F.col(time_col) > start
    )
    return (
        recent
        if allow_future
        else recent.where(F.col(time_col) <= timestamp_ntz_lit(run_time))
    )


def filter_missing_values(rows: DataFrame, column: ColumnOrName) -> DataFrame:
    """Keep rows where the string ``column`` is null or empty."""
    return rows.where(is_missing(column))


def filter_changed_or_new(
    rows: DataFrame, current_col: str, previous_col: str
) -> DataFrame:
    """Keep rows whose value is new or differs from the previous one (null-safe comparison)."""
    return rows.where(~F.col(current_col).eqNullSafe(F.col(previous_col)))
