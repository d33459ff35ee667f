"""Numeric cleaning. Spark orders NaN above infinity, so each upper bound here also rejects NaN."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from pollhouse.functions import ColumnOrName, as_column

_LONG_LIMIT = 2.0**63


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    value = as_column(value)
    return F.when(F.abs(value) < math.inf, value)


def finite_columns(*names: str) -> list[Column]:
    """Apply :func:`finite` to each column, preserving its name."""
    return [finite(name).alias(name) for name in names]


def finite_or_zero(value: ColumnOrName) -> Column:
    """Replace null, NaN and infinite values with 0 so that measures can be summed."""
    return F.coalesce(finite(value), F.lit(0.0))


def non_negative(value: ColumnOrName) -> Column:
    """Replace negative and non-finite values with null. Pollers report unknown as negative."""
    value = as_column(value)
    return F.when((value >= 0) & (value < math.inf), value)


def is_positive(value: ColumnOrName) -> Column:
    """Return whether the value is finite and positive, or null for null input."""
    value = as_column(value)
    return (value > 0) & (value < math.inf)


def positive_flag(value: ColumnOrName) -> Column:
    """Return 1 if the value is finite and positive, otherwise 0."""
    return F.when(is_positive(value), 1).otherwise(0)


def whole_part(value: ColumnOrName) -> Column:
    """Truncate a finite double toward zero, keeping the double type to avoid overflow."""
    value = finite(value)
    return value - value % 1


def truncate_to_int(value: ColumnOrName) -> Column:
    """Truncate a double toward zero as a long; return null if it is non-finite or overflows."""
    value = as_column(value)
    return F.when((value >= -_LONG_LIMIT) & (value < _LONG_LIMIT), value.cast("long"))


def coerce_to_int(value: ColumnOrName) -> Column:
    """Leniently cast a number or string to a long: 99.9 becomes 99 and invalid input becomes 0."""
    return F.coalesce(truncate_to_int(as_column(value).try_cast("double")), F.lit(0))


def zero_if_missing(text: ColumnOrName) -> Column:
    """Strictly parse a string as a long, returning 0 if null or empty and null if malformed.

    A null result therefore marks an invalid value that the caller must reject rather than impute.
    """
    text = as_column(text)
    return F.when(text.isNull() | (text == ""), F.lit(0)).when(
        text.rlike(r"\A *+[+-]?[0-9]++ *+\z"), F.trim(text).try_cast("long")
    )


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient if the denominator is positive, otherwise null."""
    denominator = as_column(denominator)
    return as_column(numerator) / F.when(denominator > 0, denominator)


def safe_mean(value: ColumnOrName) -> Column:
    """Aggregate function: compute the mean, scaling finite values so their sum cannot overflow."""
    return F.avg(as_column(value) / _LONG_LIMIT) * _LONG_LIMIT


def weighted_mean(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Aggregate function: compute the weighted mean of non-null values with finite weights > 0."""
    value = as_column(value)
    valid_weight = F.when(value.isNotNull() & is_positive(weight), as_column(weight))
    return safe_divide(F.sum(value * valid_weight), F.sum(valid_weight))


def clamp(value: ColumnOrName, low: float, high: float) -> Column:
    """Clamp the value to ``[low, high]``, preserving nulls."""
    value = as_column(value)
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def snap_to_zero(value: ColumnOrName, tolerance: float = 1e-6) -> Column:
    """Replace values within ``tolerance`` of zero with 0 to remove floating-point noise."""
    value = as_column(value)
    return F.when(F.abs(value) < tolerance, 0.0).otherwise(value)
