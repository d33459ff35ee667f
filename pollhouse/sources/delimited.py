"""Delimited text support: a permissive reader, a strict line parser and a lossless CSV format."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from pollhouse.functions.text import is_missing
from pollhouse.operators.projection import with_pushdown_barrier
from pollhouse.sources.tables import MICROSECOND_TIMESTAMP_OPTIONS, FileFormat

# Standard CSV that round-trips line breaks, backslashes and leading or trailing whitespace.
CSV = FileFormat(
    "csv",
    {
        "header": True,
        "escape": '"',
        "quoteAll": True,
        "multiLine": True,
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        **MICROSECOND_TIMESTAMP_OPTIONS,
    },
)

OK = "ok"
SKIPPED = "skipped"
REJECTED = "rejected"
BAD_VALUE = "bad_value"

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def read_csv(
    spark: SparkSession,
    path: str,
    delimiter: str = ",",
    schema: StructType | None = None,
    line_sep: str | None = None,
) -> DataFrame:
    """Read trusted CSV files that each have a header row, inferring the schema if none is given.

    If ``line_sep`` is omitted it is auto-detected, and line endings inside quoted fields are
    normalised to line feeds.
    """
    return spark.read.csv(
        path,
        schema=schema,
        inferSchema=schema is None,
        sep=delimiter,
        lineSep=line_sep,
        header=True,
        escape='"',
        multiLine=True,
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into a ``line_text`` column. Large files are split across tasks."""
    return spark.read.text(path).withColumnRenamed("value", "line_text")


def contains_line_break(column: str = "line_text") -> Column:
    """Return whether the value contains a line break and so cannot be written as a single line."""
    return F.coalesce(F.col(column).rlike(r"[\r\n]"), F.lit(False))


def write_lines(lines: DataFrame, path: str) -> None:
    """Write ``line_text`` as text files in a new directory. Values must not contain line breaks."""
    text = F.coalesce("line_text", F.lit(""))
    # Readers strip a byte order mark at the start of a file; prepend an empty line to preserve it.
    bom_safe = F.when(
        text.startswith(_BYTE_ORDER_MARK), F.concat(F.lit("\n"), text)
    ).otherwise(text)
    lines.select(bom_safe).write.text(path)


def parse_lines(
    lines: DataFrame, field_names: Sequence[str], delimiter: str = "|"
) -> DataFrame:
    """Parse ``line_text`` into one string column per field, plus an ``outcome`` column.

    Spark's CSV reader tolerates malformed quoting and drops extra fields. This parser classifies
    every line instead: empty lines and headers are ``skipped``, and lines with too many fields, a
    line break or a quote that does not enclose a whole field are ``rejected``. Fields are not
    trimmed, and are null when empty, missing or not from an ``ok`` line.
    """
    separator = re.escape(delimiter)
    # Use possessive quantifiers so that very long fields cannot overflow the regex engine's stack.
    field_pattern = rf'(?:"[^"\r\n]*+(?:""[^"\r\n]*+)*+"|[^"{separator}\r\n]*+)'
    line_pattern = rf"\A{field_pattern}(?:{separator}{field_pattern}){{0,{len(field_names) - 1}}}\z"
    line = F.col("line_text")
    outcome = (
        F.when(is_missing(line) | (line == delimiter.join(field_names)), SKIPPED)
        .when(line.rlike(line_pattern), OK)
        .otherwise(REJECTED)
    )
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(delimiter), line), F.lit(f"{separator}({field_pattern})"), 1
    )

    def unquote_field(index: int) -> Column:
        text = F.get("_fields", index)
        unescaped = F.replace(
            text.substr(F.lit(2), F.length(text) - 2), F.lit('""'), F.lit('"')
        )
        return (
            F.when(text.isin("", '""'), None)
            .when(text.startswith('"'), unescaped)
            .otherwise(text)
        )

    return (
        with_pushdown_barrier(lines, "outcome", outcome)
        .withColumn("_fields", F.when(F.col("outcome") == OK, raw_fields))
        .withColumns(
            {name: unquote_field(index) for index, name in enumerate(field_names)}
        )
        .drop("_fields")
    )


def _strict_cast(field: StructField) -> Column:
    text = F.col(field.name)
    match field.dataType:
        case StringType():
            return text
        case IntegerType():
            pattern = "[0-9]{1,9}"
        case DateType():
            pattern = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
        case DecimalType(precision=precision, scale=scale) if 0 < scale < precision:
            pattern = rf"-?[0-9]{{1,{precision - scale}}}(?:\.[0-9]{{1,{scale}}})?"
        case unsupported:
            raise TypeError(
                f"no strict text form is defined for {unsupported.simpleString()}"
            )
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(field.dataType))


def parse_typed_lines(
    lines: DataFrame, schema: StructType, delimiter: str = "|"
) -> DataFrame:
    """Parse lines with :func:`parse_lines` and cast the fields to ``schema``.

    A field that fails the cast becomes null and sets the row's outcome to ``bad_value``.
    """
    typed = F.struct(*(_strict_cast(field).alias(field.name) for field in schema))
    parsed = with_pushdown_barrier(
        parse_lines(lines, schema.names, delimiter), "_typed", typed
    )
    values = {name: F.col("_typed")[name] for name in schema.names}
    cast_failures = F.array(
        *(F.isnotnull(name) & value.isNull() for name, value in values.items())
    )
    outcome = F.when(F.array_contains(cast_failures, True), BAD_VALUE).otherwise(
        F.col("outcome")
    )
    return parsed.withColumns({"outcome": outcome, **values}).drop("_typed")


def infer_types(
    lines: DataFrame, field_names: Sequence[str], delimiter: str = "|"
) -> DataFrame:
    """Return one row per field with the narrowest type that fits its values and the match counts."""
    parsed = parse_lines(lines, field_names, delimiter)

    def profile_field(position: int, name: str) -> Column:
        text = F.col(name)
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("position"),
            F.count(text).alias("filled"),
            F.count_if(text.rlike(r"\A *+[+-]?[0-9]{1,18} *+\z")).alias(
                "whole_numbers"
            ),
            F.count_if(text.rlike(r"\A *+[+-]?[0-9]{1,18}\.[0-9]++ *+\z")).alias(
                "fractions"
            ),
        )

    profiles = F.array(
        *(
            profile_field(position, name)
            for position, name in enumerate(field_names, start=1)
        )
    )
    non_null_count = F.col("filled")
    int_count = F.col("whole_numbers")
    decimal_count = F.col("fractions")
    inferred_type = (
        F.when(
            (non_null_count == 0) | (int_count + decimal_count < non_null_count),
            "string",
        )
        .when(decimal_count == 0, "bigint")
        .otherwise("double")
    )
    return (
        parsed.agg(profiles.alias("fields"))
        .select(F.inline("fields"))
        .withColumn("inferred_type", inferred_type)
        .select(
            "column_name",
            "position",
            "inferred_type",
            non_null_count,
            int_count,
            decimal_count,
        )
    )
