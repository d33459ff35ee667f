"""Text cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pollhouse.functions import ColumnOrName, as_column

# String representations of null from dataframe libraries; exports contain them as literal text.
NULL_TOKENS = ("nan", "<NA>", "None")

# Placeholder for missing values in reports.
NO_INFORMATION = "SIN INFORMACION"


def sanitize_text(text: ColumnOrName) -> Column:
    """Keep only ASCII letters, digits, colons and spaces; accented letters are removed."""
    return F.regexp_replace(text, "[^a-zA-Z0-9: ]+", "")


def strip_quotes(text: ColumnOrName) -> Column:
    """Remove ASCII single and double quotes."""
    return F.translate(text, "'\"", "")


def is_blank(text: ColumnOrName) -> Column:
    """Return whether the text is empty or only Unicode whitespace, or null for null input."""
    return as_column(text).rlike(r"(?U)\A\s*+\z")


def is_missing(text: ColumnOrName) -> Column:
    """Return whether the text is null or empty."""
    text = as_column(text)
    return text.isNull() | (text == "")


def phone_key(text: ColumnOrName) -> Column:
    """Normalize a phone number for matching by stripping padding, plus sign and leading zeros.

    Return null for invalid numbers, and for the all-zero and all-nine placeholders that sellers
    enter in a required field.
    """
    digits = F.regexp_extract(text, r"\A *+\+?0*+([0-9]++) *+\z", 1)
    return F.when(~digits.rlike(r"\A9*+\z"), digits)


def words(text: ColumnOrName) -> Column:
    """Tokenise text into lowercase words of two or more letters and codes such as E1 or 4G.

    Longer numbers are excluded because they identify sites and circuits rather than faults.
    Null text returns an empty array.
    """
    lowered = F.lower(F.coalesce(as_column(text), F.lit("")))
    letters = r"\p{L}[\p{L}\p{M}]"
    digits = r"(?<![0-9])[0-9]{1,2}+(?![0-9])"
    pattern = f"{letters}*+{digits}|{digits}{letters}*+|{letters}++"
    return F.regexp_extract_all(lowered, F.lit(pattern), 0)
