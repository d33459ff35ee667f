"""Mapping of help-desk categories to warehouse codes, and site ID extraction from free text."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from pollhouse.functions import ColumnOrName, as_column

# Mappings from exact help-desk values to the keys of the warehouse's lookup tables.
FAULT_TYPES = {"Servicios": 1, "Física": 2, "Lógica": 3, "Revision": 4}
OTHER_FAULT_TYPE = 5
TICKET_TYPES = {"Causa de falla": 1}
OTHER_TICKET_TYPE = 2
CRITICALITIES = {2000: 2, 3000: 3}
OTHER_CRITICALITY = 1
REQUEST_TYPE = 1
NO_SITE = 0


class SiteIdPattern(NamedTuple):
    """A site ID format, defined by its prefix and maximum number of digits."""

    name: str
    marker: str
    digits: int


# Site ID formats used by operators, most specific first, and the search length after a prefix.
PREFIXED_SITE_PATTERNS = (
    SiteIdPattern("cid", "CID: ID", 6),
    SiteIdPattern("id", "ID", 3),
)
FALLBACK_SITE_PATTERN = SiteIdPattern("anywhere", "", 3)
MAX_PREFIX_DISTANCE = 12


def _map_to_code(
    value: ColumnOrName, codes: Mapping[object, int], other: int | None
) -> Column:
    value = as_column(value)
    return F.coalesce(
        *(F.when(value == key, code) for key, code in codes.items()), F.lit(other)
    )


def fault_type_code(
    category: ColumnOrName, other: int | None = OTHER_FAULT_TYPE
) -> Column:
    """Map a tier-2 resolution category to its fault type code (case- and accent-sensitive)."""
    return _map_to_code(category, FAULT_TYPES, other)


def ticket_type_code(category: ColumnOrName) -> Column:
    """Return 1 for a fault and 2 for any other resolution category."""
    return _map_to_code(category, TICKET_TYPES, OTHER_TICKET_TYPE)


def criticality_code(impact: ColumnOrName) -> Column:
    """Map a help-desk impact level to its criticality code."""
    return _map_to_code(impact, CRITICALITIES, OTHER_CRITICALITY)


def _apply_site_patterns(
    text: Column, build_expr: Callable[[SiteIdPattern], Column]
) -> Column:
    branches = (
        F.when(text.contains(rule.marker), build_expr(rule))
        for rule in PREFIXED_SITE_PATTERNS
    )
    return F.coalesce(*branches, build_expr(FALLBACK_SITE_PATTERN))


def site_rule(description: ColumnOrName) -> Column:
    """Return the name of the first rule whose prefix occurs in the text, even inside a word."""
    return _apply_site_patterns(as_column(description), lambda rule: F.lit(rule.name))


def site_digits(description: ColumnOrName) -> Column:
    """Extract site ID digits, which need not be contiguous, using the first matching rule.

    If that rule finds no digits, return an empty string rather than falling back to the next rule,
    which would match unrelated numbers. Null text returns null.
    """
    text = as_column(description)

    def extract_digits(rule: SiteIdPattern) -> Column:
        pattern = f"(?s){re.escape(rule.marker)}(.{{0,{MAX_PREFIX_DISTANCE}}})"
        search_text = F.regexp_extract(text, pattern, 1) if rule.marker else text
        return F.left(F.regexp_replace(search_text, "[^0-9]+", ""), F.lit(rule.digits))

    return _apply_site_patterns(text, extract_digits)


def parse_site_number(digits: ColumnOrName) -> Column:
    """Cast the output of :func:`site_digits` to a long, returning 0 for a ticket without a site."""
    return F.concat_ws("", F.lit("0"), digits).cast("long")


def extract_site_id(description: ColumnOrName) -> Column:
    """Extract the site ID from a ticket description, returning 0 if there is none."""
    return parse_site_number(site_digits(description))
