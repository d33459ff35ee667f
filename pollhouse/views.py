"""Shared views and column expressions that keep jobs, reports and models consistent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollhouse.functions import ColumnOrName
from pollhouse.functions.numbers import finite
from pollhouse.functions.times import HOUR, floor_time
from pollhouse.operators.filters import filled
from pollhouse.operators.latest import latest_row_per_key

# A node whose availability, in percent, is below this threshold counts as down.
MIN_UP_AVAILABILITY = 1


def current_incidents(help_desk: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return ``incident_number`` and the given columns of each incident's latest version.

    The columns are projected before the shuffle, so long text fields are shuffled only if requested.
    """
    versions = help_desk.select("incident_number", "last_modified_date", *columns)
    return latest_row_per_key(
        versions, ["incident_number"], ["last_modified_date"]
    ).drop("last_modified_date")


def is_down() -> Column:
    """Return whether a response sample's node is down; null if availability is null or non-finite."""
    return finite("availability") < MIN_UP_AVAILABILITY


def with_hour_start(samples: DataFrame, *keys: str) -> DataFrame:
    """Drop samples missing a key or timestamp, and add the truncated hour as ``hour_start``."""
    valid_df = filled(samples, *keys, "sample_ts")
    return valid_df.withColumn("hour_start", floor_time("sample_ts", HOUR))


def peak_bps() -> Column:
    """Return the greater of a traffic sample's inbound and outbound peak rates."""
    return F.greatest(finite("in_max_bps"), finite("out_max_bps"))
