"""Incident reports by site, the join key between help desk tickets and monitored nodes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollhouse.functions.text import is_missing
from pollhouse.functions.ticket_codes import (
    NO_SITE,
    extract_site_id,
    site_digits,
    parse_site_number,
    site_rule,
)
from pollhouse.functions.times import (
    DAY,
    HOUR,
    duration_hours,
    from_epoch,
    seconds_between,
)
from pollhouse.operators.bands import ZERO_DURATION, nearest_time_join
from pollhouse.operators.filters import filled, filter_missing_values, filter_by_tenant
from pollhouse.operators.joins import lookup_join, with_membership_flag
from pollhouse.operators.presence import count_recent_members
from pollhouse.operators.projection import union_labelled
from pollhouse.operators.running import history_slice, merge_intervals
from pollhouse.plans.availability import find_outages
from pollhouse.settings import DEFAULTS, Settings
from pollhouse.sources.inputs import Inputs, ParquetInputs, read_input
from pollhouse.views import current_incidents, is_down

_SITE_CODE_PATTERN = "(?<![0-9])(?:[0-9]{3}|[0-9]{6})(?![0-9])"


def audit_sites(help_desk: DataFrame, node_catalog: DataFrame) -> DataFrame:
    """Return each incident's site parsing rule and digits, and whether the site is catalogued."""
    incidents = current_incidents(
        help_desk,
        site_rule("detailed_description").alias("site_rule"),
        site_digits("detailed_description").alias("site_digits"),
    ).withColumn("sitio_id", parse_site_number("site_digits"))
    sites = node_catalog.select(F.col("site_code").cast("long").alias("sitio_id"))
    site_state = F.when(is_missing("site_digits"), "missing").when(
        F.col("listed"), "known"
    )
    flagged = with_membership_flag(incidents, sites, "sitio_id", "listed")
    return flagged.select(
        *incidents.columns, site_state.otherwise("unknown").alias("site_state")
    )


def ticket_site_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each ticket's site is known, unknown or missing, and the parsing rule used."""
    inputs = ParquetInputs(spark, data_dir)
    return audit_sites(inputs["help_desk"], inputs["node_catalog"])


def find_tickets_without_site(
    help_desk: DataFrame, organizations: Sequence[str]
) -> DataFrame:
    """Find incidents that load with site 0 and list the candidate site codes in their description.

    ``reason`` is ``no_digits`` or ``only_zeros``, depending on what the site rule extracted.
    """
    incidents = current_incidents(
        help_desk,
        "organization",
        "submitter",
        site_digits("detailed_description").alias("site_digits"),
        F.regexp_extract_all(
            "detailed_description", F.lit(_SITE_CODE_PATTERN), 0
        ).alias("numbers"),
    )
    tenant_incidents = filter_by_tenant(incidents, "organization", organizations)
    candidates = F.array_join(F.array_sort(F.array_distinct("numbers")), " ").alias(
        "candidates"
    )
    incidents_by_reason = {
        "no_digits": filter_missing_values(tenant_incidents, "site_digits"),
        "only_zeros": tenant_incidents.where(F.col("site_digits").rlike("^0+$")),
    }
    return union_labelled("reason", incidents_by_reason).select(
        "incident_number", "organization", "submitter", "reason", candidates
    )


def tickets_without_site(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the tenant's tickets that load with site 0, so their submitters can correct them."""
    return find_tickets_without_site(
        read_input(spark, data_dir, "help_desk"), settings.organizations
    )


def merge_incident_intervals(help_desk: DataFrame) -> DataFrame:
    """Merge the overlapping submit-to-close intervals of each site's closed incidents."""
    site_id = extract_site_id("detailed_description").alias("sitio_id")
    incidents = current_incidents(
        help_desk, site_id, "submit_date", "closed_date"
    ).where(
        (F.col("sitio_id") != NO_SITE) & (F.col("closed_date") > F.col("submit_date"))
    )
    day = F.floor(F.col("submit_date") / DAY.total_seconds())
    return merge_intervals(
        incidents, "sitio_id", "submit_date", "closed_date", day
    ).select(
        "sitio_id",
        F.col("submit_date").alias("spell_start"),
        F.col("closed_date").alias("spell_end"),
        F.col("merged").alias("incidents"),
        duration_hours("submit_date", "closed_date").alias("spell_hours"),
    )


def site_incident_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report merged incident intervals per site, so overlapping tickets are not double-counted."""
    return merge_incident_intervals(read_input(spark, data_dir, "help_desk"))


def _tickets_with_site(help_desk: DataFrame, organizations: Sequence[str]) -> DataFrame:
    site_id = extract_site_id("detailed_description").alias("sitio_id")
    submitted = from_epoch("submit_date").alias("submitted")
    incidents = current_incidents(help_desk, "organization", site_id, submitted)
    return filter_by_tenant(incidents, "organization", organizations).drop(
        "organization"
    )


def _nodes_with_site(node_catalog: DataFrame) -> DataFrame:
    nodes = node_catalog.where(F.col("site_code") != NO_SITE)
    return nodes.select("node_id", F.col("site_code").cast("long").alias("sitio_id"))


def match_tickets_to_outages(
    inputs: Inputs, settings: Settings, lookback: timedelta = HOUR
) -> DataFrame:
    """Count the sampled and down nodes at each tenant incident's site in the prior ``lookback``."""
    tickets = _tickets_with_site(inputs["help_desk"], settings.organizations)
    nodes = _nodes_with_site(inputs["node_catalog"])
    samples = lookup_join(
        filled(inputs["response_samples"], "sample_ts"), nodes, ["node_id"]
    )
    matched = count_recent_members(
        tickets,
        samples,
        "sitio_id",
        ("submitted", "sample_ts"),
        "node_id",
        lookback,
        is_down(),
    )
    node_counts = nodes.groupBy("sitio_id").agg(F.count("*").alias("site_nodes"))
    return lookup_join(matched, node_counts, ["sitio_id"], "left").select(
        "incident_number",
        "sitio_id",
        F.coalesce("site_nodes", F.lit(0)).alias("site_nodes"),
        F.col("members").alias("sampled_nodes"),
        F.col("flagged_members").alias("down_nodes"),
        F.col("first_flagged").alias("first_down"),
    )


def ticket_outage_match(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report whether a node at each ticket's site was down in the hour before it was submitted."""
    return match_tickets_to_outages(ParquetInputs(spark, data_dir), settings)


def match_outages_to_tickets(
    inputs: Inputs, settings: Settings, max_delay: timedelta = HOUR
) -> DataFrame:
    """Merge node outages per site and match each to the first ticket within ``max_delay``.

    The delay is measured from the start of the merged outage. An ongoing outage is treated as
    ending at its last down sample.
    """
    end_ts = F.coalesce("recovered", "last_down")
    outages = find_outages(inputs["response_samples"]).withColumn("ended", end_ts)
    site_outages = lookup_join(
        outages, _nodes_with_site(inputs["node_catalog"]), ["node_id"]
    )
    intervals = merge_intervals(
        site_outages, "sitio_id", "started", "ended", history_slice("started")
    )
    tickets = (
        _tickets_with_site(inputs["help_desk"], settings.organizations)
        .groupBy("sitio_id", "submitted")
        .agg(F.min("incident_number").alias("first_ticket"))
    )
    time_columns = ("started", "submitted")
    return nearest_time_join(
        intervals, tickets, ["sitio_id"], time_columns, ZERO_DURATION, max_delay
    ).select(
        "sitio_id",
        "started",
        "ended",
        F.col("merged").alias("node_outages"),
        "first_ticket",
        seconds_between(*time_columns).alias("seconds_to_ticket"),
    )


def site_outage_tickets(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the time to first ticket for each site outage, including outages with no ticket."""
    return match_outages_to_tickets(ParquetInputs(spark, data_dir), settings)
