"""Audits for errors in manually maintained records that the load jobs silently ignore."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollhouse.functions.ticket_codes import (
    FAULT_TYPES,
    NO_SITE,
    OTHER_CRITICALITY,
    OTHER_FAULT_TYPE,
    OTHER_TICKET_TYPE,
    TICKET_TYPES,
)
from pollhouse.jobs.tickets import ticket_facts
from pollhouse.operators.filters import filter_by_tenant
from pollhouse.operators.profiling import count_by_condition
from pollhouse.operators.projection import union_labelled
from pollhouse.settings import DEFAULTS, Settings
from pollhouse.sources.inputs import Inputs, ParquetInputs, read_input
from pollhouse.views import current_incidents


def find_near_matches(
    df: DataFrame, column: str, expected: Collection[str]
) -> DataFrame:
    """Find values that differ from an expected one only in case, accents or surrounding spaces."""
    raw_value = F.col("written")
    normalized = F.collate(F.trim(raw_value), "UNICODE_CI_AI")
    canonical = F.coalesce(
        *(F.when(normalized == name, name) for name in expected), F.lit(None)
    )
    return (
        df.groupBy(F.col(column).alias("written"))
        .agg(F.count("*").alias("row_count"))
        .select(raw_value, canonical.alias("meant"), "row_count")
        .where(F.isnotnull("meant") & ~raw_value.isin(*expected))
    )


def find_spelling_variants(inputs: Inputs, settings: Settings) -> DataFrame:
    """Run :func:`find_near_matches` on every column that the jobs compare by exact match."""
    exact_match_columns = {
        "customer_name": ("node_properties", [settings.tenant]),
        "organization": ("help_desk", settings.organizations),
        "resolution_category": ("help_desk", TICKET_TYPES),
        "resolution_category_tier_2": ("help_desk", FAULT_TYPES),
    }
    variants_by_column = {
        column: find_near_matches(inputs[table], column, expected)
        for column, (table, expected) in exact_match_columns.items()
    }
    return union_labelled("column_name", variants_by_column)


def spelling_variants(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report misspelt tenants and categories, whose rows are dropped or get a catch-all code."""
    return find_spelling_variants(ParquetInputs(spark, data_dir), settings)


def count_ticket_defects(
    help_desk: DataFrame, organizations: Collection[str]
) -> DataFrame:
    """Count the incidents a rebuild loads: in total, with any defect, and per defect type.

    Returns a single row. Defects are derived from the ticket job's output columns.
    """
    defects = {
        "without_site": F.col("sitio_id") == NO_SITE,
        "catch_all_fault_type": F.col("tipofalla_id") == OTHER_FAULT_TYPE,
        "catch_all_ticket_type": F.col("tickettipo_id") == OTHER_TICKET_TYPE,
        "catch_all_criticality": F.col("criticidadticket_id") == OTHER_CRITICALITY,
        "without_duration": F.col("duracion") == 0,
    }
    versions = ticket_facts(
        help_desk, "incident_number", "last_modified_date", "organization"
    )
    flags = (condition.alias(name) for name, condition in defects.items())
    incidents = current_incidents(versions, "organization", *flags)
    totals = {"incidents": F.lit(True), "with_defect": F.greatest(*defects)}
    tenant_incidents = filter_by_tenant(incidents, "organization", organizations)
    return count_by_condition(
        tenant_incidents, totals | {name: F.col(name) for name in defects}
    )


def ticket_defect_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report how many of the tenant's tickets load with site 0, duration 0 or a catch-all code."""
    return count_ticket_defects(
        read_input(spark, data_dir, "help_desk"), settings.organizations
    )
