"""Profiling and identity resolution for raw leads, before cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollhouse.functions.text import phone_key
from pollhouse.operators.components import connected_components
from pollhouse.operators.filters import filled
from pollhouse.operators.joins import lookup_join
from pollhouse.operators.profiling import profile_columns, value_counts
from pollhouse.sources.inputs import read_input

CODED_COLUMNS = ("canal", "status", "cp", "num_nomina")
CONTACT_PHONE_COLUMNS = ("celular_contacto", "num_alt_contacto")


def lead_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness, blank values and cardinality of each leads column."""
    return profile_columns(read_input(spark, data_dir, "leads"))


def lead_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count value frequencies in the coded columns; misspelt codes show up as the rarest values."""
    return value_counts(read_input(spark, data_dir, "leads"), CODED_COLUMNS)


def group_by_phones(leads: DataFrame) -> DataFrame:
    """Group leads into connected components by shared phone number.

    Returns each lead with its component's smallest lead id (``group_id``) and its ``group_size``.
    Each lead is linked only to the smallest lead id with the same phone, which yields the same
    components as linking every pair.
    """
    phone = F.explode(F.array(*map(phone_key, CONTACT_PHONE_COLUMNS))).alias("phone")
    phones = filled(leads.select("lead_id", phone), "phone")
    shared_phones = (
        phones.groupBy("phone")
        .agg(F.min("lead_id").alias("first"), F.max("lead_id").alias("last"))
        .where(F.col("first") != F.col("last"))
    )
    edges = lookup_join(phones, shared_phones.drop("last"), ["phone"]).select(
        "lead_id", "first"
    )
    members = connected_components(edges).toDF("lead_id", "group_id")
    non_root_counts = members.groupBy("group_id").count()
    grouped = leads.join(members, "lead_id", "left").select(
        "lead_id", F.coalesce("group_id", "lead_id").alias("group_id")
    )
    size = (F.coalesce("count", F.lit(0)) + 1).alias("group_size")
    return lookup_join(grouped, non_root_counts, ["group_id"], "left").select(
        "lead_id", "group_id", size
    )


def lead_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group leads by shared contact phone so that each contact is counted and called once."""
    return group_by_phones(read_input(spark, data_dir, "leads"))
