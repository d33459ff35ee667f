"""Clean and cast sales leads, and delete those that have converted to accounts."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollhouse.functions.numbers import zero_if_missing
from pollhouse.jobs.maintenance import KeyedTable
from pollhouse.operators.nulls import blank_to_null
from pollhouse.operators.projection import with_pushdown_barrier
from pollhouse.schemas import CLEAN_LEADS, INPUT_SCHEMAS, LEAD_NUMBER_COLUMNS
from pollhouse.session import run_concurrently
from pollhouse.sources.inputs import read_input
from pollhouse.sources.tables import Counts, VersionedTable
from pollhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def clean_leads(leads_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split leads into cleaned rows and raw invalid rows with their ``offending_columns``.

    Blank strings become null and numeric columns are cast to integers, with 0 for blanks.
    Non-integer values are rejected, not coerced, since a wrong phone number is worse than none.
    """
    numeric_columns = (
        zero_if_missing(name).alias(name) for name in LEAD_NUMBER_COLUMNS
    )
    normalised_df = blank_to_null(leads_df.withColumn("raw", F.struct("*")))
    typed_df = with_pushdown_barrier(
        normalised_df, "numbers", F.struct(*numeric_columns)
    )
    parsed_values = {name: F.col("numbers")[name] for name in LEAD_NUMBER_COLUMNS}
    invalid_names = [
        F.when(value.isNull(), name) for name, value in parsed_values.items()
    ]
    is_clean = F.coalesce(*invalid_names).isNull()
    offending_columns = F.array_compact(F.array(*invalid_names)).alias(
        "offending_columns"
    )
    return (
        typed_df.where(is_clean).withColumns(parsed_values).select(*CLEAN_LEADS.names),
        typed_df.where(~is_clean).select("raw.*", offending_columns),
    )


def open_clean_leads_table(warehouse: Warehouse) -> VersionedTable:
    """Open the table of clean leads."""
    return warehouse.table("leads_clean", CLEAN_LEADS)


def load_leads(leads_df: DataFrame, warehouse: Warehouse) -> Counts:
    """Overwrite ``leads_clean`` and ``leads_quarantine``; return read/loaded/rejected counts."""
    clean_df, invalid_df = clean_leads(leads_df)
    quarantine_table = warehouse.table("leads_quarantine", invalid_df.schema)
    loaded_counts, rejected_counts = run_concurrently(
        warehouse.spark,
        [
            partial(open_clean_leads_table(warehouse).replace, clean_df),
            partial(quarantine_table.replace, invalid_df),
        ],
    )
    counts = {"loaded": loaded_counts["rows"], "rejected": rejected_counts["rows"]}
    counts["read"] = sum(counts.values())
    log.info("leads: read %(read)d, loaded %(loaded)d, rejected %(rejected)d", counts)
    return counts


def lead_cleaning_load(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load the leads whose numeric columns parse, and quarantine the rest for correction."""
    warehouse = Warehouse(spark, root)
    load_leads(read_input(spark, data_dir, "leads"), warehouse)
    return open_clean_leads_table(warehouse).read()


def lead_delete_by_ids(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Delete converted leads from the call list, so that existing customers are not called.

    If the call list does not exist yet, it is initialised from all leads.
    """
    call_list = KeyedTable(
        Warehouse(spark, root).table("call_list", INPUT_SCHEMAS["leads"]), "lead_id"
    )
    if not call_list.table.version:
        call_list.replace(read_input(spark, data_dir, "leads"))
    call_list.delete(read_input(spark, data_dir, "account_master"))
    return call_list.read()
