"""Parse pipe-delimited lead extracts and reconcile them against the account master."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType

from pollhouse.operators.fanout import match_flag_join
from pollhouse.operators.nulls import fill_nulls_with_sentinel
from pollhouse.schemas import INT, TEXT, build_schema
from pollhouse.session import run_concurrently
from pollhouse.sources.delimited import (
    BAD_VALUE,
    OK,
    REJECTED,
    infer_types,
    parse_typed_lines,
    parse_lines,
)
from pollhouse.sources.inputs import read_input
from pollhouse.sources.sinks import csv_sink
from pollhouse.sources.tables import VersionedTable
from pollhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Extract fields: account number, name, channel, call attempts, sign-up date and amount.
EXTRACT_SCHEMA = build_schema(
    (TEXT, "bp nombre canal"),
    (INT, "intentos"),
    (DateType(), "fecha_alta"),
    (DecimalType(12, 2), "monto"),
)


def load_extract(lines_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Store an extract's valid lines as typed rows and quarantine invalid ones as raw text.

    Writes to ``extract_typed`` and ``extract_quarantine``. Returns every line with its
    ``outcome``, so that row counts can be reconciled with the sender's.
    """
    parsed_df = parse_typed_lines(lines_df, EXTRACT_SCHEMA)
    outcome = F.col("outcome")
    valid_df = parsed_df.where(outcome == OK).drop("line_text", "outcome")
    invalid_df = parsed_df.where(outcome.isin(REJECTED, BAD_VALUE)).select(
        *lines_df.columns, outcome
    )
    outputs = {"extract_typed": valid_df, "extract_quarantine": invalid_df}
    run_concurrently(
        warehouse.spark,
        [partial(warehouse.store, *output) for output in outputs.items()],
    )
    return parsed_df.drop("line_text")


def reconcile(extract_df: DataFrame, account_master_df: DataFrame) -> DataFrame:
    """Left join the extract to the accounts on account number, flagging matches with ``SI``.

    A row appears once per matching account, or once unflagged if there is no match. Nulls are
    filled with a sentinel only after the join, so that null join keys never match.
    """
    flagged_df = match_flag_join(
        extract_df, account_master_df, "bp", "num_cliente", "revision"
    )
    return fill_nulls_with_sentinel(flagged_df, extract_df.columns)


def reconcile_lines(
    lines_df: DataFrame, account_master_df: DataFrame, warehouse: Warehouse
) -> tuple[VersionedTable, int]:
    """Reconcile an extract's lines and return the CSV output table and its matched row count.

    Lines that cannot be split into fields are stored in ``reconciliation_rejects``.
    """
    parsed_df = parse_lines(lines_df, EXTRACT_SCHEMA.names)
    result_df = reconcile(
        parsed_df.where(F.col("outcome") == OK).select(*EXTRACT_SCHEMA.names),
        account_master_df,
    )
    rejected_df = parsed_df.where(F.col("outcome") == REJECTED).select(
        *lines_df.columns
    )
    count_conditions = {"matched": F.col("revision").isNotNull()}
    (export_table, counts), _ = run_concurrently(
        warehouse.spark,
        [
            partial(csv_sink, result_df, warehouse, "reconciliation", count_conditions),
            partial(warehouse.store, "reconciliation_rejects", rejected_df),
        ],
    )
    log.info("reconciliation: %(matched)d of %(rows)d rows marked SI", counts)
    return export_table, counts["matched"]


def delimited_extract_scan(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load the lead extract using its declared schema and return every line with its outcome."""
    return load_extract(
        read_input(spark, data_dir, "lead_extract"), Warehouse(spark, root)
    )


def delimited_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the extract's column types from all lines, since one mistyped value breaks a load."""
    return infer_types(
        read_input(spark, data_dir, "lead_extract"), EXTRACT_SCHEMA.names
    )
