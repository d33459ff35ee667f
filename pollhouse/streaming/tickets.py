"""Streaming ingestion of submitted tickets. Unlike a batch run with a lookback, it misses none."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pollhouse.jobs.maintenance import KeyedTable
from pollhouse.jobs.tickets import ticket_facts
from pollhouse.operators.filters import filled, filter_by_tenant
from pollhouse.schemas import DOUBLE, INT, LONG, TEXT, build_schema
from pollhouse.settings import DEFAULTS, Settings
from pollhouse.sources.warehouse import Warehouse
from pollhouse.streaming.context import StreamContext
from pollhouse.streaming.replay import replay

_VERSION_COLUMN = "last_modified_date"

SUBMITTED_TICKET_SCHEMA = build_schema(
    (TEXT, "numreportesoc"),
    (INT, "status"),
    (TEXT, "detalle actividad"),
    (INT, "tipofalla_id criticidadticket_id"),
    (TEXT, "fc_inicioticket"),
    (DOUBLE, "duracion"),
    (LONG, _VERSION_COLUMN),
)


def submitted_tickets(warehouse: Warehouse) -> KeyedTable:
    """Open the table that :func:`ingest_tickets` maintains."""
    return KeyedTable(
        warehouse.table("submitted_tickets", SUBMITTED_TICKET_SCHEMA), "numreportesoc"
    )


def ingest_tickets(context: StreamContext) -> StreamingQuery:
    """Upsert the tenant's incidents, keeping the earliest exported version of each.

    Deduplicating on the stream would keep whichever version arrives first, and exports arrive days
    out of order. Upserting lets a late-arriving earlier version replace the stored one. Each
    micro-batch appends only the tickets that it changes.
    """
    table = submitted_tickets(context.warehouse)
    incidents = filled(context.stream("help_desk"), "submit_date")
    tenant_incidents = filter_by_tenant(
        incidents, "organization", context.settings.organizations
    )
    tickets = ticket_facts(tenant_incidents, _VERSION_COLUMN).select(
        *SUBMITTED_TICKET_SCHEMA.names
    )
    earliest_version_order = [F.bitwise_not(_VERSION_COLUMN)]
    return context.for_each_batch(
        tickets,
        "submitted_tickets",
        lambda batch_df, _: table.upsert(batch_df, earliest_version_order),
    )


def stream_ticket_ingest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Replay the help-desk exports and return the tenant's tickets, each loaded exactly once."""
    warehouse = replay(
        spark, data_dir, ["help_desk"], ingest_tickets, settings=settings
    )
    return submitted_tickets(warehouse).read().drop(_VERSION_COLUMN)
