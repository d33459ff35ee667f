"""SCD Type 2 history of each incident's status, priority and assignee for point-in-time queries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollhouse.functions.times import DAY
from pollhouse.jobs.maintenance import KeyedTable
from pollhouse.operators.filters import filled
from pollhouse.operators.runs import describe_runs
from pollhouse.schemas import FLAG, INT, LONG, TEXT, build_schema
from pollhouse.sources.warehouse import Warehouse

# Help desk status code ranges: work in progress, and resolved, closed or cancelled.
OPEN, ENDED = (0, 3), (4, 6)

_STATE_COLUMNS = ("status", "priority", "assignee")
# An incident has at most one version per second, so this bounds the rows a task sorts per incident.
_TIME_BUCKET_WIDTH = 7 * DAY

STATE_HISTORY_SCHEMA = build_schema(
    (TEXT, "incident_number"),
    (LONG, "valid_from valid_to"),
    (INT, "status priority"),
    (TEXT, "assignee"),
    (LONG, "versions"),
    (FLAG, "reopened"),
)


def _open_versions_table(warehouse: Warehouse) -> KeyedTable:
    """Open the table that keeps one row per version, since a late version can split any period.

    A period's attributes are stored on its first version, so both are updated in the same write.
    """
    return KeyedTable(
        warehouse.table("ticket_states", STATE_HISTORY_SCHEMA), "incident_number"
    )


def _add_validity_periods(versions_df: DataFrame) -> DataFrame:
    week_bucket = F.floor(F.col("valid_from") / _TIME_BUCKET_WIDTH.total_seconds())
    run = F.col("run")
    runs_df = describe_runs(
        versions_df, ["incident_number"], "valid_from", _STATE_COLUMNS, week_bucket
    )
    is_reopened = F.col("status").between(*OPEN) & run.previous.status.between(*ENDED)
    period_cols = {
        "valid_to": run.until,
        "versions": run.length,
        "reopened": F.when(run.isNotNull(), F.coalesce(is_reopened, F.lit(False))),
    }
    return runs_df.withColumns(period_cols).select(*STATE_HISTORY_SCHEMA.names)


def upsert_versions(help_desk_df: DataFrame, warehouse: Warehouse) -> None:
    """Upsert exported versions idempotently and in any order, updating only their incidents."""
    valid_from = F.col("last_modified_date").alias("valid_from")
    versions_df = help_desk_df.select("incident_number", valid_from, *_STATE_COLUMNS)

    def merge_versions(existing_df: DataFrame) -> DataFrame:
        return _add_validity_periods(
            existing_df.select(*versions_df.columns).union(versions_df).distinct()
        )

    _open_versions_table(warehouse).edit(versions_df, merge_versions)


def read_state_history(warehouse: Warehouse) -> DataFrame:
    """Return one row per period in which an incident's status, priority and assignee are unchanged.

    A period lasts from ``valid_from`` to ``valid_to`` (epoch seconds); ``valid_to`` is null for the
    current period. ``reopened`` is true if the incident is open and had ended in the previous one.
    """
    return filled(_open_versions_table(warehouse).read(), "versions")
