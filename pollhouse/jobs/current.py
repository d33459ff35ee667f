"""Current-state tables for nodes, interfaces and incidents, updated in place."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pollhouse.functions.numbers import finite
from pollhouse.functions.times import timestamp_ntz_lit
from pollhouse.jobs.feeds import CPU, TRAFFIC, Feed
from pollhouse.jobs.maintenance import KeyedTable
from pollhouse.operators.filters import filled
from pollhouse.operators.latest import latest_row_per_key, latest_with_ties
from pollhouse.operators.mutations import delete_by_ids, entity_key, update_by_entity
from pollhouse.schemas import (
    DOUBLE,
    FLAG,
    INT,
    LONG,
    TEXT,
    TIME,
    columns_of_type,
    build_schema,
)
from pollhouse.settings import LATENESS, Settings
from pollhouse.sources.inputs import Inputs, samples_between
from pollhouse.sources.layout import label_time, run_label
from pollhouse.sources.tables import Counts
from pollhouse.sources.warehouse import Warehouse
from pollhouse.views import current_incidents

UPDATED = "updated"


@dataclass(frozen=True)
class LatestSampleTable:
    """A table with the latest sample for each entity of a feed, for current-state dashboards.

    Attributes:
        overwritten: The columns that a later sample updates. In this order, they also form the
            sort key that determines an entity's latest sample.
    """

    name: str
    feed: Feed
    schema: StructType
    overwritten: tuple[str, ...]

    def open(self, warehouse: Warehouse) -> KeyedTable:
        """Open the table."""
        return KeyedTable(
            warehouse.table(self.name, self.schema), entity_key(self.schema.names)
        )

    def initialise(self, samples_df: DataFrame, warehouse: Warehouse) -> None:
        """Overwrite the table with each entity's latest samples, including timestamp ties."""
        self.open(warehouse).replace(self._newest_rows(samples_df))

    def update(self, samples_df: DataFrame, warehouse: Warehouse) -> None:
        """Update every stored row of an entity from its latest sample, ignoring new entities."""
        changes_df = self._changes(samples_df)
        self.open(warehouse).edit(
            changes_df, lambda stored_df: self._overwritten(stored_df, changes_df)
        )

    def merge(
        self, samples_df: DataFrame, warehouse: Warehouse, mark: str | None = None
    ) -> None:
        """Upsert samples: update entities that have a newer sample, and insert new entities.

        A sample that does not sort after all stored rows of its entity is ignored, so samples
        may be merged in any order and more than once.
        """
        table = self.open(warehouse)
        changes_df = latest_row_per_key(
            self._changes(samples_df), [table.key], self.overwritten
        )
        sort_key = F.struct(*self.overwritten)

        def merge_samples(stored_df: DataFrame) -> DataFrame:
            stored_max_df = stored_df.groupBy(table.key).agg(
                F.max(sort_key).alias("_standing")
            )
            updates_df = changes_df.join(stored_max_df, table.key).where(
                sort_key > F.col("_standing")
            )
            inserts_df = delete_by_ids(
                self._newest_rows(samples_df), stored_df, table.key
            )
            return self._overwritten(
                stored_df, updates_df.drop("_standing")
            ).unionByName(inserts_df)

        if mark is None:
            table.amend(changes_df, merge_samples)
        else:
            table.edit(changes_df, merge_samples, mark)

    def refresh(
        self,
        inputs: Inputs,
        warehouse: Warehouse,
        settings: Settings,
        lateness: timedelta = LATENESS,
    ) -> None:
        """Incrementally merge samples up to the run time from a source without change tracking.

        The first call reads all samples; later calls start ``lateness`` before the last run time.
        If samples arrive as files, :func:`~pollhouse.streaming.current.follow_current` reads
        each only once and has no lateness limit.
        """
        table = self.open(warehouse).table
        run_time = settings.run_time
        input_name = self.feed.samples
        if table.has_reached(run_label(run_time)):
            return
        if table.mark:
            samples_df = samples_between(
                inputs, input_name, label_time(table.mark) - lateness, run_time
            )
        else:
            samples_df = inputs[input_name].where(
                F.col("sample_ts") <= timestamp_ntz_lit(run_time)
            )
        self.merge(samples_df, warehouse, run_label(run_time))

    def last_samples(self, warehouse: Warehouse) -> DataFrame:
        """Return each entity's latest ``overwritten`` values, independent of arrival order."""
        table = self.open(warehouse)
        stored_df = table.read().select(table.key, *self.overwritten)
        return latest_row_per_key(stored_df, [table.key], self.overwritten)

    def _newest_rows(self, samples_df: DataFrame) -> DataFrame:
        latest_df = self._as_rows(
            latest_with_ties(samples_df, self.feed.entity, "sample_ts")
        )
        return latest_df.withColumn(UPDATED, F.lit(False)).select(*self.schema.names)

    def _changes(self, samples_df: DataFrame) -> DataFrame:
        return self._as_rows(samples_df).select(
            entity_key(self.schema.names), *self.overwritten
        )

    def _overwritten(self, stored_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return update_by_entity(stored_df, changes_df, self.overwritten, UPDATED)

    def _as_rows(self, samples_df: DataFrame) -> DataFrame:
        return (
            filled(samples_df, *self.feed.entity, "sample_ts")
            .withColumnsRenamed({"node_id": "nodo_id", "sample_ts": "fecha_origen"})
            .withColumns(
                {name: finite(name) for name in columns_of_type(self.schema, DOUBLE)}
            )
        )


CURRENT_CPU = LatestSampleTable(
    "current_cpu",
    CPU,
    build_schema(
        (LONG, "nodo_id"),
        (TIME, "fecha_origen"),
        (DOUBLE, "avg_load percent_memory_used total_memory"),
        (FLAG, UPDATED),
    ),
    overwritten=("fecha_origen", "avg_load", "percent_memory_used"),
)

# The node ID is also overwritten, because an interface can move to another node.
CURRENT_TRAFFIC = LatestSampleTable(
    "current_traffic",
    TRAFFIC,
    build_schema(
        (LONG, "interface_id nodo_id"),
        (TIME, "fecha_origen"),
        (DOUBLE, "in_avg_bps out_avg_bps weight"),
        (FLAG, UPDATED),
    ),
    overwritten=("fecha_origen", "nodo_id", "in_avg_bps", "out_avg_bps"),
)

TRACKED_INCIDENTS_SCHEMA = build_schema(
    (TEXT, "incident_number"),
    (LONG, "submit_date"),
    (INT, "priority status"),
    (TEXT, "assignee resolution"),
    (LONG, "closed_date"),
    (DOUBLE, "tiempo_afectacion_concil"),
    (FLAG, UPDATED),
)

MERGED_INCIDENTS_SCHEMA = build_schema(
    (TEXT, "incident_number"),
    (LONG, "last_modified_date"),
    (TEXT, "organization assignee"),
    (INT, "status priority"),
    (LONG, "submit_date closed_date"),
    (TEXT, "resolution"),
)


def tracked_incidents(warehouse: Warehouse) -> KeyedTable:
    """Open the table that tracks the progress of a fixed set of incidents."""
    return KeyedTable(
        warehouse.table("tracked_incidents", TRACKED_INCIDENTS_SCHEMA),
        "incident_number",
    )


def _get_latest_progress(versions_df: DataFrame, *extra_columns: str) -> DataFrame:
    agreed_minutes = finite("tiempo_afectacion_concil").alias(
        "tiempo_afectacion_concil"
    )
    editable_columns = (
        "status",
        "assignee",
        "resolution",
        "closed_date",
        agreed_minutes,
    )
    return current_incidents(versions_df, *extra_columns, *editable_columns)


def track_incidents(versions_df: DataFrame, warehouse: Warehouse) -> None:
    """Initialise the tracked incidents. Their submit time and priority are never updated."""
    incidents_df = _get_latest_progress(versions_df, "submit_date", "priority")
    tracked_incidents(warehouse).replace(incidents_df.withColumn(UPDATED, F.lit(False)))


def apply_incident_edits(versions_df: DataFrame, warehouse: Warehouse) -> None:
    """Update the progress columns of tracked incidents from their latest edit, including nulls.

    Edits to untracked incidents are ignored. Edits are stored in ``tracked_incidents_last_edits``.
    """
    edits_table = warehouse.store(
        "tracked_incidents_last_edits", _get_latest_progress(versions_df)
    )
    tracked_incidents(warehouse).update(edits_table.read(), UPDATED)


def open_merged_incidents_table(warehouse: Warehouse) -> KeyedTable:
    """Open the table with the latest known version of every incident."""
    return KeyedTable(
        warehouse.table("current_incidents", MERGED_INCIDENTS_SCHEMA), "incident_number"
    )


def merge_incidents(versions_df: DataFrame, warehouse: Warehouse) -> Counts:
    """Upsert incidents, replacing a stored row only with a newer version."""
    return open_merged_incidents_table(warehouse).upsert(
        versions_df, ["last_modified_date"]
    )
