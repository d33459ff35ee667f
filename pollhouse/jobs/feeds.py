"""Definitions of the four monitoring feeds, with all feed-specific poll job configuration."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql.types import StructType

from pollhouse import schemas
from pollhouse.settings import LOCAL_OFFSET
from pollhouse.sources.history import RunHistory
from pollhouse.sources.tables import VersionedTable
from pollhouse.sources.warehouse import Warehouse

NODE_KEY = ("node_id",)
INTERFACE_KEY = ("node_id", "interface_id")


@dataclass(frozen=True)
class Feed:
    """A source table of samples and the two history tables that its poll job writes.

    Attributes:
        samples: The input table name.
        history: The name of the long-term history table, which retains every run.
        schema: The schema of both history tables.
        period: The job's schedule interval.
        entity: The key columns of the sampled entity. The last one is the catalog key.
        with_cpu: Whether each sample is joined to its node's CPU samples from about the same time.
        clock_offset: Offset added to the sample time, for a history that is read in local time.
        silent_values: Non-zero metric defaults for the placeholder row of a non-reporting entity.
        legacy_sources: Target-to-source mapping of the columns that legacy loaders mapped wrongly.
    """

    name: str
    samples: str
    history: str
    schema: StructType
    period: timedelta = timedelta(minutes=5)
    entity: tuple[str, ...] = NODE_KEY
    with_cpu: bool = False
    clock_offset: timedelta = timedelta(0)
    silent_values: Mapping[str, float] = field(default_factory=dict)
    legacy_sources: Mapping[str, str] = field(default_factory=dict)

    @property
    def short_history(self) -> str:
        """The name of the table that retains only recent runs. Consumers depend on the suffix."""
        return f"{self.history}_7d"

    def long(self, warehouse: Warehouse) -> RunHistory:
        """Open the long-term history table."""
        return warehouse.history(self.history, self.schema)

    def short(self, warehouse: Warehouse) -> VersionedTable:
        """Open the short-term history table."""
        return warehouse.table(self.short_history, self.schema)


CPU = Feed("cpu", "cpu_samples", "detalle_carga_cpu", schemas.CPU_HISTORY)

RESPONSE = Feed(
    "response",
    "response_samples",
    "detalle_tiempo_respuesta_cpu_load",
    schemas.RESPONSE_HISTORY,
    period=timedelta(minutes=4),
    with_cpu=True,
    silent_values={"percent_loss": 100.0},
    legacy_sources={"max_load": "min_load"},
)

TRAFFIC = Feed(
    "traffic",
    "traffic_samples",
    "detalle_trafico_interface",
    schemas.TRAFFIC_HISTORY,
    entity=INTERFACE_KEY,
    clock_offset=LOCAL_OFFSET,
    legacy_sources={
        "out_min_unicast_pkts": "out_max_unicast_pkts",
        "out_max_unicast_pkts": "out_min_unicast_pkts",
    },
)

ERRORS = Feed(
    "errors",
    "error_samples",
    "detalle_errores_interface",
    schemas.ERRORS_HISTORY,
    entity=INTERFACE_KEY,
)

FEEDS = {feed.name: feed for feed in (CPU, RESPONSE, TRAFFIC, ERRORS)}
