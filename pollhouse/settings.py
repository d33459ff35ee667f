"""Run configuration: the run time, the tenant and the time windows used by the jobs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

# The operations centre uses this fixed UTC offset; the help desk uses the named time zone.
LOCAL_OFFSET = timedelta(hours=-6)
LOCAL_ZONE = "America/Mexico_City"

# Samples arrive up to two hours late, and some node clocks run 15 minutes ahead.
LATENESS = timedelta(hours=3)
AHEAD = timedelta(minutes=30)


@dataclass(frozen=True)
class Settings:
    """Parameters shared by all jobs in a run.

    Attributes:
        run_time: Logical time of the run, as a timezone-naive UTC datetime. Jobs never read
            the system clock, so retries and replays produce the same rows.
        tenant: The customer whose nodes are loaded; matched exactly.
        organizations: Help-desk organization names that identify the tenant's incidents.
        poll_lookback: Maximum age of a sample included in a run (exclusive).
        ticket_lookback: Maximum age of an incident included in a load (inclusive).
        band: Maximum time difference for joining a CPU sample to a response sample.
        retention: Retention period for the short-term history tables and the status log.
        require_cpu: Whether to treat a responding node with no CPU sample within ``band`` as
            not reporting.
        legacy_mapping: Take ``max_load`` and the outbound unicast min/max from the wrong columns,
            as older loaders did, for consumers that have not been migrated yet.
    """

    run_time: datetime
    tenant: str
    organizations: tuple[str, ...]
    poll_lookback: timedelta = timedelta(seconds=360)
    ticket_lookback: timedelta = timedelta(minutes=5)
    band: timedelta = timedelta(seconds=149)
    retention: timedelta = timedelta(hours=24)
    require_cpu: bool = True
    legacy_mapping: bool = False

    def __post_init__(self) -> None:
        if self.run_time.tzinfo is not None or self.run_time.microsecond:
            raise ValueError("run_time must be a zoneless UTC time in whole seconds")

    @property
    def retention_cutoff(self) -> datetime:
        """Rows loaded strictly before this time have expired."""
        return self.run_time - self.retention


# Default settings for the named plans.
DEFAULTS = Settings(
    run_time=datetime(2024, 3, 12, 1),
    tenant="AZUL",
    organizations=("AZUL", "AZUL-NORTE", "AZUL-FONDO"),
)
