"""Row count reporting for load jobs."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LoadReport:
    """Row counts for one run of a load job. A rerun reports the counts of the original run.

    Attributes:
        loaded: Number of rows for the run in the job's main table.
        missing: Number of those rows that are placeholders; None for a backfilled run.
        without_site: Number of those rows that are tickets with no site; only set on first load.
    """

    job: str
    loaded: int
    missing: int | None = 0
    without_site: int | None = None

    @property
    def extracted(self) -> int | None:
        """The number of rows extracted from the source."""
        return None if self.missing is None else self.loaded - self.missing

    def __str__(self) -> str:
        counts = (
            f"extracted {self.extracted}, missing {self.missing}, loaded {self.loaded}"
        )
        site_suffix = (
            "" if self.without_site is None else f", without a site {self.without_site}"
        )
        return f"{self.job}: {counts}{site_suffix}"
