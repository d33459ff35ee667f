"""Load cycle orchestration: run any of the five load jobs for one run time and record results."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollhouse.jobs.feeds import FEEDS
from pollhouse.jobs.polls import load_poll
from pollhouse.jobs.reporting import LoadReport
from pollhouse.jobs.tickets import TICKET_JOB, load_tickets
from pollhouse.operators.projection import literal_rows
from pollhouse.schemas import INT, LONG, TEXT, TIME, build_schema
from pollhouse.session import run_concurrently
from pollhouse.settings import DEFAULTS, Settings
from pollhouse.sources.inputs import Inputs, ParquetInputs
from pollhouse.sources.layout import run_label
from pollhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

JOBS = (*FEEDS, TICKET_JOB)
FINISHED, FAILED = "finished", "failed"

RUN_RECORD_SCHEMA = build_schema(
    (TIME, "run_time"),
    (INT, "attempt"),
    (TEXT, "job state"),
    (LONG, "extracted missing loaded"),
)


def run_job(
    job: str, inputs: Inputs, warehouse: Warehouse, settings: Settings
) -> LoadReport:
    """Run one of :data:`JOBS`."""
    if job == TICKET_JOB:
        return load_tickets(inputs["help_desk"], warehouse, settings)
    return load_poll(FEEDS[job], inputs, warehouse, settings)


def run_cycle(
    inputs: Inputs,
    warehouse: Warehouse,
    settings: Settings,
    jobs: Sequence[str] = JOBS,
    after_load: Callable[[str], object] | None = None,
) -> DataFrame:
    """Run the given jobs concurrently, skipping those already finished for this run time.

    A job that raises is recorded as ``failed`` and does not stop the others, so calling this
    again retries only that job. ``after_load`` is called with the name of each loaded job; if it
    raises, the job fails. Returns each job's latest record from the ``load_runs`` table.

    Each job writes its own record when it ends, so cycles of different jobs may overlap.
    """
    if unknown_jobs := set(jobs) - set(JOBS):
        raise ValueError(f"unknown jobs: {', '.join(sorted(unknown_jobs))}")
    runs_table = warehouse.batches("load_runs", RUN_RECORD_SCHEMA)
    run_id = run_label(settings.run_time)

    def run_attempt(job: str) -> tuple:
        try:
            report = run_job(job, inputs, warehouse, settings)
            if after_load:
                after_load(job)
        except Exception:
            log.exception("%s: failed", job)
            return FAILED, None, None, None
        return FINISHED, report.extracted, report.missing, report.loaded

    def run_if_unfinished(job: str) -> str:
        """Return the label of the job's finished attempt, or run a new one and return its label."""
        for attempt in count(1):
            label = f"{run_id}-{job}-{attempt}"
            if not runs_table.holds(label):
                record = (settings.run_time, attempt, job, *run_attempt(job))
                record_df = literal_rows(warehouse.spark, [record], RUN_RECORD_SCHEMA)
                runs_table.append(
                    record_df, label, {FINISHED: F.col("state") == FINISHED}
                )
                return label
            if runs_table.counts(label)[FINISHED]:
                return label

    return runs_table.read(
        run_concurrently(
            warehouse.spark, [partial(run_if_unfinished, job) for job in set(jobs)]
        )
    )


def load_cycle_report(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    root: str | None = None,
    jobs: Sequence[str] = JOBS,
) -> DataFrame:
    """Run a load cycle and return each job's row counts, which are null for failed jobs."""
    runs_df = run_cycle(
        ParquetInputs(spark, data_dir), Warehouse(spark, root), settings, jobs
    )
    return runs_df.select("job", "extracted", "missing", "loaded")
