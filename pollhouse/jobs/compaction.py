"""Daily compaction of a long-term history table's small batches into a few large files."""

from __future__ import annotations

import logging
import math
from datetime import datetime
from typing import NamedTuple

from pollhouse.schemas import LOAD_TIME_COLUMN
from pollhouse.sources.history import RunHistory
from pollhouse.sources.layout import format_day_label
from pollhouse.sources.locations import Location

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 512 << 20


class DayCompactionResult(NamedTuple):
    """Row and file counts for one compacted day."""

    day: str
    rows: int
    files_before: int
    files_after: int


def compact(
    history: RunHistory,
    run_time: datetime,
    target_file_bytes: int = TARGET_FILE_BYTES,
    load_time_col: str = LOAD_TIME_COLUMN,
) -> list[DayCompactionResult]:
    """Compact each day before the run date, skipping days that are already fully compacted.

    Each day is committed independently, so an interrupted compaction resumes on the next run.
    Superseded batches are retained but hidden from readers; ``Warehouse.retired`` lists them.
    """
    history.settle()
    spark, results = history.location.spark, []
    completed_days = (
        label for label in history.unmerged_days() if label < format_day_label(run_time)
    )
    for day in map(history.day, completed_days):
        total_bytes = sum(
            Location(spark, folder).size() for folder in day.folders.values()
        )
        df = history.read(day.runs)
        num_files = max(math.ceil(total_bytes / target_file_bytes), 1)
        files_before = len(df.inputFiles())
        row_count = history.merge_day(day, df.coalesce(num_files), load_time_col)[
            "rows"
        ]
        files_after = len(history.read(day.runs).inputFiles())
        results.append(
            DayCompactionResult(day.label, row_count, files_before, files_after)
        )
        log.info("%s: %s", history.location, results[-1])
    return results
