"""Tests for history tables: catch-up loads, compaction, rebuilds and ticket state history."""

import re
from pathlib import Path

import pytest
from pollhouse.jobs.compaction import compact
from pollhouse.jobs.ticket_states import upsert_versions, read_state_history
from pollhouse.schemas import LOAD_TIME_COLUMN, LONG, TIME, build_schema
from pollhouse.sources.history import RunHistory
from pollhouse.sources.layout import partition_by_run, run_label
from pollhouse.sources.locations import ManagedFolder
from pollhouse.sources.sinks import append_sink, mirror_runs
from tests.building import DAY, HOUR, NOW, at, fail, make_df, network, reopened, table
from tests.comparing import assert_rows_equal
from tests.measuring import listings, measured, stopping_after

LOAD_SCHEMA = build_schema((LONG, "id"), (TIME, LOAD_TIME_COLUMN))
ROWS = [(1, at(-hours * HOUR)) for hours in (27, 26, 4, 3, 3, 2, 1, 0)]


@pytest.fixture
def history(warehouse):
    warehouse.history("loads", LOAD_SCHEMA).append(
        make_df(LOAD_SCHEMA, ROWS), partition_by_run(LOAD_TIME_COLUMN)
    )
    return reopened(warehouse).history("loads", LOAD_SCHEMA)


def plainly_read(history):
    return history.location.spark.read.parquet(history.location.path)


def test_compaction_merges_completed_days_once_and_preserves_run_labels(
    warehouse, history
):
    run_labels = history.labels()
    assert compact(history, NOW) == [("20240310", 2, 2, 1), ("20240311", 4, 3, 1)]
    assert compact(history, NOW) == []
    assert history.labels() == run_labels and len(history.read().inputFiles()) == 4
    assert_rows_equal(warehouse.read("loads"), ROWS)
    assert_rows_equal(history.read(run_labels[3:6]), ROWS[3:7])
    assert_rows_equal(plainly_read(history).select(LOAD_SCHEMA.names), ROWS)
    assert sorted(plainly_read(history).inputFiles()) == sorted(
        history.read().inputFiles()
    )


def test_compacted_batches_are_retained_but_no_longer_read(spark, warehouse, history):
    compact(history, NOW)
    retired_paths = warehouse.retired()
    assert_rows_equal(
        spark.read.parquet(*retired_paths, recursiveFileLookup=True), ROWS[:6]
    )
    input_files = (
        history.read().inputFiles() + history.read(history.labels()).inputFiles()
    )
    assert not [
        file for file in input_files if any(path in file for path in retired_paths)
    ]


@pytest.mark.parametrize("read", [plainly_read, RunHistory.between])
def test_date_filter_prunes_partitions(spark, history, capsys, read):
    compact(history, NOW)
    single_day_df = (
        read(history).where("load_date = '2024-03-11'").select(LOAD_SCHEMA.names)
    )
    single_day_df.explain("formatted")
    assert re.search(
        r"PartitionFilters: .*load_date#\d+ = 2024-03-11", capsys.readouterr().out
    )
    with measured(spark) as row_counts:
        assert_rows_equal(single_day_df, ROWS[2:6])
    assert row_counts["read"] == 4


def test_run_lists_only_its_own_date_partition(history, monkeypatch):
    new_row = (2, at(HOUR))
    with listings(monkeypatch) as listed_paths:
        append_sink(make_df(LOAD_SCHEMA, [new_row]), history, run_label(new_row[1]))
        assert_rows_equal(history.read([run_label(new_row[1])]), [new_row])
    assert {Path(path).name for path in listed_paths} == {
        "load_date=2024-03-12",
        "_incoming",
    }
    assert_rows_equal(
        history.between(NOW.date()).select(LOAD_SCHEMA.names), [*ROWS[6:], new_row]
    )


@pytest.mark.parametrize("moves", range(4))
def test_compaction_recovers_from_interruption_between_moves(
    warehouse, history, monkeypatch, moves
):
    with stopping_after(monkeypatch, moves):
        compact(history, NOW)
    assert_rows_equal(warehouse.read("loads"), ROWS)
    assert_rows_equal(history.read(history.labels()[1:3]), ROWS[1:3])
    assert (
        plainly_read(history)
        .select(LOAD_SCHEMA.names)
        .exceptAll(make_df(LOAD_SCHEMA, ROWS))
        .isEmpty()
    )
    compact(history, NOW)
    assert_rows_equal(plainly_read(history).select(LOAD_SCHEMA.names), ROWS)


def test_compacted_day_skips_retried_run_but_accepts_missed_run(history):
    compact(history, NOW)
    retried_row = (2, at(-3 * HOUR))
    missed_row = (2, at(-9 * HOUR))
    for row in (retried_row, missed_row):
        append_sink(make_df(LOAD_SCHEMA, [row]), history, run_label(row[1]))
    assert_rows_equal(history.read(), [*ROWS, missed_row])
    assert [
        (report.day, report.rows, report.files_after)
        for report in compact(history, NOW)
    ] == [("20240311", 5, 1)]
    assert_rows_equal(
        plainly_read(history).select(LOAD_SCHEMA.names), [*ROWS, missed_row]
    )


def test_failed_compaction_does_not_lose_or_duplicate_rows(history, monkeypatch):
    original_publish = ManagedFolder.publish

    def publish_first_day_only(folder, name, target):
        (original_publish if "20240310" in name else fail)(folder, name, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="on purpose"):
        patch.setattr(ManagedFolder, "publish", publish_first_day_only)
        compact(history, NOW)
    assert_rows_equal(history.read(), ROWS)
    assert [report.day for report in compact(history, NOW)] == ["20240311"]


def test_runs_are_mirrored_to_short_history_without_shuffle(spark, warehouse, history):
    short_history = warehouse.table("recent_loads", LOAD_SCHEMA)
    with measured(spark) as row_counts:
        mirror_runs(history, short_history, LOAD_TIME_COLUMN, history.labels())
    assert row_counts["shuffled"] == 0 and short_history.labels() == history.labels()
    assert_rows_equal(short_history.read(), ROWS)


def test_late_version_splits_state_period_and_flags_reopening(warehouse):
    def upsert_and_read(*rows):
        columns = "incident_number last_modified_date status"
        upsert_versions(table("help_desk", columns, *rows), reopened(warehouse))
        return read_state_history(reopened(warehouse)).drop("priority", "assignee")

    unaffected_period = ("b", 5, None, None, 1, False)
    initial_df = upsert_and_read(
        ("a", 1, 1), ("a", 2, 1), ("a", 2, 1), ("a", 9 * DAY, 1), ("b", 5, None)
    )
    assert_rows_equal(initial_df, [("a", 1, None, 1, 3, False), unaffected_period])
    split_periods = [("a", 1, 3, 1, 2, False), ("a", 3, 9 * DAY, 5, 1, False)]
    for _ in range(2):
        assert_rows_equal(
            upsert_and_read(("a", 3, 5)),
            [*split_periods, ("a", 9 * DAY, None, 1, 1, True), unaffected_period],
        )
