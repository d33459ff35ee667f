"""Tests for keyed tables backed by a change log and for late data in current-sample tables."""

import random
from functools import partial

import pytest

from pollhouse.jobs import maintenance
from pollhouse.jobs.current import CURRENT_CPU, CURRENT_TRAFFIC
from pollhouse.jobs.maintenance import KeyedTable
from pollhouse.schemas import LONG, build_schema
from pollhouse.sources import changes
from pollhouse.sources.changes import ChangeLog
from pollhouse.streaming.current import follow_current
from pollhouse.streaming.tickets import ingest_tickets, submitted_tickets
from tests.building import (
    DAY,
    HOUR,
    NOW,
    at,
    make_df,
    reopened,
    count_rows_on_disk,
    make_run_settings,
    table,
)
from tests.comparing import assert_rows_equal
from tests.inboxes import StreamHarness, delete_last_commit
from tests.measuring import measured, stopping_after

PAIR_SCHEMA = build_schema((LONG, "id value"))
LOAD_COLUMNS = "node_id sample_ts avg_load"


def open_keyed_table(warehouse):
    return KeyedTable(reopened(warehouse).table("pairs", PAIR_SCHEMA), "id")


def read_current_loads(warehouse):
    return warehouse.read(CURRENT_CPU.name).select("nodo_id", "avg_load")


def test_only_changed_rows_are_written_and_read_does_not_shuffle_base_table(
    spark, warehouse
):
    open_keyed_table(warehouse).replace(
        spark.range(50_000).selectExpr("id", "0L AS value")
    )
    updates_df = make_df(PAIR_SCHEMA, [(i * 4_999, 1) for i in range(10)])
    with measured(spark) as row_counts:
        open_keyed_table(warehouse).update(updates_df)
        open_keyed_table(warehouse).upsert(updates_df, ["value"])
    assert row_counts["written"] == 10
    with measured(spark) as row_counts:
        assert_rows_equal(
            warehouse.read("pairs").groupBy("value").count(), [(0, 49_990), (1, 10)]
        )
    assert row_counts["shuffled"] < 100


def test_ticket_micro_batch_writes_only_its_own_rows(warehouse):
    harness = StreamHarness(warehouse, ingest_tickets, ["help_desk"], {}, lateness=0)
    columns = "incident_number organization submit_date last_modified_date status"
    harness.deliver(columns, *((f"INC{n:09d}", "AZUL", 1, 5, 0) for n in range(2_000)))
    harness.deliver(
        columns, *((f"INC{n:09d}", "AZUL", 1, 4, 1) for n in range(1_995, 2_005))
    )
    assert count_rows_on_disk(warehouse, "submitted_tickets") == 2_010
    tickets_df = submitted_tickets(reopened(warehouse)).read()
    assert_rows_equal(tickets_df.groupBy("status").count(), [(0, 1_995), (1, 10)])


def test_upserts_updates_and_deletes_match_dict_reference(warehouse, monkeypatch):
    monkeypatch.setattr(maintenance, "_PENDING_BATCHES", 3)
    monkeypatch.setattr(changes, "BROADCAST_KEYS", 14)
    rng, expected, pending_batch_counts = random.Random(2), {}, []
    ids = [block * 1_000_000 + offset for block in range(1, 5) for offset in range(4)]
    operations = zip(
        "put put set put set put drop put put".split(), [6, 3, 4, 3, 2, 3, 2, 4, 12]
    )
    for operation, batch_size in operations:
        batch = {key: rng.randrange(50) for key in rng.sample(ids, batch_size)}
        batch_df = make_df(PAIR_SCHEMA, [*batch.items(), (None, 99)])
        if operation == "put":
            open_keyed_table(warehouse).upsert(batch_df, ["value"])
            expected |= {
                key: max(value, expected.get(key, 0)) for key, value in batch.items()
            }
        elif operation == "set":
            open_keyed_table(warehouse).update(batch_df)
            expected |= {key: batch[key] for key in batch.keys() & expected.keys()}
        else:
            open_keyed_table(warehouse).delete(batch_df)
            expected = {key: expected[key] for key in expected.keys() - batch.keys()}
        assert_rows_equal(warehouse.read("pairs"), expected.items())
        pending_batch_counts.append(
            ChangeLog(open_keyed_table(warehouse).table).batches
        )
    assert pending_batch_counts == [0, 1, 2, 3, 0, 1, 0, 1, 0]


def test_change_log_compaction_is_atomic_and_retires_applied_changes(
    warehouse, monkeypatch
):
    open_keyed_table(warehouse).replace(make_df(PAIR_SCHEMA, [(1, 1), (1, 2), (2, 3)]))
    open_keyed_table(warehouse).update(make_df(PAIR_SCHEMA, [(1, None)]))
    stale_table = open_keyed_table(warehouse)
    expected = [(1, None), (1, None), (2, 3)]
    with stopping_after(monkeypatch, 0):
        open_keyed_table(warehouse).fold()
    assert_rows_equal(warehouse.read("pairs"), expected)
    assert f"{warehouse.root}/pairs/changes-1" not in warehouse.retired()
    open_keyed_table(warehouse).fold()
    assert_rows_equal(open_keyed_table(warehouse).table.read(), expected)
    assert f"{warehouse.root}/pairs/changes-1" in warehouse.retired()
    with pytest.raises(FileExistsError):
        stale_table.update(make_df(PAIR_SCHEMA, [(2, 9)]))


def test_late_samples_are_upserted_without_overwriting_newer_ones(warehouse):
    job = partial(follow_current, current=CURRENT_CPU)
    harness = StreamHarness(warehouse, job, ["cpu_samples"], {}, lateness=0)
    harness.arrive(0, LOAD_COLUMNS, (1, at(-3 * HOUR), 1.0), (2, NOW, 2.0))
    harness.run()
    late_samples = (
        (1, at(-2 * HOUR), 10.0),
        (2, at(-2 * HOUR), 20.0),
        (3, at(-DAY), 3.0),
    )
    harness.arrive(60, LOAD_COLUMNS, *late_samples)
    assert sum(progress.numInputRows for progress in harness.run().recentProgress) == 3
    delete_last_commit(warehouse)
    harness.run()
    assert_rows_equal(
        warehouse.read(CURRENT_CPU.name).select("nodo_id", "avg_load", "updated"),
        [(1, 10.0, True), (2, 2.0, False), (3, 3.0, False)],
    )


def test_future_dated_sample_is_deferred_until_its_timestamp(warehouse):
    job = partial(follow_current, current=CURRENT_CPU)
    harness = StreamHarness(warehouse, job, ["cpu_samples"], {}, lateness=0)
    arrivals = [
        (0, [(1, NOW, 1.0), (1, at(900), 9.0)], 1.0),
        (300, [(1, at(300), 2.0)], 2.0),
        (900, [(None, at(900), None)], 9.0),
    ]
    for arrival_seconds, samples, expected_load in arrivals:
        harness.arrive(arrival_seconds, LOAD_COLUMNS, *samples)
        harness.run()
        assert_rows_equal(read_current_loads(warehouse), [(1, expected_load)])
    assert warehouse.read("current_cpu_waiting").isEmpty()


def test_time_based_refresh_includes_samples_two_hours_late(warehouse):
    initial_samples = [(1, at(-3 * HOUR), 1.0), (2, NOW, 2.0)]
    late_samples = [
        (1, at(-2 * HOUR), 10.0),
        (2, at(-2 * HOUR), 20.0),
        (3, at(-2 * HOUR), 3.0),
    ]
    for seconds, rows in ((0, initial_samples), (300, late_samples)):
        inputs = {"cpu_samples": table("cpu_samples", LOAD_COLUMNS, *rows)}
        CURRENT_CPU.refresh(inputs, reopened(warehouse), make_run_settings(seconds))
    assert_rows_equal(read_current_loads(warehouse), [(1, 10.0), (2, 2.0), (3, 3.0)])


def test_merge_is_idempotent_for_ties_and_allows_interface_to_change_node(warehouse):
    columns = "interface_id node_id sample_ts in_avg_bps"
    tied_rows = [(7, 1, NOW, 1.0), (7, 1, NOW, 2.0)]
    moved_row = (7, 2, at(1), None)
    for samples, expected in (
        (tied_rows, tied_rows),
        (tied_rows, tied_rows),
        ([moved_row], [moved_row] * 2),
    ):
        CURRENT_TRAFFIC.merge(
            table("traffic_samples", columns, *samples), reopened(warehouse)
        )
        assert_rows_equal(
            (row[:4] for row in warehouse.read("current_traffic").collect()), expected
        )
