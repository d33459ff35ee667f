"""Tests for streaming jobs with out-of-order events, restarts and late data."""

import random
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pollhouse.jobs.current import CURRENT_CPU
from pollhouse.jobs.polls import load_poll
from pollhouse.session import session_config
from pollhouse.sources.locations import ManagedFolder
from pollhouse.streaming import (
    board,
    context,
    interfaces,
    silence,
    status,
)
from tests.building import DAY, HOUR, NOW, at, fail, network, reopened, table
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.inboxes import StreamHarness


def test_silence_alert_is_raised_before_node_reports_again(warehouse):
    job = partial(silence.watch_for_silence, start=NOW)
    harness = StreamHarness(
        warehouse, job, ["response_samples"], network([], [1, 2]), lateness=0
    )
    harness.deliver("node_id sample_ts", (1, at(100)), (3, at(480)), (3, at(700)))
    open_alerts = [(1, at(100), at(460), None), (2, NOW, at(360), None)]
    assert_rows_equal(silence.read_silence_alerts(harness.warehouse), open_alerts)
    harness.deliver("node_id sample_ts", (1, at(710)), (3, at(900)))
    resolved_alert = (1, at(100), at(460), at(710))
    assert_rows_equal(
        silence.read_silence_alerts(harness.warehouse), [resolved_alert, open_alerts[1]]
    )


def test_crash_between_writes_exposes_no_partial_batch_and_recovers(
    warehouse, monkeypatch
):
    job = partial(silence.watch_for_silence, start=NOW)
    harness = StreamHarness(
        warehouse, job, ["response_samples"], network([], [1]), lateness=0
    )
    original_publish = ManagedFolder.publish

    def publish_only_batches(folder, name, target):
        (fail if "node_watch" in target.path else original_publish)(
            folder, name, target
        )

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(ManagedFolder, "publish", publish_only_batches)
        harness.deliver("node_id sample_ts", (1, at(400)), (1, at(700)))
    assert silence.read_silence_alerts(reopened(warehouse)).isEmpty()
    harness.run()
    assert_rows_equal(
        silence.read_silence_alerts(harness.warehouse), [(1, NOW, at(360), at(400))]
    )


def test_unlogged_samples_do_not_extend_status_ttl_across_restarts(warehouse):
    harness = StreamHarness(
        warehouse, status.log_changes, ["response_samples"], {}, lateness=0
    )
    columns = "node_id sample_ts availability"
    harness.deliver(columns, (1, NOW, 100.0), (1, at(DAY), 100.0))
    harness.deliver(
        columns, (1, at(DAY + 1), 100.0), (1, at(DAY + 2), 0.5), (2, at(DAY + 60), 0.0)
    )
    assert_rows_equal(
        status.open_change_log(warehouse).read(),
        [
            (1, 100, NOW, "new"),
            (1, 100, at(DAY + 1), "new"),
            (1, 0, at(DAY + 2), "changed"),
        ],
    )


def test_sample_behind_watermark_does_not_update_closed_burst(warehouse):
    harness = StreamHarness(
        warehouse, interfaces.group_error_bursts, ["error_samples"], {}, lateness=60
    )
    columns = "interface_id sample_ts in_errors"
    harness.deliver(columns, (1, NOW, 2.0), (1, at(360), 3.0), (1, at(HOUR), 0.0))
    harness.deliver(columns, (1, at(100), 50.0), (1, at(2 * HOUR), 0.0))
    bursts_df = warehouse.stream_output(interfaces.BURST_TABLE, interfaces.BURST_SCHEMA)
    assert_rows_equal(bursts_df, [(1, NOW, at(360), 2, 5.0, 3.0)])


def test_backlog_runs_in_bounded_batches_and_future_samples_do_not_advance_watermark(
    warehouse,
):
    job = interfaces.group_error_bursts
    columns = "interface_id sample_ts in_errors"
    harness = StreamHarness(
        warehouse, job, ["error_samples"], {}, lateness=60, batch_bytes=1
    )
    for second in (0, 300, 600):
        harness.arrive(second, columns, (1, at(second), 2.0), (2, at(DAY), 1.0))
    harness.arrive(HOUR, columns, (1, at(HOUR), 0.0))
    batch_sizes = [
        batch.numInputRows
        for batch in harness.run().recentProgress
        if batch.numInputRows
    ]
    assert batch_sizes == [2, 2, 2, 1]
    bursts_df = warehouse.stream_output(interfaces.BURST_TABLE, interfaces.BURST_SCHEMA)
    assert_rows_equal(bursts_df, [(1, NOW, at(600), 3, 6.0, 2.0)])


def test_replay_in_small_batches_loses_no_rows(spark, small_tables, monkeypatch):
    bytes_per_core = 15_000 // spark.sparkContext.defaultParallelism
    monkeypatch.setattr(context, "BATCH_BYTES_PER_CORE", bytes_per_core)
    assert_matches_sql(interfaces.stream_error_bursts, spark, small_tables)


def test_tenant_board_counts_distinct_nodes_and_does_not_update_closed_hours(
    warehouse, caplog
):
    job = board.feed_tenant_board
    columns = "node_id sample_ts availability"
    harness = StreamHarness(
        warehouse, job, ["response_samples"], network([1, 2], []), lateness=60
    )
    harness.deliver(columns, (1, at(-9), 0.0))
    harness.deliver(columns, (1, at(-9), 0.0), (1, at(-5), 0.0), (3, at(3 * HOUR), 0.0))
    harness.deliver(columns, (2, at(-9), 0.0))
    assert_rows_equal(
        board.tenant_board(harness.warehouse), [("AZUL", NOW, 2, 1, 1, None)]
    )
    assert "1 rows came too late" in caplog.text


def test_change_detection_reads_expiring_state_instead_of_change_log(warehouse):
    harness = StreamHarness(
        warehouse, status.log_changes, ["response_samples"], {}, lateness=0
    )
    columns = "node_id sample_ts availability"
    change_log = status.open_change_log(warehouse)
    harness.deliver(
        columns, (1, NOW, 100.0), (2, NOW, 100.0), (3, at(9), 0.0), (None, at(60), 0.0)
    )
    (first_label,) = change_log.labels()
    # Corrupt the files so that any batch reading this log partition fails.
    for file in Path(change_log.folder(first_label).path).glob("*.parquet"):
        file.write_bytes(b"made unreadable on purpose")

    later_samples = [
        (1, at(DAY), 100.0),
        (1, at(DAY + 1), 100.0),
        (3, at(DAY + 2), 0.0),
    ]
    harness.deliver(columns, *later_samples, (None, at(DAY + 60), 0.0))
    assert_rows_equal(
        change_log.read(change_log.labels()[1:]), [(1, 100, at(DAY + 1), "new")]
    )
    state_df = status.open_status_state(reopened(warehouse)).read()
    assert_rows_equal(
        state_df.select("nodo_id", "fecha_movimiento"), [(1, at(DAY + 1)), (3, at(9))]
    )


def test_crash_between_log_and_state_writes_does_not_duplicate_entries(
    warehouse, monkeypatch
):
    harness = StreamHarness(
        warehouse, status.log_changes, ["response_samples"], {}, lateness=0
    )
    columns = "node_id sample_ts availability"
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(status, "next_state", fail)
        harness.deliver(columns, (1, NOW, 100.0), (1, at(60), 100.0))
    harness.deliver(columns, (1, at(120), 0.0), (1, at(180), 0.0))
    assert_rows_equal(
        status.open_change_log(warehouse).read().select("reason"),
        [("new",), ("changed",)],
    )


@pytest.mark.parametrize(("chosen", "expected"), [(None, 3), (5, 5)])
def test_state_partition_count_follows_config_instead_of_core_count(
    spark, warehouse, chosen, expected
):
    job = interfaces.keep_latest_per_window
    harness = StreamHarness(
        warehouse, job, ["traffic_samples"], {}, 60, state_partitions=chosen
    )
    with session_config(spark, {context.SHUFFLE_PARTITIONS_SETTING: 3}):
        harness.deliver("node_id interface_id sample_ts", (1, 1, NOW))
    harness.options = {"state_partitions": 2}
    harness.pass_time(HOUR)
    metadata_df = spark.read.load(
        harness.context.checkpoint("window_traffic").path, "state-metadata"
    )
    assert_rows_equal(metadata_df.select("numPartitions"), [(expected,)])
    assert interfaces.window_traffic(warehouse).read().count() == 2


def test_closed_windows_are_evicted_from_state_once_and_not_broadcast(
    warehouse, monkeypatch, capsys
):
    original_append_sink = interfaces.append_sink

    def explain_and_append(df, *args):
        df.explain()
        original_append_sink(df, *args)

    monkeypatch.setattr(interfaces, "append_sink", explain_and_append)
    harness = StreamHarness(
        warehouse, interfaces.keep_latest_per_window, ["traffic_samples"], {}, 60
    )
    samples = [(1, interface_id, at(100)) for interface_id in range(20)]
    query = harness.deliver(
        "node_id interface_id sample_ts", *samples, (1, 1, at(HOUR))
    )
    assert interfaces.window_traffic(warehouse).read().count() == 20
    assert (
        sum(batch.stateOperators[0].numRowsRemoved for batch in query.recentProgress)
        == 20
    )
    plan = capsys.readouterr().out
    assert "Join" in plan and "Broadcast" not in plan
