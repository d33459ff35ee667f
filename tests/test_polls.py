"""Tests for the poll jobs, their backfills, the status log and the load cycle."""

from datetime import timedelta
from functools import partial
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from pollhouse.jobs import cycle
from pollhouse.jobs.feeds import CPU, RESPONSE, TRAFFIC
from pollhouse.jobs.polls import load_poll
from pollhouse.jobs.snapshots import count_extract_rows_by_feed, build_snapshot
from pollhouse.jobs.status import import_status_log, status_changes, open_status_table
from pollhouse.jobs.status_replay import rebuild_status_log
from pollhouse.operators.lanes import PAIRS_SETTING
from pollhouse.operators.latest import latest_row_per_key
from pollhouse.operators.schedule import Schedule
from pollhouse.session import session_config, run_concurrently
from pollhouse.settings import DEFAULTS
from pollhouse.sources.inputs import ParquetInputs
from pollhouse.sources.layout import run_label
from pollhouse.sources.warehouse import Warehouse
from tests.building import (
    DAY,
    HOUR,
    NOW,
    at,
    fail,
    make_df,
    network,
    reopened,
    count_rows_on_disk,
    make_run_settings,
    table,
)
from tests.comparing import assert_rows_equal


def make_cpu_network(*samples):
    cpu_df = table("cpu_samples", "node_id sample_ts avg_load", *samples)
    return network(own=[1, 2], catalogued=[1, 3], cpu_samples=cpu_df)


def loaded(feed, inputs, columns, **overrides):
    snapshot_df = build_snapshot(
        feed, inputs, Schedule.once(NOW), make_run_settings(0, **overrides)
    )
    return snapshot_df.select(*columns.split())


def test_snapshot_filters_by_tenant_and_adds_placeholders_from_catalog():
    inputs = make_cpu_network(
        (1, at(-9), 5.0), (1, at(-5), None), (2, at(-5), 7.9), (3, at(-5), 9.0)
    )
    assert_rows_equal(
        loaded(CPU, inputs, "nodo_id fecha_origen avg_load_cpu"),
        [(1, at(-5), None), (2, at(-5), 7), (3, NOW, 0)],
    )


@pytest.fixture
def responding_nodes():
    response_rows = [(node, at(-10), 100.0, 0.0) for node in (1, 2)]
    cpu_keys = [(1, at(-159)), (1, at(139)), (2, at(-160)), (2, at(140))]
    return network(
        own=[1, 2],
        catalogued=[1, 2],
        response_samples=table(
            "response_samples",
            "node_id sample_ts availability percent_loss",
            *response_rows,
        ),
        cpu_samples=table(
            "cpu_samples",
            "node_id sample_ts min_load max_load",
            *((*key, 10.0, 90.0) for key in cpu_keys),
        ),
    )


@pytest.mark.parametrize(
    ("changes", "paired", "unpaired"),
    [
        ({}, (1, 100.0, 0, 90), (2, 0.0, 100, 0)),
        ({"require_cpu": False}, (1, 100.0, 0, 90), (2, 100.0, 0, None)),
        ({"legacy_mapping": True}, (1, 100.0, 0, 10), (2, 0.0, 100, 0)),
    ],
)
def test_response_requires_cpu_sample_within_time_band(
    responding_nodes, changes, paired, unpaired
):
    columns = "nodo_id availability porcent_loss max_load"
    assert_rows_equal(
        loaded(RESPONSE, responding_nodes, columns, **changes),
        [paired, paired, unpaired],
    )


def duplicate_feed_rows(inputs, num_copies):
    copy_index = F.explode(F.sequence(F.lit(1), F.lit(num_copies)))
    table_names = (RESPONSE.samples, CPU.samples)
    return inputs | {
        name: inputs[name].withColumn("copy", copy_index).drop("copy")
        for name in table_names
    }


@pytest.mark.parametrize("require_cpu", [True, False])
def test_counts_billions_of_join_pairs_without_materializing_them(
    responding_nodes, require_cpu
):
    counts_df = count_extract_rows_by_feed(
        duplicate_feed_rows(responding_nodes, 200_000),
        make_run_settings(0, require_cpu=require_cpu),
    )
    expected_pairs = 2 * 200_000**2 + (0 if require_cpu else 200_000)
    assert_rows_equal(
        counts_df, [("traffic", 0), ("response", expected_pairs), ("cpu", 400_000)]
    )


def test_join_pairs_of_skewed_node_are_spread_across_tasks(spark, responding_nodes):
    with session_config(spark, {PAIRS_SETTING: 2_000}):
        pairs_df = loaded(
            RESPONSE, duplicate_feed_rows(responding_nodes, 100), "nodo_id"
        ).where("nodo_id = 1")
        partition_sizes = [
            size
            for _, size in pairs_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) <= 2_000


def test_traffic_uses_local_time_and_only_catalogued_nodes_get_placeholders():
    input_columns = (
        "interface_id node_id sample_ts out_min_unicast_pkts out_max_unicast_pkts"
    )
    inputs = network(
        own=[1],
        catalogued=[2],
        traffic_samples=table(
            "traffic_samples", input_columns, (10, 1, at(-5), 1.5, 9.5)
        ),
        interface_catalog=table(
            "interface_catalog", "", (10, 2), (11, 2), (12, 3), (13, None)
        ),
    )
    output_columns = (
        "interface_id nodo_id fecha_origen out_min_unicast_pkts out_max_unicast_pkts"
    )
    sample = (10, 1, at(-6 * HOUR - 5))
    placeholder = (11, 2, at(-6 * HOUR), 0.0, 0.0)
    assert_rows_equal(
        loaded(TRAFFIC, inputs, output_columns), [(*sample, 1.5, 9.5), placeholder]
    )
    legacy_df = loaded(TRAFFIC, inputs, output_columns, legacy_mapping=True)
    assert_rows_equal(legacy_df, [(*sample, 9.5, 1.5), placeholder])


def test_load_writes_both_histories_and_audit_copies_idempotently(warehouse):
    inputs = make_cpu_network((1, at(-5), 5.0), (1, at(-5), 5.0))
    report = load_poll(CPU, inputs, warehouse, DEFAULTS)
    assert (report.extracted, report.missing, report.loaded) == (2, 1, 3)
    reopened_warehouse = reopened(warehouse)
    assert load_poll(CPU, inputs, reopened_warehouse, DEFAULTS) == report
    long_history_df = CPU.long(reopened_warehouse).read()
    assert long_history_df.count() == 3
    assert_rows_equal(CPU.short(reopened_warehouse).read(), long_history_df)
    for target in (CPU.history, CPU.short_history):
        assert_rows_equal(
            reopened_warehouse.audit_copy(target, CPU.schema).read(), long_history_df
        )


def test_failed_load_purges_nothing_and_resumes_without_inputs(warehouse, monkeypatch):
    inputs = make_cpu_network((1, at(-5), 5.0))
    old_label = run_label(at(-DAY - 1))
    new_label = run_label(NOW)
    load_poll(CPU, inputs, warehouse, make_run_settings(-DAY - 1))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="on purpose"):
        patch.setattr(CPU.short(warehouse), "write", fail)
        load_poll(CPU, inputs, warehouse, DEFAULTS)
    reopened_warehouse = reopened(warehouse)
    assert (
        CPU.long(reopened_warehouse).labels(),
        CPU.short(reopened_warehouse).labels(),
    ) == ([old_label, new_label], [old_label])
    load_poll(CPU, {}, reopened_warehouse, DEFAULTS)
    assert_rows_equal(
        CPU.short(reopened_warehouse).read(),
        CPU.long(reopened_warehouse).read([new_label]),
    )


def test_expired_runs_are_purged_only_from_short_history(warehouse):
    for seconds in (-DAY - 1, -DAY, 0):
        load_poll(CPU, make_cpu_network(), warehouse, make_run_settings(seconds))
    assert count_rows_on_disk(warehouse, CPU.history) == 6
    assert count_rows_on_disk(warehouse, CPU.short_history) == 4


def test_snapshot_prunes_date_partitions_outside_lookback(spark, tmp_path):
    # This run's lookback window crosses midnight.
    settings = make_run_settings(-HOUR + 60)
    unpartitioned_inputs = make_cpu_network(
        (1, at(-2 * DAY), 1.0), (1, at(-HOUR - 5), 2.0), (2, at(-HOUR + 5), 3.0)
    )
    for name in ("node_properties", "node_catalog"):
        unpartitioned_inputs[name].write.parquet(f"{tmp_path}/{name}.parquet")
    samples_df = unpartitioned_inputs[CPU.samples].selectExpr(
        "*", "date(sample_ts) AS sample_date"
    )
    samples_df.write.parquet(
        f"{tmp_path}/{CPU.samples}.parquet", partitionBy="sample_date"
    )

    partitioned_inputs = ParquetInputs(spark, str(tmp_path))
    schedule = Schedule.once(settings.run_time)
    snapshot_df = build_snapshot(CPU, partitioned_inputs, schedule, settings)
    assert not [file for file in snapshot_df.inputFiles() if "2024-03-10" in file]
    assert_rows_equal(
        snapshot_df, build_snapshot(CPU, unpartitioned_inputs, schedule, settings)
    )
    assert_rows_equal(
        partitioned_inputs[CPU.samples], unpartitioned_inputs[CPU.samples]
    )
    assert (
        build_snapshot(
            CPU, partitioned_inputs, Schedule.once(at(9 * DAY)), settings
        ).count()
        == 2
    )


def test_only_new_and_changed_statuses_are_logged():
    log_rows = [(1, 100), (2, 100), (4, 99), (5, None)]
    batch_rows = [
        (1, 100.0),
        (2, 0.0),
        (3, 100.0),
        (4, 99.9),
        (5, 0.0),
        (6, 99.2),
        (6, 99.7),
        (6, 99.7),
    ]
    changes_df = status_changes(
        make_df("nodo_id long, availability double", batch_rows),
        table(
            "status_log", "", *((*row, at(-60)) for row in log_rows), (1, 0, at(-61))
        ),
        NOW,
    )
    assert_rows_equal(
        changes_df, [(2, 0, NOW), (3, 100, NOW), (6, 99, NOW), (6, 99, NOW)]
    )


def test_unchanged_status_is_logged_again_one_run_after_expiry(warehouse):
    inputs = network(
        [], [1], status_log=table("status_log", "", (1, 0, at(-25 * HOUR)))
    )
    import_status_log(inputs, warehouse)
    for _ in range(2):
        load_poll(RESPONSE, inputs, warehouse, DEFAULTS)
        assert open_status_table(warehouse).read().isEmpty()
    load_poll(RESPONSE, inputs, warehouse, make_run_settings(240))
    assert_rows_equal(open_status_table(warehouse).read(), [(1, 0, at(240))])


def test_rebuilt_status_log_matches_incremental_loads(spark, warehouse, awkward_tables):
    inputs = dict(ParquetInputs(spark, awkward_tables))
    incremental_warehouse = Warehouse(spark)
    # A rebuild and incremental loads are only expected to match when samples have no timestamp ties.
    deduplicated_df = latest_row_per_key(
        inputs[RESPONSE.samples], ["node_id", "sample_ts"], ["availability"]
    )
    inputs[RESPONSE.samples] = deduplicated_df
    overrides = {"retention": timedelta(minutes=30)}
    for hours in (-3, -2, -1, 0):
        load_poll(
            RESPONSE,
            inputs,
            incremental_warehouse,
            make_run_settings(hours * HOUR, **overrides),
        )
    hourly_schedule = Schedule(at(-3 * HOUR), NOW, timedelta(hours=1))
    rebuild_status_log(
        inputs, warehouse, [hourly_schedule], make_run_settings(0, **overrides)
    )
    assert_rows_equal(
        open_status_table(warehouse).read(),
        open_status_table(incremental_warehouse).read(),
    )


def test_cycle_tolerates_job_failure_and_retries_only_failed_job(warehouse):
    inputs = make_cpu_network((1, at(-5), 5.0))
    jobs = ["cpu", "tickets"]
    incomplete_inputs = {name: df for name, df in inputs.items() if name != "help_desk"}
    columns = ["job", "attempt", "state", "loaded"]
    cpu_record = ("cpu", 1, "finished", 2)
    records_df = cycle.run_cycle(incomplete_inputs, warehouse, DEFAULTS, jobs)
    assert_rows_equal(
        records_df.select(columns), [cpu_record, ("tickets", 1, "failed", None)]
    )
    executed_jobs = []
    records_df = cycle.run_cycle(
        inputs, reopened(warehouse), DEFAULTS, jobs, after_load=executed_jobs.append
    )
    assert executed_jobs == ["tickets"]
    assert_rows_equal(
        records_df.select(columns), [cpu_record, ("tickets", 2, "finished", 0)]
    )


def test_cycles_for_different_jobs_can_run_concurrently(spark, warehouse):
    inputs = make_cpu_network((1, at(-5), 5.0))
    load_barrier = Barrier(2, timeout=300)

    def run_job(job):
        cycle.run_cycle(
            inputs, reopened(warehouse), DEFAULTS, [job], lambda _: load_barrier.wait()
        )

    run_concurrently(spark, [partial(run_job, "cpu"), partial(run_job, "response")])
    records_df = warehouse.read("load_runs").select("job", "state", "loaded")
    assert_rows_equal(records_df, [("cpu", "finished", 2), ("response", "finished", 2)])
