"""Tests for table storage: atomic commits, retention purges, keyed updates and file cleanup."""

from contextlib import ExitStack
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pollhouse.jobs.maintenance import KeyedTable, purge, refresh_derived_table
from pollhouse.schemas import LONG, TIME, build_schema
from pollhouse.session import session_config
from pollhouse.sources import scratch, tables
from pollhouse.sources.inputs import SchemaMismatch, read_input
from pollhouse.sources.layout import partition_by_day
from pollhouse.sources.locations import ManagedFolder
from pollhouse.sources.sinks import append_sink, audit_sink
from tests.building import DAY, at, fail, make_df, reopened, count_rows_on_disk
from tests.comparing import assert_rows_equal
from tests.measuring import listings, measured

PAIR_SCHEMA = build_schema((LONG, "id value"))
TIME_SCHEMA = build_schema((TIME, "time"))


def pairs(*rows):
    return make_df(PAIR_SCHEMA, rows)


def make_failing_df(spark):
    value = F.when(F.col("id") < 3, F.col("id")).otherwise(
        F.raise_error("stopped on purpose")
    )
    return spark.range(4, numPartitions=4).withColumn("value", value)


def test_append_is_idempotent_per_label_and_returns_original_counts(warehouse):
    table = warehouse.batches("pairs", PAIR_SCHEMA)
    conditions = {"large": F.col("value") > 5}
    first_counts = append_sink(pairs((1, 1), (1, 9)), table, "a", conditions)
    assert (
        first_counts
        == append_sink(pairs((2, 2)), table, "a", conditions)
        == {"rows": 2, "large": 1}
    )
    assert_rows_equal(table.read(), [(1, 1), (1, 9)])


def test_batches_are_plain_partitioned_parquet(spark, warehouse):
    table = warehouse.batches("pairs", PAIR_SCHEMA)
    table.append(pairs((1, 1)), "a")
    assert_rows_equal(spark.read.parquet(table.location.path), [(1, 1, "a")])


def test_failed_append_leaves_no_files(spark, warehouse):
    table = warehouse.batches("pairs", PAIR_SCHEMA)
    with pytest.raises(PySparkException):
        table.append(make_failing_df(spark), "a")
    assert table.location.names() == []


def test_append_rejects_mismatched_column_types(warehouse):
    with pytest.raises(TypeError, match="bigint"):
        warehouse.batches("pairs", PAIR_SCHEMA).append(
            make_df("id long, value string", [(1, "1")]), "a"
        )


def test_failed_refresh_is_logged_and_preserves_existing_data(spark, warehouse, caplog):
    table = warehouse.table("pairs", PAIR_SCHEMA)
    assert refresh_derived_table(table, lambda: pairs((1, 1)))
    assert not refresh_derived_table(table, lambda: make_failing_df(spark))
    assert "refresh failed" in caplog.text
    assert_rows_equal(reopened(warehouse).table("pairs", PAIR_SCHEMA).read(), [(1, 1)])
    assert count_rows_on_disk(warehouse, "pairs") == 1


def test_reader_keeps_its_snapshot_after_replace(warehouse):
    table = warehouse.store("pairs", pairs((1, 1)))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("value", F.col("value") + 1))
    assert_rows_equal(snapshot_df, [(1, 1)])
    assert_rows_equal(table.read(), [(1, 2)])


def test_stale_writer_fails_on_commit_conflict(warehouse):
    stale_table = warehouse.store("pairs", pairs((1, 1)))
    reopened(warehouse).store("pairs", pairs((2, 2)))
    with pytest.raises(FileExistsError):
        stale_table.replace(pairs((3, 3)))
    assert_rows_equal(reopened(warehouse).table("pairs", PAIR_SCHEMA).read(), [(2, 2)])


def test_files_from_earlier_runs_are_listed_as_retired_but_not_vacuumed(warehouse):
    (old_folder,) = warehouse.store("pairs", pairs((1, 1))).folders()
    reopened_warehouse = reopened(warehouse)
    table = reopened_warehouse.store("pairs", pairs((2, 2)))
    table.vacuum()
    assert Path(old_folder).exists()
    assert str(Path(old_folder).parent) in reopened_warehouse.retired()
    assert not any(
        table.folders()[0].startswith(path) for path in reopened_warehouse.retired()
    )


def test_table_open_listing_cost_stays_flat_after_ten_thousand_versions(
    warehouse, monkeypatch
):
    def measure_listing_sizes(num_versions):
        table = warehouse.store(f"pairs{num_versions}", pairs((1, 1)))
        first_version_path = Path(table.location.path, tables._get_version_path(1))
        for version in range(2, num_versions):
            version_path = Path(table.location.path, tables._get_version_path(version))
            version_path.parent.mkdir(parents=True, exist_ok=True)
            version_path.hardlink_to(first_version_path)
        reopened(warehouse).store(f"pairs{num_versions}", pairs((2, 2)))
        with listings(monkeypatch) as dir_listings:
            table = reopened(warehouse).table(f"pairs{num_versions}", PAIR_SCHEMA)
        assert table.version == num_versions
        assert_rows_equal(table.read(), [(2, 2)])
        return [len(names) for names in dir_listings.values()]

    assert measure_listing_sizes(10) == [1, 1, 10]
    assert measure_listing_sizes(10_009) == [2, 1, 10]


def test_crash_before_commit_rename_does_not_hide_latest_version(warehouse):
    table = warehouse.store("pairs", pairs((1, 1)))
    Path(table.location.path, tables._get_version_path(10_000)).parent.mkdir(
        parents=True
    )
    assert_rows_equal(warehouse.read("pairs"), [(1, 1)])


def test_purge_drops_expired_partitions_and_rewrites_only_boundary_partition(warehouse):
    retained_rows = [(at(-DAY),), (at(0),), (datetime.max,), (None,)]
    expired_rows = [(at(-DAY - 1e-6),), (at(-3 * DAY),), (datetime.min,)]
    table = warehouse.store(
        "times",
        make_df(TIME_SCHEMA, retained_rows + expired_rows),
        partition_by_day("time"),
    )
    untouched_folders = table.folders(["20240312", "undated"])
    assert purge(table, "time", at(-DAY)) == 3
    assert purge(table, "time", at(-DAY)) == 0
    assert_rows_equal(table.read(), retained_rows)
    assert count_rows_on_disk(warehouse, "times") == len(retained_rows)
    assert table.folders(["20240312", "undated"]) == untouched_folders


def test_interrupted_purge_loses_no_data_and_can_be_retried(warehouse, monkeypatch):
    rows = [(at(-2 * DAY),), (at(-DAY - 1),), (at(-DAY),)]
    table = warehouse.store(
        "times", make_df(TIME_SCHEMA, rows), partition_by_day("time")
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="on purpose"):
        patch.setattr(ManagedFolder, "publish", fail)
        purge(table, "time", at(-DAY))
    table = reopened(warehouse).table("times", TIME_SCHEMA)
    assert_rows_equal(table.read(), rows)
    assert purge(table, "time", at(-DAY)) == 2


def test_purge_rejects_table_not_partitioned_by_time(warehouse):
    keyed_table = KeyedTable(warehouse.table("pairs", PAIR_SCHEMA), "id")
    keyed_table.replace(pairs((1, 1)))
    with pytest.raises(ValueError, match="not labelled by time"):
        purge(keyed_table.table, "value", at(0))


def test_keyed_changes_rewrite_only_affected_partitions(warehouse):
    keyed_table = KeyedTable(warehouse.table("pairs", PAIR_SCHEMA), "id")
    keyed_table.replace(pairs((1, 1), (2, 2), (5_000_001, 3), (9_000_001, 4)))
    folders_before = set(keyed_table.table.folders())
    keyed_table.update(pairs((2, None), (3, 7)))
    assert set(keyed_table.table.folders()) == folders_before
    keyed_table.fold()
    assert (
        len(folders_before) == 3
        and len(folders_before & set(keyed_table.table.folders())) == 2
    )
    keyed_table.delete(pairs((5_000_001, 0), (None, 0)))
    assert_rows_equal(keyed_table.read(), [(1, 1), (2, None), (9_000_001, 4)])


def test_upsert_returns_counts_and_ignores_stale_and_duplicate_rows(warehouse):
    keyed_table = KeyedTable(warehouse.table("pairs", PAIR_SCHEMA), "id")

    def upsert_and_count(*rows):
        counts = keyed_table.upsert(pairs(*rows), ["value"])
        return counts["inserted"], counts["updated"]

    assert upsert_and_count((1, 5), (1, 4), (2, 5)) == (2, 0)
    assert upsert_and_count((1, 3), (2, 6), (2, 6), (7_000_000, 1)) == (1, 1)
    assert upsert_and_count((2, 6), (7_000_000, 1)) == (0, 0)
    assert upsert_and_count() == (0, 0)
    assert_rows_equal(keyed_table.read(), [(1, 5), (2, 6), (7_000_000, 1)])


def test_small_upsert_does_not_shuffle_unchanged_rows(spark, warehouse):
    keyed_table = KeyedTable(warehouse.table("pairs", PAIR_SCHEMA), "id")
    keyed_table.replace(pairs(*((row_id, 1) for row_id in range(5000))))
    for operation in (
        lambda: keyed_table.upsert(pairs((7, 2)), ["value"]),
        keyed_table.fold,
    ):
        with measured(spark) as row_counts:
            operation()
        assert 0 < row_counts["shuffled"] < 20
    assert_rows_equal(keyed_table.read().groupBy("value").count(), [(1, 4999), (2, 1)])


def test_audit_copy_contains_latest_non_empty_batch(warehouse):
    audit_copy = warehouse.audit_copy("pairs", PAIR_SCHEMA)
    for label, batch_df in [
        ("1", pairs((1, 1))),
        ("3", pairs((3, None))),
        ("4", pairs()),
    ]:
        audit_sink(batch_df, audit_copy, label)
    audit_sink(pairs((2, 2)), audit_copy, "2")
    assert_rows_equal(audit_copy.read(), [(3, None)])


def test_read_input_rejects_missing_schema_column(spark, tmp_path):
    make_df("node_id long", [(1,)]).write.parquet(
        str(tmp_path / "node_catalog.parquet")
    )
    with pytest.raises(SchemaMismatch, match="site_code"):
        read_input(spark, str(tmp_path), "node_catalog")


def test_scratch_folder_uses_configured_checkpoint_dir(spark, tmp_path):
    scratch.get_scratch_root(spark)
    with session_config(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}
    ):
        with session_config(spark, {scratch.CHECKPOINT_SETTING: str(tmp_path)}):
            assert (
                Path(scratch.create_scratch_folder(spark, "work").path).parent
                == tmp_path
            )


def test_overlapping_shuffle_cleanup_contexts_restore_session_config(spark):
    first_context, second_context = (
        scratch._enable_shuffle_cleanup(spark) for _ in range(2)
    )
    with session_config(
        spark, {scratch._SHUFFLE_CLEANUP_SETTING: False}
    ), ExitStack() as stack:
        with first_context:
            stack.enter_context(second_context)
        assert spark.conf.get(scratch._SHUFFLE_CLEANUP_SETTING) == "true"
        stack.close()
        assert spark.conf.get(scratch._SHUFFLE_CLEANUP_SETTING) == "false"


def test_scratch_root_does_not_fall_back_to_local_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))
