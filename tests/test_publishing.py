"""Tests for exports published to fixed paths, as non-Spark readers see them across runs."""

import csv
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pollhouse.jobs.feeds import CPU
from pollhouse.jobs.maintenance import KeyedTable
from pollhouse.jobs.polls import load_poll
from pollhouse.jobs.publishing import FORMATS, publish_audit_copy, publish_table
from pollhouse.session import session_config
from pollhouse.sources.tables import PARQUET
from tests.building import at, make_df, network, reopened, make_run_settings
from tests.comparing import assert_rows_equal
from tests.measuring import stopping_after


def pairs(*rows):
    return make_df("id long, value long", rows)


def files(warehouse, name):
    return sorted(
        Path(warehouse.root.path, "published", name).glob(f"*{Path(name).suffix}")
    )


def parquet_rows(path):
    return [tuple(row.values()) for row in pq.read_table(path).to_pylist()]


def read_published_pairs(warehouse):
    return parquet_rows(f"{warehouse.root}/published/pairs.parquet")


def test_each_run_replaces_export_and_retains_previous_versions(warehouse):
    for value in range(3):
        run_warehouse = reopened(warehouse)
        run_warehouse.store("pairs", pairs((1, value)))
        publish_table(run_warehouse, "pairs", PARQUET)
        assert read_published_pairs(warehouse) == [(1, value)]
    retired_paths = [path for path in warehouse.retired() if "/published/" in path]
    assert sorted(map(parquet_rows, retired_paths)) == [[(1, 0)], [(1, 1)]]


def test_table_is_republished_only_when_changed(warehouse):
    keyed_table = KeyedTable(warehouse.table("pairs", pairs().schema), "id")
    keyed_table.replace(pairs((1, 1), (2, 2)))
    publish_table(warehouse, "pairs", PARQUET)
    files_before = files(warehouse, "pairs.parquet")
    publish_table(reopened(warehouse), "pairs", PARQUET)
    assert files(warehouse, "pairs.parquet") == files_before
    keyed_table.update(pairs((2, 5)))
    publish_table(reopened(warehouse), "pairs", PARQUET)
    assert_rows_equal(read_published_pairs(warehouse), [(1, 1), (2, 5)])


@pytest.mark.parametrize("moves", [0, 1])
def test_next_run_recovers_from_crash_at_either_rename(warehouse, monkeypatch, moves):
    export = warehouse.outlet("pairs", PARQUET)
    export.replace(pairs((1, 1)), "old")
    with stopping_after(monkeypatch, moves):
        export.replace(pairs((1, 2)), "new")
    (old_path,) = warehouse.retired() if moves else [export.location.path]
    assert parquet_rows(old_path) == [(1, 1)]
    assert (
        reopened(warehouse).outlet("pairs", PARQUET).replace(pairs((1, 2)), "new") == 1
    )
    assert read_published_pairs(warehouse) == [(1, 2)]


def test_failed_write_preserves_previous_export(warehouse):
    export = warehouse.outlet("pairs", PARQUET)
    export.replace(pairs((1, 1)))
    with pytest.raises(Exception, match="on purpose"):
        export.replace(
            pairs((1, 2)).withColumn("value", F.raise_error("on purpose").cast("long"))
        )
    assert read_published_pairs(warehouse) == [(1, 1)]
    assert (warehouse.root / "published").names() == ["pairs.parquet"]


def test_export_does_not_overwrite_unmanaged_files(warehouse):
    export = warehouse.outlet("pairs", PARQUET)
    (export.location / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        export.replace(pairs((1, 1)))
    assert export.location.names() == ["notes.txt"]


@pytest.mark.parametrize("name", FORMATS)
@pytest.mark.parametrize("count", [0, 3])
def test_values_round_trip_in_every_format(warehouse, name, count):
    rows = [
        (2**63 - 1, 1e-310, ' "é",\\\r\n ', at(1e-6)),
        (0, 0.1, "x", at(0)),
        (1, *[None] * 3),
    ]
    input_df = make_df(
        "id long, rate double, note string, time timestamp_ntz", rows[:count]
    )
    warehouse.store("notes", input_df)
    assert_rows_equal(
        publish_table(warehouse, "notes", FORMATS[name]).read(input_df.schema), input_df
    )


def test_sorted_export_is_descending_across_files(spark, warehouse):
    warehouse.store("pairs", pairs((0, None), *((n, n * 7 % 50) for n in range(200))))
    publish_table(warehouse, "pairs")
    with session_config(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        publish_table(warehouse, "pairs", descending=["value"])
    lines_per_file = [
        path.read_text().splitlines() for path in files(warehouse, "pairs.csv")
    ]
    values = [row["value"] for lines in lines_per_file for row in csv.DictReader(lines)]
    assert len(lines_per_file) > 1
    assert values == [*(str(n // 4) for n in reversed(range(200))), ""]


def test_audit_export_contains_latest_non_empty_batch(warehouse):
    for second, node_ids, expected_ids in [
        (0, [], []),
        (300, [1], [1]),
        (600, [], [1]),
        (900, [2], [2]),
    ]:
        run_warehouse = reopened(warehouse)
        load_poll(
            CPU, network(node_ids, node_ids), run_warehouse, make_run_settings(second)
        )
        publish_audit_copy(CPU.name, run_warehouse)
        text = "".join(
            map(Path.read_text, files(warehouse, f"{CPU.history}_last_batch.json"))
        )
        assert [
            json.loads(line)["nodo_id"] for line in text.splitlines()
        ] == expected_ids
    history_df = publish_table(reopened(warehouse), CPU.history).read(CPU.schema)
    assert_rows_equal(history_df.select("nodo_id"), [(1,), (2,)])
