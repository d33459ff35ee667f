"""End-to-end tests for the CLI commands."""

import shutil
from pathlib import Path

import pytest

from pollhouse import cli
from pollhouse.jobs.feeds import CPU
from pollhouse.jobs.polls import cpu_poll_load
from tests.building import NOW, at, table
from tests.comparing import assert_rows_equal


@pytest.fixture
def command(spark, monkeypatch, warehouse, small_tables):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)

    def run_cli(*args, inputs=small_tables, use_warehouse=True):
        common_args = [
            "--inputs",
            inputs,
            "--tenant",
            "AZUL",
            "--run-time",
            "2024-03-11T19:00-06:00",
        ]
        warehouse_args = ["--warehouse", warehouse.root.path] if use_warehouse else []
        return cli.main([*map(str, args), *common_args, *warehouse_args])

    return run_cli


def test_load_exits_nonzero_until_job_succeeds(command, warehouse, tmp_path):
    assert command("load", "--job", "cpu", inputs=str(tmp_path / "nowhere")) == 1
    assert command("load", "--job", "cpu") == 0
    assert_rows_equal(
        warehouse.read(CPU.history).select("fecha_creacion").distinct(), [(NOW,)]
    )


def test_dry_run_prints_row_counts(command, capsys):
    assert command("dry-run", use_warehouse=False) == 0
    assert "row_count" in capsys.readouterr().out


def test_backfill_accepts_custom_period(command, warehouse):
    assert (
        command("backfill", "cpu", "--first", "2024-03-12T00:40", "--period", 600) == 0
    )
    assert CPU.long(warehouse).labels() == [
        "20240312T004000",
        "20240312T005000",
        "20240312T010000",
    ]
    assert_rows_equal(warehouse.read(CPU.short_history), warehouse.read(CPU.history))
    compact_args = ["--warehouse", warehouse.root.path, "--run-time", "2024-03-13"]
    assert cli.main(["compact", "cpu", *compact_args]) == 0
    assert len(warehouse.read(CPU.history).inputFiles()) == 1


@pytest.mark.parametrize(
    "name", ["current_traffic", "current_incidents", "ticket_states", "cpu_hourly"]
)
def test_repeated_refresh_adds_no_rows(command, warehouse, name):
    assert command("refresh", name) == 0
    row_count = warehouse.read(name).count()
    assert command("refresh", name) == 0
    assert warehouse.read(name).count() == row_count > 0


def test_repair_loads_late_arriving_samples(command, warehouse, small_tables, tmp_path):
    for name in ("node_properties", "node_catalog"):
        shutil.copy(f"{small_tables}/{name}.parquet", tmp_path)
    table("cpu_samples", "").write.parquet(f"{tmp_path}/cpu_samples.parquet")
    assert command("load", "--job", "cpu", inputs=str(tmp_path)) == 0
    late_input = f"cpu_samples={small_tables}/cpu_samples.parquet"
    assert command("repair", "cpu", "--late", late_input) == 0
    assert_rows_equal(
        warehouse.read(CPU.short_history), cpu_poll_load(warehouse.spark, small_tables)
    )


def test_stream_updates_current_table_and_fold_compacts_changes(
    command, warehouse, tmp_path
):
    inbox = str(tmp_path / "inbox")
    for node_id in (1, 2):
        table(
            "cpu_samples", "node_id sample_ts", (node_id, at(-node_id))
        ).write.parquet(inbox, "append")
        assert command("stream", "current_cpu", "--inbox", f"cpu_samples={inbox}") == 0
    assert cli.main(["fold", "current_cpu", "--warehouse", warehouse.root.path]) == 0
    assert not [
        file
        for file in warehouse.read("current_cpu").inputFiles()
        if "changes-" in file
    ]
    assert_rows_equal(warehouse.read("current_cpu").select("nodo_id"), [(1,), (2,)])


def test_purge_retires_runs_before_cutoff(command, warehouse, capsys):
    command("load", "--job", "cpu")
    warehouse_args = ["--warehouse", warehouse.root.path]
    assert (
        cli.main(
            ["purge", CPU.short_history, "--before", "2024-03-13", *warehouse_args]
        )
        == 0
    )
    assert warehouse.read(CPU.short_history).isEmpty()
    assert cli.main(["retired", *warehouse_args]) == 0
    assert f"{CPU.short_history}/data-" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="keeps its rows"):
        cli.main(["purge", CPU.history, "--before", "2024-03-13", *warehouse_args])


def test_reconcile_prints_csv_output_directory(command, tmp_path, capsys):
    (tmp_path / "export.txt").write_text("01|Ana\n")
    assert command("reconcile", tmp_path / "export.txt") == 0
    (csv_path,) = Path(capsys.readouterr().out.strip()).glob("*.csv")
    assert csv_path.read_text().startswith('"bp","nombre"')


def test_heartbeat_triggers_first_streaming_run(command, warehouse, tmp_path):
    inbox = str(tmp_path / "inbox")
    assert cli.main(["heartbeat", inbox, "--run-time", "2024-03-12T01:02"]) == 0
    assert (
        command("stream", "cpu", "--inbox", f"cpu_samples={inbox}", "--lateness", 60)
        == 0
    )
    assert CPU.long(warehouse).labels() == ["20240312T010000"]


def test_named_query_can_be_run_and_listed(spark, command, tmp_path, capsys):
    assert command("query", "extract_counts", "--output", tmp_path / "result") == 0
    assert spark.read.parquet(str(tmp_path / "result")).count() == 3
    assert cli.main(["list"]) == 0
    assert "extract_counts" in capsys.readouterr().out
