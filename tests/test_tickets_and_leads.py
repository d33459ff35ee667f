"""Tests for the side outputs of the ticket, lead, extract and intake jobs.

All names, numbers and malformed lines are synthetic test data.
"""

import csv
from math import nan

import pytest

from pollhouse.functions.times import to_epoch_seconds
from pollhouse.jobs import current, extracts, intake, leads
from pollhouse.jobs.feeds import CPU
from pollhouse.schemas import INPUT_SCHEMAS
from pollhouse.sources.delimited import read_csv, read_lines, write_lines
from tests.building import DAY, at, make_df, network, reopened, make_run_settings, table
from tests.comparing import assert_rows_equal


def help_desk(*rows):
    columns = "incident_number last_modified_date organization submit_date detailed_description"
    rows = (
        (number, 1, "AZUL", to_epoch_seconds(at(offset)), text)
        for number, offset, text in rows
    )
    return table("help_desk", columns, *rows)


@pytest.fixture
def incidents():
    return help_desk(
        ("a", -301, "ID 1"), ("b", -300, "ID 000"), ("c", 0, "nada"), ("d", 1, None)
    )


def test_edits_update_tracked_incidents_and_are_persisted(warehouse):
    columns = "incident_number last_modified_date priority assignee"
    initial_df = table("help_desk", columns, ("a", 1, 1, "Ana"), ("b", 1, 1, "Ana"))
    edits_df = table(
        "help_desk", columns, ("a", 2, 3, "Eva"), ("a", 3, 3, None), ("c", 2, 3, "Eva")
    )
    current.track_incidents(initial_df, warehouse)
    current.apply_incident_edits(edits_df, warehouse)
    tracked_df = current.tracked_incidents(warehouse).read()
    assert_rows_equal(
        tracked_df.select("incident_number", "priority", "assignee", "updated"),
        [("a", 1, None, True), ("b", 1, "Ana", False)],
    )
    assert warehouse.read("tracked_incidents_last_edits").count() == 2


def test_current_cpu_update_is_idempotent(warehouse):
    columns = "node_id sample_ts avg_load total_memory"
    initial_df = table(
        "cpu_samples", columns, (1, at(0), 1.0, 8.0), (1, at(0), 2.0, 9.0)
    )
    updates_df = table(
        "cpu_samples", columns, (1, at(5), nan, 64.0), (2, at(5), 3.0, 64.0)
    )
    current.CURRENT_CPU.initialise(initial_df, warehouse)
    for _ in range(2):
        current.CURRENT_CPU.update(updates_df, warehouse)
        expected = [(1, at(5), None, None, memory, True) for memory in (8.0, 9.0)]
        assert_rows_equal(warehouse.read("current_cpu"), expected)


def test_refresh_includes_rarely_polled_and_new_nodes(warehouse):
    samples = [
        (1, at(-500), 1.0),
        (1, at(100), 2.0),
        (2, at(200), 3.0),
        (1, at(700), 9.0),
    ]
    inputs = {
        "cpu_samples": table("cpu_samples", "node_id sample_ts avg_load", *samples)
    }
    refreshed_rows = [(1, 2.0, True), (2, 3.0, False)]
    for seconds, expected in [
        (0, [(1, 1.0, False)]),
        (650, refreshed_rows),
        (0, refreshed_rows),
    ]:
        current.CURRENT_CPU.refresh(
            inputs, reopened(warehouse), make_run_settings(seconds)
        )
        assert_rows_equal(
            warehouse.read("current_cpu")["nodo_id", "avg_load", "updated"], expected
        )


def test_invalid_leads_are_quarantined_unchanged(warehouse):
    rows = [(1, " ", " 007 ", None), (2, " ", "99.9", "N/D")]
    counts = leads.load_leads(
        table("leads", "lead_id nombre status cp", *rows), warehouse
    )
    assert counts == {"read": 2, "loaded": 1, "rejected": 1}
    columns = ["lead_id", "nombre", "status", "cp"]
    assert_rows_equal(warehouse.read("leads_clean").select(columns), [(1, None, 7, 0)])
    quarantined_df = warehouse.read("leads_quarantine").select(
        *columns, "offending_columns"
    )
    assert_rows_equal(quarantined_df, [(*rows[1], ["status", "cp"])])


LINES = ['01|"a|""b"""|web|3', "02|Ana|web|tres", '03|A"na', "", "|sin cuenta"]


def test_malformed_lines_are_quarantined_with_raw_text(warehouse):
    extracts.load_extract(table("lead_extract", "", *enumerate(LINES)), warehouse)
    typed_df = warehouse.read("extract_typed").select("bp", "nombre", "intentos")
    assert_rows_equal(typed_df, [("01", 'a|"b"', 3), (None, "sin cuenta", None)])
    expected_quarantine = [(1, LINES[1], "bad_value"), (2, LINES[2], "rejected")]
    assert_rows_equal(warehouse.read("extract_quarantine"), expected_quarantine)


def test_export_files_are_reconciled_and_rejects_persisted(spark, warehouse, tmp_path):
    write_lines(
        make_df("line_text string", [(line,) for line in LINES]),
        str(tmp_path / "export"),
    )
    accounts_df = table(
        "account_master", "num_cliente", ("01",), ("01",), ("2",), ("",), (None,)
    )
    lines_df = read_lines(spark, str(tmp_path / "export"))
    result, matched_count = extracts.reconcile_lines(lines_df, accounts_df, warehouse)
    assert matched_count == 2
    assert_rows_equal(
        result.read().select("bp", "revision"),
        [("01", "SI"), ("01", "SI"), ("02", None), ("SIN INFORMACION", None)],
    )
    assert_rows_equal(warehouse.read("reconciliation_rejects"), [(LINES[2],)])


def test_read_csv_infers_schema_when_none_is_given(spark, tmp_path):
    (tmp_path / "file.csv").write_bytes(b'id|name|amount\r\n1|"a|b"|1.5\r\n2||2\r\n')
    df = read_csv(spark, str(tmp_path), "|")
    assert df.dtypes == [("id", "int"), ("name", "string"), ("amount", "double")]
    assert_rows_equal(df, [(1, "a|b", 1.5), (2, None, 2.0)])


def test_every_sample_is_either_valid_or_quarantined_unchanged(warehouse):
    valid_rows = [(1, at(0), 5.0, None)]
    invalid_rows = {
        "no_key": (None, None, nan, 1.0),
        "no_time": (1, None, nan, 1.0),
        "not_finite": (1, at(0), nan, -1.0),
        "negative": (1, at(0), 200.0, -1.0),
        "over_100": (1, at(0), 200.0, 1.0),
        "min_above_max": (1, at(0), 2.0, 1.0),
    }
    columns = INPUT_SCHEMAS["cpu_samples"].names[:4]
    samples_df = table(
        "cpu_samples", " ".join(columns), *valid_rows, *invalid_rows.values()
    )
    intake.validate_feed(CPU, {"cpu_samples": samples_df}, warehouse)
    assert_rows_equal(warehouse.read("cpu_samples_valid").select(columns), valid_rows)
    quarantined_df = warehouse.read("cpu_samples_quarantine").select(
        *columns, "verdict"
    )
    assert_rows_equal(
        quarantined_df, [(*row, reason) for reason, row in invalid_rows.items()]
    )


def test_unify_feeds_overwrites_only_the_affected_feed_and_day_partition(warehouse):
    def make_inputs(*cpu_rows):
        return network(
            [],
            [],
            cpu_samples=table("cpu_samples", "node_id sample_ts", *cpu_rows),
            error_samples=table("error_samples", "node_id sample_ts", (3, None)),
        )

    intake.unify_feeds(make_inputs((1, at(-DAY)), (2, at(0))), warehouse)
    unified_table = intake.unify_feeds(make_inputs((9, at(0))), warehouse, [CPU])
    assert unified_table.labels() == ["cpu.20240311", "cpu.20240312", "errors.undated"]
    assert_rows_equal(unified_table.read().select("node_id"), [(1,), (9,), (3,)])
