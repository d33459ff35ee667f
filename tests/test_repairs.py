"""Tests for repairing loaded runs. The repaired history must match a load of all samples."""

import pytest
from pollhouse.jobs.compaction import compact
from pollhouse.jobs.feeds import CPU
from pollhouse.jobs.repairs import repair_runs, diff_rows
from pollhouse.schemas import LOAD_TIME_COLUMN
from pollhouse.settings import DEFAULTS
from tests.building import at, make_df, network, reopened, table
from tests.comparing import assert_rows_equal

LOAD_COLUMNS = "node_id sample_ts avg_load"


def repair_cpu(warehouse, *samples, catalog_node_ids=(1,)):
    late_inputs = {"cpu_samples": table("cpu_samples", LOAD_COLUMNS, *samples)}
    return repair_runs(
        CPU,
        late_inputs,
        network([1], catalog_node_ids, **late_inputs),
        reopened(warehouse),
        DEFAULTS,
    )


def loads(warehouse, table_name=CPU.history):
    return warehouse.read(table_name).select(
        LOAD_TIME_COLUMN, "nodo_id", "avg_load_cpu"
    )


def test_repair_rejects_samples_from_another_feed(warehouse):
    with pytest.raises(ValueError, match="does not read error_samples"):
        repair_runs(
            CPU, {"error_samples": table("error_samples", "")}, {}, warehouse, DEFAULTS
        )


def test_diff_rows_counts_each_duplicate_separately():
    before_df, after_df = (
        make_df("x int", zip(xs)) for xs in ([1, 1, 1, None, 2], [1, None, None, 3])
    )
    expected = {"kept": [1, None], "removed": [1, 1, 2], "added": [None, 3]}
    assert_rows_equal(
        diff_rows(before_df, after_df),
        [(change, x) for change in expected for x in expected[change]],
    )
