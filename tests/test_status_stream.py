"""Tests for how the streaming status log buffers samples until the watermark passes them."""

from pollhouse.streaming import status
from tests.building import HOUR, NOW, at
from tests.comparing import assert_rows_equal
from tests.inboxes import StreamHarness


def test_samples_are_buffered_in_table_instead_of_state_store(warehouse, caplog):
    harness = StreamHarness(
        warehouse, status.log_changes, ["response_samples"], {}, lateness=60
    )
    columns = "node_id sample_ts availability"
    query = harness.deliver(
        columns, (1, NOW, 100.0), (1, at(40), 100.0), (1, at(100), 100.0)
    )
    assert not query.lastProgress.stateOperators
    assert_rows_equal(status.open_change_log(warehouse).read(), [(1, 100, NOW, "new")])

    late_row = (1, at(39), 7.0)
    at_watermark_row = (1, at(40), 0.0)
    latest_row = (2, at(HOUR), 5.0)
    harness.deliver(columns, late_row, at_watermark_row, latest_row)
    assert_rows_equal(
        status.open_change_log(warehouse).read(),
        [(1, 100, NOW, "new"), (1, 0, at(40), "changed"), (1, 100, at(100), "changed")],
    )
    assert "1 rows came too late" in caplog.text
    assert_rows_equal(
        harness.warehouse.read("status_changes_waiting"), [(2, 5, at(HOUR))]
    )
