"""Test harness for running a streaming job one input delivery at a time."""

import os
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from pollhouse.functions.times import to_epoch_seconds
from pollhouse.settings import DEFAULTS
from pollhouse.streaming.context import StreamContext, monitor_query, send_heartbeat
from tests.building import at, reopened, table


class StreamHarness:
    """Write rows to a job's source directories and restart it from persisted state on each run."""

    def __init__(self, warehouse, job, stream_names, inputs, lateness, **options):
        self.warehouse = warehouse
        self.job = job
        self.inputs = inputs
        self.options = options
        self.lateness = timedelta(seconds=lateness)
        self.inboxes = {name: f"{warehouse.root}-inbox/{name}" for name in stream_names}
        for inbox in self.inboxes.values():
            Path(inbox).mkdir(parents=True)

    def run(self):
        self.warehouse = reopened(self.warehouse)
        self.context = StreamContext(
            self.warehouse,
            self.inboxes,
            lambda: self.inputs,
            DEFAULTS,
            self.lateness,
            **self.options,
        )
        query = self.job(self.context)
        monitor_query(query, "job")
        return query

    def arrive(self, arrival_offset, columns, *rows):
        for name, inbox in self.inboxes.items():
            pq.write_table(
                table(name, columns, *rows).toArrow(),
                f"{inbox}/{arrival_offset}.parquet",
            )
            os.utime(
                f"{inbox}/{arrival_offset}.parquet",
                (to_epoch_seconds(at(arrival_offset)),) * 2,
            )

    def deliver(self, columns, *rows):
        for name, inbox in self.inboxes.items():
            table(name, columns, *rows).write.mode("append").parquet(inbox)
        return self.run()

    def pass_time(self, *heartbeat_offsets):
        for inbox in self.inboxes.values():
            for offset in heartbeat_offsets:
                send_heartbeat(self.warehouse.spark, inbox, at(offset))
        return self.run()


def delete_last_commit(warehouse):
    """Delete the last checkpoint commit to simulate a crash between a batch's write and commit."""
    (commits_dir,) = Path(warehouse.root.path).glob("checkpoints/*/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)
