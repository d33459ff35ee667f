"""Context managers for collecting Spark task metrics and intercepting file system calls."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from pollhouse.sources.locations import Location
from pollhouse.sources.scratch import create_scratch_folder
from tests.building import fail

_ROW_COUNT_METRICS = {
    "read": ("Input Metrics", "Records Read"),
    "shuffled": ("Shuffle Write Metrics", "Shuffle Records Written"),
    "shuffled_bytes": ("Shuffle Write Metrics", "Shuffle Bytes Written"),
    "written": ("Output Metrics", "Records Written"),
}


@contextmanager
def measured(spark: SparkSession) -> Iterator[Counter]:
    """Count the rows ``read``, ``shuffled`` and ``written`` by tasks run inside the block.

    The counter is populated on exit from a dedicated event log, so earlier activity in the
    session does not affect it. ``shuffled_bytes`` holds the shuffle write size.
    """
    context = spark.sparkContext._jsc.sc()
    jvm = spark.sparkContext._jvm
    log_dir = Path(create_scratch_folder(spark, "events").path.removeprefix("file:"))
    totals = Counter()
    conf = context.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "block", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    context.listenerBus().waitUntilEmpty(120_000)
    context.addSparkListener(listener)
    try:
        yield totals
    finally:
        context.listenerBus().waitUntilEmpty(120_000)
        context.removeSparkListener(listener)
        listener.stop()
    for line in (log_dir / "block").read_text(encoding="utf-8").split("\n")[:-1]:
        if metrics := json.loads(line).get("Task Metrics"):
            totals.update(
                {
                    name: metrics[group][key]
                    for name, (group, key) in _ROW_COUNT_METRICS.items()
                }
            )


@contextmanager
def listings(monkeypatch: pytest.MonkeyPatch) -> Iterator[dict[str, list[str]]]:
    """Record the directories listed inside the block, mapping each path to its entry names."""
    names_by_path, original_names = {}, Location.names

    def record_listing(folder: Location) -> list[str]:
        names_by_path[folder.path] = original_names(folder)
        return names_by_path[folder.path]

    with monkeypatch.context() as patch:
        patch.setattr(Location, "names", record_listing)
        yield names_by_path


@contextmanager
def stopping_after(monkeypatch: pytest.MonkeyPatch, moves: int) -> Iterator[None]:
    """Allow ``moves`` renames, then inject an ``OSError`` and assert that the block raises it."""
    call_counter = count()
    original_move_to = Location.move_to

    def move_or_fail(source: Location, target: Location) -> None:
        (original_move_to if next(call_counter) < moves else fail)(source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="on purpose"):
        patch.setattr(Location, "move_to", move_or_fail)
        yield
