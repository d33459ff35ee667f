"""Latest-sample tables, updated incrementally by file arrival rather than by event time."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pollhouse.functions.times import MICROSECOND, MINUTE, epoch_micros
from pollhouse.jobs.current import CURRENT_CPU, LatestSampleTable
from pollhouse.schemas import INPUT_SCHEMAS
from pollhouse.streaming.context import StreamContext, arrival_micros
from pollhouse.streaming.replay import replay

# Maximum tolerated clock skew between sample timestamps and file arrival times.
_CLOCK_SKEW_MICROS = MINUTE // MICROSECOND


def follow_current(
    context: StreamContext, current: LatestSampleTable
) -> StreamingQuery:
    """Upsert the samples of each new file into a latest-sample table as the file arrives.

    The checkpoint tracks files rather than timestamps, so late samples are always processed, none
    is read twice, and refresh cost scales with the new data. An older sample never overwrites a
    newer one.

    A future-dated sample from a skewed clock would mask its entity's valid samples until its
    timestamp passes. It is buffered in a small table until a file, even just a heartbeat, arrives
    at or after that timestamp.
    """
    input_name = current.feed.samples
    pending_table = context.warehouse.table(
        f"{current.name}_waiting", INPUT_SCHEMAS[input_name]
    )

    def merge_batch(batch_df: DataFrame, _: str) -> None:
        current.merge(batch_df, context.warehouse)

    def merge_due_samples(batch_df: DataFrame, label: str) -> None:
        if pending_table.has_reached(label):
            return
        latest_arrival = batch_df.agg(F.max("arrival")).first()[0]
        is_due = epoch_micros("sample_ts") <= latest_arrival + _CLOCK_SKEW_MICROS
        samples_df = batch_df.drop("arrival").unionByName(pending_table.read())
        # The merge is idempotent, so run it before the write that marks the batch as processed.
        merge_batch(samples_df.where(is_due), label)
        pending_table.replace(samples_df.where(~is_due).hint("rebalance"), mark=label)

    stream_df = context.stream(input_name, arrival=arrival_micros())
    sink = merge_batch if context.ahead is None else merge_due_samples
    return context.for_each_batch(stream_df, current.name, sink)


def stream_current_cpu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all samples, with late ones out of order, and return each node's latest CPU load."""
    job = partial(follow_current, current=CURRENT_CPU)
    warehouse = replay(spark, data_dir, [CURRENT_CPU.feed.samples], job, as_stored=True)
    return CURRENT_CPU.last_samples(warehouse)
