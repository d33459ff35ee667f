"""Size-balanced sharding using longest-processing-time (LPT) scheduling.

Groups are assigned, largest first, to the least-loaded shard. Groups of equal size are
interchangeable, so the scheduler only needs a histogram of group sizes and returns how many groups
of each size go to each shard. The resulting loads are identical to scheduling groups one at a time.
A corpus of ``n`` bytes has fewer than ``sqrt(2 n)`` distinct sizes, which are streamed to the heap.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollhouse.functions import ColumnOrName
from pollhouse.llm.documents import doc_key, read_table, text_or_empty
from pollhouse.llm.ordering import add_shuffled_offsets
from pollhouse.operators.joins import lookup_join
from pollhouse.sources.scratch import stored


class ShardHeap:
    """Min-heap of shards ordered by load, with ties broken by the lowest shard id."""

    def __init__(self, shards: int):
        self._heap = [(0, shard) for shard in range(shards)]
        self._heaviest = 0

    def place(self, size: int, count: int) -> list[int]:
        """Assign each of ``count`` groups to the least-loaded shard and return per-shard counts."""
        assigned = [0] * len(self._heap)
        while count:
            load, shard = self._heap[0]
            rounds = count // len(assigned)
            if rounds and load + size > self._heaviest:
                # Any shard that gets a group becomes the most loaded, so assignment is round-robin.
                self._heap = [
                    (old_load + rounds * size, shard_id)
                    for old_load, shard_id in self._heap
                ]
                self._heaviest += rounds * size
                assigned = [n + rounds for n in assigned]
                count -= rounds * len(assigned)
            else:
                heapq.heapreplace(self._heap, (load + size, shard))
                self._heaviest = max(self._heaviest, load + size)
                assigned[shard] += 1
                count -= 1
        return assigned


def _compute_shard_quotas(groups: DataFrame, shards: int) -> DataFrame:
    """Return the cumulative number of groups per shard, as ``ends``, for each ``group_size``."""

    def schedule(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heap = ShardHeap(shards)
        for batch in batches:
            quotas = map(
                heap.place, batch["group_size"].to_pylist(), batch["count"].to_pylist()
            )
            ends = pa.array(
                [list(accumulate(counts)) for counts in quotas], pa.list_(pa.int64())
            )
            yield pa.record_batch({"group_size": batch["group_size"], "ends": ends})

    histogram = groups.groupBy("group_size").count()
    largest_first = histogram.repartition(1).sortWithinPartitions(F.desc("group_size"))
    return largest_first.mapInArrow(schedule, "group_size long, ends array<long>")


def _assign_groups_to_shards(df: DataFrame, shards: int, seed: int) -> DataFrame:
    """Return the ``shard`` assigned to each ``group``."""
    if shards < 1:
        raise ValueError("there must be at least one shard")
    groups = df.groupBy("group").agg(F.sum("size").alias("group_size"))
    ranked = add_shuffled_offsets(
        groups, "group_size", ["group"], F.lit(1), "turn", seed
    )
    shard = F.size(F.filter("ends", lambda end: end <= F.col("turn"))).alias("shard")
    return lookup_join(
        ranked, _compute_shard_quotas(groups, shards), ["group_size"]
    ).select("group", shard)


def _compute_group_and_size(
    docs: DataFrame, together: ColumnOrName | None
) -> DataFrame:
    # A hash collision only merges two groups, so each group's rows still end up in one shard.
    return docs.select(
        doc_key(),
        F.xxhash64(text_or_empty() if together is None else together).alias("group"),
        (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.struct("*").alias("doc"),
    )


def assign_shards(
    docs: DataFrame,
    shards: int = 8,
    together: ColumnOrName | None = None,
    seed: int = 0,
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, both zero-based and contiguous.

    Shard sizes differ by at most the size of the largest group. A row's ``size`` is the UTF-8 byte
    length of its text plus one for a separator, so a null or empty text has size 1 (and
    ``text_crc32`` 0). The seed breaks ties between groups and randomizes the slot order. Duplicate
    rows get adjacent slots.
    Texts are never truncated, extra columns are ignored, and empty input yields empty output.

    Args:
        together: Grouping key. Rows with the same value, including null, are co-located in one
            shard. Defaults to the text.
    """
    rows = stored(_compute_group_and_size(docs, together).drop("doc"))
    sharded = stored(
        lookup_join(rows, _assign_groups_to_shards(rows, shards, seed), ["group"])
    )
    with_slots = add_shuffled_offsets(
        sharded, "shard", ["doc_key", "group"], F.lit(1), "slot", seed
    )
    return with_slots.select("doc_key.doc_id", "*")


def write_shards(
    docs: DataFrame,
    path: str,
    shards: int = 8,
    together: ColumnOrName | None = None,
    seed: int = 0,
) -> None:
    """Write a new Parquet table partitioned by ``shard``, with each row in a ``doc`` struct.

    Shard assignments match :func:`assign_shards`. Each shard is written by multiple tasks.
    """
    rows = _compute_group_and_size(docs, together)
    assignments = _assign_groups_to_shards(
        stored(rows.select("group", "size")), shards, seed
    )
    sharded = lookup_join(rows, assignments, ["group"]).select("shard", "doc")
    sharded.write.partitionBy("shard").parquet(path)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, co-locating identical texts."""
    return assign_shards(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
