"""Exact deduplication by deterministic block naming, after Karp, Miller and Rosenberg (1972).

Texts are split into fixed-size blocks, which are sorted so that equal blocks get the same integer
rank (the ``name`` column). Adjacent ranks are then paired and ranked the same way until each text
has a single rank. Two texts end with the same rank at the same level only if they are byte-identical:
hashes partition and speed up the sort, but are never used to decide that two values are equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollhouse.llm.arrays import (
    to_binary_array,
    to_python_list,
    to_ragged_bytes,
    positions_within_lists,
)
from pollhouse.llm.documents import (
    doc_key,
    filter_kept_documents,
    map_batches,
    map_texts,
    read_table,
    slice_text_batches,
    text_or_empty,
)
from pollhouse.operators.joins import lookup_join
from pollhouse.operators.projection import union_by_name
from pollhouse.sources.scratch import stored, materialize_and_count

Normaliser = Callable[[pa.Array], pa.Array]

BLOCK_BYTES = 4096

# A rank stores its range partition id above these bits and its rank within the partition in them.
_RANGE_SHIFT = 40
_NO_RANK = -1


def fold_ascii_case(texts: pa.Array) -> pa.Array:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return pc.ascii_lower(texts)


def _split_into_blocks(
    docs: DataFrame, normalise: Normaliser, block_bytes: int
) -> DataFrame:
    """Return one row per block, with its ``value``, ``position`` and its text's ``last`` position."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            texts = to_ragged_bytes(normalise(batch["text"]))
            block_counts = np.maximum(1, -(-texts.sizes // block_bytes))
            doc_indices = np.repeat(np.arange(len(block_counts)), block_counts)
            positions = positions_within_lists(block_counts)
            bounds = np.append(
                texts.bounds[doc_indices] + positions * block_bytes, texts.bounds[-1]
            )
            yield pa.record_batch(
                {
                    "doc_key": batch["doc_key"].take(doc_indices),
                    "position": positions,
                    "last": block_counts[doc_indices] - 1,
                    "value": to_binary_array(texts.values, bounds).cast(pa.binary()),
                }
            )

    texts = docs.select(doc_key(), text_or_empty())
    key_type = texts.schema["doc_key"].dataType.simpleString()
    return map_batches(
        texts,
        split_batches,
        f"doc_key {key_type}, position long, last long, value binary",
    )


def _rank_sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assign a dense rank to each run of equal values in one sorted partition.

    Runs at either partition boundary may continue in other partitions. They are emitted again at
    the end, and only those extra rows retain their ``value``.
    """
    rank = TaskContext.get().partitionId() << _RANGE_SHIFT
    boundary_runs = None
    for batch in batches:
        values = batch["value"]
        is_run_start = np.empty(len(batch), bool)
        is_run_start[0] = boundary_runs is None or not boundary_runs["value"][
            -1
        ].equals(values[0])
        is_run_start[1:] = pc.not_equal(values[1:], values[:-1]).to_numpy(
            zero_copy_only=False
        )
        ranked = batch.append_column("name", pa.array(rank + np.cumsum(is_run_start)))
        rank += int(is_run_start.sum())
        runs = ranked.filter(is_run_start)
        runs = (
            runs if boundary_runs is None else pa.concat_batches([boundary_runs, runs])
        )
        hashes = runs["hash"].to_numpy()
        boundary_runs = runs.filter((hashes == hashes[0]) | (hashes == hashes[-1]))
        null_values = pa.nulls(len(batch), values.type)
        yield ranked.drop_columns(["hash", "value"]).append_column("value", null_values)
    if boundary_runs is not None:
        yield boundary_runs.drop_columns(["hash", "value"]).append_column(
            "value", boundary_runs["value"]
        )


def _sort_hash(value: str) -> Column:
    return F.xxhash64(value)


def _rank_by_sorting(blocks: DataFrame) -> tuple[DataFrame, int]:
    """Replace each ``value`` with a rank (``name``), and count the blocks that still need merging.

    Range partitioning is salted by document and position, so a skewed value spans several tasks.
    Their ranks for it are reconciled using the boundary runs, about two per partition.
    """
    sorted_blocks = (
        blocks.withColumn("hash", _sort_hash("value"))
        .repartitionByRange("hash", F.xxhash64("doc_key", "position"))
        .sortWithinPartitions("hash", "value")
    )
    placeholder_cols = {
        "name": F.lit(None).cast("long"),
        "value": F.lit(None).cast("binary"),
    }
    runs = map_batches(
        sorted_blocks,
        _rank_sorted_runs,
        blocks.drop("value").withColumns(placeholder_cols).schema,
    )
    runs, num_pending = materialize_and_count(runs, F.col("last") > 0)
    boundary_runs = runs.where(F.isnotnull("value"))
    ranks_by_value = boundary_runs.groupBy("value").agg(
        F.collect_list("name").alias("of")
    )
    rank_mapping = ranks_by_value.where(F.size("of") > 1).select(
        F.explode("of").alias("name"), F.array_min("of").alias("agreed")
    )
    ranked = runs.where(F.isnull("value")).join(
        F.broadcast(rank_mapping), "name", "left"
    )
    rank = F.coalesce("agreed", "name").alias("name")
    return ranked.select("doc_key", "position", "last", rank), num_pending


def _merge_adjacent_ranks(ranked: DataFrame) -> DataFrame:
    """Concatenate each rank at an even position with the next one to form a new ``value``."""

    def encode_rank(parity: int) -> Column:
        rank = F.max(F.when(F.col("position") % 2 == parity, F.col("name")))
        return F.unhex(F.lpad(F.hex(F.coalesce(rank, F.lit(_NO_RANK))), 16, "0"))

    halved_positions = (
        F.shiftright(column, 1).alias(column) for column in ("position", "last")
    )
    return ranked.groupBy("doc_key", *halved_positions).agg(
        F.concat(encode_rank(0), encode_rank(1)).alias("value")
    )


def assign_text_ids(
    docs: DataFrame,
    normalise: Normaliser = fold_ascii_case,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Assign each ``doc_key`` a (``level``, ``name``) pair that only equal normalised texts share.

    The texts are shuffled once. Each later level shuffles half as many ranks as the previous one.
    """
    blocks = _split_into_blocks(docs, normalise, block_bytes)
    completed = []
    for level in count():
        ranked, num_pending = _rank_by_sorting(blocks)
        is_complete = F.col("last") == 0
        completed.append(
            ranked.where(is_complete).select(
                "doc_key", F.lit(level).alias("level"), "name"
            )
        )
        if not num_pending:
            return union_by_name(*completed).distinct()
        blocks = _merge_adjacent_ranks(ranked.where(~is_complete))


def find_exact_duplicates(
    docs: DataFrame,
    normalise: Normaliser = fold_ascii_case,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Group rows with equal normalised texts and mark the one with the largest id as kept.

    Each row gets ``keep_id``, ``group_size``, ``kept`` and, for auditing only, ``text_sha256``. Null
    and empty texts form one group. Exactly one row per group is kept, even if that row is duplicated
    or all ids are null.
    Texts are never truncated, other columns are ignored, and empty input gives empty output.
    """

    def compute_digests(texts: pa.Array) -> list:
        encoded = to_python_list(normalise(texts).cast(pa.large_binary()))
        return [[hashlib.sha256(text).hexdigest() for text in encoded]]

    rows = map_texts(docs, [doc_key()], compute_digests, "text_sha256 string")
    rows = lookup_join(rows, assign_text_ids(docs, normalise, block_bytes), ["doc_key"])
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()))
    groups = rows.groupBy("name", "level").agg(
        F.max(F.struct("doc_key", "row")).alias("keeper"),
        F.count("*").alias("group_size"),
    )
    return lookup_join(rows, groups, ["name", "level"]).select(
        "doc_key.doc_id",
        F.col("keeper.doc_key.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keeper.row")).alias("kept"),
        "text_sha256",
        "doc_key",
    )


def drop_exact_duplicates(
    docs: DataFrame, normalise: Normaliser = fold_ascii_case
) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` keeps, with all their columns."""
    return filter_kept_documents(docs, find_exact_duplicates(docs, normalise))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate group, ignoring ASCII case, and whether it is kept."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents")).drop(
        "doc_key"
    )
