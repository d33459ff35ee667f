"""Cluster similar texts by LSH band keys without enumerating the pairs in each bucket.

Two texts have an edge if they share a bucket and their exact similarity meets the threshold. The
clusters are the connected components of all such edges, regardless of bucket size:

1. Identical texts are deduplicated into one node.
2. Each member of a bucket is compared with the bucket's most central member. This resolves a
   bucket of near-duplicates in linear time.
3. Buckets that still have unresolved members are split into blocks of bounded size. Tasks compare
   the unresolved blocks with each other and with the resolved ones, and return only spanning edges.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollhouse.llm.arrays import (
    RaggedArray,
    to_list_array,
    to_python_list,
    to_ragged_bytes,
    iter_slices_by_size,
    find_spanning_edges,
)
from pollhouse.llm.documents import (
    map_batches,
    map_texts,
    slice_text_batches,
    text_or_empty,
)
from pollhouse.operators.components import connected_components
from pollhouse.operators.joins import lookup_join
from pollhouse.sources.scratch import Stage, staging, stored

BLOCK_BYTES = 2 << 20

# Per-member overhead added to the text size, which caps a block at about a thousand members.
_MEMBER_BYTES = 2048
_COLUMNS_PER_PRODUCT = 2048
# A tile is a pair of blocks from the same bucket.
_TILE_KEY = ("bucket", "low", "high")


class SimilarityMeasure(Protocol):
    """A Jaccard similarity between texts, with a bucketing scheme for candidate generation."""

    threshold: float

    def elements(self, texts: pa.Array) -> RaggedArray:
        """Return each text as a non-empty set of unsigned 64-bit values."""

    def buckets(self, texts: pa.Array) -> np.ndarray:
        """Return a row of 64-bit bucket keys per text. Similar texts are likely to share a key."""


def cluster_texts(
    items: DataFrame, measure: SimilarityMeasure, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return each row's ``item``, a unique ``row`` id and its ``cluster`` id.

    Args:
        items: Rows with a non-null ``item`` key and its ``text``. This DataFrame is read twice.
    """
    representative = F.min(
        F.struct(F.col("row").alias("node"), "item", "buckets")
    ).alias("first")
    with staging(items.sparkSession) as stage:
        signatures = stage(
            _compute_signatures(items, measure).withColumn(
                "row", F.monotonically_increasing_id()
            )
        )
        nodes = stage(
            signatures.groupBy("digest").agg(representative).select("digest", "first.*")
        )
        candidates = stage(_join_texts(stage(_find_colliding_nodes(nodes)), items))
        center_edges = stage(_find_center_edges(candidates, measure))
        remaining_edges = stage(
            _find_remaining_edges(candidates, center_edges, measure, block_bytes, stage)
        )
        roots = connected_components(
            remaining_edges.union(center_edges.select("node", "centre.node"))
        )
        clusters = nodes.join(roots, F.col("node") == F.col("vertex"), "left").select(
            "digest", F.coalesce("root", "node").alias("cluster")
        )
        return stored(
            lookup_join(signatures, clusters, ["digest"]).select(
                "item", "row", "cluster"
            )
        )


def _compute_signatures(items: DataFrame, measure: SimilarityMeasure) -> DataFrame:
    def hash_texts(texts: pa.Array) -> tuple:
        keys = measure.buckets(texts)
        digests = list(
            map(xxhash.xxh3_128_digest, to_python_list(texts.cast(pa.large_binary())))
        )
        return digests, to_list_array(
            keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1]
        )

    return map_texts(items, ["item"], hash_texts, "digest binary, buckets array<long>")


def _explode_buckets(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("bucket", F.explode("buckets")).drop("buckets")


def _find_colliding_nodes(nodes: DataFrame) -> DataFrame:
    """Return nodes that share ``buckets`` with others, with those buckets' total size as ``reach``."""
    members = _explode_buckets(nodes).select("bucket", "node")
    shared_buckets = members.groupBy("bucket").count().where(F.col("count") > 1)
    return (
        lookup_join(members, shared_buckets, ["bucket"])
        .groupBy("node")
        .agg(F.collect_list("bucket").alias("buckets"), F.sum("count").alias("reach"))
        .join(nodes.select("node", "item"), "node")
    )


def _join_texts(nodes: DataFrame, items: DataFrame) -> DataFrame:
    """Add each node's ``text`` and its ``weight``, the estimated bytes it takes up in a block."""
    weight = F.octet_length("text").cast("long") + _MEMBER_BYTES
    texts = items.select("item", text_or_empty())
    return (
        texts.join(nodes, "item").dropDuplicates(["item"]).withColumn("weight", weight)
    )


def _meets_threshold(
    intersection_sizes: np.ndarray, size_sums: np.ndarray, threshold: float
) -> np.ndarray:
    """Return whether each pair's Jaccard similarity meets the threshold, given its summed set sizes."""
    return intersection_sizes / (size_sums - intersection_sizes) >= threshold


def _find_center_edges(candidates: DataFrame, measure: SimilarityMeasure) -> DataFrame:
    """Pair each ``node`` with every ``centre`` of its buckets that meets the similarity threshold."""

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices_by_size(
                to_ragged_bytes(batch["text"]).sizes
                + to_ragged_bytes(batch["other"]).sizes
            ):
                pairs = batch[row_slice]
                centers = pairs["other"].dictionary_encode()
                node_sets, center_sets = measure.elements(
                    pairs["text"]
                ), measure.elements(centers.dictionary)
                center_arrays = np.split(center_sets.values, center_sets.bounds[1:-1])
                center_indices = centers.indices.to_numpy()
                intersection_sizes = [
                    len(
                        np.intersect1d(
                            node_sets.values[start:end],
                            center_arrays[center_idx],
                            assume_unique=True,
                        )
                    )
                    for (start, end), center_idx in zip(
                        pairwise(node_sets.bounds), center_indices
                    )
                ]
                size_sums = node_sets.sizes + center_sets.sizes[center_indices]
                is_similar = _meets_threshold(
                    np.array(intersection_sizes), size_sums, measure.threshold
                )
                yield pairs.select(["node", "centre"]).filter(is_similar)

    members = _explode_buckets(candidates).select("bucket", "node", "reach")
    centers = members.groupBy("bucket").agg(
        F.max(F.struct("reach", "node")).alias("centre")
    )
    pairs = lookup_join(members, centers, ["bucket"]).select("node", "centre")
    pairs = pairs.where(F.col("node") != F.col("centre.node")).distinct()
    with_node_text = pairs.join(candidates.select("node", "text"), "node").withColumn(
        "hub", F.col("centre.node")
    )
    text_pairs = lookup_join(
        with_node_text, candidates.select("node", "text").toDF("hub", "other"), ["hub"]
    )
    return map_batches(text_pairs, verify_pairs, pairs.schema)


def _find_unresolved_buckets(members: DataFrame, block_bytes: int) -> DataFrame:
    """Return the buckets with multiple labels, along with their member and block counts.

    Members with the bucket's ``main`` label are resolved (``settled_blocks``) and the rest are
    unresolved (``loose_blocks``). Buckets with the same members in several bands are deduplicated.
    """
    label_stats = members.groupBy("bucket", "label").agg(
        F.sum("weight").alias("weight"),
        F.count("*").alias("members"),
        F.bit_xor(F.xxhash64("node")).alias("roster"),
    )
    buckets = label_stats.groupBy("bucket").agg(
        F.max(F.struct("weight", "label")).alias("main"),
        *(F.sum(column).alias(column) for column in ("weight", "members")),
        F.bit_xor("roster").alias("roster"),
    )
    unresolved_weight = F.col("weight") - F.col("main.weight")
    return (
        buckets.where(unresolved_weight > 0)
        .groupBy("main", "weight", "members", "roster")
        .agg(F.min("bucket").alias("bucket"))
        .select(
            "bucket",
            "members",
            F.col("main.label").alias("main"),
            F.ceil(unresolved_weight / block_bytes).alias("loose_blocks"),
            F.ceil(F.col("main.weight") / block_bytes).alias("settled_blocks"),
        )
    )


def _find_isolated_nodes(texts: DataFrame, measure: SimilarityMeasure) -> DataFrame:
    """Return the nodes with too many unique elements to be similar to any other input node."""

    def extract_elements(batch: pa.Array) -> list:
        sets = measure.elements(batch)
        return [to_list_array(sets.values.view(np.int64), sets.bounds), sets.sizes]

    elements = map_texts(
        texts, ["node"], extract_elements, "elements array<long>, size long"
    )
    element_counts = (
        elements.select("node", "size", F.explode("elements").alias("element"))
        .groupBy("element")
        .agg(
            F.count("*").alias("holders"),
            *(F.min(name).alias(name) for name in ("node", "size")),
        )
    )
    unique_counts = (
        element_counts.where(F.col("holders") == 1).groupBy("node", "size").count()
    )
    return unique_counts.where(
        (F.col("size") - F.col("count")) / F.col("size") < measure.threshold
    )


def _find_remaining_edges(
    candidates: DataFrame,
    center_edges: DataFrame,
    measure: SimilarityMeasure,
    block_bytes: int,
    stage: Stage,
) -> DataFrame:
    """Return spanning edges for the similar pairs in each bucket that no common center connects."""
    texts = candidates.select("node", "text")
    labels = center_edges.groupBy("node").agg(F.max("centre").node.alias("label"))
    labelled = stage(
        candidates.join(labels, "node", "left").select(
            "node", "buckets", "weight", F.coalesce("label", "node").alias("label")
        )
    )
    # Skip two-member buckets: one member is the center, so the pair has already been compared.
    buckets = stage(
        _find_unresolved_buckets(_explode_buckets(labelled), block_bytes).where(
            F.col("members") > 2
        )
    )

    # Shared boilerplate can fill a bucket with otherwise unique texts. Counting elements prunes
    # them in linear time, whereas comparing their blocks would take quadratic time.
    large_buckets = buckets.where(F.col("loose_blocks") > 1).select("bucket")
    if not large_buckets.isEmpty():
        large_members = lookup_join(
            _explode_buckets(labelled), large_buckets, ["bucket"]
        ).groupBy("node")
        large_members = large_members.agg(F.collect_list("bucket").alias("left"))
        isolated = large_members.join(
            _find_isolated_nodes(texts.join(large_members, "node", "semi"), measure),
            "node",
            "semi",
        )
        remaining_buckets = F.coalesce(F.array_except("buckets", "left"), "buckets")
        labelled = stage(
            labelled.join(isolated, "node", "left").withColumn(
                "buckets", remaining_buckets
            )
        )
        # The center may have been pruned as isolated, so two-member buckets now need comparing too.
        remaining_members = lookup_join(
            _explode_buckets(labelled), buckets.select("bucket"), ["bucket"]
        )
        buckets = _find_unresolved_buckets(remaining_members, block_bytes)

    is_resolved = F.col("label") == F.col("main")
    node_hash = F.xxhash64("node")
    num_unresolved_blocks = F.col("loose_blocks")
    block = F.when(
        is_resolved, num_unresolved_blocks + F.pmod(node_hash, "settled_blocks")
    ).otherwise(F.pmod(node_hash, num_unresolved_blocks))
    num_partners = num_unresolved_blocks + F.when(is_resolved, 0).otherwise(
        F.col("settled_blocks")
    )
    assignments = lookup_join(_explode_buckets(labelled), buckets, ["bucket"]).select(
        "node",
        "bucket",
        block.alias("block"),
        F.explode(F.sequence(F.lit(0), num_partners - 1)),
    )
    tiles = lookup_join(assignments, texts, ["node"]).withColumns(
        {"low": F.least("block", "col"), "high": F.greatest("block", "col")}
    )
    sorted_tiles = tiles.repartition(*_TILE_KEY).sortWithinPartitions(*_TILE_KEY)

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in slice_text_batches(batches):
            rows = pa.Table.from_batches([*pending, batch])
            if last_tile_start := _find_tile_starts(rows)[-1]:
                yield _find_edges_in_tiles(rows[:last_tile_start], measure)
            pending = rows[last_tile_start:].to_batches()
        if pending:
            yield _find_edges_in_tiles(pa.Table.from_batches(pending), measure)

    return map_batches(sorted_tiles, compare_tiles, "node long, other long")


def _find_tile_starts(rows: pa.Table) -> list[int]:
    keys = np.stack([rows[name].to_numpy() for name in _TILE_KEY])
    return np.flatnonzero(np.append(True, np.diff(keys).any(axis=0))).tolist()


def _find_edges_in_tiles(rows: pa.Table, measure: SimilarityMeasure) -> pa.RecordBatch:
    """Return spanning edges for complete tiles. Most are tiny, so their texts are hashed together."""
    nodes, blocks, low, high = (
        rows[name].to_numpy() for name in ("node", "block", "low", "high")
    )
    (values, bounds), edges = measure.elements(rows["text"].combine_chunks()), []
    for start, end in pairwise([*_find_tile_starts(rows), len(rows)]):
        tile_nodes = nodes[start:end]
        tile_bounds = bounds[start : end + 1]
        sets = RaggedArray(
            values[tile_bounds[0] : tile_bounds[-1]], tile_bounds - tile_bounds[0]
        )
        left, right = (blocks[start:end] == side[start] for side in (low, high))
        size_sums = sets.sizes[left, None] + sets.sizes[right]
        adjacency = _meets_threshold(
            _compute_intersection_sizes(sets, left, right), size_sums, measure.threshold
        )
        edges.append(
            find_spanning_edges(adjacency, tile_nodes[left], tile_nodes[right])
        )
    return pa.record_batch(list(np.concatenate(edges, axis=1)), ["node", "other"])


def _compute_intersection_sizes(
    sets: RaggedArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the intersection size of every left set with every right set using matrix products."""
    order = np.argsort(sets.values)
    values = sets.values[order]
    is_repeat = np.concatenate([[False], values[1:] == values[:-1], [False]])
    is_shared = is_repeat[:-1] | is_repeat[1:]
    rows = sets.owners[order][is_shared]
    columns = np.cumsum(~is_repeat[:-1][is_shared]) - 1
    intersection_sizes = np.zeros((left.sum(), right.sum()))
    chunk_starts = np.flatnonzero(np.diff(columns // _COLUMNS_PER_PRODUCT, prepend=-1))
    for start, end in pairwise([*chunk_starts, len(columns)]):
        incidence = np.zeros(
            (len(left), columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[rows[start:end], columns[start:end] - columns[start]] = 1
        intersection_sizes += incidence[left] @ incidence[right].T
    return intersection_sizes
