"""Find near-duplicate embeddings by counting random projection collisions.

Identical vectors are deduplicated into one node. Nodes are assigned to the LSH cells of
:mod:`pollhouse.llm.projections`, and each cell, whatever its size, is split into blocks that are
compared in pairs called *tiles*. The search has two steps, and neither outputs the full pair list:

1. Only ids and short codes are shuffled. A task counts the collisions in a tile and returns the
   nodes that have a candidate there.
2. Vectors are fetched for those nodes only. A task verifies the candidates in double precision
   and returns each node's edge count and a few spanning edges.

A larger corpus needs more hash tables. Both steps run in passes that release their shuffle data,
so scratch space stays a small multiple of the total vector size regardless of the table count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollhouse.llm.arrays import (
    to_binary_array,
    to_list_array,
    to_ragged_bytes,
    iter_slices_by_size,
    find_spanning_edges,
)
from pollhouse.llm.documents import read_table
from pollhouse.llm.projections import ProjectionConfig
from pollhouse.operators.components import connected_components
from pollhouse.operators.joins import lookup_join
from pollhouse.operators.projection import union_by_name
from pollhouse.sources.scratch import Stage, staging, stored

_VALUES_PER_BATCH = 1 << 18
_TILE_KEY = ("cell", "table", "low", "high")
_ASSIGNMENT_COLUMNS = (*_TILE_KEY, "block", "node")


@dataclass(frozen=True)
class CosineSearchConfig:
    """Similarity threshold and tuning parameters for the cosine similarity search.

    Attributes:
        recall: Probability of finding a pair exactly at the threshold; higher for closer pairs.
        cell_vectors: Target mean number of vectors per cell.
        block_vectors: Size of the blocks that larger cells are split into.
        tables_at_once: Hash tables per counting pass; each needs one copy of the codes.
        copies_at_once: Vectors verified per pass, as a multiple of the distinct vector count.
    """

    threshold: float = 0.9
    recall: float = 0.99
    projections: int = 48
    cell_vectors: int = 256
    block_vectors: int = 1024
    tables_at_once: int = 6
    copies_at_once: float = 2
    seed: int = 0


def _to_scaled_matrix(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return equal-length vectors as a float64 matrix, scaled without rounding, and its row norms."""
    values = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    values = np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])
    return values, np.linalg.norm(values, axis=1, keepdims=True)


def _assign_lsh_cells(
    nodes: DataFrame, projections: ProjectionConfig, tables: range
) -> DataFrame:
    """Return one row per ``node`` and ``table``, with the node's ``code`` and its ``cell`` there."""

    def hash_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        unit_vectors = np.divide(*_to_scaled_matrix(batch["embedding"]))
        bounds = np.arange(len(batch) + 1)
        codes = to_binary_array(
            projections.codes(unit_vectors).ravel(), bounds * projections.lines
        )
        cells = to_list_array(
            projections.cells(unit_vectors, tables).ravel(), bounds * len(tables)
        )
        return pa.record_batch({"node": batch["node"], "code": codes, "cells": cells})

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch["embedding"]).to_numpy()
            for length in np.unique(lengths):
                same_length = batch.filter(lengths == length)
                for row_slice in iter_slices_by_size(
                    np.full(len(same_length), length), _VALUES_PER_BATCH
                ):
                    yield hash_batch(same_length[row_slice])

    schema = "node long, code binary, cells array<long>"
    hashed = nodes.select("node", "embedding").mapInArrow(hash_partition, schema)
    members = hashed.select(
        "node", "code", F.posexplode("cells").alias("table", "cell")
    )
    return members.withColumn("table", F.col("table") + tables.start)


def _count_collisions(tile: pa.Table, projections: ProjectionConfig) -> pa.Table:
    """Return the tile assignments of the nodes that have a candidate in this tile."""
    codes = to_ragged_bytes(tile["code"].combine_chunks()).values.reshape(len(tile), -1)
    if tile["low"][0] == tile["high"][0]:
        has_candidate = projections.paired_within(codes)
    else:
        left = tile["block"].to_numpy() == tile["low"][0].as_py()
        has_candidate = np.empty(len(tile), bool)
        has_candidate[left], has_candidate[~left] = projections.paired_across(
            codes[left], codes[~left]
        )
    return tile.select(_ASSIGNMENT_COLUMNS).filter(has_candidate)


def _drop_unlinked(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Drop the rows and columns with no edges from an adjacency matrix and its index arrays."""
    row_mask = adjacency.any(axis=1)
    column_mask = adjacency.any(axis=0)
    return adjacency[np.ix_(row_mask, column_mask)], left[row_mask], right[column_mask]


def _compare_blocks(
    tile: pa.Table, projections: ProjectionConfig, threshold: float
) -> pa.Table:
    """Return rows with a ``node`` and either its ``links`` count in this tile or an edge to ``other``."""
    nodes, copies, blocks = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    table, low, high = (tile[name][0].as_py() for name in ("table", "low", "high"))
    left, right = np.flatnonzero(blocks == low), np.flatnonzero(blocks == high)
    vectors, norms = _to_scaled_matrix(tile["embedding"].combine_chunks())
    unit_vectors = vectors / norms
    codes = projections.codes(unit_vectors)
    adjacency = projections.candidates(codes[left], codes[right])
    if low == high:
        adjacency &= nodes[left, None] < nodes[right]

    adjacency, left, right = _drop_unlinked(adjacency, left, right)
    adjacency &= (
        vectors[left] @ vectors[right].T / (norms[left] * norms[right].T) >= threshold
    )
    adjacency, left, right = _drop_unlinked(adjacency, left, right)
    # Count each pair only in the first table where it shares a cell.
    for left_cells, right_cells in zip(
        *(
            projections.cells(unit_vectors[side], range(table)).T
            for side in (left, right)
        )
    ):
        adjacency &= left_cells[:, None] != right_cells

    degrees = np.zeros(len(tile), np.int64)
    degrees[left] += adjacency @ copies[right]
    degrees[right] += copies[left] @ adjacency
    edges = find_spanning_edges(adjacency, nodes[left], nodes[right])
    has_edges = degrees > 0
    degree_rows = pa.table(
        {
            "node": nodes[has_edges],
            "other": nodes[has_edges],
            "links": degrees[has_edges],
        }
    )
    edge_rows = pa.table(
        {"node": edges[0], "other": edges[1], "links": np.zeros_like(edges[0])}
    )
    return pa.concat_tables([degree_rows, edge_rows])


def _assign_tiles(members: DataFrame, large_cells: DataFrame) -> DataFrame:
    """Replicate each member to every block pair (``low``, ``high``) that includes its ``block``."""
    num_blocks = F.coalesce("blocks", F.lit(1))
    assignments = lookup_join(members, large_cells, ["cell"], "left").select(
        *members.columns,
        F.pmod(F.xxhash64("node"), num_blocks).alias("block"),
        F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("partner"),
    )
    block_pair = {
        "low": F.least("block", "partner"),
        "high": F.greatest("block", "partner"),
    }
    return assignments.withColumns(block_pair).drop("partner")


def _find_candidate_assignments(
    nodes: DataFrame,
    projections: ProjectionConfig,
    config: CosineSearchConfig,
    stage: Stage,
) -> DataFrame:
    """Return each ``node`` with every tile in which it has a candidate, and its ``block`` there."""
    tables = range(projections.tables)
    num_blocks = F.ceil(F.count("*") / config.block_vectors)
    cell_sizes = (
        _assign_lsh_cells(nodes, projections, tables)
        .groupBy("cell")
        .agg(num_blocks.alias("blocks"))
    )
    large_cells = stage(cell_sizes.where(F.col("blocks") > 1))

    def count_tile_collisions(tile: pa.Table) -> pa.Table:
        return _count_collisions(tile, projections)

    def run_counting_pass(first_table: int) -> DataFrame:
        pass_tables = tables[first_table : first_table + config.tables_at_once]
        tiles = _assign_tiles(
            _assign_lsh_cells(nodes, projections, pass_tables), large_cells
        )
        return stage(
            tiles.groupBy(*_TILE_KEY).applyInArrow(
                count_tile_collisions, tiles.select(*_ASSIGNMENT_COLUMNS).schema
            )
        )

    return union_by_name(*map(run_counting_pass, tables[:: config.tables_at_once]))


def _compare_candidates(
    nodes: DataFrame, config: CosineSearchConfig, stage: Stage
) -> DataFrame:
    """Run :func:`_compare_blocks` on the candidates in every tile and union the results."""
    num_nodes = max(nodes.count(), 1)
    projections = ProjectionConfig.calibrated(
        config.threshold,
        config.recall,
        num_nodes / config.cell_vectors,
        config.projections,
        config.seed,
    )
    assignments = _find_candidate_assignments(nodes, projections, config, stage)
    candidates = stage(
        nodes.join(assignments.select("node").distinct(), "node", "semi")
    )
    num_passes = max(
        math.ceil(assignments.count() / num_nodes / config.copies_at_once), 1
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _compare_blocks(tile, projections, config.threshold)

    def run_verification_pass(pass_idx: int) -> DataFrame:
        pass_assignments = assignments.where(
            F.pmod(F.xxhash64(*_TILE_KEY), num_passes) == pass_idx
        )
        by_tile = lookup_join(pass_assignments, candidates, ["node"]).groupBy(
            *_TILE_KEY
        )
        return stage(
            by_tile.applyInArrow(compare_tile, "node long, other long, links long")
        )

    return union_by_name(*map(run_verification_pass, range(num_passes)))


def _hash_vector(vector: Column) -> Column:
    """Return a 128-bit hash of the vector, or null if it has no direction (e.g. zero or non-finite)."""
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    hashes = (F.xxhash64(F.lit(salt), vector).alias(salt) for salt in ("high", "low"))
    return F.when(
        is_finite & F.exists(vector, lambda value: value != 0), F.struct(*hashes)
    )


def find_near_duplicate_vectors(
    vectors: DataFrame, config: CosineSearchConfig = CosineSearchConfig()
) -> DataFrame:
    """Match the rows of ``vec_id`` and ``embedding`` whose cosine similarity meets the threshold.

    Each row gets ``n_links`` (its match count), ``component_id`` (the smallest id in its connected
    component) and ``kept``. Vectors that are null, empty or zero, or contain a null or non-finite
    value, match nothing. Vectors of different lengths never match, and duplicate rows match each
    other. Exactly one row per component is kept, even if that row is duplicated or all ids are null.
    Vectors may have any length, other columns are ignored, and empty input gives empty output.
    """
    hashed = vectors.select(
        "vec_id", "embedding", _hash_vector(F.col("embedding")).alias("digest")
    )
    distinct_vectors = (
        hashed.where(F.isnotnull("digest"))
        .groupBy("digest")
        .agg(F.first("embedding").alias("embedding"), F.count("*").alias("copies"))
    )
    with staging(vectors.sparkSession) as stage:
        nodes = stage(
            distinct_vectors.withColumn("node", F.monotonically_increasing_id())
        )
        matches = _compare_candidates(nodes.drop("digest"), config, stage)
        roots = connected_components(
            matches.where(F.col("links") == 0).select("node", "other")
        )
        degrees = matches.groupBy("node").agg(F.sum("links").alias("links"))
        enriched_nodes = nodes.join(degrees, "node", "left").join(
            roots.toDF("node", "root"), "node", "left"
        )
        rows = stage(
            hashed.drop("embedding").withColumn("row", F.monotonically_increasing_id())
        )
        n_links = F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1
        # A row without a node is a singleton component; its negative id cannot collide with a node id.
        component = F.coalesce("root", "node", F.bitwise_not("row"))
        labelled = stored(
            lookup_join(rows, enriched_nodes, ["digest"], "left").select(
                "vec_id", "row", n_links.alias("n_links"), component.alias("component")
            )
        )
    components = labelled.groupBy("component").agg(
        F.min("vec_id").alias("component_id"),
        F.min(F.struct(F.isnull("vec_id"), "vec_id", "row")).row.alias("keeper"),
    )
    return lookup_join(labelled, components, ["component"]).select(
        "vec_id",
        "n_links",
        "component_id",
        (F.col("row") == F.col("keeper")).alias("kept"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's cosine near-duplicate count, its component, and whether it is kept."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
