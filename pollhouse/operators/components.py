"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
edge count never grows, and the number of iterations is logarithmic in the longest path length.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollhouse.operators.joins import lookup_join
from pollhouse.sources.scratch import checkpoint_rows

# With Arrow's default batch size, a task contracts a million edges at a time.
_BATCHES_PER_STEP = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each vertex to the smallest vertex in its connected component.

    ``edges`` has two columns of non-null 64-bit ids. The result has the columns ``vertex`` and
    ``root`` and excludes the roots themselves.
    """
    vertex = F.col("vertex")
    neighbour = F.col("other")
    min_neighbour = F.col("least")
    while True:
        edges = checkpoint_rows(_contract_within_partitions(edges))
        symmetric_edges = edges.union(edges.select(neighbour, vertex))
        neighbour_bounds = symmetric_edges.groupBy(vertex).agg(
            F.min(neighbour).alias("least"), F.max(neighbour).alias("greatest")
        )
        # In a converged component, only the smallest vertex has more than one neighbour.
        if neighbour_bounds.where(
            (min_neighbour < vertex) & (min_neighbour != F.col("greatest"))
        ).isEmpty():
            return edges.distinct().withColumnRenamed("other", "root")
        # Large-star step: connect larger neighbours to the smallest vertex in the neighbourhood.
        larger_neighbours = lookup_join(
            symmetric_edges.where(neighbour > vertex), neighbour_bounds, ["vertex"]
        )
        edges = _small_star(
            larger_neighbours.select(neighbour, F.least(vertex, min_neighbour)).toDF(
                "vertex", "other"
            )
        )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex and its smaller neighbours to the smallest of them."""
    neighbour = F.col("other")
    min_neighbour = F.col("least")
    min_per_vertex = edges.groupBy("vertex").agg(F.min(neighbour).alias("least"))
    child = (
        F.when(neighbour == min_neighbour, F.col("vertex"))
        .otherwise(neighbour)
        .alias("moved")
    )
    return (
        lookup_join(edges, min_per_vertex, ["vertex"])
        .select(child, min_neighbour)
        .distinct()
    )


def _contract_within_partitions(edges: DataFrame) -> DataFrame:
    """Contract each partition's edges into stars, like a map-side combine before a shuffle."""
    batches_per_step = _BATCHES_PER_STEP

    def build_star_edges(endpoints: np.ndarray) -> pa.RecordBatch:
        ids, indices = np.unique(endpoints.ravel(), return_inverse=True)
        indices = indices.reshape(2, -1)
        root = np.arange(len(ids))
        while (root[indices[0]] != root[indices[1]]).any():
            np.minimum.at(root, root[indices].max(axis=0), root[indices].min(axis=0))
            while (root != root[root]).any():
                root = root[root]
        is_child = ids != ids[root]
        return pa.record_batch({"vertex": ids[is_child], "other": ids[root][is_child]})

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, batches_per_step)):
            yield build_star_edges(
                np.stack(
                    [ids.to_numpy() for ids in pa.Table.from_batches(chunk).columns]
                )
            )

    return edges.mapInArrow(contract_partition, "vertex long, other long")
