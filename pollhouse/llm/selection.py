"""Distributed selection of the k-th smallest key without sorting (Saukas and Song, 1998).

Each partition reports the median and count of its remaining keys. The count-weighted median of
these medians has at least a quarter of all remaining keys on either side, regardless of skew.
Counting the keys on each side shows which side can be discarded, so a table of ``n`` keys takes
``O(log n)`` passes, none of which needs a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollhouse.sources.scratch import staging

Key = tuple[int, ...]

_BELOW, _EQUAL, _ABOVE = -1, 0, 1
# With the default Arrow batch size, a large partition emits one summary per two million keys.
_BATCHES_PER_SUMMARY = 200
# Materialize the remaining keys once a pass would scan this many times more keys than it needs.
_SHRINKAGE = 64


class Median(NamedTuple):
    """The median ``key`` of a group of ``size`` keys."""

    key: Key
    size: int


def weighted_median(medians: Iterable[Median]) -> Key:
    """Return the smallest median key at which the cumulative size reaches half of the total."""
    ordered = sorted(medians)
    cumulative_sizes = np.cumsum([median.size for median in ordered])
    return ordered[np.searchsorted(2 * cumulative_sizes, cumulative_sizes[-1])].key


def _lower_median(keys: np.ndarray) -> list[int]:
    """Return the lexicographic lower median of a matrix's columns, one key component at a time."""
    index = (keys.shape[1] - 1) // 2
    for component in range(len(keys)):
        value = np.partition(keys[component], index)[index]
        index -= np.count_nonzero(keys[component] < value)
        keys = keys[:, keys[component] == value]
    return keys[:, 0].tolist()


def medians_around(keys: DataFrame, pivot: Key) -> dict[int, list[Median]]:
    """Return per-partition medians of the keys below, equal to and above the pivot.

    A single pass both counts each side and collects the medians for choosing the next pivot. All
    keys compare equal to an empty pivot.
    """
    batches_per_summary = _BATCHES_PER_SUMMARY

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, batches_per_summary)):
            components = np.stack(
                [col.to_numpy() for col in pa.Table.from_batches(chunk).columns]
            )
            sides = np.full(components.shape[1], _EQUAL, np.int8)
            for component, value in reversed(list(zip(components, pivot))):
                sides[component < value], sides[component > value] = _BELOW, _ABOVE
            for side in np.unique(sides).tolist():
                side_keys = components[:, sides == side]
                yield pa.record_batch(
                    {
                        "side": [side],
                        "key": [_lower_median(side_keys)],
                        "size": [len(side_keys.T)],
                    }
                )

    medians_by_side = {_BELOW: [], _EQUAL: [], _ABOVE: []}
    for row in keys.mapInArrow(
        summarize_partition, "side long, key array<long>, size long"
    ).collect():
        medians_by_side[row.side].append(Median(tuple(row.key), row.size))
    return medians_by_side


def kth_smallest(keys: DataFrame, rank: int) -> Key:
    """Return the key at the 1-based ``rank``, ordering by all columns. Duplicates are allowed.

    The columns must be non-null 64-bit integers. They are scanned once per pass, so the input
    should be materialized. Only a few medians per partition are collected to the driver.
    """
    medians = medians_around(keys, ())[_EQUAL]
    scanned = sum(median.size for median in medians)
    if not 1 <= rank <= scanned:
        raise ValueError(f"there is no place {rank} among {scanned} keys")
    with staging(keys.sparkSession) as stage:
        while True:
            pivot = weighted_median(medians)
            sides = medians_around(keys, pivot)
            below, equal, above = (
                sum(median.size for median in side) for side in sides.values()
            )
            key_col = F.array(*keys.columns)
            pivot_col = F.array(*(F.lit(component).cast("long") for component in pivot))
            if rank <= below:
                keys, medians, remaining = (
                    keys.where(key_col < pivot_col),
                    sides[_BELOW],
                    below,
                )
            elif rank > below + equal:
                keys, medians, remaining = (
                    keys.where(key_col > pivot_col),
                    sides[_ABOVE],
                    above,
                )
                rank -= below + equal
            else:
                return pivot
            if remaining * _SHRINKAGE <= scanned and remaining > _SHRINKAGE:
                keys, scanned = stage(keys), remaining
