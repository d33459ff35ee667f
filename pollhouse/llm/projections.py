"""Random-projection LSH for unit vectors, calibrated to find similar pairs at a target recall.

A pair is a candidate if, on enough sorted one-dimensional projections (*lines*), one vector falls
in the window centred on the other (Huang et al., "Query-Aware Locality-Sensitive Hashing", 2015). A
window covers a fixed fraction of all vectors, so counting collisions across a whole corpus would
take quadratic time. They are instead counted within *cells*: hash buckets of vectors that share the
same signed largest-magnitude projection in a separate set of projections.

Counting only needs a vector's *code*: one byte per line, holding its quantized bin. Codes are never
compared pairwise; a window's members are found with a range lookup on the sorted line.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from pollhouse.llm.arrays import splitmix64

# Window half-width, in standard deviations of the projected distance of a pair at the threshold.
_WINDOW_STDDEVS = 1.6
_MOST_AXES, _TRIALS = 128, 8000
# Quantizing to this grid makes projections exact, so every task assigns a vector to the same cell.
_QUANTIZATION_SCALE = 2.0**20
# Bins per line and per unit. The bins cover four standard deviations on either side of zero.
_PLACES, _PLACES_PER_UNIT = 256, 32


@dataclass(frozen=True)
class ProjectionConfig:
    """Parameters for generating random projections and selecting candidate pairs.

    Attributes:
        tables: Number of hash tables. Each assigns vectors to cells using different projections.
        depth: Number of signed argmax hashes in a cell key, each over ``axes`` projections.
        lines: Number of sorted projections. A candidate must collide on ``min_collisions`` of them.
        half_window: Number of bins a window extends on either side of its centre.
    """

    tables: int
    depth: int
    axes: int
    lines: int
    half_window: int
    min_collisions: int
    seed: int

    @classmethod
    def calibrated(
        cls, cosine: float, recall: float, num_cells: float, lines: int, seed: int
    ):
        """Build a config that reaches ``recall`` at ``cosine`` with about ``num_cells`` cells."""
        if not (0 < cosine < 1 and 0 < recall < 1):
            raise ValueError("the cosine and the recall must lie between 0 and 1")
        num_cells = max(num_cells, 2)
        miss_prob = (1 - recall) / 2
        depth = math.ceil(math.log(num_cells, 2 * _MOST_AXES))
        axes = math.ceil(num_cells ** (1 / depth) / 2)
        # In any dimension, a pair's projections are standard normal with its cosine as correlation.
        left, noise = np.random.default_rng(0).standard_normal((2, _TRIALS, axes))
        right = cosine * left + math.sqrt(1 - cosine**2) * noise
        same_cell_prob = (
            (_extremes(left) == _extremes(right)).sum() / (_TRIALS + 1)
        ) ** depth
        tables = math.ceil(math.log(miss_prob, 1 - same_cell_prob))

        hit_prob = math.erf(_WINDOW_STDDEVS / math.sqrt(2))
        pmf = [
            math.comb(lines, n) * hit_prob**n * (1 - hit_prob) ** (lines - n)
            for n in range(lines)
        ]
        half_window = math.ceil(
            _WINDOW_STDDEVS * math.sqrt(2 - 2 * cosine) * _PLACES_PER_UNIT
        )
        min_collisions = int((np.cumsum(pmf) <= miss_prob).sum())
        if not min_collisions:
            raise ValueError(
                f"{lines} projections are too few for a recall of {recall}"
            )
        return cls(tables, depth, axes, lines, half_window, min_collisions, seed)

    def _project(self, vectors: np.ndarray, purpose: int, count: int) -> np.ndarray:
        return _quantize(vectors) @ _random_directions(
            self.seed, purpose, vectors.shape[1], count
        )

    def cells(self, vectors: np.ndarray, tables: range | None = None) -> np.ndarray:
        """Return each unit vector's cell key in the given tables (all tables by default).

        Keys differ across tables and across vector dimensionalities.
        """
        tables = range(self.tables) if tables is None else tables
        keys = np.empty((len(vectors), len(tables)), np.uint64)
        for column, table in enumerate(tables):
            projected = self._project(vectors, 1 + table, self.depth * self.axes)
            key = splitmix64(np.array([table << 32 | vectors.shape[1]], np.uint64))
            for argmax in _extremes(
                projected.reshape(len(vectors), self.depth, self.axes)
            ).T:
                key = splitmix64(key + argmax.astype(np.uint64))
            keys[:, column] = key
        return keys.view(np.int64)

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's bin on each line.

        Rounding and clipping never move a pair out of a window.
        """
        bins = (
            np.floor(self._project(vectors, 0, self.lines) * _PLACES_PER_UNIT)
            + _PLACES // 2
        )
        return bins.clip(0, _PLACES - 1).astype(np.uint8)

    def _colliding(self, queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return a bitset per query of the target codes in at least ``min_collisions`` windows."""
        prefix_bitsets = _build_prefix_bitsets(targets)
        centres = queries.T.astype(np.intp)
        line = np.arange(self.lines)[:, None]
        low, high = (
            prefix_bitsets.take(
                (centres + offset).clip(0, _PLACES) + line * (_PLACES + 1), axis=0
            )
            for offset in (-self.half_window, self.half_window + 1)
        )
        return _members_in_at_least(self.min_collisions, high ^ low)

    def candidates(self, queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return a boolean matrix marking the target codes that are candidates for each query."""
        return _unpack_bitsets(self._colliding(queries, targets), len(targets))

    def paired_within(self, codes: np.ndarray) -> np.ndarray:
        """Return a mask of the codes that have a candidate other than themselves."""
        return np.bitwise_count(self._colliding(codes, codes)).sum(axis=1) > 1

    def paired_across(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask for each side marking the codes that have a candidate on the other side."""
        collisions = self._colliding(left, right)
        return collisions.any(axis=1), _unpack_bitsets(
            np.bitwise_or.reduce(collisions), len(right)
        )


def _build_prefix_bitsets(codes: np.ndarray) -> np.ndarray:
    """For each bin of each line, build the bitset of codes in lower bins (a counting sort)."""
    (count, lines), num_words = codes.shape, math.ceil(len(codes) / 64)
    word, bit = np.divmod(np.arange(count), 64)
    slots = (np.arange(lines) * (_PLACES + 1) + codes + 1) * num_words + word[:, None]
    bitsets = np.zeros(lines * (_PLACES + 1) * num_words, np.uint64)
    np.add.at(
        bitsets, slots.ravel(), np.repeat(np.uint64(1) << bit.astype(np.uint64), lines)
    )
    prefix_bitsets = bitsets.reshape(lines, _PLACES + 1, num_words).cumsum(axis=1)
    return prefix_bitsets.reshape(lines * (_PLACES + 1), num_words)


def _members_in_at_least(count: int, bitsets: np.ndarray) -> np.ndarray:
    """Return the members present in at least ``count`` of the bitsets.

    Each iteration keeps every second occurrence of a member. Adjacent bitsets are then disjoint and
    can be merged, which halves both the number of bitsets and the required count.
    """
    while count > 1:
        keep_mask = np.full_like(
            bitsets[0], np.iinfo(np.uint64).max if count % 2 else 0
        )
        halved = np.zeros_like(bitsets[::2])
        for i, members in enumerate(bitsets):
            halved[i // 2] |= members & keep_mask
            keep_mask ^= members
        bitsets, count = halved, (count + 1) // 2
    return np.bitwise_or.reduce(bitsets)


def _unpack_bitsets(bitsets: np.ndarray, size: int) -> np.ndarray:
    as_bytes = bitsets.astype("<u8", copy=False).view(np.uint8)
    return np.unpackbits(as_bytes, axis=-1, count=size, bitorder="little").view(bool)


def _quantize(values: np.ndarray) -> np.ndarray:
    return np.rint(values * _QUANTIZATION_SCALE) / _QUANTIZATION_SCALE


@lru_cache(maxsize=64)
def _random_directions(
    seed: int, purpose: int, dimensions: int, count: int
) -> np.ndarray:
    return _quantize(
        np.random.default_rng([seed, purpose]).standard_normal((dimensions, count))
    )


def _extremes(projected: np.ndarray) -> np.ndarray:
    """Return an index that encodes the largest-magnitude projection and its sign."""
    return np.concatenate([projected, -projected], axis=-1).argmax(axis=-1)
