"""NumPy and Arrow helpers for processing batches within tasks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are many times larger than the text, so tasks work in slices of this size.
SLICE_BYTES = 1 << 20


class RaggedArray(NamedTuple):
    """Variable-length lists: list ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the list that each value belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values of each list by a boolean mask."""
        return RaggedArray(self.values[mask], sizes_to_offsets(mask)[self.bounds])

    def total(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights`` (one per value) within each list."""
        return np.bincount(self.owners, weights, len(self.bounds) - 1)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_within_lists(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its list, given the list sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


class RangeHasher:
    """Polynomial rolling hash that hashes any range of an integer sequence in constant time."""

    _BASE = 0xD1342543DE82EF95

    def __init__(self, values: np.ndarray):
        def powers(base: int) -> np.ndarray:
            return np.cumprod(np.full(len(values) + 1, base, np.uint64))

        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers(self._BASE)[1:], out=self._sums[1:])
        self._inverses = powers(pow(self._BASE, -1, 1 << 64))

    def __call__(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """Return the hash of ``values[start:end]`` for each start and end."""
        return splitmix64(
            (self._sums[ends] - self._sums[starts]) * self._inverses[starts]
        )

    def sliding(self, window_size: int) -> np.ndarray:
        """Return the hash of every sliding window of the given size, in order."""
        return self(
            slice(0, max(len(self._sums) - window_size, 0)), slice(window_size, None)
        )


def iter_slices_by_size(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split rows into contiguous slices whose size exceeds ``limit`` by at most their last row."""
    starts = np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // limit, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def to_ragged_bytes(texts: pa.Array) -> RaggedArray:
    """Return a zero-copy view of the bytes of a string or binary array that has no nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return RaggedArray(
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap ``data`` as an Arrow binary array split at the byte offsets, without copying it."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_python_list(strings: pa.Array) -> list:
    """Convert a string or binary array to a list; several times faster than ``to_pylist``."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte range, reading it in 8-byte blocks."""
    blocks = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )

    def hash_block(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        remaining = (end - start).view(np.uint64)
        return splitmix64(
            splitmix64(blocks[start] << 64 - 8 * np.minimum(remaining, 8)) + remaining
        )

    hashes = hash_block(starts, ends)
    long_ranges = np.flatnonzero(ends - starts > 8)
    extra_block_counts = (ends[long_ranges] - starts[long_ranges] - 1) // 8
    range_ids = np.repeat(long_ranges, extra_block_counts)
    np.add.at(
        hashes,
        range_ids,
        hash_block(
            starts[range_ids] + 8 * (positions_within_lists(extra_block_counts) + 1),
            ends[range_ids],
        ),
    )
    return hashes


def split_words(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """Split on ASCII whitespace; return the vocabulary and each text's word indices into it."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    word_ids = RaggedArray(
        encoded.indices.to_numpy(),
        sizes_to_offsets(pc.list_value_length(tokens).to_numpy()),
    )
    return encoded.dictionary, word_ids.where(
        to_ragged_bytes(encoded.dictionary).sizes[word_ids.values] > 0
    )


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[RaggedArray, np.ndarray]:
    """Return the start offsets (grouped by list) and end offsets of runs of true values.

    Runs never cross a list boundary.
    """
    is_start, is_end = mask.copy(), mask.copy()
    is_start[1:] &= ~mask[:-1]
    is_end[:-1] &= ~mask[1:]
    inner_offsets = offsets[(offsets > 0) & (offsets < len(mask))]
    is_start[inner_offsets], is_end[inner_offsets - 1] = (
        mask[inner_offsets],
        mask[inner_offsets - 1],
    )
    starts = np.flatnonzero(is_start)
    return (
        RaggedArray(starts, np.searchsorted(starts, offsets)),
        np.flatnonzero(is_end) + 1,
    )


def find_word_offsets(texts: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Return the start (grouped by text) and end byte offsets of the :func:`split_words` words."""
    data = texts.values
    return find_true_runs(
        (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r"))), texts.bounds
    )


def find_spanning_edges(
    adjacency: np.ndarray, left_ids: np.ndarray, right_ids: np.ndarray
) -> np.ndarray:
    """Return ID pairs with the same connected components as a bipartite adjacency matrix.

    The result has at most one pair per row and per column of the matrix.
    """
    rows, columns = np.nonzero(adjacency)
    ends = np.stack([rows, columns + len(left_ids)])
    roots = np.arange(len(left_ids) + len(right_ids))
    while (ends := roots[ends[:, roots[ends[0]] != roots[ends[1]]]]).size:
        np.minimum.at(roots, ends.max(axis=0), ends.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    ids = np.concatenate([left_ids, right_ids])
    return np.stack([ids, ids[roots]])[:, ids != ids[roots]]
