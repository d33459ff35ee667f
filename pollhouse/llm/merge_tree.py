"""Byte-pair encoding (BPE) merges using a segment tree over the ranks of adjacent pairs.

Leaf ``i`` of a word's tree stores the rank of the pair starting at position ``i``, with ``i`` in
its low bits, and each internal node stores the minimum of its children. The root is therefore the
leftmost pair with the lowest rank. A merge updates three leaves, so a word of ``n`` symbols takes
``O(n log n)`` time. Words of similar length are batched, with one merge per word per iteration.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from pollhouse.llm.arrays import RaggedArray, positions_within_lists

_DELETED = -1
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class MergeRules:
    """BPE merge rules ``(left, right, merged)`` over symbol ids, in ascending rank order."""

    def __init__(self, rules: Sequence[tuple[int, int, int]]):
        left, right, self._merged = np.array(rules, np.int64).reshape(-1, 3).T
        self._no_rank = len(rules)
        # Open-addressing hash table of ranks. The low load factor keeps most lookups to one probe.
        self._pairs = np.append(left << 32 | right, 0)
        self._slots = 16 * len(rules) + 1
        self._ranks = np.full(self._slots + len(rules), self._no_rank, np.int32)
        for rank, slot in enumerate(self._first_slots(self._pairs[:-1]).tolist()):
            while self._ranks[slot] != self._no_rank:
                slot += 1
            self._ranks[slot] = rank

    def apply(self, words: RaggedArray) -> RaggedArray:
        """Merge the symbols of each word until no rule matches."""
        symbols = words.values.astype(np.int64)
        sizes = words.sizes
        # Each tree ends with a sentinel leaf that represents both word boundaries.
        heights = np.frexp(sizes)[1]
        for height in np.unique(heights[sizes > 1]).tolist():
            word_ids = np.flatnonzero(heights == height)
            rows = np.repeat(np.arange(len(word_ids)), sizes[word_ids])
            columns = positions_within_lists(sizes[word_ids])
            flat_indices = words.bounds[word_ids][rows] + columns
            padded = np.full((len(word_ids), 1 << height), _DELETED, np.int64)
            padded[rows, columns] = symbols[flat_indices]
            self._merge_in_place(padded, height)
            symbols[flat_indices] = padded[rows, columns]
        return RaggedArray(symbols, words.bounds).where(symbols != _DELETED)

    def _first_slots(self, pairs: np.ndarray) -> np.ndarray:
        return (
            (pairs.view(np.uint64) * _HASH_MULTIPLIER >> 32) * self._slots >> 32
        ).view(np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = (left << 32 | right).ravel()
        slots = self._first_slots(pairs)
        ranks = self._ranks[slots].astype(np.int64)
        collided = np.flatnonzero(
            (ranks != self._no_rank) & (self._pairs[ranks] != pairs)
        )
        while collided.size:
            slots[collided] += 1
            ranks[collided] = found = self._ranks[slots[collided]]
            collided = collided[
                (found != self._no_rank) & (self._pairs[found] != pairs[collided])
            ]
        return ranks.reshape(left.shape)

    def _merge_in_place(self, symbols: np.ndarray, height: int) -> None:
        num_words, width = symbols.shape
        positions = np.arange(width)
        prev_pos = np.tile(np.roll(positions, 1), (num_words, 1))
        next_pos = np.tile(np.roll(positions, -1), (num_words, 1))
        trees = np.zeros((num_words, 2 * width), np.int64)
        trees[:, width:] = (
            self._rank(symbols, np.roll(symbols, -1, axis=1)) << height | positions
        )
        for level in reversed(range(height)):
            children = trees[:, 2 << level : 4 << level]
            trees[:, 1 << level : 2 << level] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )

        active = np.arange(num_words)
        while (active := active[trees[active, 1] >> height < self._no_rank]).size:
            rank, left = np.divmod(trees[active, 1], width)
            right = next_pos[active, left]
            symbols[active, left], symbols[active, right] = self._merged[rank], _DELETED
            next_pos[active, left] = successor = next_pos[active, right]
            prev_pos[active, successor] = left
            changed = np.array([prev_pos[active, left], left, right])
            ranks = self._rank(
                symbols[active, changed], symbols[active, next_pos[active, changed]]
            )
            _update_min_trees(
                trees, active, changed + width, ranks << height | changed, height
            )


def _update_min_trees(
    trees: np.ndarray,
    word_ids: np.ndarray,
    leaves: np.ndarray,
    values: np.ndarray,
    height: int,
) -> None:
    """Update leaves in the given words' trees and propagate the minima up to the roots."""
    nodes = trees.reshape(-1)
    tree_offsets = word_ids * trees.shape[1]
    nodes[tree_offsets + leaves] = values
    ancestors = leaves >> np.arange(1, height + 1)[:, None, None]
    for parents, children in zip(
        tree_offsets + ancestors, tree_offsets + 2 * ancestors
    ):
        nodes[parents] = np.minimum(nodes[children], nodes[children + 1])
