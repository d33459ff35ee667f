"""Hashed word shingles (as sets or multisets) and LSH banding of signatures into bucket keys."""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pollhouse.llm.arrays import (
    RaggedArray,
    RangeHasher,
    sizes_to_offsets,
    to_ragged_bytes,
    hash_byte_ranges,
    splitmix64,
    positions_within_lists,
    find_word_offsets,
)


def hash_words(texts: pa.Array) -> RaggedArray:
    """Lowercase each text, split it on ASCII whitespace and hash each word."""
    lowered = to_ragged_bytes(pc.utf8_lower(texts))
    starts, ends = find_word_offsets(lowered)
    return RaggedArray(
        hash_byte_ranges(lowered.values, starts.values, ends), starts.bounds
    )


def hash_shingles(texts: pa.Array, shingle_size: int) -> RaggedArray:
    """Hash every shingle of ``shingle_size`` words. A shorter or empty text yields one shingle."""
    words = hash_words(texts)
    counts = np.maximum(words.sizes - shingle_size + 1, 1)
    starts = np.repeat(words.bounds[:-1], counts) + positions_within_lists(counts)
    ends = np.minimum(starts + shingle_size, np.repeat(words.bounds[1:], counts))
    return RaggedArray(
        RangeHasher(words.values)(starts, ends), sizes_to_offsets(counts)
    )


def count_shingles(
    texts: pa.Array, shingle_size: int
) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's distinct shingles and their occurrence counts."""
    shingles = hash_shingles(texts, shingle_size)
    for start, end in pairwise(shingles.bounds.tolist()):
        shingles.values[start:end].sort()
    is_first = np.ones(len(shingles.values), bool)
    is_first[1:] = shingles.values[1:] != shingles.values[:-1]
    is_first[shingles.bounds[:-1]] = True
    return shingles.where(is_first), np.diff(
        np.flatnonzero(is_first), append=len(is_first)
    )


def min_bands_for_recall(threshold: float, band_rows: int, recall: float) -> int:
    """Return the minimum number of LSH bands needed to reach ``recall`` at ``threshold``."""
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("the threshold and the recall must lie between 0 and 1")
    return (
        1
        if threshold == 1
        else math.ceil(math.log(1 - recall, 1 - threshold**band_rows))
    )


def band_keys(signatures: np.ndarray, band_rows: int) -> np.ndarray:
    """Hash each band of ``band_rows`` unsigned columns into a bucket key.

    Keys are salted with the band index so that different bands do not share buckets.
    """
    bands = signatures.reshape(len(signatures), -1, band_rows)
    keys = splitmix64(np.arange(bands.shape[1], dtype=np.uint64))
    for row in range(band_rows):
        keys = splitmix64(keys ^ bands[:, :, row])
    return keys.view(np.int64)
