"""Binary quantization with lower and upper bounds on inner products, after Gao and Long (2024).

A vector ``x`` is zero-padded and randomly rotated, and the sign bit of each coordinate is kept.
The bits identify a hypercube vertex; let ``u`` be the direction of its projection onto the original
vector space. The *alignment* ``a`` is the cosine between ``x`` and ``u``. So for a query ``q``::

    <q, x> = |x| * (a * <q, u> + <q, r>)        with r orthogonal to u and |r| = sqrt(1 - a * a)

``<q, u>`` is estimated from popcounts against the bit planes of the quantized query. By the
Cauchy-Schwarz inequality, the norm of the quantization error bounds the error of that estimate, and
``<q, r>`` is at most ``|r|`` times the norm of the component of ``q`` orthogonal to ``u``. The
bounds always hold. Padding tightens them: ``|r|`` is 0.6 unpadded, and 0.35 at 4x the dimension.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

WORD_BITS = 64

_QUERY_BITS = 6
# Relative to the product of the two norms; well above any floating-point rounding error.
_TOLERANCE = 1e-6


def random_rotation(dimension: int, min_bits: int, seed: int) -> np.ndarray:
    """Return a random orthonormal map to at least ``min_bits`` dimensions, in whole words."""
    padded_dim = WORD_BITS * math.ceil(max(dimension, min_bits) / WORD_BITS)
    return np.linalg.qr(
        np.random.default_rng(seed).standard_normal((padded_dim, dimension))
    ).Q.T


def _words(bits: np.ndarray) -> np.ndarray:
    return np.packbits(np.ascontiguousarray(bits), axis=1).view(np.uint64)


class BinaryCodes(NamedTuple):
    """Each vector's sign bits, norm, alignment and the norm of its projected code (``shadow``)."""

    bits: np.ndarray
    norm: np.ndarray
    alignment: np.ndarray
    shadow: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray, rotation: np.ndarray) -> BinaryCodes:
        """Encode the rows of a matrix. A zero vector has an alignment of 0."""
        rotated = vectors @ rotation
        scale = 1 / math.sqrt(rotation.shape[1])
        norm = np.linalg.norm(rotated, axis=1)
        projection_norm = np.linalg.norm(
            np.where(rotated > 0, scale, -scale) @ rotation.T, axis=1
        )
        alignment = (
            scale
            * np.abs(rotated).sum(axis=1)
            / (projection_norm * np.where(norm > 0, norm, 1))
        )
        return cls(_words(rotated > 0), norm, alignment, projection_norm)

    def take(self, indices: np.ndarray) -> BinaryCodes:
        """Return the codes at ``indices``, in column-major layout to match how queries scan."""
        bits, *stats = (field.take(indices, axis=0) for field in self)
        return BinaryCodes(np.asfortranarray(bits), *stats)

    def intervals(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on each vector's inner product with a rotated query."""
        query_min = query.min()
        query_norm = np.linalg.norm(query)
        step = (query.max() - query_min) / (2**_QUERY_BITS - 1) or 1.0
        levels = np.rint((query - query_min) / step).astype(np.uint8)
        quantized = query_min + step * levels
        word_columns = np.ascontiguousarray(self.bits.T)

        def masked_popcount(mask: np.ndarray) -> np.ndarray:
            # Process one word at a time with a narrow dtype to keep the working set in CPU cache.
            total = np.zeros(len(self.bits), np.min_scalar_type(len(query)))
            for code_words, mask_word in zip(word_columns, mask):
                total += np.bitwise_count(code_words & mask_word)
            return total

        planes = _words(levels >> np.arange(_QUERY_BITS)[:, None] & 1)
        set_bits_sum = query_min * masked_popcount(~np.zeros_like(planes[0]))
        for bit, plane in enumerate(planes):
            set_bits_sum += step * 2**bit * masked_popcount(plane)
        estimate = (2 * set_bits_sum - quantized.sum()) / (
            math.sqrt(len(query)) * self.shadow
        )
        error = np.linalg.norm(query - quantized) / self.shadow

        min_parallel = np.maximum(np.abs(estimate) - error, 0)
        residual = np.sqrt(
            np.maximum((query_norm**2 - min_parallel**2) * (1 - self.alignment**2), 0)
        )
        center = self.norm * self.alignment * estimate
        radius = self.norm * (
            self.alignment * error + residual + _TOLERANCE * query_norm
        )
        return center - radius, center + radius
