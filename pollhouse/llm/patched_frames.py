"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Values are split into blocks of 128. Each block subtracts its minimum and bit-packs the results at
the width needed for a given percentile, so a single outlier does not widen the whole block. High
bits that do not fit are stored in an exception list. All numbers are little-endian::

    index     offset of each block, relative to the end of the index         4 bytes each
    block     minimum                                                        4 bytes
              bit width, exception count, patch size in bytes                1 byte each
              the low bits of all 128 values, least significant bit first    16 * width bytes
              each exception's position in the block                         1 byte each
              each exception's patch: its bits above the width               0 to 4 bytes each

The last block is padded with its last value. The number of values is not stored.
"""

from __future__ import annotations

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from pollhouse.llm.arrays import sizes_to_offsets, positions_within_lists

BLOCK_SIZE = 128
VALUE_DTYPE = np.dtype("<u4")

_HEADER_DTYPE = np.dtype(
    [
        ("least", VALUE_DTYPE),
        ("width", "u1"),
        ("exceptions", "u1"),
        ("patch_bytes", "u1"),
    ]
)
_BYTES_PER_BIT = BLOCK_SIZE // 8


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]


def _sliding_byte_windows(data: np.ndarray, size: int) -> np.ndarray:
    """Return a view whose row ``i`` holds the ``size`` bytes starting at offset ``i``."""
    return sliding_window_view(data, size, writeable=data.flags.writeable)


def _packed_end_offsets(headers: np.ndarray, starts: np.ndarray | int) -> np.ndarray:
    return (
        starts
        + _HEADER_DTYPE.itemsize
        + _BYTES_PER_BIT * headers["width"].astype(np.int64)
    )


def _exception_offsets(
    headers: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each exception's block index and the byte offsets of its position and its patch."""
    counts = headers["exceptions"].astype(np.int64)
    block_ids = np.repeat(np.arange(len(headers)), counts)
    ordinals = positions_within_lists(counts)
    list_starts = _packed_end_offsets(headers, starts)[block_ids]
    return (
        block_ids,
        list_starts + ordinals,
        list_starts + counts[block_ids] + ordinals * headers["patch_bytes"][block_ids],
    )


def _pack_low_bits(frames: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack the low ``width`` bits of each value, returning one row of bytes per block."""
    word, shift = np.divmod(np.arange(BLOCK_SIZE, dtype=np.uint64) * width, 64)
    word_starts = np.searchsorted(word, np.arange(2 * width))
    low_bits = frames & (1 << width) - 1
    words = np.bitwise_or.reduceat(low_bits << shift, word_starts, axis=1)
    # The last value in a 64-bit word may spill into the next word.
    words[:, 1:] |= low_bits[:, word_starts[1:] - 1] >> 64 - shift[word_starts[1:] - 1]
    return np.ascontiguousarray(words, "<u8").view(np.uint8)


def pack(values: np.ndarray, percentile: float = 90) -> bytes:
    """Encode values so that at least ``percentile`` percent of each block needs no patch."""
    if not len(values):
        return b""
    frames = np.pad(
        values.astype(VALUE_DTYPE), (0, -len(values) % BLOCK_SIZE), "edge"
    ).reshape(-1, BLOCK_SIZE)
    headers = np.zeros(len(frames), _HEADER_DTYPE)
    headers["least"] = frames.min(axis=1)
    frames -= headers["least"][:, None]
    cutoff_index = max(math.ceil(BLOCK_SIZE * percentile / 100) - 1, 0)
    headers["width"] = _bit_lengths(
        np.partition(frames, cutoff_index, axis=1)[:, cutoff_index]
    )
    overflow = frames >> headers["width"][:, None]
    headers["exceptions"] = np.count_nonzero(overflow, axis=1)
    headers["patch_bytes"] = (_bit_lengths(overflow.max(axis=1)) + 7) // 8

    exception_bytes = headers["exceptions"].astype(np.int64) * (
        1 + headers["patch_bytes"]
    )
    bounds = sizes_to_offsets(_packed_end_offsets(headers, 0) + exception_bytes)
    starts = bounds[:-1]
    data = np.zeros(bounds[-1], np.uint8)
    _sliding_byte_windows(data, _HEADER_DTYPE.itemsize)[starts] = headers.view(
        np.uint8
    ).reshape(len(headers), -1)
    for width in set(headers["width"].tolist()) - {0}:
        mask = headers["width"] == width
        packed = _pack_low_bits(frames[mask], width)
        _sliding_byte_windows(data, _BYTES_PER_BIT * width)[
            starts[mask] + _HEADER_DTYPE.itemsize
        ] = packed

    block_ids, position_offsets, patch_offsets = _exception_offsets(headers, starts)
    outliers = np.flatnonzero(overflow)
    data[position_offsets], patches = outliers % BLOCK_SIZE, overflow.ravel()[outliers]
    for byte in range(headers["patch_bytes"].max()):
        has_byte = headers["patch_bytes"][block_ids] > byte
        data[patch_offsets[has_byte] + byte] = patches[has_byte] >> 8 * byte & 0xFF
    return starts.astype(VALUE_DTYPE).tobytes() + data.tobytes()


def unpack(
    encoded: bytes, count: int, start: int = 0, end: int | None = None
) -> np.ndarray:
    """Decode ``values[start:end]`` of ``count`` encoded values, reading only the blocks needed."""
    end = count if end is None else end
    if start >= end:
        return np.zeros(0, VALUE_DTYPE)
    index = np.frombuffer(encoded, VALUE_DTYPE, math.ceil(count / BLOCK_SIZE))
    data = np.frombuffer(encoded, np.uint8, offset=index.nbytes)
    block_starts = index[start // BLOCK_SIZE : math.ceil(end / BLOCK_SIZE)].astype(
        np.int64
    )
    headers = (
        _sliding_byte_windows(data, _HEADER_DTYPE.itemsize)[block_starts]
        .view(_HEADER_DTYPE)
        .ravel()
    )

    frames = np.zeros((len(headers), BLOCK_SIZE), VALUE_DTYPE)
    for width in set(headers["width"].tolist()) - {0}:
        mask = headers["width"] == width
        size = _BYTES_PER_BIT * width
        # An unaligned 8-byte read from a value's first byte always covers the whole value.
        padded = np.pad(
            _sliding_byte_windows(data, size)[
                block_starts[mask] + _HEADER_DTYPE.itemsize
            ],
            ((0, 0), (0, 8)),
        )
        words = np.ndarray((len(padded), size), "<u8", padded, strides=(size + 8, 1))
        byte, bit = np.divmod(np.arange(BLOCK_SIZE, dtype=np.uint64) * width, 8)
        frames[mask] = words[:, byte] >> bit & (1 << width) - 1

    block_ids, position_offsets, patch_offsets = _exception_offsets(
        headers, block_starts
    )
    patches = np.zeros(len(block_ids), VALUE_DTYPE)
    for byte in range(headers["patch_bytes"].max()):
        has_byte = headers["patch_bytes"][block_ids] > byte
        patches[has_byte] |= (
            data[patch_offsets[has_byte] + byte].astype(VALUE_DTYPE) << 8 * byte
        )
    frames[block_ids, data[position_offsets]] |= patches << headers["width"][block_ids]
    frames += headers["least"][:, None]
    return frames.ravel()[start % BLOCK_SIZE :][: end - start]
