"""A caching wrapper around the ``tokenizers`` library that avoids re-encoding repeated words."""

from __future__ import annotations

import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from pollhouse.llm.arrays import (
    RaggedArray,
    to_binary_array,
    to_python_list,
    sizes_to_offsets,
    to_ragged_bytes,
)
from pollhouse.llm.bpe import CHUNKING_TEST_TEXT, DEFAULT_VOCABULARY, find_chunk_offsets

_TOKEN_ID_DTYPE = np.dtype(np.uint32)
# The cache of encoded chunks is cleared once it reaches about this size.
_MEMO_BYTES, _MEMO_ENTRY_BYTES = 128 << 20, 110
_CHUNKS_PER_CALL = 256
# The character that represents a space in a byte-level vocabulary.
_SPACE_MARKER = "Ġ"


class ChunkTokenizer:
    """Splits texts at safe token boundaries and encodes each distinct chunk with ``tokenizers``.

    Args:
        path: A ``tokenizer.json`` file. Defaults to ``word_bpe_49k.json`` in ``TOKENIZER_DIR``.
    """

    def __init__(self, path: str | None = None):
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        self._library = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
        self._library.no_padding()
        self._library.no_truncation()
        self._memo: dict[bytes, bytes] = {}
        self._memo_bytes = 0

        # Word boundaries are marked by a suffix on the last token or a leading space on the first.
        self._suffix = suffix = getattr(self._library.model, "end_of_word_suffix", None)
        vocab = self._library.get_vocab()
        self._marks_word = np.zeros(max(vocab.values()) + 1, bool)
        self._marks_word[list(vocab.values())] = [
            token.endswith(suffix) if suffix else token.startswith(_SPACE_MARKER)
            for token in vocab
        ]
        added_tokens = self._library.get_added_tokens_decoder().values()
        test_text = CHUNKING_TEST_TEXT + " ".join(
            token.content for token in added_tokens
        )
        if (
            self.encode(pa.array([test_text])).values.tolist()
            != self._ids([test_text.encode()])[0]
        ):
            raise ValueError(
                "the vocabulary's words run on into the space or sign after them"
            )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text, without adding special tokens."""
        text_bytes = to_ragged_bytes(texts)
        chunk_offsets = find_chunk_offsets(text_bytes)
        chunks = to_binary_array(text_bytes.values, chunk_offsets).dictionary_encode()
        ids = to_ragged_bytes(self._packed_ids(chunks.dictionary).take(chunks.indices))
        bounds = (
            ids.bounds[np.searchsorted(chunk_offsets, text_bytes.bounds)]
            // _TOKEN_ID_DTYPE.itemsize
        )
        return RaggedArray(ids.values.view(_TOKEN_ID_DTYPE), bounds)

    def _packed_ids(self, unique_chunks: pa.Array) -> pa.Array:
        if self._memo_bytes > _MEMO_BYTES:
            self._memo, self._memo_bytes = {}, 0
        packed = np.fromiter(
            map(self._memo.get, to_python_list(unique_chunks)),
            object,
            len(unique_chunks),
        )
        misses = np.flatnonzero(np.equal(packed, None))
        uncached_texts = unique_chunks.take(misses).view(pa.large_string())
        is_word = pc.match_substring_regex(uncached_texts, r"^ \pL+$").to_numpy(
            zero_copy_only=False
        )
        for indices, encode_chunks in (
            (misses[is_word], self._together),
            (misses[~is_word], self._apart),
        ):
            chunks = to_python_list(unique_chunks.take(indices))
            encoded = []
            for start in range(0, len(chunks), _CHUNKS_PER_CALL):
                encoded += encode_chunks(chunks[start : start + _CHUNKS_PER_CALL])
            packed[indices] = np.fromiter(encoded, object, len(encoded))
            self._memo.update(zip(chunks, encoded))
            self._memo_bytes += sum(
                map(len, chunks + encoded)
            ) + _MEMO_ENTRY_BYTES * len(chunks)
        return pa.array(packed, pa.large_binary())

    def _ids(self, texts: list[bytes]) -> list[list[int]]:
        decoded = [text.decode(errors="replace") for text in texts]
        encodings = self._library.encode_batch_fast(decoded, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def _apart(self, chunks: list[bytes]) -> list[bytes]:
        id_lists = self._ids(chunks)
        return _split_packed_ids(
            np.fromiter(chain(*id_lists), _TOKEN_ID_DTYPE),
            sizes_to_offsets(list(map(len, id_lists))),
        )

    def _together(self, words: list[bytes]) -> list[bytes]:
        """Encode words as one concatenated text, which is twice as fast.

        Each word has at least one boundary marker. If any has more, the counts no longer match and
        the words are encoded separately instead.
        """
        ids = np.array(self._ids([b"".join(words)])[0], _TOKEN_ID_DTYPE)
        boundaries = np.flatnonzero(self._marks_word[ids])
        if len(boundaries) != len(words):
            return self._apart(words)
        return _split_packed_ids(
            ids,
            (
                np.append(0, boundaries + 1)
                if self._suffix
                else np.append(boundaries, len(ids))
            ),
        )


def _split_packed_ids(ids: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    return to_python_list(to_binary_array(ids, bounds * _TOKEN_ID_DTYPE.itemsize))
