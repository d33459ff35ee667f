"""Byte-pair encoding (BPE) of texts to token ids, and decoding back, without a shuffle.

The vocabulary is the ``tokenizer.json`` file of a byte-level BPE model. Its own normalizer and
pre-tokenizer produce the words, so Unicode is handled exactly as the file specifies. Merges are
applied by :mod:`pollhouse.llm.merge_tree`, and each task caches the result for repeated words.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from pollhouse.llm.arrays import (
    RaggedArray,
    to_binary_array,
    to_list_array,
    to_python_list,
    sizes_to_offsets,
    to_ragged_bytes,
    iter_slices_by_size,
)
from pollhouse.llm.documents import map_texts, read_table
from pollhouse.llm.merge_tree import MergeRules

DEFAULT_VOCABULARY = "word_bpe_49k.json"

_TOKEN_ID_DTYPE = np.dtype("<u4")
# A task clears its cache of encoded chunks once the cache reaches about this size.
_MEMO_BYTES = 32 << 20
_SLICE_BYTES = 4 << 20
_LOWERCASE_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïñòóôõöøùúûüý"
# Encoded both in chunks and whole, to reject pre-tokenizers for which the results differ.
CHUNKING_TEST_TEXT = "It is one.\nTwo,  3 4 ... five!\n\n six\n"


def _build_byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if printable, otherwise the next unused code point."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    unused_code_points = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(unused_code_points))
        for byte in range(256)
    ]


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    decoder = spec["decoder"] or last_step
    if (model["type"], last_step.get("type"), decoder.get("type")) != (
        "BPE",
        *["ByteLevel"] * 2,
    ):
        raise ValueError("the vocabulary is not that of a byte-level BPE model")
    unsupported = [
        (
            model,
            ("dropout", "continuing_subword_prefix", "byte_fallback", "ignore_merges"),
        ),
        (last_step, ("add_prefix_space",)),
        *(
            (token, ("single_word", "lstrip", "rstrip"))
            for token in spec["added_tokens"]
        ),
    ]
    if used := sorted(
        {name for config, names in unsupported for name in names if config.get(name)}
    ):
        raise ValueError(f"the vocabulary uses unsupported options: {', '.join(used)}")


class Vocabulary:
    """Lookup tables loaded from a ``tokenizer.json`` file. Their size is independent of the corpus.

    Args:
        path: Path to the file. Defaults to ``word_bpe_49k.json`` in ``TOKENIZER_DIR``.
    """

    def __init__(self, path: str | None = None):
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_tokenizer_spec(spec)
        model = spec["model"]
        alphabet = _build_byte_alphabet()
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self.rules = MergeRules(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        )
        self.inner_ids = np.array([vocab[char] for char in alphabet])
        self.final_ids = np.array([vocab[char + suffix] for char in alphabet])
        self.letter_bytes = {ord(char): byte for byte, char in enumerate(alphabet)}
        self.special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self.preparation = json.dumps(
            spec | {"model": model | {"vocab": {}, "merges": []}}
        )

        self._restores_bytes = spec["decoder"] is not None
        id_to_bytes = {
            token_id: self._spelling(token) for token, token_id in vocab.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self.special_ids.items()
        }
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()
        )

    def _spelling(self, token: str) -> bytes:
        if self._restores_bytes:
            return token.translate(self.letter_bytes).encode("latin-1")
        return token.encode()

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode each list of ids. If the file defines no decoder, join the tokens with spaces."""
        ids = ids.where((ids.values >= 0) & (ids.values < len(self._spellings)))
        ids = ids.where(
            self._spellings.is_valid().to_numpy(zero_copy_only=False)[ids.values]
        )
        tokens = to_list_array(self._spellings.take(ids.values), ids.bounds)
        joined = pc.binary_join(tokens, b"" if self._restores_bytes else b" ")
        return pa.array(
            [text.decode(errors="replace") for text in to_python_list(joined)],
            pa.string(),
        )


def find_chunk_offsets(texts: RaggedArray) -> np.ndarray:
    """Return byte offsets no token spans: where whitespace starts or ``.``/``,`` follows a-z."""
    data = texts.values
    spaces = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    # In UTF-8, non-ASCII whitespace has one of these values as its second-to-last byte.
    after_unicode_space = (data[spaces - 1] >= 0x80) & np.isin(
        data[spaces - 2], (0x80, 0x81, 0x9A, 0xC2)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == ord(".")) | (data[1:] == ord(","))) & (
        data[:-1] - ord("a") < 26
    )
    is_boundary[spaces[(data[spaces - 1] > ord(" ")) & ~after_unicode_space]] = True
    is_boundary[texts.bounds] = True
    return np.flatnonzero(is_boundary)


class BpeEncoder:
    """Encodes batches of texts chunk by chunk, with a size-bounded cache of encoded chunks."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._preparation = Tokenizer.from_str(vocabulary.preparation)
        special_tokens = sorted(vocabulary.special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self._chunks = self._ids = pa.array([], pa.large_binary())
        # Fast path: most chunks are a space followed by lowercase letters. If preprocessing leaves
        # those unchanged or only strips the space, they can bypass it.
        sample_word = f" {_LOWERCASE_LETTERS * 9}"
        prefix_lengths = {(sample_word[length:].encode(),): length for length in (0, 1)}
        self._skipped = prefix_lengths.get(tuple(self._words(sample_word)))
        test_text = CHUNKING_TEST_TEXT + "".join(special_tokens)
        unchunked_ids = self._encode_prepared(pa.array([test_text.encode()])).values
        if not np.array_equal(self.encode(pa.array([test_text])).values, unchunked_ids):
            raise ValueError(
                "the vocabulary's words run on into the space or sign after them"
            )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text."""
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
        if self._chunks.nbytes + self._ids.nbytes > _MEMO_BYTES:
            self._chunks = self._ids = pa.array([], pa.large_binary())
        cache_indices = np.full(len(unique_chunks) + 1, -1)
        batch_indices = (
            pc.index_in(self._chunks, unique_chunks)
            .fill_null(len(unique_chunks))
            .to_numpy()
        )
        cache_indices[batch_indices] = np.arange(len(batch_indices))
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        uncached_texts = unique_chunks.take(misses).view(pa.large_string())
        is_simple = pc.match_substring_regex(
            uncached_texts, f"^ [{_LOWERCASE_LETTERS}]+$"
        )
        is_simple = is_simple.to_numpy(zero_copy_only=False) & (
            self._skipped is not None
        )
        groups = (misses[is_simple], self._encode_simple), (
            misses[~is_simple],
            self._encode_prepared,
        )
        for indices, encode_chunks in groups:
            chunks = unique_chunks.take(indices)
            ids, cache_indices[indices] = encode_chunks(chunks), len(
                self._ids
            ) + np.arange(len(indices))
            packed = to_binary_array(
                ids.values.astype(_TOKEN_ID_DTYPE),
                ids.bounds * _TOKEN_ID_DTYPE.itemsize,
            )
            self._chunks = pa.concat_arrays([self._chunks, chunks])
            self._ids = pa.concat_arrays([self._ids, packed])
        return self._ids.take(cache_indices[:-1])

    def _words(self, text: str) -> list[bytes]:
        normalizer = self._preparation.normalizer
        pre_tokenizer = self._preparation.pre_tokenizer
        words = pre_tokenizer.pre_tokenize_str(
            normalizer.normalize_str(text) if normalizer else text
        )
        char_to_byte = self._vocabulary.letter_bytes
        return [word.translate(char_to_byte).encode("latin-1") for word, _ in words]

    def _symbols(self, words: pa.Array) -> RaggedArray:
        data, bounds = to_ragged_bytes(words)
        symbols = self._vocabulary.inner_ids[data]
        symbols[bounds[1:] - 1] = self._vocabulary.final_ids[data[bounds[1:] - 1]]
        return RaggedArray(symbols, bounds)

    def _encode_simple(self, chunks: pa.Array) -> RaggedArray:
        words = pc.binary_replace_slice(chunks, 0, self._skipped or 0, "")
        return self._vocabulary.rules.apply(self._symbols(words))

    def _encode_prepared(self, chunks: pa.Array) -> RaggedArray:
        words, special_ids, chunk_ends = [], {}, [0]
        for chunk in to_python_list(chunks):
            for i, part in enumerate(
                self._special.split(chunk.decode(errors="replace"))
            ):
                if i % 2:
                    special_ids[len(words)] = self._vocabulary.special_ids[part]
                # A special token gets a one-symbol placeholder, which is replaced by its id below.
                words += [b"?"] if i % 2 else self._words(part)
            chunk_ends.append(len(words))
        symbols = self._symbols(pa.array(words, pa.large_binary()))
        symbols.values[symbols.bounds[list(special_ids)]] = list(special_ids.values())
        ids = self._vocabulary.rules.apply(symbols)
        return RaggedArray(ids.values, ids.bounds[chunk_ends])


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``token_ids`` and ``n_tokens``.

    No special tokens or padding are added, but a special token that appears in a text is mapped to
    its id. A null or empty text has no tokens. Rows are encoded independently, so null and
    duplicate ids pass through. Texts are never truncated, other columns are ignored, and empty
    input yields empty output.
    """
    encoder = BpeEncoder(vocabulary)

    def encode_batch(texts: pa.Array) -> tuple:
        ids = encoder.encode(texts)
        return to_list_array(ids.values.astype(np.int32), ids.bounds), ids.sizes

    return map_texts(
        docs,
        ["doc_id"],
        encode_batch,
        "token_ids array<int>, n_tokens long",
        _SLICE_BYTES,
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``token_ids``, returning ``doc_id`` and ``text``.

    Null and unknown ids are skipped, and a null list decodes to an empty string.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch["token_ids"]).fill_null(0).to_numpy()
            for rows in iter_slices_by_size(
                sizes, _SLICE_BYTES // _TOKEN_ID_DTYPE.itemsize
            ):
                ids = batch["token_ids"][rows].flatten().fill_null(-1).to_numpy()
                texts = vocabulary.decode(
                    RaggedArray(ids, sizes_to_offsets(sizes[rows]))
                )
                yield pa.record_batch({"doc_id": batch["doc_id"][rows], "text": texts})

    input_df = encoded.select("doc_id", "token_ids")
    return input_df.mapInArrow(
        decode_batches, StructType(input_df.schema.fields[:1]).add("text", "string")
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Run :func:`encode` and :func:`decode` in one pass, to check where a vocabulary is lossy.

    Returns ``doc_id``, ``n_tokens``, ``packed_ids`` (little-endian uint32, the format that training
    data loaders memory-map) and the ``decoded`` text.
    """
    encoder = BpeEncoder(vocabulary)

    def round_trip_batch(texts: pa.Array) -> tuple:
        ids = encoder.encode(texts)
        return (
            ids.sizes,
            to_binary_array(ids.values, ids.bounds * _TOKEN_ID_DTYPE.itemsize),
            vocabulary.decode(ids),
        )

    output_schema = "n_tokens long, packed_ids binary, decoded string"
    return map_texts(docs, ["doc_id"], round_trip_batch, output_schema, _SLICE_BYTES)


def token_digests(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 checksums of its ids and decoded text."""
    return round_trip(
        read_table(spark, data_dir, "documents"), Vocabulary(vocabulary)
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
