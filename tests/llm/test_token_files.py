"""Tests for token files, checked against the tokenizers library and a reference block decoder."""

import os
import pickle
import struct
import subprocess
import sys
import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException
from tokenizers import Tokenizer

from pollhouse.llm import chunk_tokenizer, token_files
from pollhouse.llm.chunk_tokenizer import ChunkTokenizer
from pollhouse.llm.patched_frames import BLOCK_SIZE, pack, unpack
from pollhouse.llm.token_files import (
    read_index,
    read_tokens,
    token_file_digests,
    write_encoded,
    write_texts,
)
from pollhouse.session import session_config
from tests.building import make_df
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    with_conflicting_columns,
    documents,
    random_words,
    to_arrow_texts,
)

VALUES = st.lists(
    st.tuples(
        st.integers(0, 32).flatmap(lambda n: st.integers(0, 2**n - 1)),
        st.integers(1, 40),
    ),
    max_size=40,
).map(lambda runs: np.array([value for value, n in runs for _ in range(n)], np.uint32))


def get_tokenizer_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def tokenizer():
    return ChunkTokenizer()


@pytest.fixture(scope="module")
def library_ids():
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path())
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


def reference_decode(encoded, count):
    """Yield each block's bit width, exception count and values, following the documented layout."""
    offsets = struct.unpack_from(f"<{-(-count // BLOCK_SIZE)}I", encoded)
    for offset in offsets:
        block = encoded[4 * len(offsets) + offset :]
        base, width, num_exceptions, patch_size = struct.unpack_from("<IBBB", block)
        bits, exception_data = (
            int.from_bytes(block[7 : 7 + 16 * width], "little"),
            block[7 + 16 * width :],
        )
        values = [
            base + (bits >> width * position) % 2**width
            for position in range(BLOCK_SIZE)
        ]
        for i, position in enumerate(exception_data[:num_exceptions]):
            patch = exception_data[num_exceptions + i * patch_size :][:patch_size]
            values[position] += int.from_bytes(patch, "little") << width
        yield width, num_exceptions, values


def read_stored_documents(spark, path, span=None):
    rows = read_tokens(spark, str(path), span).orderBy("start", "n_tokens").collect()
    assert all(len(row.packed_ids) == 4 * row.n_tokens for row in rows)
    return [
        (row.doc_id, row.start, np.frombuffer(row.packed_ids, "<u4").tolist())
        for row in rows
    ]


@settings(deadline=None, max_examples=200)
@given(VALUES, st.sampled_from([0, 50, 90, 100]), st.data())
def test_pack_unpack_round_trips_any_slice(values, percentile, data):
    encoded = pack(values, percentile)
    blocks = list(reference_decode(encoded, len(values)))
    assert [value for *_, block in blocks for value in block][
        : len(values)
    ] == values.tolist()
    assert all(
        num_exceptions <= BLOCK_SIZE * (100 - percentile) / 100
        for _, num_exceptions, _ in blocks
    )
    start, end = sorted(data.draw(st.integers(0, len(values))) for _ in range(2))
    assert unpack(encoded, len(values)).tolist() == values.tolist()
    assert (
        unpack(encoded, len(values), start, end).tolist() == values[start:end].tolist()
    )


def test_outliers_do_not_increase_block_bit_width():
    values = 1_000_000 + np.arange(BLOCK_SIZE, dtype=np.uint32) % 8
    values[[5, 77]] = 2**32 - 1
    assert list(reference_decode(pack(values), BLOCK_SIZE)) == [(3, 2, values.tolist())]
    assert len(pack(values)) == 4 + 7 + 48 + 2 * 5 < len(pack(values, 100)) / 7


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_chunk_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(chunk_tokenizer, "_MEMO_BYTES", 20_000)
    chunked_tokenizer = ChunkTokenizer(get_tokenizer_path(name))
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    edge_cases = [" ", "\n", "a.", "b,", "'s", "Σ", "\u0301", "\u00a0", "<|endoftext|>"]
    fragments = st.sampled_from(
        [*edge_cases, " word", " Straße", " aİb", " ΟΔΟΣ", " 語"]
    )

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.lists(fragments | st.text(max_size=4), max_size=12).map("".join),
            max_size=4,
        )
    )
    def assert_matches_reference(texts):
        ids, offsets = chunked_tokenizer.encode(to_arrow_texts(texts))
        for text, start, end in zip(texts, offsets[:-1], offsets[1:], strict=True):
            assert (
                ids[start:end].tolist()
                == reference_tokenizer.encode(text, add_special_tokens=False).ids
            )

    assert_matches_reference()


def test_tokenizer_unpickles_without_package_installed(tmp_path, tokenizer):
    script = "import pickle, sys; sys.modules['pollhouse'] = None; pickle.load(sys.stdin.buffer)"
    payload = pickle.dumps(token_files._SelfContainedPickle(tokenizer))
    subprocess.run(
        [sys.executable, "-c", script], input=payload, cwd=tmp_path, check=True
    )


def test_edge_case_rows_are_stored_in_order(
    spark, tmp_path, draw, tokenizer, library_ids
):
    long_text = " ".join(random_words(draw, 3_000) * 20)
    rows = [
        (-5, "Two words"),
        (0, None),
        (1, ""),
        (2, long_text),
        (3, "twice"),
        (3, "twice"),
    ]
    rows += [(2**63 - 1, "é\x00\r\n<|endoftext|>"), (None, "without an id")]
    write_texts(
        documents(draw.sample(rows, len(rows))), str(tmp_path), tokenizer, 1, shards=3
    )
    ids = [[*library_ids(text), 1] for _, text in rows]
    offsets = accumulate(map(len, ids), initial=0)
    assert read_stored_documents(spark, tmp_path) == list(
        zip((n for n, _ in rows), offsets, ids)
    )
    index = read_index(spark, str(tmp_path)).collect()
    assert len(index) == 3 and sum(shard.n_documents for shard in index) == len(rows)


def test_large_files_are_split_and_span_reads_prune_shards(
    spark, tmp_path, draw, monkeypatch
):
    monkeypatch.setattr(token_files, "_SEGMENT_TOKENS", 500)
    token_lists = [
        [draw.getrandbits(draw.choice([9] * 20 + [32])) for _ in range(n)]
        for n in range(200)
    ]
    encoded_df = with_conflicting_columns(
        make_df("doc_id long, token_ids array<long>", enumerate(token_lists))
    )
    write_encoded(encoded_df, str(tmp_path), shards=4)
    with session_config(spark, {"spark.sql.files.maxPartitionBytes": 1_777}):
        assert [
            ids for *_, ids in read_stored_documents(spark, tmp_path)
        ] == token_lists

    shards = read_index(spark, str(tmp_path)).orderBy("shard").collect()
    # Corrupt the first shard so that any read that opens it fails.
    (tmp_path / "shards" / shards[0].file).write_bytes(b"damaged on purpose")
    span = range(shards[2].start - 700, shards[2].start + 333)
    span_docs = read_stored_documents(spark, tmp_path, span)
    assert span_docs[0][1] == span.start
    assert (
        sum((ids for *_, ids in span_docs), [])
        == sum(token_lists, [])[span.start : span.stop]
    )
    assert read_stored_documents(spark, tmp_path, range(10**9, 10**9 + 5)) == []


def test_null_arrays_and_null_token_ids_are_skipped(spark, tmp_path):
    encoded_df = make_df(
        "doc_id int, token_ids array<int>", [(1, None), (2, [7, None, 8])]
    )
    write_encoded(encoded_df, str(tmp_path), end_id=0)
    assert read_stored_documents(spark, tmp_path) == [(1, 0, [0]), (2, 1, [7, 8, 0])]


def test_empty_input_round_trips_and_overwrite_is_rejected(spark, tmp_path, tokenizer):
    write_texts(documents([]), str(tmp_path), tokenizer)
    assert read_stored_documents(spark, tmp_path) == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_texts(documents([(1, "late")]), str(tmp_path), tokenizer)


def test_corrupt_segment_is_detected(spark, tmp_path, tokenizer):
    write_texts(documents([(1, "some words")]), str(tmp_path), tokenizer)
    (shard_file,) = (
        path for path in tmp_path.glob("shards/part-*") if path.stat().st_size
    )
    # Flip one bit in a copy of the file, since the copy has no file system checksum to catch it.
    corrupted = bytearray(shard_file.read_bytes())
    corrupted[60] ^= 1
    shard_file.with_name("copy").write_bytes(corrupted)
    with pytest.raises(PythonException, match="damaged"):
        read_stored_documents(spark, tmp_path)


def test_token_file_digests_match_reference(spark, small_tables, library_ids):
    expected, offset = [], 0
    for doc in (
        pq.read_table(f"{small_tables}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = np.array([*library_ids(doc["text"]), 1], "<u4")
        expected.append((doc["doc_id"], offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert_rows_equal(token_file_digests(spark, small_tables), expected)
