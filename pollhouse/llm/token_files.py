"""Store token ids in compact binary files that form a single stream ordered by document id.

A token folder contains ``shards``, the files that make up consecutive parts of the stream, and
``index``, a Parquet table with each shard's ``file``, ``start`` offset in the stream, ``n_tokens``
and ``n_documents``. The index is written last, so its presence marks the folder as complete.

A shard is a sequence of *segments*, each holding whole documents and about a million tokens. Every
segment ends with the :data:`SEGMENT_END` delimiter, which makes large files splittable across
tasks. Segment layout (little-endian)::

    magic "PFT1", CRC-32 of the remaining bytes                       4 + 4 bytes
    shard, document count, token offset in the shard, token count     4 + 4 + 8 + 8 bytes
    document ids, then per-document token counts                      8 + 8 bytes each
    document id validity flags                                        1 byte each
    all token ids, packed by :mod:`pollhouse.llm.patched_frames`

Files are written with Spark's text writer, which leaves bytes unchanged and names them ``*.txt``.
This works on any file system, and failed or retried tasks leave no orphaned files.
"""

from __future__ import annotations

import os
import pickle
import struct
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pollhouse.llm.arrays import (
    RaggedArray,
    to_binary_array,
    sizes_to_offsets,
    iter_slices_by_size,
)
from pollhouse.llm.chunk_tokenizer import ChunkTokenizer
from pollhouse.llm.documents import (
    map_batches,
    read_table,
    slice_text_batches,
    text_or_empty,
)
from pollhouse.llm.patched_frames import VALUE_DTYPE, pack, unpack
from pollhouse.sources.scratch import create_scratch_folder

SEGMENT_END = "\x1e5b0e7c93d41f86a2:end of segment\n"

_MAGIC = b"PFT1"
_SEAL, _HEAD = "<4sI", "<IIQQ"
_SEAL_BYTES = struct.calcsize(_SEAL)
_HEAD_BYTES = struct.calcsize(_HEAD)
_SEGMENT_TOKENS = 1 << 20
_SEGMENT_TEXT_BYTES = 4 << 20
_INDEX_SCHEMA = "shard long, file string, n_documents long, n_tokens long, start long"

# Maps a partition's record batches to (batch slice, token ids per row) pairs.
_TokeniseFn = Callable[
    [Iterator[pa.RecordBatch]], Iterator[tuple[pa.RecordBatch, RaggedArray]]
]


class Segment(NamedTuple):
    """A run of consecutive documents in a shard, with their token ids in packed form."""

    shard: int
    offset: int
    doc_ids: pa.Array
    sizes: np.ndarray
    packed: bytes

    def to_bytes(self) -> bytes:
        """Serialize the segment, excluding the trailing delimiter."""
        parts = (
            struct.pack(
                _HEAD, self.shard, len(self.sizes), self.offset, self.sizes.sum()
            ),
            self.doc_ids.fill_null(0).to_numpy().astype("<i8"),
            self.sizes.astype("<i8"),
            self.doc_ids.is_valid().to_numpy(zero_copy_only=False),
            self.packed,
        )
        body = b"".join(parts)
        if SEGMENT_END.encode() in body:
            raise ValueError("the ids of a segment spell its end mark")
        return struct.pack(_SEAL, _MAGIC, zlib.crc32(body)) + body

    @classmethod
    def from_bytes(cls, data: bytes) -> Segment:
        """Deserialize a segment after validating its magic number and checksum."""
        body = memoryview(data)[_SEAL_BYTES:]
        if data[:_SEAL_BYTES] != struct.pack(_SEAL, _MAGIC, zlib.crc32(body)):
            raise ValueError("a segment of a token file is damaged")
        shard, n_docs, offset, _ = struct.unpack_from(_HEAD, body)
        ids_and_sizes = np.frombuffer(body, "<i8", 2 * n_docs, _HEAD_BYTES)
        remaining = body[_HEAD_BYTES + ids_and_sizes.nbytes :]
        doc_ids = pa.array(
            ids_and_sizes[:n_docs], mask=~np.frombuffer(remaining, bool, n_docs)
        )
        return cls(shard, offset, doc_ids, ids_and_sizes[n_docs:], remaining[n_docs:])

    def tokens(self, first: int = 0, end: int | None = None) -> np.ndarray:
        """Unpack the token ids in ``[first, end)``, defaulting to the whole segment."""
        return unpack(self.packed, int(self.sizes.sum()), first, end)


class _SelfContainedPickle:
    """Wrapper that unpickles to the wrapped value, even where this package is not installed."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def write_texts(
    docs: DataFrame,
    folder: str,
    tokenizer: ChunkTokenizer,
    end_id: int | None = None,
    *,
    shards: int | None = None,
    percentile: float = 90,
) -> None:
    """Tokenise the ``text`` column and write a token folder, which must not already exist.

    Null or empty texts produce only the end id, and long texts are never split or truncated. Rows
    are not deduplicated; rows with the same id are ordered deterministically, and null ids sort
    last. Other columns are ignored, and empty input produces a folder that reads as empty.

    Args:
        end_id: Token id appended to every document.
        shards: Maximum number of output files. Defaults to Spark's shuffle partition sizing.
        percentile: Percentage of a block's ids that must fit in the block's bit width.
    """
    # Broadcast the tokenizer because its size grows with the vocabulary. Workers retain broadcast
    # values, so its word cache is also reused by later tasks on the same worker.
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        _SelfContainedPickle(tokenizer)
    )

    def tokenise(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.RecordBatch, RaggedArray]]:
        # Disable tokenizer threading, since Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        for batch in slice_text_batches(batches, _SEGMENT_TEXT_BYTES):
            yield batch, tokenizer_bc.value.encode(batch["text"])

    _write_token_folder(
        docs.select("doc_id", text_or_empty()),
        tokenise,
        folder,
        end_id,
        shards,
        percentile,
    )


def write_encoded(
    encoded_df: DataFrame,
    folder: str,
    end_id: int | None = None,
    *,
    shards: int | None = None,
    percentile: float = 90,
) -> None:
    """Write a token folder like :func:`write_texts`, from an existing ``token_ids`` column.

    Null arrays are treated as empty and null token ids are skipped. An id that is negative or does
    not fit in 32 bits raises an error.
    """

    def extract_token_ids(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.RecordBatch, RaggedArray]]:
        for batch in batches:
            sizes = pc.list_value_length(batch["token_ids"]).fill_null(0).to_numpy()
            for row_slice in iter_slices_by_size(sizes + 1, _SEGMENT_TOKENS):
                ids = batch["token_ids"][row_slice].flatten().cast(pa.uint32())
                ids_by_row = RaggedArray(
                    ids.fill_null(0).to_numpy(), sizes_to_offsets(sizes[row_slice])
                )
                yield batch[row_slice], ids_by_row.where(
                    ids.is_valid().to_numpy(zero_copy_only=False)
                )

    _write_token_folder(
        encoded_df.select("doc_id", "token_ids"),
        extract_token_ids,
        folder,
        end_id,
        shards,
        percentile,
    )


def _write_token_folder(
    rows: DataFrame,
    tokenise: _TokeniseFn,
    folder: str,
    end_id: int | None,
    shards: int | None,
    percentile: float,
) -> None:
    if not 0 <= percentile <= 100:
        raise ValueError("the percentile has to lie between 0 and 100")

    def encode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for batch, (ids, bounds) in tokenise(batches):
            sizes = np.diff(bounds)
            if end_id is not None:
                ids = np.insert(ids, bounds[1:], end_id)
                sizes = sizes + 1
            shard = batch["shard"][0].as_py()
            doc_ids = batch["doc_id"].cast(pa.int64())
            segment = Segment(shard, offset, doc_ids, sizes, pack(ids, percentile))
            yield pa.record_batch({"segment": [segment.to_bytes()]})
            offset += len(ids)

    hashed_df = rows.withColumn("variant", F.xxhash64(rows.columns[1]))
    sort_keys = F.asc_nulls_last("doc_id"), F.col("variant")
    partitioned_df = hashed_df.repartitionByRange(
        *([shards] if shards else []), *sort_keys
    )
    sorted_df = partitioned_df.sortWithinPartitions(*sort_keys).withColumn(
        "shard", F.spark_partition_id()
    )
    segments_df = map_batches(sorted_df, encode_segments, "segment binary")
    segments_df.select(F.col("segment").cast("string")).write.text(
        f"{folder}/shards", compression="none", lineSep=SEGMENT_END
    )
    _build_shard_index(
        _read_segment_headers(rows.sparkSession, [f"{folder}/shards"])
    ).write.parquet(f"{folder}/index")


def _read_segment_headers(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read each ``segment`` with its file name and header fields, without using a Python UDF."""

    def parse_header_field(offset: int, n_bytes: int) -> Column:
        start_pos = _SEAL_BYTES + offset + 1
        big_endian_bytes = (
            F.substring("segment", start_pos + i, 1) for i in reversed(range(n_bytes))
        )
        return F.conv(F.hex(F.concat(*big_endian_bytes)), 16, 10).cast("long")

    raw_df = spark.read.text(paths, lineSep=SEGMENT_END)
    return raw_df.select(
        F.col("value").cast("binary").alias("segment"),
        F.col("_metadata.file_name").alias("file"),
    ).withColumns(
        {
            "shard": parse_header_field(0, 4),
            "n_documents": parse_header_field(4, 4),
            "n_tokens": parse_header_field(16, 8),
        }
    )


def _build_shard_index(segments_df: DataFrame) -> DataFrame:
    totals = (F.sum(name).alias(name) for name in ("n_documents", "n_tokens"))
    # An unpartitioned window is safe here because there is only one row per file.
    cumulative_tokens = F.sum("n_tokens").over(Window.orderBy("shard"))
    shards_df = segments_df.groupBy("shard", "file").agg(*totals)
    return shards_df.withColumn("start", cumulative_tokens - F.col("n_tokens"))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a token folder's index, which has one row per shard."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def read_tokens(
    spark: SparkSession, folder: str, span: range | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset, ``n_tokens`` and ``packed_ids``.

    Token ids are little-endian unsigned 32-bit integers. If ``span`` is given, documents are
    clipped to that range of stream positions; files outside it are not opened and blocks outside
    it are not decoded. A corrupt segment raises an error.
    """

    def decode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            segment = Segment.from_bytes(row["segment"])
            segment_start = row["start"] + segment.offset
            bounds = sizes_to_offsets(segment.sizes)
            if span is not None:
                bounds = bounds.clip(
                    span.start - segment_start, span.stop - segment_start
                )
            ids = segment.tokens(bounds[0], bounds[-1])
            doc_batch = pa.record_batch(
                {
                    "doc_id": segment.doc_ids,
                    "start": segment_start + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "packed_ids": to_binary_array(
                        ids, (bounds - bounds[0]) * VALUE_DTYPE.itemsize
                    ).cast(pa.binary()),
                }
            )
            yield doc_batch if span is None else doc_batch.filter(np.diff(bounds) > 0)

    index_df, paths = read_index(spark, folder), [f"{folder}/shards"]
    if span is not None:
        start = F.col("start")
        index_df = index_df.where(
            (start < span.stop) & (start + F.col("n_tokens") > span.start)
        )
        paths = [f"{folder}/shards/{shard.file}" for shard in index_df.collect()]
    segments_df = _read_segment_headers(spark, paths).join(
        index_df.select("shard", "start"), "shard"
    )
    schema = "doc_id long, start long, n_tokens long, packed_ids binary"
    return map_batches(segments_df.select("start", "segment"), decode_segments, schema)


def token_file_digests(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None, end_id: int = 1
) -> DataFrame:
    """Write all documents to token files and return each document's offset, length and checksum."""
    folder = create_scratch_folder(spark, "tokens")
    folder.discard_at_exit()
    docs = read_table(spark, data_dir, "documents")
    write_texts(docs, folder.path, ChunkTokenizer(vocabulary), end_id)
    tokens_df = read_tokens(spark, folder.path)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("packed_ids").alias("ids_crc32")
    )
