"""Select documents that resemble a target corpus by importance resampling (Xie et al., 2023).

Both corpora are reduced to counts of hashed word n-grams. Each bucket has a *log ratio* of its
smoothed target and source probabilities, and a document's *weight* is the sum of its features' log
ratios, looked up in a single array. Adding Gumbel noise and taking the top k scores samples without
replacement, in proportion to the likelihood ratios. Values are fixed-point integers (thousandths),
so results do not depend on summation order.

Texts are scanned twice and never shuffled. The cutoff is computed by
:mod:`pollhouse.llm.selection`, and only the sampled rows are sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollhouse.llm.arrays import to_ragged_bytes, find_true_runs
from pollhouse.llm.documents import (
    doc_key,
    map_batches,
    map_texts,
    packed,
    read_table,
    slice_text_batches,
    text_or_empty,
)
from pollhouse.llm.selection import kth_smallest
from pollhouse.operators.running import number_rows
from pollhouse.sources.scratch import stored

_FIXED_POINT_SCALE = 1000
_CRC_MASK = 0xFFFFFFFF
# CRC-32 lookup table: the result of feeding each byte value into a zeroed register.
_CRC_TABLE = np.array(
    [zlib.crc32(bytes([b]), _CRC_MASK) ^ _CRC_MASK for b in range(256)], "u4"
)
# Hashing is vectorized over this many leading bytes; the few longer words finish individually.
_JOINT_BYTES = 32


def _crc_update_byte(
    registers: np.ndarray, byte_values: np.ndarray | int
) -> np.ndarray:
    return _CRC_TABLE.take(registers.astype(np.uint8) ^ byte_values) ^ registers >> 8


def _crc_update_words(
    registers: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the CRC-32 registers after updating each with its own slice of ``data``."""
    lengths = np.minimum(ends - starts, _JOINT_BYTES).astype(np.uint8)
    order = np.argsort(lengths, kind="stable")
    sorted_registers = registers[order]
    sorted_starts = starts[order]
    for offset, n_done in enumerate(np.cumsum(np.bincount(lengths))[:-1].tolist()):
        sorted_registers[n_done:] = _crc_update_byte(
            sorted_registers[n_done:], data[offset:][sorted_starts[n_done:]]
        )
    result = np.empty_like(registers)
    result[order] = sorted_registers
    for word_idx in np.flatnonzero(ends - starts > _JOINT_BYTES).tolist():
        suffix = data[starts[word_idx] + _JOINT_BYTES : ends[word_idx]]
        result[word_idx] = (
            zlib.crc32(suffix, int(result[word_idx]) ^ _CRC_MASK) ^ _CRC_MASK
        )
    return result


@dataclass(frozen=True)
class NgramFeatures:
    """N-grams of ``shortest`` to ``longest`` words, joined by spaces and hashed with CRC-32.

    A word is a run of ASCII letters, ASCII digits and non-ASCII characters. Only A to Z are
    lower-cased. ``buckets`` bounds the data collected to the driver and sent to the tasks.
    """

    shortest: int = 1
    longest: int = 1
    buckets: int = 10_000

    def __post_init__(self) -> None:
        if not (1 <= self.shortest <= self.longest and 1 <= self.buckets <= 1 << 24):
            raise ValueError(
                "runs need at least one word, and there are 1 to 2**24 buckets"
            )

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word count of each text, and the text index and bucket of each feature."""
        data, offsets = to_ragged_bytes(pc.ascii_lower(texts))
        is_word_byte = (data >= 0x80) | (data - ord("a") < 26) | (data - ord("0") < 10)
        words, ends = find_true_runs(is_word_byte, offsets)
        text_indices = words.owners
        last_word = np.arange(len(ends))
        registers = np.full(len(ends), _CRC_MASK, np.uint32)
        features = []
        for length in range(1, self.longest + 1):
            if length > 1:
                # Compute each n-gram's checksum incrementally from that of its (n-1)-gram prefix.
                has_next = last_word + 1 < words.bounds[text_indices + 1]
                text_indices = text_indices[has_next]
                last_word = last_word[has_next] + 1
                registers = _crc_update_byte(registers[has_next], ord(" "))
            registers = _crc_update_words(
                registers, data, words.values[last_word], ends[last_word]
            )
            if length >= self.shortest:
                features.append((text_indices, ~registers % self.buckets))
        return words.sizes, *map(np.concatenate, zip(*features))


@dataclass(frozen=True)
class SamplingConfig:
    """Settings to sample ``percent`` of documents with at least ``min_words``, rounded down."""

    percent: float = 10
    min_words: int = 20
    seed: int = 2024

    def __post_init__(self) -> None:
        if not 0 <= self.percent <= 100:
            raise ValueError("the share has to lie between 0 and 100 percent")

    def noise(self) -> Column:
        """Return Gumbel noise determined only by the seed and id. A null id is hashed as empty."""
        hash_input = F.concat_ws(
            "", F.lit(f"{self.seed}:"), F.col("doc_id").cast("string")
        )
        hash_value = F.conv(F.substring(F.sha2(hash_input, 256), 1, 8), 16, 10).cast(
            "double"
        )
        return F.floor(-_FIXED_POINT_SCALE * F.ln(-F.ln((hash_value + 0.5) / 2.0**32)))


def count_features(
    docs: DataFrame, features: NgramFeatures = NgramFeatures()
) -> np.ndarray:
    """Count features per bucket across all texts. Each task emits one partial sum per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(features.buckets, np.int64)
        for batch in slice_text_batches(batches):
            np.add.at(totals, features.of(batch["text"])[2], 1)
        nonzero_buckets = np.flatnonzero(totals)
        yield pa.record_batch(
            {"bucket": nonzero_buckets, "total": totals[nonzero_buckets]}
        )

    partial_counts = map_batches(
        docs.select(text_or_empty()), count_partition, "bucket long, total long"
    )
    bucket_totals = (
        partial_counts.groupBy("bucket").agg(F.sum("total").alias("total")).toArrow()
    )
    counts = np.zeros(features.buckets, np.int64)
    counts[bucket_totals["bucket"].to_numpy()] = bucket_totals["total"].to_numpy()
    return counts


def compute_log_ratios(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return each bucket's fixed-point log(target / source probability), with add-one smoothing."""
    source_total, target_total = (
        float(counts.sum() + len(counts)) for counts in (source, target)
    )
    ratios = (target + 1.0) * source_total / ((source + 1.0) * target_total)
    return np.floor(_FIXED_POINT_SCALE * np.log(ratios)).astype(np.int64)


def _score_and_rank(
    docs: DataFrame, target: DataFrame, features: NgramFeatures, config: SamplingConfig
) -> DataFrame:
    log_ratios = compute_log_ratios(
        count_features(docs, features), count_features(target, features)
    )

    def compute_weights(texts: pa.Array) -> tuple:
        n_words, text_indices, buckets = features.of(texts)
        weights = np.zeros(len(texts), np.int64)
        np.add.at(weights, text_indices, log_ratios[buckets])
        return n_words, np.bincount(text_indices, minlength=len(texts)), weights

    weight_schema = "n_words long, n_features long, weight long"
    scored_df = stored(
        map_texts(
            docs, ["doc_id", doc_key()], compute_weights, weight_schema
        ).withColumns(
            {
                "score": F.col("weight") + config.noise(),
                "serial": F.monotonically_increasing_id(),
            }
        )
    )
    # Ascending sort key. The last column breaks ties between otherwise identical rows.
    sort_exprs = (
        F.bitwise_not("score"),
        F.isnull("doc_id"),
        F.coalesce("doc_id", F.lit(0)),
        F.col("doc_key.variant"),
        F.col("serial"),
    )
    sort_key = {f"key_{i}": expr.cast("long") for i, expr in enumerate(sort_exprs)}
    keyed_df = scored_df.withColumns(sort_key)
    is_eligible = F.col("n_words") >= config.min_words

    sample_size = math.floor(
        Fraction(str(config.percent)) * scored_df.where(is_eligible).count() / 100
    )
    is_sampled = F.lit(False)
    if sample_size:
        cutoff = kth_smallest(
            keyed_df.where(is_eligible).select(*sort_key), sample_size
        )
        is_sampled = is_eligible & (
            F.array(*sort_key) <= F.array(*(F.lit(n).cast("long") for n in cutoff))
        )
    sampled_df = number_rows(keyed_df.where(is_sampled), [], list(sort_key), "rank")
    return sampled_df.unionByName(keyed_df.where(~is_sampled), allowMissingColumns=True)


def rank_by_importance(
    docs: DataFrame,
    target: DataFrame,
    features: NgramFeatures = NgramFeatures(),
    config: SamplingConfig = SamplingConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_features``, ``weight``, ``score`` and, if sampled, ``rank``.

    ``target`` only needs a ``text`` column. Null or empty texts have no features and a weight of 0,
    and long texts are not truncated. Ties are broken by id, nulls last. Duplicate rows are counted
    and ranked separately. An empty target favours rare features, and empty ``docs`` returns an
    empty DataFrame. Other columns are ignored.
    """
    ranked_df = _score_and_rank(docs, target, features, config)
    return ranked_df.select("doc_id", "n_features", "weight", "score", "rank")


def resample_documents(
    docs: DataFrame,
    target: DataFrame,
    features: NgramFeatures = NgramFeatures(),
    config: SamplingConfig = SamplingConfig(),
) -> DataFrame:
    """Return the input rows sampled by :func:`rank_by_importance`, unchanged.

    Rows with the same id and text are represented by one of them, repeated once per sampled row.
    """
    sampled_keys = (
        _score_and_rank(docs, target, features, config)
        .where(F.isnotnull("rank"))
        .select("doc_key")
    )
    return (
        packed(docs)
        .dropDuplicates(["doc_key"])
        .join(sampled_keys, "doc_key")
        .select("doc.*")
    )


def importance_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's importance against the benchmark texts and rank the sampled 10%."""
    docs, target = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return rank_by_importance(docs, target)
