"""Score documents with a neural language model trained on the corpus itself.

Texts are split on ASCII whitespace, with A to Z lower-cased and an end token appended. Every
training token is counted, and the counts are kept in a DataFrame. The model in
:mod:`pollhouse.llm.log_bilinear` predicts *symbols*: each frequent token has its own, and all other
tokens share one per suffix hash bucket. A shared symbol's probability is split among its tokens by
smoothed count, and the unseen token's count is spread uniformly over the suffix buckets.

The model is trained for one epoch. Texts are hash-partitioned into equally sized shards. In each
round, the shards train from the same parameters and their updates are averaged. The first round has
one shard and each later round eight times as many, so the model improves quickly early in training.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollhouse.llm.arrays import (
    RaggedArray,
    to_binary_array,
    to_list_array,
    to_ragged_bytes,
    splitmix64,
    split_words,
)
from pollhouse.llm.documents import (
    in_fold,
    map_batches,
    map_texts,
    read_table,
    slice_text_batches,
    text_or_empty,
)
from pollhouse.llm.log_bilinear import LogBilinear
from pollhouse.operators.joins import lookup_join
from pollhouse.sources.scratch import stored

# Words are never empty, so the empty string is a safe end-of-text sentinel.
_END_TOKEN = ""
_SMOOTHING = 0.5
_LONGEST_SHIPPED_BYTES, _ENDING_BYTES = 32, 3
_ROUND_GROWTH_FACTOR = 8
# Parameters are averaged in chunks as fixed-point integers, so summation order has no effect.
_CHUNK, _FIXED_POINT = 1024, 2.0**28


@dataclass(frozen=True)
class ModelConfig:
    """Model size settings. None of them limits which tokens are counted, trained on or scored.

    Attributes:
        symbols: Maximum number of tokens with their own embeddings.
        endings: Number of embeddings shared by all other tokens, by hash of their last three bytes.
        shipped_counts: Maximum number of token counts sent to every task; the rest are joined.
        shard_tokens: Approximate number of tokens a task trains on before parameters are averaged.
    """

    symbols: int = 16_000
    endings: int = 2048
    context: int = 3
    width: int = 16
    classes: int = 96
    shipped_counts: int = 200_000
    shard_tokens: int = 3_000_000
    seed: int = 0


def _tokenize(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """Return the batch's vocabulary of distinct tokens, and each text as indices into it."""
    vocab, (word_ids, offsets) = split_words(pc.ascii_lower(texts))
    token_ids = RaggedArray(
        np.insert(word_ids, offsets[1:], len(vocab)), offsets + np.arange(len(offsets))
    )
    return pa.concat_arrays([vocab, pa.array([_END_TOKEN], vocab.type)]), token_ids


def count_tokens(docs: DataFrame) -> DataFrame:
    """Return the ``count`` of each ``token`` across all texts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, 8 << 20):
            vocab, token_ids = _tokenize(batch["text"])
            counts = np.bincount(token_ids.values)
            yield pa.record_batch({"token": vocab, "count": counts}).filter(counts > 0)

    partial_counts = map_batches(
        docs.select(text_or_empty()), count_partition, "token string, count long"
    )
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


def _hash_suffix_groups(tokens: pa.Array, n_buckets: int) -> np.ndarray:
    data, offsets = to_ragged_bytes(tokens)
    suffixes = np.zeros(len(tokens), np.uint64)
    for n_bytes in range(1, _ENDING_BYTES + 1):
        has_byte = np.diff(offsets) >= n_bytes
        suffixes[has_byte] = (
            suffixes[has_byte] << 8 | data[offsets[1:][has_byte] - n_bytes]
        )
    return (splitmix64(suffixes) % n_buckets).astype(np.int32)


@dataclass(frozen=True)
class _Lexicon:
    """The end token, then frequent tokens by descending count.

    The first ``symbols`` entries each have their own symbol.
    """

    tokens: pa.Array
    counts: np.ndarray
    symbols: int
    endings: int

    def look_up(
        self, vocab: pa.Array, token_ids: RaggedArray
    ) -> tuple[np.ndarray, RaggedArray]:
        """Return each token's rank (``len(counts)`` if not in the lexicon) and its symbol."""
        ranks = pc.index_in(vocab, self.tokens).fill_null(len(self.counts)).to_numpy()
        suffix_symbols = self.symbols + _hash_suffix_groups(vocab, self.endings)
        symbols = np.where(ranks < self.symbols, ranks, suffix_symbols)
        return ranks[token_ids.values], RaggedArray(
            symbols[token_ids.values], token_ids.bounds
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained network with the token counts and total and distinct sizes of its training data."""

    counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    lexicon: _Lexicon
    network: LogBilinear


def _smoothed_total(n_tokens: int, n_distinct: int) -> float:
    return n_tokens + _SMOOTHING * (n_distinct + 1)


def _build_lexicon(counts: DataFrame, config: ModelConfig) -> tuple[_Lexicon, int, int]:
    """Return the lexicon, the total token count and the distinct token count."""
    # Safe to collect: n tokens have fewer than sqrt(2 n) distinct count values.
    histogram = (
        counts.groupBy("count")
        .agg(F.count("*").alias("tokens"))
        .toArrow()
        .sort_by("count")
    )
    count_values, tokens_per_count = (column.to_numpy() for column in histogram.columns)
    count_cutoff = count_values[
        np.cumsum(tokens_per_count[::-1])[::-1] > config.shipped_counts
    ].max(initial=0)
    is_short = F.octet_length("token") <= _LONGEST_SHIPPED_BYTES
    frequent = counts.where(
        (F.col("count") > int(count_cutoff)) & is_short | (F.col("token") == _END_TOKEN)
    )
    frequent = frequent.toArrow().sort_by(
        [("count", "descending"), ("token", "ascending")]
    )
    is_end = pc.equal(frequent["token"], _END_TOKEN)
    words = frequent.filter(pc.invert(is_end))
    lexicon_counts = np.append(
        frequent.filter(is_end)["count"].to_numpy().sum(), words["count"].to_numpy()
    )
    # Map rare words to the shared suffix symbols so that those learn where unseen words occur.
    n_symbols = min(config.symbols, 1 + int((lexicon_counts[1:] > 3).sum()))
    lexicon_tokens = pa.concat_arrays(
        [pa.array([_END_TOKEN]), words["token"].combine_chunks()]
    )
    lexicon = _Lexicon(lexicon_tokens, lexicon_counts, n_symbols, config.endings)
    return lexicon, int(count_values @ tokens_per_count), int(tokens_per_count.sum())


def _symbol_frequencies(counts: DataFrame, lexicon: _Lexicon) -> np.ndarray:
    """Sum the smoothed counts of the tokens mapped to each symbol."""
    n_symbols = lexicon.symbols
    n_suffixes = lexicon.endings

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_symbols + n_suffixes)
        for batch in batches:
            token_ids = RaggedArray(np.arange(len(batch)), np.array([0, len(batch)]))
            _, symbols = lexicon.look_up(batch["token"], token_ids)
            np.add.at(totals, symbols.values, batch["count"].to_numpy() + _SMOOTHING)
        yield pa.record_batch(
            {"ending": np.arange(n_suffixes), "total": totals[n_symbols:]}
        )

    suffix_totals = np.full(n_suffixes, _SMOOTHING / n_suffixes)
    partial_sums = map_batches(counts, sum_partition, "ending long, total double")
    for bucket, total in partial_sums.groupBy("ending").sum("total").collect():
        suffix_totals[bucket] += total
    return np.append(lexicon.counts[:n_symbols] + _SMOOTHING, suffix_totals)


def _train(
    shards: DataFrame, lexicon: _Lexicon, network: LogBilinear, total_tokens: int
) -> None:
    """Train a copy per shard, then apply the token-weighted mean update to ``network`` in place."""
    n_params = len(network.parameters)
    chunk_offsets = np.append(np.arange(0, n_params, _CHUNK), n_params)

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_network = copy.deepcopy(network)
        n_tokens = 0
        for batch in slice_text_batches(batches, 4 << 20):
            _, symbols = lexicon.look_up(*_tokenize(batch["text"]))
            local_network.learn(
                symbols, np.random.default_rng(abs(batch["draw"][0].as_py()))
            )
            n_tokens += len(symbols.values)
        if n_tokens:
            deltas = to_binary_array(
                local_network.parameters - network.parameters, 4 * chunk_offsets
            ).cast(pa.binary())
            token_counts = np.full(len(deltas), n_tokens)
            yield pa.record_batch(
                {"start": chunk_offsets[:-1], "tokens": token_counts, "change": deltas}
            )

    def average_deltas(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        weighted_sum, n_tokens = 0, 0
        for batch in batches:
            token_counts = batch["tokens"].to_numpy()
            deltas = (
                to_ragged_bytes(batch["change"])
                .values.view("f4")
                .reshape(len(batch), -1)
            )
            weighted = deltas * (token_counts * _FIXED_POINT / total_tokens)[:, None]
            weighted_sum += np.rint(weighted).astype(np.int64).sum(axis=0)
            n_tokens += token_counts.sum()
        mean = (weighted_sum / _FIXED_POINT * total_tokens / n_tokens).astype("f4")
        yield pa.record_batch({"start": [key[0].as_py()], "change": [mean.tobytes()]})

    deltas_df = map_batches(
        shards, train_shard, "start long, tokens long, change binary"
    )
    mean_deltas_df = deltas_df.groupBy("start").applyInArrow(
        average_deltas, "start long, change binary"
    )
    for start, delta in mean_deltas_df.collect():
        network.parameters[start : start + _CHUNK] += np.frombuffer(delta, "f4")


def fit_language_model(
    docs: DataFrame, config: ModelConfig = ModelConfig()
) -> LanguageModel:
    """Count and train on all tokens in ``docs``. A null or empty text has only an end token.

    With empty input, every token maps to the unseen token and has probability 1. The result is
    independent of row order and partitioning.
    """
    counts = stored(count_tokens(docs))
    lexicon, n_tokens, n_distinct = _build_lexicon(counts, config)
    symbol_lexicon = replace(
        lexicon, tokens=lexicon.tokens.take(np.arange(lexicon.symbols))
    )
    frequencies = _symbol_frequencies(counts, symbol_lexicon)
    network = LogBilinear(
        frequencies, config.context, config.width, config.classes, config.seed
    )

    row_hash = F.xxhash64(F.lit(config.seed), "doc_id", text_or_empty()).alias("draw")
    texts_df = docs.select(row_hash, text_or_empty())
    n_shards = math.ceil(n_tokens / config.shard_tokens)
    shards_done, round_size = 0, 1
    while round_size := min(round_size, n_shards - shards_done):
        partition_id = (F.pmod("draw", F.lit(n_shards)) - shards_done).cast("int")
        round_df = texts_df.where(
            partition_id.between(0, round_size - 1)
        ).repartitionById(round_size, partition_id)
        _train(round_df.sortWithinPartitions("draw"), symbol_lexicon, network, n_tokens)
        shards_done = shards_done + round_size
        round_size = round_size * _ROUND_GROWTH_FACTOR
    return LanguageModel(counts, n_tokens, n_distinct, lexicon, network)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, ``n_known`` (seen in training) and scores.

    ``score`` is the log10 probability under the model, and ``base_score`` under the smoothed
    unigram counts alone. A null or empty text is scored as a single end token. Null and duplicate
    ids are preserved. Texts are never truncated, other columns are ignored, and empty input returns
    an empty DataFrame.
    """
    lexicon, network = model.lexicon, model.network
    total = _smoothed_total(model.train_tokens, model.distinct_tokens)
    is_known_by_rank = np.append(lexicon.counts > 0, False)
    base_score_by_rank = np.append(np.log10((lexicon.counts + _SMOOTHING) / total), 0)

    def score_batch(texts: pa.Array) -> tuple:
        vocab, token_ids = _tokenize(texts)
        ranks, symbols = lexicon.look_up(vocab, token_ids)
        log_ratios = (
            network.log_probabilities(symbols) - np.log(network.unigram)[symbols.values]
        )
        rare_ids = token_ids.where(ranks == len(lexicon.counts))
        sums = map(
            token_ids.total,
            (
                is_known_by_rank[ranks],
                base_score_by_rank[ranks],
                log_ratios / np.log(10),
            ),
        )
        return (
            token_ids.sizes,
            *sums,
            to_list_array(vocab.take(rare_ids.values), rare_ids.bounds),
        )

    score_schema = (
        "n_tokens long, known long, base double, gain double, rare array<string>"
    )
    scored_df = map_texts(docs, ["doc_id"], score_batch, score_schema, 4 << 20)
    scored_df = stored(scored_df.withColumn("row", F.monotonically_increasing_id()))
    rare_tokens_df = scored_df.select("row", F.explode("rare").alias("token"))
    unigram_log_prob = F.log10((F.coalesce("count", F.lit(0)) + _SMOOTHING) / total)
    rare_stats = lookup_join(rare_tokens_df, model.counts, ["token"], "left").groupBy(
        "row"
    )
    rare_stats = rare_stats.agg(
        F.count("count").alias("rare_known"), F.sum(unigram_log_prob).alias("rare_base")
    )
    base_score = F.col("base") + F.coalesce("rare_base", F.lit(0.0))
    return scored_df.join(rare_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        base_score.alias("base_score"),
        (base_score + F.col("gain")).alias("score"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a model trained on 80% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_model(docs.where(~in_fold(1)))
    return score_texts(docs, model).select(
        "doc_id",
        in_fold(1).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
