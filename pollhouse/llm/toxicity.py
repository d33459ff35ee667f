"""Detect toxic spans and documents with a linear-chain conditional random field (CRF).

The CRF is trained on token-level tags. When only document-level labels are available, tags are
derived by weak supervision: a token in a toxic document is tagged toxic if its word, prefix or
suffix is far more frequent in toxic documents than in clean ones. There is no built-in word list.
Document scores are computed from the tokens' forward-backward marginals. Scoring needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pollhouse.llm.arrays import (
    RaggedArray,
    RangeHasher,
    to_binary_array,
    to_list_array,
    to_ragged_bytes,
    find_true_runs,
)
from pollhouse.llm.crf import fit_weights, forward_backward, minimize_lbfgs
from pollhouse.llm.documents import (
    in_fold,
    map_batches,
    map_texts,
    read_table,
    slice_text_batches,
    text_or_empty,
)
from pollhouse.llm.shingles import hash_shingles

_PREFIX_BYTES = (3, 4, 5, 6, 7, 9)
_SUFFIX_BYTES = (3, 5)
# Minimum toxic-to-clean frequency ratio and log-likelihood ratio for a feature to be a toxicity cue.
_CUE_RATIO, _CUE_EVIDENCE = 10, 8
# Soft thresholds below which marginals, expected counts and densities are down-weighted.
_FAINT = 0.05
_NOTABLE_COUNT = 0.1
_NOTABLE_DENSITY = 3e-4
_PRIOR_TOKENS = 100
# A large constant feature leaves the intercept almost unaffected by L2 regularization.
_INTERCEPT = 5.0

_SCORE_SCHEMA = "score double, spans array<struct<start: long, end: long>>"
_SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training.

    Attributes:
        documents: Maximum number of labelled documents sampled per class.
        text_bytes: Maximum bytes of text sampled per class, in whole documents. Documents larger
            than a quarter of this limit are excluded.
    """

    documents: int = 3000
    text_bytes: int = 4 << 20
    penalty: float = 0.5
    steps: int = 30


class Tokens(NamedTuple):
    """Alphanumeric tokens, as per-text row indices into ``features`` plus their byte offsets."""

    words: RaggedArray
    features: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def _word_byte_mask(data: np.ndarray) -> np.ndarray:
    is_word_byte = (
        (data >= 0x80) | ((data | 0x20) - ord("a") < 26) | (data - ord("0") < 10)
    )
    # These UTF-8 lead bytes start the Latin-1 symbols and the general punctuation and symbols.
    for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
        symbol_indices = np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)
        is_word_byte[symbol_indices[symbol_indices < len(data)]] = False
    return is_word_byte


def _word_features(words: pa.Array) -> np.ndarray:
    """Hash each word's features: the empty string (bias), the full word, prefixes and suffixes."""
    data, bounds = to_ragged_bytes(pc.utf8_lower(words))
    start = bounds[:-1]
    end = bounds[1:]
    hasher = RangeHasher(data)
    byte_ranges = [(start, start), (start, end)]
    byte_ranges += [
        (start, np.minimum(start + length, end)) for length in _PREFIX_BYTES
    ]
    byte_ranges += [(np.maximum(end - length, start), end) for length in _SUFFIX_BYTES]
    return np.stack(
        [
            hasher(*byte_range).view(np.int64) ^ feature_type
            for feature_type, byte_range in enumerate(byte_ranges)
        ],
        1,
    )


def tokenise(texts: pa.Array) -> Tokens:
    """Split texts into tokens. The input must not contain nulls."""
    text_bytes = to_ragged_bytes(texts)
    is_word_byte = _word_byte_mask(text_bytes.values)
    starts, ends = find_true_runs(is_word_byte, text_bytes.bounds)
    words = to_binary_array(
        text_bytes.values[is_word_byte], np.append(0, np.cumsum(ends - starts.values))
    )
    encoded_words = words.dictionary_encode()
    features = _word_features(encoded_words.dictionary.cast(pa.large_string()))
    return Tokens(
        RaggedArray(encoded_words.indices.to_numpy(), starts.bounds),
        features,
        starts.values,
        ends,
    )


def _byte_to_char_offsets(
    text_bytes: RaggedArray, text_indices: np.ndarray, byte_offsets: np.ndarray
) -> np.ndarray:
    """Convert batch-level byte offsets to character offsets within the corresponding texts."""
    continuation_offsets = np.flatnonzero(text_bytes.values >> 6 == 0b10)
    text_starts, char_offsets = (
        pos - continuation_offsets.searchsorted(pos)
        for pos in (text_bytes.bounds[text_indices], byte_offsets)
    )
    return char_offsets - text_starts


def _document_features(marginals: RaggedArray) -> np.ndarray:
    """Build document-level features from the expected count and density of toxic tokens.

    Small marginals are damped so that they do not accumulate into a high count in long texts.
    """
    expected_count = marginals.total(marginals.values**2 / (marginals.values + _FAINT))
    density = expected_count / (marginals.sizes + _PRIOR_TOKENS)
    log_features = np.log1p(expected_count / _NOTABLE_COUNT), np.log1p(
        density / _NOTABLE_DENSITY
    )
    return np.stack([np.full(len(expected_count), _INTERCEPT), *log_features], axis=1)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF over hashed features, with pooling weights that map its marginals to a score."""

    features: np.ndarray
    weights: np.ndarray
    coupling: float
    pooling: np.ndarray

    @classmethod
    def from_tags(
        cls,
        tokens: Tokens,
        tags: np.ndarray,
        is_toxic: np.ndarray,
        config: TrainingConfig,
    ) -> ToxicityModel:
        """Fit the CRF to token-level tags and the pooling weights to document-level labels."""
        feature_hashes, feature_ids = np.unique(tokens.features, return_inverse=True)
        weights, coupling = fit_weights(
            feature_ids, tokens.words, tags, config.penalty, config.steps
        )
        model = cls(
            feature_hashes[weights != 0], weights[weights != 0], coupling, np.zeros(3)
        )
        doc_features = _document_features(model.marginals(tokens))

        def loss_and_gradient(pooling: np.ndarray) -> tuple[float, np.ndarray]:
            logits = doc_features @ pooling
            loss = (
                np.logaddexp(0, logits) - is_toxic * logits
            ).sum() + pooling @ pooling / 2
            return loss, (_sigmoid(logits) - is_toxic) @ doc_features + pooling

        return replace(
            model,
            pooling=minimize_lbfgs(loss_and_gradient, model.pooling, config.steps),
        )

    def marginals(self, tokens: Tokens) -> RaggedArray:
        """Return the marginal probability that each token is toxic."""
        feature_ids = pc.index_in(
            tokens.features.ravel(), pa.array(self.features)
        ).fill_null(-1)
        weights = np.append(self.weights, 0)[feature_ids.to_numpy()]
        scores = weights.reshape(tokens.features.shape).sum(axis=1)
        word_ids, bounds = tokens.words
        return RaggedArray(
            forward_backward(RaggedArray(scores[word_ids], bounds), self.coupling)[0],
            bounds,
        )

    def judge(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return each text's score and the character offsets of its predicted toxic spans."""
        text_bytes = to_ragged_bytes(texts)
        tokens = tokenise(texts)
        marginals = self.marginals(tokens)
        is_trained = len(self.features) > 0
        scores = (
            _sigmoid(_document_features(marginals) @ self.pooling)
            * (marginals.sizes > 0)
            * is_trained
        )
        run_starts, run_ends = find_true_runs(
            (marginals.values >= 0.5) & is_trained, marginals.bounds
        )
        byte_offsets = np.stack(
            [tokens.starts[run_starts.values], tokens.ends[run_ends - 1]]
        )
        spans = pa.StructArray.from_arrays(
            _byte_to_char_offsets(text_bytes, run_starts.owners, byte_offsets),
            ["start", "end"],
        )
        return scores, to_list_array(spans, run_starts.bounds)


_UNTRAINED_MODEL = ToxicityModel(np.zeros(0, np.int64), np.zeros(0), 0.0, np.zeros(3))


def derive_tags(tokens: Tokens, is_toxic: np.ndarray) -> np.ndarray:
    """Tag tokens in toxic texts that have a feature which is comparatively rare in clean texts."""
    text_indices, (word_ids, _), vocab_size = (
        tokens.words.owners,
        tokens.words,
        len(tokens.features),
    )
    pair_texts, pair_words = np.divmod(
        np.unique(text_indices * vocab_size + word_ids), vocab_size
    )
    _, feature_ids = np.unique(tokens.features, return_inverse=True)

    def count_features(mask: np.ndarray) -> np.ndarray:
        word_counts = np.bincount(pair_words[mask], minlength=vocab_size)
        return np.bincount(
            feature_ids.ravel(), np.repeat(word_counts, feature_ids.shape[1])
        )

    toxic_counts = count_features(is_toxic[pair_texts]) + 1e-9
    clean_counts = count_features(~is_toxic[pair_texts]) + 1e-9
    base_rate = (is_toxic[pair_texts].sum() + 1) / (len(pair_texts) + 2)
    toxic_rate = toxic_counts / (toxic_counts + clean_counts)
    llr = toxic_counts * np.log(toxic_rate / base_rate) + clean_counts * np.log(
        clean_counts / (toxic_counts + clean_counts) / (1 - base_rate)
    )
    is_cue = (
        toxic_counts / base_rate >= _CUE_RATIO * clean_counts / (1 - base_rate)
    ) & (llr >= _CUE_EVIDENCE)
    return is_cue[feature_ids].any(axis=1)[word_ids] & is_toxic[text_indices]


def _tags_from_spans(
    texts: pa.Array, tokens: Tokens, spans: list[list[dict] | None]
) -> np.ndarray:
    """Tag the tokens that start inside a labelled span of their text."""
    char_starts = _byte_to_char_offsets(
        to_ragged_bytes(texts), tokens.words.owners, tokens.starts
    )
    tags = np.zeros(len(char_starts), bool)
    for (text_start, text_end), text_spans in zip(pairwise(tokens.words.bounds), spans):
        for span in filter(None, text_spans or ()):
            tag_start, tag_end = text_start + char_starts[
                text_start:text_end
            ].searchsorted([span["start"], span["end"]])
            tags[tag_start:tag_end] = True
    return tags


def _sample_training_docs(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Return a bounded, hash-based sample of documents with their ``text`` and ``toxic`` label."""
    doc_labels = labels.where(F.isnotnull("doc_id") & F.isnotnull("toxic")).groupBy(
        "doc_id"
    )
    has_spans = dict(labels.dtypes).get("spans", "").startswith("array<struct<start:")
    span_aggs = [F.max("spans").alias("spans")] if has_spans else []
    doc_labels = doc_labels.agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic"), *span_aggs
    )
    doc_labels = doc_labels.join(docs.select("doc_id").distinct(), "doc_id", "semi")
    id_hash = F.xxhash64("doc_id")
    clean_df, toxic_df = (
        doc_labels.where(F.col("toxic") == label)
        .orderBy(id_hash)
        .limit(config.documents)
        for label in (False, True)
    )
    text_size = F.octet_length("text")
    sort_keys = [id_hash, F.xxhash64("text")]
    texts_df = docs.select("doc_id", text_or_empty()).where(
        text_size.between(1, config.text_bytes // 4)
    )
    candidates_df = texts_df.join(F.broadcast(clean_df.union(toxic_df)), "doc_id")
    cumulative_window = (
        Window.partitionBy("toxic")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked_df = candidates_df.withColumn(
        "number", F.row_number().over(cumulative_window)
    )
    limited_df = ranked_df.where(F.col("number") <= config.documents)
    sample_df = limited_df.withColumn("bytes", F.sum(text_size).over(cumulative_window))
    return sample_df.where(F.col("bytes") <= config.text_bytes)


def _fit_sample(sample: pa.Table, config: TrainingConfig) -> ToxicityModel:
    sample = sample.sort_by([("toxic", "ascending"), ("number", "ascending")])
    # Deduplicate by MinHash; otherwise copies of a toxic text make all its words look like cues.
    shingle_batches = (
        hash_shingles(batch["text"], 5)
        for batch in slice_text_batches(sample.to_batches())
    )
    min_hashes = np.concatenate(
        [np.minimum.reduceat(hashes, bounds[:-1]) for hashes, bounds in shingle_batches]
    )
    sample = sample.take(np.unique(min_hashes, return_index=True)[1])
    texts = sample["text"].combine_chunks()
    is_toxic = sample["toxic"].to_numpy()
    tokens = tokenise(texts)
    if "spans" in sample.column_names:
        tags = _tags_from_spans(texts, tokens, sample["spans"].to_pylist())
    else:
        tags = derive_tags(tokens, is_toxic)
    return (
        ToxicityModel.from_tags(tokens, tags, is_toxic, config)
        if tags.any()
        else _UNTRAINED_MODEL
    )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on a sample of the documents listed in ``labels`` (``doc_id``, ``toxic``).

    If ``labels`` has a ``spans`` column in the format of :func:`score_toxicity`, it supplies the
    token tags; otherwise tags are derived from the document labels. Null labels and ids are
    ignored, and an id with conflicting labels is treated as toxic. If no token in the sample is
    tagged toxic, the model scores every text 0.
    """

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if sample_batches := list(batches):
            model = _fit_sample(pa.Table.from_batches(sample_batches), config)
            yield pa.record_batch(
                {name: [value] for name, value in vars(model).items()}
            )

    schema = "features array<long>, weights array<double>, coupling double, pooling array<double>"
    model_rows = (
        _sample_training_docs(docs, labels, config)
        .repartition(1)
        .mapInArrow(fit_partition, schema)
        .collect()
    )
    return (
        ToxicityModel(*map(np.array, model_rows[0]))
        if model_rows and model_rows[0].features
        else _UNTRAINED_MODEL
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, toxicity ``score`` from 0 to 1, and toxic ``spans``.

    Spans are zero-based character ranges ``[start, end)``. Texts without tokens, including null
    and empty ones, score 0. Rows are scored independently, so null and duplicate ids pass through.
    Texts are never truncated, other columns are ignored, and empty input produces empty output.
    """
    return map_texts(docs, ["doc_id"], model.judge, _SCORE_SCHEMA, _SLICE_BYTES)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows that score below the threshold, preserving all columns."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (rows,) in (batch.columns for batch in batches):
            texts = rows.field("text").cast(pa.string()).fill_null("")
            for batch in slice_text_batches(
                [pa.record_batch({"doc": rows, "text": texts})], _SLICE_BYTES
            ):
                yield batch.select(["doc"]).filter(
                    model.judge(batch["text"])[0] < threshold
                )

    struct_df = docs.select(F.struct("*").alias("doc"))
    return map_batches(struct_df, filter_batches, struct_df.schema).select("doc.*")


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training labels, excluding the 20% fold held out for evaluation."""
    return read_table(spark, data_dir, "labels").where(~in_fold(0))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled documents and return every document's score and toxic spans."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(
        docs, fit_toxicity(docs, training_labels(spark, data_dir))
    ).select(
        "doc_id",
        in_fold(0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.to_json("spans").alias("toxic_spans"),
    )
