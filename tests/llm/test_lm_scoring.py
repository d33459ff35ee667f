"""Tests for language model scoring: exact counts, normalized probabilities and held-out gains."""

import math
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pollhouse.llm.arrays import RaggedArray
from pollhouse.llm.lm_scoring import (
    ModelConfig,
    _tokenize,
    fit_language_model,
    language_model_scores,
    score_texts,
)
from pollhouse.llm.log_bilinear import LogBilinear
from tests.comparing import assert_rows_equal
from tests.llm.corpus import documents, random_words, to_arrow_texts


@pytest.fixture(scope="module")
def network():
    """Return a log-bilinear model trained on sequences where x[i] = (x[i - 2] + 1) % 50."""
    rng = np.random.default_rng(1)
    sequences = (rng.integers(50, size=(20_000, 1, 2)) + np.arange(10)[:, None]) % 50
    model = LogBilinear(np.ones(50), context=3, width=16, classes=7, seed=0)
    model.learn(RaggedArray(sequences.ravel(), np.arange(20_001) * 20), rng)
    return model


def predict_next_probabilities(network, history):
    sequences = np.array([[*history, symbol] for symbol in range(50)])
    log_probs = network.log_probabilities(
        RaggedArray(sequences.ravel(), np.arange(51) * sequences.shape[1])
    )
    return np.exp(log_probs.reshape(sequences.shape)[:, -1])


@pytest.mark.parametrize("history", [[], [4], [9, 30, 10, 31]])
def test_next_symbol_probabilities_sum_to_one(network, history):
    assert predict_next_probabilities(network, history).sum() == pytest.approx(
        1, abs=1e-5
    )


def test_model_uses_context_beyond_previous_symbol(network):
    assert predict_next_probabilities(network, [9, 30, 10, 31])[11] > 0.8


def tokens(text):
    return [*(text or "").encode().lower().split(), b""]


@pytest.mark.parametrize("shipped", [0, 20, 10_000])
def test_token_counts_are_exact_for_any_shipped_counts_limit(draw, shipped):
    words = [
        *random_words(draw, 200),
        "É",
        "é",
        "a\x1cb",
        "no\u00a0break",
        "x" * 5000,
        "The",
        "THE",
    ]
    texts = [
        " \x0b".join(draw.choices(words, range(len(words)), k=30)) for _ in range(40)
    ]
    train_rows = [
        *enumerate(texts[:30]),
        (0, texts[0]),
        (None, None),
        (50, "the " * 400_000),
    ]
    rows = [*train_rows, *enumerate(texts[30:]), (51, ""), (None, "unseen " * 3)]
    counts = Counter(token for _, text in train_rows for token in tokens(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)

    def expected_row(doc_id, text):
        token_counts = [counts[token] for token in tokens(text)]
        base_score = math.fsum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        return (
            doc_id,
            len(token_counts),
            sum(count > 0 for count in token_counts),
            base_score,
            True,
        )

    model = fit_language_model(
        documents(train_rows), ModelConfig(shipped_counts=shipped)
    )
    scored = score_texts(documents(rows), model)
    assert model.train_tokens == counts.total()
    assert_rows_equal(
        scored.withColumn("score", F.col("score") < 0),
        [expected_row(*row) for row in rows],
    )


def encode_text(model, text):
    return model.lexicon.look_up(*_tokenize(to_arrow_texts([text])))[1].values.tolist()


@pytest.fixture(scope="module")
def small_corpus():
    rng = Random(11)
    words = random_words(rng, 60)
    return [" ".join(rng.choices(words, range(1, 61), k=40)) for _ in range(200)]


@pytest.mark.parametrize("endings", [1, 4])
def test_vocabulary_and_oov_probabilities_sum_to_one(small_corpus, endings):
    config = ModelConfig(symbols=20, endings=endings, context=1)
    model = fit_language_model(documents(enumerate(small_corpus)), config)
    vocabulary = sorted({*" ".join(small_corpus).split()})
    oov_by_symbol = {
        encode_text(model, word)[0]: word for word in map("unseen{}".format, range(40))
    }
    assert {
        encode_text(model, word)[0] for word in vocabulary
    } >= oov_by_symbol.keys() and len(oov_by_symbol) == endings
    first_words = [*vocabulary, *oov_by_symbol.values()]
    *word_rows, empty_row = sorted(
        score_texts(documents(enumerate([*first_words, ""])), model).collect()
    )
    # Divide out the end-of-sequence probability to get the probability of starting with each word.
    symbols = [encode_text(model, word) for word in first_words]
    sequences = RaggedArray(np.ravel(symbols), 2 * np.arange(len(first_words) + 1))
    eos_probs = np.exp(model.network.log_probabilities(sequences)[1::2])
    vocab_probs, oov_probs = np.split(
        [10**row.score for row in word_rows] / eos_probs, [len(vocabulary)]
    )
    assert vocab_probs.sum() + oov_probs.mean() + 10**empty_row.score == pytest.approx(
        1, abs=1e-5
    )


def test_scores_match_per_token_reference_and_are_independent_of_partitioning(
    small_corpus,
):
    config = ModelConfig(symbols=20, endings=8, classes=3, shard_tokens=2_000)
    docs = documents(enumerate(small_corpus))
    model, repartitioned_model = (
        fit_language_model(docs.repartition(count), config) for count in (1, 32)
    )
    assert np.array_equal(
        model.network.parameters, repartitioned_model.network.parameters
    )

    network = model.network
    text = f"{small_corpus[0]} unseen {small_corpus[1]}"
    (input_embeddings, context_weights, output_embeddings), _ = network._tables()
    counts = Counter(token for doc in small_corpus for token in tokens(doc))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    classes = network._class_of
    history, expected = [0, 0, 0], 0.0
    for token, symbol in zip(tokens(text), encode_text(model, text), strict=True):
        exp_logits = np.exp(
            output_embeddings
            @ np.append((input_embeddings[history].ravel() @ context_weights)[:-1], 1.0)
        )
        symbol_weights, class_weights = np.split(exp_logits, [len(classes)])
        symbol_weights *= network.unigram * (classes == classes[symbol])
        class_weights *= np.bincount(classes, network.unigram)
        target_weight = class_weights[classes[symbol]] * symbol_weights[symbol]
        p_token_given_symbol = (
            (counts[token] + 0.5) / smoothed_total / network.unigram[symbol]
        )
        expected += math.log10(
            p_token_given_symbol
            * target_weight
            / (class_weights.sum() * symbol_weights.sum())
        )
        history = [symbol, *history[:2]]
    (row,) = score_texts(documents([(1, text)]), model).collect()
    assert row.score == pytest.approx(expected, abs=1e-3) != row.base_score


def test_empty_training_set_treats_every_token_as_oov():
    model = fit_language_model(documents([]))
    assert_rows_equal(
        score_texts(documents([(1, "a b")]), model), [(1, 3, 0, 0.0, 0.0)]
    )
    assert score_texts(documents([]), model).isEmpty()


def test_model_beats_unigram_baseline_on_held_out_text(spark, sample_tables):
    held_out = language_model_scores(spark, sample_tables).where("held_out")
    gain_per_token = F.sum(F.col("score") - F.col("base_score")) / F.sum("n_tokens")
    assert held_out.agg(gain_per_token).first()[0] > 0.1
