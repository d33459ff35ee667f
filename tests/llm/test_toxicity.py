"""Test the CRF against brute-force path enumeration and the toxicity tagger on held-out data."""

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from pollhouse.llm.arrays import RaggedArray, sizes_to_offsets
from pollhouse.llm.crf import fit_weights, forward_backward
from pollhouse.llm.documents import in_fold, read_table
from pollhouse.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
    toxicity_scores,
    training_labels,
)
from tests.building import make_df
from tests.comparing import assert_rows_equal
from tests.llm.corpus import with_conflicting_columns, documents, random_words

# Made-up words that stand in for insults.
TOXIC_WORDS = ["zorvax", "zorvaxed", "zorvaxing", "quizwyx"]
LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.mark.parametrize("coupling", [-2.0, 0.0, 3.0])
def test_marginals_match_brute_force_enumeration(coupling):
    sequences = [
        np.random.default_rng(size).normal(0, 3, size) for size in (3, 0, 1, 8, 2, 9, 0)
    ]
    marginals = []
    expected_pairs = 0
    log_partition = 0
    for scores in filter(len, sequences):
        paths = np.array(list(product([0, 1], repeat=len(scores))))
        adjacent_pairs = (paths[:, 1:] & paths[:, :-1]).sum(axis=1)
        weights = np.exp(paths @ scores + coupling * adjacent_pairs)
        marginals += list(weights @ paths / weights.sum())
        expected_pairs += weights @ adjacent_pairs / weights.sum()
        log_partition += np.log(weights.sum())
    scores = RaggedArray(
        np.concatenate(sequences), sizes_to_offsets([len(seq) for seq in sequences])
    )
    posterior = forward_backward(scores, coupling)
    assert posterior.marginals == pytest.approx(marginals)
    assert posterior[1:] == pytest.approx((expected_pairs, log_partition))


@pytest.mark.parametrize("coupling", [-30.0, 30.0])
def test_long_sequence_with_extreme_scores_does_not_overflow(coupling):
    scores = np.repeat([500.0, -500.0, 0.0, 500.0], 250_000)
    marginals = forward_backward(
        RaggedArray(scores, np.array([0, len(scores)])), coupling
    ).marginals
    assert ((marginals >= 0) & (marginals <= 1)).all()


def test_ambiguous_token_is_tagged_from_context():
    neutral, ambiguous, insult = range(3)
    tokens = RaggedArray(
        np.tile([neutral, ambiguous, neutral, insult, ambiguous], 200),
        np.arange(201) * 5,
    )
    tags = np.tile([False, False, False, True, True], 200)
    weights, coupling = fit_weights(
        np.array([[0, 1], [0, 2], [0, 3]]), tokens, tags, 0.1, 100
    )
    scores = RaggedArray((weights[0] + weights[1:])[tokens.values], tokens.bounds)
    assert forward_backward(scores, coupling).marginals == pytest.approx(
        tags * 1.0, abs=0.1
    )


@pytest.fixture(scope="module")
def vocabulary():
    return random_words(random.Random(1), 300)


@pytest.fixture(scope="module")
def model(vocabulary):
    rng, rows = random.Random(2), []
    for doc_id in range(400):
        words = rng.choices(vocabulary, k=rng.choice([10, 100, 1000]))
        words += rng.choices(TOXIC_WORDS, k=3 * (doc_id % 4 == 0))
        rows.append((doc_id, " ".join(rng.sample(words, len(words)))))
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(402)]
    labels += [(0, 0), (1, None), (None, 1)]
    docs_df = documents([*rows, *rows[:9], (400, None), (401, ""), (None, "no id")])
    return fit_toxicity(
        docs_df, with_conflicting_columns(make_df(LABEL_SCHEMA, labels))
    )


def test_spans_give_character_offsets_of_toxic_text(model, vocabulary):
    text = (
        f"🙂 {' '.join(vocabulary[:20])} ¡ZORVAX, quizwyx! {vocabulary[0]} “zorvaxed”"
    )
    (row,) = score_toxicity(documents([(1, text)]), model).collect()
    assert [text[span.start : span.end] for span in row.spans] == [
        "ZORVAX, quizwyx",
        "zorvaxed",
    ]
    assert row.score > 0.9


def test_learns_toxic_phrase_of_benign_words_from_span_labels(draw, vocabulary):
    def make_example(phrase):
        prefix, suffix = (" ".join(draw.choices(vocabulary, k=10)) for _ in range(2))
        start = len(prefix) + 1
        return f"{prefix} {phrase} {suffix}", [
            {"start": start, "end": start + len(phrase)}
        ]

    phrases = ["soggy turnip", "soggy", "turnip", "soggy", "turnip"] * 60
    examples = [make_example(phrase) for phrase in phrases]
    labels = [
        (n, 1, spans) if n % 5 == 0 else (n, 0, None)
        for n, (_, spans) in enumerate(examples)
    ]
    docs_df = documents((doc_id, text) for doc_id, (text, _) in enumerate(examples))
    train_labels_df = make_df(
        f"{LABEL_SCHEMA}, spans array<struct<start: long, end: long>>", labels[5:]
    )
    predictions = score_toxicity(
        docs_df.where("doc_id < 5"), fit_toxicity(docs_df, train_labels_df)
    ).collect()
    spans = [[span.asDict() for span in row.spans] for row in sorted(predictions)]
    assert spans == [examples[0][1], [], [], [], []]


def test_scores_and_filters_edge_case_rows(model, vocabulary):
    long_text = " ".join(vocabulary * 1000)
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, long_text),
        (None, vocabulary[0]),
        (None, vocabulary[0]),
    ]
    toxic_rows = [(4, long_text + " zorvax quizwyx" * 500), (None, "zorvax zorvax")]
    scores_df = score_toxicity(documents(clean_rows[:3]), model)
    assert_rows_equal(scores_df, [(doc_id, 0.0, []) for doc_id in (1, 2, 3)])
    filtered_df = drop_toxic(documents(clean_rows + toxic_rows), model)
    assert filtered_df.dtypes == documents([]).dtypes
    assert_rows_equal(filtered_df, documents(clean_rows))
    assert drop_toxic(documents([]), model).isEmpty()


@pytest.mark.parametrize(
    "labels", [[], [(1, 0)], [(1, 1)]], ids=["none", "clean", "toxic"]
)
def test_scores_are_zero_without_both_label_classes(labels):
    docs_df = documents([(1, "zorvax " * 50)])
    model = fit_toxicity(
        docs_df, make_df(LABEL_SCHEMA, labels), TrainingConfig(documents=5)
    )
    assert_rows_equal(score_toxicity(docs_df, model), [(1, 0.0, [])])


def test_classifies_held_out_documents_accurately(spark, large_tables):
    assert training_labels(spark, large_tables).where(in_fold(0)).isEmpty()
    scores_df = toxicity_scores(spark, large_tables).where("held_out")
    labeled_df = scores_df.join(read_table(spark, large_tables, "labels"), "doc_id")
    positive_rates = dict(labeled_df.groupBy("toxic").agg(F.avg("predicted")).collect())
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01
