"""Tests for hard negative mining, checked against brute-force scoring of all pairs."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from pollhouse.llm.bit_codes import BinaryCodes, random_rotation
from pollhouse.llm.hard_negatives import (
    IndexBlock,
    MiningConfig,
    mine_hard_negatives,
    downcast_integers,
)
from tests.building import make_df
from tests.comparing import assert_rows_equal
from tests.llm.corpus import with_conflicting_columns


def run_mining(rows, config=MiningConfig(), every=1):
    embeddings = with_conflicting_columns(
        make_df("vec_id long, embedding array<double>, label string", rows)
    )
    return mine_hard_negatives(embeddings, F.col("vec_id") % every == 0, config)


def brute_force_negatives(rows, config=MiningConfig(), every=1):
    def clamp_to_int64(value):
        return min(max(value, -(2**63)), 2**63 - 1)

    valid_rows = sorted(
        (vec_id, label, [clamp_to_int64(math.floor(config.scale * x)) for x in vector])
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        if all(x is not None and math.isfinite(x) for x in vector)
    )
    by_id, (min_pct, max_pct) = {
        vec_id: rest for vec_id, *rest in valid_rows
    }, config.margin
    for anchor_id, (anchor_label, query) in by_id.items():
        ranked = sorted(
            (
                -clamp_to_int64(sum(a * b for a, b in zip(query, vector))),
                vec_id,
                label == anchor_label,
            )
            for vec_id, (label, vector) in by_id.items()
            if vec_id != anchor_id and anchor_id % every == 0
        )
        positives, negatives = (
            [(n, -s) for s, n, same_label in ranked if same_label == flag]
            for flag in (1, 0)
        )
        for positive_id, positive_score in positives[: config.positives]:
            in_margin = [
                (n, score)
                for n, score in negatives
                if min_pct * positive_score <= 100 * score <= max_pct * positive_score
            ]
            for rank, (negative_id, score) in enumerate(
                in_margin[: config.negatives], 1
            ):
                yield anchor_id, positive_id, rank, negative_id, positive_score, score


def make_clustered_vectors(count, dimension, n_clusters, noise):
    rng = np.random.default_rng(5)
    centroids = rng.standard_normal((n_clusters, dimension))[
        np.arange(count) % n_clusters
    ]
    return (centroids + noise * rng.standard_normal(centroids.shape)) / math.sqrt(
        dimension
    )


@settings(deadline=None, max_examples=200)
@given(st.sampled_from([1, 2, 64, 70]), st.sampled_from([1, 300, 10**8]), st.data())
def test_score_bounds_contain_exact_score(dimension, max_abs, data):
    vectors = data.draw(
        arrays(np.int64, (6, dimension), elements=st.integers(-max_abs, max_abs))
    )
    rotation = random_rotation(dimension, data.draw(st.integers(0, 300)), seed=max_abs)
    for query in vectors:
        low, high = BinaryCodes.of(vectors, rotation).intervals(query @ rotation)
        assert (low <= vectors @ query).all() and (vectors @ query <= high).all()


def test_prunes_most_rows_of_clustered_data_before_scoring(monkeypatch):
    vectors = np.floor(256 * make_clustered_vectors(8_000, 64, 40, 0.3)).astype(
        np.int64
    )
    scored_rows = []
    rotation = random_rotation(64, 64, 0)
    rows = np.arange(8_000)
    original_scores = IndexBlock.scores
    monkeypatch.setattr(
        IndexBlock,
        "scores",
        lambda *args: scored_rows.extend(args[2]) or original_scores(*args),
    )
    block = IndexBlock(rows, vectors, BinaryCodes.of(vectors, rotation), rotation)
    ((ids, _),) = block.best(vectors[0], rows, [[0, 10**9]], 10)
    assert (
        ids.tolist() == np.argsort(-vectors @ vectors[0], kind="stable")[:10].tolist()
    )
    assert len(scored_rows) == len(set(scored_rows)) < len(rows) / 10


@pytest.mark.parametrize(
    "extreme", [0, 127, 128, -128, -129, 2**15, 2**31, -(2**31), 2**40]
)
def test_downcasting_preserves_scores(extreme):
    vectors = np.array([[1, 2], [extreme, extreme], [3, -4]])
    rotation = random_rotation(2, 64, 0)
    block = IndexBlock(
        np.arange(3),
        downcast_integers(vectors),
        BinaryCodes.of(vectors, rotation),
        rotation,
    )
    assert block.scores(np.array([1000, 500]), np.arange(1, 3)).tolist() == [
        1500 * extreme,
        1000,
    ]


@pytest.mark.parametrize("block_rows", [40, 10_000])
def test_matches_brute_force_for_any_block_size(many_tasks, block_rows):
    vectors = make_clustered_vectors(400, 70, 6, 1.0) + 0.08
    # Skew the data: a third of the rows share one vector, and half of the rows share one label.
    vectors[::3] = vectors[0]
    rows = [(n, vector, "abac"[n % 4]) for n, vector in enumerate(vectors.tolist())]
    config = MiningConfig(
        negatives=4, block_rows=block_rows, block_anchors=block_rows // 2
    )
    expected = list(brute_force_negatives(rows, config, every=11))
    assert len(expected) > 500
    assert_rows_equal(run_mining(rows, config, every=11), expected)


def test_margin_is_inclusive_and_ties_are_broken_by_id():
    rows = [(0, [1.0], "a"), (1, [101.0], "a"), (2, [100.0], "a"), (3, [-10.0], "a")]
    rows += [
        (10 + n, [x], "b") for n, x in enumerate([91.0, 30.0, 90.0, 90.0, 29.0, -5.0])
    ]
    assert_rows_equal(
        run_mining(rows, MiningConfig(scale=1), every=100).select(
            "positive_id", "rank", "negative_id"
        ),
        [(1, 1, 12), (1, 2, 13), (2, 1, 12), (2, 2, 13), (2, 3, 11)],
    )


def test_edge_case_rows():
    rows = [
        (1, [1.0, 1.0], "a"),
        (2, [1.0, 0.5], "a"),
        (2, [1.0, 0.5], "a"),
        (3, [1.0], "b"),
    ]
    rows += [
        (4, [0.0, 0.0], "a"),
        (5, [], "b"),
        (6, [0.1, 0.7], "a"),
        (6, [0.1, 0.6], "b"),
    ]
    rows += [
        (None, [0.5, 0.5], "b"),
        (7, None, "b"),
        (8, [0.5, 0.5], None),
        (9, [0.5, None], "b"),
    ]
    rows += [
        (10, [0.5, math.nan], "b"),
        (11, [-math.inf, 0.5], "b"),
        (-12, [1e9, 3e9], "a"),
    ]
    rows += [(13, [1e9, 1e9], "b"), (14, [1e30, -1e30], "b"), (15, [1e30, 1e30], "a")]
    expected = list(brute_force_negatives(rows))
    assert {row[3] for row in expected} >= {3, 5, 6, 13}
    assert_rows_equal(run_mining(rows), expected)


@pytest.mark.parametrize("rows", [[], [(1, [1.0], "a")], [(1, None, None)]])
def test_returns_no_triplets_without_pairs(rows):
    result = run_mining(rows)
    assert result.isEmpty() and result.columns[:3] == [
        "anchor_id",
        "positive_id",
        "rank",
    ]
