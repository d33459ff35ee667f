"""Tests for source mixing, checked against sequential apportionment and hand-computed targets."""

import math
from collections import Counter

import pytest

from pollhouse.llm.mixing import MixConfig, apportion, mix_documents, plan_mix
from tests.building import make_df
from tests.comparing import assert_rows_equal
from tests.llm.corpus import documents


def apportion_sequentially(weights, caps, total):
    allocation = dict.fromkeys(weights, 0)
    for _ in range(total):
        eligible = (key for key in weights if allocation[key] < caps[key])
        allocation[
            max(eligible, key=lambda key: weights[key] / (2 * allocation[key] + 1))
        ] += 1
    return allocation


def test_apportion_matches_sequential_sainte_lague(draw, many_tasks):
    weights = {key: float(draw.choice([1, 1, 3, 10, 250, 9000])) for key in range(40)}
    totals = [0, 1, 7, 100, 3001]
    weight_sum = sum(weights.values())
    caps = {
        n: math.ceil(3001 * weights[n] / weight_sum) + draw.choice([0, 99])
        for n in weights
    }
    weights_df = make_df(
        "party int, votes double, most long",
        [(n, weights[n], caps[n]) for n in weights],
    )
    allocations = [apportion_sequentially(weights, caps, total) for total in totals]
    assert_rows_equal(
        apportion(weights_df, totals),
        [(n, [allocation[n] for allocation in allocations]) for n in weights],
    )


@pytest.fixture
def rows():
    """Return rows from five sources, weighted 3, 1, 2, 3, 1 in code point order.

    Two sources hit their epoch cap, and redistributing their excess caps a third.
    """
    sizes = {"B": [25] * 4, "a": [37, 63] * 60, "z": [0], "é": [190] * 10, None: [2000]}
    texts = [
        (" w\x1cx\x0b" * size, source) for source in sizes for size in sizes[source]
    ]
    edge_cases = [(None, None, "a"), (0, "", "a"), (0, " \t", "B")]
    return [(i // 4, *text) for i, text in enumerate(texts)] + edge_cases


TARGETS = {"B": 200, "a": 7000, "z": 0, "é": 3800, None: 4000}


def test_each_shard_gets_its_quota_of_whole_blocks(rows, many_tasks):
    config = MixConfig(block_words=10, shards=4)
    plan = plan_mix(documents(rows, ""), config).collect()
    assert len(plan) == len(rows)
    assert {row.source: row.target for row in plan} == pytest.approx(TARGETS)
    block_sizes = Counter()
    for row in plan:
        word_uses = Counter(
            n + piece.first_word for piece in row.pieces for n in range(piece.words)
        )
        assert (
            set(word_uses) <= set(range(row.size))
            and max(word_uses.values(), default=0) <= 2
        )
        for piece in row.pieces:
            block_sizes[row.source, piece.shard, piece.block] += piece.words
    assert set(block_sizes.values()) == {10}
    caps = {
        source: target // 10 if source != "a" else 1200
        for source, target in TARGETS.items()
    }
    for last_shard in range(4):
        block_counts = Counter(
            source for source, shard, _ in block_sizes if shard <= last_shard
        )
        assert block_counts == Counter(
            apportion_sequentially(TARGETS, caps, 375 * (last_shard + 1))
        )
    assert_rows_equal(plan_mix(documents(reversed(rows), ""), config), plan)


def test_word_counts_are_within_half_a_document_of_target(rows):
    docs = documents(rows, "")
    mixed = mix_documents(docs, MixConfig(block_words=10))
    mixed_rows = mixed.collect()
    word_counts = Counter()
    assert mixed.dtypes == docs.dtypes
    assert Counter(mixed_rows) <= Counter(docs.collect() * 2)
    for row in mixed_rows:
        word_counts[row.source] += row.text.count("w")
    assert all(
        abs(word_counts[source] - target) <= 63 / 2
        for source, target in TARGETS.items()
    )


def test_sources_smaller_than_a_block_reach_their_target():
    plan = plan_mix(
        documents([(n, "w " * 10, f"s{n:02d}") for n in range(90)], "")
    ).collect()
    word_counts = [sum(piece.words for piece in row.pieces) for row in plan]
    assert sum(word_counts) == 1350
    assert all(abs(count - row.target) < 1 for count, row in zip(word_counts, plan))
    assert {piece.shard for row in plan for piece in row.pieces} == set(range(8))


def test_weights_table_excludes_sources_without_positive_weight():
    weights = make_df(
        "source string, weight double", [("a", 1.0), ("b", -1.0), ("gone", 5.0)]
    )
    docs = documents([(1, "w " * 1_000_000, "a"), (2, "w", "b"), (3, "w", "c")], "")
    mixed = mix_documents(docs, MixConfig(weights, volume=9, max_epochs=3))
    assert_rows_equal(mixed.select("doc_id"), [(1,)] * 3)


@pytest.mark.parametrize("rows", [[], [(1, None, "a")]], ids=["no rows", "no words"])
def test_empty_input(rows):
    plan = plan_mix(documents(rows, ""))
    assert_rows_equal(plan, [(1, "a", 0, 0, 0.0, [])] * len(rows))
