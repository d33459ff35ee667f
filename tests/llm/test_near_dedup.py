"""Tests for BagMinHash and near-duplicate clustering, checked against all-pairs comparison."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from pollhouse.llm.arrays import RaggedArray, sizes_to_offsets, splitmix64
from pollhouse.llm.bag_minhash import compute_bag_signatures
from pollhouse.llm.clustering import cluster_texts
from pollhouse.llm.near_dedup import (
    WeightedJaccard,
    drop_near_duplicates,
    find_near_duplicates,
)
from pollhouse.llm.shingles import min_bands_for_recall
from tests.building import make_df
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    documents,
    replace_random_words,
    find_connected_components,
    random_words,
    smallest_id,
    to_arrow_texts,
)


def compute_signatures(bags, size):
    elements = splitmix64(
        np.array([element for bag in bags for element in bag], np.uint64)
    )
    weights = np.array([weight for bag in bags for weight in bag.values()])
    return compute_bag_signatures(
        RaggedArray(elements, sizes_to_offsets([len(bag) for bag in bags])),
        weights,
        size,
    )


def weighted_jaccard(left, right):
    return (left & right).total() / (left | right).total()


def count_shingles(text):
    words = (text or "").lower().split()
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def brute_force_clusters(texts):
    bags = [count_shingles(text) for text in texts]
    pairs = combinations(range(len(bags)), 2)
    edges = ((i, j) for i, j in pairs if weighted_jaccard(bags[i], bags[j]) >= 0.8)
    return find_connected_components(range(len(bags)), edges)


@pytest.mark.parametrize("heaviest", [1, 3, 40, 100_000])
def test_signature_match_rate_estimates_weighted_jaccard(draw, heaviest):
    left, right = (
        Counter(
            {element: draw.randint(1, heaviest) for element in range(start, start + 30)}
        )
        for start in (0, 6)
    )
    left_sig, right_sig = compute_signatures([left, right], 8000)
    assert (left_sig == right_sig).mean() == pytest.approx(
        weighted_jaccard(left, right), abs=0.02
    )


def test_single_element_signatures_reflect_weights():
    left_sig, right_sig = compute_signatures([{1: 3}, {1: 7}], 4000)
    assert (left_sig == right_sig).mean() == pytest.approx(3 / 7, abs=0.03)


def test_signature_is_independent_of_batch(draw):
    bags = [
        {draw.randrange(999): draw.randint(1, 9) for _ in range(size)}
        for size in range(1, 90)
    ]
    unbatched = np.concatenate([compute_signatures([bag], 120) for bag in bags])
    assert (compute_signatures(bags, 120) == unbatched).all()


def test_band_count_is_minimal_for_target_recall():
    bands = min_bands_for_recall(0.8, 5, 0.9999)
    assert (1 - 0.8**5) ** bands <= 0.0001 < (1 - 0.8**5) ** (bands - 1)


@pytest.fixture
def awkward(draw):
    words = random_words(draw, 104)
    long_doc = random_words(draw, 200_000)
    phrase = random_words(draw, 10)
    texts = [
        *(" ".join(words[:count]) for count in (104, 84, 67)),
        "\n\t".join(words).upper(),
        " ".join(long_doc),
        " ".join(replace_random_words(draw, long_doc, 1000)),
        *(" ".join(phrase * repeats) for repeats in (2, 30, 33)),
        *(None, "", " \n", "two words", "Two  words", "two other words"),
    ]
    return [
        *enumerate(texts),
        (7, texts[7]),
        (3, "same id"),
        (None, "no id"),
        (None, "two words"),
    ]


def test_clusters_edge_case_rows(awkward):
    clusters = brute_force_clusters([text for _, text in awkward])
    assert clusters[0] == {0, 1, 3} and clusters[6] == {6}
    expected = [
        (doc_id, smallest_id(awkward[n][0] for n in clusters[i]), len(clusters[i]))
        + (i == min(clusters[i]),)
        for i, (doc_id, _) in enumerate(awkward)
    ]
    assert_rows_equal(
        find_near_duplicates(documents(awkward)).drop("doc_key"), expected
    )


def test_keeps_one_unmodified_row_per_cluster(awkward):
    clusters = brute_force_clusters([text for _, text in awkward])
    expected_df = documents(awkward[i] for i in clusters if i == min(clusters[i]))
    result = drop_near_duplicates(documents(awkward))
    assert result.dtypes == expected_df.dtypes
    assert_rows_equal(result, expected_df)


def test_clusters_match_brute_force_with_skewed_buckets(draw, many_tasks):
    template = random_words(draw, 100)
    boilerplate = random_words(draw, 80)
    revision = random_words(draw, 100)
    texts = [
        replace_random_words(draw, template, draw.randint(1, 4)) for _ in range(120)
    ]
    texts += [boilerplate + random_words(draw, 25) for _ in range(80)]
    texts += [replace_random_words(draw, words, 1) for words in draw.sample(texts, 40)]
    for _ in range(40):
        texts.append(revision := replace_random_words(draw, revision, 2))
    texts = [" ".join(words) for words in texts]
    items = make_df("item int, text string", enumerate(texts))
    actual = {}
    for row in cluster_texts(items, WeightedJaccard(), block_bytes=40_000).collect():
        actual.setdefault(row.cluster, set()).add(row.item)
    assert set(map(frozenset, actual.values())) == set(
        map(frozenset, brute_force_clusters(texts).values())
    )


def test_finds_duplicate_pair_when_bucket_center_is_a_singleton(draw):
    measure = WeightedJaccard()
    template = random_words(draw, 200)
    template_buckets = measure.buckets(to_arrow_texts([" ".join(template)]))

    def make_pages_sorted_by_overlap(count, n_extra_words):
        pages = [
            " ".join(template + random_words(draw, n_extra_words)) for _ in range(count)
        ]
        n_shared_buckets = (
            measure.buckets(to_arrow_texts(pages)) == template_buckets
        ).sum(axis=1)
        return [pages[n] for n in np.argsort(n_shared_buckets, kind="stable")]

    texts = (
        make_pages_sorted_by_overlap(50, 20)[:2]
        + make_pages_sorted_by_overlap(1000, 55)[-60:]
    )
    clusters = brute_force_clusters(texts)
    assert clusters[0] == {0, 1}
    items = make_df("item int, text string", enumerate(texts))
    actual = {}
    for row in cluster_texts(items, measure, block_bytes=40_000).collect():
        actual.setdefault(row.cluster, set()).add(row.item)
    assert set(map(frozenset, actual.values())) == set(
        map(frozenset, clusters.values())
    )


def test_empty_input():
    result = drop_near_duplicates(documents([]))
    assert result.dtypes == documents([]).dtypes and result.isEmpty()
