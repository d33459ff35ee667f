"""Tests for embedding deduplication, checked against brute-force pairwise cosine similarity."""

import math
from dataclasses import replace

import numpy as np
import pytest

from pollhouse.llm import embedding_dedup
from pollhouse.llm.embedding_dedup import (
    CosineSearchConfig,
    find_near_duplicate_vectors,
    near_duplicate_embeddings,
)
from pollhouse.llm.projections import ProjectionConfig
from pollhouse.sources.scratch import stored
from tests.building import make_df
from tests.comparing import assert_rows_equal
from tests.llm.corpus import with_conflicting_columns, find_connected_components


def vectors(rows):
    return with_conflicting_columns(
        make_df("vec_id long, embedding array<double>", rows)
    )


def units(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def make_pairs_with_cosine(cosine, count, dimensions=64):
    base, noise = map(
        units, np.random.default_rng(3).normal(size=(2, count, dimensions))
    )
    orthogonal = units(noise - base * (noise * base).sum(axis=1, keepdims=True))
    return base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize("cells", [1, 200, 1_000_000])
def test_meets_target_recall_at_threshold_for_any_cell_count(cells):
    projections = ProjectionConfig.calibrated(0.9, 0.99, cells, lines=48, seed=0)
    left, right = make_pairs_with_cosine(0.9, 1500)
    candidates = projections.candidates(
        projections.codes(left), projections.codes(right)
    )
    shares_cell = (projections.cells(left) == projections.cells(right)).any(axis=1)
    assert (shares_cell & candidates.diagonal()).mean() > 0.98
    assert candidates.mean() < 0.002


@pytest.mark.parametrize("sizes", [(0, 5), (5, 0), (1, 1), (64, 65), (200, 129)])
@pytest.mark.parametrize(
    ("lines", "least"), [(1, 1), (7, 3), (7, 7), (48, 22), (48, 37)]
)
def test_windowed_collision_counting_matches_brute_force(sizes, lines, least):
    calibrated = ProjectionConfig.calibrated(0.9, 0.99, 1, lines=48, seed=0)
    projections = replace(calibrated, lines=lines, min_collisions=least, half_window=40)
    rng = np.random.default_rng(1)
    left, right = (rng.integers(-20, 276, (size, lines)).clip(0, 255) for size in sizes)

    def brute_force_candidates(a, b):
        return (abs(a[:, None] - b) <= 40).sum(axis=2) >= least

    expected = brute_force_candidates(left, right)
    codes = (left.astype(np.uint8), right.astype(np.uint8))
    assert np.array_equal(projections.candidates(*codes), expected)
    assert all(
        map(
            np.array_equal, projections.paired_across(*codes), map(expected.any, (1, 0))
        )
    )
    assert np.array_equal(
        projections.paired_within(codes[0]),
        brute_force_candidates(left, left).sum(axis=1) > 1,
    )


def test_too_few_projections_for_target_recall_raises():
    with pytest.raises(ValueError, match="too few"):
        ProjectionConfig.calibrated(0.9, 0.99, 1, lines=2, seed=0)


def test_high_recall_just_above_threshold_and_no_links_just_below():
    above = make_pairs_with_cosine(0.9 + 1e-9, 400)
    below = make_pairs_with_cosine(0.9 - 1e-9, 400, dimensions=48)
    rows = [vector.tolist() for side in (*above, *below) for vector in side]
    link_counts = dict(
        find_near_duplicate_vectors(vectors(enumerate(rows)))
        .select("vec_id", "n_links")
        .collect()
    )
    assert sum(link_counts[n] for n in range(800)) / 800 > 0.97
    assert not any(link_counts[n] for n in range(800, 1600))


def test_query_finds_direct_and_transitive_duplicates(spark, tmp_path):
    left, right = make_pairs_with_cosine(0.96, 60)
    # Reflecting a pair's first vector about the second gives a third that links only to the second.
    matrix = np.concatenate([left, right, (2 * 0.96 * right - left)[:30]])
    vectors(enumerate(matrix.tolist())).write.parquet(f"{tmp_path}/embeddings.parquet")
    expected = [(n, 1 + (60 <= n < 90), n % 60, n < 60) for n in range(150)]
    assert_rows_equal(near_duplicate_embeddings(spark, str(tmp_path)), expected)


def test_candidates_include_similar_pairs_and_few_false_positives():
    left, right = make_pairs_with_cosine(0.97, 2000)
    nodes = make_df(
        "node long, embedding array<double>", enumerate([*left, *right[:20]])
    )
    projections = ProjectionConfig.calibrated(0.9, 0.99, 8, lines=48, seed=0)
    assignments = embedding_dedup._find_candidate_assignments(
        nodes, projections, CosineSearchConfig(), stored
    )
    candidate_nodes = {row.node for row in assignments.collect()}
    assert (
        candidate_nodes >= {*range(20), *range(2000, 2020)}
        and len(candidate_nodes) < 100
    )


def test_cell_assignment_is_independent_of_batch():
    projections = ProjectionConfig.calibrated(0.9, 0.99, 1_000_000, lines=48, seed=0)
    batch, _ = make_pairs_with_cosine(0.9, 50)
    unbatched = [projections.cells(vector[None], range(3, 7))[0] for vector in batch]
    assert (projections.cells(batch)[:, 3:7] == unbatched).all()


@pytest.mark.parametrize("tables_at_once", [2, 1000])
def test_dense_cluster_link_counts_are_exact_across_blocks(many_tasks, tables_at_once):
    rng = np.random.default_rng(5)
    centroids = rng.normal(size=(40, 32))[np.minimum(rng.integers(60, size=500), 39)]
    matrix = centroids + 0.3 * rng.normal(size=centroids.shape)
    matrix = np.concatenate([matrix, matrix[:30], matrix[:10]])
    adjacency = (units(matrix) @ units(matrix).T >= 0.9) & ~np.eye(
        len(matrix), dtype=bool
    )
    components = find_connected_components(
        range(len(matrix)), np.argwhere(adjacency).tolist()
    )
    config = CosineSearchConfig(
        recall=1 - 1e-7,
        cell_vectors=30,
        block_vectors=50,
        tables_at_once=tables_at_once,
    )
    assert_rows_equal(
        find_near_duplicate_vectors(vectors(enumerate(matrix.tolist())), config),
        [
            (n, int(adjacency[n].sum()), min(members), n == min(members))
            for n, members in components.items()
        ],
    )


def test_edge_case_rows():
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    cases = [
        ((vec_id, vector), (0, vec_id, True))
        for vec_id, vector in enumerate(invalid_vectors)
    ]
    cases += [
        ((20, [3.0, 4.0]), (4, 20, True)),
        ((20, [3.0, 4.0]), (4, 20, False)),
        ((21, [3e300, 4e300]), (4, 20, False)),
        ((22, [3e-300, 4e-300]), (4, 20, False)),
        ((None, [3.0, 4.1]), (4, 20, False)),
        ((None, [-3.0, -4.0]), (0, None, True)),
        ((23, [3.0, 4.0, 0.0]), (1, 23, True)),
        ((24, [3.0, 4.0, -0.0]), (1, 23, False)),
        ((25, [1.0] * 20_000), (1, 25, True)),
        ((26, [2.0] * 20_000), (1, 25, False)),
    ]
    result = find_near_duplicate_vectors(vectors(row for row, _ in cases))
    assert_rows_equal(result, [(row[0], *expected) for row, expected in cases])


def test_empty_input():
    result = find_near_duplicate_vectors(vectors([]))
    assert (
        result.columns == ["vec_id", "n_links", "component_id", "kept"]
        and result.isEmpty()
    )
