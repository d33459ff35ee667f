"""Tests for shard assignment, using a sequential greedy algorithm as the reference."""

import zlib
from collections import Counter

import pytest

from pollhouse.llm.sharding import ShardHeap, assign_shards, write_shards
from tests.comparing import assert_rows_equal
from tests.llm.corpus import documents, random_words


def assign_shards_sequentially(sizes, num_shards):
    loads = [0] * num_shards
    for size in sorted(sizes, reverse=True):
        loads[loads.index(min(loads))] += size
    return loads


@pytest.mark.parametrize("shards", [1, 3, 8])
def test_bulk_assignment_matches_sequential_loads(draw, shards):
    size_counts = Counter(
        {draw.randint(1, 500): draw.choice([1, 2, 9, 700]) for _ in range(60)}
    )
    size_counts[100_000] = 1
    heap, loads = ShardHeap(shards), [0] * shards
    for size, count in sorted(size_counts.items(), reverse=True):
        loads = [
            load + size * num_assigned
            for load, num_assigned in zip(loads, heap.place(size, count))
        ]
    assert loads == assign_shards_sequentially(size_counts.elements(), shards)


def test_bulk_assignment_scales_to_a_trillion_groups():
    assert ShardHeap(3).place(5, 10**12) == [
        333_333_333_334,
        333_333_333_333,
        333_333_333_333,
    ]


@pytest.fixture
def rows(draw):
    texts = [" ".join(random_words(draw, draw.choice([1, 2, 300]))) for _ in range(300)]
    texts += ["hot"] * 150 + [None, "", "ñ" * 600_000]
    return [*enumerate(texts), (None, "no id"), (0, texts[0]), (0, "same id")]


def test_edge_case_rows_are_assigned_largest_first(rows, many_tasks):
    assignments = assign_shards(documents(rows)).collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert_rows_equal(
        ((row.doc_id, row.size, row.text_crc32) for row in assignments),
        ((doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded),
    )
    text_counts = Counter(text for _, text in encoded)
    assert len({(row.text_crc32, row.shard) for row in assignments}) == len(text_counts)
    shards = [[row for row in assignments if row.shard == shard] for shard in range(8)]
    expected = assign_shards_sequentially(
        [(len(text) + 1) * count for text, count in text_counts.items()], 8
    )
    assert [sum(row.size for row in shard) for shard in shards] == expected
    assert all(
        sorted(row.slot for row in shard) == list(range(len(shard))) for shard in shards
    )
    assert_rows_equal(assign_shards(documents(reversed(rows))), assignments)


def test_write_shards_colocates_rows_by_source(spark, tmp_path):
    docs_df = documents(
        [(n, "x" * n, [None, "a", "b", "c"][n % 4]) for n in range(40)], ""
    )
    write_shards(docs_df, str(tmp_path / "shards"), 2, together="source")
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_rows_equal(written_df.select("doc.*"), docs_df)
    source_shards_df = written_df.select("doc.source", "shard").distinct()
    assert_rows_equal(source_shards_df, [("c", 0), ("b", 1), ("a", 1), (None, 0)])


def test_empty_input():
    assert assign_shards(documents([])).isEmpty()
