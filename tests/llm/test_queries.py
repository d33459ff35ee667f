"""Tests for the named LLM queries on the sample tables, using DuckDB as the reference."""

import zlib
from collections import Counter

import duckdb
import pytest

from pollhouse.catalog import get_reference_sql
from pollhouse.llm.embedding_dedup import near_duplicate_embeddings
from pollhouse.llm.exact_dedup import exact_duplicates
from pollhouse.llm.mixing import source_mix
from pollhouse.llm.near_dedup import near_duplicates
from pollhouse.llm.sharding import balanced_shards
from tests.comparing import assert_rows_equal
from tests.llm.corpus import find_connected_components


@pytest.fixture
def ask(sample_tables):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{sample_tables}/{name}.parquet'"
            )
        connection.execute(r"""
            CREATE MACRO words(text) AS regexp_extract_all(lower(text), '[^\x20\x09-\x0D]+');
            CREATE MACRO runs(n) AS TABLE
                SELECT doc_id, unnest([hash(w[i:i + n - 1]) FOR i IN range(1, k + 1)]) AS run
                FROM (SELECT *, words(text) AS w, greatest(len(w) - n + 1, 1) AS k FROM documents)
        """)
        yield lambda sql: connection.execute(sql).fetchall()


def test_exact_duplicates(spark, sample_tables, ask):
    assert_rows_equal(
        exact_duplicates(spark, sample_tables), ask(get_reference_sql(exact_duplicates))
    )


def test_near_duplicates(spark, sample_tables, ask):
    edges = ask("""
        WITH bags AS (
            SELECT *, count(*) AS n, sum(count(*)) OVER (PARTITION BY doc_id) AS total
            FROM runs(5) GROUP BY doc_id, run
        )
        SELECT a.doc_id, b.doc_id FROM bags a JOIN bags b USING (run)
        GROUP BY a.doc_id, b.doc_id, a.total, b.total
        HAVING 9 * sum(least(a.n, b.n)) >= 4 * (a.total + b.total)
    """)
    components = find_connected_components((doc_id for doc_id, _ in edges), edges)
    expected = [
        (n, min(members), len(members), n == min(members))
        for n, members in components.items()
    ]
    assert_rows_equal(near_duplicates(spark, sample_tables), expected)


def test_balanced_shards(spark, sample_tables, ask):
    rows = balanced_shards(spark, sample_tables).collect()
    shard_sizes = Counter()
    texts = ask("SELECT doc_id, encode(text) FROM documents")
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes") for doc_id, text in texts
    ]
    assert_rows_equal((row[:4] for row in rows), expected)
    for row in rows:
        shard_sizes[row.shard] += row.size
    assert sorted(shard_sizes) == list(range(8)) and max(
        shard_sizes.values()
    ) < 1.001 * min(shard_sizes.values())


def test_source_mix(spark, sample_tables, ask):
    rows = source_mix(spark, sample_tables).collect()
    sampled_words = Counter()
    sizes_sql = "SELECT doc_id, len(words(text)) AS n, sum(n) OVER (PARTITION BY source) FROM documents"
    assert_rows_equal((row[:3] for row in rows), ask(sizes_sql))
    for row in rows:
        assert row.taken <= 2 * row.size
        sampled_words[row.source, row.target] += row.taken
    assert all(
        abs(word_count - target) <= 64
        for (_, target), word_count in sampled_words.items()
    )
    assert sum(target for _, target in sampled_words) == pytest.approx(
        1.5 * sum(row.size for row in rows)
    )


def test_near_duplicate_embeddings(spark, sample_tables, ask):
    expected = ask("""
        SELECT a.vec_id, count(*) - 1 FROM embeddings a JOIN embeddings b
        ON list_cosine_similarity(a.embedding::DOUBLE[], b.embedding::DOUBLE[]) >= 0.9 GROUP BY ALL
    """)
    assert_rows_equal(
        near_duplicate_embeddings(spark, sample_tables)["vec_id", "n_links"], expected
    )
