"""Tests for exact deduplication, checked against grouping by the full text in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from pollhouse.llm import exact_dedup
from pollhouse.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from pollhouse.session import session_config
from tests.comparing import assert_rows_equal
from tests.llm.corpus import documents


def expected(rows):
    ids_by_text = {}
    for doc_id, text in rows:
        ids_by_text.setdefault((text or "").encode().lower(), []).append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: -1 if doc_id is None else doc_id, reverse=True)
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(text).hexdigest()


@pytest.mark.parametrize("hashes", [2**62, 2], ids=["good hash", "colliding hash"])
def test_grouping_is_unaffected_by_hash_collisions(
    spark, draw, many_tasks, monkeypatch, hashes
):
    monkeypatch.setattr(
        exact_dedup, "_sort_hash", lambda value: F.pmod(F.xxhash64(value), hashes)
    )
    texts = [
        "".join(draw.choices("aaaaaaAAb\x00é", k=draw.randrange(10)))
        for _ in range(600)
    ]
    rows = list(enumerate(texts + ["aaaaaaaaa"] * 300))
    with session_config(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 50}):
        result = find_exact_duplicates(documents(rows), block_bytes=3)
    assert_rows_equal(result.drop("doc_key"), expected(rows))


def test_edge_case_rows():
    long_text = "word " * 300_000
    texts = [
        None,
        "",
        " ",
        "É",
        "é",
        long_text,
        long_text.upper(),
        f"{long_text[:-1]}!",
        "Twice",
    ]
    rows = [
        *enumerate(texts),
        (8, "Twice"),
        (8, "twice"),
        (8, "other"),
        (None, "TWICE"),
    ]
    rows += [(None, "no id")] * 2
    assert_rows_equal(
        find_exact_duplicates(documents(rows)).drop("doc_key"), expected(rows)
    )


def test_keeps_one_unmodified_row_per_group():
    rows = [(1, "a"), (2, "A"), (2, "A"), (2, "b"), (None, "c"), (3, ""), (4, None)]
    result = drop_exact_duplicates(documents(rows))
    expected_df = documents(rows[2:5] + rows[6:])
    assert result.dtypes == expected_df.dtypes
    assert_rows_equal(result, expected_df)


def test_empty_input():
    assert drop_exact_duplicates(documents([])).isEmpty()
