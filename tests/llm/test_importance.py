"""Tests for importance resampling (against plain Python) and k-th selection (against sorting)."""

import hashlib
import math
import re
import string
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pollhouse.llm import selection
from pollhouse.llm.importance import (
    SamplingConfig,
    NgramFeatures,
    importance_ranks,
    rank_by_importance,
    resample_documents,
)
from pollhouse.llm.selection import kth_smallest
from pollhouse.sources.scratch import stored
from tests.building import make_df
from tests.comparing import assert_rows_equal
from tests.llm.corpus import documents, random_words, to_arrow_texts

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWERCASE_MAP)
    )


def hash_ngrams(text, features):
    words = split_words(text)
    return [
        zlib.crc32(" ".join(words[start : start + length]).encode()) % features.buckets
        for length in range(features.shortest, features.longest + 1)
        for start in range(len(words) - length + 1)
    ]


def brute_force_importance(
    docs, targets, features=NgramFeatures(), sampling=SamplingConfig()
):
    source_counts, target_counts = (
        Counter(bucket for text in texts for bucket in hash_ngrams(text, features))
        for texts in ([text for _, text in docs], targets)
    )
    source_total = source_counts.total() + features.buckets
    target_total = target_counts.total() + features.buckets
    log_ratios = {
        bucket: math.floor(
            1000
            * math.log(
                (target_counts[bucket] + 1)
                * source_total
                / ((count + 1) * target_total)
            )
        )
        for bucket, count in source_counts.items()
    }
    rows, eligible = [], []
    for doc_id, text in docs:
        buckets = hash_ngrams(text, features)
        hash_key = f"{sampling.seed}:{'' if doc_id is None else doc_id}"
        hash_value = int(hashlib.sha256(hash_key.encode()).hexdigest()[:8], 16)
        log_weight = sum(log_ratios[bucket] for bucket in buckets)
        gumbel_noise = math.floor(
            -1000 * math.log(-math.log((hash_value + 0.5) / 2**32))
        )
        rows.append([doc_id, len(buckets), log_weight, log_weight + gumbel_noise, None])
        eligible += rows[-1:] * (len(split_words(text)) >= sampling.min_words)
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0] or 0))
    for rank, row in enumerate(eligible[: sampling.percent * len(eligible) // 100], 1):
        row[4] = rank
    return rows


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.text("aZ09 _`{/:é語\x00\x7f") | st.text("abé", min_size=25), max_size=5
    ),
    st.sampled_from([(1, 1), (1, 2), (2, 3)]),
)
def test_features_are_crc32_hashed_ngrams(texts, ngram_range):
    features = NgramFeatures(*ngram_range, buckets=9973)
    n_words, text_indices, buckets = features.of(to_arrow_texts(texts))
    assert n_words.tolist() == [len(split_words(text)) for text in texts]
    for i, text in enumerate(texts):
        assert buckets[text_indices == i].tolist() == hash_ngrams(text, features)


def test_kth_smallest_prunes_a_quarter_per_pass_on_skewed_partitions(draw, monkeypatch):
    rows = [
        (draw.choice([7, 7, draw.randint(-(2**63), 2**63 - 1)]), n % 90)
        for n in range(600)
    ]
    rows.sort()
    # One large partition, plus many small ones that hold only the highest keys.
    large_df, small_df = (
        make_df("a long, b long", part) for part in (rows[:590], rows[590:])
    )
    keys = stored(large_df.coalesce(1).union(small_df))
    pass_sizes = []
    original_medians_around = selection.medians_around

    def spy_medians_around(remaining, pivot):
        sides = original_medians_around(remaining, pivot)
        pass_sizes.append(
            sum(median.size for side in sides.values() for median in side)
        )
        return sides

    monkeypatch.setattr(selection, "medians_around", spy_medians_around)
    monkeypatch.setattr(selection, "_SHRINKAGE", 8)
    for rank in (1, 333, 600):
        pass_sizes.clear()
        assert kth_smallest(keys, rank) == rows[rank - 1]
        assert all(
            after <= 0.75 * before
            for before, after in zip(pass_sizes[1:], pass_sizes[2:])
        )
    with pytest.raises(ValueError, match="no place 601"):
        kth_smallest(keys, 601)


@pytest.mark.parametrize("percent", [0, 45, 100])
def test_edge_case_rows_and_ties_at_cutoff(draw, many_tasks, percent):
    topic = random_words(draw, 8)
    docs = [(n, " ".join(random_words(draw, 4) + topic[: n % 5])) for n in range(12)]
    docs += [(50, " ".join(topic).upper())] * 14 + [(None, " ".join(topic))] * 2
    docs += [
        (-1, None),
        (60, ""),
        (61, "?!"),
        (62, " ".join(random_words(draw, 300) * 700)),
    ]
    targets = [" ".join(topic * 30), None]
    features = NgramFeatures(1, 2, 5000)
    sampling = SamplingConfig(percent, min_words=3)
    ranked = rank_by_importance(
        documents(docs), documents(zip(targets), "text"), features, sampling
    )
    assert_rows_equal(ranked, brute_force_importance(docs, targets, features, sampling))


def test_resampling_selects_on_topic_documents_and_preserves_columns(draw):
    topic = random_words(draw, 50)
    rows = [
        (n, " ".join(random_words(draw, 30) if n % 10 else draw.sample(topic, 30)))
        for n in range(60)
    ]
    docs = documents(rows)
    sampled = resample_documents(docs, documents([(" ".join(topic * 20),)], "text"))
    assert sampled.columns == docs.columns
    assert_rows_equal(sampled.select("doc_id", "text"), rows[::10])


def test_empty_source_or_target():
    docs = [(1, "one word too few")]
    assert_rows_equal(
        rank_by_importance(documents(docs), documents([])),
        brute_force_importance(docs, []),
    )
    assert rank_by_importance(documents([]), documents(docs)).isEmpty()


def test_ranks_match_brute_force_on_sample_tables(spark, sample_tables):
    docs = pq.read_table(f"{sample_tables}/documents.parquet").to_pydict()
    targets = pq.read_table(f"{sample_tables}/benchmark.parquet")["text"].to_pylist()
    result = importance_ranks(spark, sample_tables)
    assert {dtype for _, dtype in result.dtypes} == {"bigint"}
    assert_rows_equal(
        result, brute_force_importance(list(zip(docs["doc_id"], docs["text"])), targets)
    )
