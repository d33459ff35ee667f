"""Corpus preprocessing pipeline: toxicity filtering, deduplication, source mixing and tokenisation.

Each stage takes a session, the previous stage's output, and the input table directory. All but the
last return rows of ``documents`` unchanged, including any extra columns. In every stage, null text
is treated as empty, long text is not truncated, a null source is its own group, null ids rank last
in tie-breaks, and empty input gives empty output. Exact deduplication also removes duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pollhouse.llm.bpe import Vocabulary, encode
from pollhouse.llm.documents import read_table
from pollhouse.llm.exact_dedup import drop_exact_duplicates
from pollhouse.llm.mixing import mix_documents
from pollhouse.llm.near_dedup import drop_near_duplicates
from pollhouse.llm.toxicity import drop_toxic, fit_toxicity, training_labels
from pollhouse.sources.scratch import staging, stored


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop toxic rows. Empty texts are kept."""
    model = fit_toxicity(
        read_table(spark, sf_dir, "documents"), training_labels(spark, sf_dir)
    )
    return drop_toxic(docs, model)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target proportion. Empty texts are dropped."""
    return mix_documents(docs)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each document, returning ``doc_id``, ``token_ids`` and ``n_tokens``."""
    return encode(docs, Vocabulary())


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("bpe_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with staging(spark) as materialize:
        for stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir))
