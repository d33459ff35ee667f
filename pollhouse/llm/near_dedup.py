"""Near-duplicate detection using the weighted Jaccard similarity of word shingles.

Shingles are weighted by frequency, so a page that repeats one line a hundred times is not a
duplicate of that line. LSH banding of BagMinHash signatures generates candidate pairs, which are
then verified by their multiset overlap.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollhouse.llm.arrays import (
    RaggedArray,
    sizes_to_offsets,
    splitmix64,
    positions_within_lists,
)
from pollhouse.llm.bag_minhash import compute_bag_signatures
from pollhouse.llm.clustering import cluster_texts
from pollhouse.llm.documents import (
    doc_key,
    filter_kept_documents,
    read_table,
    doc_sort_key,
)
from pollhouse.llm.shingles import band_keys, min_bands_for_recall, count_shingles
from pollhouse.operators.joins import lookup_join


@dataclass(frozen=True)
class WeightedJaccard:
    """Weighted Jaccard similarity: ``sum(min(a, b)) / sum(max(a, b))`` over shingle counts.

    Attributes:
        recall: Minimum probability that a pair exactly at the threshold becomes a candidate.
            Determines the number of LSH bands (24 with the defaults).
    """

    threshold: float = 0.8
    shingle_words: int = 5
    band_rows: int = 5
    recall: float = 0.9999

    def elements(self, texts: pa.Array) -> RaggedArray:
        """Convert shingle multisets to sets by giving each occurrence its own hash."""
        bags, counts = count_shingles(texts, self.shingle_words)
        hashes = np.repeat(bags.values, counts) + splitmix64(
            positions_within_lists(counts).view(np.uint64)
        )
        return RaggedArray(hashes, sizes_to_offsets(counts)[bags.bounds])

    def buckets(self, texts: pa.Array) -> np.ndarray:
        """Return the LSH band keys of each text's signature."""
        num_hashes = self.band_rows * min_bands_for_recall(
            self.threshold, self.band_rows, self.recall
        )
        signatures = compute_bag_signatures(
            *count_shingles(texts, self.shingle_words), num_hashes
        )
        return band_keys(signatures, self.band_rows)


def find_near_duplicates(
    docs: DataFrame, measure: WeightedJaccard = WeightedJaccard()
) -> DataFrame:
    """Cluster similar texts into connected components and mark the lowest id in each as kept.

    Each row gets that id as ``class_id``, plus ``class_size`` and a ``kept`` flag. Matching ignores
    case and whitespace differences. A text shorter than one shingle only matches texts with the
    same words, and all texts with no words, including nulls, form one cluster. Exactly one row per
    cluster is kept, even if that row is duplicated or all ids are null.
    Texts are never truncated, extra columns are ignored, and empty input yields empty output.
    """
    clustered = cluster_texts(docs.select(doc_key().alias("item"), "text"), measure)
    cluster_stats = clustered.groupBy("cluster").agg(
        F.min(F.struct(doc_sort_key("item"), "row")).row.alias("keeper"),
        F.min("item.doc_id").alias("class_id"),
        F.count("*").alias("class_size"),
    )
    return lookup_join(clustered, cluster_stats, ["cluster"]).select(
        "item.doc_id",
        "class_id",
        "class_size",
        (F.col("row") == F.col("keeper")).alias("kept"),
        F.col("item").alias("doc_key"),
    )


def drop_near_duplicates(
    docs: DataFrame, measure: WeightedJaccard = WeightedJaccard()
) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicates`, with all their original columns."""
    return filter_kept_documents(docs, find_near_duplicates(docs, measure))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is kept."""
    return find_near_duplicates(read_table(spark, data_dir, "documents")).drop(
        "doc_key"
    )
