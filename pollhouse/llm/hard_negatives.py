"""Hard negative mining: find differently labelled rows that score close to an anchor's positives.

The search is exact. Anchors and rows are each hash-partitioned into blocks by id, which avoids skew
from frequent labels or vectors, and each task processes one block of each. A task bounds every
score using the rows' sign-bit codes (:mod:`pollhouse.llm.bit_codes`), computes exact scores only
for candidates that can still reach the top k, and emits only its local top k.

Anchor blocks are processed sequentially, and each releases its shuffle data. Runtime is
proportional to anchors times rows, but working storage stays a small multiple of the input size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from pollhouse.llm.arrays import to_list_array
from pollhouse.llm.bit_codes import WORD_BITS, BinaryCodes, random_rotation
from pollhouse.operators.filters import filled
from pollhouse.operators.latest import top_n_per_group
from pollhouse.operators.projection import union_by_name
from pollhouse.sources.scratch import Stage, staging, stored

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
# Per requested result, score this many top candidates first to tighten the pruning threshold.
_INITIAL_BATCH_SIZE = 16
_SEARCH_RESULT_SCHEMA = "anchor_id long, window int, vec_id long, score long"


@dataclass(frozen=True)
class MiningConfig:
    """Configuration for hard negative mining.

    Attributes:
        positives: Number of same-label rows to pair with each anchor.
        negatives: Maximum number of negatives per anchor-positive pair.
        margin: Minimum and maximum score of a negative, as percentages of the positive's score. The
            upper bound excludes rows so similar that they are likely to be mislabelled positives.
        scale: Quantization factor. Components are scaled and floored so that scores are exact.
        block_rows: Approximate number of rows per task.
        block_anchors: Approximate number of anchors searched at a time.
        code_bits: Minimum code length; a code always has at least one bit per dimension. Longer
            codes are more expensive to compare but prune more rows.
        seed: Rotation seed. Like the block sizes and ``code_bits``, it never affects the result.
    """

    positives: int = 5
    negatives: int = 10
    margin: tuple[int, int] = (30, 90)
    scale: float = 256
    block_rows: int = 16_384
    block_anchors: int = 4_096
    code_bits: int = 512
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.positives, self.negatives, self.block_rows) < 1:
            raise ValueError(
                "positives, negatives and block_rows have to be at least 1"
            )
        if not 0 <= self.margin[0] <= self.margin[1] <= 100:
            raise ValueError("the margin has to be a range of percentages")


def _to_padded_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert integer lists to a zero-padded matrix with one row per list."""
    lengths = pc.list_value_length(lists).to_numpy()
    matrix = np.zeros((len(lengths), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(lists).to_numpy()
    return matrix


def downcast_integers(vectors: np.ndarray) -> np.ndarray:
    """Cast to the narrowest integer dtype that holds all values, which speeds up gathers."""
    return vectors.astype(
        np.min_scalar_type(min(vectors.min(initial=0), ~vectors.max(initial=0)))
    )


class IndexBlock(NamedTuple):
    """The ids, quantized vectors and binary codes of the rows searched by one task."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: BinaryCodes
    rotation: np.ndarray

    def take(self, rows: np.ndarray) -> IndexBlock:
        """Return a new block containing only the given rows."""
        return IndexBlock(
            self.ids[rows], self.vectors[rows], self.codes.take(rows), self.rotation
        )

    def scores(self, anchor: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Compute exact inner products with the anchor, clamped to the int64 range."""
        if self.codes.norm[rows].max(initial=0) * np.linalg.norm(anchor) < _HIGHEST / 2:
            return np.einsum(
                "ij,j->i", self.vectors.take(rows, axis=0), anchor, dtype=np.int64
            )
        bigint_scores = self.vectors[rows].astype(object) @ anchor.astype(object)
        return bigint_scores.clip(_LOWEST, _HIGHEST).astype(np.int64)

    def best(
        self,
        anchor: np.ndarray,
        rows: np.ndarray,
        windows: list[list[int]],
        wanted: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the ids and scores of the top ``wanted`` rows in each inclusive score window."""
        lower, upper = (
            bound[rows] for bound in self.codes.intervals(anchor @ self.rotation)
        )
        scores = np.zeros(len(rows), np.int64)
        is_scored = np.zeros(len(rows), bool)

        def compute_scores(indices: np.ndarray) -> None:
            scores[indices], is_scored[indices] = (
                self.scores(anchor, rows[indices]),
                True,
            )

        def find_candidates(min_score: int, max_score: int) -> np.ndarray:
            return np.flatnonzero(
                ~is_scored & (upper >= min_score) & (lower <= max_score)
            )

        def select_top_k(min_score: int, max_score: int) -> np.ndarray:
            matches = np.flatnonzero(
                is_scored & (scores >= min_score) & (scores <= max_score)
            )
            if len(matches) > wanted:
                matches = matches[
                    scores[matches] >= np.partition(scores[matches], -wanted)[-wanted]
                ]
            return matches[
                np.lexsort((self.ids[rows[matches]], ~scores[matches]))[:wanted]
            ]

        batch_size = _INITIAL_BATCH_SIZE * wanted
        for min_score, max_score in windows:
            # Windows overlap, so rows scored for one usually set the next one's pruning threshold.
            if len(top_k := select_top_k(min_score, max_score)) < wanted:
                if (
                    len(candidates := find_candidates(min_score, max_score))
                    > batch_size
                ):
                    candidates = candidates[
                        np.argpartition(
                            lower[candidates] + upper[candidates], -batch_size
                        )[-batch_size:]
                    ]
                compute_scores(candidates)
                top_k = select_top_k(min_score, max_score)
            if len(top_k) == wanted:
                min_score = int(scores[top_k[-1]])
            compute_scores(find_candidates(min_score, max_score))
            top_k = select_top_k(min_score, max_score)
            yield self.ids[rows[top_k]], scores[top_k]


def _quantize_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: float
) -> DataFrame:
    """Drop invalid rows, quantize embeddings to an integer ``vector`` and deduplicate by id."""
    input_df = embeddings.select(
        F.col("vec_id").cast("long"),
        "label",
        F.col("embedding").cast("array<double>"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    valid_df = filled(input_df, "vec_id", "label").where(
        F.forall("embedding", lambda x: F.abs(x) < math.inf)
    )
    vector = F.transform("embedding", lambda x: F.floor(x * float(scale))).alias(
        "vector"
    )
    max_row = F.max(F.struct("label", vector, "is_anchor")).alias("row")
    return valid_df.groupBy("vec_id").agg(max_row).select("vec_id", "row.*")


def _add_binary_codes(df: DataFrame, rotation: np.ndarray) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits, *scalar_fields = BinaryCodes.of(
                _to_padded_matrix(batch["vector"], len(rotation)), rotation
            )
            words = to_list_array(
                bits.view(np.int64).ravel(), np.arange(len(bits) + 1) * bits.shape[1]
            )
            for name, values in zip(BinaryCodes._fields, (words, *scalar_fields)):
                batch = batch.append_column(name, values)
            yield batch

    code_types = dict.fromkeys(BinaryCodes._fields, "double") | {"bits": "array<long>"}
    template_df = df.withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in code_types.items()}
    )
    return df.mapInArrow(encode, template_df.schema)


def _block_id(n_blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int")


@dataclass(frozen=True)
class _Index:
    """The encoded rows and the number of blocks they are hash-partitioned into."""

    rows: DataFrame
    rotation: np.ndarray
    blocks: int

    def search(self, anchors: DataFrame, same_label: bool, wanted: int) -> DataFrame:
        """Return the top ``wanted`` non-self matches per anchor and window, by ``position``."""
        rotation, (dimension, code_bits) = self.rotation, self.rotation.shape

        def search_blocks(queries: pa.Table, candidates: pa.Table) -> pa.Table:
            bits = _to_padded_matrix(candidates["bits"], code_bits // WORD_BITS).view(
                np.uint64
            )
            codes = BinaryCodes(
                bits, *(candidates[name].to_numpy() for name in BinaryCodes._fields[1:])
            )
            ids = candidates["vec_id"].to_numpy()
            vectors = _to_padded_matrix(candidates["vector"], dimension)
            block = IndexBlock(ids, downcast_integers(vectors), codes, rotation)
            query_labels, labels = (
                pc.index_in(table["label"], pc.unique(candidates["label"]))
                .fill_null(-1)
                .to_numpy()
                for table in (queries, candidates)
            )
            matches = [np.zeros((4, 0), np.int64)]
            query_ids = queries["vec_id"].to_numpy()
            query_vectors = _to_padded_matrix(queries["vector"], dimension)
            windows = queries["windows"].to_pylist()
            for label in np.unique(query_labels):
                eligible = block.take(np.flatnonzero((labels == label) == same_label))
                for query_idx in np.flatnonzero(query_labels == label):
                    other_rows = np.flatnonzero(eligible.ids != query_ids[query_idx])
                    results = eligible.best(
                        query_vectors[query_idx], other_rows, windows[query_idx], wanted
                    )
                    for window_id, top_k in enumerate(results):
                        matches.append(
                            np.stack(
                                np.broadcast_arrays(
                                    query_ids[query_idx], window_id, *top_k
                                )
                            )
                        )
            anchor_ids, window_ids, vec_ids, scores = np.concatenate(matches, axis=1)
            columns = [anchor_ids, window_ids.astype(np.int32), vec_ids, scores]
            return pa.table(columns, ["anchor_id", "window", "vec_id", "score"])

        def group_by_block(df: DataFrame, block_id: Column) -> GroupedData:
            # Blocks are small but compute-heavy, so Spark must not coalesce partitions by size.
            partitioned_df = df.withColumn("block", block_id).repartitionById(
                self.blocks, "block"
            )
            return partitioned_df.groupBy("block")

        query_groups = group_by_block(
            anchors, F.explode(F.sequence(F.lit(0), F.lit(self.blocks - 1)))
        )
        candidate_groups = group_by_block(self.rows, _block_id(self.blocks))
        matches_df = query_groups.cogroup(candidate_groups).applyInArrow(
            search_blocks, _SEARCH_RESULT_SCHEMA
        )
        return top_n_per_group(
            matches_df, ["anchor_id", "window"], [F.desc("score"), "vec_id"], wanted
        )


def _margin_window(score: Column, margin: tuple[int, int]) -> Column:
    min_score, max_score = (
        score.cast("decimal(20,0)") * percent / 100 for percent in margin
    )
    return F.array(F.ceil(min_score), F.floor(max_score)).cast("array<long>")


def _build_triplets(
    index: _Index, anchors: DataFrame, config: MiningConfig, stage: Stage
) -> DataFrame:
    unbounded_anchors = anchors.withColumn(
        "windows", F.array(F.array(F.lit(_LOWEST), F.lit(_HIGHEST)))
    )
    positives = stage(
        index.search(
            unbounded_anchors, same_label=True, wanted=config.positives
        ).select(
            "anchor_id",
            (F.col("position") - 1).alias("window"),
            F.col("vec_id").alias("positive_id"),
            F.col("score").alias("positive_score"),
        )
    )
    sorted_scores = F.sort_array(F.collect_list("positive_score"), asc=False)
    margins = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.transform(
            sorted_scores, lambda score: _margin_window(score, config.margin)
        ).alias("windows")
    )
    bounded_anchors = anchors.join(margins, "vec_id")
    negatives = index.search(bounded_anchors, same_label=False, wanted=config.negatives)
    return negatives.join(positives, ["anchor_id", "window"]).select(
        "anchor_id",
        "positive_id",
        F.col("position").alias("rank"),
        F.col("vec_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine training triplets from rows with ``vec_id``, ``embedding`` and ``label`` columns.

    Scores are inner products of quantized vectors, ranked in descending order with ties broken by
    ascending id. An anchor's positives are the top rows with the same label, excluding itself. A
    pair's negatives are the top rows with a different label within the margin. Returns
    ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``; pairs without negatives are omitted.

    Rows with a null id, label or vector, or with a null or non-finite component, are dropped. Rows
    are deduplicated by id, keeping the greatest label and vector. Shorter vectors are zero-padded,
    and values are clamped to the int64 range. Other columns are used only to evaluate
    ``is_anchor``, where null is treated as false. Empty input returns an empty DataFrame.
    """
    with staging(embeddings.sparkSession) as stage:
        quantized_df = stage(_quantize_embeddings(embeddings, is_anchor, config.scale))
        size_aggs = F.max(F.size("vector")), F.count("*"), F.count_if("is_anchor")
        dimension, n_rows, n_anchors = quantized_df.agg(*size_aggs).first()
        rotation = random_rotation(dimension or 1, config.code_bits, config.seed)
        encoded_df = stage(_add_binary_codes(quantized_df.drop("is_anchor"), rotation))
        index = _Index(encoded_df, rotation, math.ceil(n_rows / config.block_rows) or 1)

        anchors = quantized_df.where("is_anchor")
        n_anchor_blocks = math.ceil(n_anchors / config.block_anchors) or 1
        anchor_blocks = (
            anchors.where(_block_id(n_anchor_blocks) == i)
            for i in range(n_anchor_blocks)
        )
        return union_by_name(
            *(
                stored(_build_triplets(index, block, config, stage))
                for block in anchor_blocks
            )
        )
