"""Mix data sources to target weights using Sainte-Lague apportionment.

Each source is treated as a stream: its documents in seeded random order, repeated for each epoch
and split into blocks with a fixed word count. The full blocks of the mix are the seats, allocated
to sources by the highest quotient ``blocks / (2 * seats + 1)``. Consecutive seats form a shard, so
every shard has an integer quota per source. A seeded permutation selects the blocks for each quota.

The length of each stream is apportioned the same way, but in words. A source smaller than one block
therefore still gets its share, as a final partial block in a pseudo-randomly chosen shard.

Per-source state is kept in DataFrames, so any number of sources and heavy skew are supported.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollhouse.llm.documents import doc_key, map_texts, packed, read_table
from pollhouse.llm.ordering import add_shuffled_offsets
from pollhouse.operators.joins import lookup_join
from pollhouse.operators.running import number_rows
from pollhouse.sources.scratch import stored

# Primes larger than any block count, so modular multiplication by any of them permutes the blocks.
_STRIDES = (2**61 - 1, 2**62 - 57, 2**60 - 93, 2**59 - 55)


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix.

    Attributes:
        weights: A DataFrame of ``source`` and ``weight``, or a tuple of weights assigned
            round-robin to the sources in code point order, nulls last. Sources without a positive
            weight are excluded.
        volume: Size of the mix, as a multiple of the corpus size.
        max_epochs: Maximum number of times each word may be used. If a source hits this limit, its
            shortfall is redistributed among the other sources by weight.
    """

    weights: DataFrame | tuple[float, ...] = (3, 1, 2)
    volume: float = 1.5
    max_epochs: int = 2
    block_words: int = 64
    shards: int = 8
    seed: int = 0


def _null_safe_source_key(source_col: str = "source") -> Column:
    """Build a null-safe join key that treats null as a regular source and sorts it last."""
    name = F.col(source_col).cast("string")
    return F.struct(name.isNull().alias("unnamed"), name.alias("source")).alias(
        "origin"
    )


def _count_words(texts: pa.Array) -> list:
    trimmed = pc.ascii_trim_whitespace(texts)
    word_counts = pc.list_value_length(pc.ascii_split_whitespace(trimmed))
    return [pc.if_else(pc.equal(trimmed, ""), 0, word_counts)]


def _add_weights(
    sources: DataFrame, weights: DataFrame | tuple[float, ...]
) -> DataFrame:
    if isinstance(weights, DataFrame):
        weights_df = weights.groupBy(_null_safe_source_key()).agg(
            F.sum("weight").alias("weight")
        )
        sources = sources.join(weights_df, "origin", "left")
        weight = F.col("weight")
    else:
        sources = number_rows(sources, [], ["origin"], "rank")
        weight = F.array(*map(F.lit, weights))[
            ((F.col("rank") - 1) % len(weights)).cast("int")
        ]
    weight = F.greatest(F.nanvl(weight.cast("double"), F.lit(0.0)), F.lit(0.0))
    return sources.select("origin", "source_size", weight.alias("weight"))


def _add_targets(sources: DataFrame, config: MixConfig) -> tuple[DataFrame, float]:
    """Return the sources with a ``target`` word count column, and the sum of all targets.

    Iteratively raises the words per unit of weight until no more sources hit their epoch limit.
    """
    weight = F.col("weight")
    limit = F.col("source_size") * float(config.max_epochs)
    rate, prev_num_exhausted = 0.0, -1
    while True:
        exhausted = (weight > 0) & (weight * rate >= limit)
        target = F.least(weight * rate, limit)
        remaining = F.sum("source_size") * config.volume - F.sum(
            limit * exhausted.cast("int")
        )
        num_exhausted, total, next_rate = sources.agg(
            F.count_if(exhausted),
            F.sum(target),
            F.try_divide(remaining, F.sum(F.when(~exhausted, weight))),
        ).first()
        if num_exhausted <= prev_num_exhausted or next_rate is None:
            return sources.withColumn("target", target), total or 0.0
        rate = next_rate
        prev_num_exhausted = num_exhausted


def apportion(parties: DataFrame, house_sizes: list[int]) -> DataFrame:
    """Return each ``party`` with an array of its Sainte-Lague ``seats``, one entry per house size.

    Each party needs positive ``votes`` and a seat cap, ``most``, that is at least its proportional
    share rounded up. Ties go to the party that sorts first. With ``n`` parties, quotients above the
    divisor for a house with ``n`` fewer seats always win, and those below the divisor for a house
    with ``n`` more seats always lose, so only the quotients in between are ranked.
    """
    margin, total_votes = parties.agg(F.count("*"), F.sum("votes")).first()

    def seats_at(size: Column, rounding: float) -> Column:
        seats = F.floor(
            F.try_divide(F.col("votes") * size, F.lit(total_votes or 0.0)) + rounding
        )
        return F.least(F.greatest(seats, F.lit(0)), "most")

    bounds = parties.select(
        "*", F.posexplode(F.lit(house_sizes)).alias("house", "size")
    ).withColumns(
        {
            "sure": seats_at(F.col("size") - margin, 0.5),
            "best": seats_at(F.col("size") + margin, 1),
        }
    )
    allocated = dict(bounds.groupBy("house").agg(F.sum("sure")).collect())
    vacant = F.lit(
        [size - allocated.get(house, 0) for house, size in enumerate(house_sizes)]
    )
    contested = bounds.where(F.col("best") > F.col("sure")).select(
        "house",
        "party",
        "votes",
        F.explode(F.sequence("sure", F.col("best") - 1)).alias("held"),
    )
    quotients = contested.withColumn(
        "quotient", F.col("votes") / (2 * F.col("held") + 1)
    )
    ranked = number_rows(quotients, ["house"], [F.desc("quotient"), "party"], "rank")
    won = ranked.where(F.col("rank") <= vacant[F.col("house")]).select(
        "house", "party", F.lit(1)
    )
    seats = bounds.select("house", "party", "sure").union(won)
    seats = seats.groupBy("party", "house").agg(F.sum("sure").alias("seats"))
    by_house = F.sort_array(F.collect_list(F.struct("house", "seats")))
    return seats.groupBy("party").agg(by_house.seats.alias("seats"))


def _apportion_sources(
    sources: DataFrame, votes: Column, max_seats: Column, house_sizes: list[int]
) -> DataFrame:
    """Add a ``seats`` column, which is null for sources with no votes."""
    parties = sources.select("origin", votes, max_seats).toDF("party", "votes", "most")
    seats = apportion(parties.where(F.col("votes") > 0), house_sizes)
    return sources.join(seats.withColumnRenamed("party", "origin"), "origin", "left")


def _add_stream_offsets(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Add each row's ``start`` offset in its source's stream and the stream's ``used`` length."""
    rows = stored(
        map_texts(docs, [doc_key(), _null_safe_source_key()], _count_words, "size long")
    )
    sources = rows.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources, total = _add_targets(stored(_add_weights(sources, config.weights)), config)

    max_words = F.col("source_size") * config.max_epochs
    word_quotas = _apportion_sources(
        sources, F.col("target"), max_words, [math.floor(round(total, 3))]
    )
    used = F.coalesce(F.element_at("seats", 1), F.lit(0))
    blocks = F.floor(used / config.block_words)
    sources = stored(
        word_quotas.withColumns({"used": used, "blocks": blocks}).drop("seats")
    )

    total_blocks = sources.agg(F.sum("blocks")).first()[0] or 0
    shard_ends = [
        total_blocks * (shard + 1) // config.shards for shard in range(config.shards)
    ]
    quotas = _apportion_sources(
        sources, F.col("blocks").cast("double"), F.col("blocks"), shard_ends
    )
    with_offsets = add_shuffled_offsets(
        rows, "origin", ["doc_key"], F.col("size"), "start", config.seed
    )
    return lookup_join(with_offsets, stored(quotas), ["origin"])


def _epoch_ranges(config: MixConfig) -> Column:
    """Build an array of ``(epoch, begin, end)`` stream ranges, one per epoch that uses the row."""

    def build_range(epoch: Column) -> Column:
        begin = F.col("start") + epoch * F.col("source_size")
        end = F.least(begin + F.col("size"), "used")
        return F.struct(epoch.alias("epoch"), begin.alias("begin"), end.alias("end"))

    epochs = F.sequence(F.lit(0), F.lit(config.max_epochs - 1))
    return F.filter(
        F.transform(epochs, build_range), lambda span: span.end > span.begin
    )


def _split_ranges_by_block(config: MixConfig) -> Column:
    """Split a row's epoch ranges at block boundaries and tag each piece with its block's shard."""
    source_hash = F.xxhash64(F.lit(config.seed), "origin")
    block_size = config.block_words
    stride = F.lit(list(_STRIDES))[F.pmod(source_hash, len(_STRIDES)).cast("int")].cast(
        "decimal(19)"
    )

    def build_piece(span: Column, block: Column) -> Column:
        seat = F.pmod(block * stride + source_hash, "blocks").cast("long")
        begin = F.greatest(span.begin, block * block_size)
        end = F.least(span.end, (block + 1) * block_size)
        # Quotas are cumulative, so the shard is the seat's insertion index among the quota ends.
        ends = F.sort_array(
            F.array_append(F.transform("seats", lambda n: 2 * n), 2 * seat + 1)
        )
        shard = F.when(
            block < F.col("blocks"), F.array_position(ends, 2 * seat + 1) - 1
        )
        return F.struct(
            shard.otherwise(F.pmod(source_hash, config.shards))
            .cast("int")
            .alias("shard"),
            block.alias("block"),
            (begin - span.begin).alias("first_word"),
            (end - begin).alias("words"),
        )

    def split_range(span: Column) -> Column:
        blocks = F.sequence(
            F.floor(span.begin / block_size), F.floor((span.end - 1) / block_size)
        )
        return F.transform(blocks, lambda block: build_piece(span, block))

    return F.flatten(F.transform(_epoch_ranges(config), split_range))


def plan_mix(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Plan which words of each document go to which shard of the mix.

    Returns each row's ``size`` in words, its source's ``source_size`` and ``target``, and its
    ``pieces``. A piece holds a ``shard``, a ``block`` of the source, and the number of the row's
    ``words`` in that block, starting at ``first_word``.

    Null is treated as a separate source. Texts with no words have no pieces, and duplicate rows
    count as separate documents. The plan is deterministic for the same rows and config.
    Texts are never truncated, extra columns are ignored, and empty input yields empty output.
    """
    return _add_stream_offsets(docs, config).select(
        "doc_key.doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        _split_ranges_by_block(config).alias("pieces"),
    )


def mix_documents(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return the mix from :func:`plan_mix` as whole rows, each repeated once per use.

    The document in which a source's last block ends is included if at least half of it is used.
    Texts with no words contribute nothing to the mix and are dropped.
    """
    included = F.filter(
        _epoch_ranges(config), lambda span: 2 * (span.end - span.begin) >= F.col("size")
    )
    occurrences = _add_stream_offsets(docs, config).select(
        "doc_key", "origin", F.explode(included)
    )
    originals = packed(docs).select("*", _null_safe_source_key("doc.source"))
    join_keys = ["doc_key", "origin"]
    return (
        originals.dropDuplicates(join_keys).join(occurrences, join_keys).select("doc.*")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words taken from each document for a mix of 150% of the corpus, weighted 3:1:2."""
    plan = plan_mix(read_table(spark, data_dir, "documents"))
    taken = F.aggregate(
        "pieces", F.lit(0).cast("long"), lambda acc, piece: acc + piece.words
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", taken.alias("taken"), "source"
    )
