"""Small corpora for the tests. All their words and texts are made up."""

from __future__ import annotations

import random
from collections.abc import Hashable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.building import make_df

# Names that the operators use for their own working columns, and one that needs quoting.
CONFLICTING_COLUMNS = (
    "doc",
    "doc_key",
    "row",
    "item",
    "size",
    "score",
    "kept",
    "origin",
    "value",
    "a.b c",
)


def random_words(draw: random.Random, count: int) -> list[str]:
    """Random words, so many different ones that two draws share no run of them."""
    letters = "abcdeéfghiklmnñoprstu"
    return ["".join(draw.choices(letters, k=draw.randint(3, 8))) for _ in range(count)]


def replace_random_words(
    draw: random.Random, words: list[str], edits: int
) -> list[str]:
    """The words with so many of them replaced."""
    changed = list(words)
    for place, word in zip(
        draw.sample(range(len(words)), edits), random_words(draw, edits)
    ):
        changed[place] = word
    return changed


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    """The rows over several partitions, with extra columns whose names invite clashes."""
    return rows.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    ).repartition(3)


def documents(rows: Iterable[tuple], columns: str = "doc_id text") -> DataFrame:
    """A cluttered table of documents."""
    return with_conflicting_columns(
        make_df("doc_id long, text string, source string", rows, columns)
    )


def find_connected_components(
    members: Iterable[Hashable], links: Iterable[tuple]
) -> dict[Hashable, set]:
    """Each member's connected component."""
    groups = {member: {member} for member in members}
    for one, other in links:
        if groups[one] is not groups[other]:
            merged = groups[one] | groups[other]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def smallest_id(ids: Iterable[int | None]) -> int | None:
    """The smallest id, and null only if there is no other."""
    return min((each for each in ids if each is not None), default=None)


def to_arrow_texts(texts: Iterable[str]) -> pa.Array:
    """Texts as a task gets them."""
    return pa.array(texts, pa.string())
