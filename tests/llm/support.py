"""Helpers for building small test corpora. All text is generated from random syllables."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

SYLLABLES = ["ka", "lo", "mi", "ne", "ru", "té", "sö", "pa", "vi", "do", "zu", "ba"]

# Names that the operators use for intermediate columns.
COLLIDING_COLUMNS = [
    "fields",
    "text_id",
    "Spans",
    "document",
    "numbers",
    "plan",
    "words",
    "version",
]


def random_word(rng: random.Random) -> str:
    return "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(random_word(rng) for _ in range(n_words))


def perturb_words(rng: random.Random, text: str, n_changes: int) -> str:
    """Return `text` with random word substitutions, deletions and insertions."""
    words = text.split(" ")
    for _ in range(n_changes):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [random_word(rng)] * rng.randint(
            len(words) < 2, 1
        )
    return " ".join(words)


def words_in(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def make_corpus(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a corpus from ``(doc_id, text)`` rows, with extra columns to expose name collisions."""
    docs = make_df(spark, "doc_id long, text string", rows).repartition(partitions)
    return docs.withColumns({name: F.lit("extra") for name in COLLIDING_COLUMNS})


def extra_columns_preserved(df: DataFrame) -> bool:
    return {
        value for row in df.select(COLLIDING_COLUMNS).collect() for value in row
    } == {"extra"}


def reference_components(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in node_ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(members) for node, members in components.items()}
