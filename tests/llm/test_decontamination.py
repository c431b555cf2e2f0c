"""Tests for benchmark leak detection, checked against a reference edit distance implementation."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shopwatch.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    substring_edit_distance,
)
from tests.llm.support import make_corpus, extra_columns_preserved, random_text
from tests.support import make_df, collect_rows

BENCHMARK_ITEM = "Which of the seven made-up rivers flows north in winter?"


def reference_edit_distance(pattern: str, text: str) -> int:
    offsets = np.arange(len(text) + 1)
    text_chars = np.array(list(text), "U1")
    row = np.zeros(len(text) + 1, int)
    for pattern_char in pattern:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (text_chars != pattern_char))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row.min())


def add_typos(rng: random.Random, text: str, n_edits: int) -> str:
    """Return `text` with random character deletions, substitutions and insertions."""
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "x", "š" + text[pos]]) + text[pos + 1 :]
    return " ".join(text.split())


def make_benchmark(spark, *items):
    return make_df(spark, "item_id long, text string", items)


@settings(database=None, deadline=None)
@given(st.text("abé", min_size=1, max_size=90), st.text("abé", max_size=120))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert substring_edit_distance(pattern, text) == reference_edit_distance(
        pattern, text
    )


@pytest.mark.parametrize(
    ("rate", "shard_bytes"), [(0.1, 10**6), (0.25, 700), (0.0, 10**6)]
)
def test_finds_exactly_the_items_within_edit_distance_threshold(
    spark, rate, shard_bytes
):
    rng = random.Random(1)
    items = [random_text(rng, n_words) for n_words in (8, 9, 12, 20, 30, 45, 60)] + [
        "la " * 20 + "la"
    ]
    texts = []
    for item in items * 12:
        n_edits = rng.randint(0, int(len(item) * rate * 1.6) + 1)
        padding = [random_text(rng, rng.choice([0, 15])) for _ in range(2)]
        texts.append(
            f"{padding[0]} {add_typos(rng, item, n_edits)} {padding[1]}".strip()
        )
    expected = [
        (doc_id, item_id, distance)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (distance := reference_edit_distance(item, text)) <= len(item) * rate
    ]
    assert 20 < len(expected) < len(texts)
    docs = make_corpus(spark, enumerate(texts))
    benchmark = make_benchmark(spark, *enumerate(items))
    leaks_df = find_leaks(docs, benchmark, rate, shard_bytes=shard_bytes)
    assert collect_rows(leaks_df.selectExpr("doc_id", "inline(leaks)")) == expected


def test_handles_edge_case_documents_and_items(spark):
    long_text = random_text(random.Random(2), 400_000) + " " + BENCHMARK_ITEM
    unnormalised_text = BENCHMARK_ITEM.upper().replace(" ", " \n\t")
    rows = [
        (1, None),
        (2, ""),
        (None, BENCHMARK_ITEM),
        (3, unnormalised_text),
        (3, unnormalised_text),
        (4, long_text),
    ]
    rows += [(5, "yes")]
    docs = make_corpus(spark, rows).selectExpr("*", "'mine' AS leaks")
    items = [
        (7, BENCHMARK_ITEM),
        (7, BENCHMARK_ITEM + "!"),
        (None, BENCHMARK_ITEM),
        (8, None),
        (9, ""),
        (10, "yes"),
    ]
    benchmark = make_benchmark(spark, *items)
    leaks_df = find_leaks(docs, benchmark).selectExpr("doc_id", "inline(leaks)")
    contaminated_ids = [None, 3, 3, 4]
    expected = [
        (doc_id, item_id, 0) for doc_id in contaminated_ids for item_id in (None, 7)
    ] + [(5, 10, 0)]
    assert sorted(map(str, collect_rows(leaks_df))) == sorted(map(str, expected))
    clean_df = drop_contaminated(docs, benchmark)
    assert collect_rows(clean_df, "doc_id", "leaks") == [(1, "mine"), (2, "mine")]
    assert clean_df.columns == docs.columns and extra_columns_preserved(clean_df)


def test_short_items_match_exactly_at_word_boundaries(spark):
    # All items and texts are synthetic, including the misspelt ones.
    items = [
        "Who built Zuba?",
        "red ant",
        "哪条河向北流",
        "どの川が長い",
        "7",
        "แม่น้ำ",
        " \n",
        BENCHMARK_ITEM,
    ]
    cases = [
        ("Quiz:WHO  built\nZuba?Nobody.", [0]),
        ("Who built Zuca?", []),
        ("red ant", [1]),
        ("a bored ant, red antlers and a red ant\N{COMBINING CARON}", []),
        ("a bored ant (red ant)", [1]),
        ("请问哪条河向北流呢", [2]),
        ("Q7どの川が長いですか", [3]),
        ("第7题", [4]),
        ("17 or 71", []),
        ("ดูแม่น้ำสายนี้", [5]),
        (f"7. {BENCHMARK_ITEM[:-3]}", [4, 7]),
        ("", []),
    ]
    docs = make_corpus(spark, enumerate(text for text, _ in cases))
    benchmark = make_benchmark(spark, *enumerate(items))
    doc_leaks = collect_rows(find_leaks(docs, benchmark), "doc_id", "leaks.item_id")
    assert doc_leaks == list(enumerate(leaks for _, leaks in cases))
    clean_rows = collect_rows(drop_contaminated(docs, benchmark), "doc_id")
    assert clean_rows == [(doc_id,) for doc_id, leaks in doc_leaks if not leaks]


def test_fuzzy_matching_requires_at_least_thirty_characters(spark):
    # The second text is synthetic and deliberately misspelt.
    docs = make_corpus(
        spark,
        [(1, BENCHMARK_ITEM[:29]), (2, BENCHMARK_ITEM[:29].replace("seven", "sevem"))],
    )
    leaks_df = find_leaks(
        docs,
        make_benchmark(spark, (29, BENCHMARK_ITEM[:29]), (30, BENCHMARK_ITEM[:30])),
    )
    expected = [(1, 29, 0), (1, 30, 1), (2, 30, 2)]
    assert collect_rows(leaks_df.selectExpr("doc_id", "inline(leaks)")) == expected


def test_item_split_across_documents_is_not_a_leak(spark):
    docs = make_corpus(
        spark, [(1, BENCHMARK_ITEM[:28]), (2, BENCHMARK_ITEM[28:])] * 3, partitions=1
    )
    assert (
        drop_contaminated(docs, make_benchmark(spark, (1, BENCHMARK_ITEM))).count() == 6
    )


def test_handles_empty_corpus_and_empty_benchmark(spark):
    assert (
        find_leaks(
            make_corpus(spark, []), make_benchmark(spark, (1, BENCHMARK_ITEM))
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            make_corpus(spark, [(1, BENCHMARK_ITEM)]), make_benchmark(spark)
        ).count()
        == 1
    )
