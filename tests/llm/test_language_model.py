"""Test language model scores against a byte-level reference trie."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shopwatch.llm.language_model import score_texts
from tests.llm.support import make_corpus, random_text, words_in
from tests.support import sort_rows, collect_rows

COLUMNS = (
    "doc_id",
    "n_bytes",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
    "score",
)


def context_symbol_pairs(text: str | None, order: int) -> list[tuple[bytes, int]]:
    padded = b"\xff" * order + (text or "").encode() + b"\xfe"
    return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]


def build_trie(texts: list[str | None], order: int) -> dict[bytes, Counter]:
    trie = defaultdict(Counter)
    for text in texts:
        for context, symbol in context_symbol_pairs(text, order):
            for backoff in range(order + 1):
                trie[context[backoff:]][symbol] += 1
    return trie


def reference_probability(
    trie: dict[bytes, Counter], context: bytes, symbol: int
) -> float:
    escape_prob, excluded = 1.0, set()
    for backoff in range(len(context) + 1):
        symbol_counts = {
            s: n for s, n in trie[context[backoff:]].items() if s not in excluded
        }
        total = sum(symbol_counts.values()) + len(symbol_counts)
        if symbol in symbol_counts:
            return escape_prob * symbol_counts[symbol] / total
        escape_prob *= len(symbol_counts) / total if symbol_counts else 1
        excluded.update(symbol_counts)
    return escape_prob / (255 - len(excluded))


def expected_rows(rows: list[tuple], train_texts: list[str | None], order: int) -> list:
    trie = build_trie(train_texts, order)
    unigram_counts = Counter(
        token for text in train_texts for token in [*words_in(text), None]
    )
    denominator = unigram_counts.total() + len(unigram_counts) + 1
    results = []
    for doc_id, text in rows:
        token_freqs = [unigram_counts[token] for token in [*words_in(text), None]]
        base_score = sum(math.log10((count + 1) / denominator) for count in token_freqs)
        pair_counts = Counter(context_symbol_pairs(text, order))
        score = sum(
            n * math.log10(reference_probability(trie, *pair))
            for pair, n in pair_counts.items()
        )
        sizes = (
            pair_counts.total() - 1,
            len(token_freqs),
            sum(map(bool, token_freqs)),
            unigram_counts.total(),
        )
        results.append((doc_id, *sizes, base_score, score))
    return [
        (
            *exact_fields,
            pytest.approx(base_score, rel=1e-9),
            pytest.approx(score, rel=1e-9),
        )
        for *exact_fields, base_score, score in sort_rows(results)
    ]


def test_reference_probabilities_sum_to_one():
    trie = build_trie(["abracadabra", "cadence"], 3)
    for context in (b"abr", b"xca", b"xyz"):
        assert sum(
            reference_probability(trie, context, symbol) for symbol in range(255)
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [2, 4, 6])
def test_scores_match_reference_across_multiple_blocks(spark, order):
    rng = random.Random(order)
    rows = [(doc_id, random_text(rng, rng.randint(0, 40))) for doc_id in range(60)]
    rows += [(60, "Never seen: 漢字 KA ka\tlo\r\n"), (61, "x" * 70 + " " + "x" * 71)]
    scored_df = score_texts(
        make_corpus(spark, rows), F.col("doc_id") % 3 != 0, order, block_bytes=1500
    )
    train_texts = [text for doc_id, text in rows if doc_id % 3]
    assert collect_rows(scored_df, *COLUMNS) == expected_rows(rows, train_texts, order)


def test_handles_edge_case_rows(spark):
    rows = [
        (None, "b a"),
        (1, None),
        (2, ""),
        (3, "a b"),
        (3, "a b"),
        (4, "la li " * 100_000),
    ]
    docs = make_corpus(spark, rows).selectExpr("*", "0 AS trains", "0 AS score")
    scored_df = score_texts(docs, F.col("doc_id") > 0)
    assert collect_rows(scored_df, *COLUMNS) == expected_rows(
        rows, [text for _, text in rows[1:]], 4
    )


def test_handles_empty_training_set_and_empty_input(spark):
    (row,) = score_texts(make_corpus(spark, [(1, "abc")]), F.lit(False)).collect()
    assert (row.bits_per_byte, row.base_score) == (pytest.approx(math.log2(255)), 0)
    assert score_texts(make_corpus(spark, [])).collect() == []
