"""Test Kneser-Ney smoothing against its definition and the toxicity classifier on held-out texts."""

import random
from collections import Counter

import numpy as np
import pytest

from shopwatch.llm.kneser_ney import DISCOUNT, SYMBOL_BITS, KneserNey
from shopwatch.llm.toxicity import compute_class_counts, fit_toxicity
from tests.llm.support import (
    make_corpus,
    extra_columns_preserved,
    random_text,
    random_word,
)
from tests.support import make_df, collect_rows

# Made-up insults.
STEMS = ["grolk", "snerf", "blarg"]
LABEL_SCHEMA = "doc_id long, toxic int"


def make_example_text(rng: random.Random, is_toxic: bool, n_words: int) -> str:
    insults = [
        rng.choice(STEMS) + random_word(rng)
        for _ in range(1 + n_words // 30)
        if is_toxic
    ]
    words = random_text(rng, n_words).split() + insults
    return " ".join(rng.sample(words, len(words)))


def kneser_ney(counts: Counter, ngram: tuple) -> float:
    continuation_counts = Counter(observed[1:] for observed in counts)
    lower_order_prob = (
        kneser_ney(continuation_counts, ngram[1:])
        if len(ngram) > 1
        else 2**-SYMBOL_BITS
    )
    successor_counts = [
        n for observed, n in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return lower_order_prob
    return (
        max(counts[ngram] - DISCOUNT, 0)
        + DISCOUNT * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


def pack_ngrams(ngrams: list[tuple]) -> np.ndarray:
    return np.array(ngrams) @ (1 << SYMBOL_BITS * np.arange(len(ngrams[0])))[::-1]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, make_example_text(rng, doc_id % 8 == 0, rng.randint(10, 150)))
        for doc_id in range(500)
    ]
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(500)] + [
        (None, 1),
        (1, None),
        (2, 0),
        (999, 1),
    ]
    docs = make_corpus(spark, [*rows, (None, "x"), (3, None), rows[8]])
    return fit_toxicity(docs, make_df(spark, LABEL_SCHEMA, labels), max_examples=400)


def test_both_models_match_interpolated_kneser_ney():
    class_counts = [
        Counter(zip(text, text[1:], text[2:])) for text in (b"abracadabra", b"barbara")
    ]
    ngrams = sorted(class_counts[0] | class_counts[1])
    count_matrix = np.array(
        [[counts[ngram] for counts in class_counts] for ngram in ngrams], float
    )
    models = KneserNey(pack_ngrams(ngrams), count_matrix, 2)
    for context in (b"ab", b"ar", b"xa", b"xy"):
        query_ngrams = [(*context, symbol) for symbol in range(2**SYMBOL_BITS)]
        actual = models.probabilities(pack_ngrams(query_ngrams))
        assert np.allclose(
            actual,
            [
                [kneser_ney(counts, ngram) for counts in class_counts]
                for ngram in query_ngrams
            ],
        )
        assert np.allclose(actual.sum(axis=0), 1)
        shared_symbol_models = KneserNey(
            pack_ngrams(ngrams), count_matrix, 2, shared=ord("a")
        )
        assert np.allclose(
            shared_symbol_models.probabilities(pack_ngrams(query_ngrams)).sum(axis=0), 1
        )


def test_only_discriminative_ngrams_keep_per_class_counts():
    # Three n-grams: a common one, one in 20 of 30 toxic examples, and one repeated in a single example.
    term_freqs = np.array([[300, 0, 0], [30, 20, 50]])
    doc_freqs = np.array([[300, 0, 0], [30, 20, 1]])
    counts = compute_class_counts(
        np.arange(3), term_freqs, doc_freqs, np.array([300, 30]), 15
    )
    assert counts.tolist() == [[330, 330], [0, 80], [50, 50]]


def test_classifies_held_out_texts(spark, model):
    rng = random.Random(2)
    docs = make_corpus(
        spark,
        [
            (doc_id, make_example_text(rng, doc_id < 100, rng.randint(10, 150)))
            for doc_id in range(400)
        ],
    )
    filtered_df = model.drop_toxic(docs, 0.3)
    retained_ids = [row.doc_id for row in filtered_df.collect()]
    assert (
        sum(doc_id < 100 for doc_id in retained_ids) <= 3
        and sum(doc_id >= 100 for doc_id in retained_ids) >= 297
    )
    assert filtered_df.columns == docs.columns


def test_small_training_set_still_ranks_toxic_texts_higher(spark):
    rng = random.Random(4)
    rows = [
        (doc_id, random_text(rng, 30) + " you grolk" * (doc_id % 10 == 0))
        for doc_id in range(130)
    ]
    docs = make_corpus(spark, rows)
    labels = [(doc_id, int(doc_id % 10 == 0)) for doc_id in range(30)]
    scored_df = fit_toxicity(docs, make_df(spark, LABEL_SCHEMA, labels)).score(docs)
    held_out = collect_rows(scored_df, "doc_id", "score")[30:]
    toxic_scores, clean_scores = (
        [score for doc_id, score in held_out if (doc_id % 10 == 0) == label]
        for label in (True, False)
    )
    assert min(toxic_scores) > np.median(clean_scores)


def test_handles_edge_case_rows(spark, model):
    rng = random.Random(3)
    clean_text = random_text(rng, 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, clean_text),
        (4, f"{clean_text} {'grolkka snerfmi ' * 6000}"),
    ]
    rows += [(None, "lo grolkka lo"), (5, "Lo, GROLKKA lo!"), (5, "Lo, GROLKKA lo!")]
    scored_df = model.score(
        make_corpus(spark, rows).selectExpr("*", "'x' AS score", "1 AS toxic")
    )
    (
        null_id,
        null_text,
        empty_text,
        long_clean,
        toxic_suffix,
        first_duplicate,
        second_duplicate,
    ) = (row[1] for row in collect_rows(scored_df, "doc_id", "score"))
    assert 0 <= null_text == empty_text < 0.3 and long_clean < 0.3 < toxic_suffix
    assert 0.3 < null_id == first_duplicate == second_duplicate <= 1
    assert extra_columns_preserved(scored_df)


@pytest.mark.parametrize(("labels", "score"), [([], 0), ([(1, 0)], 0), ([(1, 1)], 1)])
def test_scores_are_constant_when_a_class_is_missing(spark, labels, score):
    docs = make_corpus(spark, [(1, "a"), (2, "b")])
    scored_df = fit_toxicity(docs, make_df(spark, LABEL_SCHEMA, labels)).score(docs)
    assert [row.score for row in scored_df.collect()] == pytest.approx(
        [score] * 2, abs=1e-6
    )


def test_handles_one_example_per_class_and_empty_input(spark):
    docs = make_corpus(spark, [(1, "a"), (2, "b")])
    labels = make_df(spark, LABEL_SCHEMA, [(1, 0), (2, 1)])
    assert all(
        0 <= row.score <= 1 for row in fit_toxicity(docs, labels).score(docs).collect()
    )
    empty_df = make_corpus(spark, [])
    assert fit_toxicity(empty_df, labels).score(empty_df).collect() == []
