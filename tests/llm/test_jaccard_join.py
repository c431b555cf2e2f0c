"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from shopwatch.llm.jaccard_join import (
    count_links,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from shopwatch.llm.shingle_groups import Group
from shopwatch.llm.similarity import Jaccard
from tests.llm.support import (
    make_corpus,
    extra_columns_preserved,
    reference_components,
    random_text,
    perturb_words,
    words_in,
)
from tests.support import sort_rows, collect_rows


def brute_force_near_duplicates(
    texts: list[str], width: int, threshold: str
) -> tuple[list, list]:
    """Return the expected rows for `cluster_near_duplicates` and `count_links`."""
    shingle_sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in map(words_in, texts)
    ]
    links = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(enumerate(shingle_sets), 2)
        if a & b and len(a & b) >= Fraction(threshold) * len(a | b)
    ]
    roots = reference_components(range(len(texts)), links)
    clusters = [
        (doc_id, len(shingles), roots[doc_id])
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    n_links = Counter(doc_id for link in links for doc_id in link)
    return clusters, [(doc_id, n_links[doc_id]) for doc_id in range(len(texts))]


@pytest.mark.parametrize(
    ("width", "threshold", "group_size"), [(3, "0.9", 4), (5, "0.8", 256)]
)
def test_clusters_and_link_counts_match_brute_force(
    spark, either_size, width, threshold, group_size
):
    rng = random.Random(width)
    texts, passage = [], random_text(rng, 60)
    for n_words in (1, 2, 4, 12, 40, 70, 150):
        original = random_text(rng, n_words)
        texts += [
            perturb_words(rng, original, rng.randint(0, 2 + n_words // 30))
            for _ in range(25)
        ]
    chain = [random_text(rng, 200)]
    for _ in range(40):
        chain.append(perturb_words(rng, chain[-1], 3))
    texts += chain + [
        f"{passage} {random_text(rng, rng.randint(0, 20))}".upper() for _ in range(25)
    ]
    rng.shuffle(texts)
    docs = make_corpus(spark, enumerate(texts))
    clusters_df = cluster_near_duplicates(
        docs, width, float(threshold), group_size, rarity_bits=10
    )
    link_counts_df = count_links(
        docs, width, float(threshold), group_size, rarity_bits=10
    )
    assert (
        collect_rows(clusters_df),
        collect_rows(link_counts_df),
    ) == brute_force_near_duplicates(texts, width, threshold)


def test_group_is_pruned_unless_its_union_meets_threshold(monkeypatch):
    def make_group(*shingle_sets):
        return Group.of(
            np.arange(len(shingle_sets)),
            [np.array(shingles, np.uint64) for shingles in shingle_sets],
        )

    target = make_group(range(9), range(20, 30))
    called_on_target = []
    original_restricted = Group._restricted
    monkeypatch.setattr(
        Group,
        "_restricted",
        lambda self, indices: called_on_target.append(self is target)
        or original_restricted(self, indices),
    )
    assert not make_group(range(2, 12)).links(
        target, Jaccard.at_least(0.9)
    ).any() and not any(called_on_target)
    assert make_group(range(10)).links(target, Jaccard.at_least(0.9)).tolist() == [
        [True, False]
    ]


def test_handles_edge_case_rows(spark):
    long_text = " ".join(map(str, range(300_000)))
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (None, "a b"),
        (5, "a b"),
        (6, "A\tb"),
    ]
    rows += [
        (5, "a b"),
        (7, "b a"),
        (8, "É"),
        (9, "é"),
        (10, long_text),
        (11, f"x {long_text}"),
    ]
    rows += [(12, "w" * 999 + "1"), (13, "w" * 999 + "2")]
    docs = make_corpus(spark, rows).selectExpr("*", "'mine' AS component_id")
    expected = [(doc_id, 0, doc_id) for doc_id in (1, 2, 3, 4)] + [
        (doc_id, 1, doc_id) for doc_id in (5, 5, 7, 8, 9, 12, 13)
    ]
    expected += [(None, 1, None), (6, 1, 5), (10, 299_996, 10), (11, 299_997, 10)]
    assert collect_rows(cluster_near_duplicates(docs)) == sort_rows(expected)
    deduped_df = drop_near_duplicates(docs)
    assert collect_rows(deduped_df, "doc_id") == [
        (doc_id,) for doc_id in (None, 1, 2, 3, 4, 5, 7, 8, 9, 10, 12, 13)
    ]
    assert deduped_df.columns == docs.columns and extra_columns_preserved(deduped_df)


def test_count_links_handles_edge_case_rows(spark):
    text = " ".join(map(str, range(50_000)))
    near_duplicate = " ".join(map(str, range(50_001)))
    rows = [
        (1, None),
        (2, ""),
        (None, text),
        (3, text),
        (3, text),
        (3, near_duplicate),
        (4, "alone"),
    ]
    docs = make_corpus(spark, rows).selectExpr(
        "*", "'mine' AS weight", "'mine' AS n_links"
    )
    assert collect_rows(count_links(docs)) == [
        (None, 0),
        (1, 0),
        (2, 0),
        *[(3, 2)] * 3,
        (4, 0),
    ]


def test_handles_empty_input(spark):
    assert count_links(make_corpus(spark, [])).collect() == []
    assert drop_near_duplicates(make_corpus(spark, [])).collect() == []
