"""Test line deduplication against a brute-force comparison with all earlier lines."""

import random
from fractions import Fraction

import pytest

from shopwatch.llm.line_dedup import remove_similar_lines
from tests.llm.support import (
    make_corpus,
    extra_columns_preserved,
    random_text,
    perturb_words,
    words_in,
)
from tests.support import sort_rows, collect_rows


def reference_line_dedup(
    texts: list[str], threshold: str
) -> list[tuple[int, str, list[int]]]:
    seen = set()
    results = []
    min_similarity = Fraction(threshold)
    for doc_id, text in enumerate(texts):
        retained_lines, removed_indices = [], []
        for line_index, line in enumerate(text.split("\n")):
            words = frozenset(words_in(line))
            if words and any(
                len(words & other) >= min_similarity * len(words | other)
                for other in seen
            ):
                removed_indices.append(line_index)
            else:
                retained_lines.append(line)
            seen.add(words)
        results.append((doc_id, "\n".join(retained_lines), removed_indices))
    return results


@pytest.mark.parametrize("threshold", ["0.8", "0.5"])
def test_removed_lines_match_brute_force(spark, either_size, threshold):
    rng = random.Random(threshold)
    # The longer lines straddle the sizes at which the bitmap width increases.
    originals = [
        random_text(rng, n_words) for n_words in (1, 4, 5, 9, 10, 20, 40, 115, 250)
    ]

    def make_line() -> str:
        original = rng.choice(originals)
        n_edits = rng.randint(
            0, 1 + int(original.count(" ") * 1.5 * (1 - float(threshold)))
        )
        common_word_line = " ".join(rng.choices("abcdefghij", k=rng.randint(0, 9)))
        return (
            perturb_words(rng, original, n_edits)
            if rng.random() < 0.7
            else common_word_line
        )

    texts = [
        "\n".join(make_line() for _ in range(rng.randint(1, 8))) for _ in range(90)
    ]
    result = remove_similar_lines(
        make_corpus(spark, enumerate(texts)), float(threshold), rarity_bits=8
    )
    assert collect_rows(
        result, "doc_id", "text", "removed_lines"
    ) == reference_line_dedup(texts, threshold)


def test_threshold_is_inclusive_and_removed_lines_still_match_later_lines(spark):
    text = "a b c d\nD c B a a e\nb c d e\nb c d\n\n \n"
    result = remove_similar_lines(make_corpus(spark, [(1, text)]))
    assert collect_rows(result, "n_lines", "removed_lines") == [(7, [1, 2])]


def test_handles_edge_case_rows(spark):
    long_line = " ".join(map(str, range(30_000)))
    rows = [
        (None, "late one"),
        (9, "late one"),
        (-3, "first"),
        (1, None),
        (2, ""),
        (3, "first"),
    ]
    rows += [
        (4, "own\nown"),
        (4, "own\nown"),
        (5, long_line),
        (6, f"x {long_line}\nrest"),
    ]
    result = remove_similar_lines(
        make_corpus(spark, rows).selectExpr("*", "'x' AS n_lines")
    )
    expected = [
        (None, "", 1),
        (9, "late one", 1),
        (-3, "first", 1),
        (1, None, 0),
        (2, "", 1),
    ]
    expected += [
        (3, "", 1),
        (4, "own", 2),
        (4, "own", 2),
        (5, long_line, 1),
        (6, "rest", 2),
    ]
    assert collect_rows(result, "doc_id", "text", "n_lines") == sort_rows(expected)
    assert extra_columns_preserved(result)


def test_shared_line_is_kept_once_for_duplicate_doc_ids(spark):
    result = remove_similar_lines(make_corpus(spark, [(1, "both\nx"), (1, "both\ny")]))
    assert collect_rows(result, "removed_lines") == [([],), ([0],)]


@pytest.mark.parametrize("rows", [[], [(1, " \n")]])
def test_empty_or_whitespace_only_input_is_unchanged(spark, rows):
    assert (
        collect_rows(remove_similar_lines(make_corpus(spark, rows)), "doc_id", "text")
        == rows
    )
