"""Test repeated substring detection and removal against brute-force substring counts."""

import random
from collections import Counter, defaultdict

import pytest

from shopwatch.llm.repeats import remove_repeats, find_maximal_repeats
from shopwatch.llm.suffix_sieve import sparse_suffixes
from tests.llm.support import (
    make_corpus,
    extra_columns_preserved,
    random_text,
    perturb_words,
)
from tests.support import sort_rows, collect_rows


def make_repetitive_texts(seed: int) -> list[str]:
    """Generate exact and near duplicates, shared passages, and periodic and low-entropy strings."""
    rng = random.Random(seed)
    passages = [random_text(rng, n_words) for n_words in (3, 5, 12, 40)]
    texts = [
        perturb_words(rng, rng.choice(passages), rng.randint(0, 2)) for _ in range(25)
    ]
    texts += [
        f"{random_text(rng, 3)}{rng.choice(passages)}{random_text(rng, 2)}"
        for _ in range(20)
    ]
    texts += ["".join(rng.choices("ab", [6, 1], k=60)) for _ in range(6)]
    return [
        *texts,
        "a" * 45,
        "a" * 13,
        "xyz" * 30,
        "q" * 12,
        "r" * 13,
        random_text(rng, 30),
    ]


def reference_remove_repeats(
    texts: list[str | None], length: int
) -> list[tuple[bytes, int]]:
    encoded_texts = [(text or "").encode() for text in texts]
    substring_counts = Counter(
        data[i : i + length]
        for data in encoded_texts
        for i in range(len(data) - length + 1)
    )
    results = []
    for text in encoded_texts:
        removal_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if substring_counts[text[i : i + length]] > 1:
                removal_mask[i : i + length] = b"\1" * length
        retained_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results.append((retained_bytes, (b"\0" + removal_mask).count(b"\0\1")))
    return results


def reference_maximal_repeats(texts: list[str], min_length: int) -> list[tuple]:
    substring_index = defaultdict(list)
    for doc_id, text in enumerate(map(str.encode, texts)):
        for start in range(len(text)):
            for end in range(start + min_length, len(text) + 1):
                # Use unique sentinels so a document boundary never matches a byte or another boundary.
                neighbors = (
                    text[start - 1 : start] or object(),
                    text[end : end + 1] or object(),
                )
                substring_index[text[start:end]].append((doc_id, start, *neighbors))
    return sorted(
        (len(repeat), [occurrence[:2] for occurrence in occurrences])
        for repeat, occurrences in substring_index.items()
        if all(
            len({occurrence[side] for occurrence in occurrences}) > 1 for side in (2, 3)
        )
    )


@pytest.mark.parametrize(("length", "depth"), [(12, 4096), (21, 30)])
def test_removes_exactly_the_repeated_bytes(spark, either_size, length, depth):
    texts = make_repetitive_texts(length)
    deduped_df = remove_repeats(make_corpus(spark, enumerate(texts)), length, depth)
    actual = collect_rows(deduped_df.selectExpr("doc_id", "kept", "size(removed)"))
    assert [row[1:] for row in actual] == reference_remove_repeats(texts, length)


def test_finds_all_occurrences_of_maximal_repeats(spark, either_size):
    texts = make_repetitive_texts(5)
    groups = defaultdict(list)
    for repeat_id, length, *occurrence, is_maximal in collect_rows(
        find_maximal_repeats(make_corpus(spark, enumerate(texts)), 12)
    ):
        assert is_maximal
        groups[repeat_id, length].append(tuple(occurrence))
    actual = sorted(
        (length, occurrences) for (_, length), occurrences in groups.items()
    )
    assert actual == reference_maximal_repeats(texts, 12)


def test_repeat_longer_than_depth_is_split_into_covering_segments(spark):
    passage = random_text(random.Random(1), 60)
    repeats_df = find_maximal_repeats(
        make_corpus(spark, [(1, f"<{passage}>"), (2, f"[[{passage}]")]), 20, 64
    )
    segments = repeats_df.filter("doc_id = 1").collect()
    covered_offsets = {
        offset
        for row in segments
        for offset in range(row.start, row.start + row.length)
    }
    assert covered_offsets == set(range(1, 1 + len(passage.encode())))
    assert not any(row.maximal for row in segments)


def test_handles_edge_case_rows_with_default_length(spark):
    rng = random.Random(3)
    shared_passage = random_text(rng, 90)
    duplicate_text = random_text(rng, 80)
    long_text = random_text(rng, 30_000)
    min_length_text = "".join(rng.choices("abcdef", k=400))
    rows = [
        (1, None),
        (2, ""),
        (None, f"x{shared_passage}"),
        (3, duplicate_text),
        (3, duplicate_text),
        (3, random_text(rng, 99)),
    ]
    rows += [
        (4, long_text + shared_passage),
        (5, "ab" * 20_000),
        (6, "short"),
        (7, "short"),
    ]
    rows += [
        (8, f"1{min_length_text}1"),
        (9, f"2{min_length_text}2"),
        (10, f"3{min_length_text[1:]}3"),
    ]
    deduped_df = remove_repeats(make_corpus(spark, rows).selectExpr("*", "0 AS kept"))
    expected = reference_remove_repeats([text for _, text in rows], 400)
    assert collect_rows(
        deduped_df.selectExpr("doc_id", "kept", "size(removed)")
    ) == sort_rows((doc_id, *result) for (doc_id, _), result in zip(rows, expected))
    assert extra_columns_preserved(deduped_df)


def test_periodic_texts_sort_fewer_bytes_than_input_size(spark, monkeypatch):
    sorted_byte_counts = []

    def spy_sparse_suffixes(*args, **kwargs):
        suffixes = sparse_suffixes(*args, **kwargs)
        sorted_byte_counts.append(suffixes.selectExpr("sum(length(data))").first()[0])
        return suffixes

    monkeypatch.setattr("shopwatch.llm.repeats.sparse_suffixes", spy_sparse_suffixes)
    rng = random.Random(4)
    # Synthetic spam: a few words repeated many times.
    texts = [
        f"{random_text(rng, n_words)} " * 2000 + random_text(rng, 100)
        for n_words in (1, 2, 3)
    ]
    deduped_df = remove_repeats(make_corpus(spark, enumerate(texts)))
    actual = collect_rows(deduped_df.selectExpr("doc_id", "kept", "size(removed)"))
    assert [row[1:] for row in actual] == reference_remove_repeats(texts, 400)
    assert 0 < sum(sorted_byte_counts) < sum(map(len, texts))


def test_long_repeat_is_not_truncated_by_nested_repeats(spark, either_size):
    rng = random.Random(6)
    passage = random_text(rng, 1000)
    excerpts = [
        f"[{passage[start : start + 450]}]" for start in (1, 2, 3, 400, 700, 4000)
    ]
    texts = [f"<{passage}>", f"({passage})", *excerpts]
    deduped_df = remove_repeats(make_corpus(spark, enumerate(texts)))
    actual = collect_rows(deduped_df.selectExpr("doc_id", "kept", "size(removed)"))
    assert [row[1:] for row in actual] == [
        (b"<>", 1),
        (b"()", 1),
        *[(b"[]", 1)] * len(excerpts),
    ]


def test_handles_empty_input(spark):
    assert remove_repeats(make_corpus(spark, [])).collect() == []
    assert find_maximal_repeats(make_corpus(spark, [])).collect() == []
