"""Benchmark decontamination using approximate string matching with a pigeonhole filter.

A document leaks a benchmark item if one of its substrings is within the item's maximum edit
distance. An item that allows k edits is split into k + 1 seeds, at least one of which must match
exactly. An Aho-Corasick automaton finds exact hits for all seeds, and Myers' bit-parallel algorithm
(1999) verifies them in two stages: first the segment containing the seed, which fits in a machine
word and is vectorized across hits, then the full item. The filter has no false negatives (Navarro
and Baeza-Yates, 1999). A short item allows no edits, so it is a single seed whose hits only need a
word boundary check.

The corpus is only scanned, never shuffled. Matching ignores case and collapses whitespace.
"""

import math
import unicodedata
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwatch.llm.arrays import lengths_to_offsets, chunk_by_size, ranges
from shopwatch.llm.frames import (
    estimate_num_partitions,
    saved,
    text_bytes,
    iter_text_chunks,
    unique_column_name,
    workspace,
)

_WORD_BITS = 64
_HIT_BATCH_SIZE = 1 << 14
_LEAKS_SCHEMA = "array<struct<item_id: long, distance: int>>"

# Unicode name prefixes of scripts that do not separate words with spaces.
_UNSPACED_SCRIPTS = (
    *(
        "CJK",
        "IDEOGRAPHIC",
        "BOPOMOFO",
        "HIRAGANA",
        "KATAKANA",
        "HALFWIDTH KATAKANA",
        "YI ",
    ),
    *(
        "THAI",
        "LAO",
        "KHMER",
        "MYANMAR",
        "TIBETAN",
        "TAI ",
        "NEW TAI",
        "JAVANESE",
        "BALINESE",
    ),
)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.1,
    min_chars: int = 30,
    shard_bytes: int = 4 << 20,
    column: str = "leaks",
) -> DataFrame:
    """Add `column`, a sorted array of ``(item_id, distance)`` for the benchmark items in each text.

    `benchmark` needs an integer ``item_id`` and a ``text`` column. The maximum edit distance is
    `error_rate` times the item's length. To avoid false positives, items shorter than `min_chars`
    must match exactly and at word boundaries. In scripts without spaces, such as Chinese, every
    position is a boundary. Only null and blank items are skipped. Items that share an id, including
    null, are reported once with the minimum distance. The benchmark is broadcast in shards of about
    `shard_bytes`, with one corpus scan per shard.

    Each row of `docs` is checked independently, regardless of its id or any duplicates. Null texts,
    empty texts and an empty benchmark produce no matches.
    """
    if not 0 <= error_rate < 1 or min_chars < 1:
        raise ValueError(
            "error_rate must be from 0 to under 1, and min_chars at least 1."
        )
    items = benchmark.select(F.col("item_id").cast("long"), text_bytes().alias("text"))
    n_shards = estimate_num_partitions(items, shard_bytes)
    result = docs.withColumn(column, F.array().cast(_LEAKS_SCHEMA))
    with workspace() as checkpoint:
        for shard in range(n_shards):
            rows = items.filter(
                F.pmod(F.xxhash64("item_id"), n_shards) == shard
            ).collect()
            unique_items = dict.fromkeys(
                (item_id, normalised(text)) for item_id, text in rows
            )
            nonempty_items = [item for item in unique_items if item[1]]
            if nonempty_items:
                broadcast_items = docs.sparkSession.sparkContext.broadcast(
                    nonempty_items
                )
                leaks = _build_leaks_column(broadcast_items, error_rate, min_chars)
                # Checkpoint between shards so that only one automaton is in memory at a time.
                result = checkpoint(result) if shard else result
                result = result.withColumn(
                    column, F.sort_array(F.concat(column, leaks))
                )
        return saved(result, "leaks") if n_shards > 1 else result


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **match_options: float
) -> DataFrame:
    """Drop the rows of `docs` in which `find_leaks` finds a match. Columns are unchanged."""
    leaks_col = unique_column_name(docs, "leaks")
    annotated = find_leaks(docs, benchmark, column=leaks_col, **match_options)
    return annotated.filter(F.size(leaks_col) == 0).drop(leaks_col)


def _build_leaks_column(items: Broadcast, error_rate: float, min_chars: int) -> Column:
    @F.arrow_udf(_LEAKS_SCHEMA)
    def match(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = _FuzzyMatcher(items.value, error_rate, min_chars)
        arrow_type = pa.list_(
            pa.struct({"item_id": pa.int64(), "distance": pa.int32()})
        )
        for batch in batches:
            chunk_results = (
                matcher.leaks(list(map(normalised, texts)))
                for texts in iter_text_chunks(batch)
            )
            yield pa.array(
                [leaks for chunk in chunk_results for leaks in chunk], arrow_type
            )

    return match(text_bytes())


def normalised(text: bytes) -> str:
    """Decode and case-fold `text`, then trim and collapse its whitespace."""
    return " ".join(text.decode(errors="replace").casefold().split())


def substring_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between `pattern` and any substring of `text`."""
    masks: dict[str, int] = defaultdict(int)
    for position, character in enumerate(pattern):
        masks[character] |= 1 << position
    all_ones = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    v_pos, v_neg = all_ones, 0
    min_distance = distance = len(pattern)
    for character in text:
        v_pos, v_neg, h_pos, h_neg = _myers_step(masks.get(character, 0), v_pos, v_neg)
        v_pos &= all_ones
        distance += bool(h_pos & high_bit) - bool(h_neg & high_bit)
        min_distance = min(min_distance, distance)
    return min_distance


def _myers_step(match_mask, v_pos, v_neg):
    """Advance the edit distance matrix by one column, encoded as bit vectors of vertical deltas.

    Returns the positive and negative vertical deltas, followed by the horizontal ones. Accepts
    integers or arrays of machine words.
    """
    diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
    h_pos = v_neg | ~(diag_zero | v_pos)
    h_neg = v_pos & diag_zero
    return (
        (h_neg << 1) | ~(diag_zero | (h_pos << 1)),
        (h_pos << 1) & diag_zero,
        h_pos,
        h_neg,
    )


class _FuzzyMatcher:
    """Approximate matcher that splits normalised items into seeds and groups them into segments.

    A segment of g seeds allows g - 1 edits. By the pigeonhole principle, a match with at most k
    edits leaves at least one segment within its limit, and that segment has an exact seed match.
    """

    def __init__(
        self, items: list[tuple[int | None, str]], error_rate: float, min_chars: int
    ) -> None:
        self._items = items
        self._min_chars = min_chars
        self._budgets = [
            math.floor(len(text) * error_rate + 1e-9) if len(text) >= min_chars else 0
            for _, text in items
        ]
        postings: dict[str, list[tuple]] = defaultdict(list)
        segments: list[str] = []
        for item_idx, ((_, text), max_edits) in enumerate(zip(items, self._budgets)):
            bounds = [
                len(text) * seed // (max_edits + 1) for seed in range(max_edits + 2)
            ]
            for group in chunk_by_size(np.diff(bounds), _WORD_BITS):
                segment_start = bounds[group.start]
                tolerance = group.stop - group.start - 1
                for start, end in zip(bounds[group], bounds[group.start + 1 :]):
                    postings[text[start:end]].append(
                        (item_idx, end, len(segments), end - segment_start, tolerance)
                    )
                segments.append(text[segment_start : bounds[group.stop]][:_WORD_BITS])
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for seed_idx, seed in enumerate(postings):
            self._automaton.add_word(seed, seed_idx)
        self._automaton.make_automaton()
        self._use_offsets = lengths_to_offsets(
            [len(entries) for entries in postings.values()]
        )
        self._uses = np.array(
            [entry for entries in postings.values() for entry in entries]
        )
        self._section_lengths = np.array([len(segment) for segment in segments])
        # Compare characters by their low byte. Collisions can only underestimate the distance.
        self._masks = np.zeros((len(segments), 256), np.uint64)
        bits = np.uint64(1) << np.arange(_WORD_BITS, dtype=np.uint64)
        for masks, segment in zip(self._masks, segments):
            np.bitwise_or.at(masks, _low_bytes(segment), bits[: len(segment)])

    def leaks(self, texts: list[str]) -> list[list[tuple[int | None, int]]]:
        matches: list[dict] = [{} for _ in texts]
        for (text_idx, item_idx), starts in self._candidates(texts).items():
            (item_id, pattern), max_edits = (
                self._items[item_idx],
                self._budgets[item_idx],
            )
            if len(pattern) < self._min_chars and not _has_whole_word_match(
                pattern, texts[text_idx], starts
            ):
                continue
            distance = _edit_distance_near(
                pattern, texts[text_idx], sorted(starts), max_edits
            )
            if distance <= max_edits:
                matches[text_idx][item_id] = min(
                    distance, matches[text_idx].get(item_id, distance)
                )
        return [list(text_matches.items()) for text_matches in matches]

    def _candidates(self, texts: list[str]) -> dict[tuple[int, int], set[int]]:
        """Return the approximate match start offsets for each candidate (text, item) pair."""
        joined = "\n".join(texts)
        codes = _low_bytes(joined)
        text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        hits = np.fromiter(self._automaton.iter(joined), np.dtype((np.int64, 2)))
        posting_starts = self._use_offsets[hits[:, 1]]
        n_postings = self._use_offsets[hits[:, 1] + 1] - posting_starts
        candidates = defaultdict(set)
        for chunk in chunk_by_size(n_postings, _HIT_BATCH_SIZE):
            ends = np.repeat(hits[chunk, 0] + 1, n_postings[chunk])
            postings = self._uses[ranges(posting_starts[chunk], n_postings[chunk])]
            item_indices, item_offsets, segments, segment_offsets, tolerance = (
                postings.T
            )
            passed = (
                self._section_distances(
                    codes, segments, ends - segment_offsets, tolerance
                )
                <= tolerance
            )
            text_indices = np.searchsorted(text_starts, ends[passed]) - 1
            starts = (ends - item_offsets)[passed] - text_starts[text_indices]
            for text_idx, item_idx, start in zip(
                text_indices.tolist(), item_indices[passed].tolist(), starts.tolist()
            ):
                candidates[text_idx, item_idx].add(start)
        return candidates

    def _section_distances(
        self,
        codes: np.ndarray,
        segments: np.ndarray,
        starts: np.ndarray,
        tolerance: np.ndarray,
    ) -> np.ndarray:
        """Return a lower bound on each segment's edit distance to the text around its start."""
        lengths = self._section_lengths[segments]
        high_bit_idx = (lengths - 1).astype(np.uint64)
        distance = lengths.astype(np.uint64)
        v_pos = ~np.zeros_like(high_bit_idx)
        v_neg = np.zeros_like(high_bit_idx)
        min_distance = distance.copy()
        window_starts = starts - tolerance
        mask_offsets = segments * 256
        for column in range((lengths + 2 * tolerance).max()):
            match_mask = self._masks.take(
                mask_offsets + codes.take(window_starts + column, mode="clip")
            )
            v_pos, v_neg, h_pos, h_neg = _myers_step(match_mask, v_pos, v_neg)
            distance += (h_pos >> high_bit_idx & 1) - (h_neg >> high_bit_idx & 1)
            np.minimum(min_distance, distance, out=min_distance)
        return min_distance.view(np.int64)


def _low_bytes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint8)


def _has_whole_word_match(pattern: str, text: str, starts: set[int]) -> bool:
    """Return whether any occurrence of `pattern` at `starts` begins and ends on a word boundary."""
    return any(
        _is_word_boundary(text, start) and _is_word_boundary(text, start + len(pattern))
        for start in starts
    )


def _is_word_boundary(text: str, pos: int) -> bool:
    return pos in (0, len(text)) or not all(
        map(_is_spaced_word_char, text[pos - 1 : pos + 1])
    )


def _is_spaced_word_char(character: str) -> bool:
    """Return whether `character` is a letter, mark or digit in a space-delimited script."""
    is_word_char = unicodedata.category(character)[0] in "LMN"
    return is_word_char and not unicodedata.name(character, "").startswith(
        _UNSPACED_SCRIPTS
    )


def _edit_distance_near(
    pattern: str, text: str, starts: list[int], max_edits: int
) -> int:
    """Return the minimum substring edit distance of `pattern` in the windows at `starts`.

    Each window of `text` is padded by `max_edits` on both sides. `starts` must be sorted.
    """
    windows: list[list[int]] = []
    for start in starts:
        low, high = max(0, start - max_edits), start + len(pattern) + max_edits
        if windows and low <= windows[-1][1]:
            windows[-1][1] = high
        else:
            windows.append([low, high])
    substrings = {text[low:high] for low, high in windows}
    if any(pattern in substring for substring in substrings):
        return 0
    return min(substring_edit_distance(pattern, substring) for substring in substrings)
