"""Word shingle hashing, prefix filtering and groups of shingle sets stored as bitmaps."""

from dataclasses import dataclass

import numpy as np

from shopwatch.llm.arrays import distinct, lengths_to_offsets, hash_uint64
from shopwatch.llm.rarity import lookup_frequencies
from shopwatch.llm.similarity import Jaccard
from shopwatch.llm.words import tokenize_words

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_shingles(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Hash the `width`-word shingles of each text. A text with fewer words forms one shingle."""
    words = tokenize_words(texts)
    offsets = words.offsets
    # Zero-pad short, non-empty texts to the width of one shingle.
    n_words = np.diff(offsets)
    padding = np.where(n_words > 0, np.maximum(width - n_words, 0), 0)
    word_hashes = np.insert(words.hashes, np.repeat(offsets[1:], padding), 0)
    shingle_hashes = word_hashes.copy()
    for step in range(1, min(width, len(word_hashes))):
        shingle_hashes *= _ODD_MULTIPLIER
        shingle_hashes[:-step] += word_hashes[step:]
    shingle_hashes = hash_uint64(shingle_hashes)
    starts = lengths_to_offsets(n_words + padding)
    counts = np.maximum(n_words + padding - width + 1, 0)
    return [
        shingle_hashes[start : start + n]
        for start, n in zip(starts.tolist(), counts.tolist())
    ]


def select_prefix_tokens(
    tokens: np.ndarray, rarity: np.ndarray, jaccard: Jaccard
) -> np.ndarray:
    """Select the least frequent of the sorted `tokens` for prefix filtering.

    The prefix length is the maximum number of tokens a matching set can be missing, plus a margin.
    """
    prefix_length = (
        len(tokens) - jaccard.least_overlap(len(tokens)) + _prefix_margin(len(tokens))
    )
    if prefix_length >= len(tokens):
        return tokens
    sort_keys = lookup_frequencies(rarity, tokens).astype(np.int64) << 31 | np.arange(
        len(tokens)
    )
    return tokens[
        np.partition(sort_keys, prefix_length)[:prefix_length] & ((1 << 31) - 1)
    ]


def min_prefix_overlap(size: int, jaccard: Jaccard) -> int:
    """Return the minimum token overlap between the prefixes of a set and any matching set."""
    return _prefix_margin(jaccard.least_overlap(size))


def _prefix_margin(size: int) -> int:
    return 1 + size // 10


@dataclass(frozen=True)
class Group:
    """Token sets stored as their sorted union and one membership bitmap per set."""

    ids: np.ndarray
    union: np.ndarray
    holds: np.ndarray
    """Membership bitmaps over `union`, with one row of packed bits per set."""

    @classmethod
    def of(cls, ids: np.ndarray, token_sets: list[np.ndarray]) -> "Group":
        union = distinct(np.concatenate(token_sets))
        bitmaps = np.zeros((len(token_sets), (len(union) + 7) // 8), np.uint8)
        for row, tokens in zip(bitmaps, token_sets):
            row[:] = np.packbits(
                np.bincount(np.searchsorted(union, tokens), minlength=len(union))
            )
        return cls(ids, union, bitmaps)

    @classmethod
    def from_columns(cls, ids: bytes, union: bytes, bitmaps: bytes) -> "Group":
        member_ids = np.frombuffer(ids, np.int64)
        rows = np.frombuffer(bitmaps, np.uint8).reshape(len(member_ids), -1)
        return cls(member_ids, np.frombuffer(union, np.uint64), rows)

    def columns(self) -> tuple[bytes, bytes, bytes]:
        return self.ids.tobytes(), self.union.tobytes(), self.holds.tobytes()

    @property
    def sizes(self) -> np.ndarray:
        return _count_bits(self.holds)

    def links(self, other: "Group", jaccard: Jaccard) -> np.ndarray:
        """Return a boolean matrix of matches between this group's sets (queries) and `other`'s.

        A query's overlap with the union of `other` is an upper bound on its overlap with any set in
        `other`. The individual sets are only unpacked and compared if that bound could meet the
        threshold.
        """
        _, self_indices, other_indices = np.intersect1d(
            self.union, other.union, True, return_indices=True
        )
        queries = self._restricted(self_indices)
        sizes = self.sizes
        other_sizes = other.sizes
        upper_bounds = _count_bits(queries)
        is_candidate = jaccard.holds(
            upper_bounds, sizes, np.maximum(upper_bounds, other_sizes.min())
        )
        matches = np.zeros((len(self.ids), len(other.ids)), bool)
        if is_candidate.any():
            other_bitmaps = other._restricted(other_indices)
            for query_index in np.flatnonzero(is_candidate):
                overlaps = _count_bits(other_bitmaps & queries[query_index])
                matches[query_index] = jaccard.holds(
                    overlaps, sizes[query_index], other_sizes
                )
        return matches

    def _restricted(self, token_indices: np.ndarray) -> np.ndarray:
        return np.array(
            [np.packbits(np.unpackbits(row)[token_indices]) for row in self.holds]
        )


def _count_bits(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
