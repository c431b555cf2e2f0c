"""Vectorized tokenization of a batch of texts into 64-bit word hashes.

A word is a run of bytes other than ASCII whitespace (space, 0x09 to 0x0D), with A to Z lowercased.
"""

from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_64_intdigest

from shopwatch.llm.arrays import sliding_uint64, lengths_to_offsets, hash_uint64

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LONG_WORD_BYTES = 64
"""Length cutoff for vectorized hashing (eight bytes per step); longer words are hashed in a loop."""


@dataclass(frozen=True)
class Words:
    data: np.ndarray
    """The concatenated bytes of all texts, with a newline before each text and after the last."""
    text_starts: np.ndarray
    """Offsets in `data` of the newline before each text, followed by that of the final newline."""
    starts: np.ndarray
    """The start offset of each word in `data`."""
    hashes: np.ndarray

    @property
    def offsets(self) -> np.ndarray:
        """The words of text ``i`` are those from ``offsets[i]`` up to ``offsets[i + 1]``."""
        return np.searchsorted(self.starts, self.text_starts)


def tokenize_words(texts: list[bytes]) -> Words:
    joined = b"\n".join([b"", *texts, b""]).lower()
    data = np.frombuffer(joined, np.uint8)
    is_whitespace = (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
    starts = boundaries[::2] + 1
    lengths = boundaries[1::2] - boundaries[::2]
    text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
    return Words(data, text_starts, starts, _hashes(joined, starts, lengths))


def _hashes(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    windows = sliding_uint64(data)

    def read_chunk(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return windows[offsets] << (64 - 8 * np.minimum(remaining, 8)).view(np.uint64)

    # The first step packs seven bytes and the length, so short words cannot collide.
    hashes = hash_uint64(
        read_chunk(starts, np.minimum(lengths, 7)) + lengths.view(np.uint64)
    )
    pending = np.flatnonzero(lengths > 7)
    for offset in range(7, _LONG_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        next_chunk = read_chunk(starts[pending] + offset, remaining)
        hashes[pending] = hash_uint64(hashes[pending] ^ next_chunk)
        pending = pending[remaining > 8]
    for index in pending:
        hashes[index] = xxh3_64_intdigest(
            data[starts[index] : starts[index] + lengths[index]]
        )
    return hashes
