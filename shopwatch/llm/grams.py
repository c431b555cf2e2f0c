"""Byte n-grams packed into integers, with the target in the lowest byte and its context above it.

Two bytes that never occur in UTF-8 serve as the start-of-text and end-of-text markers.
"""

import numpy as np

from shopwatch.llm.arrays import lengths_to_offsets

BEGIN, END = b"\xff", b"\xfe"
N_SYMBOLS = 255
"""Vocabulary size: every byte except `BEGIN` can be predicted."""


def extract_byte_ngrams(
    texts: list[bytes], order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one n-gram per byte and end marker, with `order` context bytes, plus text offsets."""
    padding = BEGIN * order
    data = bytes(7) + b"".join(padding + text + END for text in texts)
    ngrams = np.ndarray(len(data) - 7, ">i8", data, strides=(1,))
    offsets = lengths_to_offsets([len(text) + 1 for text in texts])
    is_target = np.ones(len(ngrams), bool)
    is_target[
        (offsets[:-1] + order * np.arange(len(texts)))[:, None] + np.arange(order)
    ] = False
    return truncate_context(ngrams, order)[is_target], offsets


def truncate_context(ngrams: np.ndarray, order: int) -> np.ndarray:
    """Truncate the context of each n-gram to its last `order` bytes."""
    return ngrams & ((1 << 8 * (order + 1)) - 1)
