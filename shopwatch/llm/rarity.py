"""Approximate token frequencies using a fixed-size hash table.

Prefix filtering is exact under any token ordering shared by all tasks, and is fastest when rare
tokens come first. Every token in the corpus is therefore counted in a slot selected by its hash.
Collisions only affect performance.
"""

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame

from shopwatch.llm.frames import CHUNK_BYTES, map_tuples, text_bytes

_SLICES = 64
_SLICE_SCHEMA = "slice int, counts binary"


def count_tokens(
    docs: DataFrame, tokenize: Callable[[list[bytes]], np.ndarray], slot_bits: int
) -> Broadcast:
    """Count all token hashes into ``2 ** slot_bits`` uint32 slots and broadcast the table."""

    def count_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        counts = np.zeros(1 << slot_bits, np.uint32)
        for texts in _iter_chunks(rows):
            np.add.at(counts, _slot_indices(counts, tokenize(texts)), np.uint32(1))
        for slice_id, slice_counts in enumerate(np.split(counts, _SLICES)):
            if slice_counts.any():
                yield slice_id, zstandard.compress(slice_counts.tobytes(), 1)

    partial_counts = map_tuples(
        docs.select(text_bytes()), count_partition, _SLICE_SCHEMA
    )
    sorted_slices = partial_counts.repartition("slice").sortWithinPartitions("slice")
    table = np.zeros((_SLICES, (1 << slot_bits) // _SLICES), np.uint32)
    for slice_id, compressed in map_tuples(
        sorted_slices, _sum_slices, _SLICE_SCHEMA
    ).collect():
        table[slice_id] = _decompress_counts(compressed)
    return docs.sparkSession.sparkContext.broadcast(table.ravel())


def lookup_frequencies(table: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Return each token's corpus frequency, including counts from tokens that share its slot."""
    return table.take(_slot_indices(table, tokens))


def _slot_indices(table: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return (tokens >> (65 - len(table).bit_length())).view(np.int64)


def _iter_chunks(rows: Iterator[tuple]) -> Iterator[list[bytes]]:
    texts, n_bytes = [], 0
    for (text,) in rows:
        texts.append(text)
        n_bytes += len(text) + 1
        if n_bytes >= CHUNK_BYTES:
            yield texts
            texts, n_bytes = [], 0
    yield texts


def _sum_slices(rows: Iterator[tuple]) -> Iterator[tuple]:
    for slice_id, group in groupby(rows, itemgetter(0)):
        total = sum(
            _decompress_counts(compressed).astype(np.int64) for _, compressed in group
        )
        saturated = total.clip(max=np.iinfo(np.uint32).max).astype(np.uint32)
        yield slice_id, zstandard.compress(saturated.tobytes(), 1)


def _decompress_counts(compressed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(compressed), np.uint32)
