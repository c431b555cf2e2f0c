"""NumPy idioms for ragged data, used inside tasks."""

from collections.abc import Iterator

import numpy as np

# The multipliers of the SplitMix64 finaliser.
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def hash_uint64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit `values`."""
    mixed = values ^ (values >> 30)
    mixed *= _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed


def sliding_uint64(data: bytes) -> np.ndarray:
    """For each position of `data`, the next eight bytes as one little-endian number."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first, or differs from the row before in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the runs of equal rows."""
    starts = np.flatnonzero(run_start_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def any_in_run(
    flags: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """For each row, whether a row of its run is flagged."""
    return np.repeat(np.logical_or.reduceat(flags, starts), lengths)


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct `values`. Sorting is much faster here than hashing."""
    ordered = np.sort(values)
    return ordered[run_start_mask(ordered)]


def lookup_sorted(
    keys: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each of `wanted`, a place in the sorted, non-empty `keys`, and whether it is there."""
    places = np.searchsorted(keys, wanted).clip(max=len(keys) - 1)
    return places, keys[places] == wanted


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where consecutive pieces of these `lengths` start, and where the last ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """All numbers of the ranges ``[start, start + length)``, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def chunk_by_size(sizes: np.ndarray | list[int], budget: int) -> Iterator[slice]:
    """Consecutive slices whose `sizes` add up to `budget` at most, or that hold a single item."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + budget, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def label_components(
    left: np.ndarray, right: np.ndarray, linked: np.ndarray
) -> np.ndarray:
    """For the ids `left` and then `right`, the smallest id that the matrix `linked` connects to.

    These stars connect what all the links connect, with one row per id.
    """
    ids, nodes = np.unique(np.concatenate([left, right]), return_inverse=True)
    rows, columns = np.nonzero(linked)
    one = nodes[rows]
    other = nodes[len(left) + columns]
    roots = np.arange(len(ids))
    while (apart := one != other).any():
        one, other = one[apart], other[apart]
        np.minimum.at(roots, np.maximum(one, other), np.minimum(one, other))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        one, other = roots[one], roots[other]
    return ids[roots[nodes]]
