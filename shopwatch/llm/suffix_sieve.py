"""Select the candidate suffixes where a long repeat can start.

Sorting every suffix would shuffle hundreds of times the corpus size. Two hash-based filters discard
most suffixes with no false negatives; hash collisions only add false positives.

1. Each window of `min_length` bytes selects an anchor (a minimiser) based only on its content, so
   identical windows select identical anchors. Consecutive windows with the same anchor form a
   piece. A piece is shared if its anchor occurs more than once, and a repeat can start in it only
   if the anchor's left context differs between occurrences.
2. The windows of those pieces are kept only if they are left-maximal, meaning they occur more than
   once with different preceding bytes. Windows are deduplicated within each block of texts, so a
   frequent window is shuffled only once per block.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from shopwatch.llm import buckets
from shopwatch.llm.arrays import (
    any_in_run,
    run_start_mask,
    lookup_sorted,
    sliding_uint64,
    ranges,
    find_runs,
    hash_uint64,
)
from shopwatch.llm.frames import (
    Batches,
    iter_batch_chunks,
    map_tuples,
    estimate_num_partitions,
    iter_tuples,
)

SUFFIXES_SCHEMA = (
    "data binary, before int, restart boolean, text_id binary, starts array<int>"
)
"""Identical suffixes from the same text with the same preceding byte are stored in one row."""

VARIED = 256
"""Sentinel for a suffix with no preceding byte, or with more than one distinct preceding byte."""

_TEXT_PER_BUCKET = 8 << 20
_BLOCKS_PER_BUCKET = 4
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_SEGMENT_FIELDS = [("text_id", "<u8", 2), ("start", "<i4"), ("stop", "<i4")]
_ANCHOR_DTYPE = np.dtype([*buckets.KEY_FIELDS, ("before", "<u8"), *_SEGMENT_FIELDS])
_WINDOW_DTYPE = np.dtype(
    [*buckets.KEY_FIELDS, ("before", "<i2"), ("twice", "?"), ("block", "<i4")]
)


def sparse_suffixes(
    texts: DataFrame,
    min_length: int,
    depth: int,
    keep: Callable[[DataFrame], DataFrame],
    hand_over: bool = False,
) -> DataFrame:
    """Return the `SUFFIXES_SCHEMA` rows where a repeat of `min_length` bytes can start or resume.

    `texts` must have a binary ``text`` column and ``text_id``, its 16-byte digest. A suffix is
    truncated where no repeat can continue, or after `depth` bytes. To cover longer repeats, every
    span of that length has a ``restart``: a suffix that is retained even though its repeat began
    earlier. `keep` materializes DataFrames that are read twice.

    If `hand_over` is true, every suffix is a restart and ends with the last window before the next
    suffix. Whether a window starts a suffix depends only on its content, so all occurrences of a
    repeat are split identically and the segments cover the same bytes. A periodic region then
    produces a few short rows instead of one long row per period.
    """
    if not 2 <= min_length < depth:
        raise ValueError("min_length must be at least 2, and depth must exceed it.")
    length_kwargs = {"min_length": min_length, "depth": depth}
    n_buckets = estimate_num_partitions(texts, _TEXT_PER_BUCKET)
    texts = texts.filter(F.length("text") >= min_length).select("text_id", "text")

    anchors = texts.mapInArrow(
        partial(_emit_anchors, n_buckets=n_buckets, **length_kwargs), buckets.PACKED
    )
    schema = "text_id binary, start int, stop int, varied int"
    shared_by_text = buckets.map_buckets(anchors, _find_shared_pieces, schema).groupBy(
        "text_id"
    )
    flat_pieces = F.flatten(
        F.sort_array(F.collect_set(F.array("start", "stop", "varied")))
    )
    pieces = shared_by_text.agg(
        flat_pieces.alias("pieces"), F.max("varied").alias("varied")
    ).filter("varied = 1")
    block_id = F.pmod(F.xxhash64("text_id"), n_buckets * _BLOCKS_PER_BUCKET).cast("int")
    candidates = texts.dropDuplicates(["text_id"]).join(pieces, "text_id")
    candidates = keep(
        candidates.select(block_id.alias("block"), "text_id", "text", "pieces")
    )

    def bucket_windows(rows: pa.Table) -> pa.Table:
        return pa.table(
            buckets.pack_into_buckets(
                _deduplicate_windows(rows, **length_kwargs), n_buckets
            )
        )

    windows = candidates.groupBy("block").applyInArrow(bucket_windows, buckets.PACKED)
    left_maximal = buckets.map_buckets(
        windows, _find_left_maximal_windows, "block int, key long"
    )
    keys_by_block = left_maximal.groupBy("block").agg(
        F.collect_list("key").alias("keys")
    )
    combined = candidates.unionByName(
        keys_by_block, allowMissingColumns=True
    ).repartition("block")
    keys_first = combined.sortWithinPartitions("block", F.isnull("keys"))
    return map_tuples(
        keys_first,
        partial(_emit_suffixes, hand_over=hand_over, **length_kwargs),
        SUFFIXES_SCHEMA,
    )


def _emit_anchors(
    batches: Batches, n_buckets: int, min_length: int, depth: int
) -> Batches:
    for batch in iter_batch_chunks(batches):
        texts = dict(iter_tuples([batch])).items()
        anchors = [
            _extract_anchors(*row, min_length, depth).view(np.uint8) for row in texts
        ]
        yield buckets.pack_into_buckets(
            np.concatenate(anchors).view(_ANCHOR_DTYPE), n_buckets
        )


def _extract_anchors(
    text_id: bytes, text: bytes, min_length: int, depth: int
) -> np.ndarray:
    """Return the anchor hash, left context hash and range of window offsets for each piece.

    The left context runs from the byte preceding the piece up to the anchor.
    """
    anchor_size = min_length // 2
    ngram_hashes = _hash_ngrams(text, min(anchor_size, 8))[
        : len(text) - anchor_size + 1
    ]
    minimisers = _find_minimisers(ngram_hashes, min_length - anchor_size + 1)
    starts = np.flatnonzero(run_start_mask(minimisers))
    pieces = list(zip(starts.tolist(), minimisers[starts].tolist()))
    records = np.zeros(len(pieces), _ANCHOR_DTYPE)
    records["key"] = [
        xxh3_64_intdigest(text[anchor : anchor + anchor_size]) for _, anchor in pieces
    ]
    records["before"][1:] = [
        xxh3_64_intdigest(text[start - 1 : anchor]) for start, anchor in pieces[1:]
    ]
    restart_indices = (
        np.searchsorted(starts, _find_sync_positions(text, min_length, depth), "right")
        - 1
    )
    records["before"][0] = records["before"][restart_indices] = VARIED
    records["text_id"] = np.frombuffer(text_id, "<u8")
    records["start"], records["stop"] = starts, np.append(starts[1:], len(minimisers))
    return records


def _find_shared_pieces(_: int, data: bytes) -> pa.Table:
    """Return the pieces with a repeated anchor, flagging those whose left context may vary."""
    records = buckets.sort_by_key(data, _ANCHOR_DTYPE)
    key_runs = find_runs(records["key"])
    is_new_location = run_start_mask(*records["text_id"].T, records["start"])
    is_new_location[key_runs[0]] = False
    is_hot_key = any_in_run(records["crowded"], *key_runs)
    is_shared = is_hot_key | any_in_run(is_new_location, *key_runs)
    left_diverse = is_hot_key | np.repeat(
        _merge_left_contexts(records["before"], key_runs[0]) == VARIED, key_runs[1]
    )
    shared_pieces = records[is_shared]
    columns = {
        name: np.ascontiguousarray(shared_pieces[name]) for name in ("start", "stop")
    }
    text_ids = buckets.to_binary_array(shared_pieces["text_id"])
    return pa.table(
        {
            "text_id": text_ids,
            **columns,
            "varied": left_diverse[is_shared].astype(np.int32),
        }
    )


def _merge_left_contexts(
    left_contexts: np.ndarray, run_starts: np.ndarray
) -> np.ndarray:
    """Return the common left context of each run, or `VARIED` if its values differ."""
    run_min = np.minimum.reduceat(left_contexts, run_starts)
    return np.where(
        run_min == np.maximum.reduceat(left_contexts, run_starts), run_min, VARIED
    )


def _hash_candidate_windows(
    text: bytes, pieces: list[int], min_length: int
) -> tuple[np.ndarray, ...]:
    """Return the hash, start offset and shared region end for each window in ``varied`` pieces."""
    piece_starts, piece_stops, left_diverse = np.reshape(pieces, (-1, 3)).T
    region_stops = piece_stops[np.append(piece_starts[1:] != piece_stops[:-1], True)]
    counts = (piece_stops - piece_starts) * left_diverse
    starts = ranges(piece_starts, counts)
    ends = np.repeat(
        region_stops[np.searchsorted(region_stops, piece_stops)] - 1 + min_length,
        counts,
    )
    ngram_size = min(min_length, 8)
    prefix_sums = np.cumulative_sum(
        hash_uint64(_hash_ngrams(text, ngram_size)), include_initial=True
    )
    return (
        prefix_sums[starts + min_length - ngram_size + 1] - prefix_sums[starts],
        starts,
        ends,
    )


def _deduplicate_windows(block: pa.Table, min_length: int, depth: int) -> np.ndarray:
    """Return one record per distinct window across all texts in a block."""
    hashes, left_contexts = [], []
    for _, _, text, pieces in iter_tuples(block.to_batches()):
        window_hashes, starts, _ = _hash_candidate_windows(text, pieces, min_length)
        preceding_bytes = np.append(np.int16(VARIED), np.frombuffer(text, np.uint8))
        preceding_bytes[_find_sync_positions(text, min_length, depth)] = VARIED
        hashes.append(window_hashes)
        left_contexts.append(preceding_bytes[starts])
    hashes = np.concatenate(hashes)
    order = np.argsort(hashes)
    starts, counts = find_runs(hashes[order])
    records = np.zeros(len(starts), _WINDOW_DTYPE)
    records["key"], records["twice"] = hashes[order[starts]], counts > 1
    records["before"] = _merge_left_contexts(
        np.concatenate(left_contexts)[order], starts
    )
    records["block"] = block["block"][0].as_py()
    return records


def _find_left_maximal_windows(_: int, data: bytes) -> pa.Table:
    """Return the block and key of each window that repeats with different preceding bytes."""
    records = buckets.sort_by_key(data, _WINDOW_DTYPE)
    starts, counts = find_runs(records["key"])
    is_repeated = (counts > 1) | records["twice"][starts]
    left_diverse = _merge_left_contexts(records["before"], starts) == VARIED
    left_maximal = records[np.repeat(is_repeated & left_diverse, counts)]
    return pa.table(
        {
            "block": left_maximal["block"].copy(),
            "key": left_maximal["key"].astype(np.int64),
        }
    )


def _emit_suffixes(
    rows: Iterator[tuple], min_length: int, depth: int, hand_over: bool
) -> Iterator[tuple]:
    for _, block in groupby(rows, itemgetter(0)):
        *_, keys = next(block)
        if keys is None:
            continue
        sorted_keys = np.sort(np.array(keys).view(np.uint64))
        for _, text_id, text, pieces, _ in block:
            hashes, starts, ends = _hash_candidate_windows(text, pieces, min_length)
            _, matched = lookup_sorted(sorted_keys, hashes)
            starts, ends = starts[matched], ends[matched]
            if hand_over:
                ends[:-1] = np.minimum(ends[:-1], starts[1:] - 1 + min_length)
            restarts = set(
                (
                    starts
                    if hand_over
                    else _find_sync_positions(text, min_length, depth)
                ).tolist()
            )
            offsets_by_suffix = defaultdict(list)
            for start, end in zip(starts.tolist(), ends.tolist()):
                preceding_byte = text[start - 1] if start else VARIED
                offsets_by_suffix[
                    text[start : min(end, start + depth)],
                    preceding_byte,
                    start in restarts,
                ].append(start)
            for suffix, offsets in offsets_by_suffix.items():
                yield *suffix, text_id, offsets


def _find_sync_positions(text: bytes, min_length: int, depth: int) -> np.ndarray:
    """Return window offsets at most ``depth - min_length`` bytes apart.

    The offsets are content-defined, so they align across all occurrences of a passage.
    """
    if len(text) <= depth:
        return np.empty(0, np.int64)
    minimisers = _find_minimisers(
        _hash_ngrams(text, 8)[: len(text) - min_length + 1], depth - min_length
    )
    return minimisers[run_start_mask(minimisers)]


def _hash_ngrams(text: bytes, size: int) -> np.ndarray:
    """Compute a fast hash of each `size`-byte n-gram. The high bits are the best distributed."""
    ngrams = sliding_uint64(text) & np.uint64((1 << 8 * size) - 1)
    ngrams *= _GOLDEN_RATIO
    return ngrams


def _find_minimisers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of `width` hashes."""
    index_mask = np.uint64(0xFFFFFFFF)
    minima = hashes & ~index_mask
    minima |= np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return (minima & index_mask).view(np.int64)
