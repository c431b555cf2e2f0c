"""Find repeated substrings using the LCP interval tree of an enhanced suffix array.

A maximal repeat is a string that occurs more than once and cannot be extended left or right without
losing an occurrence. In a suffix array it corresponds to a longest common prefix (LCP) interval
whose suffixes are not all preceded by the same byte. A stack-based scan finds all such intervals
(Abouelhoda, Kurtz and Ohlebusch, 2004).

The array is sparse: it contains only suffixes where a long repeat can start (see `suffix_sieve`).
Spark sorts them with range partitioning, which avoids skew even if a passage appears in a third of
all documents. Each task scans size-limited blocks of the array and compares the raw bytes. A second
pass over the block boundaries finds the intervals that span multiple blocks.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwatch.llm.frames import (
    map_tuples,
    saved,
    text_bytes,
    iter_tuples,
    unique_column_name,
    with_struct_fields,
    workspace,
)
from shopwatch.llm.suffix_sieve import SUFFIXES_SCHEMA, VARIED, sparse_suffixes
from shopwatch.session import overridden

BLOCK_BYTES = 16 << 20
"""Approximate size in bytes of the suffix array block that a task scans at a time."""

_FINDINGS = f"{SUFFIXES_SCHEMA}, repeat_id string, length int, maximal boolean"
# Limit the range partitioning sample: it is collected to the driver and suffixes are large keys.
_SMALL_SAMPLE = {"spark.sql.execution.rangeExchange.sampleSizePerPartition": "20"}


def find_maximal_repeats(
    docs: DataFrame, min_length: int = 400, depth: int = 4096
) -> DataFrame:
    """Return all occurrences of maximal repeats that are at least `min_length` bytes long.

    The output columns are ``repeat_id`` (a digest of the repeat), ``length``, ``doc_id``, ``start``
    (a byte offset) and ``maximal``. Suffixes are compared up to `depth` bytes. Unless it is an
    entire text, a longer repeat is returned as overlapping segments that cover it, with ``maximal``
    set to false.

    Repeats never span documents but may overlap within one. Each row is treated as a document, even
    if its id is null or duplicated. Null, empty and short texts produce no repeats.
    """
    texts = _select_with_text_id(docs)
    with workspace() as keep:
        doc_index = keep(
            texts.select("doc_id", "text_id", F.length("text").alias("length"))
        )
        suffixes = keep(sparse_suffixes(texts, min_length, depth, keep))
        in_block, cross_block = _sort_and_scan_suffixes(
            suffixes, min_length, depth, keep, nested=True
        )
        cross_block_matches = _find_all_occurrences(cross_block, suffixes, min_length)
        occurrences = _extract_occurrences(
            in_block.unionByName(cross_block_matches, allowMissingColumns=True)
        )
        deduplicated = (
            occurrences.unionByName(_find_exact_duplicates(doc_index, min_length))
            .groupBy("repeat_id", "length", "text_id", "start")
            .agg(F.bool_or("maximal").alias("maximal"))
        )
        doc_repeats = deduplicated.join(doc_index.drop("length"), "text_id")
        return saved(
            doc_repeats.select("repeat_id", "length", "doc_id", "start", "maximal"),
            "repeats",
        )


def remove_repeats(
    docs: DataFrame, min_length: int = 400, depth: int = 4096
) -> DataFrame:
    """Remove every byte covered by a substring of `min_length` bytes that occurs more than once.

    Adds ``removed``, the merged ``(start, end)`` spans of those bytes, and ``kept``, the remaining
    bytes. ``kept`` is binary because a span may split a multi-byte character. All occurrences are
    removed, including the first, and the result does not depend on `depth`.

    Each row is treated as a document, even if its id is null or duplicated, so duplicate rows count
    as repeats of each other. Nothing is removed from null, empty or short texts. Empty input
    returns no rows.
    """
    texts = _select_with_text_id(docs)
    with workspace() as keep:
        suffixes = keep(sparse_suffixes(texts, min_length, depth, keep, hand_over=True))
        in_block, cross_block = _sort_and_scan_suffixes(
            suffixes, min_length, depth, keep, nested=False
        )
        duplicates = _find_exact_duplicates(
            texts.withColumn("length", F.length("text")), min_length
        )
        occurrences = _extract_occurrences(
            in_block.unionByName(cross_block)
        ).unionByName(duplicates)
        span = F.array("start", F.col("start") + F.col("length"))
        spans_by_text = saved(
            occurrences.groupBy("text_id").agg(F.collect_set(span).alias("spans")),
            "spans",
        )
    join_key = unique_column_name(docs, "text_id")
    spans_col = unique_column_name(docs, "spans")
    joined = docs.withColumn(join_key, _text_id()).join(
        spans_by_text.toDF(join_key, spans_col), join_key, "left"
    )
    schema = "removed array<struct<start: int, end: int>>, kept binary"
    result_struct = F.arrow_udf(_remove_spans_batch, schema)(text_bytes(), spans_col)
    return with_struct_fields(joined, result_struct, ["removed", "kept"]).drop(
        join_key, spans_col
    )


def _text_id() -> Column:
    return F.unhex(F.sha2(text_bytes(), 256).substr(1, 32))


def _select_with_text_id(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id", _text_id().alias("text_id"), text_bytes().alias("text")
    )


def _find_exact_duplicates(texts: DataFrame, min_length: int) -> DataFrame:
    """Find whole-text repeats, which the suffix array misses because its input is deduplicated."""
    eligible = texts.filter(F.col("length") >= min_length)
    duplicates = (
        eligible.groupBy("text_id", "length").count().filter(F.col("count") > 1)
    )
    repeat_id = F.lower(F.hex("text_id")).alias("repeat_id")
    return duplicates.select(
        repeat_id,
        "length",
        F.lit(True).alias("maximal"),
        "text_id",
        F.lit(0).alias("start"),
    )


def _extract_occurrences(scan_results: DataFrame) -> DataFrame:
    start = F.explode("starts").alias("start")
    return scan_results.select("repeat_id", "length", "maximal", "text_id", start)


def _find_all_occurrences(
    repeats: DataFrame, suffixes: DataFrame, min_length: int
) -> DataFrame:
    """Return the suffixes, across all blocks, that start with one of `repeats`."""
    prefix_hash = F.xxhash64(F.substring("data", 1, min_length)).alias("head")
    lengths = repeats.select(prefix_hash, "length").distinct()
    prefix = F.col("data").substr(F.lit(1), F.col("length"))
    candidates = suffixes.select("*", prefix_hash).join(lengths, "head")
    keyed_candidates = candidates.select(
        F.sha2(prefix, 256).substr(1, 32).alias("repeat_id"),
        "length",
        "text_id",
        "starts",
    )
    distinct_repeats = repeats.select("repeat_id", "length", "maximal").distinct()
    return keyed_candidates.join(distinct_repeats, ["repeat_id", "length"])


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    span_type = pa.struct({"start": pa.int32(), "end": pa.int32()})
    result_type = pa.struct({"removed": pa.list_(span_type), "kept": pa.binary()})
    rows = iter_tuples([pa.record_batch({"text": texts, "spans": spans})])
    return pa.array(
        (_remove_spans(text, row_spans or []) for text, row_spans in rows),
        result_type,
        size=len(texts),
    )


def _remove_spans(
    text: bytes, spans: list[list[int]]
) -> tuple[list[tuple[int, int]], bytes]:
    removed: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if removed and start <= removed[-1][1]:
            removed[-1] = removed[-1][0], max(end, removed[-1][1])
        else:
            removed.append((start, end))
    offsets = [0, *(offset for span in removed for offset in span), len(text)]
    return removed, b"".join(
        text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
    )


class _Suffix(NamedTuple):
    data: bytes
    before: int
    restart: bool
    text_id: bytes | None
    """None if this entry is a placeholder for an interval at a block boundary."""
    starts: list[int]

    @property
    def is_repeated(self) -> bool:
        return self.text_id is None or len(self.starts) > 1


@dataclass
class _Interval:
    """An LCP interval: the suffixes from index `first` that share a `length`-byte prefix."""

    length: int
    first: int
    before: int | None = None
    restart: bool = False
    leaves: list[_Suffix] = field(default_factory=list)
    """Suffixes in this interval that do not belong to a child interval."""

    def absorb(self, child: "_Interval | _Suffix") -> None:
        self.before = child.before if self.before in (None, child.before) else VARIED
        self.restart |= child.restart


def _iter_lcp_intervals(
    suffixes: list[_Suffix], min_length: int
) -> Iterator[tuple[_Interval, int]]:
    """Yield each LCP interval of sorted `suffixes` and its exclusive end index, in post-order."""
    stack = [_Interval(0, 0)]
    for rank, suffix in enumerate(suffixes):
        next_data = suffixes[rank + 1].data if rank + 1 < len(suffixes) else b""
        lcp = _common_prefix_length(suffix.data, next_data, min_length)
        repeat_length = len(suffix.data) if suffix.is_repeated else lcp
        if repeat_length > stack[-1].length:
            stack.append(_Interval(repeat_length, rank))
        stack[-1].absorb(suffix)
        stack[-1].leaves.append(suffix)
        while stack[-1].length > lcp:
            closed = stack.pop()
            yield closed, rank + 1
            if lcp > stack[-1].length:
                stack.append(_Interval(lcp, closed.first))
            stack[-1].absorb(closed)


def _common_prefix_length(data: bytes, other: bytes, min_length: int) -> int:
    """Return the length of the longest common prefix, or 0 if it is less than `min_length`."""
    if data[:min_length] != other[:min_length]:
        return 0
    length = min(len(data), len(other))
    diff_bits = int.from_bytes(data[:length]) ^ int.from_bytes(other[:length])
    return length - (diff_bits.bit_length() + 7) // 8


def _scan_blocks(
    blocks: Iterable[list], min_length: int, depth: int, nested: bool
) -> Iterator[tuple]:
    """Yield `_FINDINGS` rows for repeat occurrences and, with a null length, block boundaries.

    If `nested` is false, a suffix is reported only for its longest repeat, which covers the others.
    """
    for block in blocks:
        boundaries = [block[0], block[-1]][: len(block)]
        for interval, stop in _iter_lcp_intervals(block, min_length):
            repeat = block[interval.first].data[: interval.length]
            if nested and (interval.first == 0 or stop == len(block)):
                boundaries.append(
                    _Suffix(repeat, interval.before, interval.restart, None, [])
                )
            left_diverse = interval.before == VARIED
            if left_diverse or interval.restart:
                repeat_id = hashlib.sha256(repeat).hexdigest()[:32]
                repeat_fields = (
                    repeat_id,
                    interval.length,
                    left_diverse and interval.length < depth,
                )
                prefix = repeat[:min_length] if nested else None
                for suffix in (
                    block[interval.first : stop] if nested else interval.leaves
                ):
                    yield prefix, None, None, suffix.text_id, suffix.starts, *repeat_fields
        for boundary in boundaries:
            yield *boundary, None, None, None


def _sort_and_scan_suffixes(
    suffixes: DataFrame,
    min_length: int,
    depth: int,
    keep: Callable[[DataFrame], DataFrame],
    nested: bool,
) -> tuple[DataFrame, DataFrame]:
    """Sort `suffixes` and return the repeats found within blocks and those at block boundaries."""
    scan = partial(_scan_blocks, min_length=min_length, depth=depth, nested=nested)
    block_bytes = BLOCK_BYTES

    def chunk_by_size(rows: Iterator[tuple]) -> Iterator[list[_Suffix]]:
        block, size = [], 0
        for suffix in map(_Suffix._make, rows):
            block.append(suffix)
            size += len(suffix.data) + 32 * (8 + len(suffix.starts))
            if size >= block_bytes:
                yield block
                block, size = [], 0
        if block:
            yield block

    def group_by_prefix(rows: Iterator[tuple]) -> Iterator[list[_Suffix]]:
        for _, group in groupby(rows, lambda row: row[0][:min_length]):
            yield list(map(_Suffix._make, group))

    with overridden(suffixes.sparkSession, _SMALL_SAMPLE):
        suffix_array = suffixes.orderBy("data", "text_id", "before", "restart")
        scan_results = keep(
            map_tuples(suffix_array, lambda rows: scan(chunk_by_size(rows)), _FINDINGS)
        )
    is_boundary = F.col("length").isNull()
    boundaries = scan_results.filter(is_boundary).select(suffixes.columns)
    boundaries = boundaries.repartition(
        F.substring("data", 1, min_length)
    ).sortWithinPartitions("data")
    cross_block = map_tuples(
        boundaries, lambda rows: scan(group_by_prefix(rows)), _FINDINGS
    )
    return scan_results.filter(~is_boundary), cross_block.filter(~is_boundary)
