"""Remove near-duplicate lines using an exact set-similarity join.

Candidates come from prefix filtering: with words sorted rarest first, two similar lines must share
a word in their prefixes (Xiao, Wang, Lin and Yu, 2008). Lines are grouped into posting lists by
prefix word, and candidate pairs are pruned with length, positional and bitmap filters (Sandes,
Teodoro and Melo, 2020). The remaining pairs are verified against their full word sets.

One earlier match is enough to remove a line, which avoids enumerating all pairs of similar lines.
The first pass verifies only the best earlier candidate for each posting. Only the lines that remain
unresolved are joined with their full posting lists.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwatch.llm import buckets
from shopwatch.llm.arrays import (
    any_in_run,
    run_start_mask,
    distinct,
    lengths_to_offsets,
    chunk_by_size,
    ranges,
    find_runs,
    hash_uint64,
)
from shopwatch.llm.frames import (
    Batches,
    iter_batch_chunks,
    estimate_num_partitions,
    saved,
    text_bytes,
    unique_column_name,
    workspace,
)
from shopwatch.llm.rarity import count_tokens, lookup_frequencies
from shopwatch.llm.similarity import Jaccard
from shopwatch.llm.words import tokenize_words

NEIGHBOURS = 1024
"""Maximum number of postings in the same list to compare when finding a posting's best candidate."""

_NO_ID = 2**63 - 1
_TEXT_PER_BUCKET = 8 << 20
_PAIRS_AT_ONCE = 1 << 17
_WIDTH_STEPS = 96 << np.arange(5)
"""Word-set sizes at which a line's bitmap doubles in width, starting from 64 bits."""
_N_WIDTHS = len(_WIDTH_STEPS) + 1
_CONTENDERS = (
    "list long, line binary, size int, largest_partner int, bitmap array<long>,"
    " repeats boolean, best binary, unsure boolean"
)


def remove_similar_lines(
    docs: DataFrame, threshold: float = 0.8, rarity_bits: int = 22
) -> DataFrame:
    """Remove each line of ``text`` that is a near-duplicate of any earlier line.

    Lines are near-duplicates if their sets of lowercased words have a Jaccard similarity of at
    least `threshold`. Words are identified by 64-bit hashes. Lines are split on ``\\n`` and ordered
    by ``doc_id`` and position; the earlier line may be in the same document and may itself be
    removed. Adds ``n_lines`` and ``removed_lines`` (zero-based line numbers). `rarity_bits` only
    affects performance.

    Blank lines are kept. A null text stays null and has no lines. Rows with a null id sort last.
    Rows with the same id are ordered by text hash; if their text also matches, they are treated as
    one document and get the same result. Empty input returns no rows.
    """
    jaccard = Jaccard.at_least(threshold)
    texts = docs.select(_document_key().alias("document"), text_bytes().alias("text"))
    rarity = count_tokens(
        texts, lambda chunk: tokenize_words(chunk).hashes, rarity_bits
    )
    n_buckets = estimate_num_partitions(texts, _TEXT_PER_BUCKET)
    build_postings = partial(
        _build_postings, rarity=rarity, jaccard=jaccard, n_buckets=n_buckets
    )
    find_candidates = partial(
        _find_candidate_postings,
        jaccard=jaccard,
        n_buckets=n_buckets,
        neighbours=NEIGHBOURS,
    )
    with workspace() as materialize:
        packed = texts.mapInArrow(build_postings, buckets.PACKED)
        postings = materialize(
            buckets.map_buckets(packed, find_candidates, _CONTENDERS)
        )
        candidates = postings.where(~F.col("repeats"))
        word_sets = materialize(_fetch_word_sets(candidates, texts))
        best_pairs = candidates.select("line", F.col("best").alias("earlier")).dropna()
        exact_duplicates = postings.where("repeats").select("line")
        resolved = materialize(
            exact_duplicates.union(
                _verify_candidate_pairs(best_pairs, word_sets, jaccard)
            ).distinct()
        )
        unresolved = candidates.where("unsure").join(resolved, "line", "left_anti")
        fallback_matches = _verify_candidate_pairs(
            _find_all_candidates(unresolved, candidates, jaccard), word_sets, jaccard
        )
        removed = saved(
            _group_lines_by_document(resolved.union(fallback_matches)), "lines"
        )
    join_key = unique_column_name(docs, "document")
    numbers_col = unique_column_name(docs, "numbers")
    joined = docs.withColumn(join_key, _document_key()).join(
        removed.toDF(join_key, numbers_col), join_key, "left"
    )
    removed_lines = F.coalesce(numbers_col, F.array().cast("array<int>"))
    lines = F.split("text", "\n")
    n_lines = F.coalesce(F.array_size(lines), F.lit(0))
    cleaned = F.arrow_udf(_drop_lines, "binary")(
        F.col("text").cast("binary"), removed_lines
    )
    output_cols = {
        "text": cleaned.cast("string"),
        "n_lines": n_lines,
        "removed_lines": removed_lines,
    }
    return joined.withColumns(output_cols).drop(join_key, numbers_col)


def _document_key() -> Column:
    """Build a 12-byte document key from the id and text hash.

    Appending a 4-byte line number gives a line key. Keys sort in corpus order.
    """
    unsigned_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).bitwiseXOR(
        -(2**63)
    )
    return F.unhex(F.format_string("%016x%08x", unsigned_id, F.hash(text_bytes())))


def _group_lines_by_document(lines: DataFrame) -> DataFrame:
    line_number = F.conv(F.hex(F.substring("line", 13, 4)), 16, 10).cast("int")
    documents = lines.groupBy(F.substring("line", 1, 12).alias("document"))
    return documents.agg(F.sort_array(F.collect_set(line_number)).alias("numbers"))


def _drop_lines(texts: pa.Array, numbers: pa.Array) -> pa.Array:
    def clean_text(text: bytes | None, removed_lines: set[int]) -> bytes | None:
        if not removed_lines:
            return text
        return b"\n".join(
            line for i, line in enumerate(text.split(b"\n")) if i not in removed_lines
        )

    rows = (
        clean_text(text.as_py(), set(removed.as_py()))
        for text, removed in zip(texts, numbers)
    )
    return pa.array(rows, pa.binary(), size=len(texts))


@dataclass(frozen=True)
class _Lines:
    """The tokenized, non-blank lines of a batch of documents."""

    names: np.ndarray
    sizes: np.ndarray
    words: np.ndarray
    """Each line's distinct word hashes, sorted rarest first and concatenated in line order."""

    @classmethod
    def of(cls, batch: pa.RecordBatch, rarity: np.ndarray) -> "_Lines":
        words = tokenize_words(batch["text"].to_pylist())
        codes, vocabulary = pd.factorize(words.hashes, sort=True)
        frequency_order = np.argsort(
            lookup_frequencies(rarity, vocabulary), kind="stable"
        )
        ranks = np.empty_like(frequency_order)
        ranks[frequency_order] = np.arange(len(frequency_order))
        line_breaks = np.flatnonzero(words.data == ord("\n"))
        n_words = np.diff(np.searchsorted(words.starts, line_breaks))
        entries = distinct(
            np.repeat(np.arange(len(n_words)) << 32, n_words) | ranks[codes]
        )
        starts, sizes = find_runs(entries >> 32)
        line_idx = entries[starts] >> 32
        first_lines = np.searchsorted(line_breaks, words.text_starts)
        doc_idx = np.searchsorted(first_lines, line_idx, "right") - 1
        line_keys = np.empty(len(line_idx), [("document", "V12"), ("number", ">u4")])
        line_keys["document"] = np.array(batch["document"].to_pylist(), "V12")[doc_idx]
        line_keys["number"] = line_idx - first_lines[doc_idx]
        key_halves = line_keys.view(">u8").reshape(-1, 2).astype(np.uint64)
        return cls(key_halves, sizes, vocabulary[frequency_order][entries & 0xFFFFFFFF])

    def bitmaps(self, line_idx: np.ndarray, width: int) -> np.ndarray:
        """Build a bitmap of ``2 ** width`` uint64 values for each line in `line_idx`.

        Each word flips one bit, so the Hamming distance between two bitmaps is a lower bound on
        the number of words in which the lines differ.
        """
        words = self.words[
            ranges(lengths_to_offsets(self.sizes)[line_idx], self.sizes[line_idx])
        ]
        slots = np.repeat(np.arange(len(line_idx)) << width, self.sizes[line_idx])
        slots += (words >> 6).view(np.int64) & ((1 << width) - 1)
        bitmaps = np.zeros(len(line_idx) << width, np.uint64)
        np.bitwise_xor.at(bitmaps, slots, np.uint64(1) << (words & 63))
        return bitmaps.reshape(-1, 1 << width)


def _posting_dtype(width: int) -> np.dtype:
    line_fields = [
        ("line", "<u8", 2),
        ("size", "<i4"),
        ("sum", "<u8"),
        ("bitmap", "<u8", (1 << width,)),
    ]
    return np.dtype([*buckets.KEY_FIELDS, ("position", "<i4"), *line_fields])


def _select_bitmap_width(sizes: np.ndarray) -> np.ndarray:
    return np.searchsorted(_WIDTH_STEPS, sizes, "right")


def _build_postings(
    batches: Batches, rarity: Broadcast, jaccard: Jaccard, n_buckets: int
) -> Batches:
    """Emit postings for each line's prefix words. Pairs use the shorter line's bitmap width."""
    for batch in iter_batch_chunks(batches):
        lines = _Lines.of(batch, rarity.value)
        sizes = lines.sizes
        starts = lengths_to_offsets(lines.sizes)[:-1]
        checksums = np.add.reduceat(lines.words, starts)
        min_overlaps = jaccard.least_overlap(sizes)
        min_width = _select_bitmap_width(min_overlaps)
        max_width = _select_bitmap_width(sizes)
        # An exact duplicate within this batch needs only one posting to be detected.
        order = np.lexsort([*lines.names.T[::-1], checksums])
        prefix_lengths = sizes - min_overlaps + 1
        prefix_lengths[order[~run_start_mask(checksums[order], sizes[order])]] = 1
        for width in range(_N_WIDTHS):
            line_idx = np.flatnonzero((min_width <= width) & (width <= max_width))
            records = np.zeros(len(line_idx), _posting_dtype(width))
            records["line"], records["size"] = lines.names[line_idx], sizes[line_idx]
            records["sum"], records["bitmap"] = checksums[line_idx], lines.bitmaps(
                line_idx, width
            )
            records = np.repeat(records, prefix_lengths[line_idx])
            records["position"] = ranges(0, prefix_lengths[line_idx])
            records["key"] = lines.words[
                ranges(starts[line_idx], prefix_lengths[line_idx])
            ]
            yield buckets.pack_into_buckets(
                records, n_buckets, first_bucket=width * n_buckets
            )


def _find_candidate_postings(
    bucket: int, data: bytes, jaccard: Jaccard, n_buckets: int, neighbours: int
) -> pa.Table:
    """Return a bucket's postings that are exact duplicates (``repeats``) or may have a match.

    ``best`` is a posting's best earlier candidate line. ``unsure`` is true if there may be others.
    """
    width = bucket // n_buckets
    records = np.frombuffer(data, _posting_dtype(width))
    sort_keys = [records["key"], records["size"], records["sum"], *records["line"].T]
    records = records.take(_sort_indices(sort_keys))
    records["crowded"] = any_in_run(records["crowded"], *find_runs(records["key"]))
    # Duplicate rows and hot keys can emit a posting twice. Deduplicate to avoid self-matches.
    records = records[run_start_mask(records["key"], *records["line"].T)]
    is_duplicate = ~run_start_mask(records["key"], records["size"], records["sum"])
    postings = records[~is_duplicate]
    duplicates = records[is_duplicate & (records["position"] == 0)]
    best, n_earlier, is_paired, is_truncated = _search_neighbors(
        postings, jaccard, neighbours
    )
    is_incomplete = postings["crowded"] | any_in_run(
        is_truncated, *find_runs(postings["key"])
    )
    is_candidate = is_paired | is_incomplete
    rows = np.concatenate([postings[is_candidate], duplicates])
    best = np.pad(best[is_candidate], (0, len(duplicates)), constant_values=-1)
    sizes = rows["size"].astype(np.int64)
    max_match_size = jaccard.largest_partner(sizes, sizes - rows["position"]).clip(
        max=2**31 - 1
    )
    bitmap_offsets = np.arange(len(rows) + 1, dtype=np.int32) << width
    return pa.table(
        {
            "list": hash_uint64(rows["key"] + np.uint64(width)).view(np.int64),
            "line": _encode_line_keys(rows),
            "size": sizes.astype(np.int32),
            "largest_partner": max_match_size.astype(np.int32),
            "bitmap": pa.ListArray.from_arrays(
                bitmap_offsets, rows["bitmap"].ravel().view("i8")
            ),
            "repeats": np.arange(len(rows)) >= is_candidate.sum(),
            "best": _encode_line_keys(postings).take(pa.array(best, mask=best < 0)),
            "unsure": np.pad(
                ((n_earlier > 1) | is_incomplete)[is_candidate], (0, len(duplicates))
            ),
        }
    )


def _encode_line_keys(postings: np.ndarray) -> pa.Array:
    return buckets.to_binary_array(postings["line"].astype(">u8"))


def _sort_indices(columns: list[np.ndarray]) -> np.ndarray:
    """Argsort by `columns` using Arrow, which, unlike NumPy, only reads later columns on ties."""
    table = pa.table({str(i): column for i, column in enumerate(columns)})
    return pc.sort_indices(
        table, [(name, "ascending") for name in table.column_names]
    ).to_numpy()


def _search_neighbors(
    postings: np.ndarray, jaccard: Jaccard, neighbours: int
) -> tuple[np.ndarray, ...]:
    """Compare each posting with up to `neighbours` postings of equal or smaller size in its list.

    `postings` must be sorted by word and size. Returns, per posting: the index of its best earlier
    candidate (or -1), the number of earlier candidates that pass the filters, whether it belongs to
    any passing pair, and whether its search was truncated by the `neighbours` limit.
    """
    sizes = postings["size"].astype(np.int64)
    bitmaps = np.ascontiguousarray(postings["bitmap"])
    max_match_size = jaccard.largest_partner(sizes, sizes - postings["position"])
    list_keys = np.cumsum(run_start_mask(postings["key"])) << 32
    # Only index words early enough to be the first one shared with an equally long or longer line.
    indexed = np.flatnonzero(max_match_size >= sizes)
    index = (list_keys + sizes)[indexed]
    low = np.searchsorted(index, list_keys + jaccard.least_overlap(sizes))
    high = np.searchsorted(
        index, list_keys + np.minimum(max_match_size, sizes), "right"
    )
    high = np.minimum(high, np.searchsorted(indexed, np.arange(len(sizes))))
    counts = np.clip(high - low, 0, neighbours)
    packed_best = np.full(len(sizes), np.iinfo(np.int64).max)
    n_earlier = np.zeros(len(sizes), np.int64)
    is_paired = np.zeros(len(sizes), bool)
    for chunk in chunk_by_size(counts, _PAIRS_AT_ONCE):
        longer = np.repeat(np.arange(chunk.start, chunk.stop), counts[chunk])
        shorter = indexed[ranges(high[chunk] - counts[chunk], counts[chunk])]
        distance = np.bitwise_count(bitmaps[longer] ^ bitmaps[shorter]).sum(
            axis=1, dtype=np.int64
        )
        max_overlap = (sizes[longer] + sizes[shorter] - distance) >> 1
        passes = jaccard.holds(max_overlap, sizes[longer], sizes[shorter])
        passes &= sizes[longer] <= max_match_size[shorter]
        earlier, later = _order_pairs_by_position(
            postings["line"], longer[passes], shorter[passes]
        )
        np.minimum.at(packed_best, later, distance[passes] << 32 | earlier)
        np.add.at(n_earlier, later, 1)
        is_paired[earlier] = is_paired[later] = True
    best = np.where(n_earlier > 0, packed_best & 0xFFFFFFFF, -1)
    return best, n_earlier, is_paired, high - low > neighbours


def _order_pairs_by_position(
    line_keys: np.ndarray, current: np.ndarray, other: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    (high, low), (other_high, other_low) = line_keys[current].T, line_keys[other].T
    is_first = (high < other_high) | (high == other_high) & (low < other_low)
    return np.where(is_first, current, other), np.where(is_first, other, current)


def _fetch_word_sets(lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Fetch the sorted, distinct word hashes (``words``) for each ``line`` key."""
    requested_docs = texts.dropDuplicates(["document"]).join(
        _group_lines_by_document(lines), "document"
    )

    def extract_word_sets(batches: Batches) -> Batches:
        for batch in iter_batch_chunks(batches):
            line_keys, line_texts = [], []
            for doc_key, text, line_numbers in zip(*batch.to_pydict().values()):
                doc_lines = text.split(b"\n")
                line_keys.extend(
                    doc_key + number.to_bytes(4) for number in line_numbers
                )
                line_texts.extend(doc_lines[number] for number in line_numbers)
            words = tokenize_words(line_texts)
            word_sets = map(distinct, np.split(words.hashes, words.offsets[1:-1]))
            yield pa.record_batch(
                {
                    "line": line_keys,
                    "words": [hashes.view(np.int64) for hashes in word_sets],
                }
            )

    return requested_docs.mapInArrow(
        extract_word_sets, "line binary, words array<long>"
    )


def _verify_candidate_pairs(
    pairs: DataFrame, word_sets: DataFrame, jaccard: Jaccard
) -> DataFrame:
    """Return the ``line`` of each pair whose exact similarity to ``earlier`` meets the threshold."""
    joined = (
        pairs.distinct()
        .join(word_sets, "line")
        .join(word_sets.toDF("earlier", "others"), "earlier")
    )
    overlap = F.size(F.array_intersect("words", "others")).cast("long")
    return joined.where(
        jaccard.holds(overlap, F.size("words"), F.size("others"))
    ).select("line")


def _find_all_candidates(
    unresolved: DataFrame, postings: DataFrame, jaccard: Jaccard
) -> DataFrame:
    """Pair each `unresolved` posting with all ``earlier`` lines in its list that pass the filters."""
    columns = ("list", "line", "size", "largest_partner", "bitmap")
    others = postings.select(*columns).toDF(
        "list", "earlier", "other_size", "room", "other_bitmap"
    )
    size = F.col("size").cast("long")
    other_size = F.col("other_size")
    bit_diffs = F.zip_with(
        "bitmap", "other_bitmap", lambda a, b: F.bit_count(a.bitwiseXOR(b))
    )
    max_overlap = F.shiftright(
        size + other_size - F.aggregate(bit_diffs, F.lit(0), lambda acc, x: acc + x), 1
    )
    return (
        unresolved.join(others, "list")
        .where("earlier < line AND other_size <= largest_partner AND size <= room")
        .where(jaccard.holds(max_overlap, size, other_size))
        .select("line", "earlier")
    )
