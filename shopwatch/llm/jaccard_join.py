"""Near-duplicate clustering using an exact Jaccard similarity join over a token-group matrix.

Similar documents are placed in groups of bounded size, and each group stores the union of its
shingles (Li, Yu and Koudas, 2021). A query's overlap with that union bounds its similarity to every
member, so only candidate groups need to be verified. The steps:

1. Deduplicate the shingle sets and apply a prefix filter. A set's prefix holds its rarest shingles,
   several of which it must share with any match. Prune sets that share too few with the corpus.
2. Block the remaining sets by their most frequent prefix token (the ``family`` column). Split each
   block into groups, and find the links within each group while building it.
3. Use the matrix of prefix tokens by groups to generate candidate group pairs.

Large blocks of near-duplicates avoid an all-pairs comparison. Each partition of a block is compared
with the block's first document, its leader, and groups already connected through it are never
paired. Only `count_links` cannot use this optimization.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from shopwatch.llm import buckets
from shopwatch.llm.arrays import (
    any_in_run,
    run_start_mask,
    distinct,
    find_runs,
    label_components,
)
from shopwatch.llm.components import find_connected_components, with_component
from shopwatch.llm.frames import (
    Batches,
    iter_batch_chunks,
    map_tuples,
    prefilter_by_keys,
    saved,
    text_bytes,
    unique_column_name,
    workspace,
)
from shopwatch.llm.rarity import count_tokens
from shopwatch.llm.shingle_groups import (
    Group,
    min_prefix_overlap,
    select_prefix_tokens,
    hash_shingles,
)
from shopwatch.llm.similarity import Jaccard
from shopwatch.operators.skew import salted_join

_GROUP_SHINGLES = 1 << 18
_POSTINGS_PER_BUCKET = 1 << 19
_POSTING_DTYPE = np.dtype([*buckets.KEY_FIELDS, ("set_hash", "<i8")])
_OVERLAP_DTYPE = np.dtype(
    [*buckets.KEY_FIELDS, ("n_shared", "<i4"), ("holders", "<i4"), ("token", "<i8")]
)
_PROFILES_SCHEMA = (
    "doc_id long, text_hash long, n_shingles long, set_hash long, set_check long,"
    " needed long, prefix binary"
)
_GROUPS_SCHEMA = (
    "group_id binary, label long, smallest long, largest long, needed long, prefix array<long>,"
    " links array<struct<id: long, root: long>>, ids binary, tokens binary, holds binary"
)
_STORED_GROUP_FIELDS = ("ids", "tokens", "holds")


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    group_size: int = 256,
    rarity_bits: int = 22,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its cluster's lowest id).

    Two documents are linked if the Jaccard similarity of their `shingle_words`-word shingle sets is
    at least `threshold`. There are no false negatives. Shingles are compared by 64-bit hash.
    `group_size` and `rarity_bits`, which sizes the shingle frequency table, only affect speed.

    A text shorter than `shingle_words` is one shingle. Null and blank texts have none and never
    match. There is one output row per input row: rows that share an id are one graph node, and rows
    with a null id have no links or component. Other columns are dropped. Empty input gives no rows.
    """
    jaccard = Jaccard.at_least(threshold)
    texts, settings = _prepare_texts(docs, shingle_words, jaccard, rarity_bits)
    with workspace() as checkpoint:
        profiles, linkable, sets = _deduplicate_sets(texts, settings, checkpoint)
        members = checkpoint(
            _partition_blocks(
                checkpoint(_with_blocking_key(sets, linkable)), group_size
            )
        )
        partitioned = _collect_texts_by_part(members, texts, "doc_id", "text_hash")
        groups = checkpoint(
            map_tuples(partitioned, partial(_build_groups, **settings), _GROUPS_SCHEMA)
        )
        cross_group_links = map_tuples(
            _find_candidate_group_pairs(groups, jaccard),
            partial(_open, jaccard=jaccard),
            "id long, root long",
        )
        representatives = sets.select(
            "set_hash", "set_check", F.col("doc_id").alias("root")
        )
        duplicate_links = linkable.join(
            representatives, ["set_hash", "set_check"]
        ).select("doc_id", "root")
        components = find_connected_components(
            cross_group_links.union(groups.select(F.inline("links"))).union(
                duplicate_links
            )
        )
        sizes = profiles.select("doc_id", "n_shingles")
        return saved(
            with_component(sizes, components, "doc_id", "component_id"), "classes"
        )


def drop_near_duplicates(docs: DataFrame, **cluster_options: float) -> DataFrame:
    """Keep the document with the lowest id in each cluster from `cluster_near_duplicates`.

    Columns are unchanged. Rows with the same id and text are deduplicated, and all other unlinked
    rows are kept.
    """
    clusters = cluster_near_duplicates(docs, **cluster_options)
    duplicate_ids = (
        clusters.filter("doc_id != component_id").select("doc_id").distinct()
    )
    hash_col = unique_column_name(docs, "version")
    representatives = docs.join(duplicate_ids, "doc_id", "left_anti").withColumn(
        hash_col, F.xxhash64("text")
    )
    return representatives.dropDuplicates(["doc_id", hash_col]).to(docs.schema)


def count_links(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    group_size: int = 256,
    rarity_bits: int = 22,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``n_links``, the number of other rows directly linked to it.

    Links and edge cases follow `cluster_near_duplicates`, and duplicate rows link to each other.
    Identical sets are compared once and weighted by row count. A block of near-duplicates requires
    comparing all pairs of its groups. That work is distributed across tasks, which emit one count
    per member rather than the matching pairs.
    """
    jaccard = Jaccard.at_least(threshold)
    set_keys = ["set_hash", "set_check"]
    texts, settings = _prepare_texts(docs, shingle_words, jaccard, rarity_bits)
    with workspace() as checkpoint:
        profiles, linkable, sets = _deduplicate_sets(texts, settings, checkpoint)
        members = checkpoint(
            _partition_blocks(
                checkpoint(_with_blocking_key(sets, linkable)), group_size, led=False
            )
        )
        # doc_id may not be unique, so identify group members by their set hash.
        partitioned = _collect_texts_by_part(members, texts, "set_hash", "weight")
        schema = f"{_GROUPS_SCHEMA}, weights array<long>"
        groups = checkpoint(
            map_tuples(partitioned, partial(_build_weighted_groups, **settings), schema)
        )
        group_cols = (*_STORED_GROUP_FIELDS, "weights")
        cross_group_pairs = _find_candidate_group_pairs(groups, jaccard, group_cols)
        pairs = cross_group_pairs.union(groups.select(*group_cols, *group_cols))
        counts = map_tuples(
            pairs,
            partial(_sum_neighbor_weights, jaccard=jaccard),
            "set_hash long, others long",
        )
        neighbor_counts = counts.groupBy("set_hash").agg(
            F.sum("others").alias("others")
        )
        n_links = (F.col("weight") - 1 + F.zeroifnull("others")).alias("n_links")
        links_per_set = sets.join(neighbor_counts, "set_hash", "left").select(
            *set_keys, n_links
        )
        rows = salted_join(
            linkable.select("doc_id", *set_keys), links_per_set, set_keys
        )
        unlinked = profiles.filter(~_is_linkable()).select("doc_id", F.lit(0))
        return saved(rows.select("doc_id", "n_links").union(unlinked), "link-counts")


def _prepare_texts(
    docs: DataFrame, width: int, jaccard: Jaccard, rarity_bits: int
) -> tuple[DataFrame, dict]:
    """Return the texts with their hashes, and the shingling settings to pass to tasks."""
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64(text_bytes()).alias("text_hash"),
        text_bytes().alias("text"),
    )
    rarity = count_tokens(texts, partial(_all_shingles, width=width), rarity_bits)
    return texts, {"width": width, "jaccard": jaccard, "rarity": rarity}


def _is_linkable() -> Column:
    return F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)


def _deduplicate_sets(
    texts: DataFrame, settings: dict, checkpoint: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all row profiles, the linkable ones, and the lowest-id representative of each set."""
    profiles = checkpoint(
        texts.mapInArrow(partial(_build_profiles, **settings), _PROFILES_SCHEMA)
    )
    linkable = profiles.filter(_is_linkable())
    sets = linkable.groupBy("set_hash", "set_check", "n_shingles", "needed").agg(
        F.min("doc_id").alias("doc_id"),
        F.min_by("text_hash", "doc_id").alias("text_hash"),
        F.count("*").alias("weight"),
    )
    return profiles, linkable, checkpoint(sets)


def _all_shingles(texts: list[bytes], width: int) -> np.ndarray:
    return np.concatenate([np.empty(0, np.uint64), *hash_shingles(texts, width)])


def _build_profiles(
    batches: Batches, width: int, jaccard: Jaccard, rarity: Broadcast
) -> Batches:
    for batch in iter_batch_chunks(batches):
        sets = list(map(distinct, hash_shingles(batch["text"].to_pylist(), width)))
        digests = np.frombuffer(b"".join(map(xxh3_128_digest, sets)), np.int64)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "n_shingles": list(map(len, sets)),
                "set_hash": digests[::2],
                "set_check": digests[1::2],
                "needed": [min_prefix_overlap(len(tokens), jaccard) for tokens in sets],
                "prefix": [
                    select_prefix_tokens(tokens, rarity.value, jaccard).tobytes()
                    for tokens in sets
                ],
            }
        )


def _with_blocking_key(sets: DataFrame, profiles: DataFrame) -> DataFrame:
    """Keep `sets` with enough prefix overlap, adding the most shared prefix token as ``family``."""
    n_bytes = profiles.agg(F.sum(F.length("prefix"))).first()[0] or 0
    n_buckets = 1 + n_bytes // 8 // _POSTINGS_PER_BUCKET
    build_postings, count_shared = (
        partial(func, n_buckets=n_buckets)
        for func in (_build_postings, _count_shared_tokens)
    )
    by_token = profiles.select("set_hash", "prefix").mapInArrow(
        build_postings, buckets.PACKED
    )
    by_set = buckets.map_buckets(by_token, count_shared, buckets.PACKED)
    schema = "set_hash long, n_shared int, family long"
    overlaps = buckets.map_buckets(by_set, _aggregate_overlap_counts, schema)
    return sets.join(overlaps, "set_hash").filter("n_shared >= needed")


def _build_postings(batches: Batches, n_buckets: int) -> Batches:
    for batch in iter_batch_chunks(batches, column="prefix"):
        prefixes = set(zip(batch["set_hash"].to_pylist(), batch["prefix"].to_pylist()))
        hashes, tokens = zip(*sorted(prefixes))
        keys = np.frombuffer(b"".join(tokens), np.uint64)
        records = np.zeros(len(keys), _POSTING_DTYPE)
        records["key"] = keys
        records["set_hash"] = np.repeat(hashes, [len(prefix) // 8 for prefix in tokens])
        yield buckets.pack_into_buckets(records, n_buckets)


def _count_shared_tokens(_: int, data: bytes, n_buckets: int) -> pa.Table:
    """Count each set's shared tokens in this bucket and find the most frequent one.

    Tokens flagged as ``crowded`` always count as shared.
    """
    records = buckets.sort_by_key(data, _POSTING_DTYPE)
    starts, lengths = find_runs(records["key"])
    is_different_set = run_start_mask(records["set_hash"])
    is_different_set[starts] = False
    is_hot_key = any_in_run(records["crowded"], starts, lengths)
    is_shared = is_hot_key | any_in_run(is_different_set, starts, lengths)
    overlaps = np.zeros(is_shared.sum(), _OVERLAP_DTYPE)
    overlaps["key"], overlaps["token"] = (
        records["set_hash"][is_shared],
        records["key"][is_shared],
    )
    overlaps["holders"] = np.where(is_hot_key, 1 << 30, np.repeat(lengths, lengths))[
        is_shared
    ]
    overlaps["n_shared"] = 1
    return pa.table(
        buckets.pack_into_buckets(_merge_overlaps_by_set(overlaps), n_buckets)
    )


def _aggregate_overlap_counts(_: int, data: bytes) -> pa.Table:
    totals = _merge_overlaps_by_set(np.frombuffer(data, _OVERLAP_DTYPE))
    columns = (
        totals["key"].astype(np.int64),
        totals["n_shared"].copy(),
        totals["token"].copy(),
    )
    return pa.table(list(columns), ["set_hash", "n_shared", "family"])


def _merge_overlaps_by_set(overlaps: np.ndarray) -> np.ndarray:
    ordered = overlaps.take(
        np.lexsort([overlaps["token"], -overlaps["holders"], overlaps["key"]])
    )
    starts, _ = find_runs(ordered["key"])
    merged = ordered.take(starts)
    merged["n_shared"] = np.add.reduceat(ordered["n_shared"], starts)
    return merged


def _partition_blocks(sets: DataFrame, group_size: int, led: bool = True) -> DataFrame:
    """Split blocks into partitions. If `led`, replicate a split block's leader to each of them."""
    load_factor = F.greatest(
        F.count("*") / group_size, F.sum("n_shingles") / _GROUP_SHINGLES
    )
    leader = F.min_by("set_hash", F.struct("doc_id", "set_hash")).alias("leader")
    blocks = sets.groupBy("family").agg(F.ceil(load_factor).alias("n_parts"), leader)
    is_leader = (F.col("set_hash") == F.col("leader")) & (F.col("n_parts") > 1) & led
    all_partitions = F.sequence(F.lit(0), F.col("n_parts") - 1)
    partitions = F.when(is_leader, all_partitions).otherwise(
        F.array(F.pmod("set_check", "n_parts"))
    )
    return salted_join(sets, blocks, ["family"]).select(
        *("doc_id", "text_hash", "set_hash", "weight", "family"),
        F.explode(partitions).alias("part"),
        is_leader.alias("leads"),
    )


def _collect_texts_by_part(
    members: DataFrame, texts: DataFrame, *metadata_cols: str
) -> DataFrame:
    """Join members to their texts and sort so each block partition is contiguous, leader first.

    `metadata_cols` precede the text in each output row.
    """
    join_keys = ["doc_id", "text_hash"]
    partition_keys = ["family", "part"]
    # Force a sort-merge join: members grows with the corpus, so it should never be broadcast.
    joined = prefilter_by_keys(texts, members, join_keys).join(
        members.hint("merge"), join_keys
    )
    partitioned = joined.select(
        *partition_keys, "leads", *metadata_cols, "text"
    ).repartition(*partition_keys)
    return partitioned.sortWithinPartitions(
        *partition_keys, F.desc("leads"), *metadata_cols
    )


def _build_groups(
    rows: Iterator[tuple], width: int, jaccard: Jaccard, rarity: Broadcast
) -> Iterator[tuple]:
    """Build up to two groups per block partition: the sets connected to its leader, and the rest.

    Groups with the same ``label`` are known to be connected. Only leader groups have negative labels.
    """
    for (block_key, partition_id), members in groupby(rows, itemgetter(0, 1)):
        unique_members = [member for member, _ in groupby(members)]
        _, _, is_leader, ids, _, texts = zip(*unique_members)
        sets = list(map(distinct, hash_shingles(list(texts), width)))
        full_group = Group.of(np.array(ids), sets)
        roots = label_components(
            full_group.ids, full_group.ids, full_group.links(full_group, jaccard)
        )[: len(ids)]
        connected_to_leader = (roots == roots[0]) & is_leader[0]
        for is_leader_group in np.unique(connected_to_leader).tolist():
            indices = np.flatnonzero(connected_to_leader == is_leader_group).tolist()
            group_sets = [sets[member] for member in indices]
            group = (
                Group.of(full_group.ids[indices], group_sets)
                if len(indices) < len(ids)
                else full_group
            )
            group_id = xxh3_128_digest(f"{block_key} {partition_id} {is_leader_group}")
            label = xxh3_64_intdigest(str(ids[0]) if is_leader_group else group_id) >> 1
            prefixes = [
                select_prefix_tokens(tokens, rarity.value, jaccard)
                for tokens in group_sets
            ]
            min_size = min(map(len, group_sets))
            max_size = max(map(len, group_sets))
            yield (
                group_id,
                ~label if is_leader_group else label,
                min_size,
                max_size,
                min_prefix_overlap(min_size, jaccard),
                distinct(np.concatenate(prefixes)).view(np.int64),
                [(ids[member], int(roots[member])) for member in indices],
                *group.columns(),
            )


def _build_weighted_groups(
    rows: Iterator[tuple], **settings: object
) -> Iterator[tuple]:
    """Build one group per leaderless block partition and append its members' weights."""
    for _, partition_rows in groupby(rows, itemgetter(0, 1)):
        members = [member for member, _ in groupby(partition_rows)]
        (group,) = _build_groups(iter(members), **settings)
        yield *group, [weight for *_, weight, _ in members]


def _find_candidate_group_pairs(
    groups: DataFrame, jaccard: Jaccard, columns: tuple = _STORED_GROUP_FIELDS
) -> DataFrame:
    """Return both groups' `columns` for pairs not yet connected that have enough prefix overlap."""
    metadata_cols = ("group_id", "label", "smallest", "largest", "needed")
    matrix = groups.select(F.explode("prefix").alias("token"), *metadata_cols)
    min_labels = matrix.groupBy("token").agg(F.min("label").alias("lowest"))
    # Exclude groups with a token's lowest label from the query side so they never join each other.
    queries = salted_join(matrix, min_labels, ["token"]).filter("label > lowest")
    queries = queries.select(
        "token", *(F.col(name).alias(f"query_{name}") for name in metadata_cols)
    )
    smaller_size = F.least("largest", "query_largest")
    larger_size = F.greatest("smallest", "query_smallest", smaller_size)
    pairs = (
        queries.join(matrix, "token")
        .filter(
            (F.col("query_label") > F.col("label"))
            & jaccard.holds(smaller_size, smaller_size, larger_size)
        )
        .groupBy(
            "query_group_id",
            "group_id",
            F.greatest("needed", "query_needed").alias("needed"),
        )
        .count()
        .filter("count >= needed")
    )
    group_data = groups.select("group_id", *columns)
    query_data = group_data.toDF(*(f"query_{name}" for name in group_data.columns))
    joined = pairs.join(query_data, "query_group_id").join(group_data, "group_id")
    return joined.select(*query_data.columns[1:], *columns)


def _open(pairs: Iterator[tuple], jaccard: Jaccard) -> Iterator[tuple]:
    for pair in pairs:
        queries = Group.from_columns(*pair[:3])
        group = Group.from_columns(*pair[3:])
        adjacency = queries.links(group, jaccard)
        if adjacency.any():
            ids = np.concatenate([queries.ids, group.ids])
            roots = label_components(queries.ids, group.ids, adjacency)
            yield from zip(ids[ids != roots].tolist(), roots[ids != roots].tolist())


def _sum_neighbor_weights(pairs: Iterator[tuple], jaccard: Jaccard) -> Iterator[tuple]:
    """Sum the weights of each member's neighbors per group pair. A group may pair with itself."""
    for pair in pairs:
        queries = Group.from_columns(*pair[:3])
        group = Group.from_columns(*pair[4:7])
        adjacency = queries.links(group, jaccard)
        if np.array_equal(queries.ids, group.ids):
            adjacency = np.triu(adjacency, 1)
        ids = np.concatenate([queries.ids, group.ids])
        weights = np.concatenate(
            [adjacency @ np.array(pair[7]), np.array(pair[3]) @ adjacency]
        )
        yield from zip(ids[weights > 0].tolist(), weights[weights > 0].tolist())
