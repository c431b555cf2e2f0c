"""Near-duplicate embedding detection: retrieve by binary code, then verify by cosine similarity.

Identical vectors are first deduplicated into one weighted row. The hash tables store only codes. A
vector is fetched and reranked only for buckets where its code has a neighbour by Hamming distance.
Vectors are shuffled in their input precision and upcast to double only to compute the cosine.

A bucket that is too large for one task is split into blocks, and each pair of blocks is one tile. A
vector pair is counted only in the first table where it collides, so tiles can emit one row per
vector instead of materializing the pairs.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwatch.llm.arrays import chunk_by_size, label_components
from shopwatch.llm.binary_codes import Codebook, fit_codebook, normalize_rows
from shopwatch.llm.buckets import to_binary_array
from shopwatch.llm.components import find_connected_components, with_component
from shopwatch.llm.frames import CHUNK_BYTES, Batches, map_tuples, saved, workspace
from shopwatch.operators.skew import salted_join

_VECTORS_PER_BUCKET = 16
_BUCKET_KEYS = ("scope", "table", "key")
_ENCODED_SCHEMA = (
    "content binary, scope string, id long, weight long, vector binary, code binary,"
    " keys array<int>"
)
_CANDIDATE_SCHEMA = "content binary, table int, key int"
_MATCH_SCHEMA = "content binary, id long, root long, n_links long"


def link_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.99,
    sample_size: int = 10_000,
    block_size: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Link rows with the same ``label`` and an ``embedding`` cosine similarity >= `threshold`.

    Returns each row's ``vec_id``, ``n_links`` to other rows, ``component_id`` (the minimum id in
    its connected component) and ``kept`` (whether it has that id). There are no false positives.
    `recall` is the approximate fraction of pairs found at the threshold; it is higher for closer
    pairs. The codebook is fitted on at most `sample_size` vectors, and every vector is indexed.

    A row has no links if its id, label or vector is null, or its vector is empty, zero or not
    finite; a row with a null id has no component and is kept. Vectors of different dimensions never
    link. Duplicate rows link to each other, and rows with the same id share a component. Other
    columns are dropped, and empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    is_float32 = vectors.select("embedding").dtypes[0][1] == "array<float>"
    element_type, precision = (
        ("float", np.float32) if is_float32 else ("double", np.float64)
    )
    hashed = _with_scope_and_digest(vectors, element_type)
    with workspace() as materialize:
        by_content = hashed.dropna(subset="content").groupBy(
            "content", "scope", "vector"
        )
        unique_vectors = materialize(
            by_content.agg(F.min("vec_id").alias("id"), F.count("*").alias("weight"))
        )
        codebook = _fit_codebook(unique_vectors, threshold, recall, sample_size, seed)
        local_codebook = Codebook(**codebook.value)
        encoded = materialize(
            unique_vectors.mapInArrow(
                partial(_encode, codebook=codebook), _ENCODED_SCHEMA
            )
        )
        indexed = encoded.select("*", F.posexplode("keys").alias("table", "key"))
        retrieve = partial(
            _retrieve_candidates,
            key_type=local_codebook.key_type,
            radius=local_codebook.radius,
        )
        candidates = materialize(
            map_tuples(
                _build_tiles(indexed, block_size), retrieve, _CANDIDATE_SCHEMA
            ).distinct()
        )
        tiles = _build_tiles(
            candidates.join(encoded, "content"), block_size, "id", "weight", "vector"
        )
        rerank = partial(
            _rerank,
            key_type=local_codebook.key_type,
            precision=precision,
            threshold=threshold,
        )
        matches = materialize(map_tuples(tiles, rerank, _MATCH_SCHEMA))
        link_counts = matches.groupBy("content").agg(F.sum("n_links").alias("n_others"))
        vector_stats = unique_vectors.select("content", "id", "weight").join(
            link_counts, "content", "left"
        )
        members = materialize(
            hashed.select("vec_id", "content").join(vector_stats, "content", "left")
        )
        edges = matches.select("id", "root").union(members.select("vec_id", "id"))
        clustered = with_component(
            members, find_connected_components(edges), "vec_id", "component_id"
        )
        n_links = F.coalesce(F.col("weight") - 1, F.lit(0)) + F.coalesce(
            "n_others", F.lit(0)
        )
        is_canonical = F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept")
        result = clustered.select(
            "vec_id", n_links.alias("n_links"), "component_id", is_canonical
        )
        return saved(result, "links")


def _with_scope_and_digest(vectors: DataFrame, element_type: str) -> DataFrame:
    """Add the ``scope`` within which vectors are compared, and a digest of each valid vector."""
    vec_id = F.col("vec_id").cast("long")
    vector = F.col("embedding").cast(f"array<{element_type}>")
    scope = F.concat(
        F.size(vector).cast("string"), F.lit(" "), F.col("label").cast("string")
    )
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    is_valid = is_finite & F.exists(vector, lambda x: x != 0)
    hashes = (F.xxhash64(F.lit(salt), scope, vector) for salt in range(2))
    digest = F.unhex(F.format_string("%016x%016x", *hashes))
    content_hash = F.when(vec_id.isNotNull() & scope.isNotNull() & is_valid, digest)
    hashed = vectors.select(vec_id, scope, vector, content_hash)
    return hashed.toDF("vec_id", "scope", "vector", "content")


def _fit_codebook(
    unique_vectors: DataFrame,
    threshold: float,
    recall: float,
    sample_size: int,
    seed: int,
) -> Broadcast:
    """Fit and broadcast a codebook in the largest scope's dimension, keeping its buckets small."""
    scope_counts = (
        unique_vectors.groupBy("scope", F.size("vector"))
        .count()
        .orderBy(F.desc("count"), "scope")
    )
    _, dimension, max_scope_size = scope_counts.first() or (None, 1, 1)
    sample_key = F.pmod(
        F.xxhash64(F.lit(seed), "content"), max(unique_vectors.count(), 1)
    )
    sample_df = (
        unique_vectors.filter(sample_key < 2 * sample_size)
        .orderBy(sample_key, "content")
        .limit(sample_size)
    )
    vectors = (
        scalar.values.to_numpy()
        for scalar in sample_df.select("vector").toArrow()["vector"]
    )
    sample = [_fold_to_dimension(vector[None], dimension)[0] for vector in vectors] or [
        np.ones(dimension)
    ]
    key_bits = min(
        max(math.ceil(math.log2(max_scope_size / _VECTORS_PER_BUCKET)), 6), 30
    )
    codebook = fit_codebook(np.array(sample), threshold, recall, key_bits, seed)
    return unique_vectors.sparkSession.sparkContext.broadcast(vars(codebook))


def _fold_to_dimension(vectors: np.ndarray, dimension: int) -> np.ndarray:
    """Normalize `vectors`, then fold or zero-pad them to `dimension`, preserving locality."""
    padded = np.pad(
        normalize_rows(vectors.astype(float)),
        [(0, 0), (0, -vectors.shape[1] % dimension)],
    )
    return padded.reshape(len(vectors), -1, dimension).sum(axis=1)


def _group_by_dimension(batches: Batches) -> Batches:
    for batch in batches:
        lengths = batch["vector"].value_lengths().to_numpy()
        for chunk in chunk_by_size(lengths, CHUNK_BYTES // 8):
            for length in np.unique(lengths[chunk]):
                yield batch[chunk].filter(lengths[chunk] == length)


def _encode(batches: Batches, codebook: Broadcast) -> Batches:
    local_codebook = Codebook(**codebook.value)
    for batch in _group_by_dimension(batches):
        vectors = batch["vector"].flatten().to_numpy().reshape(batch.num_rows, -1)
        keys = local_codebook.keys(
            _fold_to_dimension(vectors, len(local_codebook.mean))
        )
        offsets = np.arange(batch.num_rows + 1) * local_codebook.n_tables
        yield pa.record_batch(
            {
                **{name: batch[name] for name in ("content", "scope", "id", "weight")},
                "vector": to_binary_array(vectors),
                "code": to_binary_array(keys),
                "keys": pa.ListArray.from_arrays(
                    offsets, keys.ravel().astype(np.int32)
                ),
            }
        )


def _build_tiles(entries: DataFrame, block_size: int, *payload_cols: str) -> DataFrame:
    """Replicate each entry once per block of its bucket, then partition and sort by block pair."""
    entries = entries.select(*_BUCKET_KEYS, "content", "code", *payload_cols)
    bucket_sizes = entries.groupBy(*_BUCKET_KEYS).count().filter(F.col("count") > 1)
    n_blocks = F.ceil(F.col("count") / block_size)
    replicated = salted_join(entries, bucket_sizes, _BUCKET_KEYS).withColumns(
        {
            "block": F.pmod(F.xxhash64("content"), n_blocks),
            "other": F.explode(F.sequence(F.lit(0), n_blocks - 1)),
        }
    )
    tile_keys = [*_BUCKET_KEYS, "low", "high"]
    tiles = replicated.select(
        *_BUCKET_KEYS,
        F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"),
        *("block", "content", "code", *payload_cols),
    )
    return tiles.repartition(*tile_keys).sortWithinPartitions(*tile_keys)


class _Tile(NamedTuple):
    table: int
    key: int
    left: np.ndarray
    right: np.ndarray
    """Member indices of the two blocks, which may be the same block."""
    contents: tuple[bytes, ...]
    keys: np.ndarray
    payload: list[tuple]

    def distances(self) -> np.ndarray:
        """Return pairwise Hamming distances between the full codes of left and right members."""
        code_bytes = self.keys.view(np.uint8)
        words = np.zeros((len(code_bytes), -(-code_bytes.shape[1] // 8)), np.uint64)
        words.view(np.uint8)[:, : code_bytes.shape[1]] = code_bytes
        distances = np.zeros((len(self.left), len(self.right)), np.int16)
        for word in words.T:
            distances += np.bitwise_count(word[self.left, None] ^ word[self.right])
        return distances

    def first_meetings(self) -> np.ndarray:
        """Return a mask of the pairs that first collide in this tile, so each is counted once."""
        mask = np.ones((len(self.left), len(self.right)), bool)
        for keys in self.keys.T[: self.table]:
            mask &= keys[self.left, None] != keys[self.right]
        return np.triu(mask, 1) if np.array_equal(self.left, self.right) else mask


def _iter_tiles(rows: Iterator[tuple], key_type: np.dtype) -> Iterator[_Tile]:
    for (_, table, key, low, high), members in groupby(rows, itemgetter(slice(5))):
        blocks, digests, codes, *payload = list(zip(*members))[5:]
        left, right = (np.flatnonzero(np.equal(blocks, block)) for block in (low, high))
        keys = np.frombuffer(b"".join(codes), key_type).reshape(len(codes), -1)
        yield _Tile(table, key, left, right, digests, keys, payload)


def _retrieve_candidates(
    rows: Iterator[tuple], key_type: np.dtype, radius: int
) -> Iterator[tuple]:
    """Yield entries whose full code is within `radius` bits of another in the same bucket."""
    for tile in _iter_tiles(rows, key_type):
        in_radius = (tile.distances() <= radius) & (tile.left[:, None] != tile.right)
        if in_radius.any():
            in_radius &= tile.first_meetings()
            for member in {
                *tile.left[in_radius.any(axis=1)],
                *tile.right[in_radius.any(axis=0)],
            }:
                yield tile.contents[member], tile.table, tile.key


def _rerank(
    rows: Iterator[tuple], key_type: np.dtype, precision: type, threshold: float
) -> Iterator[tuple]:
    for tile in _iter_tiles(rows, key_type):
        (ids, weights), left, right = np.array(tile.payload[:2]), tile.left, tile.right
        vectors = np.frombuffer(b"".join(tile.payload[2]), precision).reshape(
            len(ids), -1
        )
        normalized = normalize_rows(vectors.astype(float))
        adjacency = (
            normalized[left] @ normalized[right].T >= threshold
        ) & tile.first_meetings()
        if adjacency.any():
            n_links = np.concatenate(
                [adjacency @ weights[right], weights[left] @ adjacency]
            )
            members = np.concatenate([left, right])
            roots = dict(
                zip(
                    members, label_components(ids[left], ids[right], adjacency).tolist()
                )
            )
            degrees = np.bincount(members, n_links)
            for member in np.flatnonzero(degrees).tolist():
                yield tile.contents[member], int(ids[member]), roots[member], int(
                    degrees[member]
                )
