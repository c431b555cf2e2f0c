"""Score texts using prediction by partial matching (PPM; Cleary and Witten, 1984).

The model is a trie of byte contexts with next-byte counts. Each byte is predicted by the longest
context in which it was observed. Backing off from a longer context costs an escape, whose count is
the number of distinct bytes that context predicts (Moffat's method C). Those bytes are then
excluded from all shorter contexts. The probabilities of all bytes sum to one.

The model is built from all training texts and stays distributed. Subtrees are partitioned by the
last two context bytes, and only the top of the trie (at most 65,536 counts) is broadcast. Texts are
hash-partitioned into blocks, and each block looks up each of its distinct n-grams and words once.
"""

from collections.abc import Iterable
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwatch.llm.arrays import find_runs
from shopwatch.llm.frames import (
    iter_batch_chunks,
    estimate_num_partitions,
    saved,
    text_bytes,
    workspace,
)
from shopwatch.llm.grams import N_SYMBOLS, extract_byte_ngrams, truncate_context
from shopwatch.llm.words import tokenize_words

_END_TOKEN = -1
_SCORES_SCHEMA = (
    "doc_id long, trains boolean, n_bytes long, score double,"
    " n_tokens long, n_known long, base_score double"
)


def score_texts(
    docs: DataFrame,
    train_filter: Column | None = None,
    order: int = 4,
    block_bytes: int = 24 << 20,
) -> DataFrame:
    """Train on the rows matching `train_filter` (all rows by default) and score every row.

    Returns ``doc_id``, ``trains``, ``n_bytes``, ``score`` (the PPM log10 probability of the bytes
    and the end marker) and the corresponding code length in ``bits_per_byte``. `order` is the
    context length in bytes.

    ``base_score`` is a baseline: the log10 probability under a unigram model with add-one
    smoothing, over the lowercased words plus an end token. ``n_known`` counts how many of a text's
    ``n_tokens`` occur among the ``train_tokens``. Words are identified by 63-bit hashes.

    Rows with null or duplicate ids are counted and scored like any other. A null or empty text
    consists of only the end marker. A null `train_filter` value is treated as false. Without
    training data, all bytes are equally likely. Other columns are dropped, and empty input returns
    no rows.
    """
    if not 2 <= order <= 6:
        raise ValueError("order must be from 2 to 6.")
    train_filter = (
        F.lit(True) if train_filter is None else F.coalesce(train_filter, F.lit(False))
    )
    rows = docs.select(F.col("doc_id").cast("long"), train_filter, text_bytes())
    rows = rows.toDF("doc_id", "trains", "text")
    block_id = F.pmod(
        F.xxhash64("doc_id", "text"), estimate_num_partitions(docs, block_bytes)
    )
    with workspace() as materialize:
        blocks = rows.withColumn("block", block_id).groupBy("block")
        schema = "block long, key long, seen long"
        requests = materialize(
            blocks.applyInArrow(
                lambda block: _build_lookup_requests(block, order), schema
            )
        )
        counts = materialize(requests.groupBy("key").agg(F.sum("seen").alias("seen")))
        word_counts = counts.where("key < 0").select(
            "key", F.col("seen").cast("double").alias("value")
        )
        n_train, vocab_size = word_counts.agg(
            F.sum("value"), F.count_if(F.col("value") > 0)
        ).first()
        n_train = int(n_train or 0)
        lookup_table = word_counts.union(
            _compute_log_probabilities(counts.where("key >= 0"), order)
        )
        lookup_results = (
            requests.drop("seen").join(lookup_table, "key").groupBy("block")
        )
        score_block = partial(
            _score_block, order=order, denominator=n_train + vocab_size + 1
        )
        scored = blocks.cogroup(lookup_results).applyInArrow(
            lambda a, b: score_block(a, b), _SCORES_SCHEMA
        )
        scored = saved(scored, "scores")
    bits_per_byte = -F.col("score") * float(np.log2(10)) / (F.col("n_bytes") + 1)
    return scored.withColumns(
        {"train_tokens": F.lit(n_train).cast("long"), "bits_per_byte": bits_per_byte}
    )


def _tokenize(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys of each text's words and end token, along with per-text offsets.

    Token keys are negative so that they cannot collide with n-gram keys.
    """
    words = tokenize_words(texts)
    keys = words.hashes.view(np.int64) | np.iinfo(np.int64).min
    offsets = words.offsets
    return np.insert(keys, offsets[1:], _END_TOKEN), offsets + np.arange(len(offsets))


def _build_lookup_requests(block: pa.Table, order: int) -> pa.Table:
    """Return a block's distinct n-grams and tokens, with their counts in its training texts."""
    keys, train_counts = [], []
    for batch in iter_batch_chunks(block.to_batches()):
        is_train = batch["trains"].to_numpy(zero_copy_only=False)
        for weight in (0, 1):
            texts = batch["text"].filter(is_train == weight).to_pylist()
            batch_keys = np.concatenate(
                [extract_byte_ngrams(texts, order)[0], _tokenize(texts)[0]]
            )
            batch_keys.sort()
            starts, counts = find_runs(batch_keys)
            keys.append(batch_keys[starts])
            train_counts.append(counts * weight)
    codes, unique_keys = pd.factorize(np.concatenate(keys))
    totals = np.bincount(codes, np.concatenate(train_counts)).astype(np.int64)
    block_ids = np.full(len(unique_keys), block["block"][0].as_py())
    return pa.table({"block": block_ids, "key": unique_keys, "seen": totals})


def _score_block(
    block: pa.Table, answers: pa.Table, order: int, denominator: int
) -> pa.Table:
    index = pd.Index(answers["key"].to_numpy())
    values = answers["value"].to_numpy()

    def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch["text"].to_pylist()
        (ngrams, ngram_offsets), (tokens, token_offsets) = extract_byte_ngrams(
            texts, order
        ), _tokenize(texts)
        train_counts = values[index.get_indexer(tokens)]
        starts = token_offsets[:-1]
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "trains": batch["trains"],
                "n_bytes": np.diff(ngram_offsets) - 1,
                "score": np.add.reduceat(
                    values[index.get_indexer(ngrams)], ngram_offsets[:-1]
                ),
                "n_tokens": np.diff(token_offsets),
                "n_known": np.add.reduceat(train_counts > 0, starts),
                "base_score": np.add.reduceat(
                    np.log10((train_counts + 1) / denominator), starts
                ),
            }
        )

    return pa.Table.from_batches(
        map(score_batch, iter_batch_chunks(block.to_batches()))
    )


def _compute_log_probabilities(ngrams: DataFrame, order: int) -> DataFrame:
    """Compute ``value``, the log10 probability of each n-gram's last byte given its context."""
    bigrams = ngrams.groupBy(F.col("key") % 65536).agg(F.sum("seen")).toArrow()
    bigram_counts = np.zeros(65536, np.int64)
    bigram_counts[bigrams[0].to_numpy()] = bigrams[1].to_numpy()
    bigram_broadcast = ngrams.sparkSession.sparkContext.broadcast(
        bigram_counts.reshape(256, 256)
    )

    def score_subtree(subtree: pa.Table) -> pa.Table:
        keys = subtree["key"].to_numpy()
        train_counts = subtree["seen"].to_numpy()
        levels = _levels(keys, train_counts, bigram_broadcast.value, order)
        return pa.table(
            {
                "key": keys,
                "value": np.log10(_compute_ppm_probabilities(levels, len(keys))),
            }
        )

    subtrees = ngrams.groupBy((F.shiftright("key", 8) % 65536).alias("subtree"))
    return subtrees.applyInArrow(score_subtree, "key long, value double")


def _levels(
    ngrams: np.ndarray, train_counts: np.ndarray, bigram_counts: np.ndarray, order: int
) -> Iterable[tuple]:
    """Traverse the trie from one subtree's `ngrams` up to the root.

    Each level yields three values per n-gram: the count of its last byte in that context, the
    context's total count, and its number of distinct bytes. The last two exclude bytes already
    predicted by the longer context.
    """
    last_context_byte = ngrams[0] >> 8 & 0xFF
    child_nodes = np.zeros(len(ngrams), np.int64)
    excluded = np.empty(0, np.int64)
    excluded_nodes = np.empty(0, np.int64)
    for length in range(order, -1, -1):
        if length >= 2:
            entries, entry_idx = np.unique(
                truncate_context(ngrams, length), return_inverse=True
            )
            counts = np.bincount(entry_idx, train_counts)
        else:
            entries = truncate_context(last_context_byte << 8 | np.arange(256), length)
            entry_idx = ngrams & 0xFF
            counts = (
                bigram_counts[last_context_byte]
                if length
                else bigram_counts.sum(axis=0)
            )
        nodes = np.unique(entries >> 8, return_inverse=True)[1]
        # Every byte observed in the longer context also occurs in this one, so the lookup is exact.
        excluded_counts = counts[
            np.searchsorted(entries, truncate_context(excluded, length))
        ]
        excluded_total = np.bincount(excluded_nodes, excluded_counts, len(ngrams))[
            child_nodes
        ]
        n_excluded = np.bincount(excluded_nodes, minlength=len(ngrams))[child_nodes]
        total = np.bincount(nodes, counts)[nodes[entry_idx]] - excluded_total
        n_distinct = np.bincount(nodes, counts > 0)[nodes[entry_idx]] - n_excluded
        yield counts[entry_idx], total, n_distinct
        child_nodes = nodes[entry_idx]
        excluded = entries[counts > 0]
        excluded_nodes = nodes[counts > 0]


def _compute_ppm_probabilities(levels: Iterable[tuple], n_ngrams: int) -> np.ndarray:
    probability = np.ones(n_ngrams)
    pending = np.ones(n_ngrams, bool)
    unseen_symbols = np.full(n_ngrams, float(N_SYMBOLS))
    for count, total, n_distinct in levels:
        active = pending & (n_distinct > 0)
        probability[active] *= (
            np.where(count > 0, count, n_distinct)[active]
            / (total + n_distinct)[active]
        )
        pending &= count == 0
        unseen_symbols -= n_distinct
    return np.where(pending, probability / np.maximum(unseen_symbols, 1), probability)
