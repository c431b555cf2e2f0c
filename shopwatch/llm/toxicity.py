"""Toxicity scoring with two word-level Kneser-Ney models, one for toxic and one for non-toxic text.

A text's raw score is its per-word log-likelihood ratio (LLR). Toxic examples are scarce, so two
independent models would differ mostly by sampling noise. They therefore pool sparse statistics:

- A word gets its own symbol only if its document frequency is several times higher in toxic
  examples and a likelihood-ratio test is significant. Otherwise it backs off to the longest stem
  that qualifies, and finally to the out-of-vocabulary (OOV) symbol. The word distribution within a
  symbol is assumed equal in both classes, so no choice of benign words can offset an insult.
- A symbol n-gram that fails the test gets the same pooled count in both models, and therefore the
  same continuation counts for backoff.
- After a word that is rare in a class, that class's model predicts as it does after an OOV word.

A logistic calibration, fitted on out-of-fold scores, converts the LLR to a probability.
"""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwatch.llm.arrays import run_start_mask, sliding_uint64, find_runs
from shopwatch.llm.frames import (
    Batches,
    iter_batch_chunks,
    text_bytes,
    iter_text_chunks,
    workspace,
)
from shopwatch.llm.kneser_ney import SYMBOL_BITS, KneserNey
from shopwatch.llm.shingle_groups import hash_shingles
from shopwatch.llm.words import tokenize_words

STEM_LENGTHS_BYTES = (7, 6, 5, 4)
MIN_LIFT = 3
"""Minimum toxic to non-toxic document frequency ratio for a word or stem to get a symbol."""

_BOUNDARY, _OTHER = 0, 1
_MAX_VOCABULARY = (1 << SYMBOL_BITS) - 2
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_NUM_FOLDS = 8
_FOLD_CLASS_CELLS = range(2 * _NUM_FOLDS)
"""Examples are counted per (fold, class) cell, encoded as ``2 * fold + toxic``."""

_KeysAndOffsets = tuple[np.ndarray, np.ndarray]
"""The concatenated keys of a batch of texts, and the start offset of each text."""


@dataclass(frozen=True)
class ToxicityModel:
    order: int
    vocabulary: np.ndarray
    grams: np.ndarray
    counts: np.ndarray
    """Each n-gram's count in the non-toxic and the toxic model."""
    intercept: float = 0.0
    slope: float = 1.0
    unit: float = 1.0
    """Scale above which the LLR is log-compressed, so that outliers do not skew the calibration."""

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability from 0 to 1 that the whole ``text`` is toxic.

        The score depends only on the text, so identical texts score the same regardless of id. Null
        and empty texts are scored on the end-of-text symbol alone. The corpus is not shuffled.
        """
        return docs.withColumn("score", self._probability(docs))

    def drop_toxic(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows that score below `threshold`, with their columns unchanged."""
        return docs.where(self._probability(docs) < threshold)

    def weigher(self) -> Callable[[list[bytes]], np.ndarray]:
        """Return a function that computes each text's mean LLR per token, including end-of-text."""
        models = KneserNey(self.grams, self.counts, self.order, shared=_OTHER)
        vocabulary = pd.Index(self.vocabulary)

        def compute_llr(texts: list[bytes]) -> np.ndarray:
            ngrams, offsets = _extract_ngrams(texts, vocabulary, self.order)
            codes, unique_ngrams = pd.factorize(ngrams)
            nontoxic_logp, toxic_logp = np.log(models.probabilities(unique_ngrams)).T
            return np.add.reduceat(
                (toxic_logp - nontoxic_logp)[codes], offsets[:-1]
            ) / np.diff(offsets)

        return compute_llr

    def _probability(self, docs: DataFrame) -> Column:
        model_bc = docs.sparkSession.sparkContext.broadcast(vars(self))

        @F.arrow_udf("double")
        def llr_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            compute_llr = ToxicityModel(**model_bc.value).weigher()
            for batch in batches:
                yield pa.array(
                    np.concatenate([[], *map(compute_llr, iter_text_chunks(batch))])
                )

        scaled_llr = F.asinh(llr_udf(text_bytes()) / self.unit)
        return 1 / (1 + F.exp(-self.intercept - self.slope * scaled_llr))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    order: int = 1,
    significance: float = 22.0,
    max_examples: int = 40_000,
    max_ngrams: int = 1 << 17,
) -> ToxicityModel:
    """Fit a model on the documents that `labels` marks by ``doc_id`` as ``toxic`` 0 or 1.

    Samples at most `max_examples` labelled ids by hash and uses their full texts. Keeps the 8,190
    most discriminative words and stems, and the top `max_ngrams` n-grams by document frequency with
    `order` words of context. This bounds what is collected and broadcast. `significance` is the G
    statistic threshold for treating the classes as different. Very small samples cannot reach it,
    so it is capped at half of the top word's statistic. A model fitted on such a sample may treat
    spuriously correlated words as toxic.

    Null ids and labels are ignored. Duplicates and most near-duplicates with the same label count
    as one example. If either class is missing, every text gets the same score: about 1 if all
    examples are toxic, and otherwise about 0.
    """
    if not 0 <= order <= 3:
        raise ValueError("order must be from 0 to 3.")
    with workspace() as materialize:
        examples = materialize(_sample_examples(docs, labels, max_examples))
        cell_counts = dict(examples.groupBy("cell").count().collect())
        n_examples = np.reshape(
            [cell_counts.get(cell, 0) for cell in _FOLD_CLASS_CELLS], (_NUM_FOLDS, 2)
        )
        n_nontoxic, n_toxic = n_examples.sum(axis=0).tolist()
        if not n_nontoxic or not n_toxic:
            empty = np.empty(0, np.int64)
            intercept = 20.0 if n_toxic else -20.0
            return ToxicityModel(order, empty, empty, np.empty((0, 2)), intercept)
        vocabulary, g_threshold = _select_discriminative_keys(
            examples, n_nontoxic, n_toxic, significance
        )
        ngrams, term_counts, doc_counts = _collect_ngram_counts(
            examples, vocabulary, order, max_ngrams
        )

        def aggregate_folds(folds: np.ndarray) -> np.ndarray:
            totals = (
                counts[folds].sum(axis=0)
                for counts in (term_counts, doc_counts, n_examples)
            )
            return compute_class_counts(ngrams, *totals, g_threshold)

        folds = np.arange(_NUM_FOLDS)
        build_model = partial(ToxicityModel, order, vocabulary, ngrams)
        fold_models = [build_model(aggregate_folds(folds != fold)) for fold in folds]
        return build_model(
            aggregate_folds(folds),
            *_fit_logistic_calibration(*_score_out_of_fold(examples, fold_models)),
        )


def compute_class_counts(
    ngrams: np.ndarray,
    term_counts: np.ndarray,
    doc_counts: np.ndarray,
    n_examples: np.ndarray,
    significance: float,
) -> np.ndarray:
    """Return both models' n-gram counts: per class where the classes differ, otherwise pooled.

    Per class, `term_counts` holds the occurrences of each of the sorted `ngrams`, and `doc_counts`
    the number of examples containing it. Per-class counts are scaled to the pooled total, so that
    the discount has the same effect in both models. Pooled counts are scaled by the frequency of
    their context in each class.
    """
    observed = np.stack([doc_counts, n_examples[:, None] - doc_counts]).astype(float)
    class_priors = n_examples / max(n_examples.sum(), 1)
    expected = observed.sum(axis=1, keepdims=True) * class_priors[:, None]
    ratio = np.divide(
        observed, expected, out=np.ones_like(observed), where=observed > 0
    )
    is_significant = 2 * (observed * np.log(ratio)).sum(axis=(0, 1)) >= significance
    totals = term_counts.sum(axis=1, keepdims=True)
    per_class = term_counts * (totals.sum() / np.maximum(totals, 1))
    pooled, (starts, sizes) = term_counts.sum(axis=0), find_runs(ngrams >> SYMBOL_BITS)
    weights = np.add.reduceat(per_class, starts, axis=1) / np.maximum(
        np.add.reduceat(pooled, starts), 1
    )
    return np.where(
        is_significant, per_class, pooled * np.repeat(weights, sizes, axis=1)
    ).T


def _extract_keys_by_level(texts: list[bytes]) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the keys by level (whole words, then stems by descending length) and text offsets.

    Punctuation separates words, and consecutive repeats of a word count once.
    """
    words = tokenize_words([text.translate(_PUNCTUATION_TO_SPACE) for text in texts])
    text_indices = np.repeat(np.arange(len(texts)), np.diff(words.offsets))
    run_starts = np.flatnonzero(run_start_mask(words.hashes, text_indices))
    prefixes = sliding_uint64(words.data.tobytes())[words.starts[run_starts]]
    levels = (
        words.hashes[run_starts],
        *(prefixes << 64 - 8 * size | size for size in STEM_LENGTHS_BYTES),
    )
    return [keys.view(np.int64) for keys in levels], np.searchsorted(
        run_starts, words.offsets
    )


def _extract_word_and_stem_keys(texts: list[bytes]) -> _KeysAndOffsets:
    levels, offsets = _extract_keys_by_level(texts)
    return np.stack(levels, axis=1).ravel(), offsets * len(levels)


def _extract_ngrams(
    texts: list[bytes], vocabulary: pd.Index, order: int
) -> _KeysAndOffsets:
    """Return the symbol n-gram ending at each word and each end-of-text, with text offsets."""
    levels, offsets = _extract_keys_by_level(texts)
    symbols = np.full(offsets[-1], _OTHER)
    for keys in reversed(levels):
        vocab_indices = vocabulary.get_indexer(keys)
        symbols[vocab_indices >= 0] = _OTHER + 1 + vocab_indices[vocab_indices >= 0]
    symbols = np.insert(symbols, offsets[1:], _BOUNDARY)
    ngrams = symbols
    offsets = offsets + np.arange(len(offsets))
    for _ in range(order):
        contexts = np.roll(ngrams, 1)
        contexts[offsets[:-1]] = _BOUNDARY
        ngrams = contexts << SYMBOL_BITS | symbols
    return ngrams, offsets


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    @F.arrow_udf("long")
    def minhash_udf(texts: pa.Array) -> pa.Array:
        shingle_hashes = (
            hashes
            for chunk in iter_text_chunks(texts)
            for hashes in hash_shingles(chunk, 8)
        )
        return pa.array(
            [hashes.view(np.int64).min(initial=2**63 - 1) for hashes in shingle_hashes],
            "int64",
        )

    toxic = F.max(F.col("toxic").cast("int")).alias("toxic")
    valid_labels = labels.where(
        F.col("doc_id").isNotNull() & F.col("toxic").cast("int").isin(0, 1)
    )
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(toxic)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    texts = docs.select("doc_id", text_bytes().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    # Near-duplicates would make their rare words look significant. Most share this MinHash key.
    duplicate_groups = texts.withColumn("family", minhash_udf("text")).groupBy(
        "family", "toxic"
    )
    cell = (2 * F.pmod("family", _NUM_FOLDS) + F.col("toxic")).alias("cell")
    examples = duplicate_groups.agg(F.max("text").alias("text"))
    return examples.select(cell, "text").sortWithinPartitions("cell")


def _group_texts_by_cell(batches: Batches) -> Iterator[tuple[int, list[bytes]]]:
    for batch in iter_batch_chunks(batches):
        cells = batch["cell"].to_numpy()
        for start, size in zip(*find_runs(cells)):
            yield cells[start], batch["text"].slice(start, size).to_pylist()


def _count_keys(
    examples: DataFrame, extract_keys: Callable[[list[bytes]], _KeysAndOffsets]
) -> DataFrame:
    """Return partial term (``occurrences``) and document (``holders``) counts per key and cell."""

    def count_partition(batches: Batches) -> Batches:
        for cell, texts in _group_texts_by_cell(batches):
            keys, offsets = extract_keys(texts)
            codes, unique_keys = pd.factorize(keys)
            pairs = np.sort(
                codes << 32 | np.repeat(np.arange(len(texts)), np.diff(offsets))
            )
            yield pa.record_batch(
                {
                    "key": unique_keys,
                    "cell": np.full(len(unique_keys), cell),
                    "occurrences": np.bincount(codes),
                    "holders": np.bincount(pairs[run_start_mask(pairs)] >> 32),
                }
            )

    return examples.mapInArrow(
        count_partition, "key long, cell long, occurrences long, holders long"
    )


def _select_discriminative_keys(
    examples: DataFrame, n_nontoxic: int, n_toxic: int, significance: float
) -> tuple[np.ndarray, float]:
    """Return the words and stems overrepresented in toxic examples, and the G threshold applied."""
    by_class = examples.withColumn("cell", F.col("cell") % 2).sortWithinPartitions(
        "cell"
    )
    doc_counts = (
        F.sum(F.when(F.col("cell") == c, F.col("holders")).otherwise(0)) for c in (0, 1)
    )
    key_counts = (
        _count_keys(by_class, _extract_word_and_stem_keys)
        .groupBy("key")
        .agg(*doc_counts)
        .toDF("key", "a", "b")
    )

    def g_test_term(nontoxic_count: Column, toxic_count: Column) -> Column:
        pooled_rate = (nontoxic_count + toxic_count) / (n_nontoxic + n_toxic)
        classes = ((nontoxic_count, n_nontoxic), (toxic_count, n_toxic))
        return sum(
            F.when(k > 0, k * F.log(k / pooled_rate / n)).otherwise(0)
            for k, n in classes
        )

    g_statistic = 2 * (
        g_test_term(F.col("a"), F.col("b"))
        + g_test_term(n_nontoxic - F.col("a"), n_toxic - F.col("b"))
    )
    candidates = key_counts.where(
        F.col("b") / n_toxic >= MIN_LIFT * F.col("a") / n_nontoxic
    )
    top_keys = (
        candidates.select("key", g_statistic.alias("g"))
        .orderBy(F.desc("g"), "key")
        .take(_MAX_VOCABULARY)
    )
    g_threshold = min(significance, top_keys[0].g / 2) if top_keys else significance
    return (
        np.array([row.key for row in top_keys if row.g >= g_threshold], np.int64),
        g_threshold,
    )


def _collect_ngram_counts(
    examples: DataFrame, vocabulary: np.ndarray, order: int, max_ngrams: int
) -> tuple[np.ndarray, ...]:
    """Collect the sorted n-grams and their term and document counts by fold, class and n-gram."""
    cell_sums = [
        F.sum(F.when(F.col("cell") == cell, F.col(name)).otherwise(0))
        for name in ("occurrences", "holders")
        for cell in _FOLD_CLASS_CELLS
    ]
    partial_counts = _count_keys(
        examples, partial(_extract_ngrams, vocabulary=pd.Index(vocabulary), order=order)
    )
    totals = partial_counts.groupBy("key").agg(
        F.sum("holders").alias("spread"), *cell_sums
    )
    top_ngrams = (
        totals.orderBy(F.desc("spread"), "key").limit(max_ngrams).drop("spread")
    )
    ngrams, *columns = (
        column.to_numpy() for column in top_ngrams.toArrow().sort_by("key").columns
    )
    return ngrams, *np.reshape(columns, (2, _NUM_FOLDS, 2, len(ngrams)))


def _score_out_of_fold(
    examples: DataFrame, models: list[ToxicityModel]
) -> list[np.ndarray]:
    """Return each example's LLR under the model that holds out its fold, and its label."""
    models_bc = examples.sparkSession.sparkContext.broadcast(list(map(vars, models)))

    def score_partition(batches: Batches) -> Batches:
        scorers = [ToxicityModel(**fields).weigher() for fields in models_bc.value]
        for cell, texts in _group_texts_by_cell(batches):
            labels = np.full(len(texts), cell % 2)
            yield pa.record_batch(
                {"evidence": scorers[cell // 2](texts), "toxic": labels}
            )

    scores = examples.mapInArrow(
        score_partition, "evidence double, toxic long"
    ).toArrow()
    models_bc.destroy()
    sorted_scores = scores.sort_by(
        [(name, "ascending") for name in scores.column_names]
    )
    return [column.to_numpy() for column in sorted_scores.columns]


def _fit_logistic_calibration(
    llr: np.ndarray, labels: np.ndarray
) -> tuple[float, float, float]:
    """Fit intercept, slope and scale by Newton's method. A small L2 term keeps the slope finite."""
    scale = max(0.3 * np.median(np.abs(llr[labels == 1])), 1e-3)
    inputs = np.stack([np.ones(len(llr)), np.arcsinh(llr / scale)])
    ridge = np.array([1e-6, 1e-2])

    def loss(weights: np.ndarray) -> float:
        logits = weights @ inputs
        return (
            np.logaddexp(0, logits) - labels * logits
        ).sum() + ridge @ weights**2 / 2

    weights = np.zeros(2)
    for _ in range(100):
        probs = (1 + np.tanh(weights @ inputs / 2)) / 2
        hessian = (inputs * probs * (1 - probs)) @ inputs.T + np.diag(ridge)
        step = np.linalg.solve(hessian, inputs @ (probs - labels) + ridge * weights)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return float(weights[0]), float(weights[1]), float(scale)
