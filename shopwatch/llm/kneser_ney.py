"""Interpolated Kneser-Ney models (Chen and Goodman, 1999) over a shared set of n-grams.

Each n-gram is packed into an integer with `SYMBOL_BITS` per symbol and the target in the low bits.
"""

import numpy as np

from shopwatch.llm.arrays import lookup_sorted, find_runs

DISCOUNT = 0.75
SYMBOL_BITS = 13


class KneserNey:
    """One language model per column of `counts`, whose rows correspond to the sorted `ngrams`.

    Each n-gram has `order` context symbols. If a catch-all symbol represents most words, pass it as
    `shared`. Single-symbol contexts then back off to that symbol's counts before the unigram model.
    """

    def __init__(
        self,
        ngrams: np.ndarray,
        counts: np.ndarray,
        order: int,
        shared: int | None = None,
    ) -> None:
        self._n_models = counts.shape[1]
        self._shared = shared
        self._levels = []
        for length in range(order, -1, -1) if len(ngrams) else ():
            if length < order:
                # Lower orders use continuation counts: the number of distinct preceding symbols.
                ngrams, inverse = np.unique(
                    _truncate_context(ngrams, length), return_inverse=True
                )
                counts = np.stack(
                    [
                        np.bincount(inverse, model_counts > 0)
                        for model_counts in counts.T
                    ],
                    axis=1,
                )
            starts, sizes = find_runs(ngrams >> SYMBOL_BITS)
            totals = np.maximum(np.add.reduceat(counts, starts), 1)
            discounted_probs = np.maximum(counts - DISCOUNT, 0) / np.repeat(
                totals, sizes, axis=0
            )
            backoff = 1 - np.add.reduceat(discounted_probs, starts)
            self._levels.insert(
                0, (ngrams, discounted_probs, ngrams[starts] >> SYMBOL_BITS, backoff)
            )

    def probabilities(self, queries: np.ndarray) -> np.ndarray:
        """Return the conditional probability of each query n-gram's last symbol in each model."""
        probs = np.full((len(queries), self._n_models), 2.0**-SYMBOL_BITS)
        for length in range(len(self._levels)):
            truncated = _truncate_context(queries, length)
            if length == 1 and self._shared is not None:
                fallback_bigrams = self._shared << SYMBOL_BITS | _truncate_context(
                    queries, 0
                )
                smoothed = self._interpolated(1, fallback_bigrams, probs)
                probs = np.where(
                    (fallback_bigrams != truncated)[:, None], smoothed, probs
                )
            probs = self._interpolated(length, truncated, probs)
        return probs

    def _interpolated(
        self, length: int, queries: np.ndarray, lower: np.ndarray
    ) -> np.ndarray:
        ngrams, discounted_probs, contexts, backoff = self._levels[length]
        context_idx, context_found = lookup_sorted(contexts, queries >> SYMBOL_BITS)
        ngram_idx, ngram_found = lookup_sorted(ngrams, queries)
        backoff_weight = np.where(context_found[:, None], backoff[context_idx], 1)
        return (
            discounted_probs[ngram_idx] * ngram_found[:, None] + backoff_weight * lower
        )


def _truncate_context(ngrams: np.ndarray, order: int) -> np.ndarray:
    return ngrams & ((1 << SYMBOL_BITS * (order + 1)) - 1)
