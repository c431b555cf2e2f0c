"""Hot key detection and salted joins for skewed data.

Sampling only affects partitioning. Every row is processed, and results are the same regardless
of which keys are classified as hot.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwatch.session import shuffle_partitions

SAMPLE_FRACTION = 0.01
FEWEST_SIGHTINGS = 20
"""Minimum number of occurrences in the sample for a key to be worth salting."""


def find_frequent_values(
    rows: DataFrame, value: Column, min_share: float = 0.0
) -> list:
    """Return the most frequent non-null values that each cover at least `min_share` of a sample.

    The result is capped at two values per shuffle partition, so any value cut off by the cap fills
    less than half of an average partition.
    """
    value_counts = (
        rows.select(value.alias("value"))
        .sample(SAMPLE_FRACTION, seed=0)
        .rollup("value")
        .agg(F.count("*").alias("seen"))
        .filter(F.col("seen") >= FEWEST_SIGHTINGS)
        .orderBy(F.desc("seen"))
        .take(2 * shuffle_partitions(rows.sparkSession) + 1)
    )
    # The rollup's grand total sorts first.
    threshold = value_counts[0].seen * min_share if value_counts else 0
    return [
        row.value
        for row in value_counts
        if row.value is not None and row.seen >= threshold
    ]


class HotKeys:
    """Detects and salts values of `keys` in `rows` that fill at least half a shuffle partition."""

    def __init__(self, rows: DataFrame, keys: Sequence[str]) -> None:
        self._keys = list(keys)
        self._salts = shuffle_partitions(rows.sparkSession)
        self._hashes = find_frequent_values(
            rows, F.xxhash64(*keys), min_share=0.5 / self._salts
        )

    def __bool__(self) -> bool:
        return bool(self._hashes)

    @property
    def is_hot(self) -> Column:
        return F.xxhash64(*self._keys).isin(self._hashes)

    @property
    def join_keys(self) -> list[str]:
        """The join keys for the outputs of `scattered` and `replicated`, including any salt."""
        return [*self._keys, "_salt"] if self else self._keys

    def scattered(self, rows: DataFrame) -> DataFrame:
        """Distribute the rows of each hot key across all salt values."""
        if not self:
            return rows
        return rows.withColumn(
            "_salt", F.when(self.is_hot, deterministic_salt(rows)).otherwise(0)
        )

    def replicated(self, rows: DataFrame) -> DataFrame:
        """Replicate the rows of each hot key once per salt value."""
        if not self:
            return rows
        max_salt = F.when(self.is_hot, self._salts - 1).otherwise(0)
        return rows.withColumn("_salt", F.explode(F.sequence(F.lit(0), max_salt)))

    def join(self, rows: DataFrame, other: DataFrame, how: str = "inner") -> DataFrame:
        """Join `rows` to `other`, which has few rows per key. `how` must not be right or full."""
        return (
            self.scattered(rows)
            .join(self.replicated(other), self.join_keys, how)
            .drop("_salt")
        )


def deterministic_salt(rows: DataFrame) -> Column:
    """Derive a salt from the row's hash, so task retries send the row to the same partition."""
    return F.pmod(
        F.xxhash64(*rows.columns), shuffle_partitions(rows.sparkSession)
    ).cast("int")


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left", "left_semi", "left_anti"] = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join `rows`, which may be skewed, to `other`, which has few rows per key, salting hot keys.

    If given, `like` is sampled instead of `rows`. It should have the same hot keys and be cheaper
    to read.
    """
    return HotKeys(rows if like is None else like, keys).join(rows, other, how)
