"""A scalable Bloom filter stored as a table, so it can be joined instead of broadcast."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BITS_PER_KEY = 20
"""Gives a false positive rate of about 0.2% for a full generation."""

_NUM_HASHES = 7
_FIRST_GENERATION = 8
_SLOT_KEYS = ["generation", "word"]


class BloomFilter:
    """A Bloom filter with point-in-time lookups by date, backed by `words` or empty if omitted.

    Each key sets a few bits of one 64-bit word. Whenever the key count doubles, a new generation
    starts with twice as many words; a key is a member if any generation contains it. `words` has
    one row per word and ``event_date`` on which keys were inserted into it: ``generation``,
    ``word``, the ``bits`` set and the number of ``keys`` inserted.
    """

    def __init__(self, words: DataFrame | None = None) -> None:
        self._words = words

    def with_membership(self, df: DataFrame, key: str, output_col: str) -> DataFrame:
        """Add `output_col`, true if `key` was inserted before the row's ``event_date``.

        Rows of `df` must be distinct. False positives are possible but rare.
        """
        generations = (
            self._words is not None
            and self._words.select("generation").distinct().collect()
        )
        if not generations:
            return df.withColumn(output_col, F.lit(False))
        has_bits = F.col("bits").bitwiseAND(_bit_mask(key)).eqNullSafe(_bit_mask(key))
        return (
            df.withColumn(
                "generation", F.explode(F.lit([row.generation for row in generations]))
            )
            .withColumn("word", _word_index(key))
            .join(
                self._words.withColumnRenamed("event_date", "added"), _SLOT_KEYS, "left"
            )
            .groupBy(df.columns)
            .agg(
                F.bool_or(has_bits & (F.col("added") < F.col("event_date"))).alias(
                    output_col
                )
            )
        )

    def words_for(self, df: DataFrame, key: str) -> DataFrame:
        """Return the words to append to the filter for each row's `key` on its ``event_date``."""
        key_counts = df.select("event_date", F.lit(1).alias("keys"))
        if self._words is not None:
            key_counts = key_counts.union(self._words.select(key_counts.columns))
        running_total = F.sum(F.sum("keys")).over(Window.orderBy("event_date"))
        generation = F.greatest(
            F.lit(_FIRST_GENERATION), F.length(F.bin(running_total))
        )
        daily_generations = key_counts.groupBy("event_date").agg(
            generation.alias("generation")
        )
        indexed = df.join(daily_generations, "event_date").withColumn(
            "word", _word_index(key)
        )
        return indexed.groupBy("event_date", *_SLOT_KEYS).agg(
            F.bit_or(_bit_mask(key)).alias("bits"), F.count("*").alias("keys")
        )


def _word_index(key: str) -> Column:
    num_words = F.expr(f"shiftleft({BITS_PER_KEY}L, generation) DIV 64")
    return F.pmod(F.xxhash64(key, "generation"), num_words)


def _bit_mask(key: str) -> Column:
    # Derive each bit position from a different 6-bit chunk of a single hash.
    positions = (
        f"INT(shiftright(xxhash64(`{key}`), {6 * n}) & 63)" for n in range(_NUM_HASHES)
    )
    return F.expr(" | ".join(f"shiftleft(1L, {position})" for position in positions))
