"""Event-anchored windows: each starts at a key's first event after the previous window ends.

A window's start depends on all earlier events, so no window frame can express it. To parallelize a
large key, its events are split into time buckets (``piece``). Only the first few events in a bucket
can start its first window. Each bucket precomputes its outgoing deadline (window end) for each
candidate start, and a prefix scan over these summaries gives every bucket its inherited deadline.
Blocks of buckets are summarized and scanned in the same way, which keeps every array short.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwatch.functions.times import MINUTE, Duration, floor_div, micros

FoldStep = Callable[[Column, Column], Column]

PIECE_LENGTH = 15 * MINUTE
"""A bucket has one entry per distinct timestamp: at most 900 at one-second precision."""

PIECES_PER_BLOCK = 2048
"""Three weeks. The only array that spans a key's history grows by at most 17 entries a year."""

_LEVELS = 2
_NO_DEADLINE = -(2**63)


def anchored_windows(
    events: DataFrame,
    keys: Sequence[str],
    length: Duration,
    conditions: dict[str, Column],
) -> DataFrame:
    """Return each key's windows of `length`, inclusive, with their ``first_ts`` and ``last_ts``.

    Each entry in `conditions` adds a column that counts the window's matching events. Keys must not
    be null.
    """
    length = micros(length)
    bucket = floor_div(F.col("at"), PIECE_LENGTH).alias("piece")
    buckets = (
        events.groupBy(*keys, F.unix_micros("ts").alias("at"))
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
        .groupBy(*keys, bucket)
        .agg(
            F.sort_array(F.collect_list(F.struct("at", *conditions))).alias("instants")
        )
    )
    timestamps = F.col("instants.at")

    def advance_deadline(deadline: Column, ts: Column) -> Column:
        return F.when(ts > deadline, ts + length).otherwise(deadline)

    deadlines = _scan(timestamps, F.col("inherited"), advance_deadline)
    return (
        _with_inherited_deadline(
            buckets, keys, length, timestamps, timestamps, advance_deadline, _LEVELS
        )
        .withColumn("deadline", F.slice(deadlines, 2, F.size("instants")))
        .select(*keys, F.inline(F.arrays_zip("instants", "deadline")))
        .groupBy(*keys, "deadline")
        .agg(
            F.timestamp_micros(F.min("instants.at")).alias("first_ts"),
            F.timestamp_micros(F.max("instants.at")).alias("last_ts"),
            *(F.sum(f"instants.{name}").alias(name) for name in conditions),
        )
        .drop("deadline")
    )


def _with_inherited_deadline(
    buckets: DataFrame,
    keys: Sequence[str],
    length: int,
    timestamps: Column,
    items: Column,
    step: FoldStep,
    levels: int,
) -> DataFrame:
    """Add ``inherited``, the deadline of the last window that starts before each bucket.

    A bucket's outgoing deadline is computed by folding `step` over its `items`, starting from the
    incoming deadline. Its first window starts at one of the sorted `timestamps`.
    """
    if not levels:
        return buckets.withColumn("inherited", F.lit(_NO_DEADLINE))

    def is_candidate_start(_ts: Column, index: Column) -> Column:
        return (index == 0) | (F.get("times", index - 1) < F.col("times")[0] + length)

    def compute_outcome(window_start: Column) -> Column:
        outgoing_deadline = F.aggregate(items, window_start - 1, step)
        return F.struct(
            window_start.alias("opens"), outgoing_deadline.alias("hands_on")
        )

    summaries = F.col("chain")
    outcomes = F.transform(
        F.filter("times", is_candidate_start), compute_outcome
    ).alias("outcomes")
    block = (
        floor_div(F.col("summary.piece"), PIECES_PER_BLOCK)
        if levels > 1
        else F.lit("all")
    )
    blocks = (
        buckets.withColumn("times", timestamps)
        .select(*keys, F.struct("piece", outcomes).alias("summary"))
        .groupBy(*keys, block.alias("piece"))
        .agg(F.sort_array(F.collect_list("summary")).alias("chain"))
    )
    starts = F.flatten(summaries["outcomes"])["opens"]
    blocks = _with_inherited_deadline(
        blocks, keys, length, starts, summaries, _propagate_deadline, levels - 1
    )
    deadlines = F.slice(
        _scan(summaries, F.col("inherited"), _propagate_deadline), 1, F.size(summaries)
    )
    block_deadlines = blocks.select(*keys, "chain.piece", deadlines.alias("inherited"))
    bucket_deadlines = block_deadlines.select(
        *keys, F.inline(F.arrays_zip("piece", "inherited"))
    )
    inherited = bucket_deadlines.filter(F.col("inherited") > _NO_DEADLINE)
    deadline_or_default = F.coalesce("inherited", F.lit(_NO_DEADLINE))
    return buckets.join(inherited, [*keys, "piece"], "left").withColumn(
        "inherited", deadline_or_default
    )


def _propagate_deadline(deadline: Column, summary: Column) -> Column:
    later_outcomes = F.filter(
        summary["outcomes"], lambda outcome: outcome["opens"] > deadline
    )
    return F.coalesce(F.get(later_outcomes, 0)["hands_on"], deadline)


def _scan(items: Column, start: Column, step: FoldStep) -> Column:
    """Return a prefix scan: `start`, followed by the accumulated state after each of `items`."""
    return F.aggregate(
        items,
        F.array(start),
        lambda states, item: F.concat(
            states, F.array(step(F.element_at(states, -1), item))
        ),
    )
