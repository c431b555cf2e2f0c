"""Tumbling and sliding event-time windows.

With a one-hour window and a five-second slide, `F.window` copies every event into 720 windows.
To avoid this, windows are indexed and each event maps to the inclusive *range* ``first`` to
``last`` of the windows that contain it. A range emits a positive delta at its start and a negative
delta after its end, so a running sum gives every window's total from two rows per range.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopwatch.functions.times import (
    ALL_TIME,
    Duration,
    Period,
    floor_div,
    format_interval,
    micros,
    time_bucket,
)
from shopwatch.operators.ranking import top_n
from shopwatch.session import shuffle_partitions

WINDOWS_PER_BLOCK = 2048
"""Block size, a power of two. Running sums restart per block, which bounds each sorted group."""

# Up to this many windows per event, copying the event is cheaper than running sums.
_FEW_WINDOWS = 4


class SlidingWindows:
    """Windows ``[start, end)`` of length `size`, where window i starts i slides after the epoch.

    Only windows whose last instant falls within `period` are computed.
    """

    def __init__(
        self, size: Duration, slide: Duration | None = None, period: Period = ALL_TIME
    ) -> None:
        self.size = micros(size)
        self.slide = self.size if slide is None else micros(slide)
        self.period = period
        if not 0 < self.slide <= self.size:
            raise ValueError(
                f"Need 0 < slide <= size, got slide {slide!r} and size {size!r}."
            )

    @property
    def pane(self) -> int:
        """The pane size: the largest time bucket whose events all belong to the same windows."""
        return math.gcd(self.size, self.slide)

    @property
    def per_event(self) -> int:
        """The maximum number of windows that can contain one event."""
        return -(-self.size // self.slide)

    @property
    def long_period(self) -> bool:
        """Whether the period is at least one window long, so each pane maps to a distinct range."""
        since = self.period.since
        until = self.period.until
        return since is None or until is None or until - since >= self.size

    def first_ending_after(self, ts: Column | str) -> Column:
        """Return the index of the first window that contains `ts`."""
        return floor_div(F.unix_micros(ts) - self.size, self.slide) + 1

    def last_starting_by(self, ts: Column | str) -> Column:
        """Return the index of the last window that contains `ts`."""
        return time_bucket(ts, self.slide)

    def start(self) -> Column:
        """Return ``window_start`` for the window index in the ``window`` column."""
        return F.timestamp_micros(F.col("window") * self.slide).alias("window_start")

    def end(self) -> Column:
        """Return ``window_end`` for the window index in the ``window`` column."""
        return F.timestamp_micros(F.col("window") * self.slide + self.size).alias(
            "window_end"
        )

    def ranges(
        self,
        events: DataFrame,
        keys: Sequence[str],
        weights: dict[str, Column],
        ts: str = "ts",
        not_before: Column | None = None,
        merge: bool = True,
    ) -> DataFrame:
        """Sum `weights` per key and window range, excluding window indices below `not_before`.

        If `merge` is false, each event keeps its own row, which avoids a shuffle and gives the
        same totals.
        """
        first = self.first_ending_after(ts)
        if not_before is not None:
            first = F.greatest(first, not_before)
        valid_events = events.filter(F.isnotnull(ts))
        return self._summed(
            valid_events, keys, first, self.last_starting_by(ts), weights, merge
        )

    def presence(
        self,
        events: DataFrame,
        keys: Sequence[str],
        id_col: str,
        name: str,
        merge: bool = True,
    ) -> DataFrame:
        """Build ranges whose weight `name` sums to the exact distinct count of `id_col` per window.

        An ID's events within one window length fall in consecutive windows, so only the first and
        last window indices are shuffled, and these compress far better than timestamps. Each range
        is then trimmed so it does not overlap the previous one. See `ranges` for `merge`.
        """
        id_ranges = (
            self.ranges(
                events.filter(F.isnotnull(id_col)),
                [*keys, id_col, "ts"],
                {},
                merge=False,
            )
            .groupBy(*keys, id_col, time_bucket("ts", self.size))
            .agg(F.min("first").alias("_from"), F.max("last").alias("_to"))
        )
        prev_end = F.lag("_to").over(
            Window.partitionBy(*keys, id_col).orderBy("_from", "_to")
        )
        id_ranges = id_ranges.withColumn("_from", F.greatest("_from", prev_end + 1))
        return self._summed(
            id_ranges, keys, F.col("_from"), F.col("_to"), {name: F.lit(1)}, merge
        )

    def clipped(self, ranges: DataFrame) -> DataFrame:
        """Clip `ranges` that were aggregated over a longer period to this period."""
        first, last = self._within_period(F.col("first"), F.col("last"))
        return ranges.withColumns({"first": first, "last": last}).filter(
            "first <= last"
        )

    def still_needed(self) -> Column:
        """Return a predicate that matches ranges ending in or after the period."""
        first, _ = self._within_period(F.col("first"), F.col("last"))
        return first <= F.col("last")

    def _within_period(self, first: Column, last: Column) -> tuple[Column, Column]:
        if self.period.since is not None:
            first = F.greatest(
                first, F.lit((self.period.since - self.size) // self.slide + 1)
            )
        if self.period.until is not None:
            last = F.least(last, F.lit((self.period.until - self.size) // self.slide))
        return first, last

    def _summed(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        first: Column,
        last: Column,
        weights: dict[str, Column],
        merge: bool = True,
    ) -> DataFrame:
        first, last = self._within_period(first, last)
        columns = [*keys, "first", "last", *weights]
        ranges = rows.select(*keys, first, last, *weights.values()).toDF(*columns)
        return (
            merge_equal_ranges(ranges, keys, list(weights)) if merge else ranges
        ).filter("first <= last")


def merge_equal_ranges(
    ranges: DataFrame, keys: Sequence[str], weights: Sequence[str]
) -> DataFrame:
    """Sum `weights` over identical ranges per key, which bounds the row count of a hot key."""
    return ranges.groupBy(*keys, "first", "last").agg(
        *(F.sum(w).alias(w) for w in weights)
    )


def _split_ranges(ranges: DataFrame, width: int, index_col: str) -> DataFrame:
    """Split ranges at every multiple of `width`, storing each block's index in `index_col`."""
    indices = F.sequence(
        floor_div(F.col("first"), width), floor_div(F.col("last"), width)
    )
    start = F.col(index_col) * width
    return ranges.withColumn(index_col, F.explode(indices)).withColumns(
        {
            "first": F.greatest("first", start),
            "last": F.least("last", start + (width - 1)),
        }
    )


def _repartition_by_block(
    ranges: DataFrame, keys: Sequence[str], by_time: bool
) -> DataFrame:
    # Use a fixed partition count, because a few ranges can explode into a large number of windows.
    num_partitions = shuffle_partitions(ranges.sparkSession)
    block_ranges = _split_ranges(ranges, WINDOWS_PER_BLOCK, "block")
    if by_time:
        # Ranges expand more in low-traffic hours than in peak hours, so use smaller tasks.
        return block_ranges.repartitionByRange(2 * num_partitions, "block", *keys)
    return block_ranges.repartition(num_partitions, *keys, "block")


def to_disjoint_ranges(
    ranges: DataFrame,
    keys: Sequence[str],
    weights: Sequence[str],
    by_time: bool = False,
) -> DataFrame:
    """Convert overlapping ranges into disjoint ranges with the summed `weights` per key.

    Ranges whose totals are all zero are dropped, and null weights count as zero. With `by_time`,
    data is range-partitioned by block, so a task gets many keys from a few blocks instead of a few
    keys from every block. Spark scans `ranges` an extra time to balance these partitions, and still
    splits a large block by key.
    """
    boundary = F.when(F.col("_sign") == 1, F.col("first")).otherwise(F.col("last") + 1)
    delta_cols = [(F.zeroifnull(name) * F.col("_sign")).alias(name) for name in weights]
    deltas = (
        _repartition_by_block(ranges, keys, by_time)
        .withColumn("_sign", F.explode(F.lit([1, -1])))
        .select(*keys, "block", boundary.alias("first"), *delta_cols)
    )
    block_window = Window.partitionBy(*keys, "block").orderBy("first")
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    spans = deltas.select(
        *keys,
        "first",
        (F.lead("first").over(block_window) - 1).alias("last"),
        *(F.sum(name).over(running_window).alias(name) for name in weights),
    )
    return spans.filter("first <= last").filter(
        " OR ".join(f"`{name}` != 0" for name in weights)
    )


def explode_windows(ranges: DataFrame) -> DataFrame:
    """Explode each range into one row per ``window`` index."""
    return ranges.withColumn("window", F.explode(F.sequence("first", "last"))).drop(
        "first", "last"
    )


def sum_per_window(
    ranges: DataFrame, keys: Sequence[str], weights: Sequence[str]
) -> DataFrame:
    """Sum `weights` per key and ``window`` index."""
    return explode_windows(to_disjoint_ranges(ranges, keys, weights))


def top_n_by_window_total(
    ranges: DataFrame, key: str, weight: str, n: int, by_time: bool = False
) -> DataFrame:
    """Return the top `n` non-null keys by total `weight` per ``window``, with their ``rank``.

    Exploding every key into every window would produce far more rows than the input. Instead, each
    span is split into dyadic intervals of 1, 2, 4, ... windows. A key outranked by `n` others over
    an interval cannot rank in any of its windows, so only each interval's top `n` are exploded.
    This leaves at most `n` rows per window and interval size, regardless of cardinality or ties.

    Each task shuffles its local top `n` for every interval it processes. When there are many
    blocks, `by_time` greatly reduces this shuffle; see `to_disjoint_ranges`.
    """
    ranges = ranges.filter(F.isnotnull(key))
    order_by = [F.desc(weight), key]
    spans = to_disjoint_ranges(ranges, [key], [weight], by_time)
    candidates = top_n(_to_dyadic_intervals(spans), ["first", "last"], order_by, n)
    return top_n(explode_windows(candidates.drop("rank")), ["window"], order_by, n)


def _to_dyadic_intervals(spans: DataFrame) -> DataFrame:
    """Split each span into the fewest intervals whose power-of-two length divides their start.

    At each level, the intervals fully inside a span pair up into longer ones, except for a leading
    interval with an odd index and a trailing interval with an even index.
    """
    levels = "sequence(0, CAST(log2(last - first + 1.5D) AS INT))"
    unpaired = "array(IF(_from & 1 = 1, _from, NULL), IF(_to & 1 = 0, _to, NULL))"
    index_bounds = {
        "_from": F.expr("-shiftright(-first, _level)"),
        "_to": F.expr("shiftright(last + 1, _level) - 1"),
    }
    window_bounds = {
        "first": F.expr("shiftleft(_tile, _level)"),
        "last": F.expr("shiftleft(_tile + 1, _level) - 1"),
    }
    return (
        spans.withColumn("_level", F.explode(F.expr(levels)))
        .withColumns(index_bounds)
        .filter("_from <= _to")
        .withColumn("_tile", F.explode(F.expr(unpaired)))
        .filter(F.isnotnull("_tile"))
        .withColumns(window_bounds)
        .select(spans.columns)
    )


def row_weight(weight: str | None) -> Column:
    """Return the number of events a row represents: the `weight` column if given, otherwise 1."""
    return F.col(weight) if weight else F.lit(1)


def window_counts(
    events: DataFrame,
    keys: Sequence[str],
    size: Duration,
    slide: Duration | None = None,
    *,
    ts: str = "ts",
    count: str = "event_count",
    weight: str | None = None,
    period: Period = ALL_TIME,
) -> DataFrame:
    """Count events per key and window, returning ``window_start``, ``window_end``, keys, `count`.

    Windows are tumbling if `slide` is omitted. Empty windows produce no rows, and null keys form
    their own group. `weight` names a column with the number of events each row represents.
    Watermarked streams use Spark's built-in window aggregation.
    """
    windows = SlidingWindows(size, slide, period)
    if not events.isStreaming and (
        windows.per_event > _FEW_WINDOWS or period != ALL_TIME
    ):
        ranges = windows.ranges(events, keys, {count: row_weight(weight)}, ts)
        totals = sum_per_window(ranges, keys, [count])
        return totals.select(windows.start(), windows.end(), *keys, count)
    window = F.window(ts, format_interval(windows.size), format_interval(windows.slide))
    counts = events.groupBy(window, *keys).agg(F.sum(row_weight(weight)).alias(count))
    bounds = F.col("window.start").alias("window_start"), F.col("window.end").alias(
        "window_end"
    )
    return counts.select(*bounds, *keys, count)
