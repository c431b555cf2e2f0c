"""Skew-resistant running aggregates and lag/lead lookups over each key's ordered events.

A window partitioned by key sorts all of a key's rows in one task. Here a hot key is split into
slices along its sort order. Each slice is aggregated, the partial aggregates are accumulated, and
every slice gets one seed row summarizing all preceding slices. The window then spans only a slice.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopwatch.functions.times import MINUTE, time_bucket
from shopwatch.operators.skew import HotKeys
from shopwatch.session import materialize

EVENT_ORDER = ("ts", "arrival_no")
"""Event sort order: by timestamp, with ties broken by arrival order."""

SLICE_BITS = 22
"""A slice spans 2**SLICE_BITS arrival numbers, and so holds at most that many rows."""


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of `value` over the preceding rows, or the following rows if `ahead` is set.

    `merge` is `F.sum`, `F.min` or `F.max`. The current row is excluded, and the result is null if
    there is nothing to aggregate.
    """

    merge: Callable[[str], Column]
    value: Column
    ahead: bool = False


@dataclass(frozen=True)
class Timeline:
    """The `rows` of each key in `order`, which starts with ``ts`` and includes ``arrival_no``."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    slices: Sequence[Column]
    derived: bool = False

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str] = EVENT_ORDER,
        like: DataFrame | None = None,
    ) -> "Timeline":
        """Slice hot keys by minute and, if a minute is still hot, also by timestamp and arrival.

        Without keys, all rows are treated as one hot key. Pass `like` to sample it instead of
        `rows` when it has the same hot keys and is cheaper to read.
        """
        sample, is_hot = rows if like is None else like, F.lit(True)
        if keys:
            hot_keys = HotKeys(sample, keys)
            if not hot_keys:
                return cls(rows, keys, order, [])
            is_hot = hot_keys.is_hot
        slices = [time_bucket("ts", MINUTE)]
        if HotKeys(sample.withColumn("_minute", slices[0]), [*keys, "_minute"]):
            order_prefix = order[: order.index("arrival_no")]
            slices.append(
                F.struct(
                    *order_prefix, F.shiftright("arrival_no", SLICE_BITS).alias("block")
                )
            )
        return cls(rows, keys, order, [F.when(is_hot, expr) for expr in slices])

    def previous(self, *columns: str, where: Column | None = None) -> RunningAggregate:
        """Look up the last prior row matching `where`, as a struct of sort keys and `columns`."""
        return RunningAggregate(F.max, self._marker(columns, where))

    def following(self, *columns: str, where: Column | None = None) -> RunningAggregate:
        """Look up the next row matching `where`, as a struct of sort keys and `columns`."""
        return RunningAggregate(F.min, self._marker(columns, where), ahead=True)

    def add(self, **aggregates: RunningAggregate) -> "Timeline":
        """Add one column per aggregate. Later calls may use the columns of earlier ones."""
        # Slicing reads its input twice, so materialize to stop rereads compounding across calls.
        rows = (
            materialize(self.rows, "timeline")
            if self.slices and self.derived
            else self.rows
        )
        rows = with_running_aggregates(
            rows, aggregates, self.keys, self.order, self.slices
        )
        return replace(self, rows=rows, derived=True)

    def _marker(self, columns: Sequence[str], where: Column | None) -> Column:
        row_struct = F.struct(*dict.fromkeys([*self.order, *columns]))
        return row_struct if where is None else F.when(where, row_struct)


def with_max_prior_ts(
    events: DataFrame, output_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add `output_col`, the maximum ``ts`` among the key's events with a smaller ``arrival_no``."""
    return with_running_aggregates_by_arrival(
        events, {output_col: RunningAggregate(F.max, F.col("ts"))}, keys
    )


def with_running_aggregates_by_arrival(
    rows: DataFrame,
    aggregates: dict[str, RunningAggregate],
    keys: Sequence[str],
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add running `aggregates` per key, ordered by ``arrival_no`` and then by `ties`.

    Two levels of slices limit every sorted group, including the top level, to 2**SLICE_BITS values.
    """
    slices = [F.shiftright("arrival_no", bits) for bits in (2 * SLICE_BITS, SLICE_BITS)]
    return with_running_aggregates(
        rows, aggregates, keys, ["arrival_no", *ties], slices
    )


def with_running_aggregates(
    rows: DataFrame,
    aggregates: dict[str, RunningAggregate],
    keys: Sequence[str],
    order: Sequence[str],
    slices: Sequence[Column],
) -> DataFrame:
    """Add running `aggregates` per key in `order`.

    `slices` partition the sort order from coarse to fine, and are null for keys that are not split.
    """
    slice_cols = {f"_slice{depth}": expr for depth, expr in enumerate(slices)}
    inputs = rows.withColumns(
        {**slice_cols, **{name: agg.value for name, agg in aggregates.items()}}
    )
    sliced = inputs.dropna(subset=list(slice_cols)) if slice_cols else inputs
    return _accumulate(inputs, sliced, aggregates, keys, list(slice_cols), order).drop(
        *slice_cols
    )


def _accumulate(
    rows: DataFrame,
    sliced: DataFrame,
    aggregates: dict[str, RunningAggregate],
    keys: Sequence[str],
    slice_cols: list[str],
    order: Sequence[str],
) -> DataFrame:
    rows = rows.withColumn("_seed", F.lit(False))
    if slice_cols:
        agg_exprs = (agg.merge(name).alias(name) for name, agg in aggregates.items())
        summaries = sliced.groupBy(*keys, *slice_cols).agg(*agg_exprs)
        seeds = _accumulate(
            summaries, summaries, aggregates, keys, slice_cols[:-1], slice_cols[-1:]
        )
        rows = rows.unionByName(
            seeds.withColumn("_seed", F.lit(True)), allowMissingColumns=True
        )

    def build_window_expr(name: str, agg: RunningAggregate) -> Column:
        direction = F.desc if agg.ahead else F.asc
        window = Window.partitionBy(*keys, *slice_cols).orderBy(
            F.desc("_seed"), *map(direction, order)
        )
        return agg.merge(name).over(window.rowsBetween(Window.unboundedPreceding, -1))

    results = {name: build_window_expr(name, agg) for name, agg in aggregates.items()}
    return rows.withColumns(results).filter(~F.col("_seed")).drop("_seed")
