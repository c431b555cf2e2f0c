"""Pattern matching over each key's ordered events. Null conditions are treated as false."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwatch.functions.times import Duration, elapsed, micros
from shopwatch.operators.ordered import EVENT_ORDER, RunningAggregate, Timeline


def match_next(
    events: DataFrame,
    keys: Sequence[str],
    first: Column,
    second: Column,
    within: Duration,
    order: Sequence[str] = EVENT_ORDER,
) -> DataFrame:
    """Find consecutive events matching `first` and `second`, strictly less than `within` apart.

    Any intervening event for the key prevents the match, and matches may overlap. The two events
    are returned as the structs ``first`` and ``second``.
    """
    timeline = Timeline.of(events.withColumn("_opens", first), keys, order)
    rows = timeline.add(_before=timeline.previous("_opens", *events.columns)).rows
    in_window = elapsed("_before.ts", "ts") < micros(within)
    return rows.filter(F.col("_before._opens") & second & in_window).select(
        F.col("_before").dropFields("_opens").alias("first"),
        F.struct(events.columns).alias("second"),
    )


def match_followed_by(
    events: DataFrame,
    keys: Sequence[str],
    first: Column,
    second: Column,
    within: Duration,
    order: Sequence[str] = EVENT_ORDER,
) -> DataFrame:
    """Pair each event matching `first` with the next event matching `second`, skipping others.

    The struct ``second`` is null (a timeout) unless that event occurs strictly less than `within`
    later. One second event can match several first events.
    """
    timeline = Timeline.of(events.filter(first | second), keys, order)
    rows = timeline.add(_next=timeline.following(*events.columns, where=second)).rows
    in_window = elapsed("ts", "_next.ts") < micros(within)
    return rows.filter(first).select(
        F.struct(events.columns).alias("first"),
        F.when(in_window, F.col("_next")).alias("second"),
    )


def match_last_before(
    events: DataFrame,
    keys: Sequence[str],
    first: Column,
    second: Column,
    lookback: Duration,
    order: Sequence[str] = EVENT_ORDER,
) -> DataFrame:
    """Pair each event matching `second` with the latest preceding event matching `first`.

    The struct ``first`` is null unless that event is at most `lookback` older.
    """
    timeline = Timeline.of(events.filter(first | second), keys, order)
    rows = timeline.add(_last=timeline.previous(*events.columns, where=first)).rows
    in_window = elapsed("_last.ts", "ts") <= micros(lookback)
    return rows.filter(second).select(
        F.when(in_window, F.col("_last")).alias("first"),
        F.struct(events.columns).alias("second"),
    )


def with_funnel_stage(
    events: DataFrame, keys: Sequence[str], step_col: str, steps: Sequence[str]
) -> DataFrame:
    """Return the events that advance a funnel of two or more distinct `steps`, with their ``stage``.

    An event whose `step_col` equals the i-th step is at stage i (1-based). After stage 1, this
    requires an earlier event for the key at the previous stage. There is no time limit, and other
    events may occur in between.
    """
    timeline = Timeline.of(events.filter(F.col(step_col).isin(*steps)), keys)
    reached = F.col(step_col) == steps[0]
    stage = F.when(reached, 1)
    for stage_number, step in enumerate(steps[1:], start=2):
        ready_col = f"_ready_for_{stage_number}"
        timeline = timeline.add(**{ready_col: RunningAggregate(F.max, reached)})
        reached = (F.col(step_col) == step) & F.col(ready_col)
        stage = stage.when(reached, stage_number)
    return timeline.rows.select(*events.columns, stage.alias("stage")).filter(
        F.isnotnull("stage")
    )
