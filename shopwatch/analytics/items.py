"""Item popularity metrics computed from user actions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopwatch.analytics.traffic import filter_views
from shopwatch.functions.times import (
    ALL_TIME,
    Duration,
    Period,
    bucket_end,
    elapsed,
    micros,
    shifted,
    utc_date,
)
from shopwatch.operators.graphs import page_rank
from shopwatch.operators.ordered import Timeline
from shopwatch.operators.ranking import top_n_per_window
from shopwatch.operators.skew import salted_join
from shopwatch.operators.windows import (
    SlidingWindows,
    row_weight,
    merge_equal_ranges,
    top_n_by_window_total,
    window_counts,
    sum_per_window,
)
from shopwatch.session import materialize


def count_item_views(
    actions: DataFrame, size: Duration = "1 hour", slide: Duration = "5 seconds"
) -> DataFrame:
    """Count views per item and sliding window: ``item_id``, ``window_end``, ``view_count``."""
    counts = window_counts(
        filter_views(actions), ["item_id"], size, slide, count="view_count"
    )
    return counts.select("item_id", "window_end", "view_count")


def hot_items(
    actions: DataFrame,
    n: int = 3,
    size: Duration = "1 hour",
    slide: Duration = "5 seconds",
    *,
    weight: str | None = None,
    period: Period = ALL_TIME,
    per_pane: bool = False,
) -> DataFrame:
    """Return the `n` most viewed items for each sliding window that ends in `period`.

    Columns: ``window_end``, ``rank``, ``item_id``, ``view_count``. Ties go to the lower id.

    Set `per_pane` when `actions` holds stored, pre-aggregated counts, one per item and pane. Over
    a long period these need no further merging, and they are cheap to scan twice.
    """
    windows = SlidingWindows(size, slide, period)
    is_backfill = per_pane and windows.long_period
    views = filter_views(actions)
    counts = {"view_count": row_weight(weight)}
    ranges = windows.ranges(views, ["item_id"], counts, merge=not is_backfill)
    ranking = top_n_by_window_total(
        ranges, "item_id", "view_count", n, by_time=is_backfill
    )
    return ranking.select(windows.end(), "rank", "item_id", "view_count")


def hot_items_per_category(
    actions: DataFrame, n: int = 3, size: Duration = "1 hour"
) -> DataFrame:
    """Return the top `n` viewed items per category and tumbling window, with ``category_views``."""
    keys = ["window_end", "category_id"]
    views = filter_views(actions).withColumn("window_end", bucket_end("ts", size))
    counts = views.groupBy(*keys, "item_id").agg(F.count("*").alias("view_count"))
    totals = counts.groupBy(keys).agg(F.sum("view_count").alias("category_views"))
    ranking = top_n_per_window(counts, "item_id", n, within=["category_id"]).join(
        totals, keys
    )
    return ranking.select(*keys, "rank", "item_id", "view_count", "category_views")


def hot_items_by_visitors(
    actions: DataFrame,
    blacklist: DataFrame,
    n: int = 3,
    size: Duration = "1 hour",
    slide: Duration = "5 minutes",
) -> DataFrame:
    """Rank items by distinct ``visitors``, which repeated views cannot inflate.

    Views whose ``user_id`` and ``event_date`` match a row in `blacklist` are excluded.
    """
    join_keys = ["user_id", "event_date"]
    event_date = utc_date("ts").alias("event_date")
    dated_views = filter_views(actions).select(
        "arrival_no", "user_id", "item_id", "ts", event_date
    )
    # Materialize for accurate size stats, so Spark shuffles views only if the blacklist is large.
    blacklist_keys = materialize(blacklist.select(join_keys).distinct(), "bans")
    views = salted_join(dated_views, blacklist_keys, join_keys, "left_anti")
    windows = SlidingWindows(size, slide)
    keys = ["item_id"]
    metrics = ["visitors", "view_count"]
    ranges = windows.ranges(
        views, keys, {"view_count": F.lit(1)}, merge=False
    ).unionByName(
        windows.presence(views, keys, "user_id", "visitors", merge=False),
        allowMissingColumns=True,
    )
    totals = sum_per_window(merge_equal_ranges(ranges, keys, metrics), keys, metrics)
    ranking = top_n_per_window(
        totals.select("*", windows.end()), "item_id", n, by="visitors"
    )
    return ranking.select("window_end", "rank", "item_id", "visitors", "view_count")


def hot_item_spells(ranking: DataFrame, slide: Duration = "5 seconds") -> DataFrame:
    """Collapse a `hot_items` ranking into streaks of consecutive ranked windows per item.

    Gaps-and-islands runs in two passes: within each day, then across days for streaks that touch a
    day boundary. This avoids sorting years of a top item's history in a single task.
    """
    first_end = F.col("first_window_end")
    last_end = F.col("last_window_end")

    def merge_adjacent(intervals: DataFrame, partition_key: Column) -> DataFrame:
        window_spec = Window.partitionBy("item_id", "part").orderBy(first_end)
        has_gap = elapsed(F.lag(last_end).over(window_spec), first_end) > micros(slide)
        by_streak = (
            intervals.withColumn("part", partition_key)
            .withColumn("spell", F.count_if(has_gap).over(window_spec))
            .groupBy("item_id", "part", "spell")
        )
        return by_streak.agg(
            F.min(first_end).alias("first_window_end"),
            F.max(last_end).alias("last_window_end"),
            F.min("best_rank").alias("best_rank"),
            F.max("peak_views").alias("peak_views"),
        ).drop("part", "spell")

    windows = ranking.select(
        "item_id",
        F.col("window_end").alias("first_window_end"),
        F.col("window_end").alias("last_window_end"),
        F.col("rank").alias("best_rank"),
        F.col("view_count").alias("peak_views"),
    )
    is_intraday = utc_date(shifted(first_end, -micros(slide))) == utc_date(
        shifted(last_end, slide)
    )
    return merge_adjacent(
        merge_adjacent(windows, utc_date(first_end)), F.when(is_intraday, first_end)
    )


def rising_items(
    actions: DataFrame, n: int = 3, size: Duration = "1 hour"
) -> DataFrame:
    """Return the top `n` items per tumbling window by view ``gain`` over the previous window."""
    views = filter_views(actions).withColumn("window_end", bucket_end("ts", size))
    counts = views.groupBy("window_end", "item_id").agg(
        F.count("*").alias("view_count")
    )
    window_spec = Window.partitionBy("item_id").orderBy("window_end")
    is_adjacent = elapsed(
        F.lag("window_end").over(window_spec), "window_end"
    ) == micros(size)
    previous = F.when(is_adjacent, F.lag("view_count").over(window_spec)).otherwise(0)
    gains = counts.withColumns(
        {"previous_count": previous, "gain": F.col("view_count") - previous}
    )
    ranking = top_n_per_window(gains.filter(F.col("gain") > 0), "item_id", n, by="gain")
    return ranking.select(
        "window_end", "rank", "item_id", "view_count", "previous_count", "gain"
    )


def count_item_transitions(
    actions: DataFrame, gap: Duration = "30 minutes"
) -> DataFrame:
    """Count ``source`` to ``target`` transitions between a user's consecutive views within `gap`.

    A view that is not a transition yields a self-loop with ``weight`` zero, so every viewed item
    appears as a target.
    """
    views = filter_views(actions).select("user_id", "item_id", "ts", "arrival_no")
    timeline = Timeline.of(views, ["user_id"])
    lagged = timeline.add(before=timeline.previous("item_id")).rows
    item = F.col("item_id")
    previous_item = F.col("before.item_id")
    is_transition = (previous_item != item) & (
        elapsed("before.ts", "ts") <= micros(gap)
    )
    source = F.when(is_transition, previous_item).otherwise(item).alias("source")
    return lagged.groupBy(source, item.alias("target")).agg(
        F.count_if(is_transition).alias("weight")
    )


def item_navigation_rank(
    actions: DataFrame, gap: Duration = "30 minutes", damping: float = 0.85
) -> DataFrame:
    """Score items by PageRank on the graph from `count_item_transitions`."""
    return page_rank(count_item_transitions(actions, gap), damping).select(
        F.col("node").alias("item_id"),
        F.col("weight_in").alias("moves_in"),
        F.col("weight_out").alias("moves_out"),
        "score",
    )
