"""Page view and visitor metrics computed from user actions."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopwatch.functions.hashing import BITMAP_BITS, HASH_MULTIPLIER, bitmap_offset
from shopwatch.functions.times import (
    DAY,
    HOUR,
    Duration,
    bucket_end,
    bucket_start,
    floor_div,
    format_interval,
    time_bucket,
    utc_date,
)
from shopwatch.operators.days import with_regular_day_flag
from shopwatch.operators.ordered import (
    EVENT_ORDER,
    RunningAggregate,
    Timeline,
    with_running_aggregates_by_arrival,
)
from shopwatch.operators.ranking import top_n
from shopwatch.operators.windows import SlidingWindows, window_counts, sum_per_window
from shopwatch.session import materialize

# Values of a user action's behavior column.
VIEW = "pv"
CART = "cart"
FAVORITE = "fav"
BUY = "buy"


def filter_views(actions: DataFrame) -> DataFrame:
    """Filter user actions to page views."""
    return actions.filter(F.col("behavior") == VIEW)


def page_views(actions: DataFrame, size: Duration = "1 hour") -> DataFrame:
    """Count page views per tumbling window.

    Columns: ``window_end``, ``pv``. Also supports a watermarked stream.
    """
    return window_counts(filter_views(actions), [], size, count="pv").drop(
        "window_start"
    )


def unique_visitors(actions: DataFrame, size: Duration = "1 hour") -> DataFrame:
    """Count exact unique visitors per tumbling window: ``window_end``, ``uv``.

    Also supports a watermarked stream. Grouping by user first partially aggregates a heavy user's
    views before the shuffle, which streaming deduplication does not.
    """
    window = F.window("ts", format_interval(size))
    user_views = filter_views(actions).groupBy(window, "user_id").count()
    visitor_counts = user_views.groupBy("window").agg(
        F.count_if(F.col("count") > 0).alias("uv")
    )
    return visitor_counts.select(F.col("window.end").alias("window_end"), "uv")


def with_bitmap_offset(
    views: DataFrame, bits: int = BITMAP_BITS, multiplier: int = HASH_MULTIPLIER
) -> DataFrame:
    """Add ``bit``, the user's hashed offset in a bitmap of size `bits`. Offsets may collide."""
    return views.withColumn("bit", bitmap_offset("user_id", bits, multiplier))


def bitmap_visitors(
    new_bits: DataFrame, prior_counts: DataFrame | None = None
) -> DataFrame:
    """Compute ``uv`` per ``window_end`` as the row count of `new_bits` plus `prior_counts`."""
    increments = new_bits.select("window_end", F.lit(1).cast("long").alias("uv"))
    combined = (
        increments if prior_counts is None else increments.unionByName(prior_counts)
    )
    return combined.groupBy("window_end").agg(F.sum("uv").alias("uv"))


def count_visitors_by_arrival(
    arrivals: DataFrame, prior_counts: DataFrame | None = None
) -> DataFrame:
    """Compute each window's running ``uv`` in arrival order, up to and including each view.

    `arrivals` contains the views (``is_view`` true) and a marker row (``is_view`` false) for each
    view that first set a bit. `prior_counts` is the `bitmap_visitors` result from before
    these views arrived.
    """
    columns = ["arrival_no", "user_id", "ts", "window_end"]
    increment = F.when(~F.col("is_view"), F.lit(1).cast("long"))
    events = arrivals.select(*columns, "is_view", increment.alias("uv"))
    if prior_counts is not None:
        initial_counts = prior_counts.withColumns(
            {"arrival_no": F.lit(-(2**63)), "is_view": F.lit(False)}
        )
        events = events.unionByName(initial_counts, allowMissingColumns=True)
    aggregates = {"uv": RunningAggregate(F.sum, F.col("uv"))}
    running_counts = with_running_aggregates_by_arrival(
        events, aggregates, ["window_end"], ties=["is_view"]
    )
    return running_counts.filter("is_view").select(*columns, "uv")


def count_running_unique_visitors(
    actions: DataFrame,
    size: Duration = "1 hour",
    bits: int = BITMAP_BITS,
    multiplier: int = HASH_MULTIPLIER,
) -> DataFrame:
    """Compute each window's running bitmap visitor count ``uv``, up to and including each view.

    A marker row is inserted before the first view that sets each bit. The count is a running sum
    of the markers, which avoids a join on user ID.
    """
    window_end = bucket_end("ts", size).alias("window_end")
    views = filter_views(actions).select("arrival_no", "user_id", "ts", window_end)
    hashed_views = with_bitmap_offset(views, bits, multiplier)
    markers = top_n(hashed_views, ["bit", "window_end"], EVENT_ORDER, 1, "mark").drop(
        "bit"
    )
    events = (
        views.withColumn("mark", F.lit(0))
        .unionByName(markers)
        .withColumn("after", -F.col("mark"))
    )
    timeline = Timeline.of(events, ["window_end"], (*EVENT_ORDER, "after"), like=views)
    running_counts = timeline.add(uv=RunningAggregate(F.sum, F.col("mark"))).rows
    return running_counts.filter(F.col("mark") == 0).select(*views.columns, "uv")


def count_sliding_unique_visitors(
    actions: DataFrame, size: Duration = "1 hour", slide: Duration = "5 seconds"
) -> DataFrame:
    """Views and exact visitors per sliding window: ``window_end``, ``pv``, ``uv``."""
    windows = SlidingWindows(size, slide)
    views = filter_views(actions)
    ranges = windows.ranges(views, [], {"pv": F.lit(1)}).unionByName(
        windows.presence(views, [], "user_id", "uv"), allowMissingColumns=True
    )
    return sum_per_window(ranges, [], ["pv", "uv"]).select(windows.end(), "pv", "uv")


def count_hourly_user_views(actions: DataFrame) -> DataFrame:
    """Count ``views`` per user and clock hour. Results can be merged into exact visitor counts."""
    window_end = bucket_end("ts", HOUR).alias("window_end")
    return (
        filter_views(actions)
        .groupBy(window_end, "user_id")
        .agg(F.count("*").alias("views"))
    )


def traffic_rollup(actions: DataFrame) -> DataFrame:
    """Roll up views, exact visitors and their ratio at the ``hour``, ``day`` and ``all`` grains."""
    user_views = (
        filter_views(actions)
        .groupBy(bucket_start("ts", HOUR).alias("hour"), "user_id")
        .count()
    )
    grain = F.when(F.grouping("day") == 1, "all").when(F.grouping("hour") == 1, "day")
    totals = (
        user_views.withColumn("day", bucket_start("hour", DAY))
        .rollup("day", "hour")
        .agg(
            grain.otherwise("hour").alias("grain"),
            F.sum("count").alias("pv"),
            F.count_distinct("user_id").alias("uv"),
        )
        .filter(F.col("uv") > 0)
    )
    views_per_visitor = (F.col("pv") / F.col("uv")).alias("views_per_visitor")
    period_start = F.coalesce("hour", "day").alias("period_start")
    return totals.select("grain", period_start, "pv", "uv", views_per_visitor)


def traffic_alarms(
    actions: DataFrame, factor: float = 2.0, min_change: int = 50
) -> DataFrame:
    """Detect periods with a ``surge`` or ``drop`` in views, such as a flash sale or an outage.

    Regular days are evaluated hourly, including empty hours. Consecutive days with few or no views
    are evaluated as one interval of multiple ``hours``. Monitoring runs from the first view of the
    first regular day to the last view overall. The baseline ``usual_pv`` sums the interval's
    hour-of-day medians, computed over regular days. An interval is flagged when ``pv`` differs from
    the baseline by a ratio above `factor` and by at least `min_change` views.
    """
    hour = F.col("hour")
    pv = F.col("pv")
    baseline = F.col("usual_pv")
    hourly_counts = (
        filter_views(actions).groupBy(time_bucket("ts", HOUR).alias("hour")).count()
    )
    hourly_counts = materialize(hourly_counts, "hours")
    monitored_days = materialize(_get_monitored_days(hourly_counts), "days")
    monitored_hours = monitored_days.select(
        F.explode(F.sequence("first", "last")).alias("hour")
    )
    monitored_hours = monitored_hours.join(hourly_counts, "hour", "left").select(
        hour, F.zeroifnull("count").alias("pv")
    )
    hourly_medians = dict(
        monitored_hours.groupBy(F.pmod(hour, 24)).agg(F.median(pv)).collect()
    )
    prefix_sums = list(
        accumulate((hourly_medians.get(h, 0.0) for h in range(24)), initial=0.0)
    )

    def cumulative_baseline(end_hour: Column) -> Column:
        partial_day_total = F.lit(prefix_sums)[F.pmod(end_hour, 24).cast("int")]
        return floor_div(end_hour, 24) * prefix_sums[-1] + partial_day_total

    gaps = monitored_days.selectExpr(
        "last + 1 AS hour", "views_after AS pv", "resumed AS end"
    )
    intervals = monitored_hours.withColumn("end", hour + 1).union(
        gaps.filter("hour < end")
    )
    anomaly_type = F.when(pv > baseline * factor, "surge").when(
        pv * factor < baseline, "drop"
    )
    return (
        intervals.withColumn(
            "usual_pv", cumulative_baseline(F.col("end")) - cumulative_baseline(hour)
        )
        .filter(anomaly_type.isNotNull() & (F.abs(pv - baseline) >= min_change))
        .select(
            F.timestamp_micros(F.col("end") * HOUR).alias("window_end"),
            pv,
            baseline,
            anomaly_type.alias("alarm"),
            (F.col("end") - hour).alias("hours"),
        )
    )


def _get_monitored_days(hourly_counts: DataFrame) -> DataFrame:
    """Return each regular day's ``first`` and ``last`` monitored hour and the gap after it."""
    day_start = F.col("midnight")
    views = F.col("views")
    ordered_window = Window.orderBy(day_start)
    global_window = Window.partitionBy()
    daily_counts = hourly_counts.groupBy(
        (floor_div(F.col("hour"), 24) * 24).alias("midnight")
    ).agg(
        F.sum("count").alias("views"),
        F.min("hour").alias("first"),
        F.max("hour").alias("last"),
    )
    window_aggregates = {
        "final": F.max("last").over(global_window),
        "from_here": F.sum(views).over(Window.orderBy(day_start.desc())),
    }
    regular_days = (
        with_regular_day_flag(daily_counts, "views")
        .withColumns(window_aggregates)
        .filter("regular")
    )
    later_views = F.lead("from_here", default=0).over(ordered_window)
    return regular_days.select(
        F.nvl2(F.lag(day_start).over(ordered_window), day_start, "first").alias(
            "first"
        ),
        F.least(day_start + 23, "final").alias("last"),
        F.coalesce(F.lead(day_start).over(ordered_window), F.col("final") + 1).alias(
            "resumed"
        ),
        (F.col("from_here") - views - later_views).alias("views_after"),
    )


def count_daily_user_views(actions: DataFrame) -> DataFrame:
    """Compute ``view_count`` per user and ``event_date``."""
    event_date = utc_date("ts").alias("event_date")
    return (
        filter_views(actions)
        .groupBy(event_date, "user_id")
        .agg(F.count("*").alias("view_count"))
    )


def visitor_retention(actions: DataFrame) -> DataFrame:
    """Compute how many users first seen on ``cohort_date`` visit ``day_offset`` days later."""
    cohort_date = F.min("event_date").over(Window.partitionBy("user_id"))
    cohorts = (
        count_daily_user_views(actions)
        .withColumn("cohort_date", cohort_date)
        .groupBy(
            "cohort_date", F.datediff("event_date", "cohort_date").alias("day_offset")
        )
        .agg(F.count("*").alias("visitors"))
    )
    # Every cohort member visits on day 0, so the maximum visitor count equals the cohort size.
    cohort_size = F.max("visitors").over(Window.partitionBy("cohort_date"))
    return cohorts.withColumns(
        {"cohort_size": cohort_size, "retention": F.col("visitors") / cohort_size}
    )
