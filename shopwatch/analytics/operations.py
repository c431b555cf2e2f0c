"""Operational metrics for the shop and data quality checks for its feeds."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopwatch.analytics.ads import cap_daily_clicks
from shopwatch.analytics.logins import is_failed_login
from shopwatch.analytics.marketing import exclude_uninstalls
from shopwatch.analytics.orders import PAID, get_order_times, with_payment_status
from shopwatch.analytics.traffic import count_hourly_user_views
from shopwatch.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    Duration,
    bucket_end,
    elapsed,
    elapsed_seconds,
    floor_div,
    micros,
    time_bucket,
    utc_date,
)
from shopwatch.operators.ordered import with_max_prior_ts
from shopwatch.operators.totals import union_and_sum

# Declared maximum out-of-order delay per feed. Unlisted feeds are expected to arrive in order.
DECLARED_DELAYS = {"login_events": "5 seconds"}

CANDIDATE_WATERMARK_DELAYS = (
    "0 seconds",
    "5 seconds",
    "1 minute",
    "10 minutes",
    "1 hour",
    "6 hours",
)

# Load statuses for a delivered file.
LOADED = "loaded"
REJECTED = "rejected"


def build_hourly_summary(
    actions: DataFrame,
    messages: DataFrame,
    clicks: DataFrame,
    logins: DataFrame,
    orders: DataFrame,
) -> DataFrame:
    """Compute dashboard metrics per clock hour. Orders are bucketed by creation time."""

    def select_metrics(
        df: DataFrame, ts_col: str = "ts", **metrics: Column
    ) -> DataFrame:
        metric_cols = (expr.alias(name) for name, expr in metrics.items())
        return df.select(bucket_end(ts_col, HOUR).alias("window_end"), *metric_cols)

    one = F.lit(1)
    paid_flag = (F.col("status") == PAID).cast("int")
    created_orders = with_payment_status(get_order_times(orders)).filter(
        F.isnotnull("create_ts")
    )
    return union_and_sum(
        ["window_end"],
        count_hourly_user_views(actions).select(
            "window_end", F.col("views").alias("pv"), one.alias("uv")
        ),
        select_metrics(exclude_uninstalls(messages), marketing_events=one),
        select_metrics(cap_daily_clicks(clicks), billable_clicks=one),
        select_metrics(logins.filter(is_failed_login()), failed_logins=one),
        select_metrics(
            created_orders, "create_ts", orders_created=one, orders_paid=paid_flag
        ),
    )


def audit_out_of_order_events(
    feeds: Mapping[str, DataFrame],
    declared_delays: Mapping[str, Duration] = DECLARED_DELAYS,
) -> DataFrame:
    """Measure how far rows lag behind the maximum event time seen so far, per feed and hour.

    ``late_rows`` counts rows whose lag exceeds the feed's entry in `declared_delays`. Use the
    result to choose a watermark delay.
    """
    allowed_lag = F.lit(0)
    for name, delay in declared_delays.items():
        allowed_lag = F.when(F.col("feed") == name, micros(delay)).otherwise(
            allowed_lag
        )
    lag = F.col("lag")
    window_end = bucket_end("ts", HOUR).alias("window_end")
    return (
        _compute_event_lags(feeds)
        .groupBy("feed", window_end)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(lag > allowed_lag).alias("late_rows"),
            F.count_if(lag > MINUTE).alias("over_minute_rows"),
            floor_div(F.max(lag), SECOND).alias("max_lag_s"),
        )
    )


def late_rows_by_wait(
    feeds: Mapping[str, DataFrame],
    delays: Sequence[Duration] = CANDIDATE_WATERMARK_DELAYS,
) -> DataFrame:
    """Return an upper bound on rows dropped as late, per feed and candidate watermark delay."""
    late_counts = (
        F.struct(
            F.lit(micros(delay) // SECOND).cast("long").alias("wait_s"),
            F.count_if(F.col("lag") > micros(delay)).alias("late_rows"),
        )
        for delay in delays
    )
    by_feed = _compute_event_lags(feeds).groupBy("feed")
    totals = by_feed.agg(
        F.count("*").alias("rows"), F.array(*late_counts).alias("late")
    )
    exploded = totals.select("feed", F.inline("late"), "rows")
    return exploded.withColumn("late_share", F.col("late_rows") / F.col("rows")).drop(
        "rows"
    )


def feed_silences(
    feeds: Mapping[str, DataFrame], gap_threshold: Duration = "30 minutes"
) -> DataFrame:
    """Detect gaps longer than `gap_threshold` between a feed's events, which suggest outages."""
    # Such a gap cannot fit inside one bucket, so only each bucket's min and max timestamps matter.
    buckets = (
        _union_feeds(feeds)
        .groupBy("feed", time_bucket("ts", gap_threshold))
        .agg(F.min("ts").alias("resumed_ts"), F.max("ts").alias("last_ts"))
    )
    previous_ts = F.lag("last_ts").over(Window.partitionBy("feed").orderBy("last_ts"))
    gaps = buckets.select("feed", previous_ts.alias("last_ts"), "resumed_ts")
    long_gaps = gaps.filter(elapsed("last_ts", "resumed_ts") > micros(gap_threshold))
    return long_gaps.withColumn("silent_s", elapsed_seconds("last_ts", "resumed_ts"))


def count_duplicate_rows(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count duplicate rows per feed and day, comparing all columns except ``arrival_no``.

    The analytics include these duplicates, so this is an upper bound on overcounting from resends.
    """
    counts_per_feed = (
        events.groupBy(*(name for name in events.columns if name != "arrival_no"))
        .count()
        .select(F.lit(feed).alias("feed"), utc_date("ts").alias("event_date"), "count")
        for feed, events in feeds.items()
    )
    row_count = F.sum("count")
    duplicate_count = F.sum(F.col("count") - 1)
    by_feed_and_day = reduce(DataFrame.unionByName, counts_per_feed).groupBy(
        "feed", "event_date"
    )
    return by_feed_and_day.agg(
        row_count.alias("row_count"),
        duplicate_count.alias("repeated_rows"),
        (duplicate_count / row_count).alias("repeated_share"),
    )


def build_file_manifest(validated_lines: DataFrame) -> DataFrame:
    """Summarize validation results per file. A file with any invalid line is rejected."""
    is_invalid = F.isnotnull("reason")
    return validated_lines.groupBy("feed", "file_name").agg(
        F.count("*").alias("line_count"),
        F.count_if(is_invalid).alias("bad_count"),
        F.min(F.when(is_invalid, F.col("arrival_no"))).alias("first_bad_arrival_no"),
        F.when(F.bool_or(is_invalid), REJECTED).otherwise(LOADED).alias("status"),
    )


def _union_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    tagged_feeds = (
        events.select(F.lit(feed).alias("feed"), "arrival_no", "ts")
        for feed, events in feeds.items()
    )
    return reduce(DataFrame.unionByName, tagged_feeds)


def _compute_event_lags(feeds: Mapping[str, DataFrame]) -> DataFrame:
    events = with_max_prior_ts(_union_feeds(feeds), "clock_ts", ["feed"])
    return events.withColumn("lag", elapsed("ts", F.greatest("ts", "clock_ts")))
