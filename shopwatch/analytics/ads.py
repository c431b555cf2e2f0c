"""Ad click analytics. A daily cap per user and ad excludes click fraud from metrics and billing."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopwatch.analytics.traffic import BUY
from shopwatch.functions.times import (
    ALL_TIME,
    Duration,
    Period,
    bucket_end,
    elapsed_seconds,
    utc_date,
)
from shopwatch.operators.ordered import EVENT_ORDER
from shopwatch.operators.patterns import match_last_before, match_next
from shopwatch.operators.ranking import top_n, top_n_per_window
from shopwatch.operators.windows import window_counts
from shopwatch.session import materialize

# Daily click cap and the warning message for users who exceed it.
MAX_CLICKS = 100
WARNING = "Click over {max_clicks} times today"

CLICK_CAP_KEYS = ["user_id", "ad_id", "event_date"]


def count_daily_clicks(clicks: DataFrame) -> DataFrame:
    """Return the ``click_count`` per user, ad and UTC day."""
    dated_clicks = clicks.withColumn("event_date", utc_date("ts"))
    return dated_clicks.groupBy(CLICK_CAP_KEYS).agg(F.count("*").alias("click_count"))


def find_daily_clicks_over_cap(
    clicks: DataFrame, max_clicks: int = MAX_CLICKS
) -> DataFrame:
    """Return the `count_daily_clicks` rows that exceed the cap and so blacklist the user."""
    return count_daily_clicks(clicks).filter(F.col("click_count") > max_clicks)


def add_click_numbers(
    clicks: DataFrame,
    max_clicks: int = MAX_CLICKS,
    prior_counts: DataFrame | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Add a sequence number, ``click_no``, to the clicks of each user, ad and day.

    Rows are retained at least through the first click over the cap. Numbering continues from
    `prior_counts`, the `count_daily_clicks` output for earlier clicks. A pre-aggregated row
    representing `weight` clicks gets the number of its last click.
    """
    dated_clicks = clicks.withColumn("event_date", utc_date("ts"))
    numbered = top_n(
        dated_clicks, CLICK_CAP_KEYS, EVENT_ORDER, max_clicks + 1, "click_no"
    )
    if weight:
        running_total = F.sum(weight).over(
            Window.partitionBy(CLICK_CAP_KEYS).orderBy(*EVENT_ORDER)
        )
        numbered = numbered.withColumn("click_no", running_total)
    if prior_counts is None:
        return numbered
    click_no = F.col("click_no") + F.zeroifnull("click_count")
    joined = numbered.join(prior_counts, CLICK_CAP_KEYS, "left").withColumn(
        "click_no", click_no
    )
    return joined.select(numbered.columns)


def filter_clicks_within_cap(
    numbered: DataFrame, max_clicks: int = MAX_CLICKS
) -> DataFrame:
    """Filter the output of `add_click_numbers` to clicks within the cap."""
    return numbered.filter(F.col("click_no") <= max_clicks).drop(
        "event_date", "click_no"
    )


def build_blacklist_warnings(
    numbered: DataFrame, max_clicks: int = MAX_CLICKS
) -> DataFrame:
    """Build one warning per user, ad and day from the first numbered click over the cap."""
    message = F.lit(WARNING.format(max_clicks=max_clicks)).alias("message")
    over_cap = numbered.filter(F.col("click_no") > max_clicks)
    return top_n(over_cap, CLICK_CAP_KEYS, EVENT_ORDER, 1).select(
        *CLICK_CAP_KEYS, "ts", message, "arrival_no"
    )


def cap_daily_clicks(clicks: DataFrame, max_clicks: int = MAX_CLICKS) -> DataFrame:
    """Keep the first `max_clicks` clicks per user, ad and UTC day."""
    return filter_clicks_within_cap(add_click_numbers(clicks, max_clicks), max_clicks)


def click_blacklist(clicks: DataFrame, max_clicks: int = MAX_CLICKS) -> DataFrame:
    """Return one warning for each user, ad and UTC day with more than `max_clicks` clicks."""
    return build_blacklist_warnings(add_click_numbers(clicks, max_clicks), max_clicks)


def count_clicks_by_province(
    capped_clicks: DataFrame,
    size: Duration = "1 hour",
    slide: Duration = "5 seconds",
    *,
    weight: str | None = None,
    period: Period = ALL_TIME,
) -> DataFrame:
    """Count clicks per sliding window and province.

    Columns: ``window_end``, ``province``, ``click_count``.
    """
    return window_counts(
        capped_clicks,
        ["province"],
        size,
        slide,
        count="click_count",
        weight=weight,
        period=period,
    ).drop("window_start")


def top_ads_by_province(
    capped_clicks: DataFrame, n: int = 3, size: Duration = "1 hour"
) -> DataFrame:
    """Return the top `n` ads by clicks per province and tumbling window, with distinct users."""
    counts = capped_clicks.groupBy(
        bucket_end("ts", size).alias("window_end"), "province", "ad_id"
    ).agg(
        F.count("*").alias("click_count"),
        F.count_distinct("user_id").alias("user_count"),
    )
    ranking = top_n_per_window(
        counts, "ad_id", n, by="click_count", within=["province"]
    )
    return ranking.select(
        "window_end", "province", "rank", "ad_id", "click_count", "user_count"
    )


def summarize_click_fraud(clicks: DataFrame, max_clicks: int = MAX_CLICKS) -> DataFrame:
    """Summarize billable clicks and clicks dropped by the cap, per ad and day."""
    count = F.col("click_count")
    billable = F.least(count, F.lit(max_clicks))
    by_ad_and_day = count_daily_clicks(clicks).groupBy("ad_id", "event_date")
    return by_ad_and_day.agg(
        F.sum(count).alias("click_count"),
        F.count("*").alias("user_count"),
        F.sum(billable).alias("billable_clicks"),
        F.sum(count - billable).alias("dropped_clicks"),
        F.count_if(count > max_clicks).alias("blacklisted_users"),
        (F.sum(count - billable) / F.sum(count)).alias("dropped_share"),
    )


def backtest_click_caps(
    clicks: DataFrame, labels: DataFrame, max_cap: int = 200
) -> DataFrame:
    """Compute dropped clicks, flagged users, precision and recall for each cap up to `max_cap`.

    `labels` covers a subset of users, with ``label`` 1 for abusive and 0 for legitimate. Clicks are
    pre-aggregated into two histograms, so evaluating more caps adds negligible cost.
    """
    count = F.col("click_count")
    cap = F.col("cap")
    label = F.col("label")
    daily_counts = count_daily_clicks(clicks).withColumn(
        "exceeds", F.least(count - 1, F.lit(max_cap))
    )
    agg_exprs = F.count("*").alias("groups"), F.sum(count).alias("clicks")
    click_hist = daily_counts.groupBy("exceeds").agg(*agg_exprs)
    user_peaks = daily_counts.groupBy("user_id").agg(F.max("exceeds").alias("exceeds"))
    user_hist = (
        user_peaks.join(labels, "user_id", "left").groupBy("exceeds", label).count()
    )
    placeholder_bin = clicks.sparkSession.range(max_cap, max_cap + 1).toDF("exceeds")
    bins = click_hist.unionByName(user_hist, True).unionByName(placeholder_bin, True)
    over_cap = F.col("exceeds") >= cap

    def sum_if(condition: Column, value: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, value)))

    true_pos, false_pos = (
        sum_if(over_cap & (label == value), F.col("count")) for value in (1, 0)
    )
    bins_per_cap = bins.withColumn(
        "cap", F.explode(F.sequence(F.lit(1), F.lit(max_cap)))
    )
    return bins_per_cap.groupBy(cap).agg(
        sum_if(over_cap, F.col("clicks") - cap * F.col("groups")).alias(
            "dropped_clicks"
        ),
        sum_if(over_cap, F.col("count")).alias("flagged_users"),
        true_pos.alias("flagged_abusive"),
        false_pos.alias("flagged_innocent"),
        F.try_divide(true_pos, true_pos + false_pos).alias("precision"),
        F.try_divide(true_pos, sum_if(label == 1, F.col("count"))).alias("recall"),
    )


def detect_impossible_travel(
    clicks: DataFrame, within: Duration = "10 minutes"
) -> DataFrame:
    """Count province changes between consecutive clicks under `within` apart, per user and day.

    These ``hops`` are too fast for real travel, so they suggest proxy use even below the daily cap.
    """
    geo_clicks = clicks.filter(F.isnotnull("province")).select(
        "user_id", "province", *EVENT_ORDER
    )
    pairs = match_next(geo_clicks, ["user_id"], F.lit(True), F.lit(True), within)
    hops = pairs.filter(F.col("first.province") != F.col("second.province"))
    return hops.groupBy(
        "second.user_id", utc_date("second.ts").alias("event_date")
    ).agg(
        F.count("*").alias("hops"),
        F.min(elapsed_seconds("first.ts", "second.ts")).alias("fastest_hop_s"),
    )


def attribute_purchases(
    capped_clicks: DataFrame, actions: DataFrame, lookback: Duration = "1 hour"
) -> DataFrame:
    """Count clicks and purchases per ad, using last-click attribution within `lookback`.

    A click with the same timestamp as a purchase is ordered before it.
    """
    base_cols = ["user_id", "ts", "arrival_no"]
    purchases = actions.filter(F.col("behavior") == BUY).select(
        *base_cols, F.lit(True).alias("is_buy")
    )
    clicks = materialize(
        capped_clicks.select(*base_cols, F.lit(False).alias("is_buy"), "ad_id"),
        "clicks",
    )
    events = clicks.unionByName(purchases, allowMissingColumns=True)
    is_buy = F.col("is_buy")
    sort_cols = ("ts", "is_buy", "arrival_no")
    conversions = (
        match_last_before(events, ["user_id"], ~is_buy, is_buy, lookback, sort_cols)
        .filter(F.isnotnull("first"))
        .groupBy("first.ad_id", "first.user_id", "first.arrival_no")
        .count()
        .groupBy("ad_id")
        .agg(
            F.sum("count").alias("purchases"),
            F.count_distinct("user_id").alias("buyers"),
            F.count("*").alias("converting_clicks"),
        )
    )
    click_counts = clicks.groupBy("ad_id").agg(F.count("*").alias("click_count"))
    return click_counts.join(conversions, "ad_id", "left").fillna(0)
