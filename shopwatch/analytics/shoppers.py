"""Shopper event sequence analytics: sessions, cart timeouts and purchase funnels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopwatch.analytics.traffic import BUY, CART, VIEW
from shopwatch.functions.times import (
    Duration,
    elapsed,
    format_interval,
    micros,
    time_bucket,
)
from shopwatch.operators.patterns import (
    match_followed_by,
    match_next,
    with_funnel_stage,
)

USER_AND_ITEM = ("user_id", "item_id")


def user_sessions(actions: DataFrame, gap: Duration = "30 minutes") -> DataFrame:
    """Sessionize each user's actions, starting a new session after more than `gap` of inactivity.

    Each session has ``first_ts``, ``last_ts`` and event, view and buy counts. Also supports a
    watermarked stream, which emits a session once no further action can extend it.
    """
    count_exprs = {
        "event_count": F.count("*"),
        "view_count": F.count_if(_has_behavior(VIEW)),
        "buy_count": F.count_if(_has_behavior(BUY)),
    }
    aggregates = [F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")]
    aggregates += [expr.alias(name) for name, expr in count_exprs.items()]
    if actions.isStreaming:
        session_window = F.session_window("ts", format_interval(gap))
        return (
            actions.groupBy("user_id", session_window)
            .agg(*aggregates)
            .drop("session_window")
        )

    # Pre-aggregate into buckets of length `gap`: a user's actions in one bucket share a session.
    buckets = actions.groupBy("user_id", time_bucket("ts", gap)).agg(*aggregates)
    user_window = Window.partitionBy("user_id").orderBy("first_ts")
    idle_time = elapsed(F.lag("last_ts").over(user_window), "first_ts")
    return (
        buckets.withColumn(
            "session", F.count_if(idle_time > micros(gap)).over(user_window)
        )
        .groupBy("user_id", "session")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            *(F.sum(name).alias(name) for name in count_exprs),
        )
        .drop("session")
    )


def find_direct_purchases(
    actions: DataFrame,
    within: Duration = "15 minutes",
    keys: Sequence[str] = USER_AND_ITEM,
    first: Column | None = None,
    second: Column | None = None,
) -> DataFrame:
    """Find purchases whose previous action by user and item was a view less than `within` earlier.

    `first` and `second` override the view and purchase conditions.
    """
    first = _condition_or_behavior(first, VIEW)
    second = _condition_or_behavior(second, BUY)
    return match_next(actions, keys, first, second, within).select(
        "first.user_id",
        "first.item_id",
        *_alias_event_fields("first", "view"),
        *_alias_event_fields("second", "buy"),
    )


def cart_timeouts(
    actions: DataFrame,
    within: Duration = "15 minutes",
    keys: Sequence[str] = USER_AND_ITEM,
    first: Column | None = None,
    second: Column | None = None,
) -> DataFrame:
    """Label each cart action ``matched`` if a purchase follows in under `within`, else ``timeout``.

    `first` and `second` override the cart and purchase conditions.
    """
    first = _condition_or_behavior(first, CART)
    second = _condition_or_behavior(second, BUY)
    cart_arrival_no, cart_ts = _alias_event_fields("first", "cart")
    status = F.when(F.isnull("second"), "timeout").otherwise("matched").alias("status")
    return match_followed_by(actions, keys, first, second, within).select(
        cart_arrival_no,
        "first.user_id",
        "first.item_id",
        cart_ts,
        *_alias_event_fields("second", "buy"),
        status,
    )


def purchase_funnel(actions: DataFrame) -> DataFrame:
    """Count the users per item who reached each funnel stage in order: view, cart, purchase."""
    staged_actions = with_funnel_stage(
        actions, USER_AND_ITEM, "behavior", [VIEW, CART, BUY]
    )
    user_stages = staged_actions.groupBy(*USER_AND_ITEM).agg(
        F.max("stage").alias("stage")
    )
    funnel = user_stages.groupBy("item_id").agg(
        F.count("*").alias("viewers"),
        F.count_if(F.col("stage") >= 2).alias("carters"),
        F.count_if(F.col("stage") >= 3).alias("buyers"),
    )
    return funnel.withColumn("conversion", F.col("buyers") / F.col("viewers"))


def _has_behavior(behavior: str) -> Column:
    return F.col("behavior") == behavior


def _condition_or_behavior(condition: Column | None, behavior: str) -> Column:
    return _has_behavior(behavior) if condition is None else condition


def _alias_event_fields(struct_col: str, prefix: str) -> list[Column]:
    return [
        F.col(f"{struct_col}.{field}").alias(f"{prefix}_{field}")
        for field in ("arrival_no", "ts")
    ]
