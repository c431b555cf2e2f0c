"""App marketing analytics: event counts, reach, funnels and installs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwatch.functions.times import ALL_TIME, Duration, Period, utc_date
from shopwatch.operators.patterns import match_last_before, with_funnel_stage
from shopwatch.operators.windows import window_counts

# Marketing message behaviors, in funnel order.
CLICK = "CLICK"
DOWNLOAD = "DOWNLOAD"
INSTALL = "INSTALL"
UNINSTALL = "UNINSTALL"

# Channel and behavior labels for the total across all channels.
ALL_CHANNELS = "app marketing"
ALL_BEHAVIORS = "total"


def exclude_uninstalls(messages: DataFrame) -> DataFrame:
    """Filter out uninstalls, keeping messages with a null behavior."""
    return messages.filter(~F.col("behavior").eqNullSafe(UNINSTALL))


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Drop duplicate messages. Streaming state is retained until the watermark, if any, passes."""
    return messages.dropDuplicates(
        ["arrival_no", "ts"] if messages.isStreaming else None
    )


def marketing_by_channel(
    messages: DataFrame,
    size: Duration = "1 hour",
    slide: Duration = "10 seconds",
    *,
    weight: str | None = None,
    period: Period = ALL_TIME,
) -> DataFrame:
    """Count message deliveries per sliding window, channel and behavior, excluding uninstalls."""
    events = exclude_uninstalls(messages)
    return window_counts(
        events, ["channel", "behavior"], size, slide, weight=weight, period=period
    )


def marketing_total(
    messages: DataFrame,
    size: Duration = "1 hour",
    slide: Duration = "10 seconds",
    *,
    weight: str | None = None,
    period: Period = ALL_TIME,
) -> DataFrame:
    """Return the per-window total of `marketing_by_channel`, with the same schema."""
    labelled = exclude_uninstalls(messages).withColumns(
        {"channel": F.lit(ALL_CHANNELS), "behavior": F.lit(ALL_BEHAVIORS)}
    )
    return marketing_by_channel(labelled, size, slide, weight=weight, period=period)


def marketing_reach(messages: DataFrame) -> DataFrame:
    """Count messages and exact distinct users per day, channel and behavior, with subtotals.

    ``grain`` is ``both``, ``channel``, ``behavior`` or ``total``. It distinguishes subtotal rows
    from groups whose channel or behavior is null.
    """
    deduplicated = deduplicate_messages(
        exclude_uninstalls(_drop_null_user_ids(messages))
    )
    dated_messages = deduplicated.withColumn("event_date", utc_date("ts"))
    grouping_sets = [["channel", "behavior"], ["channel"], ["behavior"], []]
    grain = F.lit(["both", "channel", "behavior", "total"])[F.grouping_id().cast("int")]
    reach = dated_messages.groupingSets(
        [["event_date", *columns] for columns in grouping_sets],
        "event_date",
        "channel",
        "behavior",
    ).agg(
        grain.alias("grain"),
        F.count("*").alias("event_count"),
        F.count_distinct("user_id").alias("user_count"),
    )
    return reach.select(
        "event_date", "grain", "channel", "behavior", "event_count", "user_count"
    )


def marketing_channel_funnel(messages: DataFrame) -> DataFrame:
    """Count users who click, download, install and uninstall, by first-click channel."""
    steps = [CLICK, DOWNLOAD, INSTALL, UNINSTALL]
    with_stage = with_funnel_stage(
        _drop_null_user_ids(messages), ["user_id"], "behavior", steps
    )
    users = with_stage.groupBy("user_id").agg(
        F.min_by("channel", F.struct("ts", "arrival_no")).alias("channel"),
        F.max("stage").alias("stage"),
    )
    stages = enumerate(["clicked", "downloaded", "installed", "uninstalled"], start=1)
    return users.groupBy("channel").agg(
        *(F.count_if(F.col("stage") >= stage).alias(name) for stage, name in stages)
    )


def install_attribution(
    messages: DataFrame, lookback: Duration = "24 hours"
) -> DataFrame:
    """Attribute each install to the channel of the user's last click within `lookback`, if any."""
    is_click = F.col("behavior") == CLICK
    is_install = F.col("behavior") == INSTALL
    pairs = match_last_before(
        _drop_null_user_ids(messages), ["user_id"], is_click, is_install, lookback
    )
    # Redelivered installs get the same attribution, so deduplication can run last.
    return pairs.select(
        "second.arrival_no",
        "second.user_id",
        F.col("second.ts").alias("install_ts"),
        F.col("first.ts").alias("click_ts"),
        F.col("first.channel").alias("credited_channel"),
    ).distinct()


def install_state(messages: DataFrame) -> DataFrame:
    """Return each user's install state, based on their latest install or uninstall event.

    Also supports streaming input in update mode. The result is independent of arrival order.
    """
    changes = _drop_null_user_ids(messages).filter(
        F.col("behavior").isin(INSTALL, UNINSTALL)
    )
    is_install = (F.col("behavior") == INSTALL).alias("installed")
    users = (
        deduplicate_messages(changes)
        .groupBy("user_id")
        .agg(
            F.max(F.struct("ts", "arrival_no", is_install, "channel")).alias("last"),
            F.count_if(is_install).alias("install_count"),
        )
    )
    changed_ts = F.col("last.ts").alias("changed_ts")
    return users.select(
        "user_id", "last.installed", "last.channel", changed_ts, "install_count"
    )


def _drop_null_user_ids(messages: DataFrame) -> DataFrame:
    return messages.filter(F.isnotnull("user_id"))
