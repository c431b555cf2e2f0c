"""Jobs that process app marketing messages and ad clicks."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwatch.analytics import ads, marketing
from shopwatch.functions.times import DAY, bucket_start, utc_date
from shopwatch.operators.windows import SlidingWindows
from shopwatch.session import stored
from shopwatch.sources.feeds import AD_CLICKS, APP_MARKETING
from shopwatch.streaming.keyed import beside_totals
from shopwatch.streaming.runs import DEFAULT_WATERMARK_DELAY, JobRun
from shopwatch.streaming.sliding import write_sliding_windows
from shopwatch.streaming.steps import StepContext


def marketing_by_channel(
    run: JobRun,
    messages: str,
    *,
    size: str = "1 hour",
    slide: str = "10 seconds",
    wait: str = DEFAULT_WATERMARK_DELAY,
) -> None:
    """Write marketing event counts per sliding window, channel and behavior to ``counts``."""
    events = run.read(APP_MARKETING, messages).select("channel", "behavior", "ts")
    write_sliding_windows(
        run, "counts", events, marketing.marketing_by_channel, size, slide, wait
    )


def marketing_total(
    run: JobRun,
    messages: str,
    *,
    size: str = "1 hour",
    slide: str = "10 seconds",
    wait: str = DEFAULT_WATERMARK_DELAY,
) -> None:
    """Write marketing event counts per sliding window, across all channels, to ``counts``."""
    events = run.read(APP_MARKETING, messages).select("behavior", "ts")
    write_sliding_windows(
        run, "counts", events, marketing.marketing_total, size, slide, wait
    )


def app_install_state(run: JobRun, messages: str, *, wait: str | None = None) -> None:
    """Upsert each user's latest install state into the table ``installs``.

    Without `wait`, late data is never dropped and all message IDs stay in state for deduplication.
    """
    events = run.read(APP_MARKETING, messages, numbered=True)
    if wait is not None:
        events = run.watermarked(events, wait)
    run.write("installs", marketing.install_state(events), key=["user_id"])


def capped_ad_clicks(
    run: JobRun,
    clicks: str,
    *,
    max_clicks: int = ads.MAX_CLICKS,
    wait: str = DEFAULT_WATERMARK_DELAY,
) -> None:
    """Write billable clicks (the first `max_clicks` per user, ad and day) to ``clicks``."""

    def process_batch(
        step: StepContext, ready_clicks: DataFrame, prior_counts: DataFrame | None
    ) -> None:
        billable = ads.filter_clicks_within_cap(
            ads.add_click_numbers(ready_clicks, max_clicks, prior_counts), max_clicks
        )
        step.append("clicks", billable.select(AD_CLICKS.columns))

    _process_click_stream(
        run, run.read(AD_CLICKS, clicks, numbered=True), wait, process_batch
    )


def click_blacklist(
    run: JobRun,
    clicks: str,
    *,
    max_clicks: int = ads.MAX_CLICKS,
    wait: str = DEFAULT_WATERMARK_DELAY,
) -> None:
    """Write a warning to the table ``blacklist`` when a user exceeds an ad's daily cap."""
    # Clicks with the same timestamp need no tiebreaker here, so they collapse into one row.
    constant_arrival_no = F.lit(0).alias("arrival_no")
    events = run.read(AD_CLICKS, clicks).select(
        "user_id", "ad_id", "ts", constant_arrival_no
    )

    def process_batch(
        step: StepContext, ready_clicks: DataFrame, prior_counts: DataFrame | None
    ) -> None:
        _write_new_warnings(
            step,
            ads.add_click_numbers(ready_clicks, max_clicks, prior_counts, "weight"),
            max_clicks,
        )

    _process_click_stream(run, events, wait, process_batch)


def ad_clicks_by_province(
    run: JobRun,
    clicks: str,
    *,
    max_clicks: int = ads.MAX_CLICKS,
    size: str = "1 hour",
    slide: str = "5 seconds",
    wait: str = DEFAULT_WATERMARK_DELAY,
) -> None:
    """Write billable click counts per province to ``counts``, and warnings to ``blacklist``."""
    events = run.read(AD_CLICKS, clicks, numbered=True).drop("city")
    pane_start = bucket_start("ts", SlidingWindows(size, slide).pane).alias("ts")

    def process_batch(
        step: StepContext, ready_clicks: DataFrame, prior_counts: DataFrame | None
    ) -> None:
        with stored(
            ads.add_click_numbers(ready_clicks, max_clicks, prior_counts)
        ) as numbered_clicks:
            _write_new_warnings(step, numbered_clicks, max_clicks)
            new_panes = (
                ads.filter_clicks_within_cap(numbered_clicks, max_clicks)
                .groupBy("province", pane_start)
                .count()
            )
            panes = step.with_recent("panes", new_panes, size)
            counts = ads.count_clicks_by_province(
                panes, size, slide, weight="count", period=step.period
            )
            step.append("counts", counts)

    _process_click_stream(run, events, wait, process_batch)


def _process_click_stream(
    run: JobRun,
    clicks: DataFrame,
    wait: str,
    process_batch: Callable[[StepContext, DataFrame, DataFrame | None], None],
) -> None:
    """Call `process_batch` with the clicks the watermark has passed and their prior daily counts.

    The daily counters are stored in Spark's keyed state. A click that arrives more than `wait` late
    may go unbilled, but still counts towards the user's cap.
    """
    if not run.streaming:
        weighted_clicks = clicks.withColumn("weight", F.lit(1))
        run.each_input(
            weighted_clicks, lambda step: process_batch(step, step.rows, None)
        )
        return
    is_total = F.col("is_total")
    weight = F.col("weight")

    def process_updates(step: StepContext) -> None:
        df = step.rows.withColumn("event_date", utc_date("ts"))
        buffered = step.carried("waiting")
        prior_counts = None
        if buffered is not None:
            grouped = df.unionByName(buffered).groupBy(df.drop("weight").columns)
            df = grouped.agg(F.max(weight).alias("weight"))
            prior_count_expr = F.sum(F.when(is_total, weight).otherwise(-weight)).alias(
                "click_count"
            )
            prior_counts = df.groupBy(ads.CLICK_CAP_KEYS).agg(prior_count_expr)
        is_ready = step.period.ends_after("ts")
        process_batch(step, df.filter(~is_total & is_ready), prior_counts)
        pending_clicks = df.filter(~is_total & ~is_ready)
        pending_keys = pending_clicks.select(ads.CLICK_CAP_KEYS).distinct()
        pending_totals = df.filter(is_total).join(pending_keys, ads.CLICK_CAP_KEYS)
        step.carry("waiting", pending_clicks.unionByName(pending_totals))

    count_clicks = partial(
        beside_totals, keys=["user_id", "ad_id"], length=DAY, weight=F.count("*")
    )
    run.each_change(clicks, count_clicks, wait, process_updates)


def _write_new_warnings(
    step: StepContext, numbered: DataFrame, max_clicks: int
) -> None:
    """Write blacklist warnings, deduplicated across batches by user, ad and day."""
    warnings = ads.build_blacklist_warnings(numbered, max_clicks).drop("arrival_no")
    emitted = step.carried("warned")
    new_warnings = (
        warnings
        if emitted is None
        else warnings.join(emitted, ads.CLICK_CAP_KEYS, "left_anti")
    )
    with step.shared(new_warnings) as new_warnings:
        step.append("blacklist", new_warnings)
        all_warnings = (
            new_warnings if emitted is None else new_warnings.unionByName(emitted)
        )
        step.carry(
            "warned", all_warnings.filter(step.period.reaches_back_to("ts", DAY))
        )
