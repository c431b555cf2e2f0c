"""Jobs that compute traffic, popular items and sessions from user actions."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwatch.analytics import items, reach, shoppers, traffic
from shopwatch.functions.hashing import BITMAP_BITS, HASH_MULTIPLIER
from shopwatch.functions.times import bucket_end, format_interval
from shopwatch.operators.bloom import BloomFilter
from shopwatch.session import materialize
from shopwatch.sinks.reports import (
    print_reports,
    make_ranking_printer,
    format_ranking_report,
    write_report_files,
)
from shopwatch.sources.feeds import USER_ACTIONS
from shopwatch.streaming.keyed import beside_totals, is_new, with_batch_timestamp
from shopwatch.streaming.runs import DEFAULT_WATERMARK_DELAY, JobRun
from shopwatch.streaming.sliding import write_sliding_windows
from shopwatch.streaming.steps import StepContext

SESSION_SPLIT_BYTES = 8 << 20
"""Merging sessions sorts a task's entire input, which takes about 30 times its Parquet size."""


def hot_items(
    run: JobRun,
    actions: str,
    *,
    n: int = 3,
    size: str = "1 hour",
    slide: str = "5 seconds",
    wait: str = DEFAULT_WATERMARK_DELAY,
) -> None:
    """Write the most viewed items in each sliding window to the ``rankings`` table."""
    views = traffic.filter_views(run.read(USER_ACTIONS, actions)).select(
        "item_id", "behavior", "ts"
    )
    rank_items = partial(items.hot_items, n=n, per_pane=run.streaming)
    printer = make_ranking_printer("item_id", "item")
    write_sliding_windows(
        run, "rankings", views, rank_items, size, slide, wait, printer
    )


def hot_items_report(
    run: JobRun,
    actions: str,
    *,
    n: int = 3,
    size: str = "1 hour",
    slide: str = "5 minutes",
) -> None:
    """Write item rankings as text to the ``reports`` table and to daily files under ``files``."""
    run.require_batch()
    ranking = items.hot_items(run.read(USER_ACTIONS, actions), n, size, slide)
    run.write(
        "reports",
        format_ranking_report(ranking, "item_id", "item"),
        printer=print_reports,
    )
    write_report_files(run.table("reports").read(), f"{run.output}/files")


def page_views(
    run: JobRun,
    actions: str,
    *,
    size: str = "1 hour",
    wait: str = DEFAULT_WATERMARK_DELAY,
) -> None:
    """Write each window's view count to the ``counts`` table once the window closes."""
    events = run.watermarked(run.read(USER_ACTIONS, actions), wait)
    run.write("counts", traffic.page_views(events, size))


def unique_visitors(
    run: JobRun,
    actions: str,
    *,
    size: str = "1 hour",
    wait: str = DEFAULT_WATERMARK_DELAY,
) -> None:
    """Write each window's exact visitor count to the ``counts`` table once the window closes."""
    events = run.watermarked(run.read(USER_ACTIONS, actions), wait)
    run.write("counts", traffic.unique_visitors(events, size))


def approx_unique_visitors(
    run: JobRun,
    actions: str,
    *,
    size: str = "1 hour",
    precision: int = reach.SKETCH_PRECISION,
    wait: str = DEFAULT_WATERMARK_DELAY,
) -> None:
    """Upsert each window's view count and estimated visitor count into the ``counts`` table."""
    events = run.watermarked(run.read(USER_ACTIONS, actions), wait)
    run.write(
        "counts",
        reach.approx_unique_visitors(events, size, precision),
        key=["window_end"],
    )


def bitmap_visitors(
    run: JobRun,
    actions: str,
    *,
    size: str = "1 hour",
    bits: int = BITMAP_BITS,
    multiplier: int = HASH_MULTIPLIER,
    wait: str = DEFAULT_WATERMARK_DELAY,
) -> None:
    """Maintain each window's bitmap-based visitor count in the ``counts`` table.

    Spark's state stores the set bits of open windows, so it is bounded by `bits` entries per window
    regardless of the number of users. Each micro-batch adds its newly set bits to the window's count.
    """
    views = traffic.filter_views(run.watermarked(run.read(USER_ACTIONS, actions), wait))
    window = F.window("ts", format_interval(size))
    set_bits = with_batch_timestamp(
        traffic.with_bitmap_offset(views, bits, multiplier)
    ).groupBy(window, "bit")
    new_bits = set_bits.agg(is_new().alias("is_new")).filter("is_new")

    def process_batch(step: StepContext) -> None:
        with step.shared(
            traffic.bitmap_visitors(step.rows, step.carried("counts"))
        ) as counts:
            step.replace("counts", counts)
            step.carry("counts", counts)

    run.each_result(
        new_bits.select(F.col("window.end").alias("window_end")),
        process_batch,
        "update",
    )


def running_visitors(
    run: JobRun,
    actions: str,
    *,
    size: str = "1 hour",
    bits: int = BITMAP_BITS,
    multiplier: int = HASH_MULTIPLIER,
    wait: str = DEFAULT_WATERMARK_DELAY,
) -> None:
    """Append each view on arrival to the ``views`` table with its window's running visitor count.

    A view delayed by more than `wait` may produce no row, but is counted while its window is open.
    """
    views = traffic.filter_views(run.read(USER_ACTIONS, actions, numbered=True))
    hashed_views = traffic.with_bitmap_offset(
        views.select("arrival_no", "user_id", "ts"), bits, multiplier
    )

    def with_set_bits(df: DataFrame) -> DataFrame:
        aggregations = {"arrival_no": F.min("arrival_no"), "is_new": is_new()}
        return beside_totals(
            with_batch_timestamp(df), ["bit"], size, one_pass=True, **aggregations
        )

    def process_batch(step: StepContext) -> None:
        rows = step.rows.withColumn("window_end", bucket_end("ts", size))
        new_bits = rows.filter("is_total AND is_new")
        previous_counts = step.carried("counts")
        arrivals = rows.withColumn("is_view", ~F.col("is_total")).filter(
            "is_view OR is_new"
        )
        step.append(
            "views", traffic.count_visitors_by_arrival(arrivals, previous_counts)
        )
        counts = traffic.bitmap_visitors(new_bits, previous_counts)
        step.carry(
            "counts", counts.filter(step.period.reaches_back_to("window_end", size))
        )

    run.each_change(hashed_views, with_set_bits, wait, process_batch)


def user_sessions(
    run: JobRun,
    actions: str,
    *,
    gap: str = "30 minutes",
    wait: str = DEFAULT_WATERMARK_DELAY,
) -> None:
    """Write each user's sessions to the ``sessions`` table as they close."""
    events = run.read(USER_ACTIONS, actions, split_bytes=SESSION_SPLIT_BYTES)
    run.write("sessions", shoppers.user_sessions(run.watermarked(events, wait), gap))


def category_reach(
    run: JobRun, actions: str, *, precision: int = reach.SKETCH_PRECISION
) -> None:
    """Write hourly visitor sketches to ``summaries`` and compute ``reach`` from the sketches only."""
    run.require_batch()
    sketches = reach.build_category_sketches(run.read(USER_ACTIONS, actions), precision)
    run.write("summaries", sketches, ["event_date"])
    run.write("reach", reach.estimate_category_reach(run.table("summaries").read()))


def returning_visitors(run: JobRun, actions: str) -> None:
    """Classify each day's visitors as new or returning in the ``visitors`` table.

    Each day is classified using its own rows and the earlier days in ``record``, a Bloom filter of
    all visitors so far. A daily run therefore needs only that day's actions, and a multi-day run
    takes a single pass.
    """
    run.require_batch()
    bloom_table = run.table("record")
    date_cols = ["event_date"]
    visits = materialize(
        traffic.count_daily_user_views(run.read(USER_ACTIONS, actions)), "visits"
    )
    other_days_filter = BloomFilter()
    if bloom_table.exists():
        input_dates = visits.select(date_cols).distinct()
        other_days_filter = BloomFilter(
            bloom_table.read().join(input_dates, date_cols, "left_anti")
        )
    first_visits = visits.groupBy("user_id").agg(
        F.min("event_date").alias("event_date")
    )
    new_visitors = other_days_filter.with_membership(
        first_visits, "user_id", "known"
    ).filter("NOT known")
    bloom_table.upsert(
        other_days_filter.words_for(new_visitors, "user_id"), date_cols, date_cols
    )
    classified_visits = BloomFilter(bloom_table.read()).with_membership(
        visits, "user_id", "seen_before"
    )
    run.table("visitors").upsert(classified_visits, date_cols, date_cols)
