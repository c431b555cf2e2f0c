"""Web server log analytics: URL popularity, late-arriving requests and client activity."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwatch.functions.times import (
    ALL_TIME,
    Duration,
    Period,
    elapsed_seconds,
    micros,
    shifted,
    utc_date,
)
from shopwatch.operators.ordered import with_max_prior_ts
from shopwatch.operators.windows import (
    SlidingWindows,
    to_disjoint_ranges,
    top_n_by_window_total,
    window_counts,
)

# Extensions of static files, which do not count as pages.
STATIC_FILE_PATTERN = r"(?i)\.(css|js|ico|png|jpg|gif)\z"


def url_view_counts(
    requests: DataFrame, size: Duration = "10 minutes", slide: Duration = "5 seconds"
) -> DataFrame:
    """Count requests per raw URL and sliding window: ``url``, ``window_end``, ``view_count``."""
    counts = window_counts(requests, ["url"], size, slide, count="view_count")
    return counts.select("url", "window_end", "view_count")


def with_max_event_time(
    requests: DataFrame, prior_max_micros: int | None = None
) -> DataFrame:
    """Add ``clock_ts``, the maximum event time seen before each request arrived.

    `prior_max_micros` is the maximum event time before this batch, in epoch microseconds.
    """
    enriched = with_max_prior_ts(requests, "clock_ts")
    if prior_max_micros is None:
        return enriched
    prior_max_ts = F.timestamp_micros(F.lit(prior_max_micros))
    return enriched.withColumn("clock_ts", F.greatest("clock_ts", prior_max_ts))


def hot_urls(
    requests: DataFrame,
    n: int = 5,
    size: Duration = "10 minutes",
    slide: Duration = "5 seconds",
    *,
    grace: Duration | None = None,
    period: Period = ALL_TIME,
) -> DataFrame:
    """Return the `n` most requested URLs for each sliding window that ends in `period`.

    Columns: ``window_end``, ``rank``, ``url``, ``view_count``. If `grace` is set, `requests` must
    come from `with_max_event_time`, and each request is excluded from windows that ended at least
    `grace` before it arrived.
    """
    windows = SlidingWindows(size, slide, period)
    return rank_urls(count_url_views_by_range(requests, windows, grace), windows, n)


def count_url_views_by_range(
    requests: DataFrame, windows: SlidingWindows, grace: Duration | None = None
) -> DataFrame:
    """Pre-aggregate ``view_count`` per URL and range of `windows` as input for `rank_urls`."""
    first_open_window = None if grace is None else _first_open_window(windows, grace)
    return windows.ranges(
        requests, ["url"], {"view_count": F.lit(1)}, not_before=first_open_window
    )


def rank_urls(ranges: DataFrame, windows: SlidingWindows, n: int) -> DataFrame:
    """Compute `hot_urls` from `count_url_views_by_range` output, merging any partial counts."""
    ranking = top_n_by_window_total(ranges, "url", "view_count", n)
    return ranking.select(windows.end(), "rank", "url", "view_count")


def strip_query_and_fragment(url: Column | str) -> Column:
    """Remove the query string and fragment from `url`."""
    return F.substring_index(F.substring_index(url, "?", 1), "#", 1)


def hot_pages(
    requests: DataFrame,
    n: int = 5,
    size: Duration = "10 minutes",
    slide: Duration = "5 seconds",
) -> DataFrame:
    """Compute `hot_urls` by ``page`` (URL without query or fragment), excluding static files."""
    is_page = (F.col("url") != "") & ~F.col("url").rlike(STATIC_FILE_PATTERN)
    pages = requests.withColumn("url", strip_query_and_fragment("url")).filter(is_page)
    return hot_urls(pages, n, size, slide).withColumnRenamed("url", "page")


def find_late_requests(
    requests: DataFrame,
    size: Duration = "10 minutes",
    slide: Duration = "5 seconds",
    watermark_delay: Duration = "1 second",
    allowed_lateness: Duration = "60 seconds",
) -> DataFrame:
    """Find requests that arrived after one of their windows was emitted.

    A window is emitted `watermark_delay` after its end and can be updated for a further
    `allowed_lateness`. Each row includes ``lag_s`` and the number of windows revised and missed.
    """
    windows = SlidingWindows(size, slide)

    def count_ended_windows(delay_micros: int) -> Column:
        end_exclusive = F.least(
            _first_open_window(windows, delay_micros),
            windows.last_starting_by("ts") + 1,
        )
        return F.greatest(
            end_exclusive - windows.first_ending_after("ts"), F.lit(0)
        ).cast("int")

    emitted_count = count_ended_windows(micros(watermark_delay))
    missed_count = count_ended_windows(
        micros(watermark_delay) + micros(allowed_lateness)
    )
    enriched = with_max_event_time(requests.select("arrival_no", "url", "ts"))
    return enriched.filter(F.isnotnull("clock_ts") & (emitted_count > 0)).select(
        "arrival_no",
        "url",
        "ts",
        elapsed_seconds("ts", "clock_ts").alias("lag_s"),
        (emitted_count - missed_count).alias("windows_revised"),
        missed_count.alias("windows_missed"),
    )


def client_peak_rates(
    requests: DataFrame, size: Duration = "10 minutes", slide: Duration = "5 seconds"
) -> DataFrame:
    """Compute each IP's request count, distinct URL count and earliest peak sliding window."""
    requests = requests.filter(F.isnotnull("ip"))
    windows = SlidingWindows(size, slide)
    rate_ranges = to_disjoint_ranges(
        windows.ranges(requests, ["ip"], {"rate": F.lit(1)}), ["ip"], ["rate"]
    )
    peaks = rate_ranges.groupBy("ip").agg(
        F.max("rate").alias("peak_count"),
        F.min_by("first", F.struct(-F.col("rate"), "first")).alias("window"),
    )
    totals = requests.groupBy("ip").agg(
        F.count("*").alias("request_count"), F.count_distinct("url").alias("url_count")
    )
    return (
        totals.join(peaks, "ip")
        .withColumn("peak_window_end", windows.end())
        .drop("window")
    )


def approx_hot_urls(
    requests: DataFrame, share: float = 0.01, error: float = 0.001
) -> DataFrame:
    """Find URLs with at least `share` of their day's requests, using bounded memory.

    ``view_count`` is within `error` times ``day_requests`` of the exact count, so a URL up to twice
    `error` below `share` may also be returned. Only frequent-item sketches are shuffled, not URLs.
    """
    if not 0 < 2 * error < share:
        raise ValueError(
            f"Need 0 < 2 * error < share, got error {error} and share {share}."
        )
    # A sketch that tracks m items has a maximum error of 3.5 / m times the total count.
    max_items_tracked = math.ceil(4 / error)
    k = math.ceil(1 / (share - 2 * error))
    top_k = F.expr(f"approx_top_k(url, {k}, {max(max_items_tracked, k)})")
    daily_top_k = requests.groupBy(utc_date("ts").alias("event_date")).agg(
        F.count("*").alias("day_requests"), top_k.alias("frequent")
    )
    estimates = F.inline("frequent").alias("url", "view_count")
    url_counts = daily_top_k.select("event_date", estimates, "day_requests")
    return url_counts.filter(
        F.col("view_count") >= (share - error) * F.col("day_requests")
    )


def _first_open_window(windows: SlidingWindows, grace: Duration) -> Column:
    """Return the first window that ends after ``clock_ts`` minus `grace`."""
    return windows.first_ending_after(shifted("clock_ts", -micros(grace)))
