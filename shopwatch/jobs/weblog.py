"""Job that ranks URLs from the web server's access log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwatch.analytics import weblog
from shopwatch.functions.times import Period, micros
from shopwatch.operators.windows import SlidingWindows, window_counts
from shopwatch.sinks.reports import make_ranking_printer
from shopwatch.sources.feeds import AccessLog
from shopwatch.streaming.runs import JobRun
from shopwatch.streaming.steps import StepContext


def hot_urls(
    run: JobRun,
    log: str,
    *,
    n: int = 5,
    size: str = "10 minutes",
    slide: str = "5 seconds",
    disorder: str = "1 second",
    lateness: str = "60 seconds",
    time_zone: str = "UTC",
) -> None:
    """Write the most requested URLs in each sliding window to the ``rankings`` table.

    A window is published once event time is `disorder` past its end. For a further `lateness`, a
    late request causes the window's whole ranking to be replaced; after that it is dropped. Lateness
    is evaluated per line in arrival order, because Spark's watermark advances only between
    micro-batches and would make the result depend on batch boundaries. State holds per-URL counts
    rather than requests, so a high-traffic URL costs later steps no more than a low-traffic one.
    """
    publish_delay = micros(disorder)
    grace_period = micros(disorder) + micros(lateness)
    requests = run.read(AccessLog(time_zone), log, numbered=True).select(
        "arrival_no", "url", "ts"
    )

    def process_batch(step: StepContext) -> None:
        closing_period = step.period.shifted(-grace_period)
        publish_period = step.period.shifted(-publish_delay)
        events = weblog.with_max_event_time(step.rows, step.period.since)
        windows = SlidingWindows(
            size, slide, Period(closing_period.since, publish_period.until)
        )
        with step.shared(
            weblog.count_url_views_by_range(
                events, SlidingWindows(size, slide), grace_period
            )
        ) as counts:
            previous_counts = step.remember("requests", counts, windows.still_needed())
            recent_counts = (
                counts
                if previous_counts is None
                else counts.unionByName(previous_counts)
            )
            ranking = weblog.rank_urls(windows.clipped(recent_counts), windows, n)
            if publish_period.since is not None:
                revision_period = Period(closing_period.since, publish_period.since)
                revised_windows = window_counts(
                    step.rows, [], size, slide, period=revision_period
                )
                ranking = _filter_new_or_revised(
                    ranking, publish_period.since, revised_windows
                )
            step.upsert(
                "rankings",
                ranking,
                ["window_end"],
                printer=make_ranking_printer("url", "url"),
            )

    run.each_arrival(requests, process_batch)


def _filter_new_or_revised(
    ranking: DataFrame, published_until: int, revised_windows: DataFrame
) -> DataFrame:
    is_new = F.unix_micros("window_end") > published_until
    joined = ranking.join(revised_windows, "window_end", "left")
    return joined.filter(is_new | F.isnotnull("event_count")).select(ranking.columns)
