"""Generic jobs that work on any feed."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import functions as F

from shopwatch.functions.times import shifted
from shopwatch.operators import windows
from shopwatch.operators.patterns import match_followed_by, match_next
from shopwatch.sources.feeds import get_feed
from shopwatch.streaming.runs import DEFAULT_WATERMARK_DELAY, JobRun
from shopwatch.streaming.sliding import write_sliding_windows
from shopwatch.streaming.steps import StepContext


def window_counts(
    run: JobRun,
    events: str,
    *,
    feed: str = "user_actions",
    keys: Sequence[str] = ("category_id", "behavior"),
    size: str = "1 hour",
    slide: str | None = None,
    wait: str = DEFAULT_WATERMARK_DELAY,
) -> None:
    """Write event counts per key and tumbling or sliding window to the table ``counts``."""
    df = run.read(get_feed(feed), events).select(*keys, "ts")
    if slide is None:
        run.write(
            "counts", windows.window_counts(run.watermarked(df, wait), keys, size)
        )
    else:
        aggregate = partial(windows.window_counts, keys=keys)
        write_sliding_windows(run, "counts", df, aggregate, size, slide, wait)


def event_pattern(
    run: JobRun,
    events: str,
    *,
    feed: str = "user_actions",
    keys: Sequence[str] = ("user_id", "item_id"),
    first: str = "behavior = 'cart'",
    second: str = "behavior = 'buy'",
    within: str = "15 minutes",
    adjacent: bool = False,
    wait: str = DEFAULT_WATERMARK_DELAY,
) -> None:
    """Write event pairs that match two SQL conditions in order, within a timeout, to ``matches``.

    Both events are stored as structs. With `adjacent`, they must be consecutive events for the
    key. Otherwise, a first event that times out is also emitted, with a null ``second``.
    """
    match_pattern = match_next if adjacent else match_followed_by

    def process_batch(step: StepContext) -> None:
        recent_events = step.with_recent("events", step.rows.drop("weight"), within)
        matches = match_pattern(
            recent_events, keys, F.expr(first), F.expr(second), within
        )
        resolved_ts = F.coalesce("second.ts", shifted("first.ts", within))
        step.append("matches", matches.filter(step.period.holds(resolved_ts)))

    run.each_settled(
        run.read(get_feed(feed), events, numbered=True), wait, process_batch
    )
