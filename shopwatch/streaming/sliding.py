"""Pane-based streaming aggregation for long sliding windows."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from shopwatch.functions.times import Duration
from shopwatch.operators.windows import SlidingWindows
from shopwatch.sinks.console import print_rows
from shopwatch.streaming.runs import JobRun
from shopwatch.streaming.steps import Printer, StepContext


def write_sliding_windows(
    run: JobRun,
    table_name: str,
    events: DataFrame,
    aggregate: Callable[..., DataFrame],
    size: Duration,
    slide: Duration,
    watermark_delay: Duration,
    printer: Printer = print_rows,
) -> None:
    """Aggregate each sliding window once it closes and append the result to `table_name`.

    The state store holds one count per pane rather than one per overlapping window. Closed panes
    are retained for one window length and passed to `aggregate` with the keyword arguments
    ``size``, ``slide``, ``weight`` and ``period``. `events` should contain only the columns that
    `aggregate` needs.
    """

    def publish(step: StepContext) -> None:
        panes = step.with_recent("panes", step.rows, size)
        result_df = aggregate(
            panes, size=size, slide=slide, weight="weight", period=step.period
        )
        step.append(table_name, result_df, printer=printer)

    run.each_settled(events, watermark_delay, publish, SlidingWindows(size, slide).pane)
