"""Long-lived counters and flags in Spark's state store, built on update-mode aggregations.

Each micro-batch reads and emits only the keys present in its input. Rows are partially aggregated
before the shuffle, so a hot key contributes one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwatch.functions.times import (
    Duration,
    bucket_end,
    format_interval,
    micros,
    shifted,
)

_BATCH_TS_COLUMN = "batch_ts"


def with_batch_timestamp(events: DataFrame) -> DataFrame:
    """Add the micro-batch timestamp to each row. The value is stable across batch replays."""
    return events.withColumn(_BATCH_TS_COLUMN, F.current_timestamp())


def is_new() -> Column:
    """Return an aggregate over `with_batch_timestamp` rows: true for groups new in this batch."""
    return F.min(_BATCH_TS_COLUMN) == F.max(_BATCH_TS_COLUMN)


def beside_totals(
    events: DataFrame,
    keys: Sequence[str],
    length: Duration,
    *,
    one_pass: bool = False,
    **measures: Column,
) -> DataFrame:
    """Aggregate `measures` per distinct event, and also per `keys` and tumbling window of `length`.

    Window totals have ``is_total`` set, the window start as ``ts``, and nulls in the detail columns.
    With a watermark, an event's state is evicted once the watermark passes it, and a total's state
    once its window closes.

    By default, the two aggregation levels scan `events` in separate tasks. With `one_pass`, the input
    is scanned once and each task handles both levels, which suits far fewer totals than events.
    """
    detail_cols = [
        name for name in events.columns if name not in ("ts", _BATCH_TS_COLUMN, *keys)
    ]
    is_total = F.isnull("details")

    def assign_windows(duration: Duration, for_totals: bool) -> DataFrame:
        details = F.when(F.lit(not for_totals), F.struct(*detail_cols)).alias("details")
        return events.select(
            "*", F.window("ts", format_interval(duration)), details
        ).drop("ts")

    if one_pass:
        # Identify each window by its end time. Copying the ``ts`` metadata propagates the watermark.
        window_end = F.when(is_total, bucket_end("ts", length)).otherwise(
            shifted("ts", 1)
        )
        combined_df = (
            events.filter(F.isnotnull("ts"))
            .withColumn(
                "details", F.explode(F.array(F.struct(*detail_cols), F.lit(None)))
            )
            .select(
                "*", window_end.alias("window", metadata=events.schema["ts"].metadata)
            )
            .drop("ts")
        )
        ts = F.when(is_total, shifted("window", -micros(length))).otherwise(
            shifted("window", -1)
        )
    else:
        combined_df = assign_windows(1, False).union(assign_windows(length, True))
        ts = F.col("window.start")
    grouped = combined_df.groupBy("window", *keys, "details")
    return grouped.agg(
        *(measure.alias(name) for name, measure in measures.items())
    ).select(
        *keys,
        *(f"details.{name}" for name in detail_cols if name not in measures),
        ts.alias("ts"),
        is_total.alias("is_total"),
        *measures,
    )
