"""Watermarking, event-time buffering and end-of-input signalling for bounded streams."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwatch.files import Location
from shopwatch.functions.times import (
    LAST_EPOCH_SECOND,
    MILLISECOND,
    SECOND,
    Duration,
    format_interval,
    micros,
)

END_OF_TIME = 2 * (LAST_EPOCH_SECOND + 1) * SECOND
"""A timestamp, in epoch microseconds, later than any event, window end or timeout."""


def watermarked(events: DataFrame, watermark_delay: Duration = 0) -> DataFrame:
    """Add a watermark on ``ts`` with the given delay. No-op for batch DataFrames.

    Spark treats a row exactly *at* the watermark as late, hence the extra millisecond.
    """
    if not events.isStreaming:
        return events
    return events.withWatermark(
        "ts", format_interval(micros(watermark_delay) + MILLISECOND)
    )


def buffer_until_watermark(events: DataFrame, pane_size: Duration) -> DataFrame:
    """Buffer the rows of a watermarked stream until the watermark passes them.

    In append mode, micro-batches then contain complete, consecutive event-time ranges. ``ts`` is
    truncated to the start of its pane, and identical rows are aggregated before the shuffle, with
    their count in ``weight``.
    """
    group_cols = [name for name in events.columns if name != "ts"]
    counts = events.groupBy(
        F.window("ts", format_interval(pane_size)), *group_cols
    ).count()
    return counts.select(
        *group_cols, F.col("window.start").alias("ts"), F.col("count").alias("weight")
    )


class EndOfInput:
    """A file-based control stream that advances the watermark past all events when signalled.

    Without it, Spark leaves the last windows and timeouts pending when the input is exhausted,
    because more data may arrive.
    """

    _SIGNAL = "end.json"

    def __init__(self, spark: SparkSession, directory: Location) -> None:
        self._spark = spark
        self._folder = directory

    @property
    def signalled(self) -> bool:
        return (self._folder / self._SIGNAL).exists()

    def attach(self, events: DataFrame) -> DataFrame:
        """Union `events` with the control stream.

        The sentinel row has a ``ts`` after `END_OF_TIME` and nulls in all other columns.
        """
        self._folder.make_folder()
        control_df = self._spark.readStream.schema("at long").json(str(self._folder))
        sentinel_df = control_df.select(F.timestamp_micros("at").alias("ts"))
        return events.unionByName(sentinel_df, allowMissingColumns=True)

    def signal(self) -> None:
        """Emit the sentinel row, with a timestamp far enough ahead to cover any watermark delay."""
        self._folder.publish_text(self._SIGNAL, json.dumps({"at": 2 * END_OF_TIME}))
