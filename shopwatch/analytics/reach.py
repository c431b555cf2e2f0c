"""Approximate visitor counts from mergeable HyperLogLog sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwatch.analytics.traffic import filter_views
from shopwatch.functions.times import (
    HOUR,
    Duration,
    bucket_start,
    format_interval,
    utc_date,
)

SKETCH_PRECISION = 14
"""A sketch has 2**14 registers: at most 16 KiB, with a standard error of 0.8%."""


def approx_unique_visitors(
    actions: DataFrame, size: Duration = "1 hour", precision: int = SKETCH_PRECISION
) -> DataFrame:
    """Compute exact ``pv`` and approximate ``uv`` per tumbling window.

    Also supports a watermarked stream.
    """
    grouped_views = filter_views(actions).groupBy(F.window("ts", format_interval(size)))
    sketches = grouped_views.agg(*_build_sketch_aggregates(precision))
    return sketches.select(
        F.col("window.end").alias("window_end"), "pv", _estimate_visitors()
    )


def build_category_sketches(
    actions: DataFrame, precision: int = SKETCH_PRECISION
) -> DataFrame:
    """Aggregate a view count and a ``visitors`` HLL sketch per category and hour."""
    window_start = bucket_start("ts", HOUR).alias("window_start")
    sketches = (
        filter_views(actions)
        .groupBy("category_id", window_start)
        .agg(*_build_sketch_aggregates(precision))
    )
    return sketches.withColumn("event_date", utc_date("window_start"))


def estimate_category_reach(sketches: DataFrame) -> DataFrame:
    """Cube ``pv`` and approximate ``uv`` by category and day. A null key marks a total."""
    merged = sketches.cube("category_id", "event_date").agg(
        F.sum("pv").alias("pv"), F.hll_union_agg("visitors").alias("visitors")
    )
    return merged.filter(F.col("pv") > 0).select(
        "category_id", "event_date", "pv", _estimate_visitors()
    )


def _build_sketch_aggregates(precision: int) -> list[Column]:
    return [
        F.count("*").alias("pv"),
        F.hll_sketch_agg("user_id", precision).alias("visitors"),
    ]


def _estimate_visitors() -> Column:
    # Union the sketch with itself: a merged sketch is estimated from its registers only, which
    # makes the result independent of input order.
    return F.hll_sketch_estimate(F.hll_union("visitors", "visitors")).alias("uv")
