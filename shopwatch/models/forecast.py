"""Forecast a day's hourly page views per category from the preceding days."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwatch.analytics.traffic import VIEW
from shopwatch.functions.times import DAY, HOUR, time_bucket, utc_date
from shopwatch.models.common import day_literal
from shopwatch.operators.days import with_regular_day_flag

COLUMNS = ["category_id", "window_end", "forecast_pv", "actual_pv"]

RECENT_DAYS = 28
"""Number of most recent regular days used to fit the daily profile."""

_SMOOTHING_WEIGHTS = {-1: 0.2, 0: 0.6, 1: 0.2}


def count_hourly_views(actions: DataFrame) -> DataFrame:
    """Count page views (``pv``) per category, ``event_date`` and ``hour`` with any activity."""
    hour = F.pmod(time_bucket("ts", HOUR), 24).cast("int").alias("hour")
    by_hour = actions.groupBy("category_id", utc_date("ts").alias("event_date"), hour)
    return by_hour.agg(F.count_if(F.col("behavior") == VIEW).alias("pv"))


def forecast(hourly_views: DataFrame, day: date | None) -> DataFrame:
    """Return each known category's ``forecast_pv`` and ``actual_pv`` for the 24 hours of `day`.

    The forecast is the category's share of all views times the site-wide daily profile. Pooling the
    categories removes most of their noise. Two baselines are included: ``day_before_pv`` and
    ``mean_pv``.
    """
    days_ago = F.datediff(day_literal(day), "event_date")
    pv = F.col("pv")
    history = hourly_views.filter(days_ago > 0)
    n_days, total_views = history.agg(F.count_distinct("event_date"), F.sum(pv)).first()
    daily_profile = F.lit(_fit_daily_profile(history))
    categories = (
        history.groupBy("category_id").agg(F.sum(pv).alias("views")).filter("views > 0")
    )
    observed = hourly_views.groupBy("category_id", "hour").agg(
        F.sum(F.when(days_ago == 0, pv)).alias("actual_pv"),
        F.sum(F.when(days_ago == 1, pv)).alias("day_before_pv"),
    )
    hour = F.col("hour")
    window_end = F.timestamp_micros(
        F.unix_date(day_literal(day)) * DAY + (hour + 1) * HOUR
    )
    return (
        categories.withColumn("hour", F.explode(F.lit(list(range(24)))))
        .join(observed, ["category_id", "hour"], "left")
        .select(
            "category_id",
            window_end.alias("window_end"),
            (F.col("views") / F.lit(total_views) * daily_profile[hour]).alias(
                "forecast_pv"
            ),
            F.zeroifnull("actual_pv").alias("actual_pv"),
            F.zeroifnull("day_before_pv").alias("day_before_pv"),
            (F.col("views") / (24 * n_days)).alias("mean_pv"),
        )
    )


def evaluate_forecast(forecasts: DataFrame) -> DataFrame:
    """Return one row with the sum of squared errors of the `forecast` and of both baselines."""

    def sum_squared_errors(name: str) -> Column:
        return F.sum((F.col(f"{name}_pv") - F.col("actual_pv")) ** 2).alias(
            f"{name}_error"
        )

    return forecasts.agg(*map(sum_squared_errors, ("forecast", "day_before", "mean")))


def _fit_daily_profile(history: DataFrame) -> list[float]:
    """Estimate the typical site-wide views for each hour of the day.

    Days with negligible traffic are excluded. With three or more days, each hour's maximum and
    minimum are trimmed, so that one flash sale or outage does not skew the profile. The result is
    smoothed with a weighted moving average over adjacent hours.
    """
    daily_totals = with_regular_day_flag(
        history.groupBy("event_date").agg(F.sum("pv").alias("pv")), "pv"
    )
    recent_days = (
        daily_totals.filter("regular").orderBy(F.desc("event_date")).take(RECENT_DAYS)
    )
    n_days = len(recent_days)
    is_recent = F.col("event_date").isin([row.event_date for row in recent_days])
    site_views = (
        history.filter(is_recent)
        .groupBy("event_date", "hour")
        .agg(F.sum("pv").alias("pv"))
    )
    min_pv = F.when(F.count("*") == n_days, F.min("pv")).otherwise(0)
    trimmed_mean = (
        (F.sum("pv") - F.max("pv") - min_pv) / (n_days - 2)
        if n_days > 2
        else F.sum("pv") / n_days
    )
    by_hour = dict(site_views.groupBy("hour").agg(trimmed_mean).collect())
    return [
        sum(
            weight * by_hour.get((hour + offset) % 24, 0.0)
            for offset, weight in _SMOOTHING_WEIGHTS.items()
        )
        for hour in range(24)
    ]
