"""Unsupervised detection of bot-like web clients.

Normal behaviour depends on request volume: an office gateway is active all day and repeats many
URLs, while the ratios of a client with five requests are mostly noise. Each feature's mean and
variance are therefore modelled as functions of the request count, and only deviations in the
bot-like direction are scored.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopwatch.analytics.weblog import STATIC_FILE_PATTERN, strip_query_and_fragment
from shopwatch.functions.times import utc_date

# Maps each feature to 1 if bots have higher values and -1 if they have lower values.
BOT_DIRECTIONS = {
    "active_hours": 1,
    "night_share": 1,
    "pause_length": -1,
    "pause_spread": -1,
    "url_variety": 1,
    "top_url_share": 1,
    "static_share": -1,
    "non_get_share": 1,
}

MAX_PAUSE_S = 1800
INLIER_SHARE = 0.98

_CLIENT_DAY_KEYS = ["ip", "event_date"]
_NIGHT_END_S = 6 * 3600
_MIN_VARIANCE = 0.05**2


class FeatureBaseline(NamedTuple):
    """Linear fits of a feature's mean on ln(requests) and of its variance on 1 / requests."""

    mean: tuple[float, float]
    variance: tuple[float, float]


def build_client_features(
    requests: DataFrame, max_pause_s: int = MAX_PAUSE_S
) -> DataFrame:
    """Build timing and URL features per IP address and day.

    Timing uses the distinct seconds with a request, which bounds each group at 86,400 rows.
    A pause longer than `max_pause_s` is a session gap and is excluded from the pause statistics.
    """
    requests = requests.filter(F.isnotnull("ip")).withColumn(
        "event_date", utc_date("ts")
    )
    count, total = F.col("count"), F.sum("count")

    def request_share(condition: Column) -> Column:
        return F.sum(F.when(condition, count).otherwise(0)) / total

    second = F.col("second")
    hour_bit = F.expr("shiftleft(1, INT(second DIV 3600))")
    by_second = requests.groupBy(
        *_CLIENT_DAY_KEYS, F.pmod(F.unix_seconds("ts"), 86_400).alias("second")
    )
    pause = second - F.lag(second).over(
        Window.partitionBy(_CLIENT_DAY_KEYS).orderBy(second)
    )
    timing_features = (
        by_second.count()
        .withColumn("log_pause", F.when(pause <= max_pause_s, F.log(pause)))
        .groupBy(_CLIENT_DAY_KEYS)
        .agg(
            total.alias("request_count"),
            F.log(F.bit_count(F.bit_or(hour_bit))).alias("active_hours"),
            request_share(second < _NIGHT_END_S).alias("night_share"),
            F.avg("log_pause").alias("pause_length"),
            F.stddev("log_pause").alias("pause_spread"),
        )
    )
    url_features = (
        requests.groupBy(*_CLIENT_DAY_KEYS, "method", "url")
        .count()
        .groupBy(_CLIENT_DAY_KEYS)
        .agg(
            (F.count("*") / total).alias("url_variety"),
            (F.max(count) / total).alias("top_url_share"),
            request_share(
                strip_query_and_fragment("url").rlike(STATIC_FILE_PATTERN)
            ).alias("static_share"),
            request_share(F.col("method") != "GET").alias("non_get_share"),
        )
    )
    return timing_features.join(url_features, _CLIENT_DAY_KEYS)


def fit_baselines(
    clients: DataFrame, inlier_share: float = INLIER_SHARE
) -> dict[str, FeatureBaseline]:
    """Fit on all clients, then refit on the lowest-scoring `inlier_share` to exclude bots."""
    scored = clients.withColumn(
        "score", reduce(F.hypot, _z_scores(_fit_baselines_once(clients)).values())
    )
    cutoff = scored.agg(F.percentile_approx("score", inlier_share)).first()[0]
    return _fit_baselines_once(scored.filter(F.col("score") <= F.lit(cutoff)))


def score_anomalies(
    clients: DataFrame, baselines: dict[str, FeatureBaseline]
) -> DataFrame:
    """Return each client's ``score``, in standard deviations, and ``strongest_signal``, if any."""
    z_scores = clients.withColumns(_z_scores(baselines))
    score = reduce(F.hypot, map(F.col, baselines))
    signals = (
        F.struct(F.col(name).alias("size"), F.lit(name).alias("feature"))
        for name in baselines
    )
    strongest_signal = F.when(score > 0, F.greatest(*signals)["feature"]).alias(
        "strongest_signal"
    )
    return z_scores.select(
        *_CLIENT_DAY_KEYS, "request_count", score.alias("score"), strongest_signal
    )


def _fit_baselines_once(clients: DataFrame) -> dict[str, FeatureBaseline]:
    def fit_linear(targets: list[Column], x: Column) -> list[tuple[float, float]]:
        fits = (
            F.struct(F.coalesce(F.regr_intercept(y, x), F.avg(y)), F.regr_slope(y, x))
            for y in targets
        )
        return [
            (intercept or 0.0, slope or 0.0)
            for intercept, slope in clients.agg(*fits).first()
        ]

    means = fit_linear([F.col(name) for name in BOT_DIRECTIONS], F.log("request_count"))
    squared_residuals = [
        _residual(name, mean) ** 2
        for name, mean in zip(BOT_DIRECTIONS, means, strict=True)
    ]
    variances = fit_linear(squared_residuals, 1 / F.col("request_count"))
    return dict(
        zip(BOT_DIRECTIONS, map(FeatureBaseline, means, variances), strict=True)
    )


def _residual(name: str, mean: tuple[float, float]) -> Column:
    return F.col(name) - (mean[0] + mean[1] * F.log("request_count"))


def _z_scores(baselines: dict[str, FeatureBaseline]) -> dict[str, Column]:
    def one_sided_z_score(name: str, baseline: FeatureBaseline) -> Column:
        base_variance = max(baseline.variance[0], _MIN_VARIANCE)
        sampling_variance = max(baseline.variance[1], 0.0)
        stddev = F.sqrt(base_variance + sampling_variance / F.col("request_count"))
        return F.greatest(
            BOT_DIRECTIONS[name] * _residual(name, baseline.mean) / stddev, F.lit(0.0)
        )

    return {
        name: one_sided_z_score(name, baseline) for name, baseline in baselines.items()
    }
