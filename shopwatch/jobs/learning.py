"""Model training and scoring jobs.

A model that predicts a `day` is trained only on earlier days. `day` defaults to the last day of the
input, so the table ``quality`` contains holdout metrics; pass the following day to predict ahead.
Later runs can set `train` to False to score with the saved ``model``.
"""

from collections.abc import Callable
from datetime import date

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwatch.files import Location, publish_version, get_latest_version
from shopwatch.functions.times import utc_date
from shopwatch.models import (
    abuse,
    anomalies,
    forecast,
    propensity,
    recommendations,
    segments,
)
from shopwatch.models.common import evaluate_classifier, day_literal, get_latest_date
from shopwatch.models.recommendations import Recommender
from shopwatch.session import materialize
from shopwatch.sources.feeds import AD_CLICKS, LOGIN_EVENTS, USER_ACTIONS, AccessLog
from shopwatch.sources.readers import read_reviews
from shopwatch.streaming.runs import JobRun


def item_recommendations(
    run: JobRun,
    actions: str,
    *,
    n: int = 10,
    day: str | None = None,
    train: bool = True,
) -> None:
    """Write each user's top `n` new items to the table ``recommendations``."""
    run.require_batch()
    events = run.read(USER_ACTIONS, actions).withColumn("event_date", utc_date("ts"))
    target_day = day_literal(_resolve_target_day(day, events))
    train_events = events.filter(F.col("event_date") < target_day)
    test_events = events.filter(F.col("event_date") == target_day)
    if train:
        publish_version(_get_model_dir(run), recommendations.train(train_events).save)
    model = Recommender.load(run.spark, str(_get_saved_model_path(run)))
    run.write("recommendations", recommendations.recommend(model, n))
    user_recs = run.table("recommendations").read()
    run.write("quality", recommendations.count_hits(model, user_recs, test_events, n))


def purchase_propensity(
    run: JobRun, actions: str, *, day: str | None = None, train: bool = True
) -> None:
    """Write each known user's purchase probability for `day` to the table ``scores``."""
    run.require_batch()
    activity = materialize(
        propensity.aggregate_daily_activity(run.read(USER_ACTIONS, actions)), "activity"
    )
    target_day = _resolve_target_day(day, activity)
    model = _get_classifier(
        run, train, lambda: propensity.train(activity, before=target_day)
    )
    run.write("scores", propensity.predict(model, activity, target_day))
    scores = run.table("scores").read()
    run.write("quality", evaluate_classifier(scores, "probability", F.col("bought")))


def abusive_account_scores(
    run: JobRun,
    reviews: str,
    clicks: str,
    logins: str,
    actions: str,
    *,
    train: bool = True,
) -> None:
    """Write each account's abuse probability to the table ``scores``."""
    run.require_batch()
    features = abuse.build_account_features(
        read_reviews(run.spark, reviews),
        run.read(AD_CLICKS, clicks),
        run.read(LOGIN_EVENTS, logins),
        run.read(USER_ACTIONS, actions),
    )
    accounts = materialize(features, "accounts")
    model = _get_classifier(run, train, lambda: abuse.train(accounts))
    run.write("scores", abuse.score(model, accounts))
    test_scores = run.table("scores").read().filter(F.col("split") == abuse.TEST)
    run.write("quality", evaluate_classifier(test_scores, "score", F.col("label") == 1))


def page_view_forecast(run: JobRun, actions: str, *, day: str | None = None) -> None:
    """Write each category's predicted hourly page views for `day` to the table ``forecast``."""
    run.require_batch()
    hourly_views = materialize(
        forecast.count_hourly_views(run.read(USER_ACTIONS, actions)), "hourly"
    )
    forecasts = forecast.forecast(hourly_views, _resolve_target_day(day, hourly_views))
    run.write("forecast", forecasts.select(forecast.COLUMNS))
    run.write("quality", forecast.evaluate_forecast(forecasts))


def user_segments(
    run: JobRun, actions: str, *, count: int = 5, seed: int = 1, iterations: int = 100
) -> None:
    """Write each user's segment to the table ``users``, and segment centroids to ``centres``."""
    run.require_batch()
    profiles = materialize(
        segments.build_user_profiles(run.read(USER_ACTIONS, actions)), "profiles"
    )
    run.write("users", segments.with_segment(profiles, count, seed, iterations))
    run.write("centres", segments.compute_segment_centroids(run.table("users").read()))


def client_anomaly_scores(
    run: JobRun,
    log: str,
    *,
    time_zone: str = "UTC",
    longest_pause_s: int = anomalies.MAX_PAUSE_S,
    typical_share: float = anomalies.INLIER_SHARE,
) -> None:
    """Write a request anomaly score per IP address and day to the table ``scores``.

    Timing features ignore gaps over `longest_pause_s`. Baselines are fitted on the least anomalous
    fraction of the data, set by `typical_share`.
    """
    run.require_batch()
    features = anomalies.build_client_features(
        run.read(AccessLog(time_zone), log), longest_pause_s
    )
    clients = materialize(features, "clients")
    baselines = anomalies.fit_baselines(clients, typical_share)
    run.write("scores", anomalies.score_anomalies(clients, baselines))


def _resolve_target_day(day: str | None, df: DataFrame) -> date | None:
    return get_latest_date(df) if day is None else date.fromisoformat(day)


def _get_classifier(
    run: JobRun, train: bool, fit: Callable[[], LogisticRegressionModel]
) -> LogisticRegressionModel:
    if not train:
        return LogisticRegressionModel.load(str(_get_saved_model_path(run)))
    model = fit()
    publish_version(_get_model_dir(run), model.save)
    return model


def _get_model_dir(run: JobRun) -> Location:
    return Location(run.spark, f"{run.output}/model")


def _get_saved_model_path(run: JobRun) -> Location:
    model_path = get_latest_version(_get_model_dir(run))
    if model_path is None:
        raise FileNotFoundError(
            f"No model has been trained into {_get_model_dir(run)} yet."
        )
    return model_path
