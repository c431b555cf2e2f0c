"""Queries that train a model and return its scores."""

from pyspark.sql import DataFrame, SparkSession

from shopwatch.jobs import learning
from shopwatch.plans.shop import ShopDataset


def item_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top ten items per user, with the last day held out from training."""
    run = ShopDataset(spark, data_dir).batch(
        learning.item_recommendations, "user_actions"
    )
    return run.table("recommendations").read()


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each known user's purchase probability and actual outcome for the last day."""
    run = ShopDataset(spark, data_dir).batch(
        learning.purchase_propensity, "user_actions"
    )
    return run.table("scores").read()


def page_view_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual hourly views per category for the last day."""
    run = ShopDataset(spark, data_dir).batch(
        learning.page_view_forecast, "user_actions"
    )
    return run.table("forecast").read()


def abusive_account_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every account for abuse with a model trained on the older manual review labels."""
    tables = ["account_reviews", "ad_clicks", "login_events", "user_actions"]
    run = ShopDataset(spark, data_dir).batch(learning.abusive_account_scores, *tables)
    return run.table("scores").read()


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by view, add-to-cart, favorite and purchase activity."""
    run = ShopDataset(spark, data_dir).batch(learning.user_segments, "user_actions")
    return run.table("users").read()


def client_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each IP address per day for bot-like request timing and URL distribution."""
    run = ShopDataset(spark, data_dir).batch(
        learning.client_anomaly_scores, "access_log"
    )
    return run.table("scores").read()
