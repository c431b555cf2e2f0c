"""Item popularity queries."""

from pyspark.sql import DataFrame, SparkSession

from shopwatch.analytics import ads, baskets, items
from shopwatch.jobs import traffic as jobs
from shopwatch.plans.shop import ShopDataset


def hot_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top three items by views per one-hour window with a 5-second slide (streaming)."""
    run = ShopDataset(spark, data_dir).stream(jobs.hot_items, "user_actions")
    return run.table("rankings").read()


def hot_items_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the hot item rankings as a text report at five-minute intervals."""
    run = ShopDataset(spark, data_dir).batch(jobs.hot_items_report, "user_actions")
    return run.table("reports").read()


def item_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per item in one-hour windows with a 5-minute slide."""
    return items.count_item_views(
        ShopDataset(spark, data_dir).read("user_actions"), slide="5 minutes"
    )


def hot_items_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top three items by views per category and hour."""
    return items.hot_items_per_category(
        ShopDataset(spark, data_dir).read("user_actions")
    )


def hot_items_by_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank items by unique visitors, excluding users on days when they exceed the click cap."""
    shop = ShopDataset(spark, data_dir)
    blacklisted = ads.find_daily_clicks_over_cap(shop.read("ad_clicks"))
    return items.hot_items_by_visitors(shop.read("user_actions"), blacklisted)


def hot_item_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start and duration of each item's streaks in the top three."""
    return items.hot_item_spells(
        items.hot_items(ShopDataset(spark, data_dir).read("user_actions"))
    )


def rising_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each hour's top three items by hour-over-hour growth in views."""
    return items.rising_items(ShopDataset(spark, data_dir).read("user_actions"))


def item_navigation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score items by PageRank over the navigation graph."""
    return items.item_navigation_rank(ShopDataset(spark, data_dir).read("user_actions"))


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item pairs bought by the same users, with confidence and lift."""
    return baskets.items_bought_together(
        ShopDataset(spark, data_dir).read("user_actions")
    )
