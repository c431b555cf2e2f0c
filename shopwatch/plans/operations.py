"""Cross-feed queries for alerts, risk and operational health."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shopwatch.analytics import operations, risk
from shopwatch.jobs import operations as jobs
from shopwatch.plans.shop import ShopDataset, union_tables
from shopwatch.sources.feeds import ACCESS_LOG, APP_MARKETING, DELIVERED_FEEDS, Feed

_ALL_FEEDS = (*DELIVERED_FEEDS, ACCESS_LOG, APP_MARKETING)


def route_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts from all detectors in a common schema."""
    shop = ShopDataset(spark, data_dir)
    run = shop.batch(
        jobs.route_alerts,
        clicks=shop.path("ad_clicks"),
        logins=shop.path("login_events"),
        orders=shop.path("order_events"),
        receipts=shop.path("pay_receipts"),
    )
    return union_tables(run, jobs.DETECTORS)


def hourly_operations_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly dashboard metrics for traffic, marketing, ads, logins and orders."""
    feeds = [
        "user_actions",
        "app_marketing",
        "ad_clicks",
        "login_events",
        "order_events",
    ]
    run = ShopDataset(spark, data_dir).batch(jobs.hourly_operations_summary, *feeds)
    return run.table("summary").read().drop("event_date")


def feed_disorder_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each of the five CSV feeds is out of its declared time order, per hour."""
    return operations.audit_out_of_order_events(
        _read_feeds(spark, data_dir, DELIVERED_FEEDS)
    )


def late_rows_by_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late rows a stream would drop from each feed at several watermark delays."""
    return operations.late_rows_by_wait(_read_feeds(spark, data_dir, _ALL_FEEDS))


def feed_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps longer than 30 minutes in each feed."""
    return operations.feed_silences(_read_feeds(spark, data_dir, _ALL_FEEDS))


def repeated_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per feed and day that duplicate an earlier row under a new arrival number."""
    feeds = _read_feeds(spark, data_dir, _ALL_FEEDS)
    # Redelivered messages keep their arrival number, so they should not count as duplicates.
    messages = feeds[APP_MARKETING.name].distinct()
    return operations.count_duplicate_rows(feeds | {APP_MARKETING.name: messages})


def user_risk_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize warnings and shopping activity per flagged user and day."""
    shop = ShopDataset(spark, data_dir)
    return risk.user_risk_daily(
        *map(shop.read, ["ad_clicks", "login_events", "user_actions"])
    )


def account_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into rings by shared login IP addresses."""
    return risk.find_account_rings(ShopDataset(spark, data_dir).read("login_events"))


def blacklist_link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts linked by login IP to users on the click blacklist, with the graph distance."""
    shop = ShopDataset(spark, data_dir)
    return risk.compute_blacklist_distance(
        shop.read("ad_clicks"), shop.read("login_events")
    )


def _read_feeds(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed]
) -> dict[str, DataFrame]:
    return {feed.name: ShopDataset(spark, data_dir).read(feed.name) for feed in feeds}
