"""Queries that ingest, validate and merge raw data."""

from pyspark.sql import DataFrame, SparkSession

from shopwatch.jobs import corrections, loading
from shopwatch.plans.shop import ShopDataset


def load_user_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw user action lines into a typed table (streaming)."""
    return _load_feed(ShopDataset(spark, data_dir), "user_actions")


def load_ad_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw ad click lines into a typed table (streaming)."""
    return _load_feed(ShopDataset(spark, data_dir), "ad_clicks")


def load_login_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw login attempt lines into a typed table (streaming)."""
    return _load_feed(ShopDataset(spark, data_dir), "login_events")


def load_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw order event lines into a typed table (streaming)."""
    return _load_feed(ShopDataset(spark, data_dir), "order_events")


def load_pay_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw payment receipt lines into a typed table (streaming)."""
    return _load_feed(ShopDataset(spark, data_dir), "pay_receipts")


def load_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse web server access log lines into a typed table of requests (streaming)."""
    run = ShopDataset(spark, data_dir).stream(loading.load_access_log, "access_log")
    return run.table("events").read()


def load_marketing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each marketing message exactly once by deduplicating redeliveries (streaming)."""
    run = ShopDataset(spark, data_dir).stream(
        loading.load_marketing_events, "app_marketing"
    )
    return run.table("events").read()


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every malformed input line with its rejection reason."""
    run = ShopDataset(spark, data_dir).batch(loading.quarantine_bad_lines, "feed_lines")
    return run.table("quarantine").read().drop("feed_folder")


def strict_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each input file on an all-or-nothing basis and return the manifest."""
    run = ShopDataset(spark, data_dir).batch(loading.strict_file_load, "feed_lines")
    return run.table("manifest").read()


def order_status_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order status table after merging late-arriving order files."""
    shop = ShopDataset(spark, data_dir)
    run = shop.batch(corrections.build_order_statuses, "order_events")
    corrections.merge_order_statuses(run, shop.path("feed_lines"))
    return run.table("statuses").read()


def hourly_traffic_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly views and visitors after backfilling late-arriving user action files."""
    shop = ShopDataset(spark, data_dir)
    run = shop.batch(corrections.build_hourly_traffic, "user_actions")
    corrections.backfill_hourly_traffic(run, shop.path("feed_lines"))
    return run.table("hours").read()


def unmatched_payment_clearing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments that still have no receipt after processing the providers' files."""
    shop = ShopDataset(spark, data_dir)
    run = shop.batch(corrections.build_pending_payments, "order_events", "pay_receipts")
    corrections.clear_pending_payments(run, shop.path("feed_lines"))
    return run.table("pending").read()


def _load_feed(shop: ShopDataset, feed: str) -> DataFrame:
    return (
        shop.stream(loading.load_feed, "feed_lines", feed=feed).table("events").read()
    )
