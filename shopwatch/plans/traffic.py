"""Page view, visitor and session queries."""

from pyspark.sql import DataFrame, SparkSession

from shopwatch.analytics import shoppers, traffic
from shopwatch.jobs import general
from shopwatch.jobs import traffic as jobs
from shopwatch.operators.windows import window_counts
from shopwatch.plans.shop import ShopDataset
from shopwatch.sources.readers import read_events


def page_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count site-wide page views per hour (streaming)."""
    run = ShopDataset(spark, data_dir).stream(jobs.page_views, "user_actions")
    return run.table("counts").read()


def unique_visitors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact unique visitor count per hour (streaming)."""
    run = ShopDataset(spark, data_dir).stream(jobs.unique_visitors, "user_actions")
    return run.table("counts").read()


def bitmap_visitors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unique visitors per hour using a hashed bitmap of bounded size (streaming)."""
    run = ShopDataset(spark, data_dir).stream(jobs.bitmap_visitors, "user_actions")
    return run.table("counts").read()


def approx_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly views and estimate unique visitors with a small sketch per hour (streaming)."""
    run = ShopDataset(spark, data_dir).stream(
        jobs.approx_unique_visitors, "user_actions"
    )
    return run.table("counts").read()


def category_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count actions per category, behavior and hour (streaming)."""
    run = ShopDataset(spark, data_dir).stream(general.window_counts, "user_actions")
    return run.table("counts").read()


def event_type_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count generic ``events`` rows per type in one-hour windows with a 25-minute slide."""
    events = read_events(spark, ShopDataset(spark, data_dir).path("events"))
    return window_counts(events, ["event_type"], "1 hour", "25 minutes")


def running_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour's running bitmap count of unique visitors at each page view."""
    return traffic.count_running_unique_visitors(
        ShopDataset(spark, data_dir).read("user_actions")
    )


def running_visitors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the hour's running bitmap count of unique visitors as each view arrives (streaming)."""
    run = ShopDataset(spark, data_dir).stream(jobs.running_visitors, "user_actions")
    return run.table("views").read()


def sliding_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last hour's views and exact visitors, every five seconds."""
    return traffic.count_sliding_unique_visitors(
        ShopDataset(spark, data_dir).read("user_actions")
    )


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views and exact visitors per hour, per day and overall."""
    return traffic.traffic_rollup(ShopDataset(spark, data_dir).read("user_actions"))


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily visitors per cohort, defined by first-seen date."""
    return traffic.visitor_retention(ShopDataset(spark, data_dir).read("user_actions"))


def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and overall reach per category from stored hourly sketches."""
    run = ShopDataset(spark, data_dir).batch(jobs.category_reach, "user_actions")
    return run.table("reach").read()


def approx_returning_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify daily visitors as new or returning using a stored Bloom filter."""
    run = ShopDataset(spark, data_dir).batch(jobs.returning_visitors, "user_actions")
    return run.table("visitors").read()


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's actions, splitting on inactivity gaps over 30 minutes (streaming)."""
    run = ShopDataset(spark, data_dir).stream(jobs.user_sessions, "user_actions")
    return run.table("sessions").read()


def direct_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases that directly follow a view of the same item."""
    return shoppers.find_direct_purchases(
        ShopDataset(spark, data_dir).read("user_actions")
    )


def cart_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each item added to a cart as purchased within 15 minutes or abandoned."""
    return shoppers.cart_timeouts(ShopDataset(spark, data_dir).read("user_actions"))


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per item at each successive funnel stage: view, add to cart, purchase."""
    return shoppers.purchase_funnel(ShopDataset(spark, data_dir).read("user_actions"))


def traffic_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours whose views are far above or below the baseline for that time of day."""
    return traffic.traffic_alarms(ShopDataset(spark, data_dir).read("user_actions"))
