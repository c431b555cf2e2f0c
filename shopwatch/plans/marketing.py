"""App marketing and ad click queries."""

from pyspark.sql import DataFrame, SparkSession

from shopwatch.analytics import ads, marketing
from shopwatch.jobs import marketing as jobs
from shopwatch.models.abuse import get_latest_verdicts
from shopwatch.plans.shop import ShopDataset
from shopwatch.sources.readers import read_reviews


def marketing_by_channel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count marketing events per channel and behavior (streaming).

    Uses one-hour windows with a 10-second slide.
    """
    run = ShopDataset(spark, data_dir).stream(
        jobs.marketing_by_channel, "app_marketing"
    )
    return run.table("counts").read()


def marketing_total_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count marketing events across all channels (streaming).

    Uses one-hour windows with a 10-second slide.
    """
    run = ShopDataset(spark, data_dir).stream(jobs.marketing_total, "app_marketing")
    return run.table("counts").read()


def app_install_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track whether each user has the app installed (streaming)."""
    run = ShopDataset(spark, data_dir).stream(jobs.app_install_state, "app_marketing")
    return run.table("installs").read()


def marketing_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily marketing messages and users by channel and behavior, with subtotals."""
    return marketing.marketing_reach(ShopDataset(spark, data_dir).read("app_marketing"))


def marketing_channel_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user conversion funnel for each first-touch channel."""
    return marketing.marketing_channel_funnel(
        ShopDataset(spark, data_dir).read("app_marketing")
    )


def install_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each install to the user's last-click channel, with a one-day lookback."""
    return marketing.install_attribution(
        ShopDataset(spark, data_dir).read("app_marketing")
    )


def ad_clicks_by_province_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks within the daily cap per province (streaming).

    Uses one-hour windows with a 5-second slide.
    """
    run = ShopDataset(spark, data_dir).stream(jobs.ad_clicks_by_province, "ad_clicks")
    return run.table("counts").read()


def click_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one warning per user, ad and day with more than 100 clicks (streaming)."""
    run = ShopDataset(spark, data_dir).stream(jobs.click_blacklist, "ad_clicks")
    return run.table("blacklist").read()


def capped_ad_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the billable clicks: the first 100 per user, ad and day."""
    return ads.cap_daily_clicks(ShopDataset(spark, data_dir).read("ad_clicks"))


def top_ads_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top three ads by billable clicks per province and hour."""
    return ads.top_ads_by_province(capped_ad_clicks(spark, data_dir))


def ad_click_fraud_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count billable and dropped clicks per ad and day."""
    return ads.summarize_click_fraud(ShopDataset(spark, data_dir).read("ad_clicks"))


def ad_purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute purchases made within one hour of a billable click to the clicked ad."""
    actions = ShopDataset(spark, data_dir).read("user_actions")
    return ads.attribute_purchases(capped_ad_clicks(spark, data_dir), actions)


def click_province_hoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who click ads from different provinces within ten minutes, per day."""
    return ads.detect_impossible_travel(ShopDataset(spark, data_dir).read("ad_clicks"))


def click_cap_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the blacklist for each daily click cap up to 200 against manual review labels."""
    shop = ShopDataset(spark, data_dir)
    verdicts = get_latest_verdicts(read_reviews(spark, shop.path("account_reviews")))
    return ads.backtest_click_caps(shop.read("ad_clicks"), verdicts)
