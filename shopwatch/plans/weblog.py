"""Queries on the web server access log."""

from pyspark.sql import DataFrame, SparkSession

from shopwatch.analytics import weblog
from shopwatch.jobs import weblog as jobs
from shopwatch.plans.shop import ShopDataset
from shopwatch.sinks.reports import format_ranking_report


def hot_urls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the top five URLs per ten-minute window, with one minute of allowed lateness."""
    run = ShopDataset(spark, data_dir).stream(jobs.hot_urls, "access_log")
    return run.table("rankings").read()


def url_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per URL in ten-minute windows with a five-second slide, including late data."""
    return weblog.url_view_counts(ShopDataset(spark, data_dir).read("access_log"))


def hot_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most requested pages, ignoring query strings and static files."""
    return weblog.hot_pages(ShopDataset(spark, data_dir).read("access_log"))


def late_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late requests that updated or missed already published windows."""
    return weblog.find_late_requests(ShopDataset(spark, data_dir).read("access_log"))


def client_peak_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak ten-minute request rate for each client IP."""
    return weblog.client_peak_rates(ShopDataset(spark, data_dir).read("access_log"))


def approx_hot_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find URLs with at least 1% of a day's requests, using bounded memory."""
    return weblog.approx_hot_urls(ShopDataset(spark, data_dir).read("access_log"))


def hot_urls_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the top five URLs in the stored log as one text report per five-second slide."""
    ranking = weblog.hot_urls(ShopDataset(spark, data_dir).read("access_log"))
    return format_ranking_report(ranking, "url", "url")
