"""Login attempt queries."""

from pyspark.sql import DataFrame, SparkSession

from shopwatch.analytics import logins
from shopwatch.jobs import logins as jobs
from shopwatch.plans.shop import ShopDataset


def login_failure_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a user has two consecutive login failures in under two seconds (streaming)."""
    run = ShopDataset(spark, data_dir).stream(jobs.login_failure_alerts, "login_events")
    return run.table("warnings").read()


def login_failure_pattern_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the consecutive-failure pattern per user and return both attempts (streaming)."""
    run = ShopDataset(spark, data_dir).stream(
        jobs.login_failure_pattern, "login_events"
    )
    return run.table("warnings").read().drop("last_user_id")


def login_failure_pairs_any_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the consecutive-failure pattern across all users to find site-wide failure streaks."""
    matches = logins.failure_pattern(
        ShopDataset(spark, data_dir).read("login_events"), keys=()
    )
    columns = [
        "first_arrival_no",
        "user_id",
        "first_fail_ts",
        "last_user_id",
        "last_fail_ts",
    ]
    return matches.select(columns)


def login_failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect uncancelled two-second bursts of at least two login failures (streaming)."""
    run = ShopDataset(spark, data_dir).stream(jobs.login_failure_bursts, "login_events")
    return run.table("warnings").read()


def login_success_after_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect successful logins that immediately follow a burst of failures (streaming)."""
    run = ShopDataset(spark, data_dir).stream(
        jobs.login_success_after_failures, "login_events"
    )
    return run.table("warnings").read()


def password_spray_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect IPs with failed logins on ten or more accounts within ten minutes (streaming)."""
    run = ShopDataset(spark, data_dir).stream(
        jobs.password_spray_addresses, "login_events"
    )
    return run.table("warnings").read()


def new_address_logins_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect logins from an IP address that is new to the account (streaming)."""
    run = ShopDataset(spark, data_dir).stream(jobs.new_address_logins, "login_events")
    return run.table("warnings").read()
