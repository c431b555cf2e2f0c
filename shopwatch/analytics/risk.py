"""Cross-feed fraud signals: a common alert schema, daily user risk and linked accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwatch.analytics.ads import MAX_CLICKS, find_daily_clicks_over_cap
from shopwatch.analytics.logins import SUCCESS, consecutive_failures
from shopwatch.analytics.traffic import BUY, VIEW
from shopwatch.functions.times import Duration, utc_date
from shopwatch.operators.graphs import find_member_components, compute_hop_distances
from shopwatch.operators.skew import salted_join
from shopwatch.operators.totals import union_and_sum
from shopwatch.session import materialize


def to_alert_schema(
    df: DataFrame, kind: str, subject_col: str, ts_col: str
) -> DataFrame:
    """Map a detector's output to the common alert schema."""
    return df.select(
        F.lit(kind).alias("kind"),
        "arrival_no",
        F.col(subject_col).cast("string").alias("subject"),
        F.col(ts_col).alias("ts"),
    )


def user_risk_daily(
    clicks: DataFrame,
    logins: DataFrame,
    actions: DataFrame,
    max_clicks: int = MAX_CLICKS,
    gap: Duration = "2 seconds",
) -> DataFrame:
    """Return one row per user and day with a click or login warning, plus view and buy counts."""
    group_keys = ["user_id", "event_date"]
    excess_clicks = (
        find_daily_clicks_over_cap(clicks, max_clicks)
        .groupBy(group_keys)
        .agg(
            F.count("*").alias("blacklisted_ads"),
            F.sum(F.col("click_count") - max_clicks).alias("dropped_clicks"),
        )
    )
    login_warnings = consecutive_failures(logins, gap).select(
        "user_id",
        utc_date("last_fail_ts").alias("event_date"),
        F.lit(1).alias("login_warnings"),
    )
    shopping_activity = actions.select(
        "user_id",
        utc_date("ts").alias("event_date"),
        (F.col("behavior") == VIEW).cast("int").alias("view_count"),
        (F.col("behavior") == BUY).cast("int").alias("buy_count"),
    )
    daily_totals = union_and_sum(
        group_keys, excess_clicks, login_warnings, shopping_activity
    )
    return daily_totals.filter(
        (F.col("blacklisted_ads") > 0) | (F.col("login_warnings") > 0)
    )


def build_user_ip_edges(logins: DataFrame) -> DataFrame:
    """Return the distinct (``user_id``, ``ip``) pairs from successful logins."""
    successful_logins = logins.filter(
        (F.col("event_type") == SUCCESS) & F.isnotnull("ip")
    )
    return successful_logins.select("user_id", "ip").distinct()


def find_account_rings(logins: DataFrame) -> DataFrame:
    """Assign each user to a ring: a connected component of accounts linked by shared login IPs.

    ``ring_id`` is the ring's smallest user ID; ``ring_size`` and ``ring_ips`` count its users and
    IP addresses.
    """
    edges = materialize(build_user_ip_edges(logins), "links")
    components = find_member_components(edges, "user_id", "ip")
    members = materialize(
        components.withColumnRenamed("component", "ring_id"), "members"
    )
    # Each IP belongs to exactly one ring, so it can be attributed to any one of its users.
    ip_counts = (
        edges.groupBy("ip")
        .agg(F.min("user_id").alias("user_id"))
        .groupBy("user_id")
        .count()
    )
    ring_sizes = (
        members.join(ip_counts, "user_id", "left")
        .groupBy("ring_id")
        .agg(F.count("*").alias("ring_size"), F.sum("count").alias("ring_ips"))
    )
    rings = salted_join(members, ring_sizes, ["ring_id"])
    return rings.select("user_id", "ring_id", "ring_size", "ring_ips")


def compute_blacklist_distance(
    clicks: DataFrame, logins: DataFrame, max_clicks: int = MAX_CLICKS
) -> DataFrame:
    """Find users linked to a blacklisted user by shared login IPs, with the minimum hop count."""
    edges = materialize(build_user_ip_edges(logins), "links")
    distances = compute_hop_distances(
        find_daily_clicks_over_cap(clicks, max_clicks), edges, "user_id", "ip"
    )
    return distances.select("user_id", "hops", F.col("source").alias("source_user_id"))
