"""Jobs that build tables and merge late-arriving files into them.

Each table has a full build job and an incremental merge job that share an output directory.
A merge reads only the delivery and the existing tables, never the original feed. It quarantines
malformed lines, writes only changed rows, and is idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwatch.analytics import orders as order_rules
from shopwatch.analytics import payments, traffic
from shopwatch.analytics.orders import PAYMENT_TIMEOUT
from shopwatch.functions.times import HOUR, bucket_end, utc_date
from shopwatch.jobs.loading import write_quarantine
from shopwatch.sources.feeds import (
    DELIVERY_SCHEMA,
    ORDER_EVENTS,
    PAY_RECEIPTS,
    USER_ACTIONS,
    Feed,
    get_valid_events,
)
from shopwatch.streaming.runs import JobRun


def build_order_statuses(
    run: JobRun, orders: str, *, timeout: str = PAYMENT_TIMEOUT
) -> None:
    """Write each order's payment status to the table ``statuses``."""
    run.require_batch()
    order_times = order_rules.get_order_times(run.read(ORDER_EVENTS, orders))
    statuses = order_rules.with_payment_status(order_times, timeout)
    initial_statuses = statuses.withColumn("previous_status", F.col("status"))
    run.table("statuses").replace(initial_statuses, ["order_id"])


def merge_order_statuses(
    run: JobRun, delivery: str, *, timeout: str = PAYMENT_TIMEOUT
) -> None:
    """Upsert into ``statuses`` from late-arriving order events.

    ``previous_status`` retains the status from the initial build.
    """
    table = run.table("statuses")
    incoming = order_rules.get_order_times(
        _ingest_delivery(run, delivery, ORDER_EVENTS)
    )
    ts_cols = ["create_ts", "pay_ts"]
    existing = table.read().select(
        "order_id", F.struct(ts_cols).alias("stored"), "previous_status"
    )
    merged = incoming.join(existing, "order_id", "left").withColumns(
        {name: F.least(name, f"stored.{name}") for name in ts_cols}
    )
    changed = merged.filter(~F.struct(ts_cols).eqNullSafe(F.col("stored")))
    statuses = order_rules.with_payment_status(changed, timeout)
    table.upsert(
        statuses.select("order_id", *ts_cols, "status", "previous_status"), ["order_id"]
    )


def build_hourly_traffic(run: JobRun, actions: str) -> None:
    """Write views and exact visitors per hour to the table ``hours``.

    The table ``visits`` keeps who visited in each hour, so a backfill counts nobody twice.
    """
    run.require_batch()
    visits = traffic.count_hourly_user_views(run.read(USER_ACTIONS, actions))
    initial_visits = visits.withColumn("delivered_no", F.lit(None).cast("long"))
    run.table("visits").replace(_with_day(initial_visits), partition_by=["day"])
    run.table("hours").replace(
        _aggregate_hourly_totals(run.table("visits").read()), ["window_end"]
    )


def backfill_hourly_traffic(run: JobRun, delivery: str) -> None:
    """Merge late-arriving user actions into the affected rows of ``hours``.

    ``previous_pv`` and ``previous_uv`` retain the counts from the initial build.
    """
    visits_table = run.table("visits")
    hours_table = run.table("hours")
    existing_totals = hours_table.read()
    views = traffic.filter_views(_ingest_delivery(run, delivery, USER_ACTIONS)).select(
        bucket_end("ts", HOUR).alias("window_end"),
        "user_id",
        F.lit(1).cast("long").alias("views"),
        F.col("arrival_no").alias("delivered_no"),
    )
    visits_table.append_new(_with_day(views), ["delivered_no"], ["day"])
    affected_hours = _with_day(views.select("window_end").distinct())
    totals = _aggregate_hourly_totals(
        visits_table.read().join(affected_hours, ["day", "window_end"], "left_semi")
    )
    hours_table.upsert(totals.subtract(existing_totals), ["window_end"])


def build_pending_payments(run: JobRun, orders: str, receipts: str) -> None:
    """Write the payments whose transaction has no receipt to the table ``pending``."""
    run.require_batch()
    events = run.read(ORDER_EVENTS, orders, numbered=True)
    pending = payments.find_pending_payments(events, run.read(PAY_RECEIPTS, receipts))
    run.table("pending").replace(pending, ["arrival_no"])


def clear_pending_payments(run: JobRun, delivery: str) -> None:
    """Mark ``pending`` payments as cleared when they match a late-arriving receipt."""
    table = run.table("pending")
    cleared = payments.find_cleared_payments(
        table.read(), _ingest_delivery(run, delivery, PAY_RECEIPTS)
    )
    table.upsert(cleared, ["arrival_no"])


def _ingest_delivery(run: JobRun, delivery: str, feed: Feed) -> DataFrame:
    """Return the valid events for `feed` in a delivery and quarantine its malformed lines."""
    run.require_batch()
    lines = run.read_table(delivery, DELIVERY_SCHEMA).filter(F.col("feed") == feed.name)
    validated_lines = feed.check_lines(lines)
    write_quarantine(run, validated_lines)
    return get_valid_events(validated_lines, feed, "skip")


def _with_day(df: DataFrame) -> DataFrame:
    return df.withColumn("day", utc_date("window_end"))


def _aggregate_hourly_totals(visits: DataFrame) -> DataFrame:
    is_initial = F.isnull("delivered_no")
    return visits.groupBy("window_end").agg(
        F.sum("views").alias("pv"),
        F.count_distinct("user_id").alias("uv"),
        F.sum(F.when(is_initial, F.col("views")).otherwise(0)).alias("previous_pv"),
        F.count_if(is_initial).alias("previous_uv"),
    )
