"""Cross-feed jobs: alert routing and the hourly operations summary."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwatch.analytics.ads import click_blacklist
from shopwatch.analytics.logins import consecutive_failures
from shopwatch.analytics.operations import build_hourly_summary
from shopwatch.analytics.orders import TIMEOUT, order_timeouts
from shopwatch.analytics.payments import unmatched_payments, unmatched_receipts
from shopwatch.analytics.risk import to_alert_schema
from shopwatch.functions.times import ALL_TIME, HOUR, Period, shifted, utc_date
from shopwatch.session import run_concurrently
from shopwatch.sources.feeds import (
    AD_CLICKS,
    APP_MARKETING,
    LOGIN_EVENTS,
    ORDER_EVENTS,
    PAY_RECEIPTS,
    USER_ACTIONS,
)
from shopwatch.streaming.runs import JobRun


def _find_timed_out_orders(orders: DataFrame) -> DataFrame:
    return order_timeouts(orders).filter(F.col("status") == TIMEOUT)


# Alert kind -> (detector, input feeds, subject column, timestamp column).
DETECTORS = {
    "click_blacklist": (click_blacklist, [AD_CLICKS], "user_id", "ts"),
    "login_failure": (consecutive_failures, [LOGIN_EVENTS], "user_id", "last_fail_ts"),
    "order_timeout": (_find_timed_out_orders, [ORDER_EVENTS], "order_id", "create_ts"),
    "unmatched_pay": (
        unmatched_payments,
        [ORDER_EVENTS, PAY_RECEIPTS],
        "tx_id",
        "pay_ts",
    ),
    "unmatched_receipt": (
        unmatched_receipts,
        [ORDER_EVENTS, PAY_RECEIPTS],
        "tx_id",
        "receipt_ts",
    ),
}


def route_alerts(
    run: JobRun,
    *,
    clicks: str | None = None,
    logins: str | None = None,
    orders: str | None = None,
    receipts: str | None = None,
    kinds: Sequence[str] = tuple(DETECTORS),
) -> None:
    """Run the detector for each of `kinds` and write its alerts to a table of the same name."""
    run.require_batch()
    input_paths = {
        AD_CLICKS.name: clicks,
        LOGIN_EVENTS.name: logins,
        ORDER_EVENTS.name: orders,
        PAY_RECEIPTS.name: receipts,
    }
    if unknown := sorted(set(kinds) - set(DETECTORS)):
        raise ValueError(
            f"Unknown kinds of alert {unknown}; choose from {list(DETECTORS)}."
        )
    required_feeds = {feed.name for kind in kinds for feed in DETECTORS[kind][1]}
    if missing := sorted(name for name in required_feeds if input_paths[name] is None):
        raise ValueError(f"The chosen detectors also need the location of {missing}.")

    def run_detector(kind: str) -> None:
        detect, feeds, subject_col, ts_col = DETECTORS[kind]
        alerts = detect(
            *(run.read(feed, input_paths[feed.name], numbered=True) for feed in feeds)
        )
        run.write(kind, to_alert_schema(alerts, kind, subject_col, ts_col))

    run_concurrently(run.spark, run_detector, set(kinds))


def hourly_operations_summary(
    run: JobRun,
    actions: str,
    messages: str,
    clicks: str,
    logins: str,
    orders: str,
    *,
    day: str | None = None,
) -> None:
    """Write hourly metrics to the table ``summary``. If `day` is set, replace only that day."""
    run.require_batch()
    period = ALL_TIME if day is None else Period.of_day(date.fromisoformat(day))
    metrics = build_hourly_summary(
        run.read(USER_ACTIONS, actions, period=period),
        run.read(APP_MARKETING, messages, period=period),
        run.read(AD_CLICKS, clicks, period=period),
        run.read(LOGIN_EVENTS, logins, period=period),
        # No period filter: an order's first create and pay events can fall on any day.
        run.read(ORDER_EVENTS, orders),
    )
    window_start = shifted("window_end", -HOUR)
    summary = metrics.filter(period.holds(window_start)).withColumn(
        "event_date", utc_date(window_start)
    )
    table = run.table("summary")
    if day is not None and table.exists():
        summary = summary.unionByName(table.read().filter(~period.holds(window_start)))
    table.replace(summary, partition_by=["event_date"])
