"""Order and payment queries."""

from pyspark.sql import DataFrame, SparkSession

from shopwatch.analytics import orders, payments
from shopwatch.jobs import orders as order_jobs
from shopwatch.jobs import payments as payment_jobs
from shopwatch.plans.shop import ShopDataset, union_tables

_BOTH_FEEDS = ("order_events", "pay_receipts")


def order_timeout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each order creation as paid within 15 minutes or timed out (streaming)."""
    run = ShopDataset(spark, data_dir).stream(order_jobs.order_timeouts, "order_events")
    return union_tables(run, ["paid", "timeouts"])


def order_payment_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's final payment status (streaming)."""
    run = ShopDataset(spark, data_dir).stream(
        order_jobs.order_payment_status, "order_events"
    )
    return run.table("statuses").read()


def order_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when due on timeouts, late payments and payments with no create event (streaming)."""
    run = ShopDataset(spark, data_dir).stream(
        order_jobs.order_payment_status, "order_events"
    )
    return (
        run.table("alerts")
        .read()
        .selectExpr("order_id", "status", "status_ts AS alert_ts")
    )


def order_deadline_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one outcome per order at its 15-minute payment deadline (streaming)."""
    run = ShopDataset(spark, data_dir).stream(
        order_jobs.order_deadline_verdicts, "order_events"
    )
    return run.table("verdicts").read()


def order_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's alert and status history (streaming)."""
    run = ShopDataset(spark, data_dir).stream(
        order_jobs.order_status_changes, "order_events"
    )
    return run.table("history").read()


def open_orders_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders awaiting payment at each minute."""
    order_times = orders.get_order_times(
        ShopDataset(spark, data_dir).read("order_events")
    )
    return orders.open_orders_by_minute(order_times)


def approx_payment_wait_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate payment delay quantiles per hour."""
    order_times = orders.get_order_times(
        ShopDataset(spark, data_dir).read("order_events")
    )
    return orders.estimate_payment_delay_quantiles(order_times)


def payment_receipt_match_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each payment to its receipts within five seconds (streaming)."""
    run = ShopDataset(spark, data_dir).stream(
        payment_jobs.payment_receipt_match, *_BOTH_FEEDS
    )
    return run.table("matched").read()


def payment_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matched pairs, unmatched payments and unmatched receipts (streaming)."""
    run = ShopDataset(spark, data_dir).stream(
        payment_jobs.payment_reconciliation, *_BOTH_FEEDS
    )
    return union_tables(run, payment_jobs.OUTCOME_TABLES)


def reconcile_by_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile payments and receipts by transaction ID only, with no time constraint."""
    run = ShopDataset(spark, data_dir).batch(
        payment_jobs.reconcile_by_transaction, *_BOTH_FEEDS
    )
    return run.table("outcomes").read()


def order_settlement_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's status and its number of provider-confirmed transactions."""
    run = ShopDataset(spark, data_dir).batch(
        payment_jobs.settlement_ledger, *_BOTH_FEEDS
    )
    return run.table("ledger").read()


def reconcile_one_to_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile payments and receipts, matching each at most once."""
    shop = ShopDataset(spark, data_dir)
    return payments.reconcile_one_to_one(
        shop.read("order_events"), shop.read("pay_receipts")
    )


def reconcile_one_to_one_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile payments and receipts, matching each at most once (streaming)."""
    run = ShopDataset(spark, data_dir).stream(
        payment_jobs.reconcile_one_to_one, *_BOTH_FEEDS
    )
    return union_tables(run, payment_jobs.OUTCOME_TABLES)


def unmatched_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments with no receipt within five seconds, along with their nearest receipt."""
    shop = ShopDataset(spark, data_dir)
    return payments.unmatched_payments(
        shop.read("order_events"), shop.read("pay_receipts")
    )


def unmatched_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find receipts with no payment within five seconds, along with their nearest payment."""
    shop = ShopDataset(spark, data_dir)
    return payments.unmatched_receipts(
        shop.read("order_events"), shop.read("pay_receipts")
    )


def receipt_delay_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize receipt delays per payment provider and hour."""
    shop = ShopDataset(spark, data_dir)
    return payments.receipt_delay_by_channel(
        shop.read("order_events"), shop.read("pay_receipts")
    )


def duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders paid by multiple transactions and transactions applied to multiple orders."""
    return payments.duplicate_payments(
        ShopDataset(spark, data_dir).read("order_events")
    )
