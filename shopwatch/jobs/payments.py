"""Jobs that reconcile payments with provider receipts."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwatch.analytics import payments
from shopwatch.analytics.orders import PAYMENT_TIMEOUT
from shopwatch.analytics.payments import (
    MATCHED,
    TOLERANCE,
    UNMATCHED_PAY,
    UNMATCHED_RECEIPT,
)
from shopwatch.functions.times import shifted
from shopwatch.sources.feeds import ORDER_EVENTS, PAY_RECEIPTS
from shopwatch.streaming.runs import DEFAULT_WATERMARK_DELAY, JobRun
from shopwatch.streaming.steps import StepContext

OUTCOME_TABLES = {
    "matched": MATCHED,
    "unmatched_payments": UNMATCHED_PAY,
    "unmatched_receipts": UNMATCHED_RECEIPT,
}


def payment_receipt_match(
    run: JobRun,
    orders: str,
    receipts: str,
    *,
    lower: str = "-5 seconds",
    upper: str = "5 seconds",
    wait: str = DEFAULT_WATERMARK_DELAY,
) -> None:
    """Join each payment to all receipts from `lower` to `upper` after it and write to ``matched``."""
    match = partial(payments.match_payments, lower=lower, upper=upper)
    run.write("matched", _joined(run, orders, receipts, wait, match))


def payment_reconciliation(
    run: JobRun,
    orders: str,
    receipts: str,
    *,
    tolerance: str = TOLERANCE,
    wait: str = DEFAULT_WATERMARK_DELAY,
) -> None:
    """Reconcile into the ``matched``, ``unmatched_payments`` and ``unmatched_receipts`` tables."""
    reconcile = partial(payments.reconcile, tolerance=tolerance)
    outcomes = _joined(run, orders, receipts, wait, reconcile)
    run.each_result(outcomes, lambda step: _route_outcomes(step, step.rows))


def reconcile_one_to_one(
    run: JobRun,
    orders: str,
    receipts: str,
    *,
    tolerance: str = TOLERANCE,
    wait: str = DEFAULT_WATERMARK_DELAY,
) -> None:
    """Reconcile into the `OUTCOME_TABLES`, matching each payment and receipt at most once."""

    def process_batch(step: StepContext) -> None:
        new_rows = step.rows.drop("weight")
        pending = step.carried("waiting")
        candidates = new_rows if pending is None else new_rows.unionByName(pending)
        is_resolved = F.isnull("waiting") | step.period.ends_after(
            shifted("waiting.ts", tolerance)
        )
        with step.shared(payments.match_one_to_one(candidates, tolerance)) as outcomes:
            _route_outcomes(step, outcomes.filter(is_resolved).drop("waiting"))
            step.carry("waiting", outcomes.filter(~is_resolved).select("waiting.*"))

    run.each_settled(
        payments.align_transaction_schemas(*_read_feeds(run, orders, receipts)),
        wait,
        process_batch,
    )


def reconcile_by_transaction(run: JobRun, orders: str, receipts: str) -> None:
    """Reconcile on transaction ID only and write the ``outcomes`` table, partitioned by status."""
    run.require_batch()
    run.write(
        "outcomes",
        payments.reconcile(*_read_feeds(run, orders, receipts), None),
        ["status"],
    )


def settlement_ledger(
    run: JobRun,
    orders: str,
    receipts: str,
    *,
    timeout: str = PAYMENT_TIMEOUT,
    tolerance: str = TOLERANCE,
) -> None:
    """Overwrite the ``ledger`` table with each order's status and confirmed transactions."""
    run.require_batch()
    ledger = payments.build_settlement_ledger(
        *_read_feeds(run, orders, receipts), timeout, tolerance
    )
    run.write("ledger", ledger, ["status"])


def _route_outcomes(step: StepContext, outcomes: DataFrame) -> None:
    step.route(
        outcomes,
        {name: F.col("status") == status for name, status in OUTCOME_TABLES.items()},
    )


def _read_feeds(run: JobRun, orders: str, receipts: str) -> tuple[DataFrame, DataFrame]:
    read = partial(run.read, numbered=True)
    return read(ORDER_EVENTS, orders), read(PAY_RECEIPTS, receipts)


def _joined(
    run: JobRun,
    orders: str,
    receipts: str,
    wait: str,
    join: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Watermark both feeds and apply `join` to them.

    A stream-stream join drops rows at the watermark, and the initial watermark is the epoch.
    Timestamps are shifted forward one microsecond during the join to keep events with timestamp zero.
    """
    watermarked_feeds = (
        run.watermarked(events.withColumn("ts", shifted("ts", 1)), wait, name)
        for name, events in zip(
            ("orders", "receipts"), _read_feeds(run, orders, receipts), strict=True
        )
    )
    return join(*watermarked_feeds).withColumns(
        {ts: shifted(ts, -1) for ts in ("pay_ts", "receipt_ts")}
    )
