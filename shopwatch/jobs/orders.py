"""Jobs that monitor orders for payment timeouts.

Streaming runs keep each order's first create and pay timestamps in Spark's keyed state, so a
payment is matched no matter how long after the order it occurs. A micro-batch reads only the orders
it updates and those whose deadline is still pending. An event that arrives after the watermark
delay (`wait`) may still correct the order's status, but raises no alert for a period that has
already been published.

With `retention`, state is bounded: an event expires that long after the deadline it could have set,
and each micro-batch uses the same lookback.
"""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwatch.analytics import orders as rules
from shopwatch.analytics.orders import PAID, PAYMENT_TIMEOUT
from shopwatch.functions.times import micros, shifted
from shopwatch.session import stored
from shopwatch.sources.feeds import ORDER_EVENTS
from shopwatch.streaming.runs import DEFAULT_WATERMARK_DELAY, JobRun
from shopwatch.streaming.steps import StepContext

_TIMESTAMP_COLUMNS = ("create_ts", "pay_ts")


def order_timeouts(
    run: JobRun,
    orders: str,
    *,
    timeout: str = PAYMENT_TIMEOUT,
    wait: str = DEFAULT_WATERMARK_DELAY,
) -> None:
    """Write each create event to the ``paid`` table if paid in time, otherwise to ``timeouts``."""
    events = rules.filter_create_and_pay_events(
        run.read(ORDER_EVENTS, orders, numbered=True)
    ).drop("tx_id")
    is_paid = F.col("status") == PAID

    def process_batch(step: StepContext) -> None:
        results = rules.order_timeouts(
            step.with_recent("events", step.rows, timeout), timeout
        )
        is_resolved = step.period.holds(
            F.coalesce("pay_ts", shifted("create_ts", timeout))
        )
        step.route(results.filter(is_resolved), {"paid": is_paid, "timeouts": ~is_paid})

    run.each_settled(events, wait, process_batch)


def order_payment_status(
    run: JobRun,
    orders: str,
    *,
    timeout: str = PAYMENT_TIMEOUT,
    retention: str | None = None,
    wait: str = DEFAULT_WATERMARK_DELAY,
) -> None:
    """Upsert each order's status into the ``statuses`` table and append problems to ``alerts``."""

    def process_batch(step: StepContext, order_times: DataFrame) -> None:
        as_of_times = {
            name: F.when(step.period.ends_after(name), F.col(name))
            for name in _TIMESTAMP_COLUMNS
        }
        deadline = shifted("create_ts", timeout)
        period_filters = (
            step.period.holds(ts) for ts in (*_TIMESTAMP_COLUMNS, deadline)
        )
        changed = order_times.filter(
            reduce(or_, period_filters, F.col("has_news"))
        ).drop("has_news")
        statuses = rules.with_payment_status(changed.withColumns(as_of_times), timeout)
        is_resolved = F.isnotnull("pay_ts") | step.period.ends_after(deadline)
        step.upsert("statuses", statuses.filter(is_resolved), ["order_id"])
        step.append(
            "alerts",
            _get_due_status_changes(step, order_times, timeout).filter(
                F.col("status") != PAID
            ),
        )

    _process_order_stream(run, orders, timeout, retention, wait, process_batch)


def order_status_changes(
    run: JobRun,
    orders: str,
    *,
    timeout: str = PAYMENT_TIMEOUT,
    retention: str | None = None,
    wait: str = DEFAULT_WATERMARK_DELAY,
) -> None:
    """Append each order's alert, and the status that supersedes it, to the ``history`` table."""

    def process_batch(step: StepContext, order_times: DataFrame) -> None:
        step.append("history", _get_due_status_changes(step, order_times, timeout))

    _process_order_stream(run, orders, timeout, retention, wait, process_batch)


def order_deadline_verdicts(
    run: JobRun,
    orders: str,
    *,
    timeout: str = PAYMENT_TIMEOUT,
    retention: str | None = None,
    wait: str = DEFAULT_WATERMARK_DELAY,
) -> None:
    """Once an order's deadline passes, write its status at that time to the ``verdicts`` table."""

    def process_batch(step: StepContext, order_times: DataFrame) -> None:
        statuses = rules.get_status_at_deadline(order_times, timeout)
        step.append("verdicts", statuses.filter(step.period.holds("deadline_ts")))

    _process_order_stream(run, orders, timeout, retention, wait, process_batch)


def _get_due_status_changes(
    step: StepContext, order_times: DataFrame, timeout: str
) -> DataFrame:
    due_changes = rules.build_status_history(order_times, timeout).filter(
        step.period.holds("status_ts")
    )
    return due_changes.select("order_id", "step", "status", "status_ts")


def _process_order_stream(
    run: JobRun,
    orders: str,
    timeout: str,
    retention: str | None,
    wait: str,
    process_batch: Callable[[StepContext, DataFrame], None],
) -> None:
    """Call `process_batch` with the timestamps of orders that may have an event or deadline in a step.

    ``has_news`` flags the orders that have just received an event.
    """
    events = rules.filter_create_and_pay_events(run.read(ORDER_EVENTS, orders))
    events = events.select("order_id", "event_type", "ts")

    def aggregate_order_times(df: DataFrame) -> DataFrame:
        return rules.merge_order_times(
            rules.with_event_times(df), F.max("ts").alias("ts")
        )

    def process_with_state(step: StepContext) -> None:
        pending_until = F.greatest(shifted("create_ts", timeout), "pay_ts")
        with step.shared(
            _include_pending_orders(step, _mark_updated(step.rows))
        ) as order_times:
            process_batch(step, order_times)
            step.carry(
                "pending", order_times.filter(~step.period.ends_after(pending_until))
            )

    def process_with_lookback(step: StepContext) -> None:
        with stored(
            _merge_retained_order_times(step, timeout, retention)
        ) as order_times:
            process_batch(step, _mark_updated(order_times))

    if retention is None:
        run.each_change(events, aggregate_order_times, wait, process_with_state)
    else:
        run.each_settled(events, wait, process_with_lookback)


def _mark_updated(order_times: DataFrame) -> DataFrame:
    return order_times.select(
        "order_id", *_TIMESTAMP_COLUMNS, F.lit(True).alias("has_news")
    )


def _include_pending_orders(step: StepContext, changed: DataFrame) -> DataFrame:
    """Merge `changed` and pending orders. A late create event must not override a pending deadline."""
    pending = step.carried("pending")
    if pending is None:
        return changed
    pending_times = pending.select(
        "order_id", F.struct(*_TIMESTAMP_COLUMNS).alias("known")
    )
    on_time_create_ts = F.when(
        step.period.reaches_back_to("create_ts"), F.col("create_ts")
    )
    merged_times = {
        "create_ts": F.coalesce(on_time_create_ts, "known.create_ts", "create_ts"),
        "pay_ts": F.least("pay_ts", "known.pay_ts"),
    }
    return (
        changed.join(pending_times, "order_id", "full")
        .withColumns(merged_times)
        .drop("known")
    )


def _merge_retained_order_times(
    step: StepContext, timeout: str, retention: str
) -> DataFrame:
    new_times = rules.get_order_times(step.rows)
    last_event_ts = F.greatest(*_TIMESTAMP_COLUMNS)
    within_retention = step.period.reaches_back_to(
        last_event_ts, micros(timeout) + micros(retention)
    )
    previous_times = step.remember("order_times", new_times, within_retention)
    if previous_times is None:
        return new_times
    due_orders = previous_times.filter(step.period.holds(shifted("create_ts", timeout)))
    matched_times = previous_times.join(
        new_times.unionByName(due_orders).select("order_id"), "order_id", "left_semi"
    )
    return rules.merge_order_times(new_times.unionByName(matched_times))
