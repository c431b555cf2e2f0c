"""Payment status and timeout detection from order events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwatch.functions.times import (
    HOUR,
    MINUTE,
    Duration,
    bucket_end,
    elapsed_seconds,
    shifted,
    time_bucket,
)
from shopwatch.operators.patterns import match_followed_by
from shopwatch.operators.windows import sum_per_window

# Event types for order creation and payment, and the time allowed between them.
CREATE = "create"
PAY = "pay"
PAYMENT_TIMEOUT = "15 minutes"

# Order statuses.
PAID = "paid"
PAID_LATE = "paid_late"
TIMEOUT = "timeout"
PAY_WITHOUT_CREATE = "pay_without_create"


def filter_create_and_pay_events(orders: DataFrame) -> DataFrame:
    """Keep only create and pay events, which determine an order's status."""
    return orders.filter(F.col("event_type").isin(CREATE, PAY))


def order_timeouts(orders: DataFrame, timeout: Duration = PAYMENT_TIMEOUT) -> DataFrame:
    """Label each create event ``paid`` if payment follows in under `timeout`, else ``timeout``.

    ``pay_ts`` is the time of the first such payment. A payment with the same timestamp as the
    create event counts, regardless of arrival order.
    """
    is_pay_expr = (F.col("event_type") == PAY).alias("is_pay")
    events = filter_create_and_pay_events(orders).select(
        "order_id", "ts", is_pay_expr, "arrival_no"
    )
    is_pay = F.col("is_pay")
    sort_cols = ("ts", "is_pay", "arrival_no")
    return match_followed_by(
        events, ["order_id"], ~is_pay, is_pay, timeout, sort_cols
    ).select(
        "first.arrival_no",
        "first.order_id",
        F.col("first.ts").alias("create_ts"),
        F.col("second.ts").alias("pay_ts"),
        F.when(F.isnull("second"), TIMEOUT).otherwise(PAID).alias("status"),
    )


def get_order_times(orders: DataFrame) -> DataFrame:
    """Return each order's earliest ``create_ts`` and ``pay_ts``, one of which may be null."""
    return merge_order_times(with_event_times(filter_create_and_pay_events(orders)))


def with_event_times(events: DataFrame) -> DataFrame:
    """Copy ``ts`` to ``create_ts`` for create events and to ``pay_ts`` for pay events."""
    event_type, ts = F.col("event_type"), F.col("ts")
    ts_cols = {
        "create_ts": F.when(event_type == CREATE, ts),
        "pay_ts": F.when(event_type == PAY, ts),
    }
    return events.withColumns(ts_cols)


def merge_order_times(order_times: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge partial `get_order_times` results into one row per order, adding any `extra_aggs`."""
    return order_times.groupBy("order_id").agg(
        F.min("create_ts").alias("create_ts"),
        F.min("pay_ts").alias("pay_ts"),
        *extra_aggs
    )


def with_payment_status(
    order_times: DataFrame, timeout: Duration = PAYMENT_TIMEOUT
) -> DataFrame:
    """Add ``status`` to `get_order_times` output. Payment before creation counts as on time."""
    status = (
        F.when(F.isnull("create_ts"), PAY_WITHOUT_CREATE)
        .when(F.isnull("pay_ts"), TIMEOUT)
        .when(F.col("pay_ts") < shifted("create_ts", timeout), PAID)
        .otherwise(PAID_LATE)
    )
    return order_times.withColumn("status", status)


def get_status_at_deadline(
    order_times: DataFrame, timeout: Duration = PAYMENT_TIMEOUT
) -> DataFrame:
    """Return each order's status as of its ``deadline_ts``, inclusive.

    Orders that were paid before they were created, or have no create event, are excluded.
    """
    create_ts = F.col("create_ts")
    pay_ts = F.col("pay_ts")
    deadline = shifted("create_ts", timeout)
    status = F.when(pay_ts <= deadline, PAID).otherwise(TIMEOUT)
    valid_orders = order_times.filter(create_ts <= F.coalesce(pay_ts, create_ts))
    return valid_orders.select(
        "order_id", deadline.alias("deadline_ts"), status.alias("status")
    )


def build_status_history(
    order_times: DataFrame, timeout: Duration = PAYMENT_TIMEOUT
) -> DataFrame:
    """Explode `order_times` into one row per status change: ``step``, ``status``, ``status_ts``.

    An alert is superseded by a second step if the missing event arrives later. Each step depends
    only on events up to its own timestamp, so a stream can emit it once the watermark passes it.
    """
    create_ts = F.col("create_ts")
    pay_ts = F.col("pay_ts")
    deadline = shifted("create_ts", timeout)

    def make_step(step_no: int, status: str, ts: Column) -> Column:
        fields = {"step": F.lit(step_no), "status": F.lit(status), "status_ts": ts}
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    paid_first = create_ts.isNull() | (create_ts > pay_ts)
    is_overdue = pay_ts.isNull() | (pay_ts >= deadline)
    transitions = (
        F.when(
            paid_first,
            F.array(
                make_step(1, PAY_WITHOUT_CREATE, pay_ts), make_step(2, PAID, create_ts)
            ),
        )
        .when(
            is_overdue,
            F.array(make_step(1, TIMEOUT, deadline), make_step(2, PAID_LATE, pay_ts)),
        )
        .otherwise(F.array(make_step(1, PAID, pay_ts)))
    )
    return order_times.select("*", F.inline(transitions)).filter(
        F.isnotnull("status_ts")
    )


def open_orders_by_minute(
    order_times: DataFrame, timeout: Duration = PAYMENT_TIMEOUT
) -> DataFrame:
    """Count orders awaiting payment at each minute boundary, and how many of them will time out."""
    deadline = shifted("create_ts", timeout)
    close_ts = F.least("pay_ts", deadline)
    first_minute = time_bucket(shifted("create_ts", -1), MINUTE) + 1
    last_minute = time_bucket(shifted(close_ts, -1), MINUTE)
    ranges = order_times.groupBy(
        first_minute.alias("first"), last_minute.alias("last")
    ).agg(
        F.count("*").alias("open_orders"),
        F.count_if(close_ts == deadline).alias("will_time_out"),
    )
    counts = sum_per_window(
        ranges.filter("first <= last"), [], ["open_orders", "will_time_out"]
    )
    minute_ts = F.timestamp_micros(F.col("window") * MINUTE).alias("minute_ts")
    return counts.select(minute_ts, "open_orders", "will_time_out")


def estimate_payment_delay_quantiles(
    order_times: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Compute approximate quantiles of payment delay in seconds, per order creation hour.

    Each quantile is an observed delay with a relative rank error of at most 1 / `accuracy`.
    """
    quantiles = {"p50_s": 0.5, "p90_s": 0.9, "p99_s": 0.99}
    delay = elapsed_seconds("create_ts", "pay_ts")
    delay_quantiles = F.percentile_approx(delay, list(quantiles.values()), accuracy)
    hourly_stats = (
        order_times.filter(F.col("create_ts") <= F.col("pay_ts"))
        .groupBy(bucket_end("create_ts", HOUR).alias("window_end"))
        .agg(F.count("*").alias("order_count"), delay_quantiles.alias("waits"))
    )
    quantile_cols = (F.col("waits")[i].alias(name) for i, name in enumerate(quantiles))
    return hourly_stats.select("window_end", "order_count", *quantile_cols)
