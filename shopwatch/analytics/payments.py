"""Reconcile the shop's payments with the payment providers' receipts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopwatch.analytics.orders import (
    PAY,
    PAYMENT_TIMEOUT,
    get_order_times,
    with_payment_status,
)
from shopwatch.functions.times import (
    HOUR,
    SECOND,
    Duration,
    bucket_end,
    elapsed,
    floor_div,
    micros,
)
from shopwatch.operators.joins import full_key_join, interval_join
from shopwatch.operators.ordered import RunningAggregate, Timeline
from shopwatch.operators.skew import salted_join

# Maximum time difference between a payment and its receipt.
TOLERANCE = "5 seconds"

# Reconciliation statuses, followed by pending payment statuses.
MATCHED = "matched"
UNMATCHED_PAY = "unmatched_pay"
UNMATCHED_RECEIPT = "unmatched_receipt"
OPEN = "open"
CLEARED = "cleared"

PAIR_COLUMNS = [
    "pay_arrival_no",
    "receipt_arrival_no",
    "tx_id",
    "order_id",
    "pay_ts",
    "pay_channel",
    "receipt_ts",
]

_TIMESTAMP_COLUMNS = ("pay_ts", "receipt_ts")
_TIMELINE_SORT_KEYS = ("ts", "is_receipt", "arrival_no")


def filter_payments(orders: DataFrame) -> DataFrame:
    """Return the order events that have a transaction ID, regardless of event type."""
    return orders.filter(F.isnotnull("tx_id"))


def match_payments(
    orders: DataFrame,
    receipts: DataFrame,
    lower: Duration = "-5 seconds",
    upper: Duration = "5 seconds",
) -> DataFrame:
    """Interval join each payment on ``tx_id`` to all receipts from `lower` to `upper` after it.

    Also supports two watermarked streams.
    """
    pairs = interval_join(
        *_prepare_join_sides(orders, receipts),
        "tx_id",
        _TIMESTAMP_COLUMNS,
        (lower, upper),
    )
    return pairs.select(PAIR_COLUMNS)


def reconcile(
    orders: DataFrame, receipts: DataFrame, tolerance: Duration | None = TOLERANCE
) -> DataFrame:
    """Full outer join payments and receipts within `tolerance` and add a match ``status``.

    If `tolerance` is None, join on ``tx_id`` only. Otherwise, also supports watermarked streams.
    """
    join_sides = _prepare_join_sides(orders, receipts)
    if tolerance is None:
        return _with_match_status(full_key_join(*join_sides, "tx_id"))
    bounds = (-micros(tolerance), micros(tolerance))
    return _with_match_status(
        interval_join(*join_sides, "tx_id", _TIMESTAMP_COLUMNS, bounds, "full")
    )


def reconcile_one_to_one(
    orders: DataFrame, receipts: DataFrame, tolerance: Duration = TOLERANCE
) -> DataFrame:
    """Like `reconcile`, but match each row at most once, leaving duplicates unmatched."""
    return _match_adjacent_rows(
        _build_transaction_timeline(orders, receipts), tolerance
    ).drop("waiting")


def match_one_to_one(events: DataFrame, tolerance: Duration = TOLERANCE) -> DataFrame:
    """Run `reconcile_one_to_one` incrementally on the unioned `align_transaction_schemas` output.

    If a transaction's last row is unmatched, it is also returned in the ``waiting`` struct so that
    a later batch can match it.
    """
    return _match_adjacent_rows(_build_timeline(events), tolerance)


def align_transaction_schemas(
    orders: DataFrame, receipts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Project payments and receipts onto a common schema. ``order_id`` is null for receipts."""
    common_columns = ("tx_id", "ts", "arrival_no")
    return (
        filter_payments(orders).selectExpr(
            *common_columns, "order_id", "STRING(NULL) AS pay_channel"
        ),
        receipts.selectExpr(*common_columns, "BIGINT(NULL) AS order_id", "pay_channel"),
    )


def _match_adjacent_rows(timeline: Timeline, tolerance: Duration) -> DataFrame:
    """Match each row to the previous row if that is an unmatched counterpart within `tolerance`.

    In a chain of consecutive match candidates, every second row completes a pair.
    """
    is_receipt = F.col("is_receipt")
    prev_row = F.col("before")
    within_tolerance = elapsed(prev_row.ts, "ts") <= micros(tolerance)
    can_match_prev = (
        F.isnotnull("tx_id") & (prev_row.is_receipt != is_receipt) & within_tolerance
    ).eqNullSafe(True)
    row_index = F.zeroifnull("rows_before")
    indexed = timeline.add(
        before=timeline.previous("order_id", "pay_channel"),
        rows_before=RunningAggregate(F.sum, F.lit(1)),
    )
    events = indexed.add(
        chain_start=RunningAggregate(F.max, F.when(~can_match_prev, row_index)),
        next_link=RunningAggregate(
            F.min, F.when(can_match_prev, row_index), ahead=True
        ),
        rows_after=RunningAggregate(F.sum, F.lit(1), ahead=True),
    ).rows
    completes_pair = can_match_prev & ((row_index - F.col("chain_start")) % 2 == 1)
    can_match_next = F.col("next_link").eqNullSafe(row_index + 1)
    current_row = F.struct(*_TIMELINE_SORT_KEYS, "order_id", "pay_channel")
    matched_row = F.when(completes_pair, prev_row)
    is_pending = ~completes_pair & F.isnull("rows_after")
    pairs = events.filter(completes_pair | ~can_match_next).select(
        "tx_id",
        F.when(is_receipt, matched_row).otherwise(current_row).alias("pay"),
        F.when(is_receipt, current_row).otherwise(matched_row).alias("receipt"),
        F.when(is_pending, F.struct(timeline.rows.drop("is_receipt").columns)).alias(
            "waiting"
        ),
    )
    prefixed_columns = [
        F.col(f"{side}.{field}").alias(f"{side}_{field}")
        for side in ("pay", "receipt")
        for field in ("arrival_no", "ts")
    ]
    flattened = pairs.select(
        "tx_id", "pay.order_id", "receipt.pay_channel", "waiting", *prefixed_columns
    )
    return _with_match_status(flattened, "waiting")


def with_nearest_counterpart(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return each payment and receipt with the time of its nearest counterpart by ``tx_id``.

    ``nearest_ts`` is that timestamp (the earlier on a tie) and ``gap`` is the absolute difference
    in microseconds. Both are null if there is no counterpart. No join is used, so duplicate keys
    do not cause row explosion.
    """
    is_receipt, ts = F.col("is_receipt"), F.col("ts")
    pay_ts = F.when(~is_receipt, ts)
    receipt_ts = F.when(is_receipt, ts)
    timeline = _build_transaction_timeline(orders, receipts)
    events = timeline.add(
        pay_before=RunningAggregate(F.max, pay_ts),
        pay_after=RunningAggregate(F.min, pay_ts, ahead=True),
        receipt_before=RunningAggregate(F.max, receipt_ts),
        receipt_after=RunningAggregate(F.min, receipt_ts, ahead=True),
    ).rows
    prev_ts = F.when(is_receipt, F.col("pay_before")).otherwise(F.col("receipt_before"))
    next_ts = F.when(is_receipt, F.col("pay_after")).otherwise(F.col("receipt_after"))
    next_is_closer = elapsed(ts, next_ts) < elapsed(prev_ts, ts)
    nearest_ts = F.when(next_is_closer, next_ts).otherwise(F.coalesce(prev_ts, next_ts))
    enriched = events.select(*timeline.rows.columns, nearest_ts.alias("nearest_ts"))
    return enriched.withColumn("gap", F.abs(elapsed("ts", "nearest_ts")))


def unmatched_payments(
    orders: DataFrame, receipts: DataFrame, tolerance: Duration = TOLERANCE
) -> DataFrame:
    """Return payments with no receipt within `tolerance`.

    ``nearest_receipt_ts`` is null if the transaction has no receipt at all.
    """
    events = with_nearest_counterpart(orders, receipts)
    return events.filter(
        ~F.col("is_receipt") & ~_is_within_tolerance(tolerance)
    ).select(
        "arrival_no",
        "tx_id",
        "order_id",
        F.col("ts").alias("pay_ts"),
        F.col("nearest_ts").alias("nearest_receipt_ts"),
    )


def unmatched_receipts(
    orders: DataFrame, receipts: DataFrame, tolerance: Duration = TOLERANCE
) -> DataFrame:
    """Return receipts with no payment within `tolerance`.

    ``nearest_pay_ts`` is null if the transaction has no payment at all.
    """
    events = with_nearest_counterpart(orders, receipts)
    return events.filter(F.col("is_receipt") & ~_is_within_tolerance(tolerance)).select(
        "arrival_no",
        "tx_id",
        "pay_channel",
        F.col("ts").alias("receipt_ts"),
        F.col("nearest_ts").alias("nearest_pay_ts"),
    )


def receipt_delay_by_channel(
    orders: DataFrame, receipts: DataFrame, tolerance: Duration = TOLERANCE
) -> DataFrame:
    """Count receipts within `tolerance` and compute exact gap quantiles per provider and hour.

    Quantiles come from a histogram with one-second buckets to avoid collecting a group's receipts.
    """
    group_keys = ["pay_channel", "window_end"]
    histogram = (
        with_nearest_counterpart(orders, receipts)
        .filter("is_receipt")
        .withColumn("window_end", bucket_end("ts", HOUR))
        .groupBy(*group_keys, floor_div(F.col("gap"), SECOND).alias("gap_s"))
        .agg(
            F.count("*").alias("receipts"),
            F.count_if(_is_within_tolerance(tolerance)).alias("matched"),
        )
    )
    known_gap_count = F.when(F.isnotnull("gap_s"), F.col("receipts")).otherwise(0)
    group_window = Window.partitionBy(group_keys)
    cumulative_histogram = histogram.withColumns(
        {
            "reached": F.sum(known_gap_count).over(group_window.orderBy("gap_s")),
            "total": F.sum(known_gap_count).over(group_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("reached") * 100 >= F.col("total") * percent, F.col("gap_s"))
        )

    return cumulative_histogram.groupBy(group_keys).agg(
        F.sum("receipts").alias("receipt_count"),
        F.sum("matched").alias("matched_count"),
        F.sum(F.col("receipts") - known_gap_count).alias("unknown_count"),
        percentile(50).alias("median_gap_s"),
        percentile(95).alias("p95_gap_s"),
        F.max("gap_s").alias("max_gap_s"),
    )


def build_settlement_ledger(
    orders: DataFrame,
    receipts: DataFrame,
    timeout: Duration = PAYMENT_TIMEOUT,
    tolerance: Duration = TOLERANCE,
) -> DataFrame:
    """Return each order's payment status and transaction counts.

    Counts all payment transactions, those with a receipt, and those with one within `tolerance`.
    """
    events = with_nearest_counterpart(
        orders.filter(F.col("event_type") == PAY), receipts
    )
    confirmation_counts = (
        events.filter(~F.col("is_receipt"))
        .groupBy("order_id", "tx_id")
        .agg(F.min("gap").alias("gap"))
        .groupBy("order_id")
        .agg(
            F.count("*").alias("tx_count"),
            F.count("gap").alias("confirmed_count"),
            F.count_if(_is_within_tolerance(tolerance)).alias("prompt_count"),
        )
    )
    statuses = with_payment_status(get_order_times(orders), timeout)
    return statuses.join(confirmation_counts, "order_id", "left").fillna(0)


def duplicate_payments(orders: DataFrame) -> DataFrame:
    """Find payments whose order has multiple transactions or whose transaction spans orders."""
    payments = filter_payments(orders).filter(F.col("event_type") == PAY)
    pairs = payments.groupBy("order_id", "tx_id").agg(
        F.count("*").alias("pay_rows"), F.min("ts").alias("first_pay_ts")
    )
    pairs_with_counts = pairs
    count_col_by_key = {"order_id": "order_tx_count", "tx_id": "tx_order_count"}
    for key, count_col in count_col_by_key.items():
        duplicate_keys = (
            pairs.groupBy(key)
            .agg(F.count("*").alias(count_col))
            .filter(F.col(count_col) > 1)
        )
        pairs_with_counts = salted_join(
            pairs_with_counts, duplicate_keys, [key], "left", like=payments
        )
    count_cols = list(count_col_by_key.values())
    return (
        pairs_with_counts.dropna("all", subset=count_cols)
        .fillna(1, count_cols)
        .select(*pairs.columns, *count_cols)
    )


def find_pending_payments(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return payments whose transaction has no receipt, with status ``open``."""
    receipt_tx_ids = receipts.select("tx_id").distinct()
    return salted_join(
        filter_payments(orders), receipt_tx_ids, ["tx_id"], "left_anti"
    ).select(
        "arrival_no",
        "order_id",
        "tx_id",
        F.col("ts").alias("pay_ts"),
        F.lit(OPEN).alias("status"),
        F.lit(None).cast("timestamp").alias("receipt_ts"),
        F.lit(None).cast("string").alias("pay_channel"),
    )


def find_cleared_payments(pending: DataFrame, receipts: DataFrame) -> DataFrame:
    """Join open `find_pending_payments` rows to their earliest receipt and mark them cleared."""
    first_receipt = F.min(F.struct("ts", "arrival_no", "pay_channel")).alias("receipt")
    open_payments = pending.filter(F.col("status") == OPEN)
    cleared = salted_join(
        open_payments, receipts.groupBy("tx_id").agg(first_receipt), ["tx_id"]
    )
    receipt = F.col("receipt")
    return cleared.withColumns(
        {
            "status": F.lit(CLEARED),
            "receipt_ts": receipt.ts,
            "pay_channel": receipt.pay_channel,
        }
    ).select(pending.columns)


def _prepare_join_sides(
    orders: DataFrame, receipts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
        return df.withColumnsRenamed(
            {"arrival_no": f"{prefix}_arrival_no", "ts": f"{prefix}_ts"}
        )

    return prefix_columns(
        filter_payments(orders).drop("event_type"), "pay"
    ), prefix_columns(receipts, "receipt")


def _build_transaction_timeline(orders: DataFrame, receipts: DataFrame) -> Timeline:
    aligned_payments, aligned_receipts = align_transaction_schemas(orders, receipts)
    return _build_timeline(aligned_payments.unionByName(aligned_receipts))


def _build_timeline(events: DataFrame) -> Timeline:
    flagged_events = events.withColumn("is_receipt", F.isnull("order_id"))
    return Timeline.of(flagged_events, ["tx_id"], _TIMELINE_SORT_KEYS)


def _is_within_tolerance(tolerance: Duration) -> Column:
    return (F.col("gap") <= micros(tolerance)).eqNullSafe(True)


def _with_match_status(pairs: DataFrame, *extra_columns: str) -> DataFrame:
    status = (
        F.when(F.isnull("receipt_ts"), UNMATCHED_PAY)
        .when(F.isnull("pay_ts"), UNMATCHED_RECEIPT)
        .otherwise(MATCHED)
    )
    return pairs.select(*PAIR_COLUMNS, status.alias("status"), *extra_columns)
