"""Test business rule boundary conditions with handwritten rows."""

import pytest
from pyspark.sql import functions as F

from shopwatch.analytics import (
    ads,
    items,
    logins,
    marketing,
    orders,
    payments,
    shoppers,
    traffic,
    weblog,
)
from shopwatch.functions.times import HOUR, bucket_end
from shopwatch.sinks.reports import format_ranking_report
from tests.support import make_events, collect_rows


def make_actions(spark, *rows):
    return make_events(spark, "user_id long, item_id long, behavior string", rows)


def bitmap_count(views):
    set_bits = (
        traffic.with_bitmap_offset(views, bits=64)
        .select(bucket_end("ts", HOUR), "bit")
        .distinct()
    )
    return collect_rows(traffic.bitmap_visitors(set_bits.toDF("window_end", "bit")))


def create_login_events(spark, *rows):
    events = make_events(spark, "user_id long, event_type string", rows)
    return events.withColumn("ip", F.lit("192.0.2.1"))


def make_failed_login_rows(*times, user=1):
    return [(user, "fail", time) for time in times]


def create_order_and_receipt_events(spark, payment_events, receipt_events):
    order_rows = [(1, "pay", *row) for row in payment_events]
    receipt_rows = [("card", *row) for row in receipt_events]
    return (
        make_events(
            spark, "order_id long, event_type string, tx_id string", order_rows
        ),
        make_events(spark, "pay_channel string, tx_id string", receipt_rows),
    )


def test_page_views_exclude_window_end_and_non_view_events(spark):
    df = make_actions(
        spark, (1, 1, "pv", 3599), (1, 1, "pv", 3600), (1, 1, "PV", 0), (1, 1, None, 0)
    )
    assert collect_rows(traffic.page_views(df)) == [(3600, 1), (7200, 1)]


def test_bitmap_counts_colliding_users_once(spark):
    df = make_actions(spark, (10, 1, "pv", 0), (23, 1, "pv", 1))
    assert collect_rows(traffic.unique_visitors(df)) == [(3600, 2)]
    assert bitmap_count(df) == [(3600, 1)]
    assert collect_rows(traffic.count_running_unique_visitors(df, bits=64), "uv") == [
        (1,),
        (1,),
    ]


def test_saturated_bitmap_counts_all_bits(spark):
    df = make_actions(spark, *((user, 1, "pv", 0) for user in range(1000)))
    assert bitmap_count(df) == [(3600, 64)]


def test_running_visitor_count_is_emitted_even_when_unchanged(spark):
    df = make_actions(
        spark, (1, 1, "pv", 0), (1, 1, "pv", 0), (2, 1, "pv", 0), (2, 1, "pv", 3600)
    )
    result = traffic.count_running_unique_visitors(df)
    assert collect_rows(result, "arrival_no", "uv") == [(0, 1), (1, 1), (2, 2), (3, 1)]


def test_ranking_report_lists_tied_items_by_id(spark):
    df = make_actions(spark, *((1, item, "pv", 0) for item in (40, 30, 20, 10, 40)))
    report = format_ranking_report(
        items.hot_items(df, slide="1 hour"), "item_id", "item"
    )
    lines = ["No1: item=40 views=2", "No2: item=10 views=1", "No3: item=20 views=1"]
    assert collect_rows(report) == [(3600, "\n".join(["2024-01-01 01:00:00", *lines]))]


@pytest.mark.parametrize(("clock", "counted_in"), [(660, [(600,)]), (661, [])])
def test_late_request_is_counted_only_in_open_windows(spark, clock, counted_in):
    requests = make_events(spark, "url string", [("/new", clock), ("/late", 0)])
    ranking = weblog.hot_urls(weblog.with_max_event_time(requests), grace="61 seconds")
    assert collect_rows(ranking.filter("url = '/late'"), "window_end") == counted_in
    num_revised_windows = len(counted_in)
    assert collect_rows(weblog.find_late_requests(requests)) == [
        (1, "/late", 0, clock, num_revised_windows, 120 - num_revised_windows)
    ]


def test_session_continues_when_inactivity_equals_gap(spark):
    df = make_actions(spark, (1, 1, "pv", 0), (1, 1, "buy", 1800), (1, 1, None, 3601))
    assert collect_rows(shoppers.user_sessions(df)) == [
        (1, 0, 1800, 2, 1, 1),
        (1, 3601, 3601, 1, 0, 0),
    ]


def test_shopping_patterns_accept_custom_keys_conditions_and_timeouts(spark):
    df = make_actions(
        spark,
        (1, 1, "fav", 0),
        (1, 2, "cart", 9),
        (1, 3, "fav", 20),
        (1, 3, "cart", 30),
    )
    pattern = (
        "10 seconds",
        ["user_id"],
        F.col("behavior") == "fav",
        F.col("behavior") == "cart",
    )
    assert collect_rows(
        shoppers.find_direct_purchases(df, *pattern), "view_ts", "buy_ts"
    ) == [(0, 9)]
    timeouts = shoppers.cart_timeouts(df, *pattern)
    assert collect_rows(timeouts, "cart_ts", "status") == [
        (0, "matched"),
        (20, "timeout"),
    ]


def test_exclude_uninstalls_keeps_null_behavior(spark):
    df = make_events(
        spark, "behavior string", [("UNINSTALL", 0), ("uninstall", 0), (None, 0)]
    )
    assert collect_rows(marketing.exclude_uninstalls(df), "behavior") == [
        (None,),
        ("uninstall",),
    ]


def test_click_cap_applies_per_ad_and_resets_at_midnight(spark):
    rows = [(1, 1, time) for time in (3, 2, 1, 0, 86_400)] + [(1, 2, 4), (1, 2, 5)]
    clicks = make_events(spark, "user_id long, ad_id long", rows)
    assert collect_rows(ads.cap_daily_clicks(clicks, 2), "ts") == [
        (0,),
        (1,),
        (4,),
        (5,),
        (86_400,),
    ]
    warnings = ads.click_blacklist(clicks, 2)
    assert collect_rows(warnings, "ad_id", "ts", "message") == [
        (1, 2, "Click over 2 times today")
    ]


def test_consecutive_failure_gap_is_exclusive(spark, either_plan):
    warnings = logins.consecutive_failures(
        create_login_events(spark, *make_failed_login_rows(0, 1, 2, 4))
    )
    assert collect_rows(warnings, "first_fail_ts", "last_fail_ts") == [(0, 1), (1, 2)]


def test_non_failure_event_resets_consecutive_failures(spark):
    df = create_login_events(spark, *make_failed_login_rows(0, 1), (1, None, 0.5))
    assert collect_rows(logins.consecutive_failures(df)) == []


def test_failure_pattern_matches_across_users_only_when_unkeyed(spark):
    df = create_login_events(
        spark, *make_failed_login_rows(0), *make_failed_login_rows(1, user=2)
    )
    assert collect_rows(logins.failure_pattern(df)) == []
    assert collect_rows(
        logins.failure_pattern(df, keys=()), "user_id", "last_user_id"
    ) == [(1, 2)]


@pytest.mark.parametrize(
    ("rows", "bursts"),
    [
        (make_failed_login_rows(0, 1, 2, 3, 4), [(1, 0, 2, 3), (1, 3, 4, 2)]),
        ([*make_failed_login_rows(0, 1), (1, "success", 2)], []),
        ([*make_failed_login_rows(0, 1), (1, "success", 3)], [(1, 0, 1, 2)]),
        (
            [
                *make_failed_login_rows(0, 1),
                (1, None, 1),
                *make_failed_login_rows(1, 3),
            ],
            [(1, 1, 3, 2)],
        ),
    ],
)
def test_detect_failure_bursts(spark, rows, bursts):
    assert (
        collect_rows(logins.failure_bursts(create_login_events(spark, *rows))) == bursts
    )


def test_burst_windows_stay_aligned_over_hours_of_continuous_failures(spark):
    bursts = logins.failure_bursts(
        create_login_events(spark, *make_failed_login_rows(*range(30_000)))
    )
    assert collect_rows(bursts) == [
        (1, start, start + 2, 3) for start in range(0, 30_000, 3)
    ]


@pytest.mark.parametrize(
    ("rows", "per_create", "status", "verdict", "history"),
    [
        ([("create", 0), ("pay", 899)], ["paid"], "paid", ["paid"], ["paid"]),
        ([("pay", 0), ("create", 0)], ["paid"], "paid", ["paid"], ["paid"]),
        (
            [("create", 0), ("pay", 900)],
            ["timeout"],
            "paid_late",
            ["paid"],
            ["timeout", "paid_late"],
        ),
        (
            [("create", 0), ("refund", 1)],
            ["timeout"],
            "timeout",
            ["timeout"],
            ["timeout"],
        ),
        ([("pay", 0)], [], "pay_without_create", [], ["pay_without_create"]),
        (
            [("pay", 0), ("create", 1)],
            ["timeout"],
            "paid",
            [],
            ["pay_without_create", "paid"],
        ),
    ],
)
def test_order_status_rules_at_payment_deadline(
    spark, rows, per_create, status, verdict, history
):
    def collect_statuses(df, *sort_cols):
        return [row[-1] for row in collect_rows(df, *sort_cols, "status")]

    order_events = make_events(spark, "event_type string", rows).withColumn(
        "order_id", F.lit(1)
    )
    order_times = orders.get_order_times(order_events)
    assert collect_statuses(orders.order_timeouts(order_events)) == per_create
    assert collect_statuses(orders.with_payment_status(order_times)) == [status]
    assert collect_statuses(orders.get_status_at_deadline(order_times)) == verdict
    assert collect_statuses(orders.build_status_history(order_times), "step") == history


def test_receipt_tolerance_bounds_are_inclusive(spark):
    receipts = [("a", 4), ("b", 5), ("c", 15), ("d", 16)]
    feeds = create_order_and_receipt_events(
        spark, [(tx_id, 10) for tx_id in "abcd"], receipts
    )
    assert collect_rows(payments.match_payments(*feeds), "tx_id") == [("b",), ("c",)]
    unmatched = payments.unmatched_payments(*feeds)
    assert collect_rows(unmatched, "tx_id", "nearest_receipt_ts") == [
        ("a", 4),
        ("d", 16),
    ]
    assert (
        collect_rows(payments.reconcile(*feeds, tolerance=None), "status")
        == [("matched",)] * 4
    )


def test_nearest_receipt_breaks_ties_by_earliest_timestamp(spark):
    feeds = create_order_and_receipt_events(
        spark, [("a", 100)], [("a", 110), ("a", 90)]
    )
    assert collect_rows(payments.unmatched_payments(*feeds), "nearest_receipt_ts") == [
        (90,)
    ]


def test_reconcile_one_to_one_matches_latest_pending_row_once(spark, either_plan):
    feeds = create_order_and_receipt_events(
        spark, [("a", 0), ("a", 1), ("a", 3)], [("a", 2), ("a", 4), ("a", 5)]
    )
    result = payments.reconcile_one_to_one(*feeds)
    assert collect_rows(result, "pay_ts", "receipt_ts") == [
        (None, 5),
        (0, None),
        (1, 2),
        (3, 4),
    ]
