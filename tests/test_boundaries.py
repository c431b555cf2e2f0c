"""Boundary tests for the catalog queries, using small inputs and hand-computed expected results.

All rows, including IP addresses, are synthetic. Times are offsets from `T0`, in seconds.
"""

from datetime import UTC, date, datetime
from itertools import count
from typing import NamedTuple

import pyarrow as pa
import pytest

from shopwatch.plans.catalog import QUERIES
from tests import odd_data
from tests.support import (
    T0,
    sort_rows,
    collect_rows,
    run_in_parallel,
    get_selected_names,
)

HOUR, DAY = 3600, 86_400
JAN_1, JAN_2 = date(2024, 1, 1), date(2024, 1, 2)


class Case(NamedTuple):
    rows: list[tuple[str, dict]]
    """(table name, row) pairs in arrival order. Arrival numbers start at zero for each table."""
    expected: list[tuple]
    where: str = "true"


def make_row(table_name: str, offset_s: float, **fields) -> tuple[str, dict]:
    return table_name, {
        "epoch_s": T0 + int(offset_s),
        "epoch_ms": round((T0 + offset_s) * 1000),
        **fields,
    }


def action_row(offset_s, item=1, user=1, behavior="pv", category=1):
    fields = {"user_id": user, "item_id": item, "category_id": category}
    return make_row("user_actions", offset_s, behavior=behavior, **fields)


def click(offset_s, user=1, ad=1, province="north"):
    return make_row("ad_clicks", offset_s, user_id=user, ad_id=ad, province=province)


def login(offset_s, event_type, user=1, ip="a"):
    return make_row(
        "login_events", offset_s, user_id=user, ip=ip, event_type=event_type
    )


def order(offset_s, event_type, order_id=1, tx=None):
    return make_row(
        "order_events", offset_s, order_id=order_id, event_type=event_type, tx_id=tx
    )


def receipt(offset_s, tx, channel="card"):
    return make_row("pay_receipts", offset_s, tx_id=tx, pay_channel=channel)


def message(offset_s, behavior, user="u", channel="store", **extra_fields):
    return make_row(
        "app_marketing",
        offset_s,
        user_id=user,
        behavior=behavior,
        channel=channel,
        **extra_fields,
    )


def access_log_row(offset_s, url="/", ip="a"):
    log_time = f"{datetime.fromtimestamp(T0 + offset_s, UTC):%d/%m/%Y:%H:%M:%S}"
    return make_row("access_log", offset_s, line=f"{ip} - - {log_time} +0000 GET {url}")


def review(offset_s, user, abusive):
    return make_row("account_reviews", offset_s, user_id=user, abusive=abusive)


def rows_for_all_feeds(*offsets):
    return [
        row
        for t in offsets
        for row in (
            action_row(t),
            click(t),
            login(t, "fail"),
            order(t, "pay"),
            receipt(t, "x"),
        )
        + (message(t, "CLICK"), access_log_row(t))
    ]


FEEDS = [table_name for table_name, _ in rows_for_all_feeds(0)]
BUSY_HOURS = [hour for hour in range(5 * 24) if hour // 24 != 2 and hour != 30]

CASES = {
    "traffic_alarms": Case(
        [action_row(hour * HOUR) for hour in BUSY_HOURS] * 60
        + [action_row(5 * HOUR)] * 60
        + [action_row(6 * HOUR)] * 61
        + [action_row(-T0)],
        [
            (7 * HOUR, 121, 60, "surge", 1),
            (31 * HOUR, 0, 60, "drop", 1),
            (3 * DAY, 0, 1440, "drop", 24),
        ],
    ),
    "late_rows_by_wait": Case(
        rows_for_all_feeds(100, 100, 95, 94),
        [
            (feed, *stats)
            for feed in FEEDS
            for stats in [(0, 2, 0.5), (5, 1, 0.25), (60, 0, 0)]
        ],
        "wait_s <= 60",
    ),
    "feed_silences": Case(
        rows_for_all_feeds(3601, 0, 1800), [(feed, 1800, 3601, 1801) for feed in FEEDS]
    ),
    "repeated_rows_audit": Case(
        [*rows_for_all_feeds(0, 0, 1, 2), message(0, "CLICK", arrival_no=0)],
        [(feed, JAN_1, 4, 1, 0.25) for feed in FEEDS],
    ),
    "feed_disorder_audit": Case(
        [login(t, "fail") for t in (HOUR, 3595, 3594, 3540, 3539)]
        + [action_row(1), action_row(0), access_log_row(0)],
        [
            ("login_events", HOUR, 4, 3, 1, 61),
            ("login_events", 2 * HOUR, 1, 0, 0, 0),
            ("user_actions", HOUR, 2, 1, 0, 1),
        ],
    ),
    "click_province_hoppers": Case(
        [
            click(0),
            click(1, province=""),
            click(599, province="south"),
            click(1199),
            click(1200),
        ],
        [(1, JAN_1, 1, 599)],
    ),
    "hot_urls_report": Case(
        [access_log_row(0, "/b"), access_log_row(4, "/a"), access_log_row(5, "/b")],
        [(5, "2024-01-01 00:00:05\nNo1: url=/a views=1\nNo2: url=/b views=1")],
        f"unix_seconds(window_end) < {T0 + 10}",
    ),
    "hot_items_per_category": Case(
        [action_row(0, item) for item in (9, 9, 4, 3, 2)]
        + [action_row(3599, 9, category=2), action_row(HOUR, 4)],
        [(HOUR, 1, 1, 9, 2, 5), (HOUR, 1, 2, 2, 1, 5), (HOUR, 1, 3, 3, 1, 5)]
        + [(HOUR, 2, 1, 9, 1, 1), (2 * HOUR, 1, 1, 4, 1, 1)],
    ),
    "hot_items_by_visitors": Case(
        [click(9, user=1), click(9, user=2), click(DAY, user=3)] * 100
        + [click(DAY - 1, user=1), click(DAY, user=3)]
        + [
            action_row(0, 5, user=1),
            action_row(0, 7, user=2),
            action_row(0, 7, user=3),
            *[action_row(0, 6, user=2)] * 4,
        ],
        [(300, 1, 7, 2, 2), (300, 2, 6, 1, 4)],
        f"unix_seconds(window_end) < {T0 + 600}",
    ),
    "hot_item_spells": Case(
        [
            action_row(0, 4),
            action_row(10, 1),
            action_row(10, 2),
            action_row(10, 3),
            action_row(3604, 4),
            action_row(3604, 4),
        ],
        [(4, 5, 10, 1, 1), (4, 3605, 7200, 1, 2), (3, 15, 3600, 3, 1)]
        + [(1, 15, 3610, 1, 1), (2, 15, 3610, 2, 1)],
    ),
    "rising_items": Case(
        [
            action_row(0, 2),
            action_row(0, 1),
            action_row(HOUR, 1),
            *[action_row(HOUR, 2)] * 3,
            action_row(3 * HOUR, 2),
        ],
        [(HOUR, 1, 1, 1, 0, 1), (HOUR, 2, 2, 1, 0, 1)]
        + [(2 * HOUR, 1, 2, 3, 1, 2), (4 * HOUR, 1, 2, 1, 0, 1)],
    ),
    "hot_pages": Case(
        [
            access_log_row(4, url)
            for url in ("/a?x.css", "/a#top", "/B", "/s.CSS?v=1", "?q", "/json")
        ],
        [
            (window_end, *ranking)
            for window_end in range(5, 601, 5)
            for ranking in [(1, "/a", 2), (2, "/B", 1)]
        ]
        + [(window_end, 3, "/json", 1) for window_end in range(5, 601, 5)],
    ),
    "client_peak_rates": Case(
        [
            access_log_row(4),
            access_log_row(599, "/x"),
            access_log_row(4, ip="b"),
            access_log_row(600, ip="b"),
            access_log_row(0, ip=""),
        ],
        [("a", 2, 2, 2, 600), ("b", 2, 1, 1, 5)],
    ),
    "visitor_retention": Case(
        [action_row(0), action_row(DAY - 1, user=2), action_row(2 * DAY)]
        + [action_row(0, user=3, behavior="buy"), action_row(DAY, user=3)],
        [(JAN_1, 0, 2, 2, 1), (JAN_1, 2, 1, 2, 0.5), (JAN_2, 0, 1, 1, 1)],
    ),
    "purchase_funnel": Case(
        [
            action_row(0, user=user, behavior=behavior)
            for user, steps in enumerate(
                ["pv x cart buy", "cart pv buy", "pv buy cart", "cart"]
            )
            for behavior in steps.split()
        ],
        [(1, 3, 2, 1, 1 / 3)],
    ),
    "items_bought_together": Case(
        [
            action_row(0, item, user, "buy")
            for user, basket in enumerate([(1, 2, 3, 4), (1, 2), (1, 5, 5), (6,)])
            for item in basket
        ],
        [(1, 2, 2, 3, 2, 2 / 3, 4 / 3), (2, 1, 2, 2, 3, 1, 4 / 3)],
    ),
    "marketing_reach": Case(
        [message(0, None, channel="a", arrival_no=0)] * 2
        + [message(1, None, channel=None)]
        + [message(2, "UNINSTALL", "v"), message(3, "CLICK", None)],
        [
            (JAN_1, grain, channel, None, 1, 1)
            for grain in ("both", "channel")
            for channel in ("a", None)
        ]
        + [(JAN_1, "behavior", None, None, 2, 1), (JAN_1, "total", None, None, 2, 1)],
    ),
    "marketing_channel_funnel": Case(
        [
            message(0, step)
            for step in ("DOWNLOAD", "CLICK", "INSTALL", "DOWNLOAD", "UNINSTALL")
        ]
        + [message(0, "CLICK", "v", None), message(0, "INSTALL", "w")]
        + [
            message(1, step, "v")
            for step in ("CLICK", "DOWNLOAD", "INSTALL", "UNINSTALL")
        ],
        [("store", 1, 1, 0, 0), (None, 1, 1, 1, 1)],
    ),
    "install_attribution": Case(
        [
            message(0, "INSTALL"),
            message(0, "CLICK"),
            message(0, "CLICK", channel="mail"),
        ]
        + [message(DAY, "INSTALL"), message(DAY + 0.001, "INSTALL")],
        [
            (0, "u", 0, None, None),
            (3, "u", DAY, 0, "mail"),
            (4, "u", DAY + 0.001, None, None),
        ],
    ),
    "app_install_state": Case(
        [
            message(5, "INSTALL"),
            message(5, "UNINSTALL", channel="mail"),
            message(1, "INSTALL"),
        ]
        + [
            message(5, "INSTALL", arrival_no=0),
            message(9, "CLICK"),
            message(0.5, "INSTALL", "v"),
        ],
        [("u", False, "mail", 5, 2), ("v", True, "store", 0.5, 1)],
    ),
    "top_ads_by_province": Case(
        [click(0)] * 99
        + [click(0, province=None)] * 2
        + [click(0, 2, ad) for ad in (1, 4, 3, 2)],
        [
            (HOUR, "north", 1, 1, 100, 2),
            (HOUR, "north", 2, 2, 1, 1),
            (HOUR, "north", 3, 3, 1, 1),
        ]
        + [(HOUR, None, 1, 1, 1, 1)],
    ),
    "ad_click_fraud_summary": Case(
        [click(DAY - 1)] * 100 + [click(DAY)] + [click(0, user=2)] * 150,
        [(1, JAN_1, 250, 2, 200, 50, 1, 0.2), (1, JAN_2, 1, 1, 1, 0, 0, 0)],
    ),
    "click_cap_backtest": Case(
        [click(0, user) for user in (1, 1, 1, 2, 2, 3, 4, 4)]
        + [
            review(0, 1, 0),
            review(0, 1, 1),
            review(0, 2, 1),
            review(1, 2, 0),
            review(2, 2, None),
        ]
        + [review(0, 3, 1), review(0, 9, 1)],
        [
            (1, 4, 3, 1, 1, 0.5, 0.5),
            (2, 1, 1, 1, 0, 1, 0.5),
            (200, 0, 0, 0, 0, None, 0),
        ],
        "cap NOT BETWEEN 3 AND 199",
    ),
    "ad_purchase_attribution": Case(
        [click(0, ad=2), click(0)]
        + [action_row(t, behavior="buy") for t in (-1, 0, HOUR, HOUR + 1)],
        [(1, 1, 2, 1, 1), (2, 1, 0, 0, 0)],
    ),
    "login_success_after_failures": Case(
        [login(t, "fail") for t in (0, 1, 500)]
        + [
            login(560, "success"),
            login(600, "fail"),
            login(602, "fail"),
            login(603, "success"),
        ]
        + [login(700, "fail"), login(700, "fail"), login(761, "success")]
        + [login(800, event_type) for event_type in ("fail", "fail", None, "success")],
        [(3, 1, "a", 560, 0, 3)],
    ),
    "new_address_logins_job": Case(
        [login(5, "success", ip=ip) for ip in "babc"]
        + [login(0, "success"), login(1, "fail", ip="c"), login(9, "success", 2, "d")],
        [(0, 1, "b", 5, "a", 0, 1), (3, 1, "c", 5, "b", 5, 2)],
    ),
    "password_spray_addresses": Case(
        [login(59, "fail", user) for user in [0, *range(9)]]
        + [
            login(599, "fail", 9),
            login(100, "success", 10),
            login(59, "fail", 10, "b"),
        ],
        [(600, "a", 10, 11, 1)],
    ),
    "user_risk_daily": Case(
        [click(0)] * 102
        + [click(0, ad=2)] * 100
        + [login(t, "fail") for t in (DAY - 1, DAY, DAY + 2)]
        + [action_row(0), action_row(DAY, behavior="buy"), action_row(2 * DAY)],
        [(1, JAN_1, 1, 2, 0, 1, 0), (1, JAN_2, 0, 0, 1, 0, 1)],
    ),
    "open_orders_by_minute": Case(
        [order(0, "create"), order(1, "create", 2), order(120, "pay", 2)]
        + [order(60, "create", 3), order(60, "pay", 3), order(60, "pay", 4)],
        [(minute * 60, 2 if minute == 1 else 1, 1) for minute in range(15)],
    ),
    "order_alerts": Case(
        [order(0, "create", order_id) for order_id in (1, 2, 3, 4, 5)]
        + [
            order(899, "pay", 1),
            order(900, "pay", 2),
            order(-1, "pay", 3),
            order(0, "pay", 4),
        ],
        [(2, "timeout", 900), (2, "paid_late", 900), (3, "pay_without_create", -1)]
        + [(5, "timeout", 900)],
    ),
    "reconcile_one_to_one_job": Case(
        [
            order(0, "pay", 1, "x"),
            order(1, "pay", 2, "x"),
            receipt(6, "x"),
            receipt(6, "x"),
        ]
        + [order(12, "pay", 3, "x")],
        [
            (0, None, "x", 1, 0, None, None, "unmatched_pay"),
            (1, 0, "x", 2, 1, "card", 6, "matched"),
            (None, 1, "x", None, None, "card", 6, "unmatched_receipt"),
            (2, None, "x", 3, 12, None, None, "unmatched_pay"),
        ],
    ),
    "unmatched_receipts": Case(
        [order(0, "refund", tx="x"), order(12, "pay", tx="x")]
        + [receipt(5, "x"), receipt(6, "x"), receipt(7, "x"), receipt(0, None)],
        [(1, "x", "card", 6, 0), (3, None, "card", 0, None)],
    ),
    "receipt_delay_by_channel": Case(
        [order(0, "pay", tx="x"), receipt(0, "y"), receipt(0, None, None)]
        + [receipt(delay, "x") for delay in range(1, 21)],
        [("card", HOUR, 21, 5, 1, 10, 19, 20), (None, HOUR, 1, 0, 1, None, None, None)],
    ),
    "duplicate_payments": Case(
        [order(t, "pay", 1, tx) for t, tx in [(3, "x"), (2, "x"), (4, "y")]]
        + [
            order(5, "pay", 2, "y"),
            *[order(6, "pay", 3, "z")] * 2,
            order(7, "refund", 4, "z"),
        ],
        [(1, "x", 2, 2, 2, 1), (1, "y", 1, 4, 2, 2), (2, "y", 1, 5, 1, 2)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, few_state_stores, tmp_path_factory):
    schemas = {name: table.schema for name, table in odd_data.tables().items()}
    data_dirs = {
        name: tmp_path_factory.mktemp(name) for name in get_selected_names(request)
    }

    def build_table(rows: list[tuple[str, dict]], table_name: str) -> pa.Table:
        arrival_numbers = count()
        records = [
            {"arrival_no": next(arrival_numbers), **fields}
            for name, fields in rows
            if name == table_name
        ]
        return pa.Table.from_pylist(records, schemas[table_name])

    def run_query(name: str) -> list[tuple]:
        tables = {
            table_name: build_table(CASES[name].rows, table_name)
            for table_name in schemas
        }
        result_df = QUERIES[name](
            spark, str(odd_data.write_tables(data_dirs[name], tables))
        )
        return collect_rows(result_df.filter(CASES[name].where))

    return run_in_parallel(run_query, data_dirs)


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(name, results):
    assert results[name].result() == sort_rows(CASES[name].expected)
