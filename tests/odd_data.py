"""Small raw tables with far more edge cases than production data.

All data, including IP addresses and corrupted lines, is synthetic. A few keys share a few
timestamps spaced at the rule thresholds, so ties and exact boundary values are common.
"""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import T0

_TIMESTAMPS = [
    T0 + offset
    for offset in (-900, -3, 0, 5, 60, 600, 897, 900, 1800, 3600, 5400, 86_400)
]
_EXTREME_TIMESTAMPS = [0, 253_402_200_000]
_IDS = [7, 7, 7, 7, 7, 10, 23, 99, -5, 0, 2**63 - 1, -(2**63)]
_URLS = [
    "/",
    "/",
    "/",
    "/a",
    "/A",
    "/a?x=1",
    "/a#top",
    "?q",
    "/s.CSS",
    "/s.js?v=2",
    "/é",
    "/😀",
    "/\uffee",
]
_BAD_NUMBERS = [
    "",
    "x",
    "1.0",
    "1e3",
    "+",
    "--1",
    "1 2",
    "١",
    "5\x7f",
    "5\u2028",
    str(2**63),
]
_BAD_TIMES = ["-1", "253402300800", "1704067200000"]
_BAD_LOG_TIMES = [
    "30/02/2024:00:00:00",
    "[01/01/2024:00:00:00",
    "1/1/2024:00:00:00",
    "01/01/2024:24:00:00",
    "01/01/2024:00:00:60",
    "01/13/2024:00:00:00",
]


def tables(seed: int = 0, extremes: bool = True) -> dict[str, pa.Table]:
    """Generate all raw tables. With `extremes`, include events dated 1970 and 9999."""
    return _ShopDataGenerator(seed, extremes).tables()


def write_tables(data_dir: Path, tables_by_name: dict[str, pa.Table]) -> Path:
    for name, table in tables_by_name.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return data_dir


class _ShopDataGenerator:
    def __init__(self, seed: int, extremes: bool) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.moments = _TIMESTAMPS + (_EXTREME_TIMESTAMPS if extremes else [])
        self.csv_feeds = {
            "user_actions": (self.action, 900),
            "ad_clicks": (self.click, 900),
            "login_events": (self.login, 700),
            "order_events": (self.order_event, 500),
            "pay_receipts": (self.receipt, 250),
        }

    def tables(self) -> dict[str, pa.Table]:
        rows = {
            name: self.feed(row_factory, num_rows)
            for name, (row_factory, num_rows) in self.csv_feeds.items()
        }
        messages = self.feed(self.message, 400)
        rows["app_marketing"] = [
            row for row in messages for _ in range(self.pick([1, 1, 1, 2]))
        ]
        rows["access_log"] = self.feed(self.log_line, 500)
        rows["feed_lines"] = self.feed(self.delivered_line, 700, nullable={"line"})
        rows["events"] = [self.event(index) for index in range(200)]
        rows["account_reviews"] = [self.review() for _ in range(30)]
        return {name: pa.Table.from_pylist(records) for name, records in rows.items()}

    def feed(
        self, row_factory, num_rows: int, nullable: set[str] | None = None
    ) -> list[dict]:
        timestamps = [self.time() for _ in range(num_rows)]
        timestamps.sort(
            key=lambda epoch_s: epoch_s + self.pick([0] * 8 + [3, 70, 650, 4000])
        )
        rows, arrival_no = [], -40
        for epoch_s in timestamps:
            arrival_no += self.pick([1] * 20 + [5, 2**23, 2**45])
            row = row_factory(epoch_s)
            for column in sorted(nullable or row):
                row[column] = None if self.rarely(0.01) else row[column]
            rows.append({"arrival_no": arrival_no, **row})
        return rows

    def rarely(self, probability: float = 0.05) -> bool:
        return self.random.random() < probability

    def time(self) -> int:
        return self.pick(self.moments) + self.pick([0, 0, 1, 2, 3, 4, 5, 6])

    def id(self, num_extra_ids: int) -> int:
        return (
            self.pick(_IDS)
            if self.rarely(0.6)
            else 100 + self.random.randrange(num_extra_ids)
        )

    def text(self, *values: str) -> str:
        value = self.pick(values)
        dirty_values = [
            f" {value}\t",
            f"\x01{value}",
            value.swapcase(),
            f"{value}\xa0",
            "",
            " ",
        ]
        return self.pick(dirty_values) if self.rarely(0.1) else value

    def transaction(self) -> str:
        return self.text("hot", *(f"t{self.random.randrange(60)}" for _ in range(2)))

    def action(self, epoch_s: int) -> dict:
        return {
            "user_id": self.id(20),
            "item_id": self.id(5),
            "category_id": self.pick([1, 2, 3]),
            "behavior": self.text("pv", "pv", "pv", "cart", "buy", "fav"),
            "epoch_s": epoch_s,
        }

    def click(self, epoch_s: int) -> dict:
        return {
            "user_id": self.pick([7, self.id(10)]),
            "ad_id": self.pick([1, 1, 1, 1, 1, 1, 2, 3, 4]),
            "province": self.text("north", "süd", "far west"),
            "city": self.text("alpha", '"beta"'),
            "epoch_s": epoch_s,
        }

    def login(self, epoch_s: int) -> dict:
        user_id = self.id(40)
        event_type = self.text("fail", "fail", "fail", "fail", "success")
        host = (
            (user_id + self.pick([0, 1])) % 250
            if "success" in event_type
            else self.pick([1, 2])
        )
        return {
            "user_id": user_id,
            "ip": self.text(f"192.0.2.{host}"),
            "event_type": event_type,
            "epoch_s": epoch_s,
        }

    def order_event(self, epoch_s: int) -> dict:
        event_type = self.text("create", "create", "pay", "pay", "refund")
        order_id = self.pick(
            [7, 100 + self.random.randrange(90), 100 + self.random.randrange(90)]
        )
        tx_id = "" if event_type == "create" else self.transaction()
        return {
            "order_id": order_id,
            "event_type": event_type,
            "tx_id": tx_id,
            "epoch_s": epoch_s,
        }

    def receipt(self, epoch_s: int) -> dict:
        return {
            "tx_id": self.transaction(),
            "pay_channel": self.text("card", "wallet"),
            "epoch_s": epoch_s,
        }

    def message(self, epoch_s: int) -> dict:
        return {
            "user_id": self.text(f"u{self.id(15)}"),
            "behavior": self.text("CLICK", "DOWNLOAD", "INSTALL", "UNINSTALL"),
            "channel": self.text("store", "chat"),
            "epoch_ms": epoch_s * 1000 + self.pick([0, 0, 1, 999]),
        }

    def log_line(self, epoch_s: int) -> dict:
        log_time = f"{datetime.fromtimestamp(epoch_s - 3, UTC):%d/%m/%Y:%H:%M:%S}"
        log_time = self.pick(_BAD_LOG_TIMES) if self.rarely() else log_time
        ip = self.text("192.0.2.1", "192.0.2.2", "2001:db8::1")
        url = self.text(*_URLS)
        user = self.text("-", "u7")
        suffix = self.pick(["", " 200"])
        line = f"{ip} {user} - {log_time} +0800 GET {url}{suffix}"
        return {
            "line": line[: self.random.randrange(len(line))] if self.rarely() else line
        }

    def delivered_line(self, epoch_s: int) -> dict:
        feed = self.pick(list(self.csv_feeds))
        relay = self.pick(["clean", "messy", "other messy"])
        fields = [str(value) for value in self.csv_feeds[feed][0](epoch_s).values()]
        fields[-1] = self.pick(["{}", "{}", "+{}", " 00{}\r", "{},extra"]).format(
            epoch_s
        )
        line = ",".join(fields)
        if relay != "clean" and self.rarely(0.3):
            bad_id_fields = [self.pick(_BAD_NUMBERS), *fields[1:]]
            bad_time_fields = [*fields[:-1], self.pick(_BAD_NUMBERS + _BAD_TIMES * 3)]
            variants = [
                bad_id_fields,
                bad_time_fields,
                fields[:-1],
                ["\ufeff" + line],
                [" \t"],
                [""] * 5,
            ]
            line = ",".join(self.pick(variants))
            feed = self.pick([feed.upper(), "", "a/b"]) if self.rarely(0.1) else feed
        return {
            "feed": feed,
            "file_name": f"{relay}/{epoch_s // 3600}.csv",
            "line": line,
        }

    def event(self, index: int) -> dict:
        ts = datetime(1970, 1, 1) + timedelta(
            seconds=self.time(), microseconds=self.pick([-1, 0])
        )
        event_type = None if self.rarely() else self.text("view", "click")
        return {
            "event_id": index // 2,
            "ts": None if self.rarely() else ts,
            "event_type": event_type,
        }

    def review(self) -> dict:
        return {
            "user_id": self.id(20),
            "abusive": self.pick([0, 1, 2, None]),
            "epoch_s": self.time(),
        }
