"""Feed schemas and the rules for parsing raw rows or lines into typed events.

Each `check_*` method returns all input rows with a ``reason`` column, which is null for valid rows
and otherwise names the first failed validation rule. `get_valid_events` then applies the caller's
error handling policy.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import Literal
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwatch.functions.text import parse_log_time, parse_strict_long, trim_to_null
from shopwatch.functions.times import (
    LAST_EPOCH_SECOND,
    MILLISECOND,
    SECOND,
    Period,
    epoch_to_timestamp,
)

OnError = Literal["fail", "skip"]

DELIVERY_SCHEMA = "arrival_no long, feed string, file_name string, line string"
"""Schema of the landing table where relays deliver CSV lines for all feeds."""


class Feed(ABC):
    """Base class for event feeds. Typed events have ``arrival_no``, the feed's fields and ``ts``."""

    name: str
    fields: dict[str, str]
    table_schema: str

    @property
    def columns(self) -> list[str]:
        return ["arrival_no", *self.fields, "ts"]

    @abstractmethod
    def check_table(self, raw_df: DataFrame) -> DataFrame:
        """Convert rows from the feed's raw table to typed columns and validate them."""

    @abstractmethod
    def check_lines(self, lines: DataFrame) -> DataFrame:
        """Parse and validate the ``line`` column, preserving the input columns."""

    def may_hold(self, period: Period) -> Column:
        """Return a pushdown predicate that may let the raw table scan skip data outside `period`."""
        return F.lit(True)

    def from_table(self, raw_df: DataFrame, on_error: OnError = "fail") -> DataFrame:
        """Convert the feed's raw table to typed events."""
        return get_valid_events(self.check_table(raw_df), self, on_error)

    def from_lines(self, lines: DataFrame, on_error: OnError = "fail") -> DataFrame:
        """Parse rows of ``arrival_no`` and ``line`` into typed events."""
        return get_valid_events(self.check_lines(lines), self, on_error)


@dataclass(frozen=True)
class CsvFeed(Feed):
    """A CSV feed of `fields` followed by an epoch timestamp, with no header or quoting."""

    name: str
    fields: dict[str, str]
    time_unit: Literal["s", "ms"] = "s"
    trims_stored_text: bool = True

    @property
    def time_field(self) -> str:
        return f"epoch_{self.time_unit}"

    @property
    def layout(self) -> dict[str, str]:
        return {**self.fields, self.time_field: "long"}

    @property
    def table_schema(self) -> str:
        return ", ".join(["arrival_no long", *map(" ".join, self.layout.items())])

    def may_hold(self, period: Period) -> Column:
        epoch = F.col(self.time_field)
        predicate = F.lit(True)
        if period.since is not None:
            predicate &= epoch >= period.since // self._tick
        if period.until is not None:
            predicate &= epoch <= period.until // self._tick
        return predicate

    def from_table(self, raw_df: DataFrame, on_error: OnError = "fail") -> DataFrame:
        if on_error != "skip":
            return super().from_table(raw_df, on_error)
        # No error reason is needed, so use plain predicates that push down to the Parquet scan.
        for name in self._numbers:
            raw_df = raw_df.filter(F.isnotnull(name))
        values = self._stored_values()
        epoch = values.pop(self.time_field)
        typed_df = raw_df.filter(self._in_range(epoch)).withColumns(
            {**values, "ts": self._as_ts(epoch)}
        )
        return typed_df.select(self.columns)

    def check_table(self, raw_df: DataFrame) -> DataFrame:
        values = self._stored_values()
        return raw_df.select(
            "arrival_no", *self._typed(values), self._fault(values).alias("reason")
        )

    def check_lines(self, lines: DataFrame) -> DataFrame:
        values = (value.alias(name) for name, value in self._parsed_values().items())
        parsed_df = _split_lines(lines, ",").select("*", _evaluate_once(*values))
        parsed_cols = {name: F.col(name) for name in self.layout}
        reason = self._line_fault(parsed_cols).alias("reason")
        return parsed_df.select(*lines.columns, *self._typed(parsed_cols), reason)

    def split_line_fault(self) -> Column:
        """Return the first validation error for ``line``, given its CSV fields in ``_parts``."""
        return self._line_fault(self._parsed_values())

    def _line_fault(self, values: dict[str, Column]) -> Column:
        is_incomplete = F.zeroifnull(F.array_size("_parts")) < len(self.layout)
        incomplete_reason = F.when(trim_to_null("line").isNull(), "empty").otherwise(
            "too_few_fields"
        )
        return F.when(is_incomplete, incomplete_reason).otherwise(self._fault(values))

    @property
    def _tick(self) -> int:
        return SECOND if self.time_unit == "s" else MILLISECOND

    @property
    def _numbers(self) -> list[str]:
        return [name for name, dtype in self.layout.items() if dtype == "long"]

    def _stored_values(self) -> dict[str, Column]:
        return {
            name: (
                trim_to_null(name)
                if dtype == "string" and self.trims_stored_text
                else F.col(name)
            )
            for name, dtype in self.layout.items()
        }

    def _parsed_values(self) -> dict[str, Column]:
        tokens = (F.get("_parts", position) for position in range(len(self.layout)))
        return {
            name: parse_strict_long(token) if dtype == "long" else trim_to_null(token)
            for (name, dtype), token in zip(self.layout.items(), tokens, strict=True)
        }

    def _typed(self, values: dict[str, Column]) -> list[Column]:
        epoch = values[self.time_field]
        ts = F.when(self._in_range(epoch), self._as_ts(epoch))
        return [*(values[name].alias(name) for name in self.fields), ts.alias("ts")]

    def _fault(self, values: dict[str, Column]) -> Column:
        has_null_number = reduce(or_, (values[name].isNull() for name in self._numbers))
        has_invalid_time = ~self._in_range(values[self.time_field])
        return F.when(has_null_number, "bad_number").when(has_invalid_time, "bad_time")

    def _in_range(self, epoch: Column) -> Column:
        return epoch.between(0, (LAST_EPOCH_SECOND + 1) * SECOND // self._tick - 1)

    def _as_ts(self, epoch: Column) -> Column:
        return epoch_to_timestamp(epoch, self.time_unit)


@dataclass(frozen=True)
class AccessLog(Feed):
    """A space-delimited access log: IP, user, unused, timestamp, unused, method and URL."""

    time_zone: str = "UTC"

    name = "access_log"
    fields = {"ip": "string", "user_id": "string", "method": "string", "url": "string"}
    table_schema = "arrival_no long, line string"

    def __post_init__(self) -> None:
        # Fail fast on an unknown time zone, which would otherwise make every line invalid.
        ZoneInfo(self.time_zone)

    @property
    def columns(self) -> list[str]:
        return ["arrival_no", "ip", "user_id", "ts", "method", "url"]

    def check_table(self, raw_df: DataFrame) -> DataFrame:
        return self.check_lines(raw_df)

    def check_lines(self, lines: DataFrame) -> DataFrame:
        positions = {"ip": 0, "user_id": 1, "_time": 3, "method": 5, "url": 6}
        tokens = {
            name: trim_to_null(F.get("_parts", position))
            for name, position in positions.items()
        }
        ts = parse_log_time(F.col("_time"), self.time_zone)
        no_url_reason = F.when(trim_to_null("line").isNull(), "empty").otherwise(
            "no_url"
        )
        reason = F.when(F.isnull("url"), no_url_reason).when(F.isnull("ts"), "bad_time")
        return (
            _split_lines(lines, " ")
            .withColumns(tokens)
            .select(
                *lines.columns,
                "ip",
                "user_id",
                "method",
                _evaluate_once("url", ts.alias("ts")),
            )
            .withColumn("reason", reason)
        )


USER_ACTIONS = CsvFeed(
    "user_actions",
    {"user_id": "long", "item_id": "long", "category_id": "long", "behavior": "string"},
)
AD_CLICKS = CsvFeed(
    "ad_clicks",
    {"user_id": "long", "ad_id": "long", "province": "string", "city": "string"},
)
LOGIN_EVENTS = CsvFeed(
    "login_events", {"user_id": "long", "ip": "string", "event_type": "string"}
)
ORDER_EVENTS = CsvFeed(
    "order_events", {"order_id": "long", "event_type": "string", "tx_id": "string"}
)
PAY_RECEIPTS = CsvFeed("pay_receipts", {"tx_id": "string", "pay_channel": "string"})
APP_MARKETING = CsvFeed(
    "app_marketing",
    {"user_id": "string", "behavior": "string", "channel": "string"},
    time_unit="ms",
    trims_stored_text=False,
)
ACCESS_LOG = AccessLog()

DELIVERED_FEEDS = (USER_ACTIONS, AD_CLICKS, LOGIN_EVENTS, ORDER_EVENTS, PAY_RECEIPTS)
"""The feeds that relays deliver as CSV files."""

_FEEDS = {feed.name: feed for feed in (*DELIVERED_FEEDS, APP_MARKETING, ACCESS_LOG)}


def get_feed(name: str) -> Feed:
    """Look up a feed by its table name."""
    if name not in _FEEDS:
        raise ValueError(f"Unknown feed {name!r}; choose from {list(_FEEDS)}.")
    return _FEEDS[name]


def validate_delivery(lines: DataFrame) -> DataFrame:
    """Validate a delivery of mixed feeds in one pass, using the rules for each line's ``feed``."""
    reason_by_feed = F.when(F.isnull("feed"), "unknown_feed")
    for feed in DELIVERED_FEEDS:
        reason_by_feed = reason_by_feed.when(
            F.col("feed") == feed.name, feed.split_line_fault()
        )
    reason = reason_by_feed.otherwise("unknown_feed").alias("reason")
    return _split_lines(lines, ",").select(*lines.columns, _evaluate_once(reason))


def get_valid_events(
    validated_df: DataFrame, feed: Feed, on_error: OnError = "fail"
) -> DataFrame:
    """Return the valid typed events. An invalid row fails the job unless `on_error` is "skip"."""
    is_valid = F.isnull("reason")
    if on_error == "skip":
        return validated_df.filter(is_valid).select(feed.columns)
    if on_error != "fail":
        raise ValueError(f"on_error must be 'fail' or 'skip', got {on_error!r}.")
    error_message = F.concat(
        F.lit(f"Bad row in {feed.name}: "), F.to_json(F.struct(validated_df.columns))
    )
    row = F.when(is_valid, F.struct(feed.columns)).otherwise(
        F.raise_error(error_message)
    )
    # Filters cannot be pushed below a generator, so none can drop an invalid row before it raises.
    return validated_df.select(F.inline(F.array(row)))


def _split_lines(lines: DataFrame, separator: str) -> DataFrame:
    return lines.select("*", _evaluate_once(F.split("line", separator).alias("_parts")))


def _evaluate_once(*columns: Column | str) -> Column:
    """Wrap expensive expressions in a generator so downstream filters do not re-evaluate them."""
    return F.inline(F.array(F.struct(*columns)))
