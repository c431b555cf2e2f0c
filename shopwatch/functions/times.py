"""Event-time arithmetic in microseconds since the epoch.

All functions are independent of the session time zone: hour and day boundaries are always UTC.
"""

import re
from dataclasses import dataclass
from datetime import date
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

LAST_EPOCH_SECOND = 253_402_300_799
"""9999-12-31 23:59:59 UTC, the maximum valid event time in a feed."""

Duration = str | int
"""An interval string such as ``"15 minutes"``, or a number of microseconds."""

_UNITS = {
    "microsecond": 1,
    "millisecond": MILLISECOND,
    "second": SECOND,
    "minute": MINUTE,
    "hour": HOUR,
    "day": DAY,
}
_DURATION = re.compile(rf"([+-]?\d+)\s*({'|'.join(_UNITS)})s?")


def micros(duration: Duration) -> int:
    """Convert `duration` to microseconds."""
    if isinstance(duration, int):
        return duration
    match = _DURATION.fullmatch(duration.strip().lower())
    if not match:
        raise ValueError(
            f"Expected a duration such as '5 seconds' or '1 hour', got {duration!r}."
        )
    return int(match[1]) * _UNITS[match[2]]


def format_interval(duration: Duration) -> str:
    """Format `duration` as an interval string for `F.window` and `withWatermark`."""
    return f"{micros(duration)} microseconds"


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    if divisor == 1:
        return value
    return F.call_function("div", value - F.pmod(value, divisor), F.lit(divisor))


def time_bucket(ts: Column | str, length: Duration) -> Column:
    """Return the index of the epoch-aligned bucket of `length` that contains `ts`."""
    return floor_div(F.unix_micros(ts), micros(length))


def bucket_start(ts: Column | str, length: Duration) -> Column:
    """Return the start of the tumbling window of `length` that contains `ts`."""
    return F.timestamp_micros(time_bucket(ts, length) * micros(length))


def bucket_end(ts: Column | str, length: Duration) -> Column:
    """Return the exclusive end of the tumbling window of `length` that contains `ts`."""
    return F.timestamp_micros((time_bucket(ts, length) + 1) * micros(length))


def shifted(ts: Column | str, offset: Duration) -> Column:
    """Shift `ts` by a fixed `offset`, which may be negative."""
    return F.timestamp_micros(F.unix_micros(ts) + micros(offset))


def elapsed(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return F.unix_micros(end) - F.unix_micros(start)


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Return the number of seconds from `start` to `end`, rounded down."""
    return floor_div(elapsed(start, end), SECOND)


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of `ts`."""
    return F.date_from_unix_date(time_bucket(ts, DAY).cast("int"))


def format_utc(ts: Column | str) -> Column:
    """Format `ts` as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    return F.timestamp_add("SECOND", F.unix_seconds(ts), _ntz_epoch()).cast("string")


def ntz_to_utc_timestamp(ts_ntz: Column | str) -> Column:
    """Convert a TIMESTAMP_NTZ to a timestamp, interpreting it as UTC."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _ntz_epoch(), ts_ntz))


def epoch_to_timestamp(epoch: Column | str, unit: Literal["s", "ms"] = "s") -> Column:
    """Convert epoch seconds or milliseconds to a timestamp."""
    return {"s": F.timestamp_seconds, "ms": F.timestamp_millis}[unit](epoch)


@dataclass(frozen=True)
class Period:
    """The event-time range ``[since, until)`` in epoch microseconds; None means unbounded."""

    since: int | None = None
    until: int | None = None

    @classmethod
    def of_day(cls, day: date) -> "Period":
        """Return the period covering one UTC day."""
        midnight = (day - date(1970, 1, 1)).days * DAY
        return cls(midnight, midnight + DAY)

    def shifted(self, offset: Duration) -> "Period":
        """Return this period shifted by `offset`, which may be negative."""
        bounds = (self.since, self.until)
        return Period(
            *(None if bound is None else bound + micros(offset) for bound in bounds)
        )

    def reaches_back_to(self, ts: Column | str, lookback: Duration = 0) -> Column:
        """Check whether `ts` is at or after the period's start minus `lookback`."""
        if self.since is None:
            return F.lit(True)
        return _to_column(ts) >= F.timestamp_micros(
            F.lit(self.since - micros(lookback))
        )

    def ends_after(self, ts: Column | str) -> Column:
        """Check whether `ts` is before the period's end."""
        if self.until is None:
            return F.lit(True)
        return _to_column(ts) < F.timestamp_micros(F.lit(self.until))

    def holds(self, ts: Column | str) -> Column:
        """Check whether the period contains `ts`."""
        return self.reaches_back_to(ts) & self.ends_after(ts)


ALL_TIME = Period()


def _ntz_epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _to_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column
