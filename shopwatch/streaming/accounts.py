"""Non-expiring per-account streaming state, kept in Spark's state store.

Input rows are summaries of finalized time intervals, produced by the batch rules. A high-volume
account therefore adds only a few rows per interval, and state is looked up only for accounts with
new login attempts. Timestamps are passed as epoch microseconds to avoid time zone conversions.
"""

import json
import sys
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from shopwatch.analytics import logins as rules
from shopwatch.functions.times import Duration, micros
from shopwatch.operators.ordered import EVENT_ORDER
from shopwatch.operators.ranking import top_n

# Pickle the processors by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ACCOUNT_GROUPS = 1 << 15
"""Number of account hash buckets. Known IPs are stored per bucket, as each state access is a JVM call.

The buckets are stored in the checkpoint, so changing this value requires a new checkpoint.
"""

LISTED_ADDRESSES = 16
"""Maximum inline IPs per account. Overflow IPs get their own state entries to limit bucket size."""

_RUN = "first_fail_ts long, last_fail_ts long, fail_count long, quick boolean"
_ATTEMPT = "arrival_no long, event_type string, ip string, ts long"


def run_summaries(logins: DataFrame, gap: Duration) -> DataFrame:
    """Return an interval's failure streaks that may cross its boundaries or trigger a warning."""
    streaks = rules.find_failure_streaks(logins, gap).filter(
        "leading OR quick OR ended_by IS NULL"
    )
    return _as_micros(streaks.select("*", "ended_by.*").drop("ended_by"))


def detect_completed_quick_runs(summaries: DataFrame, gap: Duration) -> DataFrame:
    """Merge a stream of `run_summaries` into full streaks and emit the ``quick`` ones as they end."""
    streaks = summaries.groupBy("user_id").transformWithState(
        _OpenRun(micros(gap)), f"user_id long, {_RUN}, {_ATTEMPT}", "append", "none"
    )
    attempt = F.struct("arrival_no", "event_type", "ip", "ts")
    return _as_timestamps(streaks).withColumn("ended_by", attempt)


def address_summaries(logins: DataFrame) -> DataFrame:
    """Union an interval's `get_first_logins_by_ip` with each user's last login, flagged ``closes``."""
    latest_first = [F.desc(name) for name in EVENT_ORDER]
    last_logins = top_n(
        rules.filter_successful_logins_with_ip(logins), ["user_id"], latest_first, 1
    ).drop("rank")
    first_logins = rules.get_first_logins_by_ip(logins).withColumn(
        "closes", F.lit(False)
    )
    closing_logins = last_logins.withColumn("closes", F.lit(True))
    return _as_micros(
        first_logins.unionByName(closing_logins, allowMissingColumns=True)
    )


def new_address_logins(summaries: DataFrame) -> DataFrame:
    """Apply the streaming equivalent of `detect_new_ip_logins` to `address_summaries` rows."""
    schema = (
        "arrival_no long, user_id long, ip string, ts long,"
        " previous_ip string, previous_ts long, known_ips long"
    )
    bucket = F.pmod(F.xxhash64("user_id"), ACCOUNT_GROUPS).cast("int")
    grouped = summaries.withColumn("group", bucket).groupBy("group")
    return _as_timestamps(
        grouped.transformWithState(_KnownAddresses(), schema, "append", "none")
    )


class _OpenRun(StatefulProcessor):
    def __init__(self, gap: int) -> None:
        self._gap = gap

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._open = handle.getValueState("open_run", _RUN)

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues
    ) -> Iterator[Row]:
        stored_state = open_run = self._open.get()
        boundary_rows = []
        for row in rows:
            if row.leading or row.ts is None:
                boundary_rows.append(row)
            else:
                yield self._ended(self._joined(None, row), row)
        for row in sorted(boundary_rows, key=self._place):
            run = self._joined(open_run, row)
            open_run = run if row.ts is None else None
            if row.ts is not None and run[-1]:
                yield self._ended(run, row)
        if open_run is not None:
            self._open.update(open_run)
        elif stored_state is not None:
            self._open.clear()

    def _joined(self, earlier: tuple | None, row: Row) -> tuple:
        if earlier is None:
            return row.first_fail_ts, row.last_fail_ts, row.fail_count, row.quick
        if not row.fail_count:
            return earlier
        first_fail_ts, last_fail_ts, fail_count, is_quick = earlier
        is_quick = is_quick or row.quick or row.first_fail_ts - last_fail_ts < self._gap
        return first_fail_ts, row.last_fail_ts, fail_count + row.fail_count, is_quick

    @staticmethod
    def _place(row: Row) -> tuple[int, bool]:
        return row.last_fail_ts if row.ts is None else row.ts, not row.leading

    @staticmethod
    def _ended(run: tuple, row: Row) -> Row:
        run_fields = dict(
            zip(("first_fail_ts", "last_fail_ts", "fail_count", "quick"), run)
        )
        attempt_fields = {
            name: row[name] for name in ("arrival_no", "event_type", "ip", "ts")
        }
        return Row(user_id=row.user_id, **run_fields, **attempt_fields)


class _KnownAddresses(StatefulProcessor):
    """Tracks the latest login, distinct IP count and known IPs of each account in a bucket."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._accounts = handle.getValueState("accounts", "json string")
        self._further = handle.getMapState(
            "addresses", "user_id long, ip string", "since long"
        )

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues
    ) -> Iterator[Row]:
        stored_state = self._accounts.get()
        accounts = json.loads(stored_state[0]) if stored_state else {}
        sorted_rows = sorted(
            rows, key=itemgetter("user_id", "ts", "arrival_no", "closes")
        )
        for user_id, user_rows in groupby(sorted_rows, itemgetter("user_id")):
            previous_ip, previous_ts, ip_count, inline_ips = accounts.get(
                str(user_id)
            ) or (None, None, 0, [])
            for row in user_rows:
                if row.closes:
                    previous_ip, previous_ts = row.ip, row.ts
                elif self._learn(row, inline_ips):
                    if row.previous_ts is not None:
                        previous_ip = row.previous_ip
                        previous_ts = row.previous_ts
                    if ip_count:
                        login = {
                            name: row[name]
                            for name in ("arrival_no", "user_id", "ip", "ts")
                        }
                        yield Row(
                            **login,
                            previous_ip=previous_ip,
                            previous_ts=previous_ts,
                            known_ips=ip_count,
                        )
                    ip_count += 1
            accounts[str(user_id)] = previous_ip, previous_ts, ip_count, inline_ips
        self._accounts.update((json.dumps(accounts),))

    def _learn(self, login: Row, inline_ips: list[str]) -> bool:
        """Record the IP of `login` and return whether it is new for the account."""
        if login.ip in inline_ips:
            return False
        if len(inline_ips) < LISTED_ADDRESSES:
            inline_ips.append(login.ip)
        elif self._further.containsKey((login.user_id, login.ip)):
            return False
        else:
            self._further.updateValue((login.user_id, login.ip), (login.ts,))
        return True


def _as_micros(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {name: F.unix_micros(name) for name in _timestamp_columns(rows)}
    )


def _as_timestamps(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {name: F.timestamp_micros(name) for name in _timestamp_columns(rows)}
    )


def _timestamp_columns(rows: DataFrame) -> list[str]:
    return [name for name in rows.columns if name == "ts" or name.endswith("_ts")]
