"""Detection of brute-force attacks and other suspicious login activity."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwatch.functions.times import (
    ALL_TIME,
    SECOND,
    Duration,
    Period,
    elapsed,
    micros,
)
from shopwatch.operators.anchored import anchored_windows
from shopwatch.operators.ordered import EVENT_ORDER, RunningAggregate, Timeline
from shopwatch.operators.patterns import match_next
from shopwatch.operators.ranking import top_n
from shopwatch.operators.windows import (
    SlidingWindows,
    explode_windows,
    row_weight,
    to_disjoint_ranges,
)

# Login event types and the messages for the two failure alerts.
FAIL = "fail"
SUCCESS = "success"
ALERT_MESSAGE = "login fail in {seconds:g} seconds."
PATTERN_MESSAGE = "login fail"


def is_failed_login() -> Column:
    """Return a null-safe predicate for failed attempts; a null event type evaluates to false."""
    return F.col("event_type").eqNullSafe(FAIL)


def consecutive_failures(logins: DataFrame, gap: Duration = "2 seconds") -> DataFrame:
    """Return an alert for each pair of consecutive failures by a user less than `gap` apart."""
    message = ALERT_MESSAGE.format(seconds=micros(gap) / SECOND)
    return match_next(
        logins.drop("ip"), ["user_id"], is_failed_login(), is_failed_login(), gap
    ).select(
        "second.arrival_no",
        "second.user_id",
        F.col("first.ts").alias("first_fail_ts"),
        F.col("second.ts").alias("last_fail_ts"),
        F.lit(message).alias("message"),
    )


def failure_pattern(
    logins: DataFrame,
    keys: Sequence[str] = ("user_id",),
    within: Duration = "2 seconds",
    first: Column | None = None,
    second: Column | None = None,
) -> DataFrame:
    """Return pairs of consecutive attempts matching `first` then `second` (default: two failures).

    If `keys` is empty, attempts from all users are treated as a single sequence.
    """
    first, second = (
        is_failed_login() if condition is None else condition
        for condition in (first, second)
    )
    return match_next(logins, keys, first, second, within).select(
        "first.user_id",
        F.col("first.arrival_no").alias("first_arrival_no"),
        F.col("first.ip").alias("first_ip"),
        F.col("first.ts").alias("first_fail_ts"),
        F.col("second.user_id").alias("last_user_id"),
        F.col("second.arrival_no").alias("last_arrival_no"),
        F.col("second.ip").alias("last_ip"),
        F.col("second.ts").alias("last_fail_ts"),
        F.lit(PATTERN_MESSAGE).alias("message"),
    )


def failure_bursts(
    logins: DataFrame, min_failures: int = 2, within: Duration = "2 seconds"
) -> DataFrame:
    """Detect failure bursts: ``user_id``, ``first_fail_ts``, ``last_fail_ts``, ``fail_count``.

    A failure outside an existing burst opens a window of length `within`, inclusive. Any
    non-failure attempt in that window cancels the burst.
    """
    timeline = Timeline.of(logins.drop("ip"), ["user_id"])
    # A run is a failure streak plus the non-failure that ends it. Each run is windowed separately.
    with_run_id = timeline.add(
        run=RunningAggregate(F.sum, F.when(~is_failed_login(), 1)),
        failed_ts=RunningAggregate(F.max, F.when(is_failed_login(), F.col("ts"))),
    ).rows
    may_cancel = elapsed("failed_ts", "ts") <= micros(within)
    attempts = with_run_id.filter(is_failed_login() | may_cancel).fillna({"run": 0})
    counts = {"fail_count": is_failed_login(), "others": ~is_failed_login()}
    bursts = anchored_windows(attempts, ["user_id", "run"], within, counts)
    return bursts.filter(
        (F.col("others") == 0) & (F.col("fail_count") >= min_failures)
    ).select(
        "user_id",
        F.col("first_ts").alias("first_fail_ts"),
        F.col("last_ts").alias("last_fail_ts"),
        "fail_count",
    )


def find_failure_streaks(logins: DataFrame, gap: Duration = "2 seconds") -> DataFrame:
    """Group each user's consecutive failed logins into streaks.

    Each streak has ``first_fail_ts``, ``last_fail_ts`` and ``fail_count``. ``quick`` is true if any
    two consecutive failures are less than `gap` apart. The ``ended_by`` struct holds the attempt
    that ended the streak, or null while it is open. A user's ``leading`` streak, which may continue
    one from earlier input, is included even if it is empty.
    """
    timeline = Timeline.of(logins.withColumn("failed", is_failed_login()), ["user_id"])
    with_run_id = timeline.add(
        before=timeline.previous("failed"),
        run=RunningAggregate(F.sum, F.when(~is_failed_login(), 1)),
    ).rows
    is_quick_retry = F.col("before.failed") & (elapsed("before.ts", "ts") < micros(gap))
    fail_ts = F.when(is_failed_login(), F.col("ts"))
    attempt = F.struct("arrival_no", "event_type", "ip", "ts")
    streaks = with_run_id.groupBy("user_id", "run").agg(
        F.min(fail_ts).alias("first_fail_ts"),
        F.max(fail_ts).alias("last_fail_ts"),
        F.count(fail_ts).alias("fail_count"),
        (F.count_if(is_failed_login() & is_quick_retry) > 0).alias("quick"),
        F.max(F.when(~is_failed_login(), attempt)).alias("ended_by"),
    )
    with_leading_flag = streaks.withColumn("leading", F.isnull("run")).drop("run")
    return with_leading_flag.filter("leading OR fail_count > 0")


def get_first_logins_by_ip(logins: DataFrame) -> DataFrame:
    """Return the first successful login per user and IP.

    ``previous_ip`` and ``previous_ts`` come from the user's preceding successful login.
    """
    successes = filter_successful_logins_with_ip(logins)
    timeline = Timeline.of(successes, ["user_id"])
    lagged = timeline.add(before=timeline.previous("ip")).rows
    first_logins = top_n(lagged, ["user_id", "ip"], EVENT_ORDER, 1)
    previous_cols = (
        F.col("before")[name].alias(f"previous_{name}") for name in ("ip", "ts")
    )
    return first_logins.select(*successes.columns, *previous_cols)


def filter_successful_logins_with_ip(logins: DataFrame) -> DataFrame:
    """Return successful logins with a non-null IP address."""
    is_success_with_ip = (F.col("event_type") == SUCCESS) & F.isnotnull("ip")
    return logins.filter(is_success_with_ip).select("arrival_no", "user_id", "ip", "ts")


def detect_new_ip_logins(logins: DataFrame) -> DataFrame:
    """Detect logins from a new IP by returning users; ``known_ips`` counts their earlier IPs."""
    timeline = Timeline.of(get_first_logins_by_ip(logins), ["user_id"], like=logins)
    return timeline.add(known_ips=RunningAggregate(F.sum, F.lit(1))).rows.dropna(
        subset="known_ips"
    )


def detect_account_takeovers(
    streaks: DataFrame, within: Duration = "60 seconds"
) -> DataFrame:
    """Detect successful logins that end a ``quick`` streak at most `within` after its last failure.

    `streaks` is the output of `find_failure_streaks`.
    """
    is_success = F.col("ended_by.event_type") == SUCCESS
    is_within_limit = elapsed("last_fail_ts", "ended_by.ts") <= micros(within)
    return streaks.filter(F.col("quick") & is_success & is_within_limit).select(
        "ended_by.arrival_no",
        "user_id",
        "ended_by.ip",
        "ended_by.ts",
        "first_fail_ts",
        "fail_count",
    )


def password_sprays(
    logins: DataFrame,
    min_users: int = 10,
    size: Duration = "10 minutes",
    slide: Duration = "1 minute",
    *,
    weight: str | None = None,
    period: Period = ALL_TIME,
) -> DataFrame:
    """Find sliding windows in which one IP has failed logins for at least `min_users` accounts."""
    windows = SlidingWindows(size, slide, period)
    attempts = logins.filter(
        F.isnotnull("ip") & F.col("event_type").isin(FAIL, SUCCESS)
    )
    counts = {
        "fail_count": F.when(is_failed_login(), row_weight(weight)),
        "success_count": F.when(~is_failed_login(), row_weight(weight)),
    }
    ranges = windows.ranges(attempts, ["ip"], counts).unionByName(
        windows.presence(
            attempts.filter(is_failed_login()), ["ip"], "user_id", "failed_users"
        ),
        allowMissingColumns=True,
    )
    disjoint_ranges = to_disjoint_ranges(ranges, ["ip"], ["failed_users", *counts])
    sprays = explode_windows(disjoint_ranges.filter(F.col("failed_users") >= min_users))
    return sprays.select(windows.end(), "ip", "failed_users", *counts)
