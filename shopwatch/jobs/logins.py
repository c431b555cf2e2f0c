"""Jobs that detect suspicious login attempts. Each writes to the table ``warnings``."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import functions as F

from shopwatch.analytics import logins as rules
from shopwatch.functions.times import shifted
from shopwatch.operators.skew import salted_join
from shopwatch.sources.feeds import LOGIN_EVENTS
from shopwatch.streaming import accounts
from shopwatch.streaming.runs import JobRun
from shopwatch.streaming.sliding import write_sliding_windows
from shopwatch.streaming.steps import StepContext

LOGIN_WATERMARK_DELAY = "5 seconds"


def login_failure_alerts(
    run: JobRun,
    logins: str,
    *,
    gap: str = "2 seconds",
    wait: str = LOGIN_WATERMARK_DELAY,
) -> None:
    """Detect two consecutive failed logins by the same user less than `gap` apart."""

    def process_batch(step: StepContext) -> None:
        warnings = rules.consecutive_failures(
            step.with_recent("attempts", step.rows, gap), gap
        )
        step.append("warnings", warnings.filter(step.period.holds("last_fail_ts")))

    run.each_settled(
        run.read(LOGIN_EVENTS, logins, numbered=True).drop("ip"), wait, process_batch
    )


def login_failure_pattern(
    run: JobRun,
    logins: str,
    *,
    keys: Sequence[str] = ("user_id",),
    first: str = "event_type = 'fail'",
    second: str = "event_type = 'fail'",
    within: str = "2 seconds",
    wait: str = LOGIN_WATERMARK_DELAY,
) -> None:
    """Report pairs of consecutive login attempts that match two SQL conditions in order."""

    def process_batch(step: StepContext) -> None:
        attempts = step.with_recent("attempts", step.rows, within)
        matches = rules.failure_pattern(
            attempts, keys, within, F.expr(first), F.expr(second)
        )
        step.append("warnings", matches.filter(step.period.holds("last_fail_ts")))

    run.each_settled(run.read(LOGIN_EVENTS, logins, numbered=True), wait, process_batch)


def login_failure_bursts(
    run: JobRun,
    logins: str,
    *,
    min_failures: int = 2,
    within: str = "2 seconds",
    wait: str = LOGIN_WATERMARK_DELAY,
) -> None:
    """Emit one warning per failure burst when it closes, unless another attempt cancels it."""

    def process_batch(step: StepContext) -> None:
        buffered = step.carried("open_bursts")
        attempts = step.rows if buffered is None else step.rows.unionByName(buffered)
        is_closed = step.period.ends_after(shifted("first_fail_ts", within))
        with step.shared(rules.failure_bursts(attempts, 1, within)) as bursts:
            step.append(
                "warnings",
                bursts.filter(is_closed & (F.col("fail_count") >= min_failures)),
            )
            if not step.final:
                joined = salted_join(attempts, bursts.filter(~is_closed), ["user_id"])
                open_burst_attempts = joined.filter(
                    F.col("ts") >= F.col("first_fail_ts")
                )
                step.carry("open_bursts", open_burst_attempts.select(attempts.columns))

    run.each_settled(
        run.read(LOGIN_EVENTS, logins, numbered=True).drop("ip"), wait, process_batch
    )


def login_success_after_failures(
    run: JobRun,
    logins: str,
    *,
    gap: str = "2 seconds",
    within: str = "60 seconds",
    wait: str = LOGIN_WATERMARK_DELAY,
) -> None:
    """Detect possible account takeovers: a successful login right after a rapid failure streak."""
    attempts = run.read(LOGIN_EVENTS, logins, numbered=True)
    if run.streaming:
        summaries = run.summarised(
            attempts, wait, partial(accounts.run_summaries, gap=gap)
        )
        streaks = accounts.detect_completed_quick_runs(summaries, gap)
    else:
        streaks = rules.find_failure_streaks(attempts, gap)
    run.write("warnings", rules.detect_account_takeovers(streaks, within))


def new_address_logins(
    run: JobRun, logins: str, *, wait: str = LOGIN_WATERMARK_DELAY
) -> None:
    """Detect logins from an IP address that the account has never used before."""
    attempts = run.read(LOGIN_EVENTS, logins, numbered=True)
    if run.streaming:
        summaries = run.summarised(attempts, wait, accounts.address_summaries)
        run.write("warnings", accounts.new_address_logins(summaries))
    else:
        run.write("warnings", rules.detect_new_ip_logins(attempts))


def password_spray_addresses(
    run: JobRun,
    logins: str,
    *,
    min_users: int = 10,
    size: str = "10 minutes",
    slide: str = "1 minute",
    wait: str = LOGIN_WATERMARK_DELAY,
) -> None:
    """Detect IP addresses with failed logins to many accounts within a sliding window."""
    attempts = run.read(LOGIN_EVENTS, logins).drop("arrival_no")
    detect_sprays = partial(rules.password_sprays, min_users=min_users)
    write_sliding_windows(run, "warnings", attempts, detect_sprays, size, slide, wait)
