"""Test that streaming matches batch output across restarts, crashes and micro-batch boundaries."""

from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from shopwatch.jobs import (
    general,
    loading,
    logins,
    marketing,
    orders,
    payments,
    traffic,
    weblog,
)
from shopwatch.streaming import steps
from shopwatch.streaming.runs import JobRun
from tests import odd_data
from tests.support import T0, assert_same_rows, run_in_parallel, get_selected_names

# Micro-batch boundaries fall within event bursts and just before and after deadlines.
BATCH_BOUNDARIES = [T0 + second for second in (2, 8, 602, 903, 3604)]
MAX_LATENESS_SECONDS = 2


class JobCase(NamedTuple):
    job: Callable[..., None]
    inputs: list[str]
    parameters: dict


def make_job_case(
    job, *inputs, wait=f"{MAX_LATENESS_SECONDS} seconds", **parameters
) -> JobCase:
    return JobCase(
        job, list(inputs), {**parameters, "wait": wait} if wait else parameters
    )


JOB_CASES = {
    "hot_items": make_job_case(traffic.hot_items, "user_actions"),
    "page_views": make_job_case(traffic.page_views, "user_actions"),
    "unique_visitors": make_job_case(traffic.unique_visitors, "user_actions"),
    "approx_unique_visitors": make_job_case(
        traffic.approx_unique_visitors, "user_actions"
    ),
    "bitmap_visitors": make_job_case(traffic.bitmap_visitors, "user_actions"),
    "running_visitors": make_job_case(traffic.running_visitors, "user_actions"),
    "tumbling_counts": make_job_case(general.window_counts, "user_actions"),
    "uneven_sliding_counts": make_job_case(
        general.window_counts, "user_actions", slide="25 minutes"
    ),
    "followed_by_pattern": make_job_case(general.event_pattern, "user_actions"),
    "adjacent_pattern": make_job_case(
        general.event_pattern, "user_actions", adjacent=True
    ),
    "user_sessions": make_job_case(traffic.user_sessions, "user_actions"),
    "hot_urls": make_job_case(weblog.hot_urls, "access_log", wait=None),
    "marketing_by_channel": make_job_case(
        marketing.marketing_by_channel, "app_marketing"
    ),
    "marketing_total": make_job_case(marketing.marketing_total, "app_marketing"),
    "install_state": make_job_case(
        marketing.app_install_state, "app_marketing", wait=None
    ),
    "install_state_with_watermark": make_job_case(
        marketing.app_install_state, "app_marketing"
    ),
    "capped_ad_clicks": make_job_case(marketing.capped_ad_clicks, "ad_clicks"),
    "click_blacklist": make_job_case(marketing.click_blacklist, "ad_clicks"),
    "ad_clicks_by_province": make_job_case(
        marketing.ad_clicks_by_province, "ad_clicks", max_clicks=7
    ),
    "failure_alerts": make_job_case(logins.login_failure_alerts, "login_events"),
    "failure_pattern": make_job_case(logins.login_failure_pattern, "login_events"),
    "unkeyed_pattern": make_job_case(
        logins.login_failure_pattern,
        "login_events",
        keys=(),
        second="event_type = 'success'",
    ),
    "failure_bursts": make_job_case(logins.login_failure_bursts, "login_events"),
    "takeovers": make_job_case(logins.login_success_after_failures, "login_events"),
    "new_addresses": make_job_case(logins.new_address_logins, "login_events"),
    "password_sprays": make_job_case(logins.password_spray_addresses, "login_events"),
    "order_timeouts": make_job_case(orders.order_timeouts, "order_events"),
    "order_payment_status": make_job_case(orders.order_payment_status, "order_events"),
    "order_status_changes": make_job_case(
        orders.order_status_changes, "order_events", retention="2 days"
    ),
    "order_history_from_state": make_job_case(
        orders.order_status_changes, "order_events"
    ),
    "order_deadline_verdicts": make_job_case(
        orders.order_deadline_verdicts, "order_events"
    ),
    "payment_match": make_job_case(
        payments.payment_receipt_match, "order_events", "pay_receipts"
    ),
    "reconciliation": make_job_case(
        payments.payment_reconciliation, "order_events", "pay_receipts"
    ),
    "one_to_one": make_job_case(
        payments.reconcile_one_to_one, "order_events", "pay_receipts"
    ),
    "load_feed": make_job_case(
        loading.load_feed, "feed_lines", wait=None, feed="ad_clicks"
    ),
    "load_access_log": make_job_case(loading.load_access_log, "access_log", wait=None),
    "load_marketing_events": make_job_case(
        loading.load_marketing_events, "app_marketing", wait=None
    ),
}


def split_into_micro_batches(table: pa.Table) -> list[pa.Table]:
    """Split a table at `BATCH_BOUNDARIES`, delaying rows by up to `MAX_LATENESS_SECONDS`.

    Tables of raw lines are split by position to preserve their order.
    """
    rows = table.to_pylist()
    if "line" in table.column_names:
        batch_ids = [
            position * (len(BATCH_BOUNDARIES) + 1) // len(rows)
            for position in range(len(rows))
        ]
    else:
        event_times = (
            row.get("epoch_s") or (row.get("epoch_ms") or 0) / 1000 for row in rows
        )
        arrival_times = (
            time + position % (MAX_LATENESS_SECONDS + 1)
            for position, time in enumerate(event_times)
        )
        batch_ids = [
            sum(time >= boundary for boundary in BATCH_BOUNDARIES)
            for time in arrival_times
        ]
    return [
        table.filter([batch_id == i for batch_id in batch_ids])
        for i in range(len(BATCH_BOUNDARIES) + 1)
    ]


def remove_last_checkpoint_commit(output_dir: Path) -> None:
    """Delete the last commit to simulate a crash between a micro-batch's writes and its commit."""
    commits_dir = output_dir / "_checkpoint/job/spark/commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def run_stream_and_batch(spark, work_dir: Path, job_case: JobCase) -> tuple[dict, dict]:
    tables = odd_data.tables(seed=1, extremes=False)
    sources = [work_dir / name for name in job_case.inputs]

    def run_job(output: str, mode: str, **options) -> JobRun:
        job_run = JobRun(
            spark, str(work_dir / output), mode, on_error="skip", **options
        )
        job_case.job(job_run, *map(str, sources), **job_case.parameters)
        return job_run

    def write_input_batch(batch_id: int) -> None:
        for source in sources:
            source.mkdir(exist_ok=True)
            batch = split_into_micro_batches(tables[source.name])[batch_id]
            if job_case.job is traffic.running_visitors:
                # This job depends on arrival order, so arrival_no must increase across batches.
                batch = batch.set_column(
                    0, "arrival_no", pc.add(batch["arrival_no"], batch_id << 56)
                )
            pq.write_table(batch, source / f"{batch_id}.parquet")

    def read_outputs(job_run: JobRun) -> dict[str, pa.Table]:
        names = {path.name for path in Path(job_run.output).iterdir()} - {"_checkpoint"}
        results = {name: job_run.table(name).read() for name in names}
        if "load_counts" in results:
            results["load_counts"] = results["load_counts"].groupBy().sum()
        return {name: result.toArrow() for name, result in results.items()}

    for batch_id in range(4):
        write_input_batch(batch_id)
        run_job("stream", "catch_up")
        if batch_id == 2:
            remove_last_checkpoint_commit(work_dir / "stream")
    write_input_batch(4)
    write_input_batch(5)
    return read_outputs(run_job("stream", "drain", files_per_batch=1)), read_outputs(
        run_job("batch", "batch")
    )


@pytest.fixture(scope="module")
def outcomes(request, spark, few_state_stores, tmp_path_factory):
    work_dirs = {
        name: tmp_path_factory.mktemp(name) for name in get_selected_names(request)
    }
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(steps, "COMPACT_AFTER", 2)
        patch.setattr("shopwatch.sinks.tables.MERGE_EVERY", 4)
        return run_in_parallel(
            lambda name: run_stream_and_batch(spark, work_dirs[name], JOB_CASES[name]),
            work_dirs,
        )


@pytest.mark.parametrize("name", JOB_CASES)
def test_interrupted_stream_matches_batch(name, outcomes):
    stream_outputs, batch_outputs = outcomes[name].result()
    assert stream_outputs.keys() == batch_outputs.keys()
    for table_name, expected in batch_outputs.items():
        assert expected.num_rows > 0
        assert_same_rows(stream_outputs[table_name], expected)
