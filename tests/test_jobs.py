"""Tests for job runtime behavior: result timing, text input, side outputs and reruns.

All input lines, including the malformed ones, are synthetic.
"""

from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shopwatch.analytics.weblog import url_view_counts
from shopwatch.jobs import (
    corrections,
    loading,
    logins,
    marketing,
    operations,
    orders,
    payments,
    traffic,
    weblog,
)
from shopwatch.plans.shop import ShopDataset
from shopwatch.sources.feeds import ACCESS_LOG
from shopwatch.sources.readers import read_feed
from shopwatch.streaming.runs import JobRun
from shopwatch.streaming.watermarks import watermarked
from tests.support import (
    T0,
    assert_same_rows,
    collect_rows,
    run_in_parallel,
    get_selected_names,
)

pytestmark = pytest.mark.usefixtures("few_state_stores")


class TextJob:
    """Test harness that runs a job on a text input directory, adding files between runs."""

    def __init__(self, spark, base_dir: Path, job, **parameters):
        self.spark = spark
        self.folder = base_dir
        self.job = job
        self.parameters = parameters
        self.inbox = base_dir / "inbox"
        self.inbox.mkdir(parents=True)

    def deliver(self, *lines: str) -> None:
        staging_file = self.folder / "draft"
        staging_file.write_text("\n".join(lines))
        staging_file.rename(self.inbox / f"{len(list(self.inbox.iterdir()))}.txt")

    def run(self, *lines: str, mode="catch_up", **options) -> JobRun:
        if lines:
            self.deliver(*lines)
        options = {"output": str(self.folder / "out"), **options}
        run = JobRun(self.spark, mode=mode, input_format="text", **options)
        self.job(run, str(self.inbox), **self.parameters)
        return run


def view(user, offset_s, item=1):
    return f"{user},{item},1,pv,{T0 + offset_s}"


def login_line(event_type, offset_s, user=1):
    return f"{user},192.0.2.1,{event_type},{T0 + offset_s}"


def order(order_id, event_type, offset_s):
    return f"{order_id},{event_type},,{T0 + offset_s}"


def click(user, offset_s):
    return f"{user},1,north,town,{T0 + offset_s}"


def access_log_line(url, offset_s):
    return f"192.0.2.1 - - 01/01/2024:00:{offset_s // 60:02}:{offset_s % 60:02} +0000 GET {url}"


def read_table_rows(run, table_name, *columns):
    return collect_rows(run.table(table_name).read(), *columns)


def test_emits_closed_windows_and_reports_late_rows(spark, tmp_path, caplog):
    job = TextJob(spark, tmp_path, traffic.page_views, wait="10 seconds")
    assert read_table_rows(job.run(view(1, 0), view(1, 3609)), "counts") == []
    assert read_table_rows(job.run(view(1, 3599), view(1, 3611)), "counts") == [
        (3600, 2)
    ]
    assert read_table_rows(job.run(view(1, 5), mode="drain"), "counts") == [
        (3600, 2),
        (7200, 2),
    ]
    assert "later than the wait allows" in caplog.text
    late_rows_df = spark.read.json(str(tmp_path / "out/_checkpoint/job/late_rows"))
    assert collect_rows(late_rows_df, "dropped") == [(1,)]
    with pytest.raises(ValueError, match="drained"):
        job.run(view(1, 9000))


def test_malformed_line_fails_stream_unless_on_error_is_skip(spark, tmp_path):
    job = TextJob(spark, tmp_path, traffic.page_views)
    with pytest.raises(StreamingQueryException, match="Bad row in user_actions"):
        job.run(view(1, 0), "user_id,item_id,category_id,behavior,epoch_s")
    assert read_table_rows(job.run(mode="drain", on_error="skip"), "counts") == [
        (3600, 1)
    ]


@pytest.mark.parametrize(
    "counter", [traffic.bitmap_visitors, traffic.approx_unique_visitors]
)
def test_emits_open_windows_and_new_checkpoint_resets_state(spark, tmp_path, counter):
    job = TextJob(spark, tmp_path / "old", counter)
    assert read_table_rows(job.run(view(1, 0)), "counts", "window_end", "uv") == [
        (3600, 1)
    ]
    run = job.run(view(1, 1), view(987_654, 2))
    assert read_table_rows(run, "counts", "window_end", "uv") == [(3600, 2)]
    fresh_options = {"output": run.output, "checkpoint": str(tmp_path / "checkpoint")}
    fresh_run = TextJob(spark, tmp_path / "new", counter).run(
        view(5, 3600), **fresh_options
    )
    assert read_table_rows(fresh_run, "counts", "window_end", "uv") == [(7200, 1)]


def test_out_of_order_login_success_resets_consecutive_failures(spark, tmp_path):
    job = TextJob(spark, tmp_path, logins.login_failure_alerts)
    job.run(login_line("fail", 0), login_line("fail", 1), login_line("fail", 1, user=2))
    streaming_run = job.run(
        login_line("success", 0), login_line("fail", 2, user=2), mode="drain"
    )
    expected = [(4, 2, 1, 2, "login fail in 2 seconds.")]
    assert read_table_rows(streaming_run, "warnings") == expected
    assert read_table_rows(job.run(mode="batch"), "warnings") == expected


def test_stream_fails_to_resume_after_output_table_is_overwritten(spark, tmp_path):
    job = TextJob(spark, tmp_path, traffic.approx_unique_visitors)
    job.run(view(1, 0))
    job.run(mode="batch")
    with pytest.raises(StreamingQueryException, match="Another run has replaced"):
        job.run(view(2, 7200))


def test_running_stream_picks_up_new_files(spark, tmp_path):
    job = TextJob(spark, tmp_path, logins.login_failure_alerts)
    run = job.run(mode="stream", trigger="100 milliseconds")
    try:
        job.deliver(
            login_line("fail", 0), login_line("fail", 1), login_line("success", 60)
        )
        for query in run.queries:
            query.processAllAvailable()
        assert read_table_rows(run, "warnings", "first_fail_ts", "last_fail_ts") == [
            (0, 1)
        ]
    finally:
        run.stop()
    run.await_termination()


def test_late_request_updates_ranking_for_its_window_only(spark, tmp_path, capsys):
    job = TextJob(
        spark, tmp_path, weblog.hot_urls, n=1, size="10 seconds", slide="10 seconds"
    )
    run = job.run(
        access_log_line("/b", 0), access_log_line("/c", 10), access_log_line("/d", 21)
    )
    assert read_table_rows(run, "rankings") == [(10, 1, "/b", 1), (20, 1, "/c", 1)]
    job.run(access_log_line("/a", 5), label="urls")
    assert read_table_rows(run, "rankings") == [(10, 1, "/a", 1), (20, 1, "/c", 1)]
    assert (
        capsys.readouterr().out
        == "urls rankings> 2024-01-01 00:00:10\nNo1: url=/a views=1\n"
    )


def test_streaming_url_counts_include_late_rows_within_watermark(spark, tmp_path):
    job = TextJob(spark, tmp_path, job=None)
    requests_df = read_feed(
        spark, ACCESS_LOG, str(job.inbox), input_format="text", streaming=True
    )
    counts_df = url_view_counts(
        watermarked(requests_df, "61 seconds"), "10 seconds", "5 seconds"
    )
    writer = counts_df.writeStream.option(
        "checkpointLocation", str(tmp_path / "checkpoint")
    )
    for lines in (
        [access_log_line("/a", 0), access_log_line("/b", 60)],
        [access_log_line("/a", 5), access_log_line("/b", 80)],
    ):
        job.deliver(*lines)
        writer.trigger(availableNow=True).start(
            str(tmp_path / "out")
        ).awaitTermination()
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert collect_rows(output_df) == [("/a", 5, 1), ("/a", 10, 2), ("/a", 15, 1)]


def test_order_verdict_is_emitted_only_after_deadline(spark, tmp_path):
    job = TextJob(spark, tmp_path, orders.order_deadline_verdicts, wait="0 seconds")
    run = job.run(order(1, "create", 0), order(1, "pay", 5), order(2, "create", 900))
    assert read_table_rows(run, "verdicts") == []
    assert read_table_rows(job.run(order(3, "create", 901)), "verdicts") == [
        (1, 900, "paid")
    ]


@pytest.mark.parametrize(
    ("retention", "status"), [(None, "paid_late"), ("1 minute", "pay_without_create")]
)
def test_late_payment_status_depends_on_state_retention(
    spark, tmp_path, retention, status
):
    job = TextJob(spark, tmp_path, orders.order_payment_status, retention=retention)
    run = job.run(order(1, "create", 0), order(2, "create", 5000))
    assert read_table_rows(run, "statuses", "order_id", "status") == [(1, "timeout")]
    job.run(order(2, "pay", 5001), order(1, "pay", 90_000), mode="drain")
    assert read_table_rows(run, "statuses", "order_id", "status") == [
        (1, status),
        (2, "paid"),
    ]
    assert read_table_rows(run, "alerts", "status_ts", "status") == [
        (900, "timeout"),
        (90_000, status),
    ]


# Each case: the job, a function that builds one key's history, an event that depends on that
# history hours later, and the output table with a filter matching the expected row.
LONG_LIVED_STATE_CASES = {
    "orders": (
        orders.order_payment_status,
        lambda key: [order(key, "create", 0)],
        order(1, "pay", 9000),
        ("statuses", "status = 'paid_late'"),
    ),
    "click_cap": (
        partial(marketing.click_blacklist, max_clicks=2),
        lambda key: [click(key, 0)] * 2,
        click(1, 9000),
        ("blacklist", "user_id = 1"),
    ),
    "bitmap": (
        partial(traffic.bitmap_visitors, size="1 day"),
        lambda key: [view(key, 0)],
        view(1, 9000),
        ("counts", "uv = 500"),
    ),
    "login_runs": (
        partial(logins.login_success_after_failures, within="1 day"),
        lambda key: [login_line("fail", 0, key)] * 2,
        login_line("success", 9000),
        ("warnings", "fail_count = 2"),
    ),
}


@pytest.fixture(scope="module")
def long_memories(request, spark, few_state_stores, tmp_path_factory):
    case_dirs = {
        name: tmp_path_factory.mktemp(name) for name in get_selected_names(request)
    }

    def run_case(name):
        job_fn, make_history, later_event, (table_name, condition) = (
            LONG_LIVED_STATE_CASES[name]
        )
        job = TextJob(spark, case_dirs[name], job_fn)
        watermark_event = make_history(0)[0].replace(str(T0), str(T0 + 5000))
        job.run(
            *(line for key in range(1, 500) for line in make_history(key)),
            watermark_event,
        )
        run = job.run(later_event, mode="drain")
        state_files = Path(run.output).glob("_checkpoint/**/memory/**/*.parquet")
        rescanned_count = sum(pq.read_metadata(file).num_rows for file in state_files)
        return rescanned_count, run.table(table_name).read().filter(condition).count()

    return run_in_parallel(run_case, case_dirs)


@pytest.mark.parametrize("name", LONG_LIVED_STATE_CASES)
def test_state_is_looked_up_by_key_without_rescanning_history(name, long_memories):
    rescanned_count, match_count = long_memories[name].result()
    assert rescanned_count < 5 and match_count == 1


def test_late_click_counts_towards_cap_without_suppressing_warning(spark, tmp_path):
    job = TextJob(spark, tmp_path, marketing.click_blacklist, max_clicks=1)
    for lines in (
        [click(1, 0), click(2, 5000)],
        [click(3, 5001)],
        [click(1, 1)],
        [click(1, 5002)],
    ):
        job.deliver(*lines)
    job.run(files_per_batch=1)
    job.run(click(1, 6000))
    assert read_table_rows(job.run(mode="drain"), "blacklist", "user_id", "ts") == [
        (1, 5002)
    ]


def test_late_create_event_does_not_suppress_pending_timeout(spark, tmp_path):
    job = TextJob(spark, tmp_path, orders.order_status_changes)
    job.run(order(1, "create", 5000))
    run = job.run(order(1, "create", 0), mode="drain")
    assert read_table_rows(run, "history") == [(1, 1, "timeout", 5900)]


def test_stream_resumes_after_source_compaction_but_fails_after_reload(spark, tmp_path):
    job = TextJob(spark, tmp_path, loading.load_feed, feed="user_actions")
    job.run(view(1, 0))
    load_run = job.run(view(2, 1), view(3, 2))

    def count_views(mode):
        run = JobRun(spark, str(tmp_path / "views"), mode, "loaded")
        traffic.page_views(run, f"{load_run.output}/events")
        return run

    count_views("catch_up")
    load_run.table("events").compact()
    assert read_table_rows(count_views("drain"), "counts") == [(3600, 3)]
    job.run(mode="batch")
    with pytest.raises(ValueError, match="loaded anew"):
        count_views("drain")


def test_load_counts_skipped_lines_and_feeds_downstream_jobs(spark, tmp_path):
    job = TextJob(spark, tmp_path, loading.load_feed, feed="user_actions")
    job.run(view(1, 0), "broken", mode="batch", on_error="skip")
    load_run = job.run(view(2, 86_400), mode="batch", on_error="skip")
    assert read_table_rows(load_run, "load_counts") == [(2, 1)]
    assert list(Path(load_run.output).glob("events/*/event_date=2024-01-02/*.parquet"))
    run = JobRun(spark, str(tmp_path / "views"), "drain", "loaded")
    traffic.page_views(run, f"{load_run.output}/events")
    assert read_table_rows(run, "counts") == [(3600, 1), (90_000, 1)]


def test_access_log_load_uses_configured_time_zone(spark, tmp_path):
    job = TextJob(spark, tmp_path, loading.load_access_log, time_zone="Europe/Berlin")
    assert read_table_rows(
        job.run(access_log_line("/", 0), mode="batch"), "events", "ts"
    ) == [(-3600,)]


def test_report_files_are_partitioned_by_day_and_sorted_by_window(spark, tmp_path):
    job = TextJob(spark, tmp_path, traffic.hot_items_report, slide="20 minutes")
    run = job.run(view(1, 86_400 - 1500, item=42), mode="batch")
    reports_by_partition = {
        path.parent.name: path.read_text()
        for path in Path(run.output).glob("files/*/*/*.txt")
    }
    format_block = "2024-01-{}:00\nNo1: item=42 views=1\n\n".format
    assert reports_by_partition == {
        "day=2024-01-01": format_block("01 23:40"),
        "day=2024-01-02": format_block("02 00:00") + format_block("02 00:20"),
    }


# Each case: an optional job that builds the target table, its inputs, and the job that ingests a delivery.
DELIVERY_JOBS = {
    "quarantine": (None, [], loading.quarantine_bad_lines),
    "strict_load": (None, [], loading.strict_file_load),
    "orders": (
        corrections.build_order_statuses,
        ["order_events"],
        corrections.merge_order_statuses,
    ),
    "traffic": (
        corrections.build_hourly_traffic,
        ["user_actions"],
        corrections.backfill_hourly_traffic,
    ),
    "payments": (
        corrections.build_pending_payments,
        ["order_events", "pay_receipts"],
        corrections.clear_pending_payments,
    ),
}


@pytest.fixture(scope="module")
def delivered_twice(request, spark, odd_shop):
    shop = ShopDataset(spark, odd_shop)

    def ingest_twice(name):
        setup_job, inputs, job = DELIVERY_JOBS[name]
        run = shop.batch(setup_job, *inputs) if setup_job else shop.new_run()
        for _ in range(2):
            job(run, shop.path("feed_lines"))
        return run

    return run_in_parallel(ingest_twice, get_selected_names(request))


@pytest.mark.parametrize("name", DELIVERY_JOBS)
def test_redelivery_is_idempotent(name, delivered_twice):
    run = delivered_twice[name].result()
    for table_dir in Path(run.output.removeprefix("file:")).iterdir():
        table = run.table(table_dir.name)
        assert table.read().count() > 0
        if table_dir.name == "manifest":
            assert_same_rows(table.read().toArrow(), table.read_last_write().toArrow())
        else:
            assert table.read_last_write().count() == 0


def test_strict_load_ingests_all_rows_from_valid_files_only(spark, tmp_path, odd_shop):
    run = JobRun(spark, str(tmp_path))
    loading.strict_file_load(run, str(odd_shop / "feed_lines.parquet"))
    manifest_df = run.table("manifest").read().filter("feed = 'ad_clicks'")
    assert collect_rows(manifest_df.select("status").distinct()) == [
        ("loaded",),
        ("rejected",),
    ]
    loaded_counts_df = run.table("ad_clicks").read().groupBy("file_name").count()
    accepted_df = manifest_df.filter("status = 'loaded'")
    assert collect_rows(loaded_counts_df) == collect_rows(
        accepted_df, "file_name", "line_count"
    )


def test_strict_load_accepts_corrected_file_and_rejects_changes_after_load(
    spark, tmp_path
):
    run = JobRun(spark, str(tmp_path / "out"))

    def load_lines(*lines):
        file_metadata = {"feed": "user_actions", "file_name": "a.csv"}
        rows = [
            {"arrival_no": i, **file_metadata, "line": line}
            for i, line in enumerate(lines)
        ]
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / "delivery.parquet")
        loading.strict_file_load(run, str(tmp_path / "delivery.parquet"))

    load_lines(view(1, 0), "broken")
    load_lines(view(1, 0))
    for modified_lines in (
        [view(1, 0), view(2, 0)],
        [view(1, 0), "broken"],
        [view(1, 1)],
    ):
        with pytest.raises(ValueError, match="other content.*a.csv"):
            load_lines(*modified_lines)
    assert read_table_rows(run, "manifest", "line_count", "status") == [(1, "loaded")]
    assert read_table_rows(run, "user_actions", "user_id", "ts") == [(1, 0)]


def test_route_alerts_runs_only_selected_detectors_and_is_idempotent(
    spark, tmp_path, capsys
):
    (tmp_path / "orders.csv").write_text(order(8, "create", 0))
    run = JobRun(spark, str(tmp_path / "out"), input_format="text", label="")
    for _ in range(2):
        operations.route_alerts(
            run, orders=str(tmp_path / "orders.csv"), kinds=["order_timeout"]
        )
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["order_timeout"]
    assert read_table_rows(run, "order_timeout") == [("order_timeout", 0, "8", 0)]
    expected_line = "order_timeout> kind=order_timeout arrival_no=0 subject=8 ts=2024-01-01 00:00:00"
    assert capsys.readouterr().out.splitlines() == [expected_line] * 2
    with pytest.raises(ValueError, match="pay_receipts"):
        operations.route_alerts(run, orders=str(tmp_path), kinds=["unmatched_pay"])


def test_ledger_is_partitioned_by_status_and_overwritten_on_rerun(
    spark, tmp_path, odd_shop
):
    run = JobRun(spark, str(tmp_path), on_error="skip")
    feed_paths = [
        str(odd_shop / f"{name}.parquet") for name in ("order_events", "pay_receipts")
    ]
    for _ in range(2):
        payments.settlement_ledger(run, *feed_paths)
    order_ids = read_table_rows(run, "ledger", "order_id")
    assert (
        len(order_ids)
        == len(set(order_ids))
        == pq.read_table(tmp_path / "ledger").num_rows
    )
    assert list(tmp_path.glob("ledger/*/status=paid_late"))


def test_summary_rerun_overwrites_only_requested_day(spark, tmp_path, odd_shop):
    feed_names = [
        "user_actions",
        "app_marketing",
        "ad_clicks",
        "login_events",
        "order_events",
    ]
    actions_path, *other_paths = (
        str(odd_shop / f"{name}.parquet") for name in feed_names
    )
    run = JobRun(spark, str(tmp_path / "out"), on_error="skip")
    operations.hourly_operations_summary(run, actions_path, *other_paths)
    before = read_table_rows(run, "summary", "window_end", "pv", "orders_paid")
    pq.write_table(pq.read_table(actions_path).slice(0, 0), tmp_path / "none.parquet")
    operations.hourly_operations_summary(
        run, str(tmp_path / "none.parquet"), *other_paths, day="2024-01-01"
    )
    expected = [(end, 0 if 0 < end <= 86_400 else pv, paid) for end, pv, paid in before]
    assert (
        read_table_rows(run, "summary", "window_end", "pv", "orders_paid")
        == expected
        != before
    )
    for name in feed_names:
        pq.write_table(
            pq.read_table(odd_shop / f"{name}.parquet").slice(0, 0), tmp_path / name
        )
    empty_feed_paths = (str(tmp_path / name) for name in feed_names)
    operations.hourly_operations_summary(run, *empty_feed_paths, day="2024-01-01")
    assert read_table_rows(run, "summary", "window_end") == [
        (end,) for end, *_ in before if not 0 < end <= 86_400
    ]


def test_batch_only_job_rejects_stream_mode(spark, tmp_path):
    with pytest.raises(ValueError, match="batch only"):
        loading.strict_file_load(JobRun(spark, str(tmp_path), "stream"), str(tmp_path))
