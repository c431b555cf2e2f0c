"""Tests for storing events with their aggregates in keyed state, and the running visitor count built on it.

All input rows, including the invalid ones, are synthetic.
"""

import pytest
from pyspark.sql import functions as F

from shopwatch.jobs import traffic
from shopwatch.sources.feeds import USER_ACTIONS
from shopwatch.streaming.keyed import beside_totals
from shopwatch.streaming.runs import JobRun
from tests.support import T0, make_df, recorded_work, collect_rows

pytestmark = pytest.mark.usefixtures("few_state_stores")


def view(arrival_no, user, offset_s):
    return (arrival_no, user, 1, 1, "pv", T0 + offset_s)


def running_visitors(spark, base_dir, rows, mode):
    input_path = str(base_dir / "inbox")
    make_df(spark, USER_ACTIONS.table_schema, rows).coalesce(1).write.parquet(
        input_path, mode="append"
    )
    run = JobRun(spark, str(base_dir / "out"), mode, on_error="skip")
    traffic.running_visitors(run, input_path)
    return run.table("views").read()


def test_running_visitors_reads_input_once_and_micro_batch_twice(spark, tmp_path):
    n_views, n_users = 1000, 10
    rows = [view(i, i % n_users, i) for i in range(n_views)]
    with recorded_work(spark) as metrics:
        result_df = running_visitors(spark, tmp_path, rows, "drain")
    assert collect_rows(result_df, "arrival_no", "uv") == [
        (i, min(i + 1, n_users)) for i in range(n_views)
    ]
    assert n_views <= metrics["read_rows"] < 3.1 * n_views


def test_running_visitors_handles_dirty_empty_and_late_batches(spark, tmp_path):
    invalid_rows = [view(3, None, 5), (4, 9, 1, 1, None, T0), (5, 9, 1, 1, "pv", None)]
    batches = [
        [],
        [view(1, 1, 5), view(1, 1, 5), view(2, 1, 5), *invalid_rows, view(6, 2, 1000)],
        [],
        # Event 7 is too late to be emitted, but its hourly window is still open, so its user is counted.
        [view(7, 3, 5), view(8, 1, 1001), view(9, 1, 7300)],
        [],
    ]
    for rows in batches:
        running_visitors(spark, tmp_path, rows, "catch_up")
    result_df = running_visitors(
        spark, tmp_path, [view(10, 4, 3599), view(2**40, 1, 7301)], "drain"
    )
    assert collect_rows(result_df, "arrival_no", "ts", "uv") == [
        (1, 5, 1),
        (2, 5, 1),
        (6, 1000, 2),
        (8, 1001, 3),
        (9, 7300, 1),
        (2**40, 7301, 1),
    ]


@pytest.mark.parametrize("one_pass", [False, True])
def test_totals_keep_null_keys_and_details_but_drop_null_timestamps(spark, one_pass):
    rows = [("a", 1, 5), ("a", 1, 5), ("a", None, 7), (None, 2, 65), ("a", 3, None)]
    events_df = make_df(spark, "key string, detail long, ts long", rows).withColumn(
        "ts", F.timestamp_seconds(F.col("ts") + T0)
    )
    result_df = beside_totals(
        events_df, ["key"], "1 minute", one_pass=one_pass, n=F.count("*")
    )
    assert collect_rows(result_df) == [
        (None, None, 60, True, 1),
        (None, 2, 65, False, 1),
        ("a", None, 0, True, 3),
        ("a", None, 7, False, 1),
        ("a", 1, 5, False, 2),
    ]
