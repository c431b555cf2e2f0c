"""Tests for the shuffle volume and edge-case results of the item rankings.

All rows, including the malformed ones, are synthetic.
"""

import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from shopwatch.analytics import ads, items
from shopwatch.functions.times import ALL_TIME, SECOND, Period
from shopwatch.jobs import traffic
from shopwatch.operators import windows
from shopwatch.session import materialize, overridden
from shopwatch.sources.feeds import USER_ACTIONS
from shopwatch.streaming.runs import JobRun
from tests.support import T0, make_events, make_df, recorded_work, collect_rows

PANE_SCHEMA = "item_id long, behavior string, weight long"


def make_period(start_s, end_s):
    return Period((T0 + start_s) * SECOND, (T0 + end_s) * SECOND)


def test_backlog_is_shuffled_once_for_state_and_once_for_ranking(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(windows, "WINDOWS_PER_BLOCK", 32)
    rng, num_views = random.Random(1), 40_000
    rows = [
        (n, 1, rng.randrange(5000), 1, "pv", T0 + rng.randrange(3000))
        for n in range(num_views)
    ]
    make_df(spark, USER_ACTIONS.table_schema, rows).write.parquet(str(tmp_path / "in"))
    run = JobRun(spark, str(tmp_path / "out"), "drain")
    with recorded_work(spark) as metrics:
        traffic.hot_items(run, str(tmp_path / "in"), size="20 seconds")
    assert num_views < metrics["shuffled_rows"] < 2.5 * num_views


def test_panes_are_pre_aggregated_for_short_period(spark):
    panes = make_events(
        spark, PANE_SCHEMA, [(1, "pv", 2, offset_s) for offset_s in range(0, 3600, 5)]
    )
    ranking = items.hot_items(
        panes, weight="weight", period=make_period(3595, 3600), per_pane=True
    )
    with recorded_work(spark) as metrics:
        assert collect_rows(ranking) == [(3600, 1, 1, 1440)]
    assert metrics["shuffled_rows"] < 360


@pytest.mark.parametrize(
    "period", [ALL_TIME, make_period(100, 160), make_period(9000, 9900)]
)
def test_per_pane_ranking_matches_default_with_nulls_and_duplicates(
    spark, either_plan, period
):
    rng = random.Random(2)
    choices = (
        [1, 1, 2, 3, 4, -5, None],
        ["pv", "pv", "buy", None],
        [1, 2, 0, None],
        range(400),
    )
    rows = [tuple(map(rng.choice, choices)) for _ in range(300)]
    panes = make_events(spark, PANE_SCHEMA, rows + rows[:50])
    panes = panes.withColumn("ts", F.when(F.col("arrival_no") > 9, F.col("ts")))
    options = {
        "size": "60 seconds",
        "slide": "7 seconds",
        "weight": "weight",
        "period": period,
    }
    expected = collect_rows(items.hot_items(panes, **options))
    assert collect_rows(items.hot_items(panes, per_pane=True, **options)) == expected


def test_skewed_block_is_split_across_partitions(spark):
    ranges = spark.range(20_000).selectExpr(
        "id AS key", "0L AS first", "9L AS last", "1L AS n"
    )
    disjoint_ranges = windows.to_disjoint_ranges(ranges, ["key"], ["n"], by_time=True)
    partition_counts = disjoint_ranges.groupBy(F.spark_partition_id()).count()
    assert partition_counts.agg(F.max("count")).first()[0] < 20_000 / 8


@pytest.mark.parametrize(("broadcast_limit", "shuffles"), [("16k", 0), ("-1", 1)])
def test_views_are_shuffled_once_unless_ban_list_is_broadcast(
    spark, broadcast_limit, shuffles
):
    num_views = 50_000
    events = spark.range(num_views).selectExpr(
        "id AS arrival_no",
        "id % 5 AS user_id",
        "id % 2 AS item_id",
        "IF(id % 5 = 0, 0, id) AS ad_id",
        "'pv' AS behavior",
        f"timestamp_seconds({T0} + id % 300) AS ts",
    )
    events = materialize(events, "rows").filter(F.isnotnull("user_id"))
    broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    with overridden(spark, broadcast_conf), recorded_work(spark) as metrics:
        ranking = collect_rows(
            items.hot_items_by_visitors(events, ads.find_daily_clicks_over_cap(events))
        )
    assert ranking[:2] == [(300, 1, 0, 4, 20_000), (300, 2, 1, 4, 20_000)]
    assert metrics["shuffled_rows"] // num_views == shuffles


def test_visitor_ranking_handles_nulls_duplicates_and_ban_boundary(spark, either_plan):
    rows = [
        (1, 7, "pv", 0),
        (1, 7, "pv", 0),
        (1, 7, "pv", -1),
        (2, 7, "pv", -1),
        (2, 7, "pv", 0),
    ]
    rows += [(None, 8, "pv", 0), (3, None, "pv", 0), (3, 7, None, 0), (4, 7, "pv", 0)]
    actions = make_events(spark, "user_id long, item_id long, behavior string", rows)
    actions = actions.withColumn("ts", F.when(F.col("arrival_no") < 8, F.col("ts")))
    ban_date = date(2024, 1, 1)
    bans = make_df(
        spark,
        "user_id long, event_date date",
        [(2, ban_date), (None, ban_date), (1, None)] * 2,
    )
    assert collect_rows(
        items.hot_items_by_visitors(actions, bans, size="10 minutes")
    ) == [
        (0, 1, 7, 2, 2),
        (300, 1, 7, 2, 4),
        (300, 2, None, 1, 1),
        (300, 3, 8, 0, 1),
        (600, 1, None, 1, 1),
        (600, 2, 7, 1, 2),
        (600, 3, 8, 0, 1),
    ]
    ranking_without_bans = items.hot_items_by_visitors(
        actions, bans.limit(0), n=1, size="10 minutes"
    )
    assert collect_rows(ranking_without_bans) == [
        (0, 1, 7, 2, 2),
        (300, 1, 7, 2, 5),
        (600, 1, 7, 2, 3),
    ]
