"""Test the physical plan properties that keep queries fast and limit skew at scale."""

import re

import pytest
from pyspark.sql import functions as F

from shopwatch.analytics import items
from shopwatch.functions.times import SECOND, Period
from shopwatch.operators.ordered import Timeline
from shopwatch.plans.catalog import QUERIES
from shopwatch.plans.shop import ShopDataset
from shopwatch.sources.feeds import USER_ACTIONS
from shopwatch.sources.readers import read_feed


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("capped_ad_clicks", 1),
        ("cart_timeouts", 1),
        ("reconcile_one_to_one", 1),
        ("unmatched_payments", 1),
        ("approx_hot_urls", 1),
        ("purchase_funnel", 2),
        ("url_view_counts", 2),
        ("hot_pages", 4),
    ],
)
def test_plan_is_jvm_only_with_expected_shuffle_count(spark, odd_shop, name, shuffles):
    plan = get_physical_plan(QUERIES[name](spark, str(odd_shop)))
    assert plan.count("Exchange ") == shuffles
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


def test_hot_items_avoids_row_expansion_and_ranks_before_shuffle(spark, odd_shop):
    plan = get_physical_plan(
        items.hot_items(ShopDataset(spark, odd_shop).read("user_actions"))
    )
    assert "Expand" not in plan and "Join" not in plan
    assert len(re.findall("WindowGroupLimit.*Partial", plan)) == 2


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, odd_shop, capsys):
    path = str(odd_shop / "user_actions.parquet")
    period = Period(100 * SECOND, 200 * SECOND)
    events = read_feed(spark, USER_ACTIONS, path, on_error="skip", period=period)
    events.select("user_id").explain("formatted")
    scan = dict(re.findall("(PushedFilters|ReadSchema): (.*)", capsys.readouterr().out))
    assert "IsNotNull(item_id)" in scan["PushedFilters"]
    assert "GreaterThanOrEqual(epoch_s,100)" in scan["PushedFilters"]
    assert "behavior" not in scan["ReadSchema"]


@pytest.mark.parametrize("seconds", [86_400, 1])
def test_timeline_splits_hot_key_into_small_partitions_even_within_one_second(
    spark, seconds
):
    row_id = F.col("id")
    df = spark.range(300_000).select(
        (row_id * 1000).alias("arrival_no"),
        F.when(row_id % 3 == 0, -1).otherwise(row_id).alias("key"),
        F.timestamp_seconds(row_id % seconds).alias("ts"),
    )
    group_sizes = df.groupBy("key", *Timeline.of(df, ["key"]).slices).count()
    assert group_sizes.agg(F.max("count")).first()[0] < 2000
