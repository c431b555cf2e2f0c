"""Test that approximate queries match exact results within their documented error bounds."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopwatch.analytics import reach, weblog
from shopwatch.jobs.traffic import returning_visitors
from shopwatch.plans.catalog import QUERIES
from shopwatch.plans.plain_sql import with_feed_ctes
from shopwatch.streaming.runs import JobRun
from tests.support import T0, connect_duckdb, sort_rows, collect_rows, run_in_parallel

APPROXIMATE_QUERIES = [name for name in QUERIES if name.startswith("approx_")] + [
    "item_navigation_rank"
]


@pytest.fixture(scope="module", params=["shop", "odd rows"])
def compare(request, spark, data_root, odd_shop):
    data_dir = data_root / "sf0.01" if request.param == "shop" else odd_shop
    estimates = run_in_parallel(
        lambda name: collect_rows(QUERIES[name](spark, str(data_dir))),
        APPROXIMATE_QUERIES,
    )

    def get_estimated_and_exact_rows(name, reference_sql):
        exact = sort_rows(
            connect_duckdb(data_dir).sql(with_feed_ctes(reference_sql)).fetchall()
        )
        assert exact
        return estimates[name].result(), exact

    return get_estimated_and_exact_rows


@pytest.mark.parametrize(
    ("name", "groups", "grouping"),
    [
        ("approx_unique_visitors", f"t // 3600 * 3600 + 3600 - {T0}", "ALL"),
        ("approx_category_reach", "category_id, ts::DATE", "CUBE (1, 2)"),
    ],
)
def test_visitor_estimates_are_within_tolerance(compare, name, groups, grouping):
    reference_sql = f"SELECT {groups}, count(*), count(DISTINCT user_id) FROM views GROUP BY {grouping}"
    for (*other_values, uv), (*exact_other_values, exact_uv) in zip(
        *compare(name, reference_sql), strict=True
    ):
        assert other_values == exact_other_values
        assert abs(uv - exact_uv) <= max(2, 0.05 * exact_uv)


def test_high_cardinality_estimate_is_accurate_and_ignores_duplicates_and_order(spark):
    def estimate_uv(users):
        ts = F.timestamp_seconds(F.lit(T0))
        views = users.toDF("user_id").withColumns({"behavior": F.lit("pv"), "ts": ts})
        return reach.approx_unique_visitors(views).first().uv

    users = spark.range(0, 300_000, 1, 1)
    assert estimate_uv(users) == pytest.approx(300_000, rel=0.03)
    assert estimate_uv(users) == estimate_uv(users.union(users).repartition(7))
    assert estimate_uv(users) == estimate_uv(spark.range(299_999, -1, -1, 1))


def test_hot_url_estimates_are_within_tolerance(compare):
    reference_sql = """SELECT ts::DATE, url, count(*), sum(count(*)) OVER (PARTITION BY ts::DATE)
        FROM requests GROUP BY 1, 2"""
    estimated, exact = compare("approx_hot_urls", reference_sql)
    hot_urls = {(day, url): counts for day, url, *counts in estimated}
    for day, url, count, total in exact:
        if (day, url) in hot_urls:
            assert hot_urls.pop((day, url)) == [
                pytest.approx(count, abs=0.001 * total),
                total,
            ]
            assert count >= 0.008 * total
        else:
            assert count < 0.01 * total
    assert not hot_urls


def test_finds_hot_urls_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1000
    url = (
        F.when(bucket < 10, "/just hot")
        .when(bucket < 17, "/warm")
        .otherwise(F.hex("id"))
    )
    requests = spark.range(500_000).select(
        url.alias("url"), F.timestamp_seconds(bucket).alias("ts")
    )
    result = collect_rows(weblog.approx_hot_urls(requests), "url", "view_count")
    assert result == [("/just hot", pytest.approx(5000, abs=500))]


def test_returning_visitors_has_no_false_negatives_and_few_false_positives(compare):
    reference_sql = """SELECT ts::DATE, user_id, count(*),
            ts::DATE > min(ts::DATE) OVER (PARTITION BY user_id)
        FROM views GROUP BY 1, 2"""
    new_visitors = Counter()
    false_positives = Counter()
    for estimated, exact in zip(
        *compare("approx_returning_visitors", reference_sql), strict=True
    ):
        assert estimated[:3] == exact[:3] and estimated[3] >= exact[3]
        new_visitors[exact[0]] += not exact[3]
        false_positives[exact[0]] += estimated[3] != exact[3]
    assert false_positives[min(new_visitors)] == 0
    assert all(
        false_positives[day] <= max(3, 0.02 * new_visitors[day]) for day in new_visitors
    )


def test_incremental_run_detects_returning_visitors_from_persisted_state(
    spark, tmp_path
):
    run = JobRun(spark, str(tmp_path / "out"), input_format="text")
    for day, user_ids in [(0, [1, 2]), (1, [3]), (3, [2, 4]), (3, [2, 4])]:
        path = tmp_path / f"{day}.csv"
        path.write_text(
            "".join(f"{user_id},1,1,pv,{T0 + day * 86_400}\n" for user_id in user_ids)
        )
        returning_visitors(run, str(path))
    visitors = run.table("visitors").read().filter("event_date = '2024-01-04'")
    assert collect_rows(visitors, "user_id", "seen_before") == [(2, True), (4, False)]


def test_returning_visitors_job_count_does_not_scale_with_date_range(spark, tmp_path):
    def count_spark_jobs(num_days: int) -> int:
        path = tmp_path / f"{num_days}.csv"
        sc = spark.sparkContext
        path.write_text(
            "".join(
                f"{day // 2},1,1,pv,{T0 + day * 86_400}\n" for day in range(num_days)
            )
        )
        sc.setJobGroup(str(path), "returning visitors")
        returning_visitors(
            JobRun(spark, str(tmp_path / str(num_days)), input_format="text"), str(path)
        )
        return len(sc.statusTracker().getJobIdsForGroup(str(path)))

    four_day_jobs, full_year_jobs = (
        future.result()
        for future in run_in_parallel(count_spark_jobs, [4, 365]).values()
    )
    # Spark runs a separate job to list many partition directories, and may pick another join plan.
    assert 0 < full_year_jobs <= four_day_jobs + 3


def test_payment_wait_quantiles_are_within_rank_error(compare):
    reference_sql = f"""SELECT epoch(date_trunc('hour', create_ts)) + 3600 - {T0},
            list_sort(list(epoch(pay_ts) - epoch(create_ts)))
        FROM order_statuses WHERE pay_ts >= create_ts GROUP BY 1"""
    for estimated, (window_end, waits) in zip(
        *compare("approx_payment_wait_quantiles", reference_sql), strict=True
    ):
        assert estimated[:2] == (window_end, len(waits))
        for quantile, wait in zip((0.5, 0.9, 0.99), estimated[2:], strict=True):
            min_rank = max(1, math.floor((quantile - 0.005) * len(waits)))
            assert (
                wait in waits[min_rank - 1 : math.ceil((quantile + 0.005) * len(waits))]
            )


def test_item_pagerank_matches_exact_solution(compare):
    reference_sql = """SELECT item_id, if(t - lag(t) OVER visit <= 1800, lag(item_id) OVER visit, item_id)
        FROM views WINDOW visit AS (PARTITION BY user_id ORDER BY t, arrival_no)"""
    ranked, edges = compare("item_navigation_rank", reference_sql)
    index = {item: i for i, item in enumerate(sorted({item for item, _ in edges}))}
    adjacency = np.zeros((len(index), len(index)))
    for item, prev_item in edges:
        adjacency[index[prev_item], index[item]] += item != prev_item
    transition_matrix = np.where(adjacency.sum(1, keepdims=True) > 0, adjacency, 1.0)
    transition_matrix /= transition_matrix.sum(1, keepdims=True)
    coefficients = np.eye(len(index)) - 0.85 * transition_matrix.T
    exact_scores = np.linalg.solve(coefficients, np.full(len(index), 0.15 / len(index)))
    assert [row[:3] for row in ranked] == list(
        zip(index, adjacency.sum(0), adjacency.sum(1), strict=True)
    )
    assert [row[3] for row in ranked] == pytest.approx(exact_scores, rel=1e-3)
