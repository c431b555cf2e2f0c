"""Compare generic operators with brute-force results on random data with hot and null keys."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopwatch.functions.times import SECOND, Period
from shopwatch.operators import graphs
from shopwatch.operators.anchored import anchored_windows
from shopwatch.operators.bloom import BloomFilter
from shopwatch.operators.graphs import (
    find_member_components,
    compute_hop_distances,
    page_rank,
)
from shopwatch.operators.joins import full_key_join, interval_join
from shopwatch.operators.ordered import RunningAggregate, Timeline, with_max_prior_ts
from shopwatch.operators.ranking import top_n
from shopwatch.operators.skew import HotKeys, salted_join
from shopwatch.operators.windows import (
    SlidingWindows,
    top_n_by_window_total,
    window_counts,
    sum_per_window,
)
from shopwatch.session import materialize, overridden
from tests.support import (
    T0,
    make_events,
    make_df,
    sort_rows,
    recorded_work,
    collect_rows,
)

WINDOW_SPECS = [(60, 60), (60, 25), (60, 5), (100, 7), (300, 1)]


def random_rows(seed, count=300, span=700):
    rng = random.Random(seed)
    keys = ["hot"] * 5 + ["a", "b", "c", "d", None]
    return [
        (rng.choice(keys), rng.randrange(25), rng.randrange(span)) for _ in range(count)
    ]


def window_ends(time, size, slide):
    last_start = (T0 + time) // slide * slide - T0
    return [start + size for start in range(last_start, time - size, -slide)]


@pytest.mark.parametrize(("size", "slide"), WINDOW_SPECS)
def test_window_counts(spark, either_plan, size, slide):
    rows = random_rows(1)
    counts = Counter(
        (end, key) for key, _, time in rows for end in window_ends(time, size, slide)
    )
    result = window_counts(
        make_events(spark, "key string, n long", rows),
        ["key"],
        size * SECOND,
        slide * SECOND,
    )
    assert collect_rows(result) == sort_rows(
        (end - size, end, key, n) for (end, key), n in counts.items()
    )


def test_event_is_assigned_to_720_default_windows(spark):
    result = window_counts(
        make_events(spark, "key string", [("a", 0)]), [], "1 hour", "5 seconds"
    )
    assert collect_rows(result, "window_end") == [(end,) for end in range(5, 3601, 5)]


def test_window_counts_keeps_only_windows_ending_in_period(spark):
    period = Period((T0 + 10) * SECOND, (T0 + 20) * SECOND)
    result = window_counts(
        make_events(spark, "key string", [("a", 0)]),
        [],
        "1 hour",
        "5 seconds",
        period=period,
    )
    assert collect_rows(result, "window_end") == [(15,), (20,)]


@pytest.mark.parametrize(("size", "slide"), WINDOW_SPECS)
def test_distinct_members_per_window(spark, size, slide):
    rows = random_rows(2)
    windows = SlidingWindows(size * SECOND, slide * SECOND)
    seen = {
        (end, key, member)
        for key, member, time in rows
        for end in window_ends(time, size, slide)
    }
    counts = Counter((end, key) for end, key, _ in seen)
    ranges = windows.presence(
        make_events(spark, "key string, member long", rows), ["key"], "member", "n"
    )
    result = sum_per_window(ranges, ["key"], ["n"]).select(windows.end(), "key", "n")
    assert collect_rows(result) == sort_rows((*group, n) for group, n in counts.items())


@pytest.mark.parametrize(("size", "slide"), WINDOW_SPECS)
@pytest.mark.parametrize("popularity", ["flat", "all tied", "steep"])
def test_top_n_by_window_total(spark, monkeypatch, size, slide, popularity):
    # Use small blocks so that window ranges cross block boundaries.
    monkeypatch.setattr("shopwatch.operators.windows.WINDOWS_PER_BLOCK", 256)
    rng = random.Random(3)
    windows = SlidingWindows(size * SECOND, slide * SECOND)
    sample_key = {
        "flat": lambda: rng.randrange(25),
        "all tied": lambda: rng.randrange(10**9),
        "steep": lambda: int(rng.paretovariate(0.7)),
    }[popularity]
    rows = [
        (sample_key(), rng.choice([0, 1500]) + rng.randrange(700)) for _ in range(900)
    ]
    negated_counts = defaultdict(Counter)
    for key, time in rows:
        for end in window_ends(time, size, slide):
            negated_counts[end][key] -= 1
    expected = [
        (end, rank, key, -n)
        for end, keys in negated_counts.items()
        for rank, (n, key) in enumerate(
            sorted((n, key) for key, n in keys.items())[:3], start=1
        )
    ]
    ranges = windows.ranges(
        make_events(spark, "key long", rows), ["key"], {"n": F.lit(1)}
    )
    result = top_n_by_window_total(ranges, "key", "n", 3).select(
        windows.end(), "rank", "key", "n"
    )
    assert collect_rows(result) == sorted(expected)


def test_tiling_retains_key_ranked_first_by_tiebreaker(spark, either_plan):
    rows = [("leader", 0, 4095, 5), ("equal", 10, 12, 5), ("beaten", 10, 700, 4)]
    ranges = make_df(spark, "key string, first long, last long, n long", rows)
    top_keys_df = top_n_by_window_total(ranges, "key", "n", 1)
    assert collect_rows(top_keys_df.groupBy("key").count()) == [
        ("equal", 3),
        ("leader", 4093),
    ]


@pytest.mark.parametrize("length", [0, 2, 7, 40])
def test_anchored_windows(spark, either_plan, length):
    rows = [row for row in random_rows(10, count=900) if row[0] is not None]
    expected = []
    for key, time, n in sorted((key, time, n) for key, n, time in rows):
        if not expected or key != expected[-1][0] or time > expected[-1][1] + length:
            expected.append([key, time, time, 0])
        expected[-1][2] = time
        expected[-1][3] += n < 10
    events = make_events(spark, "key string, n long", rows)
    result = anchored_windows(
        events, ["key"], length * SECOND, {"small": F.col("n") < 10}
    )
    assert collect_rows(result) == list(map(tuple, expected))


@pytest.mark.parametrize("n", [2, 1500])
def test_top_n_below_and_above_map_side_limit(spark, n):
    df = spark.range(4000).withColumn("group", F.col("id") >= 3990)
    result = top_n(df, ["group"], [F.desc("id")], n)
    expected = [(3990 - rank, rank) for rank in range(1, n + 1)]
    expected += [(4000 - rank, rank) for rank in range(1, min(n, 10) + 1)]
    assert collect_rows(result, "id", "rank") == sorted(expected)


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("span", [1, 700])
def test_timeline_aggregates_preceding_and_following_rows(
    spark, either_plan, keys, span
):
    rows = random_rows(4, span=span)
    sequences = defaultdict(list)
    for arrival_no, (key, n, time) in enumerate(rows):
        sequences[key if keys else None].append((time, arrival_no, n))
    expected = []
    for sequence in map(sorted, sequences.values()):
        for i, (_, arrival_no, _) in enumerate(sequence):
            prior = sequence[:i]
            zeros = [row[1] for row in sequence[i + 1 :] if row[2] == 0]
            total, previous = (
                (sum(row[2] for row in prior), prior[-1][1]) if i else (None, None)
            )
            expected.append((arrival_no, total, previous, zeros[0] if zeros else None))
    timeline = Timeline.of(make_events(spark, "key string, n long", rows), keys)
    result = timeline.add(
        total=RunningAggregate(F.sum, F.col("n")),
        previous=timeline.previous(),
        zero=timeline.following(where=F.col("n") == 0),
    ).rows
    columns = ["arrival_no", "total", "previous.arrival_no", "zero.arrival_no"]
    assert collect_rows(result, *columns) == sorted(expected)


def test_max_prior_ts_handles_full_int64_arrival_number_range(spark):
    rows = [(-(2**63), 5), (-1, 3), (0, 9), (2**30, 1), (2**50, 12), (2**63 - 1, 2)]
    events = make_df(spark, "arrival_no long, t long", rows).withColumn(
        "ts", F.timestamp_seconds(F.col("t") + T0)
    )
    result = collect_rows(with_max_prior_ts(events, "latest"), "arrival_no", "latest")
    assert [latest for _, latest in result] == [None, 5, 5, 9, 9, 12]


def test_hot_key_is_detected_and_salted(spark):
    key = F.when(F.col("id") < 100_000, -1).otherwise(F.col("id"))
    df = spark.range(300_000).withColumn("key", key)
    hot_keys = HotKeys(df, ["key"])
    assert df.filter(hot_keys.is_hot).count() == 100_000
    group_sizes = hot_keys.scattered(df).groupBy(hot_keys.join_keys).count()
    assert group_sizes.agg(F.max("count")).first()[0] < 14_000
    assert not HotKeys(df, ["id"])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, either_plan, how):
    left_df = make_events(spark, "key string, n long", random_rows(5))
    right_df = make_df(
        spark,
        "key string, m long",
        [("hot", 1), ("hot", 2), ("a", 3), (None, 4), ("z", 5)],
    )
    expected = collect_rows(left_df.join(right_df, ["key"], how))
    assert collect_rows(salted_join(left_df, right_df, ["key"], how)) == expected


def make_join_case(spark, bounds):
    left = random_rows(6, 150) + [("left only", 0, 0)] * 30
    right = random_rows(7, 150)
    right += [(f"rare {n}", 0, n) for n in range(40)] + [("right only", 0, 0)] * 30
    left += [(f"rare {n}", 0, n) for n in range(20, 60)]
    matched = [
        (i, j)
        for i, (key, _, time) in enumerate(left)
        for j, (right_key, _, right_time) in enumerate(right)
        if key is not None
        and key == right_key
        and bounds[0] <= right_time - time <= bounds[1]
    ]
    unmatched = [(i, None) for i in set(range(len(left))) - {i for i, _ in matched}]
    unmatched += [(None, j) for j in set(range(len(right))) - {j for _, j in matched}]
    input_dfs = [
        make_events(spark, "key string, n long", rows)
        .drop("n")
        .toDF(name, "key", f"{name}_ts")
        for name, rows in (("i", left), ("j", right))
    ]
    return input_dfs, matched, unmatched


@pytest.mark.parametrize("bounds", [(-5, 5), (0, 0), (70, 200), (-130, -100)])
@pytest.mark.parametrize("how", ["inner", "full"])
def test_interval_join(spark, bounds, how):
    input_dfs, matched, unmatched = make_join_case(spark, bounds)
    result = interval_join(
        *input_dfs, "key", ("i_ts", "j_ts"), [b * SECOND for b in bounds], how
    )
    assert collect_rows(result, "i", "j") == sort_rows(
        matched + unmatched if how == "full" else matched
    )


def test_full_key_join(spark, either_plan):
    input_dfs, matched, unmatched = make_join_case(spark, (-1000, 1000))
    assert collect_rows(full_key_join(*input_dfs, "key"), "i", "j") == sort_rows(
        matched + unmatched
    )


def test_connected_components_with_long_chain_skewed_hub_and_isolated_member(
    spark, either_plan
):
    chain = random.Random(8).sample(range(1000, 2000), 150)
    edges = [
        (member, f"hub {i + offset}")
        for i, member in enumerate(chain)
        for offset in (0, 1)
    ]
    edges += [(member, "busy") for member in range(-50, 50)] + [
        (5000, "own"),
        (5000, "own too"),
    ]
    expected = [(member, min(chain)) for member in chain]
    expected += [(member, -50) for member in range(-50, 50)] + [(5000, 5000)]
    result = find_member_components(
        make_df(spark, "member long, hub string", edges), "member", "hub"
    )
    assert collect_rows(result) == sorted(expected)


def test_hop_distances_use_nearest_source_and_break_ties_by_lowest_id(
    spark, either_plan
):
    chain = [9, 20, 21, 22, 5, 23, 24, 25]
    edges = [
        (member, i + offset) for i, member in enumerate(chain) for offset in (0, 1)
    ] + [(30, 99)]
    sources = make_df(spark, "member long", [(9,), (5,), (5,), (1,)])
    result = compute_hop_distances(
        sources, make_df(spark, "member long, hub long", edges), "member", "hub"
    )
    expected_chain = zip(
        chain, [0, 1, 2, 1, 0, 1, 2, 3], [9, 9, 5, 5, 5, 5, 5, 5], strict=True
    )
    assert collect_rows(result, "member", "hops", "source") == sorted(
        [(1, 0, 1), *expected_chain]
    )


def test_hop_distances_converge_in_few_iterations_on_long_chain(spark, monkeypatch):
    materialized = []
    monkeypatch.setattr(
        graphs,
        "materialize",
        lambda df, name: materialized.append(name) or materialize(df, name),
    )
    # Put sources at both ends, with a tie at the midpoint and a branch reachable only through it.
    chain = [2, *random.Random(10).sample(range(1000, 2000), 399), 1]
    edges = [
        (member, i + offset) for i, member in enumerate(chain) for offset in (0, 1)
    ]
    edges += [(chain[200], -1), (5, -1), (5, -2), (6, -2)]
    sources = make_df(spark, "member long", [(1,), (2,)])
    result = compute_hop_distances(
        sources, make_df(spark, "member long, hub long", edges), "member", "hub"
    )
    expected = [(member, *min((i, 2), (400 - i, 1))) for i, member in enumerate(chain)]
    expected += [(5, 201, 1), (6, 202, 1)]
    assert collect_rows(result, "member", "hops", "source") == sorted(expected)
    assert materialized.count("hops") < 25


def test_hop_distances_do_not_broadcast(spark, either_plan, monkeypatch):
    monkeypatch.setattr(graphs, "PLAIN_PASSES", 1)
    chain = [(member, member + offset) for member in range(7) for offset in (0, 1)]
    edges = make_df(spark, "member long, hub long", chain)
    with recorded_work(spark) as metrics:
        result = compute_hop_distances(
            make_df(spark, "member long", [(0,)]), edges, "member", "hub"
        )
        assert collect_rows(result, "member", "hops", "source") == [
            (i, i, 0) for i in range(7)
        ]
    assert metrics["broadcasts"] == 0


def test_page_rank_matches_linear_system_solution(spark, either_plan):
    rng, size = random.Random(9), 60
    weights = Counter(
        (rng.choice([0, rng.randrange(40)]), rng.randrange(5, 50)) for _ in range(200)
    )
    # Include a closed two-node cycle, which converges slowest, and some isolated nodes.
    weights.update({(1, 50): 3, (50, 51): 1, (51, 50): 1})
    edges = [(*pair, n) for pair, n in weights.items()] + [
        (node, node, 0) for node in range(size)
    ]
    adjacency = np.zeros((size, size))
    for pair, n in weights.items():
        adjacency[pair] = n
    transition = np.where(adjacency.sum(1, keepdims=True) > 0, adjacency, 1.0)
    transition /= transition.sum(1, keepdims=True)
    solution = np.linalg.solve(
        np.eye(size) - 0.85 * transition.T, np.full(size, 0.15 / size)
    )
    result = np.array(
        collect_rows(
            page_rank(make_df(spark, "source long, target long, weight long", edges))
        )
    )
    assert result[:, 1:3].tolist() == np.c_[adjacency.sum(0), adjacency.sum(1)].tolist()
    assert result[:, 3] == pytest.approx(solution, rel=1e-3)
    assert result[:, 3].sum() == pytest.approx(1)


def test_page_rank_skips_converged_nodes_in_later_iterations(
    spark, either_plan, monkeypatch
):
    monkeypatch.setattr(graphs, "FEWEST_SETTLED", 0, raising=False)
    size = 400
    adjacency = (np.random.default_rng(11).random((size, size)) < 0.25).astype(int)
    # The dense graph converges quickly, except for the last two nodes, which form a closed cycle.
    adjacency[-4:] = adjacency[:, -3:] = 0
    adjacency[-3, -2] = adjacency[-2, -1] = adjacency[-1, -2] = 1
    edges = [(source, target, 1) for source, target in np.argwhere(adjacency).tolist()]
    transition = np.where(adjacency.sum(1, keepdims=True) > 0, adjacency, 1.0)
    transition /= transition.sum(1, keepdims=True)
    solution = np.linalg.solve(
        np.eye(size) - 0.7 * transition.T, np.full(size, 0.3 / size)
    )
    graph = make_df(spark, "source long, target long, weight long", edges)
    materialized = []
    monkeypatch.setattr(
        graphs,
        "materialize",
        lambda df, name: materialized.append(name) or materialize(df, name),
    )
    scores = [
        score for _, score in collect_rows(page_rank(graph, 0.7), "node", "score")
    ]
    assert scores == pytest.approx(solution, rel=1e-3)
    assert sum(scores) == pytest.approx(1)
    full_iterations = materialized.count("scores") - materialized.count("limits")
    assert full_iterations <= 4


def test_page_rank_shuffle_volume_does_not_grow_with_partition_count(spark):
    size, shuffled_rows = 150, {}
    edges = [
        (source, target, 1 + target % 3)
        for source in range(size)
        for target in range(size)
    ]
    graph = make_df(spark, "source long, target long, weight long", edges)
    for num_partitions in (4, 100):
        shuffle_conf = {"spark.sql.shuffle.partitions": str(num_partitions)}
        with overridden(spark, shuffle_conf), recorded_work(spark) as metrics:
            page_rank(graph)
        shuffled_rows[num_partitions] = metrics["shuffled_rows"]
    assert 0 < shuffled_rows[100] < 1.1 * shuffled_rows[4]


def test_bloom_filter_bounds_size_and_false_positive_rate_as_keys_are_added(spark):
    def make_keys(start, end, day):
        return spark.range(start, end).withColumn(
            "event_date", F.date_from_unix_date(F.lit(day))
        )

    words = BloomFilter().words_for(
        make_keys(0, 250, 1).union(make_keys(250, 4000, 2)), "id"
    )
    words = materialize(
        words.union(BloomFilter(words).words_for(make_keys(4000, 30_000, 3), "id")), "w"
    )
    membership_df = BloomFilter(words).with_membership(
        make_keys(0, 80_000, 4), "id", "known"
    )
    positives_df = materialize(membership_df.filter("known"), "known")
    assert positives_df.filter("id < 30000").count() == 30_000
    assert positives_df.filter("id >= 30000").count() < 0.01 * 50_000
    assert words.count() < 30_000 / 2
