"""Iterative graph algorithms. Each pass is materialized to shared storage to truncate lineage."""

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwatch.operators.skew import HotKeys, salted_join
from shopwatch.operators.totals import union_and_sum
from shopwatch.session import materialize

STEPS_PER_PASS = 4
"""PageRank iterations between convergence checks."""

SETTLED_SHARE = 0.95
"""Once this fraction of nodes has converged, PageRank only propagates deltas from the rest."""

LATE_STEPS_PER_PASS = 8
"""Number of these cheaper delta iterations between convergence checks."""

FEWEST_SETTLED = 50_000
"""Minimum number of converged nodes for skipping them to offset the cost of storing deltas."""

PLAIN_PASSES = 14
"""After this many passes, a search is following long chains and starts building shortcut edges."""

_FEW_NEIGHBOURS = 8
_SCORES_PER_TASK = 2_000_000
_EDGES_PER_TASK = 10_000_000

_RankStep = Callable[[DataFrame, float], DataFrame]


def smallest_reachable(pairs: DataFrame) -> DataFrame:
    """Map each non-root node (``high``) to the smallest node in its connected component (``low``).

    `pairs` is a two-column edge list. Alternating large-star and small-star steps (Kiveris et al.,
    2014) converge in a number of passes roughly logarithmic in the longest chain. Self-loops and
    edges with a null endpoint are ignored.
    """
    endpoints = pairs.toDF("one", "other").filter("one != other")
    edges = endpoints.selectExpr(
        "greatest(one, other) AS high", "least(one, other) AS low"
    )
    edges = materialize(edges, "components")
    changed = True
    while changed:
        edges = materialize(_run_star_steps(edges), "components")
        changed = edges.agg(F.bool_or("moved")).first()[0]
    return edges.drop("moved")


def find_member_components(
    edges: DataFrame, member_col: str, hub_col: str
) -> DataFrame:
    """Label each member with ``component``, the smallest member connected to it via shared hubs.

    Each hub becomes a star around its smallest member, which avoids generating all pairs.
    """
    centers = edges.groupBy(hub_col).agg(F.min(member_col).alias("low"))
    star_edges = salted_join(edges, centers, [hub_col]).select(member_col, "low")
    roots = smallest_reachable(star_edges).toDF(member_col, "low")
    members = edges.select(member_col).distinct().join(roots, member_col, "left")
    return members.select(member_col, F.coalesce("low", member_col).alias("component"))


def _run_star_steps(edges: DataFrame) -> DataFrame:
    """Run a large-star and a small-star step, rewiring edges to their endpoints' min neighbors."""
    high = F.col("high")
    low = F.col("low")
    parent = F.col("parent")

    def find_parents(df: DataFrame, node_col: str) -> DataFrame:
        return (
            df.groupBy("high")
            .agg(F.min("low").alias("parent"))
            .toDF(node_col, "parent")
        )

    def rewire_edges(
        df: DataFrame, new_high: Column, new_low: Column, changed: Column
    ) -> DataFrame:
        updated = df.select(
            new_high.alias("high"), new_low.alias("low"), changed.alias("moved")
        )
        return updated.groupBy("high", "low").agg(F.bool_or("moved").alias("moved"))

    low_parents = salted_join(edges, find_parents(edges, "low"), ["low"], "left")
    large_star = rewire_edges(
        low_parents, high, F.coalesce(parent, low), parent.isNotNull()
    )
    high_parents = salted_join(
        large_star, find_parents(large_star, "high"), ["high"], like=edges
    )
    rewired = low != parent
    return rewire_edges(
        high_parents,
        F.when(rewired, low).otherwise(high),
        parent,
        F.col("moved") | rewired,
    )


def compute_hop_distances(
    sources: DataFrame, edges: DataFrame, member_col: str, hub_col: str
) -> DataFrame:
    """Compute the shortest distance to each member reachable from `sources` via shared hubs.

    ``hops`` counts the hubs on a shortest path, and ``source`` is the nearest source, with ties
    broken by smallest ID.

    In each pass, the frontier (members whose path just improved) propagates paths to its neighbors,
    until nothing improves. Along chains, paths also propagate over shortcut edges of doubling
    length. Shortcuts represent real paths, so they save passes without changing the result.

    All joins use a sort-merge hint, as broadcasts would send edges through the driver every pass.
    """
    edges = edges.select(member_col, hub_col).toDF("member", "hub")
    hot_members = HotKeys(edges, ["member"])
    hot_hubs = HotKeys(edges, ["hub"])
    # Most hubs have a single member and connect nothing, so drop them before iterating.
    shared_hubs = edges.groupBy("hub").count().filter(F.col("count") > 1)
    edges = materialize(hot_hubs.join(edges, shared_hubs.hint("merge")), "shared-links")
    initial = sources.select(
        member_col, F.struct(F.lit(0).alias("hops"), F.col(member_col).alias("source"))
    )
    frontier = materialize(initial.toDF("member", "way").distinct(), "hops")
    shortest = F.min("way").alias("way")

    def extend_path(hops: Column) -> Column:
        return F.col("way").withField("hops", F.col("way.hops") + hops).alias("way")

    frontiers = [frontier]
    shortcuts = []
    shortcut_iter = _iter_shortcut_edges(edges)
    while not frontier.isEmpty():
        if len(frontiers) > PLAIN_PASSES:
            shortcuts.extend(islice(shortcut_iter, 2))
        hubs = (
            hot_members.join(edges, frontier.hint("merge")).groupBy("hub").agg(shortest)
        )
        candidates = hot_hubs.join(edges, hubs.hint("merge")).select(
            "member", extend_path(F.lit(1))
        )
        if shortcuts:
            shortcut_paths = reduce(DataFrame.union, shortcuts).join(
                frontier.hint("merge"), "member"
            )
            candidates = candidates.union(
                shortcut_paths.select("other", extend_path(F.col("length")))
            )
        # Edges are undirected, so a single hop can only revisit the last two frontiers.
        revisitable = frontiers if shortcuts else frontiers[-2:]
        visited = (
            reduce(DataFrame.union, revisitable)
            .toDF("known_member", "known_way")
            .hint("merge")
        )
        not_improved = F.expr("member = known_member AND known_way <= way")
        frontier = (
            candidates.groupBy("member")
            .agg(shortest)
            .join(visited, not_improved, "left_anti")
        )
        frontiers.append(frontier := materialize(frontier, "hops"))
    paths = reduce(DataFrame.union, frontiers).groupBy("member").agg(shortest)
    return paths.select(F.col("member").alias(member_col), "way.source", "way.hops")


def _iter_shortcut_edges(edges: DataFrame) -> Iterator[DataFrame]:
    """Yield shortcuts of ``length`` 2, 4, 8, ... from each low-degree ``member`` to ``other``."""

    def prune_paths(paths: DataFrame) -> DataFrame:
        paths = paths.filter("member != other").distinct()
        low_degree = (
            paths.groupBy("member").count().filter(F.col("count") <= _FEW_NEIGHBOURS)
        )
        return materialize(
            paths.join(low_degree.hint("merge"), "member", "left_semi"), "shortcuts"
        )

    small_hub_edges = edges.filter(F.col("count") <= _FEW_NEIGHBOURS).select(
        "member", "hub"
    )
    neighbors = small_hub_edges.join(
        small_hub_edges.toDF("other", "hub").hint("merge"), "hub"
    )
    paths = prune_paths(neighbors.select("member", "other"))
    # The edge count of these hubs bounds the length of any shortest path through them.
    for exponent in range(1, min(small_hub_edges.count().bit_length(), 30)):
        next_paths = paths.toDF("middle", "other").hint("merge")
        joined = paths.toDF("member", "middle").join(next_paths, "middle")
        paths = prune_paths(joined.select("member", "other"))
        if paths.isEmpty():
            return
        yield paths.withColumn("length", F.lit(2**exponent))


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return each ``node`` with its ``weight_in``, ``weight_out`` and PageRank ``score``.

    `edges` has ``source``, ``target`` and ``weight``; a zero-weight edge only declares its nodes.
    Dangling nodes distribute their score across all nodes. Scores sum to one, and each is within
    the relative `tolerance` of the exact solution.
    """
    edges = materialize(edges, "edges")
    nodes = materialize(_compute_weighted_degrees(edges), "nodes")
    hot = HotKeys(edges, ["source"])
    weight = F.col("weight")
    outgoing = hot.join(
        edges.filter(weight > 0), nodes.withColumnRenamed("node", "source")
    )
    shares = outgoing.select(
        "source", "target", (weight / F.col("weight_out")).alias("share")
    )
    # Zero-weight self-loops keep nodes with no incoming edges in the scores.
    shares = materialize(
        shares.union(nodes.select("node", "node", F.lit(0.0))), "shares"
    )
    # Cache the edges partitioned by join key, so that only scores are shuffled.
    # Each task emits one partial sum per target, so use just enough tasks to occupy all cores and
    # keep the per-task hash tables of scores and sums small.
    min_tasks = (
        max(nodes.count() // _SCORES_PER_TASK, shares.count() // _EDGES_PER_TASK) + 1
    )
    tasks = max(edges.sparkSession.sparkContext.defaultParallelism, min_tasks)
    shares = hot.scattered(shares).repartition(tasks, *hot.join_keys).persist()
    try:
        # Spark only knows a cache's partitioning once it is populated.
        shares.count()
        step = partial(_rank_step, shares, hot, tasks, damping)
        return _iterate_until_converged(nodes, step, damping, tolerance)
    finally:
        shares.unpersist()


def _compute_weighted_degrees(edges: DataFrame) -> DataFrame:
    outgoing = edges.select(
        F.col("source").alias("node"), F.col("weight").alias("weight_out")
    )
    incoming = edges.select(
        F.col("target").alias("node"), F.col("weight").alias("weight_in")
    )
    return union_and_sum(["node"], incoming, outgoing)


def _iterate_until_converged(
    nodes: DataFrame, step: _RankStep, damping: float, tolerance: float
) -> DataFrame:
    score = F.col("score")
    is_dangling = F.col("weight_out") == 0
    node_count, dangling_mass = nodes.agg(F.count("*"), F.count_if(is_dangling)).first()
    scores = nodes.withColumn("score", F.lit(1.0))
    total = node_count
    if not node_count:
        return scores
    # A relative change of at most c in one iteration bounds the error by c times this factor.
    amplification = (math.log(node_count / (1 - damping)) + 1) / (1 - damping)
    max_change, converged_count = math.inf, 0
    min_converged = max(FEWEST_SETTLED, SETTLED_SHARE * node_count)
    while max_change * amplification > tolerance and converged_count < min_converged:
        floor = (1 - damping + damping * dangling_mass / total) / node_count
        updated = scores.withColumn("score", score / total)
        for _ in range(STEPS_PER_PASS):
            updated = step(updated, floor)
        scores = materialize(nodes.join(updated.hint("merge"), "node"), "scores")
        # Changes of at most c times the floor bound the error by c, or 2c after normalization.
        # The relative and absolute thresholds each get half of the tolerance.
        threshold = _Slack(tolerance / 2 / amplification, tolerance / 4 * floor)
        total, dangling_mass, max_change, converged_count = scores.agg(
            F.sum(score),
            F.sum(F.when(is_dangling, score).otherwise(0.0)),
            F.max(F.abs(F.col("previous") / score - 1)),
            F.count_if(threshold.is_kept()),
        ).first()
    # A few nodes, such as two that only link to each other, converge much more slowly than the rest.
    while max_change * amplification > tolerance and converged_count < node_count:
        scores = materialize(
            _propagate_deltas(scores, step, threshold.halved()), "scores"
        )
        total, converged_count = scores.agg(
            F.sum(score), F.count_if(threshold.is_kept())
        ).first()
    return scores.select(*nodes.columns, (score / total).alias("score"))


class _Slack(NamedTuple):
    """Convergence threshold: the larger of a relative (`share`) and an absolute (`least`) bound."""

    share: float
    least: float

    def limit(self) -> Column:
        return F.greatest(F.col("score") * self.share, F.lit(self.least))

    def is_kept(self) -> Column:
        return F.abs(F.col("score") - F.col("previous")) <= self.limit()

    def halved(self) -> "_Slack":
        return _Slack(self.share / 2, self.least / 2)


def _propagate_deltas(
    scores: DataFrame, step: _RankStep, threshold: _Slack
) -> DataFrame:
    """Run several iterations that only propagate deltas exceeding `threshold`.

    ``previous`` tracks the score a node has propagated so far. Smaller deltas are not lost: they
    remain in the residual, ``score`` minus ``previous``, which is used to check convergence.
    """
    delta = (F.col("score") - F.col("previous")).alias("score")
    sent = scores.filter(~threshold.is_kept()).select("node", delta)
    limits = scores.select("node", threshold.limit().alias("limit")).filter(
        F.col("limit") > threshold.least
    )
    limits = materialize(limits, "limits").hint("merge")
    parts = [scores]
    exceeds_limit = F.abs("score") > F.coalesce("limit", F.lit(threshold.least))
    for _ in range(LATE_STEPS_PER_PASS):
        received = materialize(step(sent, 0.0).drop("previous"), "changes")
        parts += [sent.toDF("node", "previous"), received]
        sent = received.join(limits, "node", "left").filter(exceeds_limit).drop("limit")
    return union_and_sum(["node"], *parts)


def _rank_step(
    shares: DataFrame,
    hot: HotKeys,
    tasks: int,
    damping: float,
    scores: DataFrame,
    floor: float,
) -> DataFrame:
    """Run one iteration, adding `floor` to each score and keeping the old one as ``previous``."""
    received = F.sum(F.col("score") * F.col("share"))
    previous = F.max(F.when(F.col("source") == F.col("target"), F.col("score")))
    senders = hot.replicated(scores.select(F.col("node").alias("source"), "score"))
    return (
        shares.join(
            senders.repartition(tasks, *hot.join_keys).hint("shuffle_hash"),
            hot.join_keys,
        )
        .groupBy(F.col("target").alias("node"))
        .agg((floor + damping * received).alias("score"), previous.alias("previous"))
    )
