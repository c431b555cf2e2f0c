"""Personalized item recommendations from category affinity and within-category item popularity.

A user's score for an item is P(category | user) * P(item | category), where the first factor is
smoothed towards the global category distribution. The best items in a category are therefore its
most popular ones, so the exact top N is among the top items of the user's categories and of the
global ranking. No user-item cross join is needed.

User-item joins use a sort-merge hint. Spark estimates table size from the Parquet files, even after
an explode, and would otherwise broadcast millions of rows through the driver.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopwatch.analytics.traffic import filter_views
from shopwatch.operators.ordered import RunningAggregate, with_running_aggregates
from shopwatch.operators.ranking import top_n
from shopwatch.operators.skew import salted_join
from shopwatch.session import materialize

PRIOR_ITEMS = 10.0
"""Weight of the global prior, as a pseudo-count of items viewed by the user."""

_GLOBAL_GROUP = ""
_MOST_VIEWED = "most viewed"
_PAGE_BITS = 4


class Recommender(NamedTuple):
    """A trained recommendation model.

    Attributes:
        viewed: Distinct ``user_id`` and ``item_id`` pairs, with the item's group (``shelf``).
        shelves: Item rankings per group. Each ``item_id`` has a ``position`` by viewer count, a
            ``share`` of the group's viewers and a ``shop_share`` of all viewers. A group is a
            category, or the whole shop if ``shelf`` is empty. An extra baseline group counts views
            instead of viewers.
    """

    viewed: DataFrame
    shelves: DataFrame

    def save(self, path: str) -> None:
        for name, df in self._asdict().items():
            df.write.parquet(f"{path}/{name}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Recommender":
        return cls(*(spark.read.parquet(f"{path}/{name}") for name in cls._fields))


def train(actions: DataFrame) -> Recommender:
    """Train on the views in `actions`, assigning each item its most common category by viewers."""
    by_pair = filter_views(actions).groupBy("user_id", "item_id")
    pairs = by_pair.agg(
        F.min("category_id").alias("category_id"), F.count("*").alias("views")
    )
    pairs = materialize(pairs, "pairs")
    category = F.mode("category_id", deterministic=True).cast("string").alias("shelf")
    counts = F.count("*").alias("viewers"), F.sum("views").alias("views")
    items = materialize(pairs.groupBy("item_id").agg(category, *counts), "items")
    baseline_items = items.withColumns(
        {"shelf": F.lit(_MOST_VIEWED), "viewers": F.col("views")}
    )
    group_items = items.union(items.withColumn("shelf", F.lit(_GLOBAL_GROUP))).union(
        baseline_items
    )
    totals = group_items.groupBy("shelf").agg(F.sum("viewers").alias("shelf_viewers"))

    # Break ties by hash, or by item ID for the baseline. The tiebreaker's high bits split the long
    # tail of rarely viewed items into slices.
    is_baseline = F.col("shelf") == _MOST_VIEWED
    tiebreaker = F.when(is_baseline, F.col("item_id")).otherwise(F.xxhash64("item_id"))
    keyed = group_items.withColumns({"rarity": -F.col("viewers"), "lot": tiebreaker})
    tail_bucket = F.when(is_baseline, F.shiftright("lot", 22)).otherwise(
        F.shiftright("lot", 52)
    )
    slices = [F.col("rarity"), tail_bucket]
    position = {"position": RunningAggregate(F.sum, F.lit(1))}
    ranked = with_running_aggregates(
        keyed, position, ["shelf"], ["rarity", "lot", "item_id"], slices
    )
    rankings = salted_join(
        ranked, totals.hint("merge"), ["shelf"], like=group_items
    ).select(
        "shelf",
        F.zeroifnull("position").alias("position"),
        "item_id",
        (F.col("viewers") / F.col("shelf_viewers")).alias("share"),
        (F.col("viewers") / pairs.count()).alias("shop_share"),
    )
    viewed = salted_join(pairs, items.hint("merge"), ["item_id"])
    return Recommender(viewed.select("user_id", "item_id", "shelf"), rankings)


def recommend(model: Recommender, n: int = 10, personal: bool = True) -> DataFrame:
    """Return each user's top `n` unseen items: ``user_id``, ``rank``, ``item_id``, ``score``.

    If `personal` is false, return the popularity baseline: most viewed first, ties broken by ID.
    """
    groups = (
        F.array("shelf", F.lit(_GLOBAL_GROUP)) if personal else F.lit([_MOST_VIEWED])
    )
    user_groups = model.viewed.select("user_id", F.explode(groups).alias("shelf"))
    affinity = F.when(
        F.col("shelf") != _GLOBAL_GROUP, F.col("count") * F.col("share")
    ).otherwise(0.0)
    score = affinity + PRIOR_ITEMS * F.col("shop_share")
    join_keys = ["shelf", "position"]

    # A group's top n + count items include at least n that the user has not viewed. Prune
    # lower-ranked items, and any item that scores below the last of those.
    max_position = F.col("count") + (n - 1)
    cutoffs = (
        user_groups.groupBy("user_id", "shelf")
        .count()
        .withColumn("position", max_position)
    )
    min_score = F.zeroifnull(F.max(score).over(Window.partitionBy("user_id"))).alias(
        "bar"
    )
    cutoff_items = salted_join(cutoffs, model.shelves.hint("merge"), join_keys, "left")
    bounds = cutoff_items.select(
        "user_id", "shelf", "count", max_position.alias("deepest"), min_score
    )
    candidates = (
        _join_top_items(materialize(bounds, "tastes"), model.shelves)
        .filter(score >= F.col("bar"))
        .groupBy("user_id", "item_id")
        .agg(F.max(score).alias("score"))
        .join(model.viewed.hint("merge"), ["user_id", "item_id"], "left_anti")
    )
    top_items = top_n(candidates, ["user_id"], [F.desc("score"), "item_id"], n)
    return top_items.select("user_id", "rank", "item_id", "score")


def _join_top_items(bounds: DataFrame, rankings: DataFrame) -> DataFrame:
    """Join each row of `bounds` to the items in its ``shelf`` up to position ``deepest``.

    Rankings are joined in pages and exploded afterwards, to avoid shuffling user-item rows here.
    """
    entries = F.collect_list(F.struct("position", "item_id", "share", "shop_share"))
    page = F.shiftright("position", _PAGE_BITS).alias("page")
    pages = rankings.groupBy("shelf", page).agg(entries.alias("entries"))
    page_ids = F.explode(F.sequence(F.lit(0), F.shiftright("deepest", _PAGE_BITS)))
    joined = salted_join(
        bounds.withColumn("page", page_ids), pages.hint("merge"), ["shelf", "page"]
    )
    return joined.select(*bounds.columns, F.inline("entries")).filter(
        "position <= deepest"
    )


def count_hits(
    model: Recommender, recommendations: DataFrame, holdout: DataFrame, n: int = 10
) -> DataFrame:
    """Evaluate `recommendations` against the views in `holdout`, returning one row of counts.

    ``users`` counts known users with holdout views. Of those, ``hits`` viewed a recommended item,
    and ``popularity_hits`` viewed one of the `n` most popular items they had not seen before.
    """
    join_keys = ["user_id", "item_id"]
    recs_by_metric = {
        "hits": recommendations,
        "popularity_hits": recommend(model, n, personal=False),
    }
    views = filter_views(holdout).select(join_keys).distinct()
    for name, recs in recs_by_metric.items():
        hit = F.lit(1).alias(name)
        views = views.hint("merge").join(
            recs.select(*join_keys, hit), join_keys, "left"
        )
    users = views.groupBy("user_id").agg(
        *(F.max(name).alias(name) for name in recs_by_metric)
    )
    known_users = users.hint("merge").join(
        model.viewed.select("user_id").distinct(), "user_id"
    )
    return known_users.agg(
        F.count("*").alias("users"),
        *(F.count(name).alias(name) for name in recs_by_metric),
    )
