"""Market basket analysis on user actions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwatch.analytics.traffic import BUY
from shopwatch.operators.skew import salted_join
from shopwatch.session import materialize

_MASK_BITS = 63


def items_bought_together(
    actions: DataFrame, min_buyers: int = 2, support_divisor: int = 10_000
) -> DataFrame:
    """Return ordered item pairs with their shared buyer count, ``confidence`` and ``lift``.

    Minimum support is the larger of `min_buyers` and 1 / `support_divisor` of all buyers. Items
    below it are pruned before the self-join. The largest baskets are also excluded from the join,
    as long as they are too few to reach minimum support on their own. Each is instead encoded as
    one bit in a per-item bitmask and added back to the pair counts from the remaining baskets.
    """
    purchases = (
        actions.filter(F.col("behavior") == BUY).select("user_id", "item_id").distinct()
    )
    purchases = materialize(purchases, "buys")
    basket_sizes = purchases.groupBy("user_id").count()
    total_buyers = basket_sizes.count()
    min_support = max(min_buyers, -(-total_buyers // support_divisor))
    largest_baskets = basket_sizes.orderBy(F.desc("count"), "user_id").take(
        min(min_support - 1, _MASK_BITS)
    )
    basket_bit = F.lit(0).cast("long")
    for position, basket in enumerate(largest_baskets):
        basket_bit = F.when(
            F.col("user_id") == basket.user_id, 1 << position
        ).otherwise(basket_bit)
    items = purchases.groupBy("item_id").agg(F.count("*"), F.bit_or(basket_bit))
    items = materialize(items.toDF("item_id", "item_buyers", "mask"), "items")
    items = items.filter(F.col("item_buyers") >= min_support)
    pruned = salted_join(purchases.filter(basket_bit == 0), items, ["item_id"]).select(
        purchases.columns
    )
    other_items = items.toDF("other_item_id", "other_buyers", "other_mask")
    pairs = pruned.join(pruned.toDF("user_id", "other_item_id"), "user_id")
    counts = (
        pairs.filter("item_id != other_item_id")
        .groupBy("item_id", "other_item_id")
        .count()
    )
    candidate_pairs = counts.filter(
        F.col("count") + len(largest_baskets) >= min_support
    )
    pair_support = F.col("count") + F.bit_count(
        F.col("mask").bitwiseAND(F.col("other_mask"))
    )
    confidence = pair_support / F.col("item_buyers")
    return (
        candidate_pairs.join(items, "item_id")
        .join(other_items, "other_item_id")
        .filter(pair_support >= min_support)
        .select(
            "item_id",
            "other_item_id",
            pair_support.alias("both_buyers"),
            "item_buyers",
            "other_buyers",
            confidence.alias("confidence"),
            (confidence * total_buyers / F.col("other_buyers")).alias("lift"),
        )
    )
