"""Segments of users by how much they view, cart, favour and buy."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwatch.analytics.traffic import BUY, CART, FAVORITE, VIEW
from shopwatch.models.common import feature_vector

COUNT_BEHAVIORS = {
    "view_count": VIEW,
    "cart_count": CART,
    "fav_count": FAVORITE,
    "buy_count": BUY,
}

_POINTS_PER_PARTITION = 200_000


def build_user_profiles(actions: DataFrame) -> DataFrame:
    """Each user's number of views, carts, favours and buys."""
    counts = (
        F.count_if(F.col("behavior") == kind).alias(name)
        for name, kind in COUNT_BEHAVIORS.items()
    )
    return actions.groupBy("user_id").agg(*counts)


def with_segment(
    profiles: DataFrame, segments: int = 5, seed: int = 1, iterations: int = 100
) -> DataFrame:
    """Add a ``segment`` by at most `iterations` steps of k-means on the logarithms of the counts.

    Users with equal counts are one weighted point. The points are laid out by their values alone,
    so the same input gives the same segments on any cluster.
    """
    point = feature_vector([F.log1p(name) for name in COUNT_BEHAVIORS])
    points = profiles.groupBy(*COUNT_BEHAVIORS).count()
    partitions = -(-points.count() // _POINTS_PER_PARTITION)
    if not partitions:
        return profiles.withColumn("segment", F.lit(0))
    laid_out = points.repartition(partitions, *COUNT_BEHAVIORS).sortWithinPartitions(
        *COUNT_BEHAVIORS
    )
    columns = {"weightCol": "count", "predictionCol": "segment"}
    k_means = KMeans(k=segments, seed=seed, maxIter=iterations, tol=0.005, **columns)
    model = k_means.fit(laid_out.select(point, "count"))
    return model.transform(profiles.select("*", point)).drop("features")


def compute_segment_centroids(segmented: DataFrame) -> DataFrame:
    """Each segment's ``size`` and its centre, the mean of ln(1 + count) for each count."""
    centre = (F.avg(F.log1p(name)).alias(f"log_{name}") for name in COUNT_BEHAVIORS)
    return segmented.groupBy("segment").agg(F.count("*").alias("size"), *centre)
