"""Account abuse scoring, trained on manually reviewed accounts."""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwatch.analytics.ads import count_daily_clicks
from shopwatch.analytics.logins import is_failed_login
from shopwatch.analytics.traffic import BUY, CART, VIEW
from shopwatch.functions.times import floor_div
from shopwatch.models.common import fit_classifier, with_probability
from shopwatch.operators.ordered import RunningAggregate, with_running_aggregates
from shopwatch.operators.totals import union_and_sum

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"

FEATURES = [
    "clicks",
    "ad_days",
    "most_clicks_on_an_ad",
    "provinces",
    "logins",
    "failed_logins",
    "addresses",
    "views",
    "carts",
    "buys",
]


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return each reviewed user's latest ``label`` and its ``epoch_s``. Ties resolve to abusive."""
    verdict = F.struct("epoch_s", F.col("abusive").cast("int").alias("label"))
    reviews_by_user = reviews.filter(F.col("abusive").isin(0, 1)).groupBy("user_id")
    return reviews_by_user.agg(F.max(verdict).alias("latest")).select(
        "user_id", "latest.*"
    )


def build_account_labels(reviews: DataFrame) -> DataFrame:
    """Split `get_latest_verdicts` chronologically, assigning the most recent third to ``test``."""
    verdicts = get_latest_verdicts(reviews)
    n_verdicts = verdicts.count()
    time_buckets = [floor_div(F.col("epoch_s"), 86_400), F.col("epoch_s")]
    running_count = {"earlier": RunningAggregate(F.sum, F.lit(1))}
    ranked = with_running_aggregates(
        verdicts, running_count, [], ["epoch_s", "user_id"], time_buckets
    )
    split = F.when(
        F.zeroifnull("earlier") < n_verdicts - n_verdicts // 3, TRAIN
    ).otherwise(TEST)
    return ranked.select("user_id", "label", split.alias("split"))


def build_account_features(
    reviews: DataFrame, clicks: DataFrame, logins: DataFrame, actions: DataFrame
) -> DataFrame:
    """Build log-transformed count features for every user in any feed, with their label, if any.

    The log scale lets a linear model capture ratios, such as clicks per ad or buys per view.
    """
    behavior = F.col("behavior")
    daily_clicks_by_user = count_daily_clicks(clicks).groupBy("user_id")
    counts = union_and_sum(
        ["user_id"],
        reviews.select("user_id"),
        daily_clicks_by_user.agg(
            F.sum("click_count").alias("clicks"),
            F.count("*").alias("ad_days"),
            F.max("click_count").alias("most_clicks_on_an_ad"),
        ),
        clicks.groupBy("user_id").agg(F.count_distinct("province").alias("provinces")),
        logins.groupBy("user_id").agg(
            F.count("*").alias("logins"),
            F.count_if(is_failed_login()).alias("failed_logins"),
            F.count_distinct("ip").alias("addresses"),
        ),
        actions.groupBy("user_id").agg(
            F.count_if(behavior == VIEW).alias("views"),
            F.count_if(behavior == CART).alias("carts"),
            F.count_if(behavior == BUY).alias("buys"),
        ),
    )
    features = counts.select(
        "user_id", *(F.log1p(name).alias(name) for name in FEATURES)
    )
    return features.join(build_account_labels(reviews), "user_id", "left").fillna(
        {"split": UNLABELLED}
    )


def train(accounts: DataFrame) -> LogisticRegressionModel:
    """Fit the classifier on only the ``train`` split of `build_account_features`."""
    return fit_classifier(
        accounts.filter(F.col("split") == TRAIN), FEATURES, "label", penalty=0.02
    )


def score(model: LogisticRegressionModel, accounts: DataFrame) -> DataFrame:
    """Return each account's ``label``, ``split`` and abuse probability as ``score``."""
    scored = with_probability(accounts, model, FEATURES, "score")
    return scored.select("user_id", "label", "split", "score")
