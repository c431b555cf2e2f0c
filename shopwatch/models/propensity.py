"""Purchase propensity: each known user's probability of buying on a day, given prior activity."""

from datetime import date

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwatch.analytics.traffic import BUY, CART, FAVORITE, VIEW
from shopwatch.functions.times import utc_date
from shopwatch.models.common import (
    day_literal,
    fit_classifier,
    get_latest_date,
    with_probability,
)

FEATURES = [
    "view_rate",
    "cart_rate",
    "favour_rate",
    "buy_rate",
    "active_share",
    "buying_share",
    "intent",
    "recent_carts",
    "recent_buys",
]


def aggregate_daily_activity(actions: DataFrame) -> DataFrame:
    """Count views, cart adds, favorites and purchases per user and day, the model's only input."""
    behaviors = {"views": VIEW, "carts": CART, "favours": FAVORITE, "buys": BUY}
    counts = (
        F.count_if(F.col("behavior") == behavior).alias(name)
        for name, behavior in behaviors.items()
    )
    return actions.groupBy("user_id", utc_date("ts").alias("event_date")).agg(*counts)


def train(activity: DataFrame, before: date | None) -> LogisticRegressionModel:
    """Fit on `activity` dated earlier than `before`, using its last day as the target."""
    history = activity.filter(F.col("event_date") < day_literal(before))
    return fit_classifier(
        _build_examples(history, get_latest_date(history)),
        FEATURES,
        "bought",
        penalty=0.01,
    )


def predict(
    model: LogisticRegressionModel, activity: DataFrame, day: date | None
) -> DataFrame:
    """Return each previously seen user's purchase ``probability`` and ``bought`` label on `day`."""
    scored = with_probability(
        _build_examples(activity, day), model, FEATURES, "probability"
    )
    return scored.select(
        "user_id", day_literal(day).alias("target_date"), "probability", "bought"
    )


def _build_examples(activity: DataFrame, day: date | None) -> DataFrame:
    """Build labelled examples for `day`. Daily rates let a model generalize to longer histories."""
    days_ago = F.datediff(day_literal(day), "event_date")
    n_days = activity.agg(F.greatest(F.max(days_ago), F.lit(1))).first()[0]

    def sum_history(name: str, condition: Column = days_ago > 0) -> Column:
        return F.sum(F.when(condition, F.col(name)).otherwise(0))

    has_purchase = F.col("buys") > 0
    features = {
        "view_rate": F.log1p(sum_history("views") / n_days),
        "cart_rate": F.log1p(sum_history("carts") / n_days),
        "favour_rate": F.log1p(sum_history("favours") / n_days),
        "buy_rate": F.log1p(sum_history("buys") / n_days),
        "active_share": F.count_if(days_ago > 0) / n_days,
        "buying_share": F.count_if((days_ago > 0) & has_purchase) / n_days,
        "intent": F.log(
            (sum_history("carts") + sum_history("buys") + 1)
            / (sum_history("views") + 10)
        ),
        "recent_carts": F.log1p(sum_history("carts", days_ago == 1)),
        "recent_buys": F.log1p(sum_history("buys", days_ago == 1)),
    }
    examples = activity.groupBy("user_id").agg(
        F.bool_or((days_ago == 0) & has_purchase).alias("bought"),
        *(features[n].alias(n) for n in FEATURES)
    )
    return examples.filter(F.col("active_share") > 0)
