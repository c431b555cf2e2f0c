"""Shared model helpers: holdout date selection and classifier training, scoring and evaluation."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SCORE_BINS = 100_000


def get_latest_date(df: DataFrame) -> date | None:
    """Return the latest ``event_date``."""
    return df.agg(F.max("event_date")).first()[0]


def day_literal(day: date | None) -> Column:
    return F.lit(day).cast("date")


def feature_vector(feature_cols: Sequence[Column | str]) -> Column:
    return array_to_vector(F.array(*feature_cols).cast("array<double>")).alias(
        "features"
    )


def fit_classifier(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str, penalty: float
) -> LogisticRegressionModel:
    """Fit an L2-regularized logistic regression.

    One low-weight synthetic example per class acts as a prior, so that fitting succeeds even when
    the input is empty or has only one class.
    """
    weighted = examples.select(
        F.col(label_col).cast("double"), F.lit(1.0).alias("weight"), *feature_cols
    )
    prior = examples.sparkSession.range(0, 2, 1, 1).select(
        F.col("id").cast("double"), F.lit(0.01), *(F.lit(0.0) for _ in feature_cols)
    )
    training = weighted.union(prior).select(
        label_col, "weight", feature_vector(feature_cols)
    )
    estimator = LogisticRegression(
        family="binomial",
        labelCol=label_col,
        weightCol="weight",
        regParam=penalty,
        tol=1e-4,
    )
    return estimator.fit(training)


def with_probability(
    df: DataFrame,
    model: LogisticRegressionModel,
    feature_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add the model's positive-class probability as `output_col`, using a native expression."""
    terms = zip(feature_cols, model.coefficients.toArray().tolist(), strict=True)
    margin = sum(
        (F.col(feature) * weight for feature, weight in terms), F.lit(model.intercept)
    )
    return df.withColumn(output_col, 1 / (1 + F.exp(-margin)))


def evaluate_classifier(
    df: DataFrame, score_col: str, is_positive: Column
) -> DataFrame:
    """Return one row of metrics: ``examples``, ``positive_share``, ``mean_score`` and ``auc``.

    ROC AUC is approximated from a fine-grained score histogram, with ties counting as half.
    It is null unless both classes are present.
    """
    bins = df.groupBy(F.floor(F.col(score_col) * _SCORE_BINS).alias("bin")).agg(
        F.count_if(is_positive).cast("double").alias("positives"),
        F.count_if(~is_positive).cast("double").alias("negatives"),
        F.sum(score_col).alias("score_sum"),
    )
    negatives_below = (
        F.sum("negatives").over(Window.orderBy("bin")) - F.col("negatives") / 2
    )
    n_examples = F.sum("positives") + F.sum("negatives")
    return bins.withColumn("wins", F.col("positives") * negatives_below).agg(
        F.zeroifnull(n_examples).cast("long").alias("examples"),
        (F.sum("positives") / n_examples).alias("positive_share"),
        (F.sum("score_sum") / n_examples).alias("mean_score"),
        F.try_divide(F.sum("wins"), F.sum("positives") * F.sum("negatives")).alias(
            "auc"
        ),
    )
