"""Top-N rows per group, without shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopwatch.session import shuffle_partitions

_WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_n(
    df: DataFrame,
    group_cols: Sequence[Column | str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first `n` rows of each group in `order`, numbered from 1 in `rank_col`.

    Spark pushes a small row-number limit below the shuffle, so a hot group sends at most `n` rows
    from each task. For a larger `n`, a salted first pass has the same effect.
    """
    if n < 1:
        raise ValueError(f"n must be at least 1, got {n}.")
    spark = df.sparkSession
    if n > int(spark.conf.get(_WINDOW_GROUP_LIMIT_CONF)):
        salt = F.pmod(F.xxhash64(*df.columns), shuffle_partitions(spark))
        df = _limit_per_group(df, [*group_cols, salt], order, n, rank_col).drop(
            rank_col
        )
    return _limit_per_group(df, group_cols, order, n, rank_col)


def top_n_per_window(
    counts: DataFrame,
    key: str,
    n: int,
    by: str = "view_count",
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the top `n` per ``window_end`` and `within` group: highest `by`, then lowest `key`."""
    return top_n(counts, ["window_end", *within], [F.desc(by), key], n)


def _limit_per_group(
    df: DataFrame,
    group_cols: Sequence[Column | str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)
