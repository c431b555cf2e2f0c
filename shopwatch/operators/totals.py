"""Aggregation of measures across multiple feeds."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_and_sum(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Union `dfs` and sum every non-key column per key, filling missing measures with zero.

    A single union and partial aggregation avoid a chain of outer joins.
    """
    union_df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    measures = (c for c in union_df.columns if c not in keys)
    return union_df.groupBy(*keys).agg(
        *(F.zeroifnull(F.sum(c)).alias(c) for c in measures)
    )
