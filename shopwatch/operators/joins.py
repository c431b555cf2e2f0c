"""Joins between two feeds where either side may have skewed keys."""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwatch.functions.times import MINUTE, Duration, micros, shifted, time_bucket
from shopwatch.operators.skew import find_frequent_values, deterministic_salt
from shopwatch.session import shuffle_partitions


def interval_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    ts_cols: tuple[str, str],
    bounds: tuple[Duration, Duration],
    how: Literal["inner", "full"] = "inner",
) -> DataFrame:
    """Join on `key` where the right timestamp minus the left is within `bounds`, inclusive.

    The join key includes a time bucket, so a hot key is spread across buckets and its rows are only
    compared with rows close in time. Rows are also replicated to the other buckets their interval
    overlaps, and only the original row determines the output. Supports watermarked streams.
    """
    left_ts, right_ts = ts_cols
    lower, upper = map(micros, bounds)
    if lower > upper:
        raise ValueError(
            f"The lower bound must not exceed the upper bound, got {bounds}."
        )
    width = max(MINUTE, upper - lower)

    def assign_buckets(
        df: DataFrame, ts_col: str, offsets: tuple[int, int] | None
    ) -> DataFrame:
        own_bucket = time_bucket(ts_col, width)
        bucket = own_bucket
        if offsets:
            boundary_buckets = (
                time_bucket(shifted(ts_col, offset), width) for offset in offsets
            )
            bucket = F.explode(F.array_distinct(F.array(own_bucket, *boundary_buckets)))
        return df.withColumn("_cell", bucket).withColumn(
            "_decides", F.col("_cell") == own_bucket
        )

    def shift_left_ts(offset: int) -> Column:
        return F.col(left_ts) + F.expr(f"INTERVAL {offset} MICROSECONDS")

    return _join_on_cells(
        assign_buckets(left, left_ts, (lower, upper) if how == "full" else None),
        assign_buckets(right, right_ts, (-upper, -lower)),
        key,
        how,
        on=F.col(right_ts).between(shift_left_ts(lower), shift_left_ts(upper)),
        keep=F.coalesce("_decides", "_right_decides"),
    )


def full_key_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Full outer join on `key` alone; a null key never matches.

    A key that is hot on one side is salted there, and the other side's rows are replicated for
    each salt. Those replicas are guaranteed to match, so they never appear as unmatched rows.
    """
    key_value = F.col(key)
    hot_left = find_frequent_values(left, key_value)
    hot_right = list(set(find_frequent_values(right, key_value)) - set(hot_left))
    all_salts = F.sequence(F.lit(0), F.lit(shuffle_partitions(left.sparkSession) - 1))

    def add_salt(df: DataFrame, salted_keys: list, replicated_keys: list) -> DataFrame:
        salts = (
            F.when(
                key_value.isNull() | key_value.isin(salted_keys),
                F.array(deterministic_salt(df)),
            )
            .when(key_value.isin(replicated_keys), all_salts)
            .otherwise(F.lit([0]))
        )
        is_original = key_value.isNull() | ~key_value.isin(replicated_keys)
        return df.withColumn("_cell", F.explode(salts)).withColumn(
            "_decides", is_original
        )

    is_matched = F.isnotnull("_decides") & F.isnotnull("_right_decides")
    return _join_on_cells(
        add_salt(left, hot_left, hot_right),
        add_salt(right, hot_right, hot_left),
        key,
        "full",
        on=F.lit(True),
        keep=is_matched | F.coalesce("_decides", "_right_decides"),
    )


def _join_on_cells(
    left: DataFrame, right: DataFrame, key: str, how: str, on: Column, keep: Column
) -> DataFrame:
    renames = {key: "_right_key", "_cell": "_right_cell", "_decides": "_right_decides"}
    keys_match = (F.col(key) == F.col("_right_key")) & (
        F.col("_cell") == F.col("_right_cell")
    )
    return (
        left.join(right.withColumnsRenamed(renames), keys_match & on, how)
        .filter(keep)
        .withColumn(key, F.coalesce(key, "_right_key"))
        .drop("_cell", "_decides", *renames.values())
    )
