"""Tests for the time, text and hash column expressions."""

from datetime import date
from functools import reduce

import pytest
from pyspark.sql import functions as F

from shopwatch.functions.hashing import bitmap_offset
from shopwatch.functions.text import parse_log_time, parse_strict_long, trim_to_null
from shopwatch.functions.times import (
    Period,
    bucket_end,
    epoch_to_timestamp,
    micros,
    utc_date,
    format_utc,
)
from tests.support import T0, make_df


def evaluate_expression(spark, dtype, expression, inputs):
    return dict(
        make_df(spark, f"x {dtype}", [(x,) for x in inputs])
        .select("x", expression)
        .collect()
    )


def test_micros_parses_durations():
    assert micros("15 minutes") == 900_000_000
    assert micros("-5 seconds") == -5_000_000
    assert micros("1 Day") == micros(86_400_000_000)
    with pytest.raises(ValueError, match="duration"):
        micros("1 month")


def test_buckets_and_dates_use_utc_including_before_epoch(spark):
    ts = epoch_to_timestamp("x")
    bucket_cases = {-1: 0, 0: 3600, 3599: 3600, 3600: 7200}
    assert (
        evaluate_expression(
            spark, "long", F.unix_seconds(bucket_end(ts, "1 hour")), bucket_cases
        )
        == bucket_cases
    )
    date_cases = {
        -1: date(1969, 12, 31),
        T0 - 1: date(2023, 12, 31),
        T0: date(2024, 1, 1),
    }
    assert evaluate_expression(spark, "long", utc_date(ts), date_cases) == date_cases


def test_format_utc_ignores_session_time_zone_dst_gap(spark):
    cases = {1_710_037_800: "2024-03-10 02:30:00"}
    assert (
        evaluate_expression(spark, "long", format_utc(epoch_to_timestamp("x")), cases)
        == cases
    )


def test_epoch_to_timestamp_preserves_milliseconds(spark):
    assert evaluate_expression(
        spark, "long", F.unix_micros(epoch_to_timestamp("x", "ms")), [1999]
    ) == {1999: 1_999_000}


def test_period_includes_start_and_excludes_end(spark):
    cases = {9: False, 10: True, 19: True, 20: False}
    assert (
        evaluate_expression(
            spark, "long", Period(10, 20).holds(F.timestamp_micros("x")), cases
        )
        == cases
    )


def test_trim_to_null_strips_control_characters_but_not_unicode_whitespace(spark):
    cases = {
        "a b": "a b",
        "\x00\t a \r": "a",
        "a\xa0": "a\xa0",
        "é ": "é",
        " ": None,
        "": None,
    }
    assert evaluate_expression(spark, "string", trim_to_null("x"), cases) == cases


def test_parse_strict_long_accepts_only_64_bit_decimal_integers(spark):
    cases = {" +007\t": 7, str(-(2**63)): -(2**63), "0" * 30 + "1": 1}
    cases |= dict.fromkeys(
        [str(2**63), "1.0", "1e3", "1L", "0x1", "١", "5\x7f", "5\x85", "-", ""]
    )
    assert (
        evaluate_expression(spark, "string", parse_strict_long(F.col("x")), cases)
        == cases
    )


def test_parse_log_time_is_strict_and_uses_given_time_zone(spark):
    cases = {"01/01/2024:08:00:03": T0 + 3, "29/02/2024:08:00:00": T0 + 59 * 86_400}
    cases |= dict.fromkeys(
        ["29/02/2023:00:00:00", "1/01/2024:00:00:00", "01/01/2024:00:00:60"]
    )
    parsed = F.unix_seconds(parse_log_time(F.col("x"), "Asia/Shanghai"))
    assert evaluate_expression(spark, "string", parsed, cases) == cases


@pytest.mark.parametrize(
    ("bits", "multiplier"), [(2**29, 61), (64, 61), (2**48, 1_000_003)]
)
def test_bitmap_offset_matches_polynomial_hash_of_decimal_string(
    spark, bits, multiplier
):
    def compute_reference_hash(user_id):
        return (
            reduce(lambda acc, char: acc * multiplier + ord(char), str(user_id), 0)
            % bits
        )

    offsets = {
        user_id: compute_reference_hash(user_id)
        for user_id in (0, 7, -7, 10**10, 2**63 - 1, -(2**63))
    }
    assert (
        evaluate_expression(
            spark, "long", bitmap_offset("x", bits, multiplier), offsets
        )
        == offsets
    )
