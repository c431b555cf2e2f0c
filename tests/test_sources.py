"""Test feed reading and validation. All input lines, including malformed ones, are synthetic."""

import os

import pytest
from pyspark.errors import PySparkException

from shopwatch.analytics.traffic import page_views
from shopwatch.session import overridden
from shopwatch.sources import feeds
from shopwatch.sources.readers import number_lines, read_feed, read_text
from tests.support import T0, make_df, collect_rows


@pytest.mark.parametrize(
    ("feed", "line", "event"),
    [
        (feeds.USER_ACTIONS, f" 7 ,+301,012,\tpv,{T0},extra", (7, 301, 12, "pv", 0)),
        (feeds.AD_CLICKS, f'7,40,far west,"süd",{T0}', (7, 40, "far west", '"süd"', 0)),
        (feeds.LOGIN_EVENTS, f"-7,192.0.2.1,FAIL,{T0}", (-7, "192.0.2.1", "FAIL", 0)),
        (feeds.ORDER_EVENTS, f"1,create,,{T0}", (1, "create", None, 0)),
        (feeds.PAY_RECEIPTS, f"007,card,{T0 + 3}", ("007", "card", 3)),
        (
            feeds.APP_MARKETING,
            f"u7,INSTALL,store,{T0}250",
            ("u7", "INSTALL", "store", 0.25),
        ),
        (
            feeds.ACCESS_LOG,
            "::1 - - 01/01/2024:00:00:03 +0800 GET /a",
            ("::1", "-", 3, "GET", "/a"),
        ),
    ],
    ids=lambda value: getattr(value, "name", ""),
)
def test_read_feed_raises_on_malformed_lines_unless_skipped(
    spark, tmp_path, feed, line, event
):
    (tmp_path / "lines.txt").write_text(f"{line}\n\nshort,line\n", encoding="utf-8")
    valid_df = read_feed(
        spark, feed, str(tmp_path), input_format="text", on_error="skip"
    )
    assert collect_rows(valid_df.drop("arrival_no")) == [event]
    with pytest.raises(PySparkException, match=f"Bad row in {feed.name}.*lines.txt"):
        read_feed(spark, feed, str(tmp_path), input_format="text").collect()


@pytest.mark.parametrize("row", [(1, None, 1, 1, "cart", T0), (1, 1, 1, 1, "pv", None)])
def test_downstream_filter_does_not_bypass_validation(spark, tmp_path, row):
    make_df(spark, feeds.USER_ACTIONS.table_schema, [row]).write.parquet(
        str(tmp_path / "table")
    )
    with pytest.raises(PySparkException, match="bad_number"):
        page_views(
            read_feed(spark, feeds.USER_ACTIONS, str(tmp_path / "table"))
        ).collect()


def test_validate_delivery_reports_first_matching_rejection_reason(spark):
    cases = [
        ("Pay_Receipts", None, "unknown_feed"),
        ("pay_receipts", None, "empty"),
        ("pay_receipts", " \t", "empty"),
        ("pay_receipts", "t1,x", "too_few_fields"),
        ("pay_receipts", "t1,card,", "bad_number"),
        ("order_events", "x,pay,t1,-1", "bad_number"),
        ("pay_receipts", "t1,card,253402300800", "bad_time"),
        ("pay_receipts", f"t1,card,{2**63 - 1}", "bad_time"),
        ("pay_receipts", ",,253402300799", None),
    ]
    validated_df = feeds.validate_delivery(
        make_df(spark, "feed string, line string, wanted string", cases)
    )
    assert all(row.reason == row.wanted for row in validated_df.collect())


def test_access_log_rejects_unknown_time_zone():
    with pytest.raises(KeyError):
        feeds.AccessLog("Nowhere/Land")


def test_lines_are_numbered_by_file_mtime_and_position_across_splits(spark, tmp_path):
    for file_index, name in enumerate(["z.txt", "nested/a.txt", "m.txt"]):
        path = tmp_path / name
        path.parent.mkdir(exist_ok=True)
        path.write_text(
            "".join(f"{10 + 1000 * file_index + line}\n" for line in range(1000))
        )
        os.utime(path, (T0 + file_index, T0 + file_index))
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        numbered_df = number_lines(read_text(spark, str(tmp_path)), start=10)
        assert collect_rows(numbered_df, "arrival_no", "line") == [
            (n, str(n)) for n in range(10, 3010)
        ]
