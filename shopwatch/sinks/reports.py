"""Format, write and print rankings as text reports."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwatch.files import Location, publish_version
from shopwatch.functions.times import utc_date, format_utc
from shopwatch.sinks.console import print_text


def format_ranking_report(
    ranking: DataFrame, key_col: str, key_label: str
) -> DataFrame:
    """Build one ``report`` per ``window_end``: a timestamp, then ``No1: item=42 views=7`` lines."""
    line = F.format_string(
        "No%s: %s=%s views=%s", "rank", F.lit(key_label), key_col, "view_count"
    )
    lines = F.sort_array(F.collect_list(F.struct("rank", line.alias("line"))))["line"]
    report = F.concat_ws("\n", format_utc("window_end"), lines)
    return ranking.groupBy("window_end").agg(report.alias("report"))


def write_report_files(reports: DataFrame, path: str) -> str:
    """Write reports as a new version under `path` and return the version's directory.

    The output is partitioned by day, with one file per partition sorted by window. File size
    depends on the slide interval and the ranking length, not on traffic volume.
    """
    writer = (
        reports.withColumn("day", utc_date("window_end"))
        .repartition("day")
        .sortWithinPartitions("day", "window_end")
        .select("day", "report")
        .write.partitionBy("day")
        .option("lineSep", "\n\n")
    )
    return str(publish_version(Location(reports.sparkSession, path), writer.text))


def print_reports(reports: DataFrame, label: str | None = None) -> None:
    """Print reports in window order."""
    print_text(reports.orderBy("window_end"), "report", label)


def make_ranking_printer(
    key_col: str, key_label: str
) -> Callable[[DataFrame, str], None]:
    """Return a function that prints a ranking of `key_col` as labeled reports."""
    return lambda ranking, label: print_reports(
        format_ranking_report(ranking, key_col, key_label), label
    )
