"""Batch and streaming feed readers that always use an explicit schema."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from shopwatch.files import Location
from shopwatch.functions.times import ALL_TIME, Period, ntz_to_utc_timestamp
from shopwatch.sinks.tables import Table
from shopwatch.sources.feeds import Feed, OnError

InputFormat = Literal["table", "text", "loaded"]
"""A feed's raw Parquet table, its text files, or the typed table written by a load job."""

NUMBERED_LINES_SCHEMA = "arrival_no long, file_name string, line string"

_SPLIT_KEYS = ["file_time", "file_name", "split_start"]


def read_feed(
    spark: SparkSession,
    feed: Feed,
    path: str,
    *,
    input_format: InputFormat = "table",
    on_error: OnError = "fail",
    streaming: bool = False,
    files_per_batch: int | None = None,
    period: Period = ALL_TIME,
) -> DataFrame:
    """Read typed events for `feed` from `path`, filtered to `period`.

    Text files have no arrival numbers, so their ``arrival_no`` is null. If the order of events with
    equal timestamps matters, pass the lines through `number_lines` first, as the jobs do.
    """
    if input_format == "loaded":
        table = Table(spark, path)
        events = (
            table.stream(**_rate_limit_options(files_per_batch))
            if streaming
            else table.read()
        )
    elif input_format == "text":
        lines = read_text(spark, path, streaming, files_per_batch)
        unnumbered_df = lines.select(
            F.lit(None).cast("long").alias("arrival_no"), "file_name", "line"
        )
        events = feed.from_lines(unnumbered_df, on_error)
    elif input_format == "table":
        raw_df = read_parquet(
            spark, path, feed.table_schema, streaming, files_per_batch
        )
        events = feed.from_table(raw_df.filter(feed.may_hold(period)), on_error)
    else:
        raise ValueError(f"Unknown input format {input_format!r}.")
    return events.filter(period.holds("ts")).select(feed.columns)


def read_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Read completed manual account reviews: ``user_id``, ``abusive`` and ``epoch_s``."""
    return read_parquet(
        spark, path, "user_id long, abusive long, epoch_s long"
    ).dropna()


def read_events(spark: SparkSession, path: str, ts_col: str = "ts") -> DataFrame:
    """Read any Parquet event table, interpreting `ts_col` as UTC if it has no time zone."""
    events = spark.read.parquet(path)
    if not isinstance(events.schema[ts_col].dataType, TimestampNTZType):
        return events
    return events.withColumn(ts_col, ntz_to_utc_timestamp(ts_col))


def read_parquet(
    spark: SparkSession,
    path: str,
    schema: str,
    streaming: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet file or directory as a batch or a stream."""
    if not streaming:
        return spark.read.schema(schema).parquet(path)
    reader = spark.readStream.schema(schema).options(
        **_rate_limit_options(files_per_batch)
    )
    return reader.parquet(_to_stream_path(spark, path))


def read_text(
    spark: SparkSession,
    path: str,
    streaming: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read each ``line`` of the files under `path`, with its source file and split metadata."""
    if streaming:
        reader = spark.readStream.options(**_rate_limit_options(files_per_batch))
        path = _to_stream_path(spark, path)
    else:
        reader = spark.read
    return reader.text(path, recursiveFileLookup=True).select(
        F.col("_metadata.file_modification_time").alias("file_time"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line"),
    )


def number_lines(lines: DataFrame, start: int = 0) -> DataFrame:
    """Assign consecutive arrival numbers, beginning at `start`, to a batch of `read_text` rows.

    Files are ordered by modification time, then name. Lines are indexed within their input
    partitions, so only one summary row per file split needs a global sort.
    """
    indexed_df = lines.withColumn("_position", F.monotonically_increasing_id())
    splits = indexed_df.groupBy(_SPLIT_KEYS).agg(
        F.count("*").alias("_lines"), F.min("_position").alias("_first")
    )
    preceding_count = F.sum("_lines").over(Window.orderBy(_SPLIT_KEYS)) - F.col(
        "_lines"
    )
    offsets = splits.select(
        *_SPLIT_KEYS, (preceding_count - F.col("_first") + start).alias("_shift")
    )
    arrival_no = (F.col("_position") + F.col("_shift")).alias("arrival_no")
    return indexed_df.join(offsets, _SPLIT_KEYS).select(arrival_no, "file_name", "line")


def _rate_limit_options(files_per_batch: int | None) -> dict[str, str]:
    return {"maxFilesPerTrigger": str(files_per_batch)} if files_per_batch else {}


def _to_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob, since file streams only accept directories and globs."""
    if not Location(spark, path).is_file():
        return path
    parent_dir, separator, file_name = path.rpartition("/")
    return f"{parent_dir}{separator}{{{file_name}}}"
