"""Jobs that ingest raw lines and messages into validated, typed tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwatch.analytics.operations import LOADED, build_file_manifest
from shopwatch.functions.times import utc_date
from shopwatch.operators.skew import HotKeys
from shopwatch.session import run_concurrently, materialize
from shopwatch.sources.feeds import (
    APP_MARKETING,
    DELIVERED_FEEDS,
    DELIVERY_SCHEMA,
    AccessLog,
    Feed,
    validate_delivery,
    get_feed,
    get_valid_events,
)
from shopwatch.streaming.runs import JobRun
from shopwatch.streaming.steps import StepContext


def load_feed(run: JobRun, lines: str, feed: str) -> None:
    """Load a feed's CSV lines into the table ``events``, and write row counts to ``load_counts``.

    `lines` is the path of either a delivery table, filtered to this feed, or the feed's text files.
    """
    feed_spec = get_feed(feed)
    if run.input_format == "text":
        _load(run, feed_spec, run.read_lines(lines, feed))
    else:
        _load(
            run,
            feed_spec,
            run.read_table(lines, DELIVERY_SCHEMA).filter(F.col("feed") == feed),
        )


def load_access_log(run: JobRun, log: str, *, time_zone: str = "UTC") -> None:
    """Load access log lines into the table ``events``, and write row counts to ``load_counts``."""
    feed = AccessLog(time_zone)
    if run.input_format == "text":
        _load(run, feed, run.read_lines(log, feed.name))
    else:
        _load(run, feed, run.read_table(log, feed.table_schema))


def load_marketing_events(run: JobRun, messages: str) -> None:
    """Deduplicate marketing messages into ``events``; write any without a time to ``quarantine``.

    The stream has no watermark, so late data is never dropped and deduplication state never
    expires.
    """
    validated_messages = APP_MARKETING.check_table(
        run.read_table(messages, APP_MARKETING.table_schema)
    )

    def process_batch(step: StepContext) -> None:
        step.append(
            "events",
            _with_event_date(get_valid_events(step.rows, APP_MARKETING, "skip")),
            ["event_date"],
        )
        step.append("quarantine", step.rows.filter(F.isnotnull("reason")).drop("ts"))

    run.each_result(validated_messages.dropDuplicates(["arrival_no"]), process_batch)


def quarantine_bad_lines(run: JobRun, delivery: str) -> None:
    """Idempotently append a delivery's malformed lines and rejection reasons to ``quarantine``."""
    run.require_batch()
    write_quarantine(run, validate_delivery(run.read_table(delivery, DELIVERY_SCHEMA)))


def strict_file_load(run: JobRun, delivery: str) -> None:
    """Load each delivered file into its feed's table, all or nothing, and update the ``manifest``.

    Each row stores its source file name, so the feed's table itself tracks which files are loaded.
    If a loaded file is redelivered with different content, the job fails before writing any
    output. A rejected file can be corrected and redelivered.
    """
    run.require_batch()
    lines = run.read_table(delivery, DELIVERY_SCHEMA)
    file_key = ["feed", "file_name"]
    manifest = materialize(build_file_manifest(validate_delivery(lines)), "manifest")
    hot_keys = HotKeys(lines, file_key)

    def validate_redeliveries(feed: Feed) -> None:
        if (table := run.table(feed.name)).exists():
            incoming = feed.check_lines(lines.filter(F.col("feed") == feed.name))
            _validate_files_unchanged(feed, incoming, table.read())

    def load_new_files(feed: Feed) -> None:
        table = run.table(feed.name)
        feed_filter = F.col("feed") == feed.name
        files = manifest.filter(feed_filter & (F.col("status") == LOADED)).select(
            file_key
        )
        if table.exists():
            loaded_files = table.read().select("file_name").distinct()
            files = files.join(loaded_files, "file_name", "left_anti")
        events = feed.check_lines(
            hot_keys.join(lines.filter(feed_filter), files, "left_semi")
        )
        table.append(
            _with_event_date(events.select(*feed.columns, "file_name")), ["event_date"]
        )

    run_concurrently(run.spark, validate_redeliveries, DELIVERED_FEEDS)
    run_concurrently(run.spark, load_new_files, DELIVERED_FEEDS)
    manifest_table = run.table("manifest")
    entries = manifest
    if manifest_table.exists():
        existing = manifest_table.read()
        join_condition = [
            existing[name].eqNullSafe(manifest[name]) for name in file_key
        ]
        entries = manifest.unionByName(
            existing.join(manifest, join_condition, "left_anti")
        )
    manifest_table.replace(entries)


def _validate_files_unchanged(
    feed: Feed, incoming: DataFrame, existing: DataFrame
) -> None:
    hash_cols = [name for name in feed.columns if name != "arrival_no"]
    checksum = F.struct(F.count("*"), F.sum(F.xxhash64(*hash_cols).cast("decimal(20)")))
    new_checksums, old_checksums = (
        df.groupBy("file_name").agg(checksum) for df in (incoming, existing)
    )
    joined = new_checksums.toDF("file_name", "now").join(
        old_checksums.toDF("file_name", "before"), "file_name"
    )
    if changed := [row.file_name for row in joined.filter("now != before").take(10)]:
        raise ValueError(
            f"Files of {feed.name} were loaded with other content, such as {changed}."
        )


def write_quarantine(run: JobRun, validated_lines: DataFrame) -> None:
    """Append lines that failed validation to the table ``quarantine``, skipping existing ones.

    The table is partitioned by feed. Unknown feeds share a partition, as their names are arbitrary.
    """
    is_known_feed = F.col("feed").isin([feed.name for feed in DELIVERED_FEEDS])
    partition_col = (
        F.when(is_known_feed, F.col("feed")).otherwise("unknown").alias("feed_folder")
    )
    invalid_lines = validated_lines.filter(F.isnotnull("reason"))
    lines = invalid_lines.select(
        "arrival_no", "feed", "file_name", "line", "reason", partition_col
    )
    run.table("quarantine").append_new(lines, ["arrival_no"], ["feed_folder"])


def _load(run: JobRun, feed: Feed, lines: DataFrame) -> None:
    def process_batch(step: StepContext) -> None:
        step.append(
            "events",
            _with_event_date(feed.from_lines(step.rows, run.on_error)),
            ["event_date"],
        )
        # Derive the skipped count from input and output row counts to avoid parsing twice.
        loaded_count = F.lit(run.table("events").read_last_write().count()).cast("long")
        counts = step.rows.agg(
            loaded_count.alias("loaded"), (F.count("*") - loaded_count).alias("skipped")
        )
        step.append("load_counts", counts)

    run.each_input(lines, process_batch)


def _with_event_date(events: DataFrame) -> DataFrame:
    return events.withColumn("event_date", utc_date("ts"))
