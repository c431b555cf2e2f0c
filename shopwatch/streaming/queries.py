"""Streaming query startup and the job metadata stored alongside Spark's checkpoint."""

import json
import logging
import threading
import uuid
from collections.abc import Callable, Iterable
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from shopwatch.files import Location
from shopwatch.functions.times import MILLISECOND, Period
from shopwatch.session import SHUFFLE_PARTITIONS, overridden, shuffle_partitions
from shopwatch.sinks.tables import BatchId

OutputMode = Literal["append", "update"]
BatchHandler = Callable[[DataFrame, BatchId], None]

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# Applied unless set in the session config. RocksDB keeps large state off the heap.
_STREAMING_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# On local disk, Hadoop already writes checksums, and the default checkpoint file manager spawns
# a process for every rename.
_LOCAL_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

_START_LOCK = threading.Lock()
_PROGRESS_LOCK = threading.Lock()
_log = logging.getLogger(__name__)


class QueryCheckpoint:
    """A directory holding a query's Spark checkpoint, ID and per-batch high-water marks."""

    def __init__(self, directory: Location) -> None:
        self.folder = directory
        self.checkpoint = directory / "spark"

    def watermarks(self, batch_id: BatchId) -> Period:
        """Return the period between the previous micro-batch's watermark and this one's.

        Spark does not expose the watermark to sinks, but it writes it to the offset log before
        running a micro-batch and reuses that value on replay.
        """

        def read_watermark(batch_number: int) -> int:
            metadata = (
                (self.checkpoint / f"offsets/{batch_number}")
                .read_text()
                .splitlines()[1]
            )
            return json.loads(metadata)["batchWatermarkMs"] * MILLISECOND

        return Period(
            read_watermark(batch_id.number - 1) if batch_id.number else 0,
            read_watermark(batch_id.number),
        )

    def query_id(self) -> str:
        """Return an ID that is stable across restarts from this checkpoint."""
        self.folder.publish_text("id", uuid.uuid4().hex)
        return (self.folder / "id").read_text()

    def record(self, batch_id: BatchId, high_water_mark: int | None) -> None:
        """Persist the micro-batch's high-water mark, if it has one."""
        if high_water_mark is not None:
            (self.folder / "marks").publish_text(
                str(batch_id.number), str(high_water_mark)
            )

    def before(self, batch_id: BatchId) -> int | None:
        """Return the previous micro-batch's high-water mark, if any."""
        mark_file = self.folder / f"marks/{batch_id.number - 1}"
        return int(mark_file.read_text()) if mark_file.exists() else None

    def note_late_rows(
        self, progress_reports: Iterable[StreamingQueryProgress | None]
    ) -> None:
        """Warn once per micro-batch that dropped late rows and record it as JSON in ``late_rows``.

        Spark counts dropped rows after partial aggregation, so the count is a lower bound.
        """
        late_rows_dir = self.folder / "late_rows"
        for report in filter(None, progress_reports):
            dropped = sum(
                operator.numRowsDroppedByWatermark for operator in report.stateOperators
            )
            filename = f"{report.batchId}.json"
            with _PROGRESS_LOCK:
                if dropped and not (late_rows_dir / filename).exists():
                    entry = {
                        "batch": report.batchId,
                        "at": report.timestamp,
                        "dropped": dropped,
                    }
                    late_rows_dir.publish_text(filename, json.dumps(entry))
                    _log.warning(
                        "%d rows came later than the wait allows: %s",
                        dropped,
                        late_rows_dir,
                    )


def start_query(
    stream_df: DataFrame,
    batch_handler: BatchHandler,
    query_checkpoint: QueryCheckpoint,
    output_mode: OutputMode,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query with a processing-time trigger, or ``availableNow`` if no interval is given."""
    spark = stream_df.sparkSession
    query_id = query_checkpoint.query_id()
    started_queries: list[StreamingQuery] = []

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        query_checkpoint.note_late_rows(query.lastProgress for query in started_queries)
        batch_handler(batch_df, BatchId(query_id, batch_number))

    defaults = _STREAMING_DEFAULTS | (
        _LOCAL_DISK_DEFAULTS if query_checkpoint.folder.is_local() else {}
    )
    trigger_args = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .trigger(**trigger_args)
        .foreachBatch(process_batch)
    )
    # A query copies the session config at startup, so the overrides are only applied until then.
    with _START_LOCK:
        settings = {
            key: spark.conf.get(key, default) for key, default in defaults.items()
        }
        settings[SHUFFLE_PARTITIONS] = str(shuffle_partitions(spark))
        # No-data micro-batches only emit rows in append mode, when the watermark finalises them.
        settings["spark.sql.streaming.noDataMicroBatches.enabled"] = str(
            output_mode == "append"
        )
        with overridden(spark, settings):
            started_queries.append(
                writer.start(checkpointLocation=str(query_checkpoint.checkpoint))
            )
    return started_queries[0]
