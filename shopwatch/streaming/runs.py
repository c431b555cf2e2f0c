"""Job execution: reading input and running in batch or streaming mode."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import cached_property, partial, reduce
from typing import Literal, get_args

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopwatch.files import Location
from shopwatch.functions.times import ALL_TIME, Duration, Period, micros
from shopwatch.session import read_in_splits
from shopwatch.sinks.console import print_rows
from shopwatch.sinks.tables import BatchId, Table
from shopwatch.sources.feeds import Feed, OnError
from shopwatch.sources.readers import (
    NUMBERED_LINES_SCHEMA,
    InputFormat,
    number_lines,
    read_feed,
    read_parquet,
    read_text,
)
from shopwatch.streaming.queries import (
    BatchHandler,
    OutputMode,
    QueryCheckpoint,
    start_query,
)
from shopwatch.streaming.steps import Printer, StepContext
from shopwatch.streaming.watermarks import (
    END_OF_TIME,
    EndOfInput,
    buffer_until_watermark,
    watermarked,
)

RunMode = Literal["batch", "stream", "catch_up", "drain"]
Publisher = Callable[[StepContext], None]

DEFAULT_WATERMARK_DELAY = "1 minute"


@dataclass
class JobRun:
    """A single run of a job that writes named tables under the `output` directory.

    Attributes:
        mode: "batch" recomputes everything and never drops late rows. "stream" runs until stopped.
            "catch_up" streams the available input and stops, and can be resumed later. "drain"
            does the same, then closes all windows and expires all timeouts, for finished input.
        input_format: Format of the input data; see `InputFormat`.
        on_error: Whether an invalid row fails the job or is skipped.
        checkpoint: Streaming checkpoint directory. Defaults to ``_checkpoint`` under `output`.
        trigger: Interval at which a running stream polls for new files.
        files_per_batch: Maximum number of new files per micro-batch. Unlimited by default.
        label: If set, results are also printed with this label.
    """

    spark: SparkSession
    output: str
    mode: RunMode = "batch"
    input_format: InputFormat = "table"
    on_error: OnError = "fail"
    checkpoint: str | None = None
    trigger: str = "5 seconds"
    files_per_batch: int | None = None
    label: str | None = None
    queries: list[StreamingQuery] = field(default_factory=list, init=False)
    _progress_of: dict[str, QueryCheckpoint] = field(default_factory=dict, init=False)
    _draining: bool = field(default=False, init=False)

    def __post_init__(self) -> None:
        if self.mode not in get_args(RunMode):
            raise ValueError(
                f"mode must be one of {get_args(RunMode)}, got {self.mode!r}."
            )

    @property
    def streaming(self) -> bool:
        return self.mode != "batch"

    def table(self, name: str) -> Table:
        """Return the job's output table with the given name."""
        return Table(self.spark, f"{self.output}/{name}")

    def require_batch(self) -> None:
        if self.streaming:
            raise ValueError(
                f"This job runs as a batch only, not in mode {self.mode!r}."
            )

    def read(
        self,
        feed: Feed,
        path: str,
        *,
        numbered: bool = False,
        period: Period = ALL_TIME,
        split_bytes: int | None = None,
    ) -> DataFrame:
        """Read the events of `feed`. If `numbered`, text input gets arrival sequence numbers.

        Otherwise, `split_bytes` limits the input split size per task when streaming.
        """
        if numbered and self.input_format == "text":
            events = feed.from_lines(self.read_lines(path, feed.name), self.on_error)
            return events.filter(period.holds("ts"))
        if self.streaming and self.input_format == "loaded":
            self._require_same_table(feed.name, path)
        reader = partial(
            read_feed,
            feed=feed,
            path=path,
            input_format=self.input_format,
            on_error=self.on_error,
            streaming=self.streaming,
            files_per_batch=self.files_per_batch,
            period=period,
        )
        if self.streaming and split_bytes:
            return read_in_splits(self.spark, split_bytes, reader)
        return reader(self.spark)

    def read_table(self, path: str, schema: str) -> DataFrame:
        """Read a Parquet table without validating its rows."""
        return read_parquet(
            self.spark, path, schema, self.streaming, self.files_per_batch
        )

    def read_lines(self, path: str, source_name: str) -> DataFrame:
        """Read the text files under `path` and number their lines in arrival order.

        A streaming DataFrame cannot number its rows, so an upstream query, identified by
        `source_name`, writes each micro-batch to a staging table that the job streams from.
        """
        text_df = read_text(self.spark, path, self.streaming, self.files_per_batch)
        if not self.streaming:
            return number_lines(text_df)
        query_checkpoint = QueryCheckpoint(self._checkpoint / f"lines-{source_name}")
        staging_path = str(query_checkpoint.folder / "lines")

        def stage_lines(lines: DataFrame, batch_id: BatchId) -> None:
            start_offset = query_checkpoint.before(batch_id) or 0
            query_checkpoint.record(batch_id, start_offset + lines.count())
            Table(self.spark, staging_path, batch_id).append(
                number_lines(lines, start_offset)
            )

        self._start(text_df, stage_lines, progress=query_checkpoint)
        return self._stream_from(staging_path, NUMBERED_LINES_SCHEMA)

    def summarised(
        self,
        events: DataFrame,
        watermark_delay: Duration,
        summarise: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Apply the batch transform `summarise` to each finalised period and stream the results.

        An upstream query writes the summaries to a staging table. Streaming from that table lets
        the job keep keyed state without sending all rows of a hot key to one task.
        """
        staging_run = replace(
            self, output=str(self._checkpoint / "first"), checkpoint=None, label=None
        )
        staging_run.queries, staging_run._progress_of = self.queries, self._progress_of
        staging_run.each_settled(
            events,
            watermark_delay,
            lambda step: step.append("rows", summarise(step.rows)),
        )
        schema = summarise(
            self.spark.createDataFrame([], events.schema).limit(0)
        ).schema
        return self._stream_from(f"{staging_run.output}/rows", schema.toDDL())

    def watermarked(
        self, events: DataFrame, watermark_delay: Duration, name: str = "events"
    ) -> DataFrame:
        """Add a watermark to streaming `events`. On drain, it advances past all events."""
        if not self.streaming:
            return events
        data_df = watermarked(self._with_end(events), watermark_delay).filter(
            F.unix_micros("ts") < END_OF_TIME
        )
        # observe() blocks predicate pushdown, so no filter drops the sentinel before the watermark.
        return data_df.observe(name, F.count("*").alias("rows"))

    def write(
        self,
        table_name: str,
        result_df: DataFrame,
        partition_by: Sequence[str] = (),
        *,
        key: Sequence[str] = (),
        printer: Printer = print_rows,
    ) -> None:
        """Write `result_df` to an output table.

        A stream appends rows once they are final or, given a `key`, upserts them as they change.
        """

        def publish(step: StepContext) -> None:
            step.upsert(table_name, step.rows, key, partition_by, printer)

        self.each_result(result_df, publish, "update" if key else "append")

    def each_input(self, df: DataFrame, publish: Publisher) -> None:
        """Call `publish` with new rows of `df`, for stateless work that ignores event time."""
        if not self.streaming:
            publish(self._whole(df))
            return
        self._start(
            df,
            lambda batch_df, batch_id: publish(
                self._step(batch_df, batch_id, ALL_TIME)
            ),
        )

    def each_result(
        self,
        result_df: DataFrame,
        publish: Publisher,
        output_mode: OutputMode = "append",
    ) -> None:
        """Call `publish` with the new or updated rows of the stateful query `result_df`."""
        if not self.streaming:
            publish(self._whole(result_df))
            return

        def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
            with self._stored(batch_df) as staged_df:
                if self._opens_tables(batch_id, output_mode) or not staged_df.isEmpty():
                    publish(
                        self._step(
                            staged_df,
                            batch_id,
                            self._progress.watermarks(batch_id),
                            output_mode,
                        )
                    )

        self._run_to_end(result_df, process_batch, output_mode)

    def each_settled(
        self,
        events: DataFrame | Sequence[DataFrame],
        watermark_delay: Duration,
        publish: Publisher,
        pane_size: Duration = 1,
    ) -> None:
        """Call `publish` for each period finalised by the watermark, with all its events, if any.

        This lets a job apply order-dependent batch operators to a stream. Identical rows within a
        pane may be aggregated, with their count in an added ``weight`` column. Multiple feeds are
        unioned, and the slowest one determines the watermark.
        """
        feeds = [events] if isinstance(events, DataFrame) else events
        watermarked_feeds = (
            self.watermarked(feed, watermark_delay, f"events_{i}")
            for i, feed in enumerate(feeds)
        )
        union_df = reduce(DataFrame.unionByName, watermarked_feeds)
        if not self.streaming:
            publish(self._whole(union_df.withColumn("weight", F.lit(1).cast("long"))))
            return

        def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
            period = self._progress.watermarks(batch_id)
            if period.since == period.until and not self._opens_tables(batch_id):
                # There is no output, but the batch must still run to update the state store.
                batch_df.write.save(format="noop", mode="append")
                return
            with self._stored(batch_df) as staged_df:
                publish(self._step(staged_df, batch_id, period))

        self._run_to_end(buffer_until_watermark(union_df, pane_size), process_batch)

    def each_arrival(self, events: DataFrame, publish: Publisher) -> None:
        """Call `publish` with `events` on arrival. Periods end at the maximum event time seen."""
        if not self.streaming:
            publish(self._whole(events))
            return
        self._run_to_end(self._with_end(events), self._by_newest_event(publish, 0))

    def each_change(
        self,
        events: DataFrame,
        aggregate: Callable[[DataFrame], DataFrame],
        watermark_delay: Duration,
        publish: Publisher,
    ) -> None:
        """Run a stateful aggregation over `events` and call `publish` with the updated groups.

        The result's maximum ``ts`` must equal the latest event time; periods end `watermark_delay`
        before it. `aggregate` must not filter, or it would drop the sentinel row that ends a drain.
        """
        if not self.streaming:
            publish(self._whole(aggregate(events)))
            return
        updates_df = aggregate(watermarked(self._with_end(events), watermark_delay))
        self._run_to_end(
            updates_df,
            self._by_newest_event(publish, watermark_delay, "update"),
            "update",
        )

    def await_termination(self) -> None:
        """Block until any query terminates, then stop the rest and raise its error, if any."""
        try:
            while self.queries and not any(
                query.awaitTermination(1) for query in self.queries
            ):
                for query in self.queries:
                    self._progress_of[query.id].note_late_rows([query.lastProgress])
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop the job's streaming queries. A run with the same checkpoint resumes them."""
        for query in self.queries:
            query.stop()
            self._progress_of[query.id].note_late_rows(query.recentProgress)

    def _by_newest_event(
        self,
        publish: Publisher,
        watermark_delay: Duration,
        output_mode: OutputMode = "append",
    ) -> BatchHandler:
        event_time = F.unix_micros("ts")

        def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
            since = self._progress.before(batch_id)
            observation = Observation()
            max_event_time = F.greatest(F.max(event_time), F.lit(since)).alias("newest")
            with self._stored(
                batch_df.observe(observation, max_event_time)
            ) as staged_df:
                until = observation.get["newest"]
                self._progress.record(batch_id, until)
                period = Period(since, until).shifted(-micros(watermark_delay))
                publish(
                    self._step(
                        staged_df.filter(event_time < END_OF_TIME),
                        batch_id,
                        period,
                        output_mode,
                    )
                )

        return process_batch

    def _stream_from(self, path: str, schema: str) -> DataFrame:
        Location(self.spark, path).make_folder()
        return self.spark.readStream.schema(schema).parquet(
            path, recursiveFileLookup=True
        )

    def _require_same_table(self, source_name: str, path: str) -> None:
        """Raise if the source table was overwritten, as a resumed stream would read duplicates."""
        if version := Table(self.spark, path).latest():
            inputs_dir = self._checkpoint / "inputs"
            inputs_dir.publish_text(source_name, str(version.first_live))
            if (inputs_dir / source_name).read_text() != str(version.first_live):
                raise ValueError(f"{path} has been loaded anew; use a new checkpoint.")

    @cached_property
    def _checkpoint(self) -> Location:
        return Location(self.spark, self.checkpoint or f"{self.output}/_checkpoint")

    @cached_property
    def _progress(self) -> QueryCheckpoint:
        return QueryCheckpoint(self._checkpoint / "job")

    @cached_property
    def _end(self) -> EndOfInput:
        return EndOfInput(self.spark, self._checkpoint / "end")

    def _with_end(self, events: DataFrame) -> DataFrame:
        if self.mode != "drain" and self._end.signalled:
            raise ValueError(
                f"The stream at {self._checkpoint} was drained; use a new checkpoint."
            )
        self._draining = self.mode == "drain"
        return self._end.attach(events)

    def _opens_tables(
        self, batch_id: BatchId, output_mode: OutputMode = "append"
    ) -> bool:
        """Return whether this micro-batch must create the output tables, even if it is empty.

        This is the first micro-batch, or the second when one is guaranteed to run.
        """
        return batch_id.number == (
            1 if self._draining and output_mode == "append" else 0
        )

    @contextmanager
    def _stored(self, batch_df: DataFrame) -> Iterator[DataFrame]:
        """Materialise the micro-batch in the checkpoint directory for the duration of the block.

        Writing it runs the stateful operators exactly once. Reading it back also detaches it from
        the query's cloned session, where adaptive query execution is disabled.
        """
        with self._checkpoint.temporary() as path:
            batch_df.write.parquet(path)
            yield self.spark.read.schema(batch_df.schema).parquet(path)

    def _whole(self, df: DataFrame) -> StepContext:
        return StepContext(df, self.output, self.label)

    def _step(
        self,
        df: DataFrame,
        batch_id: BatchId,
        period: Period,
        output_mode: OutputMode = "append",
    ) -> StepContext:
        is_final = (period.until or 0) >= END_OF_TIME
        return StepContext(
            df,
            self.output,
            self.label,
            period=Period(period.since, None) if is_final else period,
            final=is_final,
            batch=batch_id,
            memory=str(self._checkpoint / "memory"),
            continues=batch_id.number > 0
            and not self._opens_tables(batch_id, output_mode),
        )

    def _run_to_end(
        self,
        stream_df: DataFrame,
        batch_handler: BatchHandler,
        output_mode: OutputMode = "append",
    ) -> None:
        if self._draining:
            if self.files_per_batch:
                # Process the backlog first so the sentinel cannot arrive ahead of pending files.
                self._start(stream_df, batch_handler, output_mode)
            self._end.signal()
        self._start(stream_df, batch_handler, output_mode)

    def _start(
        self,
        stream_df: DataFrame,
        batch_handler: BatchHandler,
        output_mode: OutputMode = "append",
        progress: QueryCheckpoint | None = None,
    ) -> None:
        trigger_interval = self.trigger if self.mode == "stream" else None
        progress = progress or self._progress
        query = start_query(
            stream_df, batch_handler, progress, output_mode, trigger_interval
        )
        if self.mode == "stream":
            self.queries.append(query)
            self._progress_of[query.id] = progress
        else:
            query.awaitTermination()
            progress.note_late_rows(query.recentProgress)
