"""Context for one job step: a streaming micro-batch or an entire batch run."""

from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from shopwatch.functions.times import ALL_TIME, Duration, Period
from shopwatch.session import run_concurrently, stored
from shopwatch.sinks.console import print_rows
from shopwatch.sinks.tables import BatchId, Table

COMPACT_AFTER = 32
"""Number of parts at which a history table is compacted and its expired rows are dropped."""

Printer = Callable[[DataFrame, str], None]


@dataclass(frozen=True)
class StepContext:
    """The input to a job step, with methods for writing results and persisting state.

    A batch run is a single final step that covers all event time and overwrites its tables, so the
    same job logic works in batch and streaming mode. Writes are exactly-once, even when Spark
    replays a micro-batch after a failure.

    Attributes:
        rows: New rows in this step.
        output: Directory of the job's output tables.
        label: If set, written rows are also printed with this label.
        period: Event-time range that this step finalises.
        final: Whether this is the last step, in which case no state needs to be saved.
        batch: Micro-batch ID, or None in batch mode.
        memory: Directory of the state tables in a streaming run.
        continues: Whether earlier steps have written to the tables.
    """

    rows: DataFrame
    output: str
    label: str | None = None
    period: Period = ALL_TIME
    final: bool = True
    batch: BatchId | None = None
    memory: str | None = None
    continues: bool = False

    def append(
        self,
        table_name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        printer: Printer = print_rows,
    ) -> None:
        """Append `rows` to an output table."""
        self.upsert(table_name, rows, (), partition_by, printer)

    def upsert(
        self,
        table_name: str,
        rows: DataFrame,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
        printer: Printer = print_rows,
    ) -> None:
        """Upsert `rows` into an output table, replacing earlier steps' rows with the same `key`."""
        table = self._output(table_name)
        write = table.upsert if self.batch else table.replace
        if write(rows, key=key, partition_by=partition_by):
            self._print(table_name, table, printer)

    def replace(self, table_name: str, rows: DataFrame) -> None:
        """Overwrite a small output table, so that any Parquet reader can read it correctly."""
        table = self._output(table_name)
        if table.replace(rows):
            self._print(table_name, table, print_rows)

    def route(self, rows: DataFrame, table_filters: Mapping[str, Column]) -> None:
        """Compute `rows` once and append to each table the rows that match its filter."""
        is_materialised = self.batch is not None and rows is self.rows
        with nullcontext(rows) if is_materialised else stored(rows) as materialised_df:

            def append_matching_rows(table_name: str) -> None:
                self.append(
                    table_name, materialised_df.filter(table_filters[table_name])
                )

            run_concurrently(rows.sparkSession, append_matching_rows, table_filters)

    def with_recent(
        self, state_name: str, rows: DataFrame, lookback: Duration
    ) -> DataFrame:
        """Union `rows` with earlier steps' rows whose ``ts`` is within `lookback` of the period."""
        history_df = self.remember(
            state_name, rows, self.period.reaches_back_to("ts", lookback)
        )
        return rows if history_df is None else rows.unionByName(history_df)

    def remember(
        self, state_name: str, rows: DataFrame, needed: Column
    ) -> DataFrame | None:
        """Append `rows` to a history table and return earlier steps' rows that match `needed`.

        Compaction may permanently delete rows that do not match `needed`.
        """
        if not self.batch:
            return None
        history_table = self._memory(state_name)
        version = history_table.before_batch()
        history_df = history_table.read(version).filter(needed) if version else None
        if self.final:
            return history_df
        if version and len(version.live) >= COMPACT_AFTER:
            history_table.replace(rows.unionByName(history_df))
        else:
            history_table.append(rows)
        return history_df

    def carried(self, state_name: str) -> DataFrame | None:
        """Return the state that the previous step saved with `carry`, if any."""
        if not self.batch:
            return None
        table = self._memory(state_name)
        version = table.before_batch()
        return table.read(version) if version else None

    def carry(self, state_name: str, rows: DataFrame) -> None:
        """Save `rows` as state for the next step, overwriting the previous state."""
        if not self.final:
            self._memory(state_name).replace(rows)

    def shared(self, rows: DataFrame) -> AbstractContextManager[DataFrame]:
        """Materialise `rows` for reuse by an output and `carry`, unless this is the final step."""
        return nullcontext(rows) if self.final else stored(rows)

    def _output(self, table_name: str) -> Table:
        path = f"{self.output}/{table_name}"
        table = Table(self.rows.sparkSession, path, self.batch)
        if self.continues and table.belongs_to_another_run():
            raise ValueError(f"Another run has replaced {path}; use a new checkpoint.")
        return table

    def _memory(self, state_name: str) -> Table:
        # A step still reads the state it has just overwritten, so the old files must stay in place.
        return Table(
            self.rows.sparkSession,
            f"{self.memory}/{state_name}",
            self.batch,
            set_aside=False,
        )

    def _print(self, table_name: str, table: Table, printer: Printer) -> None:
        if self.label is not None:
            printer(table.read_last_write(), f"{self.label} {table_name}".strip())
