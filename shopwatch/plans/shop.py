"""Helpers for reading the shop's raw tables and running jobs on them with temporary output."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from shopwatch.session import scratch_path
from shopwatch.sources.feeds import get_feed
from shopwatch.sources.readers import read_feed
from shopwatch.streaming.runs import JobRun, RunMode


@dataclass(frozen=True)
class ShopDataset:
    """A data directory with one ``<table>.parquet`` file or subdirectory per table."""

    spark: SparkSession
    data_dir: str

    def path(self, table: str) -> str:
        return f"{str(self.data_dir).rstrip('/')}/{table}.parquet"

    def read(self, feed: str) -> DataFrame:
        """Read a feed as typed events, skipping invalid rows."""
        return read_feed(self.spark, get_feed(feed), self.path(feed), on_error="skip")

    def new_run(self, mode: RunMode = "batch") -> JobRun:
        """Create a run that skips invalid rows and writes to a new shared scratch directory."""
        return JobRun(
            self.spark, scratch_path(self.spark, "job"), mode, on_error="skip"
        )

    def batch(
        self, job: Callable[..., None], *tables: str, **parameters: object
    ) -> JobRun:
        """Run `job` on `tables` in batch mode."""
        run = self.new_run()
        job(run, *map(self.path, tables), **parameters)
        return run

    def stream(
        self, job: Callable[..., None], *tables: str, **parameters: object
    ) -> JobRun:
        """Stream `tables` through `job` in drain mode. All rows arrive at once, so none is late."""
        run = self.new_run("drain")
        job(run, *map(self.path, tables), **parameters)
        return run


def union_tables(run: JobRun, tables: Iterable[str]) -> DataFrame:
    """Union the given output tables of `run` by column name."""
    return reduce(DataFrame.unionByName, (run.table(name).read() for name in tables))
