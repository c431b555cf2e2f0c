"""Spark session configuration and shared scratch storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from shopwatch.files import Location

T = TypeVar("T")

CHECKPOINT_DIR = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has the statistics that let time filters skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "shopwatch",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a session with the recommended settings. The library does not require them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for stages that AQE does not size, such as stateful stages.

    Uses the session setting, or the number of cores if it is unset in local mode.
    """
    if spark.conf.get(SHUFFLE_PARTITIONS, None) is None and _is_local(spark):
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def run_concurrently(
    spark: SparkSession, action: Callable[[T], object], items: Iterable[T]
) -> None:
    """Run a Spark `action` concurrently on a small number of independent `items`."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    for future in futures:
        future.result()


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply `settings` to the session, restoring the original values on exit."""
    originals = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, original in originals.items():
            if original is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original)


def read_in_splits(
    spark: SparkSession, split_bytes: int, read_fn: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Return the DataFrame from `read_fn`, with input partitions capped at about `split_bytes`.

    Spark computes file splits from the config of the session that opened the files, and recomputes
    them for each micro-batch. The read therefore runs in a cloned session, and the result is
    exposed to `spark` through a global temp view.
    """
    read_session = spark.newSession()
    view_name = f"splits_{uuid.uuid4().hex}"
    for key, value in spark.conf.getAll.items() - read_session.conf.getAll.items():
        read_session.conf.set(key, value)
    read_session.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    read_fn(read_session).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique scratch path for this application under the shared checkpoint directory."""
    return f"{_scratch_dir(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, name: str, *partition_by: str) -> DataFrame:
    """Write `rows` to the shared scratch directory and read them back.

    This truncates lineage in a way that survives executor loss, and gives Spark accurate size
    statistics for deciding whether to broadcast the result.
    """
    return _write_and_reload(rows, scratch_path(rows.sparkSession, name), partition_by)


@contextmanager
def stored(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` to a temporary path that is cleaned up on exit."""
    spark = rows.sparkSession
    with Location(spark, _scratch_dir(spark)).temporary() as path:
        yield _write_and_reload(rows, path, ())


def _write_and_reload(
    rows: DataFrame, path: str, partition_by: Iterable[str]
) -> DataFrame:
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(rows.columns)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def _scratch_dir(spark: SparkSession) -> str:
    return f"{_shared_checkpoint_dir(spark).rstrip('/')}/shopwatch/{spark.sparkContext.applicationId}"


def _shared_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not _is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shopwatch-"))
    return sc.getCheckpointDir()
