"""Helpers for building small inputs and comparing results."""

import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shopwatch.functions.times import SECOND
from shopwatch.operators import anchored, ordered, skew, windows

T0 = 1_704_067_200
"""2024-01-01 00:00:00 UTC. Tests express timestamps as offsets from it, in seconds."""


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from `rows` and a DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def make_events(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create typed events in the given arrival order. Each row ends with its offset from `T0`."""
    numbered_rows = (
        (arrival_no, *row[:-1], round((T0 + row[-1]) * 1e6))
        for arrival_no, row in enumerate(rows)
    )
    raw_df = make_df(spark, f"arrival_no long, {schema}, ts long", numbered_rows)
    return raw_df.withColumn("ts", F.timestamp_micros("ts"))


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `df` as sorted tuples, nulls first, with timestamps as seconds after `T0`."""
    df = df.select(*columns) if columns else df
    df = df.toDF(*(f"c{index}" for index in range(len(df.columns))))
    projection = [
        (F.unix_micros(name) - T0 * 10**6) / 1e6 if dtype == "timestamp" else name
        for name, dtype in df.dtypes
    ]
    return sort_rows(map(tuple, df.select(projection).collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def connect_duckdb(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in data_dir.glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same column names and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    actual_rows = _row_counts(actual)
    expected_rows = _row_counts(expected)
    assert (
        actual_rows == expected_rows
    ), f"extra {list(actual_rows - expected_rows)[:3]}, missing {list(expected_rows - actual_rows)[:3]}"


def _row_counts(table: pa.Table) -> Counter:
    table = table.flatten()
    columns = (
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    )
    return Counter(zip(*(column.to_pylist() for column in columns), strict=True))


def run_in_parallel(
    func: Callable[[str], object], names: Iterable[str]
) -> dict[str, Future]:
    """Call `func` on each name concurrently. Small Spark jobs mostly idle, so it saves minutes."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        return {name: pool.submit(func, name) for name in names}


def get_selected_names(request: pytest.FixtureRequest) -> list[str]:
    """Return the distinct ``name`` parameters of selected tests that use the requesting fixture."""
    test_items = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    return list(dict.fromkeys(item.callspec.params["name"] for item in test_items))


@contextmanager
def recorded_work(spark: SparkSession) -> Iterator[Counter]:
    """Yield the block's ``broadcasts``, ``read_rows`` and ``shuffled_rows``, populated on exit."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    metrics = Counter()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    status_store = jvm_sc.statusStore()
    stage_ids = set()
    for job_id in jvm_sc.statusTracker().getJobIdsForTag(tag):
        metrics["broadcasts"] += "broadcast exchange" in status_store.job(
            job_id
        ).jobTags().mkString(",")
        stage_ids.update(sc.statusTracker().getJobInfo(job_id).stageIds)
    # Spark evicts skipped stages from the status store early, so some may be missing.
    for stage_id in filter(sc.statusTracker().getStageInfo, stage_ids):
        metrics["read_rows"] += status_store.lastStageAttempt(stage_id).inputRecords()
        metrics["shuffled_rows"] += status_store.lastStageAttempt(
            stage_id
        ).shuffleWriteRecords()


@contextmanager
def splitting_everything() -> Iterator[None]:
    """Lower the thresholds so that small inputs exercise the skew-handling code paths."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "SAMPLE_FRACTION", 1.0)
        patch.setattr(skew, "FEWEST_SIGHTINGS", 1)
        patch.setattr(ordered, "SLICE_BITS", 3)
        patch.setattr(windows, "WINDOWS_PER_BLOCK", 32)
        patch.setattr(anchored, "PIECE_LENGTH", 5 * SECOND)
        patch.setattr(anchored, "PIECES_PER_BLOCK", 2)
        yield
