"""Test output tables with reruns, replayed micro-batches and interrupted writes."""

import pytest
from pyspark.sql import functions as F

from shopwatch.sinks.tables import BatchId, Table
from tests.support import make_df, collect_rows


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "table")


@pytest.fixture
def rows(spark):
    return lambda *records: make_df(spark, "key string, n long", records)


def test_upsert_replaces_all_rows_for_matching_keys_only(spark, path, rows):
    table = Table(spark, path)
    table.upsert(rows(("a", 1), ("a", 2), ("b", 3), (None, 4)), ["key"])
    table.upsert(rows(("a", 5), (None, 6)), ["key"])
    assert collect_rows(table.read()) == [(None, 6), ("a", 5), ("b", 3)]


def test_replace_hides_old_rows_from_parquet_readers_but_retains_files(
    spark, path, rows
):
    table = Table(spark, path)
    table.append(rows(("a", 1)))
    table.replace(table.read().selectExpr("'b' AS key", "n + 1 AS n"))
    assert (
        collect_rows(table.read())
        == collect_rows(spark.read.parquet(path), "key", "n")
        == [("b", 2)]
    )
    assert collect_rows(spark.read.parquet(*table.superseded_folders())) == [("a", 1)]


@pytest.mark.parametrize("key", [[], ["key"]])
def test_auto_compaction_limits_directories_read(spark, path, rows, monkeypatch, key):
    monkeypatch.setattr("shopwatch.sinks.tables.MERGE_EVERY", 3)
    records = [("ab"[batch_id % 2], batch_id) for batch_id in range(13)]
    for batch_id, row in enumerate(records):
        Table(spark, path, BatchId("one", batch_id)).upsert(rows(row), key)
    result = Table(spark, path).read()
    assert collect_rows(result) == sorted(records[-2:] if key else records)
    # Compaction leaves the 13 versions in three directories holding 9, 3 and 1 versions.
    assert len({file.rpartition("/")[0] for file in result.inputFiles()}) == 3
    assert spark.read.parquet(path).count() == 13


def test_micro_batch_writes_are_idempotent_and_new_query_resets_table(
    spark, path, rows
):
    written = [
        Table(spark, path, BatchId("one", n)).append(rows(("a", n))) for n in (0, 1, 1)
    ]
    assert written == [True, True, False]
    assert collect_rows(Table(spark, path).read()) == [("a", 0), ("a", 1)]
    Table(spark, path, BatchId("two", 0)).append(rows(("b", 9)))
    assert collect_rows(Table(spark, path).read()) == [("b", 9)]


def test_interrupted_write_is_not_visible_to_table_or_parquet_readers(
    spark, path, rows
):
    table = Table(spark, path)
    table.append(rows(("a", 1)))
    failing_expr = F.when(F.col("n") == 3, F.raise_error("interrupted")).otherwise(
        F.col("n")
    )
    with pytest.raises(Exception, match="interrupted"):
        table.append(
            rows(("b", 2), ("c", 3)).repartition(2).withColumn("n", failing_expr)
        )
    assert (
        collect_rows(table.read())
        == collect_rows(spark.read.parquet(path), "key", "n")
        == [("a", 1)]
    )


def test_partition_columns_keep_type_and_position_even_in_empty_table(
    spark, path, rows
):
    table = Table(spark, path)
    table.append(rows(), ["key"])
    assert table.read().dtypes == [("key", "string"), ("n", "bigint")]
    table.append(rows(("007", 1)), ["key"])
    assert collect_rows(table.read()) == [("007", 1)]


def test_append_new_skips_existing_keys(spark, path, rows):
    table = Table(spark, path)
    table.append_new(rows(("a", 1)), ["n"])
    table.append_new(rows(("again", 1), ("b", 2)), ["n"])
    assert collect_rows(table.read()) == [("a", 1), ("b", 2)]


def test_stream_resumes_after_compaction(spark, path, rows):
    def upsert(batch_id, *records):
        Table(spark, path, BatchId("one", batch_id)).upsert(rows(*records), ["key"])

    table = Table(spark, path)
    upsert(0, ("a", 1), ("b", 1))
    upsert(1, ("a", 2))
    table.compact()
    upsert(1, ("repeated", 0))
    upsert(2, ("b", 3))
    assert collect_rows(table.read()) == [("a", 2), ("b", 3)]
    assert table.superseded_folders() == []
    table.compact()
    assert collect_rows(table.read()) == [("a", 2), ("b", 3)]
    assert table.superseded_folders() == [f"{path}/_merged/table_version=0000000001"]


def test_raises_on_missing_table_or_key_mismatch(spark, path, rows):
    table = Table(spark, path)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.upsert(rows(("a", 1)), ["key"])
    with pytest.raises(ValueError, match="has key"):
        table.append(rows(("a", 1)))
