"""Shared Spark helpers for text columns, materializing intermediate results and Arrow batches."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shopwatch.llm.arrays import chunk_by_size
from shopwatch.session import materialize, overridden, stored

Batches = Iterable[pa.RecordBatch]

CHUNK_BYTES = 2 << 20
"""Bytes of text a task processes at once. Its intermediate arrays are tens of times larger."""

_FILTER_WORDS = 1 << 20
_PLAIN_TYPES = (pa.int32(), pa.int64(), pa.string(), pa.binary())

# Shuffle files are never read again once a result is materialized, so delete them to free disk.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def in_fold(folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the ``doc_id`` string mod `folds` is `fold`. False if null."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing = {column.lower() for column in df.columns}
    while name in existing:
        name = f"_{name}"
    return name


def with_struct_fields(
    df: DataFrame, struct: Column, names: Iterable[str]
) -> DataFrame:
    """Add or replace the columns `names` with the fields of `struct`."""
    temp_col = unique_column_name(df, "fields")
    fields = {name: F.col(temp_col)[name] for name in names}
    return df.withColumn(temp_col, struct).withColumns(fields).drop(temp_col)


def estimate_num_partitions(docs: DataFrame, bytes_per_partition: int) -> int:
    """Return the partition count that gives about `bytes_per_partition` of text per partition."""
    total_bytes = docs.agg(F.sum(F.octet_length(text_bytes()) + 16)).first()[0]
    return max(1, math.ceil((total_bytes or 0) / bytes_per_partition))


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose `keys` occur in `keys_df`, plus false positives, without shuffling `df`.

    Drops most unmatched rows before a downstream join shuffles them. Broadcasts a Bloom filter of
    at most `_FILTER_WORDS` words, which saturates and passes most rows at tens of millions of keys.
    """
    key_hash = F.xxhash64(*keys)
    word_idx = F.pmod(F.shiftright(key_hash, 18), _FILTER_WORDS)
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    one = F.lit(1).cast("long")
    mask = reduce(
        Column.bitwiseOR,
        (F.call_function("shiftleft", one, pos) for pos in bit_positions),
    )
    word_col = unique_column_name(df, "filter_word")
    bits_col = unique_column_name(df, "filter_bits")
    bloom_filter = keys_df.groupBy(word_idx.alias(word_col)).agg(
        F.bit_or(mask).alias(bits_col)
    )
    might_contain = (word_idx == F.col(word_col)) & (
        F.col(bits_col).bitwiseAND(mask) == mask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to shared storage and read it back, so the result survives executor loss."""
    with overridden(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, name)


@contextmanager
def workspace() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a checkpoint function like `saved` whose tables are deleted when the context exits."""
    with ExitStack() as stack:

        def checkpoint(df: DataFrame) -> DataFrame:
            with overridden(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
                return stack.enter_context(stored(df))

        yield checkpoint


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[list[bytes]]:
    """Yield the values of a null-free binary array in lists of about `chunk_bytes` bytes."""
    for chunk in chunk_by_size(pc.binary_length(texts).to_numpy() + 1, chunk_bytes):
        yield texts[chunk].to_pylist()


def iter_batch_chunks(
    batches: Batches, chunk_bytes: int = CHUNK_BYTES, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split `batches` into slices with about `chunk_bytes` bytes in the binary `column`."""
    for batch in batches:
        for chunk in chunk_by_size(
            pc.binary_length(batch[column]).to_numpy() + 1, chunk_bytes
        ):
            yield batch[chunk]


def iter_tuples(batches: Batches) -> Iterator[tuple]:
    """Yield the rows of `batches` as Python tuples, converting one chunk at a time."""
    for batch in batches:
        rows_per_chunk = max(1, batch.num_rows * CHUNK_BYTES // max(1, batch.nbytes))
        for start in range(0, batch.num_rows, rows_per_chunk):
            yield from zip(
                *map(_to_python_values, batch.slice(start, rows_per_chunk).columns)
            )


def _to_python_values(column: pa.Array) -> list:
    # NumPy converts simple types much faster than Arrow, which creates a scalar object per value.
    if column.type in _PLAIN_TYPES and not column.null_count:
        return column.to_numpy(zero_copy_only=False).tolist()
    return column.to_pylist()


def map_tuples(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through `func` as tuples. Intended for expensive per-row work."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        buffer, buffer_size = [], 0
        for row in func(iter_tuples(batches)):
            buffer.append(row)
            buffer_size += 64 + sum(
                len(value) for value in row if hasattr(value, "__len__")
            )
            if buffer_size >= CHUNK_BYTES:
                yield pa.record_batch(list(map(list, zip(*buffer))), arrow_schema)
                buffer, buffer_size = [], 0
        if buffer:
            yield pa.record_batch(list(map(list, zip(*buffer))), arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)
