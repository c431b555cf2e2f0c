"""Shuffle many small records by key, packed into one binary value per input batch and bucket.

Records are NumPy structured arrays with a uniformly hashed unsigned 64-bit ``key`` and a ``crowded``
flag. All records for a key go to the same bucket unless the key is hot. An input batch with more
than `CROWD` records for a key flags them as crowded, sends them to a salted bucket, and sends one
flagged copy to the key's unsalted bucket as a marker. A key with no flagged record in a bucket is
therefore complete there, while a flag means that it has more records elsewhere.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shopwatch.llm.arrays import find_runs, hash_uint64

PACKED = "bucket long, records binary"
KEY_FIELDS = [("key", "<u8"), ("crowded", "?")]
CROWD = 16


def pack_into_buckets(
    records: np.ndarray, n_buckets: int, first_bucket: int = 0
) -> pa.RecordBatch:
    """Hash-partition a batch of `records` into `n_buckets` buckets numbered from `first_bucket`."""
    keys = np.ascontiguousarray(records["key"])
    sorted_keys = np.sort(keys)
    hot_keys = np.unique(
        sorted_keys[CROWD:][sorted_keys[CROWD:] == sorted_keys[:-CROWD]]
    )
    if len(hot_keys):
        positions = np.searchsorted(hot_keys, keys).clip(max=len(hot_keys) - 1)
        hot_indices = np.flatnonzero(hot_keys[positions] == keys)
        records["crowded"][hot_indices] = True
        marker_indices = hot_indices[np.unique(keys[hot_indices], return_index=True)[1]]
        records = np.concatenate([records, records[marker_indices]])
        # Derive the salt from the data so that partitioning is deterministic across task retries.
        salted_keys = hash_uint64(keys[hot_indices] + keys.sum())
        keys = np.concatenate([keys, hot_keys])
        keys[hot_indices] = salted_keys
    buckets = ((keys >> 32) * np.uint64(n_buckets) >> 32).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(buckets, kind="stable")
    starts, _ = find_runs(buckets[order])
    offsets = (np.append(starts, len(order)) * records.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(records.take(order).view(np.uint8)),
    ]
    values = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).cast(
        pa.binary()
    )
    bucket_ids = buckets[order[starts]].astype(np.int64) + first_bucket
    return pa.record_batch({"bucket": bucket_ids, "records": values})


def map_buckets(
    packed: DataFrame, function: Callable[[int, bytes], pa.Table], schema: str
) -> DataFrame:
    """Call `function` with each bucket's ID and the concatenated bytes of its records."""

    def process_bucket(key, table):
        return function(key[0].as_py(), b"".join(table["records"].to_pylist()))

    return packed.groupBy("bucket").applyInArrow(process_bucket, schema)


def sort_by_key(data: bytes, dtype: np.dtype) -> np.ndarray:
    """Deserialise a bucket's records and sort them by key."""
    records = np.frombuffer(data, dtype)
    return records.take(np.argsort(np.ascontiguousarray(records["key"])))


def to_binary_array(values: np.ndarray) -> pa.Array:
    """Convert each row of a two-dimensional array to an Arrow binary value."""
    binary_type = pa.binary(values.shape[1] * values.itemsize)
    buffers = [None, pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(binary_type, len(values), buffers).cast(pa.binary())
