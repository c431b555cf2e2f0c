"""Read and write token ids as Arrow IPC files (record batches with a footer for random access).

Documents are concatenated and packed into fixed-length sequences. Each row of a shard contains:

- ``input_ids``: a fixed-size list of the smallest unsigned type that fits the vocabulary.
- ``attention_mask``: a fixed-size list that is false for the padding at the end of a shard.
- ``doc_ids`` and ``doc_ends``: the ids and end offsets of the documents that end in this sequence.

Shards are uncompressed, so memory-mapping one gives zero-copy access to any sequence. The Parquet
table ``manifest`` lists the shards and is written last; a directory without it is incomplete.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopwatch.files import Location
from shopwatch.llm.arrays import find_runs
from shopwatch.llm.encoding import Encoder
from shopwatch.llm.frames import (
    Batches,
    iter_batch_chunks,
    estimate_num_partitions,
    text_bytes,
    iter_tuples,
)
from shopwatch.session import overridden, shuffle_partitions

_TOKENS_PER_BATCH = 1 << 20
_TEXT_PER_TASK = 32 << 20
_MANIFEST_SCHEMA = "shard string, n_sequences long, n_tokens long, n_documents long"

# Limit memory use: each batch (up to 64 MB by default) is held in Python and in off-heap memory.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20)}

_EncodedDocuments = tuple[pa.Array, np.ndarray, np.ndarray]
"""Document ids, their concatenated tokens, and the end offset of each document's tokens."""


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_file: str,
    eos_token_id: int,
    sequence_length: int = 2048,
    shard_tokens: int = 1 << 28,
    special_tokens_as_text: bool = False,
) -> None:
    """Tokenize each text, append `eos_token_id`, and write to `output_dir` in ``doc_id`` order.

    `tokenizer_file` is a JSON file in the ``tokenizers`` library format. The tokenizer adds no
    special tokens. Special token strings within a text are encoded as their token ids unless
    `special_tokens_as_text` is true. A shard ends with the document that brings it to
    `shard_tokens` tokens. `output_dir` must be new or empty, and accessible to executors through
    PyArrow. A shard is renamed to its final path only once complete, so task retries are safe.

    A null or empty text is encoded as just `eos_token_id`. Every row is written: duplicate ids are
    ordered by text, and null ids come last. Other columns are ignored. Empty input produces an
    empty manifest.
    """
    spark = docs.sparkSession
    target = Location(spark, output_dir)
    if sequence_length < 1 or eos_token_id < 0:
        raise ValueError(
            "sequence_length must be positive, and end_id must not be negative."
        )
    if target.names():
        raise FileExistsError(f"{output_dir} is not empty.")
    target.make_folder()
    output_uri = target.uri()
    tokenizer_broadcast = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    batch_rows = max(1, _TOKENS_PER_BATCH // sequence_length)

    def write_partition(batches: Batches) -> Batches:
        chunks = iter_batch_chunks(batches)
        if (first := next(chunks, None)) is None:
            return
        encoder = Encoder(
            tokenizer_broadcast.value, eos_token_id, special_tokens_as_text
        )
        encoded = (
            (chunk["doc_id"], *encoder.encode(chunk["text"]))
            for chunk in chain([first], chunks)
        )
        for shard_id, parts in groupby(
            _assign_shards(encoded, shard_tokens), itemgetter(0)
        ):
            sequences = _pack_sequences(
                (part for _, part in parts), sequence_length, batch_rows
            )
            shard_name = (
                f"tokens-{TaskContext.get().partitionId():07d}-{shard_id:07d}.arrow"
            )
            yield _write_shard(output_uri, shard_name, next(sequences), sequences)

    texts = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    # Include a text prefix in the range key so that a skewed doc_id can be split across partitions.
    range_keys = [F.asc_nulls_last("doc_id"), F.substring("text", 1, 16)]
    n_partitions = min(
        estimate_num_partitions(docs, _TEXT_PER_TASK), 4 * shuffle_partitions(spark)
    )
    sorted_texts = texts.repartitionByRange(
        n_partitions, *range_keys
    ).sortWithinPartitions(range_keys[0], "text")
    n_tokens = F.col("n_tokens")
    start = F.sum(n_tokens).over(Window.orderBy("shard")) - n_tokens
    manifest = sorted_texts.mapInArrow(
        _with_memory_release(write_partition), _MANIFEST_SCHEMA
    ).withColumn("start", start)
    with overridden(spark, _SMALL_BATCH_CONF):
        manifest.write.parquet(str(target / "manifest"))


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read one row per document with the columns ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset, excluding padding. ``ids`` contains its token
    ids, including the EOS token, as little-endian unsigned 32-bit integers.
    """
    source = Location(spark, input_dir)
    shards = spark.read.parquet(str(source / "manifest")).select("shard", "start")
    repartitioned = shards.repartition(shuffle_partitions(spark), "shard")
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return repartitioned.mapInArrow(
        _with_memory_release(partial(_read_documents, address=source.uri())), schema
    )


class TokenShard:
    """Random-access shard reader for use in a training loop. Local files are memory-mapped."""

    def __init__(self, path: str) -> None:
        fs, file_path = FileSystem.from_uri(path)
        is_local = isinstance(fs, LocalFileSystem)
        source = pa.memory_map(file_path) if is_local else fs.open_input_file(file_path)
        self._file = pa.ipc.open_file(source)
        self._batch_rows = self._file.get_batch(0).num_rows

    def __len__(self) -> int:
        last_index = self._file.num_record_batches - 1
        return last_index * self._batch_rows + self._file.get_batch(last_index).num_rows

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return the input ids and attention mask of a sequence as zero-copy views."""
        batch_index, row = divmod(range(len(self))[index], self._batch_rows)
        batch = self._file.get_batch(batch_index)
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )

    def batches(self) -> Iterator[pa.RecordBatch]:
        return map(self._file.get_batch, range(self._file.num_record_batches))


def _with_memory_release(
    task: Callable[[Batches], Batches],
) -> Callable[[Batches], Batches]:
    """Wrap `task` to release unused memory on completion, as a reused worker would retain it."""

    def wrapper(batches: Batches) -> Batches:
        yield from task(batches)
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return wrapper


def _assign_shards(
    encoded: Iterable[_EncodedDocuments], shard_tokens: int
) -> Iterator[tuple[int, _EncodedDocuments]]:
    """Assign documents to shards by start offset. A document is never split across shards."""
    token_offset = 0
    for doc_ids, tokens, ends in encoded:
        starts = np.append(0, ends[:-1])
        shard_ids = (token_offset + starts) // shard_tokens
        for first, count in zip(*find_runs(shard_ids)):
            doc_slice = slice(first, first + count)
            start = starts[first]
            yield shard_ids[first], (
                doc_ids[doc_slice],
                tokens[start : ends[doc_slice][-1]],
                ends[doc_slice] - start,
            )
        token_offset += len(tokens)


def _pack_sequences(
    encoded: Iterable[_EncodedDocuments], length: int, batch_rows: int
) -> Iterator[pa.RecordBatch]:
    """Pack documents into fixed-length sequences and yield them in batches of `batch_rows`."""
    batch_tokens = length * batch_rows
    doc_ids = pa.array([], pa.int64())
    tokens = np.empty(0, np.uint8)
    ends = np.empty(0, np.int64)
    for chunk_doc_ids, chunk_tokens, chunk_ends in encoded:
        doc_ids = pa.concat_arrays([doc_ids, chunk_doc_ids])
        ends = np.concatenate([ends, chunk_ends + len(tokens)])
        tokens = np.concatenate([tokens, chunk_tokens])
        while len(tokens) >= batch_tokens:
            n_docs = int(np.searchsorted(ends, batch_tokens, "right"))
            yield _batch(doc_ids[:n_docs], tokens[:batch_tokens], ends[:n_docs], length)
            doc_ids = doc_ids[n_docs:]
            tokens = tokens[batch_tokens:]
            ends = ends[n_docs:] - batch_tokens
    if len(tokens):
        yield _batch(doc_ids, tokens, ends, length)


def _batch(
    doc_ids: pa.Array, tokens: np.ndarray, ends: np.ndarray, length: int
) -> pa.RecordBatch:
    padding = (0, -len(tokens) % length)
    padded = np.pad(tokens, padding)
    mask = np.pad(np.ones(len(tokens), bool), padding)
    offsets = np.searchsorted(
        ends, np.arange(0, len(padded) + 1, length), "right"
    ).astype(np.int32)
    ends_in_row = ((ends - 1) % length + 1).astype(np.int32)
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(pa.array(padded), length),
            "attention_mask": pa.FixedSizeListArray.from_arrays(pa.array(mask), length),
            "doc_ids": pa.ListArray.from_arrays(offsets, doc_ids),
            "doc_ends": pa.ListArray.from_arrays(offsets, ends_in_row),
        }
    )


def _write_shard(
    address: str,
    shard_name: str,
    first_batch: pa.RecordBatch,
    remaining_batches: Batches,
) -> pa.RecordBatch:
    """Write a shard and return its manifest row."""
    fs, output_dir = FileSystem.from_uri(address)
    temp_path = f"{output_dir}/_draft-{uuid4().hex}"
    manifest_row = {
        "shard": shard_name,
        "n_sequences": 0,
        "n_tokens": 0,
        "n_documents": 0,
    }
    with fs.open_output_stream(temp_path) as sink, pa.ipc.new_file(
        sink, first_batch.schema
    ) as writer:
        for batch in chain([first_batch], remaining_batches):
            writer.write_batch(batch)
            manifest_row["n_sequences"] += batch.num_rows
            manifest_row["n_tokens"] += batch["attention_mask"].flatten().true_count
            manifest_row["n_documents"] += len(batch["doc_ids"].flatten())
    fs.move(temp_path, f"{output_dir}/{shard_name}")
    return pa.RecordBatch.from_pylist([manifest_row])


def _read_documents(shards: Batches, address: str) -> Batches:
    for shard_name, start in iter_tuples(shards):
        pending_tokens = np.empty(0, "<u4")
        for batch in TokenShard(f"{address}/{shard_name}").batches():
            mask = batch["attention_mask"].flatten().to_numpy(zero_copy_only=False)
            tokens = np.concatenate(
                [pending_tokens, batch["input_ids"].flatten().to_numpy()[mask]]
            )
            row_indices = batch["doc_ends"].value_parent_indices().to_numpy()
            ends = (
                row_indices * batch["input_ids"].type.list_size
                + batch["doc_ends"].flatten().to_numpy()
            )
            offsets = np.concatenate([[0], ends + len(pending_tokens)])
            buffers = [
                None,
                pa.py_buffer((4 * offsets).astype(np.int32)),
                pa.py_buffer(tokens),
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_ids"].flatten(),
                    "start": start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": pa.Array.from_buffers(pa.binary(), len(ends), buffers),
                }
            )
            start = start + offsets[-1]
            pending_tokens = tokens[offsets[-1] :]
