"""Test token files against the token IDs produced directly by the tokenizer."""

import mmap
import os
import random
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shopwatch.llm.encoding import Encoder
from shopwatch.llm.token_files import TokenShard, read_token_files, write_token_files
from tests.llm.support import make_corpus, random_text


def tokenizer_file(name: str = "byte_bpe_50k.json") -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("as_text", [False, True])
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunked_encoding_matches_full_text_encoding(name, as_text):
    rng = random.Random(1)
    fragments = [
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\x1c",
        "\x85",
        " ",
        " ",
        "　",
        "\0",
        "'s",
        "'",
    ]
    fragments += [
        "a",
        "Word",
        "é",
        "漢",
        "🙂",
        "12",
        "#",
        "!",
        "<|endoftext|>",
        "<",
        ".",
        ",",
        "Ж",
        "í",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(4000)]
    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    tokenizer.encode_special_tokens = as_text
    encoder = Encoder(tokenizer.to_str(), 2, as_text)
    tokens, end_offsets = encoder.encode(pa.array([text.encode() for text in texts]))
    assert [ids.tolist() for ids in np.split(tokens, end_offsets[:-1])] == [
        [*encoding.ids, 2]
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def resident_after_each_encoder(name: str, n_encoders: int) -> list[int]:
    """Return the process RSS in bytes after each of `n_encoders` tasks, each using a new encoder."""
    tokenizer_json = tokenizer_file(name).read_text(encoding="utf-8")
    rss_bytes = []
    texts = pa.array([random_text(random.Random(3), 50_000).encode()])
    for _ in range(n_encoders):
        Encoder(tokenizer_json, 2, False).encode(texts)
        pa.default_memory_pool().release_unused()
        rss_bytes.append(
            int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE
        )
    return rss_bytes


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_worker_does_not_leak_memory_across_encoding_tasks(name):
    # Use a fresh process, since memory freed by other tests could mask a leak.
    with ProcessPoolExecutor(1, get_context("spawn")) as worker:
        rss_bytes = worker.submit(resident_after_each_encoder, name, 20).result()
    assert min(rss_bytes[-4:]) - min(rss_bytes[2:6]) < 16 << 20


def test_edge_case_rows_round_trip_in_order_across_shards(spark, tmp_path):
    rng = random.Random(2)
    rows = [
        (-5, None),
        (0, ""),
        (1, "# ##"),
        (1, "a"),
        (1, "a"),
        (2, random_text(rng, 40_000)),
    ]
    rows += [
        (doc_id, random_text(rng, rng.randint(0, 200))) for doc_id in range(3, 300)
    ] + [(None, "z")]
    docs = make_corpus(spark, rng.sample(rows, len(rows)))
    output_dir = tmp_path / "token files"
    write_token_files(
        docs,
        str(output_dir),
        tokenizer_file(),
        2,
        sequence_length=64,
        shard_tokens=8192,
    )
    tokenizer = Tokenizer.from_file(str(tokenizer_file()))
    start = 0
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc_id, start, len(ids), ids.tobytes()))
        start += len(ids)
    assert len(list(output_dir.glob("*.arrow"))) > 5
    assert (
        read_token_files(spark, str(output_dir)).orderBy("start").collect() == expected
    )


def test_shard_supports_zero_copy_random_access(spark, tmp_path):
    docs = make_corpus(spark, [(1, "a b c d"), (2, "e f g h")])
    write_token_files(docs, str(tmp_path), tokenizer_file(), 2, sequence_length=4)
    (path,) = tmp_path.glob("*.arrow")
    allocated_before = pa.total_allocated_bytes()
    shard = TokenShard(str(path))
    ids, mask = shard[-1]
    assert pa.total_allocated_bytes() <= allocated_before and not ids.flags.owndata
    assert (len(shard), ids.dtype, ids.tolist()) == (3, np.uint16, [289, 2, 0, 0])
    assert mask.to_pylist() == [True, True, False, False]
    table = pa.ipc.open_file(path).read_all()
    assert table.schema.field("input_ids").type == pa.list_(pa.uint16(), 4)
    assert table["doc_ends"].to_pylist() == [[], [1], [2]]
    with pytest.raises(FileExistsError):
        write_token_files(docs, str(tmp_path), tokenizer_file(), 2)


def test_handles_empty_input(spark, tmp_path):
    write_token_files(make_corpus(spark, []), str(tmp_path), tokenizer_file(), 2)
    assert read_token_files(spark, str(tmp_path)).collect() == []
