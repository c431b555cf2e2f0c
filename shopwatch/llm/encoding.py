"""Batch text encoding with a ``tokenizers`` model, tokenizing each distinct word only once."""

import codecs
import json
import os
import string
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shopwatch.llm.arrays import lengths_to_offsets

# In UTF-8, every Unicode whitespace character starts with one of these bytes.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
# Byte-level vocabularies map these bytes to code points from U+0100, and the rest to Latin-1.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_ALPHABET = (
    bytes(range(256))
    .decode("latin-1")
    .translate(dict(zip(_UNPRINTABLE, range(256, 512))))
)
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_DELIMITERS = ".,\n"
_CACHE_BYTES = 16 << 20


class Encoder:
    """Caching encoder that produces the same ids as tokenizing whole texts, several times faster.

    A byte-level tokenizer always splits at a space before a word and at a delimiter after one,
    regardless of context. Texts are split at those boundaries, and the token ids of the first few
    hundred thousand distinct chunks are cached. Plain words skip pre-tokenization and go directly
    to the tokenizer's model. For other tokenizer types, texts are not split.
    """

    def __init__(
        self, tokenizer_json: str, eos_id: int, special_strings_as_text: bool
    ) -> None:
        # Spark already runs one task per core, so extra threads only cause contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        # Disable the model's word cache. It is thread-local and outlives the model, so a reused
        # Python worker would leak a few megabytes per task.
        if hasattr(self._tokenizer.model, "_resize_cache"):
            self._tokenizer.model._resize_cache(0)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = special_strings_as_text
        self._end_id = eos_id
        self._id_type = np.min_scalar_type(
            max(eos_id, self._tokenizer.get_vocab_size() - 1)
        )
        self._splits_at_words = _splits_at_words(self._tokenizer)
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        reserved_bytes = [
            *_WHITESPACE_LEAD_BYTES,
            *(token.content.encode()[0] for token in added_tokens),
        ]
        self._begins_word = ~np.isin(np.arange(256), reserved_bytes)
        self._known = pa.array([], pa.binary())
        self._known_ids = self._encode_each(self._known)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode binary `texts`, appending EOS to each. Return flat token ids and end offsets."""
        chunks, text_ends = self._chunks(texts)
        dict_array = chunks.dictionary_encode()
        encoded = self._ids_of(dict_array.dictionary).take(dict_array.indices)
        ends = encoded.offsets.to_numpy()[text_ends].astype(np.int64)
        tokens = np.insert(encoded.values.to_numpy(), ends, self._end_id)
        return tokens, ends + np.arange(1, len(ends) + 1)

    def _chunks(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split `texts` and return the chunks and the cumulative chunk count after each text."""
        values = texts.to_pylist()
        data = np.frombuffer(b"".join(values), np.uint8)
        text_offsets = lengths_to_offsets(list(map(len, values)))
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._splits_at_words:
            spaces = np.flatnonzero(data[:-1] == 0x20)
            is_boundary[spaces] = self._begins_word[data[1:][spaces]]
            for delimiter in _DELIMITERS.encode():
                before_delimiters = np.flatnonzero(data[1:] == delimiter)
                is_boundary[before_delimiters + 1] = _IS_LETTER[data[before_delimiters]]
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        buffers = [None, pa.py_buffer(chunk_offsets), pa.py_buffer(data)]
        chunks = pa.Array.from_buffers(pa.binary(), len(chunk_offsets) - 1, buffers)
        return chunks, np.searchsorted(chunk_offsets, text_offsets[1:].astype(np.int32))

    def _ids_of(self, chunks: pa.Array) -> pa.ListArray:
        """Return the token ids for each of the distinct `chunks`, encoding only cache misses."""
        matches = pc.index_in(self._known, chunks).fill_null(-1).to_numpy()
        cache_indices = np.full(len(chunks), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))
        ids = pa.concat_arrays([self._known_ids, self._encode_each(misses)])
        if self._known.nbytes + ids.nbytes < _CACHE_BYTES:
            self._known, self._known_ids = pa.concat_arrays([self._known, misses]), ids
        return ids.take(cache_indices)

    def _encode_each(self, chunks: pa.Array) -> pa.ListArray:
        tokenize = self._tokenizer.model.tokenize
        tokens = array("I")
        offsets = array("i", [0])
        for chunk in chunks.to_numpy(zero_copy_only=False):
            text = chunk.decode(errors="replace")
            # Limit the fast path to one- and two-byte characters, where libraries agree on letters.
            if (
                self._splits_at_words
                and text.removeprefix(" ").isalpha()
                and max(chunk) < 0xE0
            ):
                word, _ = codecs.charmap_decode(chunk, "strict", _ALPHABET)
                tokens.fromlist([token.id for token in tokenize(word)])
            else:
                (encoding,) = self._tokenizer.encode_batch_fast(
                    [text], add_special_tokens=False
                )
                tokens.fromlist(encoding.ids)
            offsets.append(len(tokens))
        return pa.ListArray.from_arrays(
            np.array(offsets), np.array(tokens, self._id_type)
        )


def _splits_at_words(tokenizer: Tokenizer) -> bool:
    """Return whether `tokenizer` is byte-level and no added token is a word or spans chunks."""
    config = (
        json.loads(tokenizer.pre_tokenizer.__getstate__())
        if tokenizer.pre_tokenizer
        else {}
    )
    return (
        tokenizer.normalizer is None
        and config.get("type") == "ByteLevel"
        and config["use_regex"]
        and not config["add_prefix_space"]
        and not any(
            token.lstrip
            or token.rstrip
            or token.content.isalpha()
            or set(token.content) & {" ", *_DELIMITERS}
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
