"""Load tokenizer definitions and encode texts with them inside Spark tasks."""

import os
import re
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from kerfwise.llm.batches import (
    Words,
    from_lists,
    sizes_to_offsets,
    slice_batches,
    to_lists,
)
from kerfwise.operators.arrays import to_numpy
from kerfwise.sources.files import read_bytes

# A full stop, question or exclamation mark, with any closing quotes and brackets.
SENTENCE_END_PATTERN = "[.!?…。！？][\"'”’»)\\]]*"
MAX_CACHED_WORDS = 3 << 18
WORDS_PER_CALL = 1024
# Bytes of text to split into words at a time. Splitting uses several times the input size in memory.
SLICE_BYTES = 3 << 20
# A cache batch grows to at least this many words before a new one starts, so inserts never copy the whole cache.
LOT_WORDS = 1 << 15

_WORD_CACHE_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.list_(pa.int32())})


def read_tokenizer(spark: SparkSession, name: str, folder: str | None = None) -> str:
    """Read a tokenizer's JSON definition. It is serialized with the tasks, so executors do not need the file.

    ``folder`` may be on any file system that Spark can access. It defaults to the local folder in ``TOKENIZER_DIR``.
    """
    folder = folder or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    return read_bytes(spark, f"{folder}/{name}").decode()


class Encoded(NamedTuple):
    """A batch of encoded texts: concatenated token ``ids``, text boundary ``offsets``, and exclusive ``sentence_ends``."""

    ids: np.ndarray
    offsets: np.ndarray
    sentence_ends: np.ndarray


class Encoder:
    """Encodes texts as the ``tokenizers`` library does, without added special tokens, truncation or padding.

    If the tokenizer splits on whitespace and discards it, a text's ids are the concatenation of its words' ids, so each
    distinct word is encoded once and cached.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._lots: list[pa.RecordBatch] = []
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        pieces = (
            pre_tokenizer.pre_tokenize_str("a b\tc\nd\ve\ff\r. . 1 2")
            if pre_tokenizer
            else []
        )
        has_whitespace_tokens = any(
            re.search(r"\s", token.content) for token in added_tokens
        )
        self._by_word = [piece for piece, _ in pieces] == list(
            "abcdef..12"
        ) and not has_whitespace_tokens

    def encode(self, texts: pa.Array | pa.ChunkedArray) -> Encoded:
        """Encode ``texts`` one slice at a time. The input must contain at least one text and no nulls."""
        encode = self._encode_words if self._by_word else self._encode_texts
        parts = []
        for batch in slice_batches(pa.table({"text": texts}).to_batches(), SLICE_BYTES):
            parts.append(encode(batch["text"]))
            _release_unused_memory()
        starts = sizes_to_offsets([len(part.ids) for part in parts])
        return Encoded(
            np.concatenate([part.ids for part in parts]),
            np.concatenate(
                [[0], *(part.offsets[1:] + start for part, start in zip(parts, starts))]
            ),
            np.concatenate(
                [part.sentence_ends + start for part, start in zip(parts, starts)]
            ),
        )

    def _encode_texts(self, texts: pa.Array) -> Encoded:
        ids, is_sentence_end = [], []
        for text in texts.to_pylist():
            encoding = self._tokenizer.encode(text, add_special_tokens=False)
            sentence_ends = {
                match.end()
                for match in re.finditer(rf"{SENTENCE_END_PATTERN}(?!\S)", text)
            }
            ids.append(np.array(encoding.ids, np.int32))
            is_sentence_end += [end in sentence_ends for _, end in encoding.offsets]
        return Encoded(
            np.concatenate(ids),
            sizes_to_offsets([len(part) for part in ids]),
            np.flatnonzero(is_sentence_end) + 1,
        )

    def _encode_words(self, texts: pa.Array) -> Encoded:
        words = Words.of(texts)
        _release_unused_memory()
        ids, word_offsets = from_lists(
            self._ids_of(words.vocabulary.cast(pa.string())).take(words.numbers)
        )
        is_sentence_end = to_numpy(
            pc.match_substring_regex(words.vocabulary, f"{SENTENCE_END_PATTERN}$")
        )
        return Encoded(
            ids,
            word_offsets[words.offsets],
            word_offsets[1:][is_sentence_end[words.numbers]],
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct ``words``, tokenizing only cache misses.

        The cache uses Arrow arrays, which take a quarter of the memory of a dict.
        """
        cache = pa.Table.from_batches(self._lots, _WORD_CACHE_SCHEMA)
        word_indices = pc.index_in(cache["word"], words)
        cached_ids = cache["ids"].filter(word_indices.is_valid())
        hit_indices = to_numpy(word_indices.drop_null())
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        word_batches = (
            new_words[start : start + WORDS_PER_CALL]
            for start in range(0, len(new_words), WORDS_PER_CALL)
        )
        new_ids = pa.chunked_array(
            map(self._tokenized, word_batches), cached_ids.type
        ).combine_chunks()
        self._remember(pa.record_batch([new_words, new_ids], _WORD_CACHE_SCHEMA))
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(
            np.argsort(np.concatenate([hit_indices, miss_indices]))
        )

    def _remember(self, batch: pa.RecordBatch) -> None:
        """Add a batch to the cache. The newest batches are evicted first because common words tend to appear early."""
        while self._lots and sum(map(len, self._lots)) + len(batch) > MAX_CACHED_WORDS:
            self._lots.pop()
        if self._lots and len(self._lots[-1]) < LOT_WORDS:
            self._lots[-1:] = (
                pa.Table.from_batches([self._lots[-1], batch])
                .combine_chunks()
                .to_batches()
            )
        else:
            self._lots.append(batch)

    def _tokenized(self, words: pa.Array) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            to_numpy(words).tolist(), is_pretokenized=True, add_special_tokens=False
        )
        return to_lists(
            np.array(encoding.ids, np.int32),
            np.searchsorted(encoding.word_ids, np.arange(len(words) + 1)),
        )


def _release_unused_memory() -> None:
    """Release unused memory from Arrow's allocator and the system allocator, which NumPy uses.

    Otherwise each would retain freed memory that the other could use.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> Encoder:
    """Return the per-process encoder for ``definition``, so its word cache is reused across tasks."""
    return Encoder(definition)
