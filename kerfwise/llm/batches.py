"""Task-side helpers for slicing Arrow text batches by size and dictionary-encoding their words."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from kerfwise.operators.arrays import to_numpy


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into similarly sized slices with at most ``max_bytes`` of ``text``, excluding the last row."""
    for batch in filter(len, batches):
        byte_offsets = sizes_to_offsets(to_numpy(pc.binary_length(batch["text"])) + 1)
        slice_ids = (
            byte_offsets[:-1] * -(-byte_offsets[-1] // max_bytes) // byte_offsets[-1]
        )
        for start, end in pairwise([*find_run_starts(slice_ids), len(batch)]):
            yield batch.slice(start, end - start)
    # Arrow's pool would otherwise retain this memory, even while the worker is idle between jobs.
    pa.default_memory_pool().release_unused()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def to_lists(values: np.ndarray, offsets: Iterable[int]) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a list column."""
    return to_numpy(pc.list_flatten(lists)), sizes_to_offsets(
        to_numpy(pc.list_value_length(lists))
    )


def translate_ascii(texts: pa.Array, table: bytes) -> pa.Array:
    """Replace ASCII characters using a ``bytes.maketrans`` table. Texts must be non-null."""
    return pa.array(
        [text.translate(table) for text in texts.cast(pa.large_binary()).to_pylist()],
        pa.string(),
    )


def extend_hashes(prefix_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Extend each 64-bit sequence hash by one word. The constants come from SplitMix64."""
    mixed = prefix_hashes * np.uint64(0x9E3779B97F4A7C15) + word_hashes
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    return mixed


class Words(NamedTuple):
    """Flattened, dictionary-encoded words: ``numbers`` index ``vocabulary``, and ``offsets`` mark text boundaries."""

    vocabulary: pa.Array
    numbers: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize on ASCII whitespace. Texts must be non-null."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        offsets = to_numpy(word_lists.offsets).astype(np.int64)
        # Leading or trailing whitespace produces an empty token.
        is_nonempty = to_numpy(pc.binary_length(words)) > 0
        encoded = (
            words if is_nonempty.all() else words.filter(is_nonempty)
        ).dictionary_encode()
        offsets -= np.searchsorted(np.flatnonzero(~is_nonempty), offsets)
        return cls(encoded.dictionary, to_numpy(encoded.indices), offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary word, deterministic across tasks."""
        words = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
