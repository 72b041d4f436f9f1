"""Pack tokenized documents into training sequences, preserving document order.

Documents are concatenated in ``doc_id`` order and split into shards of equal text size. Within a shard, dynamic
programming chooses the cuts that minimise the padding plus a penalty for every cut inside a document.

Partitioning is computed from the sizes alone. Each task gets a range of consecutive shards, and a text is assigned to
its partition by binary search over at most ``MAX_TASKS`` boundary keys. Texts therefore never go through a join and
are shuffled only once, or twice if duplicate rows have to be numbered first.
"""

import math
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    count,
    expr,
    first,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)

from kerfwise.llm.batches import sizes_to_offsets, find_run_starts
from kerfwise.llm.expressions import nested_literal, binary_search_floor, select_texts
from kerfwise.llm.tables import store, with_exclusive_prefix_sum
from kerfwise.llm.vocabulary import Encoded, shared_encoder
from kerfwise.operators.arrays import to_numpy
from kerfwise.operators.layout import MAX_FAN_OUT, MAX_TASKS, collect_bounded
from kerfwise.session import ship_package

# Approximate token limit per output batch, because Spark holds each whole batch in off-heap memory.
BATCH_TOKENS = 1 << 20

# Row sort key. Spark and Python order these arrays the same way.
_SORT_KEY_EXPR = (
    "array(copy, bigint(doc_id IS NOT NULL), nvl(doc_id, 0), digest) AS key"
)
_PIECE_SCHEMA = (
    "doc_id bigint, copy bigint, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, sequence_tokens bigint, ids binary"
)


@dataclass(frozen=True)
class PackingSettings:
    """Sequences hold at most ``window`` tokens, and each document is followed by ``end_id``.

    Penalties are measured in padding tokens: ``sentence_penalty`` applies to a cut between two sentences of a document,
    and ``forced_penalty`` to a cut inside a sentence. Mid-sentence cuts are allowed every ``forced_stride`` tokens in
    sentences longer than that. A task holds ``shard_bytes`` of text at a time, and sequences never span shards.
    """

    window: int
    end_id: int
    sentence_penalty: int = 16
    forced_penalty: int = 128
    forced_stride: int = 128
    shard_bytes: int = 8 << 20


def pack_documents(
    docs: DataFrame, tokenizer: str, settings: PackingSettings
) -> DataFrame:
    """Return one row per document piece in a sequence. ``tokenizer`` is a definition from ``read_tokenizer``.

    A piece covers ``length`` of the ``doc_tokens`` tokens of ``doc_id``, beginning at ``start``. It is placed at
    ``offset`` in sequence ``sequence_id``, which has ``sequence_tokens`` tokens. ``ids`` holds its token ids as
    little-endian 32-bit integers. Sequence ids increase in document order, with gaps between shards, and do not depend
    on the order or partitioning of the input.

    A null or empty text yields only the end id, and null ids sort first. Duplicate rows are all packed, numbered by
    ``copy`` from 0; all second copies follow all first copies, like another epoch. Long texts span multiple sequences.
    Extra columns are ignored, and empty input produces empty output.
    """
    ship_package(docs.sparkSession)
    texts = select_texts(docs).selectExpr(
        "*", "xxhash64(text) AS digest", "octet_length(text) + 1 AS size"
    )
    sizes = store(texts.groupBy("doc_id", "digest", "size").count())
    total_size, max_copies = sizes.selectExpr(
        "nvl(sum(size * count), 0)", "nvl(max(count), 0)"
    ).first()
    partition_bytes = (
        total_size // settings.shard_bytes // MAX_TASKS + 1
    ) * settings.shard_bytes
    n_partitions = total_size // partition_bytes + 1
    boundaries = _find_partition_boundaries(
        _replicate_rows(sizes, max_copies, n_partitions), partition_bytes
    )
    partition_offsets = [boundary.position for boundary in boundaries]

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id, parts in groupby(
            _split_by_shard(batches, partition_offsets, settings.shard_bytes),
            key=itemgetter(0),
        ):
            shard = pa.Table.from_batches([part for _, part in parts])
            pieces = _build_pieces(
                shard_id,
                shard,
                shared_encoder(tokenizer).encode(shard["text"]),
                settings,
            )
            yield from pieces.to_batches(math.ceil(BATCH_TOKENS / settings.window))

    if max_copies > 1:
        row_counts = texts.groupBy("doc_id", "digest", "size").agg(
            first("text"), count("*")
        )
        numbered = _replicate_rows(
            row_counts.toDF("doc_id", "digest", "size", "text", "count"),
            max_copies,
            n_partitions,
        )
    else:
        numbered = texts.selectExpr("*", "0L AS copy")
    boundary_keys = nested_literal(
        [boundary.key for boundary in boundaries], "array<array<bigint>>"
    )
    keyed = numbered.selectExpr("doc_id", "copy", "size", "text", _SORT_KEY_EXPR)
    assigned = keyed.withColumn(
        "stretch", binary_search_floor(boundary_keys, len(boundaries), col("key"))
    )
    return (
        assigned.repartitionById(n_partitions, "stretch")
        .sortWithinPartitions("key")
        .drop("key")
        .mapInArrow(pack_partition, _PIECE_SCHEMA)
    )


def assemble_sequences(pieces: DataFrame, window: int, pad_id: int) -> DataFrame:
    """Return each ``sequence_id`` with its token ``ids``, the start ``offsets`` of its pieces, and its ``padding``.

    Sequences are padded to ``window``, unless their length is a power of two and so fits a smaller batch shape.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    sequences = pieces.groupBy("sequence_id", "sequence_tokens").agg(sorted_pieces)
    n_tokens = col("sequence_tokens")
    padded_length = when(bit_count(n_tokens) == 1, n_tokens).otherwise(window)
    concatenated = aggregate(
        col("pieces.ids"), lit(b""), lambda acc, ids: concat(acc, ids)
    )
    ids = rpad(
        concatenated, (4 * padded_length).cast("int"), lit(pad_id.to_bytes(4, "little"))
    )
    offsets = col("pieces.offset").alias("offsets")
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        offsets,
        (padded_length - n_tokens).alias("padding"),
    )


def find_optimal_cuts(
    positions: Sequence[int], penalties: Sequence[int], window: int
) -> list[int]:
    """Return minimum-cost cuts from the first to the last of the ascending ``positions``, at most ``window`` apart.

    Total padding is ``window`` times the number of sequences minus the token count, which is constant. The cost of a
    position is therefore its penalty plus one window plus the minimum cost in the preceding window. A monotonic queue
    tracks that minimum, so each position is pushed and popped at most once. Ties go to the later position.

    A sequence whose length happens to be a power of two is not padded, but costs the same as any other. Rewarding it
    would trade full windows for many short sequences.
    """
    queue = deque([(0, positions[0])])
    predecessors = {}
    for position, penalty in zip(positions[1:], penalties[1:]):
        while queue[0][1] < position - window:
            queue.popleft()
        cost, predecessors[position] = queue[0]
        cost += window + penalty
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position))
    cuts = [positions[-1]]
    while cuts[-1] in predecessors:
        cuts.append(predecessors[cuts[-1]])
    return cuts[::-1]


def _replicate_rows(
    row_counts: DataFrame, max_copies: int, n_partitions: int
) -> DataFrame:
    """Repeat each row ``count`` times, numbered by ``copy``. High-count rows are split across tasks to avoid skew."""
    stride = max(math.isqrt(max_copies), MAX_FAN_OUT)
    chunks = row_counts.selectExpr(
        "*", f"explode(sequence(0, count - 1, {stride})) AS first"
    )
    if max_copies > stride:
        is_hot = col("count") > stride
        chunks = chunks.filter(~is_hot).union(
            chunks.filter(is_hot).repartition(n_partitions, "digest", "first")
        )
    return chunks.selectExpr(
        "*", f"explode(sequence(first, least(first + {stride}, count) - 1)) AS copy"
    )


def _find_partition_boundaries(sizes: DataFrame, partition_bytes: int) -> list[Row]:
    """Return the ``key`` and ``position`` of the first row that starts in each partition, in order."""
    with_positions = with_exclusive_prefix_sum(
        sizes.selectExpr(_SORT_KEY_EXPR, "size"), "position", col("size"), ["key"]
    )
    by_partition = with_positions.groupBy(expr(f"position div {partition_bytes}"))
    boundaries = by_partition.agg(
        F.min(struct("position", "key")).alias("first")
    ).select("first.*")
    return sorted(collect_bounded(boundaries, MAX_TASKS))


def _split_by_shard(
    batches: Iterator[pa.RecordBatch],
    partition_offsets: Sequence[int],
    shard_bytes: int,
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split one partition's sorted rows at shard boundaries, yielding (shard id, batch) pairs."""
    bytes_read = 0
    for batch in filter(len, batches):
        offsets = bytes_read + sizes_to_offsets(to_numpy(batch["size"]))
        shard_ids = (
            partition_offsets[batch["stretch"][0].as_py()] + offsets[:-1]
        ) // shard_bytes
        for start, end in pairwise([*find_run_starts(shard_ids), len(batch)]):
            yield int(shard_ids[start]), batch.slice(start, end - start)
        bytes_read = offsets[-1]


def _find_candidate_cuts(
    bounds: np.ndarray, sentence_ends: np.ndarray, settings: PackingSettings
) -> tuple[list[int], list[int]]:
    """Return a shard's candidate cut positions and their penalties."""
    natural_cuts = np.sort(np.concatenate([bounds, sentence_ends]))
    stride = min(settings.forced_stride, settings.window)
    grid = np.arange(0, bounds[-1], stride)
    forced_cuts = grid[
        np.diff(natural_cuts)[np.searchsorted(natural_cuts, grid, side="right") - 1]
        > stride
    ]
    candidates = (bounds, sentence_ends, forced_cuts)
    penalties = np.repeat(
        [0, settings.sentence_penalty, settings.forced_penalty],
        [len(cuts) for cuts in candidates],
    )
    positions, first_indices = np.unique(np.concatenate(candidates), return_index=True)
    return positions.tolist(), penalties[first_indices].tolist()


def _build_pieces(
    number: int, shard: pa.Table, encoded: Encoded, settings: PackingSettings
) -> pa.Table:
    ids = np.insert(encoded.ids, encoded.offsets[1:], settings.end_id).astype(
        "<i4", copy=False
    )
    bounds = encoded.offsets + np.arange(len(encoded.offsets))
    # Keep the end id with a document's last sentence, and shift other sentence ends by the end ids inserted before them.
    next_doc = np.searchsorted(encoded.offsets, encoded.sentence_ends)
    sentence_ends = (encoded.sentence_ends + next_doc - 1)[
        encoded.offsets[next_doc] != encoded.sentence_ends
    ]
    cuts = np.array(
        find_optimal_cuts(
            *_find_candidate_cuts(bounds, sentence_ends, settings), settings.window
        )
    )
    piece_bounds = np.union1d(bounds, cuts)
    doc_indices, sequence_indices = (
        np.searchsorted(offsets, piece_bounds[:-1], side="right") - 1
        for offsets in (bounds, cuts)
    )
    buffers = [
        None,
        pa.py_buffer((piece_bounds * ids.itemsize).astype(np.int32)),
        pa.py_buffer(ids),
    ]
    return pa.table(
        {
            "doc_id": shard["doc_id"].take(doc_indices),
            "copy": shard["copy"].take(doc_indices),
            "start": piece_bounds[:-1] - bounds[doc_indices],
            "length": np.diff(piece_bounds),
            "doc_tokens": np.diff(bounds)[doc_indices],
            "sequence_id": (number << 32) + sequence_indices,
            "offset": piece_bounds[:-1] - cuts[sequence_indices],
            "sequence_tokens": np.diff(cuts)[sequence_indices],
            "ids": pa.Array.from_buffers(pa.binary(), len(doc_indices), buffers),
        }
    )
