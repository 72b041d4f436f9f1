"""Exact token counting with a compiled transducer, without materializing the tokens.

Tokens never cross whitespace, so each distinct whitespace-delimited word in a batch is processed only once. Long words
are split into chunks, whose state maps are composed with a prefix scan.

Very long texts are split into fixed-length *spans*, ignoring word boundaries, and repartitioned across tasks. Only the
spans' state maps are regrouped by text for the upper levels of the scan.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, monotonically_increasing_id, struct
from pyspark.sql.pandas.types import from_arrow_schema

from kerfwise.llm.batches import Words, sizes_to_offsets, slice_batches
from kerfwise.llm.expressions import select_texts
from kerfwise.llm.state_maps import StateMap, map_sequences, prefix_scan
from kerfwise.llm.tables import join_summary, store
from kerfwise.llm.transducer import (
    CONTEXT_CHARACTERS,
    State,
    Transducer,
    shared_transducer,
)
from kerfwise.operators.layout import MAX_TASKS
from kerfwise.session import ship_package

CHUNK_BYTES = 512
SLICE_BYTES = 4 << 20
# Spark strings are smaller than 2 GB, so a text has at most a few thousand spans.
SPAN_CHARACTERS = 1 << 20
SPANS_PER_TASK = 8
# Number of preceding characters used to predict a span's entry states.
LOOKBEHIND_CHARACTERS = 256

_COUNT_SCHEMA = pa.schema(
    dict.fromkeys(["text_no", "doc_id", "n_bytes", "n_tokens"], pa.int64())
)
_SPAN_HEADER_SCHEMA = pa.schema(
    [*_COUNT_SCHEMA, ("span", pa.int64()), ("spans", pa.int64())]
)
_SPAN_SCHEMA = pa.schema(
    [
        *_SPAN_HEADER_SCHEMA,
        ("before", pa.string()),
        ("text", pa.string()),
        ("after", pa.string()),
    ]
)
_STATE_MAP_SCHEMA = pa.schema(
    [
        *_SPAN_HEADER_SCHEMA,
        ("entry", pa.binary()),
        ("exit", pa.binary()),
        ("emitted", pa.int64()),
    ]
)


def count_tokens(
    docs: DataFrame,
    tokenizer: str,
    chunk_bytes: int = CHUNK_BYTES,
    span_characters: int = SPAN_CHARACTERS,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row. ``tokenizer`` is a definition from ``read_tokenizer``.

    Counts match the ``tokenizers`` library with ``add_special_tokens=False``; a special token inside a text counts as
    one token. Null texts are treated as empty. Duplicate rows and null ids are counted like any other row. Extra
    columns are ignored, and empty input gives empty output. Texts are never truncated: those longer than
    ``span_characters`` are split across tasks, and are the only ones shuffled. Neither ``span_characters`` nor
    ``chunk_bytes`` affects the counts.
    """

    def count_or_split_texts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        transducer = shared_transducer(tokenizer)
        for batch in slice_batches(batches, SLICE_BYTES):
            batch = batch.append_column(
                "n_bytes", pc.binary_length(batch["text"]).cast(pa.int64())
            )
            is_long = pc.greater(pc.utf8_length(batch["text"]), span_characters)
            short_docs = batch.filter(pc.invert(is_long))
            counts = pa.array(
                count_batch_tokens(
                    short_docs["text"].to_pylist(), transducer, chunk_bytes
                ),
                pa.int64(),
            )
            null_span_cols = [
                pa.nulls(len(short_docs), dtype)
                for dtype in _SPAN_SCHEMA.types[len(_COUNT_SCHEMA) :]
            ]
            yield pa.record_batch(
                [
                    short_docs["text_no"],
                    short_docs["doc_id"],
                    short_docs["n_bytes"],
                    counts,
                    *null_span_cols,
                ],
                _SPAN_SCHEMA,
            )
            for row in batch.filter(is_long).to_pylist():
                yield from _split_into_spans(row, transducer, span_characters)

    # Compile on the driver so that an unsupported tokenizer fails before any task starts.
    shared_transducer(tokenizer)
    ship_package(docs.sparkSession)
    texts = select_texts(docs).withColumn("text_no", monotonically_increasing_id())
    rows = store(
        texts.mapInArrow(count_or_split_texts, from_arrow_schema(_SPAN_SCHEMA))
    )
    counts, spans = rows.where("span IS NULL").select(_COUNT_SCHEMA.names), rows.where(
        "span IS NOT NULL"
    )
    if num_spans := spans.count():
        counts = counts.unionByName(
            _count_across_spans(spans, num_spans, tokenizer, chunk_bytes)
        )
    return counts.drop("text_no")


def count_batch_tokens(
    texts: Sequence[str], transducer: Transducer, chunk_bytes: int
) -> list[int]:
    """Return the token count of each text in a batch."""
    prepared = list(map(transducer.prepare, texts))
    words = Words.of(
        pc.ascii_lower(pa.array([text for text, _ in prepared], pa.large_string()))
    )
    symbols, offsets = transducer.symbols(
        [f"{word} " for word in words.vocabulary.to_numpy(False)]
    )
    starts, sizes = offsets[:-1], np.diff(offsets) - 1
    is_long = sizes > chunk_bytes
    tokens_per_word = transducer.count(symbols, starts, np.where(is_long, 0, sizes))
    long_words = [
        ([transducer.start], symbols[start : start + size])
        for start, size in zip(starts[is_long], sizes[is_long])
    ]
    tokens_per_word[is_long] = [
        state_map[transducer.start][1]
        for state_map in map_sequences(long_words, transducer, chunk_bytes)
    ]
    counts = np.diff(sizes_to_offsets(tokens_per_word[words.numbers])[words.offsets])
    return [
        count + num_special
        for count, (_, num_special) in zip(counts.tolist(), prepared)
    ]


def _split_into_spans(
    row: dict, transducer: Transducer, length: int
) -> Iterator[pa.RecordBatch]:
    """Yield a text's spans with context on both sides. ``n_tokens`` holds only the text's special token count."""
    text, num_special = transducer.prepare(row["text"])
    starts = range(0, len(text), length)
    for span_index, start in enumerate(starts):
        end = start + length
        span = {
            "n_tokens": num_special,
            "span": span_index,
            "spans": len(starts),
            "before": text[max(start - LOOKBEHIND_CHARACTERS, 0) : start],
            "text": text[start:end],
            "after": text[end : end + CONTEXT_CHARACTERS],
        }
        yield pa.RecordBatch.from_pylist([row | span], _SPAN_SCHEMA)


def _count_across_spans(
    spans: DataFrame, how_many: int, tokenizer: str, chunk_bytes: int
) -> DataFrame:
    """Count each text's tokens by composing the state maps of its spans.

    State maps are computed from predicted entry states first, then extended until no reachable entry state is missing.
    """
    start_state = shared_transducer(tokenizer).start

    def map_span_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = shared_transducer(tokenizer)
        for rows in (
            batch.to_pylist() for batch in slice_batches(batches, SLICE_BYTES)
        ):
            span_maps = map_sequences(
                [_get_entry_states_and_symbols(row, transducer) for row in rows],
                transducer,
                chunk_bytes,
            )
            transitions = [
                row | {"entry": entry_state, "exit": exit_state, "emitted": emitted}
                for row, state_map in zip(rows, span_maps)
                for entry_state, (exit_state, emitted) in state_map.items()
            ]
            yield pa.RecordBatch.from_pylist(transitions, _STATE_MAP_SCHEMA)

    def compose_state_maps(transitions: pa.Table) -> pa.Table:
        rows = transitions.to_pylist()
        span_maps: list[StateMap] = [{} for _ in range(rows[0]["spans"])]
        for row in rows:
            span_maps[row["span"]][row["entry"]] = row["exit"], row["emitted"]
        _, emitted = prefix_scan(span_maps)[-1][start_state]
        return pa.Table.from_pylist(
            [rows[0] | {"n_tokens": rows[0]["n_tokens"] + emitted}], _COUNT_SCHEMA
        )

    def compute_state_maps(pending_spans: DataFrame) -> DataFrame:
        parallelism = spans.sparkSession.sparkContext.defaultParallelism
        num_partitions = min(max(parallelism, how_many // SPANS_PER_TASK), MAX_TASKS)
        return store(
            pending_spans.repartition(num_partitions, "text_no", "span").mapInArrow(
                map_span_batches, from_arrow_schema(_STATE_MAP_SCHEMA)
            )
        )

    state_maps = compute_state_maps(spans)
    while not (unmapped_states := _find_unmapped_entry_states(state_maps)).isEmpty():
        keyed_spans = spans.withColumn("key", struct("text_no", "span"))
        state_maps = state_maps.unionByName(
            compute_state_maps(join_summary(keyed_spans, unmapped_states, "key"))
        )
    return state_maps.groupBy("text_no").applyInArrow(
        compose_state_maps, from_arrow_schema(_COUNT_SCHEMA)
    )


def _get_entry_states_and_symbols(
    span: dict, transducer: Transducer
) -> tuple[set[State], np.ndarray]:
    """Return a span's entry states and symbols, predicting the states from the lookbehind if ``entries`` is absent.

    Several start offsets are tried because, within a run of one repeated token, the state depends on where reading began.
    """
    symbols, (context_start, start, end, _) = transducer.symbols(
        [span["before"], span["text"], span["after"]]
    )
    if "entries" in span:
        return set(span["entries"]), symbols[start:end]
    lookbehind_lanes = [
        (transducer.start, symbols[context_start + offset : start].tobytes())
        for offset in range(transducer.window)
    ]
    return {state for state, _ in transducer.run(lookbehind_lanes)}, symbols[start:end]


def _find_unmapped_entry_states(state_maps: DataFrame) -> DataFrame:
    """Return, for each span, the previous span's exit states that are missing from its state map."""
    reachable = state_maps.where("span + 1 < spans").selectExpr(
        "text_no", "span + 1 AS span", "exit AS entry"
    )
    unmapped = reachable.subtract(state_maps.select(reachable.columns))
    return unmapped.groupBy(struct("text_no", "span").alias("key")).agg(
        collect_list("entry").alias("entries")
    )
