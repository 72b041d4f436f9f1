"""Score documents with an unpruned n-gram model trained on a corpus of any size.

The model is fully distributed. Documents are packed into blocks, and each block sends its distinct n-grams, with their
counts in its training documents, to hash-partitioned shards. Each shard sums the counts and returns the totals to the
requesting blocks (batched as in Brants et al., EMNLP 2007), using a multi-stage shuffle if there are many shards. Each
block then builds the part of the backoff automaton that its texts can reach and uses it to score them.

A block sends each n-gram only once regardless of frequency, which avoids hot shards. N-grams are identified by 64-bit
hashes.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, monotonically_increasing_id

from kerfwise.llm.backoff import (
    END_TOKEN,
    BackoffAutomaton,
    Smoothing,
    build_ngram_levels,
)
from kerfwise.llm.batches import Words, sizes_to_offsets, slice_batches, to_lists
from kerfwise.llm.exchange import (
    REQUEST_SCHEMA,
    ShuffleStage,
    answered,
    group_by_index,
    plan_shuffle_stages,
)
from kerfwise.llm.expressions import select_texts
from kerfwise.llm.tables import store, with_exclusive_prefix_sum
from kerfwise.operators.arrays import serialize_arrays, to_numpy, unpack
from kerfwise.operators.layout import join_with_auto_broadcast, union_all
from kerfwise.session import ship_package

BLOCK_BYTES = 6 << 20
# Approximate maximum number of n-grams of one length that a shard receives.
SHARD_NGRAMS = 1 << 21

_BLOCK_SCHEMA = (
    "doc_ids array<bigint>, n_tokens bigint, train_tokens bigint, content binary"
)
_SCORE_SCHEMA = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double"


def score_documents(
    docs: DataFrame,
    learn_from: Column,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
) -> DataFrame:
    """Train an n-gram model of the given ``order`` on the rows where ``learn_from`` is true, and score every row.

    Tokens are the ASCII-lowercased words plus an end-of-text token; a null text has only that token. Returns
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, the text's log10
    probability under the unigram model (``base_score``) and the full model (``score``), and ``perplexity``.

    Duplicate rows are each counted and scored, and ids may be null. With no training rows, every token is
    out of vocabulary and scores 0. Long texts are not truncated. Extra columns are ignored, and empty input produces
    empty output.
    """
    ship_package(docs.sparkSession)
    texts = select_texts(docs, coalesce(learn_from, lit(False)).alias("trains"))
    blocks = store(
        texts.mapInArrow(_encode_blocks, _BLOCK_SCHEMA).withColumn(
            "block", monotonically_increasing_id()
        )
    )
    stats = blocks.selectExpr(
        "count(*)", "nvl(sum(n_tokens), 0)", "nvl(sum(train_tokens), 0)"
    )
    n_blocks, n_tokens, train_tokens = stats.first()
    blocks = join_with_auto_broadcast(
        blocks,
        store(
            with_exclusive_prefix_sum(blocks[["block"]], "sender", lit(1), ["block"])
        ),
        ["block"],
    )
    stages = plan_shuffle_stages(math.ceil(n_tokens / SHARD_NGRAMS) or 1)
    # Count one n-gram length at a time, longest first, so that only one length's n-grams are on disk at once.
    totals, n_distinct = zip(
        *(
            _count_corpus_ngrams(blocks, length, stages)
            for length in range(order, 0, -1)
        )
    )
    normaliser = train_tokens + n_distinct[-1] + 1

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        tokens, word_hashes, sizes, is_train = _decode_block(block["content"][0])
        levels = build_ngram_levels(tokens, word_hashes, order)
        counts = [
            stages[0].totals(level.keys, responses.filter(pc.field("length") == length))
            for length, level in enumerate(levels, start=1)
        ]
        per_token = {
            "n_known": np.int64(counts[0] > 0)[tokens],
            "base_score": np.log10((counts[0] + 1) / normaliser)[tokens],
            "score": BackoffAutomaton(levels, counts, normaliser, smoothing).traverse(
                tokens
            ),
        }
        sums = {
            name: np.add.reduceat(values, sizes_to_offsets(sizes)[:-1])
            for name, values in per_token.items()
        }
        return pa.table(
            {
                "doc_id": block["doc_ids"][0].values,
                "held_out": ~is_train,
                "n_tokens": sizes,
                **sums,
            }
        )

    by_block = [
        group_by_index(df, "sender", n_blocks) for df in (blocks, union_all(totals))
    ]
    return (
        by_block[0]
        .cogroup(by_block[1])
        .applyInArrow(score_block, _SCORE_SCHEMA)
        .selectExpr(
            "doc_id",
            "held_out",
            "n_tokens",
            "n_known",
            f"{train_tokens}L AS train_tokens",
            "base_score",
            "score",
            "pow(10, -score / n_tokens) AS perplexity",
        )
    )


def _encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row per block. Tokens are indices into a block-local vocabulary, which is stored as word hashes."""
    for batch in slice_batches(batches, BLOCK_BYTES):
        words = Words.of(pc.ascii_lower(batch["text"]))
        is_train = to_numpy(batch["trains"])
        tokens = np.insert(words.numbers + 1, words.offsets[1:], END_TOKEN)
        sizes = np.diff(words.offsets) + 1
        word_hashes = np.insert(words.hashes(), END_TOKEN, 1)
        yield pa.record_batch(
            {
                "doc_ids": to_lists(batch["doc_id"], [0, len(batch)]),
                "n_tokens": [len(tokens)],
                "train_tokens": [sizes[is_train].sum()],
                "content": [
                    zstandard.compress(
                        serialize_arrays(tokens, word_hashes, sizes, is_train), 1
                    )
                ],
            }
        )


def _decode_block(content: pa.BinaryScalar) -> list[np.ndarray]:
    return unpack(zstandard.decompress(content.as_py()))


def _count_corpus_ngrams(
    blocks: DataFrame, length: int, stages: Sequence[ShuffleStage]
) -> tuple[DataFrame, int]:
    """Return corpus-wide counts for each block's n-grams of one length, and the distinct count seen in training."""

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sender, content in (
            row for batch in batches for row in zip(batch["sender"], batch["content"])
        ):
            tokens, word_hashes, sizes, is_train = _decode_block(content)
            level = build_ngram_levels(tokens, word_hashes, length)[-1]
            train_ngrams = level.ending_at[
                np.repeat(is_train, sizes) & (level.ending_at >= 0)
            ]
            counts = np.bincount(train_ngrams, minlength=len(level.keys)).astype(
                np.int32
            )
            yield stages[0].questions(sender.as_py(), level.keys, counts)

    responses, n_distinct = answered(
        blocks.select("sender", "content").mapInArrow(
            build_requests, REQUEST_SCHEMA.format("int")
        ),
        stages,
    )
    return (
        responses.select("sender", "band", "totals", lit(length).alias("length")),
        n_distinct,
    )
