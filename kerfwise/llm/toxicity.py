"""Toxicity scoring with logistic regression over hashed word n-grams and skip-grams, trained with FTRL-Proximal.

FTRL-Proximal (McMahan et al., KDD 2013) uses per-feature learning rates, so a rare insult is learned from a few
examples while the weights of common words barely change. Its L1 penalty keeps nearly all weights at exactly zero.
The model stores only the nonzero weights and is broadcast, so scoring is a single scan with no shuffle.

Labelled texts are partitioned into shards. In each epoch, tasks run online updates over their shards, and Spark sums
the state deltas. The sum is divided by the square root of the shard count. This keeps noise at the level of a single
shard, while signal shared across shards grows with their number; averaging would never learn more than a single shard
does. Between epochs, L1 reweighting (Candès, Wakin and Boyd, 2008) reduces the penalty on large weights,
which would otherwise suppress the scores of clearly toxic texts.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    explode,
    first,
    lit,
    pmod,
    xxhash64,
)

from kerfwise.llm.batches import (
    Words,
    extend_hashes,
    find_run_starts,
    slice_batches,
    translate_ascii,
)
from kerfwise.llm.expressions import null_to_empty, select_texts
from kerfwise.llm.tables import store
from kerfwise.operators.arrays import serialize_arrays, to_numpy, unpack
from kerfwise.operators.layout import join_with_auto_broadcast
from kerfwise.session import ship_package
from kerfwise.sources.files import read_json, write_json

SLICE_BYTES = 1 << 20
# Target shard size, in texts or in bytes of text, whichever is reached first.
SHARD_TEXTS = 1000
SHARD_BYTES = 8 << 20
# Id of the bias feature, which is present in every text. Its weight is the intercept and has no L1 penalty.
BIAS = 0

_NORMALIZATION_TABLE = bytes.maketrans(
    (ascii_uppercase + punctuation).encode(),
    (ascii_lowercase + " " * len(punctuation)).encode(),
)


@dataclass(frozen=True)
class NgramFeaturizer:
    """Extracts hashed word n-gram and skip-gram features.

    Each of the ``patterns`` lists an n-gram's word offsets: (0, 1) is a bigram, and (0, 2) skips one word.

    Texts are lowercased and split on ASCII whitespace and punctuation. Features are binary, so term frequency is
    ignored. N-grams are hashed to ``bits`` bits, which bounds the model size regardless of the corpus.
    """

    patterns: Sequence[Sequence[int]] = ((0,), (0, 1), (0, 2))
    bits: int = 24

    def occurrences(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield parallel arrays of text indices and feature ids, first for the bias and then for each pattern."""
        words = Words.of(translate_ascii(texts, _NORMALIZATION_TABLE))
        hashes = words._replace(vocabulary=pc.utf8_lower(words.vocabulary)).hashes()[
            words.numbers
        ]
        text_indices = np.repeat(np.arange(len(texts)), np.diff(words.offsets))
        yield np.arange(len(texts)), np.full(len(texts), BIAS)
        for pattern_index, offsets in enumerate(self.patterns):
            ngrams = np.full(
                max(len(hashes) - offsets[-1], 0), pattern_index, np.uint64
            )
            for offset in offsets:
                ngrams = extend_hashes(ngrams, hashes[offset : offset + len(ngrams)])
            in_same_text = text_indices[: len(ngrams)] == text_indices[offsets[-1] :]
            yield text_indices[: len(ngrams)][in_same_text], (
                ngrams[in_same_text] >> np.uint64(64 - self.bits)
            ).view(np.int64)

    def distinct(
        self, occurrences: Iterator[tuple[np.ndarray, np.ndarray]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sort and deduplicate (text index, feature id) pairs."""
        pairs = np.sort(
            np.concatenate(
                [
                    text_indices << self.bits | features
                    for text_indices, features in occurrences
                ]
            )
        )
        pairs = pairs[find_run_starts(pairs)]
        return pairs >> self.bits, pairs & ((1 << self.bits) - 1)


@dataclass(frozen=True)
class ToxicitySettings:
    """Training hyperparameters. ``max_examples`` caps the number of labelled documents, sampled by a hash of their ids.

    A feature's learning rate is ``learning_rate / (smoothing + sqrt(sum of its squared gradients))``. Each epoch adds
    ``l1 * sqrt(shard size)`` to its penalty, matching the growth of gradient noise; a weight of magnitude ``easing``
    halves that increment. ``min_holders`` is the minimum document frequency for a feature to be used within a shard.
    """

    max_examples: int = 30_000
    features: NgramFeaturizer = NgramFeaturizer()
    epochs: int = 8
    learning_rate: float = 1.0
    smoothing: float = 1.0
    l1: float = 0.15
    l2: float = 0.1
    easing: float = 0.2
    min_holders: int = 3
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse logistic regression model: the nonzero ``weights`` and their ascending feature ids, ``numbers``."""

    features: NgramFeaturizer
    numbers: np.ndarray
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and the toxicity probability ``score``, which depends only on the row's full text.

        Null, empty and wordless texts get the intercept's score; long texts are never truncated. Duplicate rows and
        null ids are scored like any other row. Extra columns are ignored, and empty input gives empty output.
        """
        return docs.select(
            "doc_id", self._probability(docs.sparkSession).alias("score")
        )

    def keep_clean(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows that score below ``threshold``, preserving all columns."""
        return docs.filter(self._probability(docs.sparkSession) < threshold)

    def save(self, spark: SparkSession, path: str) -> None:
        weights = {"numbers": self.numbers.tolist(), "weights": self.weights.tolist()}
        write_json(spark, path, {"features": asdict(self.features), **weights})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        saved = read_json(spark, path)
        return cls(
            NgramFeaturizer(**saved["features"]),
            np.array(saved["numbers"], np.int64),
            np.array(saved["weights"]),
        )

    def logits(self, texts: pa.Array) -> np.ndarray:
        # A prefilter that fits in the CPU cache rejects most n-grams before the sort and lookup.
        prefilter = np.zeros(1 << 16, bool)
        prefilter[self.numbers.astype(np.uint16)] = True

        def filter_to_model_features(
            text_indices: np.ndarray, features: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            candidates = np.flatnonzero(prefilter[features.astype(np.uint16)])
            matches = candidates[np.isin(features[candidates], self.numbers)]
            return text_indices[matches], features[matches]

        text_indices, features = self.features.distinct(
            filter_to_model_features(*ngrams)
            for ngrams in self.features.occurrences(texts)
        )
        return np.bincount(
            text_indices,
            self.weights[np.searchsorted(self.numbers, features)],
            len(texts),
        )

    def _probability(self, spark: SparkSession) -> Column:
        def predict_probabilities(texts: pa.Array) -> pa.Array:
            batches = slice_batches([pa.record_batch({"text": texts})], SLICE_BYTES)
            return pa.array(
                _sigmoid(
                    np.concatenate(
                        [
                            broadcast_model.value.logits(batch["text"])
                            for batch in batches
                        ]
                    )
                )
            )

        ship_package(spark)
        broadcast_model = spark.sparkContext.broadcast(self)
        return arrow_udf(predict_probabilities, "double")(null_to_empty("text"))


class FtrlState(NamedTuple):
    """Per-feature optimizer state: adjusted gradient ``sums``, summed gradient ``squares``, and L1 ``penalties``."""

    sums: np.ndarray
    squares: np.ndarray
    penalties: np.ndarray

    def weights(self, settings: ToxicitySettings) -> np.ndarray:
        """Return the weights that minimize the linearized past losses plus the regularization terms."""
        denominator = (
            settings.smoothing + np.sqrt(self.squares)
        ) / settings.learning_rate + settings.l2
        return (
            self.sums.clip(-self.penalties, self.penalties) - self.sums
        ) / denominator

    def at(self, indices: np.ndarray) -> "FtrlState":
        return FtrlState(
            self.sums[indices], self.squares[indices], self.penalties[indices]
        )

    def learn(
        self, indices: np.ndarray, label: float, settings: ToxicitySettings
    ) -> None:
        """Update the state in place with one example, given the distinct ``indices`` of its active features."""
        active = self.at(indices)
        weights = active.weights(settings)
        gradient = _sigmoid(weights.sum()) - label
        squares = active.squares + gradient**2
        sigma = (np.sqrt(squares) - np.sqrt(active.squares)) / settings.learning_rate
        self.sums[indices], self.squares[indices] = (
            active.sums + gradient - sigma * weights,
            squares,
        )


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train on the ``text`` of the documents whose ``doc_id`` has a ``toxic`` label (0 or 1) in ``labels``.

    Null labels, null ids and labels with no matching document are dropped, and null texts are treated as empty.
    Examples are deduplicated by id and by text, averaging their labels; if an id has several texts, the last in code
    point order is used. Extra columns are ignored. With no training examples, the model scores every text 0.5.
    """
    ship_package(docs.sparkSession)
    examples = _sample_training_examples(docs, labels, settings)
    num_examples, total_bytes = examples.selectExpr(
        "count(*)", "sum(octet_length(text))"
    ).first()
    if not num_examples:
        return ToxicityModel(settings.features, np.array([BIAS]), np.zeros(1))
    num_shards = min(
        math.ceil(max(num_examples / SHARD_TEXTS, total_bytes / SHARD_BYTES)),
        num_examples,
    )
    shards = _build_shards(examples, num_shards, settings)
    feature_ids = np.sort(
        to_numpy(shards.select(explode("numbers")).distinct().toArrow()[0])
    )
    penalty = settings.l1 * math.sqrt(num_examples / num_shards) * (feature_ids != BIAS)
    state = FtrlState(*np.zeros((3, len(feature_ids))))
    for _ in range(settings.epochs):
        reweighted_l1 = penalty / (
            1 + np.abs(state.weights(settings)) / settings.easing
        )
        state = _train_epoch(
            shards,
            num_shards,
            feature_ids,
            state._replace(penalties=state.penalties + reweighted_l1),
            settings,
        )
    weights = state.weights(settings)
    return ToxicityModel(
        settings.features, feature_ids[weights != 0], weights[weights != 0]
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    """Sample distinct texts, each with its ``label`` and a seeded hash, ``draw``.

    Unsampled texts are filtered out before any text is shuffled.
    """
    valid_labels = labels.select(
        col("doc_id").cast("bigint"), col("toxic").cast("double")
    ).dropna()
    mean_labels = valid_labels.groupBy("doc_id").agg(avg("toxic").alias("label"))
    sampled_labels = store(
        mean_labels.orderBy(xxhash64(lit(settings.seed), "doc_id")).limit(
            settings.max_examples
        )
    )
    by_doc = join_with_auto_broadcast(
        select_texts(docs), sampled_labels, ["doc_id"]
    ).groupBy("doc_id", "label")
    by_text = by_doc.agg(F.max("text").alias("text")).groupBy(
        xxhash64(lit(settings.seed), "text").alias("draw")
    )
    return store(by_text.agg(first("text").alias("text"), avg("label").alias("label")))


def _build_shards(
    examples: DataFrame, count: int, settings: ToxicitySettings
) -> DataFrame:
    """Partition the examples into ``count`` shards and featurize each shard into one row.

    ``numbers`` holds the shard's feature ids, and ``content`` its labelled examples, serialized as indices into them.
    """

    def featurize_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        text_indices, features = settings.features.distinct(
            settings.features.occurrences(shard["text"].combine_chunks())
        )
        feature_ids, doc_frequencies = np.unique(features, return_counts=True)
        feature_ids = feature_ids[
            (doc_frequencies >= settings.min_holders) | (feature_ids == BIAS)
        ]
        local_indices = to_numpy(
            pc.index_in(features, pa.array(feature_ids)).fill_null(-1)
        )
        offsets = np.searchsorted(
            text_indices[local_indices >= 0], np.arange(len(shard) + 1)
        )
        content = serialize_arrays(
            local_indices[local_indices >= 0], offsets, to_numpy(shard["label"])
        )
        return pa.table({"numbers": [feature_ids], "content": [content]})

    partitioned = examples.withColumn(
        "shard", pmod("draw", lit(count)).cast("int")
    ).repartitionById(count, "shard")
    return store(
        partitioned.groupBy("shard").applyInArrow(
            featurize_shard, "numbers array<bigint>, content binary"
        )
    )


def _train_epoch(
    shards: DataFrame,
    count: int,
    numbers: np.ndarray,
    state: FtrlState,
    settings: ToxicitySettings,
) -> FtrlState:
    def compute_deltas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        feature_ids, initial_state = broadcast_state.value
        for shard_features, content in (
            row for batch in batches for row in zip(batch["numbers"], batch["content"])
        ):
            global_indices = np.searchsorted(
                feature_ids, to_numpy(shard_features.values)
            )
            (local_indices, offsets, labels), shard_state = unpack(
                content.as_py()
            ), initial_state.at(global_indices)
            for (start, end), label in zip(pairwise(offsets), labels):
                shard_state.learn(
                    local_indices[start:end].astype(np.intp), label, settings
                )
            sums, squares, _ = np.subtract(
                shard_state, initial_state.at(global_indices)
            )
            yield pa.record_batch(
                {"place": global_indices, "sums": sums, "squares": squares}
            )

    broadcast_state = shards.sparkSession.sparkContext.broadcast((numbers, state))
    try:
        deltas = shards.mapInArrow(
            compute_deltas, "place bigint, sums double, squares double"
        )
        totals = (
            deltas.groupBy("place").sum("sums", "squares").toArrow().sort_by("place")
        )
    finally:
        broadcast_state.destroy()
    # Round to float32: the low-order bits depend on summation order, and later epochs would amplify the differences.
    sums, squares = (
        np.float32(to_numpy(column) / math.sqrt(count)) for column in totals.columns[1:]
    )
    return FtrlState(state.sums + sums, state.squares + squares, state.penalties)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
