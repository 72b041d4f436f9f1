"""Language identification by multinomial logistic regression on TF-IDF weighted character n-grams.

N-grams of one to three characters are hashed into a fixed number of features, and (feature, language) pairs into a
fixed number of weights (Weinberger et al., ICML 2009). This bounds the model size regardless of corpus size or number
of languages. Document frequencies are computed over all labelled documents. The weights are trained on a sample using
FTRL-Proximal with L1 and L2 regularization (McMahan et al., KDD 2013): each task trains on its shard of the sample,
and the optimizer states are averaged after each epoch. A fifth of the sample is held out for temperature scaling,
which turns the scores into calibrated probabilities (Guo et al., ICML 2017).
"""

import math
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    count,
    lit,
    pmod,
    struct,
    xxhash64,
)

from kerfwise.llm.batches import find_run_starts, slice_batches
from kerfwise.llm.expressions import null_to_empty
from kerfwise.llm.tables import store
from kerfwise.operators.arrays import serialize_arrays, to_numpy, unpack
from kerfwise.operators.layout import collect_bounded, join_with_auto_broadcast
from kerfwise.operators.ranking import top_per_group
from kerfwise.session import ship_package
from kerfwise.sources.files import read_bytes, write_bytes

UNDETERMINED_LANGUAGE = "und"
LETTER_PATTERN = r"\p{L}"
MAX_NGRAM_LENGTH = 3
SLICE_BYTES = 1 << 18
# Upper bound on bytes times number of languages for each slice during scoring.
SLICE_TERMS = 1 << 20
SHARD_EXAMPLES = 1000
BATCH_EXAMPLES = 8
CALIBRATION_STRIDE = 5
TEMPERATURES = np.geomspace(0.05, 20, 121)


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters. ``examples_per_language`` caps the distinct labelled texts, which are sampled by hash.

    The weights are sparse, so (feature, language) pairs can share them. With hundreds of languages, increase
    ``weight_bits`` to reduce collisions.
    """

    examples_per_language: int = 3000
    feature_bits: int = 17
    weight_bits: int = 20
    epochs: int = 3
    learning_rate: float = 1.0
    smoothing: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    seed: int = 0


class _Grams(NamedTuple):
    """Hashed n-gram counts in sparse COO format, sorted by row. Each text is a row with at least one feature."""

    rows: np.ndarray
    features: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, feature_bits: int) -> "_Grams":
        padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        key_type = np.promote_types(
            np.min_scalar_type(len(padded) << feature_bits), np.uint32
        )
        row_keys = np.repeat(
            np.arange(len(padded), dtype=key_type) << feature_bits,
            [len(text) for text in padded],
        )
        hashes = np.ones(len(code_points) + 1, np.uint32)
        keys = []
        for offset in range(MAX_NGRAM_LENGTH):
            # Fibonacci hashing: multiply by 2**32 / golden ratio and keep the high bits, which are the best mixed.
            hashes = (hashes[:-1] + code_points[offset:]) * np.uint32(0x9E3779B1)
            start_row_keys = row_keys[: len(hashes)]
            keys.append(
                (start_row_keys | hashes >> (32 - feature_bits))[
                    start_row_keys == row_keys[offset:]
                ]
            )
        sorted_keys = np.sort(np.concatenate(keys))
        run_starts = find_run_starts(sorted_keys)
        unique_keys = sorted_keys[run_starts].astype(np.intp)
        return cls(
            unique_keys >> feature_bits,
            unique_keys & ((1 << feature_bits) - 1),
            np.diff(run_starts, append=len(sorted_keys)),
        )

    def tf_idf(self, idf: np.ndarray) -> np.ndarray:
        """Return TF-IDF values with sublinear term frequency, L2-normalized per text."""
        values = (1 + np.log(self.counts, dtype=np.float32)) * idf[self.features]
        return values / np.sqrt(np.bincount(self.rows, values * values))[self.rows]


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. :meth:`slots` maps (feature, language) pairs to ``weights``, most of which are zero."""

    languages: Sequence[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and its probability ``score`` for each row, based only on its full text.

        The prediction is ``und`` with score 0 if the text is null or has no letters, or if the model has no languages.
        Ties go to the first language in code point order. Duplicate rows and null ids are scored like any other row.
        """
        ship_package(docs.sparkSession)
        return docs.select("doc_id", self._prediction().alias("guess")).select(
            "doc_id", "guess.*"
        )

    def keep_identified(
        self, docs: DataFrame, min_score: float = 0.5, wanted: Collection[str] = ()
    ) -> DataFrame:
        """Keep rows predicted to be in a ``wanted`` language (any by default) with a score of at least ``min_score``.

        All columns are preserved. A model with no languages cannot classify, so it keeps every row unless ``wanted``
        is given.
        """
        if not self.languages and not wanted:
            return docs
        ship_package(docs.sparkSession)
        scored_docs = docs.select(
            struct("*").alias("row"), self._prediction().alias("guess")
        )
        is_accepted = col("guess.lang_pred").isin(list(wanted or self.languages)) & (
            col("guess.score") >= min_score
        )
        return scored_docs.filter(is_accepted).select("row.*")

    def save(self, spark: SparkSession, path: str) -> None:
        languages = np.array(self.languages, str)
        write_bytes(
            spark,
            path,
            serialize_arrays(
                languages, self.idf, self.weights, np.array(self.temperature)
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        languages, idf, weights, temperature = unpack(read_bytes(spark, path))
        return cls(languages.tolist(), idf, weights, float(temperature))

    def slots(self, features: np.ndarray) -> np.ndarray:
        """Return the weight index of each (feature, language) pair. With many languages, adjacent features collide."""
        offsets = features * (len(self.weights) // len(self.idf) or 1)
        return np.add.outer(np.arange(len(self.languages)), offsets).T & (
            len(self.weights) - 1
        )

    def logits(self, texts: pa.Array) -> np.ndarray:
        ngrams = _Grams.of(texts, len(self.idf).bit_length() - 1)
        terms = self.weights.take(self.slots(ngrams.features).T) * ngrams.tf_idf(
            self.idf
        )
        return (
            np.add.reduceat(terms, find_run_starts(ngrams.rows), axis=1).T
            / self.temperature
        )

    def _prediction(self) -> Column:
        def predict_batch(texts: pa.Array) -> pa.Array:
            batches = slice_batches(
                [pa.record_batch({"text": texts})], SLICE_TERMS // len(self.languages)
            )
            probabilities = np.exp(
                _log_softmax(
                    np.concatenate([self.logits(batch["text"]) for batch in batches])
                )
            )
            has_letters = to_numpy(pc.match_substring_regex(texts, LETTER_PATTERN))
            labels = pc.if_else(
                has_letters,
                pa.array(self.languages).take(probabilities.argmax(axis=1)),
                UNDETERMINED_LANGUAGE,
            )
            return pa.StructArray.from_arrays(
                [labels, pa.array(probabilities.max(axis=1) * has_letters)],
                ["lang_pred", "score"],
            )

        if not self.languages:
            return struct(
                lit(UNDETERMINED_LANGUAGE).alias("lang_pred"), lit(0.0).alias("score")
            )
        return arrow_udf(predict_batch, "lang_pred string, score double")(
            null_to_empty("text")
        )


def fit_language_model(
    docs: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> LanguageModel:
    """Train a classifier on ``text`` and ``lang``, skipping rows where either is null or the text has no letters.

    Long texts are not truncated, duplicate texts are sampled once, and extra columns are ignored. If there are no
    labelled rows, the model has no languages.
    """
    ship_package(docs.sparkSession)
    valid_docs = docs.filter(
        col("lang").isNotNull() & col("text").rlike(LETTER_PATTERN)
    )
    sample_hash = xxhash64(lit(settings.seed), "text").alias("draw")
    labelled_docs = valid_docs.select("text", col("lang").cast("string"), sample_hash)
    aggregations = count("*").alias("rows"), approx_count_distinct("draw").alias(
        "texts"
    )
    language_counts = store(labelled_docs.groupBy("lang").agg(*aggregations))
    rows_by_language = dict(
        sorted(collect_bounded(language_counts.select("lang", "rows")))
    )
    idf = _compute_idf(
        labelled_docs, sum(rows_by_language.values()), settings.feature_bits
    )
    model = LanguageModel(
        list(rows_by_language), idf, np.zeros(1 << settings.weight_bits, np.float32)
    )
    if len(model.languages) < 2:
        return model
    sample = _sample_per_language(
        labelled_docs, language_counts, settings.examples_per_language
    )
    is_holdout = col("place") % CALIBRATION_STRIDE == 0
    model = replace(
        model, weights=_fit_weights(sample.filter(~is_holdout), model, settings)
    )
    return replace(
        model, temperature=_fit_temperature(sample.filter(is_holdout), model)
    )


def _compute_idf(
    labelled_docs: DataFrame, num_docs: int, feature_bits: int
) -> np.ndarray:
    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_freq = np.zeros(1 << feature_bits, np.int64)
        for batch in slice_batches(batches, SLICE_BYTES):
            np.add.at(doc_freq, _Grams.of(batch["text"], feature_bits).features, 1)
        yield pa.record_batch(
            {"position": np.flatnonzero(doc_freq), "amount": doc_freq[doc_freq > 0]}
        )

    partial_counts = labelled_docs.select("text").mapInArrow(
        count_doc_frequencies, "position bigint, amount bigint"
    )
    return np.float32(
        np.log(
            (1 + num_docs)
            / (1 + _collect_dense_vector(partial_counts, 1 << feature_bits))
        )
        + 1
    )


def _sample_per_language(
    labelled_docs: DataFrame, language_counts: DataFrame, limit: int
) -> DataFrame:
    """Sample at most ``limit`` distinct texts per language, filtering first to avoid shuffling unsampled text."""
    uniform_hash = pmod("draw", lit(1 << 52)) / (1 << 52)
    sampled = (
        join_with_auto_broadcast(labelled_docs, language_counts, ["lang"])
        .filter(uniform_hash * col("texts") < limit)
        .dropDuplicates(["lang", "draw"])
    )
    return store(
        top_per_group(
            sampled.select("lang", "draw", "text"), ["lang"], ["draw"], limit, "place"
        )
    )


def _fit_weights(
    examples: DataFrame, model: LanguageModel, settings: TrainingSettings
) -> np.ndarray:
    """Train the weights with FTRL. The state holds each weight's adjusted gradient sum and sum of squared gradients."""
    num_shards = math.ceil(examples.count() / SHARD_EXAMPLES) or 1
    sharded_examples = examples.withColumn(
        "shard", pmod("place", lit(num_shards))
    ).repartitionById(num_shards, "shard")
    state = np.zeros((2, *model.weights.shape), np.float32)

    def run_epoch(initial_state: np.ndarray) -> np.ndarray:
        def train_shard(shard: pa.Table) -> pa.Table:
            local_state = initial_state.copy()
            for batch in shard.sort_by(
                [("draw", "ascending"), ("lang", "ascending")]
            ).to_batches(BATCH_EXAMPLES):
                _ftrl_step(local_state, batch, model, settings)
            delta = (local_state - initial_state).ravel()
            return pa.table(
                {"position": np.flatnonzero(delta), "amount": delta[delta != 0]}
            )

        deltas = sharded_examples.groupBy("shard").applyInArrow(
            train_shard, "position bigint, amount float"
        )
        return initial_state + np.float32(
            _collect_dense_vector(deltas, initial_state.size) / num_shards
        ).reshape(initial_state.shape)

    for _ in range(settings.epochs):
        state = run_epoch(state)
    return _ftrl_weights(*state, settings)


def _ftrl_weights(
    grad_sums: np.ndarray, squared_grad_sums: np.ndarray, settings: TrainingSettings
) -> np.ndarray:
    """Return the weights that minimize the linearized past losses plus regularization. L1 zeroes out weak features."""
    denominator = (
        settings.smoothing + np.sqrt(squared_grad_sums)
    ) / settings.learning_rate + settings.l2
    return -np.sign(grad_sums) * (np.abs(grad_sums) - settings.l1).clip(0) / denominator


def _ftrl_step(
    state: np.ndarray,
    batch: pa.RecordBatch,
    model: LanguageModel,
    settings: TrainingSettings,
) -> None:
    ngrams = _Grams.of(batch["text"], settings.feature_bits)
    active_features, columns = np.unique(ngrams.features, return_inverse=True)
    inputs = np.zeros((len(batch), len(active_features)))
    inputs[ngrams.rows, columns] = ngrams.tf_idf(model.idf)
    active_slots, slot_indices = np.unique(
        model.slots(active_features), return_inverse=True
    )
    grad_sums, squared_grad_sums = state[:, active_slots]
    weights = _ftrl_weights(grad_sums, squared_grad_sums, settings)
    errors = np.exp(_log_softmax(inputs @ weights[slot_indices])) - _one_hot(
        batch["lang"], model.languages
    )
    gradient = np.bincount(slot_indices.ravel(), (inputs.T @ errors).ravel())
    sigma = (
        np.sqrt(squared_grad_sums + gradient**2) - np.sqrt(squared_grad_sums)
    ) / settings.learning_rate
    state[:, active_slots] = (
        grad_sums + gradient - sigma * weights,
        squared_grad_sums + gradient**2,
    )


def _fit_temperature(examples: DataFrame, model: LanguageModel) -> float:
    """Return the temperature with the lowest log loss. Label smoothing avoids overconfidence on error-free samples."""
    num_examples = examples.count()
    label_smoothing = 1 / (num_examples + 1)

    def compute_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, SLICE_BYTES // len(model.languages)):
            targets = (1 - label_smoothing) * _one_hot(
                batch["lang"], model.languages
            ) + label_smoothing / len(model.languages)
            loss = -(
                targets
                * _log_softmax(
                    model.logits(batch["text"]) / TEMPERATURES[:, None, None]
                )
            ).sum(axis=(1, 2))
            yield pa.record_batch({"position": np.arange(len(loss)), "amount": loss})

    total_loss = _collect_dense_vector(
        examples.mapInArrow(compute_losses, "position bigint, amount double"),
        len(TEMPERATURES),
    )
    return float(TEMPERATURES[np.float32(total_loss).argmin()]) if num_examples else 1.0


def _collect_dense_vector(entries: DataFrame, length: int) -> np.ndarray:
    """Sum ``amount`` by ``position`` into a dense vector, collecting at most ``length`` rows to the driver."""
    sums = entries.groupBy("position").agg(F.sum("amount").alias("amount")).toArrow()
    vector = np.zeros(length)
    vector[to_numpy(sums["position"])] = to_numpy(sums["amount"])
    return vector


def _one_hot(labels: pa.Array, languages: Sequence[str]) -> np.ndarray:
    return to_numpy(pc.index_in(labels, pa.array(languages)))[:, None] == np.arange(
        len(languages)
    )


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    return logits - np.logaddexp.reduce(logits, axis=-1, keepdims=True)
