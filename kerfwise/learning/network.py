"""A small neural network regressor, which MLlib does not provide.

Training uses local SGD (McMahan et al., AISTATS 2017): each block of rows runs a few epochs of Adam from the same
initial weights, Spark averages the results, and the next scan starts from that average.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, stddev_pop

from kerfwise.learning.pool import (
    NO_FOLD,
    Block,
    Blocks,
    TargetSpec,
    Pool,
    to_feature_matrix,
)
from kerfwise.learning.validation import fit_per_fold, compute_fold_scores
from kerfwise.operators.arrays import from_matrix, serialize_arrays, unpack
from kerfwise.sources.files import read_bytes, write_bytes

EPOCHS_PER_SCAN = 5
BATCH_ROWS = 200
WEIGHT_DECAY = 1e-4
# Adam's decay rates for the first and second moment estimates (beta1 and beta2).
MOMENTUM, SMOOTHING = 0.9, 0.999


@dataclass(frozen=True)
class NetworkSettings:
    """Network hyperparameters. ``held_back`` is the validation fraction.

    Training stops early once validation R-squared improves by less than ``tolerance`` over ``patience`` epochs.
    """

    hidden: Sequence[int] = (64, 32)
    max_epochs: int = 800
    learning_rate: float = 0.001
    held_back: float = 0.1
    patience: int = 10
    tolerance: float = 1e-4


def _unflatten_layers(
    parameters: np.ndarray, layer_sizes: Sequence[int]
) -> list[np.ndarray]:
    """Return views of a flat parameter vector as one matrix per layer, with the bias in the last row."""
    offsets = np.cumsum(
        [(fan_in + 1) * fan_out for fan_in, fan_out in pairwise(layer_sizes)]
    )
    return [
        chunk.reshape(-1, fan_out)
        for chunk, fan_out in zip(np.split(parameters, offsets), layer_sizes[1:])
    ]


def _forward_pass(
    layers: Sequence[np.ndarray], features: np.ndarray, matmul=np.matmul
) -> list[np.ndarray]:
    activations = [features]
    for layer in layers:
        pre_activation = matmul(activations[-1], layer[:-1]) + layer[-1]
        activations.append(
            pre_activation if layer is layers[-1] else pre_activation.clip(0)
        )
    return activations


def _compute_gradient(
    layers: Sequence[np.ndarray], features: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    *activations, predictions = _forward_pass(layers, features)
    delta = (predictions - targets) / len(targets)
    gradients = []
    for layer, activation in zip(reversed(layers), reversed(activations)):
        gradients += [
            delta.sum(axis=0),
            (activation.T @ delta + WEIGHT_DECAY * layer[:-1] / len(targets)).ravel(),
        ]
        delta = delta @ layer[:-1].T * (activation > 0)
    return np.concatenate(gradients[::-1])


@dataclass(frozen=True)
class Network:
    """ReLU hidden layers and a linear output layer, each stored as a matrix with the bias in the last row."""

    layers: Sequence[np.ndarray]

    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``scores`` column computed from ``inputs``, without a shuffle."""

        def score_batch(features: pa.Array) -> pa.Array:
            # Unlike BLAS, einsum rounds a row the same way regardless of its position in the batch.
            matmul = partial(np.einsum, "ri,io->ro")
            return from_matrix(
                _forward_pass(
                    self.layers, to_feature_matrix(features).astype(float), matmul
                )[-1]
            )

        return df.withColumn(
            "scores", arrow_udf(score_batch, "array<double>")("inputs")
        )

    def gains(self) -> None:
        """Return None, since split gains only apply to tree models."""

    def save(self, spark: SparkSession, path: str) -> "Network":
        write_bytes(spark, f"{path}/layers.npy", serialize_arrays(*self.layers))
        return self

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Network":
        return cls(unpack(read_bytes(spark, f"{path}/layers.npy")))


@dataclass(frozen=True)
class _TrainingStep:
    """One round of local SGD on a block. The target is standardized as ``(target - centre) / spread``."""

    goal: TargetSpec
    seed: int
    settings: NetworkSettings
    held_out: int
    sizes: Sequence[int]
    centre: float
    spread: float

    def teach(
        self, state: np.ndarray, epochs: range, block_id: int, block: Block
    ) -> np.ndarray:
        """Evaluate the incoming weights on the block's validation rows, then train on the remaining rows.

        ``state`` holds Adam's step count, the weights and Adam's two moment estimates. Returns the sum of squared
        errors, the validation and training row counts, and the updated state multiplied by the training row count.
        """
        features, targets, _ = self.goal.examples(block, self.held_out)
        features = features.astype(float)
        targets = (targets - self.centre) / self.spread
        order = np.random.default_rng([self.seed, block_id]).permutation(len(features))
        val_indices, train_indices = np.split(
            order, [int(np.ceil(self.settings.held_back * (len(features) - 1)))]
        )
        state = state.copy()
        parameters, first_moment, second_moment = np.split(state[1:], 3)
        layers = _unflatten_layers(parameters, self.sizes)
        squared_error = (
            (_forward_pass(layers, features[val_indices])[-1] - targets[val_indices])
            ** 2
        ).sum()
        for epoch in epochs:
            shuffled = np.random.default_rng([self.seed, block_id, epoch]).permutation(
                train_indices
            )
            for start in range(0, len(shuffled), BATCH_ROWS):
                batch = shuffled[start : start + BATCH_ROWS]
                gradient = _compute_gradient(layers, features[batch], targets[batch])
                state[0] += 1
                first_moment += (1 - MOMENTUM) * (gradient - first_moment)
                second_moment += (1 - SMOOTHING) * (gradient**2 - second_moment)
                lr = (
                    self.settings.learning_rate
                    * np.sqrt(1 - SMOOTHING ** state[0])
                    / (1 - MOMENTUM ** state[0])
                )
                parameters -= lr * first_moment / (np.sqrt(second_moment) + 1e-8)
        return np.concatenate(
            [
                [squared_error, len(val_indices), len(train_indices)],
                len(train_indices) * state,
            ]
        )


class NetworkLearner:
    """Trains networks on a pool, which is partitioned into blocks once and reused across fits."""

    def __init__(self, pool: Pool, seed: int):
        if pool.goal.classes:
            raise ValueError("the network estimates a number; it cannot classify")
        self.pool = pool
        self.seed = seed
        self._blocks = Blocks.of(pool)

    def fit(self, settings: NetworkSettings, held_out: int = NO_FOLD) -> Network:
        """Train with early stopping and return the network with the lowest validation loss."""
        sizes = [self.pool.width, *settings.hidden, 1]
        stddev = (
            self.pool.rows.filter(col("fold") != held_out)
            .agg(stddev_pop("target").cast("float"))
            .first()[0]
        )
        step = _TrainingStep(
            self.pool.goal,
            self.seed,
            settings,
            held_out,
            sizes,
            self.pool.means[held_out],
            stddev or 1.0,
        )
        rng = np.random.default_rng(self.seed)
        best_params = np.concatenate(
            [
                rng.uniform(-1, 1, (i + 1) * o) * np.sqrt(6 / (i + o))
                for i, o in pairwise(sizes)
            ]
        )
        state = np.concatenate([[0.0], best_params, np.zeros(2 * len(best_params))])
        best_loss, last_improved_epoch = np.inf, 0
        for epoch in [
            *range(0, settings.max_epochs, EPOCHS_PER_SCAN),
            settings.max_epochs,
        ]:
            epochs = range(epoch, min(epoch + EPOCHS_PER_SCAN, settings.max_epochs))
            totals = self._blocks.add_up(partial(step.teach, state, epochs))
            val_loss = totals[0] / max(totals[1], 1)
            if val_loss < best_loss - settings.tolerance:
                last_improved_epoch = epoch
            if val_loss <= best_loss:
                best_loss = val_loss
                best_params = state[1 : 1 + len(best_params)].copy()
            if epoch - last_improved_epoch >= settings.patience:
                break
            state = totals[3:] / totals[2]
        layers = _unflatten_layers(best_params, sizes)
        layers[-1] *= step.spread
        layers[-1][-1] += step.centre
        return Network(layers)

    def fold_scores(self, candidates: Sequence[NetworkSettings]) -> list[list[float]]:
        return compute_fold_scores(self.pool, self.out_of_fold(candidates))

    def out_of_fold(self, candidates: Sequence[NetworkSettings]) -> DataFrame:
        return fit_per_fold(self, candidates)
