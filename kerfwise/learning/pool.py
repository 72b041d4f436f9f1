"""The training dataset and the bounded-size blocks in which tasks process it."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    element_at,
    expr,
    lit,
    pmod,
    xxhash64,
)

from kerfwise.operators.arrays import (
    from_matrix,
    serialize_arrays,
    to_matrix,
    to_numpy,
    unpack,
)
from kerfwise.operators.layout import collect_bounded, materialize
from kerfwise.operators.splits import assign_folds, compute_class_weights
from kerfwise.session import ship_package

# Sentinel held-out fold that means "train on all rows".
NO_FOLD = -1
# Sentinel for a missing feature. Cutting parameters are never negative, so trees can distinguish it from real values.
MISSING_VALUE = -1.0
# Approximate per-task limits on rows and feature values, whichever is reached first. Every task contributes to a fit.
BLOCK_ROWS = 1 << 14
BLOCK_VALUES = 1 << 20
TRANSPOSE_CHUNK_VALUES = 1 << 18

_SUMMARY_EXPRS = (
    "count(*) AS size",
    "sum(target) AS total",
    "min(target) AS lowest",
    "max(target) AS highest",
    "max(size(inputs)) AS width",
    "bit_xor(xxhash64(id, inputs, target, fold)) AS digest",
)


def to_single_precision(features_col: str) -> Column:
    """Cast features to the single precision learners use, which masks rounding noise between training and serving."""
    return col(features_col).cast("array<float>")


def to_feature_matrix(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow feature column to a NumPy matrix, filling missing values with ``MISSING_VALUE``."""
    return np.nan_to_num(to_matrix(features), nan=MISSING_VALUE)


def scores_to_prediction(scores: Column, classes: Sequence[int]) -> Column:
    """Return the most probable class, or the regression estimate if ``classes`` is empty."""
    if not classes:
        return scores[0]
    return element_at(
        lit(list(classes)), array_position(scores, array_max(scores)).cast("int")
    )


class Block(NamedTuple):
    """A batch of pool rows within a task, sorted by ID so that their order is deterministic."""

    ids: np.ndarray
    inputs: np.ndarray
    targets: np.ndarray
    folds: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "Block":
        table = table.sort_by("id")
        return cls(
            to_numpy(table["id"]),
            to_feature_matrix(table["inputs"]),
            to_numpy(table["target"]),
            to_numpy(table["fold"]),
        )

    def take(self, indices: np.ndarray) -> "Block":
        return Block(*(field.take(indices, axis=0) for field in self))

    def columns(self) -> np.ndarray:
        """Return one contiguous row per feature, transposing in chunks that fit in the CPU cache."""
        columns = np.empty(self.inputs.shape[::-1], self.inputs.dtype)
        chunk_rows = math.ceil(TRANSPOSE_CHUNK_VALUES / len(columns))
        for start in range(0, len(self.ids), chunk_rows):
            columns[:, start : start + chunk_rows] = self.inputs[
                start : start + chunk_rows
            ].T
        return columns


@dataclass(frozen=True)
class TargetSpec:
    """A regression or classification target. Class weights are balanced separately for each held-out fold."""

    classes: tuple[int, ...]
    class_weights: Mapping[int, Mapping[int, float]]
    lowest: float
    highest: float

    @property
    def span(self) -> float:
        """The target range (1.0 if the target is constant), which trees use to scale regression targets."""
        return self.highest - self.lowest or 1.0

    @property
    def outputs(self) -> int:
        return len(self.classes) or 1

    def examples(
        self, block: Block, held_out: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return features, targets (one-hot for classification) and weights, excluding the ``held_out`` fold."""
        train_mask = block.folds != held_out
        features = block.inputs[train_mask]
        targets = block.targets[train_mask, None]
        if not self.classes:
            return features, targets, np.ones(len(targets))
        one_hot = (targets == self.classes).astype(float)
        return (
            features,
            one_hot,
            one_hot
            @ [self.class_weights[held_out].get(label, 0) for label in self.classes],
        )


@dataclass(frozen=True)
class Pool:
    """A materialized training set of ``id``, ``inputs``, ``target`` and ``fold``, with its summary statistics.

    ``sizes`` and ``means`` map each held-out fold to the row count and mean target of the remaining rows. ``digest``
    is a checksum over all rows.
    """

    rows: DataFrame
    goal: TargetSpec
    width: int
    sizes: Mapping[int, int]
    means: Mapping[int, float]
    digest: int
    block_rows: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: Sequence[str],
        target_col: str,
        is_classification: bool,
        seed: int,
        folds: int = 0,
    ) -> "Pool":
        """Build a pool from a DataFrame with an ``inputs`` array column. Folds are stratified for classification."""
        df = df.filter(col(target_col).isNotNull())
        ship_package(df.sparkSession)
        if folds:
            df = assign_folds(
                df, key, target_col if is_classification else None, folds, seed
            )
        pool_df = materialize(
            df.select(
                cls.row_id(key),
                to_single_precision("inputs").alias("inputs"),
                col(target_col).cast("double").alias("target"),
                (col("fold") if folds else lit(0)).alias("fold"),
            )
        )
        label_col = expr("int(target) AS label" if is_classification else "0 AS label")
        strata = sorted(
            collect_bounded(
                pool_df.groupBy("fold", label_col).agg(*map(expr, _SUMMARY_EXPRS))
            )
        )
        if not strata:
            raise ValueError("there are no rows to learn from")
        sizes, means, weights = {}, {}, {}
        for held_out in [NO_FOLD, *sorted({stratum.fold for stratum in strata})]:
            if train := [stratum for stratum in strata if stratum.fold != held_out]:
                sizes[held_out] = sum(stratum.size for stratum in train)
                means[held_out] = float(
                    np.float32(
                        sum(stratum.total for stratum in train) / sizes[held_out]
                    )
                )
                counts = {
                    label: sum(s.size for s in train if s.label == label)
                    for label in {s.label for s in train}
                }
                weights[held_out] = compute_class_weights(counts)
        bounds = min(stratum.lowest for stratum in strata), max(
            stratum.highest for stratum in strata
        )
        target_spec = TargetSpec(
            tuple(sorted(weights[NO_FOLD])) if is_classification else (),
            weights,
            *bounds,
        )
        width = strata[0].width
        digest = sum(stratum.digest for stratum in strata)
        return cls(
            pool_df,
            target_spec,
            width,
            sizes,
            means,
            digest,
            min(BLOCK_ROWS, BLOCK_VALUES // width),
        )

    @staticmethod
    def row_id(key: Sequence[str]) -> Column:
        """Hash the key columns into an ID used to assign rows to blocks and to sort them within each block."""
        return xxhash64(*key).alias("id")

    @property
    def folds(self) -> list[int]:
        """The folds that can be held out: those with non-empty validation and training sets."""
        folds = [fold for fold in self.sizes if fold != NO_FOLD]
        if not folds:
            raise ValueError("there are too few rows for cross-validation")
        return folds


@dataclass(frozen=True)
class Blocks:
    """A pool hash-partitioned into numbered blocks, for learners that scan it repeatedly."""

    table: DataFrame
    count: int

    @classmethod
    def of(
        cls, pool: Pool, encode: Callable[[np.ndarray], np.ndarray] = np.asarray
    ) -> "Blocks":
        """Materialize the blocks, applying ``encode`` to each block's feature matrix."""

        def serialize_block(key: tuple, table: pa.Table) -> pa.Table:
            block = Block.of(table)
            return pa.table(
                {
                    "number": [key[0].as_py()],
                    "block": [
                        serialize_arrays(*block._replace(inputs=encode(block.inputs)))
                    ],
                }
            )

        num_blocks = math.ceil(pool.sizes[NO_FOLD] / pool.block_rows)
        grouped = pool.rows.withColumn("number", pmod("id", lit(num_blocks))).groupBy(
            "number"
        )
        return cls(
            materialize(
                grouped.applyInArrow(serialize_block, "number bigint, block binary")
            ),
            num_blocks,
        )

    def add_up(self, map_fn: Callable[[int, Block], np.ndarray]) -> np.ndarray:
        """Sum the vectors ``map_fn(block_id, block)`` over all blocks. Stateless, so failed tasks are safe to retry."""

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                total = sum(
                    map_fn(row["number"], Block(*unpack(row["block"])))
                    for row in batch.to_pylist()
                )
                yield pa.record_batch({"vector": from_matrix(total[None])})

        partial_sums_df = self.table.mapInArrow(
            compute_partial_sums, "vector array<double>"
        )
        total = partial_sums_df.agg(
            vector_to_array(Summarizer.sum(array_to_vector("vector")))
        ).first()[0]
        # Round off the low-order bits: they depend on summation order, and further training would amplify them.
        return np.float32(total).astype(float)
