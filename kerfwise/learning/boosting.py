"""Histogram-based gradient-boosted trees, trained on all rows with one Spark job per round for any number of fits.

Each tree level requires a scan, so tree growth is pipelined: every scan starts a new tree, adds a level to those in
progress, and completes the oldest. Each split is optimal over all rows for the residuals at the time of its scan. A
tree's final splits and all its leaves use the residuals after all earlier trees, so each round is a true gradient
descent step; its upper splits use residuals that are up to ``depth - 1`` rounds stale. The first few trees change the
residuals too much for pipelining and are grown sequentially.

All candidates and folds of a hyperparameter search share these scans. Held-out rows are scored during training, so
one fit provides validation scores for every smaller round count and can be resumed if a later candidate needs more.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import batched
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from kerfwise.learning.bins import LAST_BIN, Bins
from kerfwise.learning.histograms import (
    SUM_BYTES,
    DenseHistograms,
    Splits,
    splitmix64_odd,
    round_to_fixed_point,
)
from kerfwise.learning.losses import Loss, build_loss, softmax
from kerfwise.learning.pool import NO_FOLD, Block, Pool, to_feature_matrix
from kerfwise.learning.scans import BinnedPool, Scanner
from kerfwise.operators.arrays import from_matrix, serialize_arrays, unpack
from kerfwise.operators.layout import union_all
from kerfwise.sources.files import read_bytes, write_bytes

# Depth is capped because trees are stored densely, with a slot for every possible node.
MAX_DEPTH = 12
# Minimum Hessian sum per leaf: one row for a regressor, a few uncertain rows for a classifier.
MIN_LEAF_WEIGHT = 1.0
# Checkpoint interval for row margins. Each scan adds the trees completed since the last checkpoint.
TREES_PER_CHECKPOINT = 24
MAX_CONCURRENT_TREES = 8
# A block's feature values for this many nodes fit in the CPU cache.
NODES_PER_BATCH = 8
# Down to this level, testing every row at every node is faster than looking up each row's own node.
FULL_SCAN_LEVELS = 6
# Number of initial trees grown sequentially before pipelining starts.
UNSTAGGERED_TREES = 4


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters. Each round fits one tree to a newly sampled ``row_share`` fraction of the rows."""

    rounds: int
    depth: int = 4
    learning_rate: float = 0.1
    row_share: float = 1.0

    def __post_init__(self):
        if not 1 <= self.depth <= MAX_DEPTH:
            raise ValueError(
                f"boosted trees have a depth from 1 to {MAX_DEPTH}, got {self.depth}"
            )


class Trees(NamedTuple):
    """Trees of equal depth, one per array row. Node 1 is the root, and node n has children 2n and 2n + 1.

    A row goes right if its value for the node's split feature (``inputs``) exceeds the threshold (``limits``).
    Each leaf holds one value per output.
    """

    inputs: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray

    def between(self, first: int, end: int) -> "Trees":
        return Trees(
            self.inputs[first:end], self.limits[first:end], self.leaves[first:end]
        )

    def children(self, matrix: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Route each row to its child node. ``nodes`` has shape (trees, rows), for the first ``len(nodes)`` trees."""
        flat_indices = nodes + np.arange(len(nodes))[:, None] * self.inputs.shape[1]
        values = matrix.take(
            self.inputs.take(flat_indices) + np.arange(0, matrix.size, matrix.shape[1])
        )
        return nodes + nodes + (values > self.limits.take(flat_indices))

    def margins(
        self, matrix: np.ndarray, columns: np.ndarray | None = None
    ) -> np.ndarray:
        """Sum each row's leaf values over all trees. Trees whose leaf indices pack into one byte share a lookup."""
        num_trees, num_leaves, num_outputs = self.leaves.shape
        depth = num_leaves.bit_length() - 1
        total = np.zeros((len(matrix), num_outputs))
        columns = matrix.T.copy() if columns is None else columns
        trees_per_lookup = max(8 // depth, 1)
        for first in range(0, num_trees, MAX_CONCURRENT_TREES):
            tree_batch = self.between(first, first + MAX_CONCURRENT_TREES)
            leaves_by_tree = zip(
                tree_batch.leaves.astype(float),
                tree_batch.reached(matrix, columns, depth) - num_leaves,
            )
            for (sums, codes), *others in batched(leaves_by_tree, trees_per_lookup):
                for leaves, leaf_indices in others:
                    sums = (sums[:, None] + leaves).reshape(-1, num_outputs)
                    codes = codes * num_leaves + leaf_indices
                total += sums.take(codes, axis=0)
        return total

    def reached(
        self, matrix: np.ndarray, columns: np.ndarray, levels: int
    ) -> np.ndarray:
        """Return each row's node at depth ``levels`` in each tree. ``columns`` is the transpose of ``matrix``."""
        if not levels:
            return np.ones((len(self.inputs), len(matrix)), np.uint8)
        nodes = self._swept(columns, min(levels, FULL_SCAN_LEVELS))
        for _ in range(FULL_SCAN_LEVELS, levels):
            nodes = self.children(matrix, nodes.astype(np.intp, copy=False))
        return nodes

    def _swept(self, columns: np.ndarray, levels: int) -> np.ndarray:
        """Return each row's node at depth ``levels``, tracking node membership with packed bitsets."""
        num_trees = len(self.inputs)
        num_rows = columns.shape[1]
        size = 1 << levels
        features = self.inputs[:, :size].ravel()
        thresholds = self.limits[:, :size].reshape(-1, 1)
        step = NODES_PER_BATCH
        masks = (
            columns.take(features[i : i + step], 0) > thresholds[i : i + step]
            for i in range(0, len(features), step)
        )
        exceeds = np.concatenate([np.packbits(mask, axis=1) for mask in masks]).reshape(
            num_trees, size, -1
        )
        membership = np.full_like(exceeds[:, :1], 0xFF)
        nodes = np.ones((num_trees, num_rows), np.uint8)
        for level in range(levels):
            right = membership & exceeds[:, 1 << level : 2 << level]
            nodes += nodes
            nodes += np.unpackbits(
                np.bitwise_or.reduce(right, axis=1), axis=1, count=num_rows
            )
            if level < levels - 1:
                membership = np.stack([membership ^ right, right], axis=2).reshape(
                    num_trees, 2 << level, -1
                )
        return nodes


@dataclass(frozen=True)
class BoostedTrees:
    """Fitted model that predicts probabilities for classification, or ``start + scale * margins`` for regression."""

    trees: Trees
    classifies: bool
    start: float
    scale: float
    input_gains: np.ndarray

    def score(self, rows: DataFrame) -> DataFrame:
        """Add a ``scores`` column from ``inputs`` without a shuffle. Model size depends only on the hyperparameters."""

        def predict_batch(features: pa.Array) -> pa.Array:
            margins = self.trees.margins(to_feature_matrix(features))
            return from_matrix(
                softmax(margins)
                if self.classifies
                else self.start + self.scale * margins
            )

        return rows.withColumn(
            "scores", arrow_udf(predict_batch, "array<double>")("inputs")
        )

    def gains(self) -> np.ndarray:
        return self.input_gains

    def save(self, spark: SparkSession, folder: str) -> Self:
        link_params = np.array([self.classifies, self.start, self.scale])
        write_bytes(
            spark,
            f"{folder}/trees.npy",
            serialize_arrays(*self.trees, link_params, self.input_gains),
        )
        return self

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        *trees, (is_classifier, base_score, scale), gains = unpack(
            read_bytes(spark, f"{folder}/trees.npy")
        )
        return cls(Trees(*trees), bool(is_classifier), base_score, scale, gains)


class BoostingLearner:
    """Trains boosted trees on a pool. Fits are cached and reused by candidates that differ only in ``rounds``."""

    def __init__(self, pool: Pool, seed: int):
        self.pool, self.seed = pool, seed
        self._fits: dict[tuple[BoostingSettings, int], _Fit] = {}

    def fit(self, settings: BoostingSettings, held_out: int = NO_FOLD) -> BoostedTrees:
        ((fit,),) = self._grown([settings], [held_out])
        return fit.model(settings.rounds, self._binned.bins)

    def fold_scores(self, candidates: Sequence[BoostingSettings]) -> list[list[float]]:
        candidate_fits = self._grown(candidates, self.pool.folds)
        return [
            [fit.scores[candidate.rounds] for fit in fits]
            for candidate, fits in zip(candidates, candidate_fits)
        ]

    def out_of_fold(self, candidates: Sequence[BoostingSettings]) -> DataFrame:
        def score_fold(candidate_idx: int, fold: int) -> DataFrame:
            scored_df = self.fit(candidates[candidate_idx], fold).score(
                self.pool.rows.filter(col("fold") == fold)
            )
            return scored_df.selectExpr(f"{candidate_idx} AS candidate", "id", "scores")

        self._grown(candidates, self.pool.folds)
        return union_all(
            score_fold(i, fold)
            for i in range(len(candidates))
            for fold in self.pool.folds
        )

    @cached_property
    def _binned(self) -> BinnedPool:
        return BinnedPool.of(self.pool)

    def _grown(
        self, candidates: Sequence[BoostingSettings], folds: Sequence[int]
    ) -> list[list["_Fit"]]:
        """Return one fit per candidate and held-out fold, trained for at least the candidate's rounds."""
        candidate_fits = [
            [self._fit_of(candidate, fold) for fold in folds]
            for candidate in candidates
        ]
        if pending := [fit for fit in self._fits.values() if not fit.is_done]:
            self._boost(dict(enumerate(pending)))
        return candidate_fits

    def _fit_of(self, settings: BoostingSettings, held_out: int) -> "_Fit":
        key = replace(settings, rounds=0), held_out
        if key not in self._fits:
            loss = build_loss(self.pool, held_out)
            self._fits[key] = _Fit(
                _FitConfig(*key, loss, self._binned.bins.bits, self.seed)
            )
        self._fits[key].plan(settings.rounds)
        return self._fits[key]

    def _boost(self, active_fits: Mapping[int, "_Fit"]) -> None:
        configs = [fit.course for fit in active_fits.values()]
        scan_costs = [
            self.pool.sizes[config.held_out] * self.pool.width * config.settings.depth
            for config in configs
        ]
        checkpointed = dict.fromkeys(active_fits, 0)
        num_cells = (
            self.pool.width
            << self._binned.bins.bits
            << max(config.settings.depth for config in configs)
        )
        with Scanner(
            self._binned,
            scan_costs,
            SUM_BYTES * (self.pool.goal.outputs + 1) * num_cells,
        ) as scanner:
            while active_fits := {
                fit_id: fit for fit_id, fit in active_fits.items() if not fit.is_done
            }:
                if any(
                    fit.finished - checkpointed[fit_id] >= TREES_PER_CHECKPOINT
                    for fit_id, fit in active_fits.items()
                ):
                    scanner.update(
                        {
                            fit_id: fit.question(checkpointed[fit_id]).margins
                            for fit_id, fit in active_fits.items()
                        }
                    )
                    checkpointed = {
                        fit_id: fit.finished for fit_id, fit in active_fits.items()
                    }
                queries = {
                    fit_id: fit.question(checkpointed[fit_id])
                    for fit_id, fit in active_fits.items()
                }
                for fit_id, result in scanner.scan(queries).items():
                    active_fits[fit_id].advance(result)


class _FitConfig(NamedTuple):
    """Configuration that determines a fit's trees, independent of the number of rounds."""

    settings: BoostingSettings
    held_out: int
    loss: Loss
    bits: int
    seed: int


@dataclass(frozen=True)
class _Tally:
    """Scan accumulator: open-node histograms, sums for the oldest tree's ``closed`` nodes, and held-out ``errors``."""

    histograms: DenseHistograms
    closed: np.ndarray
    errors: np.ndarray

    def __add__(self, other: "_Tally") -> "_Tally":
        return _Tally(
            self.histograms + other.histograms,
            self.closed + other.closed,
            self.errors + other.errors,
        )


class _ScanResult(NamedTuple):
    splits: Splits
    oldest: np.ndarray
    score: float


class _BoostingQuery(NamedTuple):
    """Scan input: trees not yet checkpointed, plus the ``growing`` trees from index ``first`` and their open nodes.

    The oldest growing tree is at ``level`` and each later one is a level shallower, so a node id identifies its tree.
    """

    course: _FitConfig
    unstored: Trees
    first: int
    level: int
    growing: Trees
    is_open: np.ndarray

    def margins(
        self,
        block: Block,
        base_margins: np.ndarray | None,
        columns: np.ndarray | None = None,
    ) -> np.ndarray:
        return self.unstored.margins(block.inputs, columns) + (
            0 if base_margins is None else base_margins
        )

    def add_block(
        self, acc: _Tally | None, block: Block, base_margins: np.ndarray | None
    ) -> _Tally:
        settings, held_out, loss, bits, seed = self.course
        train_mask = block.folds != held_out
        columns = block.columns()
        margins = self.margins(block, base_margins, columns)
        sample_mask = train_mask
        grad_stats = round_to_fixed_point(loss.descent(margins, block.targets))
        held_out_rows = np.flatnonzero(~train_mask)
        open_nodes = self._open_nodes()
        node_to_index = np.full(1 << settings.depth, -1, np.int16)
        indices_by_tree = []
        node_to_index[open_nodes] = range(len(open_nodes))
        for tree_idx, hash_key in enumerate(
            splitmix64_odd(self.first + np.arange(len(self.is_open)) + (seed << 20))
        ):
            (nodes,) = self.growing.between(tree_idx, tree_idx + 1).reached(
                block.inputs, columns, self.level - tree_idx
            )
            if settings.row_share < 1:
                sample_mask = train_mask & (
                    hash_key * block.ids.view(np.uint64) >> 32
                    < int(settings.row_share * 2**32)
                )
            # Node id 0 is unused, so unsampled rows map to index -1 and are excluded from the histograms.
            indices_by_tree.append(node_to_index.take(nodes * sample_mask))
            if not tree_idx:
                closed_rows = np.flatnonzero(sample_mask & (indices_by_tree[0] < 0))
                closed_sums = np.stack(
                    [
                        np.bincount(
                            nodes[closed_rows], stat[closed_rows], len(node_to_index)
                        )
                        for stat in grad_stats
                    ]
                )
        acc = acc or _Tally(
            DenseHistograms(len(open_nodes), len(columns), len(grad_stats), bits), 0, 0
        )
        acc.histograms.tally_trees(indices_by_tree[::-1], columns, grad_stats)
        errors = loss.errors(
            margins.take(held_out_rows, axis=0), block.targets.take(held_out_rows)
        )
        return _Tally(acc.histograms, acc.closed + closed_sums, acc.errors + errors)

    def decide(self, acc: _Tally) -> _ScanResult:
        splits = (
            acc.histograms.occupied()
            .best_splits(self.course.loss.outputs, MIN_LEAF_WEIGHT)
            .useful()
        )
        splits = splits._replace(nodes=self._open_nodes()[splits.nodes])
        node_sums = acc.closed.astype(float)
        in_oldest_tree = self._open_nodes() >> self.level == 1
        node_sums[:, self._open_nodes()[in_oldest_tree]] = acc.histograms.by_node()[
            :, in_oldest_tree
        ]
        return _ScanResult(splits, node_sums, self.course.loss.score(acc.errors))

    def _open_nodes(self) -> np.ndarray:
        """Return the sorted ids of the nodes that this scan may split."""
        tree_indices, nodes = np.nonzero(self.is_open)
        return np.sort(nodes[nodes >> self.level - tree_indices == 1])


class _Fit:
    """Training state for one configuration: trees, leaf weights and held-out ``scores`` keyed by round count."""

    def __init__(self, config: _FitConfig):
        self.course = config
        self.scores = {}
        self.finished = 0
        self._depth = config.settings.depth
        self._rounds = 0
        self._begun = 1
        self._level = 0
        shape = 0, 1 << self._depth
        leaves = np.zeros((*shape, config.loss.outputs), np.float32)
        self._trees = Trees(
            np.zeros(shape, np.int16), np.zeros(shape, np.uint8), leaves
        )
        self._is_open = np.zeros(shape, bool)
        self._weights = np.zeros(shape)

    @property
    def is_done(self) -> bool:
        return self._rounds in self.scores

    def plan(self, rounds: int) -> None:
        """Allocate space for ``rounds`` trees, plus the pipelined trees started before the last round is scored."""

        def pad(array: np.ndarray, fill_value: int) -> np.ndarray:
            return np.concatenate(
                [
                    array,
                    np.full((num_new_trees, *array.shape[1:]), fill_value, array.dtype),
                ]
            )

        self._rounds = max(self._rounds, rounds)
        num_new_trees = self._rounds + self._depth - len(self._is_open)
        self._trees = Trees(*map(pad, self._trees, (0, LAST_BIN, 0)))
        self._is_open, self._weights = pad(self._is_open, False), pad(self._weights, 0)
        self._is_open[:, 1] = True

    def question(self, num_checkpointed: int) -> _BoostingQuery:
        """Build the query for the next scan, given the number of trees included in the checkpointed margins."""
        first, end = self.finished, self._begun
        uncheckpointed = self._trees.between(num_checkpointed, first)
        growing = self._trees.between(first, end)
        return _BoostingQuery(
            self.course,
            uncheckpointed,
            first,
            self._level,
            growing,
            self._is_open[first:end],
        )

    def advance(self, result: _ScanResult) -> None:
        splits = result.splits
        num_leaves = 1 << self._depth
        trees = self.finished + self._level - np.log2(splits.nodes).astype(int)
        (
            self._trees.inputs[trees, splits.nodes],
            self._trees.limits[trees, splits.nodes],
        ) = (splits.slots, splits.limits)
        for side, weights in enumerate(
            [splits.left[-1], splits.whole[-1] - splits.left[-1]]
        ):
            can_split = (splits.nodes < num_leaves // 2) & (
                weights >= 2 * MIN_LEAF_WEIGHT
            )
            self._is_open[trees[can_split], 2 * splits.nodes[can_split] + side] = True
        self.scores[self.finished] = result.score
        self._level += 1
        if self._level == self._depth:
            self._set_leaves(splits, result.oldest)
            self.finished += 1
            self._level = self._begun - self.finished
        if self.finished >= min(self._begun, UNSTAGGERED_TREES):
            self._begun += 1

    def _set_leaves(self, splits: Splits, node_sums: np.ndarray) -> None:
        """Set the oldest tree's leaf values with a Newton step. All rows of an unsplit node go left."""
        left = node_sums.copy()
        left[:, splits.nodes] = splits.left
        *neg_gradients, weights = np.stack([left, node_sums - left], axis=2).reshape(
            len(node_sums), -1
        )[:, 1 << self._depth :]
        newton_steps = np.transpose(
            neg_gradients / np.maximum(weights, MIN_LEAF_WEIGHT)
        )
        self._trees.leaves[self.finished] = round_to_fixed_point(
            self.course.settings.learning_rate * newton_steps
        )
        self._weights[self.finished] = weights

    def model(self, rounds: int, bins: Bins) -> BoostedTrees:
        trees = self._trees.between(0, rounds)
        loss = self.course.loss
        gains = _compute_feature_gains(trees, self._weights[:rounds], len(bins.edges))
        unbinned = trees._replace(limits=bins.edges[trees.inputs, trees.limits])
        return BoostedTrees(unbinned, loss.classifies, loss.start, loss.scale, gains)


def _compute_feature_gains(
    trees: Trees, weights: np.ndarray, num_features: int
) -> np.ndarray:
    """Sum split gains per feature, bottom-up. A split's gain is its squared-error reduction when its tree was added."""
    gains = np.zeros(num_features)
    means = trees.leaves.astype(float)
    weights = weights[..., None]
    while level_size := means.shape[1] // 2:
        left = weights[:, ::2]
        right = weights[:, 1::2]
        mean_diff = means[:, 1::2] - means[:, ::2]
        weights = left + right
        right_fraction = right / np.maximum(weights, MIN_LEAF_WEIGHT)
        split_gains = (left * right_fraction * mean_diff**2).sum(axis=2)
        gains += np.bincount(
            trees.inputs[:, level_size : 2 * level_size].ravel(),
            split_gains.ravel(),
            num_features,
        )
        means = means[:, ::2] + right_fraction * mean_diff
    return gains
