"""Split finding for small regression tree nodes using presorted attribute lists, as in SPRINT.

In a small node, nearly every row falls in its own bin. Histograms then provide no compression, and finding their
non-empty cells requires a sort at every level. Presorted lists stay sorted when partitioned and yield the same splits.
"""

from typing import NamedTuple

import numpy as np

from kerfwise.learning.bins import MAX_BITS
from kerfwise.learning.histograms import Splits, hash_feature_priorities

_POSITION_BITS = 40


class OrderedExamples(NamedTuple):
    """Presorted attribute lists: one row of ``entries`` per feature, sorted by node and bin.

    Each entry packs an example index with its bin in the low bits. ``lengths`` holds each node's example count, which
    is never 0. The per-example ``amounts`` and per-node ``sums`` are complex numbers: the real part is the weighted
    target and the imaginary part is the weight.
    """

    entries: np.ndarray
    lengths: np.ndarray
    amounts: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(
        cls, node_ids: np.ndarray, bins: np.ndarray, stats: np.ndarray
    ) -> "OrderedExamples":
        """Build the sorted lists. Each example has a zero-based node ID, a row of ``bins`` and a ``stats`` column."""
        lengths = np.bincount(node_ids)
        columns = bins.T.copy()
        sort_keys = (node_ids << MAX_BITS).astype(
            np.min_scalar_type(len(lengths) << MAX_BITS)
        ) | columns
        order = np.argsort(sort_keys, kind="stable")
        entries = order << MAX_BITS | np.stack(list(map(np.take, columns, order)))
        sums = np.bincount(node_ids, stats[0]) + 1j * np.bincount(node_ids, stats[1])
        downcast_entries = entries.astype(np.min_scalar_type(len(node_ids) << MAX_BITS))
        return cls(downcast_entries, lengths, stats[0] + 1j * stats[1], sums)

    def best_splits(
        self, node_keys: np.ndarray, subsets: np.ndarray | None, min_size: int
    ) -> tuple[Splits, np.ndarray]:
        """Return each node's best split, if its gain is positive, and the example count of each left child.

        The splits match those of the histogram method, and their slots are feature indices. Each node has a key in
        ``node_keys`` and a row of candidate features in ``subsets``. If ``subsets`` is None, all features are used.
        """
        entries = self.entries
        num_rows = self.entries.shape[1]
        num_nodes = len(self.lengths)
        if subsets is not None:
            entries = self._of_inputs(subsets.T)
        bins = entries.astype(np.uint8).ravel()
        is_cut = np.zeros(entries.shape, bool)
        is_inner = np.ones(num_rows, bool)
        is_inner[self.lengths.cumsum() - 1] = False
        np.not_equal(bins[1:], bins[:-1], out=is_cut.ravel()[:-1])
        cut_points = np.flatnonzero(is_cut & is_inner)
        node_ids = np.tile(
            np.arange(num_nodes).repeat(self.lengths), len(entries)
        ).take(cut_points)
        prefix_sums = self.amounts.take(entries >> MAX_BITS)
        left_sums = prefix_sums.cumsum(axis=1, out=prefix_sums).take(cut_points)
        left_sums -= (self.sums.cumsum() - self.sums).take(node_ids)

        left_weights = left_sums.imag.copy()
        right_weights = self.sums.imag.take(node_ids) - left_weights
        gains = np.square(
            left_sums.real
            - (self.sums.real / self.sums.imag).take(node_ids) * left_weights
        )
        gains /= left_weights * right_weights
        if min_size > 1:
            gains *= np.minimum(left_weights, right_weights) >= min_size
        best_gains = np.zeros(num_nodes)
        np.maximum.at(best_gains, node_ids, gains)
        ties = np.flatnonzero(
            gains == np.where(best_gains > 0, best_gains, -1).take(node_ids)
        )

        tie_nodes = node_ids.take(ties)
        positions = cut_points.take(ties)
        features = (
            positions // num_rows
            if subsets is None
            else subsets[tie_nodes, positions // num_rows]
        )
        ranks = hash_feature_priorities(node_keys.take(tie_nodes), features).view(
            np.int64
        ) << _POSITION_BITS | np.arange(len(ties))
        min_ranks = np.full(num_nodes, np.iinfo(np.int64).max)
        split_nodes = np.flatnonzero(best_gains > 0)
        np.minimum.at(min_ranks, tie_nodes, ranks)
        selected = min_ranks.take(split_nodes) & (1 << _POSITION_BITS) - 1
        positions = positions.take(selected)
        totals = self.sums.take(split_nodes)
        thresholds = (
            (bins.take(positions).astype(np.intp) + bins.take(positions + 1) - 1) >> 1
        ).astype(np.uint8)
        sums = (
            packed.view(float).reshape(-1, 2).T
            for packed in (left_sums.take(ties.take(selected)), totals)
        )
        splits = Splits(
            split_nodes,
            features.take(selected),
            thresholds,
            best_gains.take(split_nodes) * totals.imag,
            *sums
        )
        return splits, positions % num_rows + 1 - (
            self.lengths.cumsum() - self.lengths
        ).take(split_nodes)

    def divided(
        self, splits: Splits, left_counts: np.ndarray, is_active: np.ndarray
    ) -> "OrderedExamples":
        """Partition the lists into child nodes, with all left children before the right children.

        Only children selected by ``is_active``, which is indexed by side and split, are kept.
        """
        count = len(self.lengths)
        features = np.zeros(count, np.intp)
        lengths = np.zeros((2, count), np.intp)
        sides = np.zeros((2, count), np.uint8)
        features[splits.nodes], lengths[0, splits.nodes] = splits.slots, left_counts
        lengths[1], sides[:, splits.nodes] = self.lengths - lengths[0], is_active * [
            [1],
            [2],
        ]
        example_sides = np.empty(len(self.amounts), np.uint8)
        example_sides.put(
            self._of_inputs(features) >> MAX_BITS, sides.T.repeat(lengths.T.ravel())
        )
        entry_sides = example_sides.take(self.entries >> MAX_BITS).ravel()
        child_entries = [
            self.entries.compress(entry_sides == side).reshape(len(self.entries), -1)
            for side in (1, 2)
        ]
        targets, weights = np.hstack(
            [splits.left, splits.whole - splits.left]
        ).compress(is_active.ravel(), axis=1)
        return OrderedExamples(
            np.hstack(child_entries),
            lengths[sides > 0],
            self.amounts,
            targets + 1j * weights,
        )

    def _of_inputs(self, features: np.ndarray) -> np.ndarray:
        """Gather each node's entries for its feature. ``features`` is one index per node, or several such rows."""
        num_rows = self.entries.shape[1]
        return self.entries.take(
            (features * num_rows).repeat(self.lengths, axis=-1) + np.arange(num_rows)
        )
