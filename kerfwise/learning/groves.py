"""Histogram-based training of a batch of random forest trees: aggregate row blocks per node, then split the nodes.

All randomness comes from hashing a tree index, node path or row id, and all sums are exact. A tree is therefore
independent of task assignment and batching, and truncating it gives the same tree as training to a smaller depth.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from itertools import compress, pairwise
from operator import add
from typing import NamedTuple

import numpy as np

from kerfwise.learning.histograms import (
    Histograms,
    hash_feature_priorities,
    splitmix64_odd,
    round_to_fixed_point,
)
from kerfwise.learning.ordered import OrderedExamples
from kerfwise.learning.pool import Block, TargetSpec

# Effective depth cap. Deeper nodes add almost nothing, regardless of the row count.
UNLIMITED_DEPTH = 30
# Approximate number of values a task processes per batch, regardless of how many rows it holds.
WORKING_VALUES = 1 << 17
# A node with this fraction of WORKING_VALUES is large enough to aggregate on its own.
LARGE_SHARE = 1 / 8
# Row count at which it becomes faster to aggregate a large node one feature at a time.
MIN_COLUMN_ROWS = 1 << 10
# Presorting by every feature pays off when at least this fraction of the features are split candidates at each node.
MIN_PRESORTED_FRACTION = 1 / 4
# Partitions stay balanced when each pending node holds at most this fraction of a partition's rows.
PENDING_NODE_FRACTION = 1 / 4

# Poisson(1) lookup table mapping the top bits of a row's hash to its count in a tree's bootstrap sample.
_RANDOM_BITS = 12
_POISSON_CDF = np.cumsum([1 / math.e / math.factorial(count) for count in range(8)])
_POISSON_COUNT_TABLE = np.searchsorted(
    _POISSON_CDF * (1 << _RANDOM_BITS), np.arange(1 << _RANDOM_BITS) + 0.5
).astype(np.uint8)

# A pending node is a leaf that may still be split. Its key is a hash of its path from the root.
_PENDING_NODE_DTYPE = np.dtype(
    [("node", np.intp), ("key", np.uint64), ("depth", np.intp), ("size", float)]
)


class Nodes(NamedTuple):
    """Node arrays for a batch of trees, roots first. ``children`` holds the left child's index, or 0 for a leaf.

    A row goes to the right child (left + 1) if its feature value exceeds the threshold in ``limits``. ``values`` holds
    each node's prediction: the weighted class proportions, or the min-max scaled mean target.
    """

    inputs: np.ndarray
    limits: np.ndarray
    children: np.ndarray
    values: np.ndarray

    def with_leaves(self, values: np.ndarray) -> "Nodes":
        zero_fields = (np.zeros(len(values), field.dtype) for field in self[:-1])
        return Nodes(
            *map(
                np.concatenate,
                zip(self, [*zero_fields, np.float32(round_to_fixed_point(values))]),
            )
        )

    def leading_to(self, wanted: np.ndarray) -> tuple["Nodes", np.ndarray]:
        """Prune subtrees with no ``wanted`` node. Return the remaining nodes and an old-to-new index mapping."""
        is_needed = wanted.copy()
        is_internal = np.zeros(len(wanted), bool)
        for parents in reversed(self._parents_by_level()):
            is_internal[parents] = (
                is_needed[self.children[parents]]
                | is_needed[self.children[parents] + 1]
            )
            is_needed[parents] |= is_internal[parents]
        keep = np.ones(len(wanted), bool)
        pruned = self.children[~is_internal & (self.children > 0)]
        keep[pruned] = keep[pruned + 1] = False
        new_ids = np.cumsum(keep, dtype=np.int32) - 1
        return (
            Nodes(
                *(
                    field[keep]
                    for field in self._replace(
                        children=new_ids[self.children] * is_internal
                    )
                )
            ),
            new_ids,
        )

    def positions(self) -> np.ndarray:
        """Return sort keys that order the leaves by tree, then from left to right."""
        positions = np.arange(len(self.children), dtype=float)
        for level, parents in enumerate(self._parents_by_level(), start=1):
            positions[self.children[parents]] = positions[parents]
            positions[self.children[parents] + 1] = positions[parents] + 0.5**level
        return positions

    def _parents_by_level(self) -> list[np.ndarray]:
        levels = []
        nodes = np.arange(
            self.children.min(where=self.children > 0, initial=len(self.children))
        )
        while len(parents := nodes[self.children[nodes] > 0]):
            levels.append(parents)
            nodes = np.concatenate([self.children[parents], self.children[parents] + 1])
        return levels

    def descend(
        self, matrix: np.ndarray, rows: np.ndarray, nodes: np.ndarray, levels: int
    ) -> np.ndarray:
        """Route ``rows`` of the feature matrix at most ``levels`` down from ``nodes`` and return the nodes reached."""
        nodes, active = nodes.copy(), np.flatnonzero(self.children.take(nodes))
        current, offsets = nodes.take(active), rows.take(active) * matrix.shape[1]
        left = self.children.take(current)
        while levels and len(active):
            goes_right = matrix.take(
                offsets + self.inputs.take(current)
            ) > self.limits.take(current)
            current, levels = (
                np.maximum(current, left + goes_right * (left > 0)),
                levels - 1,
            )
            left = self.children.take(current)
            # Rows that reach a leaf stay there, so filtering them out only pays off once there are many.
            if 4 * np.count_nonzero(left) < 3 * len(left):
                nodes[active], remaining = current, np.flatnonzero(left > 0)
                active, current, offsets, left = (
                    values.take(remaining)
                    for values in (active, current, offsets, left)
                )
        nodes[active] = current
        return nodes

    def votes(
        self, matrix: np.ndarray, trees: int, depths: Sequence[int]
    ) -> Iterator[tuple]:
        """Predict each row with the first ``trees`` trees, truncated at each of the ascending ``depths``.

        Yields the depth, a batch of tree indices, and their predictions by tree and row. Empty trees are skipped.
        """
        tree_ids = np.flatnonzero(
            (self.children[:trees] > 0) | self.values[:trees].any(axis=1)
        )
        batch_size = math.ceil(WORKING_VALUES / len(matrix))
        for batch in (
            tree_ids[start : start + batch_size]
            for start in range(0, len(tree_ids), batch_size)
        ):
            nodes = batch.repeat(len(matrix))
            rows = np.tile(np.arange(len(matrix)), len(batch))
            for prev_depth, depth in pairwise([0, *depths]):
                nodes = self.descend(matrix, rows, nodes, depth - prev_depth)
                yield depth, batch, self.values.take(nodes, axis=0).reshape(
                    len(batch), len(matrix), -1
                )


class TreeConfig(NamedTuple):
    """Training settings for a tree. ``offered`` is the number of candidate features per node."""

    held_out: int
    depth: int
    min_leaf: int
    offered: int


class BaggedRows(NamedTuple):
    """Sampled ``rows`` of a block, with their bootstrap counts (``times``) and current ``nodes``."""

    rows: np.ndarray
    times: np.ndarray
    nodes: np.ndarray


class _NodeSample(NamedTuple):
    """The sampled rows at one ``node``, with their ``sums`` by statistic, feature and bin if already computed."""

    node: int
    rows: np.ndarray
    times: np.ndarray
    sums: np.ndarray | None = None


@dataclass(frozen=True)
class Grove:
    """A batch of consecutively numbered trees, with their pending nodes (``buds``) and split ``gains`` per feature."""

    planting: TreeConfig
    goal: TargetSpec
    bits: int
    numbers: range
    root_keys: np.ndarray
    nodes: Nodes
    buds: np.ndarray
    gains: np.ndarray

    @classmethod
    def sown(
        cls,
        config: TreeConfig,
        target_spec: TargetSpec,
        prior: np.ndarray,
        num_features: int,
        bits: int,
        numbers: range,
        seed: int,
    ):
        """Create root-only trees. A root keeps the ``prior`` if its sample is empty, as can happen with few rows."""
        pending = np.zeros(len(numbers), _PENDING_NODE_DTYPE)
        pending["node"], pending["key"], pending["size"] = (
            range(len(numbers)),
            splitmix64_odd(np.add(numbers, seed << 20)),
            np.inf,
        )
        empty = Nodes(
            *(np.zeros(0, dtype) for dtype in (np.int16, np.uint8, np.int32)),
            np.float32(prior[None][:0]),
        )
        roots = empty.with_leaves(np.tile(prior, (len(numbers), 1)))
        return cls(
            config,
            target_spec,
            bits,
            numbers,
            pending["key"].copy(),
            roots,
            pending,
            np.zeros(num_features),
        )

    def examples(self, block: Block, previous: BaggedRows | None = None) -> BaggedRows:
        """Return the sampled rows that reach a pending node, starting at the roots or resuming from ``previous``."""
        if previous is None:
            return BaggedRows(
                *map(
                    np.concatenate,
                    zip(*(self.examples(block, batch) for batch in self._drawn(block))),
                )
            )
        nodes = self.nodes.descend(
            block.inputs, previous.rows, previous.nodes, self.planting.depth
        )
        active = np.flatnonzero(self.bud_numbers(nodes) >= 0)
        return BaggedRows(previous.rows[active], previous.times[active], nodes[active])

    def _drawn(self, block: Block) -> Iterator[BaggedRows]:
        """Yield batches of bootstrap rows, assigned to the roots of the trees that may have pending nodes."""
        roots = np.arange(len(self.numbers))
        roots = roots[(self.nodes.children[roots] > 0) | (self.bud_numbers(roots) >= 0)]
        batch_size = math.ceil(WORKING_VALUES / max(len(roots), 1))
        for start in range(0, max(len(block.ids), 1), batch_size):
            ids = block.ids[start : start + batch_size]
            folds = block.folds[start : start + batch_size]
            hashes = (
                np.outer(self.root_keys[roots], ids.view(np.uint64))
                >> 64 - _RANDOM_BITS
            )
            counts = _POISSON_COUNT_TABLE.take(hashes.view(np.int64)) * (
                folds != self.planting.held_out
            )
            sampled = np.flatnonzero(counts > 0)
            trees = np.arange(len(roots)).repeat(
                np.diff(sampled.searchsorted(np.arange(len(roots) + 1) * len(ids)))
            )
            yield BaggedRows(
                start + sampled - trees * len(ids),
                counts.take(sampled),
                roots.take(trees),
            )

    def bud_numbers(self, nodes: np.ndarray) -> np.ndarray:
        """Return each node's index among the pending nodes, or -1 if it is not pending."""
        pending_idx = np.full(len(self.nodes.children), -1)
        pending_idx[self.buds["node"]] = np.arange(len(self.buds))
        return pending_idx[nodes]

    def add_block(self, acc: Histograms | None, block: Block, _: None) -> Histograms:
        histograms = self.tally(block, self.examples(block))
        return acc + histograms if acc else histograms

    def tally(self, block: Block, examples: BaggedRows) -> Histograms:
        """Build histograms for all pending nodes: class counts, or target sums and row counts for regression."""
        candidates = self._bud_offers
        batch_size = math.ceil(
            max(WORKING_VALUES, candidates.size << self.bits) / self.planting.offered
        )
        batches = (
            [field[i : i + batch_size] for field in examples]
            for i in range(0, max(len(examples.rows), 1), batch_size)
        )
        return reduce(
            add, (self._tallied(block, candidates, *batch) for batch in batches)
        )

    def _tallied(
        self,
        block: Block,
        candidates: np.ndarray,
        rows: np.ndarray,
        counts: np.ndarray,
        nodes: np.ndarray,
    ) -> Histograms:
        pending_idx = self.bud_numbers(nodes)
        targets = block.targets.take(rows)
        offsets = rows * len(self.gains)
        bins = block.inputs.take(
            candidates.take(pending_idx, axis=0) + offsets[:, None]
        )
        if self.goal.classes:
            return Histograms.of_classes(
                pending_idx,
                bins,
                self._labels(targets),
                counts,
                self.goal.outputs,
                self.bits,
            )
        stats = np.stack(
            [
                round_to_fixed_point((targets - self.goal.lowest) / self.goal.span)
                * counts,
                counts,
            ]
        )
        return Histograms.of(pending_idx, bins, stats, self.bits)

    def _labels(self, targets: np.ndarray) -> np.ndarray:
        """Encode the targets as zero-based class indices."""
        return sum(
            (targets > label for label in self.goal.classes[:-1]),
            np.zeros(len(targets), np.intp),
        )

    def decide(self, histograms: Histograms) -> "Grove":
        """Split the pending nodes using their fully aggregated histograms. Splittable children become pending."""
        outputs, (_, max_depth, min_leaf, _) = self.goal.outputs, self.planting
        if self.goal.classes and min_leaf == 1:
            histograms = histograms.between_classes()
        best = self._weighted(histograms).best_splits(outputs, min_leaf)
        splits = best.useful()
        parents = self.buds[splits.nodes]
        features = self._bud_offers[splits.nodes, splits.slots]
        sums = np.stack([splits.left, splits.whole - splits.left], axis=2).reshape(
            len(splits.left), -1
        )

        children = parents.repeat(2)
        sides = np.arange(len(children)) % 2
        children["node"], children["size"] = (
            len(self.nodes.children) + np.arange(len(children)),
            sums[-1],
        )
        children["key"] = splitmix64_odd(children["key"] + sides.view(np.uint64))
        children["depth"] += 1

        nodes = self.nodes.with_leaves((sums[:outputs] / sums[outputs]).T)
        nodes.values[self.buds["node"][best.nodes]] = round_to_fixed_point(
            best.whole[:outputs] / best.whole[outputs]
        ).T
        parent_ids = parents["node"]
        (
            nodes.inputs[parent_ids],
            nodes.limits[parent_ids],
            nodes.children[parent_ids],
        ) = (features, splits.limits, children["node"][::2])
        is_impure = sums[:outputs].max(axis=0) < sums[outputs]
        can_split = (
            is_impure
            & (children["size"] >= 2 * min_leaf)
            & (children["depth"] < max_depth)
        )
        gains = self.gains + np.bincount(features, splits.gains, len(self.gains))
        return replace(self, nodes=nodes, buds=children[can_split], gains=gains)

    def finished(self, block: Block, columns: np.ndarray | None = None) -> "Grove":
        """Grow the pending nodes to completion from a block that contains all their rows.

        Large nodes are split first, each with its own sample. All small nodes are then grown together. The block's
        feature ``columns`` can be passed in to reuse them across tree batches.
        """
        return self._finished_from(
            self._samples(block), block, block.columns() if columns is None else columns
        )

    def finished_in_parts(
        self, block: Block, columns: np.ndarray, rows: float
    ) -> Iterator["Grove"]:
        """Like :meth:`finished`, but yield partitions of about ``rows`` rows. The bootstrap sample is drawn once."""
        if self.buds["size"].sum() <= rows:
            yield self.finished(block, columns)
            return
        top_levels, samples = self._divided_while(
            lambda sample: len(sample.rows) > PENDING_NODE_FRACTION * rows,
            self._samples(block),
            columns,
            block.targets,
        )
        partition_ids = top_levels.parts(rows)
        for partition_id in range(partition_ids.max(initial=0) + 1):
            partition = top_levels.share(
                partition_ids == partition_id, partition_id == 0
            )
            pairs = zip(
                compress(samples, partition_ids == partition_id),
                partition.buds["node"].tolist(),
            )
            yield partition._finished_from(
                [sample._replace(node=node) for sample, node in pairs], block, columns
            )

    def _finished_from(
        self, samples: Sequence[_NodeSample], block: Block, columns: np.ndarray
    ) -> "Grove":
        trees, small_samples = self._divided_while(
            self._is_large, samples, columns, block.targets
        )
        if not small_samples:
            return trees
        nodes, rows, counts, _ = zip(*small_samples)
        examples = BaggedRows(
            np.concatenate(rows),
            np.concatenate(counts),
            np.repeat(nodes, list(map(len, rows))),
        )
        return trees._finished(block, examples)

    def _divided_while(
        self,
        should_split: Callable[[_NodeSample], bool],
        samples: Sequence[_NodeSample],
        columns: np.ndarray,
        targets: np.ndarray,
    ) -> tuple["Grove", list[_NodeSample]]:
        """Split pending nodes until none satisfies ``should_split``. Return the trees and remaining nodes' samples."""
        trees = self
        to_split = []
        remaining = []
        pending = {}
        batch_size = math.ceil(WORKING_VALUES / (self.planting.offered << self.bits))
        while True:
            pending.update(zip(trees.buds["node"].tolist(), trees.buds.tolist()))
            for sample in samples:
                if sample.node in pending and should_split(sample):
                    to_split.append(sample)
                elif sample.node in pending:
                    remaining.append(
                        sample if self._is_large(sample) else sample._replace(sums=None)
                    )
            to_split, batch = to_split[:-batch_size], to_split[-batch_size:]
            trees = replace(
                trees,
                buds=np.array(
                    [pending[sample.node] for sample in batch or remaining],
                    _PENDING_NODE_DTYPE,
                ),
            )
            if not batch:
                return trees, remaining
            trees, samples = trees._divided(batch, columns, targets)

    def _samples(self, block: Block) -> list[_NodeSample]:
        rows, counts, nodes = self.examples(block)
        pending_idx = self.bud_numbers(nodes).astype(np.min_scalar_type(len(self.buds)))
        groups = np.split(
            np.argsort(pending_idx, kind="stable"),
            np.bincount(pending_idx, minlength=len(self.buds)).cumsum(),
        )
        return [
            _NodeSample(node, rows[idx], counts[idx])
            for node, idx in zip(self.buds["node"].tolist(), groups)
        ]

    def _is_large(self, sample: _NodeSample) -> bool:
        return len(sample.rows) > max(
            LARGE_SHARE * WORKING_VALUES / self.planting.offered, 2 << self.bits
        )

    def _divided(
        self, samples: Sequence[_NodeSample], columns: np.ndarray, targets: np.ndarray
    ) -> tuple["Grove", list[_NodeSample]]:
        """Split the pending nodes using their ``samples``. Return the updated trees and the children's samples.

        If all features are candidates, only the smaller child is aggregated; its sibling uses histogram subtraction.
        """

        def with_full_histogram(sample: _NodeSample) -> _NodeSample:
            if sample.sums is not None:
                return sample
            return sample._replace(
                sums=self._sums(sample, np.arange(len(columns)), columns, targets)
            )

        candidates, children = self._bud_offers, []
        if uses_all_features := self.planting.offered == len(columns):
            samples = list(map(with_full_histogram, samples))
            node_sums = [
                sample.sums.take(features, axis=1)
                for sample, features in zip(samples, candidates)
            ]
        else:
            node_sums = [
                self._sums(sample, features, columns, targets)
                for sample, features in zip(samples, candidates)
            ]
        sums = np.stack(node_sums, axis=1).reshape(len(node_sums[0]), -1)
        cells = np.flatnonzero((sums != 0).any(axis=0))
        trees = self.decide(
            Histograms(
                cells, sums.take(cells, axis=1), self.planting.offered, self.bits
            )
        )
        for node, rows, counts, parent_sums in samples:
            if left := int(trees.nodes.children[node]):
                goes_right = (
                    columns[trees.nodes.inputs[node]].take(rows)
                    > trees.nodes.limits[node]
                )
                sides = enumerate(
                    map(np.flatnonzero, (~goes_right, goes_right)), start=left
                )
                siblings = (
                    _NodeSample(child, rows.take(idx), counts.take(idx))
                    for child, idx in sides
                )
                smaller, larger = sorted(siblings, key=lambda sample: len(sample.rows))
                if (
                    uses_all_features
                    and self._is_large(larger)
                    and larger.node in trees.buds["node"]
                ):
                    smaller = with_full_histogram(smaller)
                    larger = larger._replace(sums=parent_sums - smaller.sums)
                children += [larger, smaller]
        return trees, children

    def _sums(
        self,
        sample: _NodeSample,
        inputs: np.ndarray,
        columns: np.ndarray,
        targets: np.ndarray,
    ) -> np.ndarray:
        """Compute the sums of :meth:`tally` for one node, as a dense array indexed by statistic, feature and bin."""
        if (num_batches := math.ceil(len(sample.rows) / WORKING_VALUES)) > 1:
            batches = zip(
                np.array_split(sample.rows, num_batches),
                np.array_split(sample.times, num_batches),
            )
            return sum(
                self._sums(_NodeSample(sample.node, *batch), inputs, columns, targets)
                for batch in batches
            )
        targets, counts = targets.take(sample.rows), sample.times.astype(float)
        if self.goal.classes:
            stats, class_offsets = [counts], self._labels(targets) << self.bits
        else:
            stats, class_offsets = [
                round_to_fixed_point((targets - self.goal.lowest) / self.goal.span)
                * counts,
                counts,
            ], 0
        num_cells = self.goal.outputs << self.bits
        batch_size = math.ceil(LARGE_SHARE * WORKING_VALUES / len(counts))
        histograms = []
        if len(counts) >= MIN_COLUMN_ROWS:
            for cells in (
                class_offsets + columns[feature].take(sample.rows)
                for feature in inputs.tolist()
            ):
                histograms.append(
                    [np.bincount(cells, stat, num_cells) for stat in stats]
                )
        else:
            offsets = np.add.outer(
                np.arange(min(batch_size, len(inputs))) * num_cells,
                np.atleast_1d(class_offsets),
            )
            for batch in (
                inputs[start : start + batch_size]
                for start in range(0, len(inputs), batch_size)
            ):
                cells = offsets[: len(batch)] + columns.take(
                    np.add.outer(batch * columns.shape[1], sample.rows)
                )
                histograms.append(
                    [
                        np.bincount(
                            cells.ravel(),
                            np.tile(stat, len(batch)),
                            len(batch) * num_cells,
                        )
                        for stat in stats
                    ]
                )
        sums = np.hstack(histograms).reshape(
            len(stats), len(inputs), self.goal.outputs, -1
        )
        return sums.transpose(0, 2, 1, 3).reshape(-1, len(inputs), 1 << self.bits)

    def _finished(self, block: Block, examples: BaggedRows) -> "Grove":
        trees = self
        while len(trees.buds):
            examples = trees.examples(block, examples)
            if (
                len(trees.buds) > 1
                and len(examples.rows) * self.planting.offered > WORKING_VALUES
            ):
                return trees._finished_in_turns(block, examples)
            if (
                not self.goal.classes
                and self.planting.offered >= MIN_PRESORTED_FRACTION * len(self.gains)
            ):
                return trees._finished_in_order(block, examples)
            trees = trees.decide(trees.tally(block, examples))
        return trees

    def _finished_in_order(self, block: Block, examples: BaggedRows) -> "Grove":
        """Finish regression trees from presorted examples. Equivalent to calling :meth:`decide` at each level."""
        (_, max_depth, min_leaf, max_features), (rows, counts, row_nodes) = (
            self.planting,
            examples,
        )
        pending = self.buds[
            np.bincount(self.bud_numbers(row_nodes), minlength=len(self.buds)) > 0
        ]
        stats = np.stack(
            [
                round_to_fixed_point(
                    (block.targets[rows] - self.goal.lowest) / self.goal.span
                )
                * counts,
                counts,
            ]
        )
        presorted = OrderedExamples.of(
            replace(self, buds=pending).bud_numbers(row_nodes),
            block.inputs[rows],
            stats,
        )
        node_ids = pending["node"]
        keys = pending["key"]
        depths = pending["depth"]
        means = presorted.sums.real / presorted.sums.imag
        num_nodes = len(self.nodes.children)
        gains = self.gains.copy()
        split_records = []
        values = [np.zeros(0)]
        while len(node_ids):
            splits, left_sizes = presorted.best_splits(
                keys,
                self._offers(keys) if max_features < len(gains) else None,
                min_leaf,
            )
            target_sums, weights = np.stack(
                [splits.left, splits.whole - splits.left], axis=1
            )
            children = num_nodes + 2 * np.arange(len(left_sizes))
            depths = depths.take(splits.nodes) + 1
            split_records.append(
                (node_ids.take(splits.nodes), splits.slots, splits.limits, children)
            )
            values.append((target_sums / weights).T.ravel())
            num_nodes = num_nodes + 2 * len(left_sizes)
            gains = gains + np.bincount(splits.slots, splits.gains, len(gains))
            has_multiple_rows = (
                np.stack(
                    [left_sizes, presorted.lengths.take(splits.nodes) - left_sizes]
                )
                > 1
            )
            can_split = (
                has_multiple_rows
                & (target_sums < weights)
                & (weights >= 2 * min_leaf)
                & (depths < max_depth)
            )
            sides, parents = np.divmod(np.flatnonzero(can_split), len(left_sizes))
            keys = splitmix64_odd(
                keys.take(splits.nodes.take(parents)) + sides.view(np.uint64)
            )
            node_ids = children.take(parents) + sides
            depths = depths.take(parents)
            presorted = presorted.divided(splits, left_sizes, can_split)
        nodes = self.nodes.with_leaves(np.concatenate(values)[:, None])
        nodes.values[pending["node"], 0] = round_to_fixed_point(means)
        for parent_ids, *split_fields in split_records:
            (
                nodes.inputs[parent_ids],
                nodes.limits[parent_ids],
                nodes.children[parent_ids],
            ) = split_fields
        return replace(self, nodes=nodes, buds=pending[:0], gains=gains)

    def _finished_in_turns(self, block: Block, examples: BaggedRows) -> "Grove":
        """Grow batches of pending nodes as standalone subtrees, then merge them back into the trees."""
        pending_idx = self.bud_numbers(examples.nodes)
        gains = self.gains
        order = np.argsort(
            pending_idx.astype(np.min_scalar_type(len(self.buds))), kind="stable"
        )
        offsets = np.cumsum([0, *np.bincount(pending_idx, minlength=len(self.buds))])
        chunks = [Nodes(*map(np.copy, self.nodes))]
        num_nodes = len(self.nodes.children)
        start = 0
        while start < len(self.buds):
            end = max(
                offsets.searchsorted(
                    offsets[start] + WORKING_VALUES // self.planting.offered
                )
                - 1,
                start + 1,
            )
            node_ids, pending = (
                self.buds["node"][start:end],
                self.buds[start:end].copy(),
            )
            pending["node"], idx = (
                range(len(pending)),
                order[offsets[start] : offsets[end]],
            )
            subtrees = replace(
                self,
                nodes=Nodes(*(field[node_ids] for field in self.nodes)),
                buds=pending,
                gains=gains,
            )
            # Store the batch's rows contiguously so they stay in the CPU cache across levels.
            reindexed = BaggedRows(
                np.arange(len(idx)), examples.times[idx], pending_idx[idx] - start
            )
            fitted = subtrees._finished(block.take(examples.rows[idx]), reindexed)
            fitted.nodes.children[fitted.nodes.children > 0] += num_nodes - len(pending)
            for base_field, field in zip(chunks[0], fitted.nodes):
                base_field[node_ids] = field[: len(pending)]
            chunks.append(Nodes(*(field[len(pending) :] for field in fitted.nodes)))
            num_nodes = num_nodes + len(chunks[-1].children)
            gains = fitted.gains
            start = end
        return replace(
            self,
            nodes=Nodes(*map(np.concatenate, zip(*chunks))),
            buds=self.buds[:0],
            gains=gains,
        )

    def parts(self, rows: float) -> np.ndarray:
        """Assign zero-based partition ids, grouping adjacent pending nodes into partitions of about ``rows`` rows."""
        order = np.argsort(self.nodes.positions()[self.buds["node"]])
        row_offsets = np.zeros(len(self.buds))
        row_offsets[order[1:]] = np.cumsum(self.buds["size"][order[:-1]])
        return np.unique(row_offsets // rows, return_inverse=True)[1]

    def share(self, pending_mask: np.ndarray, include_top_levels: bool) -> "Grove":
        """Extract the partition holding the pending nodes selected by ``pending_mask``.

        Unless ``include_top_levels`` is set, only zero-valued paths to those nodes are kept, so that predictions can
        be summed across partitions without double counting.
        """
        value_mask = np.full(len(self.nodes.children), include_top_levels)
        pending = self.buds[pending_mask]
        value_mask[self.buds["node"]] = pending_mask
        masked_nodes = self.nodes._replace(
            values=self.nodes.values * value_mask[:, None]
        )
        nodes, new_ids = masked_nodes.leading_to(value_mask | include_top_levels)
        pending["node"] = new_ids[pending["node"]]
        return replace(
            self, nodes=nodes, buds=pending, gains=self.gains * include_top_levels
        )

    @cached_property
    def _bud_offers(self) -> np.ndarray:
        return self._offers(self.buds["key"])

    def _offers(self, keys: np.ndarray) -> np.ndarray:
        """Sample the candidate features for each node key. Their random order also breaks ties between splits."""
        features = np.arange(len(self.gains), dtype=np.uint32)
        priorities = hash_feature_priorities(keys[:, None], features).astype(np.uint32)
        return (
            np.sort(priorities << 16 | features)[:, : self.planting.offered] & 0xFFFF
        ).astype(np.intp)

    def _weighted(self, histograms: Histograms) -> Histograms:
        """Convert class counts to weighted counts, total weight and row count, so squared error is Gini impurity."""
        if not self.goal.classes:
            return histograms
        class_weights = self.goal.class_weights[self.planting.held_out]
        weights = round_to_fixed_point(
            np.array([class_weights.get(label, 0) for label in self.goal.classes])
        )
        weight_matrix = np.vstack([np.diag(weights), weights, np.ones(len(weights))])
        return replace(
            histograms, sums=weight_matrix @ histograms.sums.astype(float, copy=False)
        )
