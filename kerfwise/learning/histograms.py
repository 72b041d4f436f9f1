"""Per-task histogram aggregation for tree training, and split finding on the merged histograms."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

# Statistics are multiples of 1 / FIXED_POINT_SCALE, so their sums are exact and independent of addition order.
FIXED_POINT_SCALE = float(1 << 24)
# Above this many cells per entry, use sparse aggregation and allocate only the non-empty cells.
MAX_SPARSITY = 8
# Trees are aggregated jointly while their node combinations need at most this many cells per row.
MAX_COMBINED_CELLS = 1.5
# Typical serialized size in bytes of one sum in a dense histogram.
SUM_BYTES = 5
# Number of integer bits that a double represents exactly.
EXACT_BITS = 53


def round_to_fixed_point(values: np.ndarray) -> np.ndarray:
    return np.rint(values * FIXED_POINT_SCALE) / FIXED_POINT_SCALE


def splitmix64_odd(seeds: np.ndarray) -> np.ndarray:
    """Hash each seed to a deterministic, pseudorandom odd integer using the SplitMix64 constants.

    The high bits of such a hash multiplied by a row id give a random value that is stable across task retries and
    partition layouts.
    """
    mixed = seeds.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ mixed >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> 27) * np.uint64(0x94D049BB133111EB)
    return mixed ^ mixed >> 31 | 1


def hash_feature_priorities(keys: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Return a 16-bit hash for each (node key, feature) pair. Lower values have higher priority."""
    return (
        keys * splitmix64_odd(np.arange(features.max(initial=0) + 1)).take(features)
        >> 48
    )


class Splits(NamedTuple):
    """One split per node: rows go left if the feature in ``slots`` is at most the threshold in ``limits``.

    ``left`` and ``whole`` are the sums for the left child and the entire node. ``gains`` is the reduction in squared
    error, or 0 if the node has no useful split.
    """

    nodes: np.ndarray
    slots: np.ndarray
    limits: np.ndarray
    gains: np.ndarray
    left: np.ndarray
    whole: np.ndarray

    def useful(self) -> "Splits":
        return Splits(*(field[..., self.gains > 0] for field in self))


@dataclass(frozen=True)
class Histograms:
    """Sparse histograms indexed by node, slot and bin. Each of a node's ``slots`` holds one candidate feature.

    ``cells`` holds the sorted indices of non-empty cells, with the bin in the lowest ``bits``. ``sums`` has a column
    per cell and a row per statistic. If cells have been merged, ``lowest`` holds the first cell of each merged range.
    """

    cells: np.ndarray
    sums: np.ndarray
    slots: int
    bits: int
    lowest: np.ndarray | None = None

    @classmethod
    def of(
        cls, nodes: np.ndarray, bins: np.ndarray, stats: np.ndarray, bits: int
    ) -> "Histograms":
        """Build histograms from examples, each with an entry in ``nodes``, row of ``bins`` and column of ``stats``."""
        num_slots = bins.shape[1]
        num_cells = (nodes.max(initial=0) + 1) * num_slots << bits
        cells = (
            np.arange(0, num_cells, 1 << bits)
            .reshape(-1, num_slots)
            .take(nodes, axis=0)
        )
        cells += bins
        return cls(*_sum_by_cell(cells, stats, num_cells), num_slots, bits)

    @classmethod
    def of_classes(
        cls,
        nodes: np.ndarray,
        bins: np.ndarray,
        labels: np.ndarray,
        counts: np.ndarray,
        num_classes: int,
        bits: int,
    ) -> "Histograms":
        """Build class histograms from zero-based ``labels`` and row ``counts``, packing several classes per word."""
        bit_width = int(np.bincount(nodes, counts).max(initial=1)).bit_length()
        words, fields = np.divmod(np.arange(num_classes), EXACT_BITS // bit_width)
        increments = np.equal.outer(np.arange(words[-1] + 1), words) * (
            1 << fields * bit_width
        )
        packed = cls.of(nodes, bins, increments.take(labels, axis=1) * counts, bits)
        class_counts = packed.sums.astype(np.int64).take(words, axis=0)
        class_counts >>= fields[:, None] * bit_width
        class_counts &= (1 << bit_width) - 1
        return replace(packed, sums=class_counts)

    def between_classes(self) -> "Histograms":
        """Merge adjacent bins that contain only the same single class. Requires fully aggregated class counts.

        Without a minimum leaf size, the best split never falls between such bins (Fayyad and Irani, 1992).
        """
        present = self.sums != 0
        columns = self.cells >> self.bits
        is_last = np.ones(len(self.cells), bool)
        num_classes = (present[:, 1:] | present[:, :-1]).sum(
            axis=0, dtype=np.min_scalar_type(len(present))
        )
        is_last[:-1] = (num_classes > 1) | (columns[1:] != columns[:-1])
        ends = np.flatnonzero(is_last)
        starts = np.flatnonzero(np.concatenate([is_last[-1:], is_last[:-1]]))
        sums = self.sums.cumsum(axis=1).take(ends, axis=1)
        sums[:, 1:] -= sums[:, :-1]
        return Histograms(
            self.cells.take(ends), sums, self.slots, self.bits, self.cells.take(starts)
        )

    def __add__(self, other: "Histograms") -> "Histograms":
        cells = np.concatenate([self.cells, other.cells])
        sums = np.hstack([self.sums, other.sums])
        return Histograms(
            *_sum_by_cell(cells[:, None], sums, cells.max(initial=0) + 1),
            self.slots,
            self.bits,
        )

    def best_splits(self, outputs: int, min_size: float) -> Splits:
        """Find the split that most reduces each node's squared error. Ties go to the first slot and lowest threshold.

        The first ``outputs`` sums are weighted targets, followed by their weight. The last sum, which may be that
        weight, must be at least ``min_size`` in both children. Thresholds lie midway between adjacent non-empty bins.
        """
        columns = self.cells >> self.bits
        starts, lengths = _runs(columns)
        left = self.sums.cumsum(axis=1)
        left -= np.repeat(
            left.take(starts, axis=1) - self.sums.take(starts, axis=1), lengths, axis=1
        )
        first_columns, _ = _runs(columns[starts] // self.slots)
        node_starts = starts[first_columns]
        totals = left.take(node_starts + lengths[first_columns] - 1, axis=1)
        cells_per_node = np.diff(node_starts, append=len(columns))

        def expand_to_cells(node_values: np.ndarray) -> np.ndarray:
            return np.repeat(node_values, cells_per_node, axis=-1)

        weights = left[outputs]
        residuals = (
            left[:outputs]
            - expand_to_cells(
                totals[:outputs] / np.maximum(totals[outputs], 1 / FIXED_POINT_SCALE)
            )
            * weights
        )
        is_valid = (left[-1] >= min_size) & (
            left[-1] <= expand_to_cells(totals[-1] - min_size)
        )
        weight_products = np.maximum(
            weights * (expand_to_cells(totals[outputs]) - weights),
            1 / FIXED_POINT_SCALE,
        )
        scores = sum(row * row for row in residuals) / weight_products * is_valid
        best_scores = np.maximum.reduceat(scores, node_starts)
        tied_idx = np.flatnonzero(scores == expand_to_cells(best_scores))
        best_idx = tied_idx[np.searchsorted(tied_idx, node_starts)]
        lower_bounds = self.cells if self.lowest is None else self.lowest
        midpoints = (
            self.cells[best_idx] + lower_bounds.take(best_idx + 1, mode="clip") - 1
        ) // 2
        thresholds = (midpoints % (1 << self.bits)).astype(np.uint8)
        return Splits(
            *np.divmod(columns[best_idx], self.slots),
            thresholds,
            best_scores * totals[outputs],
            left[:, best_idx],
            totals,
        )


class DenseHistograms:
    """Dense variant of :class:`Histograms` that preallocates every cell for a few ``nodes`` and accumulates blocks.

    Statistics are packed in pairs into complex numbers, which halves the number of lookups.
    """

    def __init__(self, nodes: int, num_slots: int, kinds: int, bits: int):
        self._kinds, self._bits = kinds, bits
        self._sums = np.zeros((num_slots, (kinds + 1) // 2, nodes << bits), complex)

    def tally(
        self,
        nodes: np.ndarray,
        rows: np.ndarray,
        columns: np.ndarray,
        stats: np.ndarray,
    ) -> None:
        """Accumulate ``rows`` into their ``nodes``, given the bins by slot and values by statistic for all rows."""
        pairs = self._paired(stats.take(rows, axis=1))
        offsets = nodes.astype(np.intp) << self._bits
        for column, slot_sums in zip(columns, self._sums):
            cells = offsets + column.take(rows)
            for sums, pair in zip(slot_sums, pairs):
                np.add.at(sums, cells, pair)

    def tally_trees(
        self,
        nodes_by_tree: Sequence[np.ndarray],
        columns: np.ndarray,
        stats: np.ndarray,
    ) -> None:
        """Accumulate each row into its node in each tree, skipping node index -1.

        Trees with the fewest and lowest-numbered nodes should come first. For as many trees as is efficient, rows are
        aggregated once by their combination of nodes, and those sums are then rolled up to the individual nodes.
        """
        empty_encoding = np.zeros(stats.shape[1], np.intp), np.zeros((0, 1), np.intp)
        codes, combinations = self._all_combined(nodes_by_tree) or empty_encoding
        for nodes in nodes_by_tree[len(combinations) :]:
            radix = int(nodes.max()) + 2
            new_codes = codes * radix + nodes + 1
            present = np.bincount(new_codes) > 0
            if not self._pays(present, len(codes)):
                break
            prev_codes, node_codes = np.divmod(np.flatnonzero(present), radix)
            codes = (present.cumsum() - 1).take(new_codes)
            combinations = np.vstack([combinations[:, prev_codes], node_codes - 1])
        if len(combinations) > 1:
            self._tally_combined(codes, combinations, columns, stats)
            nodes_by_tree = nodes_by_tree[len(combinations) :]
        if rows_by_tree := [np.flatnonzero(nodes >= 0) for nodes in nodes_by_tree]:
            self.tally(
                np.concatenate(list(map(np.take, nodes_by_tree, rows_by_tree))),
                np.concatenate(rows_by_tree),
                columns,
                stats,
            )

    def _pays(self, present: np.ndarray, num_rows: int) -> bool:
        return np.count_nonzero(present) << self._bits <= MAX_COMBINED_CELLS * num_rows

    def _all_combined(
        self, nodes_by_tree: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray] | None:
        """Return the row codes and node combinations for all trees at once, or None if there are too many."""
        radices = [int(nodes.max()) + 2 for nodes in nodes_by_tree]
        codes = 0
        if math.prod(radices) > min(len(nodes_by_tree[0]), np.iinfo(np.int16).max):
            return None
        for nodes, radix in zip(nodes_by_tree, radices):
            codes = codes * radix + nodes + 1
        present = np.bincount(codes) > 0
        if not self._pays(present, len(codes)):
            return None
        return (present.cumsum() - 1).take(codes), np.stack(
            np.unravel_index(np.flatnonzero(present), radices)
        ) - 1

    def _tally_combined(
        self,
        codes: np.ndarray,
        combinations: np.ndarray,
        columns: np.ndarray,
        stats: np.ndarray,
    ) -> None:
        """Aggregate by code, then roll up to nodes. A code indexes a column of ``combinations`` (one node per tree)."""
        if not (is_active := (combinations >= 0).any(axis=0)).all():
            rows = np.flatnonzero(is_active.take(codes))
            codes, columns, stats = (
                values.take(rows, axis=-1) for values in (codes, columns, stats)
            )
        membership = (
            np.equal.outer(np.arange(combinations.max() + 1), combinations)
            .any(axis=1)
            .astype(float)
        )
        pairs = self._paired(stats)
        offsets = codes << self._bits
        combined = np.empty((len(pairs), combinations.shape[1] << self._bits), complex)
        by_combination = combined.view(float).reshape(
            len(pairs), combinations.shape[1], -1
        )
        by_node = self._sums.view(float).reshape(
            len(columns), len(pairs), -1, 2 << self._bits
        )[:, :, : len(membership)]
        for column, slot_sums in zip(columns, by_node):
            cells = offsets + column
            by_combination.fill(0)
            for sums, pair in zip(combined, pairs):
                np.add.at(sums, cells, pair)
            slot_sums += membership @ by_combination

    def _paired(self, stats: np.ndarray) -> np.ndarray:
        pairs = np.zeros((self._sums.shape[1], stats.shape[1]), complex)
        pairs.real, pairs.imag[: self._kinds // 2] = stats[::2], stats[1::2]
        return pairs

    def __add__(self, other: "DenseHistograms") -> "DenseHistograms":
        total = DenseHistograms(0, 0, self._kinds, self._bits)
        total._sums = self._sums + other._sums
        return total

    def __getstate__(self) -> tuple:
        """Serialize sums as fixed-point integers: the low 32 bits, plus the high bits in the smallest fitting dtype."""
        scaled = (self._sums.view(float) * FIXED_POINT_SCALE).astype(np.int64)
        low = scaled.astype(np.int32)
        scaled -= low
        scaled >>= 32
        return (
            self._kinds,
            self._bits,
            low,
            scaled.astype(np.min_scalar_type(-1 - np.abs(scaled).max(initial=0))),
        )

    def __setstate__(self, state: tuple) -> None:
        self._kinds, self._bits, low, high = state
        sums = low / FIXED_POINT_SCALE
        overflow_idx = np.flatnonzero(high != 0)
        sums.ravel()[overflow_idx] += high.take(overflow_idx) * (
            2**32 / FIXED_POINT_SCALE
        )
        self._sums = sums.view(complex)

    def by_node(self) -> np.ndarray:
        """Return the totals over all rows, indexed by statistic and node."""
        _, num_pairs, size = self._sums.shape
        sums = (
            self._sums[0]
            .reshape(num_pairs, size >> self._bits, 1 << self._bits)
            .sum(axis=2)
        )
        return np.stack([sums.real, sums.imag], axis=1).reshape(
            2 * num_pairs, size >> self._bits
        )[: self._kinds]

    def occupied(self) -> Histograms:
        num_slots, num_pairs, size = self._sums.shape
        by_cell = self._sums.view(float).reshape(
            num_slots, num_pairs, size >> self._bits, 1 << self._bits, 2
        )
        sums = by_cell.transpose(1, 4, 2, 0, 3).reshape(
            2 * num_pairs, num_slots * size
        )[: self._kinds]
        cells = np.flatnonzero((sums != 0).any(axis=0))
        return Histograms(cells, sums.take(cells, axis=1), num_slots, self._bits)


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    boundaries = np.flatnonzero(is_boundary)
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]


def _sum_by_cell(
    cells: np.ndarray, stats: np.ndarray, num_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Add each example's statistics to its ``cells`` (all below ``num_cells``). Return non-empty cells and sums."""

    def aggregate_stat(stat: np.ndarray) -> np.ndarray:
        return np.bincount(
            cells.ravel(),
            stat.astype(float, copy=False).repeat(cells.shape[1]),
            num_cells,
        )

    if num_cells > MAX_SPARSITY * cells.size:
        # Sorting cells with the example index packed into the low bits is much faster than an argsort by cell.
        index_bits = len(cells).bit_length()
        entries = np.sort(
            cells << index_bits | np.arange(len(cells))[:, None], axis=None
        )
        starts, lengths = _runs(entries >> index_bits)
        prefix_sums = stats.take(entries & ((1 << index_bits) - 1), axis=1).cumsum(
            axis=1
        )
        return entries[starts] >> index_bits, np.diff(
            prefix_sums.take(starts + lengths - 1, axis=1), axis=1, prepend=0
        )
    sums = list(map(aggregate_stat, stats))
    occupied = np.flatnonzero(np.logical_or.reduce([row != 0 for row in sums]))
    return occupied, np.stack([row[occupied] for row in sums])
