"""Quantile binning of features for tree training, using one byte per value."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from kerfwise.learning.pool import MISSING_VALUE, Pool
from kerfwise.operators.arrays import from_matrix, serialize_arrays, to_matrix, unpack

# Histogram cell budget per node. Bins per feature are reduced from 256 to as few as 32 if it would be exceeded.
NODE_CELLS = 1 << 14
MIN_BITS, MAX_BITS = 5, 8
# Highest possible bin index. As a split threshold, it sends all rows to the same child.
LAST_BIN = (1 << MAX_BITS) - 1
# Values are grouped by this many significant bits when counted, which bounds each feature's cardinality.
HISTOGRAM_BITS = 14
# Approximate number of values a task sorts at a time.
MAX_SORT_VALUES = 1 << 23


class _Counts(NamedTuple):
    """Histogram of one feature: min, max and row count per bucket of equal significant bits, in ascending order."""

    low: np.ndarray
    high: np.ndarray
    rows: np.ndarray

    def grouped(self) -> "_Counts":
        """Merge adjacent buckets that have the same significant bits."""
        # Veltkamp splitting rounds a double to its most significant bits.
        scaled = self.low.astype(float) * (2.0 ** (53 - HISTOGRAM_BITS) + 1)
        rounded = scaled - (scaled - self.low)
        starts = np.flatnonzero(np.append(True, rounded[1:] != rounded[:-1]))
        row_counts = np.add.reduceat(self.rows, starts, dtype=np.int64)
        downcast_counts = row_counts.astype(np.min_scalar_type(-1 - row_counts.max()))
        return _Counts(
            self.low[starts], np.maximum.reduceat(self.high, starts), downcast_counts
        )

    @classmethod
    def merged(cls, counts: Iterable["_Counts"]) -> "_Counts":
        fields = list(map(np.concatenate, zip(*counts)))
        order = np.argsort(fields[0], kind="stable")
        return cls(*(field.take(order) for field in fields)).grouped()

    def edges(self, num_bins: int) -> np.ndarray:
        midpoints = (self.high[:-1].astype(float) + self.low[1:]) / 2
        quantiles = (self.rows.cumsum() - self.rows / 2) / self.rows.sum()
        return (
            midpoints
            if len(self.rows) <= num_bins
            else midpoints[np.diff(np.floor(quantiles * num_bins)) > 0]
        )


def _count_feature_values(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield per-feature value ``counts`` for a partition, buffering a bounded number of rows at a time."""

    def count_buffered_values() -> pa.RecordBatch:
        columns = np.nan_to_num(
            np.hstack(buffer),
            copy=False,
            nan=MISSING_VALUE,
            posinf=MISSING_VALUE,
            neginf=MISSING_VALUE,
        )
        ones = np.ones(columns.shape[1], np.int64)
        counts = [
            serialize_arrays(*_Counts(values, values, ones).grouped())
            for values in map(np.sort, columns)
        ]
        return pa.record_batch({"position": np.arange(len(columns)), "counts": counts})

    buffer = []
    for batch in filter(len, batches):
        buffer.append(to_matrix(batch["inputs"]).T.copy())
        if sum(columns.size for columns in buffer) >= MAX_SORT_VALUES:
            yield count_buffered_values()
            buffer = []
    if buffer:
        yield count_buffered_values()


@dataclass(frozen=True)
class Bins:
    """Per-feature bin edges. A value falls in the first bin b for which ``value <= edges[feature, b]``."""

    edges: np.ndarray
    bits: int

    @classmethod
    def fit(cls, pool: Pool) -> "Bins":
        """Fit midpoint bin edges from exact counts over all rows. Low-cardinality features get one bin per value."""
        bits = min(max((NODE_CELLS // pool.width).bit_length() - 1, MIN_BITS), MAX_BITS)
        edges = np.full((pool.width, LAST_BIN + 1), np.inf, np.float32)

        def compute_edges(
            key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            acc = []
            for batch in batches:
                acc = [
                    _Counts.merged([*acc, *map(unpack, batch["counts"].to_pylist())])
                ]
            yield pa.record_batch(
                {
                    "position": [key[0].as_py()],
                    "edges": from_matrix(acc[0].edges(1 << bits)[None]),
                }
            )

        by_feature = (
            pool.rows.select("inputs")
            .mapInArrow(_count_feature_values, "position bigint, counts binary")
            .groupBy("position")
        )
        for feature_idx, feature_edges in by_feature.applyInArrow(
            compute_edges, "position bigint, edges array<double>"
        ).collect():
            edges[feature_idx, : len(feature_edges)] = feature_edges
        return cls(edges, bits)

    def encode(self, features: np.ndarray) -> np.ndarray:
        """Convert a matrix with one column per feature to bin indices."""
        return np.stack(
            list(map(np.searchsorted, self.edges, features.T)), axis=1
        ).astype(np.uint8)
