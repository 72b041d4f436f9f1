"""Low-dimensional dense sketches of n-gram vectors, and balanced inverted lists of similar sketches.

Every model here is fitted on a sample of bounded size and is itself bounded in size.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kerfwise.operators.arrays import to_numpy

# Before projection, this many frequent n-grams get a dedicated column each; all others share the hash buckets.
DEDICATED_COLUMNS = 4096
HASH_BITS = 9
HASH_BUCKETS = 1 << HASH_BITS
POWER_ITERATIONS = 5
# The maximum of n normal samples is about this factor times sqrt(ln n) standard deviations above their mean.
BEST_OF_MANY = 1.06


def hash_to_dense(vectors: pa.Table, frequent_ngrams: np.ndarray) -> np.ndarray:
    """Convert sparse vectors to a dense matrix, using signed feature hashing for n-grams not in ``frequent_ngrams``."""
    ngrams = pc.list_flatten(vectors["grams"])
    num_cols = len(frequent_ngrams) + HASH_BUCKETS
    dedicated_idx = to_numpy(
        pc.index_in(ngrams, pa.array(frequent_ngrams)).fill_null(-1)
    )
    # Fibonacci hashing: multiply by 2**64 divided by the golden ratio and keep the top bits, which are well mixed.
    hashes = (
        to_numpy(ngrams).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        >> 63 - HASH_BITS
    ).view(np.int64)
    weights = to_numpy(pc.list_flatten(vectors["weights"])) * np.where(
        (dedicated_idx < 0) & hashes, -1, 1
    )
    row_idx = np.repeat(
        np.arange(len(vectors)), to_numpy(pc.list_value_length(vectors["grams"]))
    )
    flat_idx = row_idx * num_cols + np.where(
        dedicated_idx < 0, len(frequent_ngrams) + (hashes >> 1), dedicated_idx
    )
    return (
        np.bincount(flat_idx, weights, len(vectors) * num_cols)
        .astype(np.float32)
        .reshape(-1, num_cols)
    )


class Projection(NamedTuple):
    """Two random projections, concatenated column-wise in ``basis``.

    The ``leading`` columns are sampled from the span of the documents (Halko, Martinsson and Tropp, 2011) and capture
    most of a vector exactly. The other columns randomly project the residual. The dot product of two sketches is thus
    an unbiased estimate of the vectors' dot product, with a standard deviation of about ``leak`` times the product of
    their residual norms.
    """

    basis: np.ndarray
    leading: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, sketch_dim: int, rng: np.random.Generator
    ) -> "Projection":
        gaussian_matrix = rng.standard_normal(
            (len(sample), min(sketch_dim // 2, len(sample))), np.float32
        )
        leading_basis = np.linalg.qr(
            sample.T @ (sample @ np.linalg.qr(sample.T @ gaussian_matrix).Q)
        ).Q
        residual_basis = rng.standard_normal(
            (len(leading_basis), sketch_dim - leading_basis.shape[1]), np.float32
        )
        residual_basis -= leading_basis @ (leading_basis.T @ residual_basis)
        return cls(
            np.hstack(
                [leading_basis, residual_basis * residual_basis.shape[1] ** -0.5]
            ),
            leading_basis.shape[1],
        )

    @property
    def leak(self) -> float:
        return (self.basis.shape[1] - self.leading) ** -0.5

    def sketches(self, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sketches of hashed unit vectors and their residual norms, clipped above 0 to allow for rounding."""
        sketches = matrix @ self.basis
        return sketches, np.linalg.norm(sketches[:, self.leading :], axis=1).clip(0.03)


class Filing(NamedTuple):
    """A binary tree that recursively splits the sample at the median of its principal direction, giving balanced leaves.

    Node 1 is the root, and node n has children 2n and 2n + 1. ``shape`` is the within-leaf covariance matrix,
    normalised to a trace of 1.
    """

    directions: np.ndarray
    medians: np.ndarray
    shape: np.ndarray

    @classmethod
    def fit(
        cls, sketches: np.ndarray, depth: int, rng: np.random.Generator
    ) -> "Filing":
        directions = rng.standard_normal((1 << depth, sketches.shape[1]), np.float32)
        medians, members = np.zeros(1 << depth, np.float32), [None, sketches]
        for node in range(1, 1 << depth):
            centred = members[node] - members[node].mean(axis=0)
            for _ in range(POWER_ITERATIONS):
                next_direction = centred.T @ (centred @ directions[node])
                directions[node] = next_direction / (
                    np.linalg.norm(next_direction) or 1
                )
            projections = members[node] @ directions[node]
            medians[node] = np.median(projections)
            members += np.array_split(members[node][np.argsort(projections)], 2)
        deviations = np.concatenate(
            [leaf - leaf.mean(axis=0) for leaf in members[1 << depth :]]
        )
        scatter = deviations.T @ deviations + 1e-9 * np.eye(
            sketches.shape[1], dtype=np.float32
        )
        return cls(directions, medians, scatter / scatter.trace())

    def lists(self, sketches: np.ndarray) -> np.ndarray:
        """Return the leaf index (inverted list id) of each sketch."""
        nodes = np.ones(len(sketches), np.int32)
        for _ in range(len(self.medians).bit_length() - 1):
            nodes = 2 * nodes + (
                (sketches * self.directions[nodes]).sum(axis=1) > self.medians[nodes]
            )
        return nodes - len(self.medians)


class InvertedListStats(NamedTuple):
    """Statistics of the non-empty inverted lists: ids (``numbers``), ``sizes``, centroids (``centres``) and ``radii``."""

    numbers: np.ndarray
    sizes: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    shape: np.ndarray

    def promising(self, queries: np.ndarray, k: int, margin: float) -> np.ndarray:
        """Return a query-by-list mask of the lists to probe.

        A list qualifies if its expected best score, plus ``margin`` standard deviations, reaches the expected best
        score of the query's ``k``-th best list.
        """
        score_stds = np.outer(
            np.sqrt((queries @ self.shape * queries).sum(axis=1).clip(0)), self.radii
        )
        expected_best = queries @ self.centres.T + score_stds * BEST_OF_MANY * np.sqrt(
            np.log(self.sizes)
        )
        threshold = np.sort(expected_best, axis=1)[:, -k:][:, :1]
        return expected_best + margin * score_stds >= threshold
