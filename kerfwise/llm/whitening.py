"""PCA whitening of embeddings: project onto the principal components and scale each to unit variance.

Fitting takes two scans, one for the mean and one for the scatter matrix of the centred vectors. Each partition is
pre-aggregated, so the matrices shuffled depend in size only on the vector dimension, not on the row count.

The scatter matrix is factored as L Lᵀ by pivoted Cholesky decomposition, which also gives its rank. One-sided Jacobi
rotations then orthogonalise the columns of L: their squared norms are the eigenvalues and their directions the
components (Veselić and Hari, 1989). This keeps small eigenvalues accurate even if the dimensions differ vastly in
scale (Demmel and Veselić, 1992), which matters because whitening divides by them.

A vector is *valid* unless it is null or has a null, NaN or infinite element. Shorter vectors, including empty ones,
are zero-padded.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_prepend,
    arrays_overlap,
    arrow_udf,
    col,
    posexplode,
    when,
)

from kerfwise.functions.numbers import double_array
from kerfwise.llm.batches import from_lists
from kerfwise.llm.tables import store
from kerfwise.operators.arrays import from_matrix, serialize_arrays, to_numpy, unpack
from kerfwise.session import ship_package
from kerfwise.sources.files import read_bytes, write_bytes

EPSILON = np.finfo(float).eps
# The Jacobi method converges quadratically and typically takes about ten sweeps.
MAX_SWEEPS = 60


@dataclass(frozen=True)
class Whitening:
    """A whitening transform fitted to ``count`` vectors.

    The rows of ``components`` are unit vectors in descending order of ``variances``. Zero-variance directions cannot
    be whitened and are excluded. Each component's largest-magnitude element is positive. Components of equal variance
    form an arbitrary orthogonal basis of their subspace.
    """

    count: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / (self.total_variance or 1)

    def leading(self, num_components: int) -> "Whitening":
        """Keep only the first ``num_components`` components, which also reduces the output dimension."""
        return replace(
            self,
            components=self.components[:num_components],
            variances=self.variances[:num_components],
        )

    def whiten(
        self, df: DataFrame, column: str = "embedding", output_column: str = "whitened"
    ) -> DataFrame:
        """Add or replace ``output_column`` with the whitened vectors, without a shuffle. Invalid vectors yield null.

        Elements beyond the fitted dimension are ignored.
        """

        def whiten_batch(vectors: pa.Array) -> pa.Array:
            # Unlike BLAS, einsum rounds a row the same way regardless of its position in the batch.
            return from_matrix(
                np.einsum(
                    "rd,cd->rc",
                    _to_padded_matrix(vectors, len(mean)) - mean,
                    whitening_matrix,
                )
            )

        ship_package(df.sparkSession)
        mean = self.mean
        whitening_matrix = self.components / np.sqrt(self.variances)[:, None]
        is_valid = is_finite_vector(col(column))
        vector = when(is_valid, col(column)).otherwise(array())
        return df.withColumn(
            output_column,
            when(is_valid, arrow_udf(whiten_batch, "array<double>")(vector)),
        )

    def identity_error(self, df: DataFrame, column: str = "embedding") -> float:
        """Return the maximum absolute difference between the whitened vectors' covariance and the identity matrix."""
        count, _, scatter = compute_scatter_matrix(
            store(self.whiten(df.select(column), column, column)), column
        )
        return float(
            np.abs(scatter / max(count, 1) - np.eye(len(scatter))).max(initial=0)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        write_bytes(spark, path, serialize_arrays(*map(np.asarray, astuple(self))))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Whitening":
        count, *arrays, total_variance = unpack(read_bytes(spark, path))
        return cls(int(count), *arrays, float(total_variance))


def fit_whitening(df: DataFrame, column: str = "embedding") -> Whitening:
    """Fit a whitening transform to all valid vectors in ``column``, using the population covariance.

    Vectors are not deduplicated, and other columns are ignored. With fewer than two distinct vectors, the result has
    no components.
    """
    count, mean, scatter = compute_scatter_matrix(df, column)
    columns = orthogonalise_columns(pivoted_cholesky(scatter)).T
    norms = np.linalg.norm(columns, axis=1)
    order = np.argsort(-norms, kind="stable")
    signs = np.array([np.sign(values[np.abs(values).argmax()]) for values in columns])
    components = columns * (signs / norms)[:, None]
    divisor = max(count, 1)
    return Whitening(
        count,
        mean,
        components[order],
        norms[order] ** 2 / divisor,
        float(scatter.trace() / divisor),
    )


def is_finite_vector(vector: Column) -> Column:
    # A null element turns a false arrays_overlap result into null. Unlike a per-element lambda, it supports codegen.
    return arrays_overlap(
        vector.cast("array<double>"), double_array([np.nan, np.inf, -np.inf])
    ).eqNullSafe(False)


def compute_scatter_matrix(
    df: DataFrame, column: str
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the count, mean and scatter matrix (sum of centred outer products) of the valid vectors."""

    def compute_partial_scatter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(mean), len(mean)))
        for batch in batches:
            centred = _to_padded_matrix(batch["vector"], len(mean)) - mean
            total += centred.T @ centred
        row_idx, col_idx = np.nonzero(np.triu(total))
        yield pa.record_batch(
            {"first": row_idx, "second": col_idx, "product": total[row_idx, col_idx]}
        )

    ship_package(df.sparkSession)
    vectors = df.select(col(column).cast("array<double>").alias("vector")).filter(
        is_finite_vector(col("vector"))
    )
    # Prepend 1 to every vector so that the sum at position 0 is the row count.
    elements = vectors.select(posexplode(array_prepend("vector", 1.0)))
    count, *sums = [
        total for _, total in sorted(elements.groupBy("pos").sum("col").collect())
    ] or [0]
    mean = np.array(sums) / max(count, 1)
    scatter = np.zeros((len(sums), len(sums)))
    partial_sums = vectors.mapInArrow(
        compute_partial_scatter, "first bigint, second bigint, product double"
    )
    row_idx, col_idx, total = map(
        to_numpy,
        partial_sums.groupBy("first", "second").sum("product").toArrow().columns,
    )
    scatter[row_idx, col_idx] = scatter[col_idx, row_idx] = total
    return int(count), mean, scatter


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """Return a factor L with L Lᵀ = ``matrix`` and as many columns as its rank, triangular in pivot order.

    Each pivot is the dimension with the largest residual variance. A dimension whose residual is only rounding error,
    relative to its own variance, is linearly dependent on earlier pivots and is never selected.
    """
    dim = len(matrix)
    factor = np.zeros((dim, dim))
    residual = matrix.diagonal().copy()
    tolerance = 16 * dim * EPSILON * residual
    unpivoted = np.ones(dim, bool)
    for rank in range(dim):
        if not (eligible := unpivoted & (residual > tolerance)).any():
            return factor[:, :rank]
        pivot = np.where(eligible, residual, 0).argmax()
        factor[:, rank] = (
            unpivoted
            * (matrix[pivot] - factor[:, :rank] @ factor[pivot, :rank])
            / np.sqrt(residual[pivot])
        )
        residual -= factor[:, rank] ** 2
        unpivoted[pivot] = False
    return factor


def orthogonalise_columns(factor: np.ndarray) -> np.ndarray:
    """Apply Jacobi rotations until all columns are orthogonal. Rotations preserve ``factor @ factor.T``."""
    columns = factor.T.copy()
    tolerance = len(factor) * EPSILON
    for _ in range(MAX_SWEEPS):
        if not sum(
            _apply_jacobi_rotations(columns, left_idx, right_idx, tolerance)
            for left_idx, right_idx in _round_robin_pairs(len(columns))
        ):
            return columns.T
    raise ArithmeticError("the Jacobi rotations did not converge")


def _round_robin_pairs(num_columns: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield every pair of column indices once, in rounds of disjoint pairs that can be rotated together."""
    left_idx = np.arange(num_columns)
    for round_idx in range(num_columns):
        right_idx = (round_idx - left_idx) % num_columns
        yield left_idx[left_idx < right_idx], right_idx[left_idx < right_idx]


def _apply_jacobi_rotations(
    columns: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray, tolerance: float
) -> int:
    """Orthogonalise each pair in place using the smaller rotation angle. Return the number of pairs rotated."""
    left, right = columns[left_idx], columns[right_idx]
    left_sq_norm, right_sq_norm, dot = (
        (a * b).sum(axis=1) for a, b in [(left, left), (right, right), (left, right)]
    )
    needs_rotation = np.abs(dot) > tolerance * np.sqrt(left_sq_norm) * np.sqrt(
        right_sq_norm
    )
    ratio = (
        (right_sq_norm - left_sq_norm)[needs_rotation] / (2 * dot[needs_rotation])
    )[:, None]
    tangent = np.copysign(1, ratio) / (np.abs(ratio) + np.hypot(1, ratio))
    cosine, left, right = (
        1 / np.hypot(1, tangent),
        left[needs_rotation],
        right[needs_rotation],
    )
    columns[left_idx[needs_rotation]] = cosine * (left - tangent * right)
    columns[right_idx[needs_rotation]] = cosine * (right + tangent * left)
    return int(needs_rotation.sum())


def _to_padded_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    values, offsets = from_lists(vectors)
    sizes = np.diff(offsets)
    matrix = np.zeros((len(vectors), sizes.max(initial=dim)))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix[:, :dim]
