"""PCA whitening of embeddings using pivoted Cholesky factorisation and one-sided Jacobi rotations.

Spark computes the mean in one pass and the scatter matrix of the centred vectors in a second. The scatter matrix, whose
size depends only on the dimension, is factored as L L^T with diagonal pivoting. Plane rotations then orthogonalise the
columns of L while preserving L L^T: the squared column norms are its eigenvalues, and the normalised columns its
eigenvectors (Veselic and Hari, "A note on a one-sided Jacobi algorithm", 1989). This preserves the relative accuracy of
small eigenvalues, which matters because whitening divides by them. Vectors are never shuffled.

A vector is invalid and ignored if it is null, has a null or non-finite element, or is not of the most common length.
Rows are not deduplicated. Zero-variance directions cannot be whitened and are dropped, so an empty table, a single
vector or a table of identical vectors yields no components. Repeated eigenvalues get an arbitrary orthonormal basis.
"""

import json
from collections.abc import Callable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from fraudloom.llm.tree_sums import tree_sum
from fraudloom.llm.udfs import chunked_udf

_EPSILON = np.finfo(np.float64).eps
# Jacobi sweeps converge quadratically, and about ten suffice. Reaching this limit is an error.
_MAX_SWEEPS = 100


class Whitening(NamedTuple):
    """A whitening model fitted on ``count`` vectors. ``sums`` holds their per-dimension totals, exact for integers.

    ``eigenvalues`` are those of the population covariance, descending. ``components`` has one unit column for each.
    """

    count: int
    sums: tuple[Fraction, ...]
    eigenvalues: np.ndarray
    components: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.eigenvalues / self.total_variance

    def accepts(self, vector: Column) -> Column:
        """Check that a vector is finite and has the fitted dimension."""
        return _is_finite(vector) & (F.array_size(vector) == len(self.sums))

    def whiten(self, vector: Column) -> Column:
        """Project a vector onto the components and scale to unit variance. Invalid vectors map to null."""
        return _map_vectors(F.when(self.accepts(vector), vector), self.projection())

    def restore(self, whitened: Column) -> Column:
        """Invert ``whiten``. Dropped components are not recovered, and invalid coordinates map to null."""
        num_components = len(self.eigenvalues)
        loadings = self.components * np.sqrt(self.eigenvalues)
        mean = np.array([float(total / self.count) for total in self.sums])
        is_valid = _is_finite(whitened) & (F.array_size(whitened) == num_components)
        return _map_vectors(
            F.when(is_valid, whitened),
            lambda coords: _to_matrix(coords, num_components) @ loadings.T + mean,
        )

    def projection(self) -> Callable[[pa.Array], np.ndarray]:
        """Return a function that maps valid vectors to a matrix of whitened coordinates."""
        centre = _make_centring_transform(self.count, self.sums)
        weights = self.components / np.sqrt(self.eigenvalues)
        return lambda vectors: centre(vectors) @ weights

    def to_json(self) -> str:
        """Serialise the model losslessly, so that later vectors and queries are projected into the same space."""
        arrays = {
            "eigenvalues": self.eigenvalues.tolist(),
            "components": self.components.tolist(),
        }
        return json.dumps(
            self._replace(sums=list(map(str, self.sums)), **arrays)._asdict()
        )

    @classmethod
    def from_json(cls, text: str) -> "Whitening":
        parsed = cls(**json.loads(text))
        return parsed._replace(
            sums=tuple(map(Fraction, parsed.sums)),
            eigenvalues=np.array(parsed.eigenvalues),
            components=np.reshape(
                parsed.components, (len(parsed.sums), len(parsed.eigenvalues))
            ),
        )


def fit(df: DataFrame, vector: Column, max_components: int | None = None) -> Whitening:
    """Fit the top principal components on all valid vectors. The largest-magnitude entry of each is positive."""
    vectors = df.select(vector.alias("vector")).filter(_is_finite(F.col("vector")))
    count, sums = _count_and_sum_vectors(vectors)
    if not count:
        return Whitening(0, (), np.empty(0), np.empty((0, 0)), 0.0)
    valid_vectors = vectors.filter(F.array_size("vector") == len(sums))
    covariance = _compute_covariance(
        valid_vectors, _make_centring_transform(count, sums), len(sums)
    )
    columns = orthogonalise_columns(pivoted_cholesky(covariance))
    eigenvalues = np.square(columns).sum(axis=0)
    top_indices = np.argsort(-eigenvalues, kind="stable")[:max_components]
    components = columns[:, top_indices] / np.sqrt(eigenvalues[top_indices])
    components *= np.sign(
        components[np.abs(components).argmax(axis=0), np.arange(len(top_indices))]
    )
    return Whitening(
        count, sums, eigenvalues[top_indices], components, float(covariance.trace())
    )


def identity_error(df: DataFrame, vector: Column, model: Whitening) -> float:
    """Return the maximum absolute difference between the covariance of all whitened vectors and the identity matrix.

    On data other than the training set, this measures distribution drift.
    """
    num_components = len(model.eigenvalues)
    if not num_components:
        return 0.0
    vectors = df.select(vector.alias("vector")).filter(model.accepts(F.col("vector")))
    return float(
        np.abs(
            _compute_covariance(vectors, model.projection(), num_components)
            - np.eye(num_components)
        ).max()
    )


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """Factor a positive semi-definite ``matrix`` as L L^T and return L, which is triangular in pivot row order.

    Dimensions whose residual is only rounding noise are never pivots, so L has rank(``matrix``) columns.
    """
    size = len(matrix)
    factor = np.zeros((size, size))
    residual = matrix.diagonal().copy()
    tolerance = 64 * size * _EPSILON * matrix.diagonal()
    is_active = np.ones(size, bool)
    for step in range(size):
        candidates = np.where(is_active & (residual > tolerance), residual, 0.0)
        if not candidates.any():
            return factor[:, :step]
        pivot = candidates.argmax()
        factor[:, step] = (
            is_active
            * (matrix[:, pivot] - factor[:, :step] @ factor[pivot, :step])
            / np.sqrt(residual[pivot])
        )
        residual -= np.square(factor[:, step])
        is_active[pivot] = False
    return factor


def orthogonalise_columns(factor: np.ndarray) -> np.ndarray:
    """Return a copy of ``factor`` with its columns rotated pairwise until orthogonal to working precision."""
    columns = factor.T.copy()
    tolerance = 2 * np.sqrt(len(factor)) * _EPSILON
    for _ in range(_MAX_SWEEPS):
        if not sum(
            _apply_jacobi_rotations(columns, left, right, tolerance)
            for left, right in _iter_disjoint_pairs(len(columns))
        ):
            return columns.T
    raise ArithmeticError("the Jacobi rotations did not converge")


def _iter_disjoint_pairs(count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all index pairs, in batches of disjoint pairs that can be rotated simultaneously."""
    left = np.arange(count)
    for index_sum in range(count):
        right = (index_sum - left) % count
        yield left[left < right], right[left < right]


def _apply_jacobi_rotations(
    columns: np.ndarray, left: np.ndarray, right: np.ndarray, tolerance: float
) -> int:
    """Orthogonalise each pair in place using the smaller rotation angle. Return how many exceeded ``tolerance``."""
    first, second = columns[left], columns[right]
    first_norm_sq = (first * first).sum(1)
    second_norm_sq = (second * second).sum(1)
    dot = (first * second).sum(1)
    norm_sq_diff = second_norm_sq - first_norm_sq
    divisor = norm_sq_diff + np.copysign(np.hypot(norm_sq_diff, 2 * dot), norm_sq_diff)
    tangent = np.divide(
        2 * dot, divisor, out=np.zeros_like(norm_sq_diff), where=divisor != 0
    )[:, None]
    cosine = 1 / np.hypot(1.0, tangent)
    columns[left], columns[right] = cosine * (first - tangent * second), cosine * (
        second + tangent * first
    )
    return np.count_nonzero(
        np.abs(dot) > tolerance * np.sqrt(first_norm_sq) * np.sqrt(second_norm_sq)
    )


def _is_finite(vector: Column) -> Column:
    """Check that all elements are finite. Spark sorts null first and NaN last, so testing the extremes is enough."""
    lowest = F.get(F.sort_array(vector), 0)
    highest = F.array_max(vector)
    return ((lowest > float("-inf")) & (highest < float("inf"))).eqNullSafe(True)


def _count_and_sum_vectors(vectors: DataFrame) -> tuple[int, tuple[Fraction, ...]]:
    """Return the count and per-dimension sums of the vectors of the most common length; ties go to the longest."""
    length_counts = vectors.groupBy(F.array_size("vector").alias("length")).count()
    if not (
        most_common := length_counts.orderBy(F.desc("count"), F.desc("length")).first()
    ):
        return 0, ()
    is_integral = isinstance(
        vectors.schema["vector"].dataType.elementType, IntegralType
    )
    elements = vectors.filter(F.array_size("vector") == most_common.length).select(
        F.posexplode("vector")
    )
    sums = elements.groupBy("pos").agg(
        F.sum(F.col("col").cast("decimal(28,0)" if is_integral else "double"))
    )
    return most_common["count"], tuple(
        Fraction(total) for _, total in sorted(sums.collect())
    )


def _make_centring_transform(
    count: int, sums: tuple[Fraction, ...]
) -> Callable[[pa.Array], np.ndarray]:
    """Return a function that subtracts the mean in two parts, to avoid losing precision far from the origin."""
    mean_high = np.array([float(total / count) for total in sums])
    mean_low = np.array(
        [
            float(total / count - Fraction(high))
            for total, high in zip(sums, mean_high, strict=True)
        ]
    )
    return lambda vectors: _to_matrix(vectors, len(sums)) - mean_high - mean_low


def _to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Return a matrix with one row per non-null vector."""
    return vectors.flatten().to_numpy().reshape(len(vectors) - vectors.null_count, dim)


def _map_vectors(vector: Column, transform: Callable[[pa.Array], np.ndarray]) -> Column:
    """Apply a batch ``transform`` that returns one matrix row per non-null vector. Nulls are preserved."""

    def transform_chunk(vectors: pa.Array) -> pa.Array:
        matrix = transform(vectors)
        end_offsets = matrix.shape[1] * np.cumsum(
            vectors.is_valid().to_numpy(zero_copy_only=False), dtype=np.int32
        )
        return pa.ListArray.from_arrays(
            np.insert(end_offsets, 0, 0), matrix.ravel(), mask=vectors.is_null()
        )

    return chunked_udf(transform_chunk, pa.list_(pa.float64()))(vector)


def _compute_covariance(
    vectors: DataFrame, centre: Callable[[pa.Array], np.ndarray], dim: int
) -> np.ndarray:
    """Compute the covariance of the vectors after applying ``centre``, correcting for any residual mean."""

    def update_scatter(scatter: np.ndarray, batch: pa.RecordBatch) -> None:
        augmented = np.column_stack([np.ones(len(batch)), centre(batch["vector"])])
        scatter += augmented.T @ augmented

    scatter = tree_sum(vectors, update_scatter, (dim + 1, dim + 1))
    moments = scatter / max(scatter[0, 0], 1.0)
    return moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
