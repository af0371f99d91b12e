"""The RBF kernel ``exp(-gamma * squared distance)`` and its Nystroem approximation from landmark rows."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from wardscore.learning.landmarks import (
    KMEANS_PASSES,
    centre_landmarks,
    deduplicate_vectors,
    sample_rows_by_hash,
)
from wardscore.operators.columns import FEATURES
from wardscore.operators.vectors import (
    iter_row_blocks,
    sum_over_rows,
    to_matrix,
    to_vectors,
    clip_extreme_values,
)
from wardscore.sources.files import DocumentLog

FEATURE_MAP_LANDMARKS = 256

_MIN_EIGENVALUE = 1e-9
_CACHE_BLOCK_ELEMENTS = 1 << 16
# Smaller kernel values do not affect any sum, but produce subnormal numbers, which are slow on CPUs.
_MIN_EXPONENT = -300.0


def rbf(
    rows: np.ndarray,
    landmarks: np.ndarray,
    gamma: float,
    matmul_fn: Callable = np.matmul,
) -> np.ndarray:
    """Return the kernel between every row of a batch and every landmark."""
    rows = clip_extreme_values(rows)
    landmarks = clip_extreme_values(landmarks)
    exponents = matmul_fn(rows, 2 * gamma * landmarks.T)
    exponents -= gamma * np.square(rows).sum(axis=1)[:, None]
    exponents -= gamma * np.square(landmarks).sum(axis=1)
    return np.exp(np.minimum(exponents, 0, out=exponents), out=exponents)


def rbf_blocks(
    rows: np.ndarray, landmarks: np.ndarray, gammas: Sequence[float]
) -> Iterator[tuple[int, slice, np.ndarray]]:
    """Yield (gamma index, row slice, kernel) for each block and gamma. The next iteration overwrites the kernel.

    Two buffers that fit in the CPU cache are reused, because allocating new ones costs more than filling them.
    """
    rows = clip_extreme_values(rows)
    landmarks = clip_extreme_values(landmarks)
    left = np.column_stack(
        [rows, np.einsum("ij,ij->i", rows, rows), np.ones(len(rows))]
    )
    right = np.vstack(
        [-2 * landmarks.T, np.ones(len(landmarks)), np.square(landmarks).sum(axis=1)]
    ).copy()
    buffers = np.empty(
        (2, max(_CACHE_BLOCK_ELEMENTS // len(landmarks), 1), len(landmarks))
    )
    for block in iter_row_blocks(len(rows), len(landmarks), _CACHE_BLOCK_ELEMENTS):
        distances, kernel = buffers[:, : len(left[block])]
        np.matmul(left[block], right, out=distances)
        for gamma_idx, gamma in enumerate(gammas):
            if not gamma_idx or gamma != gammas[gamma_idx - 1]:
                np.multiply(distances, -gamma, out=kernel)
                np.exp(kernel.clip(_MIN_EXPONENT, 0.0, out=kernel), out=kernel)
            yield gamma_idx, block, kernel


def row_by_row(rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Compute ``rows @ matrix`` one row at a time, so rounding does not depend on a row's position in the batch."""
    return np.matmul(rows[:, None, :], matrix)[:, 0, :]


@dataclass(frozen=True, eq=False)
class KernelMap:
    """A Nystroem feature map: dot products of mapped vectors approximate the kernel."""

    landmarks: np.ndarray
    gamma: float

    @classmethod
    def fit(
        cls,
        vectors: DataFrame,
        row_id: Sequence[str],
        gamma: float,
        num_landmarks: int = FEATURE_MAP_LANDMARKS,
        kmeans_passes: int = KMEANS_PASSES,
    ) -> "KernelMap":
        """Sample landmarks, one per output dimension, from materialized ``vectors`` and refine them with k-means."""
        sample = deduplicate_vectors(
            sample_rows_by_hash(vectors, row_id, num_landmarks, vectors.count())
        )[FEATURES].combine_chunks()
        initial_landmarks = to_matrix(sample) if len(sample) else np.zeros((0, 0))
        return cls(
            centre_landmarks(vectors, initial_landmarks, gamma, kmeans_passes), gamma
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KernelMap":
        document = DocumentLog(spark, path).current()
        return cls(
            np.array(document["landmarks"]).reshape(document["shape"]),
            document["gamma"],
        )

    def save(self, spark: SparkSession, path: str) -> None:
        document = {
            "gamma": self.gamma,
            "shape": self.landmarks.shape,
            "landmarks": self.landmarks.tolist(),
        }
        DocumentLog(spark, path).publish(document)

    def whitening(self) -> np.ndarray:
        """Return the symmetric inverse square root of the landmark Gram matrix."""
        eigvals, eigvecs = np.linalg.eigh(
            rbf(self.landmarks, self.landmarks, self.gamma)
        )
        above_threshold = eigvals > _MIN_EIGENVALUE
        return (
            eigvecs[:, above_threshold] / np.sqrt(eigvals[above_threshold])
        ) @ eigvecs[:, above_threshold].T


def kernel_expansion(
    features: Column, landmarks: np.ndarray, gamma: float, weights: np.ndarray
) -> Column:
    """Return an array with one weighted sum of landmark kernels per column of ``weights``."""

    @arrow_udf("array<double>")
    def compute_expansion(vectors: pa.Array) -> pa.Array:
        if not len(landmarks):
            return to_vectors(np.zeros((len(vectors), weights.shape[1])))
        return to_vectors(
            row_by_row(rbf(to_matrix(vectors), landmarks, gamma, row_by_row), weights)
        )

    return compute_expansion(features)


def rbf_features(
    vectors: DataFrame, kernel_map: KernelMap, name: str = "mapped"
) -> DataFrame:
    """Replace the feature vector with its kernel-mapped vector, without a shuffle."""
    mapped = kernel_expansion(
        col(FEATURES), kernel_map.landmarks, kernel_map.gamma, kernel_map.whitening()
    )
    return vectors.withColumn(name, mapped).drop(FEATURES)


def compute_approximation_errors(
    vectors: DataFrame, kernel_map: KernelMap, probes: np.ndarray
) -> tuple[int, float | None, float | None]:
    """Evaluate a kernel map in one pass. Return the row count and two mean errors, which are None for empty input.

    The first compares the exact kernel with the mapped dot product, over all pairs of a row and one of the ``probes``.
    The second is the deviation of a mapped row's squared norm from 1, which bounds the mean error over all row pairs.
    """
    landmarks = kernel_map.landmarks
    gamma = kernel_map.gamma
    whitening = kernel_map.whitening()
    if not len(landmarks) or not len(probes):
        return vectors.count(), None, None
    mapped_probes = rbf(probes, landmarks, gamma) @ whitening

    def add_batch(batch: pa.RecordBatch, sums: list[np.ndarray]) -> None:
        rows = to_matrix(batch[FEATURES])
        mapped = rbf(rows, landmarks, gamma) @ whitening
        errors = np.abs(mapped @ mapped_probes.T - rbf(rows, probes, gamma))
        sums[0] += (
            len(rows),
            errors.sum() / len(probes),
            np.abs(1 - np.square(mapped).sum(axis=1)).sum(),
        )

    count, *totals = sum_over_rows(vectors.select(FEATURES), add_batch, [(3,)])[
        0
    ].tolist()
    return int(count), *(total / count if count else None for total in totals)


def add_class_affinity(
    vectors: DataFrame, labelled_df: DataFrame, label: str, kernel_map: KernelMap
) -> DataFrame:
    """Add ``affinity_0`` and ``affinity_1``: the mean kernel to each class's labelled rows, or null if it has none.

    The mean of dot products equals the dot product with the mean, so one pass aggregates each class to its mean
    mapped vector and avoids a cross join.
    """
    landmarks = kernel_map.landmarks
    gamma = kernel_map.gamma

    def add_batch(batch: pa.RecordBatch, sums: list[np.ndarray]) -> None:
        one_hot_labels = (batch[label].to_numpy()[:, None] == np.arange(2)).astype(
            float
        )
        sums[0] += one_hot_labels.sum(axis=0)
        sums[1] += rbf(to_matrix(batch[FEATURES]), landmarks, gamma).T @ one_hot_labels

    counts, kernel_sums = sum_over_rows(
        labelled_df.select(FEATURES, label), add_batch, [(2,), (len(landmarks), 2)]
    )
    whitening = kernel_map.whitening()
    weights = whitening @ (whitening @ (kernel_sums / np.maximum(counts, 1)))
    affinity_exprs = [
        f"greatest(0D, least(1D, _means[{value}]))" if counts[value] else "double(NULL)"
        for value in (0, 1)
    ]
    return (
        vectors.withColumn(
            "_means", kernel_expansion(col(FEATURES), landmarks, gamma, weights)
        )
        .selectExpr(
            "*",
            f"{affinity_exprs[0]} AS affinity_0",
            f"{affinity_exprs[1]} AS affinity_1",
        )
        .drop("_means")
    )
