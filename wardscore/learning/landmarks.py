"""Landmark selection for the kernel expansion: deterministic row sampling followed by k-means refinement."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wardscore.functions.sql import quote_identifiers
from wardscore.operators.columns import FEATURES
from wardscore.operators.vectors import (
    iter_row_blocks,
    squared_distances,
    sum_over_rows,
    to_matrix,
)

KMEANS_PASSES = 5

_QUANTIZATION_STEP = 2.0**-10


def sample_rows_by_hash(
    vectors: DataFrame, row_id: Sequence[str], sample_size: int, row_count: int
) -> pa.Table:
    """Return the ``sample_size`` rows with the smallest id hashes, in hash order. ``row_count`` is the table size."""
    hash_expr = f"xxhash64('landmark', {quote_identifiers(row_id)})"
    max_hash = (
        min(2**64 * (2 * sample_size + 100) // max(row_count, 1), 2**64 - 1) - 2**63
    )
    return (
        vectors.where(f"{hash_expr} <= {max_hash}")
        .orderBy(expr(hash_expr))
        .limit(sample_size)
        .toArrow()
    )


def deduplicate_vectors(table: pa.Table) -> pa.Table:
    """Deduplicate rows by feature vector, keeping the first occurrence."""
    if not table.num_rows:
        return table
    _, first_idx = np.unique(
        to_matrix(table[FEATURES].combine_chunks()), axis=0, return_index=True
    )
    return table.take(np.sort(first_idx))


def centre_landmarks(
    vectors: DataFrame,
    landmarks: np.ndarray,
    gamma: float,
    max_passes: int = KMEANS_PASSES,
) -> np.ndarray:
    """Move each landmark to the centroid of its nearest rows, using k-means passes over all rows.

    The approximation error is bounded by the distances from rows to their landmarks (Zhang, Tsang and Kwok 2008).
    Rows are weighted by their kernel to the landmark, so extreme outliers do not shift it. Updates are quantized
    so that the result does not depend on summation order.
    """
    for _ in range(max_passes if len(landmarks) else 0):
        updates = (
            np.round(_mean_offsets(vectors, landmarks, gamma) / _QUANTIZATION_STEP)
            * _QUANTIZATION_STEP
        )
        if not updates.any():
            break
        landmarks = landmarks + updates
    return landmarks


def _mean_offsets(
    vectors: DataFrame, landmarks: np.ndarray, gamma: float
) -> np.ndarray:
    def add_batch(batch: pa.RecordBatch, sums: list[np.ndarray]) -> None:
        for block in iter_row_blocks(len(batch), len(landmarks)):
            rows = to_matrix(batch[FEATURES][block])
            distances = squared_distances(rows, landmarks)
            nearest_idx = distances.argmin(axis=1)
            weights = np.exp(-gamma * distances.min(axis=1))[:, None]
            np.add.at(sums[0], nearest_idx, weights * (rows - landmarks[nearest_idx]))
            np.add.at(sums[1], nearest_idx, weights)

    offsets, weights = sum_over_rows(
        vectors.select(FEATURES), add_batch, [landmarks.shape, (len(landmarks), 1)]
    )
    return offsets / np.where(weights > 0, weights, 1)
