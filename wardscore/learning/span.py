"""Project sparse vectors of any dimension to compact dense vectors, preserving the distance to every landmark.

A kernel model needs only the distances from rows to its landmarks. Those depend on a row's coordinates in the subspace
spanned by the landmarks and on the norm of its residual. This takes at most one dimension per landmark plus one,
regardless of the number of features, so the dense solver and scorer work on sparse rows unchanged.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from wardscore.learning.kernel import row_by_row
from wardscore.learning.landmarks import sample_rows_by_hash
from wardscore.operators.columns import FEATURES
from wardscore.operators.vectors import iter_row_blocks, to_vectors, clip_extreme_values

_BLOCK_NUMBERS = 1 << 21
_RANK_TOLERANCE = 1e-11


@dataclass(frozen=True, eq=False)
class LandmarkSpan:
    """The subspace spanned by the L2-normalized landmarks, which are stored in COO format sorted by feature index.

    ``slots`` holds each entry's feature index and ``owners`` its landmark index. The columns of ``axes`` are the
    linear combinations of the landmarks that form an orthonormal basis.
    A sparse vector is a struct of the parallel arrays ``slots`` and ``values``.
    """

    slots: np.ndarray
    owners: np.ndarray
    values: np.ndarray
    axes: np.ndarray

    @classmethod
    def fit(
        cls, vectors: DataFrame, id_cols: Sequence[str], num_landmarks: int
    ) -> "LandmarkSpan":
        """Build the span of the rows that a training set would sample as landmarks from materialized ``vectors``."""
        return cls.of(
            sample_rows_by_hash(vectors, id_cols, num_landmarks, vectors.count())[
                FEATURES
            ].combine_chunks()
        )

    @classmethod
    def of(cls, landmarks: pa.StructArray) -> "LandmarkSpan":
        (row_idx, col_idx, values), num_landmarks = _to_coo(landmarks), len(landmarks)
        norms = np.sqrt(np.bincount(row_idx, np.square(values), num_landmarks))
        order = np.argsort(col_idx, kind="stable")
        normalized = values / np.where(norms > 0, norms, 1)[row_idx]
        span = cls(
            col_idx[order], row_idx[order], normalized[order], np.eye(num_landmarks)
        )

        gram = np.zeros((num_landmarks, num_landmarks))
        active_cols = np.unique(col_idx)
        for block in iter_row_blocks(len(active_cols), num_landmarks, _BLOCK_NUMBERS):
            dense_block = span._values_at(active_cols[block])
            gram += dense_block.T @ dense_block
        eigvals, eigvecs = np.linalg.eigh(gram)
        significant = eigvals > _RANK_TOLERANCE * eigvals.max(initial=0)
        return replace(
            span,
            axes=np.ascontiguousarray(
                eigvecs[:, significant] / np.sqrt(eigvals[significant])
            ),
        )

    @classmethod
    def from_document(cls, document: dict) -> "LandmarkSpan":
        col_idx, row_idx = (
            np.array(document[name], np.int64) for name in ("slots", "owners")
        )
        return cls(
            col_idx,
            row_idx,
            np.array(document["values"]),
            np.array(document["axes"]).reshape(document["shape"]),
        )

    def to_document(self) -> dict:
        return {name: array.tolist() for name, array in vars(self).items()} | {
            "shape": self.axes.shape
        }

    def coordinates(self, vectors: pa.StructArray) -> np.ndarray:
        """Return each vector's coordinates in the span, followed by its distance from the span.

        The cost scales with the number of stored entries, and a vector's result is independent of its batch.
        """
        row_idx, col_idx, values = _to_coo(vectors)
        coords = np.zeros((len(vectors), self.axes.shape[1]))
        for block in iter_row_blocks(len(col_idx), len(self.axes), _BLOCK_NUMBERS):
            unique_cols, inverse = np.unique(col_idx[block], return_inverse=True)
            basis_rows = row_by_row(self._values_at(unique_cols), self.axes)
            np.add.at(coords, row_idx[block], basis_rows[inverse] * values[block, None])
        residual_sq = np.bincount(row_idx, np.square(values), len(vectors)) - np.square(
            coords
        ).sum(axis=1)
        return np.column_stack([coords, np.sqrt(np.maximum(residual_sq, 0))])

    def project(self, vectors: Column) -> Column:
        """Return the :meth:`coordinates` of a column of sparse vectors as arrays, without a shuffle."""

        @arrow_udf("array<double>")
        def span_coordinates(batch: pa.Array) -> pa.Array:
            return to_vectors(self.coordinates(batch))

        return span_coordinates(vectors)

    def _values_at(self, col_idx: np.ndarray) -> np.ndarray:
        """Return a dense matrix of landmark values, with a row per given feature index and a column per landmark."""
        starts = np.searchsorted(self.slots, col_idx)
        sizes = np.searchsorted(self.slots, col_idx, "right") - starts
        entry_idx = np.repeat(starts + sizes - sizes.cumsum(), sizes) + np.arange(
            sizes.sum()
        )
        dense = np.zeros((len(col_idx), len(self.axes)))
        dense[np.arange(len(col_idx)).repeat(sizes), self.owners[entry_idx]] = (
            self.values[entry_idx]
        )
        return dense


def _to_coo(vectors: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices, column indices and values of all stored entries."""
    indices, values = vectors.flatten()
    row_idx = np.arange(len(vectors)).repeat(
        indices.value_lengths().fill_null(0).to_numpy()
    )
    return (
        row_idx,
        indices.flatten().to_numpy(),
        clip_extreme_values(values.flatten().to_numpy()),
    )
