"""Hinge loss Hessian estimates from a bounded sample of rows, used to precondition the solver."""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby

import numpy as np

from wardscore.learning.hinge import curvatures, compute_whitening

SAMPLE_ROWS_PER_LANDMARK = 128
MAX_SAMPLE_ROWS = 1 << 18
BAND_ROWS_PER_LANDMARK = 10
TABLE_ROWS_PER_BAND_ROW = 32
MAX_KEPT_BYTES = 1 << 30

_CURVATURE_DECAY = 0.05
_LOW_CURVATURE_THRESHOLD = 0.1
_BLOCK_ROWS = 2048
_SKETCH_WIDTH = 16


def sample_size(landmarks: int) -> int:
    return max(min(SAMPLE_ROWS_PER_LANDMARK * landmarks, MAX_SAMPLE_ROWS), landmarks)


class SampleKernel:
    """One candidate's sample-to-landmark kernel, cached as ``cache_dtype`` if given, otherwise computed on demand."""

    def __init__(
        self,
        rows: np.ndarray,
        landmarks: np.ndarray,
        similarity: Callable,
        cache_dtype: np.dtype | None = None,
    ):
        self.rows = rows
        self._landmarks = landmarks
        self._similarity = similarity
        self.gram = similarity(landmarks, landmarks)
        self.whitening, self._unwhitening = compute_whitening(self.gram)
        self._kept = (
            None
            if cache_dtype is None
            else np.empty((len(rows), len(landmarks)), cache_dtype)
        )
        for block in _iter_block_slices(0 if cache_dtype is None else len(rows)):
            self._kept[block] = self.whiten(similarity(rows[block], landmarks))

    def whiten(self, similarity: np.ndarray) -> np.ndarray:
        return similarity @ self.whitening[:-1, :-1]

    def of(self, rows: slice | np.ndarray) -> np.ndarray:
        """Return a copy of the whitened kernel for the selected rows."""
        if self._kept is None:
            return self.whiten(self._similarity(self.rows[rows], self._landmarks))
        return self._kept[rows].astype(float)

    def curvatures(
        self, signs: np.ndarray, trials: np.ndarray, block: slice
    ) -> np.ndarray:
        if self._kept is None:
            return curvatures(
                self._similarity(self.rows[block], self._landmarks),
                signs[:, block],
                trials,
            )
        whitened = np.tensordot(trials, self._unwhitening.T, 1).astype(self._kept.dtype)
        return curvatures(self._kept[block], signs[:, block], whitened)


class LeverageEstimator:
    """Estimates ridge leverage scores for a candidate's Hessian from a uniform sample of rows (Cohen et al. 2015).

    ``penalty`` is the L2 regularisation strength relative to the losses of the sampled rows.
    """

    def __init__(self, drawn: SampleKernel, penalty: float):
        scatter_matrix = sum(
            rows.T @ rows for rows in map(drawn.of, _iter_block_slices(len(drawn.rows)))
        )
        eigvals, eigvecs = np.linalg.eigh(scatter_matrix)
        projection = np.random.default_rng(0).normal(
            size=(len(eigvals), _SKETCH_WIDTH)
        ) / np.sqrt(_SKETCH_WIDTH)
        sketch = eigvecs / np.sqrt(np.maximum(eigvals, 0) + penalty) @ projection
        self._sketch = drawn.whitening[:-1, :-1] @ sketch
        self._mean = max(np.trace(sketch.T @ scatter_matrix @ sketch), 1) / len(
            drawn.rows
        )

    def of(self, similarity: np.ndarray) -> np.ndarray:
        """Return leverage scores from the row-to-landmark kernel, normalised to a mean of about 1."""
        out_of_sample_leverage = np.square(similarity @ self._sketch).sum(axis=1)
        return out_of_sample_leverage / (1 + out_of_sample_leverage) / self._mean


class SampledFit:
    """Hessian estimation state for one fit. ``signs`` is 0 for sampled rows excluded from the fit.

    ``sample_weights`` is the number of table rows that each sampled row represents. ``landmark_weights`` is the
    number that a row located at each landmark would represent.
    """

    def __init__(
        self,
        kernel: SampleKernel,
        signs: np.ndarray,
        sample_weights: np.ndarray,
        landmark_weights: np.ndarray,
    ):
        self.kernel, self.signs = kernel, signs
        self._rows_each = sample_weights
        self._rows_near = landmark_weights
        self._by_row = np.zeros(len(signs))

    def hessian(self, row_curvatures: np.ndarray) -> np.ndarray:
        """Estimate the whitened Hessian of the total loss from the current curvature of each sampled row."""
        # A moving average of the curvatures damps directions that currently have no row in the smoothing band.
        self._by_row = (
            1 - _CURVATURE_DECAY
        ) * row_curvatures + _CURVATURE_DECAY * self._by_row
        size = len(self.kernel.gram)
        band_idx = np.flatnonzero(self._by_row > _LOW_CURVATURE_THRESHOLD)
        # Passes cost more on larger tables, which justifies using more rows for the estimate.
        used_idx = band_idx[
            : max(
                BAND_ROWS_PER_LANDMARK * size,
                int(self._rows_each.sum()) // TABLE_ROWS_PER_BAND_ROW,
            )
        ]
        subsample_factor = len(band_idx) / len(used_idx) if len(used_idx) else 1
        weights = self._by_row[used_idx] * self._rows_each[used_idx] * subsample_factor
        hessian = np.zeros((size + 1, size + 1))
        for block in _iter_block_slices(len(used_idx)):
            _add_outer_products(
                hessian, self.kernel.of(used_idx[block]), weights[block]
            )
        if self._rows_near.max() > 1:
            # Near an outlying landmark, the sample may have no rows in the band even though the full table has many.
            _add_outer_products(
                hessian,
                self.kernel.whiten(self.kernel.gram),
                self._rows_near * subsample_factor - 1,
            )
        hessian[-1] = hessian[:, -1]
        return hessian


def iter_row_curvatures(
    fits: Sequence[SampledFit], trials: Sequence[np.ndarray], map_fn: Callable
) -> Iterator[np.ndarray]:
    """Yield the sampled rows' curvatures at each fit's trial weights. ``map_fn`` must behave like ``map``."""
    for kernel, group in groupby(
        zip(fits, trials, strict=True), lambda pair: pair[0].kernel
    ):
        group_fits, weights = zip(*group, strict=True)
        signs = np.stack([fit.signs for fit in group_fits])
        curvature_fn = partial(kernel.curvatures, signs, np.stack(weights))
        yield from np.hstack(
            [signs[:, :0], *map_fn(curvature_fn, _iter_block_slices(signs.shape[1]))]
        )


def _add_outer_products(
    hessian: np.ndarray, similarity: np.ndarray, weights: np.ndarray
) -> None:
    """Add weighted outer products to all but the last row of ``hessian``. Overwrites ``similarity`` in place."""
    similarity *= np.sqrt(weights)[:, None]
    hessian[:-1, :-1] += similarity.T @ similarity
    hessian[:, -1] += np.append(np.sqrt(weights) @ similarity, weights.sum())


def _iter_block_slices(rows: int) -> Iterator[slice]:
    return (slice(start, start + _BLOCK_ROWS) for start in range(0, rows, _BLOCK_ROWS))
