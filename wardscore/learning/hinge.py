"""Conjugate gradient solver for ``half the squared weight norm + C * summed hinge loss``, one step per pass.

The hinge is smoothed quadratically over a band of half-width ``SMOOTHING``; only the few rows inside that band have
nonzero curvature. Each pass evaluates the loss and gradient at several step lengths, so the line search needs no
extra passes, and each task returns only a few values per landmark rather than a full Hessian.

Steps are preconditioned with the Hessian of a bounded sample of rows, and kept conjugate to recent steps using the
variable-storage method of Buckley and LeNir (1983), which needs no exact line search. The sample affects only the
convergence rate; the optimum is still that of the full dataset.

The Hessian is stored in the basis that whitens the landmark kernel. With few features the landmarks are nearly
collinear, so in the original basis rounding errors grow with the row count until they dominate the smaller curvatures.
"""

from collections import deque

import numpy as np

SMOOTHING = 0.1
STEP_LENGTHS = np.array([1.7, 1.0, 0.65, 0.3, 0.1])
TOLERANCE = 1e-9
CONJUGATE_STEPS = 20

_RESTART_GAIN = 3e-4
_JITTER = 1e-8


def sums_shape(num_landmarks: int) -> tuple[int, int]:
    """Return the shape of one fit's partial sums: landmark gradients, intercept gradient and loss per step length."""
    return len(STEP_LENGTHS), num_landmarks + 2


def add_hinge_sums(
    sums: np.ndarray, similarity: np.ndarray, signs: np.ndarray, trials: np.ndarray
) -> None:
    """Accumulate a batch's gradients and losses for several fits, with ``sums``, ``signs`` and ``trials`` stacked.

    A fit's ``trials`` hold a weight vector per step length, over the columns of ``similarity`` and the intercept.
    ``signs`` is 1 or -1 by class, and 0 for excluded rows. Runs on the executors.
    """
    slack = 1 + SMOOTHING - signs[:, None] * _margins(similarity, trials)
    slope = (slack / (2 * SMOOTHING)).clip(0.0, 1.0) * np.abs(signs[:, None])
    signed_slope = signs[:, None] * slope
    sums[..., :-2] -= (signed_slope.reshape(-1, len(similarity)) @ similarity).reshape(
        *trials.shape[:2], -1
    )
    sums[..., -2] -= signed_slope.sum(axis=2)
    sums[..., -1] += (slope * (slack - SMOOTHING * slope)).sum(axis=2)


def curvatures(
    similarity: np.ndarray, signs: np.ndarray, trials: np.ndarray
) -> np.ndarray:
    """Return the second derivative of each row's loss for several fits, with ``signs`` and ``trials`` stacked.

    The line search has not chosen a step length yet, so the result is averaged over all but the shortest.
    """
    margins = _margins(similarity, trials[:, :-1])
    return (np.abs(1 - signs[:, None] * margins) < SMOOTHING).mean(axis=1) / (
        2 * SMOOTHING
    )


def compute_whitening(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the whitening matrix (columns orthonormal under ``gram``, plus the intercept) and its inverse."""
    eigvals, eigvecs = np.linalg.eigh(gram)
    eigvecs = np.pad(eigvecs, (0, 1))
    scales = np.append(np.sqrt(np.maximum(eigvals, 0) + _JITTER), 1)
    eigvecs[-1, -1] = 1
    return eigvecs / scales, (eigvecs * scales).T


class HingeProblem:
    """Solver state for one fit: ``weights`` over the landmarks in ``columns``, followed by the intercept.

    ``gram`` is the kernel matrix of all landmarks. Fits of the same candidate share it and its ``whitening``.
    """

    def __init__(
        self,
        c: float,
        columns: np.ndarray,
        gram: np.ndarray,
        whitening: np.ndarray,
        intercept: float,
    ):
        self.columns = columns
        self._free = np.append(columns, len(gram))
        self.weights = np.append(np.zeros(len(columns)), intercept)
        self._c = c
        self._gram = gram
        self._whitening = whitening
        # Constraint basis: the whitened directions that would give weight to landmarks excluded from this fit.
        self._barred = np.linalg.qr(np.delete(whitening, self._free, axis=0).T).Q
        self.solved, self._objective = False, np.inf
        self._gradient, self._direction = np.zeros((2, len(self.weights)))
        self._steps: deque[tuple[np.ndarray, np.ndarray]] = deque(
            maxlen=CONJUGATE_STEPS
        )

    def trials(self) -> np.ndarray:
        """Return the weight vectors to evaluate in the next pass, with 0 for landmarks excluded from this fit."""
        trials = np.zeros((len(STEP_LENGTHS), len(self._gram) + 1))
        trials[:, self._free] = self.weights + STEP_LENGTHS[:, None] * self._direction
        return trials

    def step(self, sums: np.ndarray, loss_hessian: np.ndarray) -> None:
        """Accept the best trial and compute the next search direction, or backtrack if no trial improves.

        ``loss_hessian`` is the estimated Hessian of the total loss, in the whitened basis.
        """
        trials = self.trials()
        penalty_grads = (
            np.pad(trials[:, :-1] @ self._gram, [(0, 0), (0, 1)]) + _JITTER * trials
        )
        objectives = (trials * penalty_grads).sum(axis=1) / 2 + self._c * sums[:, -1]
        best_idx = objectives.argmin()
        if objectives[best_idx] > self._objective:
            self._direction *= STEP_LENGTHS.min() / STEP_LENGTHS.max() / 2
            return

        weights = trials[best_idx, self._free]
        grad = (penalty_grads[best_idx] + self._c * sums[best_idx, :-1])[self._free]
        weight_delta = weights - self.weights
        grad_delta = grad - self._gradient
        # Restart while the objective is falling fast: rows are crossing the band, so the step history is stale.
        if (
            self._objective - objectives[best_idx]
            > _RESTART_GAIN * objectives[best_idx]
        ):
            self._steps.clear()
        elif weight_delta @ grad_delta > 0:
            self._steps.append((weight_delta, grad_delta))
        self.weights, self._gradient, self._objective = (
            weights,
            grad,
            objectives[best_idx],
        )
        self._direction = self._conjugate_direction(self._preconditioner(loss_hessian))
        self.solved = abs(grad @ self._direction) / 2 < TOLERANCE * self._objective

    def _preconditioner(self, loss_hessian: np.ndarray) -> np.ndarray:
        hessian = self._c * loss_hessian
        hessian[np.diag_indices(len(self._gram))] += 1
        # The intercept is not regularised, so floor its curvature as if at least one row were in the band.
        hessian[-1, -1] = max(hessian[-1, -1] + _JITTER, self._c)
        return hessian

    def _preconditioned(
        self, preconditioner: np.ndarray, residual: np.ndarray
    ) -> np.ndarray:
        basis = self._whitening[self._free]
        normals = self._barred
        solutions = np.linalg.solve(
            preconditioner, np.column_stack([self._allowed(residual @ basis), normals])
        )
        step = solutions[:, 0]
        corrections = solutions[:, 1:]
        return basis @ self._allowed(
            step
            - corrections @ np.linalg.solve(normals.T @ corrections, normals.T @ step)
        )

    def _allowed(self, whitened: np.ndarray) -> np.ndarray:
        """Project out the constrained directions, where whitening would amplify even rounding errors."""
        return whitened - self._barred @ (self._barred.T @ whitened)

    def _conjugate_direction(self, preconditioner: np.ndarray) -> np.ndarray:
        residual, alphas = -self._gradient, []
        for weight_delta, grad_delta in reversed(self._steps):
            alphas.append(weight_delta @ residual / (weight_delta @ grad_delta))
            residual -= alphas[-1] * grad_delta
        direction = self._preconditioned(preconditioner, residual)
        for weight_delta, grad_delta in self._steps:
            direction += (
                alphas.pop() - grad_delta @ direction / (weight_delta @ grad_delta)
            ) * weight_delta
        return direction


def _margins(similarity: np.ndarray, trials: np.ndarray) -> np.ndarray:
    weights = trials.reshape(-1, trials.shape[2])
    return (weights[:, :-1] @ similarity.T + weights[:, -1:]).reshape(
        *trials.shape[:2], -1
    )
