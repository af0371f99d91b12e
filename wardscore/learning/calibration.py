"""Platt scaling: sigmoids that map a score to a probability, fitted to smoothed targets (Platt 1999)."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType

from wardscore.functions.sql import ident, literal
from wardscore.operators.columns import FEATURES, append_columns, assemble_features
from wardscore.operators.scaling import column_moments
from wardscore.operators.vectors import sum_over_rows, to_matrix

MAX_PASSES = 100
STEP_LENGTHS = np.array([1.0, 2.0, 0.5, 0.1])
_STEP_TOLERANCE = 1e-6
_LOSS_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Sigmoid:
    """The calibration curve ``1 / (1 + exp(a * score + b))`` and its mean cross-entropy on the calibration data."""

    a: float
    b: float
    mean_loss: float

    def probability(self, score: str) -> str:
        """Return the SQL expression for the probability of class 1."""
        return f"1 / (1 + exp({literal(self.a)} * {ident(score)} + {literal(self.b)}))"


def platt_calibrate(df: DataFrame, label: str, score: str) -> Sigmoid:
    """Fit a sigmoid to one score column, such as an out-of-fold margin. Empty input gives a constant 0.5."""
    return fit_sigmoids(df, label, [score])[score] or Sigmoid(0.0, 0.0, math.log(2))


def fit_sigmoids(
    df: DataFrame, label: str, scores: Sequence[str]
) -> dict[str, Sigmoid | None]:
    """Fit one sigmoid per score column by Newton's method, all in the same passes over ``df``.

    With P positive and N negative rows, the targets are ``(P + 1) / (P + 2)`` and ``1 / (N + 2)``, which keeps
    the solution finite even if the score separates the classes. A constant score gets ``a = 0``.
    """
    moments = {
        row.feature: row for row in column_moments(df, [label, *scores]).collect()
    }
    count = moments[label].row_count
    if not count:
        return dict.fromkeys(scores)
    positives = round(count * moments[label].mean)
    targets = np.array([1 / (count - positives + 2), (positives + 1) / (positives + 2)])
    mean_target = targets @ [count - positives, positives] / count

    # Standardise the scores so that solving for slope and offset is well conditioned.
    means, divisors = (
        np.array([moments[name][field] for name in scores])
        for field in ("mean", "divisor")
    )
    solvers = [_NewtonSolver(math.log(1 / mean_target - 1)) for _ in scores]
    vectors = assemble_features(df, scores, keep=[label])
    for _ in range(MAX_PASSES):
        trials = {
            score_idx: solver.trials()
            for score_idx, solver in enumerate(solvers)
            if not solver.settled
        }
        if not trials:
            break

        def add_batch(
            batch: pa.RecordBatch, sums: list[np.ndarray], trials=trials
        ) -> None:
            standardised = (to_matrix(batch[FEATURES]) - means) / divisors
            batch_targets = targets[batch[label].to_numpy().astype(int)]
            for (score_idx, points), totals in zip(trials.items(), sums):
                totals += _cross_entropy_sums(
                    standardised[:, score_idx], batch_targets, points
                )

        for score_idx, totals in zip(
            trials,
            sum_over_rows(vectors, add_batch, [(len(STEP_LENGTHS), 6)] * len(trials)),
        ):
            solvers[score_idx].step(totals / count)
    else:
        raise ArithmeticError(f"The sigmoids have not converged in {MAX_PASSES} passes")

    sigmoids = {}
    for name, solver, mean, divisor in zip(scores, solvers, means, divisors):
        slope, offset = solver.point + solver.direction
        sigmoids[name] = Sigmoid(
            float(slope / divisor),
            float(offset - slope * mean / divisor),
            float(solver.loss),
        )
    return sigmoids


def add_class_probabilities(
    df: DataFrame, positive_expr: str, name: str = "probabilities"
) -> DataFrame:
    """Add an array of both class probabilities, given the SQL expression for the probability of class 1."""
    return append_columns(df, {name: f"array(1 - ({positive_expr}), {positive_expr})"})


def add_positive_probability(
    df: DataFrame, probabilities: str = "probabilities", name: str = "probability"
) -> DataFrame:
    """Add the probability of class 1, from an array or MLlib vector of both class probabilities."""
    is_array = isinstance(df.schema[probabilities].dataType, ArrayType)
    return df.withColumn(
        name, (df[probabilities] if is_array else vector_to_array(df[probabilities]))[1]
    )


class _NewtonSolver:
    """Newton solver state for one sigmoid. Each pass evaluates several step lengths along ``direction``."""

    def __init__(self, offset: float):
        self.point = np.array([0.0, offset])
        self.direction = np.zeros(2)
        self.loss, self.settled = math.inf, False

    def trials(self) -> np.ndarray:
        return self.point + STEP_LENGTHS[:, None] * self.direction

    def step(self, trial_stats: np.ndarray) -> None:
        best_idx = np.argmax(
            trial_stats[:, 0] <= trial_stats[:, 0].min() + _LOSS_TOLERANCE
        )
        (
            loss,
            slope_gradient,
            offset_gradient,
            slope_hessian,
            cross_hessian,
            offset_hessian,
        ) = trial_stats[best_idx]
        if loss > self.loss + _LOSS_TOLERANCE:
            self.direction *= STEP_LENGTHS.min() / STEP_LENGTHS.max() / 2
            return
        hessian = np.array(
            [[slope_hessian, cross_hessian], [cross_hessian, offset_hessian]]
        )
        self.point, self.loss = self.trials()[best_idx], loss
        self.direction = -np.linalg.pinv(hessian, hermitian=True) @ [
            slope_gradient,
            offset_gradient,
        ]
        self.settled = np.abs(self.direction).max() < _STEP_TOLERANCE * max(
            1, np.abs(self.point).max()
        )


def _cross_entropy_sums(
    scores: np.ndarray, targets: np.ndarray, points: np.ndarray
) -> np.ndarray:
    """Return the loss, gradient and upper triangle of the Hessian for each (slope, offset) in ``points``."""
    exponents = points[:, :1] * scores + points[:, 1:]
    neg_log_probs = np.logaddexp(0, exponents)
    probabilities = np.exp(-neg_log_probs)
    powers = np.column_stack([scores * scores, scores, np.ones_like(scores)])
    loss = (neg_log_probs - (1 - targets) * exponents).sum(axis=1)
    gradient = (targets - probabilities) @ powers[:, 1:]
    return np.column_stack(
        [loss, gradient, (probabilities * (1 - probabilities)) @ powers]
    )
