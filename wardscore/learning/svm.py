"""Soft-margin kernel SVMs. Any number of classifiers can be trained in the same passes over the data."""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import chain, groupby, product

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, posexplode

from wardscore.learning.curvature import (
    MAX_KEPT_BYTES,
    LeverageEstimator,
    SampledFit,
    SampleKernel,
    iter_row_curvatures,
    sample_size,
)
from wardscore.learning.hinge import HingeProblem, add_hinge_sums, sums_shape
from wardscore.learning.kernel import rbf, rbf_blocks, row_by_row
from wardscore.learning.landmarks import (
    KMEANS_PASSES,
    centre_landmarks,
    deduplicate_vectors,
    sample_rows_by_hash,
)
from wardscore.learning.threads import matrix_jobs
from wardscore.operators.columns import FEATURES, ensure_columns, project
from wardscore.operators.splits import FOLD
from wardscore.operators.vectors import sum_over_rows, to_matrix, to_vectors
from wardscore.session import materialize

DEFAULT_NUM_LANDMARKS = 512
MAX_PASSES = 500
MIN_ROWS_PER_TASK = 500
MAX_ROWS_PER_TASK = 500_000

_NO_FOLD = -1
_UNIFORM_SAMPLING_SHARE = 0.2
_LEVERAGE_SUBSAMPLE_FACTOR = 16


@dataclass(frozen=True)
class Candidate:
    """The hyperparameters of a classifier. ``ignored`` lists the feature indices to exclude."""

    c: float = 10.0
    gamma: float = 0.01
    kernel: str = "rbf"
    ignored: tuple[int, ...] = ()

    def __post_init__(self):
        if self.kernel != "rbf" or self.c <= 0 or self.gamma <= 0:
            raise ValueError(
                f"Only the rbf kernel with positive c and gamma is supported, not {self}"
            )

    def visible(self, rows: np.ndarray) -> np.ndarray:
        return (
            np.ascontiguousarray(np.delete(rows, self.ignored, 1))
            if self.ignored
            else rows
        )

    def similarity(
        self, rows: np.ndarray, landmarks: np.ndarray, multiply=np.matmul
    ) -> np.ndarray:
        return rbf(self.visible(rows), self.visible(landmarks), self.gamma, multiply)


# A candidate and its held-out fold, if any.
FitKey = tuple[Candidate, int | None]


@dataclass(frozen=True, eq=False)
class Classifier:
    """A fitted SVM. Its margin, ``intercept + sum(weight * kernel(row, landmark))``, is positive for class 1."""

    candidate: Candidate
    landmarks: np.ndarray
    weights: np.ndarray
    intercept: float

    @classmethod
    def undecided(cls, candidate: Candidate) -> "Classifier":
        """Return a constant classifier whose margin is always 0."""
        return cls(candidate, np.zeros((0, 0)), np.zeros(0), 0.0)

    @classmethod
    def from_document(cls, document: dict) -> "Classifier":
        candidate = Candidate(
            document["c"],
            document["gamma"],
            document["kernel"],
            tuple(document["ignored"]),
        )
        return cls(
            candidate,
            np.array(document["landmarks"]),
            np.array(document["weights"]),
            document["intercept"],
        )

    def to_document(self) -> dict:
        expansion = {
            "weights": self.weights.tolist(),
            "landmarks": self.landmarks.tolist(),
        }
        return {**asdict(self.candidate), "intercept": self.intercept, **expansion}

    def margins(self, rows: np.ndarray) -> np.ndarray:
        if not len(self.landmarks):
            return np.full(len(rows), self.intercept)
        kernel = self.candidate.similarity(rows, self.landmarks, row_by_row)
        return row_by_row(kernel, self.weights[:, None])[:, 0] + self.intercept

    def margin(self, features: Column) -> Column:
        """Return the margins for a column of feature vectors. Identical vectors get exactly equal margins."""

        @arrow_udf("double")
        def kernel_margin(vectors: pa.Array) -> pa.Array:
            return pa.array(self.margins(to_matrix(vectors)))

        return kernel_margin(features)


@dataclass(frozen=True, eq=False)
class TrainingSet:
    """Labelled feature vectors, evenly partitioned and materialized for repeated passes.

    ``sample`` is a size-limited sample of the rows. Its leading rows, deduplicated, are the ``landmarks``.
    """

    rows: DataFrame
    label: str
    counts: Counter
    landmarks: pa.Table
    sample: pa.Table

    @classmethod
    def prepare(
        cls,
        vectors: DataFrame,
        label_col: str,
        id_cols: Sequence[str],
        num_landmarks: int = DEFAULT_NUM_LANDMARKS,
    ) -> "TrainingSet":
        """Build a training set from rows with ``features``, a 0/1 ``label_col`` and, for cross-validation, a ``fold``.

        ``vectors`` is read twice, so it should derive from a materialized table.
        """
        df = ensure_columns(vectors, {FOLD: 0})
        counts = Counter(
            {
                (fold, label): count
                for fold, label, count in df.groupBy(FOLD, label_col).count().collect()
            }
        )
        df = _repartition_deterministically(df, id_cols, counts.total())
        sample = sample_rows_by_hash(
            df, id_cols, sample_size(num_landmarks), counts.total()
        )
        return cls(
            df,
            label_col,
            counts,
            deduplicate_vectors(sample.slice(0, num_landmarks)),
            sample,
        )

    def centred(self, gamma: float, passes: int = KMEANS_PASSES) -> "TrainingSet":
        """Refine the landmarks with k-means over all rows, so that fewer are needed to approximate the exact SVM.

        As with a scaler, the centroids are fitted on the features of every fold but no labels. Every fit uses them all.
        """
        if not passes or not len(self.landmarks):
            return self
        centroids = centre_landmarks(
            self.rows,
            to_matrix(self.landmarks[FEATURES].combine_chunks()),
            gamma,
            passes,
        )
        return replace(
            self,
            landmarks=pa.table(
                {FEATURES: to_vectors(centroids), FOLD: [_NO_FOLD] * len(centroids)}
            ),
        )

    def class_sizes(self, held_out_fold: int | None = None) -> tuple[int, int]:
        """Return the row counts of class 0 and class 1, excluding ``held_out_fold``."""
        sizes = [0, 0]
        for (fold, label), count in self.counts.items():
            sizes[int(label)] += count if fold != held_out_fold else 0
        return sizes[0], sizes[1]


def svm_fit(training: TrainingSet, candidate: Candidate = Candidate()) -> Classifier:
    """Fit one classifier on all rows, with an intercept and no class weights."""
    return svm_fit_many(training, [candidate], [None])[candidate, None]


def svm_fit_many(
    training: TrainingSet,
    candidates: Sequence[Candidate],
    held_out_folds: Sequence[int | None],
) -> dict[FitKey, Classifier]:
    """Fit every candidate once per entry of ``held_out_folds``, excluding that fold. None trains on all rows."""
    fits = list(product(candidates, held_out_folds))
    return {
        fit: classifier
        for finished in solve_fits(training, fits)
        for fit, classifier in finished.items()
    }


def solve_fits(
    training: TrainingSet, fits: Sequence[FitKey]
) -> Iterator[dict[FitKey, Classifier]]:
    """Solve ``fits`` together, yielding classifiers after the pass in which they converge.

    The fits share each scan and each candidate's kernel values, but no learned state: a fit uses neither labels
    nor sampled landmarks from its held-out fold. A fit whose training rows lack a class has margin 0 everywhere.
    Raises ``ArithmeticError`` if any fit has not converged after ``MAX_PASSES``.
    """
    if degenerate := {
        fit: Classifier.undecided(fit[0])
        for fit in fits
        if not all(training.class_sizes(fit[1]))
    }:
        yield degenerate
    solvable = [fit for fit in fits if fit not in degenerate]
    if not solvable:
        return

    landmarks = to_matrix(training.landmarks[FEATURES].combine_chunks())
    held_out, *other_folds = {fold for _, fold in solvable}
    train_df = (
        training.rows
        if other_folds or held_out is None
        else training.rows.where(col(FOLD) != held_out)
    )
    # Caching only saves I/O: partitions on a lost executor are reloaded from the checkpoint.
    cached_df = project(train_df, [FEATURES, training.label, FOLD]).persist()
    try:
        problems, sampled_fits = _init_problems(
            training, cached_df, landmarks, solvable
        )
        unsolved = dict(problems)
        for _ in range(MAX_PASSES):
            _run_solver_step(
                cached_df, training.label, landmarks, problems, sampled_fits
            )
            if solved := {
                fit: unsolved.pop(fit) for fit in list(unsolved) if problems[fit].solved
            }:
                yield {
                    fit: Classifier(
                        fit[0],
                        landmarks[problem.columns],
                        problem.weights[:-1],
                        float(problem.weights[-1]),
                    )
                    for fit, problem in solved.items()
                }
            if not unsolved:
                return
    finally:
        cached_df.unpersist()
    raise ArithmeticError(f"No convergence in {MAX_PASSES} passes for {list(unsolved)}")


def compute_held_out_margins(
    training: TrainingSet,
    classifiers: dict[FitKey, Classifier],
    candidates: Sequence[Candidate],
) -> DataFrame:
    """Score each held-out row with the ``classifiers`` trained without its fold.

    Returns each row once per scoring candidate, with ``candidate`` (its index in ``candidates``) and ``margin``.
    """
    folds = sorted({fold for _, fold in classifiers if fold is not None})
    fold_classifiers = {
        (candidate_idx, fold): classifiers[candidate, fold]
        for (candidate_idx, candidate), fold in product(enumerate(candidates), folds)
        if (candidate, fold) in classifiers
    }

    @arrow_udf("array<double>")
    def fold_margins(vectors: pa.Array, row_folds: pa.Array) -> pa.Array:
        rows = to_matrix(vectors)
        margins = np.full((len(vectors), len(candidates)), np.nan)
        for (candidate_idx, fold), classifier in fold_classifiers.items():
            in_fold = row_folds.to_numpy() == fold
            margins[in_fold, candidate_idx] = classifier.margins(rows[in_fold])
        return to_vectors(margins)

    margins = posexplode(fold_margins(FEATURES, FOLD)).alias("candidate", "margin")
    return (
        training.rows.where(col(FOLD).isin(folds))
        .select("*", margins)
        .where("NOT isnan(margin)")
    )


def _repartition_deterministically(
    df: DataFrame, id_cols: Sequence[str], num_rows: int
) -> DataFrame:
    """Materialize the rows in balanced, sorted partitions, so that floating-point sums are reproducible."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        2,
        min(cores, num_rows // MIN_ROWS_PER_TASK),
        math.ceil(num_rows / MAX_ROWS_PER_TASK),
    )
    return materialize(
        df.repartition(num_partitions, *id_cols).sortWithinPartitions(*id_cols)
    )


def _signed_labels(
    rows: pa.Table | pa.RecordBatch, label_col: str, held_out_fold: int | None
) -> np.ndarray:
    return np.where(
        rows[FOLD].to_numpy() == held_out_fold, 0, 2.0 * rows[label_col].to_numpy() - 1
    )


def _init_problems(
    training: TrainingSet, df: DataFrame, landmarks: np.ndarray, fits: Sequence[FitKey]
) -> tuple[dict[FitKey, HingeProblem], dict[FitKey, SampledFit]]:
    """Return each fit's initial solver state and Hessian sample. For a small table, the sample contains every row."""
    candidates = list(dict.fromkeys(candidate for candidate, _ in fits))
    sample, dtype = training.sample, np.dtype(float)
    sample_weights = np.ones(len(sample))
    landmark_weights = np.ones(len(landmarks))
    if len(sample) < training.counts.total():
        sample, sample_weights, landmark_weights = _sample_by_leverage(
            training, df, landmarks, candidates
        )
        dtype = np.dtype(np.float32)
    rows = (
        to_matrix(sample[FEATURES].combine_chunks()) if len(sample) else landmarks[:0]
    )
    cache_dtype = (
        dtype
        if len(candidates) * len(sample) * len(landmarks) * dtype.itemsize
        <= MAX_KEPT_BYTES
        else None
    )
    kernels = {
        candidate: SampleKernel(rows, landmarks, candidate.similarity, cache_dtype)
        for candidate in candidates
    }
    problems, sampled_fits = {}, {}
    for candidate, fold in fits:
        (negatives, positives), kernel = training.class_sizes(fold), kernels[candidate]
        landmark_idx = np.flatnonzero(training.landmarks[FOLD].to_numpy() != fold)
        signs = _signed_labels(sample, training.label, fold)
        majority_sign = 1.0 if positives > negatives else -1.0
        problems[candidate, fold] = HingeProblem(
            candidate.c, landmark_idx, kernel.gram, kernel.whitening, majority_sign
        )
        sampled_fits[candidate, fold] = SampledFit(
            kernel, signs, sample_weights, landmark_weights
        )
    return problems, sampled_fits


def _sample_by_leverage(
    training: TrainingSet,
    df: DataFrame,
    landmarks: np.ndarray,
    candidates: Sequence[Candidate],
) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Sample about as many rows as the uniform sample, favouring the high-leverage rows it misses in a large table.

    Returns the rows in random order, and the inverse probability weights of the rows and of the landmarks.
    """
    total = training.counts.total()
    rate = len(training.sample) / total
    pilot_size = max(total // _LEVERAGE_SUBSAMPLE_FACTOR, len(training.sample) // 8, 1)
    pilot = to_matrix(training.sample[FEATURES][:pilot_size].combine_chunks())
    estimators = [
        LeverageEstimator(
            SampleKernel(pilot, landmarks, cand.similarity), len(pilot) / total / cand.c
        )
        for cand in candidates
    ]

    def compute_sampling_probs(rows: np.ndarray) -> np.ndarray:
        leverage_scores = np.zeros(len(rows))
        for i, block, kernel in _iter_kernel_blocks(candidates, rows, landmarks):
            leverage_scores[block] += estimators[i].of(kernel) / len(candidates)
        return np.minimum(
            rate
            * (
                _UNIFORM_SAMPLING_SHARE
                + (1 - _UNIFORM_SAMPLING_SHARE) * leverage_scores
            ),
            1,
        )

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for batch in batches:
            probs = compute_sampling_probs(to_matrix(batch[FEATURES]))
            with_probs = pa.record_batch(
                [*batch.columns, pa.array(probs)],
                names=[*batch.column_names, "_chance"],
            )
            yield with_probs.filter(rng.random(len(batch)) < probs)

    sample = df.mapInArrow(
        sample_partition, df.withColumn("_chance", lit(None).cast("double")).schema
    ).toArrow()
    sample = sample.take(np.random.default_rng(0).permutation(len(sample)))
    return (
        sample,
        1 / sample["_chance"].to_numpy(),
        1 / compute_sampling_probs(landmarks),
    )


def _run_solver_step(
    df: DataFrame,
    label_col: str,
    landmarks: np.ndarray,
    problems: dict[FitKey, HingeProblem],
    sampled_fits: dict[FitKey, SampledFit],
) -> None:
    """Run one solver iteration for every unsolved problem in a single pass over the data.

    All fits of a candidate are evaluated by the same two matrix products. Converged fits stay in those products, so
    that each fit's result is bitwise identical regardless of when the others converge.
    """
    fits = [fit for fit, problem in problems.items() if not problem.solved]
    candidates = list(dict.fromkeys(candidate for candidate, _ in fits))
    fit_groups = [
        [fit for fit in problems if fit[0] == candidate] for candidate in candidates
    ]
    trials = [
        np.stack([problems[fit].trials() for fit in group]) for group in fit_groups
    ]

    def add_batch(batch: pa.RecordBatch, sums: list[np.ndarray]) -> None:
        signs = [
            np.stack([_signed_labels(batch, label_col, fold) for _, fold in group])
            for group in fit_groups
        ]
        for i, block, kernel in _iter_kernel_blocks(
            candidates, to_matrix(batch[FEATURES]), landmarks
        ):
            add_hinge_sums(sums[i], kernel, signs[i][:, block], trials[i])

    def step(fit: FitKey, row_curvatures: np.ndarray) -> None:
        problems[fit].step(sums_by_fit[fit], sampled_fits[fit].hessian(row_curvatures))

    group_sums = sum_over_rows(
        df,
        add_batch,
        [(len(group), *sums_shape(len(landmarks))) for group in fit_groups],
    )
    sums_by_fit = dict(zip(chain(*fit_groups), chain(*group_sums), strict=True))
    with matrix_jobs(len(landmarks)) as map_fn:
        curvatures = iter_row_curvatures(
            [sampled_fits[fit] for fit in fits],
            [problems[fit].trials() for fit in fits],
            map_fn,
        )
        list(map_fn(step, fits, curvatures))


def _iter_kernel_blocks(
    candidates: Sequence[Candidate], rows: np.ndarray, landmarks: np.ndarray
) -> Iterator[tuple[int, slice, np.ndarray]]:
    """Yield (candidate index, row slice, kernel block) tuples. A kernel block is valid only until the next is yielded.

    Consecutive candidates that use the same features share the distance computation, regardless of gamma.
    """
    for _, group in groupby(enumerate(candidates), lambda entry: entry[1].ignored):
        indices, group_candidates = zip(*group, strict=True)
        select_features = group_candidates[0].visible
        gammas = [candidate.gamma for candidate in group_candidates]
        for gamma_idx, block, kernel in rbf_blocks(
            select_features(rows), select_features(landmarks), gammas
        ):
            yield indices[gamma_idx], block, kernel
