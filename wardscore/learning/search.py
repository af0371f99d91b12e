"""Hyperparameter tuning by cross-validated grid search."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from wardscore.functions.sql import flag, ident
from wardscore.learning.svm import (
    Candidate,
    Classifier,
    FitKey,
    TrainingSet,
    compute_held_out_margins,
    solve_fits,
)
from wardscore.operators.columns import FEATURES, append_columns
from wardscore.operators.metrics import accuracy, auroc
from wardscore.operators.splits import FOLD
from wardscore.session import materialize
from wardscore.sources.stored import StoredTable
from wardscore.sources.tables import create_local_dataframe

METRICS = ("accuracy", "auroc")


def parameter_grid(
    c: Sequence[float], gamma: Sequence[float], kernel: Sequence[str] = ("rbf",)
) -> list[Candidate]:
    """Return the Cartesian product of the given values, with later parameters varying fastest."""
    return [
        Candidate(float(c_val), float(gamma_val), name)
        for c_val, gamma_val, name in product(c, gamma, kernel)
    ]


def predict_class(df: DataFrame, name: str = "predicted") -> DataFrame:
    """Add the predicted class: 1 where ``margin`` is above 0."""
    return append_columns(df, {name: flag("margin > 0")})


def compute_fold_scores(margins: DataFrame, label: str, metric: str) -> DataFrame:
    """Compute ``accuracy`` or ``auroc`` from held-out margins, per ``candidate`` and ``fold``."""
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {METRICS}, not {metric!r}")
    if metric == "auroc":
        return auroc(margins, label, "margin", ["candidate", FOLD])
    return accuracy(predict_class(margins), label, "predicted", ["candidate", FOLD])


def select_best(scores: DataFrame, metric: str) -> DataFrame:
    """Return the ``candidate`` with the highest ``mean_score`` across folds.

    Null scores are ignored. Ties go to the first candidate; rounding stops summation order from breaking them.
    """
    mean_scores = scores.groupBy("candidate").agg(
        expr(f"avg({ident(metric)}) AS mean_score")
    )
    return mean_scores.orderBy(
        F.round("mean_score", 14).desc_nulls_last(), "candidate"
    ).limit(1)


def grid_search_cv(
    training: TrainingSet, grid: Sequence[Candidate], folds: int, checkpoint_dir: str
) -> DataFrame:
    """Cross-validate every candidate, and return ``test_rows``, ``accuracy`` and ``auroc`` for each fold.

    All fits share the same passes over the data. Each fit's scores are saved to ``checkpoint_dir`` as soon as it
    converges. A rerun skips completed fits, so the directory must be specific to the training data.
    """
    spark = training.rows.sparkSession
    checkpoint = StoredTable(spark, checkpoint_dir)
    done = (
        set(map(tuple, checkpoint.read().select("parameters", FOLD).collect()))
        if checkpoint.version()
        else set()
    )
    pending = [
        (cand, fold)
        for cand in dict.fromkeys(grid)
        for fold in range(folds)
        if (_name(cand), fold) not in done
    ]
    for classifiers in solve_fits(training, pending):
        checkpoint.put(
            f"pass-{checkpoint.version()}", _score_classifiers(training, classifiers)
        )

    grid_rows = [
        (idx, fold, cand.c, cand.kernel, cand.gamma, _name(cand))
        for idx, cand in enumerate(grid, 1)
        for fold in range(folds)
    ]
    schema = f"candidate int, {FOLD} int, c double, kernel string, gamma double, parameters string"
    scores = create_local_dataframe(spark, grid_rows, schema).join(
        checkpoint.read(), ["parameters", FOLD]
    )
    return scores.select(
        "candidate", FOLD, "c", "kernel", "gamma", "test_rows", *METRICS
    )


def _score_classifiers(
    training: TrainingSet, classifiers: dict[FitKey, Classifier]
) -> DataFrame:
    """Return one row of scores per fit, including fits whose held-out fold is empty."""
    candidates = list(dict.fromkeys(candidate for candidate, _ in classifiers))
    margins = materialize(
        compute_held_out_margins(training, classifiers, candidates).drop(FEATURES)
    )
    fit_rows = [
        (candidates.index(candidate), fold, _name(candidate))
        for candidate, fold in classifiers
    ]
    scores = create_local_dataframe(
        margins.sparkSession, fit_rows, f"candidate int, {FOLD} int, parameters string"
    )
    for metric in METRICS:
        scores = scores.join(
            compute_fold_scores(margins, training.label, metric),
            ["candidate", FOLD],
            "left",
        )
    return scores.selectExpr(
        "parameters", FOLD, "coalesce(row_count, 0) AS test_rows", *METRICS
    )


def _name(candidate: Candidate) -> str:
    return "-".join(
        map(str, [candidate.kernel, candidate.c, candidate.gamma, *candidate.ignored])
    )
