"""The fitted risk model: feature order, scaler, classifier and calibration sigmoid."""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from wardscore.functions.sql import ident, literal
from wardscore.learning.calibration import (
    Sigmoid,
    add_class_probabilities,
    platt_calibrate,
    add_positive_probability,
)
from wardscore.learning.search import compute_fold_scores, select_best
from wardscore.learning.svm import (
    DEFAULT_NUM_LANDMARKS,
    Candidate,
    Classifier,
    TrainingSet,
    compute_held_out_margins,
    svm_fit_many,
)
from wardscore.operators.columns import FEATURES, project
from wardscore.operators.scaling import Scaler
from wardscore.operators.splits import FOLD
from wardscore.session import materialize
from wardscore.sources.files import DocumentLog

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TuningConfig:
    """The hyperparameter grid and cross-validation settings.

    More ``landmarks``, and more ``kmeans_passes`` to refine them, give a closer approximation of the exact kernel SVM.
    """

    grid: Sequence[Candidate] = (Candidate(),)
    folds: int = 5
    metric: str = "accuracy"
    landmarks: int = DEFAULT_NUM_LANDMARKS
    kmeans_passes: int = 0


@dataclass(frozen=True, eq=False)
class RiskModel:
    """A fitted model that scores unscaled feature rows.

    Training omits the ``classifier`` if a class is too rare; every row then gets margin 0 and
    the training ``base_rate``. ``recipe`` identifies the training procedure, and
    ``training_means`` holds the feature means used as the baseline for explaining predictions.
    """

    features: tuple[str, ...]
    scaler: Scaler
    base_rate: float
    classifier: Classifier | None = None
    sigmoid: Sigmoid | None = None
    recipe: str | None = None
    training_means: dict[str, float] | None = None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        label: str,
        row_id: Sequence[str],
        scaler: Scaler,
        tuning: TuningConfig,
    ) -> "RiskModel":
        """Tune, fit and calibrate on ``df``, which holds unscaled features, a 0/1 label and a ``fold``."""
        vectors = df.selectExpr(
            *map(ident, [*row_id, label, FOLD]),
            f"{scaler.vector(features)} AS {FEATURES}",
        )
        return replace(
            cls.fit_vectors(vectors, label, row_id, tuning),
            features=tuple(features),
            scaler=scaler,
        )

    @classmethod
    def fit_vectors(
        cls, vectors: DataFrame, label: str, row_id: Sequence[str], tuning: TuningConfig
    ) -> "RiskModel":
        """Tune, fit and calibrate on assembled vectors. The result has no feature names and an empty scaler.

        The per-fold and final fits of all candidates share the same passes over the data. The sigmoid is fitted to
        the best candidate's out-of-fold margins, so calibration needs no additional classifiers.
        """
        training = TrainingSet.prepare(vectors, label, row_id, tuning.landmarks)
        base_rate = training.class_sizes()[1] / max(training.counts.total(), 1)
        if not all(
            training.counts[fold, value]
            for fold in range(tuning.folds)
            for value in (0, 1)
        ):
            log.warning(
                "A class is too rare for %d folds; predicting the base rate %.4f",
                tuning.folds,
                base_rate,
            )
            return cls((), Scaler({}, {}), base_rate)

        training = training.centred(
            min(candidate.gamma for candidate in tuning.grid), tuning.kmeans_passes
        )
        classifiers = svm_fit_many(training, tuning.grid, [*range(tuning.folds), None])
        margins = materialize(
            compute_held_out_margins(training, classifiers, tuning.grid).drop(FEATURES)
        )
        best_idx = 0
        if len(tuning.grid) > 1:
            best_idx = (
                select_best(
                    compute_fold_scores(margins, label, tuning.metric), tuning.metric
                )
                .collect()[0]
                .candidate
            )
        best_candidate = tuning.grid[best_idx]
        sigmoid = platt_calibrate(
            margins.where(f"candidate = {best_idx}"), label, "margin"
        )
        return cls(
            (), Scaler({}, {}), base_rate, classifiers[best_candidate, None], sigmoid
        )

    @classmethod
    def from_document(cls, document: dict) -> "RiskModel":
        args = (
            tuple(document["features"]),
            Scaler(**document["scaler"]),
            document["base_rate"],
        )
        metadata = {name: document.get(name) for name in ("recipe", "training_means")}
        if "classifier" not in document:
            return cls(*args, **metadata)
        return cls(
            *args,
            Classifier.from_document(document["classifier"]),
            Sigmoid(**document["sigmoid"]),
            **metadata,
        )

    def to_document(self) -> dict:
        document = {
            "features": self.features,
            "scaler": asdict(self.scaler),
            "base_rate": self.base_rate,
        }
        if self.classifier:
            document |= {
                "sigmoid": asdict(self.sigmoid),
                "classifier": self.classifier.to_document(),
            }
        return {
            "recipe": self.recipe,
            "training_means": self.training_means,
            **document,
        }

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, recipe: str | None = None
    ) -> "RiskModel":
        """Load the latest model at ``path``. Raise ``ValueError`` if ``recipe`` is given and does not match."""
        model = cls.from_document(DocumentLog(spark, path).current())
        if recipe and model.recipe != recipe:
            raise ValueError(
                f"{path} holds a model of the recipe {model.recipe!r}, not {recipe!r}"
            )
        return model

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as the latest version at ``path``, atomically and without loss of precision."""
        DocumentLog(spark, path).publish(self.to_document())

    def margin(self, vectors: Column) -> Column:
        """Return the margin of a column of scaled feature vectors."""
        return self.classifier.margin(vectors) if self.classifier else lit(0.0)

    def probability(self, margin: str) -> str:
        """Return the SQL expression for the probability of class 1, given the margin column name."""
        return (
            self.sigmoid.probability(margin)
            if self.classifier
            else literal(self.base_rate)
        )

    def parameters(self) -> dict[str, float | str | None]:
        """Return the selected ``c``, ``kernel`` and ``gamma``, which are None without a classifier."""
        best_params = asdict(self.classifier.candidate) if self.classifier else {}
        return {name: best_params.get(name) for name in ("c", "kernel", "gamma")}


def predict_proba(
    model: RiskModel, df: DataFrame, scaler: Scaler | None = None
) -> DataFrame:
    """Add ``margin``, per-class ``probabilities`` and the class 1 ``probability`` to unscaled feature rows.

    The model's own scaler is used unless another is given, so a row's score does not depend on its batch.
    """
    margins = df.withColumn(
        "margin", model.margin(expr((scaler or model.scaler).vector(model.features)))
    )
    return add_positive_probability(
        add_class_probabilities(margins, model.probability("margin"))
    )


def build_prediction_table(scored_df: DataFrame, key: str, label: str) -> DataFrame:
    """Select the id and ``probability`` columns, renaming the latter to ``label``. Ids keep full 64-bit precision."""
    return project(scored_df, [key, "probability"]).toDF(key, label)
