"""Train the in-hospital mortality model. Train/holdout splits and folds are grouped by stay."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wardscore.clinical import inputs
from wardscore.clinical.features import select_admission_rows, build_features
from wardscore.clinical.schema import (
    FEATURE_NAMES,
    LABEL,
    ROW_ID,
    SCALED_FEATURES,
    STAY_ID,
)
from wardscore.functions.sql import quote_identifiers, literal
from wardscore.learning.model import RiskModel, TuningConfig
from wardscore.learning.search import parameter_grid
from wardscore.learning.svm import DEFAULT_NUM_LANDMARKS, Candidate, TrainingSet
from wardscore.operators.columns import assemble_features
from wardscore.operators.metrics import auroc
from wardscore.operators.scaling import Scaler, standardize
from wardscore.operators.splits import (
    HOLDOUT,
    SIDE,
    TRAIN,
    holdout_split,
    stratified_folds,
)
from wardscore.session import materialize
from wardscore.sources.files import DocumentLog

log = logging.getLogger(__name__)

IS_LABELLED = f"{LABEL} IN (0, 1)"
ON_TRAIN_SIDE = f"{SIDE} = '{TRAIN}'"
ON_HOLDOUT_SIDE = f"{SIDE} = '{HOLDOUT}'"

# The classifier's default hyperparameters.
DEFAULT_CANDIDATE = Candidate(c=10.0, gamma=0.01)


@dataclass(frozen=True)
class Settings:
    """The fraction of stays to train on, the split seed, and the search grid for C and gamma."""

    fraction: float = 0.8
    seed: int = 42
    c: Sequence[float] = (10.0,)
    gamma: Sequence[float] = (0.01, 0.011, 0.012)
    folds: int = 5
    metric: str = "accuracy"
    landmarks: int = DEFAULT_NUM_LANDMARKS
    kmeans_passes: int = 0

    @property
    def grid(self) -> list[Candidate]:
        return parameter_grid(self.c, self.gamma)

    @property
    def tuning(self) -> TuningConfig:
        return TuningConfig(
            self.grid, self.folds, self.metric, self.landmarks, self.kmeans_passes
        )


TUNED_SETTINGS = Settings()
UNTUNED_SETTINGS = Settings(c=(DEFAULT_CANDIDATE.c,), gamma=(DEFAULT_CANDIDATE.gamma,))


class ModelVariant(StrEnum):
    """The model variants that jobs train. Each is saved in a separate directory, and a job uses only its own variant."""

    EVALUATED = "model"
    FIXED_GAMMA = "fixed_gamma_model"
    FIRST_DAY = "first_day_model"
    BATCH_SCALED = "batch_scaled_model"
    FROM_FILES = "csv_model"

    def load(self, spark: SparkSession, output_dir: str) -> RiskModel:
        return RiskModel.load(spark, f"{output_dir}/{self}", self.value)

    def save(self, spark: SparkSession, model: RiskModel, output_dir: str) -> None:
        replace(model, recipe=self.value).save(spark, f"{output_dir}/{self}")

    def is_saved(self, spark: SparkSession, output_dir: str) -> bool:
        return bool(DocumentLog(spark, f"{output_dir}/{self}").version())


def get_labelled_stays(
    events: DataFrame, outcomes: DataFrame, row_id: Sequence[str] = ROW_ID
) -> DataFrame:
    """Return the stays that have a 0/1 label and an admission record, with the first such record's id."""
    first_admissions = (
        select_admission_rows(events, row_id)
        .groupBy(STAY_ID)
        .agg(expr(f"min(struct({quote_identifiers(row_id)})) AS first_row"))
    )
    return (
        outcomes.select(STAY_ID, LABEL)
        .where(IS_LABELLED)
        .join(first_admissions, STAY_ID)
    )


def split_stays(
    events: DataFrame,
    outcomes: DataFrame,
    row_id: Sequence[str] = ROW_ID,
    folds: int | None = None,
    settings: Settings = TUNED_SETTINGS,
) -> DataFrame:
    """Return each labelled stay's label and split (``side``), and its ``fold`` in that split if ``folds`` is given."""
    stays = holdout_split(
        get_labelled_stays(events, outcomes, row_id),
        STAY_ID,
        settings.fraction,
        settings.seed,
    )
    return (
        stratified_folds(stays, [SIDE, LABEL], ["first_row"], folds) if folds else stays
    ).drop("first_row")


def assign_stay_folds(
    events: DataFrame, outcomes: DataFrame, folds: int = 5
) -> DataFrame:
    """Return each labelled stay's label, ``first_row_seq`` and ``fold``, without a holdout split."""
    stays = get_labelled_stays(events, outcomes).selectExpr(
        STAY_ID, LABEL, "first_row.row_seq AS first_row_seq"
    )
    return stratified_folds(stays, [LABEL], ["first_row_seq"], folds)


def build_scaled_vectors(features: DataFrame, scaler: Scaler) -> DataFrame:
    """Replace the 54 feature columns with one standardised vector."""
    passthrough_columns = [
        name for name in features.columns if name not in FEATURE_NAMES
    ]
    return assemble_features(
        standardize(features, scaler), FEATURE_NAMES, keep=passthrough_columns
    )


def build_training_set(features: DataFrame, scaler: Scaler) -> TrainingSet:
    """Prepare all labelled rows of materialized features for fitting."""
    return TrainingSet.prepare(
        build_scaled_vectors(features.where(IS_LABELLED), scaler), LABEL, ROW_ID
    )


def train_model(
    events: DataFrame,
    outcomes: DataFrame,
    settings: Settings = TUNED_SETTINGS,
    until_minute: float | None = None,
) -> tuple[RiskModel, DataFrame]:
    """Fit the scaler, classifier and sigmoid on the training split. Return the model and the rows of both splits.

    Splits and folds are assigned on the narrow table of stays, then joined to the features along with the labels.
    """
    stays = split_stays(events, outcomes, folds=settings.folds, settings=settings)
    labelled_features = materialize(
        build_features(events, outcomes=stays, until_minute=until_minute).where(
            IS_LABELLED
        )
    )
    train = labelled_features.where(ON_TRAIN_SIDE)
    scaler = Scaler.fit(train, FEATURE_NAMES)
    model = RiskModel.fit(
        train,
        FEATURE_NAMES,
        LABEL,
        ROW_ID,
        scaler.only(SCALED_FEATURES),
        settings.tuning,
    )
    return replace(model, training_means=scaler.means), labelled_features


def tuned_model(spark: SparkSession, data_dir: str, output_dir: str) -> RiskModel:
    """Load the ``train_evaluate`` model from ``output_dir``, training it with that job's settings if it is missing."""
    return _load_or_train(
        spark, data_dir, output_dir, ModelVariant.EVALUATED, TUNED_SETTINGS
    )


def fixed_gamma_model(spark: SparkSession, data_dir: str, output_dir: str) -> RiskModel:
    """Load the model with default hyperparameters from ``output_dir``, training and saving it if it is missing."""
    return _load_or_train(
        spark, data_dir, output_dir, ModelVariant.FIXED_GAMMA, UNTUNED_SETTINGS
    )


def load_pinned_model(
    spark: SparkSession, data_dir: str, output_dir: str, predictions_root: str
) -> RiskModel:
    """Load the model pinned to the predictions under ``predictions_root``.

    It is copied from :func:`fixed_gamma_model` on first use, so retraining never leaves that table
    with scores from two different models.
    """
    if not ModelVariant.FIXED_GAMMA.is_saved(spark, predictions_root):
        ModelVariant.FIXED_GAMMA.save(
            spark, fixed_gamma_model(spark, data_dir, output_dir), predictions_root
        )
    return ModelVariant.FIXED_GAMMA.load(spark, predictions_root)


def save_with_report(
    model: RiskModel, scored: DataFrame, output_dir: str, variant: ModelVariant
) -> dict[str, str]:
    """Save the model with a report of the selected hyperparameters and the AUROC of the ``scored`` holdout rows.

    Return ``gamma`` and ``holdout_auroc`` as constant columns. The latter is null if the holdout lacks a class.
    """
    holdout_auroc = (
        auroc(scored.where(ON_HOLDOUT_SIDE), LABEL, "probability").collect()[0].auroc
    )
    report = {**model.parameters(), "holdout_auroc": holdout_auroc}
    log.info(
        "Chose C %(c)s, kernel %(kernel)s and gamma %(gamma)s; holdout AUROC is %(holdout_auroc)s",
        report,
    )
    variant.save(scored.sparkSession, model, output_dir)
    DocumentLog(scored.sparkSession, f"{output_dir}/{variant}_report").publish(report)
    return {
        name: f"double({literal(report[name])})" for name in ("gamma", "holdout_auroc")
    }


def _load_or_train(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    variant: ModelVariant,
    settings: Settings,
) -> RiskModel:
    if not variant.is_saved(spark, output_dir):
        model, _ = train_model(
            inputs.train_events(spark, data_dir),
            inputs.train_outcomes(spark, data_dir),
            settings,
        )
        variant.save(spark, model, output_dir)
    return variant.load(spark, output_dir)
