"""The mortality model as a ``pyspark.ml`` pipeline that transforms raw events into probabilities."""

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from wardscore.clinical.features import build_features
from wardscore.clinical.mortality import (
    ON_TRAIN_SIDE,
    TUNED_SETTINGS,
    Settings,
    split_stays,
)
from wardscore.clinical.schema import FEATURE_NAMES, LABEL, ROW_ID, SCALED_FEATURES
from wardscore.learning.model import RiskModel
from wardscore.learning.stages import (
    KernelSVC,
    KernelSVCModel,
    PopulationScaler,
    PopulationScalerModel,
    PersistableStage,
)
from wardscore.operators.columns import FEATURES
from wardscore.operators.splits import FOLD
from wardscore.session import materialize


class StayFeatures(PersistableStage, Transformer):
    """Transforms an event table into one row of 54 unscaled features per admission record."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return build_features(dataset)


def build_mortality_classifier(
    settings: Settings = TUNED_SETTINGS, sparse: bool = False
) -> KernelSVC:
    """Return the unfitted classifier for labelled feature vectors with a ``fold`` column."""
    return KernelSVC(
        labelCol=LABEL,
        idCols=list(ROW_ID),
        foldCol=FOLD,
        c=settings.c,
        gamma=settings.gamma,
        metric=settings.metric,
        numFolds=settings.folds,
        numLandmarks=settings.landmarks,
        kmeansPasses=settings.kmeans_passes,
        sparse=sparse,
    )


def build_mortality_pipeline(settings: Settings = TUNED_SETTINGS) -> Pipeline:
    """Return the unfitted stages that scale, assemble and classify labelled feature rows with a ``fold`` column."""
    assembler = VectorAssembler(inputCols=list(FEATURE_NAMES), outputCol=FEATURES)
    return Pipeline(
        stages=[
            PopulationScaler(inputCols=SCALED_FEATURES),
            assembler,
            build_mortality_classifier(settings),
        ]
    )


def fit_pipeline(
    events: DataFrame, outcomes: DataFrame, settings: Settings = TUNED_SETTINGS
) -> PipelineModel:
    """Fit the pipeline on the training split of the labelled stays, and return a model that transforms raw events."""
    stays = split_stays(events, outcomes, folds=settings.folds, settings=settings)
    train = materialize(build_features(events, outcomes=stays).where(ON_TRAIN_SIDE))
    return PipelineModel(
        [StayFeatures(), *build_mortality_pipeline(settings).fit(train).stages]
    )


def to_pipeline_model(model: RiskModel) -> PipelineModel:
    """Convert a model saved by any training job into a ``PipelineModel`` over raw events, without refitting."""
    assembler = VectorAssembler(inputCols=list(model.features), outputCol=FEATURES)
    return PipelineModel(
        [
            StayFeatures(),
            PopulationScalerModel.of(model.scaler),
            assembler,
            KernelSVCModel.of(model),
        ]
    )
