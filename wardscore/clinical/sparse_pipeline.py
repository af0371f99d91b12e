"""A ``pyspark.ml`` mortality pipeline that uses every category, lab test and chart type in the training data."""

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter
from pyspark.sql import DataFrame

from wardscore.clinical.mortality import (
    IS_LABELLED,
    ON_TRAIN_SIDE,
    UNTUNED_SETTINGS,
    Settings,
    split_stays,
)
from wardscore.clinical.pipeline import build_mortality_classifier
from wardscore.clinical.schema import ROW_ID
from wardscore.clinical.sparse_features import fit_slot_mapping, sparse_features
from wardscore.learning.stages import PersistableStage
from wardscore.operators.sparse import to_ml_vectors
from wardscore.operators.sparse_statistics import scale_sparse, slot_moments
from wardscore.session import materialize, run_concurrently


class SparseStayFeatures(PersistableStage, Transformer):
    """Transforms an event table into one scaled sparse ``features`` vector per admission record.

    ``legend`` maps each slot to its feature and ``divisor``. It can be arbitrarily large and is saved as Parquet.
    """

    def __init__(self, legend: DataFrame | None = None):
        super().__init__()
        self.legend = legend

    def scaled(self, vectors: DataFrame) -> DataFrame:
        """Scale vectors already encoded with this slot mapping, and convert them to ML vectors."""
        return to_ml_vectors(scale_sparse(vectors, self.legend, ROW_ID))

    def write(self) -> DefaultParamsWriter:
        return _SlotMappingWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _SlotMappingReader(cls)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.scaled(materialize(sparse_features(dataset, self.legend)))


class _SlotMappingWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.legend.write.parquet(f"{path}/legend")


class _SlotMappingReader(DefaultParamsReader):
    def load(self, path: str) -> SparseStayFeatures:
        stage = super().load(path)
        stage.legend = self.sparkSession.read.parquet(f"{path}/legend")
        return stage


def fit_sparse_pipeline(
    events: DataFrame, outcomes: DataFrame, settings: Settings = UNTUNED_SETTINGS
) -> tuple[PipelineModel, DataFrame]:
    """Fit on the training split. Return a model that transforms raw events, and its predictions for both splits.

    As with the 54 features, indicators stay 0 or 1 and the rest are scaled by their standard deviation. A slot that
    no training row populates has no divisor and is ignored, so categories seen only in the holdout have no effect.
    """
    stays, slot_mapping = run_concurrently(
        events.sparkSession,
        lambda: split_stays(events, outcomes, folds=settings.folds, settings=settings),
        lambda: materialize(fit_slot_mapping(events)),
    )
    labelled_features = materialize(
        sparse_features(events, slot_mapping, stays).where(IS_LABELLED)
    )
    divisor_expr = "CASE WHEN filled_rows > 0 THEN if(meaning = 'present' OR std = 0, 1D, std) END AS divisor"
    mapping_with_divisors = slot_moments(
        labelled_features.where(ON_TRAIN_SIDE), slot_mapping
    ).selectExpr(*slot_mapping.columns, divisor_expr)
    encoder = SparseStayFeatures(materialize(mapping_with_divisors))
    vectors = materialize(encoder.scaled(labelled_features))
    classifier = build_mortality_classifier(settings, sparse=True).fit(
        vectors.where(ON_TRAIN_SIDE)
    )
    return PipelineModel([encoder, classifier]), classifier.transform(vectors)
