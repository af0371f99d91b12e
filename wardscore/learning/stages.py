"""The scaler and the classifier as ``pyspark.ml`` stages.

They work in a ``Pipeline`` with MLlib's built-in stages, evaluators and ``CrossValidator``, and support ML persistence.
"""

import json
from collections.abc import Callable

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasInputCols,
    HasLabelCol,
    HasPredictionCol,
    HasProbabilityCol,
    HasRawPredictionCol,
)
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    struct,
    transform,
    unwrap_udt,
)
from pyspark.sql.types import ArrayType

from wardscore.functions.sql import ident, quote_identifiers
from wardscore.learning.model import RiskModel, TuningConfig
from wardscore.learning.search import parameter_grid
from wardscore.learning.span import LandmarkSpan
from wardscore.learning.svm import DEFAULT_NUM_LANDMARKS, Candidate
from wardscore.operators.columns import FEATURES
from wardscore.operators.scaling import Scaler, standardize
from wardscore.operators.splits import FOLD, stratified_folds
from wardscore.session import materialize


def _param(name: str, doc: str, converter: Callable) -> Param:
    return Param(Params._dummy(), name, doc, converter)


def _to_float_list(value) -> list[float]:
    return TypeConverters.toListFloat(
        value if isinstance(value, (list, tuple)) else [value]
    )


class PersistableStage(DefaultParamsReadable, DefaultParamsWritable):
    """A stage that takes its params as keyword arguments and stores all state in them, so MLlib can persist it."""

    DEFAULTS: dict = {}

    def __init__(self, **params):
        super().__init__()
        self._setDefault(**self.DEFAULTS)
        self._set(**params)


class PopulationScaler(PersistableStage, Estimator, HasInputCols):
    """Standardizes ``inputCols`` in place using the population standard deviation, which MLlib's scaler cannot do."""

    def _fit(self, dataset: DataFrame) -> "PopulationScalerModel":
        return PopulationScalerModel.of(Scaler.fit(dataset, self.getInputCols()))


class PopulationScalerModel(PersistableStage, Model, HasInputCols):
    """Replaces each of ``inputCols`` with ``(value - mean) / divisor``."""

    means = _param("means", "the mean of each column", TypeConverters.toListFloat)
    divisors = _param(
        "divisors",
        "the deviation of each column, or 1 if it is constant",
        TypeConverters.toListFloat,
    )

    @classmethod
    def of(cls, scaler: Scaler) -> "PopulationScalerModel":
        columns = sorted(scaler.means)
        means, divisors = (
            [stats[name] for name in columns]
            for stats in (scaler.means, scaler.divisors)
        )
        return cls(inputCols=columns, means=means, divisors=divisors)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        stats = (
            zip(self.getInputCols(), self.getOrDefault(name), strict=True)
            for name in ("means", "divisors")
        )
        return standardize(dataset, Scaler(*map(dict, stats)))


class _ClassifierColumns(
    HasFeaturesCol,
    HasLabelCol,
    HasPredictionCol,
    HasRawPredictionCol,
    HasProbabilityCol,
):
    """The standard input and output column params of an MLlib classifier."""


class KernelSVC(PersistableStage, Estimator, _ClassifierColumns):
    """An RBF support vector classifier with probabilities calibrated on out-of-fold margins.

    Features are MLlib vectors or arrays, and rows whose label is not 0 or 1 are ignored. Given several values of ``c``
    or ``gamma``, it runs a grid search scored by ``metric``. All candidates and folds share the same passes over the
    data, which is much cheaper than wrapping the estimator in a ``CrossValidator``.

    With ``sparse``, the vectors are never densified, so they may have millions of features. The model is the same.
    """

    c = _param(
        "c", "the cost of a hinge loss, or several to choose from", _to_float_list
    )
    gamma = _param(
        "gamma",
        "the kernel's inverse squared width, or several to choose from",
        _to_float_list,
    )
    metric = _param("metric", "accuracy or auroc", TypeConverters.toString)
    numFolds = _param("numFolds", "the number of folds", TypeConverters.toInt)
    numLandmarks = _param(
        "numLandmarks",
        "how many rows the kernel is expanded over",
        TypeConverters.toInt,
    )
    kmeansPasses = _param(
        "kmeansPasses",
        "how often the landmarks move to their rows' centres",
        TypeConverters.toInt,
    )
    sparse = _param(
        "sparse",
        "work on the filled slots of the vectors alone",
        TypeConverters.toBoolean,
    )
    foldCol = _param(
        "foldCol",
        "each row's fold from 0; by default folds are stratified",
        TypeConverters.toString,
    )
    idCols = _param(
        "idCols",
        "identify a row, so that the fit does not depend on the rows' order",
        TypeConverters.toListString,
    )

    DEFAULTS = {
        "c": Candidate.c,
        "gamma": Candidate.gamma,
        "metric": TuningConfig.metric,
        "numFolds": TuningConfig.folds,
        "numLandmarks": DEFAULT_NUM_LANDMARKS,
        "kmeansPasses": TuningConfig.kmeans_passes,
        "sparse": False,
        "foldCol": "",
        "idCols": [],
    }

    def _fit(self, dataset: DataFrame) -> "KernelSVCModel":
        get = self.getOrDefault
        grid = parameter_grid(get("c"), get("gamma"))
        sparse = get("sparse")
        tuning = TuningConfig(
            grid,
            get("numFolds"),
            get("metric"),
            get("numLandmarks"),
            get("kmeansPasses"),
        )
        if sparse and tuning.kmeans_passes:
            raise ValueError(
                "The centres of sparse rows are dense, so sparse features take no k-means passes"
            )
        label = col(ident(self.getLabelCol()))
        fold_col = get("foldCol")
        id_cols = get("idCols")
        train_df = dataset.where(label.isin(0, 1)).select(
            expr(
                f"struct({quote_identifiers(id_cols)})"
                if id_cols
                else "monotonically_increasing_id()"
            ).alias("id"),
            label.cast("int").alias("label"),
            (_as_sparse_struct if sparse else _as_array)(
                dataset, self.getFeaturesCol()
            ).alias(FEATURES),
            *([col(ident(fold_col)).cast("int").alias(FOLD)] if fold_col else []),
        )
        train_df = materialize(train_df)
        span = LandmarkSpan.fit(train_df, ["id"], tuning.landmarks) if sparse else None
        if span:
            train_df = materialize(
                train_df.withColumn(FEATURES, span.project(col(FEATURES)))
            )
        if not fold_col:
            train_df = stratified_folds(train_df, ["label"], ["id"], tuning.folds)
        return self._copyValues(
            KernelSVCModel.of(
                RiskModel.fit_vectors(train_df, "label", ["id"], tuning), span
            )
        )


class KernelSVCModel(PersistableStage, Model, _ClassifierColumns):
    """Adds ``prediction`` and the per-class vectors ``rawPrediction`` and ``probability``.

    The prediction is 1 where the margin is positive, regardless of the probability. Scoring requires no shuffle.
    """

    state = _param(
        "state", "the classifier and its sigmoid as JSON", TypeConverters.toString
    )
    span = _param(
        "span",
        "for sparse features, the span of the landmarks as JSON",
        TypeConverters.toString,
    )

    DEFAULTS = {"span": ""}

    @classmethod
    def of(cls, model: RiskModel, span: LandmarkSpan | None = None) -> "KernelSVCModel":
        return cls(
            state=json.dumps(model.to_document()),
            span=json.dumps(span.to_document()) if span else "",
        )

    @property
    def fitted(self) -> RiskModel | None:
        """The fitted model: the selected hyperparameters, the landmarks and weights, and the calibration sigmoid."""
        return (
            RiskModel.from_document(json.loads(self.getOrDefault("state")))
            if self.isSet("state")
            else None
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        model = self.fitted
        raw_prediction_col = self.getRawPredictionCol()
        scored_df = dataset.withColumn(
            raw_prediction_col, model.margin(self._dense_features(dataset))
        )
        margin = col(ident(raw_prediction_col))
        positive_prob = expr(model.probability(raw_prediction_col))
        return scored_df.withColumns(
            {
                raw_prediction_col: array_to_vector(array(-margin, margin)),
                self.getProbabilityCol(): array_to_vector(
                    array(1 - positive_prob, positive_prob)
                ),
                self.getPredictionCol(): (margin > 0).cast("double"),
            }
        )

    def _dense_features(self, dataset: DataFrame) -> Column:
        if span := self.getOrDefault("span"):
            return LandmarkSpan.from_document(json.loads(span)).project(
                _as_sparse_struct(dataset, self.getFeaturesCol())
            )
        return _as_array(dataset, self.getFeaturesCol())


def _as_sparse_struct(df: DataFrame, name: str) -> Column:
    """Convert a vector or array column to a struct of its stored indices (``slots``) and ``values``."""
    column = col(ident(name))
    unwrapped = unwrap_udt(
        array_to_vector(column)
        if isinstance(df.schema[name].dataType, ArrayType)
        else column
    )
    indices = coalesce(
        unwrapped["indices"], transform(unwrapped["values"], lambda _, i: i)
    )
    return struct(indices.alias("slots"), unwrapped["values"].alias("values"))


def _as_array(df: DataFrame, name: str) -> Column:
    column = col(ident(name))
    return (
        column.cast("array<double>")
        if isinstance(df.schema[name].dataType, ArrayType)
        else vector_to_array(column)
    )
