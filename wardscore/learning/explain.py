"""Per-row feature attribution: the change in probability when one feature at a time is set to its training mean."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_repeat, arrow_udf, expr, lit

from wardscore.functions.sql import literal, literals
from wardscore.learning.model import RiskModel, predict_proba
from wardscore.learning.svm import Classifier
from wardscore.operators.columns import append_columns
from wardscore.operators.vectors import to_matrix, to_vectors, clip_extreme_values

NEGLIGIBLE_EFFECT = 1e-6


def explain(model: RiskModel, df: DataFrame) -> DataFrame:
    """Score unscaled feature rows like ``predict_proba``, and add ``effects`` and ``main_feature``.

    A feature's effect is the row's probability minus its probability with that feature set to its mean. The main
    feature has the largest absolute effect, or is null if all are negligible. Rows are not duplicated or shuffled.
    """
    top_feature_expr = f"element_at(array({literals(model.features)}), int(array_position(_sizes, array_max(_sizes))))"
    main_feature_expr = f"if(array_max(_sizes) > {literal(NEGLIGIBLE_EFFECT)}, {top_feature_expr}, NULL)"
    effects_df = predict_proba(model, df).withColumn(
        "effects", _feature_effects_column(model)
    )
    magnitudes_df = append_columns(
        effects_df, {"_sizes": "transform(effects, effect -> abs(effect))"}
    )
    return append_columns(magnitudes_df, {"main_feature": main_feature_expr}).drop(
        "_sizes"
    )


def margins_with_replacements(
    classifier: Classifier, rows: np.ndarray, replacements: np.ndarray
) -> np.ndarray:
    """Return, for each row and feature, the margin with only that feature replaced.

    A squared distance is a sum over features, so prefix and suffix sums give all variants for about the cost of two.
    Subtracting a feature's term from the total instead would cause catastrophic cancellation on extreme values.
    """
    if not len(classifier.landmarks):
        return np.full(rows.shape, classifier.intercept)
    landmarks = np.ascontiguousarray(classifier.landmarks.T)
    scales = np.full((len(landmarks), 1), -classifier.candidate.gamma)
    scales[list(classifier.candidate.ignored)] = 0
    replacement_terms = scales * np.square(replacements[:, None] - landmarks)
    margins = np.empty(rows.shape)
    for row, row_margins in zip(clip_extreme_values(rows), margins, strict=True):
        terms = scales * np.square(row[:, None] - landmarks)
        exponents = replacement_terms.copy()
        exponents[1:] += np.cumsum(terms[:-1], axis=0)
        exponents[-2::-1] += np.cumsum(terms[:0:-1], axis=0)
        row_margins[:] = (
            np.exp(exponents, out=exponents) @ classifier.weights + classifier.intercept
        )
    return margins


def _feature_effects_column(model: RiskModel) -> Column:
    if not model.classifier:
        return array_repeat(lit(0.0), len(model.features))
    if model.training_means is None:
        raise ValueError(
            "The model was saved without the means of its training rows, so it cannot be explained"
        )
    classifier = model.classifier
    sigmoid = model.sigmoid
    means = np.array(
        [
            model.scaler.scale(name, model.training_means[name])
            for name in model.features
        ]
    )

    @arrow_udf("array<double>")
    def feature_effects(vectors: pa.Array) -> pa.Array:
        rows = to_matrix(vectors)
        margins = np.column_stack(
            [
                classifier.margins(rows),
                margins_with_replacements(classifier, rows, means),
            ]
        )
        probabilities = np.exp(-np.logaddexp(0, sigmoid.a * margins + sigmoid.b))
        return to_vectors(
            np.where(rows == means, 0, probabilities[:, :1] - probabilities[:, 1:])
        )

    return feature_effects(expr(model.scaler.vector(model.features)))
