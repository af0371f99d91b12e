"""Export a fitted model as plain tables, so that its predictions can be audited and reproduced elsewhere.

With ``x = (value - mean) / divisor`` for each row of ``features``::

    margin      = intercept + sum(weight * exp(-gamma * squared distance between x and coordinates))
    probability = 1 / (1 + exp(sigmoid_a * margin + sigmoid_b)), or base_rate if sigmoid_a is null
"""

from pyspark.sql import DataFrame, SparkSession

from wardscore.learning.model import RiskModel
from wardscore.operators.columns import conform_schema, union_all_by_name
from wardscore.sources.tables import create_local_dataframe

_SCALAR_PARAMETERS = ("base_rate", "c", "gamma", "intercept", "sigmoid_a", "sigmoid_b")
_STATE_SCHEMA = {
    "quantity": "string",
    "landmark_no": "int",
    "feature_no": "int",
    "feature": "string",
    "value": "double",
}


def build_model_tables(spark: SparkSession, model: RiskModel) -> dict[str, DataFrame]:
    """Return the ``parameters``, ``features`` and ``landmarks`` tables. Their size depends only on the model."""
    parameters = (None, model.base_rate, None, None, None, None, None)
    landmarks = []
    if classifier := model.classifier:
        candidate = classifier.candidate
        sigmoid = model.sigmoid
        parameters = (candidate.kernel, model.base_rate, candidate.c, candidate.gamma)
        parameters += (classifier.intercept, sigmoid.a, sigmoid.b)
        pairs = zip(classifier.weights.tolist(), classifier.landmarks.tolist())
        landmarks = [
            (landmark_no, weight, coordinates)
            for landmark_no, (weight, coordinates) in enumerate(pairs, 1)
        ]
    scalar_ddl = ", ".join(f"{name} double" for name in _SCALAR_PARAMETERS)
    return {
        "parameters": create_local_dataframe(
            spark, [parameters], f"kernel string, {scalar_ddl}"
        ),
        "features": model.scaler.describe(spark, model.features),
        "landmarks": create_local_dataframe(
            spark,
            landmarks,
            "landmark_no int, weight double, coordinates array<double>",
        ),
    }


def flatten_model_tables(
    parameters: DataFrame, features: DataFrame, landmarks: DataFrame
) -> DataFrame:
    """Unpivot :func:`build_model_tables` output to long format, keyed by ``quantity`` and optional landmark/feature."""
    coordinates_df = (
        landmarks.selectExpr("landmark_no", "posexplode(coordinates) AS (place, value)")
        .selectExpr(
            "'coordinate' AS quantity",
            "landmark_no",
            "place + 1 AS feature_no",
            "value",
        )
        .join(features.select("feature_no", "feature"), "feature_no")
    )
    unpivoted_dfs = [
        parameters.unpivot([], list(_SCALAR_PARAMETERS), "quantity", "value"),
        features.unpivot(
            ["feature_no", "feature"], ["mean", "divisor"], "quantity", "value"
        ),
        landmarks.selectExpr("'weight' AS quantity", "landmark_no", "weight AS value"),
        coordinates_df,
    ]
    return conform_schema(union_all_by_name(unpivoted_dfs), _STATE_SCHEMA)
