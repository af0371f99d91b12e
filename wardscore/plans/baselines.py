"""Clinical baselines evaluated on the model's folds: the Glasgow Coma Scale (GCS) and the best single feature."""

from pyspark.sql import DataFrame, SparkSession

from wardscore.clinical import inputs
from wardscore.clinical.features import build_features, build_nullable_features
from wardscore.clinical.mortality import IS_LABELLED, assign_stay_folds
from wardscore.clinical.schema import FEATURE_NAMES, LABEL, ROW_ID, STAY_ID
from wardscore.functions.sql import flag
from wardscore.learning.calibration import platt_calibrate
from wardscore.learning.search import select_best
from wardscore.operators.metrics import accuracy, auroc
from wardscore.operators.splits import FOLD
from wardscore.session import materialize_by_row_count, materialize

# On the Glasgow Coma Scale, 15 is fully awake, 8 or less is a coma, and 3 is the lowest score.
FULLY_AWAKE, COMA, LOWEST_SCORE = 15, 8, 3


def compute_coma_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the coma depth of each labelled row as ``FULLY_AWAKE`` minus its latest GCS score.

    Rows whose latest entry is not a valid GCS score are treated as fully awake. The 0 imputed for the model
    when an entry is missing or unparseable, or the patient is medicated, is not a valid score.
    """
    events = inputs.train_events(spark, data_dir)
    outcomes = inputs.train_outcomes(spark, data_dir)
    labelled = build_nullable_features(
        events, outcomes=assign_stay_folds(events, outcomes)
    ).where(IS_LABELLED)
    depth = f"if(gcs_total_value BETWEEN {LOWEST_SCORE} AND {FULLY_AWAKE}, {FULLY_AWAKE} - gcs_total_value, 0) AS depth"
    return materialize_by_row_count(
        labelled.selectExpr(*ROW_ID, STAY_ID, LABEL, FOLD, depth), events
    )


def coma_rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-fold accuracy of predicting death when the latest GCS score indicates a coma."""
    predictions = compute_coma_depths(spark, data_dir).selectExpr(
        "*", f"{flag(f'depth >= {FULLY_AWAKE - COMA}')} AS predicted"
    )
    return accuracy(predictions, LABEL, "predicted", [FOLD])


def coma_scale_auroc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-fold AUROC using the latest GCS score as the only predictor."""
    return auroc(compute_coma_depths(spark, data_dir), LABEL, "depth", [FOLD])


def coma_scale_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each labelled row's mortality probability from its latest GCS score using Platt scaling."""
    depths = materialize(compute_coma_depths(spark, data_dir))
    calibrator = platt_calibrate(depths, LABEL, "depth")
    return depths.selectExpr("*", f"{calibrator.probability('depth')} AS probability")


def best_single_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the feature with the highest mean AUROC across folds, whether it increases or decreases with risk."""
    scores = _build_features_with_folds(spark, data_dir).unpivot(
        [LABEL, FOLD], list(FEATURE_NAMES), "feature", "score"
    )
    candidates = auroc(scores, LABEL, "score", ["feature", FOLD]).selectExpr(
        "stack(2, concat('high ', feature), auroc, concat('low ', feature), 1 - auroc) AS (candidate, auroc)"
    )
    return select_best(candidates, "auroc")


def _build_features_with_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    events = inputs.train_events(spark, data_dir)
    outcomes = inputs.train_outcomes(spark, data_dir)
    return build_features(events, outcomes=assign_stay_folds(events, outcomes)).where(
        IS_LABELLED
    )
