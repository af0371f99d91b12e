"""Univariate feature screening jobs that provide baselines for the full mortality model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wardscore.clinical import inputs
from wardscore.clinical.features import build_features
from wardscore.clinical.mortality import IS_LABELLED
from wardscore.clinical.schema import FEATURE_NAMES, INDICATORS, LABEL, SCALED_FEATURES
from wardscore.learning.calibration import fit_sigmoids
from wardscore.operators.auroc_bounds import auroc_bounds
from wardscore.operators.columns import project_rename
from wardscore.operators.metrics import auroc, find_best_threshold, roc_curve
from wardscore.operators.scaling import Scaler, standardize
from wardscore.session import materialize
from wardscore.sources.tables import create_local_dataframe


def mortality_by_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class balance by ethnicity, gender, capillary result and whether each reading was recorded."""
    group_keys = ["feature", "indicator_value"]
    counts = (
        _features(spark, data_dir)
        .unpivot(LABEL, list(INDICATORS), *group_keys)
        .groupBy(group_keys)
        .agg(
            expr("count(*) AS row_count"),
            expr(f"count_if({IS_LABELLED}) AS labelled_rows"),
            expr(f"count_if({LABEL} = 1) AS deaths"),
        )
    )
    all_groups = [(name, value) for name in INDICATORS for value in (0, 1)]
    all_counts = (
        create_local_dataframe(spark, all_groups, "feature string, indicator_value int")
        .join(counts, group_keys, "left")
        .fillna(0)
    )
    return all_counts.selectExpr("*", "try_divide(deaths, labelled_rows) AS death_rate")


def feature_auroc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUROC of each feature as a standalone risk score."""
    aurocs = auroc(
        _unpivot_labelled_features(spark, data_dir), LABEL, "score", ["feature"]
    )
    feature_names = create_local_dataframe(
        spark, [(name,) for name in FEATURE_NAMES], "feature string"
    )
    all_aurocs = feature_names.join(aurocs, "feature", "left").fillna(
        0, ["positives", "negatives"]
    )
    return project_rename(
        all_aurocs, rename={"positives": "deaths", "negatives": "survivors"}
    )


def feature_auroc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each feature's AUROC without sorting, with guaranteed bounds at most 0.01 apart."""
    labelled = materialize(_features(spark, data_dir).where(IS_LABELLED))
    return auroc_bounds(labelled, LABEL, FEATURE_NAMES).selectExpr(
        "feature",
        "positives AS deaths",
        "negatives AS survivors",
        "(auroc_low + auroc_high) / 2 AS auroc",
        "auroc_low",
        "auroc_high",
    )


def feature_roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve of each feature, for choosing alarm thresholds."""
    return roc_curve(
        _unpivot_labelled_features(spark, data_dir), LABEL, "score", ["feature"]
    )


def feature_best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each feature's most accurate threshold and report the baseline accuracy of always predicting survival."""
    return find_best_threshold(
        _unpivot_labelled_features(spark, data_dir), LABEL, "score", ["feature"]
    )


def feature_sigmoid_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a sigmoid that maps each standardised feature to a mortality probability, and report its mean loss."""
    features = materialize(_features(spark, data_dir))
    labelled = standardize(features, Scaler.fit(features, SCALED_FEATURES)).where(
        IS_LABELLED
    )
    rows = [
        (name, fit.a, fit.b, fit.mean_loss) if fit else (name, None, None, None)
        for name, fit in fit_sigmoids(labelled, LABEL, FEATURE_NAMES).items()
    ]
    return create_local_dataframe(
        spark,
        rows,
        "feature string, sigmoid_a double, sigmoid_b double, mean_loss double",
    )


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_features(
        inputs.train_events(spark, data_dir),
        outcomes=inputs.train_outcomes(spark, data_dir),
    )


def _unpivot_labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        _features(spark, data_dir)
        .where(IS_LABELLED)
        .unpivot(LABEL, list(FEATURE_NAMES), "feature", "score")
    )
