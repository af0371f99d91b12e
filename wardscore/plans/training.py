"""Jobs that split the labelled stays, and tune, fit and export the mortality model."""

from pyspark.sql import DataFrame, SparkSession

from wardscore.clinical import inputs
from wardscore.clinical.features import build_features
from wardscore.clinical.mortality import (
    ON_HOLDOUT_SIDE,
    DEFAULT_CANDIDATE,
    TUNED_SETTINGS,
    UNTUNED_SETTINGS,
    ModelVariant,
    Settings,
    assign_stay_folds,
    save_with_report,
    split_stays,
    train_model,
    build_training_set,
    tuned_model,
)
from wardscore.clinical.schema import (
    LABEL,
    MINUTES_PER_DAY,
    ROW_ID,
    SCALED_FEATURES,
    STAY_ID,
)
from wardscore.clinical.sparse_pipeline import fit_sparse_pipeline
from wardscore.functions.sql import literal
from wardscore.learning.calibration import add_positive_probability
from wardscore.learning.export import build_model_tables, flatten_model_tables
from wardscore.learning.model import predict_proba
from wardscore.learning.search import (
    METRICS,
    grid_search_cv,
    parameter_grid,
    select_best,
)
from wardscore.learning.svm import TrainingSet, svm_fit
from wardscore.operators.columns import append_columns
from wardscore.operators.metrics import auroc
from wardscore.operators.scaling import Scaler
from wardscore.operators.splits import SIDE
from wardscore.session import map_concurrently, materialize, resolve_output_folder
from wardscore.sources.files import DocumentLog, Folder
from wardscore.sources.stored import store

ALL_TYPES_FOLDER = "all_types_model"


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random 80/20 train/holdout split of the labelled stays."""
    return split_stays(
        inputs.train_events(spark, data_dir), inputs.train_outcomes(spark, data_dir)
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the labelled stays, in file order, to five stratified cross-validation folds."""
    return assign_stay_folds(
        inputs.train_events(spark, data_dir), inputs.train_outcomes(spark, data_dir)
    )


def train_evaluate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = TUNED_SETTINGS,
) -> DataFrame:
    """Tune, fit, calibrate and save the model, and measure its AUROC on a holdout set excluded from all fitting."""
    return _train_and_evaluate(
        spark,
        data_dir,
        resolve_output_folder(spark, output_dir),
        ModelVariant.EVALUATED,
        settings,
    )


def first_day_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, save and evaluate an early-warning model using only the first 24 hours of each stay."""
    output = resolve_output_folder(spark, output_dir)
    return _train_and_evaluate(
        spark,
        data_dir,
        output,
        ModelVariant.FIRST_DAY,
        UNTUNED_SETTINGS,
        MINUTES_PER_DAY,
    ).drop("margin", "gamma")


def all_types_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = UNTUNED_SETTINGS,
) -> DataFrame:
    """Train and evaluate on every category, lab test and chart type, for comparison with the 54-feature model.

    Feature vectors stay sparse throughout, so any number of chart types is supported. The model is saved to
    ``<output_dir>/all_types_model`` as an MLlib ``PipelineModel`` that scores raw events.
    """
    events = inputs.train_events(spark, data_dir)
    outcomes = inputs.train_outcomes(spark, data_dir)
    model, predictions = fit_sparse_pipeline(events, outcomes, settings)

    def save_model(staging_path: str) -> str:
        model.save(staging_path)
        return staging_path

    Folder(spark, resolve_output_folder(spark, output_dir)).replace(
        ALL_TYPES_FOLDER, save_model
    )
    scored = materialize(
        add_positive_probability(predictions, "probability").select(
            *ROW_ID, STAY_ID, LABEL, SIDE, "probability"
        )
    )
    holdout_auroc = (
        auroc(scored.where(ON_HOLDOUT_SIDE), LABEL, "probability").collect()[0].auroc
    )
    return append_columns(
        scored, {"holdout_auroc": f"double({literal(holdout_auroc)})"}
    )


def grid_search_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate the parameter grid, flag the best candidate for each metric, and refit the most accurate.

    Completed results are stored under a fingerprint of the training data, so a rerun resumes from them unless
    the data has changed.
    """
    training_set, scaler, search_dir = _prepare_search(spark, data_dir, output_dir)
    scores = materialize(
        grid_search_cv(
            training_set,
            TUNED_SETTINGS.grid,
            TUNED_SETTINGS.folds,
            f"{search_dir}/scores",
        )
    )
    best_by_metric = {
        metric: select_best(scores, metric).collect()[0].candidate for metric in METRICS
    }

    classifier_log = DocumentLog(spark, f"{search_dir}/best_classifier")
    if not classifier_log.version():
        scaler.save(spark, f"{search_dir}/scaler")
        classifier_log.publish(
            svm_fit(
                training_set, TUNED_SETTINGS.grid[best_by_metric["accuracy"] - 1]
            ).to_document()
        )
    return scores.selectExpr(
        "*",
        *(
            f"candidate = {candidate} AS best_by_{metric}"
            for metric, candidate in best_by_metric.items()
        ),
    )


def cost_search_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate 0.1x, 1x and 10x the default C, which the default grid holds fixed. The search is resumable."""
    training_set, _, search_dir = _prepare_search(spark, data_dir, output_dir)
    grid = parameter_grid(
        c=[DEFAULT_CANDIDATE.c / 10, DEFAULT_CANDIDATE.c, DEFAULT_CANDIDATE.c * 10],
        gamma=[DEFAULT_CANDIDATE.gamma],
    )
    return grid_search_cv(
        training_set, grid, TUNED_SETTINGS.folds, f"{search_dir}/scores"
    )


def export_fitted_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the tuned model as tables for scoring in plain SQL, training it if none is saved.

    The result contains all exported parameters in a single long-format table.
    """
    output = resolve_output_folder(spark, output_dir)
    tables = build_model_tables(spark, tuned_model(spark, data_dir, output))
    stored_tables = map_concurrently(
        spark, lambda name: store(tables[name], f"{output}/model_export/{name}"), tables
    )
    return flatten_model_tables(**dict(zip(tables, stored_tables)))


def _prepare_search(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> tuple[TrainingSet, Scaler, str]:
    """Return the training set with fold assignments, its scaler, and an output folder keyed by the data fingerprint."""
    events = inputs.train_events(spark, data_dir)
    outcomes = inputs.train_outcomes(spark, data_dir)
    features = materialize(
        build_features(
            events, outcomes=assign_stay_folds(events, outcomes, TUNED_SETTINGS.folds)
        )
    )
    fingerprint = features.selectExpr(
        "hex(coalesce(bit_xor(xxhash64(*)), 0))"
    ).collect()[0][0]
    scaler = Scaler.fit(features, SCALED_FEATURES)
    return (
        build_training_set(features, scaler),
        scaler,
        f"{resolve_output_folder(spark, output_dir)}/grid_search/{fingerprint}",
    )


def _train_and_evaluate(
    spark: SparkSession,
    data_dir: str,
    output: str,
    recipe: ModelVariant,
    settings: Settings,
    until_minute: float | None = None,
) -> DataFrame:
    events = inputs.train_events(spark, data_dir)
    outcomes = inputs.train_outcomes(spark, data_dir)
    model, features = train_model(events, outcomes, settings, until_minute)
    scored = materialize(
        predict_proba(model, features).select(
            *ROW_ID, STAY_ID, LABEL, SIDE, "margin", "probability"
        )
    )
    return append_columns(scored, save_with_report(model, scored, output, recipe))
