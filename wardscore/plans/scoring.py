"""Jobs that predict mortality probabilities for unseen stays."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col

from wardscore.clinical import inputs
from wardscore.clinical.checked import build_validated_features, find_unreadable_entries
from wardscore.clinical.exports import TEST_FILES, TRAIN_FILES, load_export
from wardscore.clinical.features import (
    RECORDED_TYPE_COUNT,
    build_features,
    build_daily_features,
)
from wardscore.clinical.mortality import (
    IS_LABELLED,
    ON_TRAIN_SIDE,
    TUNED_SETTINGS,
    ModelVariant,
    Settings,
    fixed_gamma_model,
    save_with_report,
    split_stays,
    tuned_model,
)
from wardscore.clinical.pipeline import fit_pipeline
from wardscore.clinical.schema import (
    FEATURE_NAMES,
    LABEL,
    ROW_ID,
    SCALED_FEATURES,
    STAY_ID,
)
from wardscore.learning.explain import explain
from wardscore.learning.model import RiskModel, predict_proba, build_prediction_table
from wardscore.learning.search import predict_class
from wardscore.operators.cleaning import impute_constant
from wardscore.operators.columns import append_columns
from wardscore.operators.joins import left_join_all
from wardscore.operators.scaling import Scaler
from wardscore.session import materialize, resolve_output_folder, run_concurrently
from wardscore.sources.csv_files import csv_file_sink, csv_sink
from wardscore.sources.csv_lines import LINE_ID, filter_by_file_suffix
from wardscore.sources.files import Folder
from wardscore.sources.stored import store

PIPELINE_FOLDER = "pipeline_model"


def train_and_predict(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
    ordered: bool = False,
    settings: Settings = TUNED_SETTINGS,
    single_file: bool = False,
) -> DataFrame:
    """Run the main job on tables: build features, tune and train, report holdout AUROC and write predictions.

    Each batch is standardised with its own mean and standard deviation. For batch-independent scores, use
    ``train_evaluate`` and :func:`batch_score`. All non-numeric ages and chart values are reported, and with
    ``strict`` the job fails if any is used in a feature. With ``ordered``, predictions are written in admission
    row order. With ``single_file``, they are written to a single ``predictions.csv`` in that order.
    """
    train_events = inputs.train_events(spark, data_dir)
    outcomes = inputs.train_outcomes(spark, data_dir)
    test_events = inputs.score_events(spark, data_dir)
    output = resolve_output_folder(spark, output_dir)
    scored = _train_and_predict(
        train_events,
        outcomes,
        test_events,
        ROW_ID,
        output,
        ModelVariant.BATCH_SCALED,
        settings,
        strict,
    )
    _write_predictions(scored, output, ROW_ID, ordered, single_file)
    return scored.withColumnRenamed("probability", LABEL)


def csv_to_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
    ordered: bool = False,
    settings: Settings = TUNED_SETTINGS,
    single_file: bool = False,
) -> DataFrame:
    """Run the main job on CSV files: load the site exports, train the model and write predictions."""
    output = resolve_output_folder(spark, output_dir)
    events, outcomes = load_export(
        spark, data_dir, [TRAIN_FILES, TEST_FILES], f"{output}/export"
    )
    train_events = filter_by_file_suffix(events, TRAIN_FILES)
    test_events = filter_by_file_suffix(events, TEST_FILES)
    scored = _train_and_predict(
        train_events,
        outcomes,
        test_events,
        LINE_ID,
        output,
        ModelVariant.FROM_FILES,
        settings,
        strict,
    )
    _write_predictions(scored, output, LINE_ID, ordered, single_file)
    return scored.withColumnRenamed("probability", LABEL).drop("gamma")


def batch_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ordered: bool = False,
    single_file: bool = False,
) -> DataFrame:
    """Score unseen stays with the tuned model, training it if none is saved, and write the predictions.

    With ``single_file``, write a single ``predictions.csv`` in admission row order instead of a folder of part files.
    """
    output = resolve_output_folder(spark, output_dir)
    features = build_features(inputs.score_events(spark, data_dir))
    model = tuned_model(spark, data_dir, output)
    scored = materialize(
        predict_proba(model, features).select(
            *ROW_ID, STAY_ID, "margin", "probabilities", "probability"
        )
    )
    _write_predictions(scored, output, ROW_ID, ordered, single_file)
    return predict_class(scored).selectExpr(
        *ROW_ID,
        STAY_ID,
        "margin",
        "predicted",
        "probabilities[0] AS p_survive",
        "probability AS p_death",
    )


def pipeline_model_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = TUNED_SETTINGS,
) -> DataFrame:
    """Score unseen stays from raw events with the MLlib ``PipelineModel``, fitting it if none is saved.

    Use the model in ``<output_dir>/pipeline_model`` with tools that serve or track MLlib pipelines.
    """
    output = Folder(spark, resolve_output_folder(spark, output_dir))

    def fit_and_save(staging_path: str) -> str:
        fit_pipeline(
            inputs.train_events(spark, data_dir),
            inputs.train_outcomes(spark, data_dir),
            settings,
        ).save(staging_path)
        return staging_path

    if not output.exists(PIPELINE_FOLDER):
        output.replace(PIPELINE_FOLDER, fit_and_save)
    scored = PipelineModel.load(f"{output.path}/{PIPELINE_FOLDER}").transform(
        inputs.score_events(spark, data_dir)
    )
    margin, p_death = (
        vector_to_array(col(name))[1] for name in ("rawPrediction", "probability")
    )
    return scored.select(
        *ROW_ID, STAY_ID, margin.alias("margin"), "prediction", p_death.alias("p_death")
    )


def explain_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the tuned model's feature contributions for each unseen stay, relative to the training means."""
    features = build_features(inputs.score_events(spark, data_dir))
    explanations = explain(
        tuned_model(spark, data_dir, resolve_output_folder(spark, output_dir)), features
    )
    return explanations.selectExpr(
        *ROW_ID, STAY_ID, "probability AS p_death", "effects", "main_feature"
    )


def requested_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write exactly one probability per requested stay, sorted by stay ID.

    Probabilities are averaged over a stay's admission records. Stays with none default to the training mortality rate.
    """
    output = resolve_output_folder(spark, output_dir)
    model = tuned_model(spark, data_dir, output)
    scored = predict_proba(model, build_features(inputs.score_events(spark, data_dir)))
    stay_scores = scored.groupBy(STAY_ID).agg(avg("probability").alias("probability"))
    requested_scores = left_join_all(
        [inputs.requested_stays(spark, data_dir), stay_scores], STAY_ID
    )
    requested_scores = impute_constant(
        requested_scores, {"probability": model.base_rate}
    )
    predictions = materialize(build_prediction_table(requested_scores, STAY_ID, LABEL))
    csv_sink(predictions, f"{output}/requested_predictions", order_by=[STAY_ID])
    return predictions


def unlabelled_probabilities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score unlabelled training stays to check whether missing labels are associated with higher risk."""
    events = inputs.train_events(spark, data_dir)
    outcomes = inputs.train_outcomes(spark, data_dir)
    model = fixed_gamma_model(spark, data_dir, resolve_output_folder(spark, output_dir))
    unlabelled = build_features(events, outcomes=outcomes.where(IS_LABELLED)).where(
        f"{LABEL} IS NULL"
    )
    return predict_proba(model, unlabelled).select(
        *ROW_ID, STAY_ID, "probabilities", "probability"
    )


def daily_risk_trajectory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute point-in-time risk scores for each unseen stay as of the end of each day."""
    features = build_daily_features(inputs.score_events(spark, data_dir))
    model = fixed_gamma_model(spark, data_dir, resolve_output_folder(spark, output_dir))
    return predict_proba(model, features).selectExpr(
        *ROW_ID,
        STAY_ID,
        "stay_day",
        f"{RECORDED_TYPE_COUNT} AS types_recorded",
        "probability",
    )


def _train_and_predict(
    train_events: DataFrame,
    outcomes: DataFrame,
    test_events: DataFrame,
    row_id: Sequence[str],
    output: str,
    recipe: ModelVariant,
    settings: Settings,
    strict: bool,
) -> DataFrame:
    def prepare_batch(
        batch_name: str, events: DataFrame, stays: DataFrame | None = None
    ) -> tuple[DataFrame, Scaler]:
        features = build_validated_features(
            events, f"{output}/unreadable_features_{batch_name}", row_id, stays, strict
        )
        return features, Scaler.fit(features, SCALED_FEATURES)

    (train_features, train_scaler), (test_features, test_scaler), *_ = run_concurrently(
        train_events.sparkSession,
        lambda: prepare_batch(
            "train",
            train_events,
            split_stays(train_events, outcomes, row_id, settings.folds, settings),
        ),
        lambda: prepare_batch("unseen", test_events),
        lambda: store(
            find_unreadable_entries(train_events, row_id),
            f"{output}/unreadable_numbers_train",
        ),
        lambda: store(
            find_unreadable_entries(test_events, row_id),
            f"{output}/unreadable_numbers_unseen",
        ),
    )
    model = RiskModel.fit(
        train_features.where(ON_TRAIN_SIDE),
        FEATURE_NAMES,
        LABEL,
        row_id,
        train_scaler,
        settings.tuning,
    )
    report, scored = run_concurrently(
        train_events.sparkSession,
        lambda: save_with_report(
            model, predict_proba(model, train_features), output, recipe
        ),
        lambda: materialize(
            predict_proba(model, test_features, test_scaler).select(
                *row_id, STAY_ID, "probability"
            )
        ),
    )
    return append_columns(scored, report)


def _write_predictions(
    scored: DataFrame,
    output: str,
    row_id: Sequence[str],
    ordered: bool,
    single_file: bool,
) -> None:
    """Write predictions as CSV.

    Sorting uses range partitioning, so ``ordered`` output still spans multiple part files. Read them in filename order.
    """
    if single_file:
        predictions = scored.withColumnRenamed("probability", LABEL)
        csv_file_sink(
            predictions, f"{output}/predictions.csv", row_id, [STAY_ID, LABEL]
        )
    else:
        csv_sink(
            build_prediction_table(
                scored.orderBy(*row_id) if ordered else scored, STAY_ID, LABEL
            ),
            f"{output}/predictions",
        )
