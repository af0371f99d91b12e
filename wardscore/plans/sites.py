"""Jobs that apply the saved model to per-site CSV exports. These files are never used for fitting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardscore.clinical import inputs
from wardscore.clinical.exports import (
    EVENT_LAYOUT,
    TEST_FILES,
    TRAIN_FILES,
    load_export,
    load_lines,
)
from wardscore.clinical.features import build_features
from wardscore.clinical.mortality import IS_LABELLED, get_labelled_stays, tuned_model
from wardscore.clinical.schema import LABEL, STAY_ID
from wardscore.learning.model import predict_proba
from wardscore.operators.columns import append_columns
from wardscore.operators.metrics import auroc
from wardscore.operators.ordering import add_row_numbers
from wardscore.session import materialize, resolve_output_folder, run_concurrently
from wardscore.sources.csv_files import csv_sink
from wardscore.sources.csv_lines import LINE_ID
from wardscore.sources.tables import create_local_dataframe

ALL_SITES = "all"


def external_site_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the tuned model on external sites' labelled files, reporting AUROC and expected vs. observed deaths.

    The result has one row per file plus a pooled row. Stays in the training or holdout set are excluded because
    they are not external.
    """
    output = resolve_output_folder(spark, output_dir)

    def build_external_features() -> DataFrame:
        events, outcomes = load_export(
            spark, data_dir, [TRAIN_FILES], f"{output}/external_export"
        )
        internal_stays = get_labelled_stays(
            inputs.train_events(spark, data_dir), inputs.train_outcomes(spark, data_dir)
        )
        return materialize(
            build_features(
                events, LINE_ID, outcomes.join(internal_stays, STAY_ID, "left_anti")
            ).where(IS_LABELLED)
        )

    model, external_features = run_concurrently(
        spark, lambda: tuned_model(spark, data_dir, output), build_external_features
    )
    scored = materialize(
        predict_proba(model, external_features).select(
            "file_name", LABEL, "probability"
        )
    )
    site_and_pooled_scores = append_columns(
        scored, {"file_name": f"explode(array(file_name, '{ALL_SITES}'))"}
    )
    expected_deaths = site_and_pooled_scores.groupBy("file_name").agg(
        F.sum("probability").alias("expected_deaths")
    )
    return (
        expected_deaths.join(
            auroc(site_and_pooled_scores, LABEL, "probability", ["file_name"]),
            "file_name",
        )
        .join(
            create_local_dataframe(spark, [(ALL_SITES,)], "file_name string"),
            "file_name",
            "full",
        )
        .fillna(0, ["positives", "negatives", "expected_deaths"])
        .selectExpr(
            "file_name",
            "positives + negatives row_count",
            "positives deaths",
            "expected_deaths",
            "auroc",
        )
    )


def site_prediction_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Write separate predictions for each site's file of unseen stays, in admission line order.

    The tuned model is loaded from ``model_dir``, which defaults to the output folder. Stays are keyed by file name
    and stay ID, so readings are never joined across files. Each run overwrites ``<output_dir>/site_predictions``
    entirely, with one subfolder of CSV part files per input file.
    """
    output = resolve_output_folder(spark, output_dir)
    model = tuned_model(spark, data_dir, model_dir or output)
    events = load_lines(
        inputs.export_lines(spark, data_dir, TEST_FILES),
        EVENT_LAYOUT,
        f"{output}/site_events",
    )
    rekeyed_events = append_columns(
        events,
        {STAY_ID: f"if({STAY_ID} IS NULL, NULL, struct(file_name, {STAY_ID} AS id))"},
    )
    scored = predict_proba(model, build_features(rekeyed_events, LINE_ID))
    scored = materialize(
        scored.selectExpr(
            *LINE_ID, f"{STAY_ID}.id AS {STAY_ID}", f"probability AS {LABEL}"
        )
    )

    csv_sink(
        scored,
        f"{output}/site_predictions",
        ["line_no"],
        partition_by="file_name",
        columns=[STAY_ID, LABEL],
    )
    return add_row_numbers(scored, ["file_name"], ["line_no"]).selectExpr(
        *LINE_ID, "position + 1 AS position", STAY_ID, LABEL
    )
