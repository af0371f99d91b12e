"""Tests for the jobs that score unseen stays from tables and CSV files."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tests.compare import (
    assert_matches_sql,
    to_sorted_pandas,
    run_sql,
    reference_probabilities,
)
from tests.invented import make_line_rows, generate_messy_tables, write_tables
from wardscore.clinical.mortality import Settings
from wardscore.clinical.schema import FEATURE_NAMES, LABEL, PRESENCE_FLAGS, STAY_ID
from wardscore.learning.model import RiskModel
from wardscore.plans import audits_sql, features_sql, ingestion_sql, scoring, training
from wardscore.sources.files import DocumentLog
from wardscore.sources.stored import StoredTable


def assert_predictions_written(output_dir, stay_ids, probabilities):
    assert Path(output_dir, "predictions", "_SUCCESS").exists()
    actual = pd.concat(
        pd.read_csv(part_file, dtype={STAY_ID: "Int64"})
        for part_file in Path(output_dir, "predictions").glob("*.csv")
    )
    assert list(actual.columns) == [STAY_ID, LABEL]
    expected = pd.DataFrame({STAY_ID: stay_ids.astype("Int64"), LABEL: probabilities})
    actual, expected = (
        table.sort_values([STAY_ID, LABEL], ignore_index=True)
        for table in (actual, expected)
    )
    pd.testing.assert_frame_equal(actual, expected)


def test_train_and_predict(spark, medium_data, tmp_path):
    predictions = to_sorted_pandas(
        scoring.train_and_predict(spark, medium_data, str(tmp_path))
    )
    features = to_sorted_pandas(
        run_sql(features_sql.SCORING_MATRIX_PER_BATCH, medium_data)
    )
    model = RiskModel.load(spark, f"{tmp_path}/batch_scaled_model")
    assert list(predictions.row_seq) == list(features.row_seq)
    np.testing.assert_allclose(
        predictions[LABEL],
        reference_probabilities(model, features, scale=False),
        atol=1e-9,
    )
    assert abs(predictions[LABEL].mean() - model.base_rate) < 0.04
    assert predictions.holdout_auroc[0] > 0.8

    report = DocumentLog(spark, f"{tmp_path}/batch_scaled_model_report").current()
    assert report == {
        "c": 10,
        "kernel": "rbf",
        "gamma": predictions.gamma[0],
        "holdout_auroc": predictions.holdout_auroc[0],
    }
    invalid_numbers_sql = (
        f"SELECT * EXCLUDE (reaches_features) FROM ({audits_sql.UNREADABLE_NUMBERS})"
    )
    assert_matches_sql(
        StoredTable(spark, f"{tmp_path}/unreadable_numbers_train").read(),
        invalid_numbers_sql,
        medium_data,
    )
    assert_predictions_written(tmp_path, predictions[STAY_ID], predictions[LABEL])


def test_csv_to_predictions(spark, medium_data, tmp_path):
    predictions = to_sorted_pandas(
        scoring.csv_to_predictions(spark, medium_data, str(tmp_path)),
        "file_name",
        "line_no",
    )
    features_query = features_sql.stay_features_sql("loaded", "file_name, line_no")
    features = run_sql(
        f"""WITH loaded AS MATERIALIZED ({ingestion_sql.ACCEPTED_EVENT_LINES} AND ends_with(file_name, 'test_x.csv'))
            FROM ({features_sql.scaled(features_query, features_query, "file_name, line_no")})""",
        medium_data,
    )
    model = RiskModel.load(spark, f"{tmp_path}/csv_model")
    expected = reference_probabilities(
        model, to_sorted_pandas(features, "file_name", "line_no"), scale=False
    )
    np.testing.assert_allclose(predictions[LABEL], expected, atol=1e-9)
    quarantine_df = StoredTable(spark, f"{tmp_path}/export/events/rejected").read()
    assert (
        quarantine_df.count()
        == run_sql(ingestion_sql.REJECTED_EVENT_LINES, medium_data).num_rows
    )
    assert_predictions_written(tmp_path, predictions[STAY_ID], predictions[LABEL])


def test_csv_to_predictions_returns_zero_probability_without_training_rows(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        export_lines=make_line_rows(
            {"test_x.csv": [f",{STAY_ID},age", "0,5,60", "1,,70"]}
        ),
    )
    assert sorted(scoring.csv_to_predictions(spark, data_dir).collect()) == [
        ("test_x.csv", 2, 5, 0.0, None),
        ("test_x.csv", 3, None, 0.0, None),
    ]


@pytest.mark.parametrize("batch", ["medium_data", "messy_data"])
def test_batch_score_reuses_saved_model_and_overwrites_predictions(
    spark, trained, model, request, batch
):
    data_dir, (_, output_dir) = request.getfixturevalue(batch), trained
    predictions = to_sorted_pandas(scoring.batch_score(spark, data_dir, output_dir))
    features = to_sorted_pandas(run_sql(features_sql.UNSEEN_FEATURES, data_dir))
    np.testing.assert_allclose(
        predictions.p_death, reference_probabilities(model, features), atol=1e-9
    )
    assert list(predictions.p_survive) == list(1 - predictions.p_death)
    assert list(predictions.predicted) == list((predictions.margin > 0).astype(int))
    assert (
        features.assign(p_death=predictions.p_death)
        .groupby(list(FEATURE_NAMES))
        .p_death.nunique()
        .max()
        == 1
    )
    assert DocumentLog(spark, f"{output_dir}/model").version() == 1
    assert_predictions_written(output_dir, predictions[STAY_ID], predictions.p_death)


def test_single_file_output_preserves_admission_order(spark, messy_data, trained):
    predictions = to_sorted_pandas(
        scoring.batch_score(spark, messy_data, trained[1], single_file=True)
    )
    actual = pd.read_csv(Path(trained[1], "predictions.csv"))
    assert list(actual.columns) == [STAY_ID, LABEL]
    np.testing.assert_allclose(actual, predictions[[STAY_ID, "p_death"]])


def test_every_requested_stay_gets_exactly_one_prediction(
    spark, messy_data, trained, model
):
    predictions = to_sorted_pandas(
        scoring.requested_predictions(spark, messy_data, trained[1]), STAY_ID
    )
    assert list(predictions[STAY_ID]) == list(
        to_sorted_pandas(run_sql("FROM submission_template", messy_data), STAY_ID)[
            STAY_ID
        ]
    )
    features = to_sorted_pandas(run_sql(features_sql.UNSEEN_FEATURES, messy_data))
    mean_probabilities = (
        features.assign(probability=reference_probabilities(model, features))
        .groupby(STAY_ID)
        .probability.mean()
    )
    np.testing.assert_allclose(
        predictions[LABEL],
        mean_probabilities.reindex(predictions[STAY_ID], fill_value=model.base_rate),
        atol=1e-9,
    )


def test_stays_without_a_valid_label_are_scored(
    spark, messy_data, trained, untuned_model
):
    predictions = to_sorted_pandas(
        scoring.unlabelled_probabilities(spark, messy_data, trained[1])
    )
    all_stays = to_sorted_pandas(
        run_sql(features_sql.join_labels_sql(features_sql.STAY_FEATURES), messy_data)
    )
    expected = reference_probabilities(
        untuned_model, all_stays[~all_stays[LABEL].isin([0, 1])]
    )
    np.testing.assert_allclose(
        np.stack(predictions.probabilities),
        np.column_stack([1 - expected, expected]),
        atol=1e-9,
    )


def test_daily_risk_trajectory_matches_point_in_time_scoring(
    spark, messy_data, trained, untuned_model, as_if_large
):
    predictions = to_sorted_pandas(
        scoring.daily_risk_trajectory(spark, messy_data, trained[1]),
        "row_seq",
        "stay_day",
    )
    expected_days = run_sql(
        f"""SELECT DISTINCT admissions.row_seq, floor(offset_minutes / 1440)::BIGINT AS stay_day
            FROM ({features_sql.UNSEEN_FEATURES}) admissions JOIN score_events USING ({STAY_ID})
            WHERE isfinite(offset_minutes)""",
        messy_data,
    )
    pd.testing.assert_frame_equal(
        predictions[["row_seq", "stay_day"]],
        to_sorted_pandas(expected_days, "row_seq", "stay_day"),
    )
    for day, day_predictions in predictions.groupby("stay_day"):
        events_as_of_sql = (
            f"(SELECT * FROM score_events WHERE offset_minutes < {(day + 1) * 1440})"
        )
        features = to_sorted_pandas(
            run_sql(
                features_sql.stay_features_sql(
                    "score_events", readings=events_as_of_sql
                ),
                messy_data,
            )
        )
        features = features.set_index("row_seq").loc[day_predictions.row_seq]
        assert list(day_predictions.types_recorded) == list(
            features[list(PRESENCE_FLAGS)].sum(axis=1)
        )
        np.testing.assert_allclose(
            day_predictions.probability,
            reference_probabilities(untuned_model, features),
            atol=1e-9,
        )


def test_jobs_sharing_output_dir_keep_models_isolated(spark, messy_data, tmp_path):
    jobs = [
        training.train_evaluate,
        scoring.train_and_predict,
        scoring.daily_risk_trajectory,
        scoring.batch_score,
    ]

    def run_job(job, output_dir):
        df = job(spark, messy_data, output_dir)
        return to_sorted_pandas(
            df, *(name for name in ("row_seq", "stay_day") if name in df.columns)
        )

    isolated_results = {job: run_job(job, None) for job in jobs}
    for run_id, job_order in enumerate([(0, 1, 2, 3), (2, 1, 3, 0)]):
        for job in (jobs[i] for i in job_order):
            pd.testing.assert_frame_equal(
                run_job(job, f"{tmp_path}/{run_id}"),
                isolated_results[job],
                rtol=0,
                atol=1e-6,
            )


def test_rejects_model_with_mismatched_recipe(spark, messy_data, model, tmp_path):
    model.save(spark, f"{tmp_path}/fixed_gamma_model")
    with pytest.raises(ValueError, match="recipe 'model', not 'fixed_gamma_model'"):
        scoring.daily_risk_trajectory(spark, messy_data, str(tmp_path))


def test_train_and_predict_applies_settings_sorts_output_and_avoids_holdout_label_leakage(
    spark, messy_data, tmp_path, as_if_large
):
    settings = Settings(
        fraction=0.6, seed=7, c=(3.0,), gamma=(0.02, 0.03), folds=3, landmarks=40
    )
    baseline = to_sorted_pandas(
        scoring.train_and_predict(
            spark, messy_data, f"{tmp_path}/out", ordered=True, settings=settings
        )
    )
    classifier = RiskModel.load(spark, f"{tmp_path}/out/batch_scaled_model").classifier
    assert classifier.candidate in settings.grid and len(classifier.landmarks) <= 40
    part_files = sorted(Path(tmp_path, "out", "predictions").glob("*.csv"))
    assert len(part_files) > 1
    np.testing.assert_allclose(
        pd.concat(map(pd.read_csv, part_files))[LABEL], baseline[LABEL]
    )

    split_by_stay = dict(
        training.train_evaluate(spark, messy_data, settings=settings)
        .select(STAY_ID, "side")
        .collect()
    )
    assert list(split_by_stay.values()).count("train") == len(split_by_stay) * 3 // 5
    tables = generate_messy_tables()
    for outcome in tables["train_outcomes"]:
        outcome[LABEL] = (
            1 - outcome[LABEL]
            if split_by_stay.get(outcome[STAY_ID]) == "holdout"
            else outcome[LABEL]
        )
    after_label_flip = to_sorted_pandas(
        scoring.train_and_predict(
            spark, write_tables(tmp_path / "in", **tables), settings=settings
        )
    )
    np.testing.assert_allclose(after_label_flip[LABEL], baseline[LABEL])
    assert after_label_flip.holdout_auroc[0] == pytest.approx(
        1 - baseline.holdout_auroc[0]
    )
