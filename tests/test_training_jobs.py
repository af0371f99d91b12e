"""Tests for data splitting, hyperparameter tuning, model training and model export."""

import numpy as np
import pytest

from tests.compare import to_sorted_pandas, pairwise_auroc, run_sql
from tests.invented import (
    make_admission,
    make_chart,
    generate_messy_tables,
    add_row_seq,
    write_tables,
)
from wardscore.clinical.schema import FEATURE_NAMES, LABEL, STAY_ID
from wardscore.learning import search
from wardscore.learning.model import RiskModel
from wardscore.plans import features_sql, training
from wardscore.sources.stored import StoredTable


def test_holdout_split_has_exact_size_and_is_independent_of_label_and_id(
    spark, medium_data
):
    stays = to_sorted_pandas(training.holdout_split(spark, medium_data), STAY_ID)
    assert list(stays[STAY_ID]) == list(
        to_sorted_pandas(training.stratified_folds(spark, medium_data), STAY_ID)[
            STAY_ID
        ]
    )
    assert (stays.side == "train").sum() == len(stays) * 4 // 5
    for group in (stays[stays[LABEL] == 1], stays[:300], stays[-300:]):
        assert abs((group.side == "train").sum() - 0.8 * len(group)) <= 2 * np.sqrt(
            len(group)
        )


def test_model_achieves_high_holdout_auroc(spark, trained):
    predictions, output_dir = trained
    holdout = predictions[predictions.side == "holdout"]
    assert predictions.holdout_auroc.unique() == pytest.approx(
        [pairwise_auroc(holdout[LABEL], holdout.probability)]
    )
    assert predictions.holdout_auroc[0] > 0.8

    model = RiskModel.load(spark, f"{output_dir}/model")
    assert model.features == FEATURE_NAMES
    assert model.parameters() == {
        "c": 10,
        "kernel": "rbf",
        "gamma": predictions.gamma[0],
    }
    assert predictions.gamma[0] in (0.01, 0.011, 0.012)
    np.testing.assert_allclose(
        predictions.probability,
        1 / (1 + np.exp(model.sigmoid.a * predictions.margin + model.sigmoid.b)),
    )


def test_holdout_labels_and_readings_do_not_leak_into_training(
    spark, messy_data, tmp_path
):
    before = to_sorted_pandas(training.train_evaluate(spark, messy_data))
    holdout_ids = set(before[before.side == "holdout"][STAY_ID])
    tables = generate_messy_tables()
    for outcome in tables["train_outcomes"]:
        outcome[LABEL] = (
            1 - outcome[LABEL] if outcome[STAY_ID] in holdout_ids else outcome[LABEL]
        )
    tables["train_events"] += add_row_seq(
        [make_chart(stay_id, 1e5, "Heart Rate", "250") for stay_id in holdout_ids],
        start=10_000,
    )

    after = to_sorted_pandas(
        training.train_evaluate(spark, write_tables(tmp_path, **tables))
    )
    assert list(after.side) == list(before.side)
    np.testing.assert_allclose(
        after.probability[after.side == "train"],
        before.probability[before.side == "train"],
    )


def test_first_day_model_ignores_later_readings(spark, messy_data, tmp_path):
    tables = generate_messy_tables()
    tables["train_events"] += add_row_seq(
        [make_chart(stay_id, 1441, "GCS Total", "3") for stay_id in range(30)],
        start=10_000,
    )
    before = to_sorted_pandas(training.first_day_model(spark, messy_data))
    after = to_sorted_pandas(
        training.first_day_model(spark, write_tables(tmp_path, **tables))
    )
    assert before.probability.nunique() > 1
    np.testing.assert_allclose(after.probability, before.probability)


def test_rare_class_falls_back_to_base_mortality_rate(spark, tmp_path):
    events = add_row_seq(
        [make_admission(stay_id, age=str(stay_id)) for stay_id in range(40)]
    )
    outcomes = [{STAY_ID: stay_id, LABEL: int(stay_id < 4)} for stay_id in range(40)]
    predictions = to_sorted_pandas(
        training.train_evaluate(
            spark, write_tables(tmp_path, train_events=events, train_outcomes=outcomes)
        )
    )
    assert (set(predictions.margin), predictions.gamma.isna().all()) == ({0}, True)
    assert predictions.probability.unique() == pytest.approx(
        [predictions[predictions.side == "train"][LABEL].mean()]
    )


def test_training_handles_empty_input(spark, empty_data):
    assert training.train_evaluate(spark, empty_data).collect() == []
    scores = to_sorted_pandas(
        training.grid_search_scores(spark, empty_data), "candidate", "fold"
    )
    assert (
        list(scores.best_by_accuracy)
        == list(scores.best_by_auroc)
        == [True] * 5 + [False] * 10
    )
    assert (
        set(scores.test_rows),
        scores.accuracy.isna().all(),
        scores.auroc.isna().all(),
    ) == ({0}, True, True)
    assert (
        training.export_fitted_model(spark, empty_data)
        .where("quantity = 'weight'")
        .count()
        == 0
    )


def test_grid_search_resumes_without_repeating_finished_fits(
    spark, medium_data, tmp_path, monkeypatch
):
    requested_fits = []
    completed_fits = []
    original_solve_fits = search.solve_fits

    def solve_fits_and_fail_once(training_set, fits):
        requested_fits.append(set(fits))
        for classifiers in original_solve_fits(training_set, fits):
            completed_fits.append(set(classifiers))
            yield classifiers
            if len(completed_fits) == 1:
                raise InterruptedError

    monkeypatch.setattr(search, "solve_fits", solve_fits_and_fail_once)
    with pytest.raises(InterruptedError):
        training.grid_search_scores(spark, medium_data, str(tmp_path))
    scores = to_sorted_pandas(
        training.grid_search_scores(spark, medium_data, str(tmp_path)),
        "candidate",
        "fold",
    )
    assert len(requested_fits[0]) == 15 > len(completed_fits[0])
    assert requested_fits[1] == requested_fits[0] - completed_fits[0]

    assert list(scores.gamma) == [0.01] * 5 + [0.011] * 5 + [0.012] * 5
    mean_scores = scores.groupby("candidate")[["accuracy", "auroc"]].mean()
    assert mean_scores.auroc.min() > 0.8
    for metric in mean_scores:
        assert list(scores[f"best_by_{metric}"]) == list(
            scores.candidate == mean_scores[metric].idxmax()
        )
    assert len(list(tmp_path.glob("grid_search/*/best_classifier/version-*.json"))) == 1

    cost_scores = to_sorted_pandas(
        training.cost_search_scores(spark, medium_data, str(tmp_path)),
        "candidate",
        "fold",
    )
    assert list(cost_scores.c) == [1] * 5 + [10] * 5 + [100] * 5
    assert list(cost_scores.auroc[5:10]) == list(scores.auroc[:5])
    assert (
        sorted(candidate.c for candidate, _ in requested_fits[2]) == [1] * 5 + [100] * 5
    )


def test_plain_sql_reproduces_predictions_from_exported_tables(
    spark, medium_data, trained
):
    predictions, output_dir = trained
    model_export = training.export_fitted_model(spark, medium_data, output_dir)
    tables = {
        name: StoredTable(spark, f"{output_dir}/model_export/{name}").read().toArrow()
        for name in ("parameters", "features", "landmarks")
    }
    assert model_export.count() == 6 + 2 * 54 + 55 * tables["landmarks"].num_rows
    sql_predictions = run_sql(
        f"""WITH vectors AS (
                SELECT row_seq, list((score - mean) / divisor ORDER BY feature_no) AS x
                FROM {features_sql.unpivot_features_sql(features_sql.STAY_FEATURES, keep="row_seq,")} JOIN features USING (feature)
                GROUP BY row_seq
            )
            SELECT row_seq, intercept + sum(weight * exp(-gamma * list_distance(x, coordinates) ** 2)) AS margin,
                1 / (1 + exp(sigmoid_a * margin + sigmoid_b)) AS probability
            FROM vectors, landmarks, parameters GROUP BY row_seq, intercept, sigmoid_a, sigmoid_b""",
        medium_data,
        **tables,
    )
    probabilities = to_sorted_pandas(sql_predictions).set_index("row_seq").probability
    np.testing.assert_allclose(
        probabilities[predictions.row_seq], predictions.probability, atol=1e-9
    )
