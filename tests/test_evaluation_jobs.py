"""Check the evaluation reports against brute-force calculations on the out-of-fold predictions."""

import numpy as np
import pytest

from tests.compare import (
    to_sorted_pandas,
    pairwise_auroc,
    run_sql,
    reference_probabilities,
    sigmoid_gradient,
)
from tests.invented import make_admission, add_row_seq, write_tables
from wardscore.clinical.schema import FEATURE_NAMES, LABEL, STAY_ID
from wardscore.plans import evaluation, features_sql, training_sql


@pytest.fixture(scope="module")
def rows(spark, medium_data):
    return to_sorted_pandas(evaluation.out_of_fold_calibration(spark, medium_data))


def test_sigmoid_calibration_is_optimal_for_out_of_fold_margins(rows, medium_data):
    folds = (
        to_sorted_pandas(run_sql(training_sql.STRATIFIED_FOLDS, medium_data), STAY_ID)
        .set_index(STAY_ID)
        .fold
    )
    assert list(rows.fold) == list(folds[rows[STAY_ID]])
    (a,), (b,) = rows.sigmoid_a.unique(), rows.sigmoid_b.unique()
    np.testing.assert_allclose(rows.probability, 1 / (1 + np.exp(a * rows.margin + b)))
    assert np.abs(sigmoid_gradient(rows[LABEL], rows.margin, a, b)).max() < 1e-9
    assert pairwise_auroc(rows[LABEL], rows.probability) > 0.8


def test_confusion_matrix(spark, medium_data, rows):
    died = rows[LABEL] == 1
    rules = {
        "margin": rows.margin > 0,
        "probability": rows.probability >= 0.5,
        "always_survive": died & ~died,
    }
    report = {
        row.decision_rule: row[1:]
        for row in evaluation.model_confusion_matrix(spark, medium_data).collect()
    }
    assert report.keys() == rules.keys()
    for name, y_pred in rules.items():
        counts = [
            (y_pred & died).sum(),
            (y_pred & ~died).sum(),
            (~y_pred & ~died).sum(),
            (~y_pred & died).sum(),
        ]
        assert report[name] == pytest.approx(
            (len(rows), died.sum(), *counts, (y_pred == died).mean())
        )


def test_reliability_table(spark, medium_data, rows):
    table = to_sorted_pandas(
        evaluation.model_reliability_table(spark, medium_data), "band"
    )
    assert list(table.band) == list(range(10))
    for band in table.itertuples(index=False):
        band_rows = rows[np.minimum(np.floor(rows.probability * 10), 9) == band.band]
        expected = (
            len(band_rows),
            band_rows[LABEL].sum(),
            band_rows.probability.mean(),
            band_rows[LABEL].mean(),
        )
        assert band[1:] == pytest.approx(expected, nan_ok=True)
    assert (
        table.row_count * (table.mean_probability - table.death_rate).abs()
    ).sum() / len(rows) < 0.03


def test_auroc_by_group(spark, medium_data, rows):
    flags = (
        to_sorted_pandas(run_sql(features_sql.STAY_FEATURES, medium_data))
        .set_index("row_seq")
        .loc[rows.row_seq]
        .assign(all=1)
    )
    report = evaluation.model_auroc_by_group(spark, medium_data).collect()
    assert len({group.subgroup for group in report}) == 9
    for group in report:
        members = rows[flags[group.subgroup].to_numpy() == 1]
        auroc = pairwise_auroc(members[LABEL], members.probability)
        assert group[1:] == pytest.approx(
            (len(members), members[LABEL].sum(), members.probability.mean(), auroc)
        )


def test_ablation(spark, medium_data, rows):
    report = {
        row.dropped_block: row
        for row in evaluation.feature_block_ablation(spark, medium_data).collect()
    }
    counts = {name: row.feature_count for name, row in report.items()}
    assert counts == {
        "none": 54,
        "demographic": 42,
        "capillary": 49,
        "lab": 47,
        "nursing": 24,
    }
    holdout = rows[rows.fold == 0]
    assert {(row.train_rows, row.test_rows) for row in report.values()} == {
        (len(rows) - len(holdout), len(holdout))
    }
    assert report["none"].auroc == pytest.approx(
        pairwise_auroc(holdout[LABEL], holdout.margin)
    )
    assert all(
        row.auroc_loss == report["none"].auroc - row.auroc for row in report.values()
    )
    assert max(report, key=lambda name: report[name].auroc_loss) == "nursing"


def test_auroc_gain_over_gcs_baseline(spark, medium_data, rows):
    gcs = (
        to_sorted_pandas(run_sql(features_sql.STAY_FEATURES, medium_data))
        .set_index("row_seq")
        .gcs_total_value[rows.row_seq]
    )
    died = rows[LABEL].to_numpy() == 1

    def compare_pairs(scores):
        return (np.sign(scores[died][:, None] - scores[~died]) + 1) / 2

    model_concordance = compare_pairs(rows.probability.to_numpy())
    gcs_concordance = compare_pairs(np.where(gcs.between(3, 15), 15 - gcs, 0))
    expected = [died.sum(), (~died).sum()]
    for concordance in (
        model_concordance,
        gcs_concordance,
        model_concordance - gcs_concordance,
    ):
        delong_components = concordance.mean(axis=0), concordance.mean(axis=1)
        expected += [
            concordance.mean(),
            np.sqrt(
                sum(values.var(ddof=1) / len(values) for values in delong_components)
            ),
        ]
    assert list(
        evaluation.model_gain_over_gcs(spark, medium_data).first()
    ) == pytest.approx(expected)


def test_last_learning_curve_point_matches_untuned_model(
    spark, medium_data, trained, untuned_model
):
    small_run, default_run = evaluation.learning_curve(
        spark, medium_data, percents=[20, 80], seeds=[42]
    ).collect()
    rows, _ = trained
    holdout = rows[rows.side == "holdout"]
    n_stays = rows[STAY_ID].nunique()
    features = (
        to_sorted_pandas(run_sql(features_sql.STAY_FEATURES, medium_data))
        .set_index("row_seq")
        .loc[holdout.row_seq]
    )
    assert small_run[:4] == (20, 42, n_stays // 5, n_stays - n_stays // 5)
    assert default_run.holdout_stays == holdout[STAY_ID].nunique()
    auroc = pairwise_auroc(
        holdout[LABEL], reference_probabilities(untuned_model, features)
    )
    assert default_run.holdout_auroc == pytest.approx(auroc, abs=1e-3)
    assert 0.7 < small_run.holdout_auroc < small_run.train_auroc


def test_learning_curve_materializes_features_once_for_all_runs(
    spark, tmp_path, monkeypatch
):
    events = add_row_seq(
        [make_admission(stay % 10, age=str(stay)) for stay in range(14)]
    )
    data = write_tables(
        tmp_path,
        train_events=events,
        train_outcomes=[{STAY_ID: stay, LABEL: 0} for stay in range(12)],
    )
    materialized_columns = []
    original_materialize = evaluation.materialize

    def spy_materialize(df):
        materialized_columns.append(set(df.columns))
        return original_materialize(df)

    monkeypatch.setattr(evaluation, "materialize", spy_materialize)
    curve = evaluation.learning_curve(
        spark, data, percents=[20, 50], seeds=[42]
    ).collect()
    assert curve == [(20, 42, 2, 8, None, None), (50, 42, 5, 5, None, None)]
    assert (
        sum(columns.issuperset(FEATURE_NAMES) for columns in materialized_columns) == 1
    )


def test_single_class_produces_constant_probability(spark, tmp_path):
    events = add_row_seq([make_admission(stay, age=str(stay)) for stay in range(8)])
    data = write_tables(
        tmp_path,
        train_events=events,
        train_outcomes=[{STAY_ID: stay, LABEL: 0} for stay in range(8)],
    )
    rows = to_sorted_pandas(evaluation.out_of_fold_calibration(spark, data))
    assert (set(rows.margin), set(rows.sigmoid_a)) == ({0}, {0})
    assert list(rows.probability) == pytest.approx([0.1] * 8)


def test_reports_return_all_rows_without_labelled_stays(spark, empty_data):
    def collect_metrics(job, skip_columns=1):
        return [row[skip_columns:] for row in job(spark, empty_data).collect()]

    assert (
        collect_metrics(evaluation.model_confusion_matrix)
        == [(0, 0, 0, 0, 0, 0, None)] * 3
    )
    assert (
        collect_metrics(evaluation.model_reliability_table) == [(0, 0, None, None)] * 10
    )
    assert collect_metrics(evaluation.model_auroc_by_group) == [(0, 0, None, None)] * 9
    assert (
        collect_metrics(evaluation.feature_block_ablation, skip_columns=2)
        == [(0, 0, None, None)] * 5
    )
    assert collect_metrics(evaluation.model_gain_over_gcs, skip_columns=0) == [
        (0, 0, *[None] * 6)
    ]
    assert evaluation.learning_curve(spark, empty_data, [50], [1]).collect() == [
        (50, 1, 0, 0, None, None)
    ]
