"""Test landmark-based kernel approximations against the exact kernel and the exact SVM."""

import numpy as np
import pytest

from tests.compare import (
    exact_kernel,
    fit_exact_svm,
    to_sorted_pandas,
    to_feature_array,
    run_sql,
)
from tests.invented import make_admission, make_chart, add_row_seq, write_tables
from wardscore.clinical import inputs
from wardscore.clinical.features import build_features
from wardscore.clinical.mortality import build_scaled_vectors
from wardscore.clinical.schema import LABEL, STAY_ID
from wardscore.learning.kernel import KernelMap, rbf_features
from wardscore.operators.scaling import Scaler
from wardscore.plans import features_sql, kernels


@pytest.fixture(params=["medium_data", "messy_data"])
def data(request):
    return request.getfixturevalue(request.param)


def load_feature_matrices(data_dir):
    return to_sorted_pandas(
        run_sql(features_sql.FEATURE_MATRIX, data_dir)
    ), to_sorted_pandas(run_sql(features_sql.SCORING_MATRIX_FROZEN, data_dir))


def test_feature_map_dot_products_approximate_exact_kernel(spark, data, tmp_path):
    train, unseen = load_feature_matrices(data)
    result = to_sorted_pandas(kernels.kernel_feature_map(spark, data, str(tmp_path)))
    mapped_train = np.stack(result.mapped)
    assert list(result.row_seq) == list(train.row_seq)
    assert (
        np.abs(
            mapped_train @ mapped_train.T
            - exact_kernel(to_feature_array(train), to_feature_array(train))
        ).mean()
        < 0.003
    )

    scaler = Scaler.load(spark, f"{tmp_path}/kernel_map/scaler")
    vectors = build_scaled_vectors(
        build_features(inputs.score_events(spark, data)), scaler
    )
    mapped_unseen = np.stack(
        to_sorted_pandas(
            rbf_features(
                vectors, KernelMap.load(spark, f"{tmp_path}/kernel_map/landmarks")
            )
        ).mapped
    )
    assert (
        np.abs(
            mapped_unseen @ mapped_train.T
            - exact_kernel(to_feature_array(unseen), to_feature_array(train))
        ).mean()
        < 0.003
    )
    np.testing.assert_allclose(
        np.stack(to_sorted_pandas(kernels.unseen_kernel_features(spark, data)).mapped),
        mapped_unseen,
        atol=1e-9,
    )


def test_kmeans_landmarks_outperform_sampled_and_reported_errors_are_accurate(
    spark, medium_data
):
    errors = to_sorted_pandas(
        kernels.kernel_landmark_errors(spark, medium_data),
        "placement",
        "landmarks",
        "origin",
    )
    sampled, kmeans = (
        errors[errors.placement == name].reset_index() for name in ("drawn", "kmeans")
    )
    assert (kmeans.mean_error < 0.9 * sampled.mean_error).all() and (
        kmeans.error_bound < sampled.error_bound
    ).all()

    train = to_feature_array(load_feature_matrices(medium_data)[0])
    reported = kmeans.iloc[-1]
    mapped_train = np.stack(
        to_sorted_pandas(kernels.kernel_feature_map(spark, medium_data)).mapped
    )
    abs_errors = np.abs(mapped_train @ mapped_train.T - exact_kernel(train, train))
    assert (reported.row_count, reported.error_bound) == (
        len(train),
        pytest.approx(np.diag(abs_errors).mean()),
    )
    assert reported.mean_error == pytest.approx(abs_errors.mean(), rel=0.15)


def test_class_affinity_approximates_mean_kernel_value(spark, data):
    train, unseen = load_feature_matrices(data)
    result = to_sorted_pandas(kernels.kernel_class_affinity(spark, data))
    assert list(result.row_seq) == list(unseen.row_seq)
    for label, column in {1: "affinity_died", 0: "affinity_survived"}.items():
        exact_affinity = exact_kernel(
            to_feature_array(unseen), to_feature_array(train[train[LABEL] == label])
        ).mean(axis=1)
        errors = np.abs(result[column] - exact_affinity)
        assert errors.mean() < 0.001
        assert errors.max() < 0.02


def test_margins_approximate_exact_svm(spark, data):
    train, unseen = load_feature_matrices(data)
    train = train[train[LABEL].isin([0, 1])]
    weights, intercept = fit_exact_svm(
        exact_kernel(to_feature_array(train), to_feature_array(train)), train[LABEL]
    )
    exact_margins = (
        exact_kernel(to_feature_array(unseen), to_feature_array(train)) @ weights
        + intercept
    )

    result = to_sorted_pandas(kernels.kernel_svm_margins(spark, data))
    assert list(result.predicted) == list((result.margin > 0).astype(int))
    assert (result.predicted == (exact_margins > 0)).mean() >= 0.95
    assert np.corrcoef(result.margin, exact_margins)[0, 1] >= 0.9


def test_training_hinge_losses_approximate_exact_svm(spark, messy_data):
    train = load_feature_matrices(messy_data)[0].query(f"{LABEL} in (0, 1)")
    kernel = exact_kernel(to_feature_array(train), to_feature_array(train))
    weights, intercept = fit_exact_svm(kernel, train[LABEL])
    exact_losses = np.maximum(
        0, 1 - (2 * train[LABEL] - 1) * (kernel @ weights + intercept)
    )
    assert (
        np.abs(
            to_sorted_pandas(kernels.training_margins(spark, messy_data)).hinge_loss
            - exact_losses.to_numpy()
        ).mean()
        < 0.05
    )


def test_missing_class_yields_zero_margin_and_null_affinity(spark, tmp_path):
    events = add_row_seq(
        [make_admission(1), make_admission(2, age="70"), make_admission(None)]
    )
    unseen = events + add_row_seq([make_chart(2, 1, "Heart Rate", "1e308")], start=9)
    data_dir = write_tables(
        tmp_path,
        train_events=events,
        score_events=unseen,
        train_outcomes=[{STAY_ID: 1, LABEL: 0}],
    )
    assert [
        row[2:] for row in kernels.kernel_svm_margins(spark, data_dir).collect()
    ] == [(0.0, 0)] * 3
    affinities = to_sorted_pandas(kernels.kernel_class_affinity(spark, data_dir))
    assert affinities.affinity_died.isna().all()
    assert list(affinities.affinity_survived) == pytest.approx([1, 0, 1])


def test_kernel_jobs_handle_empty_training_set(spark, tmp_path):
    data_dir = write_tables(tmp_path, score_events=add_row_seq([make_admission(1)]))
    assert kernels.kernel_feature_map(spark, data_dir).collect() == []
    assert {
        row[4:] for row in kernels.kernel_landmark_errors(spark, data_dir).collect()
    } == {(None, None)}
    assert kernels.kernel_class_affinity(spark, data_dir).collect() == [
        (0, 1, None, None)
    ]
    assert kernels.kernel_svm_margins(spark, data_dir).collect() == [(0, 1, 0.0, 0)]
