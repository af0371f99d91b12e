"""Test the classifier and its components on synthetic points whose positive class lies outside a circle."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from tests.compare import (
    exact_kernel,
    fit_exact_svm,
    to_sorted_pandas,
    pairwise_auroc,
    sigmoid_gradient,
)
from wardscore.learning.calibration import platt_calibrate, add_positive_probability
from wardscore.learning.hinge import HingeProblem
from wardscore.learning.kernel import rbf_blocks
from wardscore.learning.model import RiskModel, TuningConfig, predict_proba
from wardscore.learning.search import parameter_grid, select_best
from wardscore.learning.svm import Candidate, TrainingSet, svm_fit, svm_fit_many
from wardscore.operators.columns import assemble_features
from wardscore.operators.scaling import Scaler
from wardscore.operators.vectors import sum_over_rows
from wardscore.sources.tables import create_local_dataframe

POINTS = np.random.default_rng(0).normal(size=(600, 3))
LABELS = (
    np.square(POINTS[:, :2]).sum(axis=1) + np.random.default_rng(1).normal(size=600) > 4
).astype(int)
CANDIDATE = Candidate(c=1.0, gamma=0.2)


@pytest.fixture(scope="module")
def points(spark):
    rows = [
        (i, i % 3, label, *point)
        for i, (label, point) in enumerate(zip(LABELS.tolist(), POINTS.tolist()))
    ]
    return create_local_dataframe(
        spark, rows, "id int, fold int, label int, x double, y double, z double"
    )


def prepare_training_set(df, landmarks=100):
    return TrainingSet.prepare(
        assemble_features(df, "xyz", ["id", "fold", "label"]),
        "label",
        ["id"],
        landmarks,
    )


def objective(landmarks, weights, intercept):
    margins = exact_kernel(POINTS, landmarks, CANDIDATE.gamma) @ weights + intercept
    squared_norm = (
        weights @ exact_kernel(landmarks, landmarks, CANDIDATE.gamma) @ weights
    )
    return (
        squared_norm / 2
        + CANDIDATE.c * np.maximum(0, 1 - (2 * LABELS - 1) * margins).sum()
    )


def test_kmeans_landmarks_reach_lower_objective_than_sampled_landmarks(points):
    vectors = assemble_features(points, "xyz", ["id", "fold", "label"])
    configs = [
        TuningConfig([CANDIDATE], folds=3, landmarks=12, kmeans_passes=passes)
        for passes in (0, 5)
    ]
    models = [
        RiskModel.fit_vectors(vectors, "label", ["id"], config).classifier
        for config in configs
    ]
    sampled_objective, kmeans_objective = (
        objective(model.landmarks, model.weights, model.intercept) for model in models
    )
    assert [len(model.landmarks) for model in models] == [
        12,
        12,
    ] and kmeans_objective < sampled_objective


def test_fit_is_within_one_percent_of_exact_objective(points):
    exact_objective = objective(
        POINTS,
        *fit_exact_svm(
            exact_kernel(POINTS, POINTS, CANDIDATE.gamma), LABELS, CANDIDATE.c
        ),
    )
    model = svm_fit(prepare_training_set(points), CANDIDATE)
    assert objective(model.landmarks, model.weights, model.intercept) == pytest.approx(
        exact_objective, rel=0.01
    )


def test_margins_are_independent_of_initial_weights(points, monkeypatch):
    class RandomInitHingeProblem(HingeProblem):
        def __init__(self, *args):
            super().__init__(*args)
            self.weights = np.random.default_rng(2).normal(size=len(self.weights))

    training_set = prepare_training_set(points)
    candidate = Candidate(c=10.0, gamma=0.2)
    baseline_margins = svm_fit(training_set, candidate).margins(POINTS)
    monkeypatch.setattr("wardscore.learning.svm.HingeProblem", RandomInitHingeProblem)
    np.testing.assert_allclose(
        svm_fit(training_set, candidate).margins(POINTS),
        baseline_margins,
        atol=1e-3,
        rtol=0,
    )


@pytest.mark.parametrize("kept_bytes", [0, 1 << 30])
def test_margins_are_independent_of_preconditioner_sample_size(
    points, monkeypatch, kept_bytes
):
    baseline_margins = svm_fit(
        prepare_training_set(points, landmarks=40), CANDIDATE
    ).margins(POINTS)
    monkeypatch.setattr("wardscore.learning.curvature.SAMPLE_ROWS_PER_LANDMARK", 4)
    monkeypatch.setattr("wardscore.learning.svm.MAX_KEPT_BYTES", kept_bytes)
    training_set = prepare_training_set(points, landmarks=40)
    assert len(training_set.sample) == 160
    np.testing.assert_allclose(
        svm_fit(training_set, CANDIDATE).margins(POINTS),
        baseline_margins,
        atol=1e-3,
        rtol=0,
    )


def test_fit_reaches_zero_gradient_with_task_result_size_linear_in_landmarks(
    points, monkeypatch
):
    result_sizes = []

    def spy_sum_over_rows(rows, add_batch, shapes):
        result_sizes.append(sum(map(np.prod, shapes)))
        return sum_over_rows(rows, add_batch, shapes)

    monkeypatch.setattr("wardscore.learning.svm.sum_over_rows", spy_sum_over_rows)
    model = svm_fit(prepare_training_set(points, landmarks=600), CANDIDATE)
    signs = 2 * LABELS - 1
    assert max(result_sizes) < 6 * 600

    kernel = exact_kernel(POINTS, model.landmarks, CANDIDATE.gamma)
    dual_coefs = (
        CANDIDATE.c
        * signs
        * np.clip(
            (1.1 - signs * (kernel @ model.weights + model.intercept)) / 0.2, 0, 1
        )
    )
    gradient = (
        exact_kernel(model.landmarks, model.landmarks, CANDIDATE.gamma) @ model.weights
        - dual_coefs @ kernel
    )
    assert max(np.abs(gradient).max(), abs(dual_coefs.sum())) < 0.01


def test_fit_converges_quickly_with_nearly_collinear_landmarks_and_large_c(
    spark, monkeypatch
):
    # The labels are random noise, and the large C weights the loss as heavily as millions of rows would.
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(20_000, 3)).tolist()
    labels = (rng.random(20_000) < 0.1).astype(int).tolist()
    rows = [
        (i, i % 5, label, vector)
        for i, (label, vector) in enumerate(zip(labels, vectors))
    ]
    df = create_local_dataframe(
        spark, rows, "id int, fold int, label int, features array<double>"
    )
    monkeypatch.setattr("wardscore.learning.svm.MAX_PASSES", 20)
    (model,) = svm_fit_many(
        TrainingSet.prepare(df, "label", ["id"], 100), [Candidate(c=1e4)], [0]
    ).values()
    assert np.median(model.margins(np.array(vectors))) == pytest.approx(
        -1.1 + 0.2 / 9, abs=0.005
    )


def test_rbf_blocks_match_exact_kernel_and_reuse_one_buffer():
    rows = np.vstack([POINTS, [[1e300, 0, 0]]])
    gammas = [0.2, 0.2, 3.0]
    buffers = []
    kernels = np.full((len(gammas), len(rows), 500), np.nan)
    for gamma_index, block, kernel in rbf_blocks(rows, POINTS[:500], gammas):
        kernels[gamma_index, block] = kernel
        buffers.append(kernel)
    assert len(buffers) > len(gammas) and all(
        np.shares_memory(buffers[0], buffer) for buffer in buffers
    )
    for gamma, kernel in zip(gammas, kernels):
        np.testing.assert_allclose(
            kernel,
            [*exact_kernel(POINTS, POINTS[:500], gamma), np.zeros(500)],
            atol=1e-12,
        )


def test_folds_are_batched_per_candidate_and_match_standalone_fit(points, monkeypatch):
    training_set = prepare_training_set(points, landmarks=20)
    grid = parameter_grid(c=[1], gamma=[0.2, 0.3])
    aggregate_counts = []
    standalone_model = svm_fit_many(training_set, grid[1:], [1])[grid[1], 1]

    def spy_sum_over_rows(rows, add_batch, shapes):
        aggregate_counts.append(len(shapes))
        return sum_over_rows(rows, add_batch, shapes)

    monkeypatch.setattr("wardscore.learning.svm.sum_over_rows", spy_sum_over_rows)
    batched_model = svm_fit_many(training_set, grid, [0, 1, 2])[grid[1], 1]
    assert max(aggregate_counts) == len(grid)
    np.testing.assert_allclose(
        batched_model.margins(POINTS),
        standalone_model.margins(POINTS),
        atol=1e-6,
        rtol=0,
    )


def test_fit_raises_on_non_convergence(points, monkeypatch):
    monkeypatch.setattr("wardscore.learning.svm.MAX_PASSES", 2)
    with pytest.raises(ArithmeticError, match="2 passes"):
        svm_fit(prepare_training_set(points), CANDIDATE)


def test_held_out_fold_does_not_leak_labels_or_landmarks(points):
    flipped_df = points.selectExpr(
        "id", "fold", "if(fold = 0, 1 - label, label) AS label", *"xyz"
    )
    clean_models, flipped_models = (
        svm_fit_many(prepare_training_set(df), [CANDIDATE], [0, 1, None])
        for df in (points, flipped_df)
    )
    np.testing.assert_array_equal(
        clean_models[CANDIDATE, 0].weights, flipped_models[CANDIDATE, 0].weights
    )
    assert not np.allclose(
        clean_models[CANDIDATE, 1].weights, flipped_models[CANDIDATE, 1].weights
    )
    assert not set(map(tuple, clean_models[CANDIDATE, 0].landmarks)) & set(
        map(tuple, POINTS[::3])
    )


def test_identical_features_predict_majority_class(points):
    constant_df = points.selectExpr(
        "id", "fold", "1 - label AS label", "1D AS x", "1D AS y", "1D AS z"
    )
    model = svm_fit(prepare_training_set(constant_df), CANDIDATE)
    assert len(model.landmarks) == 1
    assert model.margins(np.ones((1, 3))) == pytest.approx([1], abs=0.1)


@pytest.mark.parametrize("metric", ["accuracy", "auroc"])
def test_tuned_model_learns_circular_boundary_and_scores_match_after_reload(
    spark, points, tmp_path, metric
):
    config = TuningConfig(
        parameter_grid(c=[1], gamma=[50, 0.2, 1e-5]),
        folds=3,
        metric=metric,
        landmarks=100,
    )
    train_df = points.where("id < 450")
    model = RiskModel.fit(
        train_df, "xyz", "label", ["id"], Scaler.fit(train_df, "xyz"), config
    )
    assert model.parameters()["gamma"] == 0.2

    scored = to_sorted_pandas(predict_proba(model, points), "id")
    assert pairwise_auroc(LABELS[450:], scored.probability[450:]) > 0.9
    assert scored.sort_values("margin").probability.is_monotonic_increasing

    model.save(spark, str(tmp_path))
    rescored = predict_proba(
        RiskModel.load(spark, str(tmp_path)), points.where("id % 7 = 0").repartition(5)
    )
    assert list(to_sorted_pandas(rescored, "id").probability) == list(
        scored.probability[::7]
    )


def test_calibration_stays_finite_under_perfect_separation(spark):
    labels = [0, 0, 0, 1, 1]
    scores = [-3.0, -2.0, -1.0, 1.0, 500.0]
    df = create_local_dataframe(
        spark, list(zip(labels, scores)), "label int, score double"
    )
    sigmoid = platt_calibrate(df, "label", "score")
    assert np.abs(sigmoid_gradient(labels, scores, sigmoid.a, sigmoid.b)).max() < 1e-9


def test_select_best_ignores_nulls_and_picks_first_candidate_on_ties(spark):
    rows = [(0, None), (1, 0.3), (1, 0.0), (1, None), (2, 0.1), (2, 0.2)]
    assert (
        select_best(
            create_local_dataframe(spark, rows, "candidate int, score double"), "score"
        )
        .first()
        .candidate
        == 1
    )


def test_parameter_grid_lists_all_combinations_and_rejects_unsupported_kernel():
    assert [
        (candidate.c, candidate.gamma) for candidate in parameter_grid([1, 2], [3, 4])
    ] == [(1, 3), (1, 4), (2, 3), (2, 4)]
    with pytest.raises(ValueError, match="rbf"):
        parameter_grid([1], [1], ["linear"])


def test_add_positive_probability_accepts_mllib_vectors(spark):
    df = spark.createDataFrame([(Vectors.dense(0.25, 0.75),)], ["probabilities"])
    assert add_positive_probability(df).first().probability == 0.75
