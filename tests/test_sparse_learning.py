"""Tests that statistics and models on sparse vectors match their dense equivalents. All rows are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.linalg import Vectors

from tests.compare import to_sorted_pandas, pairwise_auroc
from tests.invented import make_admission, make_lab, add_row_seq, write_tables
from wardscore.clinical import inputs
from wardscore.clinical.mortality import Settings
from wardscore.clinical.schema import LABEL, STAY_ID
from wardscore.learning.span import LandmarkSpan
from wardscore.learning.stages import KernelSVC, KernelSVCModel
from wardscore.operators.sparse import to_ml_vectors
from wardscore.operators.sparse_statistics import scale_sparse, slot_auroc, slot_moments
from wardscore.plans.training import ALL_TYPES_FOLDER, all_types_model
from wardscore.sources.tables import create_local_dataframe

SPARSE_SCHEMA = (
    "id int, label int, slot_count int, slots array<int>, slot_values array<double>"
)


def generate_sparse_matrix(num_rows, width, seed=0):
    rng = np.random.default_rng(seed)
    return (
        rng.integers(-3, 4, (num_rows, width))
        * (rng.random((num_rows, width)) < 3 / np.arange(3, width + 3))
        / 2
    )


def to_sparse_arrow(dense):
    arrow_type = pa.struct(
        {"slots": pa.list_(pa.int32()), "values": pa.list_(pa.float64())}
    )
    return pa.array(
        [{"slots": np.flatnonzero(row), "values": row[row != 0]} for row in dense],
        arrow_type,
    )


def make_sparse_df(spark, dense, labels, stride=1):
    rows = [
        (
            row_id,
            label,
            stride * len(row),
            (stride * np.flatnonzero(row)).tolist(),
            row[row != 0].tolist(),
        )
        for row_id, (row, label) in enumerate(zip(dense, labels))
    ]
    return create_local_dataframe(spark, rows, SPARSE_SCHEMA)


def pairwise_squared_distances(left, right):
    return np.square(left[:, None] - right).sum(axis=2)


@pytest.mark.parametrize("width", [6, 400])
def test_span_projection_preserves_landmark_distances_regardless_of_batching(
    monkeypatch, width
):
    dense = generate_sparse_matrix(80, width)
    dense[1], dense[2], dense[3], dense[50] = 0, dense[0], dense[0] + dense[4], 1
    span = LandmarkSpan.from_document(
        LandmarkSpan.of(to_sparse_arrow(dense[:20])).to_document()
    )
    projected = span.coordinates(to_sparse_arrow(dense))
    assert projected.shape[1] == np.linalg.matrix_rank(dense[:20]) + 1
    np.testing.assert_allclose(
        pairwise_squared_distances(projected, projected[:20]),
        pairwise_squared_distances(dense, dense[:20]),
        rtol=0,
        atol=1e-4,
    )

    monkeypatch.setattr("wardscore.learning.span._BLOCK_NUMBERS", 140)
    np.testing.assert_array_equal(
        span.coordinates(to_sparse_arrow(dense).slice(45, 10)), projected[45:55]
    )


def test_span_projection_without_landmarks_returns_only_vector_norm():
    span = LandmarkSpan.from_document(
        LandmarkSpan.of(to_sparse_arrow([])).to_document()
    )
    assert span.coordinates(
        to_sparse_arrow(np.array([[3.0, 0, -4], [0, 0, 0]]))
    ).tolist() == [[5], [0]]


def test_moments_and_auroc_include_implicit_zeros_and_scaling_keeps_all_rows(
    spark, as_if_large
):
    dense = generate_sparse_matrix(60, 7)
    labels = [None, 7, *(int(i % 3 == 0) for i in range(58))]
    dense[:, 5], dense[:, 6], dense[9, :5] = 0, 0.1, 0
    vectors_df = make_sparse_df(spark, dense, labels)
    legend_df = spark.range(7).selectExpr("int(id) AS slot")
    stats = to_sorted_pandas(
        slot_auroc(vectors_df, slot_moments(vectors_df, legend_df), "label"), "slot"
    )
    assert list(stats.filled_rows) == list(np.count_nonzero(dense, axis=0)) and list(
        stats["std"][5:]
    ) == [0, 0]
    np.testing.assert_allclose(
        stats[["mean", "std"]].T, [dense.mean(axis=0), dense.std(axis=0)], atol=1e-12
    )
    np.testing.assert_allclose(
        stats.auroc, [pairwise_auroc(labels[2:], scores) for scores in dense[2:].T]
    )

    divisors_df = create_local_dataframe(
        spark, [(0, 2.0), (1, None), (3, 0.5)], "slot int, divisor double"
    )
    scaled_rows = (
        scale_sparse(make_sparse_df(spark, dense[:, :5], labels), divisors_df, ["id"])
        .orderBy("id")
        .collect()
    )
    assert [row.label for row in scaled_rows] == labels
    scaled_dense = [
        Vectors.sparse(row.slot_count, row.slots, row.slot_values).toArray()
        for row in scaled_rows
    ]
    np.testing.assert_array_equal(scaled_dense, dense[:, :5] * [0.5, 0, 0, 2, 0])


def test_sparse_classifier_on_billion_dimensions_matches_compact_dense_classifier(
    spark, tmp_path
):
    dense = generate_sparse_matrix(200, 100)
    labels = (np.square(dense[:, :2]).sum(axis=1) > 1.5).astype(int).tolist()
    narrow_df, wide_df = (
        to_ml_vectors(make_sparse_df(spark, dense, labels, stride))
        for stride in (1, 10**7)
    )
    params = {"gamma": 0.1, "numFolds": 2, "numLandmarks": 30, "idCols": ["id"]}
    KernelSVC(sparse=True, **params).fit(wide_df.where("id < 150")).save(
        f"{tmp_path}/model"
    )

    def predict_margins(model, vectors_df):
        return [
            row.rawPrediction[1]
            for row in model.transform(vectors_df).orderBy("id").collect()
        ]

    expected = predict_margins(
        KernelSVC(**params).fit(narrow_df.where("id < 150")), narrow_df
    )
    assert np.std(expected) > 0.5
    np.testing.assert_allclose(
        predict_margins(KernelSVCModel.load(f"{tmp_path}/model"), wide_df),
        expected,
        rtol=0,
        atol=1e-3,
    )
    with pytest.raises(ValueError, match="k-means"):
        KernelSVC(sparse=True, kmeansPasses=1).fit(wide_df)


def test_all_types_model_learns_nonstandard_lab_and_scores_raw_events_after_reload(
    spark, tmp_path
):
    events = [
        make_admission(stay_id, ethnicity=f"only of stay {stay_id}")
        for stay_id in range(150)
    ] + [make_admission(None)]
    events += [
        make_lab(stay_id, 5, "lactate", 1 + stay_id % 7 / 10 + 4 * (stay_id % 3 == 0))
        for stay_id in range(150)
    ]
    outcomes = [
        {STAY_ID: stay_id, LABEL: int(stay_id % 3 == 0)} for stay_id in range(140)
    ]
    data_dir = write_tables(
        tmp_path / "in",
        train_events=add_row_seq(events),
        train_outcomes=add_row_seq(outcomes),
    )
    predictions = to_sorted_pandas(
        all_types_model(
            spark,
            data_dir,
            str(tmp_path),
            Settings(gamma=(0.1,), folds=2, landmarks=40),
        )
    )
    assert list(predictions[STAY_ID]) == list(range(140)) and set(
        predictions.holdout_auroc
    ) == {1}

    loaded_model = PipelineModel.load(f"{tmp_path}/{ALL_TYPES_FOLDER}")
    fitted_categories = (
        loaded_model.stages[0]
        .legend.where("column_name = 'ethnicity' AND divisor IS NOT NULL")
        .collect()
    )
    assert {row.category for row in fitted_categories} == {
        f"only of stay {stay_id}"
        for stay_id in predictions[predictions.side == "train"][STAY_ID]
    }
    scored_rows = (
        loaded_model.transform(inputs.train_events(spark, data_dir))
        .orderBy("row_seq")
        .collect()
    )
    assert len(scored_rows) == 151
    np.testing.assert_allclose(
        [row.probability[1] for row in scored_rows[:140]],
        predictions.probability,
        rtol=0,
        atol=1e-9,
    )


@pytest.mark.parametrize("tables", ["messy_data", "empty_data"])
def test_all_types_model_handles_messy_and_empty_tables(spark, request, tables):
    predictions = to_sorted_pandas(
        all_types_model(
            spark,
            request.getfixturevalue(tables),
            settings=Settings(gamma=(0.01,), folds=2),
        )
    )
    assert (
        predictions.empty == (tables == "empty_data")
        and predictions.row_seq.is_unique
        and predictions.probability.between(0, 1).all()
    )
