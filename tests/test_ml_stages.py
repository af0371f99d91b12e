"""Tests that the MLlib stages match the native model's scores and integrate with MLlib tooling."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder

from tests.compare import to_sorted_pandas, pairwise_auroc
from wardscore.clinical import inputs
from wardscore.clinical.pipeline import to_pipeline_model
from wardscore.learning.stages import KernelSVC, PopulationScaler
from wardscore.operators.columns import assemble_features
from wardscore.plans import scoring
from wardscore.sources.tables import create_local_dataframe


@pytest.fixture(scope="module")
def ring(spark):
    """Return synthetic 2D points, labelled positive if they lie outside a circle."""
    points = np.random.default_rng(0).normal(size=(300, 2)).tolist()
    rows = [(x, 100 * y, float(x * x + y * y > 2)) for x, y in points]
    return create_local_dataframe(spark, rows, "x double, y double, z double")


def test_saved_pipeline_matches_batch_scoring(
    spark, medium_data, messy_data, trained, tmp_path
):
    for data_dir in (medium_data, messy_data):
        actual = to_sorted_pandas(
            scoring.pipeline_model_scores(spark, data_dir, str(tmp_path))
        )
        expected = to_sorted_pandas(scoring.batch_score(spark, data_dir, trained[1]))
        assert (list(actual.row_seq), list(actual.prediction)) == (
            list(expected.row_seq),
            list(expected.predicted),
        )
        np.testing.assert_allclose(
            actual[["margin", "p_death"]],
            expected[["margin", "p_death"]],
            rtol=0,
            atol=1e-6,
        )


def test_to_pipeline_model_preserves_probabilities(
    spark, messy_data, trained, model, tmp_path
):
    to_pipeline_model(model).save(f"{tmp_path}/pipeline")
    scored_df = PipelineModel.load(f"{tmp_path}/pipeline").transform(
        inputs.score_events(spark, messy_data)
    )
    probabilities = [
        row.probability.toArray() for row in scored_df.orderBy("row_seq").collect()
    ]
    expected = to_sorted_pandas(scoring.batch_score(spark, messy_data, trained[1]))[
        ["p_survive", "p_death"]
    ]
    np.testing.assert_allclose(probabilities, expected, rtol=0, atol=1e-12)


def test_unfitted_stages_can_be_saved_and_tuned_with_cross_validator(
    spark, ring, tmp_path
):
    assembler = VectorAssembler(inputCols=["x", "y"], outputCol="both")
    classifier = KernelSVC(
        featuresCol="both",
        labelCol="z",
        probabilityCol="chances",
        numFolds=2,
        numLandmarks=30,
    )
    Pipeline(stages=[PopulationScaler(inputCols=["y"]), assembler, classifier]).save(
        f"{tmp_path}/unfitted"
    )
    pipeline = Pipeline.load(f"{tmp_path}/unfitted")
    evaluator = BinaryClassificationEvaluator(labelCol="z", numBins=0)

    param_grid = (
        ParamGridBuilder().addGrid(pipeline.getStages()[-1].gamma, [300.0, 0.3]).build()
    )
    cv = CrossValidator(
        estimator=pipeline,
        estimatorParamMaps=param_grid,
        evaluator=evaluator,
        numFolds=2,
        parallelism=2,
    )
    best_model = cv.setSeed(1).fit(ring).bestModel
    assert best_model.stages[-1].fitted.parameters()["gamma"] == 0.3
    rows = best_model.transform(ring).collect()
    assert np.std([row.y for row in rows]) == pytest.approx(1)
    auroc = pairwise_auroc(
        [row.z for row in rows], [row.rawPrediction[1] for row in rows]
    )
    assert (
        evaluator.evaluate(best_model.transform(ring)) == pytest.approx(auroc)
        and auroc > 0.99
    )
    assert all(sum(row.chances) == pytest.approx(1) for row in rows)


@pytest.mark.parametrize("mllib", [False, True])
def test_single_class_with_invalid_labels_falls_back_to_base_rate(ring, mllib):
    labelled_df = ring.selectExpr(
        "x", "y", "CASE WHEN z = 1 THEN 1 WHEN x > 0 THEN 7 END AS label"
    )
    vectors_df = assemble_features(labelled_df, ["x", "y"], ["label"], mllib)
    rows = KernelSVC().fit(vectors_df).transform(vectors_df).collect()
    assert [(row.prediction, list(row.probability)) for row in rows] == [
        (0, [0, 1])
    ] * 300


def test_pipeline_scoring_handles_empty_tables(spark, empty_data):
    assert scoring.pipeline_model_scores(spark, empty_data).collect() == []
