"""Check prediction explanations by rescoring each row with one feature replaced at a time."""

import numpy as np
import pytest

from tests.compare import to_sorted_pandas, run_sql, reference_probabilities
from tests.invented import make_admission, make_chart, add_row_seq, write_tables
from wardscore.clinical.schema import FEATURE_NAMES
from wardscore.learning.explain import explain
from wardscore.plans import features_sql, scoring
from wardscore.sources.tables import create_local_dataframe


@pytest.mark.parametrize("batch", ["small_data", "messy_data"])
def test_effects_match_rescoring_with_training_mean(
    spark, medium_data, trained, model, request, batch
):
    data, (splits, output_dir) = request.getfixturevalue(batch), trained
    train = to_sorted_pandas(run_sql(features_sql.STAY_FEATURES, medium_data)).merge(
        splits.query("side == 'train'").row_seq
    )
    unseen = to_sorted_pandas(run_sql(features_sql.UNSEEN_FEATURES, data))
    rescored = [
        reference_probabilities(model, unseen.assign(**{name: train[name].mean()}))
        for name in FEATURE_NAMES
    ]
    expected = (reference_probabilities(model, unseen) - rescored).T

    rows = to_sorted_pandas(scoring.explain_predictions(spark, data, output_dir))
    np.testing.assert_allclose(
        rows.p_death, reference_probabilities(model, unseen), atol=1e-9
    )
    np.testing.assert_allclose(np.stack(rows.effects), expected, atol=1e-9)
    abs_effects = np.abs(np.stack(rows.effects))
    assert list(rows.main_feature) == [
        FEATURE_NAMES[row.argmax()] if row.max() > 1e-6 else None for row in abs_effects
    ]


def test_mean_row_has_zero_effects_and_outlier_is_main_feature(
    spark, trained, model, tmp_path
):
    schema = ", ".join(f"{name} double" for name in FEATURE_NAMES)
    explained_df = explain(
        model,
        create_local_dataframe(
            spark, [[model.training_means[name] for name in FEATURE_NAMES]], schema
        ),
    )
    assert explained_df.select("effects", "main_feature").collect() == [
        ([0] * 54, None)
    ]

    data = write_tables(
        tmp_path,
        score_events=add_row_seq(
            [make_admission(1), make_chart(1, 5, "Heart Rate", "1e308")]
        ),
    )
    row = scoring.explain_predictions(spark, data, trained[1]).first()
    assert row.main_feature == "heart_rate_value" and np.count_nonzero(row.effects) == 1


def test_model_without_classifier_returns_zero_effects(spark, tmp_path):
    data = write_tables(tmp_path, score_events=add_row_seq([make_admission(1)]))
    assert scoring.explain_predictions(spark, data).collect() == [
        (0, 1, 0.0, [0] * 54, None)
    ]
