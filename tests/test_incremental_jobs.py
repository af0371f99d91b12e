"""Test that incremental jobs are idempotent and recover from interrupted runs."""

import numpy as np
import pytest

from tests.compare import (
    assert_matches_sql,
    to_sorted_pandas,
    run_sql,
    reference_probabilities,
)
from wardscore.plans import features_sql, incremental, incremental_sql, readings_sql
from wardscore.sources.stored import StoredTable


def with_kept_merge_action(sql):
    return f"SELECT * REPLACE ('kept' AS merge_action) FROM ({sql})"


def test_readings_upsert_is_atomic_and_idempotent(
    spark, messy_data, tmp_path, stop_before_publishing
):
    output_dir = str(tmp_path)
    expected_sql = incremental_sql.MERGED_LATEST_READINGS
    stop_before_publishing("latest_readings", version=2)
    with pytest.raises(InterruptedError):
        incremental.upsert_latest_readings(spark, messy_data, output_dir)
    stored_df = StoredTable(spark, f"{output_dir}/latest_readings").read()
    assert_matches_sql(
        stored_df, readings_sql.latest_readings_sql("score_events"), messy_data
    )

    assert_matches_sql(
        incremental.upsert_latest_readings(spark, messy_data, output_dir),
        expected_sql,
        messy_data,
    )
    assert_matches_sql(
        incremental.upsert_latest_readings(spark, messy_data, output_dir),
        with_kept_merge_action(expected_sql),
        messy_data,
    )


def test_feature_refresh_is_atomic_and_idempotent(
    spark, messy_data, tmp_path, stop_before_publishing
):
    output_dir = str(tmp_path)
    expected_sql = incremental_sql.REFRESHED_STAY_FEATURES
    stop_before_publishing("features", version=2)
    with pytest.raises(InterruptedError):
        incremental.refresh_stay_features(spark, messy_data, output_dir)
    stored_df = StoredTable(spark, f"{output_dir}/feature_store/features").read()
    assert_matches_sql(
        stored_df.drop("delivery"), features_sql.UNSEEN_FEATURES, messy_data
    )

    assert_matches_sql(
        incremental.refresh_stay_features(spark, messy_data, output_dir),
        expected_sql,
        messy_data,
    )
    assert_matches_sql(
        incremental.refresh_stay_features(spark, messy_data, output_dir),
        with_kept_merge_action(expected_sql),
        messy_data,
    )


def test_incremental_rescoring_matches_full_recompute(
    spark, messy_data, tmp_path, model, untuned_model
):
    model.save(spark, f"{tmp_path}/model")
    untuned_model.save(spark, f"{tmp_path}/fixed_gamma_model")
    key_columns = ["origin", "row_seq"]
    rescored = to_sorted_pandas(
        incremental.rescore_changed_stays(spark, messy_data, str(tmp_path)),
        *key_columns,
    )
    refreshed = to_sorted_pandas(
        run_sql(incremental_sql.REFRESHED_STAY_FEATURES, messy_data), *key_columns
    )
    assert rescored[[*key_columns, "merge_action"]].equals(
        refreshed[[*key_columns, "merge_action"]]
    )
    assert set(rescored.merge_action) == {"inserted", "updated", "kept"}
    np.testing.assert_allclose(
        rescored.probability,
        reference_probabilities(untuned_model, refreshed),
        atol=1e-9,
    )

    is_inserted = rescored.merge_action == "inserted"
    is_unchanged = rescored.merge_action == "kept"
    old_probabilities = reference_probabilities(
        untuned_model,
        to_sorted_pandas(run_sql(features_sql.UNSEEN_FEATURES, messy_data)),
    )
    np.testing.assert_allclose(
        rescored.old_probability[~is_inserted], old_probabilities, atol=1e-9
    )
    assert rescored.old_probability[is_inserted].isna().all()
    assert rescored.old_probability[is_unchanged].equals(
        rescored.probability[is_unchanged]
    )

    rerun = to_sorted_pandas(
        incremental.rescore_changed_stays(spark, messy_data, str(tmp_path)),
        *key_columns,
    )
    assert rerun.probability.equals(rescored.probability)
    assert set(rerun.merge_action) == {"kept"}
