"""Test that each task sorts only a small input split to find the latest readings, regardless of event file size."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_matches_sql
from wardscore.clinical import inputs
from wardscore.plans import (
    audits,
    baselines,
    evaluation,
    feature_steps,
    features,
    readings,
    scoring,
    screening,
)
from wardscore.plans.features_sql import STAY_FEATURES
from wardscore.sources.stored import store

NUM_SPLITS = 6
SPLIT_SIZE_CONF = "spark.sql.files.maxPartitionBytes"

# Pairs of (job, function that receives the DataFrame to be sorted).
SORTING_STEPS = [
    (readings.latest_readings, "clinical.readings.latest_per_type"),
    (audits.tied_latest_readings, "plans.audits.typed_readings"),
    (feature_steps.recorded_charts, "operators.latest.pivot_fixed"),
    (feature_steps.unscaled_vectors, "clinical.features.pivot_fixed"),
    (baselines.coma_scale_auroc, "clinical.features.pivot_fixed"),
    (scoring.batch_score, "clinical.features.pivot_fixed"),
    (feature_steps.features_as_csv, "clinical.features.pivot_fixed"),
    (scoring.daily_risk_trajectory, "clinical.features.pivot_fixed"),
    (evaluation.model_confusion_matrix, "clinical.features.pivot_fixed"),
    (evaluation.model_gain_over_gcs, "clinical.features.pivot_fixed"),
    (screening.mortality_by_indicator, "clinical.features.pivot_fixed"),
    (features.nursing_features, "clinical.features.pivot_fixed"),
    (evaluation.out_of_fold_calibration, "clinical.features.pivot_fixed"),
    (scoring.pipeline_model_scores, "clinical.features.pivot_fixed"),
    (scoring.unlabelled_probabilities, "clinical.features.pivot_fixed"),
    (scoring.requested_predictions, "clinical.features.pivot_fixed"),
]


@pytest.fixture
def split_bytes(messy_data, monkeypatch):
    max_bytes = (
        min(path.stat().st_size for path in Path(messy_data).glob("*_events.parquet"))
        // NUM_SPLITS
    )
    monkeypatch.setattr("wardscore.sources.tables.MAX_SPLIT_BYTES", max_bytes)
    return max_bytes


@pytest.fixture
def split_rows(messy_data, split_bytes, monkeypatch):
    """Lower the per-task row limit so that each event file's single row group exceeds it."""
    file_metadata = [
        pq.read_metadata(path) for path in Path(messy_data).glob("*_events.parquet")
    ]
    assert all(metadata.num_row_groups == 1 for metadata in file_metadata)
    max_rows = min(metadata.num_rows for metadata in file_metadata) // 2
    monkeypatch.setattr("wardscore.sources.tables.MAX_SPLIT_ROWS", max_rows)
    return max_rows


@pytest.mark.parametrize(("job", "step"), SORTING_STEPS)
def test_readings_are_sorted_in_small_splits(
    spark, messy_data, split_bytes, monkeypatch, job, step
):
    def raise_with_partition_count(df, *_):
        raise InterruptedError(df.rdd.getNumPartitions())

    monkeypatch.setattr(f"wardscore.{step}", raise_with_partition_count)
    with pytest.raises(InterruptedError) as exc_info:
        job(spark, messy_data)
    assert exc_info.value.args[0] >= NUM_SPLITS


def test_small_splits_preserve_rows_and_session_state(spark, messy_data, split_bytes):
    original_conf = spark.conf.getAll
    events_df = inputs.train_events(spark, messy_data)
    expected_df = spark.read.parquet(f"{messy_data}/train_events.parquet").select(
        events_df.columns
    )
    assert sorted(map(str, events_df.collect())) == sorted(
        map(str, expected_df.collect())
    )
    assert events_df.sparkSession is spark and spark.conf.getAll == original_conf
    assert not [
        table
        for table in spark.catalog.listTables("global_temp")
        if table.database == "global_temp"
    ]


def test_smaller_session_split_size_takes_precedence(
    spark, messy_data, split_bytes, settings
):
    settings({SPLIT_SIZE_CONF: f"{split_bytes // 2}b"})
    assert (
        inputs.train_events(spark, messy_data).rdd.getNumPartitions() >= 2 * NUM_SPLITS
    )


def test_stored_events_are_read_in_small_splits(
    spark, messy_data, split_bytes, tmp_path
):
    events_df = inputs.train_events(spark, messy_data)
    stored_df = store(events_df.coalesce(1), str(tmp_path))
    assert (
        stored_df.rdd.getNumPartitions() > 1 and stored_df.count() == events_df.count()
    )


@pytest.mark.parametrize(("job", "step"), SORTING_STEPS)
def test_large_row_group_is_sorted_by_multiple_tasks(
    spark, messy_data, split_rows, monkeypatch, job, step
):
    def raise_with_partition_sizes(df, *_):
        partition_sizes_df = (
            df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
        raise InterruptedError(
            *(row_count for _, row_count in partition_sizes_df.collect())
        )

    monkeypatch.setattr(f"wardscore.{step}", raise_with_partition_sizes)
    with pytest.raises(InterruptedError) as exc_info:
        job(spark, messy_data)
    assert len(exc_info.value.args) > 1 and max(exc_info.value.args) <= split_rows


def test_splitting_row_groups_preserves_features(spark, messy_data, split_rows):
    assert_matches_sql(
        features.stay_features(spark, messy_data), STAY_FEATURES, messy_data
    )


def test_mixed_file_sizes_preserve_all_rows_including_duplicates(
    spark, messy_data, split_rows, monkeypatch, tmp_path
):
    table = pq.read_table(f"{messy_data}/train_events.parquet")
    events_dir = tmp_path / "train_events.parquet"
    events_dir.mkdir()
    pq.write_table(table, events_dir / "large.parquet")
    pq.write_table(table.slice(0, 5), events_dir / "small.parquet")
    monkeypatch.setattr(
        "wardscore.sources.tables.MAX_SPLIT_BYTES",
        (events_dir / "small.parquet").stat().st_size,
    )
    events_df = inputs.train_events(spark, str(tmp_path))
    expected_df = spark.read.parquet(str(events_dir)).select(events_df.columns)
    assert sorted(map(str, events_df.collect())) == sorted(
        map(str, expected_df.collect())
    )
    assert (
        events_df.sparkSession is spark
        and events_df.rdd.glom().map(len).max() <= split_rows
    )


def test_row_groups_within_row_limit_are_not_shuffled(
    spark, messy_data, split_bytes, capsys
):
    inputs.train_events(spark, messy_data).explain()
    assert "Exchange" not in capsys.readouterr().out
