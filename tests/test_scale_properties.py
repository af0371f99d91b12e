"""Tests for cluster scalability: scan pruning, shuffle counts, skew handling and shared storage."""

import re
from types import SimpleNamespace

import pytest

from wardscore.clinical import inputs
from wardscore.clinical.feature_store import FeatureStore
from wardscore.clinical.features import build_features
from wardscore.clinical.schema import EVENT_TYPES, STAY_ID
from wardscore.operators.columns import conform_schema
from wardscore.plans import features, ingestion, readings, screening, training
from wardscore.session import TUNING_SETTINGS, get_shared_folder, apply_tuning_defaults


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lab_features_use_column_pruning_and_predicate_pushdown(
    spark, small_data, settings
):
    settings({"spark.sql.maxMetadataStringLength": 2000})
    plan = get_executed_plan(features.lab_features(spark, small_data))
    assert "nursingchartvalue" not in plan
    assert re.search(r"PushedFilters: \[.*Or\(.*IsNotNull\(labname\)", plan)


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (features.demographic_features, 0),
        (features.nursing_features, 1),
        (readings.latest_readings, 1),
    ],
)
def test_jobs_shuffle_at_most_once_and_only_after_partial_aggregation(
    spark, small_data, job, shuffles
):
    plan = get_executed_plan(job(spark, small_data))
    assert (
        plan.count("Exchange")
        == len(re.findall(r"Exchange.*\n.*partial_min", plan))
        == shuffles
    )


def test_daily_snapshots_are_not_materialized_or_shuffled_after_forward_fill(
    spark, messy_data, as_if_large
):
    downstream_plan, _, upstream_plan = get_executed_plan(
        readings.daily_reading_snapshots(spark, messy_data)
    ).partition("Generate explode")
    assert (
        "Exchange" not in downstream_plan
        and "ExistingRDD" not in upstream_plan
        and "FileScan" in upstream_plan
    )


def test_stay_features_use_no_python_udfs_windows_or_broadcasts(spark, small_data):
    assert not re.search(
        "Python|Arrow|Window|Broadcast",
        get_executed_plan(features.stay_features(spark, small_data)),
    )


def test_stay_features_scan_events_once_excluding_admissions(spark, small_data):
    assert (
        get_executed_plan(features.stay_features(spark, small_data)).count("FileScan")
        == 1
    )


def test_refresh_reads_only_files_for_affected_stays(
    spark, small_data, tmp_path, monkeypatch
):
    monkeypatch.setattr("wardscore.sources.ranges.ROWS_PER_FILE", 40)
    monkeypatch.setattr("wardscore.clinical.feature_store.materialize", lambda df: df)
    store = FeatureStore(spark, str(tmp_path))
    events_df = inputs.train_events(spark, small_data)
    store.load(events_df)
    refresh = store.plan(
        events_df.where(f"{STAY_ID} = {store.readings.read().first()[STAY_ID]}")
    )
    stored_files = set(store.readings.read().inputFiles())
    assert (
        len(stored_files.intersection(refresh.readings.inputFiles()))
        == 1
        < len(stored_files)
    )
    assert (refresh.readings.count(), refresh.rows.count()) == (1, 0)


@pytest.mark.parametrize(
    "job",
    [screening.feature_roc_curves, training.holdout_split, training.stratified_folds],
)
def test_ranking_jobs_avoid_single_partition_shuffles_and_cross_joins(
    spark, small_data, as_if_large, job
):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop",
        get_executed_plan(job(spark, small_data)),
    )


def test_each_csv_line_is_split_once(spark, small_data, settings):
    settings({"spark.sql.debug.maxToStringFields": 1000})
    assert (
        get_executed_plan(ingestion.rejected_csv_lines(spark, small_data)).count(
            "regexp_extract_all"
        )
        == 1
    )


@pytest.mark.parametrize("hot_stay", ["7", "NULL"])
def test_skewed_stay_id_is_balanced_across_partitions(spark, as_if_large, hot_stay):
    events_df = spark.range(24_000).selectExpr(
        "id AS row_seq",
        f"if(id % 3 = 0, {hot_stay}, id) AS {STAY_ID}",
        "'Male' AS gender",
        "'pH' AS labname",
        "id AS offset_minutes",
    )
    partition_ids_df = build_features(
        conform_schema(events_df, EVENT_TYPES)
    ).selectExpr("spark_partition_id() AS task", "ph_offset")
    assert (
        partition_ids_df.toArrow().to_pandas().task.value_counts().max()
        < 1.2 * 24_000 / 8
    )


def test_jobs_leave_session_config_unchanged_and_tuning_preserves_user_settings(
    spark, small_data, settings
):
    user_key = "spark.sql.codegen.hugeMethodLimit"
    unset_key = "spark.sql.files.openCostInBytes"
    settings({user_key: "9000", unset_key: "1m"})
    spark.conf.unset(unset_key)
    features.demographic_features(spark, small_data)
    assert spark.conf.get(unset_key, None) is None
    assert (
        apply_tuning_defaults(spark).conf.get(user_key),
        spark.conf.get(unset_key),
    ) == ("9000", TUNING_SETTINGS[unset_key])


def test_get_shared_folder_uses_configured_checkpoint_dir(spark, settings, tmp_path):
    settings({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False})
    settings({"spark.checkpoint.dir": str(tmp_path)})
    assert get_shared_folder(spark) == str(tmp_path)


def test_get_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
