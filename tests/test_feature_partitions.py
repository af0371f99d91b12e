"""However many events there are, a task merges and joins the latest readings of only a small share of them."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tests.compare import assert_matches_sql, assert_same_table
from wardscore import session
from wardscore.clinical import inputs
from wardscore.clinical.features import build_features, build_daily_features
from wardscore.plans import (
    audits,
    baselines,
    evaluation,
    feature_steps,
    features,
    scoring,
    screening,
)
from wardscore.plans.audits_sql import IMPUTATION_AUDIT
from wardscore.plans.baselines_sql import COMA_SCALE_AUROC
from wardscore.plans.feature_steps_sql import JOINED_BLOCKS, UNSCALED_VECTORS
from wardscore.plans.features_sql import FEATURE_MATRIX, NURSING_FEATURES, STAY_FEATURES
from wardscore.plans.screening_sql import MORTALITY_BY_INDICATOR

# Each job, and the step that receives its features.
DOWNSTREAM_CONSUMERS = [
    (feature_steps.unscaled_vectors, "wardscore.operators.columns.assemble_features"),
    (features.feature_matrix, "wardscore.clinical.checked.store"),
    (baselines.coma_scale_auroc, "wardscore.plans.baselines.auroc"),
    (scoring.batch_score, "wardscore.plans.scoring.predict_proba"),
    (feature_steps.features_as_csv, "wardscore.plans.feature_steps.csv_sink"),
    (scoring.daily_risk_trajectory, "wardscore.plans.scoring.predict_proba"),
    (evaluation.model_confusion_matrix, "wardscore.operators.scaling.Scaler.fit"),
    (evaluation.model_gain_over_gcs, "wardscore.operators.scaling.Scaler.fit"),
    (
        screening.mortality_by_indicator,
        "pyspark.sql.classic.dataframe.DataFrame.unpivot",
    ),
    (evaluation.out_of_fold_calibration, "wardscore.operators.scaling.Scaler.fit"),
    (scoring.pipeline_model_scores, "pyspark.ml.Pipeline.fit"),
    (scoring.unlabelled_probabilities, "wardscore.plans.scoring.predict_proba"),
    (scoring.requested_predictions, "wardscore.plans.scoring.predict_proba"),
]
SQL_REFERENCE_CASES = [
    (feature_steps.unscaled_vectors, UNSCALED_VECTORS),
    (feature_steps.joined_blocks, JOINED_BLOCKS),
    (features.feature_matrix, FEATURE_MATRIX),
    (audits.imputation_audit, IMPUTATION_AUDIT),
    (baselines.coma_scale_auroc, COMA_SCALE_AUROC),
    (feature_steps.features_as_csv, STAY_FEATURES),
    (screening.mortality_by_indicator, MORTALITY_BY_INDICATOR),
    (features.nursing_features, NURSING_FEATURES),
]


@pytest.fixture
def partitions(spark, messy_data, monkeypatch):
    """Make each event table large enough for more partitions than the session would give it."""
    count = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = min(
        pq.read_metadata(table).num_rows
        for table in Path(messy_data).glob("*_events.parquet")
    )
    monkeypatch.setattr(session, "INPUT_BYTES_PER_PARTITION", 1)
    monkeypatch.setattr(session, "INPUT_ROWS_PER_PARTITION", rows // count)
    return count


@pytest.mark.parametrize(
    ("job", "receiver"),
    DOWNSTREAM_CONSUMERS,
    ids=[job.__name__ for job, _ in DOWNSTREAM_CONSUMERS],
)
def test_the_partitions_of_features_grow_with_the_events(
    spark, messy_data, partitions, monkeypatch, job, receiver
):
    def stop(*arguments, **_):
        raise InterruptedError(
            next(rows for rows in arguments if isinstance(rows, DataFrame))
        )

    monkeypatch.setattr(receiver, stop)
    for model in ("tuned_model", "fixed_gamma_model"):
        monkeypatch.setattr(scoring, model, lambda *_: None)
    with pytest.raises(InterruptedError) as stopped:
        job(spark, messy_data)
    assert stopped.value.args[0].rdd.getNumPartitions() >= partitions


@pytest.mark.parametrize(
    ("job", "sql"),
    SQL_REFERENCE_CASES,
    ids=[job.__name__ for job, _ in SQL_REFERENCE_CASES],
)
def test_more_partitions_give_the_same_rows_and_leave_the_session_alone(
    spark, messy_data, partitions, job, sql
):
    before = spark.conf.getAll
    result = job(spark, messy_data)
    assert result.sparkSession is spark and spark.conf.getAll == before
    assert_matches_sql(result, sql, messy_data)


def test_an_overestimated_join_gets_no_more_partitions_than_its_rows_need(
    spark, messy_data
):
    events = inputs.train_events(spark, messy_data)
    joined = events.join(events.select("row_seq"), "row_seq").join(
        events.select("row_seq"), "row_seq"
    )
    assert session.estimate_size_bytes(joined) > 100 * session.INPUT_BYTES_PER_PARTITION
    built = build_features(joined)
    assert built.rdd.getNumPartitions() <= int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    assert_same_table(built.toArrow(), build_features(events).toArrow())


def test_the_partitions_of_a_reading_block_grow_with_the_events(
    spark, messy_data, partitions
):
    assert (
        features.nursing_features(spark, messy_data).rdd.getNumPartitions()
        >= partitions
    )


def test_more_partitions_give_the_same_daily_features(spark, messy_data, request):
    events = inputs.score_events(spark, messy_data)
    expected = build_daily_features(events).toArrow()
    count = request.getfixturevalue("partitions")
    daily = build_daily_features(events)
    assert daily.rdd.getNumPartitions() >= count
    assert_same_table(daily.toArrow(), expected)
