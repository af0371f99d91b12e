"""Tests that streaming results match batch results despite out-of-order rows, duplicates and a crash."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import (
    assert_matches_sql,
    to_sorted_pandas,
    run_sql,
    reference_probabilities,
)
from tests.invented import (
    make_admission,
    arrow_table,
    make_chart,
    add_row_seq,
    write_csv_files,
)
from wardscore.clinical import inputs
from wardscore.clinical.schema import FEED_TYPES, PRESENCE_FLAGS, STAY_ID
from wardscore.plans import ingestion_sql
from wardscore.sources.stored import StoredTable
from wardscore.streaming import feed, feed_sql, files
from wardscore.streaming.runner import read_table_stream


@pytest.fixture
def live(messy_data, tmp_path):
    """Create a data directory with an initially empty event feed directory."""
    data_dir = tmp_path / "live"
    (data_dir / "event_feed.parquet").mkdir(parents=True)
    pq.write_table(
        pq.read_table(f"{messy_data}/score_events.parquet"),
        data_dir / "score_events.parquet",
    )
    return str(data_dir)


def deliver(data_dir, batch_id, rows):
    pq.write_table(rows, f"{data_dir}/event_feed.parquet/part-{batch_id}.parquet")


def run_with_simulated_crash(spark, job, messy_data, data_dir, output_dir):
    """Run the job on three feed batches. The second fails midway and is still pending when the third arrives."""
    rows = pq.read_table(f"{messy_data}/event_feed.parquet")
    deliver(data_dir, 0, rows[:200])
    yield job(spark, data_dir, output_dir)
    deliver(data_dir, 1, rows[150:400])
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        job(spark, data_dir, output_dir)
    deliver(data_dir, 2, rows[400:])
    yield job(spark, data_dir, output_dir)


@pytest.mark.parametrize(
    ("job", "sql", "crash_in"),
    [
        pytest.param(
            feed.stream_split_families, feed_sql.FEED_FAMILIES, "lab", id="families"
        ),
        pytest.param(
            feed.stream_latest_readings,
            feed_sql.FEED_LATEST_READINGS,
            "table",
            id="readings",
        ),
        pytest.param(
            feed.stream_reading_moments,
            feed_sql.HOURLY_READING_MOMENTS,
            "table",
            id="moments",
        ),
        pytest.param(
            feed.stream_unscorable_stays,
            feed_sql.UNSCORABLE_STAYS,
            "table",
            id="unscorable",
        ),
        pytest.param(
            feed.stream_stay_features,
            feed_sql.FEED_STAY_FEATURES,
            "features",
            id="features",
        ),
    ],
)
def test_stored_tables_are_up_to_date_after_each_run(
    spark, messy_data, live, tmp_path, stop_before_publishing, job, sql, crash_in
):
    stop_before_publishing(crash_in, version=3)
    for result in run_with_simulated_crash(
        spark, job, messy_data, live, f"{tmp_path}/out"
    ):
        assert_matches_sql(result, sql, live)


def test_streaming_scores_match_batch_scores_from_initial_model(
    spark, messy_data, live, tmp_path, stop_before_publishing, model, untuned_model
):
    model.save(spark, f"{tmp_path}/out/model")
    untuned_model.save(spark, f"{tmp_path}/out/fixed_gamma_model")
    stop_before_publishing("features", version=3)
    for result in run_with_simulated_crash(
        spark, feed.stream_risk_scores, messy_data, live, f"{tmp_path}/out"
    ):
        predictions = to_sorted_pandas(result)
        features = to_sorted_pandas(run_sql(feed_sql.FEED_STAY_FEATURES, live))
        assert list(predictions.row_seq) == list(features.row_seq)
        assert list(predictions.types_recorded) == list(
            features[list(PRESENCE_FLAGS)].sum(axis=1)
        )
        np.testing.assert_allclose(
            predictions.probability,
            reference_probabilities(untuned_model, features),
            atol=1e-9,
        )
        replace(untuned_model, classifier=None).save(
            spark, f"{tmp_path}/out/fixed_gamma_model"
        )


def test_running_stream_removes_unscorable_stay_when_admission_arrives(
    spark, live, empty_data, tmp_path
):
    stream = read_table_stream(spark, live, "event_feed", FEED_TYPES)
    query = feed.start_unscorable_stays_stream(
        stream, inputs.score_events(spark, empty_data), f"{tmp_path}/out", "1 second"
    )
    batches = [
        [make_chart(1, 5, "Heart Rate", "80"), make_chart(2, 5, "Heart Rate", "90")],
        [make_admission(1)],
        [{STAY_ID: 1}],
    ]
    try:
        for batch_id, (rows, expected_stay_ids) in enumerate(
            zip(batches, [{1, 2}, {2}, {2}])
        ):
            staging_path = tmp_path / f"part-{batch_id}.parquet"
            pq.write_table(
                arrow_table("event_feed", add_row_seq(rows, start=10 * batch_id)),
                staging_path,
            )
            staging_path.rename(Path(live, "event_feed.parquet", staging_path.name))
            query.processAllAvailable()
            assert {
                row[STAY_ID]
                for row in StoredTable(spark, f"{tmp_path}/out/table").read().collect()
            } == expected_stay_ids
    finally:
        query.stop()


def test_csv_stream_ingests_each_file_exactly_once(
    spark, small_data, tmp_path, stop_before_publishing
):
    input_dir = write_csv_files(
        tmp_path / "in", run_sql("FROM export_lines", small_data).to_pylist()
    )
    stop_before_publishing("ledger", version=3)
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        files.stream_csv_folder(spark, input_dir, f"{tmp_path}/out", files_per_batch=5)
    ledger = to_sorted_pandas(
        files.stream_csv_folder(spark, input_dir, f"{tmp_path}/out", files_per_batch=5),
        "file_name",
    )

    assert list(ledger.file_name) == sorted(
        str(path.relative_to(input_dir)) for path in Path(input_dir).rglob("*_x.csv")
    )
    expected_sql = {
        "accepted": ingestion_sql.ACCEPTED_EVENT_LINES,
        "rejected": ingestion_sql.REJECTED_EVENT_LINES,
    }
    for status, sql in expected_sql.items():
        df = StoredTable(spark, f"{tmp_path}/out/live_event_files/{status}").read()
        assert_matches_sql(df, sql, small_data)
        assert ledger[f"{status}_lines"].sum() == df.count()
