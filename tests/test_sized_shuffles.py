"""Tests that the tied-readings audit scales shuffle partitions with input size to keep each task small."""

from pathlib import Path

import pytest

from tests.compare import assert_matches_sql
from wardscore.plans import audits, audits_sql


@pytest.mark.parametrize("partitions_per_core", [2, 4])
def test_tied_readings_partition_count_scales_with_input_size(
    spark, messy_data, monkeypatch, partitions_per_core
):
    min_partitions = partitions_per_core * spark.sparkContext.defaultParallelism
    input_bytes = (Path(messy_data) / "train_events.parquet").stat().st_size
    monkeypatch.setattr(
        "wardscore.session.INPUT_BYTES_PER_PARTITION", input_bytes // min_partitions
    )
    original_conf = spark.conf.getAll
    tied_df = audits.tied_latest_readings(spark, messy_data)
    assert tied_df.rdd.getNumPartitions() >= min_partitions
    assert tied_df.sparkSession is spark and spark.conf.getAll == original_conf
    assert not tied_df.isEmpty()
    assert_matches_sql(tied_df, audits_sql.TIED_LATEST_READINGS, messy_data)
