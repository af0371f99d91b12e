"""Check that category conformance shuffles few rows per stay and counts unknown values exactly, on synthetic events."""

from pathlib import Path

import pytest

from tests.compare import assert_matches_sql
from tests.invented import (
    make_admission,
    make_chart,
    make_lab,
    add_row_seq,
    write_tables,
)
from wardscore.clinical.schema import CHART_NAMES, CHART_TYPE
from wardscore.plans.categories import category_conformance
from wardscore.plans.categories_sql import CATEGORY_CONFORMANCE


def max_shuffle_rows(node) -> int:
    """Return the maximum row count written by any exchange. The plan must have run with adaptive execution disabled."""
    metric = node.metrics().get("shuffleRecordsWritten")
    children = node.children()
    child_counts = [
        max_shuffle_rows(children.apply(index)) for index in range(children.size())
    ]
    return max([metric.get().value() if metric.isDefined() else 0, *child_counts])


def test_known_categories_shuffle_one_row_per_stay(spark, tmp_path, settings):
    settings({"spark.sql.adaptive.enabled": False})
    n_stays = 500
    rows = add_row_seq(
        make_chart(stay, 0.0, name, "88")
        for stay in range(n_stays)
        for name in CHART_NAMES
    )
    report = category_conformance(spark, write_tables(tmp_path, train_events=rows))
    stay_counts = {
        row.category: row.stay_count
        for row in report.collect()
        if row.verdict == "present"
    }
    assert stay_counts == dict.fromkeys(CHART_NAMES, n_stays)
    assert max_shuffle_rows(report._jdf.queryExecution().executedPlan()) == n_stays


@pytest.mark.parametrize("partitions_per_core", [2, 4])
def test_partition_count_scales_with_input_size(
    spark, messy_data, monkeypatch, partitions_per_core
):
    n_partitions = partitions_per_core * spark.sparkContext.defaultParallelism
    input_bytes = sum(
        table.stat().st_size for table in Path(messy_data).glob("*_events.parquet")
    )
    monkeypatch.setattr(
        "wardscore.session.INPUT_BYTES_PER_PARTITION", input_bytes // n_partitions
    )
    report = category_conformance(spark, messy_data)
    assert report.rdd.getNumPartitions() >= n_partitions
    assert_matches_sql(report, CATEGORY_CONFORMANCE, messy_data)


def test_counts_events_with_nulls_and_duplicates(spark, tmp_path):
    rows = add_row_seq(
        [
            make_lab(1, 0.0, "pH", 7.4) | make_chart(1, 0.0, "pH", "7.4"),
            make_lab(1, None, "pH", None, ""),
            make_lab(None, 0.0, "pH", 7.4),
            make_lab(None, 0.0, "PH", 7.4),
            make_lab(2, 0.0, None, 7.4),
            make_admission(None),
            make_admission(2, gender="Male "),
            {},
        ]
    )
    data = write_tables(tmp_path, train_events=rows + rows[:1], score_events=rows[1:2])
    report = category_conformance(spark, data)
    assert sorted(report.where("verdict != 'absent'").collect()) == [
        ("score_events", "labmeasurenamesystem", "", "unknown", 1, 1),
        ("score_events", "labname", "pH", "present", 1, 1),
        ("train_events", "gender", "Male", "present", 1, 0),
        ("train_events", "gender", "Male ", "unknown", 1, 1),
        ("train_events", "labmeasurenamesystem", "", "unknown", 1, 1),
        ("train_events", "labname", "PH", "unknown", 1, 0),
        ("train_events", "labname", "pH", "present", 4, 1),
        ("train_events", CHART_TYPE, "pH", "unknown", 2, 1),
    ]
    assert_matches_sql(report, CATEGORY_CONFORMANCE, data)
