"""Tests for early filtering of untied readings and skew handling in the tie audit. All readings are synthetic."""

import re

import pytest

from tests.compare import assert_matches_sql
from tests.invented import INF, NAN, make_chart, make_lab, add_row_seq, write_tables
from tests.test_scale_properties import get_executed_plan
from wardscore.clinical.schema import STAY_ID
from wardscore.plans import audits
from wardscore.plans.audits_sql import TIED_LATEST_READINGS


def test_untied_readings_are_dropped_before_second_shuffle(
    spark, tmp_path, monkeypatch
):
    def raise_with_stay_ids(df, *_):
        raise InterruptedError(*(row[STAY_ID] for row in df.collect()))

    untied_readings = [
        make_lab(stay_id, offset, "pH", 7.0 + offset)
        for stay_id in range(20)
        for offset in (0.0, 1.0)
    ]
    data_dir = write_tables(
        tmp_path,
        train_events=add_row_seq([*untied_readings, make_lab(3, 1.0, "pH", 7.2)]),
    )
    monkeypatch.setattr(audits, "latest_per_entity", raise_with_stay_ids)
    with pytest.raises(InterruptedError) as exc_info:
        audits.tied_latest_readings(spark, data_dir)
    assert exc_info.value.args == (3,)


def test_partial_window_group_limit_runs_before_first_shuffle(spark, messy_data):
    plan = get_executed_plan(audits.tied_latest_readings(spark, messy_data))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_readings_are_sorted_by_type_before_shuffle(spark, messy_data):
    plan = get_executed_plan(audits.tied_latest_readings(spark, messy_data))
    assert re.search(r"WindowGroupLimit \[reading_type#.*Partial", plan)


def test_skewed_stay_with_identical_offsets_is_ranked_in_blocks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(audits, "ROWS_PER_BLOCK", 10)
    data_dir = write_tables(
        tmp_path,
        train_events=add_row_seq(
            make_lab(7, 60.0, "pH", float(n % 3)) for n in range(100)
        ),
    )
    ties = audits.tied_latest_readings(spark, data_dir)
    assert re.search(
        rf"CASE WHEN \({STAY_ID}#\d+L = 7\) THEN \(row_seq#\d+L div 10\)",
        get_executed_plan(ties),
    )
    assert ties.collect() == [(7, "lab", "pH", 60.0, 100, 3, 0)]


@pytest.mark.parametrize("busy_stays", [0, 1, 1000])
def test_ties_are_independent_of_hot_key_selection(
    spark, messy_data, as_if_large, monkeypatch, busy_stays
):
    monkeypatch.setattr(audits, "ROWS_PER_BLOCK", 10)
    monkeypatch.setattr(audits, "MAX_BUSY_STAYS", busy_stays)
    assert_matches_sql(
        audits.tied_latest_readings(spark, messy_data), TIED_LATEST_READINGS, messy_data
    )


@pytest.mark.parametrize("rows_per_block", [2, 1000])
def test_tie_detection_handles_missing_values_and_duplicates(
    spark, tmp_path, monkeypatch, rows_per_block
):
    monkeypatch.setattr(audits, "ROWS_PER_BLOCK", rows_per_block)
    rows = add_row_seq(
        [
            *(make_chart(1, 5.0, "", text) for text in (None, "", "88")),
            *(make_lab(2, 5.0, "pH", result) for result in (None, NAN, INF)),
            *(
                make_lab(3, offset, "pH", offset + n)
                for n, offset in enumerate([1.0, 1.0, 2.0])
            ),
            *(make_lab(4, 5.0, "pH", result) for result in (0.0, -0.0)),
            *(make_lab(None, 5.0, "pH", result) for result in (7.1, 7.2, 7.3)),
            *(make_lab(5, 5.0, None, result) for result in (7.1, 7.2)),
            *(
                make_lab(6, offset, "pH", result)
                for offset in (None, INF)
                for result in (7.1, 7.2)
            ),
            *(make_lab(7, 5.0, "pH", result) for result in (7.1, 7.2)),
            {},
        ]
    )
    row_without_seq = make_lab(7, 6.0, "pH", 7.3)
    data_dir = write_tables(tmp_path, train_events=[*rows, rows[1], row_without_seq])
    assert audits.tied_latest_readings(spark, data_dir).collect() == [
        (1, "nursing", "", 5.0, 4, 3, 0)
    ]
