"""Check that daily snapshots keep shuffles small and handle edge-case readings."""

import re

import pytest

from tests.compare import assert_matches_sql
from tests.invented import INF, NAN, make_chart, make_lab, add_row_seq, write_tables
from tests.test_scale_properties import get_executed_plan
from wardscore.clinical.schema import STAY_ID
from wardscore.operators.latest import latest_per_entity
from wardscore.plans.readings import daily_reading_snapshots
from wardscore.plans.readings_sql import DAILY_READING_SNAPSHOTS
from wardscore.sources.tables import create_local_dataframe


def test_readings_are_partially_aggregated_in_day_and_type_order_before_shuffle(
    spark, messy_data
):
    plan = re.sub(
        r"#\d+L?", "", get_executed_plan(daily_reading_snapshots(spark, messy_data))
    )
    aggregates = re.findall(
        r"SortAggregate\(key=\[(.*?)\], functions=\[(partial_)?min", plan
    )
    grouping_keys = f"stay_day, family, reading_type, {STAY_ID}"
    assert aggregates == [(grouping_keys, ""), (grouping_keys, "partial_")]


def test_shuffle_does_not_duplicate_ordering_columns(spark, messy_data):
    plan = get_executed_plan(daily_reading_snapshots(spark, messy_data))
    assert "partial_min(" in plan and "min_by" not in plan


@pytest.mark.parametrize(
    ("kind", "times"),
    [
        ("double", [-1e308, -0.0, 0.0, 0.5, NAN, INF]),
        ("bigint", [-(2**63), -1, 0, 2**63 - 1]),
    ],
)
def test_latest_per_entity_returns_same_rows_in_compact_mode(spark, kind, times):
    pairs = [(first, second) for first in (*times, None) for second in (*times, None)]
    rows = [
        (key, note, ts, seq)
        for key, pair in enumerate(pairs)
        for note, ts, seq in zip(("b", None), pair, (1, 2))
    ]
    df = create_local_dataframe(
        spark,
        [*rows, *rows, (None, "", times[0], 3)],
        f"key int, note string, at {kind}, seq int",
    )
    baseline_df, compact_df = (
        latest_per_entity(df, ["key"], "at", ["seq"], compact)
        for compact in (False, True)
    )
    assert compact_df.dtypes == baseline_df.dtypes
    assert (
        sorted(map(str, compact_df.collect()))
        == sorted(map(str, baseline_df.collect()))
        != []
    )


def test_snapshots_handle_missing_and_duplicate_readings(spark, tmp_path, as_if_large):
    # These readings are synthetic.
    rows = add_row_seq(
        [
            make_lab(1, -0.5, "pH", 7.1),
            make_lab(1, -0.5, "pH", 7.2),
            make_chart(1, 0.0, "pH", "7.3"),
            make_chart(1, 10.0, "", ""),
            make_lab(1, 2880.0, "pH", NAN),
            make_lab(2, 1440.0, "pH", None),
            make_lab(None, 1440.0, "pH", 7.4),
            *(make_lab(1, offset, "pH", 7.5) for offset in (None, NAN, INF)),
            make_chart(1, 1440.0, None, "88"),
            {},
        ]
    )
    data = write_tables(tmp_path, train_events=rows + rows[:3])
    snapshots = daily_reading_snapshots(spark, data)
    assert sorted(
        snapshots.select(STAY_ID, "stay_day", "row_seq", "carried").collect()
    ) == [
        (1, -1, 0, False),
        (1, 0, 0, True),
        (1, 0, 2, False),
        (1, 0, 3, False),
        (1, 2, 2, True),
        (1, 2, 3, True),
        (1, 2, 4, False),
        (2, 1, 5, False),
    ]
    assert_matches_sql(snapshots, DAILY_READING_SNAPSHOTS, data)
