"""Test data skipping: stored table lookups read only files whose min/max range contains a lookup value."""

import random
import re
from datetime import date

import pytest

from wardscore.clinical.feature_store import FeatureStore
from wardscore.clinical.schema import EVENT_TYPES, STAY_ID
from wardscore.operators.columns import conform_schema
from wardscore.sources.stored import StoredTable
from wardscore.sources.tables import create_local_dataframe


def make_lab_events(stays_df, offset):
    """Build one synthetic event per stay that serves as both its admission and a pH lab record."""
    select_exprs = [
        f"id + {offset} * 1000000 AS row_seq",
        f"7 * id AS {STAY_ID}",
        f"{offset} AS offset_minutes",
    ]
    return conform_schema(
        stays_df.selectExpr(*select_exprs, "'Male' AS gender", "'pH' AS labname"),
        EVENT_TYPES,
    )


def test_lookup_of_mostly_recent_stays_reads_under_ten_percent_of_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("wardscore.sources.ranges.ROWS_PER_FILE", 1000)
    store = FeatureStore(spark, str(tmp_path))
    store.load(make_lab_events(spark.range(60_000), offset=1))
    changed_stays = spark.range(59_700, 60_000).union(spark.range(500, 60_000, 30_000))

    for table in (store.features, store.readings):
        matched_df = table.lookup(changed_stays.selectExpr(f"7 * id AS {STAY_ID}"))
        assert (
            matched_df.count(),
            len(matched_df.inputFiles()),
            len(table.read().inputFiles()),
        ) == (302, 3, 60)
    store.commit(store.plan(make_lab_events(changed_stays, offset=2)))
    assert dict(store.features.read().groupBy("ph_offset").count().collect()) == {
        1: 60_000 - 302,
        2: 2 * 302,
    }


def test_skewed_key_spans_files_and_range_filters_are_pushed_down(
    spark, tmp_path, monkeypatch, settings
):
    monkeypatch.setattr("wardscore.sources.ranges.ROWS_PER_FILE", 300)
    settings({"spark.sql.maxMetadataStringLength": 2000})
    table = StoredTable(spark, str(tmp_path))
    table.upsert(
        spark.range(3600).selectExpr("id", "if(id % 3 = 0, 1, id) AS stay"),
        ["id"],
        cluster_by="stay",
    )
    matched_df = table.lookup(create_local_dataframe(spark, [(1,)], "stay int"))
    assert matched_df.count() == 1201 and 4 <= len(matched_df.inputFiles()) <= 5
    plan = matched_df._jdf.queryExecution().executedPlan().toString()
    assert re.search(
        r"PushedFilters: \[.*GreaterThanOrEqual\(stay,1\), LessThanOrEqual\(stay,1\)",
        plan,
    )


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        ("bigint", [None, -(2**63), 2**63 - 1, *range(-20, 20)]),
        (
            "string",
            [None, "", "it's ${x}\\", "é", "Ａ", "\U0001f600", *map(str, range(30))],
        ),
        ("date", [None, *(date(2025, 3, day) for day in range(1, 30))]),
    ],
)
def test_lookup_matches_full_table_filter(
    spark, tmp_path, monkeypatch, request, kind, values
):
    monkeypatch.setattr("wardscore.sources.ranges.ROWS_PER_FILE", 8)
    rng, table, expected = random.Random(1), StoredTable(spark, str(tmp_path)), {}
    for batch_id, batch_size in enumerate([60, 12, 3]):
        changes = [
            (key, values[key % len(values)], batch_id, rng.random() < 0.2)
            for key in rng.sample(range(70), batch_size)
        ]
        changes_df = create_local_dataframe(
            spark, changes, f"key int, place {kind}, number int, gone boolean"
        )
        table.upsert(changes_df, ["key"], deleted="gone", cluster_by="place")
        expected |= {row[0]: row for row in changes}

    active_rows = sorted(row[:3] for row in expected.values() if not row[3])
    for lookup_values in ([], values[:3], rng.sample(values, 5), values):
        matched_df = table.lookup(
            create_local_dataframe(
                spark, [(value,) for value in lookup_values * 2], f"place {kind}"
            )
        )
        assert sorted(matched_df.collect()) == [
            row for row in active_rows if row[1] in lookup_values
        ]
        if len(lookup_values) == 3:
            request.getfixturevalue("as_if_large")
