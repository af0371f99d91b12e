"""Tests for sparse encoding and pivoting, using synthetic stays."""

from pathlib import Path

from pyspark.ml.linalg import Vectors

from tests.invented import (
    GCS_MEDICATED_TEXT,
    make_admission,
    make_chart,
    make_lab,
    add_row_seq,
    make_capillary_refill,
    write_tables,
)
from wardscore.clinical.schema import CHART_TYPE, CHART_VALUE, EVENT_TYPES, STAY_ID
from wardscore.operators.columns import conform_schema
from wardscore.operators.sparse import to_ml_vectors
from wardscore.plans import categories
from wardscore.sources.stored import StoredTable
from wardscore.sources.tables import create_local_dataframe


def test_slots_match_stored_legend_and_rerun_overwrites_both_tables(
    spark, messy_data, tmp_path
):
    train_events = [
        make_admission(1, ethnicity="Asian"),
        make_lab(1, None, "GCS Total", 2.0),
        make_chart(2, 5, "GCS Total", "9"),
    ]
    score_events = [
        make_admission(3, age="50", gender="Other", ethnicity="Asian"),
        make_capillary_refill(3, 7, "normal"),
    ]
    score_events += [
        make_lab(3, 0, "GCS Total", 1.5),
        make_lab(3, 1, "sodium", 140),
        make_chart(3, 4, "GCS Total", GCS_MEDICATED_TEXT),
    ]
    score_events += [make_admission(None, age="0", gender=None)]
    data_dir = write_tables(
        tmp_path / "in",
        train_events=add_row_seq(train_events),
        score_events=add_row_seq(score_events),
    )
    categories.sparse_feature_store(spark, messy_data, str(tmp_path))

    assert sorted(
        categories.sparse_feature_store(spark, data_dir, str(tmp_path)).collect()
    ) == [
        (
            "score_events",
            0,
            3,
            17,
            [2, 4, 7, 8, 9, 11, 12, 14, 16],
            [50, 7, 1, 1, 1, 1, 1.5, 1, 4],
        ),
        ("score_events", 5, None, 17, [], []),
        ("train_events", 0, 1, 17, [0, 1, 2, 9, 10], [175, 71.9, 40, 1, 1]),
    ]
    legend = sorted(
        StoredTable(spark, f"{tmp_path}/sparse_features/legend").read().collect()
    )
    assert [row.slot for row in legend] == list(range(17))
    assert [legend[slot][1:] for slot in (2, 10, 12, 16)] == [
        ("age", None, "value"),
        ("gender", "Male", "present"),
        ("labname", "GCS Total", "value"),
        (CHART_TYPE, "GCS Total", "offset"),
    ]


def test_storage_scales_with_nonzero_values_at_high_cardinality(spark, tmp_path):
    columns = [
        "id AS row_seq",
        f"id AS {STAY_ID}",
        "1 AS offset_minutes",
        f"'7' AS {CHART_VALUE}",
    ]
    events_df = spark.range(100_000).selectExpr(
        *columns, "string(id) AS ethnicity", f"string(id) AS {CHART_TYPE}"
    )
    conform_schema(events_df, EVENT_TYPES).write.parquet(
        f"{tmp_path}/train_events.parquet"
    )
    conform_schema(events_df.limit(0), EVENT_TYPES).write.parquet(
        f"{tmp_path}/score_events.parquet"
    )

    vectors_df = categories.sparse_feature_store(
        spark, str(tmp_path), f"{tmp_path}/out"
    )
    stats = vectors_df.selectExpr(
        "count(*)", "max(slot_count)", "sum(size(slots))", "count(DISTINCT slots)"
    ).first()
    assert stats == (100_000, 400_009, 500_000, 100_000)
    files = Path(tmp_path, "out", "sparse_features", "vectors").rglob("*.parquet")
    assert sum(file.stat().st_size for file in files) < 12 * 500_000


def test_to_ml_vectors_preserves_exact_values_without_python_udfs(spark):
    rows = [(1, 10**6, [3, 999_999], [0.1 + 0.2, -1e-300]), (2, 10**6, [], [])]
    sparse_df = create_local_dataframe(
        spark,
        rows,
        "id int, slot_count int, slots array<int>, slot_values array<double>",
    )
    vectors_df = to_ml_vectors(sparse_df.repartition(2))
    assert "Python" not in vectors_df._jdf.queryExecution().executedPlan().toString()
    assert dict(vectors_df.collect()) == {
        key: Vectors.sparse(*vector) for key, *vector in rows
    }
