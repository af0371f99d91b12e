"""Tests for the generic DataFrame operators, using non-clinical data."""

import random
from datetime import UTC, date, datetime

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from tests.compare import pairwise_auroc
from wardscore.operators import cleaning, columns, encoding, latest, metrics
from wardscore.operators.auroc_bounds import auroc_bounds
from wardscore.operators.joins import salted_left_join, lookup_join
from wardscore.operators.ordering import add_running_totals
from wardscore.operators.scaling import Scaler, column_moments, standardize
from wardscore.operators.splits import holdout_split, stratified_folds
from wardscore.operators.vectors import CHUNK_LENGTH, sum_over_rows
from wardscore.sources.tables import create_local_dataframe

NAN = float("nan")


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_drop_by_position_handles_duplicate_column_names(spark):
    df = columns.drop_by_position(
        spark.range(1).selectExpr("1 AS a", "2 AS `b.c`", "3 AS a"), [0]
    )
    assert df.first().asDict() == {"b.c": 2, "a": 3}


def test_conform_schema_reorders_casts_adds_and_drops_columns(spark):
    df = spark.range(1).selectExpr("1 AS a", "2 AS extra", "'x' AS id")
    conformed_df = columns.conform_schema(
        df, {"id": None, "b": "int", "a": "double"}, default=0
    )
    assert (conformed_df.dtypes, collect_sorted_rows(conformed_df)) == (
        [("id", "string"), ("b", "int"), ("a", "double")],
        [("x", 0, 1)],
    )


def test_exclude_values_keeps_nulls(spark):
    df = create_local_dataframe(spark, [("a",), ("b",), (None,)], "v string")
    assert collect_sorted_rows(cleaning.exclude_values(df, "v", ["a"])) == [
        ("b",),
        (None,),
    ]


def test_strict_cast_error_reports_column_and_value(spark):
    df = create_local_dataframe(
        spark, [("12.0", None), ("7", "12d")], "id string, amount string"
    )
    lenient_df = cleaning.cast_columns(
        df, {"id": "int", "amount": "double"}, strict=False
    )
    assert collect_sorted_rows(lenient_df) == [(12, None), (7, None)]
    with pytest.raises(
        SparkRuntimeException, match="amount cannot be read as double: 12d"
    ):
        cleaning.cast_columns(df, {"id": "int", "amount": "double"}).collect()


@pytest.mark.parametrize(
    ("type_name", "earlier", "later"),
    [
        ("double", -0.5, 0.0),
        ("bigint", -(2**63), 2**63 - 1),
        ("date", date(1960, 1, 1), date(2024, 1, 1)),
        (
            "timestamp",
            datetime(2024, 1, 1, tzinfo=UTC),
            datetime(2024, 1, 1, 0, 0, 0, 1, tzinfo=UTC),
        ),
        ("timestamp_ntz", datetime(2024, 1, 1), datetime(2024, 1, 1, 0, 0, 0, 1)),
    ],
)
def test_latest_per_entity_keeps_entire_row_and_breaks_ties_by_lowest_sequence(
    spark, type_name, earlier, later
):
    rows = [
        (1, earlier, 0, "old"),
        (1, later, 2, "tied"),
        (1, later, 1, None),
        (2, None, 3, ""),
        (None, later, 4, ""),
    ]
    df = create_local_dataframe(
        spark, rows, f"key int, at {type_name}, seq int, note string"
    ).repartition(3)
    assert collect_sorted_rows(
        latest.latest_per_entity(df, ["key"], "at", ["seq"]).drop("at")
    ) == [(1, 1, None)]


def test_dynamic_pivot_orders_types_by_first_occurrence(spark):
    rows = [
        (1, "b", 1.0, 0, "x"),
        (1, "B", NAN, 1, "y"),
        (2, "a", 1.0, 2, "z"),
        (3, None, 1.0, 3, "w"),
    ]
    df = create_local_dataframe(
        spark, rows, "key int, kind string, at double, seq int, note string"
    )
    pivot_df, legend_df = latest.pivot_dynamic(
        df, "key", "kind", ["note"], "at", ["seq"]
    )
    assert collect_sorted_rows(legend_df) == [(0, "b"), (1, "B"), (2, "a")]
    notes_df = pivot_df.select("key", "cells.note")
    assert collect_sorted_rows(notes_df) == [
        (1, ["x", None, None]),
        (2, [None, None, "z"]),
        (3, [None, None, None]),
    ]


def test_one_hot_learns_sorted_categories(spark):
    df = create_local_dataframe(spark, [("b",), ("B",), (None,)], "v string")
    encoded_df = encoding.one_hot_encode(df, "v")
    assert encoded_df.columns == ["v", "v_index", "v_flags"]
    assert collect_sorted_rows(encoded_df) == [
        ("B", 0, [1, 0]),
        ("b", 1, [0, 1]),
        (None, None, [0, 0]),
    ]
    assert collect_sorted_rows(
        encoding.build_category_legend(df, ["v"]).select("category", "position")
    ) == [("B", 0), ("b", 1)]


def test_pivot_and_one_hot_handle_high_cardinality(spark):
    df = spark.range(1500).selectExpr(
        "id", "id % 2 AS key", "format_string('kind %04d', id) AS kind", "1D AS at"
    )
    pivot_df, legend_df = latest.pivot_dynamic(df, "key", "kind", ["id"], "at", ["id"])
    assert sorted(legend_df.collect()) == [(i, f"kind {i:04d}") for i in range(1500)]
    expected = [
        (key, [i if i % 2 == key else None for i in range(1500)]) for key in (0, 1)
    ]
    assert collect_sorted_rows(pivot_df.select("key", "cells.id")) == expected
    flags = encoding.one_hot_encode(df, "kind").orderBy("id").toArrow()["kind_flags"]
    np.testing.assert_array_equal(np.stack(flags.to_numpy()), np.eye(1500))


@pytest.mark.parametrize("max_broadcast_bytes", [0, 10**6])
def test_lookup_join_respects_broadcast_threshold(
    spark, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(
        "wardscore.operators.joins.MAX_BROADCAST_BYTES", max_broadcast_bytes
    )
    df = spark.range(200).selectExpr("id", "nullif(id % 4, 3) AS key")
    lookup_df = create_local_dataframe(
        spark, [(0, "a"), (1, "b"), (None, "never")], "key bigint, name string"
    )
    joined_df = lookup_join(df, lookup_df, "key", ["id"])
    assert (
        "Broadcast" in joined_df._jdf.queryExecution().executedPlan().toString()
    ) == bool(max_broadcast_bytes)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup_df, "key", "left").select("id", "key", "name")
    )


def test_salted_left_join_matches_unsalted_left_joins(spark, as_if_large):
    skewed_df = spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, 0, nullif(id % 50, 7)) AS key"
    )
    unique_keys_df = spark.range(0, 60, 2).selectExpr("id AS key", "id * 2 AS a")
    duplicate_keys_df = spark.range(20).selectExpr("id DIV 2 AS key", "id AS b")
    expected_df = (
        skewed_df.join(unique_keys_df, "key", "left")
        .join(duplicate_keys_df, "key", "left")
        .select("id", "key", "a", "b")
    )
    assert collect_sorted_rows(
        salted_left_join(skewed_df, [unique_keys_df, duplicate_keys_df], "key", ["id"])
    ) == collect_sorted_rows(expected_df)


def test_running_totals_match_window_functions(spark, as_if_large, monkeypatch):
    monkeypatch.setattr("wardscore.operators.ordering.ROWS_PER_SLICE", 64)
    df = spark.range(5000).selectExpr(
        "if(id % 3 = 0, NULL, id % 7) AS grp", "hex(xxhash64(id)) AS at", "id % 5 AS n"
    )
    expected_df = df.selectExpr(
        "*",
        "sum(n) OVER (PARTITION BY grp ORDER BY at) - n",
        "sum(n) OVER (PARTITION BY grp)",
    )
    assert collect_sorted_rows(
        add_running_totals(df, ["grp"], ["at"], ["n"])
    ) == collect_sorted_rows(expected_df)


def test_standardize_uses_population_stddev_and_zeroes_constant_columns(spark):
    df = create_local_dataframe(
        spark, [(1, 0.1), (2, 0.1), (3, 0.1)], "a int, b double"
    ).repartition(5)
    scaled_rows = standardize(df, Scaler.fit(df, ["a", "b"])).orderBy("a").collect()
    assert [row.a for row in scaled_rows] == pytest.approx(
        [-1.224745, 0, 1.224745], abs=1e-6
    )
    assert [row.b for row in scaled_rows] == [0, 0, 0]


def test_column_moments_ignore_nulls_and_are_numerically_stable(spark):
    df = create_local_dataframe(
        spark,
        [(1e9 + 1, 1e308), (1e9 + 3, 1.5e308), (None, None)],
        "close double, huge double",
    )
    close_stats, huge_stats = (
        column_moments(df, ["close", "huge"])
        .orderBy("position")
        .select("row_count", "mean", "std")
        .collect()
    )
    assert close_stats == (2, 1e9 + 2, 1)
    assert huge_stats == pytest.approx((2, 1.25e308, 0.25e308))


@pytest.mark.parametrize(
    ("count", "fraction", "trained"),
    [(1, 0.8, 0), (5, 0.8, 4), (1009, 0.8, 807), (100, 0.29, 29)],
)
def test_holdout_split_has_exact_train_size(spark, count, fraction, trained):
    assert (
        holdout_split(spark.range(count), "id", fraction)
        .where("side = 'train'")
        .count()
        == trained
    )


def test_holdout_split_depends_on_seed_but_not_partitioning(spark, as_if_large):
    baseline = collect_sorted_rows(
        holdout_split(spark.range(500, numPartitions=1), "id")
    )
    assert (
        collect_sorted_rows(
            holdout_split(spark.range(499, -1, -1, numPartitions=7), "id")
        )
        == baseline
    )
    assert (
        collect_sorted_rows(holdout_split(spark.range(500), "id", seed=43)) != baseline
    )


def test_stratified_folds_are_contiguous_with_larger_folds_first(spark, as_if_large):
    df = spark.range(15).selectExpr("id", "int(id % 5 = 0) AS rare")
    folds = stratified_folds(df, ["rare"], ["id"]).orderBy("rare", "id").collect()
    assert [row.fold for row in folds] == [0, 0, 0, 1, 1, 1, 2, 2, 3, 3, 4, 4] + [
        0,
        1,
        2,
    ]


def test_auroc_gives_ties_half_credit(spark):
    df = create_local_dataframe(
        spark,
        [(0, 0.1), (0, 0.2), (0, 0.4), (1, 0.35), (1, 0.4), (1, 0.8)],
        "label int, score double",
    )
    assert metrics.auroc(df, "label", "score").first() == pytest.approx((3, 3, 7.5 / 9))
    assert metrics.auroc(df.where("label = 1"), "label", "score").first() == (
        3,
        0,
        None,
    )


def test_auroc_handles_groups_spanning_batches_and_partitions(
    spark, as_if_large, settings
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    rng = random.Random(1)
    groups = [("a", 1), ("a", None), (None, 1), (None, None)]
    rows = [
        (*rng.choice(groups), rng.randrange(2), float(rng.randrange(60)))
        for _ in range(600)
    ]
    df = create_local_dataframe(
        spark, rows, "shop string, year int, label int, score double"
    )
    expected = {
        group: pairwise_auroc(
            *np.array([row[2:] for row in rows if row[:2] == group]).T
        )
        for group in groups
    }
    auroc_rows = metrics.auroc(df, "label", "score", ["shop", "year"]).collect()
    assert {(row.shop, row.year): row.auroc for row in auroc_rows} == pytest.approx(
        expected, abs=1e-12
    )
    assert metrics.auroc(df.where("label = 2"), "label", "score").collect() == [
        (0, 0, None)
    ]


def test_auroc_and_bounds_handle_outliers_and_many_ties(spark, as_if_large):
    rng = random.Random(0)
    labels = [int(rng.random() < 0.4) for _ in range(6000)]
    scores = [
        rng.choice(
            [0.0, -0.0, 1e300, rng.gauss(label, 1), 5 + 1e-9 * rng.gauss(label, 1)]
        )
        for label in labels
    ]
    df = create_local_dataframe(
        spark, list(zip(labels, scores)), "label int, score double"
    )
    exact_auroc = pairwise_auroc(labels, scores)
    bounds = auroc_bounds(df, "label", ["score"]).first()
    assert metrics.auroc(df, "label", "score").first().auroc == pytest.approx(
        exact_auroc, abs=1e-12
    )
    assert bounds.auroc_low < exact_auroc < bounds.auroc_high < bounds.auroc_low + 0.01


@pytest.mark.parametrize("max_collected_bytes", [0, 10**9])
def test_sum_over_rows_is_correct_with_driver_or_executor_merge(
    spark, max_collected_bytes
):
    def add_batch(batch, sums):
        sums[0] += batch.num_rows
        sums[1] += batch["id"].to_numpy().sum() * np.arange(CHUNK_LENGTH + 5)

    df = spark.range(50, numPartitions=70)
    counts, weighted_sums = sum_over_rows(
        df, add_batch, [(2, 2), (CHUNK_LENGTH + 5,)], max_collected_bytes
    )
    assert counts.tolist() == [[50, 50], [50, 50]]
    np.testing.assert_array_equal(
        weighted_sums, sum(range(50)) * np.arange(CHUNK_LENGTH + 5)
    )
