"""Test feature engineering rules on a few synthetic stays against hand-computed values."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import to_sorted_pandas, to_feature_array, run_sql
from tests.invented import (
    GCS_MEDICATED_TEXT,
    make_admission,
    arrow_table,
    make_chart,
    make_lab,
    add_row_seq,
    make_capillary_refill,
    write_tables,
)
from wardscore.clinical.checked import UnreadableNumbersError
from wardscore.clinical.schema import (
    FAMILIES,
    FEATURE_NAMES,
    LABEL,
    SCALED_FEATURES,
    STAY_ID,
    UNSCALED_FEATURES,
)
from wardscore.plans import (
    feature_steps,
    features,
    features_sql,
    readings,
    readings_sql,
    training,
)
from wardscore.sources.stored import StoredTable
from wardscore.sources.tables import SchemaError

EVENTS = add_row_seq(
    [
        make_admission(
            1, ethnicity="Caucasian", age="> 89", admissionweight=80, unitvisitnumber=1
        ),
        make_admission(
            2,
            gender="Female",
            ethnicity="Asian",
            admissionheight=160,
            unitvisitnumber=2,
        ),
        make_admission(3, gender="Unknown", age="50", unitvisitnumber=1),
        make_capillary_refill(1, 50, "> 2 seconds"),
        make_capillary_refill(1, 90, "hands"),
        make_capillary_refill(2, 5, "normal"),
        make_capillary_refill(2, 15, None),
        make_lab(1, 60, "glucose", 140, "mg/dL"),
        make_lab(1, 60, "glucose", 150, "mg/dL"),
        make_lab(1, -20, "pH", 7.4),
        make_lab(2, 10, "glucose", 90, "mg/dL"),
        make_lab(2, 70, "glucose", None, "mg/dL"),
        make_lab(2, 80, "lactate", 2.0),
        make_chart(1, 10, "GCS Total", "bad text"),
        make_chart(1, 40, "GCS Total", GCS_MEDICATED_TEXT),
        make_chart(2, None, "Heart Rate", "70"),
        make_chart(2, -15, "Heart Rate", "75"),
        make_chart(4, 5, "Heart Rate", "99"),
    ]
)


@pytest.fixture(scope="module")
def ward(tmp_path_factory):
    outcomes = [{STAY_ID: 1, LABEL: 1}, {STAY_ID: 2, LABEL: 0}, {STAY_ID: 4, LABEL: 0}]
    return write_tables(
        tmp_path_factory.mktemp("ward"), train_events=EVENTS, train_outcomes=outcomes
    )


def test_schema_has_21_indicators_followed_by_33_scaled_features():
    assert (len(UNSCALED_FEATURES), len(SCALED_FEATURES)) == (21, 33)
    assert [*UNSCALED_FEATURES, *SCALED_FEATURES] == list(FEATURE_NAMES)


def test_stay_features_match_hand_computed_values(spark, ward):
    rows = features.stay_features(spark, ward).collect()
    assert {
        row[STAY_ID]: {name: row[name] for name in FEATURE_NAMES if row[name] != 0}
        for row in rows
    } == {
        1: {
            **{
                "admissionheight": 175,
                "admissionweight": 80,
                "age": 90,
                "unitvisitnumber": 1,
            },
            **{"gender_male": 1, "ethnicity_caucasian": 1},
            **{"capillary_offset": 50, "capillary_gt_2s": 1, "has_capillary": 1},
            **{
                "glucose_value": 140,
                "glucose_offset": 60,
                "has_glucose": 1,
                "glucose_unit_mg_dl": 1,
            },
            **{
                "ph_value": 7.4,
                "ph_offset": -20,
                "has_ph": 1,
                "gcs_total_offset": 40,
                "has_gcs_total": 1,
            },
        },
        2: {
            **{
                "admissionheight": 160,
                "admissionweight": 56.5,
                "age": 40,
                "unitvisitnumber": 2,
            },
            **{
                "gender_female": 1,
                "ethnicity_asian": 1,
                "capillary_offset": 15,
                "has_capillary": 1,
            },
            **{"glucose_offset": 70, "has_glucose": 1, "glucose_unit_mg_dl": 1},
            **{"heart_rate_value": 75, "heart_rate_offset": -15, "has_heart_rate": 1},
        },
        3: {"age": 50, "unitvisitnumber": 1},
    }


def test_feature_matrix_scales_by_population_stddev_and_overwrites_table(
    spark, ward, tmp_path
):
    features.feature_matrix(spark, ward, str(tmp_path))
    rows = (
        features.feature_matrix(spark, ward, str(tmp_path), strict=True)
        .orderBy(STAY_ID)
        .collect()
    )
    assert [row.age for row in rows] == pytest.approx(
        [1.388730, -0.925820, -0.462910], abs=1e-6
    )
    assert [row.o2_saturation_value for row in rows] == [0, 0, 0]
    assert [row[LABEL] for row in rows] == [1, 0, None]
    assert (
        StoredTable(spark, f"{tmp_path}/feature_matrix")
        .read()
        .orderBy(STAY_ID)
        .collect()
        == rows
    )


def test_strict_mode_reports_unparseable_numbers_and_raises(spark, tmp_path):
    events = add_row_seq(
        [
            make_admission(1, age="7 months"),
            make_chart(1, 1, "Heart Rate", "x"),
            make_chart(1, 2, "Heart Rate", "12d"),
        ]
    )
    data_dir = write_tables(tmp_path / "data", train_events=events)
    with pytest.raises(UnreadableNumbersError, match="2 ages"):
        features.feature_matrix(spark, data_dir, str(tmp_path), strict=True)
    assert sorted(
        map(
            tuple, StoredTable(spark, f"{tmp_path}/unreadable_numbers").read().collect()
        )
    ) == [
        (0, 1, "age", "7 months"),
        (0, 1, "heart_rate_value", "12d"),
    ]
    assert not StoredTable(spark, f"{tmp_path}/feature_matrix").version()


def test_feature_matrix_stays_finite_with_extreme_outlier(spark, tmp_path):
    events = add_row_seq(
        [
            make_admission(1),
            make_admission(2),
            make_chart(1, 1, "Heart Rate", "1e300"),
            make_chart(2, 1, "Heart Rate", "80"),
        ]
    )
    result = to_sorted_pandas(
        features.feature_matrix(spark, write_tables(tmp_path, train_events=events))
    )
    assert list(result.heart_rate_value) == pytest.approx([1, -1])


def test_schema_validation_rejects_missing_columns_and_wrong_types(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    events = arrow_table("train_events", EVENTS).drop_columns(["age", "labresult"])
    pq.write_table(
        events.append_column("labresult", pa.array(["x"] * len(EVENTS))),
        tmp_path / "train_events.parquet",
    )
    with pytest.raises(
        SchemaError,
        match="train_events: age is missing; labresult is string, not double",
    ):
        features.feature_matrix(spark, data_dir)


def test_each_family_is_stored_with_only_its_columns(spark, ward, tmp_path):
    features.split_record_families(spark, ward, str(tmp_path))
    for family, expected_count in zip(FAMILIES, [3, 4, 6, 5]):
        stored_df = StoredTable(spark, f"{tmp_path}/families/{family.name}").read()
        assert (stored_df.columns, stored_df.count()) == (
            ["row_seq", STAY_ID, *family.columns],
            expected_count,
        )


def test_scoring_batch_is_scaled_with_stored_moments(spark, ward, tmp_path):
    features.feature_moments(spark, ward, str(tmp_path))
    scoring_dir = write_tables(
        tmp_path / "later", score_events=add_row_seq([make_admission(9, age="> 89")])
    )
    assert features.scoring_matrix_frozen(
        spark, scoring_dir, str(tmp_path)
    ).first().age == pytest.approx(30 / 21.602469)


def test_training_vector_scaler_is_fit_on_train_split_only(spark, messy_data, tmp_path):
    vectors = to_sorted_pandas(
        features.training_vectors(spark, messy_data, str(tmp_path))
    )
    raw = to_sorted_pandas(
        run_sql(
            features_sql.join_labels_sql(features_sql.STAY_FEATURES)
            + f" WHERE {LABEL} IN (0, 1)",
            messy_data,
        )
    )
    assert (list(vectors.row_seq), list(vectors.label)) == (
        list(raw.row_seq),
        list(raw[LABEL]),
    )
    split_by_stay = {
        row[STAY_ID]: row.side
        for row in training.holdout_split(spark, messy_data).collect()
    }
    assert list(vectors.side) == [
        split_by_stay[stay_id] for stay_id in vectors[STAY_ID]
    ]

    train = to_feature_array(raw)[vectors.side == "train"]
    means = train.mean(axis=0)
    divisors = np.where(np.ptp(train, axis=0) > 0, train.std(axis=0), 1)
    means[:21], divisors[:21] = 0, 1
    np.testing.assert_allclose(
        np.stack(vectors.features),
        (to_feature_array(raw) - means) / divisors,
        atol=1e-9,
    )

    layout = to_sorted_pandas(
        StoredTable(spark, f"{tmp_path}/training_vectors/layout").read(), "feature_no"
    )
    assert list(layout.feature) == list(FEATURE_NAMES)
    np.testing.assert_allclose(layout.divisor, divisors)
    assert StoredTable(
        spark, f"{tmp_path}/training_vectors/train"
    ).read().count() == len(train)


def test_wide_pivot_avoids_column_name_collisions_and_paginates(
    spark, tmp_path, stop_before_publishing
):
    chart_types = ["Heart Rate", "heart rate", "Heart-Rate ", "", "°"]
    events = add_row_seq(
        [make_chart(1, 5, name, str(i)) for i, name in enumerate(chart_types)]
        + [make_chart(2, None, "", "9")]
    )
    data_dir = write_tables(tmp_path, train_events=events)
    readings.nursing_pivot_all_types(spark, data_dir, str(tmp_path), types_per_page=3)

    # A later run interrupted just before its final commit must leave the existing output readable.
    stop_before_publishing("legend", version=2)
    other_dir = write_tables(
        tmp_path / "other", train_events=add_row_seq([make_chart(7, 1, "Pain", "3")])
    )
    with pytest.raises(InterruptedError):
        readings.nursing_pivot_all_types(spark, other_dir, str(tmp_path))

    legend = (
        StoredTable(spark, f"{tmp_path}/nursing_pivot/legend")
        .read()
        .orderBy("type_no")
        .collect()
    )
    assert [entry.chart_type for entry in legend] == chart_types
    assert len({entry.value_column for entry in legend}) == len(chart_types)
    assert [entry.page for entry in legend] == [0, 0, 0, 1, 1]
    for entry in legend:
        page_df = spark.read.parquet(
            f"{tmp_path}/nursing_pivot/{entry.page_folder}"
        ).orderBy(STAY_ID)
        rows = page_df.select(
            entry.value_column, entry.offset_column, entry.flag_column
        ).collect()
        assert rows == [(str(entry.type_no), 5, 1), (None, None, 0)]


def test_dynamic_chart_pivot_matches_sql_chart_arrays(spark, messy_data):
    expected_rows = run_sql(
        readings_sql.NURSING_PIVOT_ALL_TYPES, messy_data
    ).to_pylist()
    pivoted_rows = feature_steps.pivoted_charts(spark, messy_data).collect()
    assert dict(pivoted_rows) == {
        row[STAY_ID]: row["chart_values"] for row in expected_rows
    }
