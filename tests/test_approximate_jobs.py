"""Check that approximate and iterative jobs match brute-force results within their stated tolerances."""

import numpy as np
import pytest

from tests.compare import to_sorted_pandas, run_sql, sigmoid_gradient
from wardscore.clinical.schema import EVENT_TYPES, FEATURE_NAMES, LABEL
from wardscore.plans import (
    audits,
    baselines,
    features_sql,
    readings_sql,
    screening,
    screening_sql,
)


@pytest.fixture(params=["medium_data", "messy_data", "empty_data"])
def data(request):
    return request.getfixturevalue(request.param)


def test_column_profile(spark, data):
    events = run_sql(f"FROM {features_sql.clean_events_sql('train_events')}", data)
    profile = audits.event_column_profile(spark, data).collect()
    assert [row.column_name for row in profile] == list(EVENT_TYPES)
    for row in profile:
        values = [
            value for value in events[row.column_name].to_pylist() if value is not None
        ]
        assert (row.row_count, row.null_count) == (
            events.num_rows,
            events.num_rows - len(values),
        )
        assert row.approx_distinct == pytest.approx(len(set(values)), rel=0.03)
        assert row.max_length == max(
            (len(value) for value in values if isinstance(value, str)), default=None
        )


def test_reading_quantiles(spark, data):
    values_by_type = run_sql(
        f"""SELECT family, reading_type, list(number) AS numbers
            FROM (SELECT *, coalesce(labresult, {features_sql.parse_decimal_sql("nursingchartvalue")}) AS number
                  FROM {readings_sql.all_readings_sql("train_events")})
            WHERE number IS NOT NULL GROUP BY ALL""",
        data,
    )
    expected = {
        (row["family"], row["reading_type"]): np.array(row["numbers"])
        for row in values_by_type.to_pylist()
    }
    summaries = audits.reading_quantiles(spark, data).collect()
    assert sorted(row[:2] for row in summaries) == sorted(expected)
    for row in summaries:
        values = expected[row.family, row.reading_type]
        assert (row.value_count, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for name, quantile in audits.QUANTILES.items():
            assert (values < row[name]).sum() <= (quantile + 0.002) * len(values) + 1
            assert (values <= row[name]).sum() >= (quantile - 0.002) * len(values) - 1


def test_auroc_bounds_contain_exact_value(spark, data):
    exact_by_feature = {
        row["feature"]: row
        for row in run_sql(screening_sql.FEATURE_AUROC, data).to_pylist()
    }
    estimates = screening.feature_auroc_approx(spark, data).collect()
    assert sorted(row.feature for row in estimates) == sorted(FEATURE_NAMES)
    for row in estimates:
        expected = exact_by_feature[row.feature]
        assert (row.deaths, row.survivors) == (
            expected["deaths"],
            expected["survivors"],
        )
        if expected["auroc"] is None:
            assert row[3:] == (None, None, None)
        else:
            assert row.auroc_low - 1e-12 <= expected["auroc"] <= row.auroc_high + 1e-12
            assert row.auroc_high - row.auroc_low <= 0.01
            assert row.auroc == (row.auroc_low + row.auroc_high) / 2


def test_single_feature_sigmoid_fits_minimise_loss(spark, data):
    rows = to_sorted_pandas(
        run_sql(f"FROM ({features_sql.FEATURE_MATRIX}) WHERE {LABEL} IN (0, 1)", data)
    )
    fits = screening.feature_sigmoid_fit(spark, data).collect()
    assert [fit.feature for fit in fits] == list(FEATURE_NAMES)
    if rows.empty:
        assert {fit[1:] for fit in fits} == {(None, None, None)}
        return
    deaths = rows[LABEL].sum()
    targets = np.where(
        rows[LABEL] == 1, (deaths + 1) / (deaths + 2), 1 / (len(rows) - deaths + 2)
    )
    for fit in fits:
        # An extreme outlier makes the optimal slope so steep that the tolerance must allow for floating-point spacing.
        float_spacing = np.spacing(abs(fit.sigmoid_b))
        gradient = sigmoid_gradient(
            rows[LABEL], rows[fit.feature], fit.sigmoid_a, fit.sigmoid_b
        )
        assert np.abs(gradient).max() < 1e-11 + float_spacing
        exponents = fit.sigmoid_a * rows[fit.feature] + fit.sigmoid_b
        losses = targets * np.logaddexp(0, exponents) + (1 - targets) * np.logaddexp(
            0, -exponents
        )
        assert fit.mean_loss == pytest.approx(losses.mean(), abs=1e-9)


def test_coma_scale_probabilities_match_targets_on_average(spark, medium_data):
    rows = to_sorted_pandas(baselines.coma_scale_probabilities(spark, medium_data))
    slope, intercept = np.polyfit(rows.depth, np.log(1 / rows.probability - 1), 1)
    assert slope < 0
    assert (
        np.abs(sigmoid_gradient(rows[LABEL], rows.depth, slope, intercept)).max() < 1e-9
    )
