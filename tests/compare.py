"""Helpers for comparing Spark and DuckDB results, plus brute-force references for logic SQL cannot express."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from wardscore.clinical.schema import FEATURE_NAMES


def run_sql(sql: str, data_dir: str, **tables: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        for name, table in tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(sql))


def assert_same_table(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that two tables have the same columns, types and rows, ignoring row order."""
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _is_close(actual_row[name], expected_row[name], tolerance)
        }
        assert not mismatches, f"{mismatches} in {actual_row}"


def assert_matches_sql(df, sql: str, data_dir: str) -> None:
    assert_same_table(df.toArrow(), run_sql(sql, data_dir))


def to_sorted_pandas(df, *sort_columns):
    """Convert a Spark DataFrame or Arrow table to a sorted pandas DataFrame."""
    table = df if isinstance(df, pa.Table) else df.toArrow()
    return table.sort_by(
        [(name, "ascending") for name in sort_columns or ["row_seq"]]
    ).to_pandas()


def to_feature_array(features) -> np.ndarray:
    return features[list(FEATURE_NAMES)].to_numpy(float)


def pairwise_auroc(labels, scores) -> float | None:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0]
    return float((np.sign(score_diffs).mean() + 1) / 2) if score_diffs.size else None


def exact_kernel(
    left: np.ndarray, right: np.ndarray, gamma: float = 0.01
) -> np.ndarray:
    return np.array(
        [np.exp(-gamma * np.square(right - row).sum(axis=1)) for row in left]
    )


def fit_exact_svm(
    kernel: np.ndarray, labels, c: float = 10.0
) -> tuple[np.ndarray, float]:
    """Solve the SVM dual problem with SMO on the full kernel matrix, and return the weights and intercept."""
    signs = 2.0 * np.asarray(labels) - 1
    weights = np.zeros(len(signs))
    gradient = signs.copy()
    lower_bounds = np.minimum(0, c * signs)
    upper_bounds = np.maximum(0, c * signs)
    while True:
        i_up = np.argmax(np.where(weights < upper_bounds, gradient, -np.inf))
        i_low = np.argmin(np.where(weights > lower_bounds, gradient, np.inf))
        if gradient[i_up] - gradient[i_low] < 1e-3:
            return weights, (gradient[i_up] + gradient[i_low]) / 2
        unclipped_step = (gradient[i_up] - gradient[i_low]) / max(
            2 - 2 * kernel[i_up, i_low], 1e-12
        )
        step = min(
            unclipped_step,
            upper_bounds[i_up] - weights[i_up],
            weights[i_low] - lower_bounds[i_low],
        )
        weights[i_up] += step
        weights[i_low] -= step
        gradient -= step * (kernel[i_up] - kernel[i_low])


def reference_probabilities(model, features, scale: bool = True) -> np.ndarray:
    """Compute probabilities for a pandas DataFrame of features directly from the model's formula."""
    rows = to_feature_array(features)
    classifier = model.classifier
    if scale:
        rows = rows - [model.scaler.means.get(name, 0) for name in FEATURE_NAMES]
        rows = rows / [model.scaler.divisors.get(name, 1) for name in FEATURE_NAMES]
    margins = (
        exact_kernel(rows, classifier.landmarks, classifier.candidate.gamma)
        @ classifier.weights
    )
    return 1 / (
        1 + np.exp(model.sigmoid.a * (margins + classifier.intercept) + model.sigmoid.b)
    )


def sigmoid_gradient(labels, scores, a: float, b: float) -> np.ndarray:
    """Return the gradient of the mean cross-entropy against smoothed targets, which is 0 at the optimal fit."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, float)
    n_positive = (labels == 1).sum()
    n_negative = (labels == 0).sum()
    errors = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    errors = errors - np.exp(-np.logaddexp(0, a * scores + b))
    return np.array([(errors * scores).mean(), errors.mean()])


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"array<{format_type(data_type.value_type)}>"
        return (
            "instant"
            if pa.types.is_timestamp(data_type) and data_type.tz
            else str(data_type)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[dict]:
    float_columns = [
        name for name, type_name in _column_types(table) if "double" in type_name
    ]

    def sort_key(row: dict) -> tuple:
        value_reprs = [
            str(value.timestamp()) if getattr(value, "tzinfo", None) else repr(value)
            for value in row.values()
        ]
        return [
            text for name, text in zip(row, value_reprs) if name not in float_columns
        ], [_to_sort_key(row[name]) for name in float_columns]

    return sorted(table.to_pylist(), key=sort_key)


def _to_sort_key(value) -> str:
    return (
        f"{value + 0.0:.6g}"
        if isinstance(value, float)
        else str(value and list(map(_to_sort_key, value)))
    )


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected)
        )
    return actual == expected
