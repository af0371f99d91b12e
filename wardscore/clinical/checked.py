"""Feature generation with a validation report of values that could not be parsed as numbers."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from wardscore.clinical.features import (
    parse_chart_value,
    decode_ages,
    fill_features,
    outcome_columns,
    build_nullable_features,
)
from wardscore.clinical.schema import (
    CHART_NAMES,
    CHART_TYPE,
    CHART_VALUE,
    CHARTS,
    ROW_ID,
    STAY_ID,
)
from wardscore.functions.numbers import parse_decimal
from wardscore.functions.sql import literal, literals
from wardscore.operators.columns import append_columns
from wardscore.session import materialize_by_row_count, materialize
from wardscore.sources.stored import store

log = logging.getLogger(__name__)

IS_UNREADABLE_CHART_VALUE = f"""
    {CHART_TYPE} IN ({literals(CHART_NAMES)}) AND {CHART_VALUE} IS NOT NULL AND if(
        {CHART_TYPE} = {literal(CHARTS["gcs_total"])},
        {parse_chart_value("gcs_total", CHART_VALUE)},
        {parse_decimal(CHART_VALUE)}
    ) IS NULL"""


class UnreadableNumbersError(ValueError):
    """Raised in strict mode when an age or a latest chart value cannot be parsed as a number."""


def find_unreadable_entries(
    events: DataFrame, id_columns: Sequence[str] = ROW_ID
) -> DataFrame:
    """Return all unparseable ages and chart values, including those that are not the latest for their stay."""
    unpivot_expr = f"""stack(2,
        'age', if(age IS NULL, age_text, NULL),
        {literal(CHART_VALUE)}, if({IS_UNREADABLE_CHART_VALUE}, {CHART_VALUE}, NULL)
    ) AS (column_name, raw_text)"""
    parse_errors = (
        decode_ages(events)
        .selectExpr(*id_columns, STAY_ID, unpivot_expr)
        .where("raw_text IS NOT NULL")
    )
    return parse_errors.select(*id_columns, "column_name", STAY_ID, "raw_text")


def build_validated_features(
    events: DataFrame,
    report_path: str,
    id_columns: Sequence[str] = ROW_ID,
    outcomes: DataFrame | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build and materialize the features, and write a report of the unparseable ages and chart values affecting them.

    The report is computed in the same pass as the features. If ``strict`` is set, a non-empty report fails the job.
    """
    source_columns = {"age": ("observed.age", "age_text")}
    source_columns |= {
        f"{name}_value": (f"{name}_value", f"{name}.text") for name in CHARTS
    }
    unparsed_sql = ", ".join(
        f"if({parsed_column} IS NULL, {raw_column}, NULL)"
        for parsed_column, raw_column in source_columns.values()
    )
    nullable_features = append_columns(
        build_nullable_features(events, id_columns, outcomes),
        {"unreadable": f"array({unparsed_sql})"},
    )
    imputed_features = fill_features(
        nullable_features,
        [*id_columns, STAY_ID],
        [*outcome_columns(outcomes), "unreadable"],
    )
    features = materialize(materialize_by_row_count(imputed_features, events))

    report = (
        features.selectExpr(
            *id_columns, STAY_ID, "posexplode(unreadable) AS (place, raw_text)"
        )
        .where("raw_text IS NOT NULL")
        .selectExpr(
            *id_columns,
            STAY_ID,
            f"array({literals(source_columns)})[place] AS feature",
            "raw_text",
        )
    )
    error_count = store(report, report_path).count()
    if error_count:
        message = f"{error_count} ages or latest chart values are not numbers; see {report_path}"
        if strict:
            raise UnreadableNumbersError(message)
        log.warning(message)
    return features.drop("unreadable")
