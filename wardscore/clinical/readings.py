"""Lab and nursing readings of every type, in long format."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wardscore.clinical.schema import (
    CHART_TYPE,
    CHART_VALUE,
    LAB,
    NURSING,
    OFFSET,
    ROW_ID,
    STAY_ID,
)
from wardscore.functions.numbers import finite_or_null, parse_decimal
from wardscore.operators.latest import latest_per_type

READING_TYPE = ("family", "reading_type")
READING_KEY = (STAY_ID, *READING_TYPE)
READING_VALUES = ("labresult", "labmeasurenamesystem", CHART_VALUE)
READING_COLUMNS = (*READING_KEY, OFFSET, *ROW_ID, *READING_VALUES)
READING_NUMERIC_VALUE = f"coalesce(labresult, {parse_decimal(CHART_VALUE)})"


def typed_readings(events: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot events to one row per lab or nursing reading with a non-null type. An event can hold one of each."""
    stack_expr = f"""stack(2,
        '{LAB.name}', labname, {finite_or_null("labresult")}, labmeasurenamesystem, string(NULL),
        '{NURSING.name}', {CHART_TYPE}, double(NULL), string(NULL), {CHART_VALUE}
    ) AS ({", ".join((*READING_TYPE, *READING_VALUES))})"""
    return (
        events.where(f"labname IS NOT NULL OR {CHART_TYPE} IS NOT NULL")
        .selectExpr(STAY_ID, OFFSET, *ROW_ID, *keep, stack_expr)
        .where("reading_type IS NOT NULL")
        .selectExpr(*READING_COLUMNS, *keep)
    )


def get_latest_typed_readings(events: DataFrame) -> DataFrame:
    """Return the latest reading per stay, family and type from a batch or streaming DataFrame."""
    return latest_per_type(
        typed_readings(events), STAY_ID, READING_TYPE, OFFSET, ROW_ID
    )
