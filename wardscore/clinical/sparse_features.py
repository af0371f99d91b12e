"""Sparse features for every category, lab test and chart type in the training data, not only the predefined ones."""

from pyspark.sql import DataFrame

from wardscore.clinical.features import (
    select_admission_rows,
    parse_chart_value,
    clean_admissions,
    outcome_columns,
    build_reading_features,
)
from wardscore.clinical.readings import READING_NUMERIC_VALUE, get_latest_typed_readings
from wardscore.clinical.schema import (
    CAPILLARY,
    CHART_TYPE,
    CHART_VALUE,
    CHARTS,
    FEATURE_BLOCKS,
    LAB,
    NURSING,
    OFFSET,
    ROW_ID,
    STAY_ID,
)
from wardscore.functions.sql import literal, translate
from wardscore.operators.joins import salted_left_join
from wardscore.operators.sparse import (
    assemble_sparse,
    to_sparse_cells,
    one_hot_sparse,
    pivot_sparse,
    build_slot_legend,
)
from wardscore.session import materialize

NUMERIC_FEATURES = (
    "admissionheight",
    "admissionweight",
    "age",
    "unitvisitnumber",
    *FEATURE_BLOCKS[CAPILLARY],
)
CATEGORY_COLUMNS = ("ethnicity", "gender")
TYPE_COLUMNS = {LAB.name: "labname", NURSING.name: CHART_TYPE}

_IS_COMA_SCORE = (
    f"family = '{NURSING.name}' AND category = {literal(CHARTS['gcs_total'])}"
)
_READING_SLOTS = {
    "present": "1",
    "value": f"if({_IS_COMA_SCORE}, {parse_chart_value('gcs_total', CHART_VALUE)}, {READING_NUMERIC_VALUE})",
    "offset": OFFSET,
}


def fit_slot_mapping(events: DataFrame) -> DataFrame:
    """Assign one vector slot per ``NUMERIC_FEATURES`` entry, ethnicity and gender, and three per reading type."""
    slots_by_column = dict.fromkeys(CATEGORY_COLUMNS, ["present"]) | dict.fromkeys(
        TYPE_COLUMNS.values(), list(_READING_SLOTS)
    )
    return build_slot_legend(events, NUMERIC_FEATURES, slots_by_column)


def sparse_features(
    events: DataFrame, slot_mapping: DataFrame, outcomes: DataFrame | None = None
) -> DataFrame:
    """Encode every admission record as an unscaled sparse vector. Features not in ``slot_mapping`` are ignored.

    ``outcomes`` has one row per stay; its label and other columns are left-joined, with nulls for unmatched stays.
    """
    readings = get_latest_typed_readings(events).selectExpr(
        "*",
        f"{translate('family', TYPE_COLUMNS)} AS column_name",
        "reading_type AS category",
    )
    pivoted = pivot_sparse(
        readings, slot_mapping, STAY_ID, list(_READING_SLOTS.values()), "reading_cells"
    )
    admissions = clean_admissions(materialize(select_admission_rows(events)))
    encoded_admissions = one_hot_sparse(
        admissions, slot_mapping, CATEGORY_COLUMNS, ROW_ID
    )
    right_tables = [
        build_reading_features(events, CAPILLARY),
        pivoted,
        *([] if outcomes is None else [outcomes]),
    ]
    joined = salted_left_join(encoded_admissions, right_tables, STAY_ID, ROW_ID)
    cell_exprs = [
        to_sparse_cells(NUMERIC_FEATURES),
        *(f"{column}_cells" for column in CATEGORY_COLUMNS),
        "reading_cells",
    ]
    return assemble_sparse(
        joined,
        cell_exprs,
        slot_mapping.count(),
        [*ROW_ID, STAY_ID, *outcome_columns(outcomes)],
    )
