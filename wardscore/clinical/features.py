"""Build the 54 features of each admission record from the sparse event table.

``row_id`` names the columns that identify an event and break ties between equal offsets, smallest first:
``row_seq`` for tables, or file name and line number for CSV input.

For large tables, features are materialized eagerly, with a shuffle partition count that scales with the event count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wardscore.clinical.schema import (
    BODY_DEFAULTS,
    CAPILLARY,
    CAPILLARY_LABEL,
    CAPILLARY_SITES,
    CAPILLARY_RESULTS,
    CHART_TYPE,
    CHART_VALUE,
    CHARTS,
    DEFAULT_AGE,
    DEMOGRAPHIC,
    ETHNICITY_FLAGS,
    FEATURE_BLOCKS,
    FEATURE_NAMES,
    FEATURE_TYPES,
    GCS_SENTINELS,
    GENDER_FLAGS,
    GLUCOSE_UNIT,
    LAB,
    LABS,
    MEASUREMENTS,
    MINUTES_PER_DAY,
    NURSING,
    OFFSET,
    PRESENCE_FLAGS,
    READING_FAMILIES,
    ROW_ID,
    STAY_ID,
    TOP_CODED_AGES,
)
from wardscore.functions.numbers import is_finite, parse_decimal
from wardscore.functions.sql import flag, ident, literal, translate
from wardscore.operators.cleaning import (
    decode_top_coded,
    impute_by_group,
    impute_constant,
    is_none_of,
    zero_fill,
)
from wardscore.operators.columns import append_columns, conform_schema, project
from wardscore.operators.encoding import one_hot_encode, add_presence_flags
from wardscore.operators.families import RecordFamily, has_any_marker, select_family
from wardscore.operators.joins import salted_left_join
from wardscore.operators.latest import pivot_fixed
from wardscore.operators.periods import forward_fill_pivot
from wardscore.session import materialize_by_row_count, materialize

READING_KINDS = {name: index for index, name in enumerate(("capillary", *MEASUREMENTS))}
STAY_DAY = f"floor({OFFSET} / {MINUTES_PER_DAY})"
RECORDED_TYPE_COUNT = " + ".join(PRESENCE_FLAGS)
_UNUSED_KIND = "-1"


def select_admission_rows(
    events: DataFrame, row_id: Sequence[str] = ROW_ID
) -> DataFrame:
    """Return the raw demographic rows. Duplicate and null stay ids are kept."""
    return select_family(
        events, DEMOGRAPHIC.markers, [*row_id, STAY_ID, *DEMOGRAPHIC.columns]
    )


def decode_ages(df: DataFrame) -> DataFrame:
    """Parse ``age`` as whole years, or null if it is invalid, and keep the raw string as ``age_text``."""
    return decode_top_coded(
        append_columns(df, {"age_text": "age"}), "age", TOP_CODED_AGES, max_digits=3
    )


def clean_admissions(events: DataFrame, row_id: Sequence[str] = ROW_ID) -> DataFrame:
    """Impute and encode the demographic rows. The struct ``observed`` keeps the values before imputation."""
    decoded = decode_ages(select_admission_rows(events, row_id))
    with_observed = append_columns(
        decoded, {"observed": "struct(admissionheight, admissionweight, age)"}
    )
    imputed = impute_constant(
        impute_by_group(with_observed, "gender", BODY_DEFAULTS), {"age": DEFAULT_AGE}
    )
    return one_hot_encode(
        one_hot_encode(imputed, "ethnicity", ETHNICITY_FLAGS), "gender", GENDER_FLAGS
    )


def get_latest_by_stay(
    events: DataFrame,
    row_id: Sequence[str] = ROW_ID,
    families: Sequence[RecordFamily] = READING_FAMILIES,
    within: Sequence[str] = (),
    all_stays: bool = False,
) -> DataFrame:
    """Return each stay's latest reading of every kind, as one struct column per ``READING_KINDS`` entry.

    All ``families`` share one scan and one shuffle. A reading is a ``number`` or a ``text`` with a ``qualifier``
    (its unit or label). Text parsing is deferred so that it only runs on the latest readings. Ineligible rows are
    filtered out before the sort, unless ``all_stays`` is set to keep the stays that have only such rows.
    """
    is_refill = f"{has_any_marker(events, CAPILLARY.markers)} AND {is_none_of('cellattributevalue', CAPILLARY_SITES)}"
    family_exprs = {
        CAPILLARY: (
            f"if({is_refill}, {READING_KINDS['capillary']}, NULL)",
            "NULL",
            "cellattributevalue",
            "celllabel",
        ),
        LAB: (
            _reading_kind_expr(events, LAB, "labname", LABS),
            "labresult",
            "NULL",
            "labmeasurenamesystem",
        ),
        NURSING: (
            _reading_kind_expr(events, NURSING, CHART_TYPE, CHARTS),
            "NULL",
            CHART_VALUE,
            "NULL",
        ),
    }
    stack_args = ", ".join(
        "{}, double({}), string({}), string({})".format(*family_exprs[family])
        for family in families
    )
    markers = [marker for family in families for marker in family.markers]
    common_columns = [STAY_ID, *within, OFFSET, *row_id]
    readings = (
        select_family(events, markers, [*common_columns, *markers])
        .selectExpr(
            *map(ident, common_columns),
            f"stack({len(families)}, {stack_args}) AS (kind, number, text, qualifier)",
        )
        .where(
            "kind IS NOT NULL"
            if all_stays
            else f"kind != {_UNUSED_KIND} AND {OFFSET} IS NOT NULL"
        )
    )
    value_columns = ["number", "text", "qualifier"]
    return pivot_fixed(
        readings,
        [STAY_ID, *within],
        "kind",
        READING_KINDS,
        value_columns,
        OFFSET,
        row_id,
    )


def decode_readings(latest_readings: DataFrame) -> DataFrame:
    """Add capillary, lab and nursing features to :func:`get_latest_by_stay` output. Missing values stay null."""
    features = {f"{name}_offset": f"{name}.{OFFSET}" for name in READING_KINDS}
    features |= {
        name: flag(f"capillary.text = {literal(result)}")
        for name, result in CAPILLARY_RESULTS.items()
    }
    features["has_capillary"] = flag(
        f"capillary.qualifier = {literal(CAPILLARY_LABEL)}"
    )
    features |= {f"{name}_value": f"{name}.number" for name in LABS}
    features["glucose_unit_mg_dl"] = flag(
        f"glucose.qualifier = {literal(GLUCOSE_UNIT)}"
    )
    features |= {
        f"{name}_value": parse_chart_value(name, f"{name}.text") for name in CHARTS
    }
    return add_presence_flags(append_columns(latest_readings, features), MEASUREMENTS)


def parse_chart_value(chart: str, text: str) -> str:
    """Return an expression that parses a value of one of ``CHARTS`` as a number, or null if it is invalid."""
    return parse_decimal(
        translate(text, GCS_SENTINELS if chart == "gcs_total" else {}, otherwise=text)
    )


def build_reading_features(
    events: DataFrame, family: RecordFamily, row_id: Sequence[str] = ROW_ID
) -> DataFrame:
    """Return one reading family's features for each stay that has a row in that family."""
    latest_readings = get_latest_by_stay(events, row_id, [family], all_stays=True)
    return materialize_by_row_count(
        project(decode_readings(latest_readings), [STAY_ID, *FEATURE_BLOCKS[family]]),
        events,
    )


def build_nullable_features(
    events: DataFrame,
    row_id: Sequence[str] = ROW_ID,
    outcomes: DataFrame | None = None,
    until_minute: float | None = None,
) -> DataFrame:
    """Join readings and outcomes to the admission records, preserving nulls and raw values.

    Audits use the raw values; Catalyst prunes them from every plan that does not. Callers should therefore select
    their columns before calling :func:`~wardscore.session.materialize_by_row_count`.
    """
    readings = (
        events
        if until_minute is None
        else events.where(f"{OFFSET} <= {literal(until_minute)}")
    )
    right_tables = [decode_readings(get_latest_by_stay(readings, row_id))]
    if outcomes is not None:
        right_tables.append(outcomes)
    return salted_left_join(
        _materialize_admissions(events, row_id), right_tables, STAY_ID, row_id
    )


def fill_features(
    nullable_features: DataFrame,
    leading_columns: Sequence[str],
    trailing_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the 54 zero-filled features in model order, between ``leading_columns`` and ``trailing_columns``."""
    column_types = {
        **dict.fromkeys(leading_columns),
        **FEATURE_TYPES,
        **dict.fromkeys(trailing_columns),
    }
    return zero_fill(conform_schema(nullable_features, column_types), FEATURE_NAMES)


def build_features(
    events: DataFrame,
    row_id: Sequence[str] = ROW_ID,
    outcomes: DataFrame | None = None,
    until_minute: float | None = None,
) -> DataFrame:
    """Return ``row_id``, the stay id and the 54 unscaled features of every demographic row.

    ``outcomes`` has one row per stay; its label and other columns are left-joined, with nulls for unmatched stays.
    Readings after ``until_minute`` are excluded.
    """
    nullable_features = build_nullable_features(events, row_id, outcomes, until_minute)
    return materialize_by_row_count(
        fill_features(nullable_features, [*row_id, STAY_ID], outcome_columns(outcomes)),
        events,
    )


def outcome_columns(outcomes: DataFrame | None) -> list[str]:
    """List the columns of ``outcomes`` other than the join key."""
    return (
        []
        if outcomes is None
        else [name for name in outcomes.columns if name != STAY_ID]
    )


def build_daily_features(
    events: DataFrame, row_id: Sequence[str] = ROW_ID
) -> DataFrame:
    """Return the features of every demographic row as of the end of each ``stay_day``.

    Only days on which a stay has an event are included. Events are aggregated to one row per day before
    readings are forward-filled, so each event is read once and not once per later day.
    """
    events_with_day = append_columns(
        events.where(f"{STAY_ID} IS NOT NULL AND {is_finite(OFFSET)}"),
        {"stay_day": STAY_DAY},
    )
    stay_days = project(events_with_day, [STAY_ID, "stay_day"]).distinct()
    daily_readings = stay_days.join(
        get_latest_by_stay(events_with_day, row_id, within=["stay_day"]),
        [STAY_ID, "stay_day"],
        "left",
    )
    forward_filled = decode_readings(
        forward_fill_pivot(daily_readings, STAY_ID, "stay_day")
    )
    joined = salted_left_join(
        _materialize_admissions(events, row_id), [forward_filled], STAY_ID, row_id
    )
    features = fill_features(
        joined.where("stay_day IS NOT NULL"), [*row_id, STAY_ID, "stay_day"]
    )
    return materialize_by_row_count(features, events)


def _materialize_admissions(events: DataFrame, row_id: Sequence[str]) -> DataFrame:
    """Materialize and clean the admission rows. The join reads them twice, so this avoids rescanning all events."""
    return clean_admissions(materialize(select_admission_rows(events, row_id)), row_id)


def _reading_kind_expr(
    events: DataFrame, family: RecordFamily, column: str, categories: dict[str, str]
) -> str:
    kind_by_category = {
        category: READING_KINDS[name] for name, category in categories.items()
    }
    return f"if({has_any_marker(events, family.markers)}, {translate(column, kind_by_category, otherwise=_UNUSED_KIND)}, NULL)"
