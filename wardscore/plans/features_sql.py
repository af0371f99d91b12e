"""DuckDB SQL equivalents of the feature jobs. Unlike the jobs, these rank with windows and join one table per reading."""

from wardscore.clinical.schema import (
    CHARTS,
    ETHNICITY_FLAGS,
    FAMILIES,
    FEATURE_NAMES,
    FEATURE_TYPES,
    RECORD_TYPES,
    SCALED_FEATURES,
    STAY_ID,
    UNSCALED_FEATURES,
)

IS_ADMISSION = "(coalesce(admissionheight, admissionweight) IS NOT NULL OR coalesce(age, ethnicity, gender) IS NOT NULL)"
IS_READABLE_AGE = "(age = '> 89' OR regexp_full_match(age, ' *[0-9]{1,3} *'))"
IS_MEDICATED = "(nursingchartcelltypevalname = 'GCS Total' AND nursingchartvalue = 'Unable to score due to medication')"


def clean_events_sql(events: str) -> str:
    """Return a subquery that replaces NaN and infinite values in the events with null."""
    double_columns = [
        name for name, type_name in RECORD_TYPES.items() if type_name == "double"
    ]
    replacements = ", ".join(
        f"CASE WHEN isfinite({name}) THEN {name} END AS {name}"
        for name in double_columns
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {events})"


def parse_decimal_sql(column: str) -> str:
    """Return an expression that parses a string as a finite double, yielding null if it is invalid."""
    cast_expr = f"TRY_CAST(trim({column}, ' ') AS DOUBLE)"
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({column}, '{pattern}') AND isfinite({cast_expr}) THEN {cast_expr} END"


def record_families_sql(events: str, extra_columns: str = "") -> str:
    """Return a query with one row per event and matching family, setting other families' columns to null."""
    selects = []
    for family in FAMILIES:
        columns = ", ".join(
            (
                name
                if name in (STAY_ID, *family.columns)
                else f"NULL::{type_name} AS {name}"
            )
            for name, type_name in RECORD_TYPES.items()
        )
        condition = " OR ".join(f"{marker} IS NOT NULL" for marker in family.markers)
        selects.append(
            f"SELECT row_seq, '{family.name}' AS family, {columns}{extra_columns} FROM {clean_events_sql(events)} WHERE {condition}"
        )
    return " UNION ALL ".join(selects)


def latest_event_sql(events: str, condition: str, row_id: str = "row_seq") -> str:
    """Return a subquery that selects each stay's latest event matching ``condition``."""
    return f"""(
        SELECT * FROM {clean_events_sql(events)}
        WHERE patientunitstayid IS NOT NULL AND offset_minutes IS NOT NULL AND {condition}
        QUALIFY row_number() OVER (PARTITION BY patientunitstayid ORDER BY offset_minutes DESC, {row_id}) = 1
    )"""


def demographic_features_sql(events: str, row_id: str = "row_seq") -> str:
    flags = ", ".join(
        f"(ethnicity IS NOT DISTINCT FROM '{value}')::INT AS {name}"
        for name, value in ETHNICITY_FLAGS.items()
    )
    return f"""
        SELECT {row_id}, patientunitstayid,
            coalesce(admissionheight, CASE gender WHEN 'Male' THEN 175 WHEN 'Female' THEN 162 END) AS admissionheight,
            coalesce(admissionweight, CASE gender WHEN 'Male' THEN 71.9 WHEN 'Female' THEN 56.5 END) AS admissionweight,
            CASE WHEN age = '> 89' THEN 90 WHEN {IS_READABLE_AGE} THEN TRY_CAST(age AS INT) ELSE 40 END AS age,
            unitvisitnumber, {flags},
            (gender IS NOT DISTINCT FROM 'Female')::INT AS gender_female,
            (gender IS NOT DISTINCT FROM 'Male')::INT AS gender_male
        FROM {clean_events_sql(events)} WHERE {IS_ADMISSION}"""


def capillary_of(events: str, row_id: str = "row_seq") -> str:
    is_result = (
        "coalesce(cellattributevalue NOT IN ('hands', 'feet'), celllabel IS NOT NULL)"
    )
    return f"""
        SELECT patientunitstayid, offset_minutes AS capillary_offset,
            (cellattributevalue IS NOT DISTINCT FROM '< 2 seconds')::INT AS capillary_lt_2s,
            (cellattributevalue IS NOT DISTINCT FROM '> 2 seconds')::INT AS capillary_gt_2s,
            (cellattributevalue IS NOT DISTINCT FROM 'normal')::INT AS capillary_normal,
            (celllabel IS NOT DISTINCT FROM 'Capillary Refill')::INT AS has_capillary
        FROM {latest_event_sql(events, is_result, row_id)}"""


def labs_of(events: str, row_id: str = "row_seq") -> str:
    return f"""
        SELECT patientunitstayid,
            glucose.labresult AS glucose_value, glucose.offset_minutes AS glucose_offset,
            ph.labresult AS ph_value, ph.offset_minutes AS ph_offset,
            (glucose.labmeasurenamesystem IS NOT DISTINCT FROM 'mg/dL')::INT AS glucose_unit_mg_dl,
            (glucose.labname IS NOT NULL)::INT AS has_glucose, (ph.labname IS NOT NULL)::INT AS has_ph
        FROM (
            SELECT DISTINCT patientunitstayid FROM {clean_events_sql(events)}
            WHERE patientunitstayid IS NOT NULL
                AND (coalesce(labname, labmeasurenamesystem) IS NOT NULL OR labresult IS NOT NULL)
        )
        LEFT JOIN {latest_event_sql(events, "labname = 'glucose'", row_id)} glucose USING (patientunitstayid)
        LEFT JOIN {latest_event_sql(events, "labname = 'pH'", row_id)} ph USING (patientunitstayid)"""


def charts_of(events: str, row_id: str = "row_seq") -> str:
    columns = ", ".join(
        f"""max(reading) FILTER (winner = '{chart}') AS {name}_value,
            max(offset_minutes) FILTER (winner = '{chart}') AS {name}_offset,
            (count(*) FILTER (winner = '{chart}'))::INT AS has_{name}"""
        for name, chart in CHARTS.items()
    )
    return f"""
        SELECT patientunitstayid, {columns}
        FROM (
            SELECT *, CASE WHEN {IS_MEDICATED} THEN 0 ELSE {parse_decimal_sql("nursingchartvalue")} END AS reading,
                CASE WHEN offset_minutes IS NOT NULL AND row_number() OVER (
                    PARTITION BY patientunitstayid, nursingchartcelltypevalname
                    ORDER BY offset_minutes DESC NULLS LAST, {row_id}
                ) = 1 THEN nursingchartcelltypevalname END AS winner
            FROM {clean_events_sql(events)}
            WHERE patientunitstayid IS NOT NULL AND coalesce(nursingchartcelltypevalname, nursingchartvalue) IS NOT NULL
        )
        GROUP BY patientunitstayid"""


def join_feature_blocks_sql(
    events: str, row_id: str = "row_seq", readings: str | None = None
) -> str:
    """Return a query that joins the four feature blocks, leaving missing values as null."""
    joins = " ".join(
        f"LEFT JOIN ({build_block_sql(readings or events, row_id)}) USING (patientunitstayid)"
        for build_block_sql in (capillary_of, labs_of, charts_of)
    )
    return f"SELECT * FROM ({demographic_features_sql(events, row_id)}) {joins}"


def stay_features_sql(
    events: str, row_id: str = "row_seq", readings: str | None = None
) -> str:
    imputed_columns = ", ".join(
        f"coalesce({name}, 0)::{type_name} AS {name}"
        for name, type_name in FEATURE_TYPES.items()
    )
    return f"SELECT {row_id}, patientunitstayid, {imputed_columns} FROM ({join_feature_blocks_sql(events, row_id, readings)})"


def unpivot_features_sql(
    features: str, feature_names=FEATURE_NAMES, keep: str = ""
) -> str:
    """Return a subquery that unpivots the feature columns into (``feature``, ``score``) rows."""
    value_exprs = ", ".join(f"{name}::DOUBLE" for name in feature_names)
    return f"(SELECT {keep} unnest({list(feature_names)}) AS feature, unnest([{value_exprs}]) AS score FROM ({features}))"


def feature_moments_sql(features: str) -> str:
    return f"""
        SELECT feature, list_position({list(FEATURE_NAMES)}, feature)::INT AS feature_no, count(score) AS row_count,
            avg(score) AS mean, CASE WHEN min(score) = max(score) THEN 0 ELSE stddev_pop(score) END AS std,
            coalesce(nullif(std, 0), 1) AS divisor
        FROM (SELECT unnest({SCALED_FEATURES}) AS feature)
        LEFT JOIN {unpivot_features_sql(features, SCALED_FEATURES)} USING (feature)
        GROUP BY feature"""


def scaled(features: str, fit_features: str, row_id: str = "row_seq") -> str:
    """Return a query that standardises ``features`` with the moments of ``fit_features``."""
    columns = ", ".join(
        f"({name} - coalesce(means['{name}'], 0)) / divisors['{name}'] AS {name}"
        for name in SCALED_FEATURES
    )
    return f"""
        WITH moments AS MATERIALIZED ({feature_moments_sql(fit_features)})
        SELECT {row_id}, patientunitstayid, {", ".join(UNSCALED_FEATURES)}, {columns}
        FROM (
            SELECT *, (SELECT map(list(feature), list(mean)) FROM moments) AS means,
                (SELECT map(list(feature), list(divisor)) FROM moments) AS divisors
            FROM ({features})
        )"""


def join_labels_sql(features: str, outcomes: str = "train_outcomes") -> str:
    return f"""
        SELECT features.*, outcomes.hospitaldischargestatus
        FROM ({features}) features LEFT JOIN {outcomes} outcomes USING (patientunitstayid)"""


RECORD_FAMILIES = record_families_sql("train_events")
DEMOGRAPHIC_FEATURES = demographic_features_sql("train_events")
CAPILLARY_FEATURES = capillary_of("train_events")
LAB_FEATURES = labs_of("train_events")
NURSING_FEATURES = charts_of("train_events")
STAY_FEATURES = stay_features_sql("train_events")
UNSEEN_FEATURES = stay_features_sql("score_events")
FIRST_DAY_FEATURES = stay_features_sql(
    "train_events", readings="(SELECT * FROM train_events WHERE offset_minutes <= 1440)"
)
FEATURE_MOMENTS = feature_moments_sql(STAY_FEATURES)
FEATURE_MATRIX = join_labels_sql(scaled(STAY_FEATURES, STAY_FEATURES))
SCORING_MATRIX_PER_BATCH = scaled(UNSEEN_FEATURES, UNSEEN_FEATURES)
SCORING_MATRIX_FROZEN = scaled(UNSEEN_FEATURES, STAY_FEATURES)
