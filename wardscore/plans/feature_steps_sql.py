"""DuckDB SQL equivalents of the individual feature engineering steps."""

from wardscore.clinical.schema import (
    CHARTS,
    DEMOGRAPHIC,
    ETHNICITY_FLAGS,
    FEATURE_BLOCKS,
    FEATURE_NAMES,
    FEATURE_TYPES,
    INDICATORS,
    RECORD_TYPES,
    SCALED_FEATURES,
    UNSCALED_FEATURES,
)
from wardscore.plans.features_sql import (
    DEMOGRAPHIC_FEATURES,
    IS_ADMISSION,
    IS_MEDICATED,
    IS_READABLE_AGE,
    NURSING_FEATURES,
    RECORD_FAMILIES,
    STAY_FEATURES,
    join_feature_blocks_sql,
    unpivot_features_sql,
    clean_events_sql,
    parse_decimal_sql,
    join_labels_sql,
)

_ID_COLUMNS = "row_seq, patientunitstayid"
_ADMISSION_COLUMNS = f"{_ID_COLUMNS}, unitvisitnumber, admissionheight, admissionweight, age, ethnicity, gender"
_ADMISSIONS = f"(SELECT {_ADMISSION_COLUMNS} FROM {clean_events_sql('train_events')} WHERE {IS_ADMISSION})"
_HAS_STAY_AND_OFFSET = "patientunitstayid IS NOT NULL AND offset_minutes IS NOT NULL"
_NUMERIC_COLUMNS = [
    name for name, type_name in RECORD_TYPES.items() if type_name == "double"
]


def _format_columns(template: str, columns) -> str:
    values_by_name = columns if isinstance(columns, dict) else dict.fromkeys(columns)
    return ", ".join(
        template.format(name=name, value=value)
        for name, value in values_by_name.items()
    )


EVENTS_WITHOUT_INDEX = (
    f"SELECT * EXCLUDE (row_seq) FROM {clean_events_sql('train_events')}"
)

UNSEEN_ADMISSIONS = f"""
    SELECT {_ADMISSION_COLUMNS}, NULL AS entered_at FROM {clean_events_sql("score_events")} WHERE {IS_ADMISSION}
    UNION ALL SELECT {_ADMISSION_COLUMNS}, entered_at FROM {clean_events_sql("event_feed")} WHERE {IS_ADMISSION}"""

IMPUTED_BODY_SIZES = f"""
    SELECT recorded.* REPLACE (imputed.admissionheight AS admissionheight, imputed.admissionweight AS admissionweight)
    FROM {_ADMISSIONS} recorded JOIN ({DEMOGRAPHIC_FEATURES}) imputed USING (row_seq)"""

BODY_MASS_INDEXES = f"""
    SELECT *, 10000 * admissionweight / nullif(admissionheight * admissionheight, 0) AS body_mass_index
    FROM {_ADMISSIONS}"""

AGE_SPELLINGS = """
    SELECT 'age' AS column_name, age AS category, count(*) AS row_count, min(row_seq) AS first_row_seq
    FROM train_events WHERE age IS NOT NULL GROUP BY age"""

DECODED_AGES = f"""
    SELECT {_ID_COLUMNS}, age AS age_text, CASE WHEN {IS_READABLE_AGE} THEN replace(age, '> 89', '90')::INT END AS age
    FROM {_ADMISSIONS}"""

IMPUTED_AGES = f"SELECT * REPLACE (coalesce(age, 40) AS age) FROM ({DECODED_AGES})"

_ETHNICITY_FLAG = "(ethnicity IS NOT DISTINCT FROM '{value}')::INT"
ENCODED_ETHNICITIES = f"""
    SELECT {_ID_COLUMNS}, ethnicity, {_format_columns(_ETHNICITY_FLAG + " AS {name}", ETHNICITY_FLAGS)} FROM {_ADMISSIONS}"""

COMPLETED_ETHNICITIES = f"""
    SELECT {_ID_COLUMNS}, {_format_columns(_ETHNICITY_FLAG + ' AS {name}', ETHNICITY_FLAGS)}
    FROM {clean_events_sql("score_events")} WHERE {IS_ADMISSION}"""

LABELLED_ADMISSIONS = join_labels_sql(_ADMISSIONS)

REFILL_RESULTS = f"""
    SELECT {_ID_COLUMNS}, offset_minutes, celllabel, cellattributevalue FROM ({RECORD_FAMILIES})
    WHERE family = 'capillary' AND coalesce(cellattributevalue, '') NOT IN ('hands', 'feet')"""

LATEST_REFILL_ROWS = f"""
    SELECT * FROM ({REFILL_RESULTS}) WHERE {_HAS_STAY_AND_OFFSET}
    QUALIFY row_number() OVER (PARTITION BY patientunitstayid ORDER BY offset_minutes DESC, row_seq) = 1"""

LATEST_REFILL_RESULTS = f"""
    SELECT patientunitstayid, offset_minutes AS capillary_offset, cellattributevalue AS capillary_result
    FROM ({LATEST_REFILL_ROWS})"""

LAB_ROWS = f"""
    SELECT {_ID_COLUMNS}, offset_minutes, labname, labresult, labmeasurenamesystem
    FROM ({RECORD_FAMILIES}) WHERE family = 'lab'"""

LATEST_LAB_ROWS = f"""
    SELECT * FROM ({LAB_ROWS}) WHERE {_HAS_STAY_AND_OFFSET} AND labname IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY patientunitstayid, labname ORDER BY offset_minutes DESC, row_seq) = 1"""

_BOTH_LABS = f"""
    LEFT JOIN (SELECT * FROM ({LATEST_LAB_ROWS}) WHERE labname = 'glucose') glucose USING (patientunitstayid)
    LEFT JOIN (SELECT * FROM ({LATEST_LAB_ROWS}) WHERE labname = 'pH') ph USING (patientunitstayid)"""
_LAB_COLUMNS = """
    {name}.labresult AS {name}_value, {name}.labmeasurenamesystem AS {name}_unit,
    {name}.offset_minutes AS {name}_offset"""

PIVOTED_LABS = f"""
    SELECT patientunitstayid, {_format_columns(_LAB_COLUMNS, ["glucose", "ph"])}
    FROM (SELECT DISTINCT patientunitstayid FROM ({LAB_ROWS}) WHERE patientunitstayid IS NOT NULL) {_BOTH_LABS}"""

LAB_SOURCE_ROWS = f"""
    SELECT patientunitstayid, glucose.row_seq AS glucose_row_seq, ph.row_seq AS ph_row_seq
    FROM (SELECT DISTINCT patientunitstayid FROM ({LATEST_LAB_ROWS})) {_BOTH_LABS}"""

RECORDED_CHARTS = f"SELECT patientunitstayid, {_format_columns('has_{name}', CHARTS)} FROM ({NURSING_FEATURES})"

COMA_SCALE_TEXTS = f"""
    SELECT {_ID_COLUMNS}, offset_minutes, nursingchartcelltypevalname,
        CASE WHEN {IS_MEDICATED} THEN '0' ELSE nursingchartvalue END AS nursingchartvalue
    FROM {clean_events_sql("train_events")} WHERE nursingchartcelltypevalname = 'GCS Total'"""

COMA_SCALE_SCORES = f"SELECT * REPLACE ({parse_decimal_sql('nursingchartvalue')} AS nursingchartvalue) FROM ({COMA_SCALE_TEXTS})"

JOINED_BLOCKS = f"""
    SELECT * REPLACE ({_format_columns("coalesce({name}, 0) AS {name}", INDICATORS)})
    FROM (SELECT {_ID_COLUMNS}, {", ".join(FEATURE_NAMES)} FROM ({join_feature_blocks_sql("train_events")}))"""

FILLED_ADMISSIONS = f"SELECT {_ID_COLUMNS}, {', '.join(FEATURE_BLOCKS[DEMOGRAPHIC])} FROM ({STAY_FEATURES})"

_READING_FEATURE_TYPES = {
    name: type_name
    for name, type_name in FEATURE_TYPES.items()
    if name not in FEATURE_BLOCKS[DEMOGRAPHIC]
}
FEATURES_WITHOUT_READINGS = f"SELECT * REPLACE ({_format_columns('0::{value} AS {name}', _READING_FEATURE_TYPES)}) FROM ({STAY_FEATURES})"

FEATURES_BY_ROLE = f"""
    SELECT {_ID_COLUMNS}, [{", ".join(UNSCALED_FEATURES)}]::DOUBLE[] AS indicators, [{", ".join(SCALED_FEATURES)}] AS measures
    FROM ({STAY_FEATURES})"""

UNSCALED_VECTORS = f"""
    SELECT {_ID_COLUMNS}, hospitaldischargestatus, [{", ".join(FEATURE_NAMES)}] AS features FROM ({join_labels_sql(STAY_FEATURES)})"""

RECORDED_MOMENTS = f"""
    SELECT feature, (list_position({_NUMERIC_COLUMNS}, feature) - 1)::INT AS position, count(score) AS row_count,
        avg(score) AS mean, stddev_pop(score) AS std, coalesce(nullif(std, 0), 1) AS divisor,
        min(score) AS low, max(score) AS high
    FROM (SELECT unnest({_NUMERIC_COLUMNS}) AS feature) LEFT JOIN {unpivot_features_sql(clean_events_sql("train_events"), _NUMERIC_COLUMNS)} USING (feature)
    GROUP BY feature"""

_Z_SCORE = "({name} - avg({name}) OVER ()) / coalesce(nullif(stddev_pop({name}) OVER (), 0), 1) AS {name}"
STANDARDISED_BODY_SIZES = f"SELECT {_ID_COLUMNS}, {_format_columns(_Z_SCORE, ['admissionheight', 'admissionweight'])} FROM {_ADMISSIONS}"
