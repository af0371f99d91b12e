"""DuckDB SQL equivalents of the category jobs."""

from wardscore.clinical.schema import EXPECTED_CATEGORIES, SCALED_FEATURES
from wardscore.plans.features_sql import (
    IS_ADMISSION,
    unpivot_features_sql,
    clean_events_sql,
    parse_decimal_sql,
    stay_features_sql,
    join_labels_sql,
)
from wardscore.plans.readings_sql import latest_readings_sql


def categories_sql(events_table: str) -> str:
    """Build SQL that unpivots the categorical columns into one row per non-null value."""
    return " UNION ALL ".join(
        f"""SELECT '{events_table}' AS origin, '{column}' AS column_name, {column} AS category, row_seq, patientunitstayid
            FROM {events_table} WHERE {column} IS NOT NULL"""
        for column in EXPECTED_CATEGORIES
    )


CATEGORY_VOCABULARY = f"""
    SELECT column_name, category, count(*) AS row_count, min(row_seq) AS first_row_seq,
        (row_number() OVER (PARTITION BY column_name ORDER BY min(row_seq)) - 1)::INT AS appearance_index,
        (row_number() OVER (PARTITION BY column_name ORDER BY category) - 1)::INT AS sorted_index
    FROM ({categories_sql("train_events")}) GROUP BY column_name, category"""

ONE_HOT_FITTED = f"""
    SELECT row_seq, patientunitstayid,
        [(known IS NOT DISTINCT FROM ethnicity)::INT FOR known IN ethnicities] AS ethnicity_flags,
        [(known IS NOT DISTINCT FROM gender)::INT FOR known IN genders] AS gender_flags,
        coalesce(NOT list_contains(ethnicities, ethnicity) OR NOT list_contains(genders, gender), false) AS has_unseen
    FROM (
        SELECT *,
            (SELECT coalesce(list_sort(list_distinct(list(ethnicity))), []) FROM train_events) AS ethnicities,
            (SELECT coalesce(list_sort(list_distinct(list(gender))), []) FROM train_events) AS genders
        FROM {clean_events_sql("score_events")} WHERE {IS_ADMISSION}
    )"""

_EXPECTED_CATEGORY_ROWS = ", ".join(
    f"('{origin}', '{column}', '{category}', true)"
    for origin in ("train_events", "score_events")
    for column, categories in EXPECTED_CATEGORIES.items()
    for category in categories
)
CATEGORY_CONFORMANCE = f"""
    SELECT origin, column_name, category,
        CASE WHEN count(row_seq) = 0 THEN 'absent' WHEN bool_or(known) THEN 'present' ELSE 'unknown' END AS verdict,
        count(row_seq) AS row_count, count(DISTINCT patientunitstayid) AS stay_count
    FROM ({categories_sql("train_events")} UNION ALL {categories_sql("score_events")})
    FULL JOIN (VALUES {_EXPECTED_CATEGORY_ROWS}) expected(origin, column_name, category, known) USING (origin, column_name, category)
    GROUP BY origin, column_name, category"""

_NUMERIC_FEATURES = SCALED_FEATURES[:9]
SLOT_LEGEND = f"""
    SELECT (row_number() OVER (ORDER BY block, category, place) - 1)::INT AS slot, column_name, category, meaning
    FROM (
        SELECT 0 AS block, unnest({_NUMERIC_FEATURES}) AS column_name, NULL AS category, 'value' AS meaning,
            unnest(range(9)) AS place
        UNION ALL
        SELECT block, column_name, category, unnest(meanings), unnest(range(len(meanings)))
        FROM ({CATEGORY_VOCABULARY}) JOIN (VALUES
            (1, 'ethnicity', ['present']), (2, 'gender', ['present']), (3, 'labname', ['present', 'value', 'offset']),
            (4, 'nursingchartcelltypevalname', ['present', 'value', 'offset'])
        ) blocks(block, column_name, meanings) USING (column_name)
    )"""


def sparse_vectors_sql(events_table: str) -> str:
    """Build SQL that maps each admission record's non-zero feature values to slots by joining to ``legend``."""
    value_expr = f"""CASE
        WHEN reading_type = 'GCS Total' AND nursingchartvalue = 'Unable to score due to medication' THEN 0
        ELSE coalesce(labresult, {parse_decimal_sql("nursingchartvalue")}) END"""
    return f"""(
        WITH admissions AS (SELECT * FROM {clean_events_sql(events_table)} WHERE {IS_ADMISSION}), amounts AS (
            SELECT row_seq, feature AS source, NULL AS kind, 'value' AS sense, score AS amount
            FROM {unpivot_features_sql(stay_features_sql(events_table), _NUMERIC_FEATURES, "row_seq,")}
            UNION ALL
            SELECT row_seq, unnest(['ethnicity', 'gender']), unnest([ethnicity, gender]), 'present', 1 FROM admissions
            UNION ALL
            SELECT admission, CASE family WHEN 'lab' THEN 'labname' ELSE 'nursingchartcelltypevalname' END,
                reading_type, unnest(['present', 'value', 'offset']), unnest([1, {value_expr}, offset_minutes])
            FROM (SELECT row_seq AS admission, patientunitstayid FROM admissions)
            JOIN ({latest_readings_sql(events_table)}) USING (patientunitstayid)
        ), filled AS (
            SELECT row_seq, list(slot ORDER BY slot) AS places, list(amount ORDER BY slot) AS numbers
            FROM amounts JOIN legend ON source = column_name AND kind IS NOT DISTINCT FROM category AND sense = meaning
            WHERE amount != 0 GROUP BY row_seq
        )
        SELECT '{events_table}' AS origin, row_seq, patientunitstayid, (SELECT count(*)::INT FROM legend) AS slot_count,
            coalesce(places, []) AS slots, coalesce(numbers, []) AS slot_values
        FROM admissions LEFT JOIN filled USING (row_seq)
    )"""


SPARSE_VECTORS = f"""
    WITH legend AS MATERIALIZED ({SLOT_LEGEND})
    SELECT * FROM {sparse_vectors_sql("train_events")} UNION ALL SELECT * FROM {sparse_vectors_sql("score_events")}"""

SLOT_USAGE = f"""
    SELECT slot, column_name, category, meaning, count(*) FILTER (origin = 'train_events') AS train_rows,
        count(*) FILTER (origin = 'score_events') AS unseen_rows
    FROM ({SLOT_LEGEND}) LEFT JOIN (SELECT origin, unnest(slots) AS slot FROM ({SPARSE_VECTORS})) USING (slot)
    GROUP BY ALL"""

_EXPECTED_CATEGORY_LABELS = [
    f"{column}={value}"
    for column, values in EXPECTED_CATEGORIES.items()
    for value in values
]

# Densify the vectors so that zeros are explicit. Scale values by their slot's maximum absolute value so that
# squaring them cannot overflow.
SLOT_SCREENING = f"""
    WITH legend AS MATERIALIZED ({SLOT_LEGEND}), cells AS (
        SELECT slot, hospitaldischargestatus AS died, coalesce(slot_values[list_position(slots, slot)], 0) AS score
        FROM legend, ({join_labels_sql(sparse_vectors_sql("train_events"))})
    ), moments AS (
        SELECT slot, count(*) FILTER (score != 0) AS filled, avg(score / unit) * unit AS mean,
            stddev_pop(score / unit) * unit AS std
        FROM (SELECT *, greatest(max(abs(score)) OVER (PARTITION BY slot), 1) AS unit FROM cells) GROUP BY slot, unit
    ), areas AS (
        SELECT slot, sum(died) AS deaths,
            (sum(mid_rank * died) - deaths * (deaths + 1) / 2) / nullif(deaths * sum(1 - died), 0) AS auroc
        FROM (
            SELECT *, (rank() OVER upward + count(*) OVER upward) / 2 AS mid_rank
            FROM cells WHERE died IN (0, 1) WINDOW upward AS (PARTITION BY slot ORDER BY score)
        ) GROUP BY slot
    )
    SELECT legend.*, category IS NULL OR list_contains({_EXPECTED_CATEGORY_LABELS}, column_name || '=' || category) AS is_standard,
        coalesce(filled, 0) AS filled_rows, mean, std, auroc
    FROM legend LEFT JOIN moments USING (slot) LEFT JOIN areas USING (slot)"""
