"""DuckDB reference queries for the audit jobs."""

from wardscore.clinical.schema import CHART_NAMES, MEASUREMENTS, SCALED_FEATURES
from wardscore.plans.features_sql import (
    FEATURE_MOMENTS,
    IS_ADMISSION,
    IS_MEDICATED,
    IS_READABLE_AGE,
    UNSEEN_FEATURES,
    join_feature_blocks_sql,
    unpivot_features_sql,
    clean_events_sql,
    parse_decimal_sql,
    latest_event_sql,
    feature_moments_sql,
)
from wardscore.plans.readings_sql import LATEST_READINGS, timed_readings_sql

_EVENTS = clean_events_sql("train_events")

UNREADABLE_NUMBERS = f"""
    SELECT row_seq, 'age' AS column_name, patientunitstayid, age AS raw_text, true AS reaches_features
    FROM train_events WHERE NOT {IS_READABLE_AGE}
    UNION ALL
    SELECT row_seq, 'nursingchartvalue', patientunitstayid, nursingchartvalue, row_seq IN (
        SELECT row_seq FROM ({LATEST_READINGS})
        WHERE family = 'nursing' AND patientunitstayid IN (SELECT patientunitstayid FROM {_EVENTS} WHERE {IS_ADMISSION})
    )
    FROM train_events
    WHERE nursingchartcelltypevalname IN {CHART_NAMES} AND nursingchartvalue IS NOT NULL
        AND NOT {IS_MEDICATED} AND {parse_decimal_sql("nursingchartvalue")} IS NULL"""

STAY_INTEGRITY_REPORT = f"""
    SELECT patientunitstayid, count(events.row_seq) AS event_rows, count(*) FILTER ({IS_ADMISSION}) AS demographic_rows,
        count(DISTINCT (admissionheight, admissionweight, age, ethnicity, gender, unitvisitnumber))
            FILTER ({IS_ADMISSION}) AS demographic_versions,
        CASE
            WHEN count(outcomes.patientunitstayid) = 0 THEN 'absent'
            WHEN count(hospitaldischargestatus) = 0 THEN 'missing'
            WHEN max(hospitaldischargestatus) IN (0, 1) THEN 'valid'
            ELSE 'invalid'
        END AS label_state,
        label_state = 'valid' AND demographic_rows > 0 AS trainable,
        coalesce(bool_or(patientunitstayid IN (SELECT patientunitstayid FROM score_events)), false) AS in_scoring_batch
    FROM {_EVENTS} events FULL JOIN train_outcomes outcomes USING (patientunitstayid)
    WHERE patientunitstayid IS NOT NULL GROUP BY 1"""

TIED_LATEST_READINGS = f"""
    SELECT patientunitstayid, family, reading_type, offset_minutes, count(*) AS tied_rows,
        count(DISTINCT (labresult, nursingchartvalue)) AS distinct_values, min(row_seq) AS winning_row_seq
    FROM (
        SELECT * FROM {timed_readings_sql("train_events")}
        QUALIFY offset_minutes = max(offset_minutes) OVER (PARTITION BY patientunitstayid, family, reading_type)
    )
    GROUP BY ALL HAVING distinct_values > 1"""

_DEFAULTED_WHEN = {
    "admissionheight": "raw.admissionheight IS NULL AND raw.gender IN ('Male', 'Female')",
    "admissionweight": "raw.admissionweight IS NULL AND raw.gender IN ('Male', 'Female')",
    "age": "raw.readable_age IS NOT TRUE",
    "unitvisitnumber": "false",
    **{f"{name}_value": "false" for name in MEASUREMENTS},
    "gcs_total_value": "raw.patientunitstayid IN (SELECT patientunitstayid FROM medicated)",
}
_AUDITED_CELLS = " UNION ALL ".join(
    f"""SELECT '{name}' AS feature, row_seq, blocks.{name}::DOUBLE AS found, coalesce({condition}, false) AS is_default
        FROM blocks JOIN raw USING (row_seq)"""
    for name, condition in _DEFAULTED_WHEN.items()
)
IMPUTATION_AUDIT = f"""
    WITH blocks AS MATERIALIZED ({join_feature_blocks_sql("train_events")}),
        raw AS (SELECT *, {IS_READABLE_AGE} AS readable_age FROM {_EVENTS}),
        medicated AS (
            SELECT * FROM {latest_event_sql("train_events", "nursingchartcelltypevalname = 'GCS Total'")} WHERE {IS_MEDICATED}
        )
    SELECT feature, count(found) FILTER (NOT is_default) AS observed, count(*) FILTER (is_default) AS defaulted,
        count(row_seq) - count(found) AS zero_filled, avg(found) FILTER (NOT is_default) AS observed_mean,
        avg(coalesce(found, 0)) FILTER (row_seq IS NOT NULL) AS overall_mean
    FROM (SELECT unnest({list(_DEFAULTED_WHEN)}) AS feature) LEFT JOIN ({_AUDITED_CELLS}) USING (feature)
    GROUP BY feature"""

SUBMISSION_COVERAGE = f"""
    SELECT patientunitstayid, count(row_seq) AS event_rows, count(*) FILTER ({IS_ADMISSION}) AS prediction_rows,
        CASE
            WHEN count(requested.patientunitstayid) = 0 THEN 'not_requested'
            WHEN event_rows = 0 THEN 'no_events'
            WHEN prediction_rows = 0 THEN 'no_demographics'
            WHEN prediction_rows > 1 THEN 'repeated'
            ELSE 'ok'
        END AS verdict
    FROM {clean_events_sql("score_events")} events FULL JOIN submission_template requested USING (patientunitstayid)
    WHERE patientunitstayid IS NOT NULL GROUP BY 1"""

FEATURE_SHIFT = f"""
    SELECT feature, train.mean AS train_mean, train.std AS train_std, batch.mean AS score_mean, batch.std AS score_std,
        (batch.mean - train.mean) / train.divisor AS mean_shift,
        max(abs((score - batch.mean) / batch.divisor - (score - train.mean) / train.divisor)) AS max_gap
    FROM ({FEATURE_MOMENTS}) train JOIN ({feature_moments_sql(UNSEEN_FEATURES)}) batch USING (feature)
    LEFT JOIN {unpivot_features_sql(UNSEEN_FEATURES, SCALED_FEATURES)} USING (feature)
    GROUP BY ALL"""
