"""DuckDB SQL equivalent of the stratified fold assignment."""

from wardscore.plans.features_sql import DEMOGRAPHIC_FEATURES

STRATIFIED_FOLDS = f"""
    SELECT patientunitstayid, hospitaldischargestatus, min(admissions.row_seq) AS first_row_seq,
        (ntile(5) OVER (PARTITION BY hospitaldischargestatus ORDER BY first_row_seq) - 1)::INT AS fold
    FROM ({DEMOGRAPHIC_FEATURES}) admissions JOIN train_outcomes USING (patientunitstayid)
    WHERE hospitaldischargestatus IN (0, 1)
    GROUP BY patientunitstayid, hospitaldischargestatus"""
