"""DuckDB reference queries for the clinical baselines."""

from wardscore.plans.features_sql import STAY_FEATURES, unpivot_features_sql
from wardscore.plans.training_sql import STRATIFIED_FOLDS

_FEATURES_WITH_FOLDS = f"""
    SELECT *, hospitaldischargestatus AS died,
        CASE WHEN gcs_total_value BETWEEN 3 AND 15 THEN 15 - gcs_total_value ELSE 0 END AS depth
    FROM ({STAY_FEATURES}) JOIN ({STRATIFIED_FOLDS}) USING (patientunitstayid)"""


def _auroc_sql(source_sql: str, score_col: str, group_by: str) -> str:
    return f"""
        SELECT {group_by}, sum(died)::BIGINT AS positives, sum(1 - died)::BIGINT AS negatives,
            (sum(mid_rank * died) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auroc
        FROM (
            SELECT *, (rank() OVER upward + count(*) OVER upward) / 2 AS mid_rank
            FROM ({source_sql}) WINDOW upward AS (PARTITION BY {group_by} ORDER BY {score_col})
        )
        GROUP BY {group_by}"""


COMA_RULE_ACCURACY = f"""
    SELECT fold, count(*) AS row_count,
        avg(((gcs_total_value BETWEEN 3 AND 8) = (died = 1))::INT) AS accuracy
    FROM ({_FEATURES_WITH_FOLDS}) GROUP BY fold"""

COMA_SCALE_AUROC = _auroc_sql(_FEATURES_WITH_FOLDS, "depth", "fold")

BEST_SINGLE_FEATURE = f"""
    SELECT CASE WHEN avg(auroc) < 0.5 THEN 'low ' ELSE 'high ' END || feature AS candidate,
        0.5 + abs(avg(auroc) - 0.5) AS mean_score
    FROM ({_auroc_sql(unpivot_features_sql(_FEATURES_WITH_FOLDS, keep="died, fold,"), "score", "feature, fold")})
    GROUP BY feature ORDER BY round(mean_score, 12) DESC NULLS LAST, candidate LIMIT 1"""
