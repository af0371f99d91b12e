"""DuckDB SQL equivalents of the univariate screening jobs. AUROC is computed from the sum of mid-ranks."""

from wardscore.clinical.schema import FEATURE_NAMES, INDICATORS
from wardscore.plans.features_sql import (
    STAY_FEATURES,
    unpivot_features_sql,
    join_labels_sql,
)

_LABELLED_FEATURES = join_labels_sql(STAY_FEATURES)
_SCORES = f"(SELECT * FROM {unpivot_features_sql(_LABELLED_FEATURES, keep='hospitaldischargestatus AS died,')} WHERE died IN (0, 1))"

MORTALITY_BY_INDICATOR = f"""
    SELECT grid.feature, indicator_value, count(score) AS row_count, count(*) FILTER (died IN (0, 1)) AS labelled_rows,
        count(*) FILTER (died = 1) AS deaths, deaths / nullif(labelled_rows, 0) AS death_rate
    FROM (SELECT feature, unnest([0, 1]) AS indicator_value FROM (SELECT unnest({list(INDICATORS)}) AS feature)) grid
    LEFT JOIN {unpivot_features_sql(_LABELLED_FEATURES, INDICATORS, "hospitaldischargestatus AS died,")} cells
        ON cells.feature = grid.feature AND score = indicator_value
    GROUP BY grid.feature, indicator_value"""

FEATURE_AUROC = f"""
    SELECT feature, count(*) FILTER (died = 1) AS deaths, count(*) FILTER (died = 0) AS survivors,
        (sum(mid_rank * died) - deaths * (deaths + 1) / 2) / nullif(deaths * survivors, 0) AS auroc
    FROM (SELECT unnest({list(FEATURE_NAMES)}) AS feature) LEFT JOIN (
        SELECT *, (rank() OVER upward + count(*) OVER upward) / 2 AS mid_rank
        FROM {_SCORES} WINDOW upward AS (PARTITION BY feature ORDER BY score)
    ) USING (feature)
    GROUP BY feature"""

FEATURE_ROC_CURVES = f"""
    SELECT DISTINCT feature, score + 0 AS threshold,
        (sum(died) OVER downward)::BIGINT AS true_positives, (sum(1 - died) OVER downward)::BIGINT AS false_positives,
        true_positives / nullif(sum(died) OVER whole, 0) AS tpr,
        false_positives / nullif(sum(1 - died) OVER whole, 0) AS fpr
    FROM {_SCORES}
    WINDOW whole AS (PARTITION BY feature), downward AS (PARTITION BY feature ORDER BY score DESC)"""

FEATURE_BEST_THRESHOLD = f"""
    SELECT *, (true_positives + true_negatives) / (true_positives + false_positives + true_negatives + false_negatives)
            AS accuracy,
        (false_positives + true_negatives) / (true_positives + false_positives + true_negatives + false_negatives)
            AS baseline_accuracy
    FROM (
        SELECT feature, direction, score + 0 AS threshold,
            (sum(died) OVER flagged)::BIGINT AS true_positives, (sum(1 - died) OVER flagged)::BIGINT AS false_positives,
            (sum(1 - died) OVER whole)::BIGINT - false_positives AS true_negatives,
            (sum(died) OVER whole)::BIGINT - true_positives AS false_negatives
        FROM (SELECT *, unnest(['at_least', 'at_most']) AS direction, unnest([-score, score]) AS place FROM {_SCORES})
        WINDOW whole AS (PARTITION BY feature, direction), flagged AS (PARTITION BY feature, direction ORDER BY place)
    )
    QUALIFY row_number() OVER (
        PARTITION BY feature ORDER BY true_positives + true_negatives DESC, direction, threshold
    ) = 1"""
