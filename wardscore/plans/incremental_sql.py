"""DuckDB SQL equivalents of the incremental jobs, implemented as a full recompute over all events."""

from wardscore.clinical.schema import FEATURE_NAMES
from wardscore.plans.features_sql import UNSEEN_FEATURES, stay_features_sql
from wardscore.plans.readings_sql import latest_readings_sql

MERGED_LATEST_READINGS = f"""
    SELECT * EXCLUDE (from_feed), CASE
        WHEN NOT from_feed THEN 'kept' WHEN count(*) OVER rivals = 1 THEN 'inserted' ELSE 'updated'
    END AS merge_action
    FROM (
        SELECT *, false AS from_feed FROM ({latest_readings_sql("score_events")})
        UNION ALL SELECT *, true FROM ({latest_readings_sql("event_feed")})
    )
    WINDOW rivals AS (PARTITION BY patientunitstayid, family, reading_type)
    QUALIFY row_number() OVER (rivals ORDER BY offset_minutes DESC, from_feed) = 1"""

_UNCHANGED = " AND ".join(f"fresh.{name} = stale.{name}" for name in FEATURE_NAMES)
REFRESHED_STAY_FEATURES = f"""
    WITH delivered AS MATERIALIZED (
        SELECT false AS from_feed, * FROM score_events
        UNION ALL BY NAME SELECT DISTINCT true AS from_feed, * FROM event_feed
    )
    SELECT CASE WHEN from_feed THEN 'event_feed' ELSE 'score_events' END AS origin,
        fresh.row_seq, fresh.patientunitstayid,
        CASE WHEN from_feed THEN 'inserted' WHEN {_UNCHANGED} THEN 'kept' ELSE 'updated' END AS merge_action,
        {", ".join(f"fresh.{name}" for name in FEATURE_NAMES)}
    FROM ({stay_features_sql("delivered", "from_feed, row_seq")}) fresh
    LEFT JOIN ({UNSEEN_FEATURES}) stale ON stale.row_seq = fresh.row_seq"""

ACTIVE_STAY_FEATURES = f"""
    SELECT * EXCLUDE (merge_action) FROM ({REFRESHED_STAY_FEATURES}) WHERE patientunitstayid IN (
        SELECT patientunitstayid FROM event_feed WHERE patientunitstayid IS NOT NULL
        QUALIFY epoch_us(entered_at) > epoch_us(max(entered_at) OVER ()) - 24 * 3600000000
    )"""
