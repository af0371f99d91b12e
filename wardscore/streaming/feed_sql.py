"""DuckDB reference queries that compute the streaming jobs' expected results in one batch over the full feed."""

from wardscore.plans.features_sql import (
    IS_ADMISSION,
    clean_events_sql,
    parse_decimal_sql,
    record_families_sql,
    stay_features_sql,
)
from wardscore.plans.readings_sql import latest_readings_sql, all_readings_sql

_DEDUPLICATED_FEED = "(SELECT DISTINCT * FROM event_feed)"

FEED_FAMILIES = record_families_sql(_DEDUPLICATED_FEED, ", entered_at")
FEED_LATEST_READINGS = latest_readings_sql(_DEDUPLICATED_FEED)
FEED_STAY_FEATURES = stay_features_sql(_DEDUPLICATED_FEED)

HOURLY_READING_MOMENTS = f"""
    SELECT to_timestamp(floor(epoch_us(entered_at) / 3600000000) * 3600) AS hour_start, family, reading_type,
        count(*) AS reading_count, count(number) AS numeric_count, avg(number) AS mean, stddev_pop(number) AS std
    FROM (
        SELECT *, coalesce(labresult, {parse_decimal_sql("nursingchartvalue")}) AS number
        FROM {all_readings_sql(_DEDUPLICATED_FEED, ", entered_at")}
    )
    WHERE entered_at IS NOT NULL GROUP BY ALL"""

UNSCORABLE_STAYS = f"""
    SELECT patientunitstayid, count(*) AS feed_rows,
        min(entered_at) AS first_entered_at, max(entered_at) AS last_entered_at
    FROM {_DEDUPLICATED_FEED} feed
    ANTI JOIN (
        SELECT patientunitstayid FROM {clean_events_sql("score_events")} WHERE {IS_ADMISSION}
        UNION SELECT patientunitstayid FROM {clean_events_sql("event_feed")} WHERE {IS_ADMISSION}
    ) admitted USING (patientunitstayid)
    WHERE patientunitstayid IS NOT NULL GROUP BY patientunitstayid"""
