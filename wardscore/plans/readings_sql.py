"""DuckDB SQL equivalents of the latest-reading jobs."""

from wardscore.plans.features_sql import clean_events_sql, latest_event_sql


def all_readings_sql(events: str, extra_columns: str = "") -> str:
    """Return a subquery that selects all lab and nursing readings with a non-null type."""
    return f"""(
        SELECT patientunitstayid, 'lab' AS family, labname AS reading_type, offset_minutes, row_seq,
            labresult, labmeasurenamesystem, NULL::VARCHAR AS nursingchartvalue{extra_columns}
        FROM {clean_events_sql(events)} WHERE labname IS NOT NULL
        UNION ALL
        SELECT patientunitstayid, 'nursing', nursingchartcelltypevalname, offset_minutes, row_seq,
            NULL, NULL, nursingchartvalue{extra_columns}
        FROM {clean_events_sql(events)} WHERE nursingchartcelltypevalname IS NOT NULL
    )"""


def timed_readings_sql(events: str) -> str:
    return f"(SELECT * FROM {all_readings_sql(events)} WHERE patientunitstayid IS NOT NULL AND offset_minutes IS NOT NULL)"


def latest_readings_sql(events: str) -> str:
    return f"""
        SELECT * FROM {timed_readings_sql(events)}
        QUALIFY row_number() OVER (
            PARTITION BY patientunitstayid, family, reading_type ORDER BY offset_minutes DESC, row_seq
        ) = 1"""


LATEST_EVENT_PER_STAY = f"SELECT * FROM {latest_event_sql('train_events', 'true')}"
LATEST_READINGS = latest_readings_sql("train_events")

DAILY_READING_SNAPSHOTS = f"""
    WITH readings AS (
        SELECT *, floor(offset_minutes / 1440)::BIGINT AS read_on FROM {timed_readings_sql("train_events")}
    )
    SELECT patientunitstayid, stay_day, family, reading_type, offset_minutes, row_seq,
        labresult, labmeasurenamesystem, nursingchartvalue, read_on < stay_day AS carried
    FROM (SELECT DISTINCT patientunitstayid, read_on AS stay_day FROM readings) JOIN readings USING (patientunitstayid)
    WHERE read_on <= stay_day
    QUALIFY row_number() OVER (
        PARTITION BY patientunitstayid, stay_day, family, reading_type ORDER BY offset_minutes DESC, row_seq
    ) = 1"""

NURSING_PIVOT_ALL_TYPES = f"""
    WITH types AS (
        SELECT nursingchartcelltypevalname AS reading_type, min(row_seq) AS first_seen
        FROM train_events WHERE nursingchartcelltypevalname IS NOT NULL GROUP BY 1
    ), stays AS (
        SELECT DISTINCT patientunitstayid,
            (SELECT coalesce(list(reading_type ORDER BY first_seen), []) FROM types) AS names
        FROM train_events
        WHERE patientunitstayid IS NOT NULL AND coalesce(nursingchartcelltypevalname, nursingchartvalue) IS NOT NULL
    ), found AS (
        SELECT patientunitstayid, map(list(reading_type), list(nursingchartvalue)) AS texts,
            map(list(reading_type), list(offset_minutes)) AS offsets
        FROM ({LATEST_READINGS}) WHERE family = 'nursing' GROUP BY 1
    )
    SELECT patientunitstayid, [(offsets[name] IS NOT NULL)::INT FOR name IN names] AS recorded,
        [texts[name] FOR name IN names] AS chart_values, [offsets[name] FOR name IN names] AS chart_offsets
    FROM stays LEFT JOIN found USING (patientunitstayid)"""

_CUSTOMER_COLUMNS = ", ".join(
    f"""coalesce(max(amount) FILTER (event_type = '{name}'), 0) AS {name}_value,
        max(ts) FILTER (event_type = '{name}') AS {name}_ts,
        (count(*) FILTER (event_type = '{name}'))::INT AS has_{name}"""
    for name in ("click", "view", "purchase", "signup", "error")
)
CUSTOMER_LATEST_EVENTS = f"""
    SELECT c_custkey, {_CUSTOMER_COLUMNS}
    FROM customer LEFT JOIN (
        SELECT *, CASE WHEN isfinite(value) THEN value END AS amount FROM events WHERE ts IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY user_id, event_type ORDER BY ts DESC, event_id, amount NULLS LAST) = 1
    ) ON user_id = c_custkey
    GROUP BY c_custkey"""
