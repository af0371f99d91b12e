"""Data quality audits that report cases the feature pipeline would otherwise handle silently."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from wardscore.clinical import inputs
from wardscore.clinical.checked import (
    IS_UNREADABLE_CHART_VALUE,
    find_unreadable_entries,
)
from wardscore.clinical.features import (
    select_admission_rows,
    build_features,
    build_nullable_features,
)
from wardscore.clinical.readings import (
    READING_KEY,
    READING_NUMERIC_VALUE,
    READING_TYPE,
    typed_readings,
)
from wardscore.clinical.schema import (
    BODY_DEFAULTS,
    CHART_NAMES,
    CHART_TYPE,
    CHART_VALUE,
    DEMOGRAPHIC,
    LABEL,
    MEASUREMENTS,
    NURSING,
    OFFSET,
    ROW_ID,
    SCALED_FEATURES,
    STAY_ID,
)
from wardscore.functions.numbers import is_finite, parse_decimal
from wardscore.functions.sql import quote_identifiers, literals
from wardscore.operators.cleaning import null_non_finite
from wardscore.operators.families import has_any_marker
from wardscore.operators.latest import latest_per_entity, latest_per_type
from wardscore.operators.profiling import profile_columns
from wardscore.operators.scaling import column_moments
from wardscore.session import materialize_by_row_count, materialize_by_input_size

QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
QUANTILE_ACCURACY = 2000
ROWS_PER_BLOCK = 1 << 16
MAX_BUSY_STAYS = 1000


def unreadable_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List ages and chart values that cannot be parsed as numbers, flagging those that affect the features."""
    events = inputs.train_events(spark, data_dir)
    charts = events.select(*ROW_ID, STAY_ID, *NURSING.columns).where(
        f"{CHART_TYPE} IN ({literals(CHART_NAMES)})"
    )
    used_in_features = (
        latest_per_type(charts, STAY_ID, [CHART_TYPE], OFFSET, ROW_ID)
        .where(IS_UNREADABLE_CHART_VALUE)
        .join(select_admission_rows(events).select(STAY_ID).distinct(), STAY_ID)
        .selectExpr(*ROW_ID, "true AS reaches")
    )
    invalid_entries = find_unreadable_entries(events)
    return invalid_entries.join(used_in_features, list(ROW_ID), "left").selectExpr(
        *invalid_entries.columns,
        "column_name = 'age' OR reaches IS NOT NULL AS reaches_features",
    )


def stay_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which stays training would drop, duplicate or leave unlabelled, and which are in the scoring batch."""
    events = null_non_finite(
        inputs.train_events(spark, data_dir).where(f"{STAY_ID} IS NOT NULL")
    )
    is_admission = has_any_marker(events, DEMOGRAPHIC.markers)
    counts = events.groupBy(STAY_ID).agg(
        F.expr("count(*) AS event_rows"),
        F.expr(f"count_if({is_admission}) AS demographic_rows"),
        F.expr(
            f"count(DISTINCT if({is_admission}, struct({quote_identifiers(DEMOGRAPHIC.columns)}), NULL)) AS versions"
        ),
    )
    labels = inputs.train_outcomes(spark, data_dir).selectExpr(
        STAY_ID,
        f"CASE WHEN {LABEL} IS NULL THEN 'missing' WHEN {LABEL} IN (0, 1) THEN 'valid' ELSE 'invalid' END AS state",
    )
    score_ids = (
        inputs.score_events(spark, data_dir)
        .select(STAY_ID)
        .distinct()
        .selectExpr(STAY_ID, "true AS to_score")
    )
    return (
        counts.join(score_ids, STAY_ID, "full")
        .join(labels, STAY_ID, "full")
        .where("event_rows IS NOT NULL OR state IS NOT NULL")
        .selectExpr(
            STAY_ID,
            "coalesce(event_rows, 0) AS event_rows",
            "coalesce(demographic_rows, 0) AS demographic_rows",
            "coalesce(versions, 0) AS demographic_versions",
            "coalesce(state, 'absent') AS label_state",
            "coalesce(state = 'valid' AND demographic_rows > 0, false) AS trainable",
            "to_score IS NOT NULL AS in_scoring_batch",
        )
    )


def tied_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find latest readings with conflicting values in the same minute, where file order is the only tie-breaker.

    Readings are first filtered to the latest minute per stay and type, and untied readings are dropped before the
    next shuffle. Skewed stays are also partitioned by block of input rows, which keeps window partitions small even
    if all their readings share a minute. Their untied readings are retained, since one may be later than a tie in
    another block. Shuffles are sized from the input table.
    """
    raw_events = inputs.train_events(spark, data_dir)
    events = raw_events.where(f"{STAY_ID} IS NOT NULL AND {is_finite(OFFSET)}")
    is_skewed = col(STAY_ID).isin(_find_skewed_stays(raw_events))
    # Rows are sorted by these keys before the shuffle. Leading with the type groups similar rows for compression.
    window_spec = (
        f"PARTITION BY reading_type, {STAY_ID}, family, block ORDER BY {OFFSET} DESC"
    )
    minute_stats = (
        typed_readings(events)
        .withColumn("block", when(is_skewed, F.expr(f"row_seq DIV {ROWS_PER_BLOCK}")))
        .selectExpr("*", f"rank() OVER ({window_spec}) AS recency")
        .where("recency = 1")
        .selectExpr("*", f"count(*) OVER ({window_spec}) > 1 AS shares_minute")
        .where(col("shares_minute") | is_skewed)
        .groupBy(*READING_KEY, OFFSET)
        .agg(
            F.expr("count(*) AS tied_rows"),
            F.expr(
                f"count(DISTINCT struct(labresult, {CHART_VALUE})) AS distinct_values"
            ),
            F.expr("min(row_seq) AS winning_row_seq"),
        )
    )
    conflicts = latest_per_entity(
        minute_stats, READING_KEY, OFFSET, ["winning_row_seq"]
    ).where("distinct_values > 1")
    return materialize_by_input_size(conflicts, raw_events)


def imputation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observed, defaulted and zero-filled values per measured feature, with means before and after imputation."""
    observed_exprs = {
        **{name: f"observed.{name}" for name in (*BODY_DEFAULTS, "age")},
        "unitvisitnumber": "unitvisitnumber",
        **{f"{name}_value": f"{name}_value" for name in MEASUREMENTS},
        "gcs_total_value": parse_decimal("gcs_total.text"),
    }
    audit_structs = ", ".join(f"""struct(
            '{name}' AS feature,
            count(seen_{name}) AS observed,
            count({name}) - count(seen_{name}) AS defaulted,
            count(*) - count({name}) AS zero_filled,
            avg(seen_{name}) AS observed_mean,
            avg(coalesce({name}, 0)) AS overall_mean
        )""" for name in observed_exprs)
    events = inputs.train_events(spark, data_dir)
    audit_df = (
        build_nullable_features(events)
        .selectExpr(
            *observed_exprs,
            *(f"{expr} AS seen_{name}" for name, expr in observed_exprs.items()),
        )
        .selectExpr(f"inline(array({audit_structs}))")
    )
    return materialize_by_row_count(audit_df, events)


def submission_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that scoring will produce exactly one prediction per requested stay, giving the reason for any mismatch."""
    events = inputs.score_events(spark, data_dir).where(f"{STAY_ID} IS NOT NULL")
    counts = events.groupBy(STAY_ID).agg(
        F.expr("count(*) AS events"),
        F.expr(
            f"count_if({has_any_marker(events, DEMOGRAPHIC.markers)}) AS admissions"
        ),
    )
    requested = inputs.requested_stays(spark, data_dir).selectExpr(
        STAY_ID, "true AS requested"
    )
    return counts.join(requested, STAY_ID, "full").selectExpr(
        STAY_ID,
        "coalesce(events, 0) AS event_rows",
        "coalesce(admissions, 0) AS prediction_rows",
        """CASE
            WHEN requested IS NULL THEN 'not_requested'
            WHEN events IS NULL THEN 'no_events'
            WHEN admissions = 0 THEN 'no_demographics'
            WHEN admissions > 1 THEN 'repeated'
            ELSE 'ok'
        END AS verdict""",
    )


def feature_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare training and scoring moments, and measure how much refitting the scaler changes the model's input.

    The two scalings differ by a linear function of the value, so the largest difference occurs at its min or max.
    """
    train_moments = column_moments(
        build_features(inputs.train_events(spark, data_dir)), SCALED_FEATURES
    )
    score_moments = column_moments(
        build_features(inputs.score_events(spark, data_dir)), SCALED_FEATURES
    )
    gap_exprs = ", ".join(
        f"abs(({bound} - score.mean) / score.divisor - ({bound} - train.mean) / train.divisor)"
        for bound in ("score.low", "score.high")
    )
    return (
        train_moments.alias("train")
        .join(score_moments.alias("score"), "feature")
        .selectExpr(
            "feature",
            "train.mean AS train_mean",
            "train.std AS train_std",
            "score.mean AS score_mean",
            "score.std AS score_std",
            "(score.mean - train.mean) / train.divisor AS mean_shift",
            f"greatest({gap_exprs}) AS max_gap",
        )
    )


def event_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw event column: sparsity, approximate distinct count and maximum string length."""
    return profile_columns(inputs.train_events(spark, data_dir))


def reading_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the numeric distribution of each lab and chart type to expose mixed units and outliers."""
    return (
        typed_readings(inputs.train_events(spark, data_dir))
        .selectExpr(*READING_TYPE, f"{READING_NUMERIC_VALUE} AS number")
        .groupBy(*READING_TYPE)
        .agg(
            F.expr("count(number) AS value_count"),
            F.expr("min(number) AS min_value"),
            F.expr(
                f"percentile_approx(number, array({literals(QUANTILES.values())}), {QUANTILE_ACCURACY}) AS cuts"
            ),
            F.expr("max(number) AS max_value"),
        )
        .where("value_count > 0")
        .selectExpr(
            *READING_TYPE,
            "value_count",
            "min_value",
            *(f"cuts[{i}] AS {name}" for i, name in enumerate(QUANTILES)),
            "max_value",
        )
    )


def _find_skewed_stays(events: DataFrame) -> list[int]:
    """Return the IDs of up to ``MAX_BUSY_STAYS`` stays with more than ``ROWS_PER_BLOCK`` events, largest first."""
    event_counts = (
        events.groupBy(STAY_ID)
        .count()
        .where(f"{STAY_ID} IS NOT NULL AND count > {ROWS_PER_BLOCK}")
    )
    return [
        row[STAY_ID] for row in event_counts.orderBy(desc("count")).take(MAX_BUSY_STAYS)
    ]
