"""Incremental updates to a stored feature table and its predictions as new events arrive."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wardscore.clinical.features import (
    RECORDED_TYPE_COUNT,
    clean_admissions,
    decode_readings,
    fill_features,
    get_latest_by_stay,
)
from wardscore.clinical.schema import (
    DEMOGRAPHIC,
    FEATURE_BLOCKS,
    FEATURE_NAMES,
    ROW_ID,
    STAY_ID,
)
from wardscore.learning.model import RiskModel, predict_proba
from wardscore.operators.columns import append_columns, feature_vector
from wardscore.operators.joins import salted_left_join
from wardscore.operators.latest import latest_per_entity, merge_pivots
from wardscore.session import map_concurrently, materialize
from wardscore.sources.stored import StoredTable


@dataclass(frozen=True)
class FeatureChangeSet:
    """Changes from a batch of events: merged readings for the affected stays, and new or updated feature rows.

    ``rows`` has the feature table's columns plus ``merge_action``, which is ``inserted`` or ``updated``.
    """

    readings: DataFrame
    rows: DataFrame


class FeatureStore:
    """Manages the tables ``<path>/features`` (one row per admission record) and ``<path>/readings`` (one row per stay).

    The latest readings are stored for every stay, even if its admission record has not arrived yet.
    Merging them is commutative and idempotent, so late, duplicate and replayed events are safe, and
    historical events are never reread. Both tables are sorted by stay.
    """

    def __init__(self, spark: SparkSession, path: str, row_id: Sequence[str] = ROW_ID):
        self.row_id = list(row_id)
        self.features = StoredTable(spark, f"{path}/features")
        self.readings = StoredTable(spark, f"{path}/readings")

    def load(self, events: DataFrame) -> None:
        """Populate the store from an export, which must not contain duplicate rows."""
        self.readings.upsert(get_latest_by_stay(events, self.row_id), [STAY_ID])
        self.upsert(
            self.features,
            self._features(clean_admissions(events, self.row_id), self.readings.read()),
        )

    def upsert(self, table: StoredTable, updates: DataFrame) -> None:
        """Upsert rows into the feature table, or into another table with one row per admission record."""
        table.upsert(updates, self.row_id, cluster_by=STAY_ID)

    def plan(self, events: DataFrame) -> FeatureChangeSet:
        """Compute the change set for ``events`` without committing it. Only the affected stays are recomputed.

        Reads from the stored tables are pruned to files whose stay ID range includes an affected stay.
        """
        columns = [*self.row_id, STAY_ID, *FEATURE_BLOCKS[DEMOGRAPHIC]]
        readings = get_latest_by_stay(events, self.row_id)
        admissions = clean_admissions(events, self.row_id).selectExpr(
            *columns, "0 AS _stored", "CAST(NULL AS array<double>) AS _before"
        )
        if self.features.has_data():
            affected_stays = materialize(events.select(STAY_ID).distinct())
            stored_readings, stored_features = map_concurrently(
                events.sparkSession,
                lambda table: table.lookup(affected_stays),
                [self.readings, self.features],
            )
            readings = merge_pivots(readings, stored_readings, STAY_ID)
            admissions = admissions.unionByName(
                stored_features.selectExpr(
                    *columns,
                    "1 AS _stored",
                    f"{feature_vector(FEATURE_NAMES)} AS _before",
                )
            )
        # Deduplicate admission records, both within this batch and against the stored rows.
        admissions = latest_per_entity(admissions, self.row_id, "_stored", [STAY_ID])
        readings, admissions = map_concurrently(
            events.sparkSession, materialize, [readings, admissions]
        )

        merge_action_expr = f"""CASE
            WHEN _before IS NULL THEN 'inserted'
            WHEN _before != {feature_vector(FEATURE_NAMES)} THEN 'updated'
        END"""
        feature_diff = append_columns(
            self._features(admissions, readings, ["_before"]),
            {"merge_action": merge_action_expr},
        )
        return FeatureChangeSet(
            readings,
            materialize(feature_diff.drop("_before")).where("merge_action IS NOT NULL"),
        )

    def commit(self, changes: FeatureChangeSet) -> None:
        """Write a change set. An interrupted commit leaves the features unchanged; plan and commit again to complete it."""
        self.readings.upsert(changes.readings, [STAY_ID])
        self.upsert(self.features, changes.rows.drop("merge_action"))

    def score(self, model: RiskModel, features: DataFrame) -> DataFrame:
        """Score the given feature rows and return the corresponding rows for a predictions table."""
        return predict_proba(model, features).selectExpr(
            *self.row_id,
            STAY_ID,
            f"{RECORDED_TYPE_COUNT} AS types_recorded",
            "probability",
        )

    def commit_with_scores(
        self, changes: FeatureChangeSet, model: RiskModel, predictions: StoredTable
    ) -> None:
        """Score only the changed rows, upsert them into ``predictions``, and then commit the change set.

        This order prevents data loss if the job fails between the two steps, because a retry detects the same changes.
        """
        self.upsert(predictions, self.score(model, changes.rows))
        self.commit(changes)

    def _features(
        self,
        admissions: DataFrame,
        readings: DataFrame,
        extra_columns: Sequence[str] = (),
    ) -> DataFrame:
        joined = salted_left_join(
            admissions, [decode_readings(readings)], STAY_ID, self.row_id
        )
        return fill_features(joined, [*self.row_id, STAY_ID], extra_columns)
