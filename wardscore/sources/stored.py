"""Parquet tables with atomic overwrite, append and upsert.

Each change is written to a new Parquet folder, called a part. A small JSON manifest, committed last, lists the
parts that make up the table. A job that fails before the commit leaves the table unchanged and is safe to retry.
Nothing is deleted: :meth:`StoredTable.unused_folders` lists what a retention job may remove.

A part is compacted with later parts only once their combined row count reaches its own. Small changes therefore
never rewrite a large table, and both the part count and write amplification grow logarithmically with table size.
"""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardscore.functions.sql import ident
from wardscore.operators.columns import project, union_all_by_name
from wardscore.operators.joins import semi_join
from wardscore.operators.latest import latest_per_entity
from wardscore.sources.files import DocumentLog, Folder
from wardscore.sources.ranges import (
    FileSelection,
    cluster_by_range,
    needs_multiple_files,
    write_range_index,
    select_files,
)
from wardscore.sources.tables import read_in_small_splits, create_local_dataframe

MIN_MERGED_PARTS = 4


class _Part(NamedTuple):
    folder: str | None
    name: str | None = None
    rows: int | None = None


@dataclass(frozen=True)
class _TableState:
    version: int
    schema: StructType
    parts: Sequence[_Part] = ()
    key: Sequence[str] = ()
    cluster_by: str | None = None


class StoredTable:
    """A versioned Parquet table at ``path`` that supports one writer at a time.

    Data is added as named parts (:meth:`put`), batches (:meth:`append`) or keyed changes (:meth:`upsert`).
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._log = DocumentLog(spark, path)

    def version(self) -> int:
        """Return the current table version, or 0 if the table does not exist yet."""
        return self._log.version()

    def has_data(self) -> bool:
        """Return whether the table references any data files."""
        return bool(self.version()) and any(part.folder for part in self._state().parts)

    def read(self, part_name: str | None = None) -> DataFrame:
        """Return a snapshot of the table or of one named part. Later commits do not affect the result."""
        state = self._state()
        if state.key:
            return self._live_rows(state)
        return self._scan(
            (
                state.parts
                if part_name is None
                else [{part.name: part for part in state.parts}[part_name]]
            ),
            state.schema,
        )

    def lookup(self, values_df: DataFrame) -> DataFrame:
        """Return the rows of a keyed table whose ``cluster_by`` value is in ``values_df``, using null-safe equality.

        Only files whose range contains a lookup value are read. ``values_df`` is evaluated twice, so it should
        derive from a materialized table.
        """
        state = self._state()
        selection = select_files(
            self._paths(state.parts), values_df, state.schema[state.cluster_by]
        )
        return semi_join(
            self._live_rows(state, selection),
            values_df,
            state.cluster_by,
            state.key,
            selection.size,
        )

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.version():
            self.clear(schema)

    def clear(self, schema: StructType) -> None:
        """Truncate the table and set its schema."""
        self.adopt(None, schema)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored data."""
        folder = self._write(df)
        self.adopt(folder, df.schema)
        return self._scan([_Part(folder)], df.schema)

    def put(self, part_name: str, df: DataFrame) -> None:
        """Write ``df`` as a named part, replacing any part with that name. New columns are added to the schema."""
        state = self._without(part_name, df.schema)
        self._publish(state, [*state.parts, _Part(self._write(df), part_name)])

    def append(self, batch: str, df: DataFrame) -> None:
        """Append ``df`` as a batch, replacing the latest batch if it has the same name so that retries are idempotent.

        Older batches lose their names once they are compacted.
        """
        self.adopt(self._write(df), df.schema, batch)

    def adopt(
        self, folder: str | None, schema: StructType, batch: str | None = None
    ) -> None:
        """Commit an existing Parquet folder as the latest batch, or as the whole table if ``batch`` is None.

        ``folder`` is relative to the table path; None means no rows.
        """
        if batch is None:
            self._publish(_TableState(self.version(), schema), [_Part(folder)])
            return
        state = self._without(batch, schema)
        retained, to_compact = self._split_for_merge(state.parts)
        compacted = (
            [
                _Part(
                    self._write(self._scan(to_compact, state.schema)),
                    rows=sum(part.rows for part in to_compact),
                )
            ]
            if to_compact
            else []
        )
        self._publish(state, [*retained, *compacted, _Part(folder, batch)])

    def upsert(
        self,
        df: DataFrame,
        key: Sequence[str],
        deleted: str | None = None,
        cluster_by: str | None = None,
    ) -> None:
        """Insert or update rows by their non-null ``key``, and delete those whose ``deleted`` column is true.

        Only the changes are written (merge-on-read). Large parts are sorted by ``cluster_by``, which defaults to
        the first key column and whose value must never change for a given key.
        """
        changes_df = df.selectExpr(
            *(ident(name) for name in df.columns if name != deleted),
            f"{deleted or 'false'} _deleted",
        )
        state = (
            self._state()
            if self.has_data()
            else _TableState(self.version(), changes_df.drop("_deleted").schema)
        )
        layout = {"key": list(key), "cluster_by": cluster_by or key[0]}
        if state.key and state != replace(state, **layout):
            raise ValueError(
                f"{self.path} is kept by {state.key} and clustered by {state.cluster_by}"
            )
        state = replace(state, **layout)

        delta_part = self._write_indexed(changes_df, state)
        retained, to_compact = self._split_for_merge([*state.parts, delta_part])
        # The row count is only known after the write, so a large delta is rewritten to cluster it.
        if not to_compact and needs_multiple_files(delta_part.rows):
            to_compact = [retained.pop()]
        if to_compact:
            latest_df = self._newest_rows(state, to_compact).where(
                "true" if retained else "_deleted IS NOT TRUE"
            )
            sorted_df = cluster_by_range(
                latest_df,
                state.cluster_by,
                state.key,
                sum(part.rows for part in to_compact),
            )
            retained.append(self._write_indexed(sorted_df, state))
        self._publish(state, retained, written=delta_part.folder)

    def unused_folders(self) -> list[str]:
        """List the data folders that the current table version no longer references."""
        manifests = map(self._log.read, range(1, self.version() + 1))
        all_folders = {
            folder
            for manifest in manifests
            for folder in (
                manifest["written"],
                *(part[0] for part in manifest["parts"]),
            )
        }
        unused = all_folders - {part.folder for part in self._state().parts} - {None}
        return sorted(f"{self.path}/{folder}" for folder in unused)

    def _state(self) -> _TableState:
        version = self.version()
        manifest = self._log.current()
        parts = [_Part(*part) for part in manifest["parts"]]
        return _TableState(
            version,
            StructType.fromJson(manifest["schema"]),
            parts,
            manifest["key"],
            manifest["cluster_by"],
        )

    def _publish(
        self, state: _TableState, parts: Sequence[_Part], written: str | None = None
    ) -> None:
        """Commit a new manifest. ``written`` tracks a folder that may have been compacted before it was committed."""
        layout = {
            "schema": state.schema.jsonValue(),
            "key": state.key,
            "cluster_by": state.cluster_by,
        }
        self._log.publish(
            layout | {"parts": parts, "written": written}, after=state.version
        )

    def _without(self, part_name: str, schema: StructType) -> _TableState:
        """Return the table state with the named part removed and ``schema`` merged in."""
        state = self._state() if self.version() else _TableState(0, schema)
        if state.key:
            raise ValueError(f"{self.path} is kept by key and cannot take named parts")
        other_parts = [part for part in state.parts if part.name != part_name]
        return replace(
            state, schema=_merge_schemas(state.schema, schema), parts=other_parts
        )

    def _split_for_merge(
        self, parts: Sequence[_Part]
    ) -> tuple[list[_Part], list[_Part]]:
        """Split the non-empty parts into those to retain and the most recent ones to compact, if any."""
        stored_parts = (part for part in parts if part.folder)
        counted = (
            part._replace(rows=part.rows or self._scan([part], StructType()).count())
            for part in stored_parts
        )
        parts = [part for part in counted if part.rows]
        for start in range(len(parts) - MIN_MERGED_PARTS + 1):
            if parts[start].rows <= sum(part.rows for part in parts[start + 1 :]):
                return parts[:start], parts[start:]
        return parts, []

    def _live_rows(
        self, state: _TableState, selection: FileSelection | None = None
    ) -> DataFrame:
        return project(
            self._newest_rows(state, state.parts, selection).where(
                "_deleted IS NOT TRUE"
            ),
            state.schema.names,
        )

    def _newest_rows(
        self,
        state: _TableState,
        parts: Sequence[_Part],
        selection: FileSelection | None = None,
    ) -> DataFrame:
        """Return the latest row per key, including tombstones. The oldest, largest part is only anti-joined."""
        storage_schema = StructType(list(state.schema)).add("_deleted", "boolean")
        base_df, *delta_dfs = (
            self._scan([part], storage_schema, selection)
            for part in parts or [_Part(None)]
        )
        if not delta_dfs:
            return base_df
        changes_df = union_all_by_name(
            df.selectExpr("*", f"{i} AS _number") for i, df in enumerate(delta_dfs)
        )
        unchanged_df = base_df.join(
            project(changes_df, state.key), list(state.key), "left_anti"
        )
        if len(delta_dfs) > 1:
            changes_df = latest_per_entity(
                changes_df, state.key, "_number", ["_deleted"]
            )
        return changes_df.drop("_number").unionByName(unchanged_df)

    def _write(self, df: DataFrame) -> str:
        folder = _new_folder_name()
        # Coalesce local relations, which would otherwise produce one small file per core.
        (df.coalesce(1) if df.isLocal() else df).write.parquet(f"{self.path}/{folder}")
        return folder

    def _write_indexed(self, df: DataFrame, state: _TableState) -> _Part:
        folder = self._write(df)
        return _Part(
            folder,
            rows=write_range_index(
                self.spark, f"{self.path}/{folder}", state.schema[state.cluster_by]
            ),
        )

    def _paths(self, parts: Sequence[_Part]) -> list[str]:
        return [f"{self.path}/{part.folder}" for part in parts if part.folder]

    def _scan(
        self,
        parts: Sequence[_Part],
        schema: StructType,
        selection: FileSelection | None = None,
    ) -> DataFrame:
        paths = self._paths(parts)
        if selection:
            paths = [
                file for file in selection.files if file.rpartition("/")[0] in paths
            ]
        df = (
            read_in_small_splits(self.spark, paths, schema)
            if paths
            else create_local_dataframe(self.spark, [], schema)
        )
        return df.where(selection.condition) if selection else df


def store(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return the stored data."""
    return StoredTable(df.sparkSession, path).replace(df)


def route_to_tables(
    df: DataFrame,
    route_by: str,
    root: str,
    table_columns: Mapping[str, Sequence[str]],
    batch: str | None = None,
) -> dict[str, DataFrame]:
    """Write each row to the table ``<root>/<value of route_by>``, computing ``df`` only once for all tables.

    ``table_columns`` maps each table name to its columns. Rows are appended as ``batch`` if it is given, and
    otherwise overwrite the table. Returns the newly stored rows by table name.
    """
    spark = df.sparkSession
    folder = _new_folder_name()
    output = Folder(spark, f"{root}/{folder}")
    df.write.partitionBy(route_by).parquet(output.path)
    routed_dfs = {}
    for name, columns in table_columns.items():
        table = StoredTable(spark, f"{root}/{name}")
        schema = StructType([df.schema[column] for column in columns])
        table.adopt(
            (
                f"../{folder}/{route_by}={name}"
                if output.exists(f"{route_by}={name}")
                else None
            ),
            schema,
            batch,
        )
        routed_dfs[name] = table.read(batch)
    return routed_dfs


def _new_folder_name() -> str:
    return f"data-{uuid.uuid4().hex}"


def _merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    fields = {field.name: field for field in existing.toNullable()}
    for field in incoming.toNullable():
        if fields.setdefault(field.name, field).dataType != field.dataType:
            raise ValueError(
                f"{field.name} is stored as {fields[field.name].dataType}, not {field.dataType}"
            )
    return StructType(list(fields.values()))
