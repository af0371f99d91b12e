"""Tests for atomic writes to stored tables."""

import re
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from wardscore.sources.files import DocumentLog
from wardscore.sources.stored import StoredTable, route_to_tables
from wardscore.sources.tables import create_local_dataframe


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, f"{tmp_path}/table")


def make_key_value_df(spark, **values):
    return create_local_dataframe(
        spark, list(values.items()), "key string, value int"
    ).coalesce(1)


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(make_key_value_df(spark, a=1))
    failing_df = spark.range(8).selectExpr(
        "string(id) AS key", "if(id < 7, 0, int(raise_error('lost'))) AS value"
    )
    for write in (
        table.replace,
        lambda df: table.put("more", df),
        lambda df: table.upsert(df, ["key"]),
    ):
        with pytest.raises(SparkRuntimeException):
            write(failing_df)
        assert dict(table.read().collect()) == {"a": 1}


def test_replace_preserves_reader_snapshot_and_old_files(spark, table):
    snapshot = table.replace(make_key_value_df(spark, a=1))
    table.replace(make_key_value_df(spark, b=2))
    assert (dict(snapshot.collect()), dict(table.read().collect())) == (
        {"a": 1},
        {"b": 2},
    )
    assert dict(spark.read.parquet(*table.unused_folders()).collect()) == {"a": 1}


def test_put_overwrites_parts_by_name_and_allows_new_columns(spark, table):
    table.put("first", make_key_value_df(spark, a=1))
    table.put("second", make_key_value_df(spark, b=2))
    table.put("first", make_key_value_df(spark, c=3).selectExpr("true AS flag", "*"))
    assert sorted(table.read().collect()) == [("b", 2, None), ("c", 3, True)]
    assert table.read("second").collect() == [("b", 2, None)]
    with pytest.raises(ValueError, match="value is stored as"):
        table.put(
            "third",
            make_key_value_df(spark, d=4).selectExpr("key", "string(value) AS value"),
        )


def test_compaction_preserves_upserts_and_deletes(spark, table, monkeypatch):
    monkeypatch.setattr("wardscore.sources.stored.MIN_MERGED_PARTS", 3)
    expected = {}
    for updates in [
        {"a": 1, "b": None},
        {"b": 2},
        {"a": None},
        {"a": 3, "c": 4},
        {"c": 5},
        {"c": None, "b": 6},
    ]:
        table.upsert(
            make_key_value_df(spark, **updates).selectExpr(
                "*", "value IS NULL AS gone"
            ),
            ["key"],
            deleted="gone",
        )
        expected = {
            key: value
            for key, value in (expected | updates).items()
            if value is not None
        }
        assert sorted(table.read().collect()) == sorted(expected.items())


def get_data_dirs(df):
    return {re.search("data-[0-9a-f]+", path)[0] for path in df.inputFiles()}


def test_small_upserts_do_not_rewrite_base_files_and_lookups_prune_files(
    spark, table, monkeypatch
):
    monkeypatch.setattr("wardscore.sources.ranges.ROWS_PER_FILE", 250)
    table.upsert(spark.range(2000).selectExpr("id", "0L AS value"), ["id"])
    base_files = set(table.read().inputFiles())
    expected = dict.fromkeys(range(2000), 0)
    assert len(base_files) == 8

    for i in range(24):
        updates = create_local_dataframe(
            spark, [(i % 20, i, i == 7)], "id bigint, value bigint, gone boolean"
        )
        table.upsert(updates, ["id"], deleted="gone")
        expected[i % 20] = i
    del expected[7]
    assert (
        base_files < set(table.read().inputFiles())
        and len(get_data_dirs(table.read())) <= 6
    )
    assert sorted(table.read().collect()) == sorted(expected.items())
    assert len(table.unused_folders()) + len(get_data_dirs(table.read())) == len(
        list(Path(table.path).glob("data-*"))
    )

    matches = table.lookup(
        create_local_dataframe(spark, [(2,), (7,), (1999,), (None,)], "id int")
    )
    assert sorted(matches.collect()) == [(2, 22), (1999, 0)]
    assert len(base_files & set(matches.inputFiles())) == 2


def test_append_bounds_part_count_and_is_idempotent_for_last_batch(spark, table):
    for batch_id in [*range(100), 99]:
        table.append(
            f"batch-{batch_id}", spark.range(batch_id, batch_id + 1, numPartitions=1)
        )
        assert len(DocumentLog(spark, table.path).current()["parts"]) <= 8
    assert sorted(row.id for row in table.read().collect()) == list(range(100))


def test_route_to_tables_compacts_batches(spark, tmp_path):
    for batch_id in range(6):
        route_to_tables(
            make_key_value_df(spark, a=batch_id),
            "key",
            str(tmp_path),
            dict.fromkeys("ab", ["value"]),
            f"batch-{batch_id}",
        )
    populated, empty = (
        StoredTable(spark, f"{tmp_path}/{name}").read() for name in "ab"
    )
    assert (
        sorted(row.value for row in populated.collect()),
        len(get_data_dirs(populated)),
    ) == (list(range(6)), 3)
    assert empty.collect() == []


def test_route_to_tables_creates_every_table_even_if_empty(spark, tmp_path):
    routed = route_to_tables(
        make_key_value_df(spark, a=1, b=2),
        "key",
        str(tmp_path),
        dict.fromkeys("abc", ["value"]),
    )
    assert {name: df.collect() for name, df in routed.items()} == {
        "a": [(1,)],
        "b": [(2,)],
        "c": [],
    }
    assert StoredTable(spark, f"{tmp_path}/c").read().columns == ["value"]


def test_document_log_returns_latest_version_and_rejects_stale_writes(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        DocumentLog(spark, str(tmp_path)).current()
    for version in range(1, 12):
        DocumentLog(spark, str(tmp_path)).publish({"number": version})
        assert DocumentLog(spark, str(tmp_path)).current() == {"number": version}
    with pytest.raises(FileExistsError):
        DocumentLog(spark, str(tmp_path)).publish({}, after=10)
