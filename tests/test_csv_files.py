"""Test CSV reading, writing and ingestion with files on disk. The malformed lines are synthetic."""

from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from tests.compare import assert_matches_sql, assert_same_table, run_sql
from tests.invented import write_csv_files
from wardscore.clinical.schema import STAY_ID
from wardscore.operators.columns import drop_by_position
from wardscore.plans import ingestion, ingestion_sql
from wardscore.sources.csv_files import (
    csv_file_sink,
    csv_scan,
    csv_sink,
    read_csv_lines,
)
from wardscore.sources.files import Folder
from wardscore.sources.stored import StoredTable
from wardscore.sources.tables import create_local_dataframe


def test_scan_infers_schema_from_all_rows_and_matches_declared_types_by_name(
    spark, tmp_path
):
    path = tmp_path / "table.csv"
    path.write_text(
        'id,size,note\n1,2,NA\n9007199254740993,n/a,"say ""hi"", all"\n3,2.5,7\n'
    )
    inferred_df = csv_scan(spark, str(path))
    assert inferred_df.dtypes == [
        ("id", "bigint"),
        ("size", "double"),
        ("note", "string"),
    ]
    assert inferred_df.collect() == [
        (1, 2, None),
        (9007199254740993, None, 'say "hi", all'),
        (3, 2.5, "7"),
    ]
    assert csv_scan(spark, str(path), {"size": "double", "absent": "int"}).first() == (
        2,
        None,
    )
    with pytest.raises(SparkRuntimeException, match="size cannot be read as int: 2.5"):
        csv_scan(spark, str(path), {"size": "int"}).collect()


@pytest.mark.parametrize("multi_line", [False, True])
def test_scan_accepts_unnamed_index_and_missing_fields_but_rejects_extra_fields(
    spark, tmp_path, multi_line
):
    path = tmp_path / "train_y.csv"
    path.write_bytes(
        f",{STAY_ID},hospitaldischargestatus\r\n0,141764,0\r\n1,141765\r\n".encode()
    )
    labels_df = drop_by_position(csv_scan(spark, str(path), multi_line=multi_line), [0])
    assert labels_df.dtypes == [
        (STAY_ID, "bigint"),
        ("hospitaldischargestatus", "bigint"),
    ]
    assert labels_df.collect() == [(141764, 0), (141765, None)]

    for index, line in enumerate(["3,4,5", "3,4,"]):
        (tmp_path / f"{index}.csv").write_text(f"a,b\n1,2\n{line}\n")
        with pytest.raises(SparkRuntimeException, match=f"Too many CSV fields: {line}"):
            csv_scan(spark, f"{tmp_path}/{index}.csv", {"a": "int"}, multi_line).count()


def test_quoted_newline_does_not_create_extra_row(spark, tmp_path):
    path = tmp_path / "notes.csv"
    path.write_text('a,b\n6,"x\ny,z"\n')
    assert csv_scan(spark, str(path), multi_line=True).collect() == [(6, "x\ny,z")]
    with pytest.raises(SparkRuntimeException, match="needs multi_line"):
        csv_scan(spark, str(path), {"b": "string"}).count()


def test_sink_overwrites_previous_or_partial_output(spark, tmp_path):
    csv_sink(spark.range(100), str(tmp_path))
    (tmp_path / "_temporary").mkdir()
    rows = [(1, ' a,\n"b" '), (2, None)]
    csv_sink(
        create_local_dataframe(spark, rows[::-1], "id int, note string"),
        str(tmp_path),
        order_by=["id"],
    )
    assert (
        csv_scan(spark, str(tmp_path), multi_line=True).orderBy("id").collect() == rows
    )
    assert not (tmp_path / "_temporary").exists()


def test_sink_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "thesis.csv").write_text("keep")
    for path in (tmp_path, tmp_path / "thesis.csv"):
        with pytest.raises(FileExistsError, match="thesis.csv"):
            csv_sink(spark.range(1), str(path))
    assert (tmp_path / "thesis.csv").read_text() == "keep"


def test_partitioned_sink_splits_skewed_key_in_order_and_protects_subdirectories(
    spark, tmp_path, as_if_large
):
    df = spark.range(900).selectExpr(
        "-id AS place", "id", "if(id % 9 = 0, 'a/b', 'hot') AS site"
    )
    path = tmp_path / "out"
    csv_sink(df, str(path), ["place"], partition_by="site", columns=["id"])
    part_files = sorted(path.glob("site=hot/*.csv"))
    written_ids = [
        int(line)
        for part_file in part_files
        for line in part_file.read_text().split()[1:]
    ]
    assert len(part_files) > 4 and written_ids == [
        row_id for row_id in range(899, 0, -1) if row_id % 9
    ]

    with pytest.raises(FileExistsError, match="site="):
        csv_sink(df, str(path))
    (path / "site=hot" / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="site=hot/notes.txt"):
        csv_sink(df, str(path), partition_by="site")


def test_failed_write_preserves_previous_output_and_removes_staging_directory(
    spark, tmp_path
):
    csv_sink(spark.range(3), f"{tmp_path}/out")
    with pytest.raises(SparkRuntimeException, match="lost"):
        csv_sink(
            spark.range(8, numPartitions=1).selectExpr(
                "if(id < 7, id, raise_error('lost'))"
            ),
            f"{tmp_path}/out",
        )
    assert csv_scan(spark, f"{tmp_path}/out").count() == 3
    assert [path.name for path in tmp_path.iterdir()] == ["out"]


def test_failed_commit_restores_previous_output(spark, tmp_path, monkeypatch):
    csv_sink(spark.range(3), f"{tmp_path}/out")
    original_move_in = Folder.move_in

    def fail_staging_move(folder, source, name):
        if Path(source).name.startswith(".draft"):
            raise InterruptedError
        original_move_in(folder, source, name)

    monkeypatch.setattr(Folder, "move_in", fail_staging_move)
    with pytest.raises(InterruptedError):
        csv_sink(spark.range(8), f"{tmp_path}/out")
    assert csv_scan(spark, f"{tmp_path}/out").count() == 3


def test_file_sink_sorts_rows_and_only_overwrites_file_with_same_columns(
    spark, tmp_path
):
    path = tmp_path / "answers.csv"
    for n_rows, expected in [(0, "id\n"), (3, "id\n2\n1\n0\n")]:
        csv_file_sink(
            spark.range(n_rows).selectExpr("id", "-id AS place"),
            str(path),
            ["place"],
            ["id"],
        )
        assert path.read_text() == expected
    for existing_path in (path, tmp_path):
        with pytest.raises(FileExistsError, match="same columns"):
            csv_file_sink(spark.range(1).toDF("key"), str(existing_path), ["key"])


@pytest.mark.parametrize("split_bytes", ["700", "128m"])
def test_line_numbers_are_independent_of_split_size(
    spark, small_data, tmp_path, settings, split_bytes
):
    settings({"spark.sql.files.maxPartitionBytes": split_bytes})
    lines = run_sql(
        "SELECT * REPLACE ('a b+é%20/' || file_name AS file_name) FROM export_lines",
        small_data,
    )
    folder = write_csv_files(tmp_path / "in box", lines.to_pylist())
    without_bom = run_sql(
        "SELECT * REPLACE (ltrim(line_text, chr(65279)) AS line_text) FROM lines",
        folder,
        lines=lines,
    )
    assert_same_table(read_csv_lines(spark, folder).toArrow(), without_bom)


def test_incremental_ingestion_adds_only_new_files(spark, small_data, tmp_path):
    lines = run_sql("FROM export_lines", small_data).to_pylist()
    output_dir = str(tmp_path / "out")
    folder = write_csv_files(
        tmp_path / "in", [line for line in lines if line["file_name"] < "site_00002"]
    )
    assert (
        0
        < ingestion.ingest_event_files(spark, folder, output_dir).count()
        < len(lines) * 0.7
    )

    write_csv_files(Path(folder), lines)
    for _ in range(2):
        ingested_df = ingestion.ingest_event_files(spark, folder, output_dir)
        assert_matches_sql(ingested_df, ingestion_sql.ACCEPTED_EVENT_LINES, small_data)
    rejected_df = StoredTable(spark, f"{output_dir}/event_files/rejected").read()
    assert_matches_sql(rejected_df, ingestion_sql.REJECTED_EVENT_LINES, small_data)


@pytest.mark.parametrize("rows", ["0,5\n1,6\n", "0,7\n"])
def test_rejects_file_modified_after_ingestion(spark, tmp_path, rows):
    path = tmp_path / "in" / "train_x.csv"
    path.parent.mkdir()
    path.write_text(f",{STAY_ID}\n0,5\n")
    ingestion.ingest_event_files(spark, str(path.parent), f"{tmp_path}/out")
    path.write_text(f",{STAY_ID}\n{rows}")
    with pytest.raises(ingestion.ChangedFileError, match="train_x.csv"):
        ingestion.ingest_event_files(spark, str(path.parent), f"{tmp_path}/out")


def test_records_rejection_reason_for_each_invalid_line(spark, tmp_path):
    header = f"index,labresult,{STAY_ID},age,age"
    lines = [
        header,
        '0,"NA",12.0, 7,x',
        "1",
        "",
        '2,1,1,a"b',
        "3,1,1,,,",
        "4,high,1.5",
        "5,1,1.5",
        header,
    ]
    (tmp_path / "train_x.csv").write_bytes(("\ufeff" + "\r\n".join(lines)).encode())
    (tmp_path / "train_y.csv").write_text(
        f",{STAY_ID},hospitaldischargestatus\n0,,1\n1,5,2\n2,5,\n3,5,1.0\n4,5.0,0\n"
    )

    accepted_df = ingestion.ingest_event_files(spark, str(tmp_path)).select(
        "line_no", STAY_ID, "labresult", "age"
    )
    assert sorted(accepted_df.collect()) == [(2, 12, None, " 7"), (3, None, None, None)]
    assert sorted(
        row[1:4] for row in ingestion.rejected_csv_lines(spark, str(tmp_path)).collect()
    ) == [
        (5, "bad_quoting", None),
        (6, "too_many_fields", None),
        (7, "bad_number", "labresult"),
        (8, "bad_number", STAY_ID),
        (9, "bad_number", "labresult"),
    ]
    outcomes_df = ingestion.ingest_outcome_files(
        spark, str(tmp_path), f"{tmp_path}/out"
    )
    assert outcomes_df.collect() == [(5, None, "train_y.csv", 4, 3, True)]
    rejected_df = StoredTable(spark, f"{tmp_path}/out/outcome_files/rejected").read()
    assert sorted(row[1:3] for row in rejected_df.collect()) == [
        (2, "missing_stay"),
        (3, "bad_status"),
    ]


def test_archive_partition_can_be_read_and_overwritten_independently(
    spark, messy_data, tmp_path
):
    total_rows = ingestion.combine_event_batches(
        spark, messy_data, str(tmp_path)
    ).count()
    archive = StoredTable(spark, f"{tmp_path}/event_archive")
    feed_df = archive.read("event_feed")
    archive.put("event_feed", feed_df.where("entered_at IS NULL"))
    assert (
        archive.read().count()
        == total_rows - feed_df.where("entered_at IS NOT NULL").count()
    )
    assert (
        ingestion.combine_event_batches(spark, messy_data, str(tmp_path)).count()
        == total_rows
    )
