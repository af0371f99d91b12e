"""Tests for lenient CSV parsing and quarantine replay. All malformed lines are synthetic."""

from itertools import product

import pytest

from tests.compare import assert_matches_sql
from wardscore.clinical.schema import RECORD_TYPES, STAY_ID
from wardscore.functions.csv_fields import split_fields, split_leniently, unescape
from wardscore.plans import ingestion, ingestion_sql
from wardscore.sources.csv_files import csv_scan
from wardscore.sources.stored import StoredTable
from wardscore.sources.tables import create_local_dataframe

ACCEPTED_SQL = f"""
    SELECT file_name, line_no, {", ".join(RECORD_TYPES)}
    FROM {ingestion_sql.LENIENT_EVENT_LINES} WHERE reason IS NULL"""
REJECTED_SQL = f"SELECT file_name, line_no, reason, line_text FROM {ingestion_sql.LENIENT_EVENT_LINES} WHERE reason > ''"


def reference_split_fields(line, separator):
    fields, state = [""], "start"
    for character in line:
        if character == separator and state != "quoted":
            fields, state = [*fields, ""], "start"
        elif character == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        else:
            fields[-1] += character
            state = (
                "quoted"
                if state == "quoted" or (state, character) == ("closed", '"')
                else "plain"
            )
    return [*fields[:-1], None] if state == "quoted" else fields


@pytest.mark.parametrize("separator", ",;")
def test_lenient_split_matches_reference_and_agrees_with_strict_split_on_valid_lines(
    spark, separator
):
    lines = [
        ("".join(characters),)
        for length in range(7)
        for characters in product('a",;\r', repeat=length)
    ]
    lenient_expr = split_leniently("line", separator)
    matches_strict_expr = (
        f"coalesce({split_fields('line')} = {split_leniently('line')}, true)"
    )
    fields_expr = f"transform({lenient_expr}, field -> {unescape('field')})"
    for line, fields, matches_strict in (
        create_local_dataframe(spark, lines, "line string")
        .selectExpr("line", fields_expr, matches_strict_expr)
        .collect()
    ):
        assert (
            fields == reference_split_fields(line, separator) and matches_strict
        ), line


def test_replay_recovers_parseable_lines_and_keeps_others_quarantined(spark, tmp_path):
    lines = [
        f",{STAY_ID},age,gender",
        "0,1,50",
        '1,2,5\'10","Ma"le',
        '2,3,60,"Fem',
        '3,x",1',
        '4,5,a",b,c',
        '5,"6',
    ]
    (tmp_path / "a_x.csv").write_text("\n".join(lines))
    (tmp_path / "b_x.csv").write_text(f'﻿;age;{STAY_ID};"cut\r\n0;"1;5";7.0\r\n')
    (tmp_path / "c_x.csv").write_text(f"{STAY_ID};age\n8;70\n")
    recovered_df = ingestion.recover_rejected_lines(
        spark, str(tmp_path), f"{tmp_path}/out"
    )
    assert sorted(
        recovered_df.select(*recovered_df.columns[:5], "age", "gender").collect()
    ) == [
        ("a_x.csv", 3, ",", False, 2, "5'10\"", "Male"),
        ("a_x.csv", 4, ",", True, 3, "60", None),
        ("a_x.csv", 7, ",", True, None, None, None),
        ("b_x.csv", 2, ";", False, 7, "1;5", None),
    ]
    assert sorted(
        row[:3]
        for row in StoredTable(spark, f"{tmp_path}/out/event_files/rejected")
        .read()
        .collect()
    ) == [
        ("a_x.csv", 5, "bad_number"),
        ("a_x.csv", 6, "too_many_fields"),
        ("c_x.csv", 2, "bad_header"),
    ]


def test_interrupted_or_repeated_replay_matches_lenient_load(
    spark, messy_data, tmp_path, stop_before_publishing
):
    stop_before_publishing("rejected", version=2)
    with pytest.raises(InterruptedError):
        ingestion.recover_rejected_lines(spark, messy_data, str(tmp_path))
    for _ in range(2):
        recovered_df = ingestion.recover_rejected_lines(
            spark, messy_data, str(tmp_path)
        )
        assert_matches_sql(
            recovered_df, ingestion_sql.RECOVERED_EVENT_LINES, messy_data
        )

    accepted_table, rejected_table = (
        StoredTable(spark, f"{tmp_path}/event_files/{name}")
        for name in ("accepted", "rejected")
    )
    assert_matches_sql(accepted_table.read(), ACCEPTED_SQL, messy_data)
    assert_matches_sql(
        rejected_table.read().drop("bad_column"), REJECTED_SQL, messy_data
    )
    assert_matches_sql(
        ingestion.ingest_event_files(spark, messy_data, lenient=True),
        ACCEPTED_SQL,
        messy_data,
    )


def test_lenient_csv_scan_treats_stray_quotes_as_literals(spark, tmp_path):
    (tmp_path / "heights.csv").write_text('id,height\n1,5\'10"\n2,"cut\n')
    assert csv_scan(spark, str(tmp_path), lenient=True).collect() == [
        (1, "5'10\""),
        (2, None),
    ]
