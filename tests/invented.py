"""Test table builders. All stays, measurements and corrupted lines are synthetic."""

import random
from datetime import UTC, datetime, timedelta
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wardscore.clinical.schema import (
    CHART_NAMES,
    CHART_TYPE,
    CHART_VALUE,
    ETHNICITIES,
    EVENT_TYPES,
    FAMILIES,
    FEED_TYPES,
    LABEL,
    OFFSET,
    RECORD_TYPES,
    STAY_ID,
)
from wardscore.sources.csv_lines import LINE_TYPES

NAN, INF = float("nan"), float("inf")
GCS_MEDICATED_TEXT = "Unable to score due to medication"

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}
_TABLE_SCHEMAS = {
    "train_events": EVENT_TYPES,
    "score_events": EVENT_TYPES,
    "event_feed": FEED_TYPES,
    "train_outcomes": {STAY_ID: "bigint", LABEL: "int", "row_seq": "bigint"},
    "submission_template": {STAY_ID: "bigint", LABEL: "double"},
    "export_lines": LINE_TYPES,
    "customer": {"c_custkey": "bigint"},
    "events": {
        "event_id": "bigint",
        "ts": "timestamp_ntz",
        "user_id": "bigint",
        "event_type": "string",
        "value": "double",
    },
}
_EDGE_CASE_VALUES = {
    OFFSET: [
        None,
        NAN,
        INF,
        -INF,
        -1441.0,
        -1440.0,
        -0.5,
        -0.0,
        0.0,
        60.0,
        60.0,
        1439.5,
        1440.0,
        1440.5,
        9000.0,
    ],
    "unitvisitnumber": [None, NAN, 1.0, 1.0, 2.0],
    "admissionheight": [None, None, NAN, INF, 0.0, 1.7, 180.0],
    "admissionweight": [None, None, -INF, -0.0, 80.5],
    "age": [
        None,
        "",
        "> 89",
        ">89",
        "57",
        " 57 ",
        "007",
        "1234",
        "+5",
        "71.5",
        "５７",
        "57\n",
        "\t57",
    ],
    "ethnicity": [
        None,
        None,
        "",
        "Hispanic ",
        "caucasian",
        "Métis",
        "Ａ",
        "\U0001f600",
        "it's ${x}\\",
        *ETHNICITIES,
    ],
    "gender": [None, "", "male", "Male", "Female", "Female"],
    "celllabel": [None, "capillary refill", "Capillary Refill", "Capillary Refill"],
    "cellattributevalue": [
        None,
        "",
        "hands",
        "feet",
        "Hands",
        "normal",
        "< 2 seconds",
        "> 2 seconds",
    ],
    "labname": [
        None,
        "",
        "PH",
        "lactate",
        "Heart Rate",
        "glucose",
        "glucose",
        "pH",
        "pH",
    ],
    "labresult": [None, NAN, INF, -0.0, 0.0, 7.4, 140.0, 1e12],
    "labmeasurenamesystem": [None, "mg/dl", "mg/dL", "mg/dL"],
    CHART_TYPE: [
        None,
        "",
        "heart rate",
        "Heart\xa0Rate",
        "Temp. (°C)",
        "`x`",
        *["GCS Total"] * 3,
        *CHART_NAMES,
    ],
    CHART_VALUE: [
        *[
            None,
            "",
            " ",
            "88",
            "88.0",
            " +88 ",
            "8.80e+01",
            ".5",
            "5.",
            "-0",
            "1e999",
            "1e-999",
            "88\n",
            "\t88",
        ],
        *[
            "12d",
            "1f",
            "0x1p3",
            "1_0",
            "NaN",
            "Infinity",
            "９６",
            "120/80",
            "e5",
            ".",
            GCS_MEDICATED_TEXT,
            GCS_MEDICATED_TEXT,
        ],
        "1" * 30_000 + ' "made-up", note',
    ],
}
_EDGE_CASE_IDS = [
    "1.5",
    "x",
    "1e-5",
    "9223372036854775808",
    "9223372036854775807",
    "9007199254740993.0",
    "-3",
    "0e5",
    " 4 ",
]


def make_admission(stay_id, **overrides):
    return {STAY_ID: stay_id, "gender": "Male", **overrides}


def make_capillary_refill(stay_id, offset, result):
    return {
        STAY_ID: stay_id,
        OFFSET: offset,
        "celllabel": "Capillary Refill",
        "cellattributevalue": result,
    }


def make_lab(stay_id, offset, name, result, unit=None):
    return {
        STAY_ID: stay_id,
        OFFSET: offset,
        "labname": name,
        "labresult": result,
        "labmeasurenamesystem": unit,
    }


def make_chart(stay_id, offset, name, text):
    return {STAY_ID: stay_id, OFFSET: offset, CHART_TYPE: name, CHART_VALUE: text}


def add_row_seq(rows, start=0):
    return [{"row_seq": row_seq, **row} for row_seq, row in enumerate(rows, start)]


def make_line_rows(files):
    """Convert ``{file name: lines}`` to line table rows. A None line is skipped, leaving a gap in ``line_no``."""
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
        if text is not None
    ]


def arrow_table(name, rows):
    schema = pa.schema(
        [
            (column, _ARROW_TYPES[type_name])
            for column, type_name in _TABLE_SCHEMAS[name].items()
        ]
    )
    return pa.Table.from_pylist(rows, schema)


def write_tables(output_dir: Path, **rows) -> str:
    """Write every test table as Parquet. Omitted tables are written with no rows."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in _TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(name, rows.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_csv_files(output_dir: Path, lines) -> str:
    """Reconstruct CSV files from line table rows and write them to ``output_dir``."""
    sorted_lines = sorted(lines, key=itemgetter("file_name", "line_no"))
    for name, rows in groupby(sorted_lines, itemgetter("file_name")):
        (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / name).write_bytes(
            "".join(row["line_text"] + "\n" for row in rows).encode()
        )
    return str(output_dir)


def generate_messy_tables(seed=1):
    """Generate small tables with frequent nulls, ties, duplicates, extreme IDs and unparseable text."""
    rng = random.Random(seed)
    stay_ids = [None, 0, -7, 2**63 - 1, *range(1, 70)]
    start = datetime(2025, 3, 1, tzinfo=UTC)
    feed = [
        {
            **row,
            "entered_at": rng.choice(
                [
                    None,
                    *(
                        start + timedelta(minutes=m)
                        for m in (0, 29, 31, 59.99, 60, 5000)
                    ),
                ]
            ),
        }
        for row in _generate_messy_events(rng, [None, *range(50, 140)], 500)
    ]
    user_events = [
        {
            "event_id": rng.randrange(6),
            "ts": rng.choice(
                [
                    None,
                    datetime(1960, 1, 1),
                    *(
                        datetime(2024, 3, 10, 2, 30, 0, microsecond)
                        for microsecond in (0, 1)
                    ),
                ]
            ),
            "user_id": rng.choice([None, *range(14)]),
            "event_type": rng.choice(
                [None, "Click", "click", "click", "view", "purchase", "error"]
            ),
            "value": rng.choice([None, NAN, -INF, -1.0, 2.5]),
        }
        for _ in range(500)
    ]
    return {
        "train_events": _generate_messy_events(rng, stay_ids, 1500),
        "score_events": _generate_messy_events(rng, [None, *range(40, 100)], 600),
        "event_feed": rng.sample(feed + feed[:60], len(feed) + 60),
        "train_outcomes": [
            {STAY_ID: stay_id, LABEL: rng.choice([0, 0, 0, 0, 1, 1, 1, 2, None])}
            for stay_id in range(-7, 64)
        ],
        "submission_template": [
            {STAY_ID: stay_id, LABEL: 0.5} for stay_id in range(45, 110)
        ],
        "export_lines": make_line_rows(_generate_messy_files(rng)),
        "customer": [{"c_custkey": key} for key in range(2, 18)],
        "events": user_events,
    }


def _generate_messy_events(rng, stay_ids, n_rows):
    rows = []
    for row_seq in rng.sample([-(2**63), 2**63 - 1, *range(-50, n_rows - 52)], n_rows):
        row = {
            "row_seq": row_seq,
            STAY_ID: stay_ids[9] if rng.random() < 1 / 3 else rng.choice(stay_ids),
        }
        families = rng.choices(
            FAMILIES, weights=[1.2, 1, 2, 5], k=rng.choice([0, 1, 1, 1, 2])
        )
        columns = [
            OFFSET,
            "unitvisitnumber",
            *(marker for family in families for marker in family.markers),
        ]
        rows.append(
            row | {column: rng.choice(_EDGE_CASE_VALUES[column]) for column in columns}
        )
    return rows


def _generate_messy_files(rng):
    def format_field(value):
        text = (
            rng.choice(["", "NA", "None", "#N/A N/A"])
            if value is None
            else str(value).replace("\n", " ")
        )
        return (
            '"' + text.replace('"', '""') + '"'
            if rng.random() < 0.1 or {'"', ","} & set(text)
            else text
        )

    def generate_stay_id():
        return rng.choice(
            [
                None,
                rng.choice(_EDGE_CASE_IDS),
                f"{rng.randrange(30)}.0",
                *[rng.randrange(30)] * 7,
            ]
        )

    def maybe_corrupt_line(line, header):
        return rng.choice(
            [
                *[line] * 25,
                "",
                header,
                line + ",x",
                line + '"',
                line[: len(line) // 2],
                f'"0"1{line}',
            ]
        )

    def build_csv_lines(columns, rows, line_ending):
        header = ",".join(
            format_field(column.removesuffix("_minutes"))
            for column in ["index", *columns]
        )
        records = (
            ",".join(
                format_field(value)
                for value in [
                    0,
                    *map({**row, STAY_ID: generate_stay_id()}.get, columns),
                ]
            )
            for row in rows
        )
        return [
            line + line_ending
            for line in (
                rng.choice(["", "\ufeff"]) + header,
                *(maybe_corrupt_line(r, header) for r in records),
            )
        ]

    files = {}
    for site, line_ending in {"b": "", "a": "\r", "Z": "", "é": "\r"}.items():
        for name in ("train_x", "test_x"):
            columns = [STAY_ID, "ward", *rng.sample(list(RECORD_TYPES), 14)]
            files[f"{site}/{name}.csv"] = build_csv_lines(
                rng.sample(columns, 16),
                _generate_messy_events(rng, range(30), 150),
                line_ending,
            )
        labels = [
            {LABEL: rng.choice([0, 0, 0, 1, "1.0", " 0e0 ", None, 2, 0.5, "yes"])}
            for _ in range(30)
        ]
        files[f"{site}/train_y.csv"] = build_csv_lines(
            rng.sample([STAY_ID, LABEL], 2), labels, line_ending
        )
    return files | {
        "no_header/train_x.csv": [None, "0,1", ""],
        "empty_header/train_x.csv": ["\ufeff\r", "0,1"],
        "broken_header/train_x.csv": [f',{STAY_ID},"age', "0,1,50"],
        "id_first/train_x.csv": [f"{STAY_ID},age", "1,50"],
        "semicolons/test_x.csv": [f";{STAY_ID};age", "0;1;50"],
        "header_only/train_x.csv": [f',{STAY_ID},"say ""hi""",'],
        "blank/train_x.csv": [None, "", "\r"],
        "notes.csv": ["a,b,c", "1,2.5", "99999999999999999999,1e5,", "\r\r"],
    }
