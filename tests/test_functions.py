"""Test SQL expression helpers against Python reference implementations. All malformed input is synthetic."""

import itertools
import math
from decimal import Decimal

import pytest

from wardscore.functions.csv_fields import split_fields, unescape
from wardscore.functions.names import slugify
from wardscore.functions.numbers import parse_decimal, parse_small_whole, parse_whole
from wardscore.functions.sql import ident, literal
from wardscore.sources.tables import create_local_dataframe


def generate_all_strings(alphabet, max_length):
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in itertools.product(alphabet, repeat=length)
    ]


def evaluate(spark, expression, texts):
    df = create_local_dataframe(
        spark, [(text,) for text in texts], "text string"
    ).repartition(4)
    return dict(df.selectExpr("text", expression).collect())


def reference_parse_decimal(text):
    try:
        number = float(text)
    except ValueError:
        return None
    return (
        number
        if math.isfinite(number) and set(text) <= set("0123456789+-.eE ")
        else None
    )


def reference_split_fields(line):
    fields, state = [""], "start"
    for char in line:
        if char == "," and state != "quoted":
            fields.append("")
            state = "start"
        elif char == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif (char == '"') != (state == "closed"):
            return None
        else:
            fields[-1] += char
            state = "quoted" if state in ("quoted", "closed") else "plain"
    return None if state == "quoted" else fields


NUMBER_STRINGS = [
    *generate_all_strings("019.e-+ ", 4),
    *["12d", "1f", "0x10", "1_0", "NaN", "Infinity", "９６", "1\n", "\t1"],
    *["1e999", "1e-999999999", "8.80E+01", "1" * 400],
    *[
        "9223372036854775807",
        "9223372036854775808",
        "-9223372036854775808",
        "-9223372036854775809.0",
        "1200e-2",
    ],
    *[
        "9007199254740993.0",
        "12." + "0" * 41 + "1",
        "11.99999",
        "0" * 60 + "7",
        "0." + "9" * 25,
    ],
]


def test_parse_decimal(spark):
    assert evaluate(spark, parse_decimal("text"), NUMBER_STRINGS) == {
        text: reference_parse_decimal(text) for text in NUMBER_STRINGS
    }


def test_parse_whole(spark):
    def reference_parse_bigint(text):
        exact = None if reference_parse_decimal(text) is None else Decimal(text)
        return (
            int(exact)
            if exact is not None
            and exact == exact.to_integral()
            and -(2**63) <= exact < 2**63
            else None
        )

    assert evaluate(spark, parse_whole("text"), NUMBER_STRINGS) == {
        text: reference_parse_bigint(text) for text in NUMBER_STRINGS
    }


def test_parse_small_whole(spark):
    numbers = {text: reference_parse_decimal(text) for text in NUMBER_STRINGS}
    expected = {
        text: number if number is not None and number.is_integer() else None
        for text, number in numbers.items()
    }
    assert evaluate(spark, parse_small_whole("text"), NUMBER_STRINGS) == expected


def test_split_fields_matches_reference_on_short_and_long_lines(spark):
    lines = [
        *generate_all_strings('a,"\r', 7),
        '"' + 'x"",' * 20_000 + '",b',
        '"a",' * 20_000,
        '"' + "x" * 50_000,
    ]
    fields = evaluate(
        spark, f"transform({split_fields('text')}, field -> {unescape('field')})", lines
    )
    assert fields == {line: reference_split_fields(line) for line in lines}


def test_literals_and_identifiers_round_trip_through_sql_parser(spark):
    values = [
        "it's",
        "back\\slash",
        "${env:HOME}",
        "50%_\n",
        "",
        None,
        True,
        -(2**63),
        0.1,
        -1e-320,
        float("inf"),
    ]
    df = spark.range(1).selectExpr(
        *(f"{literal(value)} AS {ident(f'a.`b {i}')}" for i, value in enumerate(values))
    )
    assert df.first().asDict() == {f"a.`b {i}": value for i, value in enumerate(values)}


@pytest.mark.parametrize(
    ("category", "name"),
    [
        ("Other/Unknown", "other_unknown"),
        ("< 2 seconds", "lt_2_seconds"),
        ("> 2 seconds", "gt_2_seconds"),
        ("°", "blank"),
    ],
)
def test_slugify(category, name):
    assert slugify(category) == name
