"""Synthetic test texts and edge-case rows that every operator must handle."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wardscore.sources.tables import create_local_dataframe

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Ünï cöde 😀 İ line \x00 \x1f",
    "x" * 50_000,
)

# Column names that collide with the operators' internal columns or require quoting.
EDGE_CASE_COLUMNS = (
    "row",
    "words",
    "lines",
    "doc",
    "chunk",
    "node",
    "key",
    "found",
    "group",
    "length",
    "a.b",
    "we`ird",
)


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    return create_local_dataframe(spark, list(rows), "doc_id bigint, text string")


def generate_words(seed: int, n_words: int, vocabulary: int = 1_000_000) -> list[str]:
    """Return random alphabetic words. With the default vocabulary size, different seeds share no passages."""
    randrange = random.Random(seed).randrange
    return [
        "w"
        + "".join(chr(ord("a") + int(digit)) for digit in str(randrange(vocabulary)))
        for _ in range(n_words)
    ]


def spaced(*passages: list[str]) -> str:
    return " ".join(word for passage in passages for word in passage)


def fold(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def verbatim_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold(text))


def word_ngrams(words: list[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def with_edge_case_columns(df: DataFrame, *conflicting_names: str) -> DataFrame:
    """Add a column for each of ``EDGE_CASE_COLUMNS`` and ``conflicting_names``, with its name as its value."""
    return df.select(
        "*",
        *(lit(name).alias(name) for name in (*EDGE_CASE_COLUMNS, *conflicting_names)),
    )


def assert_columns_preserved(df: DataFrame) -> None:
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    rows = df.collect()
    assert rows and all(row[name] == name for row in rows for name in EDGE_CASE_COLUMNS)


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not re.search(
        "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
    )
