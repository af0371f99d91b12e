"""Detect and remove benchmark contamination in training documents.

A generalised suffix automaton is built from the normalised benchmark items. A single pass over a document gives the
longest match with any item ending at each word. The corpus is never checkpointed, and is shuffled only when the
benchmark needs multiple automata.
"""

from array import array
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    sha2,
    struct,
    unhex,
)

from wardscore.llm.frames import (
    make_batched_udf,
    cast_column,
    expand_struct_once,
    collect_item_blocks,
    broadcast_by_value,
    prefix_passthrough_columns,
    passthrough_name,
    restore_passthrough_columns,
    to_utf8_bytes,
)
from wardscore.llm.suffix_automaton import NONE, ROOT, SuffixAutomaton, to_int32_array
from wardscore.llm.words import ALPHANUMERIC, merge_spans
from wardscore.operators.columns import union_all_by_name
from wardscore.operators.joins import broadcast_if_small
from wardscore.session import materialize

WINDOW = 13
COVERAGE_PERCENT = 5
BLOCK_BYTES = 48 << 20

_MATCH_COLUMN_TYPES = {
    "n_words": "bigint",
    "n_hit": "bigint",
    "longest_match": "bigint",
    "item_ids": "array<string>",
    "spans": "array<struct<start: bigint, end: bigint>>",
}
_EMPTY_MATCHES = {"longest_match": 0, "item_ids": [], "spans": []}


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW,
    coverage_percent: float = COVERAGE_PERCENT,
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate each row with its overlap with ``benchmark``, a table of ``item_id`` and ``text``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A word matches if it is
    part of a run of at least ``ngram_size`` words from an item, or of an entire shorter item. The added columns are:

    * ``n_words`` and ``n_hit``: the total and matched word counts;
    * ``longest_match``: the longest run of words shared with any item, even if too short to count as a match;
    * ``item_ids``: the distinct ids of the matched items, sorted as strings;
    * ``spans``: the maximal ranges of matched words;
    * ``contaminated``: true if there are matches and they cover at least ``coverage_percent`` of the words.

    The benchmark size is computed first. Up to ``block_bytes`` fit in one automaton, which uses about eight times that
    much memory per task, and the corpus is scanned once. Each additional block needs another scan, which keeps only
    one narrow row per distinct text. Those rows are joined to the corpus once, regardless of the number of blocks.

    Null texts in either table have no words. An item with a null id still matches but is not listed, and duplicate
    items count once. Each row's result depends only on its full text, so duplicate rows get identical results.
    Empty input returns no rows. Other columns pass through unless an added column has the same name.
    An empty benchmark matches nothing.
    """
    matches_df = _match_benchmark(
        docs, benchmark, ngram_size, coverage_percent, text_col, block_bytes
    )
    return restore_passthrough_columns(
        matches_df, [*_MATCH_COLUMN_TYPES, "contaminated"]
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW,
    coverage_percent: float = COVERAGE_PERCENT,
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags as contaminated and remove matched spans from the rest.

    The output has the same columns as ``docs``. Rows without a match, including null texts, are returned unchanged.
    """
    retained_df = _match_benchmark(
        docs, benchmark, ngram_size, coverage_percent, text_col, block_bytes
    ).where("NOT contaminated")
    return restore_passthrough_columns(
        retained_df.withColumn(
            passthrough_name(text_col),
            coalesce(cast_column("remainder", "string"), passthrough_name(text_col)),
        )
    )


class _BenchmarkMatcher:
    """A suffix automaton over one block of benchmark items, with an index of the n-grams ending in each state.

    N-grams are numbered by state and width. Each state points to a linked list of its own n-grams followed by those
    of its suffixes. The list has at most one n-gram per width.
    """

    def __init__(self, items: pa.Table, ngram_size: int):
        self._item_ids = items["item_id"].to_pylist()
        texts = items["text"].to_pylist()
        self._automaton = automaton = SuffixAutomaton(map(ALPHANUMERIC.split, texts))
        keys, item_indices = array("q"), array("i")
        for item_index, words in enumerate(map(ALPHANUMERIC.split, texts)):
            width = min(ngram_size, len(words))
            keys.extend(
                {state << 32 | width for state in automaton.windows(words, width)}
            )
            item_indices.extend([item_index] * (len(keys) - len(item_indices)))
        order = np.argsort(keys)
        ngram_keys, offsets = np.unique(np.asarray(keys)[order], return_index=True)
        self._owners = to_int32_array(np.asarray(item_indices)[order])
        self._owner_starts = to_int32_array(np.append(offsets, len(order)))

        states = ngram_keys >> 32
        suffix_links = np.maximum(automaton.links, ROOT)
        heads = np.full(len(suffix_links), NONE)
        is_boundary = np.diff(states, prepend=NONE, append=NONE) != 0
        heads[states[is_boundary[:-1]]] = np.flatnonzero(is_boundary[:-1])
        head_states = np.where(
            heads == NONE, suffix_links, np.arange(len(suffix_links))
        )
        while (head_states != head_states[head_states]).any():
            head_states = head_states[head_states]
        self._firsts = to_int32_array(heads[head_states])
        self._widths = to_int32_array(ngram_keys & 0xFFFFFFFF)
        self._nexts = to_int32_array(
            np.where(
                is_boundary[1:],
                heads[head_states[suffix_links[states]]],
                np.arange(len(states)) + 1,
            )
        )

    def scan(self, text: bytes, prior_matches: dict | None = None) -> tuple:
        """Return this block's matches merged with ``prior_matches``, plus the cleaned text if anything matched."""
        prior_matches = prior_matches or _EMPTY_MATCHES
        words = ALPHANUMERIC.split(text)
        longest_match, spans = prior_matches["longest_match"], [
            (span["start"], span["end"]) for span in prior_matches["spans"]
        ]
        heads, matched_ngrams = self._firsts, set()
        for end, length, state in self._automaton.matches(words):
            if length > longest_match:
                longest_match = length
            ngram = heads[state]
            while ngram != NONE:
                if self._widths[ngram] <= length:
                    spans.append((end - self._widths[ngram], end))
                    matched_ngrams.add(ngram)
                ngram = self._nexts[ngram]
        spans, offsets = merge_spans(spans), self._owner_starts
        matched_ids = {
            self._item_ids[item_index]
            for ngram in matched_ngrams
            for item_index in self._owners[offsets[ngram] : offsets[ngram + 1]]
        }
        item_ids = sorted(matched_ids.union(prior_matches["item_ids"]) - {None})
        cleaned_text = ALPHANUMERIC.cut(text, spans) if spans else None
        return (
            len(words),
            sum(end - start for start, end in spans),
            longest_match,
            item_ids,
            spans,
            cleaned_text,
        )


def _match_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int,
    coverage_percent: float,
    text_col: str,
    block_bytes: int,
) -> DataFrame:
    if ngram_size < 1:
        raise ValueError("A window needs at least one word")
    spark = docs.sparkSession
    df = prefix_passthrough_columns(docs)
    text = to_utf8_bytes(passthrough_name(text_col))
    passthrough_cols = df.columns
    items = benchmark.select(
        cast_column("item_id", "string").alias("item_id"),
        to_utf8_bytes("text").alias("text"),
    )
    blocks = collect_item_blocks(items, block_bytes)
    block_matches = []
    block = next(blocks)
    for next_block in blocks:
        matcher = broadcast_by_value(spark, _BenchmarkMatcher(block, ngram_size))
        block_matches.append(
            _scan_distinct_texts(df.select(text.alias("text")), matcher)
        )
        matcher.destroy()
        block = next_block

    if block_matches:
        df = df.withColumn("digest", _hash_text(text)).join(
            broadcast_if_small(_merge_block_matches(block_matches)), "digest", "left"
        )
    scan_result = _make_scan_udf(
        broadcast_by_value(spark, _BenchmarkMatcher(block, ngram_size))
    )(text, *(["earlier"] if block_matches else []))
    df = df.select(*passthrough_cols, explode(F.array(scan_result)).alias("found"))
    is_contaminated = (col("n_hit") > 0) & (
        100 * col("n_hit") >= coverage_percent * col("n_words")
    )
    return df.select(*passthrough_cols, "found.*").withColumn(
        "contaminated", is_contaminated
    )


def _make_scan_udf(matcher: Broadcast) -> Callable[..., Column]:
    return_type = ", ".join(
        f"{name} {data_type}"
        for name, data_type in {**_MATCH_COLUMN_TYPES, "remainder": "binary"}.items()
    )
    return make_batched_udf(lambda *row: matcher.value.scan(*row), return_type)


def _hash_text(text: Column) -> Column:
    return unhex(sha2(text, 256))


def _scan_distinct_texts(texts: DataFrame, matcher: Broadcast) -> DataFrame:
    """Checkpoint one block's matches for each distinct text. Rows are deduplicated map-side before the shuffle."""
    matches_df = expand_struct_once(texts, _make_scan_udf(matcher)("text"))
    return materialize(
        matches_df.select(
            _hash_text(col("text")).alias("digest"), *_EMPTY_MATCHES
        ).distinct()
    )


def _merge_block_matches(block_matches: Sequence[DataFrame]) -> DataFrame:
    """Aggregate each text's matches (at most one row per block) into the ``earlier`` struct."""
    array_aggs = (
        flatten(collect_list(name)).alias(name) for name in ("item_ids", "spans")
    )
    prior_matches = struct(F.max("longest_match").alias("longest_match"), *array_aggs)
    return (
        union_all_by_name(block_matches)
        .groupBy("digest")
        .agg(prior_matches.alias("earlier"))
    )
