"""Top-k lexical search over a corpus for a given set of queries, using BM25 with exact integer arithmetic.

A single scan reduces each document to its length and query-term frequencies. Corpus statistics are computed from
these term vectors. Each task then builds frequent-pattern trees (FP-trees) from its vectors and searches them by
branch and bound. Only each task's top-k results are shuffled, never texts or postings, so a frequent term costs no
more than a rare one.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr

from wardscore.llm.fp_tree import Node, TopKDocuments, build_tree
from wardscore.llm.frames import (
    cast_column,
    collect_item_blocks,
    broadcast_by_value,
    to_utf8_bytes,
)
from wardscore.llm.ragged import (
    sizes_to_offsets,
    from_lists,
    split_batches,
    to_list_array,
)
from wardscore.llm.words import ALPHANUMERIC
from wardscore.session import materialize

BLOCK_BYTES = 4 << 20
BATCH_BYTES = 4 << 20
TREE_ENTRIES = 1 << 19

_ALL_TERMS = -1


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25 scoring, with ``k1`` in tenths and ``b`` in percent. Scores are scaled by 1e9."""

    k1_tenths: int = 8
    b_percent: int = 75

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(f"{self} needs a k1 of at least 0 and a b from 0 to 100")

    @staticmethod
    def weight(doc_freq: int, n_documents: int) -> int:
        return math.floor(1000 * math.log((2 * n_documents + 2) / (2 * doc_freq + 1)))

    def norm(self, length: int, n_documents: int, total_length: int) -> int:
        """Return the length normalisation factor: 100 for an average-length document, higher for a longer one."""
        return (
            100 - self.b_percent + self.b_percent * length * n_documents // total_length
        )

    def gains(self, weights: np.ndarray, counts: np.ndarray, norm: int) -> np.ndarray:
        return weights * (
            1_000_000_000 * counts // (1000 * counts + self.k1_tenths * norm)
        )


DEFAULT_BM25 = Bm25()


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    scoring: Bm25 = DEFAULT_BM25,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the top ``k`` documents for each query as ``item_id``, ``rank`` (1-based), ``doc_id`` and ``score``.

    ``items`` holds the queries as ``item_id`` and ``text``. It is sized and then broadcast in blocks of
    ``block_bytes``, each requiring one corpus scan. Terms are runs of ASCII letters, digits and non-ASCII
    characters, with A to Z lowercased. A term repeated in a query counts once per occurrence.

    Only positive scores are returned, with ties broken by ascending id. Texts are never truncated. Queries that are
    null or have no terms match nothing, and such documents are excluded from the corpus. Documents are not
    deduplicated, so a duplicate may be returned twice; those with a null id count toward the statistics but are never
    returned. Queries are deduplicated, and distinct texts with the same or a null ``item_id`` are ranked separately.
    Other columns are ignored regardless of name. If either input is empty, no rows are returned.
    """
    if k < 1:
        raise ValueError("A ranking needs at least one place")
    texts_df = docs.select(
        cast_column(id_col, "bigint").alias("doc_id"),
        to_utf8_bytes(text_col).alias("text"),
    )
    blocks = collect_item_blocks(
        items.select("item_id", to_utf8_bytes("text").alias("text")), block_bytes
    )
    return reduce(
        lambda acc, df: acc.union(df),
        (_rank_block(texts_df, block, k, scoring) for block in blocks),
    )


def _rank_block(
    texts_df: DataFrame, items: pa.Table, k: int, scoring: Bm25
) -> DataFrame:
    spark = texts_df.sparkSession
    words, query_sizes = ALPHANUMERIC.split_all(items["text"].to_pylist())
    encoded_terms = words.dictionary_encode()
    vectors_df = materialize(_build_term_vectors(texts_df, encoded_terms.dictionary))
    doc_freqs, n_documents, total_length = _compute_corpus_stats(
        vectors_df, len(encoded_terms.dictionary)
    )

    frequency_order = np.argsort(-doc_freqs, kind="stable")
    term_ranks = np.argsort(frequency_order)
    weights = np.array(
        [
            scoring.weight(doc_freq, n_documents)
            for doc_freq in doc_freqs[frequency_order].tolist()
        ],
        np.int64,
    )
    broadcast_queries = broadcast_by_value(
        spark,
        (
            term_ranks,
            weights,
            term_ranks[encoded_terms.indices.to_numpy()],
            query_sizes,
        ),
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        term_ranks, weights, *query_terms = broadcast_queries.value
        top_k = TopKDocuments(*query_terms, weights, scoring.gains, k)
        for batch in split_batches(batches, "terms", TREE_ENTRIES):
            norms = [
                scoring.norm(length, n_documents, total_length)
                for length in batch["length"].to_pylist()
            ]
            top_k.search(build_tree(_paths(batch, term_ranks, norms)))
        hits = np.array(list(top_k.hits()), np.int64).reshape(-1, 3)
        yield pa.record_batch(list(hits.T), names=["item", "doc_id", "score"])

    candidates_df = vectors_df.where("doc_id IS NOT NULL AND size(terms) > 0")
    hits_df = candidates_df.mapInArrow(
        search_partition, "item bigint, doc_id bigint, score bigint"
    )
    item_ids_df = spark.createDataFrame(
        pa.table({"item": np.arange(len(items)), "item_id": items["item_id"]})
    )
    ranked_df = _merge_top_k(hits_df, k, vectors_df.rdd.getNumPartitions()).join(
        broadcast(item_ids_df), "item"
    )
    return materialize(ranked_df.select("item_id", "rank", "doc_id", "score"))


def _build_term_vectors(texts_df: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Return each document's token count (``length``), its in-vocabulary ``terms`` and their ``counts``."""
    broadcast_vocabulary = broadcast_by_value(texts_df.sparkSession, vocabulary)

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", BATCH_BYTES):
            words, lengths = ALPHANUMERIC.split_all(batch["text"].to_pylist())
            terms = (
                pc.index_in(words, broadcast_vocabulary.value).fill_null(-1).to_numpy()
            )
            doc_term_keys = np.repeat(np.arange(len(batch)) << 32, lengths) + terms
            doc_term_keys, counts = np.unique(
                doc_term_keys[terms >= 0], return_counts=True
            )
            sizes = np.bincount(doc_term_keys >> 32, minlength=len(batch))
            columns = [
                batch["doc_id"],
                lengths,
                to_list_array(doc_term_keys & 0xFFFFFFFF, sizes),
                to_list_array(counts, sizes),
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "length", "terms", "counts"]
            ).filter(lengths > 0)

    return texts_df.mapInArrow(
        count_terms, "doc_id bigint, length bigint, terms array<int>, counts array<int>"
    )


def _compute_corpus_stats(
    vectors_df: DataFrame, n_terms: int
) -> tuple[np.ndarray, int, int]:
    """Return each term's document frequency, the document count and the total corpus length."""
    postings_df = vectors_df.selectExpr(
        "length", f"explode(array_append(terms, {_ALL_TERMS})) AS term"
    )
    term_stats = (
        postings_df.groupBy("term")
        .agg(count("*").alias("holders"), F.sum("length").alias("length"))
        .toArrow()
    )
    doc_freqs, lengths = np.zeros((2, n_terms + 1), np.int64)
    terms = term_stats["term"].to_numpy()
    doc_freqs[terms], lengths[terms] = (
        term_stats["holders"].to_numpy(),
        term_stats["length"].to_numpy(),
    )
    return doc_freqs[:n_terms], int(doc_freqs[_ALL_TERMS]), int(lengths[_ALL_TERMS])


def _paths(
    vectors: pa.RecordBatch, term_ranks: np.ndarray, norms: list[int]
) -> Iterator[Node]:
    """Yield one node per document, with terms renumbered and sorted by descending document frequency."""
    (terms, sizes), (counts, _) = from_lists(vectors["terms"]), from_lists(
        vectors["counts"]
    )
    terms = term_ranks[terms]
    order = np.argsort(np.repeat(np.arange(len(sizes)) << 32, sizes) | terms)
    ends = sizes_to_offsets(sizes)[1:-1]
    paths = np.split(terms[order], ends)
    path_counts = np.split(counts[order].astype(np.int64), ends)
    return map(Node, paths, path_counts, norms, vectors["doc_id"].to_pylist())


def _merge_top_k(hits_df: DataFrame, k: int, n_partitions: int) -> DataFrame:
    """Merge per-partition hits in two stages, salting the first to keep groups to about ``k * sqrt(n_partitions)`` rows."""
    for partition_by in (
        f"item, pmod(xxhash64(doc_id), {math.isqrt(n_partitions) + 1})",
        "item",
    ):
        rank = expr(
            f"row_number() OVER (PARTITION BY {partition_by} ORDER BY score DESC, doc_id)"
        )
        hits_df = hits_df.withColumn("rank", rank).where(col("rank") <= k)
    return hits_df
