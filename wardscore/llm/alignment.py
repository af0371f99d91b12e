"""Align two tokenizations of the same text for cross-tokenizer distillation.

A cut is a shared token boundary: a byte offset at which tokens of both tokenizations end. The tokens between two cuts
form a group. Cuts are found by divide and conquer: binary search locates one near the middle of an interval, both
halves are processed recursively, and an interval with no cut is a group. A link pairs a group's last A and B tokens.

Each text is tokenized once, within its input partition. Only per-task counts of linked ID pairs are shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr

from wardscore.llm.frames import cast_column, broadcast_by_value, to_utf8_bytes
from wardscore.llm.ragged import (
    split_bytes,
    sizes_to_offsets,
    from_lists,
    split_batches,
    sum_segments,
    to_list_array,
)
from wardscore.llm.tokenizer_pair import TokenizerPair, TokenBatch

BATCH_BYTES = 1 << 20

_SUMMARY_SCHEMA = """
    doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, groups string,
    links struct<a_id: array<int>, b_id: array<int>, count: array<int>>"""
_TOKEN_FIELDS = (
    ", a_ids array<int>, b_ids array<int>, a_cuts array<int>, b_cuts array<int>"
)
_SEPARATORS = (",", "|", ";", "")


def align_tokens(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_tokens: bool = True,
) -> DataFrame:
    """Align each row's tokens, returning ``doc_id``, the token counts ``n_a`` and ``n_b``, ``n_groups``, and

    * ``groups``: the token IDs of all groups as a string, such as ``1,2|7;3|8,9``;
    * ``links``: the distinct linked pairs as the parallel arrays ``a_id``, ``b_id`` and ``count``;
    * if ``with_tokens`` is set, ``a_ids``, ``b_ids``, ``a_cuts`` and ``b_cuts``. The cuts are each group's exclusive
      end index, so group ``g`` contains ``a_ids[a_cuts[g - 1]:a_cuts[g]]``, and likewise for B.

    Texts are aligned in full, regardless of length. A text that is null or empty, or that either tokenizer would alter,
    has no tokens, groups or links. Document IDs are only passed through, so null and duplicate IDs are kept and equal
    texts get equal results. Other columns are ignored, regardless of their names. Empty input produces no rows.
    """
    tokenizers_bc = broadcast_by_value(docs.sparkSession, tokenizers)

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", BATCH_BYTES):
            groups = _TokenGroups(
                *tokenizers_bc.value.encode(batch["text"].to_pylist())
            )
            tokens = groups.tokens() if with_tokens else {}
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **groups.summary(), **tokens}
            )

    texts = docs.select(
        cast_column(id_col, "bigint").alias("doc_id"),
        to_utf8_bytes(text_col).alias("text"),
    )
    return texts.mapInArrow(
        align_partition, _SUMMARY_SCHEMA + (_TOKEN_FIELDS if with_tokens else "")
    )


def count_links(aligned: DataFrame) -> DataFrame:
    """Return each linked (``a_id``, ``b_id``) pair with its total ``count`` in the output of :func:`align_tokens`.

    When two tokens end at the same offset, one is a suffix of the other. So regardless of corpus size, the number of
    pairs is roughly bounded by the total bytes in both vocabularies, which is half a million for the standard ones.
    """
    pairs = aligned.selectExpr(
        "inline(arrays_zip(links.a_id, links.b_id, links.count)) AS (a_id, b_id, count)"
    )
    return pairs.groupBy("a_id", "b_id").agg(F.sum("count").alias("count"))


def add_link_support(aligned: DataFrame, link_counts: DataFrame) -> DataFrame:
    """Score each row's ``links`` against the output of :func:`count_links` for this or another corpus. Adds

    * ``n_links``: the number of links;
    * ``n_best``: the number of links whose pair is the most frequent for its B token ID, including ties;
    * ``count_sum``: the sum of the pair counts over all links. An unseen pair has count 0 and is never best.
    """
    is_best = expr("count = max(count) OVER (PARTITION BY b_id)")
    lookup = (
        link_counts.withColumn("best", is_best)
        .toArrow()
        .sort_by([("a_id", "ascending"), ("b_id", "ascending")])
    )
    # Append a sentinel that matches no link, to represent unseen pairs.
    pair_keys = np.append(
        _pack_int64(lookup["a_id"].to_numpy(), lookup["b_id"].to_numpy()),
        np.iinfo(np.int64).max,
    )
    lookup_bc = broadcast_by_value(
        aligned.sparkSession,
        (pair_keys, np.append(lookup["best"], False), np.append(lookup["count"], 0)),
    )

    @arrow_udf("n_links bigint, n_best bigint, count_sum bigint")
    def compute_support(links: pa.Array) -> pa.Array:
        pair_keys, best_flags, counts = lookup_bc.value
        (a_ids, sizes), (b_ids, _), (occurrences, _) = map(from_lists, links.flatten())
        link_keys = _pack_int64(a_ids, b_ids)
        indices = np.searchsorted(pair_keys, link_keys)
        indices[pair_keys[indices] != link_keys] = -1
        sums = [
            sum_segments(occurrences * values, sizes)
            for values in (1, best_flags[indices], counts[indices])
        ]
        return pa.StructArray.from_arrays(sums, ["n_links", "n_best", "count_sum"])

    return (
        aligned.withColumn("support", compute_support("links"))
        .select("*", "support.*")
        .drop("support")
    )


def find_shared_boundaries(
    a_ends: np.ndarray, b_ends: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the A tokens and B tokens that end at the same byte offset, in order.

    ``text_offsets`` delimits the A tokens of each text. The recursion runs breadth-first, so that each step is
    vectorized over the intervals of all texts. An interval is the range of A tokens that may still end at an inner cut.
    """
    b_matches = np.full(len(a_ends), -1)
    non_empty = np.diff(text_offsets) > 0
    low = text_offsets[:-1][non_empty]
    high = text_offsets[1:][non_empty] - 1
    b_matches[high] = np.searchsorted(b_ends, a_ends[high])
    while len(low):
        active = np.flatnonzero(low < high)
        low, high = low[active], high[active]
        mid = (low + high) >> 1
        cut = _next_common_end(a_ends, b_ends, mid, high, b_matches)
        # Skip the tokens in [mid, cut), which the search has just ruled out.
        low = np.column_stack([low, cut + 1]).ravel()
        high = np.column_stack([mid, high]).ravel()
    a_indices = np.flatnonzero(b_matches >= 0)
    return a_indices, b_matches[a_indices]


def _next_common_end(
    a_ends: np.ndarray,
    b_ends: np.ndarray,
    start: np.ndarray,
    stop: np.ndarray,
    b_matches: np.ndarray,
    window: int = 1,
) -> np.ndarray:
    """Return the index of the first A token in each range that ends where a B token ends, or ``stop`` if none does.

    Records the matching B index in ``b_matches``. End offsets are looked up in B by binary search. The search window
    doubles on each step, so a long group takes few steps.
    """
    probes = np.minimum(start + np.arange(window)[:, None], stop - 1)
    ends = a_ends[probes]
    b_indices = np.searchsorted(b_ends, ends)
    is_shared = b_ends[b_indices] == ends
    found = np.where(is_shared, probes, stop).min(axis=0)
    hits = np.flatnonzero(found < stop)
    b_matches[found[hits]] = b_indices[(found - start)[hits], hits]
    if len(pending := np.flatnonzero((found == stop) & (start + window < stop))):
        found[pending] = _next_common_end(
            a_ends,
            b_ends,
            start[pending] + window,
            stop[pending],
            b_matches,
            2 * window,
        )
    return found


def _pack_int64(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return high.astype(np.int64) << 32 | low


class _TokenGroups:
    """The aligned token groups of a batch of texts, each identified by the indices of its last A and B tokens."""

    def __init__(self, a: TokenBatch, b: TokenBatch):
        self._a, self._b = a, b
        self._a_lasts, self._b_lasts = find_shared_boundaries(
            a.ends, b.ends, sizes_to_offsets(a.sizes)
        )
        self._sizes = np.diff(np.searchsorted(self._a_lasts, sizes_to_offsets(a.sizes)))

    def summary(self) -> dict:
        counts = {"n_a": self._a.sizes, "n_b": self._b.sizes, "n_groups": self._sizes}
        return {**counts, "groups": self._texts(), "links": self._links()}

    def tokens(self) -> dict:
        def get_cuts(batch: TokenBatch, last_indices: np.ndarray) -> pa.Array:
            return to_list_array(
                last_indices
                + 1
                - sizes_to_offsets(batch.sizes)[:-1].repeat(self._sizes),
                self._sizes,
            )

        ids = {
            "a_ids": to_list_array(self._a.ids, self._a.sizes),
            "b_ids": to_list_array(self._b.ids, self._b.sizes),
        }
        return {
            **ids,
            "a_cuts": get_cuts(self._a, self._a_lasts),
            "b_cuts": get_cuts(self._b, self._b_lasts),
        }

    def _links(self) -> pa.Array:
        encoded = pa.array(
            _pack_int64(self._a.ids[self._a_lasts], self._b.ids[self._b_lasts])
        ).dictionary_encode()
        row_idx = np.arange(len(self._sizes)).repeat(self._sizes)
        row_pair_keys, counts = np.unique(
            _pack_int64(row_idx, encoded.indices.to_numpy()), return_counts=True
        )
        pair_keys = encoded.dictionary.to_numpy()[row_pair_keys & 0xFFFFFFFF]
        sizes = np.bincount(row_pair_keys >> 32, minlength=len(self._sizes))
        lists = [
            to_list_array(values, sizes)
            for values in (pair_keys >> 32, pair_keys & 0xFFFFFFFF, counts)
        ]
        return pa.StructArray.from_arrays(lists, ["a_id", "b_id", "count"])

    def _texts(self) -> pa.Array:
        """Serialize each text's groups to a string by dictionary-encoding each token ID with its trailing separator."""
        a, b = self._a, self._b
        a_codes = a.ids * len(_SEPARATORS)
        b_codes = b.ids * len(_SEPARATORS)
        a_codes[self._a_lasts] += _SEPARATORS.index("|")
        b_codes[self._b_lasts] += _SEPARATORS.index(";")
        b_codes[sizes_to_offsets(b.sizes)[1:][b.sizes > 0] - 1] += _SEPARATORS.index(
            ""
        ) - _SEPARATORS.index(";")

        run_lengths = np.column_stack(
            [np.diff(self._a_lasts, prepend=-1), np.diff(self._b_lasts, prepend=-1)]
        ).ravel()
        is_a = np.tile([True, False], len(self._a_lasts)).repeat(run_lengths)
        codes = np.empty(len(is_a), np.int32)
        codes[np.flatnonzero(is_a)], codes[np.flatnonzero(~is_a)] = a_codes, b_codes

        encoded = pa.array(codes).dictionary_encode()
        ids, separators = np.divmod(encoded.dictionary.to_numpy(), len(_SEPARATORS))
        parts = pc.binary_join_element_wise(
            pa.array(ids).cast(pa.string()), pa.array(_SEPARATORS).take(separators), ""
        )
        _, offsets, data = parts.take(encoded.indices).buffers()
        return split_bytes(
            data, np.frombuffer(offsets, np.int32)[sizes_to_offsets(a.sizes + b.sizes)]
        ).cast(pa.string())
