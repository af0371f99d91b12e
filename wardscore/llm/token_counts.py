"""Token counting under a unigram model, using Viterbi decoding over a prefix trie.

The best segmentation of a prefix does not depend on what follows it. The distinct pre-tokens in each batch of texts
are therefore inserted into a trie, and each node's forward score is computed once for all pre-tokens with that prefix.
A pre-token's terminal node holds its token count. No shuffle is required.
"""

import math
import os
from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from wardscore.llm.frames import (
    expand_struct_once,
    prefix_passthrough_columns,
    text_or_empty,
    restore_passthrough_columns,
)

VOCABULARY_FILE = "piece_bpe_32k.model"
BATCH_BYTES = 4 << 20
UNKNOWN_PENALTY = 10.0

_CODE_POINT_BITS = 21
_NARROW_LEVEL = 8


def load_vocabulary(path: str | None = None) -> dict[str, float]:
    """Load a SentencePiece model's pieces and their log-probabilities. Word-initial pieces start with a space.

    ``path`` defaults to ``VOCABULARY_FILE`` in the ``TOKENIZER_DIR`` directory. Unigram scores are used unchanged.
    A BPE model stores merge ranks instead, which are converted to probabilities using Zipf's law. Counts are then
    exact for the derived unigram model, but only approximate the BPE counts.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    scores = {
        model.id_to_piece(piece_id).replace(
            "\N{LOWER ONE EIGHTH BLOCK}", " "
        ): model.get_score(piece_id)
        for piece_id in range(model.get_piece_size())
        if not (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
            or model.is_unused(piece_id)
        )
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
    ranked_pieces = sorted(scores, key=scores.get, reverse=True)
    return {
        piece: -math.log(rank * harmonic_sum)
        for rank, piece in enumerate(ranked_pieces, 1)
    }


class PrefixTrie:
    """An array-backed trie of distinct, non-empty strings. Nodes are numbered in level order, with the root as 0.

    ``characters`` holds the concatenated strings. For each position in it, ``depths`` gives the offset within its
    string and ``nodes`` gives the corresponding node. ``firsts`` holds the first position of each non-root node, and
    ``terminals`` holds the terminal node of each string.
    """

    def __init__(self, strings: pa.Array):
        order = pc.sort_indices(strings).to_numpy()
        strings = strings.take(order)
        lengths = pc.utf8_length(strings).to_numpy()
        joined = pc.binary_join(
            pa.ListArray.from_arrays([0, len(strings)], strings), ""
        )[0].as_py()
        self.characters = np.frombuffer(joined.encode("utf-32-le"), "<i4")
        ends = np.cumsum(lengths, dtype=np.int32)
        positions = np.arange(len(joined), dtype=np.int32)
        starts = np.repeat(ends - lengths, lengths)
        self.depths = positions - starts

        # In sorted order, each string shares nodes with its predecessor along their longest common prefix.
        prev_lengths = np.repeat(np.append(np.int32(0), lengths[:-1]), lengths)
        is_mismatch = (self.depths >= prev_lengths) | (
            self.characters != self.characters[positions - prev_lengths]
        )
        is_new = np.maximum.accumulate(np.where(is_mismatch, positions, -1)) >= starts
        level_order = np.argsort(
            self.depths.astype(np.min_scalar_type(lengths.max())), kind="stable"
        )
        self.nodes = np.empty_like(positions)
        self.nodes[level_order] = np.cumsum(is_new[level_order], dtype=np.int32)
        self.firsts = level_order[is_new[level_order]]
        self.terminals = np.empty_like(ends)
        self.terminals[order] = self.nodes[ends - 1]

    def ancestors(self, positions: np.ndarray, distance: int) -> np.ndarray:
        """Return the ancestors ``distance`` levels above the nodes at ``positions``."""
        return np.where(
            self.depths[positions] >= distance, self.nodes[positions - distance], 0
        )


class TokenCounter:
    """Counts the tokens in the most probable segmentation, breaking ties by fewest tokens.

    Each text is prefixed with a space and split into pre-tokens before every space and line feed. An out-of-vocabulary
    character falls back to one token per UTF-8 byte and scores ``UNKNOWN_PENALTY`` below the rarest piece.

    Costs are complex numbers: the real part is the negated score and the imaginary part is the token count. NumPy
    compares real parts first, so a single minimum gives both the best segmentation's cost and its token count.
    """

    def __init__(self, vocabulary: Mapping[str, float]):
        self._unknown_cost = UNKNOWN_PENALTY - min(vocabulary.values(), default=0.0)
        # Build a separate trie of reversed pieces to find all pieces that end at a given node.
        transitions: dict[int, int] = {}
        costs = {}
        for piece, score in vocabulary.items():
            state = 0
            for character in reversed(piece):
                state = transitions.setdefault(
                    state << _CODE_POINT_BITS | ord(character), len(transitions) + 1
                )
            costs[state] = complex(-score, 1)
        self._moves = pd.Index(list(transitions), dtype=np.int64)
        self._costs = np.array(
            [costs.get(state, 0j) for state in range(len(transitions) + 1)]
        )

    def count(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the pre-token and token counts of each UTF-8 text, using one trie for the whole batch."""
        joined = b"".join(b" " + text for text in texts if text)
        byte_values = np.frombuffer(joined, np.uint8)
        offsets = np.append(
            np.flatnonzero((byte_values == ord(" ")) | (byte_values == ord("\n"))),
            len(joined),
        ).astype(np.int32)
        cumulative_counts = np.zeros(len(offsets), np.int64)
        if joined:
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(joined)]
            pre_tokens = pa.Array.from_buffers(
                pa.string(), len(offsets) - 1, buffers
            ).dictionary_encode()
            trie = PrefixTrie(pre_tokens.dictionary)
            counts = self._forward_costs(trie)[trie.terminals].imag.astype(np.int64)
            cumulative_counts[1:] = np.cumsum(counts[pre_tokens.indices.to_numpy()])
        bounds = np.searchsorted(
            offsets, np.cumsum([0, *(len(text) + bool(text) for text in texts)])
        )
        return np.diff(bounds), np.diff(cumulative_counts[bounds])

    def _forward_costs(self, trie: PrefixTrie) -> np.ndarray:
        """Compute each node's minimum cost (ancestor cost plus connecting piece cost), level by level."""
        nodes, ancestors, costs = self._arcs(trie)
        arc_offsets = np.cumsum(np.bincount(nodes))
        forward = np.zeros(len(arc_offsets), complex)
        level_widths = np.bincount(trie.depths[trie.firsts])
        high = 0
        n_wide_levels = np.flatnonzero(level_widths > _NARROW_LEVEL).max(initial=-1) + 1
        for low, high in pairwise(
            [0, *np.cumsum(level_widths[:n_wide_levels]).tolist()]
        ):
            arcs = slice(arc_offsets[low], arc_offsets[high])
            candidate_costs = forward[ancestors[arcs]] + costs[arcs]
            forward[low + 1 : high + 1] = np.minimum.reduceat(
                candidate_costs, arc_offsets[low:high] - arcs.start
            )
        forward[high + 1 :], arcs = math.inf, slice(arc_offsets[high], None)
        _relax_in_order(forward, nodes[arcs], ancestors[arcs], costs[arcs])
        return forward

    def _arcs(self, trie: PrefixTrie) -> list[np.ndarray]:
        """Return the lattice arcs (node, ancestor, cost), one per piece or unknown character that ends at a node."""
        arcs = []
        in_vocabulary = np.zeros(len(trie.characters), bool)
        positions = trie.firsts
        states = np.zeros(len(trie.firsts), np.int64)
        while len(positions):
            length = len(arcs) + 1
            transition_keys = (
                states << _CODE_POINT_BITS | trie.characters[positions - length + 1]
            )
            states = self._moves.get_indexer(transition_keys) + 1
            costs = self._costs[states]
            match_ends = positions[costs != 0]
            arcs.append(
                (
                    trie.nodes[match_ends],
                    trie.ancestors(match_ends, length),
                    costs[costs != 0],
                )
            )
            in_vocabulary[match_ends] |= length == 1
            can_extend = (states > 0) & (trie.depths[positions] >= length)
            positions = positions[can_extend]
            states = states[can_extend]

        oov_positions = trie.firsts[~in_vocabulary[trie.firsts]]
        n_bytes = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], trie.characters[oov_positions], side="right"
        )
        arcs.append(
            (
                trie.nodes[oov_positions],
                trie.ancestors(oov_positions, 1),
                self._unknown_cost + 1j * n_bytes,
            )
        )
        order = np.argsort(
            np.concatenate([nodes for nodes, _, _ in arcs]), kind="stable"
        )
        return [np.concatenate(arrays)[order] for arrays in zip(*arcs, strict=True)]


def _relax_in_order(
    forward: np.ndarray, nodes: np.ndarray, ancestors: np.ndarray, costs: np.ndarray
) -> None:
    """Relax arcs in the deep levels that only a few long pre-tokens reach, where looping is faster than vectorizing."""
    best_costs = forward.real.data
    counts = forward.imag.data
    for node, ancestor, cost, n_tokens in zip(
        nodes.data, ancestors.data, costs.real.data, costs.imag.data, strict=True
    ):
        candidate_cost = best_costs[ancestor] + cost
        if (
            candidate_cost < best_costs[node]
            or candidate_cost == best_costs[node]
            and counts[ancestor] + n_tokens < counts[node]
        ):
            best_costs[node], counts[node] = candidate_cost, counts[ancestor] + n_tokens


def count_tokens(
    docs: DataFrame,
    vocabulary: Mapping[str, float],
    text_col: str = "text",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add ``n_pre_tokens`` and ``n_tokens`` columns, computed by :class:`TokenCounter`.

    Each trie covers about ``batch_bytes`` of text, which bounds task memory and does not affect the counts.

    Null and empty texts have zero tokens, and no BOS or EOS token is added. Counts depend only on the row's full
    text, so duplicate rows get equal counts and ids are ignored. Invalid UTF-8 is counted as replacement characters.
    Empty input returns no rows. Other columns pass through unless an output column has the same name.
    """
    counter = TokenCounter(vocabulary)
    output_cols = ["n_pre_tokens", "n_tokens"]

    @arrow_udf("n_pre_tokens bigint, n_tokens bigint")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        batch_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // batch_bytes
        bounds = [0, *np.flatnonzero(np.diff(batch_ids)) + 1, len(texts)]
        counts = [
            counter.count(texts[start:end].to_pylist())
            for start, end in pairwise(bounds)
        ]
        return pa.StructArray.from_arrays(list(np.hstack(counts)), output_cols)

    texts_df = prefix_passthrough_columns(
        docs, text=make_valid_utf8(text_or_empty(text_col)).cast("binary")
    )
    return restore_passthrough_columns(
        expand_struct_once(texts_df, count_tokens_udf("text")), output_cols
    )
