"""A frequent-pattern tree (FP-tree) of documents with exact branch-and-bound top-k search.

Terms are numbered by descending frequency, and a document's path lists its terms in that order. Common terms are
therefore shared near the root, and duplicates and near duplicates end up in the same small subtree.
"""

import heapq
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np

from wardscore.llm.ragged import sizes_to_offsets

# Maps term weights, term counts and a length norm to each term's score contribution. Must be non-decreasing in the
# count and non-increasing in the norm.
TermScoreFn = Callable[[np.ndarray, np.ndarray, int], np.ndarray]


class Node(NamedTuple):
    """A subtree, summarised as an upper bound on its documents.

    The summary holds every term in the subtree with its maximum count, the minimum length norm and the minimum id.
    A leaf describes its documents exactly and lists their ids in ascending order.
    """

    terms: np.ndarray
    counts: np.ndarray
    norm: int
    first_id: int
    children: Sequence["Node"] = ()
    doc_ids: Sequence[int] = ()


def build_tree(documents: Iterable[Node]) -> Node:
    """Build a tree and return its root. Requires at least one document, each with its terms in ascending order.

    Paths are compressed: nodes exist only where paths branch or end. With the paths sorted, those depths are the
    common prefix lengths of adjacent paths.
    """

    def sort_key(document: Node) -> tuple[bytes, bytes, int]:
        return (
            document.terms.astype(">u4").tobytes(),
            document.counts.tobytes(),
            document.norm,
        )

    leaves = []
    for _, group in groupby(sorted(documents, key=sort_key), sort_key):
        duplicates = sorted(group, key=lambda document: document.first_id)
        leaves.append(
            duplicates[0]._replace(
                doc_ids=[document.first_id for document in duplicates]
            )
        )

    depths = [
        _common_prefix_length(leaf.terms, next_leaf.terms)
        for leaf, next_leaf in pairwise(leaves)
    ]
    stack: list[tuple[int, list[Node]]] = []
    for node, depth in zip(leaves, [*depths, -1], strict=True):
        while stack and stack[-1][0] > depth:
            node = _make_branch_node([*stack.pop()[1], node])
        if not stack or stack[-1][0] < depth:
            stack.append((depth, []))
        stack[-1][1].append(node)
    return stack[0][1][0]


class _Items(NamedTuple):
    """A batch of non-empty queries. Their ``terms`` are concatenated into one flat array, including duplicates."""

    numbers: np.ndarray
    terms: np.ndarray
    sizes: np.ndarray
    starts: np.ndarray

    def where(self, mask: np.ndarray) -> "_Items":
        sizes = self.sizes[mask]
        return _Items(
            self.numbers[mask],
            self.terms[mask.repeat(self.sizes)],
            sizes,
            sizes.cumsum() - sizes,
        )


class TopKDocuments:
    """The top ``k`` documents per query across all trees searched so far, by descending score, then ascending id."""

    def __init__(
        self,
        query_terms: np.ndarray,
        query_sizes: np.ndarray,
        weights: np.ndarray,
        score_fn: TermScoreFn,
        k: int,
    ):
        self._items = _Items(
            np.arange(len(query_sizes)),
            query_terms,
            query_sizes,
            sizes_to_offsets(query_sizes)[:-1],
        ).where(query_sizes > 0)
        self._weights = weights
        self._gains = score_fn
        self._k = k
        self._gain_by_term = np.zeros_like(weights)
        self._heaps: list[list[tuple[int, int]]] = [[] for _ in query_sizes]
        # The score and id a document must beat to enter the top k. The initial values exclude zero scores.
        self._last_scores = np.zeros(len(query_sizes), np.int64)
        self._last_ids = np.full(len(query_sizes), np.iinfo(np.int64).min)
        self.bounds_computed = 0

    def search(self, root: Node) -> None:
        """Search a tree depth-first. Each query prunes subtrees whose upper bound cannot beat its k-th best document.

        Queries share one traversal, so a node's bounds are computed in one vectorised operation for all active queries.
        """
        stack = [(root, self._items)]
        while stack:
            node, queries = stack.pop()
            bounds = self._bounds(node, queries)
            wins_ties = node.first_id < self._last_ids[queries.numbers]
            can_improve = bounds + wins_ties > self._last_scores[queries.numbers]
            if not can_improve.any():
                continue
            if node.children:
                queries = queries if can_improve.all() else queries.where(can_improve)
                stack += [(child, queries) for child in reversed(node.children)]
            else:
                for query_index, score in zip(
                    queries.numbers[can_improve].tolist(),
                    bounds[can_improve].tolist(),
                    strict=True,
                ):
                    self._admit(query_index, score, node.doc_ids[: self._k])

    def hits(self) -> Iterator[tuple[int, int, int]]:
        """Yield ``(query_index, doc_id, score)`` for each query's top-k documents."""
        return (
            (query_index, -negated_id, score)
            for query_index, heap in enumerate(self._heaps)
            for score, negated_id in heap
        )

    def _bounds(self, node: Node, queries: _Items) -> np.ndarray:
        self.bounds_computed += len(queries.numbers)
        self._gain_by_term[node.terms] = self._gains(
            self._weights.take(node.terms), node.counts, node.norm
        )
        bounds = np.add.reduceat(self._gain_by_term.take(queries.terms), queries.starts)
        self._gain_by_term[node.terms] = 0
        return bounds

    def _admit(self, query_index: int, score: int, doc_ids: Sequence[int]) -> None:
        heap = self._heaps[query_index]
        for doc_id in doc_ids:
            (heapq.heappush if len(heap) < self._k else heapq.heappushpop)(
                heap, (score, -doc_id)
            )
        if len(heap) == self._k:
            self._last_scores[query_index], self._last_ids[query_index] = (
                heap[0][0],
                -heap[0][1],
            )


def _common_prefix_length(path: np.ndarray, other_path: np.ndarray) -> int:
    min_length = min(len(path), len(other_path))
    mismatches = np.flatnonzero(path[:min_length] != other_path[:min_length])
    return mismatches[0] if len(mismatches) else min_length


def _make_branch_node(children: Sequence[Node]) -> Node:
    entries = np.concatenate([child.terms << 32 | child.counts for child in children])
    entries.sort()
    terms = entries >> 32
    is_max_count = np.append(terms[:-1] != terms[1:], True)
    min_norm = min(child.norm for child in children)
    min_id = min(child.first_id for child in children)
    return Node(
        terms[is_max_count],
        entries[is_max_count] & 0xFFFFFFFF,
        min_norm,
        min_id,
        children,
    )
