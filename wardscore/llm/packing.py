"""Best-fit bin packing of documents into training sequences of several allowed lengths."""

import math
from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, lit

from wardscore.llm.frames import cast_column
from wardscore.session import materialize

# The cost of training on one sequence, in tokens: a fixed overhead, the tokens themselves, and attention.
SEQUENCE_COSTS = {
    length: 64 + length + length**2 / 65536 for length in (512, 1024, 2048, 4096, 8192)
}
PIECES_PER_GROUP = 10_000

_PIECE_COLUMNS = ("doc_id", "token_start", "n_tokens")
_PLACEMENT_COLUMNS = ("sequence_id", "sequence_offset", "sequence_tokens", "capacity")


def pack_sequences(
    docs: DataFrame,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    id_col: str = "doc_id",
    length_col: str = "n_tokens",
    group_pieces: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Pack all document tokens into sequences whose lengths are keys of ``costs``.

    A document is split only if it exceeds the maximum sequence length, into pieces of that length plus a remainder.
    Pieces are hash-partitioned into groups of about ``group_pieces``, and each group is packed independently by
    :func:`pack_best_fit`. Every group has the corpus's length distribution, so this wastes about one short sequence
    per group. Identical pieces are counted and distributed round-robin across consecutive groups. The result
    therefore depends only on the rows, not on their order or partitioning.

    Returns one row per piece: ``doc_id``, ``token_start`` and ``n_tokens`` identify it, ``sequence_id`` and
    ``sequence_offset`` give its placement, and ``sequence_tokens`` and ``capacity`` give the sequence's utilization.
    Sequence ids are unique but not consecutive.

    A null, zero or negative length produces one row with zero tokens and no sequence. Rows with a null or duplicate
    id are packed normally, and ties in length are broken by id. Other columns are ignored regardless of name. Empty
    input returns no rows.
    """
    if not costs or min(costs) < 1 or min(costs.values()) <= 0:
        raise ValueError(
            "Packing needs at least one sequence length, and positive lengths and costs"
        )
    costs, max_length = dict(costs), max(costs)
    length = greatest(cast_column(length_col, "bigint"), lit(0))
    pieces = materialize(
        docs.select(
            cast_column(id_col, "bigint").alias("doc_id"), length.alias("length")
        )
        .selectExpr(
            "*",
            f"explode(sequence(0L, greatest(length - 1, 0), {max_length}L)) AS token_start",
        )
        .selectExpr(
            "doc_id",
            "token_start",
            f"least(length - token_start, {max_length}) AS n_tokens",
        )
    )
    n_groups = max(math.ceil(pieces.count() / group_pieces), 1)
    group_assignments = (
        pieces.where("n_tokens > 0")
        .groupBy(*_PIECE_COLUMNS)
        .count()
        .selectExpr("*", f"explode(sequence(0L, least(count, {n_groups}) - 1)) AS turn")
        .selectExpr(
            *_PIECE_COLUMNS,
            f"(pmod(xxhash64({', '.join(_PIECE_COLUMNS)}), {n_groups}) + turn) % {n_groups} AS group",
            f"(count - turn + {n_groups - 1}) DIV {n_groups} AS copies",
        )
    )
    schema = ", ".join(f"{name} bigint" for name in _PIECE_COLUMNS + _PLACEMENT_COLUMNS)
    packed = group_assignments.groupBy("group").applyInArrow(
        lambda group: _pack_group(group, costs), schema
    )
    return packed.unionByName(pieces.where("n_tokens = 0"), allowMissingColumns=True)


def pack_best_fit(
    lengths: Sequence[int], costs: Mapping[int, float]
) -> list[tuple[int, list[int]]]:
    """Pack items using best-fit decreasing and return each bin's capacity and item indices.

    Each item, longest first, goes into the bin where it leaves the least free space, regardless of bin capacity. If
    no bin fits, a new one is opened at the capacity with the lowest cost per token it can still be filled with.
    Finally, each bin is downsized to the cheapest capacity that holds its contents.
    """
    capacities = sorted(costs)
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    remaining_tokens = sum(lengths)
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        length = lengths[item]
        best_fit_index = bisect_left(open_bins, (length, 0))
        if best_fit_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_index)
        else:
            _, free_space = min(
                (costs[size] / min(size, remaining_tokens), size)
                for size in capacities
                if size >= length
            )
            bin_id = len(bins)
            bins.append([])
        bins[bin_id].append(item)
        remaining_tokens -= length
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))

    def find_cheapest_capacity(items: list[int]) -> int:
        return min(
            capacities[bisect_left(capacities, sum(lengths[item] for item in items)) :],
            key=costs.get,
        )

    return [(find_cheapest_capacity(items), items) for items in bins]


def _pack_group(group: pa.Table, costs: Mapping[int, float]) -> pa.Table:
    group, first_id = (
        group.sort_by([(name, "ascending") for name in _PIECE_COLUMNS]),
        group["group"][0].as_py() << 32,
    )
    pieces = group.select(_PIECE_COLUMNS).take(
        np.arange(len(group)).repeat(group["copies"].to_numpy())
    )
    lengths = pieces["n_tokens"].to_pylist()
    placements = [()] * len(lengths)
    for sequence_id, (capacity, items) in enumerate(
        pack_best_fit(lengths, costs), first_id
    ):
        offset = 0
        sequence_tokens = sum(lengths[item] for item in items)
        for item in items:
            placements[item] = (sequence_id, offset, sequence_tokens, capacity)
            offset += lengths[item]
    return pa.table(
        [*pieces.columns, *map(pa.array, zip(*placements, strict=True))],
        names=_PIECE_COLUMNS + _PLACEMENT_COLUMNS,
    )
