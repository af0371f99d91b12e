"""Placement of rows on shards by a weighted hash tree of regions, racks and shards, in built-in functions alone.

A row descends the tree. At each level every child draws an exponential waiting time from a hash of the row's key and
its own name, at a rate equal to its weight, and the quickest wins. Each shard thus gets rows in proportion to its
weight. No draw depends on a sibling, so when weights change, a row can leave a subtree only if that one lost weight
or the one it enters gained some (Weil et al. 2006).

A shard may be closed, because it is only planned or out of service. Its weight still counts in the draws, and each
subtree above it is delayed by as long as its quickest open shard lags behind its quickest of all. Waiting times have
no memory, so the open shards stay in exact proportion, and opening one moves rows only into that shard.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    col,
    from_json,
    lit,
    ln,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

from wardscore.llm.frames import (
    cast_column,
    expand_struct_once,
    prefix_passthrough_columns,
    restore_passthrough_columns,
)
from wardscore.operators.ordering import add_row_numbers

LEVELS = ("region", "rack", "shard")

_HASH_BITS = 52


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree. A rack's weight is that of its shards, and a region's that of its racks."""

    region: str
    rack: str
    shard: int
    weight: float = 1.0
    is_open: bool = True


def build_uniform_tree(
    n_shards: int, shards_per_rack: int = 2, racks_per_region: int = 2
) -> list[Shard]:
    """Lay out equal shards from 0 and fill the last region up with closed ones, so that any count grows smoothly."""
    per_region = shards_per_rack * racks_per_region
    return [
        Shard(
            f"region-{shard // per_region}",
            f"rack-{shard // shards_per_rack}",
            shard,
            is_open=shard < n_shards,
        )
        for shard in range(math.ceil(n_shards / per_region) * per_region)
    ]


def add_shard_placement(
    rows: DataFrame, tree: Sequence[Shard], key_col: str = "doc_id", prefix: str = ""
) -> DataFrame:
    """Add ``region``, ``rack`` and ``shard``, each after ``prefix``, without a shuffle.

    The integer key and the tree alone decide, so rows with equal keys stay together, and so do all without one.
    """
    _validate_tree(tree)
    kind = "struct<name: string, path: string, weight: double, has_closed: boolean>"
    for _ in LEVELS[1:]:
        kind = f"struct<name: string, path: string, weight: double, has_closed: boolean, children: array<{kind}>>"
    children = from_json(lit(json.dumps(_build_nodes(tree, LEVELS))), f"array<{kind}>")

    placed = prefix_passthrough_columns(rows, key=cast_column(key_col, "bigint"))
    names = {}
    for depth, level in enumerate(LEVELS):
        times = _compute_placement_scores(children, col("key"), len(LEVELS) - depth - 1)
        quickest = array_min(
            transform(times, lambda time, i: struct(time, i.alias("index")))
        )["index"]
        placed = expand_struct_once(placed, struct(quickest.alias(f"choice_{depth}")))
        chosen = children[col(f"choice_{depth}")]
        names[prefix + level] = chosen["name"].cast(
            "int" if level == "shard" else "string"
        )
        children = chosen["children"]
    return restore_passthrough_columns(placed.withColumns(names), list(names))


def assign_shards(
    rows: DataFrame, tree: Sequence[Shard], key_col: str = "doc_id"
) -> DataFrame:
    """Add what :func:`place` adds, and a ``slot`` that numbers each shard's rows from 0 without gaps.

    Slots follow the keys, with null first; rows with equal keys get consecutive slots in no promised order. No shard
    passes through a single task. All other columns, texts of any length or null, are carried along unread,
    unless a new one replaces them by name. An empty table gives no rows.
    """
    placed = prefix_passthrough_columns(
        add_shard_placement(rows, tree, key_col),
        shard=col("shard"),
        key=cast_column(key_col, "bigint"),
    )
    return restore_passthrough_columns(
        add_row_numbers(placed, ["shard"], ["key"], "slot"), ["slot"]
    )


def _validate_tree(tree: Sequence[Shard]) -> None:
    if not any(shard.is_open for shard in tree):
        raise ValueError("The tree needs an open shard")
    if len({shard.shard for shard in tree}) < len(tree):
        raise ValueError("Shard numbers must be distinct")
    if not all(0 < shard.weight < math.inf for shard in tree):
        raise ValueError("Weights must be positive; close a shard to empty it")


def _build_nodes(
    shards: Sequence[Shard], levels: Sequence[str], parent: str = ""
) -> list[dict]:
    nodes, name_of = [], attrgetter(levels[0])
    for name, group in groupby(sorted(shards, key=name_of), name_of):
        below, path = list(group), f"{parent}/{name}"
        node = {
            "name": str(name),
            "path": path,
            "weight": math.fsum(shard.weight for shard in below),
            "has_closed": not all(shard.is_open for shard in below),
        }
        nodes.append(
            node | {"children": _build_nodes(below, levels[1:], path)}
            if levels[1:]
            else node
        )
    return nodes


def _exponential_draw(node: Column, key: Column) -> Column:
    uniform = (
        shiftrightunsigned(xxhash64(key, node["path"]), 64 - _HASH_BITS) + 0.5
    ) / 2.0**_HASH_BITS
    return -ln(uniform) / node["weight"]


def _compute_placement_scores(nodes: Column, key: Column, levels_below: int) -> Column:
    """Return for each node how long the key waits for an open shard in it."""

    def delay(node: Column) -> Column:
        if not levels_below:
            return lit(math.inf)
        quickest = array_min(
            transform(node["children"], lambda child: _exponential_draw(child, key))
        )
        return (
            array_min(
                _compute_placement_scores(node["children"], key, levels_below - 1)
            )
            - quickest
        )

    return transform(
        nodes,
        lambda node: _exponential_draw(node, key)
        + when(node["has_closed"], delay(node)).otherwise(0.0),
    )
