"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from wardscore.llm.frames import checkpoint_and_reset_stats


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges ``(a, b)``, return ``(node, root)`` for every non-root node.

    The root is the smallest node in the component. Edges are rebalanced across partitions, and each task first reduces
    its partition to stars. The steps then repeat until every component is a star, which takes roughly logarithmically
    many iterations in the longest path. Neighbours are aggregated with ``min`` and never collected, so there is no
    limit on node degree.
    """
    rebalanced_edges = (
        input_edges.where("a <> b").select("a", "b").hint("rebalance", "a", "b")
    )
    edges = checkpoint_and_reset_stats(
        rebalanced_edges.mapInArrow(_find_local_components, "node bigint, root bigint")
    )
    while not _has_converged(edges):
        edges = _small_star(_large_star(edges))
    return edges


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each non-root node to the smallest node reachable through the partition's edges."""
    edges = np.hstack(
        [np.zeros((2, 0), np.int64), *(np.array(batch.columns) for batch in batches)]
    )
    nodes, endpoints = np.unique_inverse(edges)
    roots = np.arange(len(nodes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    yield pa.record_batch({"node": nodes, "root": nodes[roots]}).filter(
        nodes != nodes[roots]
    )


def _find_min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    """Return each node's smallest neighbour. Checkpointed because AQE cannot split a skewed join over an aggregate."""
    return checkpoint_and_reset_stats(
        edges.groupBy(col("node").alias(join_key)).agg(F.min("root").alias("least"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with its smallest neighbour, if that is smaller."""
    joined_df = edges.join(_find_min_neighbours(edges, "root"), "root", "left")
    return checkpoint_and_reset_stats(
        joined_df.select("node", coalesce("least", "root").alias("root"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    joined_df = edges.join(_find_min_neighbours(edges, "node"), "node")
    return checkpoint_and_reset_stats(
        joined_df.selectExpr(
            "if(root = least, node, root) AS node", "least AS root"
        ).distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (end, has_root)")
    return (
        endpoints.groupBy("end")
        .agg(expr("any(has_root) AND count(*) > 1 AS loose"))
        .where("loose")
        .count()
        == 0
    )
