"""Near-duplicate document clustering using fast similarity sketches, LSH banding and exact verification.

An all-pairs comparison within each LSH bucket would be quadratic in the clusters that matter most. Instead:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each bucket member is verified only against the bucket's leader, its most central member. This connects a cluster
   of near-duplicates in linear time. A bucket whose members then share one component needs no further comparisons.
3. Members of the remaining buckets, which mostly share only boilerplate, go through an exact prefix filter. Those that
   could still reach the threshold with another component are packed into blocks of similar documents. Each document
   is sent once to every block that may contain a match and compared with that block's members in a batch.

No bucket is capped or skipped, and only member-leader pairs and verified edges are materialized as rows. Buckets and
shingles are reduced by partial aggregation and joined back from checkpoints, which lets adaptive query execution
split skewed partitions.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    count,
    explode,
    expr,
    min_by,
    sha2,
    struct,
    to_json,
    xxhash64,
)

from wardscore.llm.components import find_connected_components
from wardscore.llm.frames import (
    make_batched_udf,
    cast_column,
    expand_struct_once,
    checkpoint_and_free_shuffles,
    prefix_passthrough_columns,
    passthrough_name,
    restore_passthrough_columns,
    to_utf8_bytes,
)
from wardscore.llm.shingles import JaccardSimilarity
from wardscore.operators.joins import broadcast_if_small
from wardscore.operators.ordering import add_running_totals

DEFAULT_SIMILARITY = JaccardSimilarity()
LOT_SHINGLES = 1 << 18

# Fixed per-document overhead, in shingles, which limits a block to 1,024 documents.
_DOCUMENT_SHINGLES = 256


def near_duplicate_groups(
    docs: DataFrame,
    similarity: JaccardSimilarity = DEFAULT_SIMILARITY,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size forms one shingle,
    and long texts are never truncated. ``component_id`` is the smallest id reachable through verified edges, and the
    document with that id is kept.

    Null or blank texts produce no edges. Neither do rows with a null id, which are kept and have a null component.
    Rows that share an id are versions of one document: all their edges count, and all get that document's result.
    Other columns are ignored regardless of name. Empty input returns no rows.
    """
    texts = docs.select(
        cast_column(id_col, "bigint").alias("doc_id"),
        to_utf8_bytes(text_col).alias("text"),
    )
    sketch_udf = make_batched_udf(
        similarity.summary, "n_shingles bigint, digest binary, bands array<bigint>"
    )
    texts = texts.withColumn("version", xxhash64("text"))
    sketches = checkpoint_and_free_shuffles(
        expand_struct_once(texts, sketch_udf("text")).drop("text")
    )
    valid_sketches = sketches.where("doc_id IS NOT NULL AND digest IS NOT NULL")
    shingle_sets = valid_sketches.groupBy("digest").agg(
        expr("min(struct(doc_id, version)) one"), expr("first(bands) bands")
    )
    # Assign each shingle set a surrogate key, since one document id may map to multiple texts.
    shingle_sets = checkpoint_and_free_shuffles(
        shingle_sets.selectExpr(
            "monotonically_increasing_id() AS node", "one.*", "digest", "bands"
        )
    )

    exact_matches = valid_sketches.selectExpr("digest", "doc_id AS a").join(
        shingle_sets.selectExpr("digest", "doc_id AS b"), "digest"
    )
    roots = find_connected_components(
        exact_matches.drop("digest").union(
            _find_similarity_edges(shingle_sets, texts, similarity)
        )
    )
    return _with_components(
        sketches.withColumnRenamed("doc_id", "node"), roots
    ).selectExpr(
        "node AS doc_id",
        "n_shingles",
        "component AS component_id",
        "node <=> component AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = DEFAULT_SIMILARITY,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that :func:`near_duplicate_groups` keeps, unchanged. Rows with a null id are always kept.

    Rows with the same id and text are deduplicated by keeping the one whose other columns sort first as JSON. Only
    rows with duplicate ids are shuffled for this step.
    """
    groups = near_duplicate_groups(docs, similarity, id_col, text_col).where(
        "doc_id IS NOT NULL"
    )
    duplicate_ids = broadcast_if_small(
        groups.groupBy("doc_id", "kept")
        .count()
        .where("NOT kept OR count > 1")
        .drop("count")
    )
    rows = prefix_passthrough_columns(docs, doc_id=cast_column(id_col, "bigint"))
    unique_rows = rows.join(duplicate_ids, "doc_id", "left_anti")
    if duplicate_ids.where("kept").isEmpty():
        return restore_passthrough_columns(unique_rows)
    first_row = min_by(
        struct(*rows.columns),
        to_json(struct(*rows.drop(passthrough_name(text_col)).columns)),
    )
    duplicate_rows = rows.join(duplicate_ids.where("kept"), "doc_id", "left_semi")
    deduplicated = duplicate_rows.groupBy(
        "doc_id", sha2(cast_column(passthrough_name(text_col), "string"), 256)
    ).agg(first_row.alias("first"))
    return restore_passthrough_columns(
        unique_rows.unionByName(deduplicated.select("first.*"))
    )


def _find_similarity_edges(
    shingle_sets: DataFrame, texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return edges between document ids that connect every pair of similar shingle sets sharing a bucket."""
    members = checkpoint_and_free_shuffles(_assign_bucket_leaders(shingle_sets))
    pairs = checkpoint_and_free_shuffles(
        members.selectExpr("leader AS a", "node AS b").distinct()
    )
    candidate_nodes = shingle_sets.join(
        pairs.select(explode(array("a", "b")).alias("node")).distinct(),
        "node",
        "left_semi",
    )
    candidate_nodes = broadcast_if_small(
        candidate_nodes.select("node", "doc_id", "version")
    )
    texts = checkpoint_and_free_shuffles(
        texts.join(candidate_nodes, ["doc_id", "version"])
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    roots = find_connected_components(_verify_candidate_pairs(pairs, texts, similarity))

    unresolved_texts = texts.join(
        _find_unresolved_members(
            checkpoint_and_free_shuffles(_with_components(members, roots))
        ),
        "node",
    )
    edges = roots.toDF("a", "b").union(
        _find_cross_component_edges(unresolved_texts, similarity)
    )
    for side in ("a", "b"):
        edges = edges.join(
            candidate_nodes.toDF(side, f"id_{side}", "version").drop("version"), side
        )
    return edges.select("id_a", "id_b")


def _assign_bucket_leaders(shingle_sets: DataFrame) -> DataFrame:
    """Pair each bucket's members with its ``leader``, the member with the most collisions across all its buckets.

    This favors the original among edited copies, and the page with the least unique content among pages that share
    boilerplate, so the leader is the member that matches the most others.
    """
    members = shingle_sets.select("node", explode("bands").alias("bucket"))
    shared_buckets = checkpoint_and_free_shuffles(
        members.groupBy("bucket").count().where("count > 1")
    )
    members = checkpoint_and_free_shuffles(
        members.join(shared_buckets, "bucket").selectExpr(
            "*", "sum(count) OVER (PARTITION BY node) AS meetings"
        )
    )
    leaders = members.groupBy("bucket").agg(
        expr("min(struct(-meetings, node)).node AS leader")
    )
    return (
        members.join(checkpoint_and_free_shuffles(leaders), "bucket")
        .where("node <> leader")
        .select("bucket", "node", "leader")
    )


def _with_components(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return (
        nodes.join(roots, "node", "left")
        .withColumn("component", coalesce("root", "node"))
        .drop("root")
    )


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    for side in ("a", "b"):
        pairs = pairs.join(texts.toDF(side, f"text_{side}").hint("merge"), side)
    return checkpoint_and_free_shuffles(
        pairs.where(
            make_batched_udf(similarity.links, "boolean")("text_a", "text_b")
        ).select("a", "b")
    )


def _find_unresolved_members(members: DataFrame) -> DataFrame:
    """Return the non-leader members that share a bucket with a non-leader from another component."""
    mixed_buckets = (
        members.groupBy("bucket")
        .agg(expr("min(component) <> max(component) AS mixed"))
        .where("mixed")
    )
    return (
        members.join(checkpoint_and_free_shuffles(mixed_buckets), "bucket", "left_semi")
        .select("node", "component")
        .distinct()
    )


def _find_cross_component_edges(
    texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return edges that connect every pair of similar ``texts``, given each text's current ``component``."""
    prefixes = checkpoint_and_free_shuffles(_compute_prefix_tokens(texts, similarity))
    if prefixes.isEmpty():
        return prefixes.select("node", "component")

    def find_edges(block_pair: pa.Table) -> pa.Table:
        index_pairs = similarity.links_among(
            block_pair["text"].to_pylist(), block_pair["component"].to_numpy()
        )
        edges = block_pair["node"].to_numpy()[
            np.array(list(index_pairs), np.int64).reshape(-1, 2)
        ]
        return pa.table({"a": edges[:, 0], "b": edges[:, 1]})

    candidates = checkpoint_and_free_shuffles(
        _find_candidate_block_pairs(_assign_blocks(prefixes), similarity.percent)
    ).join(texts.hint("merge"), "node")
    return candidates.groupBy("low_lot", "high_lot").applyInArrow(
        find_edges, "a bigint, b bigint"
    )


def _compute_prefix_tokens(
    texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return each document's prefix tokens. Similar documents in different components must share at least one.

    Only shingles that occur in multiple components can be shared by such a pair. They are ordered by ascending
    frequency, and shingles that occur in exactly the same documents count as one token. ``reach`` is the number of
    shingles remaining in a document, starting at a token. It bounds the overlap of any pair with that token as its
    rarest shared one, so boilerplate generates no candidate pair unless it makes up nearly all of both documents.
    """
    hash_udf = make_batched_udf(
        lambda text: similarity.shingle_hashes(text).view(np.int64), "array<bigint>"
    )
    shingle_sets = checkpoint_and_free_shuffles(
        texts.select("node", "component", hash_udf("text").alias("hashes"))
    )
    shingle_sets = expand_struct_once(
        shingle_sets, expr("struct(bigint(size(hashes)) AS size)")
    )
    shingles = shingle_sets.selectExpr(
        "node", "component", "size", "explode(hashes) AS shingle"
    )
    shingle_stats = shingles.groupBy("shingle").agg(
        count("*").alias("frequency"),
        bit_xor(xxhash64("node")).alias("token"),
        expr("min(component) <> max(component) AS crosses"),
    )
    suffix_length = (
        "count(*) OVER (PARTITION BY node ORDER BY frequency DESC, token DESC) AS reach"
    )
    return (
        shingles.join(
            checkpoint_and_free_shuffles(shingle_stats.where("crosses")), "shingle"
        )
        .selectExpr("frequency", "token", "component", "node", "size", suffix_length)
        .where(f"100 * reach >= {similarity.percent} * size")
        .distinct()
    )


def _assign_blocks(prefixes: DataFrame) -> DataFrame:
    """Add each document's block id as ``lot``, keeping components contiguous and sorted by most frequent token."""
    doc_weights = checkpoint_and_free_shuffles(
        prefixes.selectExpr(
            "node", "component", f"size + {_DOCUMENT_SHINGLES} AS load"
        ).distinct()
    )
    top_tokens = checkpoint_and_free_shuffles(
        prefixes.groupBy("component").agg(
            expr("max(struct(frequency, token)).token AS theme")
        )
    )
    running_totals = add_running_totals(
        doc_weights.join(top_tokens, "component"),
        [],
        ["theme", "component", "node"],
        ["load"],
    )
    return checkpoint_and_free_shuffles(
        prefixes.join(
            running_totals.selectExpr("node", f"load_before DIV {LOT_SHINGLES} AS lot"),
            "node",
        )
    )


def _find_candidate_block_pairs(
    prefixes: DataFrame, threshold_percent: int
) -> DataFrame:
    """For each ``node``, pair its own block with every block that may contain a match.

    Similarity t requires an overlap of t / (1 + t) times the sum of both set sizes. For each token, a block is
    summarized by its minimum size, maximum ``reach`` and ``owner``: the component shared by all its documents
    containing the token, or null if their components differ.
    """
    bounds = F.min("other_size").alias("other_size"), F.max("other_reach").alias(
        "other_reach"
    )
    postings = prefixes.selectExpr(
        "token", "component", "lot other_lot", "size other_size", "reach other_reach"
    )
    sole_component = expr(
        "if(min(component) = max(component), min(component), NULL) AS owner"
    )
    block_stats = checkpoint_and_free_shuffles(
        postings.groupBy("token", "other_lot")
        .agg(sole_component, *bounds)
        .withColumn("owner", struct("owner"))
    )
    can_match = f"{100 + threshold_percent} * least(reach, other_reach) >= {threshold_percent} * (size + other_size)"
    # Prune at the component level first to avoid enumerating the blocks of a document's own component.
    candidates = prefixes.join(
        checkpoint_and_free_shuffles(
            block_stats.groupBy("token", "owner").agg(*bounds)
        ),
        "token",
    )
    candidates = candidates.where(
        f"NOT component <=> owner.owner AND {can_match}"
    ).drop("other_size", "other_reach")
    block_pairs = candidates.join(block_stats, ["token", "owner"]).where(can_match)
    return block_pairs.selectExpr(
        "node", "least(lot, other_lot) low_lot", "greatest(lot, other_lot) high_lot"
    ).distinct()
