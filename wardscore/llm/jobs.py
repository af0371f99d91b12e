"""Corpus jobs. Each applies one operator, with its default settings, to a full table in a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    sha2,
)

from wardscore.llm.alignment import align_tokens, count_links, add_link_support
from wardscore.llm.chat import audit_conversations, format_conversations, text_parts
from wardscore.llm.decontamination import find_contamination
from wardscore.llm.frames import text_or_empty, to_utf8_bytes
from wardscore.llm.inputs import read_benchmark, read_documents, read_labels
from wardscore.llm.licenses import scan_licenses
from wardscore.llm.near_dedup import near_duplicate_groups
from wardscore.llm.packing import pack_sequences
from wardscore.llm.quality import (
    FORMAT_RULES,
    ABUSIVE_WORDS,
    make_abuse_rule,
    apply_quality_rules,
)
from wardscore.llm.quality_classifier import score_quality, train_quality_model
from wardscore.llm.search import rank_documents
from wardscore.llm.sharding import (
    assign_shards,
    add_shard_placement,
    build_uniform_tree,
)
from wardscore.llm.substring_dedup import deduplicate_substrings
from wardscore.llm.token_counts import count_tokens, load_vocabulary
from wardscore.llm.tokenizer_pair import TokenizerPair
from wardscore.llm.url_filter import ALLOW, BLOCK, filter_urls, train_url_model
from wardscore.llm.words import split_verbatim_words
from wardscore.session import materialize, repartition_if_small

SHARDS = 8
QUALITY_THRESHOLD = 0.3
IS_HELD_OUT = "crc32(binary(string(doc_id))) % 5 <=> 0"

# Static allow and block rules, keyed by host and path.
URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}


def classify_urls(pages: DataFrame, labelled_urls: DataFrame) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to a model trained on ``labelled_urls`` (url, blocked)."""
    return filter_urls(
        pages.select("page_id", "url"), URL_RULES, train_url_model(labelled_urls)
    ).drop("url")


def compute_chat_digests(
    conversations: DataFrame, vocabulary_path: str | None = None
) -> DataFrame:
    """Format plain-text conversations, then parse the result and compute audit digests."""
    turns = conversations.withColumn("parts", text_parts("text"))
    return audit_conversations(
        format_conversations(turns, load_vocabulary(vocabulary_path))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings and return each document's removed word count and a hash of the remaining words."""
    remaining_text = concat_ws(" ", split_verbatim_words(text_or_empty("text")))
    deduplicated_df = deduplicate_substrings(read_documents(spark, data_dir))
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", sha2(remaining_text, 256).alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is kept as the group's representative."""
    return near_duplicate_groups(read_documents(spark, data_dir))


def token_counts(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Count the pre-tokens and tokens in each document."""
    return count_tokens(
        read_documents(spark, data_dir), load_vocabulary(vocabulary_path)
    ).drop("text")


def pack_documents(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Pack documents by token count. Each gets an end-of-document token, so null and empty ones are packed too."""
    counts_df = count_tokens(
        docs.select("doc_id", "text"), load_vocabulary(vocabulary_path)
    )
    return pack_sequences(counts_df.selectExpr("doc_id", "n_tokens + 1 AS n_tokens"))


def packed_sequences(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Return the training sequence and position assigned to each document chunk."""
    return pack_documents(read_documents(spark, data_dir), vocabulary_path)


def quality_verdicts(
    spark: SparkSession, data_dir: str, abusive_words: Sequence[str] = ABUSIVE_WORDS
) -> DataFrame:
    """Return each document's quality metrics and the rule that rejects it, if any."""
    docs = repartition_if_small(read_documents(spark, data_dir), ["doc_id"])
    return apply_quality_rules(
        docs, [*FORMAT_RULES, make_abuse_rule(abusive_words)]
    ).drop("text")


def shard_manifest(
    spark: SparkSession, data_dir: str, shards: int = SHARDS
) -> DataFrame:
    """Return each document's size, checksum, shard and slot, plus its assignment if one more shard were added."""
    text = to_utf8_bytes("text")
    entries_df = read_documents(spark, data_dir).select(
        "doc_id",
        (length(text).cast("bigint") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded_df = add_shard_placement(
        assign_shards(entries_df, build_uniform_tree(shards)),
        build_uniform_tree(shards + 1),
        prefix="grown_",
    )
    return sharded_df.select(
        *entries_df.columns, "shard", "slot", "grown_shard", "region", "rack"
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark, with a count and hash of the matched item ids."""
    docs = repartition_if_small(read_documents(spark, data_dir), ["doc_id"])
    return find_contamination(docs, read_benchmark(spark, data_dir)).selectExpr(
        *("doc_id", "n_words", "n_hit"),
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences that each document names or quotes, as comma-separated strings."""
    label_cols = {name: array_join(name, ",") for name in ("base_labels", "labels")}
    return (
        scan_licenses(read_documents(spark, data_dir))
        .drop("matches")
        .withColumns(label_cols)
    )


def token_alignments(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's tokens across two tokenizers and report the corpus frequency of its alignment links."""
    docs = repartition_if_small(read_documents(spark, data_dir), ["doc_id"])
    aligned_df = align_tokens(
        docs, TokenizerPair.from_folder(tokenizer_dir), with_tokens=False
    )
    digest = expr("if(n_groups > 0, sha2(groups, 256), '')")
    aligned_df = materialize(
        aligned_df.withColumn("groups_sha256", digest).drop("groups")
    )
    support_df = add_link_support(aligned_df, count_links(aligned_df))
    return support_df.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Train a quality classifier and score each document. Labels for a fifth of the ids are held out for evaluation."""
    docs = read_documents(spark, data_dir)
    model = train_quality_model(
        docs, read_labels(spark, data_dir).where(f"NOT ({IS_HELD_OUT})")
    )
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", expr(IS_HELD_OUT).alias("held_out"), "score", predicted
    )


def benchmark_rankings(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` documents for each benchmark item. This also finds paraphrased copies."""
    return rank_documents(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir), k
    )
