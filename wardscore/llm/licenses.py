"""License detection using an exact set-similarity join between text blocks and notice templates.

Tokens are word bigrams, so word order matters. A block matches a template if it contains enough of the template's
tokens. Tokens are ordered by block frequency across the corpus, then three filters prune pairs that cannot match
(Xiao et al. 2008) before the remaining candidates are verified:

* **Prefix:** the block must contain one of the template's rarest tokens. These are the join keys.
* **Length:** the block must contain at least as many template tokens as the minimum overlap.
* **Position:** enough tokens must remain, starting at the shared token, to reach the minimum overlap.
"""

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_intersect,
    collect_list,
    explode,
    expr,
    from_json,
    inline,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    transform,
)

from wardscore.llm.frames import (
    make_batched_udf,
    cast_column,
    expand_struct_once,
    to_utf8_bytes,
)
from wardscore.llm.license_templates import PHRASES, TEMPLATES
from wardscore.llm.words import ALPHANUMERIC
from wardscore.operators.joins import broadcast_if_small
from wardscore.session import materialize
from wardscore.sources.tables import create_local_dataframe

CONTAINMENT_PERCENT = 80
MIN_STRIDE = 64

_PARSED_TEXT_SCHEMA = (
    "n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels array<string>, "
    "blocks array<struct<block_start: bigint, tokens: array<int>>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold_percent: int = CONTAINMENT_PERCENT,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Detect the licenses named or quoted in each row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. The block stride is
    ``MIN_STRIDE`` words or the length of the longest template, whichever is larger, and each block spans two strides.
    Texts of any length are therefore fully covered, and every notice fits within a block. The output columns are
    ``doc_id``, ``n_words`` and:

    * ``n_base``, ``first_word``, ``last_word`` and ``base_labels``: the number of exact ``phrases`` matches, their
      first and last start positions (0-based, or null if there are none), and their labels;
    * ``labels``: the sorted, distinct phrase and template labels. A match's label is suppressed if a match with higher
      containment in the same or an adjacent block covers at least half of its tokens, as with GPL in an LGPL notice;
    * ``score``: the highest containment of any match, or 0;
    * ``matches``: every block containing at least ``threshold_percent`` of a template's tokens, with the template index.

    Null text is treated as empty. Each input row produces one output row, even if its id is null or duplicated. Other
    columns are ignored regardless of name. Empty input returns no rows. Phrases and templates need at least two words.
    """
    if not 0 < threshold_percent <= 100:
        raise ValueError("The containment threshold is a percentage above 0")
    parser = _BlockParser([template_text for _, template_text in templates], phrases)
    texts = docs.select(
        cast_column(id_col, "bigint").alias("doc_id"),
        to_utf8_bytes(text_col).alias("text"),
    )
    parsed_docs = expand_struct_once(
        texts, make_batched_udf(parser.outline, _PARSED_TEXT_SCHEMA)("text")
    ).drop("text")
    parsed_docs = materialize(
        parsed_docs.withColumn("row", monotonically_increasing_id())
    )

    blocks = parsed_docs.select("row", inline("blocks"))
    matches = _containment_join(
        blocks,
        parser.template_tokens,
        [label for label, _ in templates],
        threshold_percent,
    )
    match_struct = struct("block_start", "template", "label", "containment")
    window_spec = f"PARTITION BY row ORDER BY block_start DIV {parser.stride} RANGE BETWEEN 1 PRECEDING AND 1 FOLLOWING"
    nearby_matches = expr(
        f"collect_list(struct(containment, shared)) OVER ({window_spec})"
    )
    is_suppressed = "rival.containment > containment AND 2 * size(array_intersect(rival.shared, shared)) >= size(shared)"
    retained_labels = expr(
        f"collect_set(if(exists(rivals, rival -> {is_suppressed}), NULL, label)) AS winners"
    )
    matches_by_row = matches.withColumn("rivals", nearby_matches).groupBy("row")
    matches_by_row = matches_by_row.agg(
        sort_array(collect_list(match_struct)).alias("matches"), retained_labels
    )
    return parsed_docs.join(matches_by_row, "row", "left").selectExpr(
        *("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"),
        "sort_array(array_union(base_labels, coalesce(winners, array()))) AS labels",
        "coalesce(array_max(matches.containment), 0D) AS score",
        "coalesce(matches, array()) AS matches",
    )


class _BlockParser:
    """Extracts phrase matches and per-block template tokens from a text. Other tokens cannot contribute to a match."""

    def __init__(self, templates: Sequence[str], phrases: Mapping[str, str]):
        template_words = [_tokenize(template) for template in templates]
        self.stride = max([MIN_STRIDE, *map(len, template_words)])
        self._tokens: dict[tuple[bytes, bytes], int] = {}
        self.template_tokens = [
            {
                self._tokens.setdefault(bigram, len(self._tokens))
                for bigram in pairwise(words)
            }
            for words in template_words
        ]
        self._phrases: dict[tuple[bytes, ...], list[tuple[list[bytes], str]]] = {}
        for phrase, label in phrases.items():
            words = _tokenize(phrase)
            self._phrases.setdefault(tuple(words[:2]), []).append((words, label))
        self._wanted = {*self._tokens, *self._phrases}

    def outline(self, text: bytes) -> tuple:
        words = ALPHANUMERIC.split(text)
        stride = self.stride
        starts = []
        labels = set()
        blocks = defaultdict(set)
        for start, bigram in [
            entry for entry in enumerate(pairwise(words)) if entry[1] in self._wanted
        ]:
            for phrase, label in self._phrases.get(bigram, ()):
                if words[start : start + len(phrase)] == phrase:
                    starts.append(start)
                    labels.add(label)
            if bigram in self._tokens:
                block_start = start - start % stride
                blocks[block_start].add(self._tokens[bigram])
                blocks[max(block_start - stride, 0)].add(self._tokens[bigram])
        block_rows = [
            (block_start, sorted(tokens)) for block_start, tokens in blocks.items()
        ]
        return (
            len(words),
            len(starts),
            min(starts, default=None),
            max(starts, default=None),
            sorted(labels),
            block_rows,
        )


def _tokenize(text: str) -> list[bytes]:
    words = ALPHANUMERIC.split(text.encode())
    if len(words) < 2:
        raise ValueError(f"{text!r} needs at least two words")
    return words


def _containment_join(
    blocks: DataFrame,
    templates: Sequence[set[int]],
    labels: Sequence[str],
    threshold_percent: int,
) -> DataFrame:
    token_ranks = _rank_tokens_by_frequency(blocks, len(set().union(*templates)))
    prefixes = []
    for template_id, (tokens, label) in enumerate(zip(templates, labels, strict=True)):
        ranks = sorted(token_ranks[token] for token in tokens)
        min_overlap = -(-threshold_percent * len(ranks) // 100)
        prefixes += [
            (key, template_id, label, ranks, min_overlap)
            for key in ranks[: len(ranks) - min_overlap + 1]
        ]
    schema = "key int, template int, label string, wanted array<int>, needed int"
    prefix_index = broadcast_if_small(
        create_local_dataframe(blocks.sparkSession, prefixes, schema)
    )

    rank_lookup = from_json(lit(json.dumps(token_ranks)), "array<int>")
    block_ranks = sort_array(transform("tokens", lambda token: rank_lookup[token]))
    probes = expand_struct_once(blocks, struct(block_ranks.alias("held"))).selectExpr(
        "*", "posexplode(held) AS (position, key)"
    )
    candidates = (
        probes.join(prefix_index, "key")
        .where("size(held) >= needed")
        .where("size(held) - position >= needed")
    )
    # The join emits a pair once per shared key. Deduplicate by keeping only the row for the rarest key.
    return (
        candidates.withColumn("shared", array_intersect("held", "wanted"))
        .where("size(shared) >= needed AND key = array_min(shared)")
        .withColumn("containment", size("shared") / size("wanted"))
    )


def _rank_tokens_by_frequency(blocks: DataFrame, n_tokens: int) -> list[int]:
    """Rank template tokens by ascending block frequency. Collects at most one row per token to the driver."""
    frequency = dict(
        blocks.select(explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    )
    rarest_first = sorted(range(n_tokens), key=lambda token: frequency.get(token, 0))
    return sorted(range(n_tokens), key=rarest_first.__getitem__)
