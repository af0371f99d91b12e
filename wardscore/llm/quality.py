"""Document quality rules applied as a short-circuit cascade, using only built-in Spark functions.

A document is rejected by the first rule it fails, and later rules are skipped, so the rules with the highest
rejection rate per unit of cost should run first. Rejection rate and cost are estimated on a sample. Rule order affects
only performance and the reported rejection reason; the same rules and thresholds apply to every document.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    lit,
    pmod,
    split,
    struct,
    when,
    xxhash64,
)

from wardscore.functions.sql import literal
from wardscore.llm.frames import (
    expand_struct_once,
    prefix_passthrough_columns,
    text_or_empty,
    restore_passthrough_columns,
)
from wardscore.llm.words import split_verbatim_words

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SAMPLE_ROWS = 2000

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# A short default list of English insults, for callers that do not supply their own.
ABUSIVE_WORDS = (
    "asshole",
    "bastard",
    "bitch",
    "clown",
    "cretin",
    "disgusting",
    "dumbass",
    "idiot",
    "imbecile",
    "jackass",
    "loser",
    "moron",
    "pathetic",
    "scum",
    "scumbag",
    "stupid",
    "trash",
    "worthless",
)


@dataclass(frozen=True)
class QualityRule:
    """A named rejection predicate and its estimated evaluation cost.

    ``rejects`` and ``cost`` are SQL expressions over ``text``, ``words``, the non-blank ``lines`` and
    ``METRIC_COLUMNS``. ``cost`` is the work per document, in units of one byte scanned by a regex. Unlike wall-clock
    timing, it gives a deterministic rule order. A rule that evaluates to null does not reject the document.
    """

    name: str
    rejects: str
    cost: str


@dataclass(frozen=True)
class CascadeStep:
    """A rule's mean cost and rejection rate on the sampled documents that pass all earlier rules."""

    rule: QualityRule
    cost: float
    selectivity: float


def make_abuse_rule(words: Sequence[str]) -> QualityRule:
    """Build a rule that rejects texts where ``words`` or their plurals occur at least twice and once per 500 words."""
    pattern = rf"\W(?i:{'|'.join(map(re.escape, words))})s?\b"
    match_count = f"regexp_count(' ' || text, {literal(pattern)})" if words else "0"
    return QualityRule(
        "abusive_language",
        f"{match_count} >= greatest(2, n_words / 500)",
        "8 * octet_length(text)",
    )


FORMAT_RULES = (
    QualityRule(
        "placeholder_text", "text RLIKE '(?i)lorem ipsum dolor'", "octet_length(text)"
    ),
    QualityRule(
        "few_letters",
        r"regexp_count(text, r'[^\p{L}\p{M}\s]') > 0.5 * word_chars",
        "3 * octet_length(text)",
    ),
    QualityRule(
        "shouting",
        r"regexp_count(text, r'\p{Lu}') > 0.4 * word_chars",
        "2 * octet_length(text)",
    ),
    QualityRule(
        "tiny_vocabulary",
        "size(array_distinct(words)) < 2 * sqrt(n_words)",
        "15 * n_words",
    ),
    QualityRule(
        "bullet_list",
        r"size(filter(lines, line -> line RLIKE r'^\s*[-*•]\s')) > 0.9 * size(lines)",
        "word_chars",
    ),
    QualityRule(
        "teasers",
        "size(filter(lines, line -> endswith(line, '...') OR endswith(line, '…'))) > greatest(2, 0.3 * size(lines))",
        "20 * size(lines)",
    ),
    QualityRule("duplicate_lines", "n_dup_lines > greatest(2, 0.5 * size(lines))", "1"),
    QualityRule(
        "odd_word_length", "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words", "1"
    ),
    QualityRule("many_symbols", "n_symbols > 0.1 * n_words", "1"),
)
RULES = (*FORMAT_RULES, make_abuse_rule(ABUSIVE_WORDS))

# Sort the word trigrams so that duplicates are adjacent.
_SORTED_WINDOWS = """
    if(size(words) < 3, array(), sort_array(arrays_zip(
        slice(words, 1, size(words) - 2), slice(words, 2, size(words) - 2), slice(words, 3, size(words) - 2),
        sequence(0, size(words) - 3))))
"""
_EQUALS_PREVIOUS = " AND ".join(
    f"get(windows, i).`{field}` = get(windows, i - 1).`{field}`" for field in (2, 1, 0)
)
_REPEATED_WORDS = f"""
    aggregate(
        sort_array(flatten(transform(
            filter(sequence(0, size(windows)), i -> {_EQUALS_PREVIOUS}),
            i -> array(windows[i - 1].`3`, windows[i].`3`)))),
        named_struct('covered', 0L, 'previous', -3),
        (seen, start) -> named_struct('covered', seen.covered + least(3, start - seen.previous), 'previous', start)
    ).covered
"""
_METRICS_EXPR = f"""
    struct(
        bigint(size(words)) AS n_words,
        bigint(length(concat_ws('', words))) AS word_chars,
        bigint(regexp_count(text, '[#*$%&|<>]')) AS n_symbols,
        bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines,
        {_REPEATED_WORDS} AS n_repeat_words)
"""


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    id_col: str = "doc_id",
    text_col: str = "text",
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add quality metrics and a pass/fail result to every row, without a shuffle. Words are split on ASCII whitespace.

    * ``n_words`` and ``word_chars``: the number of words and their total length in code points;
    * ``n_symbols``: occurrences of the characters ``#*$%&|<>``;
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    * ``n_repeat_words``: words covered by a repeated trigram, including its first occurrence;
    * ``base_failed``: fewer than ``MIN_WORDS`` words, or more than ``MAX_REPEATED_PERCENT`` of them repeated;
    * ``kept`` and ``rejected_by``: whether the row passed, and the reason (``base``, the first failed rule, or null).

    Null text is treated as empty and fails the base check. Each row is evaluated independently on its full text, so
    duplicate rows get identical results. The id is used only for sampling and may be null.
    Empty input returns no rows. Other columns pass through unless an output column has the same name.
    """
    rejected_by = when(col("base_failed"), "base")
    for step in plan_cascade(docs, rules, id_col, text_col, sample_rows):
        rejected_by = rejected_by.when(expr(step.rule.rejects), step.rule.name)
    metrics_df = _add_quality_metrics(
        prefix_passthrough_columns(docs, text=text_or_empty(text_col))
    )
    result_df = expand_struct_once(metrics_df, struct(rejected_by.alias("rejected_by")))
    result_df = result_df.withColumn("kept", col("rejected_by").isNull())
    return restore_passthrough_columns(
        result_df, [*METRIC_COLUMNS, "base_failed", "kept", "rejected_by"]
    )


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    id_col: str = "doc_id",
    text_col: str = "text",
    sample_rows: int = SAMPLE_ROWS,
) -> list[CascadeStep]:
    """Order ``rules`` by rejection rate per unit of cost, using a hash-based sample of about ``sample_rows`` documents.

    Each step greedily picks the best rule on the documents that passed all earlier rules, so redundant rules move
    toward the end. Ties are broken by lower cost, then by input order.
    """
    outcomes = _sample_rule_outcomes(docs, rules, id_col, text_col, sample_rows)
    remaining, cascade = list(range(len(rules))), []
    while remaining:
        n_docs = sum(outcome.n for outcome in outcomes) or 1
        candidates = {
            index: CascadeStep(
                rules[index],
                cost=max(
                    sum(outcome.costs[index] or 0 for outcome in outcomes) / n_docs, 1.0
                ),
                selectivity=sum(
                    outcome.n for outcome in outcomes if outcome.broken[index]
                )
                / n_docs,
            )
            for index in remaining
        }
        _, _, best_index = min(
            (-step.selectivity / step.cost, step.cost, index)
            for index, step in candidates.items()
        )
        cascade.append(candidates[best_index])
        remaining.remove(best_index)
        outcomes = [outcome for outcome in outcomes if not outcome.broken[best_index]]
    return cascade


def _sample_rule_outcomes(
    docs: DataFrame,
    rules: Sequence[QualityRule],
    id_col: str,
    text_col: str,
    sample_rows: int,
) -> list:
    """Group sampled documents that pass the base check by the rules they fail, and return counts and total costs."""
    texts_df = docs.select(
        text_or_empty(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    sample_df = texts_df.where(
        pmod(xxhash64("id", "text"), lit(max(texts_df.count(), 1))) < sample_rows
    )
    return (
        _add_quality_metrics(sample_df)
        .where("NOT base_failed")
        .groupBy(array(*(expr(rule.rejects) for rule in rules)).alias("broken"))
        .agg(
            count("*").alias("n"),
            array(*(expr(f"sum(double({rule.cost}))") for rule in rules)).alias(
                "costs"
            ),
        )
        .collect()
    )


def _add_quality_metrics(df: DataFrame) -> DataFrame:
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    df = expand_struct_once(
        df,
        struct(split_verbatim_words(col("text")).alias("words"), lines.alias("lines")),
    )
    df = expand_struct_once(df, expr(f"struct({_SORTED_WINDOWS} AS windows)"))
    base_failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    return expand_struct_once(df, expr(_METRICS_EXPR)).withColumn(
        "base_failed", expr(base_failed)
    )
