import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    assert_columns_preserved,
    make_documents_df,
    generate_words,
    word_ngrams,
    spaced,
    verbatim_words,
    with_edge_case_columns,
)
from wardscore.llm import jobs
from wardscore.llm.quality import (
    METRIC_COLUMNS,
    RULES,
    QualityRule,
    make_abuse_rule,
    apply_quality_rules,
    plan_cascade,
)

WORDS = generate_words(1, 120)

# Synthetic low-quality texts, keyed by the rule that should reject each (None if it should pass).
TEXTS_BY_FAILED_RULE = {
    None: spaced(WORDS, ["one", "stupid", "remark"]),
    "base": spaced(WORDS[:49]),
    "placeholder_text": spaced(["Lorem", "ipsum", "dolor"], WORDS),
    "abusive_language": spaced(WORDS, ["you", "STUPID", "idiot!"]),
    "few_letters": spaced([f"{number}.50" for number in range(100, 220)]),
    "shouting": spaced(WORDS).upper(),
    "tiny_vocabulary": spaced(
        [f"{word}word" for word in generate_words(2, 120, vocabulary=18)]
    ),
    "bullet_list": "\n".join(
        f"- {spaced(WORDS[start : start + 6])}" for start in range(0, 120, 6)
    ),
    "teasers": "...\n".join(
        spaced(WORDS[start : start + 6]) for start in range(0, 120, 6)
    ),
    "duplicate_lines": spaced(WORDS) + "\nsubscribe" * 9,
    "odd_word_length": spaced([word * 3 for word in WORDS]),
    "many_symbols": spaced([f"#{word}" for word in WORDS]),
}


def reference_quality_metrics(text):
    words = verbatim_words(text)
    lines = [line for line in (text or "").split("\n") if verbatim_words(line)]
    trigram_counts = Counter(word_ngrams(words, 3))
    repeated_positions = {
        start + i
        for start, trigram in enumerate(word_ngrams(words, 3))
        if trigram_counts[trigram] > 1
        for i in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_metrics_match_brute_force_on_random_and_edge_case_texts(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "ab", "é😀", "<#>", " ", " ", " ", "\n", "\r\n", "\x0b", " "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a b",
        "a a a a",
        spaced(generate_words(2, 100_000), WORDS, WORDS),
    ]
    texts += [spaced(generate_words(3, n), WORDS[:15], WORDS[:15]) for n in (29, 30)]
    rows = [*enumerate(texts), (None, spaced(WORDS)), (None, spaced(WORDS))]
    result_rows = apply_quality_rules(make_documents_df(spark, rows)).collect()
    assert len(result_rows) == len(rows)
    for row in result_rows:
        assert tuple(
            row[name] for name in (*METRIC_COLUMNS, "base_failed")
        ) == reference_quality_metrics(row.text)
        assert (row.rejected_by == "base") == row.base_failed and row.kept == (
            row.rejected_by is None
        )


@pytest.mark.parametrize(("rules", "sample_rows"), [(RULES, 2000), (RULES[::-1], 0)])
def test_each_rule_rejects_its_target_text_regardless_of_rule_order(
    spark, rules, sample_rows
):
    result_df = apply_quality_rules(
        make_documents_df(spark, enumerate(TEXTS_BY_FAILED_RULE.values())),
        rules,
        sample_rows=sample_rows,
    )
    assert [row.rejected_by for row in result_df.orderBy("doc_id").collect()] == list(
        TEXTS_BY_FAILED_RULE
    )
    assert_no_python_udfs(result_df)


def test_rules_are_ordered_by_rejections_per_cost_on_remaining_rows(spark):
    docs = make_documents_df(
        spark, [(n, spaced(generate_words(n, n))) for n in range(100, 200)]
    )
    rules = [
        QualityRule("useless", "false", "1"),
        QualityRule("echo", "n_words < 110", "2"),
        QualityRule("dear", "n_words >= 150", "n_words"),
        QualityRule("cheap", "n_words < 120", "2"),
    ]
    steps = [
        (step.rule.name, step.cost, step.selectivity)
        for step in plan_cascade(docs, rules)
    ]
    assert steps == [
        ("cheap", 2, 0.2),
        ("dear", 159.5, 50 / 80),
        ("useless", 1, 0),
        ("echo", 2, 0),
    ]


def test_rule_evaluation_short_circuits_after_first_rejection(spark):
    rules = [
        QualityRule("first", "n_words > 0", "1"),
        QualityRule("second", "1 / (n_words - 120) > 0", "1"),
    ]
    result_df = apply_quality_rules(
        make_documents_df(spark, [(1, spaced(WORDS))]), rules, sample_rows=0
    )
    assert result_df.first().rejected_by == "first"


def test_filter_results_agree_with_labels(spark, medium_data):
    labels = spark.read.parquet(f"{medium_data}/labels.parquet")
    rows = (
        jobs.quality_verdicts(spark, medium_data)
        .where("n_words >= 50")
        .join(labels, "doc_id")
        .collect()
    )
    clean_passed = [row.kept for row in rows if row.quality and not row.toxic]
    low_quality_passed = [row.kept for row in rows if not row.quality]
    assert sum(clean_passed) >= 0.99 * len(clean_passed) and sum(
        low_quality_passed
    ) <= 0.1 * len(low_quality_passed)


def test_empty_table_and_column_name_collisions(spark):
    empty_df = apply_quality_rules(make_documents_df(spark, []))
    assert (empty_df.columns[2:], empty_df.collect()) == (
        [*METRIC_COLUMNS, "base_failed", "kept", "rejected_by"],
        [],
    )
    result_df = apply_quality_rules(
        with_edge_case_columns(
            make_documents_df(spark, [(1, spaced(WORDS))]), "Kept", "n_words", "windows"
        )
    )
    assert_columns_preserved(result_df)
    assert (result_df.first().kept, result_df.first().n_words) == (True, 120)


@pytest.mark.parametrize(
    ("words", "kept"), [([], [1, 2, 3]), (["o'a.f", "nit wit"], [2, 3])]
)
def test_abuse_rule_uses_custom_blocklist(spark, words, kept):
    suffixes = {1: "O'A.F nit wits", 2: "o'axf o'axf", 3: "stupid idiot"}
    docs = make_documents_df(
        spark,
        [(doc_id, spaced(WORDS, [suffix])) for doc_id, suffix in suffixes.items()],
    )
    assert (
        sorted(
            row.doc_id
            for row in apply_quality_rules(docs, [make_abuse_rule(words)])
            .where("kept")
            .collect()
        )
        == kept
    )
