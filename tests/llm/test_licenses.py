import random

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    alphanumeric_words,
    make_documents_df,
    generate_words,
    word_ngrams,
    spaced,
    with_edge_case_columns,
)
from wardscore.llm.license_templates import NOTICES
from wardscore.llm.licenses import MIN_STRIDE, scan_licenses

# A synthetic variant of the MIT notice with one word changed and nonstandard line wrapping.
EDITED_NOTICE = """ * Permission is hereby granted, FREE of charge, to every person
 * obtaining a copy of this software and associated documentation files"""


def reference_matches(text, templates, percent):
    """Compare every block with every template, and return a mapping from each match to its shared bigrams."""
    bigrams = word_ngrams(alphanumeric_words(text), 2)
    matches = {}
    for start in range(0, len(bigrams), MIN_STRIDE):
        block = set(bigrams[start : start + 2 * MIN_STRIDE])
        for template_id, (label, template_text) in enumerate(templates):
            template_bigrams = set(word_ngrams(alphanumeric_words(template_text), 2))
            if 100 * len(block & template_bigrams) >= percent * len(template_bigrams):
                matches[
                    start,
                    template_id,
                    label,
                    len(block & template_bigrams) / len(template_bigrams),
                ] = (
                    block & template_bigrams
                )
    return matches


def best_match_labels(matches):
    def suppresses(other, match):
        is_nearby = abs(other[0] - match[0]) <= MIN_STRIDE
        overlap = len(matches[other] & matches[match])
        return is_nearby and other[3] > match[3] and 2 * overlap >= len(matches[match])

    return sorted(
        {
            match[2]
            for match in matches
            if not any(suppresses(other, match) for other in matches)
        }
    )


@pytest.mark.parametrize("percent", [35, 80, 100])
def test_candidate_filters_preserve_all_matches(spark, percent):
    rng = random.Random(percent)
    templates = [
        (
            f"label-{seed % 7}",
            spaced(generate_words(seed, rng.randint(2, 16), vocabulary=11)),
        )
        for seed in range(25)
    ]
    rows = [
        (seed, spaced(generate_words(seed, rng.randrange(300), rng.randint(9, 16))))
        for seed in range(100, 160)
    ]
    results = scan_licenses(
        make_documents_df(spark, rows), templates, {}, percent
    ).collect()
    expected = {
        doc_id: reference_matches(text, templates, percent) for doc_id, text in rows
    }
    assert any(expected.values())
    assert sorted(row.doc_id for row in results) == list(expected)
    for row in results:
        assert list(map(tuple, row.matches)) == list(expected[row.doc_id])
        assert row.labels == best_match_labels(expected[row.doc_id])
        assert row.score == max(
            [0, *(containment for *_, containment in expected[row.doc_id])]
        )


def test_detects_edited_notice_at_any_offset(spark):
    rows = [
        (n, spaced(generate_words(n, n)) + EDITED_NOTICE)
        for n in [*range(2 * MIN_STRIDE + 5), 100_000]
    ]
    results = scan_licenses(make_documents_df(spark, rows)).collect()
    assert [(row.n_base, row.labels, row.score) for row in results] == [
        (0, ["mit"], 17 / 19)
    ] * len(rows)


def test_standard_notices_and_spdx_identifiers_get_exact_labels(spark):
    notices = dict(NOTICES)
    spdx_ids = [
        "GPL-3.0-or-later",
        "LGPL-2.1-only",
        "AGPL-3.0-or-later",
        "MPL-2.0",
        "BSD-3-Clause",
        "MIT",
        "Apache-2.0",
    ]
    cases = [([label], notice) for label, notice in notices.items()]
    cases += [
        ([spdx_id.partition("-")[0].lower()], f"// SPDX-License-Identifier: {spdx_id}")
        for spdx_id in spdx_ids
    ]
    cases.append(
        (
            ["lgpl"],
            notices["lgpl"]
            .replace("program", "library")
            .replace("version 3", "version 2.1"),
        )
    )
    cases.append(
        (
            ["gpl", "lgpl", "mit"],
            " ".join(notices[label] for label in ("gpl", "lgpl", "mit")),
        )
    )
    rows = [
        (case_id, f"{spaced(generate_words(1, n))} {text}")
        for case_id, (_, text) in enumerate(cases)
        for n in range(0, 170, 3)
    ]
    for row in scan_licenses(make_documents_df(spark, rows)).collect():
        assert row.labels == cases[row.doc_id][0]


def test_phrase_matching_and_edge_case_rows(spark):
    multi_license_text = "MIT-License; see the Apache\nLICENSE, mit license. CC BY-NC 4.0, all rights reserved"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, multi_license_text),
        (None, multi_license_text),
    ]
    rows += [(7, "permit license, rights all reserved"), (7, "cc by")]
    docs = with_edge_case_columns(
        make_documents_df(spark, rows), "labels", "n_words", "blocks"
    )
    results = scan_licenses(docs).drop("matches").collect()
    assert len(results) == len(rows)
    base_labels = ["apache", "cc-by", "mit"]
    labels = ["all-rights-reserved", "apache", "cc-by", "cc-by-nc", "mit"]
    assert results.count((None, 16, 4, 0, 8, base_labels, labels, 1.0)) == 2
    assert (7, 5, 0, None, None, [], [], 0.0) in results
    assert (7, 2, 1, 0, 0, ["cc-by"], ["cc-by"], 0.0) in results
    assert (0, 0, 0, None, None, [], [], 0.0) in results


def test_empty_table_and_invalid_templates(spark):
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(make_documents_df(spark, []), [("mit", "MIT")])
