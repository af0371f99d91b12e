"""Test token alignment on synthetic texts against a reference that encodes full texts and intersects end offsets."""

import hashlib
import os
import pickle
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    spaced,
    with_edge_case_columns,
)
from wardscore.llm import jobs
from wardscore.llm.alignment import (
    align_tokens,
    count_links,
    add_link_support,
    find_shared_boundaries,
)
from wardscore.llm.tokenizer_pair import BYTE_BPE_FILE, PIECE_BPE_FILE, TokenizerPair

A = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], BYTE_BPE_FILE))
A.encode_special_tokens = True
B = sentencepiece.SentencePieceProcessor(
    model_file=os.path.join(os.environ["TOKENIZER_DIR"], PIECE_BPE_FILE)
)
TOKENIZER_PAIR = TokenizerPair.from_folder()

TOKENIZER_EDGE_CASES = (
    "a <|endoftext|> <s></s> <unk> <0x41>",
    "  two   spaces \n\n \t tab  ",
    "no\xa0 \xa0break 　 wide  ",
    "it's they 'll 1234567 x²",
    "one ▁ block",
    "日本語のテキスト 😀😀",
    " ",
)


def piece_bytes(number):
    piece = B.id_to_piece(number)
    return (
        bytes([int(piece[1:-1], 16)])
        if B.is_byte(number)
        else piece.replace("▁", " ").encode()
    )


def reference_tokens(text):
    a_ids = A.encode(f" {text}", add_special_tokens=False).ids
    b_ids = B.encode(text or "")
    return (
        (a_ids, b_ids)
        if text and b"".join(map(piece_bytes, b_ids)) == f" {text}".encode()
        else ([], [])
    )


def reference_groups(text):
    a_ids, b_ids = reference_tokens(text)
    a_ends = {
        end: index
        for index, end in enumerate(
            accumulate((len(A.id_to_token(token_id)) for token_id in a_ids), initial=0)
        )
    }
    b_ends = {
        end: index
        for index, end in enumerate(
            accumulate((len(piece_bytes(token_id)) for token_id in b_ids), initial=0)
        )
    }
    spans = pairwise(sorted(a_ends.keys() & b_ends.keys()))
    return [
        (a_ids[a_ends[start] : a_ends[end]], b_ids[b_ends[start] : b_ends[end]])
        for start, end in spans
    ]


def serialize_groups(groups):
    return ";".join(
        "|".join(",".join(map(str, ids)) for ids in group) for group in groups
    )


def reference_report(rows):
    aligned = [(doc_id, reference_groups(text)) for doc_id, text in rows]
    counts = Counter((a[-1], b[-1]) for _, groups in aligned for a, b in groups)
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    return Counter(
        (
            *(
                doc_id,
                sum(len(a) for a, _ in groups),
                sum(len(b) for _, b in groups),
                len(groups),
                len(groups),
            ),
            sum(counts[a[-1], b[-1]] == max_counts[b[-1]] for a, b in groups),
            sum(counts[a[-1], b[-1]] for a, b in groups),
            (
                hashlib.sha256(serialize_groups(groups).encode()).hexdigest()
                if groups
                else ""
            ),
        )
        for doc_id, groups in aligned
    )


@given(
    st.lists(st.lists(st.sampled_from(["a", "b", "ab", ""]), max_size=60), max_size=5)
)
def test_shared_boundaries_match_end_offset_intersection(texts):
    markers = [
        marker for text in texts for marker in (*text, "ab")[: len(text) and None]
    ]
    a_ends, b_ends = (
        np.flatnonzero([side in marker for marker in markers]) for side in "ab"
    )
    doc_offsets = np.cumsum(
        [0, *(sum("a" in marker for marker in text) + bool(text) for text in texts)]
    )
    a_indices, b_indices = find_shared_boundaries(a_ends, b_ends, doc_offsets)
    assert (
        list(a_ends[a_indices])
        == list(b_ends[b_indices])
        == list(np.intersect1d(a_ends, b_ends))
    )


def test_million_tokens_without_shared_boundary_form_one_group():
    a_ends = np.arange(2, 2_000_001, 2)
    boundary_indices = find_shared_boundaries(
        a_ends, np.append(a_ends - 1, a_ends[-1]), np.array([0, len(a_ends)])
    )
    assert [list(indices) for indices in boundary_indices] == [[999_999], [1_000_000]]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.text(
            st.sampled_from(list("   \n\t\r\x1c\x85\xa0 　▁ast'1.é语"))
            | st.characters()
        )
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    texts = [text.encode(errors="replace").decode() for text in texts]
    for side, tokens in enumerate(
        TOKENIZER_PAIR.encode([text.encode() for text in texts])
    ):
        expected = [reference_tokens(text)[side] for text in texts]
        assert (list(tokens.ids), list(tokens.sizes)) == (
            sum(expected, []),
            list(map(len, expected)),
        )


def test_encoding_handles_full_cache_pickling_and_invalid_utf8(monkeypatch):
    monkeypatch.setattr("wardscore.llm.tokenizer_pair.CACHE_BYTES", 1)
    unpickled_pair = pickle.loads(pickle.dumps(TOKENIZER_PAIR))
    for text in TOKENIZER_EDGE_CASES:
        a, b = unpickled_pair.encode([b"broken \xff", text.encode()])
        assert (list(a.ids), list(b.ids)) == reference_tokens(text)


def test_token_ids_and_boundaries_match_reference_groups(spark):
    texts = [*TOKENIZER_EDGE_CASES, *EDGE_CASE_TEXTS, spaced(generate_words(1, 20_000))]
    rows = align_tokens(
        with_edge_case_columns(
            make_documents_df(spark, enumerate(texts)), "links", "n_a"
        ),
        TOKENIZER_PAIR,
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        tokenizations = ((row.a_ids, row.a_cuts), (row.b_ids, row.b_cuts))
        groups = list(
            zip(
                *(
                    [ids[start:end] for start, end in pairwise([0, *boundaries])]
                    for ids, boundaries in tokenizations
                )
            )
        )
        assert groups == reference_groups(texts[row.doc_id])
        assert row.groups == serialize_groups(groups)


def test_alignment_job_matches_reference(spark, small_data, tmp_path):
    sample_docs = pq.read_table(f"{small_data}/documents.parquet").to_pylist()
    edge_case_rows = [
        *enumerate((*TOKENIZER_EDGE_CASES, *EDGE_CASE_TEXTS), -50),
        (None, "no id"),
        (7, "twice"),
        (7, "twice"),
    ]
    rows = [*((row["doc_id"], row["text"]) for row in sample_docs), *edge_case_rows]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert Counter(
        map(tuple, jobs.token_alignments(spark, str(tmp_path)).collect())
    ) == reference_report(rows)


@pytest.mark.parametrize("counted", [[], [(1, "cat")]])
def test_unseen_token_pairs_have_zero_support(spark, counted):
    link_counts = count_links(
        align_tokens(make_documents_df(spark, counted), TOKENIZER_PAIR)
    )
    row = add_link_support(
        align_tokens(make_documents_df(spark, [(1, "cat dog cat")]), TOKENIZER_PAIR),
        link_counts,
    ).first()
    assert (row.n_links, row.n_best, row.count_sum) == (
        3,
        2 * len(counted),
        2 * len(counted),
    )
