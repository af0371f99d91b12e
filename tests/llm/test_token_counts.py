import random
from itertools import product

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents_df,
    generate_words,
    spaced,
    with_edge_case_columns,
)
from wardscore.llm import inputs, jobs
from wardscore.llm.token_counts import (
    UNKNOWN_PENALTY,
    PrefixTrie,
    TokenCounter,
    count_tokens,
    load_vocabulary,
)

TOY_VOCABULARY = {" ": -2.0, "a": -2.0, "b": -2.0, " a": -3.0, "ab": -4.0, "bab": -3.0}


def reference_segmentation(word, vocabulary):
    """Enumerate all segmentations of a word and return the token count of the highest-scoring one."""
    unknown_score = min(vocabulary.values()) - UNKNOWN_PENALTY
    candidates = []
    for separators in product(["", "|"], repeat=len(word) - 1):
        pieces = "".join(
            char + sep for char, sep in zip(word, [*separators, ""], strict=True)
        ).split("|")
        if all(piece in vocabulary or len(piece) == 1 for piece in pieces):
            n_tokens = sum(
                1 if piece in vocabulary else len(piece.encode()) for piece in pieces
            )
            candidates.append(
                (
                    -sum(vocabulary.get(piece, unknown_score) for piece in pieces),
                    n_tokens,
                )
            )
    return min(candidates)[1]


@pytest.mark.parametrize("narrow_level", [0, 8, 1000])
def test_matches_brute_force_with_tied_scores_and_unknown_characters(
    monkeypatch, narrow_level
):
    monkeypatch.setattr("wardscore.llm.token_counts._NARROW_LEVEL", narrow_level)
    rng = random.Random(1)
    for _ in range(20):
        pieces = {
            rng.choice(["", " "]) + "".join(rng.choices("abé", k=rng.randint(1, 3)))
            for _ in range(12)
        }
        vocabulary = {piece: float(-rng.randint(1, 5)) for piece in sorted(pieces)}
        words = [
            "".join(rng.choices("aabbé😀", k=rng.randint(1, 7))) for _ in range(40)
        ]
        _, counts = TokenCounter(vocabulary).count([word.encode() for word in words])
        assert list(counts) == [
            reference_segmentation(" " + word, vocabulary) for word in words
        ]


def test_trie_stores_shared_prefixes_once():
    trie = PrefixTrie(pa.array(["abba", "ab", "b", "abab"]))
    # In breadth-first order, the nodes are a, b, ab, aba, abb, abab and abba.
    assert (len(trie.firsts), list(trie.terminals)) == (7, [7, 3, 2, 6])


def test_counts_match_huggingface_unigram_tokenizer(spark, small_data):
    vocabulary = load_vocabulary()
    byte_tokens = [(f"<0x{byte:02X}>", min(vocabulary.values())) for byte in range(256)]
    tokenizer = Tokenizer(
        models.Unigram(
            [("<unk>", 0.0), *vocabulary.items(), *byte_tokens], 0, byte_fallback=True
        )
    )
    texts = dict(inputs.read_documents(spark, small_data).collect())
    result_rows = (
        jobs.token_counts(spark, small_data).select("doc_id", "n_tokens").collect()
    )
    assert dict(result_rows) == {
        doc_id: len(tokenizer.encode(" " + text)) for doc_id, text in texts.items()
    }


def test_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a  a\nab"),
        (None, "a  a\nab"),
        (9, spaced(generate_words(1, 100_000, 10))),
    ]
    result_rows = count_tokens(
        make_documents_df(spark, rows).coalesce(1), TOY_VOCABULARY, batch_bytes=20
    ).collect()
    assert len(result_rows) == len(rows)
    expected = {
        None: (0, 0),
        "": (0, 0),
        "one": (1, 4),
        "x" * 50_000: (1, 50_001),
        "a  a\nab": (4, 5),
    }
    assert (
        expected.items()
        <= {row.text: (row.n_pre_tokens, row.n_tokens) for row in result_rows}.items()
    )
    assert max(row.n_pre_tokens for row in result_rows) == 100_000


def test_empty_table_and_column_name_collisions(spark):
    empty_df = count_tokens(make_documents_df(spark, []), TOY_VOCABULARY)
    assert (empty_df.columns, empty_df.collect()) == (
        ["doc_id", "text", "n_pre_tokens", "n_tokens"],
        [],
    )
    result_df = count_tokens(
        with_edge_case_columns(make_documents_df(spark, [(1, "a")]), "N_TOKENS"),
        TOY_VOCABULARY,
    )
    assert_columns_preserved(result_df)
    assert result_df.first().n_tokens == 1
