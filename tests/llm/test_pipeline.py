from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    generate_words,
    spaced,
    with_edge_case_columns,
)
from wardscore.sources.tables import create_local_dataframe

ITEM = generate_words(1, 20)
PASSAGE = generate_words(2, 60)


def make_corpus_df(spark, rows):
    rows = [
        (doc_id, text, None, "web", len(text) if text else None)
        for doc_id, text in rows
    ]
    return create_local_dataframe(
        spark,
        rows,
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
    )


@pytest.fixture
def folder(spark, tmp_path):
    benchmark = create_local_dataframe(
        spark, [(1, spaced(ITEM))], "item_id bigint, text string"
    )
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_consumes_previous_stage_output(spark, folder):
    texts = {
        0: spaced(PASSAGE, ["###"] * 20),
        1: spaced(generate_words(10, 100), PASSAGE),
        2: spaced(generate_words(10, 100), PASSAGE, ["edited"]),
        3: spaced(PASSAGE, generate_words(11, 100)),
        4: spaced(PASSAGE),
        5: spaced(generate_words(12, 100), ITEM[:15]),
        6: spaced(generate_words(13, 200), ITEM[5:], generate_words(14, 200)),
        7: None,
    }
    docs = make_corpus_df(spark, texts.items())
    docs.write.parquet(f"{folder}/documents.parquet")
    chunks = corpus_pipeline.run(spark, folder, f"{folder}/out").collect()

    stage_dfs = [
        spark.read.parquet(f"{folder}/out/{name}.parquet")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == docs.dtypes for df in stage_dfs)
    retained_ids = [sorted(row.doc_id for row in df.collect()) for df in stage_dfs]
    assert retained_ids == [
        [1, 2, 3, 4, 5, 6],
        [1, 3, 4, 5, 6],
        [1, 3, 5, 6],
        [1, 3, 6],
    ]
    expected = {
        1: texts[1],
        3: spaced(generate_words(11, 100)),
        6: spaced(generate_words(13, 200), generate_words(14, 200)),
    }
    assert sorted(stage_dfs[-1].collect()) == sorted(
        make_corpus_df(spark, expected.items()).collect()
    )
    assert sorted(chunk.doc_id for chunk in chunks) == [1, 3, 6]


@pytest.mark.parametrize(
    ("name", "survivors"),
    [
        ("quality_rules", [None, 10, 10, 11]),
        ("near_dedup", [*range(6), None, 10, 11]),
        ("substring_dedup", [*range(6), None, 10, 10, 11]),
        ("decontamination", [*range(6), None, 10, 10, 11]),
    ],
)
def test_filtering_stages_handle_edge_case_rows_and_preserve_colliding_columns(
    spark, folder, name, survivors
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, spaced(generate_words(3, 60))),
        *[(10, spaced(PASSAGE))] * 2,
    ]
    rows.append((11, spaced(generate_words(4, 50_000))))
    colliding_columns = ("kept", "n_words", "n_removed", "contaminated", "old_bytes")
    docs = with_edge_case_columns(make_corpus_df(spark, rows), *colliding_columns)
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
    assert result_df.dtypes == docs.dtypes
    assert_columns_preserved(result_df)
    input_rows_by_id = {row.doc_id: row for row in docs.collect()}
    assert Counter(result_df.collect()) == Counter(
        input_rows_by_id[doc_id] for doc_id in survivors
    )


def test_packing_stage_handles_edge_case_rows(spark, folder):
    rows = [
        (1, None),
        (2, ""),
        (None, "the"),
        (3, "the"),
        (3, "the"),
        (4, "the " * 9999 + "the"),
    ]
    packed_df = corpus_pipeline.pack_into_sequences(
        spark, with_edge_case_columns(make_corpus_df(spark, rows), "n_tokens"), folder
    )
    expected = [(1, 1), (2, 1), (None, 2), (3, 2), (3, 2), (4, 8192), (4, 1809)]
    assert Counter(
        (chunk.doc_id, chunk.n_tokens) for chunk in packed_df.collect()
    ) == Counter(expected)


def test_empty_corpus_passes_through_all_stages(spark, folder):
    make_corpus_df(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
