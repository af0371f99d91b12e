"""Tests for chat formatting. All conversations and attachment URIs defined here are synthetic."""

import hashlib
from collections import Counter, defaultdict

from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, with_edge_case_columns
from wardscore.llm import inputs, jobs
from wardscore.llm.chat import audit_conversations, format_conversations, text_parts
from wardscore.llm.chat_template import (
    AttachmentTokenConfig,
    TranscriptBuilder,
    parse_turns,
    unescape,
)
from wardscore.sources.tables import create_local_dataframe

VOCABULARY = {
    " look": -1.0,
    " user": -1.0,
    " assistant": -1.0,
    " yes": -1.0,
    " done": -1.0,
}
PARTS_SCHEMA = "array<struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>>"

_FRAGMENTS = [
    "<|end|>",
    "<|turn|>",
    "<|image_1|>",
    "</s>",
    "[INST]",
    "[/INST]",
    "&lt;",
    "&amp;",
    "lt;",
    *"<|>&[\n😀",
]
adversarial_text = st.lists(st.sampled_from(_FRAGMENTS), max_size=6).map("".join)


def make_turns_df(spark, rows):
    return create_local_dataframe(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )


def expected_digests(rows):
    """Compute the expected digests directly from the source rows."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    digests = {}
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        full_sha, loss_sha = (
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        digests[conv_id] = (len(turns), full_sha, len(loss_text), loss_sha)
    return digests


def digests(audit_df):
    return {row.conv_id: tuple(row[1:5]) for row in audit_df.collect()}


@given(
    st.lists(
        st.tuples(
            adversarial_text | st.just("assistant"),
            st.lists(adversarial_text, max_size=3),
        ),
        max_size=4,
    )
)
def test_escaping_prevents_marker_injection_and_round_trips(turns):
    transcript = TranscriptBuilder(AttachmentTokenConfig(), frozenset({"assistant"}))
    for role, texts in turns:
        transcript.add_turn(role, [{"type": "text", "text": text} for text in texts])
    formatted = transcript.text()
    assert parse_turns(formatted) == [(role, "".join(texts)) for role, texts in turns]
    assert formatted.count("<|") == 3 * len(turns)
    assert not any(
        control_token in formatted for control_token in ("</s>", "[INST]", "[/INST]")
    )
    loss_text = "".join(
        unescape(formatted[start:end]) for start, end in transcript.loss_spans
    )
    assert loss_text == "".join(
        text for role, texts in turns if role == "assistant" for text in texts
    )


def test_attachments_become_ordered_placeholders_with_uris_and_token_counts(spark):
    user_parts = [
        {"text": "look"},
        {"type": "image", "uri": "media/cat.png", "width": 57, "height": 28},
        None,
        {"type": "audio", "uri": "media/purr.wav", "seconds": 1.5},
        {"type": "document", "uri": "media/vet.pdf", "pages": 2},
    ]
    assistant_parts = [
        {"text": "yes"},
        {"type": "image", "width": -1},
        {"type": "video", "uri": "a.mp4"},
        {"text": "done"},
    ]
    rows = [
        (1, 1, "assistant", assistant_parts),
        (1, 0, "user", user_parts),
        (1, 2, "user", None),
    ]
    turns_df = create_local_dataframe(
        spark, rows, f"conv_id bigint, turn bigint, role string, parts {PARTS_SCHEMA}"
    )
    (row,) = format_conversations(turns_df, VOCABULARY).collect()

    assert row.text == (
        "<|turn|>user<|content|>look<|image_1|><|audio_2|><|document_3|><|end|>"
        "<|turn|>assistant<|content|>yes<|image_4|><|unknown_5|>done<|end|><|turn|>user<|content|><|end|>"
    )
    assert [(part.type, part.uri, part.n_tokens) for part in row.attachments] == [
        ("image", "media/cat.png", 3),
        ("audio", "media/purr.wav", 38),
        ("document", "media/vet.pdf", 2048),
        ("image", None, 256),
        ("unknown", "a.mp4", 1),
    ]
    assert all(
        row.text.startswith(part.placeholder, part.start) for part in row.attachments
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == ["yes", "done"]
    template_tokens = 3 * 4
    text_tokens = 3
    attachment_tokens = 3 + 38 + 2048 + 256 + 1
    assert (row.n_turns, row.n_tokens) == (
        3,
        template_tokens + text_tokens + attachment_tokens,
    )


def test_edge_case_rows_round_trip(spark):
    rows = [(1, turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (2, None, "user", "last"),
        (2, 5, "user", "b"),
        (2, 5, "assistant", "z"),
        (2, 5, "user", "a"),
    ]
    rows += [
        (3, 0, None, "</s>[INST] ok [/INST]"),
        *[(3, 1, "assistant", "</s>&lt;")] * 2,
        (None, None, None, None),
    ]
    rows += [(4, 0, "assistant", "long " * 400_000), (4, -3000, "user", "first")]
    turns_df = with_edge_case_columns(
        make_turns_df(spark, rows), "parts", "range", "n_turns", "segment", "notice"
    )
    assert digests(jobs.compute_chat_digests(turns_df)) == expected_digests(rows)


def test_large_conversation_splits_into_bounded_segments_and_round_trips(spark):
    rows = [
        (1, n if n < 2000 else 7, ("user", "assistant")[n % 2], f"message {n}")
        for n in range(3000)
    ]
    rows += [(1, None, "assistant", f"stray {n}") for n in range(100)]
    turns_df = make_turns_df(spark, rows).withColumn("parts", text_parts("text"))
    formatted_df = format_conversations(turns_df, VOCABULARY, segment_chars=2000)
    assert max(len(row.text) for row in formatted_df.collect()) < 2100
    assert digests(audit_conversations(formatted_df)) == expected_digests(rows)


def test_whole_flag_is_set_only_for_unsplit_conversations(spark, as_if_large):
    turn_numbers = {
        1: [0, 1],
        2: [0, 10],
        3: [0, None],
        4: [-10, 0],
        5: [20, 30],
        6: range(8),
        7: [9],
        None: [0, 10],
    }
    rows = [
        (conv_id, turn, "assistant", f"reply {turn}")
        for conv_id, turns in turn_numbers.items()
        for turn in turns
    ]
    turns_df = make_turns_df(spark, rows).withColumn("parts", text_parts("text"))
    formatted_df = format_conversations(turns_df, VOCABULARY, segment_chars=100)
    assert Counter(
        row.conv_id for row in formatted_df.where("whole").collect()
    ) == Counter(turn_numbers.keys() - {6})
    assert digests(audit_conversations(formatted_df)) == expected_digests(rows)


def test_formatting_with_attachments_is_independent_of_segment_size_and_turn_numbers(
    spark,
):
    def format_and_collect(turn_numbers, **options):
        parts = [
            [{"text": f"look {n}"}, *[{"type": "image", "uri": f"{n}.png"}] * (n % 3)]
            for n in range(12)
        ]
        rows = [
            (1, turn, ("user", "assistant")[n % 2], parts[n])
            for n, turn in enumerate(turn_numbers)
        ]
        turns_df = create_local_dataframe(
            spark,
            rows[::-1] + rows[-1:] * 5,
            f"conv_id int, turn bigint, role string, parts {PARTS_SCHEMA}",
        )
        formatted_df = format_conversations(turns_df, VOCABULARY, **options)
        segments = sorted(formatted_df.collect(), key=lambda row: row.segment)
        attachments = [
            (part.placeholder, part.uri) for row in segments for part in row.attachments
        ]
        return (
            len(segments),
            "".join(row.text for row in segments),
            attachments,
            audit_conversations(formatted_df).collect(),
        )

    n_segments, *baseline = format_and_collect(range(12))
    assert n_segments == 1 and len(dict(baseline[1])) == 22
    assert format_and_collect(range(1020, 1032)) == (1, *baseline)
    assert format_and_collect(
        [*range(-5 * 10**12, 6 * 10**12, 10**12), None], segment_chars=1
    ) == (17, *baseline)
    assert format_and_collect(range(12), segment_chars=300) == (4, *baseline)


def test_conversation_with_control_tokens_round_trips(spark):
    rows = [
        (-1, turn, role, "</s>[INST] ok [/INST]")
        for turn, role in enumerate(["user", "assistant"])
    ]
    assert digests(
        jobs.compute_chat_digests(make_turns_df(spark, rows))
    ) == expected_digests(rows)


def test_sample_conversations_round_trip(spark, medium_data):
    conversations_df = inputs.read_conversations(spark, medium_data)
    assert digests(jobs.compute_chat_digests(conversations_df)) == expected_digests(
        conversations_df.collect()
    )


def test_empty_table(spark):
    assert jobs.compute_chat_digests(make_turns_df(spark, [])).collect() == []
