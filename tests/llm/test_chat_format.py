"""Tests for chat formatting. All chat turns are synthetic."""

import hashlib
import random

from pyspark.sql import functions as F

from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows_equal, get_final_plan
from tierforge.llm.chat_format import (
    format_conversations,
    parse_turns,
    transcript_digests,
)
from tierforge.session import overridden

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_merges_consecutive_same_role_turns_and_limits_loss_spans_to_assistant_text(
    frame,
):
    turns = [
        (3, "assistant", "Yes 🙂"),
        (0, "user", "Hi"),
        (1, "user", "There?"),
        (7, "assistant", "Ask away"),
    ]
    formatted_df = format_conversations(
        frame(TURNS_SCHEMA, [(1, *turn) for turn in turns])
    )
    [row] = formatted_df.collect()
    assert row.text == (
        "<|im_start|>user\nHi<|im_sep|>There?<|im_end|>\n<|im_start|>assistant\nYes 🙂<|im_sep|>Ask away<|im_end|>\n"
    )
    assert row.n_messages == 2
    assert [row.text[start : start + length] for start, length in row.loss_spans] == [
        "Yes 🙂",
        "Ask away",
    ]
    assert "Python" not in get_final_plan(
        formatted_df
    ) and "Arrow" not in get_final_plan(formatted_df)


def test_special_tokens_in_text_and_role_are_escaped_and_round_trip(frame):
    rng = random.Random(1)
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "<|im_sep|>",
        "<",
        "|",
        "\\",
        "\n",
        "$1",
        "%2",
        "+",
        "é🙂",
        "assistant",
    ]

    def fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    chats = [
        [
            (rng.choice(["user", "assistant", fuzz_text()]), fuzz_text())
            for _ in range(6)
        ]
        for _ in range(80)
    ]
    rows = [
        (conv_id, turn_idx, *turn)
        for conv_id, chat in enumerate(chats)
        for turn_idx, turn in enumerate(chat)
    ]
    formatted_df = format_conversations(frame(TURNS_SCHEMA, rows))
    for row in formatted_df.withColumn("turns", parse_turns(F.col("text"))).collect():
        assert list(map(tuple, row.turns)) == chats[row.conv_id]
        assert row.text.count("<|") == len(row.turns) + row.n_messages

    def compute_digests(chat: list) -> tuple:
        loss_text = "".join(text for role, text in chat if role == "assistant")
        return (
            len(chat),
            sha256("".join(f"{role}\n{text}\n" for role, text in chat)),
            len(loss_text),
            sha256(loss_text),
        )

    digests_df = transcript_digests(formatted_df).drop("formatted_chars", "n_messages")
    assert_rows_equal(
        digests_df,
        [(conv_id, *compute_digests(chat)) for conv_id, chat in enumerate(chats)],
    )


def test_splits_large_conversation_into_segments_without_losing_turns(
    frame, small_slices
):
    rows = [
        (1, turn * 1000, ["user", "assistant"][turn % 2], f"t{turn}")
        for turn in range(410)
    ]
    duplicate_rows = [(3, 0, "user", "once"), *[(3, 1, "assistant", "again")] * 250]
    turns_df = frame(
        TURNS_SCHEMA,
        [
            *rows,
            (2, 10**15, "user", "sparse"),
            (2, -5, "user", "numbers"),
            *duplicate_rows,
        ],
    )
    segmented_df = format_conversations(turns_df, turns_per_segment=100)
    sizes_df = segmented_df.select(
        "conv_id", "segment", F.size(parse_turns(F.col("text")))
    )
    expected = {1: [100, 100, 100, 100, 10], 2: [2], 3: [100, 100, 51]}
    assert_rows_equal(
        sizes_df,
        [
            (conv_id, *segment)
            for conv_id, counts in expected.items()
            for segment in enumerate(counts)
        ],
    )
    assert_rows_equal(
        segmented_df.filter("is_last").select("conv_id", "segment"),
        [(1, 4), (2, 0), (3, 2)],
    )
    unsplit_digests_df, split_digests_df = (
        transcript_digests(df) for df in (format_conversations(turns_df), segmented_df)
    )
    assert_rows_equal(
        split_digests_df.drop("formatted_chars", "n_messages"),
        unsplit_digests_df.drop("formatted_chars", "n_messages"),
    )
    assert_rows_equal(
        split_digests_df.filter("conv_id < 3"), unsplit_digests_df.filter("conv_id < 3")
    )


def test_digests_accumulate_across_arrow_batches(spark, frame):
    rows = [
        (conv_id, turn, "assistant", f"é{turn}")
        for conv_id in (None, 1, 2)
        for turn in range(25)
    ]
    turns_digest = sha256("".join(f"assistant\né{turn}\n" for turn in range(25)))
    loss_digest = sha256("".join(f"é{turn}" for turn in range(25)))
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        digests_df = transcript_digests(
            format_conversations(frame(TURNS_SCHEMA, rows), turns_per_segment=2)
        )
        actual_df = digests_df.select(
            "conv_id", "n_turns", "turns_sha256", "loss_sha256"
        )
        assert_rows_equal(
            actual_df,
            [(conv_id, 25, turns_digest, loss_digest) for conv_id in (None, 1, 2)],
        )


def test_handles_nulls_ties_duplicates_and_long_texts(frame):
    long_text = "word <| " * 200_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        *[(1, 0, "user", "a")] * 2,
        (1, 1, None, None),
    ]
    turns_df = with_conflicting_columns(
        frame(TURNS_SCHEMA, [*rows, (None, 0, "assistant", long_text)]),
        "segment messages place count _match",
    )
    parsed_turns = dict(
        format_conversations(turns_df)
        .select("conv_id", parse_turns(F.col("text")))
        .collect()
    )
    assert parsed_turns[1] == [
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("", ""),
        ("user", "last"),
    ]
    assert parsed_turns[None] == [("assistant", long_text)]
    assert transcript_digests(format_conversations(frame(TURNS_SCHEMA, []))).isEmpty()
