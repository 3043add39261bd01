"""Tests for chat event replay and formatting. All conversations are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.llm.builders import uses_python_udf, with_conflicting_columns
from tillbook.llm.chat import (
    ChatTemplate,
    replay_events,
    format_chats,
    messages_as_events,
)
from tillbook.session import create_small_dataframe

TEMPLATE = ChatTemplate()


def log(spark, rows):
    schema = "conv_id long, turn long, seq long, kind string, role string, text string"
    return with_conflicting_columns(
        create_small_dataframe(spark, random.Random(0).sample(rows, len(rows)), schema)
    )


def make_message_events(spark, rows):
    schema = "conv_id long, turn long, role string, text string"
    return messages_as_events(
        with_conflicting_columns(create_small_dataframe(spark, rows, schema))
    )


def test_replays_deltas_edits_regenerations_and_deletions_in_order(spark):
    events = [
        (1, 0, 1, "message", "user", "Hi"),
        (1, 1, 2, "message", "assistant", None),
        (1, 1, 3, "delta", None, "Go "),
        (1, 1, 4, "delta", None, "away"),
        (1, 0, 5, "edit", None, "Hello"),
        (1, 1, 6, "regenerate", None, None),
        (1, 1, 7, "delta", None, "ha"),
        (1, 1, 7, "delta", None, "ha"),
        (1, 1, 8, "delta", None, "ha"),
        (1, 1, 9, "typing", None, "ignored"),
        (1, 1, 10, None, None, "ignored"),
        (1, 2, 11, "message", "user", "oops"),
        (1, 2, 12, "delete", None, None),
        (1, 3, 13, "message", "user", "first"),
        (1, 3, 14, "delete", None, None),
        (1, 3, 15, "edit", None, "restored"),
        (2, 0, 1, "delta", "tool", "never opened"),
    ]
    assert_same_rows(
        replay_events(log(spark, events)).select("conv_id", "turn", "role", "text"),
        [
            (1, 0, "user", "Hello"),
            (1, 1, "assistant", "haha"),
            (1, 3, "user", "restored"),
            (2, 0, "tool", "never opened"),
        ],
    )


def test_duplicate_event_delivery_is_idempotent(spark):
    events = [
        (1, 0, 1, "message", "user", "a"),
        (1, 0, 2, "delta", None, "b"),
        (1, 1, 3, "message", "assistant", "c"),
        (1, 1, 4, "edit", None, "d"),
    ]
    assert_same_rows(
        format_chats(log(spark, events * 2)),
        [(1, 0, 2, "<|user|>\nab</s><|assistant|>\nd</s>", [(29, 30)])],
    )


def test_nulls_ties_and_duplicate_messages_are_preserved_as_turns(spark):
    rows = [(None, None, "user", "last"), (None, 0, None, None)]
    rows += [(None, 1, "user", "b"), (None, 1, "user", "a"), (None, 1, "user", "a")]
    parts = format_chats(make_message_events(spark, rows)).orderBy("part").collect()
    expected = (
        "<||>\n</s><|user|>\na</s><|user|>\na</s><|user|>\nb</s><|user|>\nlast</s>"
    )
    assert "".join(part.formatted for part in parts) == expected


@pytest.mark.parametrize(
    "template", [TEMPLATE, ChatTemplate("[INST]", "[/INST]", "$$.")]
)
def test_escaping_round_trips_and_prevents_turn_injection(spark, template):
    rng = random.Random(1)
    fragments = [
        *template.control_strings,
        "\\",
        "\\\\",
        "<",
        "|",
        ">",
        "\n",
        "$1",
        "😀",
        "a",
        "",
    ]
    texts = ["".join(rng.choices(fragments, k=6)) for _ in range(150)] + [
        "é</s>" * 100_000
    ]
    turns = [(rng.choice(["user", "assistant", texts[0]]), text) for text in texts]
    rows = [(0, turn, *message) for turn, message in enumerate(turns)]

    formatted_col = F.col("formatted")
    parsed_turns, loss_span_texts, formatted_text = (
        format_chats(make_message_events(spark, rows), template)
        .select(
            template.read_turns(formatted_col),
            template.read_masked(formatted_col, F.col("loss_spans")),
            formatted_col,
        )
        .first()
    )
    assert parsed_turns == turns
    assert loss_span_texts == [text for role, text in turns if role == "assistant"]
    assert (
        formatted_text.count(template.turn_end) == len(turns)
        and "<s>" not in formatted_text
    )


def test_splits_long_conversation_without_losing_turns(spark):
    rows = [(7, turn, "assistant", str(turn)) for turn in range(25)]
    parts = (
        format_chats(make_message_events(spark, rows), turns_per_part=10)
        .orderBy("part")
        .collect()
    )
    assert [part.n_turns for part in parts] == [10, 10, 5]
    loss_span_texts = [
        part.formatted[start:end] for part in parts for start, end in part.loss_spans
    ]
    assert loss_span_texts == [text for *_, text in rows]


def test_handles_empty_log_and_uses_one_shuffle_without_python_udfs(spark):
    assert format_chats(log(spark, [])).collect() == []
    formatted_df = format_chats(log(spark, [(1, 0, 1, "message", "user", "a")]))
    assert (
        formatted_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )
    assert not uses_python_udf(formatted_df)


def test_rejects_template_with_unescapable_delimiter():
    with pytest.raises(ValueError, match="two or more"):
        ChatTemplate(turn_end="\n")
