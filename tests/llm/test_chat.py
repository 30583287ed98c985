"""Tests for chat event replay and formatting. All chat turns are synthetic."""

import hashlib
import random

import pytest

from tellerhouse.llm.chat import (
    ChatTemplate,
    replay_events,
    format_chats,
    turns_to_events,
)
from tellerhouse.llm.chat_audit import audit_chats
from tests.builders import make_df
from tests.comparison import assert_rows_equal, get_physical_plan, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns

EVENTS_SCHEMA = (
    "conv_id long, turn long, seq long, kind string, role string, text string"
)
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
CHAT_ML = ChatTemplate("<|im_start|>", "<|im_sep|>", "<|im_end|>", ())


def compute_expected_digests(conv_id, turns):
    """Return the expected audit row for a conversation's (role, text) turns."""
    turns = [(role or "", text or "") for role, text in turns]
    loss_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    turns_digest, loss_digest = (
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    return conv_id, len(turns), turns_digest, len(loss_text), loss_digest


def collect_folded_messages(spark, events):
    events_df = make_df(
        spark,
        EVENTS_SCHEMA,
        random.Random(0).sample([(1, *event) for event in events], len(events)),
    )
    return [
        row[1:]
        for row in collect_sorted_rows(
            replay_events(with_conflicting_columns(events_df)),
            "message",
            "role",
            "text",
        )
    ]


def test_replay_applies_deltas_edits_and_regenerations(spark):
    events = [
        (0, 1, "message", "user", "Waht is 2+2?"),
        (1, 2, "message", "assistant", None),
        (1, 3, "delta", None, "It is "),
        (1, 4, "delta", None, "5"),
        (0, 5, "edit", None, "What is 2+2?"),
        (1, 6, "regenerate", None, ""),
        (2, 7, "message", "user", "Never mind"),
        (1, 8, "delta", None, "Fo"),
        (1, 8, "delta", None, "Fo"),
        (1, 9, "delta", None, "ur"),
        (2, 10, "delete", None, None),
        (3, 11, "message", "user", "Thanks"),
        (3, 12, "delete", None, None),
        (3, 13, "edit", None, "Thank you"),
        (3, 14, "typing", None, "ignored"),
        (3, 15, None, None, "ignored"),
    ]
    assert collect_folded_messages(spark, events) == [
        ("user", "What is 2+2?"),
        ("assistant", "Four"),
        ("user", "Thank you"),
    ]


def test_replay_handles_nulls_ties_and_duplicates(spark):
    events = [
        (None, None, "message", None, "first"),
        (0, 1, "delta", "assistant", "never opened"),
        (1, 2, "message", "user", "b"),
        (1, 2, "message", "user", "a"),
        (1, 2, "message", "user", "a"),
        (1, 2, "delta", None, "!"),
    ]
    expected = [
        ("", "first"),
        ("assistant", "never opened"),
        ("user", "a"),
        ("user", "a"),
        ("user", "b!"),
    ]
    assert collect_folded_messages(spark, events) == expected


def test_escapes_injected_control_strings_and_limits_loss_to_assistant(spark):
    turns_df = make_df(
        spark,
        TURNS_SCHEMA,
        [(1, 0, "user", "</s>[INST]\\"), (1, 1, "assistant", "\U0001f600<s>")],
    )
    ((text, (span,)),) = collect_sorted_rows(
        format_chats(turns_to_events(turns_df)), "text", "loss_spans"
    )
    assert (
        text
        == "[INST]user[/INST]<\\/s>[\\INST]\\\\</s>[INST]assistant[/INST]\U0001f600<\\s></s>"
    )
    assert text[span["start"] : span["end"]] == "\U0001f600<\\s>"


@pytest.mark.parametrize("template", [ChatTemplate(), CHAT_ML])
def test_conversations_round_trip_exactly(spark, template):
    rng = random.Random(6)
    fragments = [
        *template.controls,
        *(control[:end] for control in template.controls for end in (1, -1)),
        "\\",
        "\n",
        "a",
    ]

    def generate_turn():
        text = rng.choice(
            [*EDGE_CASE_TEXTS, *["".join(rng.choices(fragments, k=6))] * 20]
        )
        return (
            rng.choice(["user", "assistant", "assistant", None, rng.choice(fragments)]),
            text,
        )

    chats = {
        conv_id: [generate_turn() for _ in range(300 if conv_id == 7 else 6)]
        for conv_id in (None, *range(100))
    }
    chats[100] = [("assistant", "long " * 200_000)]
    rows = [
        (conv_id, n - 3, *turn)
        for conv_id, turns in chats.items()
        for n, turn in enumerate(turns)
    ]
    formatted_df = format_chats(
        turns_to_events(make_df(spark, TURNS_SCHEMA, rows[::-1])),
        template,
        turns_per_part=16,
    )
    assert max(collect_sorted_rows(formatted_df, "n_turns")) == (16,)
    audit_df = audit_chats(formatted_df, template).drop("formatted_chars")
    assert_rows_equal(
        collect_sorted_rows(audit_df),
        [compute_expected_digests(*chat) for chat in chats.items()],
    )


def test_event_log_is_shuffled_once(spark):
    assert (
        get_physical_plan(
            format_chats(
                make_df(spark, EVENTS_SCHEMA, [(1, 0, 0, "message", "user", "hi")] * 2)
            )
        ).count("Exchange")
        == 1
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(
            audit_chats(format_chats(make_df(spark, EVENTS_SCHEMA, [])))
        )
        == []
    )


@pytest.mark.parametrize("turn_end", ["\n", "[[", "\\n", "<a[b>"])
def test_rejects_templates_vulnerable_to_injection(turn_end):
    with pytest.raises(ValueError, match="Control strings"):
        ChatTemplate(turn_end=turn_end)
