"""Tests for resolving chat events into final messages and formatting them. All conversations are synthetic."""

from __future__ import annotations

import random

import pytest

from dockline.llm.chat import (
    EVENT_KINDS,
    Template,
    turns_to_events,
    resolve_final_messages,
    format_chats,
    parse_chats,
)
from tests.llm.corpus import (
    get_physical_plan,
    generate_text,
    uses_python_workers,
    with_conflicting_columns,
)

EVENT_SCHEMA = "conv_id long, turn long, message_id int, seq long, kind string, role string, text string"
TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def replay_events(events):
    """Apply one message's distinct events in order and return its final text, or None if deleted."""
    text = ""
    for _, kind_index, payload in sorted(
        {(seq, EVENT_KINDS.index(kind), payload or "") for seq, kind, payload in events}
    ):
        if EVENT_KINDS[kind_index] == "delta":
            text = None if text is None else text + payload
        else:
            text = None if EVENT_KINDS[kind_index] == "delete" else payload
    return text


def parse_formatted_chats(formatted_df, template=Template()):
    parts = (
        parse_chats(formatted_df, template)
        .orderBy(formatted_df["part"].asc_nulls_last())
        .collect()
    )
    return [tuple(message) for part in parts for message in part.messages], [
        text for part in parts for text in part.loss_texts
    ]


def test_resolves_and_formats_event_log(spark):
    events = [
        (1, 1, 0, 6, "delta", None, "lo 😀"),
        (1, 0, 0, 0, "message", "user", "Helo"),
        (1, 1, 0, 2, "message", "assistant", "Wrong"),
        (1, 1, 0, 3, "delta", None, " answer"),
        (1, 0, 0, 1, "edit", None, "Hi"),
        (1, 1, 0, 4, "regenerate", None, None),
        (1, 1, 0, 5, "delta", None, "Hel"),
        (1, 1, 0, 5, "delta", None, "Hel"),
        (1, 2, 0, 7, "message", "user", "Oops"),
        (1, 2, 0, 8, "delete", None, None),
    ]
    formatted_df = format_chats(spark.createDataFrame(events, EVENT_SCHEMA))
    assert (
        not uses_python_workers(formatted_df)
        and get_physical_plan(formatted_df).count("Exchange") == 1
    )
    (row,) = formatted_df.collect()
    assert (
        row.formatted
        == "<|im_start|>user<|im_sep|>Hi<|im_end|><|im_start|>assistant<|im_sep|>Hello 😀<|im_end|>"
    )
    assert [row.formatted[start:stop] for start, stop in row.loss_spans] == ["Hello 😀"]


def test_random_event_logs_match_sequential_replay(harsh_spark):
    rng = random.Random(6)
    kinds = [*EVENT_KINDS, "delta", "delta", "delta"]
    logs = {
        turn: [
            (rng.randint(0, 6), rng.choice(kinds), rng.choice(["a", "bb", "", None]))
            for _ in range(8)
        ]
        for turn in range(-50, 250)
    }
    rows = [
        (1, turn, 0, seq, kind, "user", text)
        for turn, log in logs.items()
        for seq, kind, text in log
    ]
    actual = dict(
        resolve_final_messages(harsh_spark.createDataFrame(rows, EVENT_SCHEMA))
        .select("turn", "text")
        .collect()
    )
    assert actual == {
        turn: replay_events(log)
        for turn, log in logs.items()
        if replay_events(log) is not None
    }


@pytest.mark.parametrize(
    "template", [Template(), Template("[INST]", "[/INST]", "</s>", reserved=())]
)
def test_escapes_control_strings_in_messages(spark, template):
    rng = random.Random(7)
    fragments = [
        *Template().controls,
        "\\",
        "<",
        "[",
        "|im_end|>",
        "/s>",
        "\n",
        "$0",
        "😀",
        "﻿",
    ]
    turns = [
        (
            rng.choice(["user", "assistant", "</s>"]),
            "".join(rng.choices(fragments, k=6)),
        )
        for _ in range(200)
    ]
    events_df = turns_to_events(
        spark.createDataFrame(
            [(1, turn, *message) for turn, message in enumerate(turns)], TURN_SCHEMA
        )
    )
    formatted_df = format_chats(events_df, template, turns_per_part=16)
    assert parse_formatted_chats(formatted_df, template) == (
        turns,
        [text for role, text in turns if role == "assistant"],
    )
    rendered = [row.formatted for row in formatted_df.collect()]
    assert len(rendered) == 13
    assert list(map("".join(rendered).count, template.controls)) == [200] * 3 + [
        0
    ] * len(template.reserved)


def test_handles_edge_case_turns(spark):
    long_text = generate_text(1, 100_000)
    rows = [
        (None, None, "user", "last"),
        (None, 0, "user", "b"),
        (None, 0, "user", "a"),
        (None, 0, "user", "a"),
        (None, -1, None, None),
        (None, 1, "assistant", None),
        (None, 10**12, "assistant", long_text),
    ]
    events_df = turns_to_events(
        with_conflicting_columns(spark.createDataFrame(rows, TURN_SCHEMA))
    )
    messages, loss_texts = parse_formatted_chats(
        format_chats(with_conflicting_columns(events_df))
    )
    user_messages = [("user", text) for text in "aab"]
    assert messages == [
        ("", ""),
        *user_messages,
        ("assistant", ""),
        ("assistant", long_text),
        ("user", "last"),
    ]
    assert loss_texts == ["", long_text]


def test_handles_edge_case_events(spark):
    events = [
        (1, 0, None, None, "delta", "user", "a"),
        (1, 0, None, 0, "delta", None, "b"),
    ]
    events += [(1, 0, None, 1, kind, "tool", "x") for kind in (None, "reaction")]
    assert parse_formatted_chats(
        format_chats(spark.createDataFrame(events, EVENT_SCHEMA))
    ) == ([("user", "ab")], [])
    assert format_chats(spark.createDataFrame([], EVENT_SCHEMA)).count() == 0


def test_rejects_unescapable_control_string():
    with pytest.raises(ValueError, match="control string"):
        Template(role_end="\n")
