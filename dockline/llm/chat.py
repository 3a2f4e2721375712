"""Chat formatting from event logs: resolve a conversation's events into its final messages, then render them.

An event has ``conv_id``, ``turn``, ``message_id``, ``seq``, ``kind``, ``role`` and ``text``. The first three form the
message key, and ``seq`` orders the events of a message:

    message     creates the message with this role and text
    delta       appends streamed text
    edit        replaces the text
    regenerate  discards the current text and starts a new response with this text
    delete      removes the message, unless a later message, edit or regenerate event restores it

Conversations are split into parts of consecutive turns, so a long conversation is distributed across many tasks.
Everything runs in the JVM, with a single shuffle.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockline.functions.expressions import comma_separated, named_columns, quoted
from dockline.llm import spans
from dockline.llm.expressions import prefix_sums

# Listed in tie-breaking order for events with the same sequence number.
EVENT_KINDS = ("message", "regenerate", "delta", "edit", "delete")
TURNS_PER_PART = 256


@dataclass(frozen=True)
class Template:
    """Chat template that renders a turn as ``turn_start``, role, ``role_end``, text, ``turn_end``.

    Within a role or text, these markers and the ``reserved`` strings of other templates are escaped with a backslash
    after their first character, and backslashes are doubled. This prevents marker injection and is lossless.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "A control string needs two characters or more, and no backslash."
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings, which must not appear unescaped in rendered content."""
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def escaped(self, content: str) -> str:
        """SQL for ``content`` with its control strings broken up."""
        first_char_pattern = "|".join(
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        )
        pattern = quoted(rf"\\|{first_char_pattern}")
        replacement = quoted(r"$0\\")
        return f"regexp_replace({content}, {pattern}, {replacement})"

    def unescaped(self, content: str) -> str:
        """Return SQL that reverses ``escaped``."""
        pattern = quoted(r"(?s)\\(.)")
        return f"regexp_replace({content}, {pattern}, '$1')"


def turns_to_events(turns: DataFrame) -> DataFrame:
    """Convert completed ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) to a log with one event per row.

    Every row becomes its own message, including duplicates. No shuffle is required.
    """
    projected = turns.select("conv_id", "turn", "role", "text")
    return projected.select(
        "*",
        *named_columns(
            message_id="monotonically_increasing_id()", seq="0L", kind="'message'"
        ),
    )


def part_number_sql(turns_per_part: int = TURNS_PER_PART) -> str:
    """Return SQL for the number of the part that contains ``turn``."""
    return f"(turn - pmod(turn, {turns_per_part})) DIV {turns_per_part}"


def resolve_final_messages(
    events: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return one row per non-deleted message, with its key, ``part``, ``first_seq``, ``role`` and ``text``.

    Events may arrive out of order and are deduplicated. A null ``seq`` sorts first; ties are broken by kind, then
    by text. Null text is treated as empty. The role is the latest non-null one, or empty. Events with an unknown or
    null kind are ignored, as are extra columns. Nulls in the message key are grouped like any other value.
    """
    kind_rank = (
        f"array_position(array({comma_separated(map(quoted, EVENT_KINDS))}), kind)"
    )
    valid_events = events.select(
        "conv_id", "turn", "message_id", "seq", "kind", "role", "text"
    ).filter(f"{kind_rank} > 0")
    steps = valid_events.select(
        "conv_id",
        "turn",
        "message_id",
        "role",
        *named_columns(
            part=part_number_sql(turns_per_part),
            step=f"struct(seq, {kind_rank} AS rank, kind, nvl(text, '') AS text)",
        ),
    )
    key_columns = ("conv_id", "part", "turn", "message_id")
    # Every non-delta event resets the text, so only the latest reset and the deltas after it matter.
    last_reset = F.expr(
        f"max(if(step.kind = 'delta', NULL, step)) OVER (PARTITION BY {comma_separated(key_columns)})"
    )
    with_last_reset = steps.repartition("conv_id", "part").withColumn(
        "restart", last_reset
    )
    effective_steps = "sort_array(collect_set(step) FILTER (WHERE restart IS NULL OR step >= restart))"
    role = "coalesce(max(if(role IS NULL, NULL, struct(step.seq, step.rank, role))).role, '')"
    non_deleted = with_last_reset.filter("NOT restart.kind <=> 'delete'")
    text = f"array_join({effective_steps}.text, '')"
    return non_deleted.groupBy(*key_columns).agg(
        *named_columns(first_seq="min(step.seq)", role=role, text=text)
    )


def format_chats(
    events: DataFrame,
    template: Template = Template(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the final messages as rows of ``conv_id``, ``part``, ``formatted`` and ``loss_spans``.

    A full conversation is its parts concatenated in order, with the null part (null turns) last. Messages are sorted
    by turn, then by first event; ties are broken by role and text. ``loss_spans`` are code point ranges in
    ``formatted`` that cover exactly the texts of the trained role. A conversation with no remaining messages produces
    no rows. See ``resolve_final_messages`` for how duplicate and malformed events are handled.
    """
    rendered_turn = f"""struct(one.role = {quoted(template.trained_role)} AS trained,
        concat({quoted(template.turn_start)}, {template.escaped("one.role")}, {quoted(template.role_end)}) AS head,
        {template.escaped("one.text")} AS body)"""
    sorted_messages = "sort_array(collect_list(struct(turn, first_seq, role, text)))"
    messages = resolve_final_messages(events, turns_per_part)
    parts = messages.groupBy("conv_id", "part").agg(
        *named_columns(turns=f"transform({sorted_messages}, one -> {rendered_turn})")
    )
    suffix_length = len(template.turn_end)
    end_offsets = prefix_sums(
        f"transform(turns, one -> length(one.head) + length(one.body) + {suffix_length})"
    )
    span = f"named_struct('start', reach - {suffix_length} - length(one.body), 'stop', reach - {suffix_length})"
    formatted = f"array_join(transform(turns, one -> concat(one.head, one.body, {quoted(template.turn_end)})), '')"
    loss_spans = f"array_compact(zip_with(turns, {end_offsets}, (one, reach) -> if(one.trained, {span}, NULL)))"
    return parts.select(
        "conv_id", "part", *named_columns(formatted=formatted, loss_spans=loss_spans)
    )


def parse_chats(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """Parse the output of ``format_chats``, adding unescaped ``messages`` (role, text) and ``loss_texts``."""
    role, text = (
        template.unescaped(
            f"split_part(one, {quoted(template.role_end)}, {field_index})"
        )
        for field_index in (1, 2)
    )
    turn_pattern = quoted(
        f"(?s){re.escape(template.turn_start)}(.*?){re.escape(template.turn_end)}"
    )
    messages = f"transform(regexp_extract_all(formatted, {turn_pattern}, 1), one -> struct({role} AS role, {text} AS text))"
    loss_texts = f"transform({spans.extract_span_texts('formatted', 'loss_spans')}, one -> {template.unescaped('one')})"
    return formatted.withColumns(
        {"messages": F.expr(messages), "loss_texts": F.expr(loss_texts)}
    )
