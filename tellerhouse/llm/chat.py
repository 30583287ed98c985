"""Convert chat event logs into training texts with a loss mask.

A log has the columns ``conv_id``, ``turn``, ``seq``, ``kind``, ``role`` and ``text``. Within a turn, events are
applied in ``seq`` order to the most recently started message:

- ``message`` starts a message with its role and initial text;
- ``delta`` appends streamed text;
- ``edit`` and ``regenerate`` overwrite the accumulated text;
- ``delete`` removes the message, unless a later edit or regeneration restores it.

Logs are shuffled once, by conversation. A long conversation is split into parts of consecutive turns.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerhouse.llm.runtime import sanitized_text

EVENT_KINDS = ("message", "edit", "regenerate", "delta", "delete")
TURNS_PER_PART = 1024
_ESCAPE = "\\"
_ESCAPE_SEQUENCE_PATTERN = re.compile(r"\\(.)", re.DOTALL)


@dataclass(frozen=True)
class ChatTemplate:
    """A template that formats a turn as ``turn_start``, the role, ``role_end``, the text and ``turn_end``.

    Roles and texts are escaped so that a message cannot inject a turn: backslashes are doubled, and a backslash is
    inserted after the first character of each control string. ``reserved`` lists the tokenizer's other control strings.
    """

    turn_start: str = "[INST]"
    role_end: str = "[/INST]"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>",)

    def __post_init__(self) -> None:
        prefixes = {control[:1] for control in self.controls} | {_ESCAPE}
        if any(
            len(control) < 2 or control[0] == _ESCAPE or prefixes & set(control[1:])
            for control in self.controls
        ):
            raise ValueError(
                "Control strings need two characters, no backslash, and a first one found inside none"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """The control strings, which never occur in escaped text."""
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        """Escape backslashes and control strings in the text."""
        text = F.replace(text, F.lit(_ESCAPE), F.lit(2 * _ESCAPE))
        for control in self.controls:
            text = F.replace(
                text, F.lit(control), F.lit(control[0] + _ESCAPE + control[1:])
            )
        return text

    @staticmethod
    def unescape(text: str) -> str:
        """Reverse :meth:`escape` to recover the original text."""
        return _ESCAPE_SEQUENCE_PATTERN.sub(r"\1", text)

    def read_turns(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Parse rendered text and yield the unescaped role and text of each turn."""
        for turn in formatted.split(self.turn_end)[:-1]:
            role, _, text = turn.removeprefix(self.turn_start).partition(self.role_end)
            yield self.unescape(role), self.unescape(text)


def turns_to_events(turns: DataFrame) -> DataFrame:
    """Convert completed turns to an event log with one ``message`` event per row, including duplicate rows."""
    return turns.select(
        "conv_id",
        "turn",
        F.col("turn").alias("seq"),
        F.lit("message").alias("kind"),
        "role",
        "text",
    )


def replay_events(events: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Replay an event log and return the final state of each message.

    The output columns are ``conv_id``, ``part``, ``message`` (ascending within the part), ``role`` and ``text``.

    Null roles and texts become empty strings. Null turns and sequence numbers sort first, and rows with a null
    ``conv_id`` form one conversation. Ties are broken by :data:`EVENT_KINDS` order, then by role and text. A duplicate
    ``message`` event starts another message; all other events are deduplicated. The first event of a turn starts a
    message regardless of its kind. Unknown event kinds and other columns are ignored.
    """
    valid_events = events.filter(F.col("kind").isin(*EVENT_KINDS)).select(
        "conv_id",
        F.floor(F.col("turn") / turns_per_part).alias("part"),
        "turn",
        "seq",
        F.array_position(F.lit(list(EVENT_KINDS)), F.col("kind")).alias("precedence"),
        "kind",
        sanitized_text("role").alias("role"),
        sanitized_text("text").alias("text"),
    )
    sort_columns = ["turn", "seq", "precedence", "role", "text"]
    window = Window.partitionBy("conv_id", "part").orderBy(*sort_columns)
    row_num = F.row_number().over(window)
    is_start = (
        (F.col("kind") == "message")
        | (row_num == 1)
        | ~F.lag("turn").over(window).eqNullSafe(F.col("turn"))
    )
    ranked = valid_events.withColumns(
        {
            "place": row_num,
            "opens": is_start,
            "is_new": F.rank().over(window) == row_num,
        }
    )

    def find_last_row(condition: Column) -> Column:
        return F.max(F.when(condition, F.col("place"))).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )

    starts_revision = F.col("opens") | (F.col("kind") != "delta")
    revisions = (
        ranked.filter("opens OR is_new")
        .withColumns(
            {
                "message": find_last_row(F.col("opens")),
                "draft": find_last_row(starts_revision),
            }
        )
        .groupBy("conv_id", "part", "message", "draft")
        .agg(
            F.min_by("role", "place").alias("role"),
            F.array_join(
                F.sort_array(F.collect_list(F.struct("place", "text")))["text"], ""
            ).alias("text"),
            F.bool_or(F.col("kind") == "delete").alias("deleted"),
        )
    )
    messages = revisions.groupBy("conv_id", "part", "message").agg(
        F.min_by("role", "draft").alias("role"),
        F.max_by(F.struct("text", "deleted"), "draft").alias("final"),
    )
    return messages.filter(~F.col("final.deleted")).select(
        "conv_id", "part", "message", "role", "final.text"
    )


def render_messages(
    messages: DataFrame, template: ChatTemplate, trained_roles: Sequence[str]
) -> DataFrame:
    """Render the output of :func:`replay_events` as one row per conversation part.

    The output columns are ``conv_id``, ``part``, ``n_turns``, ``text`` and ``loss_spans``. The spans are sorted and
    give the ``start`` and exclusive ``end``, in code points, of each message body whose role is in ``trained_roles``.
    """
    header = F.concat(
        F.lit(template.turn_start),
        template.escape(F.col("role")),
        F.lit(template.role_end),
    )
    turns = messages.withColumns(
        {"head": header, "body": template.escape(F.col("text"))}
    )
    window = (
        Window.partitionBy("conv_id", "part")
        .orderBy("message")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end_len = len(template.turn_end)
    with_offsets = turns.withColumn(
        "end",
        F.sum(F.length("head") + F.length("body") + end_len).over(window) - end_len,
    )

    rendered = F.struct(
        "message", F.concat("head", "body", F.lit(template.turn_end)).alias("turn")
    )
    span = F.struct((F.col("end") - F.length("body")).alias("start"), "end")
    return with_offsets.groupBy("conv_id", "part").agg(
        F.count("*").alias("n_turns"),
        F.array_join(F.sort_array(F.collect_list(rendered))["turn"], "").alias("text"),
        F.sort_array(
            F.collect_list(F.when(F.col("role").isin(*trained_roles), span))
        ).alias("loss_spans"),
    )


def format_chats(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Replay an event log and render its messages.

    To get a conversation's full text, concatenate its parts in ascending order, nulls first. See :func:`replay_events`
    for edge cases and :func:`render_messages` for the output columns. Texts are never truncated, and conversations
    with no remaining messages are omitted.
    """
    return render_messages(
        replay_events(events, turns_per_part), template, trained_roles
    )
