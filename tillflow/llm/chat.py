"""Convert chat logs to training text by replaying message events and applying a chat template.

A log has one row per event, with ``conv_id``, ``turn``, ``message_id``, ``seq``, ``kind``,
``role`` and ``text``. Conversations are partitioned into segments of consecutive turns, so a very
long one is spread across tasks. Concatenating the segments in order gives the full text.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    floor,
    inline,
    length,
    lit,
    regexp_replace,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from tillflow.functions.binding import bind_once
from tillflow.llm.corpus import text_or_empty

START = "start"
DELTA = "delta"
EDIT = "edit"
REGENERATE = "regenerate"
DELETE = "delete"

SEGMENT_TURNS = 256

_REPLACE_KINDS = (START, EDIT, REGENERATE)
_SEGMENT_KEYS = ("conv_id", "segment")
_MESSAGE_KEYS = ("turn", "message_id")


def reconstruct_messages(
    events: DataFrame, segment_turns: int = SEGMENT_TURNS
) -> DataFrame:
    """Replay each message's events in ``seq`` order to get its final ``role`` and ``text``.

    ``start``, ``edit`` and ``regenerate`` replace the text, ``delta`` appends to it, and
    ``delete`` removes the message until its text is replaced. Other kinds leave the text as is.
    Duplicate events are applied once, and ties on ``seq`` are broken by kind, role and text.
    Null text is treated as empty, and a null role keeps the previous role (initially empty).
    Null keys are grouped like any other value, and a null ``seq`` sorts first.
    """
    event = struct("seq", "kind", "role", text_or_empty().alias("text"))
    return (
        events.select("conv_id", *_MESSAGE_KEYS, event.alias("event"))
        .withColumn("segment", floor(col("turn") / segment_turns))
        .repartition(*_SEGMENT_KEYS)
        .groupBy(*_SEGMENT_KEYS, *_MESSAGE_KEYS)
        .agg(
            bind_once(sort_array(collect_set("event")), _replay_events).alias("message")
        )
        .select(*_SEGMENT_KEYS, *_MESSAGE_KEYS, inline(array("message")))
        .filter(col("text").isNotNull())
    )


def _replay_events(events: Column) -> Column:
    """Reduce sorted events to the final message. A deleted message has null text.

    The aggregation only tracks the event at which the current text starts. Deltas are concatenated
    once at the end, since appending them one by one would copy a long response for every token.
    """

    def apply_event(state: Column, event: Column) -> Column:
        event_count = state["seen"] + 1
        start_index = when(event["kind"].isin(*_REPLACE_KINDS), event_count).when(
            ~event["kind"].eqNullSafe(DELETE), state["begins"]
        )
        role = coalesce(event["role"], state["role"])
        return struct(
            role.alias("role"), event_count.alias("seen"), start_index.alias("begins")
        )

    def build_message(state: Column) -> Column:
        active_events = F.slice(events, state["begins"], state["seen"])
        parts = F.filter(
            active_events, lambda event: event["kind"].isin(DELTA, *_REPLACE_KINDS)
        )["text"]
        return struct(state["role"].alias("role"), array_join(parts, "").alias("text"))

    # The cast makes the fields nullable.
    initial_state = struct(*map(lit, ("", 0, 1))).cast(
        "struct<role: string, seen: int, begins: int>"
    )
    return aggregate(events, initial_state, apply_event, build_message)


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``opening``, role, ``separator``, text, ``closing`` and a newline.

    Markers inside a role or text are escaped by inserting a backslash after the ``<``, in addition
    to any already there. This prevents turn injection and leaves all other text unchanged.
    Removing one backslash restores the original.
    """

    opening: str = "<turn>"
    separator: str = "<says>"
    closing: str = "</turn>"
    trained_role: str = "assistant"

    def __post_init__(self):
        markers = {self.opening, self.separator, self.closing}
        if len(markers) < 3 or not all(
            re.fullmatch(r"<[^<>\\]+>", marker) for marker in markers
        ):
            raise ValueError(
                "a template needs three different markers of the form <name>"
            )

    def render(self, messages: DataFrame) -> DataFrame:
        """Return the ``formatted`` text and ``loss_mask`` for each ``conv_id`` and ``segment``.

        Messages are ordered by ``turn``, role and text; those with a null turn form the null
        segment. The mask lists the trained role's text spans as half-open ``start`` and ``end``
        offsets, in code points from the start of the segment.
        """
        prefix = concat(
            lit(self.opening), self.escape(col("role")), lit(self.separator)
        )
        suffix = f"{self.closing}\n"
        running_window = (
            Window.partitionBy(*_SEGMENT_KEYS)
            .orderBy("turn", "role", "text")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        span = struct((col("end") - length("body")).alias("start"), "end")
        sorted_turns = sort_array(collect_list(struct("end", "written")))
        return (
            messages.select(*_SEGMENT_KEYS, "turn", "role", "text")
            .withColumn("body", self.escape(col("text")))
            .withColumn("written", concat(prefix, "body", lit(suffix)))
            .withColumn(
                "end", F.sum(length("written")).over(running_window) - len(suffix)
            )
            .withColumn("span", when(col("role") == self.trained_role, span))
            .groupBy(*_SEGMENT_KEYS)
            .agg(
                array_join(sorted_turns["written"], "").alias("formatted"),
                sort_array(collect_list("span")).alias("loss_mask"),
            )
        )

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of turns with their original ``role`` and ``text``."""

        def parse_turn(turn: Column) -> Column:
            parts = split(
                substring_index(turn, self.closing, 1), re.escape(self.separator)
            )
            role = self.unescape(parts[0])
            text = self.unescape(parts[1])
            return struct(role.alias("role"), text.alias("text"))

        return transform(
            array_remove(split(formatted, re.escape(self.opening)), ""), parse_turn
        )

    def masked_texts(self, formatted: Column, loss_mask: Column) -> Column:
        """Extract the unescaped text of each span in a loss mask."""
        return transform(
            loss_mask,
            lambda span: self.unescape(
                formatted.substr(span["start"] + 1, span["end"] - span["start"])
            ),
        )

    def escape(self, text: Column) -> Column:
        return regexp_replace(text, f"<{self._rest_of_a_marker}", r"<\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, rf"<\\{self._rest_of_a_marker}", "<")

    @property
    def _rest_of_a_marker(self) -> str:
        names = (
            re.escape(marker[1:])
            for marker in (self.opening, self.separator, self.closing)
        )
        return rf"(?=\\*+(?:{'|'.join(names)}))"
