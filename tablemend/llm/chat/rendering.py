"""Render conversations as training text, with the target spans for loss masking."""

from __future__ import annotations

from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_join,
    concat,
    length,
    lit,
    replace,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from tablemend.llm.chat.snapshots import deduplicate_conversations
from tablemend.llm.columns import inclusive_scan


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``opening``, role, ``separator``, text and ``closing``. Defaults to ChatML.

    Any ``reserved`` token in a role or text is escaped by inserting a space after its first
    character, so that a message cannot inject a turn boundary.
    """

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    reserved: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")
    learned_role: str = "assistant"

    def head(self, role: Column) -> Column:
        """Render the header that precedes a turn's text."""
        return concat(lit(self.opening), self._defused(role), lit(self.separator))

    def body(self, text: Column) -> Column:
        """Render a turn's escaped text followed by the closing delimiter."""
        return concat(self._defused(text), lit(self.closing))

    def _defused(self, text: Column) -> Column:
        for token in self.reserved:
            text = replace(text, lit(token), lit(f"{token[0]} {token[1:]}"))
        return text


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1000,
) -> DataFrame:
    """Render deduplicated conversations; see ``deduplicate_conversations`` for edge cases.

    Output columns are ``conv_id``, ``part``, ``n_copies``, ``n_turns``, ``text`` and
    ``learned_spans``. Each span holds the ``start`` and exclusive ``end``, in code points, of the
    text and closing delimiter of a ``template.learned_role`` turn.

    Each conversation produces one row with ``part`` 0 unless it exceeds ``turns_per_part`` turns.
    Longer conversations are split across rows so that no task has to hold one in full; concatenate
    the parts to get the complete text. Empty turns are rendered normally, and empty input produces
    an empty result.
    """

    def render_turn(turn: Column) -> Column:
        return struct(
            template.head(turn.role).alias("head"),
            template.body(turn.text).alias("body"),
            (turn.role == template.learned_role).alias("learned"),
        )

    def get_target_span(turn: Column, end: Column) -> Column:
        span = struct((end - length(turn.body)).alias("start"), end.alias("end"))
        return when(turn.learned, span)

    parts = deduplicate_conversations(turns, turns_per_part).withColumn(
        "turns", transform("turns", render_turn)
    )
    end_offsets = inclusive_scan(
        transform("turns", lambda t: length(t["head"]) + length(t.body)), add
    )
    return parts.select(
        "conv_id",
        "part",
        "n_copies",
        size("turns").cast("long").alias("n_turns"),
        array_join(transform("turns", lambda t: concat(t["head"], t.body)), "").alias(
            "text"
        ),
        array_compact(zip_with("turns", end_offsets, get_target_span)).alias(
            "learned_spans"
        ),
    )
