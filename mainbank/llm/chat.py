"""Format conversation turns as training texts with a loss mask, using only native Spark expressions.

    <|begin|>user<|says|>first text<|more|>second text<|end|>
    <|begin|>assistant<|says|>the answer<|end|>

Consecutive turns with the same role are merged into one message. Both the merging and the escaping of control strings
are reversible, so the original turns can be parsed from the output.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    try_element_at,
    when,
    zip_with,
)

from mainbank.llm.documents import MAX_DOC_ID, text_or_empty
from mainbank.llm.expressions import prefix_scan

_MESSAGES_TYPE = "array<struct<role: string, texts: array<string>>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Chat format settings: delimiters, extra ``reserved`` strings to escape in texts, and the role to train on."""

    begin: str = "<|begin|>"
    says: str = "<|says|>"
    more: str = "<|more|>"
    end: str = "<|end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self.controls}
        if any(
            len(control) < 2 or "\\" in control or first_chars & set(control[1:])
            for control in self.controls
        ):
            raise ValueError(
                "a control string needs two characters, no backslash, and no first character of any inside"
            )
        if any(
            control.startswith(other)
            for control, other in permutations(self.controls, 2)
        ):
            raise ValueError("no control string may start with another")

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.begin, self.says, self.more, self.end, *self.reserved)

    def escape(self, text: Column) -> Column:
        r"""Insert a backslash after the first character of each control string, including already escaped ones.

        For example, ``</s>`` becomes ``<\/s>`` and ``<\/s>`` becomes ``<\\/s>``. All other text is unchanged.
        """
        return regexp_replace(text, self._openers(followed_by=""), r"$0\\")

    def unescape(self, text: Column) -> Column:
        backreferences = "".join(
            f"${group}" for group in range(1, len(self.controls) + 1)
        )
        return regexp_replace(text, self._openers(followed_by=r"\\"), backreferences)

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted text into its original turns, as an array of ``role`` and ``text`` structs."""

        def parse_message(message: Column) -> Column:
            role = self.unescape(substring_index(message, self.says, 1))
            body = substring_index(substring_index(message, self.says, -1), self.end, 1)
            texts = split(body, re.escape(self.more))
            return transform(
                texts,
                lambda text: struct(
                    role.alias("role"), self.unescape(text).alias("text")
                ),
            )

        messages = F.filter(
            split(formatted, re.escape(self.begin)), lambda _, index: index > 0
        )
        return flatten(transform(messages, parse_message))

    def read_loss_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the text covered by ``loss_spans``, unescaped and concatenated without separators."""

        def extract_span(span: Column) -> Column:
            return self.unescape(
                substring(formatted, span["start"] + 1, span["end"] - span["start"])
            )

        return array_join(transform(loss_spans, extract_span), "")

    def _openers(self, followed_by: str) -> str:
        return "|".join(
            rf"({re.escape(text[0])}){followed_by}(?=\\*{re.escape(text[1:])})"
            for text in self.controls
        )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Apply a chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``part``, ``n_messages``, ``formatted`` and ``loss_spans``. The spans locate each text of the
    trained role in ``formatted`` as 0-based, end-exclusive code point offsets. Conversations are split into parts of
    ``turns_per_part`` turn numbers, so long conversations are distributed across tasks. Each part starts a new
    message, and concatenating the parts in order gives the full conversation.

    Null texts and roles are treated as empty, and texts are never truncated. Rows with a null ``conv_id`` form one
    conversation, and null turn numbers sort last. Rows with the same turn number, including exact duplicates, are all
    kept and ordered by role, then text. Other columns are ignored. Empty input produces empty output.
    """
    if turns_per_part < 1:
        raise ValueError("turns_per_part must be at least 1")
    normalized = turns.select(
        "conv_id",
        coalesce(col("turn").cast("bigint"), lit(MAX_DOC_ID)).alias("turn"),
        coalesce(col("role").cast("string"), lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    parts = normalized.groupBy(
        "conv_id", expr(f"turn div {turns_per_part}").alias("part")
    ).agg(sort_array(collect_list(struct("turn", "role", "text"))).alias("turns"))
    messages = parts.withColumn(
        "messages", aggregate("turns", array().cast(_MESSAGES_TYPE), _add_turn)
    )
    segments = messages.withColumn(
        "pieces",
        flatten(transform("messages", lambda msg: _message_segments(msg, template))),
    )
    return segments.select(
        "conv_id",
        "part",
        size("messages").alias("n_messages"),
        array_join("pieces.text", "").alias("formatted"),
        _loss_spans(col("pieces")).alias("loss_spans"),
    )


def _add_turn(messages: Column, turn: Column) -> Column:
    """Append the turn to the last message if their roles match; otherwise start a new message."""
    last_message = try_element_at(messages, lit(-1))
    merged_message = last_message.withField(
        "texts", array_append(last_message["texts"], turn["text"])
    )
    new_message = struct(turn["role"].alias("role"), array(turn["text"]).alias("texts"))
    return when(
        last_message["role"] == turn["role"],
        array_append(F.slice(messages, 1, size(messages) - 1), merged_message),
    ).otherwise(array_append(messages, new_message))


def _message_segments(message: Column, template: ChatTemplate) -> Column:
    """Render a message as text segments, each with a ``trained`` flag for whether it contributes to the loss."""

    def make_segment(text: Column, trained: Column | bool = False) -> Column:
        return struct(text.alias("text"), lit(trained).alias("trained"))

    def render_turn(text: Column, index: Column) -> Column:
        header = concat(
            lit(template.begin), template.escape(message["role"]), lit(template.says)
        )
        prefix = when(index == 0, header).otherwise(template.more)
        return array(
            make_segment(prefix),
            make_segment(
                template.escape(text), message["role"] == template.trained_role
            ),
        )

    return array_append(
        flatten(transform(message["texts"], render_turn)),
        make_segment(lit(template.end + "\n")),
    )


def _loss_spans(segments: Column) -> Column:
    def to_span(segment: Column, end: Column) -> Column:
        return when(
            segment["trained"],
            struct((end - length(segment["text"])).alias("start"), end.alias("end")),
        )

    end_offsets = prefix_scan(
        transform(segments, lambda segment: length(segment["text"]))
    )
    return array_compact(zip_with(segments, end_offsets, to_span))
