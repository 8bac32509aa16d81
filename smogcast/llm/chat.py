r"""Chat training text from logs of message events.

A log holds what happened to each message: streamed pieces, edits and regenerations. `final_messages`
folds them into the text that stood at the end. `formatted_turns` then writes every message as a turn:

    ### assistant: text of the message</turn>

Inside texts, a backslash stands before every backslash, before each `#` of three or more in a row, and
before the `/` of `</turn>`. So no text can open or close a turn, and `read_turn` gets it back unchanged. In a role, the space
after a colon is escaped too.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

END = "</turn>\n"
_TO_ESCAPE = r"\\|#(?=##)|(?<=#)#(?=#)|(?<=##)#|(?<=<)/(?=turn>)"
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


def final_messages(events: DataFrame) -> DataFrame:
    """Fold a log into its final messages.

    `events` has `conv_id`, `message` (the message's place in its conversation), `seq` (order of the
    events), `kind`, `role` and `text`; other columns are ignored. A `delta` appends its text, an
    `edit` replaces all before it, and a `regenerate` starts anew with its text; kinds that are
    unknown or null change nothing. Null texts are empty. An event that was logged twice counts once.

    Returns `conv_id`, `message`, `role` (the last one that is not null, else empty) and `text`. One
    message's events meet in one row, never those of a conversation, so long conversations spread.
    """
    event = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"), "role")
    logs = events.groupBy("conv_id", "message").agg(F.array_sort(F.array_distinct(F.collect_list(event))).alias("log"))
    whole = lambda text, e: (
        F.when(e["kind"] == "delta", F.concat(text, e["text"])).when(e["kind"].isin("edit", "regenerate"), e["text"])
        .otherwise(text)
    )
    role = lambda last, e: F.coalesce(e["role"], last)
    return logs.select(
        "conv_id",
        "message",
        F.aggregate("log", F.lit(""), role).alias("role"),
        F.aggregate("log", F.lit(""), whole).alias("text"),
    )


def formatted_turns(messages: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """Write every message as a turn and mark what a model learns from.

    `messages` has `conv_id`, `message`, `role` and `text`; nulls in the last two are empty. Returns
    `conv_id`, `message`, `formatted`, `loss_start` and `loss_end`: the code points of `formatted`
    that count for the loss, which are the text of turns of `learned_role` and nothing else. A
    conversation's training text is its turns' `formatted` in the order of `message`.
    """
    escaped = lambda column, pattern: F.regexp_replace(F.coalesce(column, F.lit("")), pattern, r"\\$0")
    head = F.concat(F.lit("### "), escaped("role", _TO_ESCAPE + "|(?<=:) "), F.lit(": "))
    text = escaped("text", _TO_ESCAPE)
    start = F.char_length(head)
    learned = F.coalesce(F.col("role") == learned_role, F.lit(False))
    return messages.select(
        "conv_id",
        "message",
        F.concat(head, text, F.lit(END)).alias("formatted"),
        start.alias("loss_start"),
        F.when(learned, start + F.char_length(text)).otherwise(start).alias("loss_end"),
    )


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of one turn as `formatted_turns` writes it."""
    role, text = formatted.removeprefix("### ").removesuffix(END).split(": ", 1)
    return unescape(role), unescape(text)
