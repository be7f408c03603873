"""Chat formatting: final messages from a log of events, rendered for training.

A conversation's log holds events: a message begins, text streams in as deltas,
a message is edited, or generated anew. Folding them in sequence gives each
message's final text. Messages are folded apart from each other, so a very long
conversation is spread like many short ones.

A rendered turn is ``### role: text</turn>`` and a line break. A backslash marks
every backslash and control string inside role and text, so the output can be
read back exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Events after which a message's earlier text no longer counts.
RESTARTS = ("message", "edit", "regenerate")
START, MIDDLE, END = "### ", ": ", "</turn>\n"
TRAINED_ROLE = "assistant"
TURN = re.compile(r"### ((?:[^\\:]|\\.)*+): ((?:[^\\<]|\\.|<(?!/turn>))*+)</turn>\n", re.DOTALL)
ESCAPED = re.compile(r"\\(.)", re.DOTALL)


def final_messages(events: DataFrame) -> DataFrame:
    """The messages that a log leaves: ``conversation``, ``message``, ``role`` and ``text``.

    ``events`` has ``conversation``, ``message`` (any type that sorts in turn
    order), ``seq``, ``kind`` (one of RESTARTS, or delta), ``role`` and ``text``;
    other columns are ignored. "message" and "edit" set the text, "regenerate"
    clears it (or sets it, if the event has one), "delta" adds to it. Null text
    is empty; the last known role counts, and without one it is empty. Events
    with equal ``seq`` count in the order of kind, role and text, the restarts
    first. Null conversations and messages are keys like any other.
    """
    key = ["conversation", "message"]
    delta = (~F.coalesce(F.col("kind"), F.lit("delta")).isin(*RESTARTS)).alias("delta")
    rows = events.select(*key, F.struct("seq", delta, "kind", "role", F.coalesce("text", F.lit("")).alias("text")).alias("e"))
    restart = F.max(F.when(~F.col("e.delta"), F.col("e"))).over(Window.partitionBy(*key))
    rows = rows.withColumn("role", F.when(F.col("e.role").isNotNull(), F.col("e"))).withColumn("restart", restart)
    counts = F.col("restart").isNull() | (F.col("e") >= F.col("restart"))
    # Events equal to the restart are repeats of it: the text is set once.
    parts = F.sort_array(F.collect_list(F.when(counts & F.col("e.delta"), F.col("e"))))
    folded = rows.groupBy(*key).agg(F.max("role").alias("role"), F.max("restart").alias("restart"), parts.alias("parts"))
    added = F.array_join(F.transform("parts", lambda e: e["text"]), "")
    text = F.concat(F.coalesce(F.col("restart.text"), F.lit("")), added)
    return folded.select(*key, F.coalesce(F.col("role.role"), F.lit("")).alias("role"), text.alias("text"))


def _escaped(text: Column, control: str) -> Column:
    return F.regexp_replace(text, rf"(\\|{control})", r"\\$1")


def render_turns(messages: DataFrame) -> DataFrame:
    """``messages`` with ``formatted``, ``loss_start`` and ``loss_chars``, which replace columns of those names.

    A conversation's training text is its turns' ``formatted`` in the order of
    ``message``. The loss covers an assistant's text: ``loss_chars`` characters
    from ``loss_start`` (from 0) of the turn; other turns have none.
    """
    role = _escaped(F.coalesce("role", F.lit("")), "#|:")
    text = _escaped(F.coalesce("text", F.lit("")), "###|</turn>")
    head = F.concat(F.lit(START), role, F.lit(MIDDLE))
    trained = F.coalesce(F.col("role") == TRAINED_ROLE, F.lit(False))
    return messages.withColumns(
        {
            "formatted": F.concat(head, text, F.lit(END)),
            "loss_start": F.length(head),
            "loss_chars": F.when(trained, F.length(text)).otherwise(0),
        }
    )


def unescaped(text: str) -> str:
    """The text that an escaped one stands for."""
    return ESCAPED.sub(r"\1", text)


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Role and text of every turn of a rendered conversation, or of a part that holds whole turns."""
    for turn in TURN.finditer(formatted):
        yield unescaped(turn[1]), unescaped(turn[2])
