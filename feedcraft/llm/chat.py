"""Conversations as training text, with the places of the assistant's words.

The template is a black box: a function from turns to text.  It is called on ever longer beginnings of a
conversation.  What a result adds to the one before is the new turn's span, and a second call with a mark in
place of the text shows where in the span the text stands.  A result that does not begin with the one before
it reveals a template that rewrites history, for which no turn has a fixed place.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A turn as role and text, and a template that renders turns.
Turn = tuple[str, str]
Template = Callable[[Sequence[Turn]], str]

#: Turns that are rendered together; see :func:`format_conversations`.
BLOCK = 256

_MARK = "\ue000"
_OPENING = "<|im_start|>"
_ROW = (
    "conv_id long, turn long, formatted string, text_start int, text_end int, in_loss boolean, rewrites boolean"
)


def marked_turns(turns: Sequence[Turn]) -> str:
    """Template that opens each turn with its role and closes it with control strings."""
    return "".join(f"{_OPENING}{role}\n{text}<|im_end|>\n" for role, text in turns)


def escape(text: str) -> str:
    """Break up control strings: one more backslash between each ``<`` and ``|``."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def locate(turns: Sequence[Turn], template: Template, context: Sequence[Turn] = ()) -> Iterator[tuple[str, int, int, bool]]:
    """For each turn its span, where its text starts and ends in it, and whether earlier output has changed."""
    shown, before = list(context), template(context) if context else ""
    for role, text in turns:
        whole, marked = template([*shown, (role, text)]), template([*shown, (role, _MARK)])
        rewrites = not whole.startswith(before)
        begin = 0 if rewrites else len(before)
        at = marked.find(_MARK, begin)
        tail = len(marked) - at - 1
        yield whole[begin:], at - begin, len(whole) - tail - begin, rewrites
        shown.append((role, text))
        before = whole


def format_conversations(conversations: DataFrame, template: Template = marked_turns, learn: str = "assistant", local: bool | None = None) -> DataFrame:
    """Render every conversation; its rows' ``formatted`` texts in order of ``turn`` are the whole output.

    ``conversations`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.  Null roles
    and texts are empty, control strings inside are escaped, turns of equal number follow each other by role
    and text, and an empty table gives no rows.  ``text_start`` and ``text_end`` bound the text within
    ``formatted``, ``in_loss`` marks turns of the role to ``learn``, ``rewrites`` those at which the template
    changed earlier output; their ``formatted`` then holds everything up to them.

    A template may look back as far as it likes: for each turn it gets the conversation from its start, so the work
    grows with the square of the turns.  One that
    renders each turn by itself can be declared ``local``, as :func:`marked_turns` is.  Conversations are then
    rendered in blocks of 256 turn numbers, each but the first behind one empty user turn, so that a very long
    one is shared by many tasks.
    """
    text = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    local = template is marked_turns if local is None else local
    block = (F.coalesce(F.floor(F.col("turn") / BLOCK), F.lit(0)) if local else F.lit(0).cast("long")).alias("block")
    turns = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), text("role"), text("text"), block)
    turns = turns.repartition("conv_id", "block").sortWithinPartitions("conv_id", "block", "turn", "role", "text")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        done = []
        for (conv, number), group in groupby(rows, key=lambda row: (row[0], row[4])):
            group = list(group)
            spans = locate([(escape(r[2]), escape(r[3])) for r in group], template, [("user", "")] if number else [])
            done += [(conv, r[1], *span[:3], r[2] == learn, span[3]) for r, span in zip(group, spans)]
            if len(done) >= 4096:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), schema.types)], schema=schema)
                done = []
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), schema.types)], schema=schema)

    schema = pa.schema([
        ("conv_id", pa.int64()), ("turn", pa.int64()), ("formatted", pa.string()), ("text_start", pa.int32()),
        ("text_end", pa.int32()), ("in_loss", pa.bool_()), ("rewrites", pa.bool_()),
    ])
    return turns.mapInArrow(work, _ROW)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations and read them back: turns and learned text of each, as digests and sizes."""
    formatted = F.col("formatted")
    role = unescape(formatted.substr(F.lit(len(_OPENING) + 1), F.col("text_start") - len(_OPENING) - 1))
    text = unescape(formatted.substr(F.col("text_start") + 1, F.col("text_end") - F.col("text_start")))
    turns = format_conversations(conversations).select(
        "conv_id", F.length(formatted).alias("chars"), F.struct("turn", role.alias("role"), text.alias("text"), "in_loss").alias("said"),
    )
    whole = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list("said")).alias("said"), F.sum("chars").alias("formatted_chars"))
    every = F.array_join(F.transform("said", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform(F.filter("said", lambda t: t["in_loss"]), lambda t: t["text"]), "")
    return whole.select(
        "conv_id", F.size("said").cast("long").alias("n_turns"), F.sha2(every, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"), "formatted_chars",
    )
