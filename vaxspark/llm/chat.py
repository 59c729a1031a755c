"""Reply trees as training conversations.

``reply_paths`` enumerates the paths from the first message of a tree to each
message without replies. Self-joins double the reach of every step, so a tree
of depth n takes about log2(n) rounds. Branches are ranked by their mean message
score, and each chosen one is formatted as one conversation.

The template marks turns with control strings. Where a role or text contains
such a string, or one that common chat models use, a bar is inserted into it;
``read_conversations`` takes it out again, so every text comes back unchanged.

Null roles and texts are empty. A parent that is missing, or not earlier than
the message, makes the message a first one. Message ids must be distinct.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaxspark.llm.work import stored

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
LEARNED_ROLE = "assistant"

# <|...|>, <s>, </s>, [INST] and [/INST], with any number of bars put in before.
_CONTROL = re.compile(r"<(?=\||/?s>)|\[(?=\|*/?INST\])")
_ESCAPED = re.compile(r"(<|\[(?=\|+/?INST\]))\|")


def escape(text: str) -> str:
    return _CONTROL.sub(lambda m: m[0] + "|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def reply_paths(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """(tree, leaf, message, depth) for the best ``branches`` paths of each
    tree, or all. ``messages`` has tree, message, parent, position and score."""
    known = messages.select("tree", "message", "position", "score", "parent")
    above = known.select(F.col("message").alias("parent"), F.col("tree").alias("_tree"), F.col("position").alias("_position"))
    linked = known.join(above, "parent", "left").withColumn("parent", F.when((F.col("_tree").eqNullSafe(F.col("tree"))) & (F.col("_position") < F.col("position")), F.col("parent")))
    linked = stored(linked.select("tree", "message", "parent", "score"), "replies")
    answered = linked.where("parent is not null").select(F.col("parent").alias("message")).distinct()
    paths = linked.join(answered, "message", "left_anti").select("tree", F.col("message").alias("leaf"), "message", F.lit(0).alias("up"))
    jumps, reach = linked.where("parent is not null").select("message", F.col("parent").alias("to")), 1
    while not jumps.isEmpty():
        further = paths.join(jumps, "message").select("tree", "leaf", F.col("to").alias("message"), (F.col("up") + reach).alias("up"))
        paths = stored(paths.union(further), "paths")
        second = jumps.select(F.col("message").alias("to"), F.col("to").alias("_next"))
        jumps, reach = stored(jumps.join(second, "to").select("message", F.col("_next").alias("to")), "jumps"), 2 * reach
    if branches is not None:
        value = paths.join(linked.select("message", "score"), "message").groupBy("tree", "leaf").agg(F.avg("score").alias("score"))
        order = Window.partitionBy("tree").orderBy(F.desc("score"), "leaf")
        best = value.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= branches).select("leaf")
        paths = paths.join(best, "leaf")
    return paths.select("tree", "leaf", "message", "up")


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        formatted, spans = [], []
        for turns in batch.column("turns"):
            parts, at, own = [], 0, []
            for turn in turns.as_py():
                role, text = escape(turn["role"] or ""), escape(turn["text"] or "")
                head = f"{TURN}{role}{TEXT}"
                if turn["role"] == LEARNED_ROLE:
                    own.append({"start": at + len(head), "end": at + len(head) + len(text)})
                parts += [head, text, END]
                at += len(head) + len(text) + len(END)
            formatted.append("".join(parts))
            spans.append(own)
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays([batch.column("tree"), batch.column("leaf"), pa.array(formatted, pa.string()), pa.array(spans, kind)], ["tree", "leaf", "formatted", "loss_spans"])


def format_replies(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """One row (tree, leaf, formatted, loss_spans) for each chosen path of
    ``messages`` (tree, message, parent, position, score, role, text). Spans
    are code points of ``formatted`` that the model should learn."""
    turns = reply_paths(messages, branches).join(messages.select("message", "role", "text"), "message")
    order = F.struct((-F.col("up")).alias("place"), F.struct(F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text")).alias("turn"))
    grouped = turns.groupBy("tree", "leaf").agg(F.transform(F.array_sort(F.collect_list(order)), lambda x: x["turn"]).alias("turns"))
    return grouped.select(F.col("tree").cast("long").alias("tree"), F.col("leaf").cast("long").alias("leaf"), "turns").mapInArrow(
        _format, "tree long, leaf long, formatted string, loss_spans array<struct<start: long, end: long>>"
    )


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        turns, learned = [], []
        for text, spans in zip(batch.column("formatted").to_pylist(), batch.column("loss_spans").to_pylist(), strict=True):
            pairs = [part.removeprefix(TURN).split(TEXT) for part in text.split(END)[:-1]]
            turns.append([{"role": unescape(role), "text": unescape(said)} for role, said in pairs])
            learned.append("".join(unescape(text[s["start"] : s["end"]]) for s in spans))
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        yield pa.RecordBatch.from_arrays([batch.column("tree"), batch.column("leaf"), pa.array(turns, kind), pa.array(learned, pa.string())], ["tree", "leaf", "turns", "learned"])


def read_conversations(formatted: DataFrame) -> DataFrame:
    """(tree, leaf, turns, learned): the turns as they were, and all text under
    the loss mask."""
    return formatted.select("tree", "leaf", "formatted", "loss_spans").mapInArrow(_read, "tree long, leaf long, turns array<struct<role: string, text: string>>, learned string")


def conversation_messages(conversations: DataFrame) -> DataFrame:
    """Messages for a table of conversations (conv_id, turn, role, text), in
    which each turn answers the one before it. Turns with equal numbers follow
    each other by role and text."""
    rows = conversations.select(F.col("conv_id").alias("tree"), "turn", "role", "text").withColumn("message", F.monotonically_increasing_id())
    rows = stored(rows, "messages")
    order = Window.partitionBy("tree").orderBy("turn", "role", "text", "message")
    return rows.select("tree", "message", F.lag("message").over(order).alias("parent"), F.row_number().over(order).alias("position"), F.lit(1.0).alias("score"), "role", "text")
