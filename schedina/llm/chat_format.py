"""Conversations as training text, with a mask of what the model learns from.

The template puts each turn between control strings:
``<|im_start|>role<|im_sep|>text<|im_end|>``. Adjacent turns of one role share
a block, with ``<|im_sep|>`` between their texts. Control strings that stand in
a text or role get a backslash after their ``<``, as do those that have some
already, so reading back is exact. Only column expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
LEARNED = "assistant"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, segments``: each conversation's text in pieces, and whether the model learns from a piece.

    ``segments`` is a list of ``text, loss``; joined, the texts are what the
    model reads (:func:`formatted`). Turns go by ``turn``, null ones last, ties by role
    and text. Null roles and texts are empty; repeated rows are turns of their own;
    extra columns are ignored. Rows with a null ``conv_id`` are one conversation.
    """
    turn = F.struct(
        F.col("turn").isNull().alias("last"), "turn",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    sorted_turns = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    role = lambda i: F.get("turns", i)["role"]
    places = F.sequence(F.lit(0), F.size("turns") - 1)
    # a block is a run of turns of one role, named by where it starts
    starts = sorted_turns.withColumn("starts", F.filter(places, lambda i: (i == 0) | (role(i) != role(i - 1))))

    def block(start: Column, k: Column) -> Column:
        after = F.coalesce(F.get("starts", k + 1), F.size("turns"))
        own = F.slice("turns", start + 1, after - start)
        segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        texts = F.transform(own, lambda t: F.array(segment(F.lit(SEPARATOR), F.lit(False)), segment(escaped(t["text"]), t["role"] == LEARNED)))
        head = segment(F.concat(F.lit(START), escaped(role(start))), F.lit(False))
        return F.concat(F.array(head), F.flatten(texts), F.array(segment(F.lit(END), F.lit(False))))

    return starts.select("conv_id", F.flatten(F.transform("starts", block)).alias("segments"))


def formatted(segments: str = "segments") -> Column:
    """The text that the model reads."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned(segments: str = "segments") -> Column:
    """All text under the mask as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")


def read_turns(text: Column) -> Column:
    """``role, text`` of every turn, read back from a formatted conversation."""
    blocks = F.filter(F.split(text, r"<\|im_end\|>"), lambda b: b != "")

    def turns(block: Column) -> Column:
        parts = F.split(F.substr(block, F.lit(len(START) + 1)), r"<\|im_sep\|>")
        return F.transform(F.array(parts), lambda p: F.transform(
            F.slice(p, F.lit(2), F.size(p) - 1), lambda t: F.struct(unescaped(p[0]).alias("role"), unescaped(t).alias("text"))
        ))[0]

    return F.flatten(F.transform(blocks, turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Counts and digests of every conversation's turns and learned text, read back from its training text."""
    read = format_conversations(turns).select("conv_id", formatted().alias("text"), learned().alias("loss"))
    read = read.select("conv_id", "text", "loss", read_turns(F.col("text")).alias("turns"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
