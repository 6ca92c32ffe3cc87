"""Conversations with text, images, audio and documents as training text.

A turn is a list of typed parts.  A visitor turns each part into text: text is
escaped, anything else becomes a placeholder whose reference and token count are
recorded, in order.  The template marks where turns begin and end; control strings
that stand in a text get a backslash, so a text can never end its own turn, and the
original comes back exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

TURN, CONTENT, END = "<|turn|>", "<|content|>", "<|end|>"
#: What follows < or [ in this template's control strings and in those of common others.
_CONTROL = r"(?=\||/?s>|/?INST\]|/?SYS>>)"
PARTS = "array<struct<kind: string, text: string, ref: string, units: double>>"


def escape(text: Column) -> Column:
    """The text with one more backslash inside each control string."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    """Undo `escape`."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2")


class PartVisitor:
    """What each kind of part becomes.  `units` are image tiles, seconds of audio or
    document pages, and each expands to a fixed number of tokens; a part of unknown
    kind is treated as text."""

    tokens_per_unit = {"image": 256, "audio": 25, "document": 600}

    def text(self, part: Column) -> Column:
        return F.coalesce(part.text, F.lit(""))

    def attachment(self, part: Column, at: Column) -> Column:
        return F.concat(F.lit("<|"), part.kind, F.lit(":"), at.cast("string"), F.lit("|>"))

    def visit(self, part: Column, at: Column) -> Column:
        attached = F.coalesce(part.kind.isin(*self.tokens_per_unit), F.lit(False))
        return F.struct(attached.alias("attached"), F.when(attached, self.attachment(part, at)).otherwise(self.text(part)).alias("text"))

    def content(self, parts: Column) -> Column:
        """All parts in order.  Texts that follow each other are escaped as one, since a control string may span them."""
        state = lambda done, pending: F.struct(done.alias("done"), pending.alias("pending"))
        return F.aggregate(
            F.transform(parts, self.visit), state(F.lit(""), F.lit("")),
            lambda now, p: F.when(p.attached, state(F.concat(now.done, escape(now.pending), p.text), F.lit("")))
            .otherwise(state(now.done, F.concat(now.pending, p.text))),
            lambda now: F.concat(now.done, escape(now.pending)))

    def tokens(self, part: Column) -> Column:
        per_unit = F.lit(0)
        for kind, tokens in self.tokens_per_unit.items():
            per_unit = F.when(part.kind == kind, tokens).otherwise(per_unit)
        return F.ceil(F.coalesce(part.units, F.lit(1.0)) * per_unit).cast("long")

    def attachments(self, parts: Column) -> Column:
        numbered = F.transform(parts, lambda p, at: F.struct(
            at.alias("place"), p.kind.alias("kind"), p.ref.alias("ref"), self.tokens(p).alias("tokens")))
        return F.filter(numbered, lambda p: p.kind.isin(*self.tokens_per_unit))


def text_parts(text: Column) -> Column:
    """A single text part; null is an empty text."""
    return F.array(F.struct(F.lit("text").alias("kind"), F.coalesce(text, F.lit("")).alias("text"),
                            F.lit(None).cast("string").alias("ref"), F.lit(None).cast("double").alias("units"))).cast(PARTS)


def format_turns(turns: DataFrame, visitor: PartVisitor | None = None, learn_from: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """A conversation's training text, turn by turn.

    `turns` has `conv_id`, `turn`, `role` and `parts` (see PARTS); null roles and parts
    are empty.  Returns `conv_id`, `turn`, `formatted`, the span of it to learn from
    (`loss_start` from 0, `loss_length`, in characters) and `attachments`.  The text of a
    conversation is its turns' texts in order of `turn`.
    """
    visitor = visitor or PartVisitor()
    parts = F.coalesce("parts", F.array().cast(PARTS))
    head = F.concat(F.lit(TURN), escape(F.coalesce("role", F.lit(""))), F.lit(CONTENT))
    content = visitor.content(parts)
    return turns.select(
        "conv_id", "turn", "role", head.alias("head"), content.alias("content"), visitor.attachments(parts).alias("attachments")
    ).select("conv_id", "turn", F.concat("head", "content", F.lit(END)).alias("formatted"), F.length("head").alias("loss_start"),
             F.when(F.col("role").isin(*learn_from), F.length("content")).otherwise(0).alias("loss_length"), "attachments")


def read_turns(formatted: DataFrame) -> DataFrame:
    """Role, text and learnt text of formatted turns; placeholders stay in the text."""
    body = F.substring_index("formatted", CONTENT, -1)
    return formatted.select(
        "conv_id", "turn", "formatted",
        unescape(F.substring_index("formatted", CONTENT, 1).substr(F.lit(len(TURN) + 1), F.length("formatted"))).alias("role"),
        unescape(body.substr(F.lit(1), F.length(body) - len(END))).alias("text"),
        unescape(F.col("formatted").substr(F.col("loss_start") + 1, F.col("loss_length"))).alias("learnt"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """One row for each conversation of `read_turns`: sizes and digests of its turns in order.

    Turns are sorted within partitions and hashed as they stream by, so a conversation
    of any length needs constant memory.  Turns with the same number are taken in order
    of role and text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, rows = None, []
        for batch in batches:
            for conv, role, text, learnt, size in zip(*(c.to_pylist() for c in batch.columns)):
                if now is None or now[0] != conv:
                    if now:
                        rows.append(close(now))
                    now = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                now[1] += 1
                now[2].update(f"{role}\n{text}\n".encode())
                now[3] += len(learnt)
                now[4].update(learnt.encode())
                now[5] += size
            if rows:
                yield table(rows)
                rows = []
        if now:
            yield table([close(now)])

    close = lambda c: (c[0], c[1], c[2].hexdigest(), c[3], c[4].hexdigest(), c[5])
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    table = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select(F.col("conv_id").cast("long"), "role", "text", "learnt", F.length("formatted").cast("long").alias("size"))
            .mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"))
