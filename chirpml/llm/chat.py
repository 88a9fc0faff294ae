"""Chat formatting: typed content parts flattened into one training text per conversation.

A turn's content is an array of parts (``PART``).  Texts are escaped; an image,
audio clip or document becomes a placeholder, and its reference and the tokens
that it expands to are recorded in the order of the placeholders.  Everything
is expressed with built-in functions.

A turn is written as ``<|turn|>``, role, ``<|says|>``, content, ``<|end|>``.  In
roles and texts every ``<`` becomes ``<lt>``, so nothing written by a person can
pass for a mark, and ``read_turns`` gives the exact texts back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
ESCAPED = "<lt>"

#: Content parts that become placeholders such as <|image|>; other kinds count as text.
ATTACHED = ("image", "audio", "document")


def escaped(text: Column) -> Column:
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<"), F.lit(ESCAPED))


def unescaped(text: Column) -> Column:
    return F.replace(text, F.lit(ESCAPED), F.lit("<"))


def text_content(text: Column) -> Column:
    """The content of a turn that is plain text."""
    return F.array(
        F.struct(
            F.lit("text").alias("kind"),
            text.alias("text"),
            F.lit(None).cast("string").alias("reference"),
            F.lit(None).cast("long").alias("tokens"),
        )
    )


def visit(part: Column) -> Column:
    """What a content part adds to the text of its turn."""
    return F.when(part["kind"].isin(*ATTACHED), F.concat(F.lit("<|"), part["kind"], F.lit("|>"))).otherwise(
        escaped(part["text"])
    )


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation from rows (conv_id, turn, role, content).

    ``content`` is an array of (kind, text, reference, tokens).  Columns:
    conv_id; ``text``, the formatted conversation; ``loss_spans``, where the
    contents of ``trained_role`` stand in it (start and end in characters);
    ``attachments``, (kind, reference, tokens) by order of placeholders; and
    ``attached_tokens``, what they expand to in all.  Turns are ordered by
    number, then role and content; repeated rows stay repeated.  Null texts,
    roles and contents are empty, and rows without conv_id are one conversation.
    """
    attached = F.filter("content", lambda p: p["kind"].isin(*ATTACHED))
    spoken = turns.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.concat(F.lit(TURN), escaped(F.col("role")), F.lit(SAYS)).alias("head"),
        F.coalesce(F.array_join(F.transform("content", visit), ""), F.lit("")).alias("body"),
        F.coalesce(
            F.transform(attached, lambda p: F.struct(p["kind"], p["reference"], p["tokens"].cast("long").alias("tokens"))),
            F.expr("array()").cast("array<struct<kind:string,reference:string,tokens:bigint>>"),
        ).alias("attachments"),
    )
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "body")
    length = F.length("head") + F.length("body") + F.lit(len(END))
    numbered = spoken.select(
        "*",
        F.row_number().over(in_order).alias("n"),
        (F.sum(length).over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - F.length("body") - len(END)).alias("start"),
    )
    row = F.struct(
        "n",
        F.concat("head", "body", F.lit(END)).alias("piece"),
        (F.col("role") == trained_role).alias("trained"),
        F.struct("start", (F.col("start") + F.length("body")).alias("end")).alias("span"),
        "attachments",
    )
    joined = numbered.groupBy("conv_id").agg(F.array_sort(F.collect_list(row)).alias("turns"))
    return joined.select(
        "conv_id",
        F.array_join("turns.piece", "").alias("text"),
        F.transform(F.filter("turns", lambda t: t["trained"]), lambda t: t["span"]).alias("loss_spans"),
        F.flatten("turns.attachments").alias("attachments"),
    ).withColumn(
        "attached_tokens",
        F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + F.coalesce(a["tokens"], F.lit(0))),
    )


def read_turns(text: Column) -> Column:
    """The turns of a formatted text, as an array of (role, text) with escapes undone and placeholders kept."""
    pieces = F.split(text, r"<\|end\|>")
    return F.transform(
        F.slice(pieces, 1, F.size(pieces) - 1),
        lambda piece: F.struct(
            unescaped(F.substring_index(F.substr(piece, F.lit(len(TURN) + 1)), SAYS, 1)).alias("role"),
            unescaped(F.substring_index(piece, SAYS, -1)).alias("text"),
        ),
    )


def trained_text(text: Column, loss_spans: Column) -> Column:
    """All that the loss spans cover, escapes undone, with nothing between."""
    return F.array_join(
        F.transform(loss_spans, lambda s: unescaped(F.substr(text, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))), ""
    )
