"""Chat formatting of conversations made of typed content parts.

Every turn's parts are visited in order: text is escaped, and an image, audio clip or document
becomes a placeholder whose reference and token count go to a list in the same order. The
result is a list of segments: joined, they are the formatted conversation; those with the loss
flag are what a model learns to write. Only DataFrame functions are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, AFTER_ROLE, END = "### ", ": ", "</turn>\n"

# What may not appear in a text, with its code. The backslash comes first when escaping and
# last when reading back, so every backslash in escaped text begins a code.
CODES = {"\\": "\\b", "###": "\\h", "</turn>": "\\t", "<|": "\\p"}

# Tokens that a model expands an attachment to, for each of its units (image tiles, seconds
# of audio, pages of a document).
UNIT_TOKENS = {"image": 256, "audio": 25, "document": 1024}

PARTS = "array<struct<type: string, text: string, reference: string, units: int>>"


def escape(text: Column) -> Column:
    """``text`` without any control string; null counts as empty."""
    return reduce(lambda t, code: F.replace(t, F.lit(code[0]), F.lit(code[1])), CODES.items(), F.coalesce(text, F.lit("")))


def unescape(text: Column) -> Column:
    return reduce(lambda t, code: F.replace(t, F.lit(code[1]), F.lit(code[0])), reversed(CODES.items()), text)


def _visit(part: Column) -> Column:
    """The part's piece of the conversation. A part that is no attachment is text."""
    placeholder = F.concat(F.lit("<|"), part["type"], F.lit("|>"))
    return F.when(part["type"].isin(*UNIT_TOKENS), placeholder).otherwise(escape(part["text"]))


def _attachment(part: Column) -> Column:
    each = F.create_map(*(F.lit(x) for pair in UNIT_TOKENS.items() for x in pair))
    tokens = F.coalesce(part["units"], F.lit(1)).cast("long") * each[part["type"]]
    return F.struct(part["type"].alias("type"), part["reference"].alias("reference"), tokens.alias("tokens"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id``: ``segments`` (text, loss), ``attachments`` (type, reference,
    tokens; in the order of their placeholders) and ``attachment_tokens``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``parts`` (see ``PARTS``). Turns are put in
    order by ``turn``, nulls first, ties by role and content; repeated rows are repeated turns.
    A null role or text counts as empty, null parts as none. Other columns are ignored. A
    conversation becomes one row, so one must fit in a task's memory; nothing else must.
    """
    parts = F.coalesce("parts", F.array().cast(PARTS))
    role = F.coalesce("role", F.lit(""))
    head = F.concat(F.lit(START), F.replace(escape(role), F.lit(":"), F.lit("\\c")), F.lit(AFTER_ROLE))
    rows = turns.select(
        "conv_id", "turn", head.alias("head"), F.array_join(F.transform(parts, _visit), "").alias("body"),
        (role == "assistant").alias("loss"),
        F.transform(F.filter(parts, lambda p: p["type"].isin(*UNIT_TOKENS)), _attachment).alias("attachments"))
    ordered = F.sort_array(F.collect_list(F.struct("turn", "head", "body", "loss", "attachments")))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        segment(t["head"], F.lit(False)), segment(t["body"], t["loss"]), segment(F.lit(END), F.lit(False)))))
    return rows.groupBy("conv_id").agg(ordered.alias("turns")).select(
        "conv_id", segments.alias("segments"), F.flatten("turns.attachments").alias("attachments")).withColumn(
        "attachment_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"]))


def read_turns(formatted: Column) -> Column:
    """Role and text of every turn, read back from a formatted conversation."""
    def turn(text: Column) -> Column:
        role = F.substring_index(text, AFTER_ROLE, 1)
        body = F.substring(text, F.length(role) + len(AFTER_ROLE) + 1, F.length(text))
        role = F.replace(F.substring(role, F.lit(len(START) + 1), F.length(role)), F.lit("\\c"), F.lit(":"))
        return F.struct(unescape(role).alias("role"), unescape(body).alias("text"))

    pieces = F.split(formatted, END)
    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format plain conversations (``conv_id``, ``turn``, ``role``, ``text``) and digest what is
    read back from the result: the turns, and the text under the loss mask."""
    text = F.struct(F.lit("text").alias("type"), F.col("text").cast("string").alias("text"),
                    F.lit(None).cast("string").alias("reference"), F.lit(None).cast("int").alias("units"))
    formatted = format_conversations(conversations.select("conv_id", "turn", "role", F.array(text).alias("parts")))
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    read_back = formatted.select("conv_id", F.array_join("segments.text", "").alias("formatted"),
                                 F.array_join(learned, "").alias("learned")).withColumn("turns", read_turns(F.col("formatted")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
