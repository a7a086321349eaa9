"""Licences named in documents, and how freely each document may be reused.

One Aho-Corasick automaton finds all phrases in a text's words: notices such as ``under the MIT
license``, and the tags that announce a licence expression. The expression behind a tag (``MIT OR
(GPL-2.0-only WITH Classpath-exception-2.0)``) is evaluated by a shunting-yard parser with an
operand and an operator stack.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from riskline.llm.shared import read

# Phrases, word by word, and the licence that each one states.
STATED = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

# Further notices: names and first sentences of licence texts.
NOTICES = {
    "all rights reserved": "all-rights-reserved", "bsd 2 clause": "bsd-2-clause", "bsd 3 clause": "bsd-3-clause",
    "cc by 3 0": "cc-by", "cc by 4 0": "cc-by", "cc by nc nd": "cc-by-nc-nd", "cc by nc sa": "cc-by-nc-sa", "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa", "cc0 1 0": "cc0-1", "creative commons attribution 3 0": "cc-by",
    "creative commons attribution 4 0": "cc-by", "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc", "creative commons attribution sharealike": "cc-by-sa",
    "dedicated to the public domain": "public-domain", "eclipse public license": "epl-2",
    "free and unencumbered software released into the public domain": "unlicense",
    "gnu affero general public license": "agpl-3", "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3", "gnu lesser general public license": "lgpl-3",
    "mozilla public license": "mpl-2", "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd-3-clause",
}

# How freely a work under each licence may be reused, from 0 (not at all) to 1 (without any condition).
FREEDOM = {
    "0bsd": 1.0, "cc0-1": 1.0, "public-domain": 1.0, "unlicense": 1.0,
    "apache-2": 0.9, "bsd-2-clause": 0.9, "bsd-3-clause": 0.9, "cc-by": 0.9, "isc": 0.9, "mit": 0.9, "zlib": 0.9,
    "epl-2": 0.7, "lgpl-2.1": 0.7, "lgpl-3": 0.7, "mpl-2": 0.7,
    "agpl-3": 0.5, "cc-by-sa": 0.5, "gpl-2": 0.5, "gpl-3": 0.5,
    "cc-by-nc": 0.3, "cc-by-nc-sa": 0.3, "cc-by-nd": 0.2, "cc-by-nc-nd": 0.1,
}
EXCEPTION = 0.7  # an exception opens a stricter licence this far

TAGS = ["spdx license identifier", "license expression"]

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_TOKEN = re.compile(r"[ \t\"'`]*([()]|[A-Za-z0-9][A-Za-z0-9.:+-]*)")
_BINDS = {"or": 1, "and": 2, "with": 3}
_PLACES = pa.list_(pa.struct([("word", pa.int64()), ("label", pa.string()), ("kind", pa.string())]))


def licence_name(identifier: str) -> str:
    """``GPL-3.0-or-later`` as ``gpl-3``: in lower case, without ``.0`` and what allows later versions.
    Versions of the Creative Commons licences with conditions are left out."""
    name = re.sub(r"(-only|-or-later|\+)$", "", identifier.lower())
    return re.sub(r"^(cc-by[a-z-]*)-[0-9.]+$", r"\1", name).removesuffix(".0")


def evaluate(text: str) -> tuple[list[str], float]:
    """Licences in the expression that ``text`` begins with, and the freedom that it gives.

    ``or`` leaves the choice of the freer side, ``and`` asks for both, ``with`` adds an exception.
    The longest beginning that is a whole expression counts; without one there are no licences.
    """
    names: list[str] = []
    operands: list[float] = []
    operators: list[str] = []
    best: tuple[list[str], float] = ([], 0.0)
    at, expects_operand = 0, True

    def reduced(operands: list[float], operators: list[str], least: int) -> None:
        while operators and _BINDS.get(operators[-1], 0) >= least:
            right, left = operands.pop(), operands.pop()
            operands.append(min(left, right) if operators.pop() == "and" else max(left, right))

    while match := _TOKEN.match(text, at):
        token, at = match[1], match.end()
        operator = token.lower()
        if expects_operand and token == "(" and operators[-1:] != ["with"]:
            operators.append(token)
        elif expects_operand and token not in "()" and operator not in _BINDS:
            name = licence_name(token.rstrip(".:"))
            if operators[-1:] == ["with"]:
                operands.append(EXCEPTION)
            else:
                names.append(name)
                operands.append(FREEDOM.get(name, 0.0))
            expects_operand = False
        elif not expects_operand and operator in _BINDS:
            reduced(operands, operators, _BINDS[operator])
            operators.append(operator)
            expects_operand = True
        elif not expects_operand and token == ")" and "(" in operators:
            reduced(operands, operators, 1)
            operators.pop()
        else:
            break
        if not expects_operand and "(" not in operators:
            values = operands.copy()
            reduced(values, operators.copy(), 1)
            best = names.copy(), values[0]
    return best


@cache
def _automaton(stated: tuple[tuple[str, str], ...]) -> ahocorasick.Automaton:
    found: dict[str, list[tuple[int, str, str]]] = {}
    for kind, phrases in [("stated", stated), ("notice", NOTICES.items()), ("tag", [(tag, "") for tag in TAGS])]:
        for phrase, label in phrases:
            found.setdefault(f" {phrase} ", []).append((phrase.count(" ") + 1, label, kind))
    automaton = ahocorasick.Automaton()
    for phrase, entries in found.items():
        automaton.add_word(phrase, entries)
    automaton.make_automaton()
    return automaton


def licences_in(text: str | None, stated: tuple[tuple[str, str], ...] = tuple(STATED.items())) -> tuple[int, list[dict], float]:
    """Number of words, places that name a licence, and freedom of reuse of one text."""
    text = text or ""
    words = _WORD.findall(text.encode().lower().decode())  # bytes know only A-Z
    joined = f" {' '.join(words)} "
    places, freedoms, lines = [], [], None
    last = passed = 0
    for end, entries in _automaton(stated).iter(joined):
        passed, last = passed + joined.count(" ", last, end), end
        for length, label, kind in entries:
            if kind != "tag":
                places.append({"word": passed - length, "label": label, "kind": kind})
                freedoms += [FREEDOM[label]] if label in FREEDOM else []
                continue
            lines = lines or [match.end() for match in _WORD.finditer(text.encode().lower().decode())]
            names, freedom = evaluate(text[lines[passed - 1]:].lstrip(" \t\"':="))
            places += [{"word": passed - length, "label": name, "kind": kind} for name in names]
            freedoms += [freedom] if names else []
    return len(words), places, min(freedoms, default=0.0)


def scan(docs: DataFrame, stated: dict[str, str] = STATED, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``places`` (word, label and kind) and ``score`` of every row of ``docs``.

    Words are runs of letters and digits, numbered from 0. ``kind`` tells phrases of ``stated`` from
    other notices and from tags with an expression. ``score`` is the freedom of reuse: that of the strictest
    licence found, as all that a document names apply to it, and 0 if it grants nothing. Null and empty texts have no
    words and no places. Repeated rows stay; other columns are ignored.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    phrases = tuple(stated.items())
    kind = rows.schema["doc_id"].dataType
    schema = pa.schema([("doc_id", to_arrow_type(kind)), ("n_words", pa.int64()), ("places", _PLACES), ("score", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [licences_in(text.as_py(), phrases) for text in batch.column(1)]
            columns = [pa.array([row[i] for row in found], schema.types[i + 1]) for i in range(3)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], schema=schema)

    return rows.mapInArrow(run, f"doc_id {kind.simpleString()}, n_words long, "
                                "places array<struct<word: long, label: string, kind: string>>, score double")


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, where licences are stated, their labels, and how freely it may be reused."""
    stated = F.filter("places", lambda place: place["kind"] == "stated")

    def labels(places):
        return F.array_join(F.array_sort(F.array_distinct(places["label"])), ",")

    found = scan(read(spark, data_dir, "documents")).withColumn("stated", stated)
    return found.select("doc_id", "n_words", F.size("stated").cast("long").alias("n_base"),
                        F.array_min("stated.word").alias("first_word"), F.array_max("stated.word").alias("last_word"),
                        labels(F.col("stated")).alias("base_labels"), labels(F.col("places")).alias("labels"), "score")
