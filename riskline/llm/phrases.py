"""Collocations: phrases of two to five words that occur far more often than their parts suggest.

Texts are kept as blocks of word numbers. For each length, tries of the frequent phrases one word
shorter go to all tasks as double arrays, and numpy moves the states of all positions of a block
along them at once, one word per step. A phrase can only be frequent if it is so without its first
and without its last word. So only positions are counted at which, and right after which, a state
was accepted. Each block counts its own, and Spark adds the blocks up.

Words and tries are cut into shards of bounded size, which the blocks pass one after the other, so
the memory of a task doesn't grow with the number of frequent phrases.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskline.llm.shared import read
from riskline.operators.order import numbered
from riskline.session import checkpointed

LEAST = 100  # occurrences of a frequent phrase
LONGEST = 5  # words
FIRST = 2000  # phrases that each language is reported with
INSIDE = 100  # per cent of a phrase's occurrences within one longer phrase that make it redundant
PARTS = 256  # of a language's phrases that are ranked apart before all are
SHARD = 1_000_000  # words or phrases that go to all tasks at once
BLOCK = 4_000_000  # characters of text that are taken apart together

# Per byte of UTF-8: its lower case, and whether it belongs to a word (0), parts words (1) or ends a piece (2).
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_ROLE = np.array([2 if byte in b".,;:!?\n\v\f\r" else 1 if byte in b" \t" else 0 for byte in range(256)], np.uint8)

# A block's words and rows of numbers are packed, so that Spark stores and passes on few bytes.
_WORDS = "lang string, words binary, counts binary, numbers binary, positions binary"
_STATES = "numbers binary, states binary"

Step = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def _packed(values: np.ndarray | str) -> bytes:
    return zstandard.compress(values.encode() if isinstance(values, str) else values.tobytes(), 1)


def _unpacked(packed: pa.BinaryScalar, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed.as_buffer()), kind)


def _words_of(packed: pa.BinaryScalar) -> list[str]:
    return zstandard.decompress(packed.as_buffer()).decode().split(" ")


def _taken_apart(texts: list[str]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words of ``texts``, and where each is the first of its piece."""
    raw = np.frombuffer("\n".join(["", *texts, ""]).encode(), np.uint8)
    role = _ROLE[raw]
    inside = role == 0
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    pieces = np.cumsum(role == 2)[starts]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(_LOWER[raw[inside]]))
    return words.dictionary_encode(), np.diff(pieces, prepend=0) > 0


def _with_breaks(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """``values`` with a 0 before each one that is ``first`` of its piece."""
    spread = np.zeros(len(values) + int(first.sum()), values.dtype)
    spread[np.arange(len(values)) + np.cumsum(first)] = values
    return spread


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts by language: their distinct words with counts, and the order in which they stand (from 1, 0 between pieces)."""
    def block(lang: str, texts: list[str]) -> pa.RecordBatch:
        words, first = _taken_apart(texts)
        order = words.indices.to_numpy().astype(np.int32)
        counts = np.bincount(order, minlength=len(words.dictionary))
        packed = map(_packed, (" ".join(words.dictionary.to_pylist()), counts, np.zeros(len(counts), np.int32), _with_breaks(order + 1, first)))
        return pa.RecordBatch.from_arrays([pa.array([lang], pa.string()), *(pa.array([p], pa.binary()) for p in packed)],
                                          ["lang", "words", "counts", "numbers", "positions"])

    for batch in batches:
        waiting: dict[str, tuple[list[str], int]] = {}
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            texts, size = waiting.get(lang, ([], 0))
            texts.append(text.as_py())
            waiting[lang] = texts, size + len(texts[-1])
            if waiting[lang][1] >= BLOCK:
                yield block(lang, waiting.pop(lang)[0])
        yield from (block(lang, texts) for lang, (texts, _) in waiting.items())


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word occurs in a block; the empty word stands for all."""
    for batch in batches:
        for lang, words, counts in zip(batch.column("lang"), batch.column("words"), batch.column("counts")):
            counts = _unpacked(counts, np.int64)
            if len(counts):
                yield pa.RecordBatch.from_arrays([pa.array([lang.as_py()] * (len(counts) + 1), pa.string()), pa.array([*_words_of(words), ""], pa.string()),
                                                  pa.array(np.append(counts, counts.sum()))], ["lang", "word", "f"])


class Trie:
    """Numbered phrases of equal length as a double array: the child of ``state`` by ``symbol`` lies
    at ``base[state] + symbol`` and is one if ``check`` there is ``state``. 1 is the root."""

    def __init__(self, phrases: np.ndarray, numbers: np.ndarray):
        self.words = np.unique(phrases)  # in order; a word's symbol is its place, from 1
        symbols = np.searchsorted(self.words, phrases) + 1
        reach = len(self.words) + 1
        self.length = phrases.shape[1]
        self.base, self.check = np.zeros(2 * reach + 2, np.int32), np.full(2 * reach + 2, -1, np.int32)
        states = np.ones(len(phrases), np.int64)
        for level in range(self.length):
            children = np.unique(states << 32 | symbols[:, level])
            parents, labels = children >> 32, children & 0xFFFFFFFF
            begins = np.flatnonzero(np.diff(parents, prepend=-1))
            sizes = np.diff(begins, append=len(children))
            at = 2 if level == 0 else reach + 2
            for i in np.argsort(-sizes, kind="stable"):
                own = labels[begins[i]:begins[i] + sizes[i]]
                at = self._room(own - own[0], at, reach)
                parent = parents[begins[i]]
                self.base[parent] = at - own[0]
                self.check[self.base[parent] + own] = parent
            states = self.base[states] + symbols[:, level].astype(np.int64)
        self.numbers = np.zeros(len(self.check), np.int64)  # of the phrases that end in a state
        self.numbers[states] = numbers

    def _room(self, offsets: np.ndarray, at: int, reach: int, window: int = 1024) -> int:
        """The first free place from ``at`` for children that lie ``offsets`` apart."""
        while True:
            if at + window + 2 * reach > len(self.check):
                more = at + window + 2 * reach
                self.base = np.append(self.base, np.zeros(more, np.int32))
                self.check = np.append(self.check, np.full(more, -1, np.int32))
            free = self.check[at:at + window] < 0
            for offset in offsets[1:]:
                free &= self.check[at + offset:at + offset + window] < 0
            if free.any():
                return at + int(free.argmax())
            at += window

    def accepted(self, words: np.ndarray) -> np.ndarray:
        """For each position the number of the phrase that begins there, 0 if the trie has none."""
        places = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        symbols = np.append(np.where(self.words[places] == words, places + 1, 0), np.zeros(self.length, np.int64))
        alive, states = np.arange(len(words)), np.ones(len(words), np.int64)
        for step in range(self.length):
            ahead = symbols[alive + step]
            slots = self.base[states] + ahead
            found = (self.check[slots] == states) & (ahead > 0)
            alive, states = alive[found], slots[found]
        numbers = np.zeros(len(words), np.int64)
        numbers[alive] = self.numbers[states]
        return numbers


def _shards(df: DataFrame, build: Callable[[DataFrame], object]) -> Iterator[object]:
    """``df``, whose rows are numbered by ``at``, in parts of bounded size, each built and sent to all tasks."""
    for first in range(0, df.count(), SHARD):
        yield df.sparkSession.sparkContext.broadcast(build(df.where(F.col("at").between(first, first + SHARD - 1))))


def _passed(blocks: DataFrame, steps: Iterator[Step], schema: str, last: Step, result: str) -> DataFrame:
    """``blocks`` after each of ``steps``, then ``last``. What one step leaves is stored before the
    next, so only one shard is in memory at a time; the last two run together."""
    step = next(steps, None)
    for following in steps:
        blocks, step = checkpointed(blocks.mapInArrow(step, schema)), following
    return blocks.mapInArrow((lambda batches: last(step(batches))) if step else last, result)


def _numbers(df: DataFrame) -> dict[tuple[str, str], int]:
    return {(lang, word): at + 1 for lang, word, at in df.select("lang", "word", "at").toPandas().itertuples(index=False)}


def _known(shared) -> Step:
    """Give the words of each block the numbers that a shard has for them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = []
            for lang, words, before in zip(batch.column("lang").to_pylist(), batch.column("words"), batch.column("numbers")):
                before = _unpacked(before, np.int32)
                found = [shared.value.get((lang, word), 0) for word in _words_of(words)][:len(before)]
                numbers.append(_packed(np.maximum(np.array(found, np.int32), before)))
            yield batch.set_column(batch.schema.get_field_index("numbers"), "numbers", pa.array(numbers, pa.binary()))
    return run


def _ordered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The frequent words of each block in their order, by number, with one 0 for all else between them."""
    for batch in batches:
        for numbers, positions in zip(batch.column("numbers"), batch.column("positions")):
            found = np.append(np.int32(0), _unpacked(numbers, np.int32))[_unpacked(positions, np.int32)]
            found = found[(found > 0) | (np.append(0, found[:-1]) > 0)]
            yield _state_row(found, np.empty(0, np.int64))  # none noted yet


def _state_row(words: np.ndarray, states: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([_packed(a)], pa.binary()) for a in (words, states)], ["numbers", "states"])


def _state_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for words, states in zip(batch.column("numbers"), batch.column("states")):
            words, states = _unpacked(words, np.int32), _unpacked(states, np.int64)
            yield words, states if len(states) else np.zeros(len(words), np.int64)


def _advanced(shared) -> Step:
    """Note the phrases of one shard at the positions of each block where they begin."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, states in _state_rows(batches):
            yield _state_row(words, np.maximum(states, shared.value.accepted(words)))
    return run


def _counted(length: int) -> Step:
    """How often a noted phrase goes on by each word, where the phrase that begins one word later is noted too."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, states in _state_rows(batches):
            places = np.flatnonzero((states[:-1] > 0) & (states[1:] > 0))
            codes, counts = np.unique(states[places] << 31 | words[places + length - 1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(codes >> 31), pa.array((codes & 0x7FFFFFFF).astype(np.int32)), pa.array(counts)],
                                             ["head", "next", "f"])
    return run


def _frequent(texts: DataFrame, words: DataFrame, least: int) -> DataFrame:
    """``words`` (an array of numbers) and ``f`` of every frequent phrase, single words included."""
    levels = [words.select("at", F.array((F.col("at") + 1).cast("int")).alias("words"), "f")]
    for length in range(2, LONGEST + 1):
        def trie(part: DataFrame) -> Trie:
            rows = part.select("words", "at").toPandas()
            return Trie(np.stack(rows.words).astype(np.int64), rows["at"].to_numpy() + 1)

        counts = _passed(texts, map(_advanced, _shards(levels[-1], trie)), _STATES, _counted(length), "head long, next int, f long")
        longer = checkpointed(counts.groupBy("head", "next").agg(F.sum("f").alias("f")).where(F.col("f") >= least))
        heads = levels[-1].select((F.col("at") + 1).alias("head"), "words")
        levels.append(numbered(longer.join(heads, "head").select(F.concat("words", F.array("next")).alias("words"), "f"), "words"))
    return checkpointed(reduce(DataFrame.unionByName, levels).drop("at"))


def _cuts(words: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.size(words) - 1), lambda k: F.struct(
        k.alias("cut"), F.slice(words, F.lit(1), k).alias("first"), F.slice(words, k + 1, F.size(words) - k).alias("rest")))


def _parts(words: Column) -> Column:
    """All shorter phrases of two words or more within a phrase."""
    return F.flatten(F.transform(F.sequence(F.lit(2), F.size(words) - 1), lambda n: F.transform(
        F.sequence(F.lit(1), F.size(words) - n + 1), lambda i: F.slice(words, i, n))))


def mine(docs: DataFrame, text_column: str = "text", lang_column: str = "lang", least: int = LEAST, first: int = FIRST,
         inside: int = INSIDE) -> DataFrame:
    """The ``first`` phrases of each language by ``score``, with their ``rank``.

    Letters A-Z count in lower case, and no phrase reaches over one of ``.,;:!?`` or a line end.
    ``a`` is a phrase's number of occurrences, ``l`` and ``r`` those of its two parts at the cut
    with the lowest score, ``n`` the number of words of the language. The score is 1,000 times the
    ratio of ``a`` to what chance would give, rounded down. Phrases with fewer than ``least``
    occurrences, and those that stand within one longer phrase in ``inside`` per cent of cases or more, are left out.

    A null language counts as ``und``. Null and empty texts hold no words; repeated rows count
    each time. Other columns are ignored. No words give no rows.
    """
    rows = docs.select(F.coalesce(F.col(lang_column).cast("string"), F.lit("und")).alias("lang"), F.col(text_column).cast("string").alias("text"))
    blocks = checkpointed(rows.where("text is not null").mapInArrow(_blocks, _WORDS))
    counts = blocks.mapInArrow(_word_counts, "lang string, word string, f long").groupBy("lang", "word").agg(F.sum("f").alias("f"))
    counts = checkpointed(counts.where((F.col("f") >= least) | (F.col("word") == "")))
    words = checkpointed(numbered(counts.where("word != ''"), "lang", "word"))
    totals = counts.where("word = ''").select("lang", F.col("f").alias("n"))
    texts = checkpointed(_passed(blocks, map(_known, _shards(words, _numbers)), _WORDS, _ordered, _STATES))
    frequent = _frequent(texts, words, least)

    phrases = frequent.where(F.size("words") > 1).withColumnRenamed("f", "a")
    longer = phrases.where(F.size("words") > 2).select(F.explode(_parts(F.col("words"))).alias("words"), "a").groupBy("words").agg(F.max("a").alias("most"))
    phrases = phrases.join(longer, "words", "left").where(F.coalesce(F.col("most") * 100 < F.col("a") * inside, F.lit(True)))
    named = words.select("lang", "word", (F.col("at") + 1).cast("int").alias("number"))
    spelled = phrases.select("words", F.posexplode("words").alias("place", "number")).join(named, "number").groupBy("words").agg(
        F.first("lang").alias("lang"), F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "word"))), lambda w: w["word"]), " ").alias("phrase"))
    cut = phrases.select("words", "a", F.explode(_cuts(F.col("words"))).alias("c")).select("words", "a", "c.*")
    cut = cut.join(frequent.select(F.col("words").alias("first"), F.col("f").alias("l")), "first").join(
        frequent.select(F.col("words").alias("rest"), F.col("f").alias("r")), "rest")
    exact = {name: F.col(name).cast("decimal(19,0)") for name in "alrn"}  # products may pass 64 bits
    scored = cut.join(spelled, "words").join(totals, "lang").withColumn(
        "score", F.call_function("div", F.lit(1000) * exact["a"] * exact["n"], exact["l"] * exact["r"]))
    same = [F.first(c).alias(c) for c in ("lang", "phrase", "a", "n")]
    lowest = scored.groupBy("words").agg(*same, F.min(F.struct("score", "cut", "l", "r")).alias("c"))
    found = lowest.select("lang", "phrase", "a", "c.l", "c.r", "n", "c.score", F.pmod(F.xxhash64("phrase"), F.lit(PARTS)).alias("part"))
    for keys in (["lang", "part"], ["lang"]):  # the first of each part, then of those
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.desc("a"), "phrase")
        found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= first)
    return found.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of each language of the documents."""
    return mine(read(spark, data_dir, "documents"))
