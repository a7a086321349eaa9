"""Benchmark items inside training documents, by greedy string tiling.

A run of five words shared with an item is a seed; a shorter item must stand whole. For each seeded document and item, the
longest matches are marked first, each word at most once, until no run of three unmarked
words is left in common. The share of the item's words that is marked tells whether the
document holds it, in whatever order its parts appear.
"""

from __future__ import annotations

import heapq
import math
import re
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from riskline.llm.shared import read

SEED_WORDS = 5
TILE_WORDS = 3  # the shortest match that counts once there is a seed
COVERAGE = 0.8  # share of an item's words that a document must hold
BLOCK_CHARACTERS = 4_000_000  # of benchmark text that is matched in one pass

# Thai, Lao, Burmese, Khmer, Japanese and Chinese are written without spaces: there each character counts as a word.
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_words = re.compile(f"[{_UNSPACED}]|[^\\W{_UNSPACED}]+").findall


def _rolling(ids: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hashes of all runs of ``length`` words."""
    count = len(ids) - length + 1
    if count < 1:
        return np.empty(0, np.uint64)
    hashes = np.zeros(count, np.uint64)
    for offset in range(length):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + ids[offset:offset + count].astype(np.uint64)
    return hashes


def _runs(free: np.ndarray) -> Iterator[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[False], free, [False]]).astype(np.int8)))
    return zip(edges[::2].tolist(), edges[1::2].tolist())


def tiled_share(text: np.ndarray, item: np.ndarray, text_hashes: np.ndarray | None = None) -> float:
    """Share of the words of ``item`` under tiles; both hold word numbers, 0 for any other word."""
    text_hashes = _rolling(text, TILE_WORDS) if text_hashes is None else text_hashes
    places: dict[int, list[int]] = {}
    for q, value in enumerate(_rolling(item, TILE_WORDS).tolist()):
        places.setdefault(value, []).append(q)
    starts = np.flatnonzero(np.isin(text_hashes, np.fromiter(places, np.uint64, len(places))))
    longest: list[tuple[int, int, int]] = []
    for p in starts.tolist():
        for q in places[int(text_hashes[p])]:
            if p and q and text[p - 1] == item[q - 1]:
                continue  # part of a match that began earlier
            room = min(len(text) - p, len(item) - q)
            differs = np.flatnonzero(text[p:p + room] != item[q:q + room])
            length = int(differs[0]) if len(differs) else room
            if length >= TILE_WORDS:
                longest.append((-length, p, q))
    heapq.heapify(longest)
    free_text, free_item = np.ones(len(text), bool), np.ones(len(item), bool)
    while longest:
        length, p, q = heapq.heappop(longest)
        free = free_text[p:p - length] & free_item[q:q - length]
        if free.all():
            free_text[p:p - length] = free_item[q:q - length] = False
        else:
            for start, end in _runs(free):
                if end - start >= TILE_WORDS:
                    heapq.heappush(longest, (start - end, p + start, q + start))
    return 1 - float(free_item.mean())


class Matcher:
    """Finds the items of one block of a benchmark in any text."""

    def __init__(self, items: list[Row]):
        self.numbers: dict[str, int] = {}
        self.items: list[tuple[object, np.ndarray]] = []
        seeds: dict[int, dict[int, set[int]]] = {}  # by length and hash, the items that hold a run
        for item_id, text in items:
            words = _words((text or "").lower())
            if len(words) >= TILE_WORDS:
                ids = np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words], np.int64)
                length = min(SEED_WORDS, len(words))
                for value in _rolling(ids, length).tolist():
                    seeds.setdefault(length, {}).setdefault(value, set()).add(len(self.items))
                self.items.append((item_id, ids))
        self.seeds = {length: (found, np.sort(np.fromiter(found, np.uint64, len(found)))) for length, found in seeds.items()}

    def _seeded(self, ids: np.ndarray) -> set[int]:
        """Items that share a seed with a text."""
        found: set[int] = set()
        known = np.concatenate([[0], np.cumsum(ids > 0)])
        for length, (seeds, hashes) in self.seeds.items():
            whole = np.flatnonzero(known[length:] - known[:-length] == length) if len(ids) >= length else []
            if len(whole):
                values = np.unique(_rolling(ids, length)[whole])
                values = values[hashes[np.minimum(np.searchsorted(hashes, values), len(hashes) - 1)] == values]
                found.update(*(seeds[v] for v in values.tolist()))
        return found

    def find(self, text: str | None, least: float) -> list[tuple[object, float]]:
        """Items that ``text`` covers to a share of ``least`` or more."""
        words = _words((text or "").lower())
        ids = np.fromiter(map(self.numbers.get, words, repeat(0)), np.int64, len(words))
        seeded = sorted(self._seeded(ids))
        hashes = _rolling(ids, TILE_WORDS) if seeded else None
        shares = ((self.items[i][0], tiled_share(ids, self.items[i][1], hashes)) for i in seeded)
        return [(item_id, share) for item_id, share in shares if share >= least]


def _blocks(benchmark: DataFrame, item_column: str, text_column: str) -> Iterator[Matcher]:
    """The benchmark in blocks of bounded size, so that each can go to every task."""
    items = benchmark.select(F.col(item_column).alias("item"), F.col(text_column).cast("string").alias("text")).distinct()
    characters = items.agg(F.sum(F.length("text"))).first()[0] or 0
    number = math.ceil(characters / BLOCK_CHARACTERS)
    for block in range(number):
        yield Matcher(items.where(F.pmod(F.xxhash64("item", "text"), F.lit(number)) == block).collect())


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       item_column: str = "item_id", coverage: float = COVERAGE) -> DataFrame:
    """``doc_id``, ``item_id`` and ``coverage`` of each document that holds a benchmark item.

    Items of fewer than three words, null texts among them, match nothing: such words stand in any text. Repeated rows of
    ``docs`` give repeated results; a repeated item counts once. Other columns are ignored.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    item_kind = benchmark.schema[item_column].dataType
    arrow_kind = to_arrow_type(item_kind)
    schema = (f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, item_id {item_kind.simpleString()}, "
              "coverage double")
    found = docs.sparkSession.createDataFrame([], schema)
    for matcher in _blocks(benchmark, item_column, "text"):
        shared = docs.sparkSession.sparkContext.broadcast(matcher)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = [(row, *hit) for row, text in enumerate(batch.column(1)) for hit in shared.value.find(text.as_py(), coverage)]
                if hits:
                    kept, items, shares = zip(*hits)
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(kept)), pa.array(items, arrow_kind), pa.array(shares)],
                                                     ["doc_id", "item_id", "coverage"])

        found = found.union(rows.mapInArrow(run, schema))
    return found


def _is_free(shared: Broadcast, coverage: float) -> Callable[[Column], Column]:
    @F.arrow_udf("boolean")
    def is_free(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([not shared.value.find(text.as_py(), coverage) for text in batch], pa.bool_())

    return is_free


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", coverage: float = COVERAGE) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, unchanged."""
    for matcher in _blocks(benchmark, "item_id", "text"):
        free = _is_free(docs.sparkSession.sparkContext.broadcast(matcher), coverage)
        docs = docs.where(free(F.col(text_column).cast("string")))
    return docs


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds an item of the benchmark, with the item and its covered share."""
    return find_contamination(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
