"""Near-duplicate groups by SimHash fingerprints, found through Golay-code keys.

``fingerprints`` reduces every whole text to 64 bits; ``link_components`` joins all
fingerprints that differ in at most three bits into groups. Equal fingerprints are one
vertex, so copies never multiply pairs, and candidate pairs come from hashed keys:

* The 64 bits form four quarters of 16. Of at most three differing bits, one quarter gets
  none, and of the other 48 bits one half of 24 gets at most one.
* The first 23 bits of that half are decoded with the perfect binary Golay code. A
  fingerprint is filed under its nearest codeword (at most 3 bits away) and looked up under
  every codeword at most 4 bits away. Words that differ in one bit therefore always meet.

A key is the error-free quarter together with the codeword. Candidates are verified by their
true bit distance, so no link is lost and none is invented.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.llm.components import connected_components
from riskline.llm.shared import read
from riskline.session import checkpointed

SHINGLE_WORDS = 3
MAX_BITS = 3  # what the keys below guarantee to find

# Generator polynomial x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 of the binary Golay code of length 23.
GOLAY_POLYNOMIAL = 0b101011100011
GOLAY_BITS = 23

# Bit table: row b holds the eight bits of byte value b, lowest first.
_BYTE_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of one text (0 for a text without words)."""
    tokens = (text or "").encode().lower().split()  # bytes: only A-Z and ASCII white space count
    if not tokens:
        return 0
    if len(tokens) > words:
        shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words))))
        count = len(tokens) - words + 1
    else:
        shingles, count = [b" ".join(tokens)], 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), np.uint64, count)
    columns = hashes.view(np.uint8).reshape(count, 8)
    ones = np.concatenate([np.bincount(columns[:, i], minlength=256) @ _BYTE_BITS for i in range(8)])
    return int(np.packbits(ones * 2 > count, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per input row: ``doc_id`` and ``fingerprint`` (64 bits in a signed long).

    Null, empty and blank texts get fingerprint 0. Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((fingerprint(t.as_py(), words) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


@lru_cache(1)
def _golay_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Syndromes of the single bits, and for each syndrome the error patterns of at most
    four bits that lead to a codeword, lightest first, with their number (one or six)."""
    single = np.zeros(GOLAY_BITS, np.int64)
    for bit in range(GOLAY_BITS):
        rest = 1 << bit
        for high in range(GOLAY_BITS - 1, 10, -1):
            if rest >> high & 1:
                rest ^= GOLAY_POLYNOMIAL << (high - 11)
        single[bit] = rest
    patterns = np.zeros((1 << 11, 6), np.int64)
    number = np.zeros(1 << 11, np.int64)
    for weight in range(5):
        for bits in combinations(range(GOLAY_BITS), weight):
            syndrome = int(np.bitwise_xor.reduce(single[list(bits)])) if bits else 0
            patterns[syndrome, number[syndrome]] = sum(1 << b for b in bits)
            number[syndrome] += 1
    return single, patterns, number


def nearby_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For 23-bit words: a row of up to six codewords at most four bits away, the nearest
    first, and how many there are."""
    single, patterns, number = _golay_tables()
    syndrome = np.zeros(len(words), np.int64)
    for bit in range(GOLAY_BITS):
        syndrome ^= single[bit] * (words >> bit & 1)
    return words[:, None] ^ patterns[syndrome], number[syndrome]


def golay_keys(values: np.ndarray, every: bool) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``values`` and their keys: eight for filing, or every lookup key."""
    values, rows, keys = values.view(np.uint64), [], []
    for quarter in range(4):
        low = np.uint64(16 * quarter)
        exact = (values >> low & np.uint64(0xFFFF)).astype(np.int64)
        below = values & np.uint64((1 << 16 * quarter) - 1)
        above = values >> low >> np.uint64(16) << low
        rest = (below | above).astype(np.int64)
        for half in range(2):
            codewords, number = nearby_codewords(rest >> 24 * half & 0x7FFFFF)
            used = np.arange(6) < (number if every else np.minimum(number, 1))[:, None]
            row, column = np.nonzero(used)
            rows.append(row)
            keys.append((2 * quarter + half) << 39 | exact[row] << 23 | codewords[row, column])
    return np.concatenate(rows), np.concatenate(keys)


def _with_keys(vertices: DataFrame, every: bool) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):  # up to 48 keys each: keep the output small
                part = batch.slice(start, 4096)
                rows, keys = golay_keys(part.column(1).to_numpy(zero_copy_only=False), every)
                yield pa.RecordBatch.from_arrays([pa.array(keys), *part.take(pa.array(rows)).columns], ["key", "node", "bits"])

    return vertices.select("node", "fingerprint").mapInArrow(run, "key long, node long, bits long")


def links(vertices: DataFrame) -> DataFrame:
    """Pairs ``a < b`` of nodes whose fingerprints differ in at most three bits.

    A fingerprint has many keys, which Spark's estimate of their size doesn't count. So it is told not
    to send them to all tasks through the driver, whose memory they would fill.
    """
    filed, sought = _with_keys(vertices, False).alias("f"), _with_keys(vertices, True).alias("s")
    near = F.expr(f"f.key = s.key and f.node < s.node and bit_count(f.bits ^ s.bits) <= {MAX_BITS}")
    return filed.join(sought.hint("merge"), near).select(F.col("f.node").alias("a"), F.col("s.node").alias("b"))


def link_components(prints: DataFrame) -> DataFrame:
    """Add ``component_id``: the smallest ``doc_id`` reachable over links of at most three bits.

    ``prints`` has the columns ``doc_id`` and ``fingerprint``; repeated rows stay. A row
    without an id is kept and takes the id of its group, null if no row there has one.
    """
    prints = checkpointed(prints.select("doc_id", "fingerprint"))
    vertices = prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    groups = vertices.join(connected_components(links(vertices)), "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(groups, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         words: int = SHINGLE_WORDS) -> DataFrame:
    """Keep one document of each near-duplicate group, that with the smallest id, as it is.

    Of rows that repeat a kept id, one stays. Rows without an id can't be told apart and
    take no part: they all stay.
    """
    groups = link_components(fingerprints(docs, id_column, text_column, words))
    kept = checkpointed(groups.where("doc_id = component_id").select(F.col("doc_id").alias("kept_id")))
    repeated = kept.count() > kept.distinct().count()
    known = docs.join(kept, docs[id_column] == kept["kept_id"], "left_semi")
    if repeated:
        known = known.dropDuplicates([id_column])
    return known.unionByName(docs.where(docs[id_column].isNull()))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (as 16 hexadecimal digits) and near-duplicate group of every document."""
    groups = link_components(fingerprints(read(spark, data_dir, "documents")))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
