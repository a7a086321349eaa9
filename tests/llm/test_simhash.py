import random

import numpy as np
import pytest
import xxhash

from riskline.llm import components, simhash


def plain_fingerprint(text):
    """Bit by bit, for comparison."""
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").translate(
        {i: " " for i in range(9, 14)}).split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values):
    """Flood fill over all pairs, for comparison."""
    group = {}
    for start in sorted(values):
        todo = [start] if start not in group else []
        while todo:
            node = todo.pop()
            if node not in group:
                group[node] = start
                todo += [m for m in values if m not in group and ((values[m] ^ values[node]) % 2**64).bit_count() <= 3]
    return group


@pytest.mark.parametrize("text", [None, "", " \t\n", "One", "one TWO", "a b c", "a b c d a b c d", "É ß x\x1fy z Ü é", "x " * 5000])
def test_fingerprint_bits(text):
    assert simhash.fingerprint(text) == plain_fingerprint(text)


def test_golay_decoding_reaches_every_word():
    words = np.random.default_rng(1).integers(0, 1 << 23, 2000)
    codewords, number = simhash.nearby_codewords(words)
    nearest = np.bitwise_count(codewords[:, 0] ^ words)
    assert nearest.max() <= 3 and set(number) <= {1, 6}
    for bit in range(23):  # the filed codeword of a word is among those sought for a neighbour
        near, count = simhash.nearby_codewords(words ^ (1 << bit))
        assert ((near == codewords[:, :1]) & (np.arange(6) < count[:, None])).any(axis=1).all()


def test_all_links_within_three_bits_are_found(spark):
    rng = random.Random(7)
    values, base = {}, [rng.getrandbits(64) for _ in range(12)]
    for i in range(400):
        value = rng.choice(base)
        for bit in rng.sample(range(64), rng.choice([0, 1, 2, 3, 3, 4, 5])):
            value ^= 1 << bit
        values[i + 5] = value - (value >> 63 << 64)
    rows = [(k, v) for k, v in values.items()] + [(5, values[5])]
    found = simhash.link_components(spark.createDataFrame(rows, "doc_id long, fingerprint long")).collect()
    expected = plain_groups(values)
    assert len(found) == 401 and all(r.component_id == expected[r.doc_id] for r in found)


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (200, 200)]
    found = {r.node: r.component for r in components.connected_components(
        spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 150)}}


def test_component_passes_send_no_table_through_the_driver(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(20)], "a long, b long")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1")  # a larger one is an error
    try:
        assert {r.component for r in components.connected_components(edges).collect()} == {0}
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")


def test_keys_are_not_sent_through_the_driver(spark):
    vertices = spark.createDataFrame([(i, 7 << i) for i in range(20)], "node long, fingerprint long")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1")  # a larger one is an error
    try:
        found = {(r.a, r.b) for r in simhash.links(vertices).collect()}
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    assert found == {(a, b) for a in range(20) for b in range(a + 1, 20) if ((7 << a) ^ (7 << b)).bit_count() <= 3}


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(300))  # invented
    rows = [(1, text, "x", 0), (2, text, "y", 1), (2, text, "y", 1), (3, "other words here now", None, 2),
            (3, "other words here now", None, 2), (4, None, None, 3), (5, "", None, 4), (None, text, None, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string, kept_id int")
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id is None, r.doc_id) for r in kept.collect()) == [(False, 1), (False, 3), (False, 4), (True, None)]


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.drop_near_duplicates(docs).count() == 0
    assert simhash.link_components(simhash.fingerprints(docs)).count() == 0
