import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskline.llm import decontamination as deco


def plain_share(text, item, least=3):
    """Greedy string tiling as defined: look at all pairs again for every tile."""
    text, item, marked = list(text), list(item), [set(), set()]
    while True:
        best = (least - 1,)
        for p in range(len(text)):
            for q in range(len(item)):
                n = 0
                while (p + n < len(text) and q + n < len(item) and text[p + n] == item[q + n]
                       and p + n not in marked[0] and q + n not in marked[1]):
                    n += 1
                if n > best[0]:
                    best = (n, p, q)
        if len(best) == 1:
            return len(marked[1]) / len(item)
        n, p, q = best
        marked[0].update(range(p, p + n)), marked[1].update(range(q, q + n))


def test_tiles_equal_the_definition():
    rng = random.Random(4)
    for _ in range(150):
        text = np.array([rng.randint(1, 4) for _ in range(rng.randint(3, 40))])
        item = np.array([rng.randint(1, 4) for _ in range(rng.randint(3, 20))])
        assert deco.tiled_share(text, item) == pytest.approx(plain_share(text, item))


@pytest.fixture(scope="module")
def benchmark(spark):
    """Invented items."""
    rows = [(1, "Alpha beta gamma delta epsilon. Zeta eta theta iota kappa, lambda mu!"), (2, "one two three"), (3, None),
            (4, ""), (5, " ".join(f"w{i}" for i in range(100))), (5, " ".join(f"w{i}" for i in range(100))),
            (6, "Vier kurze neue Worte"), (7, "明日の天気は、晴れでしょうか。"), (8, "two words")]
    return spark.createDataFrame(rows, "item_id int, text string")


ROWS = [
    (1, "Before. ZETA eta theta iota kappa lambda mu and then alpha beta gamma delta epsilon after", {1}),  # parts swapped
    (2, "alpha beta gamma delta epsilon zeta", set()),  # half of the item
    (3, "one two three", {2}), (3, "one two, four three; two words", set()), (8, "a vier kurze NEUE worte b", {6}), (9, "vier kurze neue x worte", set()),
    (10, "質問です。明日の天気は晴れでしょうか?はい", {7}), (11, "明日は晴れ、天気", set()), (4, None, set()), (5, "", set()),
    (6, "filler " * 50_000 + " ".join(f"w{i}" for i in range(90)), {5}),
    (6, "filler " * 50_000 + " ".join(f"w{i}" for i in range(90)), {5}),
    (7, " ".join(f"w{i}" for i in range(70)), set()),
    (None, "alpha beta gamma delta epsilon x zeta eta theta iota kappa lambda mu " * 40, {1}),
]


@pytest.mark.parametrize("characters", [deco.BLOCK_CHARACTERS, 100])
def test_documents(spark, benchmark, monkeypatch, characters):
    monkeypatch.setattr(deco, "BLOCK_CHARACTERS", characters)
    docs = spark.createDataFrame([r[:2] for r in ROWS], "doc_id long, text string").withColumn("item_id", F.lit("own"))
    found = [(r.doc_id, r.item_id) for r in deco.find_contamination(docs, benchmark).collect()]
    assert sorted(map(repr, found)) == sorted(repr((d, i)) for d, _, items in ROWS for i in items)
    kept = deco.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 5, 7, 9, 11]


def test_no_rows(spark, benchmark):
    docs = spark.createDataFrame([r[:2] for r in ROWS], "doc_id long, text string")
    assert deco.find_contamination(docs.limit(0), benchmark).count() == 0
    assert deco.find_contamination(docs, benchmark.limit(0)).count() == 0
    assert deco.drop_contaminated(docs, benchmark.limit(0)).count() == len(ROWS)
