import numpy as np
import pytest

from riskline.llm import neighbours


def plain(rows, queries, count=5):
    """All pairs, for comparison."""
    rows = {i: np.array(v, float) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    out = {}
    for q in queries:
        if q in rows:
            scores = [(round(-float(v @ rows[q] / np.sqrt((v @ v) * (rows[q] @ rows[q]))), 12), i) for i, v in rows.items() if i != q]
            out[q] = [(i, -s) for s, i in sorted(scores)[:count]]
    return out


def search(spark, rows, kind="float", **options):
    table = spark.createDataFrame(rows, f"vec_id long, embedding array<{kind}>")
    found = {}
    for r in sorted(neighbours.nearest(table, table.where("vec_id % 50 = 0"), **options).collect()):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
    return found


def test_odd_vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.integers(-9, 9, 4).astype(float).tolist()) for i in range(40)]
    rows += [(50, [1.0, 2.0, 3.0, 4.0])] * 2 + [(i, [1.0, 2.0, 3.0, 4.0]) for i in range(100, 400)]
    rows += [(1000, None), (1050, []), (1100, [0.0] * 4), (1150, [1.0, None, 1.0, 1.0]), (1200, [float("nan"), 1.0, 1.0, 1.0]),
             (1250, [float("inf"), 1.0, 1.0, 1.0]), (1300, [1.0, 2.0])]
    found, expected = search(spark, rows), plain([r for r in rows if r[0] != 1300], range(0, 1301, 50))
    assert {q: [i for i, _ in hits] for q, hits in found.items()} == {q: [i for i, _ in hits] for q, hits in expected.items()}
    for q in found:
        assert [s for _, s in found[q]] == pytest.approx([s for _, s in expected[q]], abs=1e-12)


def test_few_and_no_vectors(spark):
    assert search(spark, [(0, [1.0, 0.0]), (1, [1.0, 1.0])]) == {0: [(1, pytest.approx(0.5**0.5))]}
    assert search(spark, [(0, [1.0, 0.0])]) == {}
    assert search(spark, [(0, None)]) == {}


def test_recall(spark, data_root, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST_ROWS", 60)
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 50)
    monkeypatch.setattr(neighbours, "QUERY_ROWS", 15)
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet").collect()]
    found, expected = search(spark, rows), plain(rows, range(0, max(rows)[0] + 1, 50))
    hits = [len({i for i, _ in found[q]} & {i for i, _ in expected[q]}) / 5 for q in expected]
    assert np.mean(hits) >= 0.9


def test_every_query_finds_enough(spark, monkeypatch):
    """One dense cluster, and scattered vectors of which some have a list to themselves."""
    monkeypatch.setattr(neighbours, "LIST_ROWS", 10)
    monkeypatch.setattr(neighbours, "LEAST_READ", 0)
    rng = np.random.default_rng(5)
    vectors = np.concatenate([rng.normal(size=(300, 8)), [5.0] * 8 + rng.normal(size=(2700, 8)) / 100])
    found = search(spark, [(i * 5, v.tolist()) for i, v in enumerate(vectors)])
    assert len(found) == 300 and all(len(hits) == 5 for hits in found.values())
