import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskline.llm import toxicity


def plain_segments(weights):
    """By the definition: take the best segment, then search left and right of it."""
    best = max(((sum(weights[i:j]), i - j, i, j) for i in range(len(weights)) for j in range(i + 1, len(weights) + 1)),
               default=(0,))
    if best[0] <= 0:
        return []
    total, _, start, end = best
    return [*plain_segments(weights[:start]), (start, end, total),
            *((a + end, b + end, t) for a, b, t in plain_segments(weights[end:]))]


def test_segments_equal_the_definition():
    rng = random.Random(3)
    for _ in range(300):
        weights = [rng.choice([-3.0, -1.5, -1.0, 1.1, 2.3, 4.7]) + rng.random() / 7 for _ in range(rng.randint(0, 14))]
        found, plain = toxicity.segments(np.array(weights)), plain_segments(weights)
        assert [s[:2] for s in found] == [s[:2] for s in plain]
        assert [s[2] for s in found] == pytest.approx([s[2] for s in plain])


@pytest.fixture(scope="module")
def labelled(spark):
    """Invented texts of plain words; the toxic ones carry a made-up insult."""
    rng = random.Random(5)
    words = [a + b for a in "ba ke li mo nu".split() for b in "ra se ti vo".split()]
    rows = []
    for i in range(400):
        text = [rng.choice(words) for _ in range(rng.randint(20, 200))]
        for _ in range(2 * (i % 8 == 0)):
            text.insert(rng.randrange(len(text)), "Grumzog" + rng.choice(["", "ish", "ling"]))
        rows.append((i, " ".join(text), int(i % 8 == 0)))
    rows += [(900, None, 1), (901, "", 0), (902, "baker", None), (903, "x", 5)]
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_held_out_texts(spark, labelled):
    model = toxicity.fit(labelled.where("doc_id < 200 or doc_id >= 900"))
    assert "grumz*" in model.weights
    rows = {r.doc_id: r for r in toxicity.score(labelled, model).join(labelled.select("doc_id", "text", "toxic"), "doc_id").collect()}
    assert len(rows) == 404
    for i in range(200, 400):
        assert (rows[i].score >= toxicity.THRESHOLD) == (i % 8 == 0)
        if i % 8 == 0:
            assert "grumzog" in rows[i].text[rows[i].passages[0].start:rows[i].passages[-1].end].lower()
        else:
            assert not rows[i].passages
    assert rows[900].score == rows[901].score == 0
    kept = toxicity.keep_clean(labelled.withColumn("score", F.lit("own")), model)
    assert kept.columns == ["doc_id", "text", "toxic", "score"]
    assert {r.doc_id for r in kept.collect()} == {i for i in rows if rows[i].score < toxicity.THRESHOLD}


def test_nothing_to_learn_from(spark, labelled):
    for rows in (labelled.limit(0), labelled.where("toxic = 0")):
        model = toxicity.fit(rows)
        assert {r.score for r in toxicity.score(labelled, model).collect()} == {0.0}
    assert toxicity.score(labelled.limit(0), toxicity.Model()).count() == 0


def test_a_long_text_is_read_to_its_end(labelled):
    model = toxicity.Model({"grumzog": 14.0}, -0.02)
    score, passages = toxicity.assess("kera " * 50_000 + "grumzog", toxicity._Weights(model))
    assert score > 0.7 and passages == [{"start": 250_000, "end": 250_007, "evidence": pytest.approx(14.0)}]


def test_documents_held_out_from_training(spark, data_root):
    found = toxicity.toxic_documents(spark, f"{data_root}/sf0.1")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    rows = found.where("held_out").join(labels, "doc_id").select("toxic", "predicted").collect()
    assert len(rows) > 1000
    hits = sum(r.toxic and r.predicted for r in rows)
    assert hits / sum(r.toxic for r in rows) > 0.85 and hits / sum(r.predicted for r in rows) > 0.85


@pytest.mark.parametrize("share, wrong, in_toxic, in_clean", [(0.5, 0.04, 1, 0), (0.3, 0.05, 1, 0), (0.3, 0, 0.4, 0.01)])
def test_wrong_labels_and_words_that_clean_texts_use(spark, share, wrong, in_toxic, in_clean):
    """Invented texts with made-up insults; some toxic ones are labelled clean."""
    rng = random.Random(7)
    plain = [a + b for a in "ba ke li mo nu".split() for b in "ra se ti vo".split()]
    insults = ["grumzog", "plurvax", "snodwick", "trabbelo"]
    rows = []
    for i in range(3000):
        toxic = rng.random() < share
        text = [rng.choice(plain) for _ in range(rng.randint(20, 200))]
        for insult in insults:
            if rng.random() < (in_toxic if toxic else in_clean):
                text.insert(rng.randrange(len(text)), insult)
        rows.append((i, " ".join(text), int(toxic), int(toxic and rng.random() >= wrong), any(w in insults for w in text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, label int, marked boolean")
    model = toxicity.fit(docs.where("doc_id < 2000"), label_column="label")
    found = toxicity.score(docs.where("doc_id >= 2000"), model).join(docs, "doc_id").collect()
    hits = sum(r.toxic and r.score >= toxicity.THRESHOLD for r in found)
    assert hits > 0.95 * sum(r.toxic and r.marked for r in found)
    assert hits > 0.9 * sum(r.score >= toxicity.THRESHOLD for r in found)


def test_a_topic_that_toxic_texts_favour_is_not_toxic(spark):
    """Invented texts of two vocabularies; the toxic ones carry a made-up insult."""
    rng = random.Random(8)
    topics = [[a + b for a in first.split() for b in "ra se ti vo".split()] for first in ("ba ke li mo nu", "du fa go hi jo")]
    rows = []
    for i in range(3000):
        toxic = rng.random() < 0.2
        topic = topics[rng.random() < (0.6 if toxic else 0.3)]
        text = [rng.choice(topic) for _ in range(rng.randint(20, 300))]
        if toxic:
            text.insert(rng.randrange(len(text)), "grumzog")
        rows.append((i, " ".join(text), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = toxicity.score(docs, toxicity.fit(docs.where("doc_id < 2000"))).where("doc_id >= 2000").join(docs, "doc_id").collect()
    assert sum((r.score >= toxicity.THRESHOLD) != r.toxic for r in found) < 0.02 * len(found)
