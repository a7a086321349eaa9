import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskline.llm import language

# Invented alphabets for three made-up languages.
SYLLABLES = {"aa": "ba ke li mo".split(), "bb": "zur vex qip jol".split(), "cc": "бо не ти ра".split()}


def text(rng, name, words):
    return " ".join("".join(rng.choices(SYLLABLES[name], k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(2)
    rows = [(i, text(rng, name, rng.randint(5, 80)), name) for i, name in enumerate(rng.choices(list(SYLLABLES), k=300))]
    rows += [(900, None, "aa"), (901, "", "bb"), (902, "12 ² -- !", "cc"), (903, text(rng, "aa", 30), None),
             (904, text(rng, "aa", 60) + " " + text(rng, "bb", 30), None), (905, text(rng, "bb", 40_000), None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_held_out_texts_and_mixtures(docs):
    model = language.fit(docs.where("doc_id < 150 or doc_id between 900 and 902"))
    found = {r.doc_id: r.languages for r in language.identify(docs, model).collect()}
    for row in docs.where("doc_id between 150 and 299").collect():
        assert found[row.doc_id][0].language == row.lang and found[row.doc_id][0].share > 0.9
    assert found[900] == found[901] == found[902] == []
    assert found[903][0].language == "aa" and len(found[903]) == 1
    assert [(p.language, round(p.share, 1)) for p in found[904]] == [("aa", 0.7), ("bb", 0.3)]
    assert found[905][0].language == "bb"
    named = docs.withColumn("languages", F.lit(1))
    assert language.keep_identified(named, model).columns == named.columns
    assert language.keep_identified(named, model).count() == 303
    assert language.keep_identified(docs, model, wanted=["cc"]).where("lang != 'cc' or lang is null").count() == 0


def test_mixture_reaches_the_best_likelihood():
    rng = np.random.default_rng(1)
    likelihoods = rng.random((60, 2))
    shares, fit = language._mixture(likelihoods, np.array([0.5, 0.5]))
    grid = max(np.log(likelihoods @ [p, 1 - p]).sum() for p in np.linspace(0, 1, 2001))
    assert fit == pytest.approx(grid, abs=0.02)


def test_nothing_to_learn_from(docs):
    model = language.fit(docs.limit(0))
    assert {len(r.languages) for r in language.identify(docs, model).collect()} == {0}
    assert language.keep_identified(docs, model).count() == 0


def test_documents_held_out_from_training(spark, sf01):
    rows = language.document_languages(spark, sf01).drop("languages").join(
        spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert len(rows) > 200
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.95


def test_a_rare_language_is_learned(spark, monkeypatch):
    """Many documents of one language leave room for the few of another."""
    monkeypatch.setattr(language, "MODEL_TRIGRAMS", 60)
    rng = random.Random(7)
    rows = [(i, text(rng, "aa" if i % 200 else "cc", 40), "aa" if i % 200 else "cc") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_on_documents(docs, rows=20)
    assert model.languages == ["aa", "cc"]
    found = language.identify(docs.where("lang = 'cc'"), model).collect()
    assert len(found) == 20 and all(r.languages[0].language == "cc" for r in found)
