import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_every_stage_works_on_what_the_one_before_kept(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    columns, left = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf01).checkpoint()
        assert docs.columns == columns
        left.append(docs.count())
    assert left[0] > left[1] >= left[2] > left[3] > left[4] > 0.7 * left[0]
    encoded = corpus_pipeline.run(spark, sf01)
    assert encoded.count() == left[4]
    assert encoded.where(F.size("ids") < 1).count() == 0


def _write(spark, folder, rows, labels=(), items=()):
    """Invented tables; the documents have further columns with names that stages use themselves."""
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    extra = {name: F.lit(f"own {name}") for name in ("source", "label", "score", "languages", "ids", "fingerprint", "item_id", "share", "kept_id")}
    docs.withColumns(extra | {"n_chars": F.length("text").cast("long")}).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(labels), "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(list(items), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def _texts(number, seed=3):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(500)]
    return [" ".join(rng.choices(words, k=40)) for _ in range(number)]


def test_odd_rows(spark, tmp_path):
    texts = _texts(30)
    rows = [(i, text, "en" if i % 3 else None) for i, text in enumerate(texts)]
    item = "what is the name of the longest river in this invented country"
    rows += [(100, None, "en"), (101, "", None), (102, "12 34 !", "en"), rows[1], rows[1], (103, texts[2], "en"), (104, f"{texts[3]} {item} {texts[4]}", "en"),
             (105, "word " * 100_000, "en")]
    folder = _write(spark, str(tmp_path), rows, [(1, None, None), (2, 1, 0), (2, 1, 0)], [(1, item), (1, item), (2, None), (3, "")])
    found = corpus_pipeline.run(spark, folder).collect()
    assert sorted(r.doc_id for r in found) == [*range(30), 105]


def test_without_labels_languages_and_items(spark, tmp_path):
    folder = _write(spark, str(tmp_path), [(i, text, None) for i, text in enumerate(_texts(8))])
    assert corpus_pipeline.run(spark, folder).count() == 8


def test_no_documents(spark, tmp_path):
    assert corpus_pipeline.run(spark, _write(spark, str(tmp_path), [])).count() == 0
