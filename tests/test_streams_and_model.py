"""Streams survive stops and restarts; models score identically after save and load."""

import os
import time

from pyspark.sql import functions as F

from riskline.operators import encode, model, trees
from riskline.plans import monitoring


def _split_capture_into_files(spark, data_dir, folder, n_files=6):
    """Copy the capture table into several Parquet files, as a capture store would
    accumulate them, so a stream can take them one at a time."""
    capture = monitoring.capture_table(spark, data_dir)
    capture.withColumn("_part", F.pmod(F.xxhash64("capture_file"), F.lit(n_files))) \
        .repartition(n_files, "_part").drop("_part").write.mode("overwrite").parquet(folder)
    return capture


def test_model_save_load_scores_identically(spark, tmp_path):
    rows = [(i, int(i % 5 == 0), float(i % 17), "a" if i % 3 else "b") for i in range(200)]
    df = spark.createDataFrame(rows, "sk_id_curr long, target int, x double, c string")
    spec = encode.fit_spec(df)
    enc = encode.one_hot(df, spec)
    fitted = model.train(enc, spec, rounds=5)
    path = str(tmp_path / "m")
    model.save_model(spark, fitted, spec, path)
    loaded, spec2, names = model.load_model(spark.newSession(), path)
    before = model.score(enc, fitted, spec, keep=("sk_id_curr",), output="p1")
    after = model.score(before.join(enc, "sk_id_curr"), loaded, spec2, names, keep=("sk_id_curr", "p1"), output="p2")
    bad = after.where((F.col("p1") != F.col("p2")) | (F.col("p1") < 0) | (F.col("p1") > 1)).count()
    assert bad == 0 and after.count() == 200
    assert spec2.features == spec.features and os.path.isdir(path)


def test_trees_see_the_dummies_of_a_category_as_one_feature(spark):
    # 50 levels; only applicants with one of the last two default.
    rows = [(i, int(i % 50 >= 48), float(i % 7), f"level {i % 50:02}") for i in range(2000)]
    df = spark.createDataFrame(rows, "sk_id_curr long, target int, x double, c string")
    spec = encode.fit_spec(df)
    encoded = encode.one_hot(df, spec)
    fitted = model.train(encoded, spec, rounds=3)
    assert fitted.stages[-1].numFeatures == 3  # x and 49 dummies, at most 31 in a feature
    # Inputs known by name only, as a stored baseline lists them, are folded by the encoding that made them.
    named = encode.FeatureSpec(spec.key, spec.label, spec.columns, [], {})
    assert model.train(encoded, named, rounds=1, encoding=spec).stages[-1].numFeatures == 3
    scored = model.score(encoded, fitted, spec, keep=("target",), output="p").groupBy("target").agg(F.min("p").alias("low"), F.max("p").alias("high"))
    found = {r.target: r for r in scored.collect()}
    assert found[0].high < 0.5 < found[1].low


def test_training_does_not_depend_on_input_partitioning(spark):
    # More rows than split-candidate sampling keeps (10,000), so sampling takes place.
    rows = [(i, int(i % 7 == 0), float((i * 37) % 101), float(i % 13), "a" if i % 3 else "b") for i in range(15000)]
    df = spark.createDataFrame(rows, "sk_id_curr long, target int, x double, y double, c string") \
        .withColumn("_row_id", F.xxhash64("sk_id_curr"))
    spec = encode.fit_spec(df)
    enc = encode.one_hot(df, spec, keep=("sk_id_curr", "target", "_row_id"))
    scores = []
    for parts in (1, 7):
        fitted = model.train(enc.repartition(parts), spec, rounds=3)
        out = model.score(enc, fitted, spec, keep=("sk_id_curr",), output="p")
        scores.append({r["sk_id_curr"]: r["p"] for r in out.collect()})
    assert scores[0] == scores[1]


def test_trees_grow_alike_from_one_partition_and_from_many(spark, monkeypatch):
    # Invented applicants: those with x above 24 in category "b" default.
    df = spark.range(6000).select(F.col("id").alias("sk_id_curr"), (F.col("id") * 7 % 31).cast("double").alias("x"),
                                  F.when(F.col("id") % 3 == 0, "b").otherwise("a").alias("c")).withColumn(
        "target", F.expr("int(x > 24 and c = 'b')"))
    spec = encode.fit_spec(df)
    encoded = encode.one_hot(df, spec)
    jobs = spark.sparkContext.statusTracker()
    scores = []
    for least in (10_000, 2_000):
        monkeypatch.setattr(trees, "LEAST_ROWS", least)
        monkeypatch.setattr(trees, "REBASED", 3)
        spark.sparkContext.setJobGroup(f"rows {least}", "training")
        fitted = model.train(encoded, spec, rounds=7)
        if least == 10_000:  # one task grows all trees, so the number of jobs doesn't grow with the rounds
            assert len(jobs.getJobIdsForGroup(f"rows {least}")) < 7 * 5
        scores.append({tuple(r) for r in model.score(encoded, fitted, spec, keep=("sk_id_curr", "target")).collect()})
    assert scores[0] == scores[1]
    assert all((p > 0.5) == (target == 1) for _, target, p in scores[0])
