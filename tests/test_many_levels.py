"""Categories of very many levels train and score without a column per level."""

import pytest
from pyspark.sql import functions as F

from riskline.operators import encode, model
from riskline.plans import many_levels

LEVELS = 40_000


@pytest.fixture(scope="module")
def rows(spark):
    """Invented applicants: those of the first employers default."""
    i = F.col("id")
    employer = F.when(i % 97 != 0, F.concat(F.lit("É#"), F.lpad((i * 7919 % LEVELS).cast("string"), 5, "0")))
    defaults = (i * 7919 % LEVELS < 12_345) & (i % 97 != 0)
    return spark.range(60_000).select(
        i.alias("sk_id_curr"), defaults.cast("int").alias("target"), (i % 13).cast("double").alias("x"),
        F.when(i % 5 > 0, F.concat(F.lit("k"), (i % 5).cast("string"))).alias("kind"), employer.alias("employer"),
        F.when(i % 4 == 0, "test").otherwise("train").alias("split"), i.alias("_row_id"))


def test_every_level_counts(spark, rows, tmp_path):
    path = many_levels.fit(rows, ["employer"], str(tmp_path / "m"), rounds=15)
    vocabulary = spark.read.parquet(f"{path}/vocabulary").where("column = 'employer'").orderBy("position").collect()
    expected = sorted({r.employer for r in rows.select("employer").distinct().collect() if r.employer}, key=str.encode)
    assert [(r.level, r.position) for r in vocabulary] == list(zip(expected, range(len(expected)))) and len(expected) > 39_000
    _, spec, names = model.load_model(spark, path)
    assert len(names) == 1 + 3 + many_levels.DIGITS
    scored = many_levels.score(rows, ["employer"], path, ("sk_id_curr", "target", "kind", "employer", "split"))
    for r in scored.where("sk_id_curr % 211 = 0 or employer = 'É#00000'").collect():
        assert r.levels == [f"{c}_{v}" for c, v, first in (("kind", r.kind, "k1"), ("employer", r.employer, expected[0])) if v not in (None, first)]
    wrong = scored.where("split = 'test'").agg(F.avg(((F.col("probability_of_default") >= 0.5).cast("int") != F.col("target")).cast("int"))).first()[0]
    assert wrong < 0.02
    distinct = many_levels.with_digits(rows.select("employer"), spark.read.parquet(f"{path}/vocabulary"), ["employer"]).distinct()
    assert distinct.count() == len(expected) + 1


def test_without_wide_columns_nothing_changes(spark, rows, tmp_path):
    few = rows.drop("employer").where("sk_id_curr < 3000")
    path = many_levels.fit(few, [], str(tmp_path / "few"), rounds=3)
    spec = encode.fit_spec(few.drop("split"))
    encoded = encode.one_hot(few, spec, keep=("sk_id_curr", "target", "_row_id", "split"))
    fitted = model.train(encoded.where("split = 'train'"), spec, rounds=3)
    expected = {tuple(r) for r in model.score(encoded, fitted, spec, keep=("sk_id_curr",)).collect()}
    assert {tuple(r) for r in many_levels.score(few, [], path, ("sk_id_curr",)).drop("levels").collect()} == expected
    unknown = few.withColumn("kind", F.lit("new"))
    assert many_levels.score(unknown, [], path, ("sk_id_curr",)).count() == 3000
