"""Training and scoring with categories of very many levels, such as the employer.

The levels of all categories lie in a vocabulary table, numbered in their order. Rows get their number by a join,
so no level passes through the driver or becomes a column. Trees see the number of a wide
category digit by digit: each digit has few values, so splits can single out every level, and
a hundred million levels need six columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskline.functions.numeric import string_columns
from riskline.operators import encode, model
from riskline.operators.order import numbered
from riskline.plans import training
from riskline.sources import tables

DIGIT = 32  # values of a digit: as many as the trees tell apart
DIGITS = 6


def fit_vocabulary(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``column``, ``level`` and ``position`` of every level in ``rows``, from 0 in the order of its
    column's levels. Levels are exact texts; NULL is none."""
    pairs = rows.select(F.explode(F.array(*(F.struct(F.lit(c).alias("column"), F.col(c).alias("level")) for c in columns))).alias("p")).select("p.*")
    levels = numbered(pairs.where(F.col("level").isNotNull()).distinct(), "column", "level")
    starts = levels.groupBy("column").agg(F.min("at").alias("start"))  # one row per column
    return levels.join(F.broadcast(starts), "column").select("column", "level", (F.col("at") - F.col("start")).alias("position"))


def with_digits(rows: DataFrame, vocabulary: DataFrame, wide: list[str]) -> DataFrame:
    """``rows`` with each wide category replaced by the digits of its level's number; -1 for NULL and unknown levels."""
    for column in wide:
        own = vocabulary.where(F.col("column") == column).select(F.col("level").alias(column), F.col("position").alias("_position"))
        digits = [F.when(F.col("_position").isNull(), -1).otherwise(F.floor(F.col("_position") / DIGIT**i) % DIGIT).cast("int").alias(f"{column}~{i}")
                  for i in reversed(range(DIGITS))]
        rows = rows.join(own, column, "left").select("*", *digits).drop(column, "_position")
    return rows


def dummy_names(vocabulary: DataFrame, columns: list[str]) -> Column:
    """Names of the dummies that a row has: none for NULL and the first level of a column."""
    first = {r["column"]: r["level"] for r in vocabulary.where("position = 0").collect()}  # one per column
    names = F.array(*(F.when(F.col(c) != F.lit(first.get(c)), F.concat(F.lit(f"{c}_"), F.col(c))) for c in columns))
    return F.filter(names, lambda name: name.isNotNull())


def fit(rows: DataFrame, wide: list[str], path: str, rounds: int = training.ROUNDS) -> str:
    """Train on the rows whose ``split`` is ``train`` and save the model and its vocabulary at ``path``.

    Categories that aren't ``wide`` are encoded as elsewhere, by one column per level.
    """
    categories = string_columns(rows, exclude=("split",))
    vocabulary = fit_vocabulary(rows, categories)
    tables.write_table(vocabulary, f"{path}/vocabulary")
    vocabulary = tables.read_table(rows.sparkSession, f"{path}/vocabulary")
    ready = with_digits(rows, vocabulary, wide)
    spec = encode.fit_spec(ready.drop("split"))
    encoded = encode.one_hot(ready.where("split = 'train'"), spec, keep=(spec.key, spec.label, "_row_id"))
    model.save_model(rows.sparkSession, model.train(encoded, spec, rounds=rounds), spec, path)
    return path


def score(rows: DataFrame, wide: list[str], path: str, keep: tuple[str, ...]) -> DataFrame:
    """``keep``, the row's dummies as ``levels`` and its ``probability_of_default``, by what was saved at ``path``."""
    spark = rows.sparkSession
    fitted, spec, names = model.load_model(spark, path)
    vocabulary = tables.read_table(spark, f"{path}/vocabulary")
    levels = dummy_names(vocabulary, string_columns(rows, exclude=("split",)))
    shown = rows.withColumn("_shown", F.struct(*keep, levels.alias("levels")))
    encoded = encode.one_hot(with_digits(shown, vocabulary, wide), spec, keep=("_shown",))
    return model.score(encoded, fitted, spec, names, keep=("_shown",)).select("_shown.*", "probability_of_default")
